"""Jobs that process archived feature rankings produced by other tools."""

from pyspark.sql import DataFrame, SparkSession

from thresher.operators import rankings
from thresher.queries.folder import TARGET, DataFolder


def resolve_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived ranking entry to a table column, flagging ambiguous and unknown names."""
    return _resolve_archived_rankings(DataFolder(spark, data_dir))


def dedupe_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the features of each archived ranking, keeping the order of first occurrence."""
    return rankings.dedupe_ranking(
        _resolve_archived_rankings(DataFolder(spark, data_dir)), ["ranking_id"]
    )


def ranking_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature set at each step of the forward selection curve for every archived ranking."""
    data = DataFolder(spark, data_dir)
    return rankings.build_ranking_prefixes(
        _resolve_archived_rankings(data), ["ranking_id"], len(data.train.columns)
    )


def _resolve_archived_rankings(data: DataFolder) -> DataFrame:
    return rankings.resolve_ranking(
        data.table("ranking_archive"), data.dictionary, data.train.columns, TARGET
    )
