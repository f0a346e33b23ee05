"""Jobs that rank or filter features without fitting a model."""

from pyspark.sql import DataFrame, SparkSession

from thresher.operators import correlation, mrmr, screening, vetting
from thresher.queries.folder import ACCOUNT_KEY, LABEL, SUBSCRIBER_KEY, DataFolder
from thresher.sources.lists import write_ranking
from thresher.sources.storage import new_temp_path


def univariate_auc_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank numerical features by univariate ROC AUC and write the result to ``ranking.csv``."""
    data = DataFolder(spark, data_dir)
    return _publish_ranking(
        screening.rank_by_univariate_auc(data.train, data.features, LABEL), output
    )


def mutual_information_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all features by mutual information with the churn label and write the result to ``ranking.csv``."""
    data = DataFolder(spark, data_dir)
    return _publish_ranking(
        screening.rank_by_mutual_information(data.train, data.features, LABEL), output
    )


def mrmr_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all features by minimum redundancy maximum relevance (mRMR) and write the result to ``ranking.csv``."""
    data = DataFolder(spark, data_dir)
    return _publish_ranking(mrmr.rank_by_mrmr(data.train, data.features, LABEL), output)


def within_account_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numerical feature's AUC within billing accounts, so identifying a large account adds no signal."""
    data = DataFolder(spark, data_dir)
    return screening.compute_within_group_auc(
        data.train, data.features, LABEL, ACCOUNT_KEY
    ).withColumnRenamed("groups", "accounts")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise numerical feature correlations, to find near-duplicates that dilute each other's importance."""
    data = DataFolder(spark, data_dir)
    return correlation.compute_correlations(data.train, data.features.numerical)


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop numerical features highly correlated with a more predictive one, ahead of the expensive elimination."""
    data = DataFolder(spark, data_dir)
    return correlation.prune_correlated(data.train, data.features.numerical, LABEL)


def probe_split_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's best single split with that of a random probe column."""
    data = DataFolder(spark, data_dir)
    return screening.screen_splits_against_probe(
        data.train, data.features, LABEL, SUBSCRIBER_KEY
    )


def screen_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Switch off constant, leaking, drifted and near-copied features, in a copy written as ``dictionary.csv``."""
    data = DataFolder(spark, data_dir)
    path = f"{output or new_temp_path(spark, 'screened-dictionary')}/dictionary.csv"
    return vetting.screen_dictionary(
        data.train, data.valid, data.dictionary, LABEL, path
    )


def _publish_ranking(ranking: DataFrame, output: str | None) -> DataFrame:
    return write_ranking(
        ranking,
        f"{output or new_temp_path(ranking.sparkSession, 'ranking')}/ranking.csv",
    )
