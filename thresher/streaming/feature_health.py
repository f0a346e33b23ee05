"""Monthly null rates and value ranges of numerical features, to detect a broken feed before feature selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thresher.functions.values import column
from thresher.operators.cells import lookup_feature_name, unpivot_numerical_features
from thresher.operators.dictionary import Features
from thresher.sources.snapshots import SnapshotTable
from thresher.streaming.runner import start

HEALTH_SCHEMA = (
    "feature string, snapshot_month string, row_count bigint, null_share double, "
    "min_value double, max_value double, mean_value double"
)


class FeatureHealthMonitor:
    """Maintains a table with one row per feature and month of ``date_column``. Null dates map to month ``unknown``."""

    def __init__(
        self, stream_df: DataFrame, features: Features, date_column: str, output: str
    ):
        self._rows = stream_df
        self._features = features
        self._date_column = date_column
        self._output = output
        self._health = SnapshotTable(
            stream_df.sparkSession, f"{output}/health", HEALTH_SCHEMA
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        with_month_df = self._rows.withColumn(
            "_month", F.trunc(column(self._date_column), "month")
        )
        stats_df = (
            unpivot_numerical_features(with_month_df, self._features, "_month")
            # Key the state by feature name, so that it stays valid if the data dictionary changes between restarts.
            .groupBy(
                lookup_feature_name(self._features.numerical).alias("feature"), "_month"
            )
            .agg(
                F.count("*").alias("row_count"),
                F.expr("count_if(value IS NULL) / count(*) AS null_share"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.avg("value").alias("mean_value"),
            )
            .withColumn(
                "snapshot_month",
                F.coalesce(F.date_format("_month", "yyyy-MM"), F.lit("unknown")),
            )
            .drop("_month")
        )
        writer = stats_df.writeStream.outputMode("complete").foreachBatch(
            lambda df, _: self._health.replace(df)
        )
        return start(writer, self._output, every)

    def read(self) -> DataFrame:
        return self._health.read()
