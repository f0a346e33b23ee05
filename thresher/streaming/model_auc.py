"""Incremental ROC AUC per model over a stream of predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thresher.operators.metrics import (
    count_classes,
    merge_score_ranges,
    with_auc,
    with_tied_wins,
)
from thresher.sources.snapshots import NUM_BUCKETS, SnapshotTable
from thresher.streaming.runner import start


class ModelAucMonitor:
    """Publishes each model's AUC after every micro-batch, from class counts in fixed-width score bins between 0 and 1.

    ``scored_df`` is a stream of predictions with a ``scored_at`` timestamp. State is at most ``bins`` rows per model. A
    micro-batch recomputes only the models that appear in it, and rewrites only their ``buckets`` in the output tables.
    """

    def __init__(
        self,
        scored_df: DataFrame,
        keys: Sequence[str],
        output: str,
        bins: int = 1024,
        buckets: int = NUM_BUCKETS,
    ):
        self._scored = scored_df
        self._by = list(keys)
        self._output = output
        self._bins = bins
        base_ddl = f"{scored_df.select(*keys).schema.toDDL()}, positives bigint, negatives bigint, last_scored_at timestamp"
        self._counts, self._metrics = (
            SnapshotTable(
                scored_df.sparkSession,
                f"{output}/{name}",
                f"{base_ddl}, {extra_ddl}",
                keys,
                buckets,
            )
            for name, extra_ddl in [
                ("counts", "bin bigint, batch_id bigint"),
                ("metrics", "binned_auc double"),
            ]
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        bin_index = F.expr(
            f"floor(greatest(least(score * {self._bins}, {self._bins - 1}), 0))"
        )
        binned_df = self._scored.withColumn("bin", bin_index)
        counts_df = count_classes(
            binned_df, [*self._by, "bin"], F.max("scored_at").alias("last_scored_at")
        )
        return start(
            counts_df.writeStream.outputMode("update").foreachBatch(self._publish),
            self._output,
            every,
        )

    def read(self) -> DataFrame:
        return self._metrics.read()

    def _publish(self, changed_bins_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed bin counts and their models' AUC. Both upserts are idempotent if a batch is replayed."""
        updates_df = changed_bins_df.withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        affected_buckets_df = self._counts.read(
            self._counts.upsert(updates_df, [*self._by, "bin"])
        )
        has_changed = F.bool_or(F.col("batch_id") == batch_id).over(
            Window.partitionBy(*self._by)
        )
        counts_df = with_tied_wins(
            affected_buckets_df.withColumn("changed", has_changed).filter("changed")
        )
        merged_df = merge_score_ranges(
            counts_df, self._by, "bin", F.max("last_scored_at").alias("last_scored_at")
        )
        self._metrics.upsert(
            with_auc(merged_df).withColumnRenamed("auc", "binned_auc").drop("wins"),
            self._by,
        )
