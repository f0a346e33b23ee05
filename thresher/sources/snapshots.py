"""A Parquet table with atomic commits, for aggregates that are merged incrementally per batch."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thresher.operators.small import create_small_df
from thresher.sources.storage import StoredPath, get_overwrite_writer, scratch_tables

NUM_BUCKETS = 16
# Per bucket: the current version, the previous version for in-flight readers, and the version being written.
NUM_VERSION_SLOTS = 3


class SnapshotTable:
    """A table hash-partitioned into buckets on ``bucket_by``, where a write rewrites only the affected buckets.

    Each bucket rotates through ``NUM_VERSION_SLOTS`` directories, so storage is bounded however often the writer
    restarts. A write is committed by replacing a small manifest file; a failure before that leaves the previous
    snapshot current. The table assumes a single writer, and the number of ``buckets`` is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket_by: Sequence[str] = (),
        buckets: int = NUM_BUCKETS,
    ):
        self._spark = spark
        self._schema = schema
        self._bucket_by = list(bucket_by)
        self._rows = StoredPath(spark, path) / "rows"
        self._pointer = StoredPath(spark, path) / "_current.json"
        self._blank = {
            "buckets": buckets if bucket_by else 1,
            "slots": {},
            "filled": [],
            "batches": [],
        }

    def bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(0), *self._bucket_by), F.lit(self._current()["buckets"])
        ).cast("int")

    def buckets_of(self, df: DataFrame) -> set[int]:
        return {row[0] for row in df.select(self.bucket()).distinct().collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``buckets``. The result is empty before the first write."""
        manifest = self._current()
        selected_buckets = [
            bucket
            for bucket in manifest["filled"]
            if buckets is None or bucket in buckets
        ]
        if not selected_buckets:
            return create_small_df(self._spark, [], self._schema)
        paths = (
            f"{self._rows}/bucket={bucket}/slot={manifest['slots'][str(bucket)]}"
            for bucket in selected_buckets
        )
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def batches(self) -> list[str]:
        """Return the names of the batches included in the current snapshot."""
        return self._current()["batches"]

    def replace(
        self,
        df: DataFrame,
        buckets: Collection[int] | None = None,
        batches: Sequence[str] = (),
    ) -> None:
        """Overwrite the table, or only the given ``buckets``, with ``df`` and record ``batches`` in the same commit."""
        manifest = self._current()
        buckets = set(range(manifest["buckets"]) if buckets is None else buckets)
        next_slots = [
            (manifest["slots"].get(str(i), -1) + 1) % NUM_VERSION_SLOTS
            for i in range(manifest["buckets"])
        ]
        written_buckets = self._write(df, next_slots) if buckets else set()
        manifest["slots"] |= {
            str(bucket): next_slots[bucket] for bucket in written_buckets
        }
        manifest["filled"] = sorted(set(manifest["filled"]) - buckets | written_buckets)
        manifest["batches"] += batches
        self._pointer.write_text(json.dumps(manifest))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> set[int]:
        """Upsert ``df`` into the table on ``keys`` and return the affected buckets.

        The keys must include ``bucket_by``. ``df`` is evaluated only once, as a streaming micro-batch requires.
        """
        with scratch_tables() as store:
            df = store(df)
            affected_buckets = self.buckets_of(df)
            existing_df = self.read(affected_buckets).withColumn("_new", F.lit(False))
            combined_df = existing_df.unionByName(df.withColumn("_new", F.lit(True)))
            latest_df = combined_df.groupBy(*keys).agg(
                F.max_by(F.struct(*df.columns), "_new").alias("newest")
            )
            self.replace(latest_df.select("newest.*"), affected_buckets)
        return affected_buckets

    def _write(self, df: DataFrame, slots: list[int]) -> set[int]:
        """Write each non-empty bucket to its version slot and return the buckets written."""
        observation = Observation()
        output_df = df.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
        output_df = output_df.withColumn("slot", F.lit(slots)[F.col("bucket")])
        writer = get_overwrite_writer(
            output_df.observe(observation, F.collect_set("bucket").alias("buckets")),
            str(self._rows),
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket", "slot"
        ).parquet(str(self._rows))
        return set(observation.get["buckets"])

    def _current(self) -> dict:
        return json.loads(
            self._pointer.read_text()
            if self._pointer.exists()
            else json.dumps(self._blank)
        )
