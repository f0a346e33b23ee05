"""Assemble training and validation data into ``label`` and a sparse ``features`` vector for any MLlib estimator.

A numerical feature has one slot; missing values are omitted from the vector and zeros are stored explicitly. A
categorical feature is one-hot encoded, with one slot per training level and one more for nulls and unseen levels. The
layout is stored as a table, so cardinality is unbounded: levels that fit in memory are shipped in the task closure, and
those of high-cardinality features are looked up with a join.
"""

import itertools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from thresher.functions.batches import to_feature_matrix
from thresher.functions.values import level_of
from thresher.operators.cells import lookup_feature_name, level_cells
from thresher.operators.dictionary import Features
from thresher.operators.labels import Label
from thresher.operators.lookup import LookupTable
from thresher.operators.ordered import with_shuffled_index
from thresher.operators.prepare import to_numerical_array, union_splits
from thresher.operators.small import create_small_df
from thresher.sources.storage import materialize

VECTOR_SCHEMA = StructType(
    [StructField("label", DoubleType()), StructField("features", VectorUDT())]
)
LEVEL_BYTES_IN_MEMORY = 8 * 2**20


class SlotLayout:
    """Vector layout fitted on labelled training rows: one slot per feature at ``feature_no``, then one per level."""

    def __init__(self, train: DataFrame, features: Features, label: Label):
        self._features, self._label = features, label
        levels = materialize(
            level_cells(label.rows(train), features)
            .where("level IS NOT NULL")
            .distinct()
        )
        level_stats = levels.groupBy("feature_no").agg(
            F.count("*").alias("levels"),
            F.sum(F.octet_length("level") + 16).alias("bytes"),
        )
        sizes = sorted(
            level_stats.collect(), key=lambda size: (size.bytes, size.feature_no)
        )
        cumulative_bytes = itertools.accumulate(size.bytes for size in sizes)
        self._wide = [
            size.feature_no
            for size, total in zip(sizes, cumulative_bytes)
            if total > LEVEL_BYTES_IN_MEMORY
        ]
        self.size = len(features.names) + sum(size.levels for size in sizes)

        is_wide = F.col("feature_no").isin(self._wide)
        narrow_levels = (
            levels.where(~is_wide)
            .toArrow()
            .sort_by([("feature_no", "ascending"), ("level", "ascending")])
        )
        first_wide_slot = len(features.names) + len(narrow_levels)
        self._narrow = narrow_levels.append_column(
            "slot", pa.array(range(len(features.names), first_wide_slot), pa.int32())
        )
        self._level_slots = train.sparkSession.createDataFrame(self._narrow)
        if self._wide:
            indexed = with_shuffled_index(
                levels.where(is_wide), ["feature_no", "level"], seed=0, name="slot"
            )
            wide_levels = indexed.withColumn(
                "slot", (F.col("slot") + first_wide_slot).cast("int")
            )
            self._wide_levels = LookupTable(wide_levels, ["feature_no", "level"])
            self._level_slots = self._level_slots.union(self._wide_levels.table)

    @property
    def slots(self) -> DataFrame:
        """One row per slot, with its ``feature``, ``kind`` (number, level or other) and ``level``."""
        names = self._features.names
        num_numerical = len(self._features.numerical)
        feature_slots = (
            {
                "feature": name,
                "kind": "number" if slot < num_numerical else "other",
                "level": "",
                "slot": slot,
            }
            for slot, name in enumerate(names)
        )
        level_slots = self._level_slots.select(
            lookup_feature_name(names), F.lit("level"), "level", "slot"
        )
        schema = "feature string, kind string, level string, slot int"
        return create_small_df(level_slots.sparkSession, feature_slots, schema).union(
            level_slots
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Convert the labelled rows of ``df`` to ``label`` and ``features`` columns."""
        categoricals = dict(
            enumerate(self._features.categorical, len(self._features.numerical))
        )
        input_df = self._label.rows(df).select(
            self._label.of(df).cast("double").alias("label"),
            to_numerical_array(df, self._features.numerical).alias("numbers"),
            *(
                level_of(df, name).alias(f"x{idx}")
                for idx, name in categoricals.items()
            ),
        )
        for idx in self._wide:
            keyed = input_df.withColumns(
                {"feature_no": F.lit(idx), "level": F.col(f"x{idx}")}
            )
            with_slot = self._wide_levels.attach(keyed, "left").withColumn(
                f"x{idx}", F.col("slot")
            )
            input_df = with_slot.select(*input_df.columns)

        size = self.size
        slot_lookups = {
            idx: self._narrow.filter(pc.field("feature_no") == idx)
            for idx in categoricals
            if idx not in self._wide
        }
        return input_df.mapInArrow(
            lambda batches: (
                _build_sparse_vectors(batch, slot_lookups, size) for batch in batches
            ),
            VECTOR_SCHEMA,
        )

    def usage(self, assembled: Mapping[str, DataFrame]) -> DataFrame:
        """Return each slot with the number of vectors that populate it in each named table (``{name}_rows``)."""
        active_slots = F.explode(F.unwrap_udt("features")["indices"]).alias("slot")
        counts = (
            union_splits(assembled, lambda df: df.select(active_slots))
            .groupBy("slot")
            .agg(
                *(
                    F.count_if(F.col("split") == name).alias(f"{name}_rows")
                    for name in assembled
                )
            )
        )
        slots = self.slots
        return (
            slots.join(counts, "slot", "left")
            .fillna(0)
            .select(*slots.columns, *counts.columns[1:])
        )


def _build_sparse_vectors(
    batch: pa.RecordBatch, slot_lookups: Mapping[int, pa.Table], size: int
) -> pa.RecordBatch:
    """Convert a batch to the serialized form of MLlib's sparse vector, which no SQL function can build.

    A categorical column holds levels if the feature is in ``slot_lookups``, and already resolved slots otherwise.
    """
    num_rows = batch.num_rows
    numeric_values = to_feature_matrix(batch["numbers"]).T
    slots = np.empty((num_rows, batch.num_columns - 2), np.int32)
    for i, values in enumerate(batch.columns[2:]):
        feature_no = numeric_values.shape[1] + i
        if feature_no in slot_lookups:
            values = slot_lookups[feature_no]["slot"].take(
                pc.index_in(values, slot_lookups[feature_no]["level"].combine_chunks())
            )
        slots[:, i] = values.fill_null(feature_no)

    indices = np.hstack([np.indices(numeric_values.shape, np.int32)[1], np.sort(slots)])
    values = np.hstack([numeric_values, np.ones(slots.shape)])
    is_present = ~np.isnan(values)
    offsets = pa.array(np.r_[0, is_present.sum(axis=1).cumsum()], pa.int32())
    list_arrays = (
        pa.ListArray.from_arrays(offsets, array[is_present])
        for array in (indices, values)
    )
    vectors = pa.StructArray.from_arrays(
        [np.zeros(num_rows), np.full(num_rows, size), *list_arrays],
        VectorUDT.sqlType().names,
    )
    return pa.record_batch([batch["label"], vectors], VECTOR_SCHEMA.names).cast(
        to_arrow_schema(VECTOR_SCHEMA)
    )
