"""Skew-resistant ordered window operations over groups of any size.

A window partitioned by group sorts each whole group in one task. This module first splits large groups into range
slices at the order column's quantiles over the *whole table*, so no (group, slice) is large even if one group dominates
the table. Windows run within slices, and only one summary row per slice is combined at the group level.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thresher.operators.skew import (
    compute_range_boundaries,
    find_hot_key_hashes,
    hash_key,
)
from thresher.sources.storage import materialize

SLICE_COLUMN = "_slice"


def with_range_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a slice ID that is non-decreasing in ``order_col`` (numeric, no null or NaN) within each group.

    One scan of ``like`` (default ``df``) finds the range boundaries and hot keys. Both become literals in the plan, so
    slice assignment is deterministic across task retries. Equal values share a slice; a small group is a single slice.
    """
    boundaries, key_boundaries = compute_range_boundaries(
        df if like is None else like, F.col(order_col), hash_key(group_cols)
    )
    is_hot_key = hash_key(group_cols).isin(list(find_hot_key_hashes(key_boundaries)))
    sliced = Bucketizer(
        splits=sorted({-math.inf, 0.0, math.inf, *boundaries}),
        inputCol=order_col,
        outputCol=SLICE_COLUMN,
    ).transform(df)
    return sliced.withColumn(
        SLICE_COLUMN, F.when(is_hot_key, F.col(SLICE_COLUMN).cast("int")).otherwise(0)
    )


def with_running_totals(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive running total ``{name}_through`` and group total ``{name}_total`` for each of ``sum_cols``.

    ``sliced`` must come from :func:`with_range_slices` on the first order column. An offset row holding the sums of the
    preceding slices is prepended to each slice, so the rows are shuffled once and no join is needed.
    """
    direction = F.desc if descending else F.asc
    group_window = Window.partitionBy(*group_cols, F.col("_carry")).orderBy(
        direction(SLICE_COLUMN)
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_rows = (
        sliced.groupBy(*group_cols, SLICE_COLUMN)
        .agg(
            F.max(F.lit(True)).alias("_carry"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .select(
            *group_cols,
            SLICE_COLUMN,
            "_carry",
            *(
                F.sum(name).over(unbounded_window).alias(f"{name}_total")
                for name in sum_cols
            ),
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        )
    )
    slice_window = (
        Window.partitionBy(*group_cols, SLICE_COLUMN)
        .orderBy(F.desc_nulls_last("_carry"), *map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_through": F.sum(name).over(slice_window) for name in sum_cols
    }
    group_totals = {
        f"{name}_total": F.first(f"{name}_total").over(slice_window)
        for name in sum_cols
    }
    combined = sliced.unionByName(offset_rows, allowMissingColumns=True).withColumns(
        running_totals | group_totals
    )
    return (
        combined.filter("_carry IS NULL")
        .select(*sliced.columns, *running_totals, *group_totals)
        .drop(SLICE_COLUMN)
    )


def with_shuffled_index(
    df: DataFrame, key_cols: Sequence[str], seed: int, name: str = "position"
) -> DataFrame:
    """Add a contiguous zero-based index in a pseudo-random order determined by the unique ``key_cols`` and ``seed``."""
    hashed = df.withColumns(
        {"_draw": F.xxhash64(F.lit(seed), *key_cols), "_one": F.lit(1)}
    )
    numbered = with_running_totals(
        with_range_slices(hashed, [], "_draw"), [], ["_draw", *key_cols], ["_one"]
    )
    return numbered.select(*df.columns, (F.col("_one_through") - 1).alias(name))


def pair_with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Pair each row with the previous row in its group, as the structs ``current`` and ``previous``.

    ``order_cols`` must be unique within a group. They may be of any type, so range partitions serve as the slices.
    These are materialized so that a retry cannot sample different boundaries.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    sliced = materialize(
        partitioned.select(
            *group_cols,
            F.spark_partition_id().alias(SLICE_COLUMN),
            F.struct("*").alias("current"),
        )
    )
    sort_key = F.struct(*(F.col("current")[name] for name in order_cols))
    within_slice_pairs = sliced.select(
        "current",
        F.lag("current").over(
            Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(sort_key)
        ),
    )
    cross_slice_pairs = (
        sliced.groupBy(*group_cols, SLICE_COLUMN)
        .agg(
            F.min_by("current", sort_key).alias("head"),
            F.max_by("current", sort_key).alias("tail"),
        )
        .select(
            "head",
            F.lag("tail").over(Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)),
        )
    )
    return (
        within_slice_pairs.union(cross_slice_pairs)
        .toDF("current", "previous")
        .filter("previous IS NOT NULL")
    )
