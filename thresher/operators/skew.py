"""Task sizing, range boundaries and hot key detection for balanced partitioning, using one scan and no shuffle."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Use several ranges per task so that hash partitioning distributes them evenly.
RANGES_PER_TASK = 4
MAX_RANGES = 8192
# Grouping and sorting this many narrow rows needs a few hundred megabytes per task.
ROWS_PER_TASK = 1_000_000


def get_task_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed to group or sort ``rows`` rows at ``ROWS_PER_TASK`` each, with at least one per core.

    Spark sizes tasks by input bytes, which is a poor estimate when rows are exploded after the shuffle.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def compute_range_boundaries(df: DataFrame, *numbers: Column) -> list[list[float]]:
    """For each column in ``numbers``, compute approximate quantiles that give equal-sized ranges, several per task."""
    num_ranges = min(RANGES_PER_TASK * get_task_count(df.sparkSession), MAX_RANGES)
    aliased_df = df.select(*(col.alias(f"x{i}") for i, col in enumerate(numbers)))
    return aliased_df.approxQuantile(
        aliased_df.columns,
        [k / num_ranges for k in range(1, num_ranges)],
        0.25 / num_ranges,
    )


def hash_key(keys: Sequence[Column | str]) -> Column:
    """Hash the key columns. With no key columns, every row gets the same hash."""
    return F.hash(F.lit(0), *keys)


def find_hot_key_hashes(boundaries: Sequence[float]) -> dict[int, int]:
    """Return the key hashes that span more than one range, each with the number of boundaries it covers.

    ``boundaries`` is the result of :func:`compute_range_boundaries` on a :func:`hash_key` column. Any other key holds
    at most about two ranges' worth of rows, and there are fewer hot keys than ranges.
    """
    return {
        int(boundary): count
        for boundary, count in Counter(boundaries).items()
        if count > 1
    }
