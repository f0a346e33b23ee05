"""Helpers for unpivoting wide tables to long format, with one row per cell.

In long format, a single aggregation handles any number of features with one scan and a constant-size query plan.
Features are identified by their index in ``Features.names`` and mapped back to names at the end.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.functions.batches import rebatch, to_feature_matrix
from thresher.operators.dictionary import Features
from thresher.operators.prepare import to_categorical_array, to_numerical_array
from thresher.operators.small import create_small_df

# Spark's default bounds on file split size, and the table size below which parallelism gives no speedup.
MIN_SPLIT_BYTES = 4 * 2**20
MAX_SPLIT_BYTES = 128 * 2**20
SMALL_TABLE_BYTES = 2**18
# Approximate number of cells that a task counts per batch.
COUNTED_CELLS = 2**20


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table with too few file splits or row groups to use all cores. Large tables are never shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if not SMALL_TABLE_BYTES < size_bytes < cores * MAX_SPLIT_BYTES:
        return df
    if (
        size_bytes > cores * MIN_SPLIT_BYTES / 2
        and df.select(F.spark_partition_id()).distinct().count() > cores / 2
    ):
        return df
    return df.repartition(cores)


def unpivot_numerical_features(
    df: DataFrame, features: Features, *carried: Column | str
) -> DataFrame:
    """Unpivot the numerical features into ``feature_no`` and ``value``, keeping the ``carried`` columns."""
    return df.select(
        *carried,
        F.posexplode(to_numerical_array(df, features.numerical)).alias(
            "feature_no", "value"
        ),
    )


def number_counts(df: DataFrame, features: Features, group: str) -> DataFrame:
    """Return the non-null values of :func:`unpivot_numerical_features`, pre-aggregated to a count ``n`` per batch.

    ``group`` must be an integer column without nulls. For features with many repeated values, this partial aggregation
    leaves Spark far fewer rows to sum than one per cell.
    """
    batch_size = max(1, COUNTED_CELLS // max(1, len(features.numerical)))

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, batch_size):
            group_ids = batch[group].to_numpy()
            matrix = to_feature_matrix(batch["numbers"])
            for group_id in np.unique(group_ids).tolist():
                feature_indices, values, counts = _count_distinct_values(
                    matrix.compress(group_ids == group_id, axis=1)
                )
                columns = {"feature_no": feature_indices, "value": values, "n": counts}
                yield pa.record_batch(
                    {group: np.full(len(feature_indices), group_id)} | columns
                )

    vectors = df.select(
        group, to_numerical_array(df, features.numerical).alias("numbers")
    )
    return vectors.mapInArrow(
        count_values, f"{group} long, feature_no long, value double, n long"
    )


def level_cells(df: DataFrame, features: Features, *carried: Column | str) -> DataFrame:
    """Unpivot the categorical features into ``feature_no`` and ``level``, keeping the ``carried`` columns."""
    unpivoted = df.select(
        *carried,
        F.posexplode(to_categorical_array(df, features.categorical)).alias(
            "feature_no", "level"
        ),
    )
    return unpivoted.withColumn(
        "feature_no", F.col("feature_no") + len(features.numerical)
    )


def lookup_feature_name(names: Sequence[str], number: str = "feature_no") -> Column:
    """Look up the feature name at the index given by the column ``number``."""
    return F.lit(list(names)).cast("array<string>")[F.col(number)]


def fill_missing_features(
    results: DataFrame, names: Sequence[str], splits: Sequence[str] = ()
) -> DataFrame:
    """Replace ``feature_no`` with the feature name, and add a row of nulls for each feature missing from ``results``.

    ``results`` has at most one row per ``feature_no``, or per ``split`` and ``feature_no``, so it is safe to broadcast.
    """
    join_keys = ["split", "feature_no"] if splits else ["feature_no"]
    expected = create_small_df(
        results.sparkSession,
        (
            {"split": split, "feature_no": index, "feature": name}
            for split in splits or [""]
            for index, name in enumerate(names)
        ),
        "split string, feature_no int, feature string",
    )
    return (
        expected.select(*join_keys, "feature")
        .join(F.broadcast(results), join_keys, "left")
        .drop("feature_no")
    )


def rank_features(scores: DataFrame, score: str) -> DataFrame:
    """Add ``rank`` by descending ``score``, given one row per feature with non-negative scores.

    Scores are compared to nine decimal places, and ties are broken by feature name.
    """
    rows = sorted(
        scores.collect(), key=lambda row: (-round(row[score] or 0, 9), row.feature)
    )
    ranked = (row.asDict() | {"rank": rank} for rank, row in enumerate(rows, start=1))
    return create_small_df(
        scores.sparkSession, ranked, f"{scores.schema.toDDL()}, rank int"
    )


def _count_distinct_values(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, value and count of each distinct non-NaN value in each row of the matrix."""
    sorted_values = np.sort(matrix)
    is_first = ~np.isnan(sorted_values)
    is_last = ~np.isnan(sorted_values)
    is_boundary = sorted_values[:, 1:] != sorted_values[:, :-1]
    is_first[:, 1:] &= is_boundary
    is_last[:, :-1] &= is_boundary
    run_starts = np.flatnonzero(is_first)
    return (
        run_starts // sorted_values.shape[1],
        sorted_values.take(run_starts),
        np.flatnonzero(is_last) - run_starts + 1,
    )
