"""Pearson correlations between all numerical features, using pairwise-complete observations.

Each task reduces its partition to one set of moments per pair with a few matrix products, and Spark merges the partial
results. Using one ``corr`` aggregate per pair would take half a million expressions for a thousand features.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thresher.functions.batches import to_feature_matrix
from thresher.operators.cells import lookup_feature_name
from thresher.operators.labels import Label
from thresher.operators.prepare import to_numerical_array
from thresher.operators.small import create_small_df

MOMENT_COLUMNS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")

# A centered sum of squares below this fraction of the raw sum has lost precision to cancellation and is recomputed.
CANCELLATION_TOLERANCE = 1e-4


def compute_correlations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``both_filled`` and ``correlation`` for each pair of columns, where ``feature_a`` is first in ``names``.

    The correlation is null if either column is constant over the rows where both are non-null.
    """
    vectors = df.select(to_numerical_array(df, names).alias("numbers"))
    partial_moments = vectors.mapInArrow(
        _compute_partition_moments,
        ", ".join(["a long", "b long", *(f"{m} double" for m in MOMENT_COLUMNS)]),
    )

    pair_window = Window.partitionBy("a", "b")
    mean_offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.try_divide(
            F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }

    def centered_norm_sql(side: str) -> str:
        means = f"IF(n > 0, mean_{side}, NULL)"
        has_variance = f"max(squares_{side}) > 0 OR min({means}) < max({means})"
        return f"IF({has_variance}, sqrt(sum(squares_{side} + n * offset_{side} * offset_{side})), NULL)"

    merged = (
        partial_moments.withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(
            F.expr("bigint(sum(n)) AS both_filled"),
            F.expr(
                f"try_divide(sum(products + n * offset_a * offset_b), {centered_norm_sql('a')} * {centered_norm_sql('b')}) AS r"
            ),
        )
    )
    all_pairs = (
        df.sparkSession.range(1, max(len(names), 1))
        .select(F.col("id").alias("b"))
        .withColumn("a", F.explode(F.sequence(F.lit(0), F.col("b") - 1)))
    )
    return all_pairs.join(merged, ["a", "b"], "left").select(
        lookup_feature_name(names, "a").alias("feature_a"),
        lookup_feature_name(names, "b").alias("feature_b"),
        F.coalesce("both_filled", F.lit(0)).alias("both_filled"),
        F.expr("IF(abs(r) > 1, sign(r), r) AS correlation"),
    )


def prune_correlated(
    df: DataFrame, names: Sequence[str], label: Label, threshold: float = 0.9
) -> DataFrame:
    """Greedily select features in descending order of absolute correlation with the label.

    A feature is dropped if its absolute correlation with an already selected feature is at least ``threshold``.
    """
    labeled_df = label.rows(df).withColumn(label.target, label.of(df))
    pairs = compute_correlations(labeled_df, [*names, label.target]).withColumn(
        "similarity", F.abs("correlation")
    )
    relevant_pairs = pairs.filter(
        (F.col("feature_b") == label.target) | (F.round("similarity", 9) >= threshold)
    )
    similarity = {
        frozenset((row.feature_a, row.feature_b)): row.similarity
        for row in relevant_pairs.collect()
    }
    relevance = {
        name: similarity[frozenset((name, label.target))] or 0.0 for name in names
    }

    selected: list[str] = []
    results = []
    for rank, name in enumerate(
        sorted(names, key=lambda name: (-round(relevance[name], 9), name)), start=1
    ):
        replaced_by = next(
            (other for other in selected if frozenset((name, other)) in similarity),
            None,
        )
        if replaced_by is None:
            selected.append(name)
        results.append(
            {
                "feature": name,
                "rank": rank,
                "relevance": relevance[name],
                "kept": replaced_by is None,
                "replaced_by": replaced_by,
                "similarity": similarity.get(frozenset((name, replaced_by))),
            }
        )
    schema = "feature string, rank int, relevance double, kept boolean, replaced_by string, similarity double"
    return create_small_df(df.sparkSession, results, schema)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = None
    for batch in batches:
        values = to_feature_matrix(batch["numbers"])
        if len(values) > 1:
            moments = (
                _compute_moments(values)
                if moments is None
                else _merge_moments(moments, _compute_moments(values))
            )
    if moments is not None:
        a, b = np.triu_indices(moments.shape[1], 1)
        yield pa.record_batch(
            [a, b, *moments[:, a, b]], names=["a", "b", *MOMENT_COLUMNS]
        )


def _compute_moments(values: np.ndarray) -> np.ndarray:
    """Compute the ``MOMENT_COLUMNS`` for every pair of rows in ``values``, treating NaN as missing."""
    is_present = ~np.isnan(values)
    # Center on the median because, unlike the mean, it is robust to sentinel values such as -987654321.
    center = np.array(
        [
            np.median(row[mask]) if mask.any() else 0.0
            for row, mask in zip(values, is_present)
        ]
    )[:, None]
    centered = np.where(is_present, values - center, 0.0)
    weights = is_present.astype(float)
    n = weights @ weights.T
    sums = centered @ weights.T
    raw_squares = centered**2 @ weights.T
    means = sums / np.maximum(n, 1)
    squares = raw_squares - sums * means
    products = centered @ centered.T - sums * means.T
    moments = np.array(
        [n, means + center, (means + center).T, squares, squares.T, products]
    )

    is_imprecise = squares < CANCELLATION_TOLERANCE * raw_squares
    for a, b in np.argwhere(np.triu(is_imprecise | is_imprecise.T, 1)):
        pair_values = values[[a, b]][:, is_present[a] & is_present[b]]
        shifted = pair_values - pair_values[:, :1]
        x, y = shifted - shifted.mean(axis=1, keepdims=True)
        moments[1:, a, b] = (
            *(pair_values[:, 0] + shifted.mean(axis=1)),
            x @ x,
            y @ y,
            x @ y,
        )
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    merged = left + right
    right_weight = right[0] / np.maximum(merged[0], 1)
    deltas = right[1:3] - left[1:3]
    merged[1:3] = np.where(left[0] > 0, left[1:3] + deltas * right_weight, right[1:3])
    merged[3:] += left[0] * right_weight * deltas[[0, 1, 0]] * deltas[[0, 1, 1]]
    return merged
