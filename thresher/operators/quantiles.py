"""Equal-frequency binning of numerical features: exact deciles, exact bin edges and single-pass approximate edges."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.operators.cells import ensure_parallelism
from thresher.operators.dictionary import Features
from thresher.operators.ordered import with_running_totals, with_range_slices
from thresher.operators.prepare import to_numerical_array
from thresher.sources.storage import materialize

# Spark falls back to sort-based aggregation at 128 groups per task, so wider tables put several features in one group.
SKETCH_GROUPS = 100


def with_decile_bins(value_counts: DataFrame, weight_col: str) -> DataFrame:
    """Add a decile ``bin`` to counts per ``feature_no`` and ``value``: the number of decile edges below the value.

    Edge k (1 to 9) is the ceil(k * n / 10)-th smallest of the n values counted by ``weight_col``. It is below a value
    if and only if at least k * n / 10 counted values are, so the bin is derived from a running count without looking
    up the edges. Null values get a null bin.
    """
    counts = materialize(value_counts)
    sliced = with_range_slices(
        counts.filter("value IS NOT NULL"), ["feature_no"], "value"
    )
    decile_expr = f"10 * ({weight_col}_through - {weight_col}) DIV greatest({weight_col}_total, 1)"
    binned = with_running_totals(sliced, ["feature_no"], ["value"], [weight_col])
    binned = binned.select(
        *counts.columns, F.expr(f"int(least({decile_expr}, 9)) AS bin")
    )
    return binned.unionByName(counts.filter("value IS NULL"), allowMissingColumns=True)


def exact_edges(
    cells: DataFrame, bins: int, weight_col: str | None = None
) -> DataFrame:
    """Compute exact bin ``edges`` for each ``feature_no`` with a non-null ``value``.

    The edges are the distinct ceil(k * n / bins)-th smallest values. Unlike sketch-based edges, they do not depend on
    row order or partitioning. Rows are weighted by ``weight_col`` if given, and otherwise count once.
    """
    count = F.sum(weight_col) if weight_col else F.count("*")
    counts = materialize(
        cells.filter("value IS NOT NULL")
        .groupBy("feature_no", "value")
        .agg(count.alias("n"))
    )
    ranked = with_running_totals(
        with_range_slices(counts, ["feature_no"], "value"),
        ["feature_no"],
        ["value"],
        ["n"],
    )
    edges = ranked.filter(
        f"least({bins} * n_through DIV n_total, {bins - 1}) > {bins} * (n_through - n) DIV n_total"
    )
    return edges.groupBy("feature_no").agg(
        F.sort_array(F.collect_list("value")).alias("edges")
    )


def approx_bin_edges(
    df: DataFrame, features: Features, bins: int, accuracy: int = 1000
) -> DataFrame:
    """Compute ``bins`` - 1 approximate equal-frequency ``edges`` and the non-null count ``filled`` per numerical feature.

    Every edge is an observed value with a rank error of at most ``filled`` / ``accuracy``. All-null features are
    omitted.
    """
    num_features = len(features.numerical)
    group_size = max(1, math.ceil(num_features / SKETCH_GROUPS))
    group_starts = F.lit(list(range(0, num_features, group_size))).cast("array<int>")
    groups = ensure_parallelism(df).select(
        to_numerical_array(df, features.numerical).alias("numbers")
    )
    value_cols = [f"value_{offset}" for offset in range(group_size)]
    groups = groups.select(
        "numbers", F.explode(group_starts).alias("start")
    ).selectExpr(
        "start",
        *(
            f"get(numbers, start + {offset}) AS {name}"
            for offset, name in enumerate(value_cols)
        ),
    )
    probabilities = ", ".join(f"{k / bins!r}D" for k in range(1, bins))
    sketches = [
        F.expr(
            f"(count({name}) AS filled, percentile_approx({name}, array({probabilities}), {accuracy}) AS edges)"
        )
        for name in value_cols
    ]
    return (
        groups.groupBy("start")
        .agg(F.array(*sketches).alias("sketches"))
        .select("start", F.posexplode("sketches").alias("offset", "sketch"))
        .selectExpr("start + offset AS feature_no", "sketch.*")
        .filter("filled > 0")
    )
