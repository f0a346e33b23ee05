"""Data profiling and quality checks to run on the observation tables before fitting any model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.functions.hashing import in_keyed_sample
from thresher.functions.values import column, level_of, number_of, quote_identifier
from thresher.operators.cells import (
    lookup_feature_name,
    fill_missing_features,
    level_cells,
    unpivot_numerical_features,
    ensure_parallelism,
)
from thresher.operators.dictionary import Features
from thresher.operators.labels import Label
from thresher.operators.ordered import with_running_totals, with_range_slices
from thresher.operators.prepare import union_splits
from thresher.operators.quantiles import with_decile_bins
from thresher.sources.storage import materialize

# 2**15 registers give a standard error of about 0.6%.
SKETCH_BITS = 15
# Sketches are merged in two stages: first across this many partitions, then per column.
SKETCHES_PER_MERGE = 64


def audit_cast_loss(
    splits: Mapping[str, DataFrame],
    features: Features,
    sentinels: Mapping[str, set[float]],
) -> DataFrame:
    """Count null, failed-cast, declared-sentinel and valid rows per split and numerical feature."""
    sentinel_values = F.lit(
        [sorted(sentinels.get(name, ())) for name in features.numerical]
    ).cast("array<array<double>>")
    value = F.col("value")
    is_sentinel = ~F.isnan(value) & F.array_contains(
        sentinel_values[F.col("feature_no")], value
    )
    outcomes = {
        "null_rows": value.isNull(),
        "lost_rows": F.isnan(value),
        "sentinel_rows": is_sentinel,
        "good_rows": ~F.isnan(value) & ~is_sentinel,
    }

    def count_cast_outcomes(df: DataFrame) -> DataFrame:
        """Count outcomes per feature and raw string that failed to cast, marking failed casts as NaN.

        Raw strings are prefixed so that other rows can use the empty string, which is faster to group on than null.
        """
        dtypes = dict(df.dtypes)
        failure_markers = {
            name: F.expr(f"IF({quote_identifier(name)} IS NULL, NULL, double('NaN'))")
            for name in dtypes
        }
        cast_values = [
            F.coalesce(number_of(df, name), failure_markers.get(name, F.lit(None)))
            for name in features.numerical
        ]
        raw_strings = [
            level_of(df, name) if dtypes.get(name) == "string" else F.lit(None)
            for name in features.numerical
        ]
        feature_arrays = ensure_parallelism(df).select(
            F.array(*raw_strings).cast("array<string>").alias("texts"),
            F.array(*cast_values).cast("array<double>").alias("numbers"),
        )
        return (
            feature_arrays.select(
                "texts", F.posexplode("numbers").alias("feature_no", "value")
            )
            .groupBy(
                "feature_no",
                F.expr(
                    "IF(isnan(value), coalesce('=' || texts[feature_no], ''), '') AS lost_text"
                ),
            )
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in outcomes.items()
                )
            )
        )

    most_common_failure = F.expr(
        "substr(min_by(lost_text, (-lost_rows, lost_text)) FILTER (WHERE lost_text <> ''), 2)"
    )
    audit = (
        union_splits(splits, count_cast_outcomes)
        .groupBy("split", "feature_no")
        .agg(
            *(F.sum(name).alias(name) for name in outcomes),
            most_common_failure.alias("commonest_lost"),
        )
    )
    return fill_missing_features(audit, features.numerical, list(splits)).fillna(0)


def profile_numerical_features(
    splits: Mapping[str, DataFrame], features: Features
) -> DataFrame:
    """Compute exact counts, range, mean, median, standard deviation and mode share per split and numerical feature."""
    unpivoted = {
        split: unpivot_numerical_features(ensure_parallelism(df), features)
        for split, df in splits.items()
    }
    counts = materialize(
        union_splits(
            unpivoted,
            lambda df: df.groupBy("feature_no", "value").agg(F.count("*").alias("n")),
        )
    )
    non_null_counts = counts.filter("value IS NOT NULL").withColumn(
        "amount", F.col("n") * F.col("value")
    )
    group_cols = ["split", "feature_no"]
    cumulative = with_running_totals(
        with_range_slices(non_null_counts, group_cols, "value"),
        group_cols,
        ["value"],
        ["n", "amount"],
    )
    null_counts = counts.filter("value IS NULL").withColumnRenamed("n", "nulls")
    sum_of_squares = (
        "IF(count(value) = 1, 0, sum(n * pow(value - amount_total / n_total, 2)))"
    )
    profile = (
        cumulative.unionByName(null_counts, allowMissingColumns=True)
        .groupBy("split", "feature_no")
        .agg(
            F.sum("n").alias("filled"),
            F.sum("nulls").alias("null_rows"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.expr("sum(amount) / sum(n) AS mean_value"),
            F.expr(
                "min(value) FILTER (WHERE 2 * n_through >= n_total) AS median_value"
            ),
            F.expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std_dev"),
            F.expr("max(n) / sum(n) AS top_share"),
        )
    )
    full_profile = fill_missing_features(profile, features.numerical, list(splits))
    return full_profile.fillna(0, ["filled", "null_rows", "distinct_values"])


def profile_categorical_levels(
    splits: Mapping[str, DataFrame], features: Features, label: Label
) -> DataFrame:
    """Compute the row count (``{split}_rows``) and positive rate (``{split}_rate``) per level, including null."""
    unpivoted = union_splits(
        splits, lambda df: level_cells(df, features, label.of(df).alias("label"))
    )
    profile = unpivoted.groupBy("feature_no", "level").agg(
        *(
            F.count_if(F.col("split") == split).alias(f"{split}_rows")
            for split in splits
        ),
        *(
            F.avg(F.when(F.col("split") == split, F.col("label"))).alias(
                f"{split}_rate"
            )
            for split in splits
        ),
    )
    return profile.select(
        lookup_feature_name(features.names).alias("feature"),
        F.isnull("level").alias("is_missing"),
        F.coalesce("level", F.lit("")).alias("level"),
        *profile.columns[2:],
    )


def compute_feature_drift(
    train: DataFrame, valid: DataFrame, features: Features
) -> DataFrame:
    """Compute each feature's population stability index (PSI) over training deciles or levels, with null as a bin."""
    splits = {"train": ensure_parallelism(train), "valid": ensure_parallelism(valid)}
    count_aggs = [
        F.count_if(F.col("split") == split).alias(f"{split}_rows") for split in splits
    ]
    value_counts = (
        union_splits(splits, lambda df: unpivot_numerical_features(df, features))
        .groupBy("feature_no", "value")
        .agg(*count_aggs)
    )
    level_counts = (
        union_splits(splits, lambda df: level_cells(df, features))
        .groupBy("feature_no", "level")
        .agg(*count_aggs)
    )
    decile_counts = (
        with_decile_bins(value_counts, "train_rows")
        .groupBy("feature_no", "bin")
        .sum("train_rows", "valid_rows")
    )
    bin_counts = level_counts.drop("level").union(decile_counts.drop("bin"))

    # With p = a / A and q = b / B, the totals cancel out of the logarithm, so one aggregation over the bins is enough.
    smoothed = bin_counts.selectExpr(
        "feature_no", "train_rows + 0.5D AS a", "valid_rows + 0.5D AS b"
    )
    drift = smoothed.groupBy("feature_no").agg(
        F.count("*").alias("bins"),
        F.expr(
            "greatest(sum(a * ln(a / b)) / sum(a) - sum(b * ln(a / b)) / sum(b), 0) * int(count(*) > 1) AS psi"
        ),
    )
    return fill_missing_features(drift, features.names).fillna(0)


def compute_sample_fidelity(
    df: DataFrame, features: Features, key_col: str, fraction: float, seed: int
) -> DataFrame:
    """Compare each numerical feature's mean in the keyed sample with its full-table mean, reporting a z-score."""
    flagged = ensure_parallelism(df).withColumn(
        "_sampled", in_keyed_sample(column(key_col), fraction, seed)
    )
    stats = (
        unpivot_numerical_features(flagged, features, "_sampled")
        .withColumn("drawn", F.when(F.col("_sampled"), F.col("value")))
        .groupBy("feature_no")
        .agg(
            F.count("value").alias("all_values"),
            F.count("drawn").alias("sample_values"),
            F.avg("value").alias("all_mean"),
            F.avg("drawn").alias("sample_mean"),
            F.expr("IF(min(value) < max(value), stddev_pop(value), NULL) AS spread"),
        )
        .withColumn(
            "z_score",
            F.expr(
                "try_divide((sample_mean - all_mean) * sqrt(sample_values), spread)"
            ),
        )
    )
    return fill_missing_features(stats.drop("spread"), features.numerical).fillna(
        0, ["all_values", "sample_values"]
    )


def compute_split_overlap(
    train: DataFrame, valid: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """For each key column, count distinct values per split and in both, and validation rows with a key in ``train``."""
    key_features = Features(categorical=tuple(key_cols))
    key_counts = (
        union_splits(
            {"train": train, "valid": valid}, lambda df: level_cells(df, key_features)
        )
        .filter("level IS NOT NULL")
        .groupBy("feature_no", "level")
        .agg(
            F.expr("count_if(split = 'train') AS in_train"),
            F.expr("count_if(split = 'valid') AS in_valid"),
        )
    )
    overlap = key_counts.groupBy("feature_no").agg(
        F.expr("count_if(in_train > 0) AS train_keys"),
        F.expr("count_if(in_valid > 0) AS valid_keys"),
        F.expr("count_if(in_train > 0 AND in_valid > 0) AS shared_keys"),
        F.sum("in_valid").alias("valid_rows"),
        F.expr("sum(in_valid) FILTER (WHERE in_train > 0) AS valid_rows_seen"),
    )
    return (
        fill_missing_features(overlap, key_cols)
        .fillna(0)
        .withColumnRenamed("feature", "key_column")
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""
    # Hash first so that one sketch type supports every data type, as well as empty strings, which it would skip.
    quoted_names = [quote_identifier(name) for name in df.columns]
    hashed = df.selectExpr(
        *(
            f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in quoted_names
        )
    )
    sketch_exprs = (
        f"(count({name}) AS filled, hll_sketch_agg({name}, {SKETCH_BITS}) AS sketch)"
        for name in quoted_names
    )
    salted = hashed.withColumn(
        "_salt", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    ).groupBy("_salt")
    partial_sketches = salted.agg(F.array(*map(F.expr, sketch_exprs)).alias("columns"))
    merged = (
        partial_sketches.select(F.posexplode("columns").alias("feature_no", "entry"))
        .groupBy("feature_no")
        .agg(
            F.sum("entry.filled").alias("filled"),
            F.hll_sketch_estimate(F.hll_union_agg("entry.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )
    return (
        fill_missing_features(merged, df.columns)
        .fillna(0)
        .withColumnRenamed("feature", "column_name")
    )
