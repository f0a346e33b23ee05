"""Univariate feature screening: model-free measures of association between each feature and the label."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from thresher.functions.hashing import portable_hash
from thresher.functions.values import column
from thresher.functions.variables import PROBE_VARIABLE
from thresher.operators.cells import (
    fill_missing_features,
    level_cells,
    unpivot_numerical_features,
    ensure_parallelism,
    rank_features,
)
from thresher.operators.dictionary import Features
from thresher.operators.labels import Label
from thresher.operators.lookup import LookupTable
from thresher.operators.metrics import (
    CLASS_COUNT_COLUMNS,
    compute_auc_from_counts,
    count_classes,
    sum_class_counts,
    merge_score_ranges,
    with_auc,
    with_tied_wins,
)
from thresher.operators.ordered import with_running_totals, with_range_slices
from thresher.operators.quantiles import with_decile_bins
from thresher.operators.skew import estimate_task_count
from thresher.operators.small import create_small_df
from thresher.sources.delimited import FileHeaders
from thresher.sources.storage import materialize

# Groups with at most this many rows are ranked in a single task; larger groups are split into range slices.
SMALL_GROUP_ROWS = 500


def select_labelled_rows(df: DataFrame, label: Label) -> DataFrame:
    """Select the rows of either class, adding the label as ``_label`` to avoid a name collision with a feature."""
    return ensure_parallelism(label.rows(df)).withColumn("_label", label.of(df))


def count_classes_by_value(
    labelled_df: DataFrame, features: Features, by: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts per numerical feature and value from the output of :func:`select_labelled_rows`."""
    return count_classes(
        unpivot_numerical_features(
            labelled_df, features, *by, F.col("_label").alias("label")
        ),
        [*by, "feature_no", "value"],
    )


def count_classes_by_level(labelled_df: DataFrame, features: Features) -> DataFrame:
    """Compute class counts per categorical feature and level from the output of :func:`select_labelled_rows`."""
    return count_classes(
        level_cells(labelled_df, features, F.col("_label").alias("label")),
        ["feature_no", "level"],
    )


def rank_by_univariate_auc(
    df: DataFrame, features: Features, label: Label
) -> DataFrame:
    """Rank the numerical features by univariate ROC AUC, ignoring direction. Nulls sort first."""
    counts = materialize(
        count_classes_by_value(select_labelled_rows(df, label), features)
    )
    non_null_counts = (
        counts.filter("value IS NOT NULL")
        .groupBy("feature_no")
        .agg(F.expr("sum(positives + negatives) AS filled"))
    )
    sliced = with_range_slices(
        counts.fillna(-math.inf, "value"), ["feature_no"], "value"
    )
    aucs = compute_auc_from_counts(sliced, ["feature_no"], "value")
    scores = fill_missing_features(
        aucs.join(non_null_counts, "feature_no", "left"), features.numerical
    ).selectExpr(
        "feature",
        "coalesce(filled, 0) AS filled",
        "auc",
        "greatest(auc, 1 - auc) AS strength",
    )
    return rank_features(scores, "strength")


def compute_within_group_auc(
    df: DataFrame, features: Features, label: Label, group_col: str
) -> DataFrame:
    """Compute each numerical feature's ROC AUC within ``group_col``, both pooled and as an unweighted mean of groups.

    Single-class groups are filtered out first. Small groups are then shuffled once, before unpivoting, and ranked
    within their partition. Large groups are aggregated to counts per value and ranked in range slices. In both cases
    the task count scales with rows times features.
    """
    labelled_df = select_labelled_rows(
        df.filter(column(group_col).isNotNull()), label
    ).withColumn("_group", column(group_col))
    class_counts = count_classes(
        labelled_df.select("_group", F.col("_label").alias("label")), ["_group"]
    )
    two_class_groups = class_counts.filter(
        "positives > 0 AND negatives > 0"
    ).selectExpr("_group", "positives + negatives AS _rows")
    group_lookup = LookupTable(two_class_groups, ["_group"])
    is_small = F.col("_rows") <= SMALL_GROUP_ROWS
    row_counts = dict(group_lookup.table.groupBy(is_small).sum("_rows").collect())
    small_tasks, large_tasks = (
        estimate_task_count(
            df.sparkSession, row_counts.get(small, 0) * len(features.numerical)
        )
        for small in (True, False)
    )
    labelled_df = group_lookup.attach(labelled_df)
    by = ["_group", "feature_no"]

    def count_non_null_values(subset_df: DataFrame) -> DataFrame:
        return count_classes_by_value(subset_df, features, ["_group"]).filter(
            "value IS NOT NULL"
        )

    small_counts = count_non_null_values(
        labelled_df.filter(is_small).repartition(small_tasks, "_group")
    )
    large_counts = materialize(
        count_non_null_values(labelled_df.filter(~is_small).repartition(large_tasks))
    )
    group_aucs = with_auc(
        merge_score_ranges(with_tied_wins(small_counts), by, "value")
    ).unionByName(
        compute_auc_from_counts(
            with_range_slices(large_counts, by, "value"), by, "value"
        )
    )
    summary = (
        group_aucs.filter("auc IS NOT NULL")
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("groups"),
            F.expr("sum(CAST(positives AS DECIMAL(17)) * negatives) AS pairs"),
            F.expr("sum(wins) / sum(double(positives) * negatives) AS pooled_auc"),
            F.avg("auc").alias("mean_auc"),
        )
    )
    result = fill_missing_features(summary, features.numerical).fillna(
        0, ["groups", "pairs"]
    )
    # A pair count that overflows bigint is reported as null; the AUCs are unaffected.
    return result.withColumn("pairs", F.col("pairs").try_cast("bigint"))


def rank_by_mutual_information(
    df: DataFrame, features: Features, label: Label
) -> DataFrame:
    """Rank all features by the mutual information, in nats, between the label and their deciles or levels."""
    labelled_df = select_labelled_rows(df, label)
    binned = with_decile_bins(
        count_classes_by_value(labelled_df, features).withColumn(
            "n", F.expr("positives + negatives")
        ),
        "n",
    )
    decile_counts = (
        binned.groupBy("feature_no", "bin").agg(*sum_class_counts()).drop("bin")
    )
    bin_counts = decile_counts.unionByName(
        count_classes_by_level(labelled_df, features).drop("level")
    )

    def build_entropy_expr(pos: str, neg: str) -> str:
        """Build the SQL for label entropy times row count. Terms are coalesced because ln(0) is null in Spark."""
        return " + ".join(
            f"coalesce(-{count} * ln({count} / ({pos} + {neg})), 0)"
            for count in (pos, neg)
        )

    gain_expr = f"{build_entropy_expr('sum(positives)', 'sum(negatives)')} - sum({build_entropy_expr(*CLASS_COUNT_COLUMNS)})"
    mutual_info = bin_counts.groupBy("feature_no").agg(
        F.count("*").alias("bins"),
        F.expr(
            f"IF(count(*) > 1, greatest(({gain_expr}) / sum(positives + negatives), 0), 0) AS information"
        ),
    )
    return rank_features(
        fill_missing_features(mutual_info, features.names).fillna(0), "information"
    )


def compute_best_split_gains(
    df: DataFrame, features: Features, label: Label
) -> DataFrame:
    """Return one row per feature with the Gini ``gain`` of its best single split.

    Numerical features are split between any two adjacent values, with nulls sorted first. Categorical features are
    split one-vs-rest, with null treated as a level.
    """
    labelled_df = select_labelled_rows(df, label)
    # Levels are unordered, so use their hash as the value to distribute them across range slices.
    level_hash = F.xxhash64("level").cast("double").alias("value")
    level_counts = count_classes_by_level(labelled_df, features).select(
        "feature_no", level_hash, *CLASS_COUNT_COLUMNS
    )
    counts = materialize(
        count_classes_by_value(labelled_df, features)
        .fillna(-math.inf, "value")
        .unionByName(level_counts)
    )
    is_numerical = f"feature_no < {len(features.numerical)}"
    sliced = with_range_slices(counts, ["feature_no"], "value")
    splits = with_running_totals(
        sliced, ["feature_no"], ["value"], CLASS_COUNT_COLUMNS
    ).selectExpr(
        "feature_no",
        f"IF({is_numerical}, positives_through, positives) AS left_positives",
        f"IF({is_numerical}, positives_through + negatives_through, positives + negatives) AS left_rows",
        "positives_total AS all_positives",
        "positives_total + negatives_total AS all_rows",
    )
    # Gini impurity decrease = 2 * left weight * right weight * (difference in positive rate)^2.
    rate_diff = "left_positives / left_rows - try_divide(all_positives - left_positives, all_rows - left_rows)"
    gain = F.expr(
        f"max(2 * (left_rows / all_rows) * (1 - left_rows / all_rows) * pow({rate_diff}, 2)) AS gain"
    )
    return fill_missing_features(
        splits.groupBy("feature_no").agg(gain), features.names
    ).fillna(0)


def screen_splits_against_probe(
    df: DataFrame, features: Features, label: Label, key: str
) -> DataFrame:
    """Run a model-free probe test: check whether each feature's best split gain exceeds that of a hash of ``key``."""
    probe_df = df.withColumn(PROBE_VARIABLE, portable_hash(column(key), "probe"))
    gains = dict(
        compute_best_split_gains(
            probe_df, features | Features.of([PROBE_VARIABLE]), label
        ).collect()
    )
    records = (
        {
            "feature": name,
            "gain": gain,
            "beats_probe": round(gain, 12) > round(gains[PROBE_VARIABLE], 12),
        }
        for name, gain in gains.items()
    )
    return create_small_df(
        df.sparkSession, records, "feature string, gain double, beats_probe boolean"
    )


def detect_target_leakage(df: DataFrame, label: Label, limit: float = 0.5) -> DataFrame:
    """Report the fraction of label impurity removed by each column's best split, flagging those above ``limit``.

    Numeric columns are split by value and all others by level, so a column that is only populated once the outcome is
    known is detected through its nulls.
    """
    fields = [field for field in df.schema if field.name != label.target]
    numeric_cols = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    # Splitting on the label itself removes all impurity, so its gain equals the total impurity.
    features = Features.of([*numeric_cols, "_label"], [field.name for field in fields])
    gains = dict(compute_best_split_gains(df, features, label).collect())
    impurity = gains.pop("_label")
    records = (
        {
            "column_name": name,
            "explained": gain / impurity if impurity else None,
            "leaks": gain > limit * impurity,
        }
        for name, gain in gains.items()
    )
    return create_small_df(
        df.sparkSession, records, "column_name string, explained double, leaks boolean"
    )


def detect_row_order_leakage(lines: DataFrame, target: str) -> DataFrame:
    """Compute the ROC AUC of line number against label per input file, flagging those over three sigma from 0.5."""
    headers = FileHeaders(lines, [target])
    line_counts = (
        headers.split(lines)
        .select("file_name", "line_no", F.trim(headers.field(target)).alias("label"))
        .selectExpr(
            "file_name",
            "line_no",
            "bigint(label <=> '1') AS positives",
            "bigint(label <=> '0') AS negatives",
        )
    )
    file_placeholders = headers.files.selectExpr(
        "file_name", "header_no AS line_no", "0L AS positives", "0L AS negatives"
    )
    sliced = with_range_slices(
        line_counts.union(file_placeholders), ["file_name"], "line_no", like=lines
    )
    aucs = compute_auc_from_counts(sliced, ["file_name"], "line_no")
    sigma = "sqrt(try_divide(positives + negatives + 1, 12D * positives * negatives))"
    leaks_expr = f"(abs(auc - 0.5D) > 3 * {sigma}) IS TRUE AS leaks"
    return aucs.selectExpr(
        "file_name", *CLASS_COUNT_COLUMNS, "auc AS order_auc", leaks_expr
    )
