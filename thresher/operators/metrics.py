"""Exact ranking metrics for any number of models at once.

The operators take *scored rows*: the ``group_cols`` that identify a model, a ``label`` of 0 or 1 and a ``score``. Rows
are aggregated per distinct score before sorting, and sorting happens within range slices, so neither tied scores nor a
model that holds most of the rows causes skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thresher.functions.values import column, finite_or_null
from thresher.operators.lookup import LookupTable
from thresher.operators.ordered import (
    SLICE_COLUMN,
    with_running_totals,
    with_range_slices,
)
from thresher.sources.storage import materialize

CLASS_COUNT_COLUMNS = ("positives", "negatives")
# For a row of compute_threshold_counts(): the number of the model's rows with a strictly higher score.
ROWS_ABOVE_EXPR = "(positives_through + negatives_through - positives - negatives)"


def select_scored_rows(
    df: DataFrame, label_col: str, score_col: str = "score"
) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a finite score, exposed as the columns ``label`` and ``score``."""
    standardized = df.withColumns(
        {
            "label": column(label_col),
            "score": finite_or_null(column(score_col).cast("double")),
        }
    )
    return standardized.filter("label IN (0, 1) AND score IS NOT NULL")


def count_classes(
    df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group, along with any ``extra_aggs``."""
    count_aggs = F.expr("count_if(label = 1) AS positives"), F.expr(
        "count_if(label = 0) AS negatives"
    )
    return df.groupBy(*group_cols).agg(*count_aggs, *extra_aggs)


def sum_class_counts() -> list[Column]:
    """Return aggregate expressions that sum the output of :func:`count_classes`."""
    return [F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS]


def count_classes_by_score(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count classes per model and distinct score, and assign the counts to range slices."""
    return with_range_slices(
        count_classes(scored, [*group_cols, "score"]), group_cols, "score", like=scored
    )


def merge_score_ranges(
    score_ranges: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Merge consecutive score ranges, each with its class counts and ``wins`` (the Mann-Whitney U statistic).

    Each positive also adds one win for every negative in a lower range.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_range_wins = F.col("positives").cast("double") * F.coalesce(
        F.sum("negatives").over(preceding_window), F.lit(0)
    )
    merged = score_ranges.withColumn("wins", F.col("wins") + cross_range_wins)
    return merged.groupBy(*group_cols).agg(
        *sum_class_counts(), F.sum("wins").alias("wins"), *extra_aggs
    )


def with_tied_wins(counts: DataFrame) -> DataFrame:
    """Add the ``wins`` within each distinct score, where every tied positive-negative pair counts as half."""
    return counts.withColumn("wins", F.expr("double(positives) * negatives / 2"))


def with_auc(totals: DataFrame) -> DataFrame:
    """Add ``auc``: ``wins`` divided by the number of positive-negative pairs, or null if a class is absent."""
    return totals.withColumn(
        "auc", F.expr("try_divide(wins, double(positives) * negatives)")
    )


def compute_auc_from_counts(
    sliced_counts: DataFrame, group_cols: Sequence[str], order_col: str = "score"
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``wins`` and ``auc`` per group from sliced per-value class counts."""
    slice_totals = merge_score_ranges(
        with_tied_wins(sliced_counts), [*group_cols, SLICE_COLUMN], order_col
    )
    return with_auc(merge_score_ranges(slice_totals, group_cols, SLICE_COLUMN))


def compute_roc_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC: the share of positive-negative pairs where the positive scores higher, counting ties as half."""
    return compute_auc_from_counts(
        count_classes_by_score(scored, group_cols), group_cols
    ).drop("wins")


def compute_threshold_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count classes at each distinct score, at or above it (``_through``) and for the whole model (``_total``)."""
    return with_running_totals(
        count_classes_by_score(scored, group_cols),
        group_cols,
        ["score"],
        CLASS_COUNT_COLUMNS,
        descending=True,
    )


def integrate_curves(
    threshold_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ROC AUC and PR AUC by the trapezoidal rule from rows in the :func:`compute_threshold_counts` schema."""
    precision = "positives_through / (positives_through + negatives_through)"
    previous_precision = f"try_divide(positives_through - positives, {ROWS_ABOVE_EXPR})"
    totals = threshold_counts.groupBy(*group_cols).agg(
        F.expr("sum(negatives * (positives_through - positives / 2)) AS wins"),
        F.expr(
            f"sum(positives * ({precision} + coalesce({previous_precision}, {precision})) / 2) AS precision_sum"
        ),
        *sum_class_counts(),
    )
    return with_auc(totals).select(
        *group_cols,
        *CLASS_COUNT_COLUMNS,
        "auc",
        F.expr("try_divide(precision_sum, positives) AS prauc"),
    )


def compute_auc_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact areas under the ROC curve (``auc``) and the precision-recall curve (``prauc``)."""
    return integrate_curves(compute_threshold_counts(scored, group_cols), group_cols)


def compute_pr_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact area under the precision-recall curve and the ``base_rate`` a random classifier would reach."""
    base_rate = F.expr("positives / (positives + negatives) AS base_rate")
    return compute_auc_metrics(scored, group_cols).select(
        *group_cols, "positives", base_rate, "prauc"
    )


def compute_curve_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute all ROC and precision-recall curve points; ``best_f1`` flags the highest threshold that maximizes F1."""
    f1 = F.expr(
        "2 * positives_through / (positives_through + negatives_through + positives_total)"
    )
    points = materialize(
        compute_threshold_counts(scored, group_cols).drop(*CLASS_COUNT_COLUMNS)
    )
    best_thresholds = points.groupBy(*group_cols).agg(
        F.max_by("score", F.struct(f1, "score")).alias("best_threshold")
    )
    return (
        LookupTable(best_thresholds, group_cols)
        .attach(points)
        .selectExpr(
            *group_cols,
            "score AS threshold",
            "positives_through AS true_positives",
            "negatives_through AS false_positives",
            "try_divide(positives_through, positives_total) AS recall",
            "try_divide(negatives_through, negatives_total) AS false_positive_rate",
            "positives_through / (positives_through + negatives_through) AS precision",
            "score = best_threshold AS best_f1",
        )
    )


def compute_lift_by_decile(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, positives, lift and cumulative gain per score decile. Tied scores share a decile."""
    deciles = (
        compute_threshold_counts(scored, group_cols)
        .groupBy(
            *group_cols,
            F.expr(
                f"int(1 + 10 * {ROWS_ABOVE_EXPR} DIV (positives_total + negatives_total)) AS decile"
            ),
        )
        .agg(
            F.expr("sum(positives + negatives) AS row_count"),
            F.sum("positives").alias("positives"),
        )
    )
    model_window = Window.partitionBy(*group_cols)
    total_positives = F.sum("positives").over(model_window)
    base_rate = total_positives / F.sum("row_count").over(model_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(F.col("positives") / F.col("row_count"), base_rate),
            "captured": F.try_divide(
                F.sum("positives").over(model_window.orderBy("decile")), total_positives
            ),
        }
    )


def compute_auc_by_group(
    scored: DataFrame,
    group_cols: Sequence[str],
    memberships: DataFrame,
    join_keys: Sequence[str],
    segment_col: str,
) -> DataFrame:
    """Compute each model's ROC AUC within every segment that has both classes.

    ``memberships`` maps ``join_keys`` to ``segment_col``. Duplicate keys are resolved to their highest segment value,
    so the join never fans out the scored rows.
    """
    segment_lookup = (
        memberships.filter(column(segment_col).isNotNull())
        .groupBy(*join_keys)
        .agg(F.max(column(segment_col)).alias(segment_col))
    )
    segment_keys = [*group_cols, segment_col]
    counts = materialize(
        count_classes(
            LookupTable(segment_lookup, join_keys).attach(scored),
            [*segment_keys, "score"],
        )
    )
    segment_auc = compute_auc_from_counts(
        with_range_slices(counts, segment_keys, "score"), segment_keys
    )
    return segment_auc.filter("auc IS NOT NULL").drop("wins")
