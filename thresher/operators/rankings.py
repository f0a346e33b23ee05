"""Map feature rankings from external tools back to table columns.

A ranking has ``line_no`` (lowest is best) and ``feature``: a column name, or an encoded name such as
``onehot__tariff=basic`` that contains the name of a categorical feature. Features are deduplicated before any window
function runs, so a window partition holds at most one row per feature regardless of the ranking's length.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thresher.operators.dictionary import CATEGORICAL, collect_enabled_entries
from thresher.operators.small import collect_metadata

log = logging.getLogger(__name__)


def resolve_ranking(
    ranking: DataFrame, dictionary: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Resolve each lower-cased ``ranked_name`` to a ``feature``, recording the match type in ``resolution``.

    If a name contains several categorical feature names, the last one in the dictionary is used. ``longest_match``
    also reports the longest one, which is usually the intended feature.
    """
    reversed_names = [
        entry.feature
        for entry in reversed(collect_enabled_entries(dictionary))
        if entry.feature_type == CATEGORICAL
    ]
    categoricals = F.lit(list(dict.fromkeys(reversed_names))).cast("array<string>")
    name = F.col("ranked_name")
    matches = F.col("matches")
    is_column = name.isin([column for column in columns if column != target])
    substring_matches = F.filter(
        categoricals, lambda categorical: name.contains(categorical)
    )
    longest_match = F.reduce(
        matches,
        F.get(matches, 0),
        lambda acc, match: F.when(F.length(match) > F.length(acc), match).otherwise(
            acc
        ),
    )
    return (
        ranking.withColumn("ranked_name", F.lower("feature"))
        .withColumn(
            "matches", F.when(is_column, F.array(name)).otherwise(substring_matches)
        )
        .select(
            *(column for column in ranking.columns if column != "feature"),
            name,
            F.get(matches, 0).alias("feature"),
            longest_match.alias("longest_match"),
            F.when(is_column, "column")
            .when(F.size(matches) == 1, "level")
            .when(F.size(matches) > 1, "ambiguous")
            .otherwise("unmatched")
            .alias("resolution"),
        )
    )


def dedupe_ranking(resolved: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate the features of each ranking and assign a 1-based ``rank`` in order of first appearance."""
    return (
        resolved.groupBy(*by, "feature")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count("feature").alias("mentions"),
        )
        .filter("mentions > 0")
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*by).orderBy("first_line_no")),
        )
        .select(*by, "feature", "rank", "first_line_no", "mentions")
    )


def build_ranking_prefixes(
    resolved: DataFrame, by: Sequence[str], column_count: int
) -> DataFrame:
    """Return one row per forward-curve step of each ranking, with the added feature and the cumulative feature list."""
    window = (
        Window.partitionBy(*by)
        .orderBy("first_line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return dedupe_ranking(resolved, by).select(
        *by,
        F.col("rank").alias("step"),
        F.col("feature").alias("new_var_used"),
        F.collect_list("feature").over(window).alias("vars_used"),
        F.col("rank").alias("number_vars_used"),
        (column_count - F.col("rank")).alias("number_vars_removed"),
    )


def collect_ranked_features(
    ranking: DataFrame, dictionary: DataFrame, columns: Sequence[str], target: str
) -> list[str]:
    """Collect the distinct features of a single ranking, best first. Unmatched names are logged and skipped."""
    resolved = resolve_ranking(
        ranking.filter("feature IS NOT NULL"), dictionary, columns, target
    )
    rows = sorted(
        collect_metadata(resolved, "feature ranking"), key=lambda row: row.line_no
    )
    unmatched = sorted({row.ranked_name for row in rows if row.feature is None})
    if unmatched:
        log.warning("Skipping ranked names that match no column: %s", unmatched)
    return list(dict.fromkeys(row.feature for row in rows if row.feature is not None))
