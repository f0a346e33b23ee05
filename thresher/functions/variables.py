"""Column expressions for variable names and ranked importance lists.

A *variable* is what a model splits on: a numerical feature, or one level of a categorical, written ``feature.level``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thresher.functions.values import finite_or_null, array_or_empty

PROBE_VARIABLE = "random_variable"


def feature_of(variable: Column) -> Column:
    """Extract the feature name, which is the text before the first dot."""
    return F.substring_index(variable, ".", 1)


def extract_level(variable: Column) -> Column:
    """Extract the categorical level after the first dot, or return null if there is no dot."""
    return F.get(F.split(variable, r"\.", 2), 1)


def filter_named_entries(varimp: Column) -> Column:
    """Drop entries with a null variable name from an importance list."""
    return F.filter(array_or_empty(varimp), lambda entry: entry["variable"].isNotNull())


def sanitize_importance(importance: Column) -> Column:
    """Replace null, negative and non-finite importances with 0."""
    return F.greatest(finite_or_null(importance), F.lit(0.0))


def probe_rank(variables: Column) -> Column:
    """Return the 1-based position of the probe's first occurrence in a ranked list, or null if it is absent."""
    return F.nullif(F.array_position(variables, PROBE_VARIABLE), F.lit(0)).cast("int")


def variables_after_probe(variables: Column) -> Column:
    """Return the variables ranked below the probe, or an empty array if the probe is absent."""
    return array_or_empty(
        F.slice(variables, probe_rank(variables) + 1, F.size(variables))
    )


def candidate_features(variables: Column) -> Column:
    """Return the distinct features with at least one variable ranked below the probe."""
    return F.array_distinct(F.transform(variables_after_probe(variables), feature_of))


def sorted_distinct_names(names: Column | str) -> Column:
    """Deduplicate and sort an array of names, dropping nulls."""
    return F.sort_array(
        F.array_except(array_or_empty(names), F.array(F.lit(None).cast("string")))
    )
