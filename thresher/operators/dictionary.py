"""The feature dictionary, which defines the columns used as model features and their types.

A dictionary is a DataFrame with ``line_no``, ``feature``, ``used``, ``feature_type`` and ``missing``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from thresher.functions.variables import PROBE_VARIABLE
from thresher.operators.small import collect_metadata, create_small_df

NUMERICAL = "Numerical"
CATEGORICAL = "Categorical"

# The missing-value sentinel that a dictionary declares for the probe feature.
PROBE_SENTINEL = -987654321.0


@dataclass(frozen=True)
class Features:
    """Feature names grouped by type and sorted within each type."""

    numerical: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, numerical: Iterable[str] = (), categorical: Iterable[str] = ()
    ) -> "Features":
        """Build a deduplicated, sorted feature set. A name listed under both types is treated as numerical."""
        numerical = set(numerical)
        return cls(
            tuple(sorted(numerical)), tuple(sorted(set(categorical) - numerical))
        )

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, numerical first. A feature's index in this tuple is its ``feature_no``."""
        return self.numerical + self.categorical

    def only(self, names: Iterable[str]) -> "Features":
        names = set(names)
        return Features.of(names & set(self.numerical), names & set(self.categorical))

    def __or__(self, other: "Features") -> "Features":
        return Features.of(
            self.numerical + other.numerical, self.categorical + other.categorical
        )


def collect_enabled_entries(dictionary: DataFrame) -> list[Row]:
    """Collect the enabled entries that have a name and a known type, in line order and with lowercased names."""
    enabled = dictionary.filter(
        f"used AND feature <> '' AND feature_type IN ('{NUMERICAL}', '{CATEGORICAL}')"
    )
    entries = sorted(
        collect_metadata(enabled, "feature dictionary"), key=lambda entry: entry.line_no
    )
    return [
        Row(**entry.asDict() | {"feature": entry.feature.lower()}) for entry in entries
    ]


def get_enabled_features(
    dictionary: DataFrame, columns: Sequence[str], target: str
) -> Features:
    """Return the table columns that are enabled in the dictionary, excluding the target."""
    available = set(columns) - {target}
    entries = [
        entry
        for entry in collect_enabled_entries(dictionary)
        if entry.feature in available
    ]
    return Features.of(
        (entry.feature for entry in entries if entry.feature_type == NUMERICAL),
        (entry.feature for entry in entries if entry.feature_type == CATEGORICAL),
    )


def get_categorical_names(dictionary: DataFrame, target: str) -> tuple[str, ...]:
    """Return the names of all enabled categorical features, independent of any table's schema."""
    return get_enabled_features(
        dictionary,
        [entry.feature for entry in collect_enabled_entries(dictionary)],
        target,
    ).categorical


def get_declared_sentinels(dictionary: DataFrame) -> dict[str, set[float]]:
    """Return the missing-value sentinels declared by the enabled entries of each numerical feature."""
    sentinels: dict[str, set[float]] = {}
    for entry in collect_enabled_entries(dictionary):
        if entry.feature_type == NUMERICAL and entry.missing is not None:
            sentinels.setdefault(entry.feature, set()).add(entry.missing)
    return sentinels


def append_probe_entry(dictionary: DataFrame) -> DataFrame:
    """Return the dictionary with an entry appended that enables the probe feature."""
    probe_entry = dictionary.agg(
        (F.coalesce(F.max("line_no"), F.lit(0)) + 1).alias("line_no"),
        F.lit(PROBE_VARIABLE).alias("feature"),
        F.lit(True).alias("used"),
        F.lit(NUMERICAL).alias("feature_type"),
        F.lit(PROBE_SENTINEL).alias("missing"),
    )
    return dictionary.unionByName(probe_entry)


def with_entry_status(
    dictionary: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Lowercase each entry's name and add a ``status``: ``enabled``, or the first reason the entry is ignored."""
    name = F.col("feature")
    entry_type = F.col("feature_type")
    is_used = F.coalesce("used", F.lit(False))
    feature_window = Window.partitionBy("feature")

    def first_enabled_line(feature_type: str):
        return F.min(
            F.when(is_used & (entry_type == feature_type), F.col("line_no"))
        ).over(feature_window)

    status = (
        F.when(F.coalesce(name, F.lit("")) == "", "no_name")
        .when(~is_used, "disabled")
        .when(
            entry_type.isNull() | ~entry_type.isin(NUMERICAL, CATEGORICAL),
            "unknown_type",
        )
        .when(~name.isin(list(columns)), "no_such_column")
        .when(name == target, "target")
        .when(
            (entry_type == CATEGORICAL) & first_enabled_line(NUMERICAL).isNotNull(),
            "overridden",
        )
        .when(
            F.col("line_no")
            > F.coalesce(
                first_enabled_line(NUMERICAL), first_enabled_line(CATEGORICAL)
            ),
            "repeated",
        )
        .otherwise("enabled")
    )
    return dictionary.withColumn("feature", F.lower(name)).withColumn("status", status)


def get_column_roles(
    train: DataFrame, valid: DataFrame, dictionary: DataFrame, target: str
) -> DataFrame:
    """Return each column of either table with its role, whether the dictionary lists it, and its data type in each."""
    train_types = dict(train.dtypes)
    valid_types = dict(valid.dtypes)
    columns = create_small_df(
        train.sparkSession,
        (
            {
                "column_name": name,
                "train_type": train_types.get(name),
                "valid_type": valid_types.get(name),
            }
            for name in train_types | valid_types
        ),
        "column_name string, train_type string, valid_type string",
    )
    entries = (
        with_entry_status(dictionary, train.columns, target)
        .groupBy(F.col("feature").alias("column_name"))
        .agg(
            F.expr(
                "max(lower(feature_type)) FILTER (WHERE status = 'enabled') AS role"
            ),
            F.count("*").alias("lines"),
        )
    )
    return columns.join(entries, "column_name", "left").select(
        "column_name",
        F.coalesce("role", F.lit("ignored")).alias("role"),
        F.col("lines").isNotNull().alias("listed"),
        "train_type",
        "valid_type",
        F.col("train_type").eqNullSafe(F.col("valid_type")).alias("same_type"),
    )
