"""Row-level preparation of the observation tables, without shuffling them."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.functions.hashing import uniform_hash
from thresher.functions.values import column, level_of, number_of
from thresher.functions.variables import PROBE_VARIABLE
from thresher.operators.dictionary import (
    Features,
    get_enabled_features,
    append_probe_entry,
)
from thresher.settings import ProbeSettings


class PreparedTables(NamedTuple):
    train: DataFrame
    valid: DataFrame
    features: Features
    ignored: list[str]


class ProbedTables(NamedTuple):
    train: DataFrame
    valid: DataFrame
    dictionary: DataFrame


def lowercase_names(names: Sequence[str]) -> list[str]:
    """Lowercase column names, raising ``ValueError`` if that produces duplicates."""
    lowercased = [name.lower() for name in names]
    duplicates = sorted(
        name for name, count in Counter(lowercased).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"Column names collide once lower-cased: {duplicates}")
    return lowercased


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns using :func:`lowercase_names`."""
    names = lowercase_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def cast_features(df: DataFrame, features: Features) -> DataFrame:
    """Cast numerical features to finite doubles and categorical ones to strings; add missing features as null."""
    numerical_casts = {name: number_of(df, name) for name in features.numerical}
    return df.withColumns(
        numerical_casts | {name: level_of(df, name) for name in features.categorical}
    )


def apply_dictionary(
    train: DataFrame, valid: DataFrame, dictionary: DataFrame, target: str
) -> PreparedTables:
    """Lowercase column names and cast the dictionary's features in both splits; other columns pass through."""
    train, valid = normalize_columns(train), normalize_columns(valid)
    features = get_enabled_features(dictionary, train.columns, target.lower())
    ignored = [name for name in train.columns if name not in features.names]
    return PreparedTables(
        cast_features(train, features),
        cast_features(valid, features),
        features,
        ignored,
    )


def to_numerical_array(df: DataFrame, names: Sequence[str]) -> Column:
    """Combine the named columns into an array of finite doubles."""
    return F.array(*(number_of(df, name) for name in names)).cast("array<double>")


def to_categorical_array(df: DataFrame, names: Sequence[str]) -> Column:
    """Combine the named columns into an array of strings."""
    return F.array(*(level_of(df, name) for name in names)).cast("array<string>")


def union_splits(
    splits: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Transform each split to a common schema and union them, with the split name in a leading ``split`` column."""
    transformed = (
        transform(df).select(F.lit(name).alias("split"), "*")
        for name, df in splits.items()
    )
    return reduce(DataFrame.unionByName, transformed)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table, with the table name in ``source``."""
    return union_splits(
        tables, lambda df: df.agg(F.count("*").alias("row_count"))
    ).withColumnRenamed("split", "source")


def with_probe(
    df: DataFrame, probe: ProbeSettings, output_col: str = PROBE_VARIABLE
) -> DataFrame:
    """Add the probe, a high-cardinality numerical noise column."""
    if output_col in df.columns:
        raise ValueError(f"The table already has a column named '{output_col}'")
    if probe.row_number:
        probe_value = F.monotonically_increasing_id().cast("double")
    elif probe.key:
        probe_value = uniform_hash(
            [column(key_col).cast("string") for key_col in probe.key],
            f"probe:{probe.seed}",
        )
    else:
        # Spark adds the partition index to the seed, so shift it to keep adjacent seeds from overlapping.
        probe_value = F.rand(probe.seed << 32)
    return df.withColumn(output_col, probe_value)


def add_probe(
    train: DataFrame, valid: DataFrame, dictionary: DataFrame, probe: ProbeSettings
) -> ProbedTables:
    """Add the probe column to both splits and enable it in a copy of the dictionary."""
    return ProbedTables(
        with_probe(train, probe),
        with_probe(valid, probe),
        append_probe_entry(dictionary),
    )
