"""Binary label encoding of the target column, applied consistently across splits."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.functions.values import DECIMAL_PATTERN, column, level_of, number_of
from thresher.operators.prepare import union_splits


@dataclass(frozen=True)
class Label:
    """A target column and its two classes. Numeric classes match by value, so 1 also matches the string ``1.0``."""

    target: str
    negative: float | str = 0
    positive: float | str = 1

    def of(self, df: DataFrame) -> Column:
        """Return a column that is 1 for the positive class, 0 for the negative class and null otherwise."""
        if self.target not in df.columns:
            raise ValueError(f"The table has no target column '{self.target}'")
        value = (level_of if isinstance(self.positive, str) else number_of)(
            df, self.target
        )
        return F.when(value == self.positive, 1).when(value == self.negative, 0)

    def rows(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that belong to either class."""
        return df.filter(self.of(df).isNotNull())


class LabelledTables(NamedTuple):
    train: DataFrame
    valid: DataFrame
    balance: DataFrame


def infer_label(train: DataFrame, target: str) -> Label | None:
    """Infer the label from the training data, or return None unless the target has exactly two distinct values.

    The larger value is the positive class. Choosing by value rather than by frequency keeps the classes from swapping
    between samples.
    """
    distinct_rows = (
        train.select(level_of(train, target).alias("value"))
        .filter("value IS NOT NULL")
        .distinct()
        .take(3)
    )
    classes = [row.value for row in distinct_rows]
    if all(re.fullmatch(DECIMAL_PATTERN, value.strip(" ")) for value in classes):
        classes = [float(value) for value in classes]
    return (
        Label(target, *sorted(classes))
        if len(set(classes)) == len(classes) == 2
        else None
    )


def encode_label(
    df: DataFrame, label: Label | None, output_col: str = "label"
) -> DataFrame:
    """Encode the label as 0.0 or 1.0 in ``output_col`` and drop unlabelled rows."""
    return df.withColumn(output_col, _encode_label_column(df, label)).filter(
        column(output_col).isNotNull()
    )


def encode_tables(train: DataFrame, valid: DataFrame, target: str) -> LabelledTables:
    """Encode both splits with the label inferred from ``train`` and compute their class balance.

    Unless ``train`` has exactly two classes, no row gets a label and both encoded splits are empty.
    """
    label = infer_label(train, target)
    splits = {"train": train, "valid": valid}
    return LabelledTables(
        *(encode_label(df, label) for df in splits.values()),
        compute_label_balance(splits, target, label),
    )


def compute_label_balance(
    splits: Mapping[str, DataFrame], target: str, label: Label | None
) -> DataFrame:
    """Return the encoded label, row count and share of rows for each target value in each split."""

    def select_target_values(df: DataFrame) -> DataFrame:
        target_value = F.coalesce(level_of(df, target), F.lit("null"))
        return df.select(
            target_value.alias("value"), _encode_label_column(df, label).alias("label")
        )

    counts = (
        union_splits(splits, select_target_values)
        .groupBy("split", "value", "label")
        .agg(F.count("*").alias("row_count"))
    )
    split_totals = counts.groupBy("split").agg(F.sum("row_count").alias("split_rows"))
    return counts.join(F.broadcast(split_totals), "split").select(
        *counts.columns,
        (F.col("row_count") / F.col("split_rows")).alias("share"),
        F.lit(label is not None).alias("two_classes"),
    )


def _encode_label_column(df: DataFrame, label: Label | None) -> Column:
    return (label.of(df) if label else F.lit(None)).cast("double")
