"""Jobs that prepare the training and validation tables for modelling.

Each returns a report with a fixed schema. Given a new ``output`` folder, it also writes the full prepared tables there
as Parquet. To get those tables directly in Python, call the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.functions.values import column
from thresher.functions.variables import PROBE_VARIABLE
from thresher.operators import dictionary, labels, prepare
from thresher.operators.dictionary import Features
from thresher.operators.projects import commonly_kept
from thresher.operators.runs import elimination_outcomes
from thresher.operators.vectors import SlotLayout
from thresher.queries.folder import (
    LABEL,
    SUBSCRIBER_KEY,
    SUBSCRIBER_PROBE,
    TARGET,
    DataFolder,
)
from thresher.sources import reduced_tables
from thresher.sources.lists import write_feature_list
from thresher.sources.storage import overwrite_parquet, new_temp_path


def apply_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all rows of both splits, with numerical features cast to double and categorical features to string."""
    data = DataFolder(spark, data_dir)
    prepared = prepare.apply_dictionary(data.train, data.valid, data.dictionary, TARGET)
    _write_tables(output, train=prepared.train, valid=prepared.valid)
    if output:
        write_feature_list(spark, prepared.ignored, f"{output}/ignored_columns.csv")
    return _build_feature_rows(
        {"train": prepared.train, "valid": prepared.valid}, prepared.features
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as numerical, categorical or ignored, and report type mismatches between the splits."""
    data = DataFolder(spark, data_dir)
    return dictionary.get_column_roles(data.train, data.valid, data.dictionary, TARGET)


def encode_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the class balance of both splits, including invalid labels, using the encoding fitted on training data."""
    data = DataFolder(spark, data_dir)
    labelled = labels.encode_tables(data.train, data.valid, TARGET)
    _write_tables(output, train=labelled.train, valid=labelled.valid)
    return labelled.balance.withColumnRenamed("value", "churn_value")


def add_probe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all rows of both splits with the probe, a noise column that features must outrank."""
    data = DataFolder(spark, data_dir)
    probed = prepare.add_probe(
        data.train, data.valid, data.dictionary, SUBSCRIBER_PROBE
    )
    _write_tables(output, **probed._asdict())
    output_cols = [SUBSCRIBER_KEY, "extracted_at", TARGET, PROBE_VARIABLE]
    return prepare.union_splits(
        {"train": probed.train, "valid": probed.valid},
        lambda df: df.select(*output_cols),
    )


def assemble_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble feature vectors for both splits with a shared slot layout, and count the vectors populating each slot."""
    data = DataFolder(spark, data_dir)
    layout = SlotLayout(data.train, data.features, LABEL)
    assembled = {split: layout.assemble(df) for split, df in data.splits.items()}
    _write_tables(output, slots=layout.slots, **assembled)
    return layout.usage(assembled)


def write_reduced_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both splits with only the features kept by at least 75% of logged runs, and read them back."""
    data = DataFolder(spark, data_dir)
    outcomes = elimination_outcomes(data.run_log, data.run_settings)
    selected = data.features.only(commonly_kept(outcomes, data.features.names))
    output = output or new_temp_path(spark, "reduced-tables")
    return _build_feature_rows(
        reduced_tables.write_reduced_tables(
            data.splits, selected, [SUBSCRIBER_KEY, TARGET], output
        ),
        selected,
    )


def _write_tables(output: str | None, **tables: DataFrame) -> None:
    if output:
        for name, table in tables.items():
            overwrite_parquet(table, f"{output}/{name}")


def _build_feature_rows(splits: dict[str, DataFrame], features: Features) -> DataFrame:
    numbers = (
        F.array(*map(column, features.numerical)).cast("array<double>").alias("numbers")
    )
    levels = (
        F.array(*map(column, features.categorical))
        .cast("array<string>")
        .alias("levels")
    )
    return prepare.union_splits(
        splits,
        lambda df: df.select(
            df[SUBSCRIBER_KEY].cast("bigint"), TARGET, numbers, levels
        ),
    )
