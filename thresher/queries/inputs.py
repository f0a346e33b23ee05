"""Jobs that read, count and sample the input data for feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.operators import prepare
from thresher.operators.dictionary import get_categorical_names, with_entry_status
from thresher.queries.folder import (
    ACCOUNT_KEY,
    EXTRACT_TYPES,
    SUBSCRIBER_KEY,
    TARGET,
    DataFolder,
)
from thresher.sources import delimited, lists, samples
from thresher.sources.storage import new_temp_path
from thresher.sources.typed_exports import TypedExports


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw extracts into one typed table, matching columns by each file's header."""
    return delimited.read_delimited(
        DataFolder(spark, data_dir).lines("extract_lines"), EXTRACT_TYPES
    )


def infer_extract_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each raw extract separately, to show type drift and column name collisions."""
    return delimited.infer_schemas(DataFolder(spark, data_dir).lines("extract_lines"))


def read_inferred_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw extracts with types inferred per file, keeping categoricals as strings, and read them back."""
    data = DataFolder(spark, data_dir)
    exports = TypedExports(spark, output or new_temp_path(spark, "typed-exports"))
    exports.write(
        data.lines("extract_lines"),
        keep_text=get_categorical_names(data.dictionary, TARGET),
    )
    return exports.read_by_type()


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how raw extract headers map to lowercase column names, including any collisions."""
    return delimited.summarize_header_spellings(
        DataFolder(spark, data_dir).lines("extract_lines")
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both splits and each raw extract, and the lines with too few or too many fields."""
    data = DataFolder(spark, data_dir)
    table_counts = prepare.row_counts(
        {"churn_train": data.train, "churn_valid": data.valid}
    )
    file_counts = delimited.count_lines(data.lines("extract_lines")).withColumnRenamed(
        "file_name", "source"
    )
    table_counts = table_counts.withColumns(
        {name: F.lit(0).cast("bigint") for name in ("short_rows", "long_rows")}
    )
    return prepare.union_splits(
        {"table": table_counts, "file": file_counts}
    ).withColumnRenamed("split", "kind")


def read_dictionary(
    spark: SparkSession, data_dir: str, dictionary_file: str | None = None
) -> DataFrame:
    """Report whether each entry of the dictionary, or of a draft in ``dictionary_file``, applies and if not, why."""
    data = DataFolder(spark, data_dir)
    dictionary = (
        lists.read_dictionary(spark, dictionary_file)
        if dictionary_file
        else data.dictionary
    )
    return with_entry_status(dictionary, data.train.columns, TARGET)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% Bernoulli sample of the training table, with all columns."""
    return samples.sample_rows(DataFolder(spark, data_dir).train)


def write_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Write a 10% sample of both splits, sampled by row or by ``key``, and read it back."""
    output = output or new_temp_path(spark, "sample")
    splits = DataFolder(spark, data_dir).splits
    sampled_splits = {
        split: samples.write_sample(df, f"{output}/{split}", key=key)
        for split, df in splits.items()
    }
    output_cols = [
        SUBSCRIBER_KEY,
        ACCOUNT_KEY,
        "extracted_at",
        "total_billed",
        "agent_note",
        TARGET,
    ]
    return prepare.union_splits(sampled_splits, lambda df: df.select(*output_cols))


def write_keyed_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 10% sample of both splits, sampled deterministically by subscriber ID, and read it back."""
    return write_sample(spark, data_dir, output, key=SUBSCRIBER_KEY)
