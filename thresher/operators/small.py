"""Helpers for small tables whose size scales with the number of features or models, never with the row count."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_METADATA_ROWS = 200_000


def collect_metadata(df: DataFrame, description: str) -> list[Row]:
    """Collect a manually maintained metadata table to the driver, raising if it exceeds ``MAX_METADATA_ROWS``."""
    rows = df.take(MAX_METADATA_ROWS + 1)
    if len(rows) > MAX_METADATA_ROWS:
        raise ValueError(
            f"The {description} has more than {MAX_METADATA_ROWS:,} effective lines"
        )
    return rows


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from ``records``, ignoring keys that are not in ``schema``."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )
