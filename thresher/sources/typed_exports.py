"""Stores raw exports that have no declared schema, using the column types inferred for each file.

Schemas differ between files, but one Spark job per file would not scale to a million files. All files therefore share
one Parquet table, with a ``name:type`` column for each distinct pair of column name and type. The ``present`` array
flags which of those columns exist in a row's source file.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.functions.values import column, parse_text
from thresher.operators.lookup import LookupTable
from thresher.operators.small import collect_metadata
from thresher.sources.delimited import INFERRED_TYPES, FileHeaders, infer_schemas
from thresher.sources.storage import materialize, overwrite_parquet

log = logging.getLogger(__name__)


class TypedExports:
    """Reads and writes the ``rows`` and ``row_counts`` tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def write(self, lines_df: DataFrame, keep_text: Collection[str] = ()) -> None:
        """Infer each file's schema from all of its lines and write the typed rows, overwriting any previous output.

        Columns in ``keep_text`` stay strings, which preserves codes such as ``007``. If a file has duplicate column
        names, the first occurrence is kept.
        """
        is_text_column = F.col("column_name").isin(list(keep_text))
        fields_df = materialize(
            infer_schemas(lines_df)
            .withColumn(
                "type",
                F.when(is_text_column, "string").otherwise(F.col("inferred_type")),
            )
            .groupBy("file_name", "column_name")
            .agg(
                (F.min("field_no") - 1).alias("place"),
                F.min_by("type", "field_no").alias("type"),
            )
        )
        column_types = sorted(
            collect_metadata(
                fields_df.select("column_name", "type").distinct(), "list of columns"
            )
        )
        column_names = [f"{name}:{data_type}" for name, data_type in column_types]
        position_map = F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws(":", "column_name", "type"), "place"))
        )
        positions = F.transform(
            F.lit(column_names).cast("array<string>"), lambda name: F.col("own")[name]
        )
        positions_df = (
            fields_df.groupBy("file_name")
            .agg(position_map.alias("own"))
            .select("file_name", positions.alias("places"))
        )

        split_df = LookupTable(positions_df, ["file_name"]).attach(
            FileHeaders(lines_df).split(lines_df)
        )
        typed_columns = (
            parse_text(f"nullif(get(fields, places[{i}]), '')", data_type).alias(
                column_names[i]
            )
            for i, (_, data_type) in enumerate(column_types)
        )
        present_flags = F.transform(
            "places", lambda position: position.isNotNull()
        ).alias("present")
        typed_df = overwrite_parquet(
            split_df.select("file_name", present_flags, *typed_columns),
            f"{self._path}/rows",
        )

        counts_df = typed_df.select("file_name", F.lit(1).alias("n")).union(
            fields_df.select("file_name", F.lit(0))
        )
        overwrite_parquet(
            counts_df.groupBy("file_name").agg(F.sum("n").alias("row_count")),
            f"{self._path}/row_counts",
        )
        log.info(
            "Saved the typed rows; each file's row count is in %s/row_counts",
            self._path,
        )

    def read_file(self, file_name: str) -> DataFrame:
        """Return one file's rows with that file's column names and types."""
        df = self._rows().filter(F.col("file_name") == file_name)
        (present_flags,) = df.select("present").first() or [[]]
        file_columns = [
            name
            for name, is_present in zip(df.columns[2:], present_flags)
            if is_present
        ]
        return df.select(
            *(column(name).alias(name.rpartition(":")[0]) for name in file_columns)
        )

    def read_by_type(self) -> DataFrame:
        """Return all rows with one array per data type, holding the source file's columns of that type in name order."""
        df, array_columns = self._rows(), []
        for data_type in INFERRED_TYPES:
            names_by_index = {
                i: name
                for i, name in enumerate(df.columns[2:])
                if name.endswith(f":{data_type}")
            }
            cells = [
                F.struct(F.col("present")[i], column(name).alias("value"))
                for i, name in names_by_index.items()
            ]
            cells = F.array(*cells).cast(
                f"array<struct<present: boolean, value: {data_type}>>"
            )
            array_columns.append(
                F.filter(cells, lambda cell: cell["present"])["value"].alias(
                    f"{data_type}s"
                )
            )
        return df.select("file_name", *array_columns)

    def _rows(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/rows")
