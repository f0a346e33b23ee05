"""Read and write delimited text files with headers.

Tables whose files all share one header use Spark's CSV reader. Raw exports, where each file has its own header, are
loaded as a DataFrame of lines (``file_name``, ``line_no``, ``line_text``), so that a large file is still parsed in
parallel and a million small files still need only one query plan.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from thresher.functions.fields import is_blank, split_fields
from thresher.functions.values import (
    evaluate_once,
    matches_format_sql,
    parse_text,
    quote_identifier,
)
from thresher.operators.cells import ensure_parallelism
from thresher.operators.lookup import LookupTable
from thresher.operators.prepare import (
    to_categorical_array,
    lowercase_names,
    normalize_columns,
)
from thresher.sources.storage import stored

log = logging.getLogger(__name__)

PIPE = "|"

# Options for a lossless CSV round trip: whitespace is preserved and quotes are escaped by doubling.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A Unicode noncharacter as delimiter and quote makes each line a single field. A line containing it fails the read.
_WHOLE_LINE_OPTIONS = (
    LOSSLESS_CSV_OPTIONS
    | dict.fromkeys(["sep", "quote", "escape"], "\uffff")
    | {"mode": "FAILFAST"}
)

# Inferred types, narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "date", "boolean", "string")
_TYPE_BITS = {name: 1 << index for index, name in enumerate(INFERRED_TYPES)}


def read_table(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read pipe-delimited files that share a header, lowercasing the column names.

    Columns are strings unless ``types`` specifies their SQL type. With ``infer_types``, the remaining columns get the
    narrowest type that fits all their values. This requires an extra full scan, and converts a code like ``007`` to 7
    unless its column is declared as a string. An empty field is null and ``""`` is an empty string. ``multiline``
    allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    options = LOSSLESS_CSV_OPTIONS | {"sep": PIPE, "multiLine": multiline}
    header = spark.read.options(**options | {"header": False}).csv(path).first() or ()
    # Spark would silently suffix duplicate names. It can validate headers across files only if every column is named.
    lowercase_names([name for name in header if name])
    df = normalize_columns(
        spark.read.options(
            **options, nullValue="\0", enforceSchema=not all(header)
        ).csv(path)
    )
    column_types = {
        name: data_type
        for name, data_type in (types or {}).items()
        if name in df.columns
    }
    if infer_types:
        column_types |= _infer_column_types(
            df, [name for name in df.columns if name not in column_types]
        )
    return df.withColumns(
        {
            name: parse_text(quote_identifier(name), data_type)
            for name, data_type in column_types.items()
        }
    )


def read_selected_lines(
    spark: SparkSession,
    path: str,
    row_filter: Callable[[DataFrame], DataFrame],
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`read_table`, but parse only the rows kept by ``row_filter``, which must select by position alone.

    The read fails if the files' headers are not identical, or if a line contains the noncharacter U+FFFF.
    """
    schema = read_table(spark, path).schema
    lines = (
        spark.read.options(**_WHOLE_LINE_OPTIONS, enforceSchema=False)
        .csv(path)
        .toDF("line")
    )
    options = {
        name: str(value)
        for name, value in (
            LOSSLESS_CSV_OPTIONS | {"sep": PIPE, "nullValue": "\0"}
        ).items()
    }
    fields = evaluate_once(F.from_csv("line", schema.toDDL(), options))
    df = row_filter(lines).select(fields.alias("fields")).select("fields.*")
    column_types = {
        name: data_type
        for name, data_type in (types or {}).items()
        if name in df.columns
    }
    return df.withColumns(
        {
            name: parse_text(quote_identifier(name), data_type)
            for name, data_type in column_types.items()
        }
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write a new directory of pipe-delimited files that :func:`read_table` reads back losslessly."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    df.write.options(
        **LOSSLESS_CSV_OPTIONS,
        sep=PIPE,
        timestampFormat=f"{timestamp_format}XXX",
        timestampNTZFormat=timestamp_format,
    ).csv(path)


def read_metadata_file(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> DataFrame:
    """Read one manually maintained pipe-delimited file as strings, recording the line order in ``line_no``.

    Lines are numbered from 1 unless the file already has a ``line_no`` column.
    """
    # A multiline read never splits a file, so row IDs follow the line order.
    lines = read_table(spark, path, {"line_no": "bigint"}, multiline=True)
    missing_columns = [name for name in required_columns if name not in lines.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    if "line_no" in lines.columns:
        return lines
    if len(lines.inputFiles()) > 1:
        raise ValueError(f"{path} holds several files, so its line order is undefined")
    return lines.select((F.monotonically_increasing_id() + 1).alias("line_no"), "*")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of all files under ``path``, numbered from 0 per file. Large files are read in blocks.

    The text is scanned once and stored until the application ends, because a rescan may use different block boundaries.
    """
    raw_lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line_text"),
    )
    lines = stored(raw_lines)
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("lines")
    offsets = blocks.select(
        "file_name", "block", (lines_before - F.col("first_id")).alias("shift")
    )
    with_offsets = LookupTable(offsets, ["file_name", "block"]).attach(lines)
    return with_offsets.select(
        "file_name", (F.col("row_id") + F.col("shift")).alias("line_no"), "line_text"
    )


class FileHeaders:
    """Per-file headers for a DataFrame of lines, with the positions of the requested lowercase ``columns``.

    ``files`` has one row per file, with its ``header_no``, ``header_text`` and lowercased ``column_names``.
    """

    def __init__(
        self, lines: DataFrame, columns: Sequence[str] = (), delimiter: str = PIPE
    ):
        self._lines = lines
        self._wanted = list(columns)
        self._delimiter = delimiter
        # Filter by line number first to keep nearly all text out of the aggregation, which would have to sort it.
        (max_header_no,) = (
            lines.groupBy("file_name")
            .agg(F.min("line_no").alias("lowest"))
            .agg(F.max("lowest"))
            .first()
        )
        position_exprs = [
            f"array_position(column_names, {_quote_sql_string(name)}) - 1"
            for name in self._wanted
        ]
        headers = (
            lines.filter(F.col("line_no") <= max_header_no)
            .groupBy("file_name")
            .agg(
                F.min("line_no").alias("header_no"),
                F.min_by("line_text", "line_no").alias("header_text"),
            )
            .withColumn(
                "column_names",
                F.transform(split_fields(F.col("header_text"), delimiter), F.lower),
            )
            .withColumn(
                "positions",
                F.expr(f"CAST(array({', '.join(position_exprs)}) AS ARRAY<INT>)"),
            )
        )
        header_lookup = LookupTable(headers, ["file_name"])
        self.files = header_lookup.table
        self._lookups = [header_lookup]
        if not header_lookup.fits_in_memory:
            # Even many files have few distinct headers, so two small lookup tables can often replace the large one.
            hashed_headers = self.files.withColumn("layout", F.xxhash64("header_text"))
            self._lookups = [
                LookupTable(
                    hashed_headers.select("file_name", "header_no", "layout"),
                    ["file_name"],
                ),
                LookupTable(
                    hashed_headers.drop("file_name", "header_no").distinct(), ["layout"]
                ),
            ]

    def body_lines(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Return the non-blank lines after each header. ``how='left'`` keeps lines from unknown files."""
        lines = lines.filter(~is_blank(F.col("line_text")))
        reference_df = self._lines
        for lookup in self._lookups:
            lines = lookup.attach(lines, how, reference_df)
            reference_df = lookup.table
        return lines.filter("line_no IS DISTINCT FROM header_no")

    def data_lines(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Return :meth:`body_lines`, excluding repeated header lines."""
        return self.body_lines(lines, how).filter(
            "line_text IS DISTINCT FROM header_text"
        )

    def with_fields(self, body_lines: DataFrame) -> DataFrame:
        """Add ``fields`` and ``surplus_fields``, which is negative for a short line and null for an unknown file."""
        split_lines = body_lines.withColumn(
            "fields", evaluate_once(split_fields(F.col("line_text"), self._delimiter))
        )
        return split_lines.withColumn(
            "surplus_fields", F.array_size("fields") - F.array_size("column_names")
        )

    def split(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Return the data lines split into fields."""
        return self.with_fields(self.data_lines(lines, how))

    def field(self, name: str, data_type: str = "string") -> Column:
        """Return a split line's first field named ``name``, or null if missing, empty or not a valid ``data_type``."""
        return parse_text(
            f"nullif(get(fields, positions[{self._wanted.index(name)}]), '')", data_type
        )


def read_delimited(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse files with different headers into one typed DataFrame. Invalid fields become null; their rows are kept.

    The text is parsed once and stored until the application ends. Rows are counted in the same pass.
    """
    headers = FileHeaders(lines, list(types))
    typed_columns = (
        headers.field(name, data_type).alias(name) for name, data_type in types.items()
    )
    observation = Observation()
    df = stored(
        headers.split(lines)
        .select("file_name", *typed_columns)
        .observe(observation, F.count("*").alias("rows"))
    )
    log.info("Read %d rows from delimited files", observation.get["rows"])
    return df


def count_lines(lines: DataFrame) -> DataFrame:
    """Count each file's data lines, and how many of them have fewer or more fields than the header."""
    headers = FileHeaders(lines)
    field_count_diff = F.col("surplus_fields")
    return (
        headers.split(lines)
        .select("file_name", field_count_diff)
        .unionByName(headers.files.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count(field_count_diff).alias("row_count"),
            F.count_if(field_count_diff < 0).alias("short_rows"),
            F.count_if(field_count_diff > 0).alias("long_rows"),
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's schema: per field, the lowercased name, whether it is a duplicate, and the narrowest type."""
    headers = FileHeaders(lines)
    field_stats = (
        headers.split(ensure_parallelism(lines))
        .select("file_name", F.posexplode("fields").alias("position", "value"))
        .filter(~is_blank(F.col("value")))
        .groupBy("file_name", "position")
        .agg(F.count("*").alias("filled"), _aggregate_type_bitmask())
    )
    return (
        _explode_header_fields(headers)
        .join(field_stats, ["file_name", "position"], "left")
        .select(
            "file_name",
            (F.col("position") + 1).alias("field_no"),
            "header",
            "column_name",
            "clashes",
            F.coalesce("filled", F.lit(0)).alias("filled"),
            _resolve_type_from_bitmask().alias("inferred_type"),
        )
    )


def summarize_header_spellings(lines: DataFrame) -> DataFrame:
    """Count the files using each spelling of a lowercased column name, and those where the name is duplicated."""
    header_fields = (
        _explode_header_fields(FileHeaders(lines)).drop("position").distinct()
    )
    return header_fields.groupBy("column_name", "header").agg(
        F.count("*").alias("files"), F.count_if("clashes").alias("clashing_files")
    )


def _infer_column_types(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    cells = df.select(
        F.posexplode(to_categorical_array(df, names)).alias("position", "value")
    )
    type_bitmasks = (
        cells.filter(~is_blank(F.col("value")))
        .groupBy("position")
        .agg(_aggregate_type_bitmask())
    )
    return {
        names[position]: data_type
        for position, data_type in type_bitmasks.select(
            "position", _resolve_type_from_bitmask()
        ).collect()
    }


def _aggregate_type_bitmask() -> Column:
    """Aggregate the strings in ``value`` into a bitmask, setting the bit for each value's narrowest type."""
    # A failed cast is much slower than a failed regex match, so each value is cast at most once.
    bigint_cast_sql = "try_cast(value AS BIGINT)"
    narrowest_type_bit = F.expr(f"""CASE
        WHEN {matches_format_sql("value", "int")} THEN CASE
            WHEN octet_length(value) < 10 THEN {_TYPE_BITS["int"]}
            WHEN shiftright({bigint_cast_sql}, 31) IN (-1, 0) THEN {_TYPE_BITS["int"]}
            WHEN octet_length(value) < 19 OR {bigint_cast_sql} IS NOT NULL THEN {_TYPE_BITS["bigint"]}
            ELSE {_TYPE_BITS["double"]} END
        WHEN {matches_format_sql("value", "double")} OR trim(value) = 'NaN' THEN {_TYPE_BITS["double"]}
        WHEN {matches_format_sql("value", "date")} AND try_cast(value AS DATE) IS NOT NULL THEN {_TYPE_BITS["date"]}
        WHEN {matches_format_sql("value", "boolean")} THEN {_TYPE_BITS["boolean"]}
        ELSE {_TYPE_BITS["string"]} END""")
    return F.bit_or(narrowest_type_bit).alias("types_seen")


def _resolve_type_from_bitmask() -> Column:
    def has_only_types(*names: str) -> Column:
        return (
            F.col("types_seen").bitwiseAND(~sum(_TYPE_BITS[name] for name in names))
            == 0
        )

    return (
        F.when(has_only_types("int"), "int")
        .when(has_only_types("int", "bigint"), "bigint")
        .when(has_only_types("int", "bigint", "double"), "double")
        .when(has_only_types("date"), "date")
        .when(has_only_types("boolean"), "boolean")
        .otherwise("string")
    )


def _explode_header_fields(headers: FileHeaders) -> DataFrame:
    fields = F.posexplode(split_fields(F.col("header_text"), PIPE)).alias(
        "position", "header"
    )
    name = F.col("column_names")[F.col("position")]
    name_count = F.size("column_names") - F.size(F.array_remove("column_names", name))
    return headers.files.select("file_name", "column_names", fields).select(
        "file_name",
        "position",
        "header",
        name.alias("column_name"),
        (name_count > 1).alias("clashes"),
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
