"""Streaming ingestion of export lines, with a quarantine table for lines that do not match their file's header."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thresher.functions.values import column, evaluate_once, array_or_empty
from thresher.sources.delimited import FileHeaders
from thresher.streaming.runner import AppendOnlyTable


class ExtractIngest:
    """Parses a stream of lines and routes them to the ``accepted`` and ``quarantine`` Parquet tables.

    ``headers_df`` is a batch DataFrame containing at least the header line of each file. Accepted rows have ``key`` as
    a bigint, the lowercase ``columns`` as strings to be cast later using a data dictionary, and any extra fields in
    ``other_fields``. The quarantine reason is ``ragged`` (wrong field count), ``keyless`` (missing or invalid key) or
    ``unknown_file`` (no known header).
    """

    def __init__(
        self,
        lines: DataFrame,
        headers_df: DataFrame,
        output: str,
        key: str,
        columns: Iterable[str],
    ):
        string_columns = [name for name in columns if name != key]
        headers = FileHeaders(headers_df, [key, *string_columns])
        reject_reason = (
            F.when(F.isnull("surplus_fields"), "unknown_file")
            .when(F.col("surplus_fields") != 0, "ragged")
            .when(headers.field(key, "bigint").isNull(), "keyless")
        )
        validated_df = headers.split(lines, "left").withColumn(
            "reason", evaluate_once(reject_reason)
        )

        named_fields = F.arrays_zip("column_names", "fields").cast(
            "array<struct<name: string, value: string>>"
        )
        has_extra_fields = F.size("column_names") > F.size(
            F.array_remove("positions", -1)
        )
        extra_fields = F.when(
            has_extra_fields,
            F.filter(named_fields, lambda _, i: ~F.array_contains("positions", i)),
        )
        accepted_df = validated_df.filter("reason IS NULL").select(
            "file_name",
            "line_no",
            headers.field(key, "bigint").alias(key),
            *(headers.field(name).alias(name) for name in string_columns),
            array_or_empty(extra_fields).alias("other_fields"),
        )
        rejected_df = validated_df.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "line_text", "reason"
        )
        self.accepted = AppendOnlyTable(accepted_df, f"{output}/accepted")
        self.quarantine = AppendOnlyTable(rejected_df, f"{output}/quarantine")

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start one query per table, so that each has the exactly-once guarantee of Spark's file sink."""
        return [self.accepted.start(every), self.quarantine.start(every)]

    def summary(self, target_column: str) -> DataFrame:
        """Return per-file counts from the output tables: lines by outcome, and accepted rows labelled ``1``."""
        accepted_df = self.accepted.read().select(
            "file_name", (F.trim(column(target_column)) == "1").alias("positive")
        )
        lines = accepted_df.unionByName(
            self.quarantine.read().select("file_name", "reason"),
            allowMissingColumns=True,
        )
        return lines.groupBy("file_name").agg(
            F.expr("count_if(reason IS NULL) AS accepted"),
            F.expr("count_if(reason = 'ragged') AS ragged"),
            F.expr("count_if(reason = 'keyless') AS keyless"),
            F.count_if("positive").alias("positives"),
        )
