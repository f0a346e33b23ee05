"""Helpers for starting the streaming jobs.

Each job takes a streaming DataFrame and an output directory, stores its checkpoint there, and returns the running
query. Restarting with the same directory resumes from the checkpoint. No job sets a watermark: state grows with the
number of runs, models or months rather than rows, so late data never has to be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``'1 minute'``). If None, process available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{output}/checkpoint").start()


class AppendOnlyTable:
    """Appends a stream to the Parquet table ``output/rows`` with exactly-once semantics."""

    def __init__(self, stream_df: DataFrame, output: str):
        self._rows, self._output = stream_df, output

    def start(self, every: str | None = None) -> StreamingQuery:
        writer = self._rows.writeStream.format("parquet").option(
            "path", f"{self._output}/rows"
        )
        return start(writer, self._output, every)

    def read(self) -> DataFrame:
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            f"{self._output}/rows"
        )
