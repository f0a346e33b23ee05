"""Shared storage: the checkpoint directory, durable intermediate results, and text files on any Hadoop file system."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Materializes a DataFrame to durable storage and returns a DataFrame that reads from it.
Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session gets a temporary one if it is unset."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="thresher-")
            StoredPath(spark, checkpoint_dir).discard_at_exit()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/thresher/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, which is smaller, allows column pruning and gives the planner a size.

    The table is deleted when the application exits.
    """
    path = StoredPath(df.sparkSession, new_temp_path(df.sparkSession, "table"))
    stored_df = _write_and_reread(df, path)
    path.discard_at_exit()
    return stored_df


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    temp_paths: list[StoredPath] = []

    def store(df: DataFrame) -> DataFrame:
        path = StoredPath(df.sparkSession, new_temp_path(df.sparkSession, "scratch"))
        temp_paths.append(path)
        return _write_and_reread(df, path)

    try:
        yield store
    finally:
        for path in temp_paths:
            path.discard()


def _write_and_reread(df: DataFrame, path: "StoredPath") -> DataFrame:
    """Write ``df`` as Parquet and read it back, freeing its now redundant shuffle files without waiting for GC."""
    spark = df.sparkSession
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    try:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        df.write.parquet(str(path))
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    return spark.read.schema(df.schema).parquet(str(path))


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, for jobs that are meant to replace their previous output at ``path``.

    The first write creates a hidden marker file next to the output directory. An existing ``path`` without that marker
    is rejected, so a mistyped path cannot overwrite unrelated data.
    """
    output_dir = StoredPath(df.sparkSession, path)
    marker = output_dir.hidden_sibling("thresher")
    if not marker.exists():
        if output_dir.exists():
            raise ValueError(
                f"{path} exists and is not an earlier result of this library, so it is not replaced"
            )
        marker.write_text("")
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and return a DataFrame that reads from it."""
    get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StoredPath:
    """A path on the Hadoop file system that the session resolves it to."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoredPath":
        return StoredPath(self._spark, f"{self._text.rstrip('/')}/{name}")

    def hidden_sibling(self, suffix: str) -> "StoredPath":
        """Return a hidden path in the same directory, which Spark's readers ignore."""
        name = f".{self._path.getName()}.{suffix}"
        return (
            StoredPath(
                self._spark,
                self._files.makeQualified(self._path).getParent().toString(),
            )
            / name
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def signature(self) -> list[int]:
        """Return the total size, file count and modification time, as a fingerprint for change detection."""
        summary = self._files.getContentSummary(self._path)
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return [summary.getLength(), summary.getFileCount(), modified_at]

    def data_bytes(self) -> int:
        """Return the total size in bytes, excluding the hidden files that Spark's readers ignore."""
        hidden_files = self._files.globStatus(
            self._spark._jvm.org.apache.hadoop.fs.Path(self._path, "[_.]*")
        )
        return self._files.getContentSummary(self._path).getLength() - sum(
            status.getLen() for status in hidden_files
        )

    def read_text(self) -> str:
        stream = self._plain_files().open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file via a temp file and rename, so readers never see a partial write. Creates parent dirs."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        fs = self._plain_files()
        temp_path = self.hidden_sibling(f"{uuid.uuid4().hex}.tmp")._path
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if not fs.rename(temp_path, self._path):
            # On HDFS and object stores, renaming onto an existing file requires the OVERWRITE option.
            options = self._spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, self._path, options
            )

    def discard(self) -> None:
        """Delete this directory recursively. Use only for directories that the caller created in this run."""
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Like :meth:`discard`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)

    def _plain_files(self):
        """Return the file system without checksum sidecar files, which make a manually edited log unreadable."""
        return (
            self._files.getRawFileSystem()
            if self._files.getUri().getScheme() == "file"
            else self._files
        )
