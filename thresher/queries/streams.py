"""Streaming jobs that process all available data and stop. A rerun with the same ``output`` reads only new files."""

from pyspark.sql import DataFrame, SparkSession

from thresher.operators.metrics import select_scored_rows
from thresher.queries.folder import (
    ACCOUNT_KEY,
    EXTRACT_TYPES,
    SCORED_MODEL_KEY,
    SUBSCRIBER_KEY,
    TARGET,
    DataFolder,
)
from thresher.sources.storage import new_temp_path
from thresher.streaming.extract_ingest import ExtractIngest
from thresher.streaming.feature_health import FeatureHealthMonitor
from thresher.streaming.model_auc import ModelAucMonitor
from thresher.streaming.run_monitor import RunMonitor
from thresher.streaming.sample_upkeep import build_streaming_sample


def stream_extract_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw export lines, quarantine invalid ones, and return both counts per file."""
    data = DataFolder(spark, data_dir)
    output = output or new_temp_path(spark, "extract-ingest")
    job = ExtractIngest(
        data.stream("extract_lines"),
        data.table("extract_lines"),
        output,
        SUBSCRIBER_KEY,
        EXTRACT_TYPES,
    )
    for query in job.start():
        query.awaitTermination()
    return job.summary(TARGET).withColumnRenamed("positives", "churners")


def stream_sample_upkeep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the saved 10% training sample and return its rows."""
    train_stream = DataFolder(spark, data_dir).stream("churn_train")
    job = build_streaming_sample(
        train_stream, output or new_temp_path(spark, "sample-upkeep"), SUBSCRIBER_KEY
    )
    job.start().awaitTermination()
    return job.read().select(
        SUBSCRIBER_KEY, ACCOUNT_KEY, "snapshot_date", "extracted_at", TARGET
    )


def stream_run_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current stop-or-continue status of every elimination run."""
    data = DataFolder(spark, data_dir)
    output = output or new_temp_path(spark, "run-monitor")
    job = RunMonitor(data.stream("run_log"), lambda: data.table("run_settings"), output)
    job.start().awaitTermination()
    return job.read()


def stream_model_auc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's ROC AUC over the predictions received so far, using fixed score bins."""
    scored = select_scored_rows(
        DataFolder(spark, data_dir).stream("model_scores"), TARGET
    )
    job = ModelAucMonitor(
        scored, SCORED_MODEL_KEY, output or new_temp_path(spark, "model-auc")
    )
    job.start().awaitTermination()
    return job.read()


def stream_feature_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each numerical feature's missing rate and value range per snapshot month."""
    data = DataFolder(spark, data_dir)
    output = output or new_temp_path(spark, "feature-health")
    job = FeatureHealthMonitor(
        data.stream("churn_train"), data.features, "snapshot_date", output
    )
    job.start().awaitTermination()
    return job.read()
