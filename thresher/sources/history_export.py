"""Export logged models as semicolon-delimited text and read them back losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.functions.values import finite_or_null
from thresher.operators.logged_models import METRICS, MODEL_KEY, get_logged_models
from thresher.operators.lookup import LookupTable
from thresher.sources.delimited import LOSSLESS_CSV_OPTIONS
from thresher.sources.storage import get_overwrite_writer

CSV_OPTIONS = LOSSLESS_CSV_OPTIONS | {"sep": ";", "lineSep": "\n"}
FILE_SCHEMA = (
    "run_id bigint, workflow string, step int, auc_train double, auc_valid double, prauc_train double, "
    "prauc_valid double, deleted_col string, varimp string, new_var_used string"
)


def write_run_log(models: DataFrame, path: str, append: bool = False) -> None:
    """Write the run log partitioned by workflow, serializing each model's importances as one JSON field.

    ``models`` comes from :func:`get_logged_models`. Unless ``append`` is set, any export at ``path`` is overwritten.
    """
    varimp = F.transform(
        "varimp",
        lambda entry: entry.withField(
            "importance", finite_or_null(entry["importance"])
        ),
    )
    lines = models.select(
        *MODEL_KEY,
        *METRICS,
        F.lit("").alias("deleted_col"),
        F.to_json(varimp).alias("varimp"),
        "new_var_used",
        F.col("workflow").alias("log"),
    )
    writer = lines.write.mode("append") if append else get_overwrite_writer(lines, path)
    writer.partitionBy("log").options(**CSV_OPTIONS, quoteAll=True).csv(path)


def export_history(run_log: DataFrame, path: str) -> None:
    """Export the history the way runs write their logs: first steps overwrite existing logs and later steps append."""
    run_key = ["run_id", "workflow"]
    first_steps = LookupTable(
        run_log.groupBy(*run_key).agg(F.min("step").alias("first_step")), run_key
    )
    with_first_step = first_steps.attach(run_log)
    write_run_log(get_logged_models(with_first_step.filter("step = first_step")), path)
    write_run_log(
        get_logged_models(with_first_step.filter("step > first_step")),
        path,
        append=True,
    )


def read_exported_history(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per exported model, with its importances in the ``variables`` and ``importances`` arrays."""
    lines = (
        spark.read.schema(FILE_SCHEMA)
        .options(**CSV_OPTIONS, multiLine=True, recursiveFileLookup=True)
        .csv(path)
    )
    varimp = F.from_json(
        "varimp", "array<struct<variable: string, importance: double>>"
    )
    return lines.withColumn("varimp", varimp).select(
        "run_id",
        F.coalesce("workflow", F.lit("")).alias("workflow"),
        "step",
        *METRICS,
        F.coalesce("deleted_col", F.lit("")).alias("deleted_col"),
        "new_var_used",
        F.col("varimp.variable").alias("variables"),
        F.col("varimp.importance").alias("importances"),
    )
