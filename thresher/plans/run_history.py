"""Appends a selection run to the ``run_settings`` and ``run_log`` tables, which the history jobs and monitors read."""

import secrets
import threading
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import functions as F

from thresher.operators.logged_models import METRICS
from thresher.operators.small import create_small_df
from thresher.plans.records import model_table
from thresher.plans.study import Study
from thresher.settings import JobSettings
from thresher.sources.storage import StoredPath

SETTINGS_SCHEMA = (
    "run_id bigint, project_name string, started_at timestamp, use_sample boolean, fraction_sample double, "
    "auc_limit double, run_forward boolean, "
    "learner struct<ntrees: int, max_depth: int, learn_rate: double, subsample: double, "
    "col_sample_rate_per_tree: double, scale_pos_weight: double>, "
    "table_columns array<string>, enabled_features array<string>"
)


class RunHistory:
    """Records one run in the history tables, appending each model as it finishes so monitors can follow it live.

    The run ID is random, so concurrent runs need no coordination. It is saved in the output folder and reused when the
    job restarts with ``resume``.
    """

    def __init__(self, study: Study, settings: JobSettings):
        self._spark = study.spark
        self._log = StoredPath(study.spark, settings.history) / "run_log.parquet"
        # Workflows run concurrently, and concurrent Spark appends to the same folder are unsafe.
        self._appending = threading.Lock()
        self._logged: set[tuple[str, int]] = set()
        id_file = StoredPath(study.spark, settings.output) / "run_id.txt"
        if settings.resume and id_file.exists():
            self.run_id = int(id_file.read_text())
            if self._log.exists():
                log_df = self._spark.read.schema(
                    "run_id bigint, workflow string, step int"
                ).parquet(str(self._log))
                self._logged = {
                    row[1:]
                    for row in log_df.filter(F.col("run_id") == self.run_id).collect()
                }
        else:
            self.run_id = secrets.randbits(63)
            self._register(study, settings)
            id_file.write_text(str(self.run_id))

    def append(self, record: Mapping) -> None:
        """Append a model record with its normalized importances, unless an earlier attempt already logged it."""
        varimp = F.arrays_zip("variables", "importances").cast(
            "array<struct<variable: string, importance: double>>"
        )
        with self._appending:
            if (key := (record["workflow"], record["step"])) in self._logged:
                return
            record_df = model_table(self._spark, [record]).select(
                F.lit(self.run_id).cast("bigint").alias("run_id"),
                "workflow",
                "step",
                F.current_timestamp().alias("logged_at"),
                *METRICS,
                "new_var_used",
                varimp.alias("varimp"),
            )
            record_df.write.mode("append").parquet(str(self._log))
            self._logged.add(key)

    def _register(self, study: Study, settings: JobSettings) -> None:
        run = {
            "run_id": self.run_id,
            "project_name": settings.output,
            "use_sample": settings.sample,
            "fraction_sample": settings.sample_fraction,
            "auc_limit": settings.elimination.auc_limit,
            "run_forward": settings.forward_curve,
            "learner": asdict(settings.learner),
            "table_columns": study.columns,
            "enabled_features": study.enabled,
        }
        run_df = create_small_df(study.spark, [run], SETTINGS_SCHEMA).withColumn(
            "started_at", F.current_timestamp()
        )
        run_df.write.mode("append").parquet(f"{settings.history}/run_settings.parquet")
