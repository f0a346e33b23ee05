"""Tracks the state of feature elimination runs from a stream of run log rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thresher.functions.variables import candidate_features, probe_rank
from thresher.operators.logged_models import ELIMINATION, clean_run_log
from thresher.operators.runs import auc_limit, stop_state
from thresher.sources.snapshots import NUM_BUCKETS, SnapshotTable
from thresher.streaming.runner import start

SPAN_SCHEMA = (
    "run_id bigint, span int, steps_seen bigint, batch_id bigint, "
    "last struct<last_step: int, auc_train: double, candidates: int, has_probe: boolean>"
)
STATE_SCHEMA = "run_id bigint, models bigint, last_step int, auc_train double, candidates int, state string"


class RunMonitor:
    """Maintains a table with each run's highest step and whether the run should stop or continue.

    For each 64-step span of a run, the streaming state holds a bitmask of the steps seen and the metrics of the highest
    step. This state has a fixed size and is unaffected by duplicate or out-of-order rows.

    ``read_settings`` is called for every micro-batch, so that runs registered after startup use their own AUC limit.
    """

    def __init__(
        self,
        run_log: DataFrame,
        read_settings: Callable[[], DataFrame],
        output: str,
        buckets: int = NUM_BUCKETS,
    ):
        self._run_log = run_log
        self._read_settings = read_settings
        self._output = output
        self._spans = SnapshotTable(
            run_log.sparkSession, f"{output}/spans", SPAN_SCHEMA, ["run_id"], buckets
        )
        self._states = SnapshotTable(
            run_log.sparkSession, f"{output}/states", STATE_SCHEMA, ["run_id"], buckets
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        variables = F.col("variables")
        step_metrics = F.struct(
            F.col("step").alias("last_step"),
            "auc_train",
            F.size(candidate_features(variables)).alias("candidates"),
            probe_rank(variables).isNotNull().alias("has_probe"),
        )
        spans_df = (
            clean_run_log(self._run_log, ELIMINATION)
            .groupBy("run_id", F.shiftright("step", 6).alias("span"))
            .agg(
                F.expr("bit_or(shiftleft(1L, step & 63)) AS steps_seen"),
                F.max(step_metrics).alias("last"),
            )
        )
        return start(
            spans_df.writeStream.outputMode("update").foreachBatch(self._publish),
            self._output,
            every,
        )

    def read(self) -> DataFrame:
        return self._states.read()

    def _publish(self, changed_spans_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed spans and their runs' states. Both upserts are idempotent if a batch is replayed."""
        updates_df = changed_spans_df.withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        changed_runs_df = (
            self._spans.read(self._spans.upsert(updates_df, ["run_id", "span"]))
            .groupBy("run_id")
            .agg(
                F.sum(F.bit_count("steps_seen")).alias("models"),
                F.max("last").alias("last"),
                F.bool_or(F.col("batch_id") == batch_id).alias("changed"),
            )
            .filter("changed")
            .select("run_id", "models", "last.*")
            .join(self._read_settings().select("run_id", "auc_limit"), "run_id", "left")
        )
        state = stop_state(
            F.col("auc_train"), auc_limit(), F.col("has_probe"), F.col("candidates") > 0
        )
        self._states.upsert(
            changed_runs_df.withColumn("state", state).drop("has_probe", "auc_limit"),
            ["run_id"],
        )
