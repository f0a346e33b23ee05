"""Per-model analysis of the feature selection run log.

A *run log* has one row per fitted model, keyed by ``run_id``, ``workflow`` and ``step``. Each row holds the model's
metrics and ``varimp``, its variable importances in descending order. Rows with the same key are exact duplicates. They
are deduplicated by partial aggregation before any shuffle, so even a heavily duplicated key does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thresher.functions.values import finite_or_null
from thresher.functions.variables import (
    PROBE_VARIABLE,
    variables_after_probe,
    feature_of,
    extract_level,
    filter_named_entries,
    probe_rank,
    sanitize_importance,
)
from thresher.operators.skew import estimate_task_count

BASELINE = "baseline"
FORWARD = "forward"
ELIMINATION = "elimination"
MODEL_KEY = ("run_id", "workflow", "step")
METRICS = ("auc_train", "auc_valid", "prauc_train", "prauc_valid")


def clean_run_log(run_log: DataFrame, workflow: str | None = None) -> DataFrame:
    """Set non-finite metrics to null, drop unnamed ``varimp`` entries and add the remaining names as ``variables``."""
    filtered = (
        run_log if workflow is None else run_log.filter(F.col("workflow") == workflow)
    )
    cleaned = filtered.withColumns(
        {name: finite_or_null(name) for name in METRICS}
        | {"varimp": filter_named_entries(F.col("varimp"))}
    )
    return cleaned.withColumn("variables", F.col("varimp.variable"))


def get_logged_models(run_log: DataFrame, workflow: str | None = None) -> DataFrame:
    """Deduplicate the run log to one row per model and apply :func:`clean_run_log`."""
    return clean_run_log(run_log.dropDuplicates(list(MODEL_KEY)), workflow)


def get_latest_step(run_log: DataFrame) -> DataFrame:
    """Return the highest logged step for each run and workflow, with the number of logged ``models``."""
    latest_step = F.max_by(
        F.struct("step", "logged_at", "auc_train", "auc_valid", "variables"), "step"
    )
    return (
        get_logged_models(run_log)
        .groupBy("run_id", "workflow")
        .agg(F.count("*").alias("models"), latest_step.alias("last"))
        .select("*", "last.*")
        .select(
            *MODEL_KEY, "models", "logged_at", "auc_train", "auc_valid", "variables"
        )
    )


def get_variables_below_probe(run_log: DataFrame) -> DataFrame:
    """Return the variables ranked below the probe in each elimination model, by position rather than importance."""
    variable = F.col("entry.variable")
    return (
        get_logged_models(run_log, ELIMINATION)
        .withColumn("probe_rank", probe_rank(F.col("variables")))
        .select(
            "run_id",
            "step",
            "probe_rank",
            F.posexplode("varimp").alias("place", "entry"),
        )
        .filter("place >= probe_rank")
        .select(
            "run_id",
            "step",
            (F.col("place") + 1).alias("rank"),
            "probe_rank",
            variable,
            feature_of(variable).alias("feature"),
            extract_level(variable).alias("level"),
            finite_or_null("entry.importance").alias("importance"),
        )
    )


def find_removal_candidates(run_log: DataFrame) -> DataFrame:
    """Return the features that each elimination model flags for removal, under both policies for categoricals.

    ``any_level`` flags a feature if any of its levels ranks below the probe; ``skip_levels`` ignores levels.
    """
    weak_name = F.explode(variables_after_probe(F.col("variables"))).alias("name")
    weak_variables = get_logged_models(run_log, ELIMINATION).select(
        *MODEL_KEY, weak_name
    )
    return (
        weak_variables.groupBy(*MODEL_KEY, feature_of(F.col("name")).alias("feature"))
        .agg(
            F.count("*").alias("any_level"),
            F.count_if(~F.col("name").contains(".")).alias("skip_levels"),
        )
        .unpivot(
            ["run_id", "step", "feature"],
            ["any_level", "skip_levels"],
            "policy",
            "weak_variables",
        )
        .filter("weak_variables > 0")
        .select("run_id", "step", "policy", "feature", "weak_variables")
    )


def aggregate_by_feature(
    run_log: DataFrame, *extra_aggs: Column, workflow: str | None = None
) -> DataFrame:
    """Compute the summed ``importance``, its ``share`` of the model total and ``extra_aggs`` per model and feature.

    ``extra_aggs`` run over the feature's entries and can reference ``rank``, ``variable`` and the model's
    ``probe_rank``. The partition count scales with the number of entries, so task memory does not grow with the log.
    """
    entry_count = (
        clean_run_log(run_log, workflow).agg(F.sum(F.size("varimp"))).first()[0] or 0
    )
    models = get_logged_models(run_log, workflow).repartition(
        estimate_task_count(run_log.sparkSession, entry_count), *MODEL_KEY
    )
    entries = (
        models.withColumn("probe_rank", probe_rank(F.col("variables")))
        .select(
            *MODEL_KEY, "probe_rank", F.posexplode("varimp").alias("place", "entry")
        )
        .select(*MODEL_KEY, "probe_rank", (F.col("place") + 1).alias("rank"), "entry.*")
    )
    feature_totals = entries.groupBy(
        *MODEL_KEY, feature_of(F.col("variable")).alias("feature")
    ).agg(
        *extra_aggs, F.sum(sanitize_importance(F.col("importance"))).alias("importance")
    )
    model_total = F.sum("importance").over(Window.partitionBy(*MODEL_KEY))
    return feature_totals.withColumn("share", F.try_divide("importance", model_total))


def compute_grouped_importance(run_log: DataFrame) -> DataFrame:
    """Rank features by summed importance. A feature tied with or ranked below the probe is a removal ``candidate``."""
    model_window = Window.partitionBy(*MODEL_KEY)
    is_probe = F.col("feature") == PROBE_VARIABLE
    rank_window = model_window.orderBy(
        F.round("importance", 6).desc(), is_probe.desc(), "feature"
    )
    return (
        aggregate_by_feature(run_log, F.count("*").alias("variable_count"))
        .withColumn("rank", F.row_number().over(rank_window))
        .withColumn(
            "candidate",
            F.bool_or(is_probe).over(model_window.orderBy("rank")) & ~is_probe,
        )
    )


def find_strong_features_lost(run_log: DataFrame) -> DataFrame:
    """Find categorical features that one weak level flags for removal although another level outranks the probe."""
    feature_totals = aggregate_by_feature(
        run_log,
        F.max("probe_rank").alias("probe_rank"),
        F.expr("count_if(rank < probe_rank) AS levels_above"),
        F.expr("count_if(rank > probe_rank) AS levels_below"),
        F.min_by("variable", "rank").alias("best_variable"),
        F.min("rank").alias("best_rank"),
        workflow=ELIMINATION,
    )
    return feature_totals.filter("levels_above > 0 AND levels_below > 0").drop(
        "workflow", "importance"
    )
