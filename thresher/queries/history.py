"""Jobs that process the logs and settings of past feature selection runs."""

from pyspark.sql import DataFrame, SparkSession

from thresher.operators import logged_models, projects, runs
from thresher.queries.folder import DataFolder
from thresher.sources.archived_logs import parse_logs
from thresher.sources.history_export import export_history, read_exported_history
from thresher.sources.lists import write_rankings
from thresher.sources.storage import overwrite_parquet, new_temp_path


def write_run_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the run history, including importances, as semicolon-delimited logs and read it back."""
    path = f"{output or new_temp_path(spark, 'run-log')}/logs"
    export_history(DataFolder(spark, data_dir).run_log, path)
    return read_exported_history(spark, path)


def read_run_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse ranked importances from the archived semicolon-delimited logs, writing malformed lines to ``quarantine``."""
    logs = parse_logs(DataFolder(spark, data_dir).lines("log_lines"))
    overwrite_parquet(
        logs.quarantine, f"{output or new_temp_path(spark, 'archived-logs')}/quarantine"
    )
    return logs.importances


def merge_current_logs(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge new log files in batches into the table of each project's current logs, and return that table."""
    data = DataFolder(spark, data_dir)
    table = projects.CurrentLogs(spark, output or new_temp_path(spark, "current-logs"))
    table.merge(data.path("run_log"), data.run_settings, batches)
    return table.read()


def latest_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged model for each run and workflow."""
    return logged_models.get_latest_step(DataFolder(spark, data_dir).run_log)


def below_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variables ranked below the probe in each logged elimination model."""
    return logged_models.get_variables_below_probe(DataFolder(spark, data_dir).run_log)


def removal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns each logged elimination model flags for removal, under both categorical level policies."""
    return logged_models.find_removal_candidates(DataFolder(spark, data_dir).run_log)


def grouped_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each logged model's importances by feature and rank them against the probe."""
    return logged_models.compute_grouped_importance(DataFolder(spark, data_dir).run_log)


def strong_features_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical features flagged for removal due to one weak level, although another outranked the probe."""
    return logged_models.find_strong_features_lost(DataFolder(spark, data_dir).run_log)


def cumulative_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns excluded as of each logged elimination step."""
    data = DataFolder(spark, data_dir)
    return runs.cumulative_removed(data.run_log, data.run_settings)


def feature_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's input features and the number of columns it excluded."""
    data = DataFolder(spark, data_dir)
    return runs.feature_accounting(data.run_log, data.run_settings)


def elimination_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop reason, selected step and retained features of each logged elimination."""
    output_cols = [
        "run_id",
        "last_step",
        "stop_reason",
        "selected_step",
        "auc_valid",
        "kept_features",
    ]
    return _get_elimination_outcomes(DataFolder(spark, data_dir)).select(*output_cols)


def auc_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged eliminations with AUC thresholds from 0.80 to 0.95."""
    return runs.auc_limit_sweep(DataFolder(spark, data_dir).run_log)


def overfit_by_learner_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which learner settings produce models that meet the AUC threshold on training but not on validation."""
    data = DataFolder(spark, data_dir)
    return runs.overfit_by_learner_settings(data.run_log, data.run_settings)


def forward_curve_knee(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged forward curve, return the smallest feature set within 0.005 of its best validation AUC."""
    return runs.forward_curve_knee(DataFolder(spark, data_dir).run_log)


def forward_feature_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation AUC gained by adding each feature, across all logged forward curves."""
    return runs.forward_feature_gains(DataFolder(spark, data_dir).run_log)


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feature survives elimination across a project's runs."""
    return projects.survival(
        _get_elimination_outcomes(DataFolder(spark, data_dir)), ["project_name"]
    )


def selection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's selected features with those of the project's previous run."""
    return projects.selection_changes(
        _get_elimination_outcomes(DataFolder(spark, data_dir))
    )


def consensus_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each project's features across all its logged baselines, and write one ranking file per project."""
    data = DataFolder(spark, data_dir)
    rankings = projects.consensus_ranking(data.run_log, data.run_settings)
    return write_rankings(
        rankings,
        "project_name",
        f"{output or new_temp_path(spark, 'consensus')}/rankings",
    )


def update_dictionary_from_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each project's latest selection into its stored copy of the dictionary, and return those copies."""
    data = DataFolder(spark, data_dir)
    table = projects.ProjectDictionaries(
        spark, output or new_temp_path(spark, "project-dictionaries")
    )
    table.merge(_get_elimination_outcomes(data), data.dictionary)
    return table.read()


def _get_elimination_outcomes(data: DataFolder) -> DataFrame:
    return runs.elimination_outcomes(data.run_log, data.run_settings)
