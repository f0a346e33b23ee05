"""Jobs that evaluate the predictions saved from feature elimination trials."""

from pyspark.sql import DataFrame, SparkSession

from thresher.operators import metrics, uncertainty
from thresher.operators.approximate_metrics import approx_auc_metrics
from thresher.operators.prepare import union_splits
from thresher.queries.folder import (
    ACCOUNT_KEY,
    SCORED_MODEL_KEY,
    SUBSCRIBER_KEY,
    TARGET,
    DataFolder,
)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every scored model on the training and validation splits."""
    return metrics.compute_roc_auc(_scored(spark, data_dir), SCORED_MODEL_KEY)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall AUC of every scored model on the training and validation splits."""
    return metrics.compute_pr_auc(_scored(spark, data_dir), SCORED_MODEL_KEY)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC and PR AUC of every scored model from a compact summary of its scores."""
    return approx_auc_metrics(_scored(spark, data_dir), SCORED_MODEL_KEY)


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each model's ROC and PR curves, flagging the threshold with the best F1 score."""
    return metrics.compute_curve_points(_scored(spark, data_dir), SCORED_MODEL_KEY)


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the churners captured per score decile, to show how dropping features would affect a campaign."""
    return metrics.compute_lift_by_decile(
        _scored(spark, data_dir), SCORED_MODEL_KEY
    ).withColumnRenamed("positives", "churners")


def auc_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC per billing account, to find accounts where fewer features hurt performance."""
    subscribers = union_splits(
        DataFolder(spark, data_dir).splits,
        lambda df: df.select(SUBSCRIBER_KEY, ACCOUNT_KEY),
    )
    return metrics.compute_auc_by_group(
        _scored(spark, data_dir),
        SCORED_MODEL_KEY,
        subscribers,
        ["split", SUBSCRIBER_KEY],
        ACCOUNT_KEY,
    )


def step_auc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each reduced model has a lower AUC than its trial's first, on the same validation subscribers."""
    validation_scores = _scored(spark, data_dir).filter("split = 'valid'")
    return uncertainty.compare_with_first_step(
        validation_scores, "trial_id", "step", SUBSCRIBER_KEY
    )


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's validation AUC."""
    return uncertainty.bootstrap_auc_interval(
        _scored(spark, data_dir).filter("split = 'valid'"), ["trial_id", "step"]
    )


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.select_scored_rows(
        DataFolder(spark, data_dir).table("model_scores"), TARGET
    )
