"""Jobs that fit churn models. All use the default learner: 420 boosted trees of depth 4."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.functions.variables import PROBE_VARIABLE
from thresher.operators.logged_models import METRICS
from thresher.operators.projects import commonly_kept
from thresher.operators.runs import elimination_outcomes
from thresher.plans import (
    baseline,
    comparisons,
    contributions,
    curves,
    elimination,
    permutation,
)
from thresher.plans.parallel import run_concurrently
from thresher.plans.study import Study
from thresher.queries.folder import (
    ACCOUNT_KEY,
    LABEL,
    SUBSCRIBER_KEY,
    SUBSCRIBER_PROBE,
    TARGET,
    DataFolder,
)
from thresher.settings import EliminationRule
from thresher.sources.lists import read_ranking
from thresher.sources.storage import new_temp_path

ELIMINATION_COLUMNS = (
    *METRICS,
    "variables",
    "vars_removed",
    "number_vars_used",
    "number_vars_removed",
)


def baseline_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one model on all enabled features and return its metrics and importances."""
    model = baseline.run_baseline(
        _build_study(DataFolder(spark, data_dir)),
        output or new_temp_path(spark, "baseline"),
    )
    return model.select(
        "train_rows",
        "valid_rows",
        "number_vars_used",
        *METRICS,
        "variables",
        "importances",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every numerical feature and categorical level by its importance in the baseline model."""
    data = DataFolder(spark, data_dir)
    return baseline.feature_importance(
        Study.from_dictionary(data.train, None, data.dictionary, LABEL)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in the baseline's validation AUC when each feature is shuffled."""
    return permutation.permutation_importance(_build_study(DataFolder(spark, data_dir)))


def feature_contributions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decompose validation scores into feature contributions, and rank features by mean effect in ``ranking.csv``."""
    data = DataFolder(spark, data_dir)
    study = Study.from_dictionary(data.train, None, data.dictionary, LABEL)
    ranking_file = f"{output or new_temp_path(spark, 'contributions')}/ranking.csv"
    return contributions.compute_feature_contributions(
        study, data.valid, [SUBSCRIBER_KEY, "extracted_at", TARGET], ranking_file
    )


def score_with_feature_subset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on the ranked features, and score every validation row with the saved model."""
    data = DataFolder(spark, data_dir)
    study = _build_study(data, ranking=data.ranking).only_ranked()
    model = baseline.publish_model(
        study, study.ranked, output or new_temp_path(spark, "subset-model")
    )
    return data.valid.select(
        SUBSCRIBER_KEY,
        "extracted_at",
        TARGET,
        model.probability(data.valid).alias("score"),
    )


def forward_curve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranking_file: str | None = None,
) -> DataFrame:
    """Return model metrics as features are added one at a time from the project's ranking or ``ranking_file``."""
    data = DataFolder(spark, data_dir)
    study = _build_study(
        data,
        ranking=read_ranking(spark, ranking_file) if ranking_file else data.ranking,
    ).only_ranked()
    curve = curves.forward_curve(study, output or new_temp_path(spark, "forward-curve"))
    count_cols = ("number_vars_used", "number_vars_removed")
    return curve.select(
        "step", "new_var_used", "vars_used", *count_cols, *METRICS, "variables"
    )


def backward_curve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return model metrics as the less important half of the features is dropped at each step."""
    curve = curves.backward_curve(
        _build_study(DataFolder(spark, data_dir)),
        output or new_temp_path(spark, "backward-curve"),
    )
    return curve.select(
        "step", "number_vars_used", F.col("variables").alias("ranked"), *METRICS
    )


def probe_elimination(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repeatedly refit and drop features with any variable below the probe, while training AUC is at least 0.85."""
    study = _build_study(DataFolder(spark, data_dir), probe=SUBSCRIBER_PROBE)
    steps = elimination.probe_elimination(
        study, output or new_temp_path(spark, "elimination")
    )
    return steps.select("step", *ELIMINATION_COLUMNS)


def probe_elimination_skip_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run probe elimination that drops only numerical features, keeping categoricals regardless of importance."""
    study = _build_study(DataFolder(spark, data_dir), probe=SUBSCRIBER_PROBE)
    rule = EliminationRule(policy="skip_levels")
    steps = elimination.probe_elimination(
        study, output or new_temp_path(spark, "elimination"), rule
    )
    return steps.select("step", *ELIMINATION_COLUMNS)


def resume_probe_elimination(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_fits: int | None = None,
) -> DataFrame:
    """Resume or start the elimination in ``output``, fit at most ``max_fits`` models, and return its log."""
    study = _build_study(DataFolder(spark, data_dir), probe=SUBSCRIBER_PROBE)
    output = output or new_temp_path(spark, "elimination")
    steps = elimination.probe_elimination(study, output, resume=True, max_fits=max_fits)
    return steps.select("step", "attempt", *ELIMINATION_COLUMNS)


def probe_elimination_grouped(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a more conservative probe elimination that groups importances by feature and stops on validation AUC.

    The last step that meets the AUC threshold is selected.
    """
    study = _build_study(DataFolder(spark, data_dir), probe=SUBSCRIBER_PROBE)
    rule = EliminationRule(policy="grouped", stop_on="auc_valid")
    return elimination.probe_elimination(
        study, output or new_temp_path(spark, "elimination"), rule
    ).select(
        "step",
        F.array_remove("vars_used", PROBE_VARIABLE).alias("vars_used"),
        F.col("variables").alias("ranked"),
        "auc_train",
        "auc_valid",
        "stop_reason",
        "selected",
    )


def repeated_probe_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with five independent probes, and keep the features that outrank a majority of them."""
    data = DataFolder(spark, data_dir)
    study = Study.from_dictionary(data.train, None, data.dictionary, LABEL)
    return elimination.repeated_probe_vote(study, SUBSCRIBER_PROBE)


def evaluate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate past selections on current data by comparing all, ranked and commonly kept features."""
    data = DataFolder(spark, data_dir)
    study = _build_study(data, ranking=data.ranking)

    def load_kept_features() -> list[str]:
        return commonly_kept(
            elimination_outcomes(data.run_log, data.run_settings), study.enabled
        )

    kept_features, _ = run_concurrently(
        spark, [load_kept_features, lambda: study.workbench.encode()]
    )
    return comparisons.evaluate_features(
        study,
        {"all": study.enabled, "ranked": study.ranked, "commonly_kept": kept_features},
    )


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all enabled features with the ranked ones using 3-fold cross-validation grouped by billing account."""
    data = DataFolder(spark, data_dir)
    study = Study.from_dictionary(
        data.train, None, data.dictionary, LABEL, ranking=data.ranking
    )
    feature_sets = {"all": study.enabled, "ranked": study.ranked}
    return comparisons.cross_validated_auc(
        study, feature_sets, F.coalesce(ACCOUNT_KEY, SUBSCRIBER_KEY)
    )


def learner_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the baseline over depths 3, 4 and 6 and learning rates 0.05 and 0.1; flag the best on validation."""
    return comparisons.learner_grid_search(
        _build_study(DataFolder(spark, data_dir)), depths=(3, 4, 6), rates=(0.05, 0.1)
    )


def importance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per ``contract_term`` value to compare feature importance across customer segments."""
    return comparisons.importance_by_segment(
        _build_study(DataFolder(spark, data_dir)), "contract_term"
    )


def _build_study(data: DataFolder, **options) -> Study:
    return Study.from_dictionary(
        data.train, data.valid, data.dictionary, LABEL, **options
    )
