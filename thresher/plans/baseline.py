"""Single-model workflows: baseline training, feature importance and model publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from thresher.learner.boosting import ModelPlan
from thresher.learner.model import BoostedModel, Importance
from thresher.operators.logged_models import BASELINE
from thresher.operators.small import create_small_df
from thresher.plans.records import log_line, model_record, model_table
from thresher.plans.study import Study
from thresher.sources.model_log import ModelLog


def run_baseline(study: Study, output_dir: str) -> DataFrame:
    """Fit one model on every enabled feature, and replace ``baseline.csv`` in the folder ``output`` with its line."""
    evaluation = study.workbench.evaluate_features(study.enabled)
    record = model_record(
        study, BASELINE, 0, evaluation, evaluation.model.importances()
    )
    ModelLog(study.spark, output_dir, BASELINE).append(log_line(record))
    study.on_model(record)
    return model_table(study.spark, [record])


def feature_importance(study: Study) -> DataFrame:
    """Fit the baseline and rank its variables by importance, adding a zero-importance row for each unused feature."""
    (model,) = study.workbench.fit([ModelPlan(study.enabled, study.learner)])
    unused = [
        Importance(name, None, 0.0)
        for name, gain in sorted(model.feature_gains().items())
        if not gain
    ]
    entries = model.importances() + unused
    total_gain = sum(entry.gain for entry in entries) or 1.0
    records = (
        entry._asdict()
        | {
            "rank": rank,
            "variable": entry.variable,
            "importance": entry.gain,
            "share": entry.gain / total_gain,
        }
        for rank, entry in enumerate(entries, start=1)
    )
    schema = "rank int, variable string, feature string, level string, importance double, share double"
    return create_small_df(study.spark, records, schema)


def publish_model(
    study: Study, features: Sequence[str], output_dir: str
) -> BoostedModel:
    """Fit a model on ``features``, log it to ``subset.csv``, save it as ``model.json`` and return it reloaded."""
    evaluation = study.workbench.evaluate_features(features)
    record = model_record(
        study, "subset", 0, evaluation, evaluation.model.importances()
    )
    ModelLog(study.spark, output_dir, "subset").append(
        log_line(record, "number_vars_used", "vars_used")
    )
    evaluation.model.save(study.spark, f"{output_dir}/model.json")
    return BoostedModel.load(study.spark, f"{output_dir}/model.json")
