"""Model workflow tests on synthetic data with a known signal. The logic is learner-agnostic, so a few trees suffice."""

import csv
import itertools
import threading
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.plain_boosting import reference_boosting
from tests.planted import (
    DICTIONARY_SCHEMA,
    FEATURE_TYPES,
    SIGNAL_FEATURES,
    make_synthetic_dictionary,
    make_synthetic_rows,
)
from tests.support import pairwise_auc
from thresher.learner import encoding
from thresher.learner.boosting import ModelPlan
from thresher.operators.labels import Label
from thresher.operators.prepare import cast_features
from thresher.plans import baseline, permutation
from thresher.plans.study import Study
from thresher.queries import history, models, screens
from thresher.queries.folder import DataFolder
from thresher.settings import (
    EliminationRule,
    JobSettings,
    LearnerSettings,
    ProbeSettings,
)

FAST_SETTINGS = LearnerSettings(ntrees=8, max_depth=4, learn_rate=0.4)
KEYED_PROBE_SETTINGS = ProbeSettings(key=("id",))


@pytest.fixture(scope="module")
def study(spark, planted) -> Study:
    names = ["Spend", "onehot_segment=c", "retired", "spend", "balance", "id"]
    ranking = spark.createDataFrame(
        list(enumerate(names)), "line_no bigint, feature string"
    )
    return Study.from_dictionary(
        *planted,
        make_synthetic_dictionary(spark),
        Label("y"),
        FAST_SETTINGS,
        ranking,
        KEYED_PROBE_SETTINGS,
    )


def log_lines(path: Path) -> list[dict]:
    return list(csv.DictReader(path.read_text().splitlines(), delimiter=";"))


def test_baseline_ranks_signal_features_first_and_overwrites_log(study, tmp_path):
    (tmp_path / "baseline.csv").write_text("older;log\n1;2\n3;4\n")
    (row,) = baseline.run_baseline(study, str(tmp_path)).collect()
    assert (row.train_rows, row.valid_rows, row.vars_removed) == (
        2940,
        1470,
        ["giveaway", "id", "y"],
    )
    assert set(row.variables[:3]) == {"spend", "balance", "segment.b;2"}
    assert sum(row.importances) == pytest.approx(1) and row.importances == sorted(
        row.importances, reverse=True
    )
    assert 0.85 < row.auc_valid < 0.93
    (log_row,) = log_lines(tmp_path / "baseline.csv")
    assert list(log_row) == [
        "auc_train",
        "auc_valid",
        "prauc_train",
        "prauc_valid",
        "deleted_col",
        "varimp",
    ]
    assert float(log_row["auc_valid"]) == row.auc_valid


def test_training_requires_both_classes(study, tmp_path):
    with pytest.raises(ValueError, match="both classes"):
        baseline.run_baseline(
            replace(study, train=study.train.where("y = 0")), str(tmp_path)
        )


def test_feature_importance_includes_every_feature(study):
    rows = baseline.feature_importance(study).collect()
    assert {row.feature for row in rows} == set(FEATURE_TYPES)
    sorted_rows = sorted(rows, key=lambda row: (-row.importance, row.variable))
    assert [row.rank for row in sorted_rows] == list(range(1, len(rows) + 1))
    assert {"flat", "empty", "one_level"} <= {
        row.variable for row in rows if row.share == 0 and row.level is None
    }


def test_disabled_ranked_feature_uses_dictionary_type(spark, planted):
    train = planted[0].withColumn(
        "postal_zone", F.format_string("%03d", F.col("giveaway") + 7)
    )
    dictionary = spark.createDataFrame(
        [(1, "Postal_Zone", False, "Categorical", None)], DICTIONARY_SCHEMA
    )
    ranking = spark.createDataFrame(
        [(1, "postal_zone")], "line_no bigint, feature string"
    )
    ranked_study = Study.from_dictionary(
        train, None, dictionary, Label("y"), FAST_SETTINGS, ranking
    )
    (model,) = ranked_study.workbench.fit(
        [ModelPlan(ranked_study.ranked, FAST_SETTINGS)]
    )
    assert model.importances()[0].variable in ("postal_zone.007", "postal_zone.008")


def test_permutation_importance_is_positive_for_signal_and_zero_for_unused_features(
    study,
):
    drops = {
        row.feature: row for row in permutation.permutation_importance(study).collect()
    }
    assert drops["spend"].rank == 1 and all(
        drops[name].auc_drop > 0.02 for name in SIGNAL_FEATURES
    )
    assert abs(drops["noise_a"].auc_drop) < 0.005
    assert (
        drops["flat"].auc_drop
        == drops["empty"].auc_drop
        == drops["one_level"].auc_drop
        == 0
    )


def test_feature_shuffle_only_permutes_values(study):
    (model,) = study.workbench.fit([ModelPlan(["spend"], FAST_SETTINGS)])
    scores = permutation.score_with_shuffled_features(
        model, study.valid.orderBy("y"), study.label, seed=42
    ).collect()
    unshuffled, shuffled = (
        [row for row in scores if row.shuffled == index]
        for index in (permutation.UNSHUFFLED, 0)
    )
    assert sorted(row.score for row in shuffled) == sorted(
        row.score for row in unshuffled
    )
    assert pairwise_auc(*zip(*(row[1:] for row in shuffled))) == pytest.approx(
        0.5, abs=0.06
    )


def write_inputs(data_dir: Path) -> JobSettings:
    for name, seed in (("train", 1), ("valid", 5)):
        rows = (
            make_synthetic_rows(3000, seed)
            .assign(y=lambda df: df.y.map({0: "no", 1: "yes"}))
            .rename(columns=str.upper)
        )
        rows.to_csv(data_dir / f"{name}.csv", sep="|", index=False)
    entries = "".join(
        f"{name}|True|{feature_type}\n" for name, feature_type in FEATURE_TYPES.items()
    )
    (data_dir / "dictionary.csv").write_text(f"Feature|Used|Type\n{entries}")
    paths = (
        f"{data_dir}/{name}"
        for name in ("train.csv", "valid.csv", "dictionary.csv", "out")
    )
    return JobSettings(
        *paths,
        "y",
        sample_fraction=0.5,
        learner=FAST_SETTINGS,
        probe=KEYED_PROBE_SETTINGS,
    )


def test_example_settings_match_defaults():
    settings = JobSettings.from_toml(
        (Path(__file__).parents[1] / "examples" / "churn.toml").read_text()
    )
    assert (settings.learner, settings.elimination) == (
        LearnerSettings(),
        EliminationRule(),
    )


@pytest.mark.parametrize(
    "extra",
    [
        "typo = 1",
        "forward_curve = true",
        "[learner]\nsubsample = 0",
        "[elimination]\npolicy = 'x'",
    ],
)
def test_rejects_invalid_settings(extra):
    required = "".join(
        f"{name} = '{name}'\n"
        for name in ("train", "valid", "dictionary", "output", "target")
    )
    JobSettings.from_toml(required)
    with pytest.raises(ValueError):
        JobSettings.from_toml(required + extra)


def test_default_learner_outperforms_best_single_feature_on_churn_data(
    spark, medium_dir
):
    model = models.baseline_model(spark, medium_dir).first()
    top_feature = screens.univariate_auc_ranking(spark, medium_dir).first()
    assert model.auc_train > model.auc_valid > top_feature.strength + 0.1
    assert top_feature.feature in model.variables[:10]


def test_default_learner_matches_reference_auc_on_churn_data(spark, medium_dir):
    data = DataFolder(spark, medium_dir)
    train, valid = (
        cast_features(df.where("churn IN (0, 1)"), data.features).toPandas()
        for df in data.splits.values()
    )
    expected = pairwise_auc(
        valid.churn,
        reference_boosting(train, valid, data.features, "churn", LearnerSettings()),
    )
    assert models.baseline_model(spark, medium_dir).first().auc_valid == pytest.approx(
        expected, abs=0.01
    )
