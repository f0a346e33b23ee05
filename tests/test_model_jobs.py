"""The ready-made model jobs and the command line, on tables of odd values and with a few trees for speed."""

import inspect
from functools import partial

import pytest

from thresher import cli
from thresher.plans import study
from thresher.plans.parallel import run_concurrently
from thresher.queries import models, streams
from thresher.queries.folder import DataFolder
from thresher.settings import LearnerSettings


@pytest.fixture(scope="module")
def results(spark, awkward_dir) -> dict[str, list]:
    jobs = {
        name: job
        for name, job in cli.discover_jobs().items()
        if job.__module__ == models.__name__
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(study, "LearnerSettings", partial(LearnerSettings, ntrees=3))
        tables = run_concurrently(
            spark, (partial(job, spark, awkward_dir) for job in jobs.values())
        )
    return {name: table.collect() for name, table in zip(jobs, tables)}


def test_every_job_returns_rows_with_areas_and_shares_between_zero_and_one(results):
    bounded = (
        "auc_train",
        "auc_valid",
        "auc_held_out",
        "auc_shuffled",
        "prauc_train",
        "prauc_valid",
        "share",
        "score",
    )
    for name, rows in results.items():
        assert rows and all(
            0 <= row[column] <= 1 for row in rows for column in bounded if column in row
        ), name


def test_scoring_keeps_every_validation_row(spark, awkward_dir, results):
    rows = (
        DataFolder(spark, awkward_dir)
        .valid.select("subscriber_id", "extracted_at", "churn")
        .collect()
    )
    assert [row[:3] for row in results["score_with_feature_subset"]] == rows


@pytest.mark.parametrize(
    "name", ["feature_importance", "permutation_importance", "repeated_probe_vote"]
)
def test_importance_reports_cover_exactly_the_enabled_features(
    spark, awkward_dir, results, name
):
    assert {row.feature for row in results[name]} == set(
        DataFolder(spark, awkward_dir).features.names
    )


def test_jobs_that_fit_the_baseline_agree_on_it(results):
    aucs = {
        results[name][0].auc_valid
        for name in ("baseline_model", "evaluate_features", "permutation_importance")
    }
    assert len(aucs) == 1


def test_every_table_job_that_writes_can_run_again_on_its_folder(
    spark, awkward_dir, tmp_path
):
    def twice(name: str, job) -> None:
        first, second = (
            job(spark, awkward_dir, output=str(tmp_path / name)).count()
            for _ in range(2)
        )
        assert first == second, name

    jobs = {
        name: job
        for name, job in cli.discover_jobs().items()
        if "output" in inspect.signature(job).parameters
    }
    # Streams and model workflows have restart tests of their own.
    others = (
        item
        for item in jobs.items()
        if item[1].__module__ not in (models.__name__, streams.__name__)
    )
    run_concurrently(spark, (partial(twice, *item) for item in others))


def test_the_command_line_lists_jobs_and_saves_a_result(
    spark, awkward_dir, tmp_path, capsys
):
    cli.main(["list"])
    assert "feature_drift: How far" in capsys.readouterr().out
    cli.main(
        ["run", "auc_limit_sweep", awkward_dir, "--result", str(tmp_path / "sweep")]
    )
    assert spark.read.parquet(str(tmp_path / "sweep")).count() == 16
    with pytest.raises(SystemExit):
        cli.main(["run", "auc_limit_sweep", awkward_dir, "--output", str(tmp_path)])
