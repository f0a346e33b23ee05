"""Tests for the run history operators and data quality checks, using examples small enough to verify by hand."""

import math
from datetime import datetime

import pytest

from thresher.functions.variables import PROBE_VARIABLE
from thresher.operators import logged_models
from thresher.operators.labels import Label
from thresher.operators.profiling import compute_split_overlap
from thresher.operators.screening import detect_target_leakage
from thresher.queries import profiles
from thresher.sources.delimited import summarize_header_spellings

LOG_SCHEMA = (
    "run_id bigint, workflow string, step int, logged_at timestamp, auc_train double, auc_valid double, "
    "prauc_train double, prauc_valid double, new_var_used string, "
    "varimp array<struct<variable: string, importance: double>>"
)
SETTINGS_SCHEMA = (
    "run_id bigint, project_name string, started_at timestamp, auc_limit double, "
    "table_columns array<string>, enabled_features array<string>"
)


def model(
    run_id, step, auc_train, variables, workflow="elimination", added_variable=None
) -> tuple:
    """Build a model log row.

    Later steps get earlier timestamps and all importances are equal, so ordering must rely on step numbers and
    array positions.
    """
    varimp = variables and [(name, 1.0) for name in variables]
    return (
        run_id,
        workflow,
        step,
        datetime(2024, 1, 9 - step),
        auc_train,
        0.75 - step / 4,
        None,
        None,
        added_variable,
        varimp,
    )


@pytest.fixture(scope="module")
def log(spark):
    baseline = model(
        1,
        0,
        0.95,
        [
            "age",
            "plan.gold",
            None,
            "fee",
            PROBE_VARIABLE,
            "plan.v1.2",
            "calls",
            "plan.free",
        ],
    )
    rows = [
        baseline,
        baseline,
        model(1, 1, 0.9, ["age", PROBE_VARIABLE, "fee"]),
        model(1, 2, 0.89, ["age", PROBE_VARIABLE]),
    ]
    rows += [
        model(1, 1, 0.7, None, "forward", "fee"),
        model(1, 2, math.nan, ["fee", "age"], "forward", "age"),
    ]
    rows += [
        model(2, 0, 0.85, ["fee", PROBE_VARIABLE, "age"]),
        model(3, 0, 0.99, ["age"]),
        model(4, 0, 0.9, ["age", PROBE_VARIABLE]),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.fixture(scope="module")
def settings(spark):
    columns = ["id", "age", "calls", "fee", "plan", "y"]
    enabled = ["age", "calls", "fee", "plan"]
    rows = [
        (run_id, "p", datetime(2024, 1, 1), limit, columns, enabled)
        for run_id, limit in [(1, 0.9), (2, None), (3, 0.9)]
    ]
    return spark.createDataFrame(rows, SETTINGS_SCHEMA)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_returns_variables_ranked_below_probe(log):
    assert collect_sorted_rows(
        logged_models.get_variables_below_probe(log),
        "run_id",
        "step",
        "rank",
        "probe_rank",
        "feature",
        "level",
    ) == [
        (1, 0, 5, 4, "plan", "v1.2"),
        (1, 0, 6, 4, "calls", None),
        (1, 0, 7, 4, "plan", "free"),
        (1, 1, 3, 2, "fee", None),
        (2, 0, 3, 2, "age", None),
    ]


def test_finds_removal_candidates_under_both_policies(log):
    candidates_df = logged_models.find_removal_candidates(log).filter("run_id = 1")
    assert collect_sorted_rows(
        candidates_df, "step", "policy", "feature", "weak_variables"
    ) == [
        (0, "any_level", "calls", 1),
        (0, "any_level", "plan", 2),
        (0, "skip_levels", "calls", 1),
        (1, "any_level", "fee", 1),
        (1, "skip_levels", "fee", 1),
    ]


def test_latest_step_is_selected_by_step_number_not_timestamp(log):
    latest_df = logged_models.get_latest_step(log).filter("run_id = 1")
    assert collect_sorted_rows(
        latest_df, "workflow", "step", "models", "auc_train", "variables"
    ) == [
        ("elimination", 2, 3, 0.89, ["age", PROBE_VARIABLE]),
        ("forward", 2, 2, None, ["fee", "age"]),
    ]


def test_detects_target_leakage_in_column_populated_after_outcome(spark, medium_dir):
    rows = [(1, "moved", 1, 5), (1, "price", 3, 5), (0, None, 2, 5), (0, None, 4, 5)]
    leakage_df = detect_target_leakage(
        spark.createDataFrame(rows, "y int, reason string, age int, flat int"),
        Label("y"),
    )
    assert sorted(leakage_df.collect()) == [
        ("age", pytest.approx(1 / 3), False),
        ("flat", 0, False),
        ("reason", 1, True),
    ]
    assert collect_sorted_rows(
        profiles.target_leak_check(spark, medium_dir).filter("leaks"), "column_name"
    ) == [("cancel_reason",)]


def test_counts_key_overlap_between_train_and_validation(spark):
    train, valid = (
        spark.createDataFrame(zip(ids), "id int")
        for ids in ([1, 1, 2, None], [1, 1, 1, 3, 4, None])
    )
    columns = (
        "key_column",
        "train_keys",
        "valid_keys",
        "shared_keys",
        "valid_rows",
        "valid_rows_seen",
    )
    assert collect_sorted_rows(
        compute_split_overlap(train, valid, ["id"]), *columns
    ) == [("id", 2, 3, 1, 5, 3)]


def test_summarizes_header_spellings_and_collisions(spark):
    lines = [("a", 1, "ID|Fee|FEE"), ("a", 2, "1|2|3"), ("b", 7, "id|Fee")]
    summary_df = summarize_header_spellings(
        spark.createDataFrame(
            lines, "file_name string, line_no bigint, line_text string"
        )
    )
    expected = [
        ("fee", "FEE", 1, 1),
        ("fee", "Fee", 2, 1),
        ("id", "ID", 1, 0),
        ("id", "id", 1, 0),
    ]
    assert sorted(summary_df.collect()) == expected
