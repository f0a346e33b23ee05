"""Tests for the query plan properties that scalability depends on."""

import re

import numpy as np
import pyarrow as pa

from tests.support import assert_same_rows, physical_plan
from thresher.operators import logged_models, mrmr, screening, skew
from thresher.operators.dictionary import Features
from thresher.operators.labels import Label
from thresher.queries import profiles, scores


def test_distinct_counts_avoid_single_partition_shuffle(spark, medium_dir):
    assert "SinglePartition" not in physical_plan(
        profiles.approx_level_counts(spark, medium_dir)
    )


def test_bootstrap_streams_partitions_and_reads_only_validation_scores(
    spark, medium_dir
):
    plan = physical_plan(scores.bootstrap_auc_interval(spark, medium_dir))
    assert (
        "MapInArrow" in plan
        and "FlatMapGroups" not in plan
        and "SinglePartition" not in plan
    )
    assert "EqualTo(split,valid)" in plan and "subscriber_id" not in plan


def test_mrmr_task_output_size_is_independent_of_row_count(monkeypatch):
    monkeypatch.setattr(mrmr, "CELLS_PER_BLOCK", 300)
    counter = mrmr.JointBinCounter([[0.5, 1.0]] * 2, [[10, 20]])
    rng = np.random.default_rng(1)
    for num_rows in (500, 20_000):
        numbers = rng.random((num_rows, 2))
        levels = rng.choice([10, 20], (num_rows, 1))
        batch = pa.record_batch({"numbers": list(numbers), "levels": list(levels)})
        joint_counts = pa.Table.from_batches(
            counter.count(iter([batch]), *counter.shares_of_pairs())
        )["counts"].to_pylist()
        assert [len(counts) for counts in joint_counts] == [2, 4, 4, 2, 4, 2] and set(
            map(sum, joint_counts)
        ) == {num_rows}


def test_within_group_auc_partition_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    tasks = spark.sparkContext.defaultParallelism + 5
    df = spark.range(10 * tasks).selectExpr(
        "id DIV 2 AS account", "int(id % 2) AS y", "id AS up", "-id AS down"
    )
    auc_df = screening.compute_within_group_auc(
        df, Features.of(["up", "down"]), Label("y"), "account"
    )
    assert re.search(
        rf"hashpartitioning\(_group#\w+, {tasks}\), REPARTITION_BY_NUM",
        physical_plan(auc_df),
    )
    assert_same_rows(
        auc_df.collect(),
        [
            ("up", 5 * tasks, 5 * tasks, 1.0, 1.0),
            ("down", 5 * tasks, 5 * tasks, 0.0, 0.0),
        ],
    )


def test_grouped_importance_partition_count_scales_with_entry_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
    tasks = spark.sparkContext.defaultParallelism + 5
    varimp = "array(('a.x' AS variable, 1D AS importance), ('a.y' AS variable, 2D AS importance)) AS varimp"
    metrics = (f"0.9D AS {name}" for name in logged_models.METRICS)
    log_df = spark.range(2 * tasks).selectExpr(
        "id AS run_id", "string(id) AS workflow", "id AS step", varimp, *metrics
    )
    ranked_df = logged_models.compute_grouped_importance(log_df)
    assert f", {tasks}), REPARTITION_BY_NUM" in physical_plan(ranked_df)
    assert_same_rows(
        ranked_df.collect(),
        [(i, str(i), i, "a", 2, 3.0, 1.0, 1, False) for i in range(2 * tasks)],
    )
