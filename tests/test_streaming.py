"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow.compute import field

from tests.support import (
    assert_same_rows,
    assert_same_table,
    data_files,
    connect_duckdb,
)
from tests.test_run_history import LOG_SCHEMA, model
from thresher.functions.variables import PROBE_VARIABLE
from thresher.operators import lookup
from thresher.queries import streams
from thresher.queries.equivalent_sql import equivalent_sql
from thresher.queries.folder import EXTRACT_TYPES, DataFolder
from thresher.streaming.extract_ingest import ExtractIngest
from thresher.streaming.run_monitor import RunMonitor


def simulate_arrivals(source_dir: str, data_dir: Path, table: str, output_dir: Path):
    """Write a table as three files in reverse order, deleting the second batch's commit to force a replay."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    (data_dir / f"{table}.parquet").mkdir(parents=True)
    for static_table in ("feature_dictionary", "run_settings"):
        shutil.copy(f"{source_dir}/{static_table}.parquet", data_dir)
    size = len(rows) // 3 + 1
    for part in (2, 1, 0):
        if part == 0:
            commits = list(output_dir.glob("**/checkpoint/commits/*1*"))
            assert commits
            for commit in commits:
                commit.unlink()
        pq.write_table(
            rows.slice(part * size, size),
            data_dir / f"{table}.parquet" / f"{part}.parquet",
        )
        yield


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_sample_upkeep", "churn_train"),
        ("stream_run_monitor", "run_log"),
        ("stream_model_auc", "model_scores"),
        ("stream_feature_health", "churn_train"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, name, table
):
    for _ in simulate_arrivals(awkward_dir, tmp_path / "data", table, tmp_path / "out"):
        result = getattr(streams, name)(spark, tmp_path / "data", str(tmp_path / "out"))
    assert_same_table(
        result, connect_duckdb(awkward_dir).sql(equivalent_sql()[name]).to_arrow_table()
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_run_monitor", "run_log"), ("stream_model_auc", "model_scores")],
)
def test_single_row_batch_rewrites_one_bucket_per_table(
    spark, medium_dir, tmp_path, name, table
):
    rows = pq.read_table(f"{medium_dir}/{table}.parquet")
    job = getattr(streams, name)
    output = tmp_path / "out"
    shutil.copy(f"{medium_dir}/run_settings.parquet", tmp_path)
    pq.write_to_dataset(rows, tmp_path / f"{table}.parquet")
    job(spark, tmp_path, str(output))
    files_before = data_files(output)
    predicate = (
        field("workflow") == "elimination"
        if table == "run_log"
        else (field("churn") == 1) & (field("score") > 0)
    )
    pq.write_to_dataset(rows.filter(predicate)[:1], tmp_path / f"{table}.parquet")
    job(spark, tmp_path, str(output))
    assert len(files_before) > 10 and len(data_files(output) - files_before) == 2


def test_run_registered_after_stream_start_uses_its_own_auc_limit(spark, tmp_path):
    def register_run(run_id: int, limit: float) -> None:
        settings = spark.sql(f"SELECT {run_id}L AS run_id, {limit}D AS auc_limit")
        settings.write.mode("append").parquet(data.path("run_settings"))
        first_step = spark.createDataFrame(
            [model(run_id, 0, 0.9, [PROBE_VARIABLE, "age"])], LOG_SCHEMA
        )
        first_step.coalesce(1).write.mode("append").parquet(data.path("run_log"))

    data = DataFolder(spark, tmp_path)
    register_run(1, limit=0.8)
    monitor = RunMonitor(
        data.stream("run_log"),
        lambda: data.table("run_settings"),
        str(tmp_path / "out"),
    )
    query = monitor.start(every="100 milliseconds")
    query.processAllAvailable()
    register_run(2, limit=0.95)
    query.processAllAvailable()
    query.stop()
    assert dict(monitor.read().select("run_id", "state").collect()) == {
        1: "unfinished",
        2: "below_limit",
    }


def test_ingest_joins_headers_above_broadcast_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(lookup, "broadcast_limit", lambda _: 0)
    expected = (
        connect_duckdb(awkward_dir)
        .sql(equivalent_sql()["stream_extract_ingest"])
        .to_arrow_table()
    )
    assert_same_table(streams.stream_extract_ingest(spark, awkward_dir), expected)


def test_ingest_is_exactly_once_across_restarts(spark, awkward_dir, tmp_path):
    known_lines = DataFolder(spark, awkward_dir).table("extract_lines")
    for _ in simulate_arrivals(
        awkward_dir, tmp_path / "data", "extract_lines", tmp_path / "out"
    ):
        lines = DataFolder(spark, tmp_path / "data").stream("extract_lines")
        job = ExtractIngest(
            lines, known_lines, str(tmp_path / "out"), "subscriber_id", EXTRACT_TYPES
        )
        for query in job.start():
            query.awaitTermination()
    expected = (
        connect_duckdb(awkward_dir)
        .sql(equivalent_sql()["stream_extract_ingest"])
        .fetchall()
    )
    assert_same_rows(job.summary("churn").collect(), expected)


def test_ingest_preserves_extra_fields_and_records_quarantine_reasons(spark, tmp_path):
    raw_lines = ["ID|Zone|Usage.Total", " 1 |007|5", "x|1|2", "3|4"]
    rows = [("known", i, text) for i, text in enumerate(raw_lines)] + [
        ("stray", 5, "9|9|9")
    ]
    lines = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line_text string"
    )
    lines.write.parquet(str(tmp_path / "lines.parquet"))
    stream = DataFolder(spark, tmp_path).stream("lines")
    job = ExtractIngest(
        stream,
        lines.filter("file_name = 'known'"),
        str(tmp_path / "out"),
        "id",
        ["zone"],
    )
    for query in job.start(every="100 milliseconds"):
        query.processAllAvailable()
        query.stop()
    assert job.accepted.read().collect() == [
        ("known", 1, 1, "007", [("usage.total", "5")])
    ]
    assert sorted(job.quarantine.read().collect()) == [
        ("known", 2, "x|1|2", "keyless"),
        ("known", 3, "3|4", "ragged"),
        ("stray", 5, "9|9|9", "unknown_file"),
    ]
