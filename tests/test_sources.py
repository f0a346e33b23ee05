"""Tests for reading and writing files and tables. All malformed inputs are synthetic."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, data_files
from thresher.operators.dictionary import Features
from thresher.queries import history, inputs
from thresher.queries.folder import DataFolder
from thresher.sources import delimited, lists
from thresher.sources.reduced_tables import write_reduced_tables
from thresher.sources.snapshots import NUM_VERSION_SLOTS, SnapshotTable
from thresher.sources.typed_exports import TypedExports


def test_delimited_table_round_trip(spark, awkward_dir, tmp_path):
    source_df = DataFolder(spark, awkward_dir).train.drop("fee")
    delimited.write_table(source_df, str(tmp_path / "train"))
    result_df = delimited.read_table(
        spark, str(tmp_path / "train"), dict(source_df.dtypes), multiline=True
    )
    assert result_df.dtypes == source_df.dtypes
    assert_same_rows(result_df.collect(), source_df.collect())


def test_rejects_case_insensitive_duplicate_headers(spark, tmp_path):
    (tmp_path / "t.csv").write_text("Spend|SPEND\n1|2\n")
    with pytest.raises(ValueError, match="spend"):
        delimited.read_table(spark, str(tmp_path / "t.csv"))


def test_line_numbers_are_continuous_across_file_splits(
    spark, tmp_path, session_setting
):
    files = {
        "big.csv": [f"line {i}" if i % 9 else "" for i in range(1, 3000)],
        "small.csv": ["a", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    session_setting("spark.sql.files.maxPartitionBytes", "1000")
    actual = [
        (Path(name).name, *rest)
        for name, *rest in delimited.read_lines(spark, str(tmp_path)).collect()
    ]
    assert_same_rows(
        actual,
        [
            (name, i, line)
            for name, lines in files.items()
            for i, line in enumerate(lines)
        ],
    )


def test_export_columns_are_resolved_from_each_file_header(spark, tmp_path, caplog):
    caplog.set_level("INFO", "thresher")
    (tmp_path / "extract_lines").mkdir()
    (tmp_path / "extract_lines" / "a.csv").write_text(
        "SUBSCRIBER_ID|Postal_Zone\n1|007\n\nx|\n"
    )
    (tmp_path / "extract_lines" / "b.csv").write_text(
        'postal_zone|extra|subscriber_id\r\n"a|b"|?| 2 \r\n'
    )
    rows = (
        inputs.read_delimited(spark, tmp_path)
        .select("subscriber_id", "postal_zone")
        .collect()
    )
    assert_same_rows(rows, [(1, "007"), (None, None), (2, "a|b")])
    assert "3 rows" in caplog.text


def test_dictionary_header_is_case_insensitive_and_sentinels_are_optional(
    spark, tmp_path
):
    (tmp_path / "d.csv").write_text(
        "TYPE|Feature|Used\nNumerical|Fee |True\nDate|b|0\n||maybe\n"
    )
    assert lists.read_dictionary(spark, str(tmp_path / "d.csv")).collect() == [
        (1, "Fee ", True, "Numerical", None),
        (2, "b", False, "Date", None),
        (3, None, None, None, None),
    ]
    (tmp_path / "bad.csv").write_text("feature|type\na|Numerical\n")
    with pytest.raises(ValueError, match="used"):
        lists.read_dictionary(spark, str(tmp_path / "bad.csv"))


def test_write_reduced_tables_overwrites_output_and_lists_features(
    spark, awkward_dir, tmp_path
):
    splits = DataFolder(spark, awkward_dir).splits
    write_reduced_tables(splits, Features.of(["age"]), ["churn"], str(tmp_path))
    written = write_reduced_tables(
        splits, Features.of(["rare"], ["plan"]), ["churn"], str(tmp_path)
    )
    assert written["valid"].count() == splits["valid"].count()
    assert spark.read.parquet(str(tmp_path / "valid")).columns == [
        "churn",
        "plan",
        "rare",
    ]
    assert (tmp_path / "chosen_features.csv").read_text() == "feature\nplan\nrare\n"


def test_sample_has_ten_percent_of_rows_and_is_written_with_all_columns(
    spark, medium_dir, tmp_path
):
    train = DataFolder(spark, medium_dir).train
    sample = inputs.sample_rows(spark, medium_dir)
    assert (
        sample.count() == pytest.approx(train.count() / 10, rel=0.15)
        and sample.exceptAll(train).isEmpty()
    )
    inputs.write_sample(spark, medium_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "train")).collect(), sample.collect()
    )


def test_malformed_log_lines_are_quarantined_and_never_executed(spark, tmp_path):
    (tmp_path / "log_lines").mkdir()
    code = f"open('{tmp_path}/ran', 'w')"
    (tmp_path / "log_lines" / "log.csv").write_text(
        f"auc_train;varimp\n0.9;{{}}\n\n0.9;{code}\n0.9\n"
    )
    assert history.read_run_log(spark, tmp_path, str(tmp_path)).select(
        "line_no", "rank"
    ).collect() == [(1, 0)]
    quarantine = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .select("line_no", "reason")
        .collect()
    )
    assert sorted(quarantine) == [(3, "bad_varimp"), (4, "ragged")]
    assert not (tmp_path / "ran").exists()


def test_write_run_log_is_idempotent(spark, awkward_dir, tmp_path):
    first = history.write_run_log(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(
        history.write_run_log(spark, awkward_dir, str(tmp_path)).collect(), first
    )


def test_consensus_ranking_writes_one_file_per_project(spark, awkward_dir, tmp_path):
    ranks = history.consensus_ranking(spark, awkward_dir, str(tmp_path)).filter(
        "project_name = 'main'"
    )
    written = lists.read_ranking(
        spark, str(tmp_path / "rankings" / "project_name=main")
    ).collect()
    assert written and sorted(written) == sorted(
        ranks.select("rank", "feature").collect()
    )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint, value bigint")
    table.replace(spark.range(3).selectExpr("id", "0L AS value"), batches=["first"])
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(3).selectExpr(
                "id", "IF(id < 2, id, raise_error('stop')) AS value"
            ),
            None,
            ["second"],
        )

    reopened = SnapshotTable(spark, str(tmp_path), "id bigint, value bigint")
    assert reopened.batches() == ["first"]
    for value in range(1, 5):
        reopened.upsert(
            spark.range(2, 4).selectExpr("id", f"{value}L AS value"), ["id"]
        )
    assert sorted(reopened.read().collect()) == [(0, 0), (1, 0), (2, 4), (3, 4)]


def test_single_row_upsert_rewrites_one_bucket_and_restarts_do_not_leak_files(
    spark, tmp_path
):
    def open_table() -> SnapshotTable:
        return SnapshotTable(
            spark, str(tmp_path), "id bigint, value bigint", ["id"], buckets=4
        )

    open_table().upsert(spark.range(50).selectExpr("id", "0L AS value"), ["id"])
    for value in range(1, 6):
        files_before = data_files(tmp_path)
        open_table().upsert(
            spark.range(7, 8).selectExpr("id", f"{value}L AS value"), ["id"]
        )
        assert len(data_files(tmp_path) - files_before) == 1
    assert len(data_files(tmp_path)) == 3 + NUM_VERSION_SLOTS
    assert dict(open_table().read().collect()) == dict.fromkeys(range(50), 0) | {7: 5}

    empty_df = open_table().read().limit(0)
    first_bucket_count = open_table().read([0]).count()
    assert open_table().upsert(empty_df, ["id"]) == set()
    open_table().replace(empty_df, buckets=[0])
    assert open_table().read().count() == 50 - first_bucket_count


def test_each_export_is_written_with_its_own_schema(spark, tmp_path):
    files = {
        "a": ["ID|Zone|Fee|fee", "007|007|1|x", " 2 ||1e1|y"],
        "b": ["id|On.Date", "x|2024-02-29"],
        "c": ["id"],
    }
    rows = [
        (name, i, text) for name, lines in files.items() for i, text in enumerate(lines)
    ]
    exports = TypedExports(spark, str(tmp_path))
    exports.write(
        spark.createDataFrame(
            rows, "file_name string, line_no bigint, line_text string"
        ),
        ["zone"],
    )
    assert exports.read_file("a").dtypes == [
        ("fee", "double"),
        ("id", "int"),
        ("zone", "string"),
    ]
    assert sorted(exports.read_file("a").collect()) == [
        (1.0, 7, "007"),
        (10.0, 2, None),
    ]
    assert exports.read_file("b").dtypes == [("id", "string"), ("on.date", "date")]
    assert dict(spark.read.parquet(str(tmp_path / "row_counts")).collect()) == {
        "a": 2,
        "b": 1,
        "c": 0,
    }


def test_update_dictionary_from_selection_is_idempotent(spark, awkward_dir, tmp_path):
    first = history.update_dictionary_from_selection(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    second = history.update_dictionary_from_selection(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert {row.action for row in first} == {"inserted", "updated", "unchanged"}
    assert_same_rows(second, [(*row[:3], "unchanged") for row in first])


def test_reads_project_dictionary_from_csv(spark, awkward_dir, tmp_path):
    shutil.copy(f"{awkward_dir}/churn_train.parquet", tmp_path)
    (tmp_path / "feature_dictionary.csv").write_text(
        "feature|used|type|missing\nAGE|true|Numerical|-1\n"
    )
    assert inputs.read_dictionary(spark, tmp_path).collect() == [
        (1, "age", True, "Numerical", -1.0, "enabled")
    ]


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("header", ["\ufeffId|Fee|Note", "Id|Fee|"])
def test_read_table_handles_bom_and_unnamed_column(spark, tmp_path, header, multiline):
    (tmp_path / "t.csv").write_text(f'{header}\r\n1||5" disk\r\n', encoding="utf-8")
    df = delimited.read_table(spark, str(tmp_path / "t.csv"), multiline=multiline)
    assert df.columns[:2] == ["id", "fee"] and df.collect() == [("1", None, '5" disk')]
