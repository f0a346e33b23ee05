"""Test the built-in corpus jobs on the sample tables against brute-force reference implementations."""

import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm import (
    test_decontamination,
    test_jaccard_join,
    test_pii,
    test_quality,
    test_suffix_dedup,
)
from tests.support import physical_plan
from thresher.llm import queries
from thresher.llm.__main__ import discover_corpus_jobs, main


@pytest.fixture(scope="module")
def folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def assert_rows(df, expected) -> None:
    assert Counter(map(tuple, df.collect())) == Counter(expected)
    assert {dtype for name, dtype in df.dtypes if name.startswith("n_")} == {"bigint"}


def test_quality_outliers_match_labels(spark, medium_dir):
    report_df = queries.quality_outliers(spark, medium_dir)
    expected = [
        (row[0], *test_quality.reference_statistics(row[1]))
        for row in read_rows(medium_dir, "documents")
    ]
    assert_rows(report_df.drop("kept", "distance"), expected)
    labels_by_id = {
        doc_id: bool(quality) for doc_id, quality, _ in read_rows(medium_dir, "labels")
    }
    labeled_rows = [
        row
        for row in report_df.collect()
        if row.doc_id in labels_by_id and not row.base_failed
    ]
    assert sum(not row.kept for row in labeled_rows) > 10 and all(
        row.kept == labels_by_id[row.doc_id] for row in labeled_rows
    )


def test_pii_spans_match_reference_without_shuffle_or_python_udfs(spark, medium_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = test_pii.reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in queries.BASE_KINDS)
        return doc_id, *counts, sha256(serialized_spans), serialized_spans

    spans_df = queries.personal_data_spans(spark, medium_dir)
    assert_rows(
        spans_df,
        (build_expected_row(*row[:2]) for row in read_rows(medium_dir, "documents")),
    )
    assert not any(
        node in physical_plan(spans_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_near_duplicate_classes_match_brute_force(spark, folder):
    expected = [
        row[:3]
        for row in test_jaccard_join.brute_force_classes(read_rows(folder, "documents"))
    ]
    assert any(n_links for *_, n_links in expected)
    assert_rows(queries.near_duplicate_classes(spark, folder), expected)


def test_repeated_byte_removal_matches_brute_force(spark, folder):
    expected = test_suffix_dedup.brute_force_dedup(
        read_rows(folder, "documents"), 400
    ).elements()
    assert_rows(
        queries.repeated_byte_removal(spark, folder),
        ((*row[:4], sha256(row[4])) for row in expected),
    )


def test_benchmark_contamination_matches_brute_force(spark, folder):
    reference_rows = test_decontamination.brute_force_contamination(
        read_rows(folder, "documents"), read_rows(folder, "benchmark")
    )
    expected = [
        (*row[:3], len(row[3]), sha256(",".join(sorted(map(str, row[3])))), row[4])
        for row in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, folder), expected)


def test_cli_writes_job_output(spark, folder, tmp_path):
    assert len(discover_corpus_jobs()) == 10
    main(["token_length_histogram", folder, str(tmp_path / "lengths")])
    assert sum(pq.read_table(tmp_path / "lengths")["n_docs"].to_pylist()) == len(
        read_rows(folder, "documents")
    )
