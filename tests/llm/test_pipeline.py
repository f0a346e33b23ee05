import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    random_sentence,
    table,
)
from tests.llm.test_tokens import load_reference_tokenizer
from thresher.plans.parallel import run_concurrently

FOOTER = "Subscribe to our newsletter."


def make_documents_with_lengths(spark, rows):
    return make_documents(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("bigint"), "n_lines": F.lit("mine")}
    )


def test_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(16)
    clean_texts = [random_text(rng) for _ in range(80)]
    question = random_sentence(rng, 20)
    texts = [f"{text}\n{FOOTER}" for text in clean_texts]
    texts += [
        "Too short.",
        random_text(rng).replace(" ", "### "),
        clean_texts[3],
        f"{clean_texts[4]} More.",
    ]
    texts += [f"{random_text(rng)} {question}", *[random_text(rng)] * 12]
    edge_cases = edge_case_rows(rng, long_lines=100)
    rows = [
        (i, text, "en", f"site{i % 12}") for i, text in enumerate(texts)
    ] + edge_cases
    make_documents_with_lengths(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [(1, question)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()
    long_doc_tokens = [
        token for row in chunks if row.doc_id == 9003 for token in row.ids
    ]
    actual = [
        (9003, long_doc_tokens),
        *((row.doc_id, row.ids) for row in chunks if row.doc_id != 9003),
    ]
    tokenizer = load_reference_tokenizer()
    expected = {
        *enumerate(clean_texts),
        (len(texts) - 12, texts[-1]),
        *(row[:2] for row in edge_cases[3:8]),
    }
    assert Counter(
        (doc_id, tokenizer.decode(token_ids[:-1])) for doc_id, token_ids in actual
    ) == Counter(expected)


def test_text_duplicated_across_sources_is_packed_once_unmodified(spark, tmp_path):
    rng = random.Random(18)
    text = random_text(rng)
    question = random_sentence(rng, 20)
    rows = [(i, text, "en", f"site{i}") for i in range(12)]
    make_documents_with_lengths(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [(1, question)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [
        (row.doc_id, load_reference_tokenizer().decode(row.ids[:-1])) for row in chunks
    ] == [(0, text)]


def test_deletes_intermediate_table_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_paths, existing_inputs_by_stage = [], []

    def add_one(spark, docs, sf_dir):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        existing_inputs_by_stage.append(
            [i for i, path in enumerate(input_paths) if path.exists()]
        )
        return docs.selectExpr("id + 1 AS id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("add_one", add_one)] * 4)
    spark.range(1).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == [(4,)]
    assert existing_inputs_by_stage == [[0], [0, 1], [0, 2], [0, 3]]
    assert [path.exists() for path in input_paths] == [True, False, False, False]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, medium_dir, name, stage):
    rows = edge_case_rows(random.Random(17), long_lines=100)
    docs = make_documents_with_lengths(
        spark, rows + [(i, f"Hello {i}\n{FOOTER}", None, f"site{i}") for i in range(10)]
    )
    result_df, empty_result_df = run_concurrently(
        spark,
        [lambda df=df: stage(spark, df, medium_dir) for df in (docs, docs.limit(0))],
    )
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
    actual = result_df.collect()
    if name == "packing":
        assert row_multiset(actual, "piece")[0,] == docs.count()
        return
    assert result_df.dtypes == docs.dtypes and len(actual) == {
        "quality": 5,
        "near_duplicates": 18,
    }.get(name, 19)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        and row.n_lines == "mine"
        for row in actual
    )
    assert (name == "line_dedup") == (("Hello 3",) in row_multiset(actual, "text"))
    assert_extra_columns_preserved(actual)
