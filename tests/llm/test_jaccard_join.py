import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    make_documents,
    edge_case_rows,
    table,
    random_words,
)
from tests.support import physical_plan
from thresher.llm import jaccard_join, minhash
from thresher.llm.components import connected_components
from thresher.llm.documents import document_key
from thresher.llm.jaccard_join import keep_one_per_class, similarity_classes
from thresher.llm.minhash import SimilaritySettings
from thresher.llm.tiles import tile_rows
from thresher.sources.storage import scratch_tables, stored


def brute_force_classes(rows) -> list[tuple]:
    """Return ``(doc_id, class_id, n_links, component)`` for each row by comparing all pairs."""
    doc_words = [re.findall(r"[^\W_]+", (row[1] or "").lower()) for row in rows]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in doc_words
    ]
    link_counts, components = [0] * len(rows), list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    member_ids = [
        [
            row[0]
            for row, label in zip(rows, components)
            if label == component and row[0] is not None
        ]
        for component in components
    ]
    return [
        (row[0], min(ids, default=None), *rest)
        for row, ids, *rest in zip(rows, member_ids, link_counts, components)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(10)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        edit_positions = rng.sample(range(len(words)), num_edits)
        return [
            f"new{rng.random():.9f}"[5:] if i in edit_positions else word
            for i, word in enumerate(words)
        ]

    original = random_words(rng, 150)
    sliding_window_words = random_words(rng, 300)
    boundary_words = [f"w{i}" for i in range(14)]
    texts = [replace_random_words(original, rng.randint(0, 4)) for _ in range(60)]
    texts += [sliding_window_words[start : start + 100] for start in range(0, 200, 8)]
    texts += [
        boundary_words,
        boundary_words[:12],
        boundary_words[3:],
        ["Two", "words!"],
        ["two,", "WORDS"],
        ["two"],
        ["..."],
        ["..."],
    ]
    texts += [random_words(rng, 40) + original[:60] for _ in range(30)]
    rng.shuffle(texts)
    return (
        [(i, " ".join(text)) for i, text in enumerate(texts)]
        + [(None, " ".join(boundary_words))]
        + edge_case_rows(rng)
    )


@pytest.mark.parametrize("block_texts", [7, 1024])
def test_classes_and_link_counts_match_brute_force(
    spark, rows, block_texts, session_setting
):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    actual = similarity_classes(
        make_documents(spark, rows), block_texts=block_texts
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row[:3] for row in brute_force_classes(rows)
    )


def test_counts_template_variants_without_pairwise_comparison(spark, monkeypatch):
    template = " ".join(random_words(random.Random(18), 200))
    tile_row_counts = []

    def spy_tile_rows(assignments, texts):
        tile_row_counts.append(tile_rows(assignments, texts).count())
        return tile_rows(assignments, texts)

    monkeypatch.setattr(jaccard_join, "tile_rows", spy_tile_rows)
    docs = make_documents(spark, [(i, f"{template} page{i // 2}") for i in range(6000)])
    assert row_multiset(similarity_classes(docs).collect(), "class_id", "n_links") == {
        (0, 5999): 6000
    }
    assert tile_row_counts[0] < 100


def test_only_texts_sharing_a_bucket_are_candidates(spark, monkeypatch):
    rng = random.Random(19)
    candidates = []
    original_candidate_texts = jaccard_join._candidate_texts

    def spy_candidate_texts(*dfs):
        candidates.extend(
            (row.key.id, row.copies) for row in original_candidate_texts(*dfs).collect()
        )
        return original_candidate_texts(*dfs)

    monkeypatch.setattr(jaccard_join, "_candidate_texts", spy_candidate_texts)
    texts = [" ".join(random_words(rng, 100)) for _ in range(30)]
    rows = [
        *enumerate(texts),
        (30, f"{texts[0]} more"),
        (31, texts[0]),
        (32, texts[1]),
        *[(0, texts[0])] * 15,
    ]
    actual = similarity_classes(make_documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row[:3] for row in brute_force_classes(rows)
    )
    assert sorted(candidates) == [(0, 17), (30, 1)]


def test_keeps_one_complete_row_per_class(spark, rows):
    actual = keep_one_per_class(make_documents(spark, rows)).collect()
    assert row_multiset(actual, "doc_id") == Counter(
        {row[3]: (row[1],) for row in brute_force_classes(rows)}.values()
    )
    assert_extra_columns_preserved(actual)


def test_candidate_lookup_and_deduplication_each_shuffle_text_once(
    spark, rows, session_setting
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = stored(make_documents(spark, rows[:5]).select("doc_id", "text"))
    corpus_df = docs.withColumn("key", document_key())
    signatures_df = stored(corpus_df.selectExpr("key", "1 AS copies"))
    for df in (
        jaccard_join._candidate_texts(corpus_df, signatures_df, signatures_df),
        keep_one_per_class(docs),
    ):
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", physical_plan(df))
        assert (
            sum(
                "text#" in columns or "first#" in columns for columns in exchange_inputs
            )
            == 1
        )


def test_empty_input_returns_no_classes(spark):
    assert similarity_classes(make_documents(spark, [])).collect() == []


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    rng = np.random.default_rng(11)
    settings = SimilaritySettings(shingle_words=1)
    for overlap, expected_pairs in [(400, 500), (200, 0)]:
        unions = rng.integers(2**62, size=(500, 500))
        set_size = (500 + overlap) // 2
        signatures = minhash.minhash_signatures(
            pa.array([*unions[:, :set_size], *unions[:, -set_size:]]), settings
        )
        assert np.mean(signatures[:500] == signatures[500:]) == pytest.approx(
            overlap / 500, abs=0.01
        )
        assert (
            len(
                minhash.prune_pairs(
                    signatures, np.arange(500), np.arange(500, 1000), settings
                )[0]
            )
            == expected_pairs
        )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    assert SimilaritySettings().posterior(22, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


def test_jaccard_is_exact_across_multiple_bitmaps():
    sets = [
        np.arange(start, start + 100_000, dtype=np.uint64)
        for start in (0, 20_000, 200_000)
    ]
    assert minhash.jaccard(sets, np.array([0, 0]), np.array([1, 2])).tolist() == [
        80 / 120,
        0,
    ]


def test_connected_components_of_shuffled_path_and_pair(spark):
    path = random.Random(12).sample(range(10, 30), 20)
    with scratch_tables() as store:
        edges_df = table(
            spark, [*itertools.pairwise(path), (2, 1), (1, 2), (5, 5)], "a int, b int"
        )
        assert dict(connected_components(edges_df, store).collect()) == {
            2: 1
        } | dict.fromkeys(range(11, 30), 10)
