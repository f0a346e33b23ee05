import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    make_documents,
    edge_case_rows,
    table,
    random_words,
)
from thresher.llm.decontamination import (
    EXCERPT_WORDS,
    drop_contaminated,
    mark_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def normalised_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(rows, benchmark_rows) -> list[tuple]:
    item_ngrams = [
        (item_id, tuple(item_words[i : i + 13]))
        for item_id, item_words in (
            (item_id, normalised_words(text)) for item_id, text in benchmark_rows
        )
        for i in range(max(len(item_words) - 12, 1) if item_words else 0)
    ]
    benchmark_ngrams = {ngram for _, ngram in item_ngrams}
    lengths = {len(ngram) for _, ngram in item_ngrams}
    expected = []
    for doc_id, text, *_ in rows:
        text = tuple(normalised_words(text))
        matches = [
            (i, n)
            for n in lengths
            for i in range(len(text) - n + 1)
            if text[i : i + n] in benchmark_ngrams
        ]
        hit_positions, matched_ngrams = {i + k for i, n in matches for k in range(n)}, {
            text[i : i + n] for i, n in matches
        }
        item_ids = sorted(
            {item_id for item_id, ngram in item_ngrams if ngram in matched_ngrams}
            - {None}
        )
        clean_words = tuple(
            word for i, word in enumerate(text) if i not in hit_positions
        )
        expected.append(
            (
                doc_id,
                len(text),
                len(hit_positions),
                tuple(item_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(text),
                clean_words,
            )
        )
    return expected


@pytest.fixture(scope="module")
def case() -> tuple[list, list]:
    rng = random.Random(15)
    long_passage = random_words(rng, 40)
    short_passage = random_words(rng, 20)
    ngram = random_words(rng, 13)
    benchmark_rows = [
        (10, " ".join(long_passage)),
        (9, " ".join(long_passage[20:] + short_passage)),
        (9, " ".join(ngram)),
        (3, "Ärger, 42!"),
    ]
    benchmark_rows += [(4, "solo"), (5, "?!"), (6, None), (None, "no id here")]
    texts = [
        ", ".join(long_passage).upper(),
        " ".join(long_passage[:12]),
        "-".join(long_passage[5:18]),
        "ärger 42",
        "(ÄRGER_42) left",
        "Ärger",
    ]
    texts += [
        "No id here",
        "solo solo x SOLO",
        " ".join(ngram + ["x"] * 247),
        " ".join(ngram + ["x"] * 248),
    ]
    for start in range(0, 50, 2):
        texts.append(
            " ".join(
                random_words(rng, start)
                + (long_passage + short_passage)[start:][: rng.randint(10, 30)]
                + random_words(rng, 9)
            )
        )
    texts += [
        " ".join(["x"] * (EXCERPT_WORDS - offset) + ngram) for offset in (0, 1, 12, 13)
    ]
    return [
        *enumerate(texts),
        (None, "solo"),
        (None, "solo"),
        *edge_case_rows(rng),
    ], benchmark_rows


@pytest.mark.parametrize("broadcast_windows", [20, 10**6])
def test_hits_match_brute_force_with_single_or_multiple_scans(
    spark, case, broadcast_windows
):
    rows, benchmark_rows = case
    marked_df = mark_contamination(
        make_documents(spark, rows),
        table(spark, benchmark_rows, BENCHMARK_SCHEMA),
        broadcast_windows=broadcast_windows,
    )
    actual = marked_df.collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            row.contaminated,
            tuple(normalised_words(row.clean_text)),
        )
        for row in actual
    ) == Counter(brute_force_contamination(rows, benchmark_rows))
    by_id = {row.doc_id: row for row in actual}
    assert (
        by_id[4].clean_text == "(left"
        and by_id[8].contaminated
        and not by_id[9].contaminated
    )
    assert all(row.clean_text == row.text for row in actual if not row.n_hit)
    assert_extra_columns_preserved(actual)


def test_drops_contaminated_documents(spark, case):
    rows, benchmark_rows = case
    actual = drop_contaminated(
        make_documents(spark, rows), table(spark, benchmark_rows, BENCHMARK_SCHEMA)
    ).collect()
    assert row_multiset(actual, "doc_id") == Counter(
        row[:1] for row in brute_force_contamination(rows, benchmark_rows) if not row[4]
    )
    assert_extra_columns_preserved(actual)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        mark_contamination(
            make_documents(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    (row,) = mark_contamination(
        make_documents(spark, [(1, "a b")]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
