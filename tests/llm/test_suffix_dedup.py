import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
)
from thresher.llm.radix import find_anchor_runs, group_equal_windows
from thresher.llm.suffix_dedup import remove_repeated_bytes


def brute_force_dedup(rows, window_size: int) -> Counter:
    encoded = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    expected = Counter()
    for row, data in zip(rows, encoded):
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window_size + 1):
            if window_counts[data[i : i + window_size]] > 1:
                removed_mask[i : i + window_size] = True
        grouped = itertools.groupby(zip(removed_mask, data), lambda pair: pair[0])
        runs = [
            (is_removed, bytes(byte for _, byte in run)) for is_removed, run in grouped
        ]
        retained_runs = [run for is_removed, run in runs if not is_removed]
        text = row[1] and "".join(run.decode(errors="ignore") for run in retained_runs)
        expected[
            row[0],
            len(data),
            removed_mask.sum(),
            len(runs) - len(retained_runs),
            b"".join(retained_runs),
            text,
        ] += 1
    return expected


def summarize_results(rows) -> Counter:
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept_bytes), r.text)
        for r in rows
    )


@settings(deadline=None)
@given(st.text("ab", max_size=120), st.integers(1, 20))
def test_groups_duplicate_windows_in_sorted_order(text, window_size):
    data = text.encode()
    starts = np.arange(max(len(text) - window_size + 1, 0))
    duplicate_starts, is_group_start = group_equal_windows(
        np.frombuffer(data, np.uint8), starts, np.zeros(len(starts)), window_size
    )
    sorted_groups = itertools.groupby(
        sorted(starts, key=lambda i: data[i : i + window_size]),
        lambda i: data[i : i + window_size],
    )
    expected = [
        group
        for group in (list(members) for _, members in sorted_groups)
        if len(group) > 1
    ]
    assert [
        group.tolist()
        for group in np.split(duplicate_starts, np.flatnonzero(is_group_start))[1:]
    ] == expected


@settings(deadline=None)
@given(st.text("ab", min_size=12, max_size=200), st.integers(1, 8))
def test_equal_windows_share_a_repeated_anchor(text, n_candidates):
    data = np.frombuffer(text.encode(), np.uint8)
    window_size = 8
    (runs,) = find_anchor_runs(
        data, np.ones(len(data), bool), window_size, n_candidates
    )
    anchors = np.repeat(runs[2], runs[1])
    assert len(anchors) == len(text) - window_size + 1
    for offset, anchor in enumerate(anchors):
        if (first_offset := text.find(text[offset : offset + window_size])) < offset:
            assert (
                anchors[first_offset] == anchor and runs[3][runs[2] == anchor].sum() > 1
            )


def test_default_window_size_matches_brute_force_on_duplicates_and_edge_cases(spark):
    rng = random.Random(13)
    passage = random_text(rng)
    duplicate_text = random_text(rng, 5)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399)
    )
    texts = [random_text(rng, 1) + passage + random_text(rng, 1) for _ in range(8)] + [
        duplicate_text,
        duplicate_text,
        duplicate_text[300:1000],
    ]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        below_threshold,
        below_threshold,
        "z" * 400,
        "y" * 401,
    ]
    texts += [
        "ha " * 30_000 + random_text(rng),
        random_text(rng) * 2,
        f"é{passage}é",
        f"©{passage}è",
    ]
    rows = [*enumerate(texts), *edge_case_rows(rng, long_lines=500)]
    actual = remove_repeated_bytes(make_documents(spark, rows)).collect()
    assert summarize_results(actual) == brute_force_dedup(rows, 400)
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("size", [7, 60])
def test_finds_matches_across_chunks_of_split_buckets(spark, size, session_setting):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    rng = random.Random(14)
    passage = random_text(rng)[: size + 5]

    def random_padding() -> str:
        return "".join(rng.choices("abé€", k=rng.randint(0, size)))

    rows = [
        (doc_id, random_padding() + passage + random_padding()) for doc_id in range(300)
    ]
    actual = remove_repeated_bytes(
        make_documents(spark, rows), size, chunk_bytes=40 * size
    ).collect()
    assert summarize_results(actual) == brute_force_dedup(rows, size)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).collect() == []
