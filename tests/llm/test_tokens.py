import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import row_multiset, make_documents, edge_case_rows, random_text
from thresher.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from thresher.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from thresher.llm.tokens import (
    DEFAULT_TOKENIZER_FILE,
    LONG_WHITESPACE_THRESHOLD,
    Tokenizer,
    load_encoder,
)


def load_reference_tokenizer(
    filename: str = DEFAULT_TOKENIZER_FILE,
) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_reference_tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_encoder(load_reference_tokenizer().to_str())


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    return [
        (doc_id, random_text(rng)[: rng.randint(1, 500)]) for doc_id in range(200)
    ] + edge_case_rows(rng, long_lines=200)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=5)
        | st.sampled_from(
            [" ", "\n", "\x85", "\x1c", "'s", "'LL", "12", "<|endoftext|>"]
        )
    )
)
def test_fast_encoder_matches_reference_tokenizer(encode, ids_of, parts):
    assert encode("".join(parts)).tolist() == ids_of("".join(parts))


def test_encoder_handles_long_whitespace_and_other_tokenizer_types(encode, ids_of):
    text = "a" + "\n" * (LONG_WHITESPACE_THRESHOLD + 5) + "b"
    assert encode(text).tolist() == ids_of(text)
    word_tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    assert (
        load_encoder(word_tokenizer.to_str())("Two Words").tolist()
        == word_tokenizer.encode("Two Words", add_special_tokens=False).ids
    )


def test_length_histogram_totals_truncation_and_quantiles(
    spark, tokenizer, rows, ids_of
):
    lengths = np.sort([len(ids_of(row[1])) for row in rows])
    histogram_df = length_histogram(make_documents(spark, rows), tokenizer)
    actual = histogram_df.collect()
    assert {row.n_tokens: row.n_docs for row in actual} == Counter(lengths.tolist())
    for row in actual:
        tail_lengths = lengths[lengths >= row.n_tokens]
        assert (row.total_docs, row.total_tokens) == (len(lengths), lengths.sum())
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            tail_lengths.sum(),
        )
        assert row.truncated_tokens == np.minimum(lengths, row.n_tokens).sum()
        assert row.quantile == pytest.approx(np.mean(lengths <= row.n_tokens))

    limits = [0, 1, 77, 5000, 10**7]
    probabilities = [0.0, 0.1, 0.5, 0.999, 1.0]
    assert sorted(map(tuple, truncated_totals(histogram_df, limits).collect())) == [
        (limit, (lengths > limit).sum(), np.minimum(lengths, limit).sum())
        for limit in limits
    ]
    assert sorted(
        map(tuple, length_quantiles(histogram_df, probabilities).collect())
    ) == [
        (probability, np.quantile(lengths, probability, method="inverted_cdf"))
        for probability in probabilities
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert length_histogram(make_documents(spark, []), tokenizer).collect() == []
    assert pack_documents(make_documents(spark, []), tokenizer).collect() == []


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_packer_always_selects_best_fit_sequence(case):
    capacity, lengths = case
    packer = BestFitPacker(capacity)
    remaining_capacity = defaultdict(lambda: capacity)
    for length in lengths:
        best_fit = min(
            (
                remaining
                for remaining in remaining_capacity.values()
                if remaining >= length
            ),
            default=capacity,
        )
        sequence_id, offset = packer.add(length)
        assert remaining_capacity[sequence_id] == best_fit == capacity - offset
        remaining_capacity[sequence_id] -= length


@pytest.mark.parametrize("shard_pieces", [150, 10_000])
def test_packing_is_contiguous_efficient_and_lossless(
    spark, tokenizer, rows, ids_of, shard_pieces
):
    capacity, rows = 128, rows + [(None, None)] * 100
    packed_df = pack_documents(
        make_documents(spark, rows), tokenizer, capacity, shard_pieces=shard_pieces
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*ids_of(text), 0]
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        expected.update(
            (doc_id, i, start, tuple(ids[start:end]))
            for i, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        )
    assert (
        Counter((row.doc_id, row.piece, row.start, tuple(row.ids)) for row in pieces)
        == expected
    )
    for row in pieces:
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        )
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())

    total_tokens = sum(row.length for row in pieces)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) <= capacity
    )
    assert len(sequences) <= 1.03 * total_tokens / capacity + math.ceil(
        len(pieces) / shard_pieces
    )


def test_packing_is_independent_of_partitioning(spark, tokenizer, rows):
    docs_df = make_documents(spark, rows[:200])
    packings = (
        pack_documents(df, tokenizer, 64, shard_pieces=100).collect()
        for df in (docs_df, docs_df.repartition(2))
    )
    original, repartitioned = (
        row_multiset(pieces, "doc_id", "piece", "sequence_id", "offset")
        for pieces in packings
    )
    assert original == repartitioned
