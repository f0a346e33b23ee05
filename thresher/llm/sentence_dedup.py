"""Sentence-level deduplication of repeated passages.

Each span of a few consecutive sentences is hashed. The first occurrence of a span in the corpus is kept, and its
sentences are removed from all later occurrences. First occurrences are found with map-side aggregation, so even a
passage that appears in a third of all documents sends only one row per task to its reducer.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.functions.batches import flatten_bytes
from thresher.llm.arrays import (
    make_range,
    merge_ranges,
    text_outside_ranges,
    total_length,
)
from thresher.llm.batches import chunk_ranges
from thresher.llm.documents import KEY_TYPE, document_key, text_or_empty, join_results
from thresher.sources.storage import scratch_tables, stored

_CLOSING_PUNCTUATION = r"""["'”’»」』)\]]*+"""
# A sentence ends at a newline, a full-width terminator, or a terminator followed by whitespace. Matches include the
# surrounding whitespace, so concatenating the sentences reproduces the original text.
SENTENCE_PATTERN = re.compile(
    rf"(?s)(?=.)\s*+(?:[^.!?…。！？\n]++|[.!?…]++{_CLOSING_PUNCTUATION}(?!\s))*+[.!?…。！？]*+{_CLOSING_PUNCTUATION}\s*+"
)
# These scripts are written without spaces, so each character counts as one word.
CJK_PATTERN = re.compile(f"[{chr(0x3040)}-{chr(0x30FF)}{chr(0x3400)}-{chr(0x9FFF)}]")

HASH_BYTES = 12
TEXT_BYTES_PER_BATCH = 2**20


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that select which sentence spans are checked for duplicates.

    A span of exactly ``sentences`` sentences qualifies if it contains any words. A shorter span of two or more
    sentences needs at least ``min_words`` words, and a single sentence needs at least ``long_words``.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 50

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.long_words:
            raise ValueError("Need sentences >= 1 and 1 <= min_words <= long_words")

    def runs(self, word_offsets: list[int]) -> list[tuple[int, int]]:
        """Return the qualifying spans of one text as ranges of sentence indices.

        ``word_offsets`` holds the number of words before each sentence, followed by the total word count.
        """
        spans = []
        for length in range(1, self.sentences + 1):
            required_words = (
                1
                if length == self.sentences
                else self.min_words if length > 1 else self.long_words
            )
            bounds = enumerate(zip(word_offsets, word_offsets[length:]))
            spans += [
                (start, start + length)
                for start, (lower, upper) in bounds
                if upper - lower >= required_words
            ]
        return sorted(spans)


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove the sentences of every span that already occurred in the same or an earlier document.

    Spans are compared by a 96-bit hash of their lowercased words. Occurrences are ordered by document id (nulls last,
    ties broken by a hash of the text), then by position in the document. Duplicates are detected in the original
    input, not in the text left after removal. Rows with the same id and text are treated as one document and all get
    the same result. Null text stays null.

    Returns every input row with its other columns, plus ``removed`` (the merged ranges that were removed, as offsets
    into the original UTF-8 bytes) and ``n_removed`` (their total length).
    """
    position = F.struct("key", "start")
    with scratch_tables() as store:
        spans = store(sentence_spans(docs, rule))
        span_counts = spans.groupBy("hash").agg(
            F.min(position).alias("first"), F.count("*").alias("count")
        )
        # Materialize so that the join shuffles both sides itself, which lets AQE split skewed partitions.
        repeated_hashes = store(span_counts.filter("count > 1").drop("count"))
        duplicates = spans.join(repeated_hashes, "hash").filter(
            position != F.col("first")
        )
        ranges = duplicates.groupBy("key").agg(
            F.collect_set(make_range(F.col("start"), F.col("end"))).alias("ranges")
        )
        removals = stored(ranges.withColumn("ranges", merge_ranges(F.col("ranges"))))

    def build_result_columns(removal: Column) -> dict[str, Column]:
        removed = F.coalesce(removal["ranges"], F.array())
        remaining_text = F.array_join(text_outside_ranges(F.col("text"), removed), "")
        text = F.when(removal.isNull(), F.col("text")).otherwise(remaining_text)
        return {"text": text, "removed": removed, "n_removed": total_length(removed)}

    return join_results(docs, document_key(), removals, build_result_columns)


def sentence_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return ``key``, ``start``, ``end`` and ``hash`` for each sentence span that qualifies under ``rule``."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(
                flatten_bytes(batch["text"])[1], TEXT_BYTES_PER_BATCH
            ):
                texts = enumerate(batch["text"][start:end].to_pylist(), start)
                if spans := [
                    (index, *span)
                    for index, text in texts
                    for span in _hash_sentence_runs(text, rule)
                ]:
                    row_indices, *columns = map(pa.array, zip(*spans))
                    yield pa.record_batch(
                        [batch["key"].take(row_indices), *columns],
                        ["key", "start", "end", "hash"],
                    )

    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        extract_spans, f"key {KEY_TYPE}, start bigint, end bigint, hash binary"
    )


def _hash_sentence_runs(text: str, rule: SpanRule) -> Iterator[tuple[int, int, bytes]]:
    sentences = SENTENCE_PATTERN.findall(text)
    byte_offsets = [0, *accumulate(len(sentence.encode()) for sentence in sentences)]
    if CJK_PATTERN.search(text):
        sentences = [CJK_PATTERN.sub(r" \g<0> ", sentence) for sentence in sentences]
    normalized = [" ".join(sentence.lower().split()).encode() for sentence in sentences]
    word_offsets = [
        0,
        *accumulate(sentence.count(b" ") + bool(sentence) for sentence in normalized),
    ]
    for start, end in rule.runs(word_offsets):
        span = b" ".join(normalized[start:end])
        yield byte_offsets[start], byte_offsets[end], hashlib.blake2b(
            span, digest_size=HASH_BYTES
        ).digest()
