"""Detect benchmark passages in training documents, and remove either the passages or the documents.

The hashes of the benchmark's word windows (n-grams) are broadcast, so the corpus is scanned without a shuffle. Only
windows with a matching hash are shuffled, and these are then verified word for word. Everything runs in the JVM.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.llm.arrays import (
    make_range,
    merge_ranges,
    items_outside_ranges,
    total_length,
)
from thresher.llm.documents import (
    document_key,
    text_or_empty,
    join_results,
    anti_join_keys,
)
from thresher.sources.storage import scratch_tables, stored

# Every non-alphanumeric ASCII character is a word separator. Java regexes match a list faster than several ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"

# Maximum number of hashes to broadcast per corpus scan (about 200 MB).
MAX_BROADCAST_WINDOWS = 4_000_000
EXCERPT_WORDS = 512


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_hit_percent: int = 5,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Matching is case-insensitive for ASCII letters only. An item's windows are its n-grams of ``window_size`` words; a
    shorter item is a single window, and an item without words has none. A document word is a *hit* if it falls within
    an occurrence of a benchmark window. The added columns are:

    * ``n_words``, ``n_hit`` and ``hits``: the word count, the hit count and the merged index ranges of the hit words.
    * ``item_ids``: the sorted, distinct ids of the matched items. Items with a null id produce hits but are not listed.
    * ``contaminated``: true if there are hits and they make up at least ``min_hit_percent`` percent of the words.
    * ``clean_text``: the text with the hit words and their trailing separators removed.

    A null text has no words and stays null. All input rows, including duplicates, are returned with their other
    columns. An empty benchmark produces no hits. A benchmark with more than ``broadcast_windows`` windows is
    hash-partitioned into shards of about that size, and the corpus is scanned once per shard.
    """
    matches = _find_hits(
        docs, benchmark, window_size, min_hit_percent, broadcast_windows
    )

    def build_columns(doc_match: Column) -> dict[str, Column]:
        hits = F.coalesce(doc_match["hits"], F.array())
        return {
            "n_hit": total_length(hits),
            "hits": hits,
            "item_ids": F.coalesce(doc_match["item_ids"], F.array()),
            "contaminated": F.coalesce(doc_match["contaminated"], F.lit(False)),
            "clean_text": F.when(doc_match.isNull(), F.col("text")).otherwise(
                _remove_hit_words(text_or_empty(), hits)
            ),
        }

    with_word_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    )
    return join_results(with_word_counts, document_key(), matches, build_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`mark_contamination` flags as contaminated, leaving the rest unchanged."""
    matches = _find_hits(
        docs, benchmark, window_size, min_hit_percent, MAX_BROADCAST_WINDOWS
    )
    return anti_join_keys(docs, document_key(), matches.filter("contaminated"))


def benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct benchmark ``window`` (an array of words) with its ``hash`` and ``item_ids``."""
    word_starts = _explode_word_starts(
        benchmark.select("item_id", _extract_words().alias("words")), window_size
    )
    valid_starts = word_starts.withColumn(
        "length", F.least("n_words", F.lit(window_size))
    ).filter("start + length <= n_words")
    windows = valid_starts.withColumn(
        "window", F.expr("slice(excerpt, place + 1, length)")
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return windows.groupBy(F.xxhash64("window").alias("hash"), "window").agg(item_ids)


def _find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    min_hit_percent: int,
    broadcast_windows: int,
) -> DataFrame:
    """Return ``key``, ``hits``, ``item_ids`` and ``contaminated`` for each document with at least one hit."""
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    with scratch_tables() as store:
        window_index = store(benchmark_windows(benchmark, window_size))
        n_shards = max(1, math.ceil(window_index.count() / broadcast_windows))
        word_starts = _explode_word_starts(
            docs.select(document_key().alias("key"), _extract_words().alias("words")),
            window_size,
        )
        candidates = [
            store(
                _candidate_windows(
                    word_starts,
                    window_index.filter(f"pmod(hash, {n_shards}) = {shard}"),
                )
            )
            for shard in range(n_shards)
        ]
        verified = reduce(DataFrame.unionByName, candidates).join(
            window_index, ["hash", "window"]
        )
        by_document = verified.groupBy("key", "n_words").agg(
            F.collect_set(
                make_range(F.col("start"), F.col("start") + F.size("window"))
            ).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        merged = by_document.withColumn("hits", merge_ranges(F.col("hits")))
        is_contaminated = 100 * total_length(F.col("hits")) >= min_hit_percent * F.col(
            "n_words"
        )
        return stored(
            merged.select(
                "key", "hits", "item_ids", is_contaminated.alias("contaminated")
            )
        )


def _extract_words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _explode_word_starts(texts: DataFrame, window_size: int) -> DataFrame:
    """Explode ``words`` into one row per word, with ``n_words``, its index ``start`` and ``place`` in an ``excerpt``.

    Excerpts overlap by one window, so no row has to carry the whole document, however long it is.
    """
    passthrough_cols = [*texts.drop("words").columns, "n_words"]
    offsets_sql = f"explode(sequence(0, size(words), {EXCERPT_WORDS})) AS first"
    with_offsets = texts.selectExpr("*", "size(words) AS n_words", offsets_sql)
    excerpts = with_offsets.selectExpr(
        *passthrough_cols,
        "first",
        f"slice(words, first + 1, {EXCERPT_WORDS + window_size}) AS excerpt",
    )
    exploded = excerpts.selectExpr(
        "*", f"posexplode(slice(excerpt, 1, {EXCERPT_WORDS})) AS (place, word)"
    )
    return exploded.withColumn("start", F.col("first") + F.col("place"))


def _candidate_windows(word_starts: DataFrame, window_index: DataFrame) -> DataFrame:
    """Return the corpus windows whose hash is in ``window_index``.

    At each word, only the lengths of the benchmark windows that start with that word are tried.
    """
    first_words = window_index.select(
        F.xxhash64(F.col("window")[0]).alias("opening"),
        F.size("window").alias("length"),
    )
    return (
        word_starts.withColumn("opening", F.xxhash64("word"))
        .join(F.broadcast(first_words.distinct()), "opening")
        .withColumn("window", F.expr("slice(excerpt, place + 1, length)"))
        .withColumn("hash", F.xxhash64("window"))
        .join(F.broadcast(window_index.select("hash")), "hash", "left_semi")
        .select("key", "n_words", "start", "hash", "window")
    )


def _remove_hit_words(text: Column, hits: Column) -> Column:
    leading_separators = F.regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    words_and_separators = F.regexp_extract_all(
        text, F.lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0
    )
    return F.concat(
        leading_separators,
        F.array_join(items_outside_ranges(words_and_separators, hits), ""),
    )
