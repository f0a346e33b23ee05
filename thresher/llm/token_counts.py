"""Exact token statistics computed from a histogram of document lengths.

The corpus is tokenized once. Totals, quantiles and the truncation at any context limit are then derived from suffix
sums over the histogram, which has fewer than ``sqrt(2 * tokens) + 1`` rows.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thresher.llm.documents import text_or_empty
from thresher.llm.tokens import Tokenizer
from thresher.sources.storage import stored

# Suffix sums are computed in two stages: within length buckets of this width, then across buckets.
LENGTH_BUCKET_WIDTH = 4096


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with the columns of :func:`with_suffix_sums`.

    Only ``text`` is read. Null and empty texts have length 0, duplicate rows are each counted, and an empty input
    returns no rows.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encode = tokenizer.encoder()
            counts = [len(encode(text.as_py())) for text in batch["text"]]
            yield pa.record_batch({"n_tokens": pa.array(counts, pa.int64())})

    doc_lengths = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_tokens, "n_tokens bigint"
    )
    return with_suffix_sums(
        stored(doc_lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    )


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add cumulative statistics to a histogram of ``n_tokens`` and ``n_docs``:

    * ``docs_at_least`` and ``tokens_at_least``: the document and token counts for documents of at least this length.
    * ``total_docs`` and ``total_tokens``.
    * ``quantile``: the fraction of documents of at most this length.
    * ``truncated_tokens``: the tokens remaining if every document is truncated to this length.
    """
    bucketed = histogram.selectExpr(
        "*",
        f"n_tokens DIV {LENGTH_BUCKET_WIDTH} AS band",
        "n_docs AS docs",
        "n_tokens * n_docs AS tokens",
    )
    cross_bucket_window = Window.orderBy(F.desc("band"))
    total_window = cross_bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_bucket_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    measures = ("docs", "tokens")

    bucket_totals = bucketed.groupBy("band").agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    bucket_offsets = bucket_totals.select(
        "band",
        *(
            (F.sum(measure).over(cross_bucket_window) - F.col(measure)).alias(
                f"{measure}_above"
            )
            for measure in measures
        ),
        *(
            F.sum(measure).over(total_window).alias(f"total_{measure}")
            for measure in measures
        ),
    )
    suffix_sums = bucketed.join(bucket_offsets, "band").select(
        "n_tokens",
        "n_docs",
        *(
            (F.sum(measure).over(in_bucket_window) + F.col(f"{measure}_above")).alias(
                f"{measure}_at_least"
            )
            for measure in measures
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut`` and ``truncated_tokens`` for each ``context_limit``, even if no document has that length.

    Suffix sums decrease with length, so their maximum over all lengths above a limit is the value just above it.
    """
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    exceeds_limit = F.col("n_tokens") > F.col("context_limit")
    long_docs, long_doc_tokens = (
        F.max(F.when(exceeds_limit, F.col(f"{measure}_at_least")).otherwise(0))
        for measure in ("docs", "tokens")
    )
    remaining_tokens = (
        F.max("total_tokens") - long_doc_tokens + F.col("context_limit") * long_docs
    )
    return with_limits.groupBy("context_limit").agg(
        long_docs.alias("docs_cut"), remaining_tokens.alias("truncated_tokens")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability ``share``, return the smallest ``n_tokens`` covering at least that fraction of documents."""
    decimal_probabilities = F.array(
        *(F.lit(Decimal(str(p))) for p in probabilities)
    ).cast("array<decimal(13, 12)>")
    candidates = histogram.withColumn("share", F.explode(decimal_probabilities)).filter(
        "total_docs - docs_at_least + n_docs >= share * total_docs"
    )
    return candidates.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
