"""Predefined corpus jobs over a directory of ``documents``, ``benchmark`` and ``conversations`` (``NAME.parquet``).

Each job applies one operator, with its default settings, to a whole table. Where the output would be as large as the
corpus, some jobs return a digest instead, which is enough to audit a run or compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.llm.chat import render_maximal_conversations
from thresher.llm.decontamination import mark_contamination
from thresher.llm.jaccard_join import similarity_classes
from thresher.llm.line_dedup import remove_boilerplate
from thresher.llm.packing import pack_documents
from thresher.llm.pii import find_personal_data
from thresher.llm.quality import quality_report
from thresher.llm.sentence_dedup import remove_repeated_sentences
from thresher.llm.suffix_dedup import remove_repeated_bytes
from thresher.llm.token_counts import length_histogram
from thresher.llm.tokens import Tokenizer

BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(sf_dir).rstrip('/')}/{name}.parquet")


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, robust distance from its peer group, and whether it is kept."""
    report = quality_report(read_table(spark, sf_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return report.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per token length, the document count, the quantile, and the tokens retained at that context length."""
    return length_histogram(read_table(spark, sf_dir, "documents"), Tokenizer(spark))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def maximal_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render the conversations that are not a prefix of a longer conversation as training text."""
    return render_maximal_conversations(read_table(spark, sf_dir, "conversations"))


def repeated_sentence_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the sentence sequences that occur earlier in the corpus."""
    cleaned = remove_repeated_sentences(read_table(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "n_removed", F.size("removed").cast("bigint").alias("n_spans")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it directly matches."""
    return similarity_classes(read_table(spark, sf_dir, "documents"))


def boilerplate_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in 2,048-token training sequences, with a checksum of its token ids."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"), Tokenizer(spark), keep_ids=False
    )


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, with a digest of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and digest of the matched items."""
    marked = mark_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
