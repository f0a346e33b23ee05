"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``, and processes the full output of the previous stage. Every stage except the last preserves its
input columns, regardless of their names. All stages accept nulls in any column, duplicate rows and empty input, and
none of them truncates text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.functions.values import column
from thresher.llm.decontamination import drop_contaminated
from thresher.llm.jaccard_join import keep_one_per_class
from thresher.llm.line_dedup import remove_boilerplate
from thresher.llm.packing import pack_documents
from thresher.llm.quality import filter_by_quality
from thresher.llm.queries import read_table
from thresher.llm.tokens import Tokenizer
from thresher.sources.storage import Store, scratch_tables, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text, are too short or repetitive, or are outliers for their language and source."""
    return filter_by_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources. No rows are dropped; the next stage deduplicates whole documents.

    If an ``n_chars`` column exists, it is recomputed for modified texts. Null and blank texts are left unchanged.
    """
    passthrough = F.struct(*map(column, docs.drop("text").columns)).alias("others")
    cleaned_df = remove_boilerplate(
        docs.select("doc_id", "text", "source", passthrough)
    )
    is_modified = F.col("n_removed_lines") > 0
    output_cols = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in output_cols:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_cols["n_chars"] = F.when(is_modified, text_length).otherwise(
            output_cols["n_chars"]
        )
    return cleaned_df.select(*(expr.alias(name) for name, expr in output_cols.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row in each cluster of exact or near duplicates. Texts without words are not deduplicated."""
    return keep_one_per_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and sequence position. A null text yields one token."""
    return pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory.

    Each intermediate table is deleted once the next one is written, so at most two stage outputs exist at a time.
    """

    def run_stages(num_stages: int, store: Store) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        with scratch_tables() as temp_store:
            return store(stage(spark, run_stages(num_stages - 1, temp_store), sf_dir))

    return run_stages(len(STAGES), stored)
