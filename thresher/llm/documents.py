"""Document keys, and helpers for joining the results of corpus-wide steps back to the documents."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<id: bigint, hash: bigint>"
# Replaces a null id in a key, so that documents without an id sort last.
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key(*extra_cols: Column) -> Column:
    """Build a non-null document key. Rows share a key only if their id, text and ``extra_cols`` all match."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    # A stored key has nullable fields. Without this cast, a join would insert an implicit one and shuffle again.
    return F.struct(
        doc_id.alias("id"), F.xxhash64(text_or_empty(), *extra_cols).alias("hash")
    ).cast(KEY_TYPE)


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, which makes collisions negligible even among trillions of texts."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def join_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``results`` must have at most one row per ``key``. ``build_columns`` receives that row's non-key columns as a
    struct, or null if there is no match. Results grow with the corpus, and their arrays take many times more space in
    memory than on disk, so they are never broadcast. Adaptive query execution splits the join on skewed keys.
    """
    join_key = temp_column_name()
    result_col = temp_column_name()
    packed = results.select(
        F.col("key").alias(join_key),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = docs.withColumn(join_key, key).join(packed.hint("merge"), join_key, "left")
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        join_key, result_col
    )


def anti_join_keys(docs: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the ``key`` column of ``excluded``."""
    join_key = temp_column_name()
    return (
        docs.withColumn(join_key, key)
        .join(excluded.select(F.col("key").alias(join_key)), join_key, "left_anti")
        .drop(join_key)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int % 10**18}"
