"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.operators.small import create_small_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "pu",
    "ra",
    "so",
    "ti",
    "vé",
    "zu",
    "ban",
    "dor",
    "fin",
    "güs",
    "hel",
    "wok",
]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "hash",
    "start",
    "end",
    "words",
    "line",
    "row",
    "group",
    "x",
    "count",
    "content",
    "shard",
    "a.b",
)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_small_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).coalesce(3)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, adding extra columns to expose name collisions."""
    return table(spark, rows, SCHEMA).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def assert_extra_columns_preserved(rows) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words)).capitalize() + "."


def random_text(rng: random.Random, num_lines: int = 3) -> str:
    return "\n".join(
        " ".join(random_sentence(rng, rng.randint(8, 16)) for _ in range(3))
        for _ in range(num_lines)
    )


def edge_case_rows(rng: random.Random, long_lines: int = 1500) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and a duplicate row and ID."""
    duplicate_row = (9004, random_text(rng), "en", "a")
    return [
        (9000, None, "en", "a"),
        (9001, "", "en", "a"),
        (9002, " \n\t\n", None, "a"),
        (9003, random_text(rng, long_lines), "en", None),
        duplicate_row,
        duplicate_row,
        (9004, random_text(rng), "en", "a"),
        (None, random_text(rng), "en", "a"),
        (None, None, None, None),
    ]


def row_multiset(rows, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)
