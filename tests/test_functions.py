import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thresher.functions.batches import rebatch
from thresher.functions.fields import split_fields
from thresher.functions.hashing import portable_hash
from thresher.functions.values import parse_text


def evaluate(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("double", {" 2 ": 2.0, ".5": 0.5, "5.": 5.0, "-1E-2": -0.01}),
        (
            "double",
            dict.fromkeys(
                [
                    "1,5",
                    "NaN",
                    "Infinity",
                    "1e999",
                    "1d",
                    "0x10",
                    "7\n",
                    "\t7",
                    ".",
                    "",
                    "٣",
                ]
            ),
        ),
        ("int", {"+7": 7, " -007 ": -7, "2147483648": None, "1.0": None}),
        ("boolean", {"TRUE": True, " false ": False, "yes": None, "1": None}),
        ("date", dict.fromkeys(["2023-02-29", "2024-2-9", "2024-02-09T00"])),
    ],
)
def test_parse_text_is_strict(spark, data_type, expected):
    assert evaluate(spark, expected, parse_text("text", data_type)) == list(
        expected.values()
    )


def reference_split_fields(line: str) -> list[str]:
    fields, remaining = [], line + "|"
    while remaining:
        closing_quote = remaining.find('"', 1)
        if (
            remaining[0] == '"'
            and closing_quote > 0
            and remaining[closing_quote + 1] == "|"
        ):
            field = remaining[1:closing_quote]
            remaining = remaining[closing_quote + 2 :]
        else:
            field, remaining = remaining.split("|", 1)
        fields.append(field)
    return fields


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text('|"a \\\n', max_size=12), min_size=200, max_size=200))
def test_split_fields_matches_reference(spark, lines):
    assert evaluate(spark, lines, split_fields(F.col("text"), "|")) == [
        reference_split_fields(line) for line in lines
    ]


def test_split_fields_preserves_long_quoted_field(spark):
    long_field = "word | " * 50_000
    assert evaluate(
        spark, [f'1|"{long_field}"|2'], split_fields(F.col("text"), "|")
    ) == [["1", long_field, "2"]]


def test_portable_hash_matches_md5(spark):
    expected = [
        int(hashlib.md5(f"1234:{key}".encode()).hexdigest()[:8], 16)
        for key in ("-5", "42")
    ]
    assert evaluate(spark, ["-5", "42"], portable_hash(F.col("text"), 1234)) == expected


@given(st.lists(st.integers(0, 9), max_size=6), st.integers(1, 7))
def test_rebatch_preserves_all_rows_in_order(input_sizes, batch_size):
    values = iter(range(100))
    input_batches = [
        pa.record_batch({"x": pa.array([next(values) for _ in range(n)], pa.int64())})
        for n in input_sizes
    ]
    output_batches = [
        batch["x"].to_pylist() for batch in rebatch(iter(input_batches), batch_size)
    ]
    assert sum(output_batches, []) == list(range(sum(input_sizes)))
    assert all(len(batch) == batch_size for batch in output_batches[:-1]) and all(
        output_batches
    )
