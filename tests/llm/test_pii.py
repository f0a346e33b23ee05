"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published sample values."""

import random
import re
from collections import Counter
from itertools import groupby

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    make_documents,
    edge_case_rows,
)
from thresher.llm.pii import find_personal_data, redact_personal_data


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **options) -> list[list]:
    return [
        row.spans
        for row in find_personal_data(
            make_documents(spark, enumerate(texts)), **options
        ).collect()
    ]


def test_spans_match_reference_regexes_on_random_input(spark):
    rng = random.Random(4)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "0",
        "255",
        "256",
        "1.2.3.4",
        "0001",
        "é",
        "\n",
    ]
    fragments += [
        "\N{GRINNING FACE}",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        " example ",
        " card ",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for i in range(1500)
    ] + edge_case_rows(rng)
    actual = find_personal_data(make_documents(spark, rows)).collect()
    assert (
        len(actual) == len(rows)
        and {span.kind for row in actual for span in row.spans}
        >= REFERENCE_RULES.keys()
    )
    for row in actual:
        assert [
            span[:3] for span in row.spans if span.kind in REFERENCE_RULES
        ] == reference_spans(row.text), row.text
        assert all(row.text[span.start : span.end] == span.value for span in row.spans)
    assert_extra_columns_preserved(actual)


def test_validates_matches_with_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 EUR": ["iban"],
        "pay DE89370400440532013000.": ["iban"],
        "pay BE68 5390 0754 7034 NOW": ["iban"],
        "pay DE89370400440532013001.": [],
        "SSN: 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "123456780 is our routing number": ["routing_number"],
        "123456781 is our routing number": [],
        "Téléphone (555) 010-0199": ["local_phone"],
        "call +1 (555) 010-0199": ["phone"],
        "call" + " " * 50 + "(555) 010-0199": [],
    }
    assert (
        dict(
            zip(
                expected,
                (
                    [span.kind for span in spans]
                    for spans in collect_spans(spark, expected)
                ),
            )
        )
        == expected
    )


def test_context_raises_or_lowers_score(spark):
    texts = ["host 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1"]
    assert [spans[0].score for spans in collect_spans(spark, texts)] == [1.0, 0.7, 0.5]
    assert [len(spans) for spans in collect_spans(spark, texts, min_score=0.6)] == [
        1,
        1,
        0,
    ]


def test_handles_long_texts_and_many_matches_without_truncation(spark):
    texts = [
        "a" * 500_000,
        "1" * 200_000,
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
        "é 10.0.0.1" * 10_000,
    ]
    actual = collect_spans(spark, texts)
    assert [len(spans) for spans in actual] == [0, 0, 0, 1, 10_000]
    assert actual[4][-1].end == len(texts[4])


def test_redaction_masks_merged_spans_and_preserves_other_text(spark):
    def reference_redact(text: str | None) -> str | None:
        pii_offsets = {
            offset
            for _, start, end in reference_spans(text)
            for offset in range(start, end)
        }
        runs = groupby(range(len(text or "")), key=pii_offsets.__contains__)
        return text and "".join(
            "<x>" if is_pii else "".join(text[i] for i in run) for is_pii, run in runs
        )

    rng = random.Random(5)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "@",
        ".",
        " ",
        "+",
        "é",
        "\n",
        "\N{GRINNING FACE}",
        "4111 1111 1111 1111",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 15)))) for i in range(300)
    ] + edge_case_rows(rng)
    rows += [(400, "root@10.0.0.1"), (401, "é 10.0.0.1" * 5_000)]
    docs = make_documents(spark, rows)
    redacted_df = redact_personal_data(docs, mask="<x>")
    actual = redacted_df.collect()
    assert row_multiset(actual, "doc_id", "text") == Counter(
        (row[0], reference_redact(row[1])) for row in rows
    )
    assert (400, "<x>") in row_multiset(
        actual, "doc_id", "text"
    ) and redacted_df.dtypes == docs.dtypes
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(make_documents(spark, [])).collect() == []
    result_df = find_personal_data(make_documents(spark, []))
    assert result_df.collect() == [] and "spans" in result_df.columns
