"""PII detection: regexes find candidate spans, validators confirm them, and context words adjust their score.

Detection is a single projection of JVM expressions, with no shuffle. The patterns are possessive and only match from
the start of a character run, so long runs of letters or thousands of matches cause no slowdown or stack overflow.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.llm.arrays import (
    complement_ranges,
    let,
    make_range,
    merge_ranges,
    places,
    prefix_scan,
)
from thresher.llm.documents import text_or_empty

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# Words that suggest a match is example data or an unrelated kind of number.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "placeholder",
    "version",
    "serial",
    "isbn",
    "sku",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``score`` is the base score of a valid match, before context adjustment.

    ``clue`` is a cheap prefilter regex that every match contains. Texts that do not contain it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: tuple[str, ...]
    clue: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Check the Luhn checksum: with every second digit from the right doubled, the digit sum must be 0 mod 10."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        _digit_values(F.reverse(digits)),
        lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d),
    )
    return _array_sum(terms) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check the ISO 7064 checksum: move the first four characters to the end, map A-Z to 10-35, and expect 1 mod 97."""
    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    values = F.transform(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
        lambda c: F.conv(c, 36, 10).cast("int"),
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, v: (acc * F.when(v < 10, 10).otherwise(100) + v) % 97,
        )
        == 1
    )


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _is_routing_number(match: Column) -> Column:
    weights = F.lit([3, 7, 1])
    return (
        _array_sum(
            F.transform(_digit_values(match), lambda digit, i: digit * weights[i % 3])
        )
        % 10
        == 0
    )


def _always_valid(match: Column) -> Column:
    return F.lit(True)


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# The first five are high-confidence: negative context cannot push them below the default ``min_score``. The others
# resemble many non-PII numbers, and only reach it when a supporting word is nearby.
RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.85,
        ("email", "mail", "contact", "courriel", "correo"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.7,
        ("ip", "address", "host", "client", "login"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _is_card,
        0.75,
        (
            "card",
            "visa",
            "mastercard",
            "amex",
            "credit",
            "debit",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.75, _PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]*[0-9])[A-Z0-9]{1,4}))\b",
        passes_mod97,
        0.85,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issued_ssn,
        0.4,
        ("ssn", "social security"),
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        _is_routing_number,
        0.3,
        ("routing", "aba"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        _always_valid,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``spans`` column of detected PII, as an array of ``struct<kind, start, end, value, score>``.

    Offsets are zero-based, end-exclusive code point positions. Spans are sorted by start, then by recognizer order.
    Within a kind, matches are leftmost and non-overlapping, and a match that fails validation is dropped without a
    retry; spans of different kinds may overlap. The context window is ``CONTEXT_CHARACTERS`` on either side, truncated
    at the adjacent match of the same pattern. A null or empty text has no spans. Rows are processed independently, and
    other columns are preserved.
    """
    return docs.withColumn("spans", _all_spans(min_score, recognizers))


def redact_personal_data(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span of ``text`` that :func:`find_personal_data` detects with ``mask``.

    Overlapping or adjacent spans are merged into one mask. No column is added, so the matched values do not leak
    downstream. A text without spans, including a null or empty one, is unchanged. Rows are processed independently, and
    other columns are preserved.
    """

    def apply_mask(merged_ranges: Column) -> Column:
        def extract_segments(chars: Column) -> Column:
            def extract_segment(gap: Column) -> Column:
                return F.array_join(
                    F.transform(places(gap["start"], gap["end"]), lambda i: chars[i]),
                    "",
                )

            return F.transform(
                complement_ranges(merged_ranges, F.size(chars)), extract_segment
            )

        # Index into a character array, since a substring per segment would rescan the text from the start each time.
        segments = let(
            F.regexp_extract_all(text_or_empty(), F.lit("(?s)."), 0), extract_segments
        )
        return F.when(
            F.size(merged_ranges) > 0, F.array_join(segments, mask)
        ).otherwise(F.col("text"))

    ranges = F.transform(
        _all_spans(min_score, recognizers),
        lambda span: make_range(span["start"], span["end"]),
    )
    return docs.withColumn("text", let(merge_ranges(ranges), apply_mask))


def _all_spans(min_score: float, recognizers: Sequence[Recognizer]) -> Column:
    def detect_spans(text: Column) -> Column:
        by_prefilter = defaultdict(list)
        for rank, recognizer in enumerate(recognizers):
            by_prefilter[recognizer.clue].append(_spans(text, recognizer, rank))
        searches = (
            F.when(text.rlike(regex), F.concat(*cols)).otherwise(F.array())
            for regex, cols in by_prefilter.items()
        )
        sorted_spans = F.sort_array(
            F.filter(F.concat(*searches), lambda span: span["score"] >= min_score)
        )
        fields = ("kind", "start", "end", "value", "score")
        return F.transform(
            sorted_spans,
            lambda span: F.struct(*(span[name].alias(name) for name in fields)),
        )

    return let(text_or_empty(), detect_spans)


def _spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span per valid match and null per invalid one. Offsets are prefix sums of match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_size = F.lit(CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ", F.right(gaps[i], context_size), F.left(gaps[i + 1], context_size)
            )
            fields = F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(recognizer.kind).alias("kind"),
                end.alias("end"),
                matches[i].alias("value"),
                let(
                    context, lambda context_text: _score(context_text, recognizer)
                ).alias("score"),
            )
            return F.when(recognizer.is_valid(matches[i]), fields)

        return F.transform(
            prefix_scan(
                F.transform(
                    matches, lambda match, i: F.length(gaps[i]) + F.length(match)
                )
            ),
            build_span,
        )

    def locate_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_if_matched
    )


def _score(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    adjusted = (
        recognizer.score
        + CONTEXT_BOOST * contains_any(recognizer.supporting_words)
        - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(adjusted, F.lit(1.0)), 2)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_values(digits: Column) -> Column:
    return F.regexp_extract_all(digits, F.lit("[0-9]"), 0).cast("array<int>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
