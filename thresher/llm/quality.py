"""Quality filtering: two fixed rules, followed by robust outlier detection per language and source.

Fixed thresholds on word length or symbols do not generalize across languages and sites. Instead, each document is
compared with its peer group, using the Mahalanobis distance of its statistics from a minimum covariance determinant
(MCD) estimate. Low-quality documents cannot bias that estimate unless they make up about half of a group. Everything
runs in the JVM.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.llm.arrays import let, make_range, merge_ranges, total_length
from thresher.llm.documents import document_key, text_or_empty, anti_join_keys
from thresher.llm.mcd import chi_square_quantile, fit_mcd, with_noise_adjusted_distance
from thresher.operators.lookup import LookupTable
from thresher.sources.storage import scratch_tables, stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)

# Maps each feature expression to its sampling noise (standard error). Proportions use the variance-stabilizing
# transform asin(sqrt(.)), which has variance 1 / 4n for any proportion of n items. Pseudocounts in the denominator
# smooth the values of short texts. Repeated words occur two windows at a time, so that many count as one observation.
COORDINATES = {
    "ln(word_chars / n_words)": "1 / sqrt(word_chars)",
    "asin(sqrt(n_symbols / (word_chars + 20)))": "1 / sqrt(4 * (word_chars + 20))",
    "asin(sqrt(n_capitals / (word_chars + 20)))": "1 / sqrt(4 * (word_chars + 20))",
    "asin(sqrt(n_stutters / (n_words + 4)))": "1 / sqrt(4 * (n_words + 4))",
    "asin(sqrt(n_repeat_words / (n_words + 4)))": f"1 / sqrt(4 * (n_words + 4) / {2 * REPEAT_WINDOW})",
    "asin(sqrt(n_dup_lines / (n_lines + 4)))": "1 / sqrt(4 * (n_lines + 4))",
}
NOISE_EXPRESSIONS = [f"noise[{i}]" for i in range(len(COORDINATES))]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    ``outlier_chance`` is the fraction of a normally distributed group that would be rejected. A group needs at least
    ``min_group`` distinct feature vectors to get its own estimate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    outlier_chance: float = 1e-6
    min_group: int = 50

    def __post_init__(self) -> None:
        if (
            self.min_words < 1
            or self.min_group <= len(COORDINATES)
            or not 0 < self.outlier_chance < 1
        ):
            raise ValueError(
                f"Need min_words >= 1, min_group > {len(COORDINATES)} and 0 < outlier_chance < 1"
            )


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``key``, ``doc_id``, the :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept`` for each row.

    A document fails the base rules if it has too few words or too many repeated words; null and empty texts always
    fail. The rest are scored against their language and source, falling back to the whole language if that group is too
    small. If the language is also too small, ``distance`` is null and the document is kept. A null language or source
    is treated as a regular value. Feature vectors are deduplicated before fitting, so mass duplicates cannot dominate
    an estimate; they all get the same result. The distance accounts for both the group's covariance and the document's
    own sampling noise, which is larger for shorter texts. Other columns are ignored, and an empty input yields no rows.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    texts = docs.select(
        _quality_key().alias("key"),
        "doc_id",
        _peer_groups().alias("peers"),
        text_or_empty().alias("text"),
    )
    features = F.when(~base_failed, F.array(*map(F.expr, COORDINATES)))
    noise = F.when(~base_failed, F.array(*map(F.expr, COORDINATES.values())))
    max_distance = (
        chi_square_quantile(1 - rules.outlier_chance, len(COORDINATES)) ** 0.5
    )
    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    with scratch_tables() as store:
        stats = store(text_statistics(texts)).withColumns(
            {"base_failed": base_failed, "x": features, "noise": noise}
        )
        members = stats.filter("NOT base_failed").select(
            F.explode("peers").alias("group"), "x", "noise"
        )
        points = store(members.groupBy("group", "x").agg(F.max("noise").alias("noise")))
        fits = fit_mcd(points, NOISE_EXPRESSIONS, rules.min_group)
        estimates = LookupTable(
            fits.select("group", F.struct("center", "covariance").alias("estimate")),
            ["group"],
        )
        scored = _with_peer_distance(stats, estimates)
        # Materialize, or a downstream filter on ``kept`` would inline a much larger copy of the distance expression.
        return stored(
            scored.select(
                "key",
                "doc_id",
                *COUNT_COLUMNS,
                "base_failed",
                "distance",
                is_kept.alias("kept"),
            )
        )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`quality_report` keeps, with all columns unchanged."""
    return anti_join_keys(
        docs,
        _quality_key(),
        quality_report(docs, rules).filter("NOT kept").select("key").distinct(),
    )


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the following counts. Words are separated by ASCII whitespace.

    * ``n_words`` and ``word_chars``: words, and the code points in them.
    * ``n_symbols`` and ``n_capitals``: markup characters and uppercase letters.
    * ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier one.
    * ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    * ``n_stutters``: words that equal the preceding word.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stutters": let(
            words,
            lambda tokens: F.size(
                F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
            ),
        ),
    }
    return tokenized.select(
        *texts.drop("text").columns,
        *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS),
    )


def _with_peer_distance(stats: DataFrame, estimates: LookupTable) -> DataFrame:
    """Add each row's ``distance`` from the first group in ``peers`` that has an estimate."""
    joined = stats
    for peer_index, estimate_col in enumerate(["of_source", "of_language"]):
        joined = estimates.attach(
            joined.withColumn("group", F.col("peers")[peer_index]), "left"
        )
        joined = joined.withColumnRenamed("estimate", estimate_col)
    with_estimate = joined.withColumn(
        "estimate", F.coalesce("of_source", "of_language")
    )
    scored = with_noise_adjusted_distance(
        with_estimate.select(*stats.columns, "estimate.*"), NOISE_EXPRESSIONS
    )
    return scored.select(*stats.columns, F.sqrt("squared_distance").alias("distance"))


def _window_hashes(words: Column) -> Column:
    """Hash every word 8-gram by combining word hashes into 2-gram, 4-gram and finally 8-gram hashes."""

    def double_window(hashes: Column, length: int) -> Column:
        count = F.greatest(F.size(hashes) - length, F.lit(0))
        return F.zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, length + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for length in (1, 2, REPEAT_WINDOW // 2):
        hashes = let(hashes, partial(double_window, length=length))
    return hashes


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent. Most texts have none, so a cheaper hash-based distinct check runs first.
    """

    def find_duplicate_ranges(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.transform(
            F.filter(sorted_windows, is_duplicate)["start"],
            lambda start: make_range(start, start + REPEAT_WINDOW),
        )

    windows = F.sort_array(
        F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        total_length(merge_ranges(let(windows, find_duplicate_ranges)))
    )


def _peer_groups() -> Column:
    """Return a document's two peer group keys: language and source, then language only."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return F.array(F.to_json(F.array(lang, source)), F.to_json(F.array(lang)))


def _quality_key() -> Column:
    return document_key(_peer_groups())
