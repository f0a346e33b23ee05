import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    table,
    random_words,
)
from thresher.llm.mcd import chi_square_quantile, fit_mcd
from thresher.llm.quality import filter_by_quality, quality_report

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 20 or 100 * n_repeat_words > 30 * len(words)


def insert_pipes(text: str) -> str:
    return text.replace(" ", " | ")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build documents where IDs below 1000 are high quality and IDs 1000-1999 are low quality.

    Pipe-delimited text is typical only for the ``sheets`` source.
    """
    rng = random.Random(1)
    high_quality = [(i, random_text(rng), "en", "a") for i in range(150)]
    high_quality += [
        (200 + i, insert_pipes(random_text(rng)), "en", "sheets") for i in range(60)
    ]
    high_quality += [
        (300, random_text(rng), "en", "tiny"),
        (301, insert_pipes(random_text(rng)), "rare language", "a"),
    ]
    spam = random_text(rng).replace(" ", "### ")
    low_quality = [
        (1000 + i, insert_pipes(random_text(rng)), "en", "a") for i in range(40)
    ]
    low_quality += [(1100 + i, spam, "en", "a") for i in range(300)]
    low_quality += [
        (1500, random_text(rng).upper(), "en", "a"),
        (
            1501,
            " ".join(word for word in random_words(rng, 12) for _ in range(5)),
            "en",
            "a",
        ),
        (1502, " ".join("".join(random_words(rng, 5)) for _ in range(40)), "en", "a"),
        (1503, spam, "en", "tiny"),
    ]
    phrase = " ".join(random_words(rng, 9))
    edge_cases = [
        (2000, "x " * 30),
        (2001, f"{phrase}\n{random_text(rng)}\n{phrase}\r\n\n \n \n{phrase}"),
        (2002, "a\N{NO-BREAK SPACE}b\x0bc \N{GRINNING FACE}<|> " * 3),
    ]
    return high_quality + low_quality + edge_cases + edge_case_rows(rng)


@pytest.fixture(scope="module")
def report(spark, rows):
    return quality_report(make_documents(spark, rows)).collect()


def test_base_statistics_match_reference(rows, report):
    assert row_multiset(report, *BASE_COLUMNS) == Counter(
        (row[0], *reference_statistics(row[1])) for row in rows
    )
    assert not any(row.kept for row in report if row.base_failed)


def test_flags_group_outliers_even_when_their_duplicates_are_the_majority(report):
    rows_by_id = {
        row.doc_id: row
        for row in report
        if row.doc_id is not None and row.doc_id < 2000
    }
    assert not any(row.base_failed for row in rows_by_id.values())
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == {
        doc_id for doc_id in rows_by_id if doc_id < 1000
    }
    assert rows_by_id[300].distance is not None and rows_by_id[301].distance is None


def test_flags_single_statistic_outliers_in_low_variance_group_except_short_texts(
    spark,
):
    rng = random.Random(3)
    inliers = [random_text(rng, 30) for _ in range(60)] + [
        f"{random_text(rng, 1)}\nSee above.\nSee above.\nA & B."
    ]
    # Synthetic outliers: one each with duplicate lines, excess symbols and a repeated passage.
    passage = " ".join(random_text(rng, 4).split())
    outliers = [
        random_text(rng, 30).replace("\n", filler)
        for filler in ("\nSee above.\n", "##\n")
    ]
    outliers.append(f"{passage} {random_text(rng, 30)} {passage}")
    actual = quality_report(
        make_documents(
            spark,
            [
                (doc_id, text, "en", "a")
                for doc_id, text in enumerate(inliers + outliers)
            ],
        )
    ).collect()
    assert not any(row.base_failed for row in actual)
    assert sorted(row.doc_id for row in actual if not row.kept) == [61, 62, 63]


def test_filter_returns_passing_rows_with_all_columns(spark, rows, report):
    filtered = filter_by_quality(make_documents(spark, rows)).collect()
    assert row_multiset(filtered, "doc_id") == row_multiset(
        (row for row in report if row.kept), "doc_id"
    )
    assert (
        row_multiset(filtered, "doc_id")[9004,] == 3
        and row_multiset(filtered, "doc_id")[None,] == 1
        and (9003,) in row_multiset(filtered, "doc_id")
    )
    assert_extra_columns_preserved(filtered)


def test_empty_input_returns_empty_report(spark):
    assert quality_report(make_documents(spark, [])).collect() == []


def test_mcd_recovers_mean_and_covariance_with_one_third_outliers(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    # The outliers fall within the inlier range in every dimension, so they are detectable only through the correlation.
    inliers = rng.multivariate_normal([5, -1, 0], covariance, 3000)
    outliers = rng.normal([7.5, -3.5, 0], 1, (1500, 3))
    points_df = table(
        spark,
        [("g", x) for x in np.vstack([inliers, outliers]).tolist()],
        "group string, x array<double>",
    )
    (fit,) = fit_mcd(points_df, [0.01] * 3, min_points=10).collect()
    cholesky_factor = np.array([row + [0] * (3 - len(row)) for row in fit.factor])
    assert fit.center == pytest.approx([5, -1, 0], abs=0.1)
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, abs=0.25)


def test_chi_square_quantiles_match_published_values():
    assert [
        chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 2), (0.975, 6)]
    ] == pytest.approx([3.841, 1.386, 14.449], abs=1e-3)
