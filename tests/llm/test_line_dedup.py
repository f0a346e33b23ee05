import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    random_sentence,
)
from thresher.llm.line_dedup import remove_boilerplate, find_boilerplate_lines


def test_removes_only_lines_meeting_min_sites(spark):
    rng = random.Random(9)
    line_pool = [random_sentence(rng, 4) for _ in range(150)] + ["", " "] * 10
    rows = [
        (
            i,
            "\n".join(
                line + rng.choice(["", " ", "\r"])
                for line in rng.choices(line_pool, k=5)
            ),
            "en",
            f"site{i % 9}",
        )
        for i in range(150)
    ]
    rows += [(1000 + i, f"Footer of one site.\n{i}", "en", "site0") for i in range(80)]
    rows += [
        (None, "Everywhere", "en", site) for site in ("x", "y", "", None, None)
    ] + edge_case_rows(rng)

    sites_by_line = defaultdict(set)
    first_site_by_text = {}
    for _, text, _, site in rows:
        for line in filter(None, map(str.strip, (text or "").split("\n"))):
            sites_by_line[line].add(first_site_by_text.setdefault(text, site))
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = text.split("\n") if text else []
        retained_lines = [
            line for line in lines if len(sites_by_line[line.strip()]) < 4
        ]
        retained_lines = (
            retained_lines if any(map(str.strip, retained_lines)) else lines
        )
        expected[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1

    actual = remove_boilerplate(make_documents(spark, rows), min_sites=4).collect()
    assert (
        row_multiset(actual, "doc_id", "text", "n_lines", "n_removed_lines") == expected
    )
    assert expected[None, "Everywhere", 1, 0] == 5
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("n_sites", [10, 12], ids=["counted", "estimated"])
def test_removes_only_footer_from_text_duplicated_across_sites(spark, n_sites):
    rng = random.Random(10)
    bodies = [random_text(rng) for _ in range(n_sites)] + [random_text(rng)] * n_sites
    rows = [
        (i, f"{body}\nShared footer.", "en", f"site{i % n_sites}")
        for i, body in enumerate(bodies)
    ]
    actual = remove_boilerplate(make_documents(spark, rows)).collect()
    assert row_multiset(actual, "doc_id", "text") == Counter(enumerate(bodies))


def test_preserves_text_with_near_duplicates_across_sites(spark):
    text = random_text(random.Random(11))
    rows = [(0, text, "en", "site0")] + [
        (i, f"{text}\nComment {i}.", "en", f"site{i}") for i in range(1, 13)
    ]
    original = (
        remove_boilerplate(make_documents(spark, rows)).filter("doc_id = 0").first()
    )
    assert (original.text, original.n_removed_lines) == (text, 0)


def test_exact_counts_correct_low_precision_hll_estimates(spark):
    # Line n appears on n distinct sites.
    pairs_df = spark.range(1, 600).select(
        F.col("id").alias("line"), F.explode(F.sequence(F.lit(1), "id")).alias("no")
    )
    lines_df = pairs_df.select("line", F.xxhash64("line", "no").alias("site"))
    estimates = (
        lines_df.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 7)) >= 300)
        .collect()
    )
    assert any(meets_threshold != (line >= 300) for line, meets_threshold in estimates)

    actual = find_boilerplate_lines(lines_df, min_sites=300, sketch_bits=7).collect()
    assert sorted(row.line for row in actual) == list(range(300, 600))
    assert {row.exact for row in actual} == {True, False}
    assert all(row.n_sites == row.line for row in actual if row.exact)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents(spark, [])).collect() == []
