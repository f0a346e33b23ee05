"""Tests for screening and profiling operators with no SQL equivalent, checked against brute-force results."""

import itertools
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.planted import DICTIONARY_SCHEMA
from tests.support import assert_same_rows, assert_same_table, connect_duckdb
from thresher.operators import mrmr, quantiles, screening
from thresher.operators.correlation import compute_correlations, prune_correlated
from thresher.operators.dictionary import Features
from thresher.operators.labels import Label
from thresher.operators.profiling import approx_distinct_counts
from thresher.operators.labels import Label
from thresher.operators.vetting import screen_dictionary
from thresher.queries import screens
from thresher.queries.equivalent_sql import equivalent_sql
from thresher.sources.lists import read_dictionary, read_ranking

LABEL = Label("y")


@pytest.fixture(scope="module")
def columns() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    n = 1500
    y = (rng.random(n) < 0.3).astype(int)
    signal = rng.normal(2 * y, 1)
    noise = rng.normal(size=n)
    has_sentinel = rng.random(n) < 0.6
    return pd.DataFrame(
        {
            "strong": signal,
            "near": signal + 0.5 * noise,
            "near.near": signal + 1.1 * noise,
            "mostly_sentinel": np.where(
                has_sentinel, -987654321, signal + rng.normal(size=n)
            ),
            "where_real": np.where(has_sentinel, np.nan, rng.normal(signal, 2)),
            "flat_where_real": np.where(has_sentinel, rng.normal(size=n), 0.1),
            "offset": 1e9 + rng.integers(3, size=n),
            "flat": 0.1,
            "empty": np.nan,
            "wide": [f"v{value}" for value in rng.integers(700, size=n)],
            "also_wide": [f"v{value}" for value in rng.integers(700, size=n)],
            "plan": np.where(rng.random(n) < 0.1, None, np.where(signal > 1, "", "b")),
            "y": y,
        }
    )


@pytest.fixture(scope="module")
def table(spark, columns):
    return spark.createDataFrame(columns).repartition(5).cache()


@pytest.fixture(scope="module")
def features(columns) -> Features:
    return Features.of(columns.columns[:9], ["wide", "also_wide", "plan"])


def pearson(a: pd.Series, b: pd.Series) -> tuple[int, float | None]:
    mask = a.notna() & b.notna()
    has_variance = a[mask].nunique() > 1 and b[mask].nunique() > 1
    return int(mask.sum()), (
        float(np.corrcoef(a[mask], b[mask])[0, 1]) if has_variance else None
    )


def test_correlations_handle_sentinels_offsets_and_constants(
    table, columns, features, session_setting
):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    actual = {
        row[:2]: row[2:]
        for row in compute_correlations(table, features.numerical).collect()
    }
    assert len(actual) == math.comb(len(features.numerical), 2)
    for a, b in itertools.combinations(features.numerical, 2):
        assert actual[a, b] == pytest.approx(pearson(columns[a], columns[b]), abs=1e-7)


def test_pruning_ignores_correlation_with_dropped_features(table, columns):
    results = prune_correlated(
        table, ["empty", "near", "near.near", "strong"], LABEL
    ).collect()
    assert [(row.feature, row.rank, row.kept, row.replaced_by) for row in results] == [
        ("strong", 1, True, None),
        ("near", 2, False, "strong"),
        ("near.near", 3, True, None),
        ("empty", 4, True, None),
    ]
    assert pearson(columns["near"], columns["near.near"])[1] > 0.9
    assert results[1].similarity == pytest.approx(
        pearson(columns["near"], columns["strong"])[1]
    )
    for row in results:
        assert row.relevance == pytest.approx(
            pearson(columns[row.feature], columns.y)[1] or 0
        )


def test_mrmr_matches_brute_force_greedy_selection(
    table, columns, features, monkeypatch
):
    def discretize(name: str) -> list:
        if name not in features.numerical:
            return list(columns[name])
        values = sorted(columns[name].dropna())
        edges = [values[-(-k * len(values) // 10) - 1] for k in range(1, 10) if values]
        return [
            None if math.isnan(value) else sum(edge < value for edge in edges)
            for value in columns[name]
        ]

    def mutual_info(a: str, b: str) -> float:
        n = len(columns)
        left = Counter(binned[a])
        right = Counter(binned[b])
        joint = Counter(zip(binned[a], binned[b]))
        return sum(
            count / n * math.log(count * n / (left[x] * right[y]))
            for (x, y), count in joint.items()
        )

    binned = {name: discretize(name) for name in columns}
    expected = []
    while len(expected) < len(features.names):
        selected = [row[0] for row in expected]
        candidates = [
            (
                name,
                len(selected) + 1,
                mutual_info(name, "y"),
                np.mean([mutual_info(name, s) for s in selected] or [0]),
            )
            for name in set(features.names) - set(selected)
        ]
        expected.append(
            min(candidates, key=lambda row: (-round(row[2] - row[3], 9), row[0]))
        )

    monkeypatch.setattr(mrmr, "CELLS_PER_BLOCK", 2000)
    assert_same_rows(mrmr.rank_by_mrmr(table, features, LABEL).collect(), expected)
    monkeypatch.setattr(mrmr, "CELLS_PER_SCAN", 1000)
    monkeypatch.setattr(mrmr, "LISTED_LEVELS", 2)
    assert_same_rows(mrmr.rank_by_mrmr(table, features, LABEL).collect(), expected)


@pytest.mark.parametrize("sketch_groups", [100, 2])
def test_approx_bin_edges_are_within_rank_tolerance(
    table, columns, features, monkeypatch, sketch_groups
):
    monkeypatch.setattr(quantiles, "SKETCH_GROUPS", sketch_groups)
    actual = {
        features.numerical[row.feature_no]: row
        for row in quantiles.approx_bin_edges(table, features, 32).collect()
    }
    assert actual.keys() == set(features.numerical) - {"empty"}
    for name, (_, non_null_count, edges) in actual.items():
        values = columns[name].dropna()
        assert (
            non_null_count == len(values)
            and len(edges) == 31
            and edges == sorted(edges)
            and set(edges) <= set(values)
        )
        for k, edge in enumerate(edges, start=1):
            assert (
                (values < edge).mean() - 0.003
                <= k / 32
                <= (values <= edge).mean() + 0.003
            )


def test_approx_distinct_counts_handle_special_values(spark):
    df = spark.range(60_000).selectExpr(
        "id",
        "string(id % 7000) AS `cell.site`",
        "array(0D, -0D, double('nan'), -double('nan'), NULL)[id % 5] AS number",
        "array('', ' ', 'a', 'A', NULL)[id % 5] AS text",
        "int(NULL) AS nothing",
    )
    actual = {row.column_name: row[1:] for row in approx_distinct_counts(df).collect()}
    assert actual.pop("id") == (60_000, pytest.approx(60_000, rel=0.03))
    assert actual.pop("cell.site") == (60_000, pytest.approx(7000, rel=0.03))
    assert actual == {"number": (48_000, 2), "text": (48_000, 4), "nothing": (0, 0)}


def test_within_account_auc_matches_sql_for_large_and_small_groups(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(screening, "SMALL_GROUP_ROWS", 7)
    expected = (
        connect_duckdb(awkward_dir)
        .sql(equivalent_sql()["within_account_feature_auc"])
        .to_arrow_table()
    )
    assert_same_table(screens.within_account_feature_auc(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        screens.univariate_auc_ranking,
        screens.mutual_information_ranking,
        screens.mrmr_ranking,
    ],
)
def test_ranking_job_writes_ranking_file(spark, awkward_dir, tmp_path, job):
    ranks = job(spark, awkward_dir, str(tmp_path)).select("rank", "feature").collect()
    assert_same_rows(
        read_ranking(spark, str(tmp_path / "ranking.csv")).collect(), ranks
    )


def test_screening_disables_failing_features_and_is_idempotent(
    spark, planted, tmp_path
):
    extra_cols = {
        "twin": F.col("spend") + F.col("noise_a") / 4,
        "moved": F.col("spend"),
    }
    train = planted[0].withColumns(extra_cols)
    valid = planted[1].withColumns(extra_cols | {"moved": F.col("spend") + 3})
    entries = [
        (name, True, "Numerical")
        for name in ("moved", "spend", "Twin", "TWIN", "giveaway", "flat", "empty")
    ]
    entries += [
        ("segment", True, "Categorical"),
        ("twin", None, None),
        (' a|"b" ', True, ""),
        (None, False, "Date"),
    ]
    dictionary = spark.createDataFrame(
        [(i, *entry, -1.0) for i, entry in enumerate(entries, 1)], DICTIONARY_SCHEMA
    )
    path = str(tmp_path / "dictionary.csv")

    result_df = screen_dictionary(train, valid, dictionary, Label("y"), path)
    assert sorted(
        result_df.select("feature", "verdict", "replaced_by", "lines_changed").collect()
    ) == [
        ("empty", "constant", None, 1),
        ("flat", "constant", None, 1),
        ("giveaway", "leak", None, 1),
        ("moved", "drift", None, 1),
        ("segment", "kept", None, 0),
        ("spend", "kept", None, 0),
        ("twin", "redundant", "spend", 2),
    ]
    written = read_dictionary(spark, path)
    flags = [False, True, *[False] * 5, True, None, True, False]
    assert written.collect() == [
        (*row[:2], used, *row[3:]) for row, used in zip(dictionary.collect(), flags)
    ]
    assert {
        row.verdict
        for row in screen_dictionary(train, valid, written, Label("y"), path).collect()
    } == {"kept"}
