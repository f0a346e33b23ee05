"""Tests for the operators that mitigate data skew by spreading a hot key across tasks."""

import itertools

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from thresher.operators import lookup
from thresher.operators.ordered import (
    SLICE_COLUMN,
    pair_with_previous_row,
    with_running_totals,
    with_shuffled_index,
    with_range_slices,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 6,000 rows, half with one hot key and some with a null key. Values differ by multiples of 1e-12."""
    return spark.range(0, 6000, 1, 12).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, nullif(id % 50, 7)) AS key",
        "0.5D + id * 1e-12 AS value",
        "id % 5 AS n",
    )


def test_range_slices_split_only_hot_key_with_clustered_values(skewed):
    sizes = (
        with_range_slices(skewed, ["key"], "value")
        .groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) < 6000 / 20
    assert len([row for row in sizes if row.key != 0]) == 25


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_window_function(skewed, descending):
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(F.desc("value") if descending else "value")
    expected = skewed.select(
        "*", F.sum("n").over(ordered_window), F.sum("n").over(key_window)
    )
    totals = with_running_totals(
        with_range_slices(skewed, ["key"], "value"),
        ["key"],
        ["value"],
        ["n"],
        descending,
    )
    assert_same_rows(totals.collect(), expected.collect())


def test_shuffled_index_is_contiguous_and_independent_of_partitioning(skewed):
    input_dfs = skewed.select("id"), skewed.select("id").repartition(5)
    first, second = (
        dict(with_shuffled_index(df, ["id"], seed=3).collect()) for df in input_dfs
    )
    assert sorted(first.values()) == list(range(6000))
    assert first == second
    assert sum(key == position for key, position in first.items()) < 10


def test_pair_with_previous_row_spans_slices_with_ties_in_first_sort_column(skewed):
    pairs = (
        pair_with_previous_row(skewed, ["key"], ["n", "id"])
        .select("previous.id", "current.id")
        .collect()
    )
    rows = sorted(skewed.collect(), key=lambda row: (str(row.key), row.n, row.id))
    assert_same_rows(
        pairs, [(a.id, b.id) for a, b in itertools.pairwise(rows) if a.key == b.key]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_join_with_and_without_broadcast(
    spark, skewed, monkeypatch, how
):
    dim_df = spark.range(40).selectExpr(
        "int(id) AS key", "string(id) AS name", "array(id) AS ids", "array('x') AS tags"
    )
    expected = skewed.join(dim_df, "key", how).collect()
    assert_same_rows(
        lookup.LookupTable(dim_df, ["key"]).attach(skewed, how).collect(), expected
    )

    monkeypatch.setattr(lookup, "broadcast_limit", lambda _: 100)
    assert_same_rows(
        lookup.LookupTable(dim_df, ["key"]).attach(skewed, how).collect(), expected
    )


def test_non_broadcast_lookup_spreads_hot_key_across_partitions(
    spark, skewed, monkeypatch, session_setting
):
    monkeypatch.setattr(lookup, "broadcast_limit", lambda _: 0)
    session_setting("spark.sql.adaptive.enabled", "false")
    joined = lookup.LookupTable(spark.range(50).toDF("key"), ["key"]).attach(skewed)
    assert (
        joined.select("key", F.spark_partition_id())
        .filter("key = 0")
        .distinct()
        .count()
        >= 4
    )
