"""Test that pre-aggregating numerical value counts per block does not change the final counts or bin edges."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from thresher.learner import encoding
from thresher.learner.encoding import SEGMENT_COLUMN, Encoding
from thresher.operators import cells
from thresher.operators.dictionary import Features
from thresher.operators.quantiles import exact_edges

NAMES = ["few", "odd", "text", "unique", "absent"]


@pytest.fixture(scope="module")
def table(spark):
    edge_case_values = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1.5]
    texts = ["1", " 1.0", "x", "-0", None]
    rows = [
        (i % 3, i % 4, edge_case_values[i % 7], texts[i % 5], i) for i in range(600)
    ]
    schema = f"{SEGMENT_COLUMN} int, few int, odd double, text string, unique long"
    return spark.createDataFrame(rows, schema).coalesce(2)


@pytest.mark.parametrize(
    "names, block_cells",
    [(NAMES, 1), (NAMES, 170), (NAMES, 10**6), (["absent"], 50), ([], 50)],
)
def test_block_counts_sum_to_unpivoted_counts(table, monkeypatch, names, block_cells):
    monkeypatch.setattr(cells, "COUNTED_CELLS", block_cells)
    features = Features.of(names, names)
    total_counts = Counter()
    for *key, count in cells.number_counts(table, features, SEGMENT_COLUMN).collect():
        total_counts[tuple(key)] += count
    unpivoted_df = cells.unpivot_numerical_features(
        table, features, SEGMENT_COLUMN
    ).filter("value IS NOT NULL")
    assert total_counts == Counter(map(tuple, unpivoted_df.collect()))


def test_bin_edges_use_one_row_per_block_segment_and_value(table, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        encoding,
        "exact_edges",
        lambda df, *args: captured_dfs.append(df) or exact_edges(df, *args),
    )
    skewed_df = table.withColumn(
        "few", F.expr(f"{SEGMENT_COLUMN} * 10 + greatest(unique DIV 3 - 196, 0)")
    )
    codings = Encoding(
        skewed_df, Features.of(["few"], ["few"]), segments=3, max_bins=8
    ).codings
    assert [coding.edges for (coding,) in codings] == [[0], [10], [20]]
    assert captured_dfs[0].count() <= 2 * 3 * 4
