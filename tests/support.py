"""Shared test helpers: table comparison, DuckDB access and brute-force metrics."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert [_type_name(field.type) for field in actual_table.schema] == [
        _type_name(field.type) for field in expected.schema
    ]
    assert_same_rows(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (actual_table, expected)
        )
    )


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def data_files(directory: Path) -> set[Path]:
    return set(directory.glob("**/part-*"))


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def stepwise_pr_auc(labels, scores) -> float | None:
    """Compute the area under the precision-recall curve, recalculating precision at every threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores, float)
    if not labels.any():
        return None
    thresholds = np.unique(scores)[::-1]
    precisions = np.array(
        [labels[scores >= threshold].mean() for threshold in thresholds]
    )
    positive_counts = np.array(
        [labels[scores == threshold].sum() for threshold in thresholds]
    )
    return float(
        positive_counts
        @ (precisions + np.r_[precisions[0], precisions[:-1]])
        / 2
        / labels.sum()
    )


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> tuple[str, str]:
    """Build a sort key with non-float values first, so floating-point error does not reorder rows."""
    doubles = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    normalized = [
        [item or 0 for item in value] if isinstance(value, list) else value
        for value in row
    ]
    return repr(
        [
            value
            for value in normalized
            if value is not None and not isinstance(value, float)
        ]
    ), repr((doubles, row))


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
