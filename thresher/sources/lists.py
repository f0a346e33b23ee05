"""Read and write the manually maintained inputs of a selection run: the feature dictionary and feature ranking."""

import csv
import io
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.functions.values import number_of, parse_text
from thresher.operators.small import collect_metadata, create_small_df
from thresher.sources.delimited import LOSSLESS_CSV_OPTIONS, PIPE, read_metadata_file
from thresher.sources.storage import StoredPath, materialize, get_overwrite_writer


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a pipe-delimited dictionary with columns ``feature``, ``used``, ``type`` and optionally ``missing``.

    Column names are case-insensitive. ``used`` accepts true or false (case-insensitive), or 1 or 0.
    """
    lines = read_metadata_file(spark, path, ["feature", "used", "type"])
    return lines.select(
        "line_no",
        "feature",
        F.coalesce(parse_text("used", "boolean"), number_of(lines, "used") == 1).alias(
            "used"
        ),
        F.col("type").alias("feature_type"),
        F.expr(
            "try_cast(missing AS DOUBLE)"
            if "missing" in lines.columns
            else "double(NULL)"
        ).alias("missing"),
    )


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read a pipe-delimited ranking with a ``feature`` column, ordered from best to worst."""
    return read_metadata_file(spark, path, ["feature"]).select("line_no", "feature")


def write_dictionary(
    dictionary: DataFrame, path: str, switch_off: Callable[[str], bool]
) -> Counter:
    """Write all rows, in order, in the :func:`read_dictionary` format; return the changed row count per feature.

    ``used`` is set to false on every enabled row whose lowercased name satisfies the ``switch_off`` predicate.
    """
    text = "feature|used|type|missing\n"
    disabled_counts = Counter()
    for row in sorted(
        collect_metadata(dictionary, "feature dictionary"), key=lambda row: row.line_no
    ):
        name, used = (row.feature or "").lower(), row.used
        if used and switch_off(name):
            disabled_counts[name], used = disabled_counts[name] + 1, False
        text += (
            PIPE.join(
                map(
                    _format_csv_field,
                    (row.feature, used, row.feature_type, row.missing),
                )
            )
            + "\n"
        )
    StoredPath(dictionary.sparkSession, path).write_text(text)
    return disabled_counts


def write_feature_list(spark: SparkSession, features: Iterable[str], path: str) -> None:
    """Write feature names, in the given order, to a single file in the :func:`read_ranking` format."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=PIPE, lineterminator="\n").writerows(
        [name] for name in ("feature", *features)
    )
    StoredPath(spark, path).write_text(buffer.getvalue())


def write_ranking(ranking: DataFrame, path: str) -> DataFrame:
    """Write a ranking file with one row per ``feature``, ordered by ``rank``, and return the materialized rows."""
    rows = sorted(
        collect_metadata(ranking, "feature ranking"), key=lambda row: row["rank"]
    )
    write_feature_list(ranking.sparkSession, (row.feature for row in rows), path)
    return create_small_df(
        ranking.sparkSession, (row.asDict() for row in rows), ranking.schema.toDDL()
    )


def write_rankings(rankings: DataFrame, partition_col: str, path: str) -> DataFrame:
    """Like :func:`write_ranking`, but write one file per ``path/{partition_col}={value}``, overwriting old output."""
    rankings = materialize(rankings)
    # Write cost depends on the file count rather than the data size, so set the partition count explicitly.
    num_partitions = rankings.sparkSession.sparkContext.defaultParallelism
    sorted_df = (
        rankings.select(partition_col, "feature", "rank")
        .repartition(num_partitions, partition_col)
        .sortWithinPartitions(partition_col, "rank")
    )
    get_overwrite_writer(sorted_df, path).partitionBy(partition_col).options(
        **LOSSLESS_CSV_OPTIONS, sep=PIPE
    ).csv(path)
    return rankings


def _format_csv_field(value: object) -> str:
    """Format a CSV field, writing null as an empty field and quoting text only when needed to round-trip."""
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if value == "" or set(text) & set('|"\r\n')
        else text
    )
