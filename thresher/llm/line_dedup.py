"""Remove cross-site boilerplate: lines that occur on many different sites.

Counting distinct sites rather than occurrences preserves lines repeated within one large site and detects lines shared
by small sites. Each line's sites are counted with a HyperLogLog sketch, which has a fixed size and merges map-side
however common the line is. Only lines whose estimate is too close to the threshold to be reliable are counted exactly.
Everything runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.llm.arrays import make_range, items_outside_ranges
from thresher.llm.documents import document_key, text_or_empty, join_results
from thresher.operators.lookup import LookupTable
from thresher.sources.storage import scratch_tables, stored

# Estimates within this many standard errors of the threshold are verified with an exact count.
MARGIN_STD_ERRORS = 6
WHITE_SPACE = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites, and add ``n_lines`` and ``n_removed_lines``.

    Text is split on line feeds, and lines are trimmed for comparison. Blank lines are always kept. Identical texts
    count toward one site only, that of the lowest id. A boilerplate line is removed from every document, including its
    first occurrence, unless the document would have no non-blank lines left: such a text is itself the shared content
    and is left unchanged. Null sites count as a single site. A null text stays null, and null and empty texts have
    zero lines. All input rows, including duplicates, are returned with their other columns.
    """
    with scratch_tables() as store:
        lines = store(line_occurrences(docs, site_col))
        boilerplate = find_boilerplate_lines(
            _attribute_to_original_sites(lines), min_sites, sketch_bits
        )
        boilerplate_lookup = LookupTable(
            boilerplate.select("line", F.lit(True).alias("shared")), ["line"]
        )
        flagged = boilerplate_lookup.attach(
            lines.select("key", "number", "line"), "left"
        )
        is_boilerplate = F.col("shared").isNotNull()
        line_numbers = F.sort_array(
            F.collect_set(F.when(is_boilerplate, F.col("number")))
        ).alias("numbers")
        by_document = flagged.groupBy("key").agg(
            line_numbers,
            (F.bool_or(is_boilerplate) & F.bool_or(~is_boilerplate)).alias("mixed"),
        )
        removals = stored(by_document.filter("mixed").drop("mixed"))

    def build_columns(removal: Column) -> dict[str, Column]:
        text_lines = F.split(text_or_empty(), "\n")
        clean_text = F.array_join(
            items_outside_ranges(
                text_lines,
                F.transform(removal["numbers"], lambda i: make_range(i, i + 1)),
            ),
            "\n",
        )
        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(clean_text),
            "n_lines": F.when(text_or_empty() == "", 0)
            .otherwise(F.size(text_lines))
            .cast("bigint"),
            "n_removed_lines": F.coalesce(
                F.array_size(removal["numbers"]), F.lit(0)
            ).cast("bigint"),
        }

    return join_results(docs, document_key(), removals, build_columns)


def line_occurrences(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return ``key``, ``site``, ``number`` and ``line`` per non-blank line, with sites and lines as 64-bit hashes."""
    texts = docs.select(
        document_key().alias("key"),
        F.xxhash64(F.col(site_col).cast("string")).alias("site"),
        text_or_empty().alias("text"),
    )
    lines = texts.select(
        "key", "site", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    return lines.filter(trimmed != "").withColumn("line", F.xxhash64(trimmed))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return ``line``, ``n_sites`` and ``exact`` (false for an estimate) for lines on at least ``min_sites`` sites.

    Only lines with roughly ``min_sites`` sites are counted exactly, so the distinct count stays small however often a
    line occurs.
    """
    if min_sites < 2:
        raise ValueError("Boilerplate needs at least two sites")
    margin = math.ceil(min_sites * MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    approx_counts = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    )
    candidates = stored(approx_counts.filter(F.col("n_sites") >= min_sites - margin))
    is_above_margin = F.col("n_sites") >= min_sites + margin

    borderline = LookupTable(
        candidates.filter(~is_above_margin).select("line"), ["line"]
    ).attach(lines.select("line", "site"))
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("exact", F.lit(False))
        .unionByName(confirmed)
    )


def _attribute_to_original_sites(lines: DataFrame) -> DataFrame:
    """Attribute each ``line`` to the ``site`` of its text's lowest-id copy, so duplicates don't inflate site counts."""
    lines = lines.withColumn("text", F.col("key.hash"))
    original_site = F.min_by("site", F.struct("key.id", "site")).alias("origin")
    texts = lines.groupBy("text").agg(
        original_site, (F.min("site") != F.max("site")).alias("copied")
    )
    origin_lookup = LookupTable(texts.filter("copied").drop("copied"), ["text"])
    return origin_lookup.attach(lines, "left").select(
        "line", F.coalesce("origin", "site").alias("site")
    )
