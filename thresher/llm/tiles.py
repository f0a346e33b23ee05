"""Partitioning of the Jaccard join's candidate pairs into *tiles*, which are bounded-size units of work.

Texts whose signatures match in a band share an LSH bucket, and a small bucket is a single tile. An *oversized* bucket
is split into blocks, with one tile per pair of blocks.

Oversized buckets mostly hold near-duplicates of one text. Because Jaccard distance is a metric, all texts within half
the distance threshold of a pivot match each other. They form a *core* that needs no pairwise comparisons, so no tile is
created for two blocks of the same core. The cost of an oversized bucket is therefore its size times the number of its
members outside the core.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.llm.arrays import places
from thresher.llm.minhash import SimilaritySettings
from thresher.sources.storage import Store

TILE_KEY = ("bucket", "band", "low_block", "high_block")
MAX_TEXTS_PER_BLOCK = 1024
MAX_WORDS_PER_BLOCK = 2**20


def get_bucket_members(
    signatures: DataFrame,
    similarity: SimilaritySettings,
    texts_per_block: int,
    store: Store,
) -> DataFrame:
    """Return ``key``, ``band``, ``bucket`` and the bucket's number of ``blocks`` for members of non-singleton buckets."""
    band_bytes = 2 * similarity.band_values
    banded = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    ).withColumn(
        "bucket",
        F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        ),
    )
    bucket_sizes = banded.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.sum("n_words").alias("words")
    )
    num_blocks = F.least(
        F.ceil(
            F.greatest(
                F.col("texts") / texts_per_block, F.col("words") / MAX_WORDS_PER_BLOCK
            )
        ),
        "texts",
    )
    candidate_buckets = store(
        bucket_sizes.filter("texts > 1").select(
            "bucket", num_blocks.cast("int").alias("blocks")
        )
    )
    return store(
        banded.select("key", "band", "bucket").join(candidate_buckets, "bucket")
    )


def choose_pivots(oversized_members: DataFrame, store: Store) -> DataFrame:
    """Choose a ``pivot`` for each ``key`` in an oversized bucket: its neighbor that is in the most such buckets."""
    buckets_by_key = oversized_members.groupBy("key").agg(
        F.collect_list("bucket").alias("buckets")
    )
    candidates = buckets_by_key.select(
        F.explode("buckets").alias("bucket"),
        F.struct(F.size("buckets"), "key").alias("standing"),
    )
    bucket_pivots = store(
        candidates.groupBy("bucket").agg(F.max("standing").alias("standing"))
    )
    return (
        oversized_members.join(bucket_pivots, "bucket")
        .groupBy("key")
        .agg(F.max("standing")["key"].alias("pivot"))
    )


def assign_blocks(
    members: DataFrame, cores: DataFrame | None, store: Store
) -> DataFrame:
    """Assign each member a ``block`` and ``meets``, the number of blocks it is compared with, starting from block 0.

    ``cores`` holds the ``key`` and ``pivot`` of each text in a core, or is None if no bucket is oversized. A bucket's
    largest core is assigned to its last blocks, which are compared only with the blocks outside that core.
    """
    single_block = members.filter("blocks = 1").selectExpr(
        "key", "band", "bucket", "0 AS block", "1 AS meets"
    )
    if cores is None:
        return single_block
    oversized_members = members.filter("blocks > 1").join(
        cores.select("key", "pivot"), "key", "left"
    )
    core_sizes = oversized_members.groupBy("bucket", "blocks", "pivot").agg(
        F.count("*").alias("n"), F.count("pivot").alias("cored")
    )
    layouts = core_sizes.groupBy("bucket", "blocks").agg(
        F.max_by("pivot", F.struct("cored", "pivot")).alias("main"),
        F.expr("int(ceil(blocks * (sum(n) - max(cored)) / sum(n))) AS outer_blocks"),
        F.expr("int(ceil(blocks * max(cored) / sum(n))) AS core_blocks"),
    )
    multi_block = oversized_members.join(
        store(layouts.drop("blocks")), "bucket"
    ).selectExpr(
        "key",
        "band",
        "bucket",
        "int(IF(pivot = main, outer_blocks + pmod(xxhash64(key), core_blocks), pmod(xxhash64(key), outer_blocks)))",
        "IF(pivot = main, outer_blocks, outer_blocks + core_blocks)",
    )
    return single_block.union(multi_block)


def tile_rows(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each row of ``texts`` (unique by ``key``) once per tile, adding ``TILE_KEY`` columns and ``block``."""
    buckets_by_key = assignments.groupBy("key").agg(
        F.collect_list(F.struct("bucket", "band", "block", "meets")).alias("buckets")
    )
    return (
        texts.join(buckets_by_key, "key")
        .select(*texts.columns, F.inline("buckets"))
        .withColumn("other", F.explode(places(F.lit(0), F.col("meets"))))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .select(*TILE_KEY, "block", *texts.columns)
    )


def repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block")
