"""Jaccard similarity self-join on word shingles, with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. MinHash signatures are computed map-side, and identical texts are deduplicated to one signature.
2. Texts whose signatures match in an LSH band are candidates. They are grouped into tiles (:mod:`thresher.llm.tiles`).
3. Within each tile, signatures are compared a few values at a time, and pairs unlikely to match are pruned.
4. Only texts that are still in a candidate pair are shuffled to the tiles, where the pairs are verified exactly.
5. Each tile emits link counts and a spanning forest, from which the similarity classes are computed.

Pairs are never shuffled, and bucket sizes are not capped. The corpus is shuffled once, to extract the candidate texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thresher.functions.batches import to_binary_array, flatten_bytes
from thresher.llm import minhash
from thresher.llm.batches import (
    group_offsets,
    counts_to_offsets,
    chunk_ranges,
    rebatch_by_group,
)
from thresher.llm.components import connected_components
from thresher.llm.documents import (
    KEY_TYPE,
    NULL_ID_SENTINEL,
    digest,
    document_key,
    temp_column_name,
    text_or_empty,
)
from thresher.llm.minhash import SimilaritySettings
from thresher.llm.tiles import (
    MAX_TEXTS_PER_BLOCK,
    TILE_KEY,
    get_bucket_members,
    repartition_by_tile,
    choose_pivots,
    assign_blocks,
    tile_rows,
)
from thresher.sources.storage import Store, scratch_tables, stored

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def similarity_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_texts: int = MAX_TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of near-duplicate rows) for each input row.

    A class is a connected component of the similarity graph. Its id is its lowest document id, and is null only if all
    its document ids are null. Words are lowercased runs of letters and digits, and shingles are compared as 64-bit
    hashes. A text shorter than a shingle is a single shingle. A text without words, including a null or empty one, has
    no links. Duplicate rows count as copies of each other. Other columns are ignored, and empty input produces empty
    output.
    """
    class_id = F.when(F.col("root.id") != NULL_ID_SENTINEL, F.col("root.id")).otherwise(
        F.col("doc_id")
    )
    return _assign_classes(docs, similarity, block_texts).select(
        "doc_id", class_id.alias("class_id"), "n_links"
    )


def keep_one_per_class(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the lowest-id document in each of the :func:`similarity_classes`, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    join_key = temp_column_name()
    duplicate_keys = (
        _assign_classes(docs, similarity, MAX_TEXTS_PER_BLOCK)
        .filter("key != root")
        .select(F.col("key").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, document_key())
        .dropDuplicates([join_key])
        .join(duplicate_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _assign_classes(
    docs: DataFrame, similarity: SimilaritySettings, block_texts: int
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_links`` and ``root`` (the smallest key in the class) for each row."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        document_key().alias("key"),
        text_or_empty().alias("text"),
    )
    with scratch_tables() as store:
        doc_signatures = store(
            _compute_signatures(
                texts.withColumn("content", digest(F.col("text"))), similarity
            )
        )
        by_content = doc_signatures.filter("n_words > 0").groupBy(
            "content", "n_words", "signature"
        )
        unique_signatures = store(
            by_content.agg(F.min("key").alias("key"), F.count("*").alias("copies"))
        )
        links = _find_links(texts, unique_signatures, similarity, block_texts, store)
        roots = connected_components(
            links.select("key", "root"), store
        ).withColumnRenamed("node", "key")
        link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
        classes = (
            unique_signatures.join(link_counts, "key", "left")
            .join(roots, "key", "left")
            .selectExpr(
                "content",
                "coalesce(root, key) AS root",
                "coalesce(n_links, 0) + copies - 1 AS n_links",
            )
        )
        singleton_defaults = (
            "coalesce(root, key) AS root",
            "coalesce(n_links, 0) AS n_links",
        )
        return stored(
            doc_signatures.join(classes, "content", "left").selectExpr(
                "doc_id", "key", *singleton_defaults
            )
        )


def _candidate_texts(
    corpus: DataFrame, signed: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``key``, ``text`` and ``copies`` for texts that share an LSH bucket. Later steps need only these texts."""
    candidates = signed.select("key", "copies").join(
        members.select("key").distinct(), "key"
    )
    return (
        corpus.select("key", "text")
        .dropDuplicates(["key"])
        .join(candidates.hint("merge"), "key")
    )


def _find_links(
    corpus: DataFrame,
    signed: DataFrame,
    similarity: SimilaritySettings,
    block_texts: int,
    store: Store,
) -> DataFrame:
    """Return a text's ``key``, ``n_links`` and a connected ``root`` for each tile or core in which it has links."""
    members = get_bucket_members(signed, similarity, block_texts, store)
    texts = store(_candidate_texts(corpus, signed, members))
    large_bucket_members = members.filter("blocks > 1")
    cores = None
    features = signed.select("key", "signature", F.lit(0).cast("bigint").alias("core"))
    if not large_bucket_members.isEmpty():
        cores = _cores(
            texts, store(choose_pivots(large_bucket_members, store)), similarity, store
        )
        core_ids = cores.select("key", F.xxhash64("pivot").bitwiseOR(1).alias("core"))
        features = features.drop("core").join(core_ids, "key", "left").fillna(0, "core")

    tiles = tile_rows(assign_blocks(members, cores, store), features)
    candidates = store(
        repartition_by_tile(tiles).mapInArrow(
            partial(_filter_candidates, similarity=similarity), tiles.schema
        )
    )
    tokenized = (
        repartition_by_tile(candidates.join(texts.hint("merge"), "key"))
        .withColumn("words", _word_hashes("text"))
        .drop("text")
    )
    verify = partial(_verify_candidates, similarity=similarity)
    tile_links = store(
        tokenized.mapInArrow(verify, f"key {KEY_TYPE}, root {KEY_TYPE}, n_links bigint")
    )
    if cores is None:
        return tile_links
    core_sizes = store(cores.groupBy("pivot").agg(F.sum("copies").alias("size")))
    core_links = cores.join(core_sizes, "pivot").selectExpr(
        "key", "pivot AS root", "size - copies AS n_links"
    )
    return tile_links.union(store(core_links))


def _cores(
    texts: DataFrame, pivots: DataFrame, similarity: SimilaritySettings, store: Store
) -> DataFrame:
    """Return ``key``, ``pivot`` and ``copies`` for texts within half the maximum Jaccard distance of their pivot."""

    def filter_near_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_near = np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                pair = pa.concat_arrays(
                    [batch[name][row : row + 1] for name in ("words", "pivot_words")]
                )
                shingles = minhash.shingle_sets(pair, similarity.shingle_words)
                is_near[row] = (
                    2 * minhash.jaccard(shingles, np.array([0]), np.array([1]))[0]
                    >= 1 + similarity.threshold
                )
            yield batch.drop_columns(["words", "pivot_words"]).filter(is_near)

    pivot_keys = pivots.select("pivot").distinct()
    pivot_texts = store(
        texts.selectExpr("key AS pivot", "text AS pivot_text").join(
            store(pivot_keys), "pivot"
        )
    )
    pairs = texts.join(pivots, "key").join(pivot_texts, "pivot")
    word_cols = _word_hashes("text").alias("words"), _word_hashes("pivot_text").alias(
        "pivot_words"
    )
    schema = f"key {KEY_TYPE}, pivot {KEY_TYPE}, copies bigint"
    return store(
        pairs.select("key", "pivot", "copies", *word_cols).mapInArrow(
            filter_near_pivot, schema
        )
    )


def _word_hashes(text: str) -> Column:
    return F.transform(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Replace ``text`` with ``n_words`` and its MinHash ``signature``."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = minhash.minhash_signatures(batch["words"], similarity)
            packed = to_binary_array(
                signatures.view(np.uint8),
                np.arange(len(signatures) + 1) * 2 * similarity.n_values,
            )
            with_word_counts = batch.drop_columns("words").append_column(
                "n_words", batch["words"].value_lengths()
            )
            yield with_word_counts.append_column("signature", packed)

    schema = (
        StructType(list(texts.drop("text").schema))
        .add("n_words", "integer")
        .add("signature", "binary")
    )
    return (
        texts.withColumn("words", _word_hashes("text"))
        .drop("text")
        .mapInArrow(add_signatures, schema)
    )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches of complete tiles with the left and right row indices of unpruned pairs, sorted by left index."""
    for batch in rebatch_by_group(batches, TILE_KEY):
        tile_offsets = group_offsets(batch, TILE_KEY)
        block_offsets = group_offsets(batch, [*TILE_KEY, "block"])
        # A single-block tile pairs each row with the rows after it; a two-block tile cross-joins its two blocks.
        is_single_block = (
            batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
        )
        first_partner = np.where(
            is_single_block,
            np.arange(batch.num_rows) + 1,
            np.repeat(block_offsets[1:], np.diff(block_offsets)),
        )
        n_partners = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - first_partner
        signatures = (
            flatten_bytes(batch["signature"])[0]
            .view(np.uint16)
            .reshape(batch.num_rows, -1)
        )
        band = batch["band"].to_numpy()
        core = batch["core"].to_numpy()
        for start, end in chunk_ranges(
            counts_to_offsets(n_partners)[tile_offsets], minhash.PAIRS_PER_BATCH
        ):
            rows = slice(tile_offsets[start], tile_offsets[end])
            pairs = minhash.generate_candidate_pairs(
                signatures[rows],
                band[rows],
                core[rows],
                first_partner[rows] - rows.start,
                n_partners[rows],
                similarity,
            )
            yield batch[rows], *map(np.concatenate, zip(*pairs))


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that are in at least one candidate pair. The pairs are cheaper to recompute than to shuffle."""
    for batch, left, right in _tile_pairs(batches, similarity):
        is_paired = np.zeros(batch.num_rows, bool)
        is_paired[left] = is_paired[right] = True
        yield batch.filter(is_paired)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Verify pairs by exact Jaccard similarity, and yield ``key``, ``root`` and ``n_links`` per linked text and tile.

    ``n_links`` counts the linked rows, including copies. ``root`` is the smallest connected key within the tile.
    """
    for batch, left, right in _tile_pairs(batches, similarity):
        tile_offsets = group_offsets(batch, TILE_KEY)
        words = batch["words"]
        pair_offsets = np.searchsorted(left, tile_offsets)
        is_similar = np.zeros(len(left), bool)
        for start, end, pairs in zip(
            tile_offsets, tile_offsets[1:], map(slice, pair_offsets, pair_offsets[1:])
        ):
            shingles = minhash.shingle_sets(words[start:end], similarity.shingle_words)
            is_similar[pairs] = (
                minhash.jaccard(shingles, left[pairs] - start, right[pairs] - start)
                >= similarity.threshold
            )
        left, right = left[is_similar], right[is_similar]

        n_links = np.zeros(batch.num_rows, np.int64)
        copies = batch["copies"].to_numpy()
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        key_order = np.lexsort(
            [batch["key"].field(name).to_numpy() for name in ("hash", "id")]
        )
        rank = np.argsort(key_order)
        root_indices = key_order[
            minhash.component_roots(batch.num_rows, rank[left], rank[right])[rank]
        ]
        result = pa.record_batch(
            {
                "key": batch["key"],
                "root": batch["key"].take(root_indices),
                "n_links": n_links,
            }
        )
        yield result.filter(n_links > 0)
