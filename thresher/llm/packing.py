"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it is longer than a sequence. The pieces are hash-partitioned into shards, and Spark sorts
each shard by descending length. A task then streams through the shard and assigns each piece to the best-fitting open
sequence. Shards are large random samples of the corpus, so sharding needs barely more sequences than a global pass.
"""

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thresher.functions.batches import flatten_bytes
from thresher.llm.batches import counts_to_offsets, chunk_ranges
from thresher.llm.documents import text_or_empty
from thresher.llm.tokens import Tokenizer
from thresher.operators.skew import (
    compute_range_boundaries,
    find_hot_key_hashes,
    hash_key,
)
from thresher.sources.storage import stored

PIECES_PER_SHARD = 250_000
TEXT_BYTES_PER_BATCH = 4 * 2**20
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    eos_id: int = 0,
    keep_ids: bool = True,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Return one row per piece: the :func:`split_into_pieces` columns, ``sequence_id`` and ``offset`` in the sequence.

    Sequences hold at most ``capacity`` tokens, without gaps. Ties in length are broken by id, so the result does not
    depend on the input partitioning, unless a row is duplicated so often that its copies are salted across shards.
    """
    pieces = stored(
        split_into_pieces(docs, tokenizer, capacity, eos_id, keep_ids).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    key_hash = hash_key(["doc_id", "piece", "ids_crc32"])
    (boundaries,) = compute_range_boundaries(pieces, key_hash)
    salt = F.when(key_hash.isin(list(find_hot_key_hashes(boundaries))), F.col("row"))
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(key_hash, salt), F.lit(n_shards)).cast("int")
    ).drop("ids")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            sequence_ids, offsets = np.empty((2, batch.num_rows), np.int64)
            for row, (shard, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity)
                local_id, offsets[row] = packer.add(length)
                sequence_ids[row] = local_id * n_shards + shard
            yield batch.append_column(
                "sequence_id", pa.array(sequence_ids)
            ).append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(sharded.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    order = [
        "shard",
        F.desc("length"),
        F.asc_nulls_last("doc_id"),
        "piece",
        "ids_crc32",
    ]
    packed = (
        sharded.repartitionById(n_shards, "shard")
        .sortWithinPartitions(*order)
        .mapInArrow(pack_partition, schema)
    )
    # Packing only needs the lengths. Token ids are joined back afterwards, which spreads them across all tasks.
    return (
        packed.join(pieces.select("row", "ids"), "row") if keep_ids else packed
    ).drop("shard", "row")


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int, keep_ids: bool
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if ``keep_ids`` is set, ``ids``.

    ``eos_id`` is appended to every document, so a null or empty text is one token long. In a long document, the first
    piece holds the remainder and the rest hold ``capacity`` tokens each. The checksum is computed over the token ids as
    little-endian uint32. Rows with a null or duplicate ``doc_id`` are all packed, other columns are ignored, and an
    empty input yields no pieces.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encode = tokenizer.encoder()
            for start, end in chunk_ranges(
                flatten_bytes(batch["text"])[1], TEXT_BYTES_PER_BATCH
            ):
                encoded = [
                    np.append(encode(text), np.uint32(eos_id))
                    for text in batch["text"][start:end].to_pylist()
                ]
                pieces = _build_piece_batch(
                    batch["doc_id"][start:end], encoded, capacity
                )
                yield pieces if keep_ids else pieces.drop_columns("ids")

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        f"{PIECE_SCHEMA}, ids array<int>" if keep_ids else PIECE_SCHEMA,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the ``ids`` of each ``sequence_id``, with its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by their free space.

    Each leaf of a segment tree represents one amount of free space, and each node stores the maximum free space of any
    sequence in its subtree. One descent finds the best fit in O(log capacity), however many sequences are open.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._numbers = itertools.count()

    def add(self, length: int) -> tuple[int, int]:
        """Add a piece of 1 to ``capacity`` tokens, and return its sequence id and its offset in that sequence."""
        if self._most_room[1] < length:
            free_space = self._capacity
            sequence_id = next(self._numbers)
        else:
            free_space = self._tightest(length)
            sequence_id = self._by_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._by_room[free_space - length].append(sequence_id)
            self._refresh(free_space - length)
        return sequence_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._first_leaf + free_space
        value = free_space if self._by_room[free_space] else 0
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])


def _build_piece_batch(
    doc_ids: pa.Array, encoded: list[np.ndarray], capacity: int
) -> pa.RecordBatch:
    records = []
    for row, ids in enumerate(encoded):
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(itertools.pairwise([0, *ends])):
            records.append(
                (
                    row,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].astype("<u4")),
                )
            )
    rows, pieces, starts, lengths, checksums = np.array(records, np.int64).T
    ids = pa.ListArray.from_arrays(
        counts_to_offsets(lengths).astype(np.int32),
        np.concatenate(encoded).astype(np.int32),
    )
    columns = [
        doc_ids.take(rows),
        pieces.astype(np.int32),
        starts,
        lengths,
        checksums,
        ids,
    ]
    return pa.record_batch(
        columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    )
