"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import sizes_to_offsets, concat_ranges, iter_text_blocks
from wickline.llm.documents import Columns, map_batches, sanitize_text
from wickline.llm.tokenizer import Encoder, pack_token_ids

SEQUENCE_TOKENS = 2048
MAX_OPEN_BINS = 1024
DOCUMENTS_PER_SHARD = 20_000
# Number of low bits in a sequence id that hold the bin id. The high bits hold the shard id.
_BIN_BITS = 36


class OpenBins:
    """Track up to ``limit`` open bins. Bit n of the bitset is set if a bin has n tokens free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin and return the bin id and the item's offset in it.

        If no bin fits, open a new one, closing the fullest bin if needed to stay within the limit.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have from 1 to {self._capacity} tokens, not {length}"
            )
        if candidate_mask := self._bitset >> length:
            free_space = length + _lowest_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if remaining := free_space - length:
            if self._open == self._limit:
                self._take(_lowest_bit(self._bitset))
            self._by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document,
    ``length``, and ``ids`` as little-endian uint32. Null or empty text yields one piece containing
    only the end-of-text token. Rows are split independently, including those with null or
    duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][block])
                doc_lengths = np.diff(offsets)
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                lengths = np.where(
                    piece_indices == 0,
                    (doc_lengths[doc_indices] - 1) % capacity + 1,
                    capacity,
                )
                bounds = sizes_to_offsets(lengths)
                doc_ids = batch["doc_id"][block].take(doc_indices)
                yield doc_ids, piece_indices, bounds[:-1] - offsets[
                    doc_indices
                ], lengths, pack_token_ids(ids, bounds)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(
        texts,
        "doc_id long, piece int, start long, length long, ids binary",
        split_batches,
    )


def estimate_shard_count(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return a shard count that balances parallelism against waste from partially filled bins."""
    return max(1, math.ceil(docs.count() / documents_per_shard))


def bin_pack_pieces(
    pieces: DataFrame,
    num_shards: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Pieces are hash-partitioned into ``num_shards`` shards (the ``lane`` column), and each shard is
    packed sequentially in hash order. This makes the result deterministic across clusters and
    retries, and mixes sources well. Best-fit ties go to the most recently used bin. Duplicate rows
    are all packed. Existing ``sequence_id`` and ``offset`` columns are replaced; all other columns
    are preserved.
    """
    if min(num_shards, max_open_bins) < 1:
        raise ValueError("packing needs at least one lane and one open bin")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_shard_id = bins = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard_id, length in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard_id != current_shard_id:
                    current_shard_id = shard_id
                    bins = OpenBins(capacity, max_open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(shard_id << _BIN_BITS | bin_id)
                offsets.append(offset)
            yield batch["row"], sequence_ids, offsets

    piece_hash = F.xxhash64("doc_id", "piece", "length")
    sharded = pieces.drop("sequence_id", "offset").select(
        F.pmod(piece_hash, F.lit(num_shards)).alias("lane"),
        piece_hash.alias("turn"),
        "length",
        F.struct("*").alias("row"),
    )
    num_partitions = min(
        num_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = sharded.repartitionById(num_partitions, F.col("lane").cast("int"))
    sorted_pieces = partitioned.sortWithinPartitions("lane", "turn", "length")
    schema = f"{sharded.select('row').schema.toDDL()}, sequence_id long, offset long"
    return map_batches(sorted_pieces, schema, pack_batches).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` with its ordered ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _lowest_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1
