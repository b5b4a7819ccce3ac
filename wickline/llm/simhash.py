"""Near-duplicate detection with SimHash, using multi-index hashing to find similar pairs."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wickline.llm.arrays import (
    strings_to_buffers,
    lower_words,
    sizes_to_offsets,
    concat_ranges,
    sum_segments,
)
from wickline.llm.components import connected_components
from wickline.llm.documents import (
    annotate,
    document_key,
    with_document_key,
    exclude_by_key,
)
from wickline.operators.joins import lookup_join
from wickline.operators.ordering import first_per_key
from wickline.storage import checkpoint_to_shared_dir

BITS = 64
# Two segments keep the index buckets sparse for up to billions of fingerprints.
SEGMENTS = 2
SEGMENT_BITS = BITS // SEGMENTS
MAX_DISTANCE = 4

_SHINGLES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for SimHash fingerprinting and matching.

    ``bucket_limit`` affects only the search strategy, never which pairs are found.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    bucket_limit: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"need a word per shingle and a distance from 0 to {MAX_DISTANCE}"
            )


def simhash_documents(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``fingerprint``, a long holding the strict bitwise majority of a text's shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle is a space-joined word
    n-gram hashed with XXH64, and every occurrence counts. Text shorter than a shingle is treated
    as one shingle; null text or text without words has fingerprint zero. All rows are preserved,
    and an existing ``fingerprint`` column is replaced.
    """
    return annotate(
        docs,
        "fingerprint long",
        lambda texts: [_compute_simhashes(texts, config)],
        block_bytes=1 << 19,
    )


def find_hamming_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return all (``node``, ``other``) pairs of distinct fingerprints within ``max_distance``.

    A pair may appear more than once. Fingerprints are indexed by the bits of each segment. Two
    matching fingerprints must be within a smaller radius in at least one segment, so each probes a
    small Hamming ball around its own segments and verifies the full distance of each candidate.

    Near-duplicates concentrate in a few hot buckets, where this would compare all pairs. Those
    fingerprints still probe the index but are not indexed themselves. They are matched with each
    other by a meet-in-the-middle join: two fingerprints match if and only if their full-width
    Hamming balls of half the distance intersect.
    """
    max_distance = config.max_distance
    bucket_keys = ["segment", "bits"]
    nodes = fingerprints.select(F.col("fingerprint").alias("node"))
    entries = _generate_probes(nodes, [0] * SEGMENTS)
    bucket_sizes = entries.groupBy(*bucket_keys).count()
    hot_buckets = checkpoint_to_shared_dir(
        bucket_sizes.filter(F.col("count") > config.bucket_limit).select(*bucket_keys)
    )
    hot_entries = lookup_join(
        entries, hot_buckets, bucket_keys, hot_buckets.count(), "left_semi"
    )
    hot_nodes = checkpoint_to_shared_dir(
        hot_entries.select("node", F.lit(True).alias("crowded")).distinct()
    )
    flagged_nodes = lookup_join(nodes, hot_nodes, ["node"], hot_nodes.count(), "left")

    node, other = F.col("node"), F.col("other")
    segment_index = _generate_probes(
        flagged_nodes.filter(F.isnull("crowded")).select(node), [0] * SEGMENTS
    )
    # Pigeonhole principle: a pair within max_distance has at least one segment within its radius.
    probes = _generate_probes(
        flagged_nodes,
        [(max_distance - segment) // SEGMENTS for segment in range(SEGMENTS)],
    )
    # When both fingerprints are indexed, only the one with the larger segment value needs to probe.
    probes = probes.filter(F.isnotnull("crowded") | (F.col("bits") <= _segment_bits()))
    is_within_distance = F.bit_count(node.bitwiseXOR(other)).between(1, max_distance)
    index_pairs = probes.join(
        segment_index.withColumnRenamed("node", "other"), bucket_keys
    ).filter(is_within_distance)

    def expand_hamming_balls(radius: int, alias: str) -> DataFrame:
        with_masks = hot_nodes.select(
            node, F.explode(_hamming_ball_masks(BITS, radius)).alias("flips")
        )
        return with_masks.select(
            node.bitwiseXOR(F.col("flips")).alias("point"), node.alias(alias)
        )

    hot_pairs = expand_hamming_balls(max_distance // 2, "node").join(
        expand_hamming_balls(max_distance - max_distance // 2, "other"), "point"
    )
    return index_pairs.select(node, other).union(
        hot_pairs.filter(node > other).select(node, other)
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest id),
    ``document`` (the row's key) and ``keeper`` (the key of the component's first document).
    Fingerprints are deduplicated before the search. Texts without words share fingerprint zero.
    Every input row produces an output row, including duplicates. Rows with a null id are matched
    normally, but ``component_id`` is null only if the component has no other id. Other columns are
    ignored, and empty input produces empty output.
    """
    hashed = simhash_documents(docs.select(document_key(), "text"), config)
    hashed = checkpoint_to_shared_dir(hashed.drop("text"))
    sort_key = F.struct(F.isnull("document.doc_id"), "document")
    distinct_fingerprints = checkpoint_to_shared_dir(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(find_hamming_pairs(distinct_fingerprints, config))
    roots = components.union(components.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    group_members = checkpoint_to_shared_dir(
        distinct_fingerprints.join(roots, "fingerprint", "left")
        .filter(F.isnotnull("root") | (F.col("copies") > 1))
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    member_count = group_members.count()
    canonical_docs = group_members.groupBy("root").agg(
        F.min("first")["document"].alias("keeper")
    )
    canonical_docs = lookup_join(
        group_members, canonical_docs, ["root"], member_count
    ).select("fingerprint", "keeper")
    canonical_key = F.coalesce("keeper", "document")
    return lookup_join(
        hashed, canonical_docs, ["fingerprint"], member_count, "left"
    ).select(
        "document.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        "document",
        canonical_key.alias("keeper"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all its columns.

    Ties on id are broken by text hash and then by the remaining columns. Only tied rows are
    shuffled for tie-breaking.
    """
    is_duplicate = (F.col("document") != F.col("keeper")).alias("is_copy")
    key_counts = (
        find_near_duplicate_groups(docs, config)
        .groupBy("document", is_duplicate)
        .count()
    )
    duplicate_keys = checkpoint_to_shared_dir(key_counts.filter("is_copy OR count > 1"))
    deduplicated = exclude_by_key(with_document_key(docs), duplicate_keys)
    tied_keys = duplicate_keys.filter("NOT is_copy").select("document")
    if tied_key_count := tied_keys.count():
        tied_rows = lookup_join(
            with_document_key(docs),
            tied_keys,
            ["document"],
            tied_key_count,
            "left_semi",
        )
        tiebreaker = F.col("row").dropFields("text").cast("string")
        deduplicated = deduplicated.unionByName(
            first_per_key(tied_rows, ["document"], [tiebreaker])
        )
    return deduplicated.select("row.*")


def _hamming_ball_masks(num_bits: int, radius: int) -> Column:
    """Return all ``num_bits``-wide masks with at most ``radius`` bits set, as an array of longs."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(num_bits), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    return F.lit(masks.view(np.int64))


def _segment_bits() -> Column:
    shifted = F.expr(f"shiftrightunsigned(node, segment * {SEGMENT_BITS})")
    return shifted.bitwiseAND((1 << SEGMENT_BITS) - 1)


def _generate_probes(nodes: DataFrame, radii: list[int]) -> DataFrame:
    """For each node and ``segment``, emit all ``bits`` within that segment's Hamming radius."""
    segment_masks = F.array(
        *(_hamming_ball_masks(SEGMENT_BITS, radius) for radius in radii)
    )
    return (
        nodes.select("*", F.posexplode(segment_masks).alias("segment", "ball"))
        .withColumn("flips", F.explode("ball"))
        .withColumn("bits", _segment_bits().bitwiseXOR(F.col("flips")))
        .drop("ball", "flips")
    )


def _compute_simhashes(texts: pa.Array, config: SimHashConfig) -> np.ndarray:
    words = lower_words(texts)
    word_offsets = words.offsets.to_numpy()
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - config.shingle_words + 1, word_counts > 0)
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    ends = np.minimum(
        starts + config.shingle_words, np.repeat(word_offsets[1:], shingle_counts)
    )
    # Append a space to every word so that each shingle is a contiguous slice of the buffer.
    data, byte_offsets = strings_to_buffers(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    get_shingle = data.tobytes().__getitem__
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        slices = map(
            slice,
            byte_offsets[starts[batch]].tolist(),
            (byte_offsets[ends[batch]] - 1).tolist(),
        )
        digests = map(xxh64_intdigest, map(get_shingle, slices), repeat(config.seed))
        hashes[batch] = np.fromiter(digests, np.uint64)

    shingle_offsets = sizes_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(BITS):
        votes = sum_segments(hashes >> bit & 1, shingle_offsets)
        fingerprints |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return fingerprints.view(np.int64)
