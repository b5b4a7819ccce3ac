"""Additive multiset hashing of paragraphs, for fingerprints that can be updated incrementally.

SHAKE-128 hashes each paragraph (a non-empty line) to a wide vector, and a text's fingerprint is
the lane-wise sum of these vectors modulo a power of two. It depends on how often each paragraph
occurs, but not on their order. Inserting or deleting paragraphs only requires hashing those
paragraphs.

There are two kinds of lanes: 32 sum uniform values modulo 2^32 and determine equality, and 128
sum +1 or -1 modulo 2^16, so that their dot product estimates how many paragraphs two texts share.
The hash resists accidental collisions, but not adversarial ones. Fingerprints are stored as binary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    strings_to_buffers,
    filter_lists,
    buffers_to_strings,
    sum_segments,
    iter_text_blocks,
)
from wickline.llm.documents import (
    Columns,
    annotate,
    map_batches,
    prepare_executors,
    sanitize_text,
)

WIDE_LANES, SIGN_LANES = 32, 128
FINGERPRINT_DTYPE = np.dtype(
    [("wide", "<u4", WIDE_LANES), ("signs", "<i2", SIGN_LANES)]
)

_DIGEST_DTYPE = np.dtype(
    [("wide", "<u4", WIDE_LANES), ("signs", "u1", SIGN_LANES // 8)]
)
_PARAGRAPHS_PER_BATCH = 1 << 14
_PARTIAL_SUMS = 64


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text. It is all zeros if the text is null or has no paragraphs."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_fingerprints(texts[block]) for block in iter_text_blocks(texts)]
        )

    return _apply(hash_texts, "binary", sanitize_text(text))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column, which is all zeros for null or empty text.

    Rows are hashed independently and keep their other columns, regardless of type; an existing
    ``fingerprint`` column is replaced. Empty input produces empty output.
    """
    return annotate(
        docs, "fingerprint binary", lambda texts: [_compute_fingerprints(texts)]
    )


def insert(base: Column | str, delta: Column | str) -> Column:
    """Return the fingerprint ``base`` after adding the paragraphs with fingerprint ``delta``."""
    return _combine_fingerprints(np.add, base, delta)


def delete(base: Column | str, delta: Column | str) -> Column:
    """Return the fingerprint ``base`` after removing the paragraphs with fingerprint ``delta``."""
    return _combine_fingerprints(np.subtract, base, delta)


def estimate_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Estimate the fraction of paragraphs, from 0 to 1, that two fingerprints have in common.

    The result is 1 for equal fingerprints, and otherwise has a standard error of at most about 0.09.
    """

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (_unpack_lanes(side)["signs"].astype(np.int64) for side in (left, right))
        squared_distance = ((a - b) ** 2).sum(axis=1)
        squared_norms = (a * a + b * b).sum(axis=1)
        return pa.array(
            np.maximum(1 - squared_distance / np.maximum(squared_norms, 1), 0)
        )

    return _apply(
        compute_similarity,
        "double",
        _coalesce_fingerprint(left_col),
        _coalesce_fingerprint(right_col),
    )


def fingerprint_corpus(docs: DataFrame) -> bytes:
    """Compute one fingerprint of all paragraphs in the corpus, regardless of order or grouping.

    Fingerprints are summed per partition, then a fixed number of tasks merge the partial sums.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(1, FINGERPRINT_DTYPE)
        for batch in batches:
            total = _sum_lanes(
                np.concatenate([total, _unpack_lanes(batch["fingerprint"])])
            )
        yield [_pack_lanes(total)]

    fingerprints = docs.select(fingerprint("text").alias("fingerprint"))
    partial_sums = map_batches(
        fingerprints, "fingerprint binary", sum_partition
    ).repartition(_PARTIAL_SUMS)
    merged_sums = map_batches(
        partial_sums, "fingerprint binary", sum_partition
    ).toArrow()
    return _sum_lanes(
        _unpack_lanes(merged_sums["fingerprint"].combine_chunks())
    ).tobytes()


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts.cast(pa.binary()), b"\n")
    paragraphs = filter_lists(lines, pc.greater(pc.binary_length(lines.values), 0))
    offsets = paragraphs.offsets.to_numpy()
    sums = np.zeros(len(texts), FINGERPRINT_DTYPE)
    for start in range(0, len(paragraphs.values), _PARAGRAPHS_PER_BATCH):
        batch = paragraphs.values[start : start + _PARAGRAPHS_PER_BATCH].to_pylist()
        digest_bytes = b"".join(
            hashlib.shake_128(paragraph).digest(_DIGEST_DTYPE.itemsize)
            for paragraph in batch
        )
        digests = np.frombuffer(digest_bytes, _DIGEST_DTYPE)
        batch_offsets = np.clip(offsets - start, 0, len(batch))
        signs = 2 * np.unpackbits(digests["signs"], axis=1).astype(np.int16) - 1
        sums["wide"] += sum_segments(digests["wide"], batch_offsets)
        sums["signs"] += sum_segments(signs, batch_offsets)
    return _pack_lanes(sums)


def _combine_fingerprints(
    operation: np.ufunc, left_col: Column | str, right_col: Column | str
) -> Column:
    def combine(left: pa.Array, right: pa.Array) -> pa.Array:
        a = _unpack_lanes(left)
        b = _unpack_lanes(right)
        result = np.empty(len(left), FINGERPRINT_DTYPE)
        for field in FINGERPRINT_DTYPE.names:
            result[field] = operation(a[field], b[field])
        return _pack_lanes(result)

    return _apply(
        combine,
        "binary",
        _coalesce_fingerprint(left_col),
        _coalesce_fingerprint(right_col),
    )


def _sum_lanes(lanes: np.ndarray) -> np.ndarray:
    total = np.zeros(1, FINGERPRINT_DTYPE)
    for field in FINGERPRINT_DTYPE.names:
        total[field] = sum_segments(lanes[field], np.array([0, len(lanes)]))
    return total


def _apply(func, result_type: str, *columns: Column) -> Column:
    prepare_executors(SparkSession.active())
    return F.arrow_udf(func, result_type)(*columns)


def _coalesce_fingerprint(column: Column | str) -> Column:
    """Replace a null fingerprint with all zeros, the fingerprint of an empty text."""
    return F.coalesce(column, F.lit(bytes(FINGERPRINT_DTYPE.itemsize)))


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    return strings_to_buffers(fingerprints.cast(pa.binary()))[0].view(FINGERPRINT_DTYPE)


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return buffers_to_strings(
        lanes.tobytes(),
        np.arange(len(lanes) + 1) * FINGERPRINT_DTYPE.itemsize,
        pa.binary(),
    )
