"""Count the words or byte sequences in a corpus, and sum their weights per document.

Both operations avoid shuffling individual occurrences of hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import filter_lists, sum_segments, iter_text_blocks
from wickline.llm.documents import (
    Columns,
    annotate,
    document_key,
    map_batches,
    sanitize_text,
)
from wickline.storage import checkpoint_to_shared_dir

# Returns a list of keys for each text, with one entry per occurrence.
KeyExtractor = Callable[[pa.Array], pa.ListArray]

BROADCAST_BYTES = 20 << 20
# Buffer size above which a task merges its partial counts, flushing them if they are still large.
_MAX_BUFFER_BYTES = 32 << 20
# Sums of multiples of this step are exact up to 131,072, so they don't depend on summation order.
_QUANTIZATION_STEP = 2.0**-36


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, key_type: str, condition: Column
) -> DataFrame:
    """Count each ``key`` in all texts (``uses``) and in those matching ``condition`` (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.Table] = []
        for block_counts in _count_keys_per_block(batches, extract_keys):
            buffer.append(block_counts)
            if sum(table.nbytes for table in buffer) > _MAX_BUFFER_BYTES:
                buffer = [_merge_counts(buffer)]
                if buffer[0].nbytes > _MAX_BUFFER_BYTES * 2 // 3:
                    yield from (
                        batch.columns for batch in buffer.pop().to_batches(65_536)
                    )
        if buffer:
            yield from (
                batch.columns for batch in _merge_counts(buffer).to_batches(65_536)
            )

    texts = docs.select(
        sanitize_text().alias("text"), condition.eqNullSafe(True).alias("marked")
    )
    partial_counts = map_batches(
        texts, f"key {key_type}, uses long, count long", count_partition
    )
    return partial_counts.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_weights(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    weights: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the key count ``n_keys`` and the summed key weights for each distinct ``document``.

    ``weights`` must have a row for every key in the documents, with ``key``, its occurrence count
    ``uses``, and any number of weight columns. It is scanned three times. Up to ``broadcast_bytes``
    of the most frequent keys are broadcast and summed map-side. Only the remaining occurrences are
    joined, which avoids skew because any hot key would have been broadcast.
    """
    weight_cols = [name for name in weights.columns if name not in ("key", "uses")]
    weights = weights.withColumns(
        {
            name: F.rint(F.col(name) / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
            for name in weight_cols
        }
    )
    is_hot_key = _build_hot_key_filter(weights, broadcast_bytes)
    hot_weights = (
        weights.filter(is_hot_key)
        .select("key", *weight_cols)
        .toArrow()
        .combine_chunks()
    )
    weights_bc = docs.sparkSession.sparkContext.broadcast(hot_weights)

    def sum_hot_weights(texts: pa.Array) -> Columns:
        keys = extract_keys(texts)
        offsets = keys.offsets.to_numpy()
        matches = pc.index_in(keys.values, value_set=weights_bc.value["key"])
        indices = matches.fill_null(len(weights_bc.value)).to_numpy()
        columns = (
            np.append(weights_bc.value[name].to_numpy(), 0.0) for name in weight_cols
        )
        sums = [sum_segments(column[indices], offsets) for column in columns]
        return np.diff(offsets), filter_lists(keys, matches.is_null()), *sums

    fields = [
        f"rare array<{dict(weights.dtypes)['key']}>",
        *(f"{name} double" for name in weight_cols),
    ]
    texts = docs.select(document_key(), "text")
    partial_sums = annotate(texts, ", ".join(["n_keys long", *fields]), sum_hot_weights)
    partial_sums = checkpoint_to_shared_dir(partial_sums.drop("text"))
    rare_keys = partial_sums.select("document", F.explode("rare").alias("key"))
    rare_weights = rare_keys.join(weights.filter(~is_hot_key), "key").select(
        "document", *weight_cols
    )
    n_copies = F.count("n_keys")
    return (
        partial_sums.drop("rare")
        .unionByName(rare_weights, allowMissingColumns=True)
        .groupBy("document")
        .agg(
            F.max("n_keys").alias("n_keys"),
            *((F.sum(name) / n_copies).alias(name) for name in weight_cols),
        )
    )


def _build_hot_key_filter(weights: DataFrame, byte_budget: int) -> Column:
    """Build a predicate on ``uses`` selecting the most frequent keys that fit in ``byte_budget``.

    The threshold comes from a log-scale histogram with at most 512 buckets.
    """
    frequency_bucket = F.floor(8 * F.log2("uses"))
    row_bytes = F.octet_length(F.col("key").cast("string")) + 8 * (
        len(weights.columns) - 1
    )
    histogram = weights.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect()
    for bucket, bucket_bytes in sorted(histogram, reverse=True):
        byte_budget -= bucket_bytes
        if byte_budget < 0:
            return frequency_bucket > bucket
    return F.lit(True)


def _count_keys_per_block(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor
) -> Iterator[pa.Table]:
    for batch in batches:
        for is_marked in (True, False):
            texts = (
                batch["text"]
                .filter(pc.equal(batch["marked"], is_marked))
                .cast(pa.string())
            )
            for block in iter_text_blocks(texts):
                keys, counts = (
                    extract_keys(texts[block]).values.value_counts().flatten()
                )
                yield pa.table(
                    {
                        "key": keys,
                        "uses": counts,
                        "count": pc.multiply(counts, int(is_marked)),
                    }
                )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    by_key = pa.concat_tables(counts).group_by("key", use_threads=False)
    sums = by_key.aggregate([("uses", "sum"), ("count", "sum")])
    return sums.select(["key", "uses_sum", "count_sum"]).rename_columns(
        counts[0].column_names
    )
