"""Store a tokenized corpus as wavelet matrices, with one compressed file per shard.

``shards/`` contains a single-row zstd Parquet file per shard, holding the matrix's bit planes and
rank counters along with the document ids and lengths. Parquet is only a container format that lets
Spark commit, retry and read the files on any storage. Each task writes the shards for one slice, a
range partition of the document ids. ``slices/`` is written last and records each slice's global
token offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import sizes_to_offsets, iter_text_blocks
from wickline.llm.documents import Columns, map_batches, sanitize_text
from wickline.llm.tokenizer import ENCODING_BATCH_BYTES, Encoder, pack_token_ids
from wickline.llm.wavelet import BitPlane, WaveletMatrix
from wickline.operators.joins import lookup_join

SHARD_TOKENS = 1 << 22
# A shard's start offset is relative to the beginning of its slice.
_SHARD_SCHEMA = (
    "slice int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
)
_SHARD_SCHEMA += "planes array<binary>"
_SELECT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


def write_token_store(
    docs: DataFrame, path: str, encoder: Encoder, shard_tokens: int = SHARD_TOKENS
) -> TokenStore:
    """Tokenize all documents and write them in ascending id order to a new directory at ``path``.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents are never
    split. Null or empty text is stored as the end-of-text token alone. Null ids sort first, ties
    are broken by text hash, and duplicate rows are all stored. Other columns are ignored, and
    empty input produces an empty store.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slice_id = TaskContext.get().partitionId()
        start = 0
        for doc_ids, encoded_docs in _encode_into_shards(
            batches, broadcast_encoder.value, shard_tokens
        ):
            matrix = WaveletMatrix.build(np.concatenate(encoded_docs))
            planes = [plane.to_bytes() for plane in matrix.planes]
            row = (
                slice_id,
                start,
                len(matrix),
                doc_ids,
                list(map(len, encoded_docs)),
                planes,
            )
            yield [[value] for value in row]
            start += len(matrix)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    map_batches(sorted_texts, _SHARD_SCHEMA, build_shards).write.options(
        **options
    ).parquet(f"{path}/shards")

    store = TokenStore(spark, path)
    # There is only one row per shuffle partition, so an unpartitioned window is safe here.
    slice_sizes = store.shards().groupBy("slice").agg(F.sum("n_tokens").alias("size"))
    slice_offset = F.sum("size").over(Window.orderBy("slice")) - F.col("size")
    slice_sizes.select("slice", slice_offset.alias("before")).write.parquet(
        f"{path}/slices"
    )
    return store


@dataclass(frozen=True)
class TokenStore:
    """Query interface for a token store. Positions are zero-based offsets across all shards."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""

        def decode_shard(shard: _Shard) -> Iterator[Columns]:
            ids = pack_token_ids(shard.matrix.decode(), shard.offsets)
            yield shard.offsets[:-1], shard.doc_ids, np.diff(shard.offsets), ids

        docs = self._locate(
            self.shards(), "doc_id long, n_tokens long, ids binary", decode_shard
        )
        return docs.select(
            "doc_id", F.col("position").alias("start"), "n_tokens", "ids"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each valid ``position``, skipping other slices' bit planes."""
        query_positions = F.lit(sorted(set(positions))).cast("array<long>")
        shard_start = F.col("before") + F.col("start")

        def is_in_shard(position: Column) -> Column:
            return (position >= shard_start) & (
                position < shard_start + F.col("n_tokens")
            )

        matching_shards = self._with_slices(self.shards()).filter(
            F.exists(query_positions, is_in_shard)
        )
        slice_ids = [
            slice_id for (slice_id,) in matching_shards.select("slice").collect()
        ]
        pruned_shards = matching_shards.filter(F.col("slice").isin(slice_ids))

        def lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row, shard in _read_shards(batches):
                global_positions = row["wanted"].values.to_numpy()
                yield global_positions, shard.matrix.access(
                    global_positions - row["before"].as_py() - shard.start
                )

        shard_queries = pruned_shards.withColumn(
            "wanted", F.filter(query_positions, is_in_shard)
        )
        return map_batches(shard_queries, "position long, token_id long", lookup_tokens)

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count ``occurrences`` of each ``token_id`` present, using two rank queries per shard."""
        query_ids = np.unique(np.array(token_ids, np.int64))

        def count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, shard in _read_shards(batches):
                yield query_ids, shard.matrix.rank(query_ids, len(shard.matrix))

        counts = map_batches(
            self.shards(), "token_id long, count long", count_per_shard
        ).filter("count > 0")
        return counts.groupBy("token_id").agg(F.sum("count").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard) -> Iterator[Columns]:
            (total,) = shard.matrix.rank(np.array([token_id]), len(shard.matrix))
            for batch_start in range(0, total, _SELECT_BATCH_SIZE):
                ranks = np.arange(
                    batch_start, min(batch_start + _SELECT_BATCH_SIZE, total)
                )
                positions = shard.matrix.select(token_id, ranks)
                doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
                yield positions, shard.doc_ids.take(
                    doc_indices
                ), positions - shard.offsets[doc_indices]

        return self._locate(self.shards(), "doc_id long, offset long", find_occurrences)

    def _locate(
        self,
        shards: DataFrame,
        schema: str,
        query_shard: Callable[[_Shard], Iterator[Columns]],
    ) -> DataFrame:
        """Run ``query_shard`` on each shard and convert its positions to global positions.

        ``query_shard`` must yield shard-local positions followed by the columns in ``schema``.
        """

        def query_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row, shard in _read_shards(batches):
                for positions, *columns in query_shard(shard):
                    yield pa.repeat(
                        row["slice"], len(positions)
                    ), shard.start + positions, *columns

        results = self._with_slices(
            map_batches(shards, f"slice int, position long, {schema}", query_batches)
        )
        with_global_positions = results.withColumn(
            "position", F.col("before") + F.col("position")
        )
        return with_global_positions.drop("slice", "before")

    def _with_slices(self, df: DataFrame) -> DataFrame:
        slices = self.spark.read.parquet(f"{self.path}/slices")
        return lookup_join(df, slices, ["slice"], slices.count())


def _encode_into_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, encoded_docs, num_tokens = [], [], 0
    for batch in batches:
        for block in iter_text_blocks(batch["text"], ENCODING_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"][block])
            encoded_block = np.split(ids, offsets[1:-1])
            for doc_id, token_ids in zip(
                batch["doc_id"][block].to_pylist(), encoded_block
            ):
                doc_ids.append(doc_id)
                encoded_docs.append(token_ids)
                num_tokens += len(token_ids)
                if num_tokens >= shard_tokens:
                    yield doc_ids, encoded_docs
                    doc_ids, encoded_docs, num_tokens = [], [], 0
    if encoded_docs:
        yield doc_ids, encoded_docs


def _read_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, _Shard]]:
    for batch in batches:
        for row in batch.to_struct_array():
            num_tokens = row["n_tokens"].as_py()
            planes = [
                BitPlane.from_bytes(plane.as_buffer(), num_tokens)
                for plane in row["planes"]
            ]
            offsets = sizes_to_offsets(row["lengths"].values.to_numpy())
            doc_ids = row["doc_ids"].values
            yield row, _Shard(
                row["start"].as_py(), doc_ids, offsets, WaveletMatrix(planes)
            )
