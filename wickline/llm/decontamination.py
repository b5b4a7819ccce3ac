"""Detect benchmark text in training documents using suffix arrays, and remove those documents.

Each task splits its documents into shards, builds a suffix array over each shard's words and
searches it for every suffix of every benchmark item. If the benchmark fits in one block, documents
are checked and filtered map-side, without a shuffle. A word is a run of ASCII letters, digits and
non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    make_list_array,
    lower_words,
    concat_ranges,
    iter_text_blocks,
)
from wickline.llm.documents import (
    Columns,
    annotate,
    document_key,
    with_document_key,
    map_batches,
    sanitize_text,
)
from wickline.llm.suffix_array import SEPARATOR_ID, SuffixArray
from wickline.operators.joins import lookup_join
from wickline.storage import checkpoint_to_shared_dir

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_SPANS_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long, item_id: string>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination thresholds and memory limits for the search.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A document is contaminated if matching windows cover at least ``percent`` percent of its words,
    and at least one word. The size limits never affect results: a benchmark larger than
    ``benchmark_bytes`` is searched in blocks of about that size, with one corpus scan per block.
    """

    window_words: int = 13
    percent: float = 5
    shard_bytes: int = 4 << 20
    benchmark_bytes: int = 8 << 20


class _BenchmarkBlock:
    """A block of benchmark items encoded as word IDs, with the position of every suffix."""

    def __init__(self, items: pa.Table) -> None:
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        words = lower_words(
            pa.array(items["text"].to_pylist(), pa.string()), SEPARATORS
        )
        self.vocabulary = words.values.unique()
        self.numbers, item_starts = _encode_words(words, self.vocabulary)
        self.sizes = np.diff(item_starts) - 1
        self.starts = np.flatnonzero(self.numbers)
        self.items = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.offsets = self.starts - item_starts[self.items]


class _Shard:
    """A suffix array over a shard of documents, with the longest match of each benchmark suffix."""

    def __init__(self, texts: pa.Array, benchmark: _BenchmarkBlock) -> None:
        word_ids, self.firsts = _encode_words(
            lower_words(texts, SEPARATORS), benchmark.vocabulary
        )
        self.tests = benchmark
        self.array = SuffixArray(word_ids, benchmark.numbers)
        suffix_lengths = benchmark.sizes[benchmark.items] - benchmark.offsets
        self.longest = self.array.longest_matches(benchmark.starts, suffix_lengths)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to document indices and word offsets within those documents."""
        doc_indices = np.searchsorted(self.firsts, positions, "right") - 1
        return doc_indices, positions - self.firsts[doc_indices]

    def spans(self, window_words: int) -> pa.ListArray:
        """Return the word spans covered by matching windows, merged per document and item."""
        benchmark = self.tests
        window_sizes = np.minimum(benchmark.sizes, window_words)
        hits = np.flatnonzero(self.longest.length >= window_sizes[benchmark.items])
        # The longest match covers only some of a window's occurrences, so search again for all.
        windows = self.array.longest_matches(
            benchmark.starts[hits], window_sizes[benchmark.items[hits]]
        )
        items, low, high = np.unique(
            [benchmark.items[hits], windows.low, windows.high], axis=1
        )
        items = np.repeat(items, high - low)
        positions = self.array.order[concat_ranges(low, high - low)]
        sort_order = np.lexsort((positions, items))
        items = items[sort_order]
        positions = positions[sort_order]
        is_span_start = (np.diff(items, prepend=-1) != 0) | (
            np.diff(positions, prepend=0) > window_sizes[items]
        )
        items = items[is_span_start]
        starts = positions[is_span_start]
        span_lengths = (
            positions[np.roll(is_span_start, -1)] + window_sizes[items] - starts
        )

        span_order = np.argsort(starts)
        doc_indices, offsets = self.locate(starts[span_order])
        fields = (
            offsets,
            offsets + span_lengths[span_order],
            benchmark.item_ids.take(items[span_order]),
        )
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "item_id"])
        return make_list_array(
            spans, np.searchsorted(doc_indices, np.arange(len(self.firsts)))
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, which has ``item_id`` and ``text``.

    Returns ``document`` (the document key), ``doc_id``, ``n_words``, ``n_hit`` (words in matching
    windows), ``item_ids`` (distinct, sorted strings), ``spans`` (start and end word offsets, and
    item ID) and ``contaminated``. Null texts in either input and null item IDs are treated as empty
    strings. Every input row produces a result, including rows with null or duplicate IDs. Other
    columns are ignored. An empty benchmark matches nothing, and empty input produces empty output.
    """
    return _add_contamination_columns(
        docs.select(document_key(), "text"), benchmark, config
    ).select(
        "document",
        "document.doc_id",
        "n_words",
        "n_hit",
        F.sort_array(F.array_distinct("spans.item_id")).alias("item_ids"),
        "spans",
        "contaminated",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop contaminated rows. All other rows, including duplicates, are returned unchanged."""
    annotated_docs = _add_contamination_columns(
        with_document_key(docs).select("*", "row.text"), benchmark, config
    )
    return annotated_docs.filter(~F.col("contaminated")).select("row.*")


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find each item's longest exact match in the corpus, omitting items with no matching words.

    Returns ``item_id``, ``length`` in words, ``item_offset``, and the ``doc_id`` and ``doc_offset``
    of one occurrence. Ties are broken by the lowest ``item_offset``, then ``doc_id``, then
    ``doc_offset``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = (
        "item_id string, length long, item_offset long, doc_id long, doc_offset long"
    )

    def search(benchmark_bc: Broadcast) -> DataFrame:
        def find_best_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for block in iter_text_blocks(batch["text"], config.shard_bytes):
                    shard = _Shard(
                        batch["text"][block].cast(pa.string()), benchmark_bc.value
                    )
                    yield _find_best_matches(shard, batch["doc_id"][block])

        return _select_best_match_per_item(
            map_batches(texts, schema, find_best_per_shard)
        )

    return _select_best_match_per_item(
        _search_blocks(_split_benchmark(benchmark, config), search)
    )


def _add_contamination_columns(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``n_hit`` and ``contaminated`` columns.

    ``docs`` must have ``document`` and ``text`` columns. The last benchmark block is searched in
    the output pass. For earlier blocks, only the matches are materialized and joined back.
    """

    def search(texts: DataFrame, benchmark_bc: Broadcast) -> DataFrame:
        def compute_spans(block: pa.Array) -> Columns:
            shard = _Shard(block, benchmark_bc.value)
            return np.diff(shard.firsts) - 1, shard.spans(config.window_words)

        return annotate(
            texts, _SPANS_SCHEMA, compute_spans, block_bytes=config.shard_bytes
        )

    def find_matches(benchmark_bc: Broadcast) -> DataFrame:
        return (
            search(docs, benchmark_bc)
            .filter(F.size("spans") > 0)
            .select("document", "spans")
            .distinct()
        )

    *earlier_blocks, last_block = _split_benchmark(benchmark, config)
    enriched_docs = docs
    spans = F.col("spans")
    n_hit = F.col("n_hit")
    if earlier_blocks:
        by_document = _search_blocks(earlier_blocks, find_matches).groupBy("document")
        matches = checkpoint_to_shared_dir(
            by_document.agg(F.flatten(F.collect_list(spans)).alias("earlier"))
        )
        enriched_docs = lookup_join(
            docs, matches, ["document"], matches.count(), "left"
        )
        spans = F.concat(spans, F.coalesce("earlier", F.array()))
    return (
        search(enriched_docs, _broadcast_benchmark_block(last_block))
        .withColumn("spans", F.sort_array(spans))
        .withColumn("n_hit", _count_covered_words(F.col("spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= config.percent * F.col("n_words")),
        )
    )


def _split_benchmark(benchmark: DataFrame, config: OverlapConfig) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into one or more blocks."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = checkpoint_to_shared_dir(
        benchmark.select(item_id, sanitize_text().alias("text")).distinct()
    )
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / config.benchmark_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _broadcast_benchmark_block(block: DataFrame) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(_BenchmarkBlock(block.toArrow()))


def _search_blocks(
    blocks: list[DataFrame], search: Callable[[Broadcast], DataFrame]
) -> DataFrame:
    """Run ``search`` on each benchmark block sequentially and union the results."""
    results = []
    for benchmark_bc in map(_broadcast_benchmark_block, blocks):
        results.append(checkpoint_to_shared_dir(search(benchmark_bc)))
        benchmark_bc.unpersist()
    return reduce(DataFrame.union, results)


def _encode_words(
    words: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return 1-based word IDs with separators between texts, and each text's start offset."""
    word_ids = (
        pc.index_in(words.values, value_set=vocabulary)
        .fill_null(SEPARATOR_ID - 1)
        .to_numpy()
        + 1
    )
    offsets = words.offsets.to_numpy()
    return np.insert(word_ids, offsets, SEPARATOR_ID), offsets + np.arange(
        1, len(offsets) + 1
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``, which must be sorted by start offset."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        n_new_words = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["words"] + n_new_words).alias("words"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("reach")), merge_span
    )["words"]


def _find_best_matches(shard: _Shard, doc_ids: pa.Array) -> Columns:
    benchmark, (length, low, high) = shard.tests, shard.longest
    ranked = np.lexsort((-length, benchmark.items))
    best = ranked[
        (np.diff(benchmark.items[ranked], prepend=-1) != 0) & (length[ranked] > 0)
    ]
    counts = high[best] - low[best]
    doc_indices, offsets = shard.locate(
        shard.array.order[concat_ranges(low[best], counts)]
    )
    doc_id_ranks = pc.rank(
        doc_ids, null_placement="at_start", tiebreaker="dense"
    ).to_numpy()
    sort_order = np.lexsort(
        (offsets, doc_id_ranks[doc_indices], np.repeat(best, counts))
    )
    first_match = sort_order[np.cumsum(counts) - counts]
    item_ids = benchmark.item_ids.take(benchmark.items[best])
    return (
        item_ids,
        length[best],
        benchmark.offsets[best],
        doc_ids.take(doc_indices[first_match]),
        offsets[first_match],
    )


def _select_best_match_per_item(matches: DataFrame) -> DataFrame:
    location_cols = ["item_offset", "doc_id", "doc_offset"]
    best_match = F.min_by(
        F.struct("length", *location_cols), F.struct(-F.col("length"), *location_cols)
    )
    return (
        matches.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )
