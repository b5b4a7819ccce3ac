"""Adaptive prediction by partial matching (PPM), which builds a trie per text with no training.

The code length measures how repetitive a text is, regardless of language. Escapes and exclusion
follow `wickline.llm.ppm`. A node's counts at any position depend only on its earlier occurrences,
so coding is vectorized over all bytes in a block of texts, one trie level at a time.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.llm.arrays import sizes_to_offsets, concat_ranges, sum_segments
from wickline.llm.documents import Columns, annotate
from wickline.llm.ppm import ALPHABET_SIZE, make_path_extractor

RESTART_SYMBOLS = 1 << 18
MAX_RESTART_SYMBOLS = 1 << 22

_SYMBOLS_PER_BATCH = 1 << 15
_TIME_BITS = 32


class _OccurrenceIndex:
    """A sorted index of the positions at which each integer key occurs."""

    def __init__(self, keys: np.ndarray, positions: np.ndarray) -> None:
        self._log = np.sort(keys << _TIME_BITS | positions)

    def count_before(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self._log, keys << _TIME_BITS | positions
        ) - self._starts(keys)

    def earliest(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the first ``counts[i]`` positions of each ``keys[i]`` as one flat array."""
        return self._log[concat_ranges(self._starts(keys), counts)] % (1 << _TIME_BITS)

    def _starts(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._log, keys << _TIME_BITS)


def score_adaptive_ppm(
    docs: DataFrame,
    order: int = 4,
    normalize: bool = False,
    restart: int = RESTART_SYMBOLS,
) -> DataFrame:
    """Add ``n_symbols``, ``score`` (a log10 probability) and ``bits_per_symbol`` for each text.

    Every byte is coded, plus an end-of-text symbol, so a null or empty text costs eight bits. The
    trie is reset after every ``restart`` symbols of a text to bound memory usage. Rows are scored
    independently, without a shuffle. Existing columns are preserved unless they share a name with
    an output column. Empty input produces empty output.
    """
    if not 0 < restart <= MAX_RESTART_SYMBOLS:
        raise ValueError(f"restart must be from 1 to {MAX_RESTART_SYMBOLS}")
    extract_paths = make_path_extractor(order, normalize)

    def score_texts(texts: pa.Array) -> Columns:
        paths = extract_paths(texts)
        keys = paths.values.to_numpy()
        offsets = paths.offsets.to_numpy()
        sizes = np.diff(offsets)
        probs = np.empty(len(keys))
        segment_starts = concat_ranges(offsets[:-1], -(-sizes // restart), restart)
        batch_starts = segment_starts[
            np.diff(segment_starts // _SYMBOLS_PER_BATCH, prepend=-1) > 0
        ]
        for start, stop in pairwise([*batch_starts, len(keys)]):
            roots = np.searchsorted(segment_starts, np.arange(start, stop), "right")
            probs[start:stop] = _compute_symbol_probabilities(
                keys[start:stop], roots - roots[0], order
            )
        scores = sum_segments(np.log10(probs, out=probs), offsets)
        return sizes, scores, -scores / math.log10(2) / sizes

    return annotate(
        docs, "n_symbols long, score double, bits_per_symbol double", score_texts
    )


def _compute_symbol_probabilities(
    keys: np.ndarray, roots: np.ndarray, order: int
) -> np.ndarray:
    """Return each symbol's probability given the preceding symbols under the same trie root."""
    symbols = keys % ALPHABET_SIZE
    positions = np.arange(len(keys))
    levels = [roots]
    for depth in range(1, order + 1):
        children = levels[-1] * ALPHABET_SIZE + (keys >> 8 * depth) % ALPHABET_SIZE
        levels.append(np.unique(children, return_inverse=True)[1])

    # Track the positions still to be coded and the bytes higher-order contexts excluded for each.
    pending = positions
    n_excluded = np.zeros_like(positions)
    excluded = symbols[:0]
    probs = np.ones(len(keys))
    for nodes in reversed(levels):
        edges = nodes * ALPHABET_SIZE + symbols
        pending_nodes = nodes[pending]
        first_seen = np.unique(edges, return_index=True)[1]
        edge_index = _OccurrenceIndex(edges, positions)
        first_seen_index = _OccurrenceIndex(nodes[first_seen], first_seen)
        symbol_counts = edge_index.count_before(edges[pending], pending)
        escape_counts = first_seen_index.count_before(pending_nodes, pending)
        query_positions = np.repeat(pending, n_excluded)
        excluded_counts = edge_index.count_before(
            nodes[query_positions] * ALPHABET_SIZE + excluded, query_positions
        )
        totals = (
            _OccurrenceIndex(nodes, positions).count_before(pending_nodes, pending)
            + escape_counts
        )
        totals -= sum_segments(excluded_counts, sizes_to_offsets(n_excluded))
        # An unseen context escapes with probability 1.
        probs[pending] *= np.maximum(
            np.where(symbol_counts, symbol_counts, escape_counts), 1
        ) / np.maximum(totals, 1)
        pending = pending[symbol_counts == 0]
        n_excluded = escape_counts[symbol_counts == 0]
        excluded = symbols[first_seen_index.earliest(nodes[pending], n_excluded)]
    probs[pending] /= ALPHABET_SIZE - n_excluded
    return probs
