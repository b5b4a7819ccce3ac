"""A suffix array over word ids, built by prefix doubling, with batched longest-match search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Separates texts and replaces words that cannot match. Matches never span a separator.
SEPARATOR_ID = 0


class Matches(NamedTuple):
    """Each query's match length in words and the suffix array range [low, high) of its matches."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over ``words``, used to search for suffixes of ``patterns``.

    Both arrays must end with `SEPARATOR_ID`. Each doubling step ranks all spans of 2^k words.
    Pattern spans are mapped to the same ranks, so a search compares 2^k words in one step.
    """

    def __init__(self, words: np.ndarray, patterns: np.ndarray) -> None:
        order = np.flatnonzero(words)
        order = order[np.argsort(words[order])]
        self._levels = [(words, patterns)]
        span = 1
        max_match_length = min(_max_run_length(words), _max_run_length(patterns))
        while span < max_match_length:
            ranks, pattern_ranks = self._levels[-1]
            pairs = _pack_rank_pairs(ranks, order, span)
            sort_indices = np.argsort(pairs, kind="stable")
            order = order[sort_indices]
            pairs = pairs[sort_indices]
            is_new = np.diff(pairs, prepend=0) != 0
            next_ranks = np.zeros_like(words)
            unique_pairs = pairs[is_new]
            next_ranks[order] = np.cumsum(is_new)
            pattern_pairs = _pack_rank_pairs(
                pattern_ranks, np.arange(len(patterns)), span
            )
            indices = np.searchsorted(unique_pairs, pattern_pairs)
            has_match = (unique_pairs.take(indices, mode="clip") == pattern_pairs) & (
                pattern_pairs & 0xFFFFFFFF != SEPARATOR_ID
            )
            self._levels.append(
                (next_ranks, np.where(has_match, indices + 1, SEPARATOR_ID))
            )
            span *= 2
        self.order = order

    def longest_matches(self, starts: np.ndarray, max_lengths: np.ndarray) -> Matches:
        """Find the longest matching prefix of each pattern suffix, capped at ``max_lengths``."""
        length = np.zeros(len(starts), np.int64)
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for level, (ranks, pattern_ranks) in reversed(list(enumerate(self._levels))):
            target_ranks = pattern_ranks[starts + length]
            active = np.flatnonzero(
                (target_ranks != SEPARATOR_ID) & (length + (1 << level) <= max_lengths)
            )
            bisect_args = ranks, low[active], high[active], length[active]
            new_low, new_high = (
                self._bisect(*bisect_args, target_ranks[active] + delta)
                for delta in (0, 1)
            )
            has_match = new_low < new_high
            extended = active[has_match]
            low[extended], high[extended] = new_low[has_match], new_high[has_match]
            length[extended] += 1 << level
        return Matches(length, low, high)

    def _bisect(
        self,
        ranks: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        offset: np.ndarray,
        target_ranks: np.ndarray,
    ) -> np.ndarray:
        """Find the first suffix in each range whose rank at ``offset`` is at least the target."""
        while (is_active := low < high).any():
            middle = (low + high) // 2
            positions = self.order.take(middle, mode="clip") + offset
            is_below = is_active & (ranks.take(positions, mode="clip") < target_ranks)
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low


def _pack_rank_pairs(ranks: np.ndarray, positions: np.ndarray, span: int) -> np.ndarray:
    return ranks[positions].astype(np.int64) << 32 | ranks.take(
        positions + span, mode="clip"
    )


def _max_run_length(words: np.ndarray) -> int:
    return int(np.diff(np.flatnonzero(words == SEPARATOR_ID), prepend=-1).max()) - 1
