"""Task-side helpers for converting strings and lists to and from flat NumPy arrays with offsets."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
WHITE_SPACE = string.whitespace.encode()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts, sizes and step into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - step * offsets[:-1], sizes) + step * np.arange(
        offsets[-1]
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment, preserving the dtype. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=values.dtype
    )
    return sums


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, along with zero-based offsets."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. The inverse of `strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def filter_lists(lists: pa.ListArray, mask: pa.BooleanArray) -> pa.ListArray:
    """Filter the elements of each list using a boolean mask over the flattened values."""
    indices = np.flatnonzero(mask.to_numpy(zero_copy_only=False))
    return make_list_array(
        lists.values.filter(mask), np.searchsorted(indices, lists.offsets.to_numpy())
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``block_bytes``. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def lower_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> pa.ListArray:
    """Split each text into non-empty words on the ASCII ``separators``, lowercasing only A-Z."""
    data, offsets = strings_to_buffers(texts)
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    words = pc.ascii_split_whitespace(
        buffers_to_strings(data.tobytes().translate(table), offsets)
    )
    return filter_lists(words, pc.greater(pc.binary_length(words.values), 0))


class WordCache:
    """Memoizes an expensive per-word function, with least frequently used (LFU) eviction.

    ``capacity`` is the total size of the cached words in bytes, because writing systems without
    spaces produce very long words.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 8 << 20
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        cache_indices = self._learn(encoded.dictionary)
        self._uses[cache_indices] += np.bincount(encoded.indices.to_numpy())
        values = self._values.take(cache_indices)
        self._forget_rare_words()
        return values.take(encoded.indices)

    def _learn(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, computing and inserting missing entries."""
        # Build the hash table on the input words and probe it with the cached ones. A hash table
        # over the entire cache would take ten times the memory of the words themselves.
        input_indices = pc.index_in(self._words, value_set=unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        new_words = unique_words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return cache_indices

    def _forget_rare_words(self) -> None:
        sizes = pc.binary_length(self._words).to_numpy()
        if sizes.sum() > self._capacity:
            priority_order = np.lexsort((sizes, -self._uses))
            retained = np.sort(
                priority_order[
                    np.cumsum(sizes[priority_order]) <= self._capacity * 2 // 3
                ]
            )
            self._words, self._values = self._words.take(retained), self._values.take(
                retained
            )
            self._uses = self._uses[retained]
