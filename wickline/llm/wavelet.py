"""Wavelet matrix: an id sequence that supports access, rank and select without decoding.

Plane 0 holds the most significant bit of every id. The ids are then stably partitioned by that
bit, zeros first, and the next plane holds their next bit. Rank maps an id's position on one plane
to its position on the next, and select is the inverse. All queries are vectorized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wickline.llm.arrays import sizes_to_offsets

BLOCK_BITS = 512
# Ids are reordered in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_COUNTER_DTYPE = np.dtype("<u4")
# For each position in a block, the mask of the preceding bits.
_PREFIX_MASKS = np.packbits(np.tri(BLOCK_BITS, k=-1, dtype=bool), axis=1)
# For each byte value, the positions of its set bits in order.
_SET_BIT_POSITIONS = np.argsort(
    np.unpackbits(~np.arange(256, dtype=np.uint8)[:, None], 1), 1, kind="stable"
)


@dataclass(frozen=True)
class BitPlane:
    """Bit vector in 64-byte blocks, with a prefix popcount per block (1/16 storage overhead)."""

    blocks: np.ndarray
    ones_before: np.ndarray
    length: int

    @classmethod
    def build(cls, bits: np.ndarray) -> BitPlane:
        blocks = np.zeros((len(bits) // BLOCK_BITS + 1, BLOCK_BITS // 8), np.uint8)
        packed = np.packbits(bits)
        blocks.reshape(-1)[: len(packed)] = packed
        ones_before = sizes_to_offsets(
            np.bitwise_count(blocks.view(np.uint64)).sum(axis=1)
        )
        return cls(blocks, ones_before, len(bits))

    @classmethod
    def from_bytes(cls, data: bytes, length: int) -> BitPlane:
        num_blocks = length // BLOCK_BITS + 1
        blocks = np.frombuffer(data, np.uint8, num_blocks * BLOCK_BITS // 8).reshape(
            num_blocks, -1
        )
        ones_before = np.frombuffer(data, _COUNTER_DTYPE, num_blocks + 1, blocks.size)
        return cls(blocks, ones_before.astype(np.int64), length)

    def to_bytes(self) -> bytes:
        return self.blocks.tobytes() + self.ones_before.astype(_COUNTER_DTYPE).tobytes()

    @property
    def zeros(self) -> int:
        return self.length - int(self.ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.blocks, count=self.length).view(bool)

    def bit_at(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.reshape(-1)[positions >> 3] >> (7 - (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        ones_in_block = np.bitwise_count(
            self.blocks[block] & _PREFIX_MASKS[offset]
        ).sum(axis=1, dtype=np.int64)
        return self.ones_before[block] + ones_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        counts_before = self.ones_before
        if not bit:
            counts_before = BLOCK_BITS * np.arange(len(counts_before)) - counts_before
        block = np.searchsorted(counts_before, ranks, "right") - 1
        block_bytes = self.blocks[block] if bit else ~self.blocks[block]
        local_ranks = ranks - counts_before[block]
        rows = np.arange(len(ranks))
        counts = np.bitwise_count(block_bytes)
        cumulative_counts = counts.cumsum(axis=1, dtype=np.int16)
        byte = (cumulative_counts <= local_ranks[:, None]).sum(axis=1)
        local_ranks -= cumulative_counts[rows, byte] - counts[rows, byte]
        return (
            block * BLOCK_BITS
            + byte * 8
            + _SET_BIT_POSITIONS[block_bytes[rows, byte], local_ranks]
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map the positions of ids with the given bits to their positions on the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """An id sequence stored as one plane per bit of the largest id."""

    planes: list[BitPlane]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id), copy=False)
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.build(bits))
            previous_ids, ids = ids, np.empty_like(ids)
            for chunk, indices, target in _iter_stable_partition(bits):
                previous_ids[chunk].take(indices, out=ids[target], mode="wrap")
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Reconstruct all ids by inverting each plane's stable partition in turn."""
        ids = np.zeros(len(self), np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            partitioned_ids, ids = ids, np.empty_like(ids)
            partitioned_ids[plane.zeros :] |= 1 << shift
            for chunk, indices, source in _iter_stable_partition(plane.bits()):
                ids[chunk][indices] = partitioned_ids[source]
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bit_at(positions)
            ids = ids << 1 | bits
            positions = plane.descend(positions, bits)
        return ids

    def rank(self, ids: np.ndarray, position: int) -> np.ndarray:
        """Count the occurrences of each id before ``position``."""
        counts = self._descend(ids, position) - self._descend(ids, 0)
        return np.where(ids >> len(self.planes) == 0, counts, 0)

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of an id's occurrences with the given zero-based ranks."""
        positions = self._descend(np.array([token_id]), 0) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, ids: np.ndarray, position: int) -> np.ndarray:
        positions = np.full(len(ids), position)
        for level, plane in enumerate(self.planes, 1):
            positions = plane.descend(positions, ids >> (len(self.planes) - level) & 1)
        return positions


def _iter_stable_partition(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (chunk, indices in the chunk, slice on the next plane) for the zeros, then the ones."""
    offset = 0
    for mask in (~bits, bits):
        for start in range(0, len(bits), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            (indices,) = mask[chunk].nonzero()
            yield chunk, indices, slice(offset, offset + len(indices))
            offset += len(indices)
