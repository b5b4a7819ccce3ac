"""Encode texts as token ids using a ``tokenizers`` file, caching the ids of frequent words."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wickline.llm.arrays import (
    WordCache,
    strings_to_buffers,
    make_list_array,
    sizes_to_offsets,
    buffers_to_strings,
    iter_text_blocks,
)

# Token ids are serialized as binary values of this dtype between Spark and Python.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Bytes of text to encode per batch. Each batch costs one pass over the word cache.
ENCODING_BATCH_BYTES = 8 << 20

_WORDS_PER_CALL = 64
_BYTES_PER_CALL = 64 << 10


class Encoder:
    """Produce the same ids as ``tokenizers``, adding no special tokens but ``end_id`` per text.

    Broadcast the encoder so that each worker builds the tokenizer once and reuses its word cache
    across tasks.
    """

    def __init__(self, tokenizer_path: str, end_id: int = 0) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._by_word = _supports_wordwise_encoding(json.loads(self._definition))
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offset into it."""
        texts = texts.cast(pa.string())
        if self._by_word:
            data, text_offsets = strings_to_buffers(texts)
            boundaries = _find_word_boundaries(data, text_offsets)
            encoded = self._memo(buffers_to_strings(data, boundaries))
            offsets = encoded.offsets.to_numpy()[
                np.searchsorted(boundaries, text_offsets)
            ]
        else:
            encoded = self._encode_each(texts)
            offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = [np.zeros(0, TOKEN_ID_DTYPE)]
        sizes = np.zeros(len(texts), np.int64)
        for block in iter_text_blocks(texts, _BYTES_PER_CALL):
            batch = texts[block].to_pylist()
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            # Convert each batch to NumPy right away: Python ints use up to ten times the memory.
            encoded = [result.ids for result in results]
            ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE))
            sizes[block] = list(map(len, encoded))
        return make_list_array(np.concatenate(ids), sizes_to_offsets(sizes))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks, which halves the cost, then split the ids by byte length."""
        data, word_offsets = strings_to_buffers(words)
        inner_offsets = word_offsets[1:-1]
        is_split = ~_is_word_end(data, inner_offsets)
        is_split[::_WORDS_PER_CALL] = True
        chunks = buffers_to_strings(
            data, np.concatenate(([0], inner_offsets[is_split], word_offsets[-1:]))
        )
        ids = self._encode_each(chunks).values
        token_ends = self._token_bytes[ids.to_numpy()].cumsum(dtype=word_offsets.dtype)
        return make_list_array(ids, np.searchsorted(token_ends, word_offsets, "right"))


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``ids`` into one binary value of `TOKEN_ID_DTYPE` integers."""
    return buffers_to_strings(
        ids.astype(TOKEN_ID_DTYPE, copy=False),
        offsets * TOKEN_ID_DTYPE.itemsize,
        pa.binary(),
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the sorted union of ``text_offsets`` and the word end offsets."""
    whitespace_positions = np.flatnonzero(data <= ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_positions[_is_word_end(data, whitespace_positions)]] = (
        is_boundary[text_offsets]
    ) = True
    return np.flatnonzero(is_boundary)


def _is_word_end(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position holds a space or newline preceded by non-whitespace.

    The byte-level split pattern never matches across such a position. Non-ASCII whitespace
    starts with byte C2 in two-byte sequences, and with E1 to E3 in three-byte sequences.
    """
    current, prev1, prev2, prev3 = (
        data.take(positions - lag, mode="clip") for lag in range(4)
    )
    after_whitespace = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    return ((current == ord(" ")) | (current == ord("\n"))) & ~after_whitespace


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Check for plain byte-level BPE, whose input can be split at any `_is_word_end` position."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            _is_plain_added_token(token) for token in definition.get("added_tokens", [])
        )
    )


def _is_plain_added_token(token: dict) -> bool:
    strips_whitespace = token.get("lstrip") or token.get("rstrip")
    return not strips_whitespace and all(
        "!" <= character <= "~" for character in token["content"]
    )
