"""Count tokens for a unigram vocabulary using Viterbi, without materializing the tokens.

Counts match the ``tokenizers`` library's unigram model with its standard ``Metaspace``
pre-tokenizer, which replaces spaces with ``▁``, prefixes the text with that marker and splits
before each one. Texts are not normalized, so normalize them first if the tokenizer does.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Mapping
from functools import cached_property
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wickline.llm.arrays import WordCache, filter_lists, sum_segments
from wickline.llm.documents import annotate

SPACE_MARKER = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0

# (index of the last matched character, (length, score, token count, is unknown))
_Match = tuple[int, tuple[int, float, int, bool]]


class UnigramVocabulary:
    """A unigram vocabulary that maps subword pieces to scores.

    With ``byte_fallback``, an unknown character counts as one token per byte. Otherwise,
    consecutive unknown characters are fused into one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        if not scores:
            raise ValueError("a vocabulary needs at least one piece")
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load a SentencePiece model's normal pieces. Control and byte pieces never match text."""
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, piece_ids)))

    def count_word(self, word: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of ``word``.

        Matches are ordered by end position, then longest first. Only a strictly higher score
        replaces a path, so ties go to the longest final piece, as in the tokenizer.
        """
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        unknown_ends = set()
        for last_index, (length, score, num_tokens, is_unknown) in self._matches(word):
            end = last_index + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                if is_unknown and not self.byte_fallback:
                    num_tokens = int(start not in unknown_ends)
                    unknown_ends.add(end)
                best_scores[end], counts[end] = score, counts[start] + num_tokens
        return counts[-1]

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        parts = pc.split_pattern(pc.replace_substring(texts, SPACE_MARKER, " "), " ")
        # Empty text or a leading space produces an empty first part, which is not a word.
        is_word = np.ones(len(parts.values), bool)
        first_indices = parts.offsets.to_numpy()[:-1]
        is_word[first_indices] = (
            pc.binary_length(parts.values.take(first_indices)).to_numpy() > 0
        )
        words = filter_lists(parts, pa.array(is_word))
        return sum_segments(
            self._memo(words.values).to_numpy(), words.offsets.to_numpy()
        )

    def _matches(self, word: str) -> Iterable[_Match]:
        piece_matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return piece_matches
        unknown_matches = (
            (index, (1, self._unknown_score, len(character.encode()), True))
            for index, character in enumerate(word)
            if character not in self._alphabet
        )
        return heapq.merge(piece_matches, unknown_matches, key=itemgetter(0))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1, False))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _memo(self) -> WordCache:
        def count_word_tokens(words: pa.Array) -> pa.Array:
            return pa.array(
                [self.count_word(SPACE_MARKER + w) for w in words.to_pylist()],
                pa.int64(),
            )

        return WordCache(count_word_tokens)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, excluding special tokens.

    Null or empty text has zero tokens. Rows are counted independently, and an existing
    ``n_tokens`` column is replaced. All other columns are preserved regardless of their contents.
    Empty input produces empty output.
    """
    uncached_vocabulary = UnigramVocabulary(vocabulary.scores, vocabulary.byte_fallback)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(uncached_vocabulary)
    return annotate(
        docs,
        "n_tokens long",
        lambda texts: [broadcast_vocabulary.value.count_texts(texts)],
    )
