"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.documents import Columns, annotate

TOXICITY_THRESHOLD = 0.3
# A term ending in this wildcard matches any word with that prefix.
STEM_WILDCARD = "*"
# Smoothing added to every word count, so a single hit can't saturate a very short text's score.
PRIOR_WORDS = 20

# Cyrillic and Greek homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сС",
    "d": "ԁԀ",
    "e": "еЕεΕ",
    "h": "нНηΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМμΜ",
    "n": "νΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "x": "хХχΧ",
    "y": "уУυΥ",
    "z": "ζΖ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("01345789@$", "oieastbgas")

_HOMOGLYPHS_TO_LATIN = str.maketrans(
    {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)
_LEET_PATTERN = re.compile("[0-9@$]+")
_SYMBOLS_TO_SPACES = str.maketrans("@$", "  ")


class _CharNormalizationTable(dict):
    """Translation table that computes and caches each character's normalized form on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        character = chr(codepoint)
        category = unicodedata.category(chr(codepoint))
        if category == "Cf" or "\u0300" <= character <= "\u036f":
            normalized = ""
        elif category[0] in "LMN" or character in "@$":
            normalized = character.translate(_HOMOGLYPHS_TO_LATIN).lower()[0]
        else:
            normalized = " "
        self[codepoint] = normalized
        return normalized


_CHAR_NORMALIZATION_TABLE = _CharNormalizationTable()


def fold(text: str) -> list[str]:
    """Tokenize text into lowercase words, mapping homoglyphs and leetspeak to Latin letters.

    Invisible characters and leftover combining accents are removed, but accented letters are kept
    because they distinguish words. Standalone numbers are preserved, and trailing symbols are
    treated as punctuation.
    """
    normalized = unicodedata.normalize("NFKC", text).translate(
        _CHAR_NORMALIZATION_TABLE
    )
    return _LEET_PATTERN.sub(_decode_leet, normalized).split()


def pad_words(words: Sequence[str]) -> str:
    """Join words with a space on both sides of each, so patterns match on word boundaries."""
    return f" {' '.join(words)} "


def compute_evidence(weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return the square root of the weight per 100 words, smoothed by `PRIOR_WORDS`."""
    return np.sqrt(100 * weights / (word_counts + PRIOR_WORDS))


def logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Lexicon:
    """Words, phrases and stems (``idiot*``) with positive weights, plus allowlisted exception phrases.

    A score is the logistic function of ``bias + slope * evidence``. With the defaults it reaches
    `TOXICITY_THRESHOLD` at a weight of about 1 per 200 words.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0
    slope: float = 4.5

    def hits(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(start, term)`` for each match in `pad_words` output, unless inside an exception phrase."""
        if self._automaton.kind != ahocorasick.AHOCORASICK:
            return
        matches, exception_ends = [], {}
        for end, (length, term) in self._automaton.iter(text):
            start = end + 1 - length
            if term is None:
                exception_ends.update(dict.fromkeys(range(start, end), end))
            else:
                matches.append((start, end, term))
        for start, end, term in matches:
            if exception_ends.get(start, 0) < end:
                yield start, term

    def measure(self, texts: pa.Array) -> Columns:
        """Return each text's total weight, word count and hit count.

        When several hits start at the same word, only the highest-weighted one counts.
        """
        weights, word_counts, hit_counts = [], [], []
        for text in texts.to_pylist():
            words, max_weight_by_start = fold(text), {}
            for start, term in self.hits(pad_words(words)):
                max_weight_by_start[start] = max(
                    self.terms[term], max_weight_by_start.get(start, 0)
                )
            weights.append(sum(max_weight_by_start.values()))
            word_counts.append(len(words))
            hit_counts.append(len(max_weight_by_start))
        return np.array(weights, float), np.array(word_counts), np.array(hit_counts)

    def score(self, texts: pa.Array) -> Columns:
        """Return each text's toxicity score and hit count."""
        weights, word_counts, hit_counts = self.measure(texts)
        return (
            logistic(self.bias + self.slope * compute_evidence(weights, word_counts)),
            hit_counts,
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms = [(term, term) for term in sorted(self.terms, key=self.terms.get)]
        for phrase, term in [*terms, *((phrase, None) for phrase in self.exceptions)]:
            if words := fold(phrase):
                pattern = (
                    pad_words(words).rstrip()
                    if phrase.endswith(STEM_WILDCARD)
                    else pad_words(words)
                )
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1) and ``n_hits`` columns, computed only from each row's full text.

    Null or empty text has no hits and gets the minimum score. Rows are scored independently.
    Existing columns are preserved unless they share a name with a new one. Empty input returns
    an empty DataFrame.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(replace(lexicon))
    return annotate(
        docs,
        "score double, n_hits long",
        lambda texts: broadcast_lexicon.value.score(texts),
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored_df = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), lexicon)
    return scored_df.filter(F.col("score") < threshold).select("row.*")


def _decode_leet(run: re.Match) -> str:
    text, (start, end) = run.string, run.span()
    if text[end : end + 1].isalpha():
        return run[0].translate(LEET_SUBSTITUTIONS)
    if start and text[start - 1].isalpha():
        return run[0].rstrip("@$").translate(LEET_SUBSTITUTIONS)
    return run[0].translate(_SYMBOLS_TO_SPACES)
