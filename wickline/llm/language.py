"""Language identification using a convolutional network over fixed-size byte windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    strings_to_buffers,
    sizes_to_offsets,
    concat_ranges,
    sum_segments,
)
from wickline.llm.byte_cnn import PADDING, ByteCnn
from wickline.llm.documents import Columns, annotate, sanitize_text

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_LETTER_BYTE = np.array([code > 127 or chr(code).isalpha() for code in range(256)])


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Network hyperparameters and size limits for the training sample.

    The sample has at most ``windows_per_language`` windows per language and ``windows_per_text``
    per text. Training raises an error if there are more than ``max_languages`` languages.
    """

    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    steps_per_language: int = 200
    windows_per_language: int = 4096
    windows_per_text: int = 8
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...]
    network: ByteCnn | None

    def identify(self, texts: pa.Array) -> Columns:
        """Predict languages and scores by averaging window probabilities, weighted by letter count."""
        if self.network is None:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        windows, offsets = _split_into_windows(texts)
        letter_counts = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
        weighted_probs = sum_segments(
            self.network.predict(windows) * letter_counts, offsets
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        lang_indices = np.where(
            has_letter, weighted_probs.argmax(axis=1), len(self.languages)
        )
        scores = np.zeros(len(texts))
        np.divide(
            weighted_probs.max(axis=1),
            weighted_probs.sum(axis=1),
            out=scores,
            where=has_letter,
        )
        return pa.array([*self.languages, UNDETERMINED]).take(lang_indices), scores


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit the network on a bounded sample of windows of ``text``, labelled by ``lang``.

    Rows that are unlabelled, labelled ``und`` or contain no letters are ignored. Windows are
    hashed into a fixed number of buckets per language, and each bucket keeps the window with the
    minimum hash. This deduplicates windows, avoids skew from common languages, and makes the
    sample independent of the partitioning.
    """
    lang = F.col("lang").cast("string")
    window_hash = F.xxhash64("window")
    labelled_docs = docs.filter((lang != UNDETERMINED) & F.col("text").rlike(r"\p{L}"))
    encoded_docs = labelled_docs.select(
        lang.alias("lang"), sanitize_text().cast("binary").alias("bytes")
    )
    sampled_windows = _sample_windows(F.col("bytes"), config.windows_per_text)
    sample = (
        encoded_docs.select("lang", F.explode(sampled_windows).alias("window"))
        .groupBy(
            F.pmod(window_hash, F.lit(config.windows_per_language)).alias("slot"),
            "lang",
        )
        .agg(F.min_by("window", window_hash).alias("window"))
        .limit(config.max_languages * config.windows_per_language + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("slot", "ascending")])
    )
    languages = sample["lang"].unique()
    if len(languages) > config.max_languages:
        raise ValueError(f"the labels name more than {config.max_languages} languages")
    if not len(languages):
        return LanguageModel((), None)
    windows, _ = _split_into_windows(
        sample["window"].combine_chunks().cast(pa.binary())
    )
    labels = pc.index_in(sample["lang"], value_set=languages).to_numpy()
    network = ByteCnn(len(languages), config.widths, config.filters)
    network.fit(windows, labels, config.steps_per_language * len(languages))
    return LanguageModel(tuple(languages.to_pylist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text as the only input.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Rows are classified independently and keep their
    other columns; existing ``lang_pred`` and ``score`` columns are replaced. Empty input produces
    empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return annotate(
        docs,
        schema,
        lambda texts: broadcast_model.value.identify(texts),
        block_bytes=1 << 20,
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the original rows classified as a known language with at least ``min_score``.

    The default threshold keeps a text split evenly between two languages. An empty model can't
    classify anything, so all rows are kept.
    """
    if not model.languages:
        return docs
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_identified).select("row.*")


def _sample_windows(data: Column, max_windows: int) -> Column:
    """Sample up to ``max_windows`` windows, evenly spaced across the text."""
    size = F.octet_length(data).cast("long")
    step = F.ceil(size / (WINDOW_BYTES * max_windows)) * WINDOW_BYTES
    starts = F.sequence(F.lit(1).cast("long"), size, step)
    return F.transform(
        starts, lambda start: F.substring(data, start.cast("int"), WINDOW_BYTES)
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded byte windows, along with each text's offset into the windows."""
    data, offsets = strings_to_buffers(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    starts = concat_ranges(offsets[:-1], window_counts, WINDOW_BYTES)
    lowercased = np.pad(_LOWERCASE_TABLE[data], (0, WINDOW_BYTES))
    windows = sliding_window_view(lowercased, WINDOW_BYTES)[starts]
    remaining_bytes = np.repeat(offsets[1:], window_counts) - starts
    windows[np.arange(WINDOW_BYTES) >= remaining_bytes[:, None]] = PADDING
    return windows, sizes_to_offsets(window_counts)
