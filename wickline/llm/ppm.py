"""Score texts using prediction by partial matching (PPM) with escape method C and exclusion.

The model is a trie of byte contexts. Each node counts the bytes that followed its context, and its
parent is the same context without the oldest byte. A byte is encoded at the deepest node that has
seen it. Each deeper node first encodes an escape, whose count is the node's number of distinct
bytes. Those bytes are then excluded from the parent, since they would already have been encoded.

The trie is stored as a table with one row per (node, byte), so it can scale beyond one machine.
Each row's key packs the context and byte into one integer, with the oldest byte most significant.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    strings_to_buffers,
    make_list_array,
    lower_words,
    concat_ranges,
)
from wickline.llm.counting import BROADCAST_BYTES, KeyExtractor, count_keys, sum_weights
from wickline.storage import checkpoint_to_shared_dir

ALPHABET_SIZE = 256
MAX_ORDER = 6
# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text symbol.
BOUNDARY = b"\xff"


@dataclass(frozen=True)
class PpmModel:
    """A PPM trie stored as its leaves (``key``, ``count``), from which other levels are aggregated.

    Save ``leaves`` as a regular table to reuse the model. With ``normalize``, text is split into
    words, A-Z is lowercased, and the words are joined with single spaces.
    """

    leaves: DataFrame
    order: int
    normalize: bool


def train_ppm(docs: DataFrame, order: int = 4, normalize: bool = False) -> PpmModel:
    """Train a PPM model by counting each byte in the context of the preceding ``order`` bytes.

    Null text is treated as empty, duplicate rows are all counted, and other columns are ignored.
    Empty input produces a model with a uniform distribution over bytes.
    """
    counts = count_keys(
        docs, make_path_extractor(order, normalize), "long", F.lit(True)
    )
    return PpmModel(
        checkpoint_to_shared_dir(counts.select("key", "count")), order, normalize
    )


def score_ppm(
    docs: DataFrame, model: PpmModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Compute each document's log10 probability and code length, including the end-of-text symbol.

    Returns ``document`` (the document key), ``doc_id``, ``n_symbols``, ``score`` (the log10
    probability) and ``bits_per_symbol``. Null or empty text is scored as the end-of-text symbol
    alone. Rows are deduplicated by id and text, with null treated as a regular id. Other columns
    are ignored, and empty input produces empty output.
    """
    extract_paths = make_path_extractor(model.order, model.normalize)
    query_counts = count_keys(docs, extract_paths, "long", F.lit(False))
    leaves = checkpoint_to_shared_dir(
        query_counts.unionByName(
            model.leaves.select("key", F.lit(0).alias("uses"), "count")
        )
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )
    return _score_documents(docs, extract_paths, leaves, model.order, broadcast_bytes)


def train_and_score_ppm(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    normalize: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Combine `train_ppm` on the ``is_training`` rows and `score_ppm` on all, saving one pass."""
    extract_paths = make_path_extractor(order, normalize)
    leaves = checkpoint_to_shared_dir(
        count_keys(docs, extract_paths, "long", is_training)
    )
    return _score_documents(docs, extract_paths, leaves, order, broadcast_bytes)


def make_path_extractor(order: int, normalize: bool) -> KeyExtractor:
    """Return a function that extracts each text's leaf keys for a trie of the given order."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    return partial(_extract_paths, order, normalize)


def _score_documents(
    docs: DataFrame,
    extract_paths: KeyExtractor,
    leaves: DataFrame,
    order: int,
    broadcast_bytes: int,
) -> DataFrame:
    probabilities = _compute_probabilities(leaves, order).filter("uses > 0")
    weights = checkpoint_to_shared_dir(
        probabilities.select("key", "uses", F.log10("probability").alias("score"))
    )
    return sum_weights(docs, extract_paths, weights, broadcast_bytes).select(
        "document",
        "document.doc_id",
        F.col("n_keys").alias("n_symbols"),
        "score",
        (-F.col("score") / math.log10(2) / F.col("n_keys")).alias("bits_per_symbol"),
    )


def _compute_probabilities(leaves: DataFrame, order: int) -> DataFrame:
    """Traverse the trie top-down by level, computing each row's probability from its parent row.

    A node has at most 256 rows and a row has at most 256 children, so there are no hot keys.
    """
    probabilities = None
    for depth in range(order + 1):
        level = leaves
        if depth < order:
            truncated_key = (F.col("key") % ALPHABET_SIZE ** (depth + 1)).alias("key")
            level = leaves.groupBy(truncated_key).agg(F.sum("count").alias("count"))
        if probabilities is None:
            # The root's parent is the uniform order -1 model: each byte has count 1, with no escape.
            uniform = {
                "count": 1,
                "mass": ALPHABET_SIZE,
                "probability": 1 / ALPHABET_SIZE,
            }
            parent = F.struct(
                *(F.lit(value).alias(name) for name, value in uniform.items())
            )
            level = level.withColumn("parent", parent)
        else:
            parent = F.struct("count", "mass", "probability").alias("parent")
            parents = probabilities.select(F.col("key").alias("suffix"), parent)
            level = level.join(
                parents, F.col("key") % ALPHABET_SIZE**depth == F.col("suffix")
            )
        probabilities = _compute_level_probabilities(level)
    return probabilities


def _compute_level_probabilities(level: DataFrame) -> DataFrame:
    context_window = Window.partitionBy("context")
    is_seen = F.col("count") > 0
    escapes, mass = F.col("escapes"), F.col("mass")
    with_totals = level.withColumn("context", F.shiftright("key", 8)).withColumns(
        {
            "escapes": F.count_if(is_seen).over(context_window),
            "mass": F.sum(F.col("count") + is_seen.cast("long")).over(context_window),
            "excluded": F.sum(F.when(is_seen, F.col("parent.count"))).over(
                context_window
            ),
        }
    )
    parent_probability = F.col("parent.probability")
    parent_mass = F.col("parent.mass")
    backoff_probability = (
        parent_probability * parent_mass / (parent_mass - F.col("excluded"))
    )
    return with_totals.withColumn(
        "probability",
        F.when(is_seen, F.col("count") / mass)
        .when(escapes == 0, parent_probability)
        .otherwise(escapes / mass * backoff_probability),
    )


def _extract_paths(order: int, normalize: bool, texts: pa.Array) -> pa.ListArray:
    """Return each text's leaf keys: one per byte, plus one for the end-of-text symbol."""
    if normalize:
        texts = pc.binary_join(lower_words(texts), " ")
    padded = pc.binary_join_element_wise(
        BOUNDARY * order, texts.cast(pa.binary()), BOUNDARY, b""
    )
    data, offsets = strings_to_buffers(padded)
    byte_windows = np.ndarray(len(data), ">u8", data.tobytes() + bytes(7), strides=(1,))
    keys = (byte_windows >> 8 * (7 - order)).view(np.int64)
    cross_boundary_indices = concat_ranges(
        offsets[1:] - order, np.full(len(texts), order)
    )
    return make_list_array(
        np.delete(keys, cross_boundary_indices),
        offsets - order * np.arange(len(offsets)),
    )
