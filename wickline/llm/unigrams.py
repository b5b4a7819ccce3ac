"""Unigram model used as a baseline for language model scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import lower_words
from wickline.llm.counting import BROADCAST_BYTES, count_keys, sum_weights
from wickline.storage import checkpoint_to_shared_dir


def score_unigrams(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute each document's log10 probability from the training rows' smoothed token counts.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended.
    Returns ``document`` (its key), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score``. A null or empty text has only the end token. Rows with the
    same id and text are deduplicated in the output, but each counts in training.
    """
    word_counts = checkpoint_to_shared_dir(
        count_keys(docs, lower_words, "string", is_training)
    )
    count = F.col("count")
    total_words, vocab_size = word_counts.agg(
        F.zeroifnull(F.sum(count)), F.count_if(count > 0)
    ).first()
    end_token_count = docs.filter(is_training).count()
    total_tokens = total_words + end_token_count
    end_token_known = int(end_token_count > 0)

    def log_probability(frequency: Column) -> Column:
        return F.log10(
            (frequency + smoothing)
            / (total_tokens + smoothing * (vocab_size + end_token_known + 1))
        )

    weights = word_counts.select(
        "key",
        "uses",
        log_probability(count).alias("score"),
        F.signum(count).alias("known"),
    )
    return sum_weights(docs, lower_words, weights, broadcast_bytes).select(
        "document",
        (F.col("n_keys") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + end_token_known).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (F.col("score") + log_probability(F.lit(end_token_count))).alias("base_score"),
    )
