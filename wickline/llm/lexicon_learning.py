"""Training of a toxicity lexicon (weights, exceptions and calibration) on labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import iter_text_blocks
from wickline.llm.documents import Columns, annotate, map_batches, sanitize_text
from wickline.llm.toxicity import (
    STEM_WILDCARD,
    TOXICITY_THRESHOLD,
    Lexicon,
    compute_evidence,
    fold,
    logistic,
    pad_words,
)
from wickline.operators.joins import lookup_join
from wickline.operators.ordering import first_per_key
from wickline.storage import checkpoint_to_shared_dir

STEM_LENGTHS = (4, 5, 6, 7)
MAX_WORD_LENGTH = 40
# Cap on a term's hits per document, so that no single document dominates term selection.
_MAX_HITS = 10
# Cost of a hit in a non-toxic document relative to one in a toxic document, given the threshold.
_FALSE_POSITIVE_COST = TOXICITY_THRESHOLD / (1 - TOXICITY_THRESHOLD)
# Minimum gain to select a term: just over that of a first hit in each of two toxic documents.
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class LexiconTrainingConfig:
    """Limits on the training sample and on the candidate terms and phrases.

    A term must occur in at least ``min_documents`` toxic documents, and at least
    ``min_precision`` of its hits outside exception phrases must be in toxic documents.
    """

    max_documents: int = 20_000
    max_terms: int = 2_000
    min_documents: int = 2
    min_precision: float = 0.75


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    config: LexiconTrainingConfig = LexiconTrainingConfig(),
) -> Lexicon:
    """Learn a lexicon from a bounded sample of documents with a ``toxic`` label of 0 or 1.

    Spark counts words and stems by label, and finds exception phrases: bigrams that contain a
    candidate term but occur only in non-toxic documents. Terms are then selected greedily to
    cover the toxic documents that earlier terms miss, which excludes words that merely co-occur
    with toxic ones.

    Null ids and labels are ignored, an id with conflicting labels is treated as toxic, and texts
    are deduplicated. Unless both classes are present, the lexicon is empty and flags nothing.
    """
    sample = _sample_labelled_docs(docs, labels, config.max_documents)
    candidates = Lexicon(dict.fromkeys(_find_candidate_terms(sample, config), 1.0))
    if not candidates.terms:
        return candidates
    candidates = replace(
        candidates, exceptions=_find_exception_phrases(sample, candidates, config)
    )
    terms = _select_terms(
        list(candidates.terms), _count_terms(sample, candidates), config
    )
    lexicon = Lexicon(terms)
    exceptions = [
        phrase for phrase in candidates.exceptions if any(lexicon.hits(f" {phrase} "))
    ]
    return _calibrate_lexicon(Lexicon(terms, exceptions), sample)


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    )
    doc_labels = checkpoint_to_shared_dir(
        doc_labels.dropna().join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Downsample by hash first, so that only about twice the limit's rows are sorted.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    sampled_labels = (
        doc_labels.filter(bucket < 2 * limit).orderBy(bucket, "doc_id").limit(limit)
    )
    sampled_docs = lookup_join(
        docs.select("doc_id", sanitize_text().alias("text")),
        sampled_labels,
        ["doc_id"],
        limit,
    )
    hashed_docs = sampled_docs.select(
        "text", "toxic", F.xxhash64("text").alias("digest")
    )
    deduped_docs = checkpoint_to_shared_dir(
        first_per_key(hashed_docs, ["digest"], [F.desc("toxic")])
    )
    retained_digests = checkpoint_to_shared_dir(_limit_near_duplicates(deduped_docs))
    return lookup_join(
        deduped_docs, retained_digests, ["digest"], limit, "left_semi"
    ).drop("digest")


def _limit_near_duplicates(docs: DataFrame) -> DataFrame:
    """Return at most two digests per label and MinHash value, which near-duplicates tend to share.

    Otherwise every rare word in a heavily duplicated toxic document would itself appear toxic.
    """

    def hash_shingle(word: Column, index: Column) -> Column:
        return F.xxhash64(word, F.get("words", index + 1), F.get("words", index + 2))

    tokenized_docs = docs.withColumn("words", F.split("text", " "))
    groups = tokenized_docs.groupBy(
        "toxic", F.array_min(F.transform("words", hash_shingle))
    )
    representatives = groups.agg(
        F.array(F.min("digest"), F.max("digest")).alias("digests")
    )
    return representatives.select(
        F.explode(F.array_distinct("digests")).alias("digest")
    )


def _find_candidate_terms(
    sample: DataFrame, config: LexiconTrainingConfig
) -> list[str]:
    """Return the words and stems most strongly associated with toxic documents."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                doc_counts, toxic_counts = Counter(), Counter()
                for row in batch[block].to_pylist():
                    words = [
                        word
                        for word in set(fold(row["text"]))
                        if len(word) <= MAX_WORD_LENGTH
                    ]
                    stems = {
                        w[:size]
                        for size in STEM_LENGTHS
                        for w in words
                        if len(w) >= size
                    }
                    terms = words + [stem + STEM_WILDCARD for stem in stems]
                    doc_counts.update(terms)
                    toxic_counts.update(terms if row["toxic"] else ())
                yield list(doc_counts), list(doc_counts.values()), [
                    toxic_counts.get(term, 0) for term in doc_counts
                ]

    (base_rate,) = sample.agg(F.zeroifnull(F.avg(F.col("toxic").cast("int")))).first()
    n_docs, n_toxic = F.col("texts"), F.col("toxic")
    candidates = (
        map_batches(
            sample, "term string, texts long, toxic long", count_doc_frequencies
        )
        .groupBy("term")
        .agg(F.sum(n_docs).alias("texts"), F.sum(n_toxic).alias("toxic"))
        .filter(
            (n_toxic >= config.min_documents)
            & (n_toxic >= n_docs * config.min_precision / 2)
        )
        .filter(n_toxic > base_rate * n_docs)
        .orderBy(F.desc((n_toxic - base_rate * n_docs) / F.sqrt(n_docs)), "term")
        .limit(config.max_terms)
    )
    return [row["term"] for row in candidates.collect()]


def _find_exception_phrases(
    sample: DataFrame, candidates: Lexicon, config: LexiconTrainingConfig
) -> list[str]:
    """Return recurring bigrams that contain a candidate term but occur in no toxic document."""

    def extract_bigrams(text: str) -> list[str]:
        words = fold(text)
        word_offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
        hit_indices = np.searchsorted(
            word_offsets, [start for start, _ in candidates.hits(pad_words(words))]
        )
        bigram_starts = {
            start
            for i in hit_indices
            for start in (i - 1, i)
            if 0 <= start < len(words) - 1
        }
        return list({" ".join(words[start : start + 2]) for start in bigram_starts})

    bigrams_df = annotate(
        sample,
        "phrases array<string>",
        lambda texts: [list(map(extract_bigrams, texts.to_pylist()))],
    )
    exceptions_df = (
        bigrams_df.select("toxic", F.explode("phrases").alias("phrase"))
        .filter(F.length("phrase") <= 2 * MAX_WORD_LENGTH)
        .groupBy("phrase")
        .agg(F.count("*").alias("texts"), F.bool_or("toxic").alias("toxic"))
        .filter(~F.col("toxic") & (F.col("texts") >= config.min_documents))
        .orderBy(F.desc("texts"), "phrase")
        .limit(config.max_terms)
    )
    return [row["phrase"] for row in exceptions_df.collect()]


def _count_terms(sample: DataFrame, candidates: Lexicon) -> pa.Table:
    """Return each document's label, matched candidate term ids and term frequencies."""
    term_to_id = {term: term_id for term_id, term in enumerate(candidates.terms)}

    def count_hits(texts: pa.Array) -> Columns:
        hit_counts = [
            Counter(
                term_to_id[term] for _, term in candidates.hits(pad_words(fold(text)))
            )
            for text in texts.to_pylist()
        ]
        return [list(counts) for counts in hit_counts], [
            list(counts.values()) for counts in hit_counts
        ]

    return (
        annotate(sample, "terms array<int>, counts array<int>", count_hits)
        .drop("text")
        .toArrow()
    )


def _select_terms(
    candidates: list[str], term_counts: pa.Table, config: LexiconTrainingConfig
) -> dict[str, float]:
    """Select terms greedily by marginal gain in log hit count, penalizing non-toxic matches.

    A term's weight is its precision, discounted if it occurs in few toxic documents.
    """
    term_lists = term_counts["terms"].combine_chunks()
    doc_indices = term_lists.value_parent_indices().to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    counts = np.minimum(
        term_counts["counts"].combine_chunks().flatten().to_numpy(), _MAX_HITS
    )
    is_toxic = term_counts["toxic"].to_numpy()[doc_indices]

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(term_ids, values, len(candidates))

    precision = sum_by_term(counts * is_toxic) / np.maximum(sum_by_term(counts), 1)
    n_toxic = sum_by_term(is_toxic)
    class_weights = np.where(is_toxic, 1, -_FALSE_POSITIVE_COST)
    weights = np.where(
        precision >= config.min_precision, precision * n_toxic / (n_toxic + 1), 0
    )

    # Break ties in favour of the most specific term: a whole word, then the longest stem.
    specificity = [(not term.endswith(STEM_WILDCARD), len(term)) for term in candidates]
    by_specificity = np.array(
        sorted(range(len(candidates)), key=specificity.__getitem__, reverse=True)
    )
    doc_hits = np.zeros(len(term_counts))
    selected = {}
    while True:
        gains = (
            weights
            * sum_by_term(
                class_weights * np.log1p(counts / (1 + doc_hits[doc_indices]))
            )
        ).round(9)
        best_id = by_specificity[gains[by_specificity].argmax()]
        if gains[best_id] < _MIN_GAIN:
            return selected
        best_term = candidates[best_id]
        selected[best_term] = float(weights[best_id])
        doc_hits[doc_indices[term_ids == best_id]] += counts[term_ids == best_id]
        weights[
            [
                term == best_term
                or _stem_matches(term, best_term)
                or _stem_matches(best_term, term)
                for term in candidates
            ]
        ] = 0


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith(STEM_WILDCARD) and term.startswith(stem[:-1])


def _calibrate_lexicon(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Fit bias and slope by logistic regression, L2-regularized towards their defaults."""
    features_df = annotate(
        sample, "weight double, n_words long, n_hits long", lexicon.measure
    )
    features = features_df.drop("text").toArrow().sort_by([("weight", "ascending")])
    evidence = compute_evidence(
        features["weight"].to_numpy(), features["n_words"].to_numpy()
    )
    inputs = np.column_stack([np.ones(len(features)), evidence])
    labels = features["toxic"].to_numpy()
    coefficients = prior = np.array([lexicon.bias, lexicon.slope])
    for _ in range(100):
        scores = logistic(inputs @ coefficients)
        gradient = inputs.T @ (scores - labels) + coefficients - prior
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    bias, slope = coefficients.round(6).tolist()
    return replace(lexicon, bias=bias, slope=slope)
