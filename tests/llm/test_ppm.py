"""Tests comparing PPM with a byte-by-byte reference model and the unigram baseline with SQL."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_preserves_rows,
    documents,
    random_text,
    query,
    read_table_rows,
    count_rows_by,
)
from tests.support import assert_same_rows, collect_rows
from wickline.llm.adaptive_ppm import RESTART_SYMBOLS, score_adaptive_ppm
from wickline.llm.jobs import language_model_scores
from wickline.llm.ppm import PpmModel, score_ppm, train_and_score_ppm, train_ppm
from wickline.llm.statements import WORD_FREQUENCY_SCORES
from wickline.llm.unigrams import score_unigrams


class ReferencePpm:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                self.learn(context, symbol)

    def learn(self, context: bytes, symbol: int) -> None:
        for start in range(self.order + 1):
            self.counts[context[start:]][symbol] += 1

    def steps(self, text: str | None):
        data = b"\xff" * self.order + (text or "").encode() + b"\xff"
        return (
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        )

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.counts.get(context[start:]):
                total = sum(
                    n for byte, n in counts.items() if byte not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        ngram_counts = Counter(self.steps(text))
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in ngram_counts.items()
        )

    def score_while_learning(self, text: str | None, restart_interval: int) -> float:
        score = 0.0
        for i, ngram in enumerate(self.steps(text)):
            if i % restart_interval == 0:
                self.counts.clear()
            score += math.log10(self.probability(*ngram))
            self.learn(*ngram)
        return score


def test_reference_probabilities_sum_to_one():
    reference = ReferencePpm(["abracadabra"], order=2)
    assert reference.probability(b"ra", ord("d")) == pytest.approx(
        2 / 4 * 1 / (2 + 1 + 4)
    )
    for context in (b"ra", b"zz", b"za"):
        assert sum(
            reference.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_bytes", [(0, 10**6), (4, 3000), (6, 0)])
def test_scores_match_reference_across_broadcast_limits(
    spark, awkward, order, broadcast_bytes
):
    train_docs = EDGE_CASE_DOCS[:9]
    reference = ReferencePpm([text for _, text in train_docs], order)
    scored_df = score_ppm(
        awkward, train_ppm(documents(spark, train_docs), order), broadcast_bytes
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_symbols": len((text or "").encode()) + 1,
            "score": reference.score(text),
        }
        for doc_id, text in set(EDGE_CASE_DOCS)
    ]
    assert_same_rows(scored_df.select(*expected[0]), expected)


def test_train_and_score_trains_on_exactly_the_selected_rows(awkward):
    reference = ReferencePpm(
        [text for doc_id, text in EDGE_CASE_DOCS if doc_id in (2, 6, 7)], order=2
    )
    scored_df = train_and_score_ppm(awkward, F.col("doc_id").isin(2, 6, 7), order=2)
    expected = [
        {"doc_id": doc_id, "score": reference.score(text)}
        for doc_id, text in set(EDGE_CASE_DOCS)
    ]
    assert_same_rows(scored_df.select("doc_id", "score"), expected)


@pytest.mark.parametrize("order, restart", [(0, 1000), (4, RESTART_SYMBOLS), (6, 97)])
def test_adaptive_scores_match_reference(awkward, order, restart):
    reference = ReferencePpm([], order)
    scored_df = score_adaptive_ppm(awkward, order, restart=restart)
    expected = [
        {"doc_id": doc_id, "score": reference.score_while_learning(text, restart)}
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(scored_df.select("doc_id", "score"), expected)


def test_adaptive_ppm_preserves_rows_and_compresses_repetitive_text(
    spark, awkward, no_documents
):
    assert_preserves_rows(
        score_adaptive_ppm(awkward, 1), "n_symbols", "score", "bits_per_symbol"
    )
    assert score_adaptive_ppm(no_documents).count() == 0
    texts = [None, random_text(1, 400), random_text(1, 10) * 40]
    scored_df = score_adaptive_ppm(documents(spark, enumerate(texts))).orderBy("doc_id")
    empty, varied, repeated = (
        row["bits_per_symbol"] for row in collect_rows(scored_df)
    )
    assert empty == pytest.approx(8) and empty > varied > 3 * repeated
    with pytest.raises(ValueError, match="restart"):
        score_adaptive_ppm(no_documents, restart=0)


def test_reloaded_model_normalizes_text_and_penalizes_unseen_words(spark, tmp_path):
    trained_model = train_ppm(
        documents(spark, [(0, random_text(0, 3000))]), order=2, normalize=True
    )
    trained_model.leaves.write.parquet(f"{tmp_path}/model")
    loaded_model = PpmModel(
        spark.read.parquet(f"{tmp_path}/model"), order=2, normalize=True
    )
    text = random_text(1, 200)
    texts = [text, f"\n{text.upper().replace(' ', '  ')} ", text[::-1]]
    scored_df = score_ppm(
        documents(spark, enumerate(texts)), loaded_model, broadcast_bytes=1000
    )
    original_score, reformatted_score, reversed_score = (
        row["score"] for row in collect_rows(scored_df.orderBy("doc_id"))
    )
    assert original_score == reformatted_score > reversed_score / 2


def test_empty_input_gives_uniform_model_and_empty_scores(spark, no_documents):
    model = train_ppm(no_documents, order=1)
    assert score_ppm(no_documents, model).count() == 0
    scored_df = score_ppm(documents(spark, [(1, "abc")]), model)
    assert scored_df.first().bits_per_symbol == pytest.approx(8)
    assert score_unigrams(no_documents, F.lit(True)).count() == 0
    with pytest.raises(ValueError, match="order"):
        train_ppm(no_documents, order=7)


def test_unigram_model_trains_on_duplicate_rows_but_scores_them_once(awkward):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    train_counts = Counter(
        token
        for doc_id, text in EDGE_CASE_DOCS
        if doc_id == 7
        for token in tokenize(text)
    )
    scored_df = score_unigrams(awkward, F.col("doc_id") == 7, broadcast_bytes=500)
    assert count_rows_by(
        scored_df, "document.doc_id", "n_tokens", "n_known", "train_tokens"
    ) == Counter(
        (
            doc_id,
            len(tokenize(text)),
            sum(token in train_counts for token in tokenize(text)),
            62,
        )
        for doc_id, text in set(EDGE_CASE_DOCS)
    )


def test_language_model_job_matches_sql_and_does_not_train_on_held_out_text(
    spark, sample_dir
):
    docs = read_table_rows(sample_dir, "documents")
    held_out = {
        row["doc_id"]: zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1 for row in docs
    }
    folds = pa.table({"doc_id": list(held_out), "held_out": list(held_out.values())})
    expected = query(sample_dir, WORD_FREQUENCY_SCORES, folds=folds)
    actual = language_model_scores(spark, sample_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)

    words_by_doc = {row["doc_id"]: row["text"].encode().lower().split() for row in docs}
    texts = {
        doc_id: b" ".join(words).decode() for doc_id, words in words_by_doc.items()
    }
    reference = ReferencePpm(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], order=4
    )
    for row in actual.sort_by("doc_id").to_pylist()[:50]:
        assert row["score"] == pytest.approx(reference.score(texts[row["doc_id"]]))
