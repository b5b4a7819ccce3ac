"""Jobs over a data directory's ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable. Jobs that train a model hold out a fraction of the documents based on a
checksum of their ids, and flag those rows so that the model can be evaluated on unseen data.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.decontamination import find_contamination
from wickline.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from wickline.llm.lexicon_learning import learn_lexicon
from wickline.llm.main_text import extract_main_text
from wickline.llm.multiset_hash import fingerprint_documents
from wickline.llm.packing import (
    split_into_pieces,
    estimate_shard_count,
    bin_pack_pieces,
)
from wickline.llm.ppm import train_and_score_ppm
from wickline.llm.simhash import find_near_duplicate_groups
from wickline.llm.token_counts import UnigramVocabulary, count_tokens
from wickline.llm.token_store import write_token_store
from wickline.llm.tokenizer import Encoder
from wickline.llm.toxicity import TOXICITY_THRESHOLD, Lexicon, score_toxicity
from wickline.llm.unigrams import score_unigrams
from wickline.sources.tables import repartition_single_file, table_path
from wickline.storage import new_run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a PPM model and a unigram baseline, holding out 20% from training."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(1, of=5)
    return (
        train_and_score_ppm(docs, ~is_held_out, normalize=True)
        .join(score_unigrams(docs, ~is_held_out), "document")
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_symbol",
        )
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids as wavelet matrices, then read them back and summarize each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoder = Encoder(_resolve_tokenizer_path(tokenizer_dir, BYTE_TOKENIZER))
    stored_docs = write_token_store(docs, new_run_dir(spark), encoder).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent fingerprint of each document's paragraphs."""
    return fingerprint_documents(_read_texts(spark, data_dir)).drop("text")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, using a SentencePiece vocabulary as a unigram model."""
    path = _resolve_tokenizer_path(tokenizer_dir, PIECE_VOCABULARY)
    counts_df = count_tokens(
        _read_texts(spark, data_dir), UnigramVocabulary.from_sentencepiece(path)
    )
    return counts_df.select("doc_id", "n_tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all document pieces into sequences of at most 2,048 tokens."""
    docs = _read_texts(spark, data_dir)
    return bin_pack_pieces(
        build_token_pieces(docs, tokenizer_dir).drop("ids"), estimate_shard_count(docs)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training."""
    docs = _read_texts(spark, data_dir, "lang")
    predictions = identify_languages(docs, build_language_model(docs))
    return predictions.select(
        "doc_id", _is_test_row().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(
        repartition_single_file(pages, table_path(data_dir, "pages"))
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 25% of the labels from training."""
    lexicon = build_lexicon(read_corpus_table(spark, data_dir, "documents"), data_dir)
    return score_toxicity(_read_texts(spark, data_dir), lexicon).select(
        "doc_id",
        _is_test_row().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def build_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from ``docs`` and the training split of the ``labels`` table."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, labels.filter(~_is_test_row()))


def build_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the training split of ``docs``."""
    return train_language_model(docs.filter(~_is_test_row()))


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces, each with its token ids and their CRC32 checksum."""
    pieces = split_into_pieces(
        docs, Encoder(_resolve_tokenizer_path(tokenizer_dir, BYTE_TOKENIZER))
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
    return repartition_single_file(docs, table_path(data_dir, "documents"))


def _in_fold(fold_index: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold_index
    )


def _is_test_row() -> Column:
    return _in_fold(2, of=4)


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(tokenizer_dir, name)
