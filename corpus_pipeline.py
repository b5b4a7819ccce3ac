"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last filter the documents and leave the schema unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.llm import jobs
from wickline.llm.decontamination import decontaminate
from wickline.llm.language import filter_identified_languages
from wickline.llm.packing import estimate_shard_count, bin_pack_pieces
from wickline.llm.simhash import drop_near_duplicates
from wickline.llm.toxicity import drop_toxic
from wickline.storage import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from ``labels``. Keep null and empty texts."""
    return drop_toxic(docs, jobs.build_lexicon(docs, data_dir))


def remove_unidentified(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the corpus languages."""
    return filter_identified_languages(docs, jobs.build_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    return decontaminate(docs, jobs.read_corpus_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split each document into pieces of token ids and bin-pack them into training sequences."""
    return bin_pack_pieces(jobs.build_token_pieces(docs), estimate_shard_count(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Empty or fully filtered input gives an empty result.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor
    requires recomputing at most part of one stage.
    """
    docs = jobs.read_corpus_table(spark, data_dir, "documents")
    run_dir = new_run_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
