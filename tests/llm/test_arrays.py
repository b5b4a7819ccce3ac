"""Tests for the helpers shared by all text operators."""

import psutil
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_DOCS, count_rows_by
from tests.test_physical_plans import get_physical_plan
from wickline.llm.arrays import BLOCK_BYTES, WordCache, lower_words, iter_text_blocks
from wickline.llm.documents import annotate, map_batches

TEXTS = st.lists(
    st.text("aZÄ \t\n\x0b\x1c\x85\xa0🙂", max_size=12), min_size=1, max_size=6
)
# A memory pool must outlive its buffers, including any left behind by a failed test.
TRACKED_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


@settings(deadline=None)
@given(TEXTS)
def test_lower_words_splits_on_ascii_whitespace_and_lowercases_only_ascii(texts):
    expected = [
        [word.decode() for word in text.encode().lower().split()] for text in texts
    ]
    assert lower_words(pa.array(["cut off", *texts])[1:]).to_pylist() == expected


def test_blocks_cover_all_rows_and_only_single_row_blocks_exceed_size_limit():
    texts = pa.array(["ab", "", "cd", "a long one", "e", "f"])
    assert list(iter_text_blocks(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_full_word_cache_evicts_rare_words_without_changing_results():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, capacity=9)
    for words in (
        ["hot", "a", "hot"],
        ["bb", "hot", "cccc", "ddddd"],
        ["ddddd", "hot"],
        [],
    ):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(map(len, words))
    assert (cache_misses.count("hot"), cache_misses.count("ddddd")) == (1, 2)


def test_word_cache_lookup_has_bounded_memory_overhead():
    cached_words = pa.array([f"word{i}" for i in range(300_000)])
    cache = WordCache(pc.utf8_length)
    original_pool = pa.default_memory_pool()
    cache(cached_words)
    pa.set_memory_pool(TRACKED_MEMORY_POOL)
    try:
        assert cache(pa.array(["word7", "new", "word299999", "new"])).to_pylist() == [
            5,
            3,
            10,
            3,
        ]
    finally:
        pa.set_memory_pool(original_pool)
    assert 0 < TRACKED_MEMORY_POOL.max_memory() < 2 * cached_words.nbytes


@pytest.mark.parametrize("helper", ["annotate", "map_batches"])
def test_worker_releases_memory_after_each_block(spark, helper):
    scratch_bytes = 128 << 20

    def measure_rss(texts):
        rss_before = psutil.Process().memory_info().rss
        scratch = [pa.repeat("x" * 1024, 1024) for _ in range(scratch_bytes >> 20)]
        return [rss_before], [psutil.Process().memory_info().rss], [len(scratch)]

    df = spark.range(0, 2, 1, 1).selectExpr("'a text' AS text")
    schema = "before long, during long, arrays long"
    if helper == "annotate":
        rss_df = annotate(df, schema, measure_rss, block_bytes=1)
    else:
        rss_df = map_batches(
            df,
            schema,
            lambda batches: (
                measure_rss(text) for batch in batches for text in batch["text"]
            ),
        )
    first, second = rss_df.collect()
    assert first.during - second.before > scratch_bytes * 3 // 4


def test_annotate_evaluates_once_per_row_and_recovers_from_task_failure(awkward):
    def compute_lengths(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return [pc.utf8_length(texts)]

    long_docs = annotate(
        awkward, "length long", compute_lengths, block_bytes=200
    ).filter("length > 100")
    assert get_physical_plan(long_docs).count("ArrowEvalPython") == 1
    expected = {
        (doc_id, len(text)) for doc_id, text in EDGE_CASE_DOCS if len(text or "") > 100
    }
    assert set(count_rows_by(long_docs, "doc_id", "length")) == expected


def test_map_batches_limits_batch_size_for_wide_rows(spark):
    df = (
        spark.newSession().range(0, 3000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    )
    sizes_df = map_batches(
        df, "size long", lambda batches: ([[batch.nbytes]] for batch in batches)
    )
    assert max(row.size for row in sizes_df.collect()) < 2 * BLOCK_BYTES


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        annotate(invalid_df, "seen string", lambda texts: [texts]).first().seen == "a�b"
    )
