"""Test suffix arrays and contamination detection against brute-force reference implementations."""

import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    get_physical_plan,
    random_text,
    query,
    count_rows_by,
)
from tests.support import assert_same_rows, make_df, collect_sorted_values
from wickline.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    find_contamination,
    longest_matches,
)
from wickline.llm.jobs import benchmark_contamination
from wickline.llm.statements import BENCHMARK_CONTAMINATION
from wickline.llm.suffix_array import SEPARATOR_ID, SuffixArray

WORD_ID_LISTS = st.lists(
    st.sampled_from([SEPARATOR_ID, *[1, 1, 2] * 4, 3]), max_size=60
).map(lambda ids: [*ids, SEPARATOR_ID])


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_benchmark_df(spark, items: list[tuple]):
    rows = (
        {"item_id": item_id, "text": text, "doc_id": "theirs"}
        for item_id, text in items
    )
    return make_df(spark, rows, "item_id long, text string, doc_id string")


def reference_contamination_report(
    doc_id: int | None, text: str | None, items: list[tuple], window_words: int
) -> dict:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items
    ):
        n = min(len(item_words), window_words)
        ngrams = {
            tuple(item_words[pos : pos + n])
            for pos in range(len(item_words) - n + 1)
            if n
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + n]) in ngrams:
                hit_positions.update(range(pos, pos + n))
                matched_ids.add("" if item_id is None else str(item_id))
    report = {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(matched_ids),
    }
    return {
        **report,
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


def random_small_vocab_docs(
    seed: int, num_docs: int, max_words: int
) -> list[tuple[int, str]]:
    """Generate documents from a vocabulary small enough to produce matches of every length."""
    random = Random(seed)
    sizes = (random.randrange(max_words) for _ in range(num_docs))
    return list(
        enumerate((" ".join(random.choices("aAbc", k=size)) for size in sizes), 100)
    )


@settings(deadline=None, max_examples=300)
@given(WORD_ID_LISTS, WORD_ID_LISTS, st.integers(1, 70))
def test_suffix_array_finds_all_occurrences_of_longest_match(words, patterns, limit):
    suffix_array = SuffixArray(np.array(words, np.int32), np.array(patterns, np.int32))
    starts = np.flatnonzero(patterns)
    matches = suffix_array.longest_matches(starts, np.full(len(starts), limit))
    for start, length, low, high in zip(starts, *matches):
        suffix = patterns[start : patterns.index(SEPARATOR_ID, start)][:limit]
        prefix_lengths = [
            len(commonprefix([suffix, words[pos:]])) for pos in range(len(words))
        ]
        assert length == max(prefix_lengths)
        positions = [pos for pos, size in enumerate(prefix_lengths) if size == length]
        assert not length or sorted(suffix_array.order[low:high]) == positions


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(6, shard_bytes=300, benchmark_bytes=500)]
)
def test_report_matches_reference_regardless_of_shard_and_block_size(spark, overlap):
    rows = [*EDGE_CASE_DOCS, *random_small_vocab_docs(1, 60, 200), (50, "a " * 5000)]
    items = [(1, random_text(1, 20)), (1, random_text(1, 20)), (2, None), (3, "?!")]
    items += [(None, "ONE"), (4, "a " * 30)]
    items += [
        (10, "東京 🙂, END"),
        (9, random_text(150, 40)),
        (9, random_text(7, 13)),
        *random_small_vocab_docs(2, 8, 30),
    ]
    report_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), overlap
    )
    expected = [
        reference_contamination_report(*row, items, overlap.window_words)
        for row in rows
    ]
    assert_same_rows(report_df.select(*expected[0]), expected)


@pytest.mark.parametrize("broadcast_rows", [10**6, -1])
def test_decontaminate_aggregates_hits_across_blocks(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("wickline.operators.joins.BROADCAST_ROWS", broadcast_rows)
    words = [f"w{n}" for n in range(10)]
    at_threshold, below_threshold = (
        " ".join(["x"] * 190 + suffix) for suffix in (words, [*words[1:], "x"])
    )
    docs = documents(
        spark,
        [
            (1, at_threshold),
            (1, at_threshold),
            (2, below_threshold),
            (2, below_threshold),
            (3, None),
        ],
    )
    clean_df = decontaminate(
        docs,
        make_benchmark_df(spark, enumerate(words)),
        OverlapConfig(benchmark_bytes=10),
    )
    assert (
        collect_sorted_values(clean_df, "doc_id") == [2, 2, 3]
        and clean_df.dtypes == docs.dtypes
    )


def test_single_block_uses_one_udf_and_no_shuffle(spark, stored_awkward):
    clean_df = decontaminate(stored_awkward, make_benchmark_df(spark, [(1, "one")]))
    plan = get_physical_plan(clean_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_threshold_is_five_percent_and_matches_do_not_span_documents(spark):
    item = [f"w{n}" for n in range(13)]
    texts = [
        ["x"] * 247 + item,
        ["x"] * 248 + item,
        item[:12],
        item[12:],
        ["x"] * 247 + item,
    ]
    docs = documents(spark, zip([1, 2, 3, 4, None], map(" ".join, texts)), partitions=1)
    benchmark_df = make_benchmark_df(spark, [(1, "-".join(item))])
    spans_df = (
        find_contamination(docs, benchmark_df)
        .filter("doc_id = 2")
        .selectExpr("inline(spans)")
    )
    assert collect_sorted_values(spans_df, "start", "end", "item_id") == [
        (248, 261, "1")
    ]
    clean_df = decontaminate(docs.union(docs), benchmark_df)
    assert (
        collect_sorted_values(clean_df, "doc_id") == [2, 2, 3, 3, 4, 4]
        and clean_df.dtypes == docs.dtypes
    )


def test_finds_longest_match_per_item_across_shards(spark):
    rows = random_small_vocab_docs(3, 30, 60)
    items = [*random_small_vocab_docs(4, 12, 25), (1, "unseen words"), (2, None)]
    expected = []
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items
    ):
        matches = [
            (-length, item_offset, doc_id, doc_offset)
            for doc_id, doc_words in (
                (doc_id, split_words(text)) for doc_id, text in rows
            )
            for item_offset in range(len(item_words))
            for doc_offset in range(len(doc_words))
            if (
                length := len(
                    commonprefix([item_words[item_offset:], doc_words[doc_offset:]])
                )
            )
        ]
        expected += [
            (item_id, -neg_length, *location)
            for neg_length, *location in sorted(matches)[:1]
        ]
    docs = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    matches_df = longest_matches(
        docs, benchmark_df, OverlapConfig(shard_bytes=200, benchmark_bytes=200)
    )
    assert collect_sorted_values(matches_df, *matches_df.columns) == [
        (str(item), *rest) for item, *rest in expected
    ]


def test_handles_empty_documents_or_benchmark(spark, awkward, no_documents):
    clean_df = decontaminate(awkward, make_benchmark_df(spark, []))
    assert count_rows_by(clean_df, "doc_id", "text") == count_rows_by(
        awkward, "doc_id", "text"
    )
    assert (
        decontaminate(no_documents, make_benchmark_df(spark, [(1, "a")])).count() == 0
    )
    assert longest_matches(awkward, make_benchmark_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    actual = benchmark_contamination(spark, sample_dir).toArrow()
    reference_sql = BENCHMARK_CONTAMINATION
    assert any(actual["contaminated"].to_pylist())
    assert_same_rows(actual, query(sample_dir, reference_sql))
