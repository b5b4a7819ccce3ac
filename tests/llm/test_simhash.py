"""Tests comparing SimHash fingerprints, pairs and duplicate groups with brute-force references."""

import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    get_physical_plan,
    random_text,
    read_table_rows,
    count_rows_by,
)
from tests.support import make_df, collect_sorted_values
from wickline.llm.components import connected_components
from wickline.llm.jobs import near_duplicates
from wickline.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[i : i + 3]), 42):064b}"
        for i in shingle_starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_hamming_pairs(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return {(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance}


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    doc_hashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = {bits: {bits} for _, bits in doc_hashes}
    for a, b in reference_hamming_pairs(components, 2):
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )

    def get_min_doc_id(bits: int) -> int | None:
        ids = (
            doc_id
            for doc_id, other in doc_hashes
            if doc_id is not None and other in components[bits]
        )
        return min(ids, default=None)

    return [(doc_id, bits, get_min_doc_id(bits)) for doc_id, bits in doc_hashes]


@pytest.mark.parametrize(
    "distance, bucket_limit", [(0, 3), (1, 3), (2, 3), (2, 999), (3, 3), (4, 9)]
)
def test_hamming_pairs_match_brute_force_with_skewed_buckets(
    spark, distance, bucket_limit
):
    rng, fingerprints = Random(distance), set()
    small_clusters = [(rng.getrandbits(64), 3) for _ in range(60)]
    for centre, size in [(0, 90), (2**64 - 1, 30), *small_clusters]:
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randrange(4))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    df = make_df(
        spark, ({"fingerprint": signed(n)} for n in fingerprints), "fingerprint long"
    )
    pairs_df = find_hamming_pairs(
        df, SimHashConfig(max_distance=distance, bucket_limit=bucket_limit)
    )
    expected = {
        frozenset(map(signed, pair))
        for pair in reference_hamming_pairs(fingerprints, distance)
    }
    assert (
        set(map(frozenset, collect_sorted_values(pairs_df, "node", "other")))
        == expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(1).sample(range(-20, 40), 60)
    edges = [
        *pairwise(chain),
        *((199, n) for n in range(100, 199)),
        (51, 52),
        (52, 53),
        (53, 51),
    ]
    rows = (
        {"node": node, "other": other} for node, other in [*edges, *edges, (70, 70)]
    )
    actual_df = connected_components(make_df(spark, rows, "node long, other long"))
    components = (range(-20, 40), range(51, 54), range(100, 200))
    assert collect_sorted_values(actual_df, "node", "root") == [
        (n, nodes[0]) for nodes in components for n in nodes[1:]
    ]


@pytest.mark.parametrize("broadcast_rows", [10**6, -1])
def test_groups_near_duplicates_transitively_through_null_ids(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("wickline.operators.joins.BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("wickline.operators.joins.ROWS_PER_SHARE", 5)
    words = random_text(50, 1200).split()
    overlapping_docs = [
        (n + 100 if n % 4 else None, " ".join(words[2 * n :][:1100])) for n in range(30)
    ]
    rows = [*EDGE_CASE_DOCS, *overlapping_docs, *((n, "One") for n in range(200, 240))]
    expected = [
        (doc_id, signed(bits), component_id)
        for doc_id, bits, component_id in reference_duplicate_groups(rows)
    ]
    assert len({bits for _, bits, component_id in expected if component_id == 101}) > 3
    actual_df = find_near_duplicate_groups(documents(spark, rows))
    assert count_rows_by(actual_df, "doc_id", "fingerprint", "component_id") == Counter(
        expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(
    awkward, no_documents
):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.dtypes == awkward.dtypes
    expected = [-5, 2, 5, 6, 7, 8, 8, 9, 2**62, None]
    assert count_rows_by(deduplicated_df, "doc_id") == Counter(zip(expected))
    assert drop_near_duplicates(no_documents).count() == 0


def test_deduplication_breaks_id_and_text_ties_on_remaining_columns(spark):
    docs_df = documents(spark, [(1, "one"), (2, "one"), (None, "other")])
    source_b_df, source_a_df = (
        docs_df.withColumn("source", F.lit(name)) for name in "ba"
    )
    deduplicated_df = drop_near_duplicates(
        source_b_df.union(source_a_df).union(source_b_df)
    )
    assert count_rows_by(deduplicated_df, "doc_id", "source") == Counter(
        [(1, "a"), (None, "a")]
    )


def test_dropping_few_duplicates_does_not_shuffle_text(stored_awkward):
    deduplicated_df = drop_near_duplicates(stored_awkward.filter("doc_id != 7"))
    exchanges = re.findall(
        r"\) \w*Exchange\nInput .*", get_physical_plan(deduplicated_df, "formatted")
    )
    assert exchanges and not any(
        "row#" in node or "text#" in node for node in exchanges
    )
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        -5,
        2,
        5,
        6,
        8,
        8,
        9,
        2**62,
    ]


def test_near_duplicates_job_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = sorted(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in reference_duplicate_groups(rows)
    )
    actual_df = near_duplicates(spark, sample_dir)
    assert (
        collect_sorted_values(actual_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
