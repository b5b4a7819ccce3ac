"""Tests for additive multiset hashing of document paragraphs."""

import hashlib
import struct
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_preserves_rows,
    documents,
    count_rows_by,
)
from tests.support import make_df, collect_rows
from wickline.llm.multiset_hash import (
    fingerprint_corpus,
    delete,
    fingerprint,
    fingerprint_documents,
    insert,
    estimate_similarity,
)


def reference_fingerprint(text: str | None) -> bytes:
    hash_sums, sign_sums = [0] * 32, [0] * 128
    for paragraph, count in Counter(filter(None, (text or "").split("\n"))).items():
        digest = hashlib.shake_128(paragraph.encode()).digest(144)
        bits = f"{int.from_bytes(digest[128:]):0128b}"
        hash_sums = [
            (a + count * b) % 2**32
            for a, b in zip(hash_sums, struct.unpack_from("<32I", digest))
        ]
        sign_sums = [
            (a + count * (2 * int(bit) - 1)) % 2**16 for a, bit in zip(sign_sums, bits)
        ]
    return struct.pack("<32I128H", *hash_sums, *sign_sums)


def evaluate_on_pairs(spark, pairs: list[tuple], expr) -> list:
    pairs_df = make_df(
        spark, ({"a": a, "b": b} for a, b in pairs), "a string, b string"
    )
    return [
        row["result"] for row in collect_rows(pairs_df.select(expr.alias("result")))
    ]


def make_numbered_lines(start: int, stop: int) -> str:
    return "\n".join(map(str, range(start, stop)))


def test_fingerprints_match_reference_for_edge_cases(awkward, no_documents):
    hashed_df = fingerprint_documents(awkward)
    expected = Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text in EDGE_CASE_DOCS
    )
    assert count_rows_by(hashed_df, "doc_id", "fingerprint") == expected
    assert_preserves_rows(hashed_df, "fingerprint")
    assert fingerprint_documents(no_documents).count() == 0


def test_fingerprint_ignores_paragraph_order_but_not_multiplicity(spark):
    equal_pairs = [("a\nb\na", "b\n\na\na\n"), (None, "\n")]
    unequal_pairs = [("a\nb", "a\nb\nb"), ("a b", "b a"), ("a", "a" + "\nb" * 2**16)]
    actual = evaluate_on_pairs(
        spark, equal_pairs + unequal_pairs, fingerprint("a") == fingerprint("b")
    )
    assert actual == [True, True, False, False, False]


def test_incremental_insert_and_delete_match_full_recomputation(spark):
    pairs = [
        (make_numbered_lines(0, 20_000), make_numbered_lines(5, 9)),
        ("a", None),
        (None, "b"),
    ]
    a = fingerprint("a")
    b = fingerprint("b")
    combined = fingerprint(F.concat_ws("\n", "b", "a"))
    null_hash = F.lit(None).cast("binary")
    invariants = (
        (insert(a, b) == combined)
        & (delete(combined, b) == a)
        & (insert(null_hash, a) == a)
    )
    assert evaluate_on_pairs(spark, pairs, invariants) == [True] * 3


def test_similarity_approximates_paragraph_overlap(spark):
    pairs = [
        (make_numbered_lines(0, 100), make_numbered_lines(shift, shift + 100))
        for shift in (0, 10, 50, 100)
    ]
    pairs += [(None, ""), ("", "a")]
    identical, similar, half, disjoint, *empty = evaluate_on_pairs(
        spark, pairs, estimate_similarity(*map(fingerprint, "ab"))
    )
    assert (
        identical == 1
        and 0.8 < similar < 1
        and 0.3 < half < 0.7
        and 0 <= disjoint < 0.2
    )
    assert empty == [1, 0]


def test_corpus_fingerprint_is_independent_of_document_boundaries(
    spark, awkward, no_documents
):
    corpus_text = "\n".join(text or "" for _, text in EDGE_CASE_DOCS)
    assert fingerprint_corpus(awkward) == reference_fingerprint(corpus_text)
    assert fingerprint_corpus(
        documents(spark, [(1, corpus_text)])
    ) == reference_fingerprint(corpus_text)
    assert fingerprint_corpus(no_documents) == reference_fingerprint("")
