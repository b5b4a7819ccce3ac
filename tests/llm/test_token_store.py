"""Tests that token IDs match the `tokenizers` library and round-trip through wavelet matrices."""

import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_DOCS, documents, read_table_rows, count_rows_by
from tests.support import collect_rows, collect_sorted_values
from wickline.llm.jobs import stored_token_ids
from wickline.llm.token_store import TokenStore, write_token_store
from wickline.llm.tokenizer import TOKEN_ID_DTYPE, Encoder
from wickline.llm.wavelet import BitPlane, WaveletMatrix

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *[" ", "  ", "\n", "a", "The", "'s", "é", "à", "東", "1", "!", "—"] * 3,
]
FRAGMENTS += ["🙂", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_with_unicode_whitespace(tokenizer_dir, name):
    path = str(tokenizer_dir / name)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(path)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [reference_token_ids(tokenizer, text) for text in texts]

    assert_matches_reference()


def test_encoder_peak_memory_is_bounded_for_text_without_spaces(tokenizer_path):
    # Synthetic input: random Chinese characters make each text a single unseen word.
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9FA0, (300, 1000))
    texts = pa.array(["".join(map(chr, row)) for row in code_points])
    encoder = Encoder(tokenizer_path)
    encoder.encode(texts[:1])
    tracemalloc.start()
    try:
        ids, offsets = encoder.encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected_last_ids = reference_token_ids(
        Tokenizer.from_file(tokenizer_path), texts[-1].as_py()
    )
    assert ids[offsets[-2] :].tolist() == expected_last_ids
    assert peak_bytes < 4 * ids.nbytes


@pytest.mark.parametrize("size", [1, 511, 512, 513, 3000])
@pytest.mark.parametrize("largest", [0, 1, 256, 50_256, 2**32 - 1])
def test_deserialized_wavelet_matrix_queries_match_original_sequence(size, largest):
    rng = np.random.default_rng(size)
    alphabet = np.append(rng.integers(0, largest + 1, 8), largest)
    ids = rng.choice(alphabet, size)
    serialized_planes = [plane.to_bytes() for plane in WaveletMatrix.build(ids).planes]
    matrix = WaveletMatrix(
        [BitPlane.from_bytes(plane, size) for plane in serialized_planes]
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    query_ids = np.append(alphabet, [-1, largest + 1, 2**40])
    for pos in (0, size // 2, size):
        assert matrix.rank(query_ids, pos).tolist() == [
            sum(ids[:pos] == token_id) for token_id in query_ids
        ]
    for token_id in set(ids.tolist()):
        positions = np.flatnonzero(ids == token_id)
        assert (
            matrix.select(token_id, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


@pytest.fixture(scope="module")
def store(sliced_spark, tokenizer_path, tmp_path_factory) -> TokenStore:
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    write_token_store(
        documents(sliced_spark, EDGE_CASE_DOCS), path, Encoder(tokenizer_path), 60
    )
    return TokenStore(sliced_spark, path)


def test_documents_round_trip_in_id_order_with_contiguous_offsets(
    store, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = collect_rows(store.documents().sort("start"))
    actual = [
        (row["doc_id"], *np.frombuffer(row["ids"], TOKEN_ID_DTYPE).tolist())
        for row in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_token_ids(tokenizer, text))
        for doc_id, text in EDGE_CASE_DOCS
    )
    doc_ids = [row["doc_id"] for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    sizes = [row["n_tokens"] for row in rows]
    assert [row["start"] for row in rows] == np.cumsum([0, *sizes[:-1]]).tolist()
    assert store.shards().count() == len(store.shards().inputFiles()) > 8


def test_reads_counts_and_locates_tokens_across_shards(store):
    rows = collect_rows(store.documents().sort("start"))
    ids = np.frombuffer(b"".join(row["ids"] for row in rows), TOKEN_ID_DTYPE).tolist()
    positions = [0, 61, 200, len(ids) - 1]
    tokens_df = store.tokens_at([*positions, -1, len(ids), 0])
    assert collect_sorted_values(tokens_df, "position", "token_id") == [
        (pos, ids[pos]) for pos in positions
    ]

    ((most_common_id, frequency),) = Counter(ids).most_common(1)
    counts_df = store.count([0, most_common_id, 49_999, 10**6])
    assert collect_sorted_values(counts_df, "token_id", "occurrences") == [
        (0, len(rows)),
        (most_common_id, frequency),
    ]
    doc_offsets = [
        (row["doc_id"], offset) for row in rows for offset in range(row["n_tokens"])
    ]
    for token_id in (0, most_common_id):
        expected = Counter(
            (pos, *doc_offsets[pos])
            for pos, stored_id in enumerate(ids)
            if stored_id == token_id
        )
        assert (
            count_rows_by(store.occurrences(token_id), "position", "doc_id", "offset")
            == expected
        )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    no_documents, tokenizer_path, tmp_path
):
    store = write_token_store(no_documents, str(tmp_path), Encoder(tokenizer_path))
    result_dfs = (
        store.documents(),
        store.tokens_at([0]),
        store.count([0]),
        store.occurrences(0),
    )
    assert [df.count() for df in result_dfs] == [0] * 4
    with pytest.raises(AnalysisException, match="exists"):
        write_token_store(no_documents, str(tmp_path), Encoder(tokenizer_path))


def test_stored_token_ids_job_matches_reference(spark, sample_dir, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(reference_token_ids(tokenizer, row["text"]), TOKEN_ID_DTYPE)
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    actual_df = stored_token_ids(spark, sample_dir)
    assert (
        collect_sorted_values(actual_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )
