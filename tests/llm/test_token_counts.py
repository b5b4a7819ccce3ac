"""Tests comparing token counts with the Unigram model from the `tokenizers` library."""

from collections import Counter
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import Metaspace

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_preserves_rows,
    read_table_rows,
    count_rows_by,
)
from wickline.llm.jobs import PIECE_VOCABULARY, token_counts
from wickline.llm.token_counts import UnigramVocabulary, count_tokens


def reference_token_counts(
    vocabulary: UnigramVocabulary, texts: list[str | None]
) -> list[int]:
    fallback_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, 0.0) for piece in fallback_pieces), *vocabulary.scores.items()]
    tokenizer = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = Metaspace()
    return [
        len(encoded)
        for encoded in tokenizer.encode_batch([text or "" for text in texts])
    ]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> UnigramVocabulary:
    return UnigramVocabulary.from_sentencepiece(str(tokenizer_dir / PIECE_VOCABULARY))


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -1.0, "abc": -2.0}
    assert UnigramVocabulary(scores, byte_fallback=False).count_word("abcd") == 3


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(10))
def test_counts_match_reference_with_ties_and_unknown_characters(seed, byte_fallback):
    rng = Random(seed)
    pieces = [
        "".join(piece) for size in (1, 2, 3) for piece in product("▁abé", repeat=size)
    ]
    scores = {piece: -float(rng.randint(1, 3)) for piece in rng.sample(pieces, 45)}
    texts = [
        "".join(rng.choices("aaabbbé ▁東\n", k=rng.randrange(25))) for _ in range(300)
    ]
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert vocabulary.count_texts(pa.array(texts)).tolist() == reference_token_counts(
        vocabulary, texts
    )


def test_count_tokens_handles_edge_cases_and_preserves_rows(
    awkward, no_documents, vocabulary
):
    counts_df, (ids, texts) = count_tokens(awkward, vocabulary).cache(), zip(
        *EDGE_CASE_DOCS
    )
    expected = Counter(zip(ids, reference_token_counts(vocabulary, texts)))
    assert count_rows_by(counts_df, "doc_id", "n_tokens") == expected
    assert_preserves_rows(counts_df, "n_tokens")
    assert count_tokens(no_documents, vocabulary).count() == 0


def test_token_counts_job_matches_reference(spark, sample_dir, vocabulary):
    ids, texts = zip(
        *(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )
    expected = Counter(zip(ids, reference_token_counts(vocabulary, texts)))
    assert (
        count_rows_by(token_counts(spark, sample_dir), "doc_id", "n_tokens") == expected
    )
