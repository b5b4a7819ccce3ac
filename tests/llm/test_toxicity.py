"""Tests for text normalization, toxicity scoring and lexicon training, using synthetic insults."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_preserves_rows,
    documents,
    random_text,
    read_table_rows,
    count_rows_by,
)
from tests.support import make_df, collect_rows, collect_sorted_values
from wickline.llm.jobs import toxicity_scores
from wickline.llm.lexicon_learning import LexiconTrainingConfig, learn_lexicon
from wickline.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    drop_toxic,
    fold,
    score_toxicity,
)

LEXICON = Lexicon(
    {"dolt": 1.0, "nitwit*": 1.0, "toad": 0.5, "toad face": 2.0},
    exceptions=["garden toad"],
)


def make_labels_df(spark, pairs):
    rows = (
        {"doc_id": doc_id, "toxic": toxic, "text": "theirs"} for doc_id, toxic in pairs
    )
    return make_df(spark, rows, "doc_id long, toxic int, text string")


@pytest.mark.parametrize(
    "text, words",
    [
        ("D0LT, n1tw17 t@ad $ot", "dolt nitwit taad sot"),
        ("dоlt ΤΟΑD ｄｏｌｔ 𝐝𝐨𝐥𝐭", "dolt toad dolt dolt"),
        ("do\u200bl\u00adt d\u0336o\u0336l\u0336t", "dolt dolt"),
        ("dolt$$$ DOLT!! **dolt**", "dolt dolt dolt"),
        ("7040 $5 año", "7040 5 año"),
    ],
)
def test_fold_normalizes_obfuscation_and_preserves_numbers_and_accents(text, words):
    assert fold(text) == words.split()


def test_lexicon_matches_whole_words_stems_and_phrases_outside_exceptions():
    expected_weights = {
        "dolt dolt": 2,
        "doltish toadstool unnitwit": 0,
        "Nitwits, N1TWITTED": 2,
        "toad\nface": 2,
        "a garden toad, you toad": 0.5,
        "garden toad face": 2,
    }
    assert LEXICON.measure(pa.array(expected_weights))[0].tolist() == list(
        expected_weights.values()
    )


def test_score_decreases_with_document_length_and_counts_trailing_matches(spark):
    filler = random_text(1, 5000)
    texts = ["you dolt", f"{filler} dolt", filler, f"{filler}{' dolt' * 100}"]
    docs_df = documents(spark, enumerate(texts))
    scores = dict(
        collect_sorted_values(score_toxicity(docs_df, LEXICON), "doc_id", "score")
    )
    assert scores[0] > scores[3] > TOXICITY_THRESHOLD > scores[1] > scores[2] > 0
    filtered_df = drop_toxic(docs_df, LEXICON)
    assert (
        collect_sorted_values(filtered_df, "doc_id") == [1, 2]
        and filtered_df.dtypes == docs_df.dtypes
    )


@pytest.mark.parametrize("lexicon", [LEXICON, Lexicon({})])
def test_edge_case_rows_get_minimum_score(awkward, no_documents, lexicon):
    scored_df = score_toxicity(awkward, lexicon).cache()
    assert_preserves_rows(scored_df, "score", "n_hits")
    ((score, hits),) = count_rows_by(scored_df, "score", "n_hits")
    assert 0 < score < 0.05 and hits == 0
    assert drop_toxic(no_documents, lexicon).count() == 0


def test_learns_words_stems_and_exceptions_from_bounded_sample(spark):
    rng = Random(1)
    rows = [(None, "dolt"), (900, None)]
    labels = [(None, 1), (900, 0), (1, None)]
    for doc_id in range(600):
        is_toxic = doc_id % 5 == 0
        words = random_text(doc_id, 80).split()
        insults = ["dolt", "toad", f"nitwit{random_text(doc_id, 1)}"]
        benign_phrases = ["garden toad"] * (doc_id % 9 == 1)
        for term in rng.choices(insults, k=2) if is_toxic else benign_phrases:
            words.insert(rng.randrange(80), term)
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    for doc_id in range(600, 640):
        rows.append((doc_id, f"bystander dolt {random_text(600, 300)} dolt {doc_id}"))
        labels.append((doc_id, 1))
    docs_df = documents(spark, rows + rows[:50])
    config = LexiconTrainingConfig(max_documents=400)
    lexicon = learn_lexicon(
        docs_df, make_labels_df(spark, labels + labels[:50]), config
    )
    assert (
        set(lexicon.terms) == {"dolt", "toad", "nitwit*"}
        and "garden toad" in lexicon.exceptions
    )

    expected_by_suffix = {
        "nitwitting d0lt": True,
        "toad toad": True,
        "garden toad garden toad": False,
    }
    scores, _ = lexicon.score(
        pa.array([f"{random_text(999, 80)} {suffix}" for suffix in expected_by_suffix])
    )
    assert (scores >= TOXICITY_THRESHOLD).tolist() == list(expected_by_suffix.values())


def test_training_without_both_classes_returns_empty_lexicon(
    spark, awkward, no_documents
):
    for docs_df, label in [
        (no_documents, 1),
        (awkward, 0),
        (awkward, 1),
        (awkward, None),
    ]:
        labels_df = awkward.select("doc_id", F.lit(label).cast("int").alias("toxic"))
        assert learn_lexicon(docs_df, labels_df) == Lexicon({})


def test_toxicity_job_has_high_precision_and_recall_on_held_out_documents(
    spark, large_dir
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    held_out = collect_rows(toxicity_scores(spark, large_dir).filter("held_out"))
    outcomes = [(labels.get(row["doc_id"]), row["predicted"]) for row in held_out]
    tp, fn, fp = (outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp > 100 and tp / (tp + fn) >= 0.95 and tp / (tp + fp) >= 0.95
