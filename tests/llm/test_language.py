"""Tests for the language classifier's gradients and its accuracy on held-out text."""

import numpy as np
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
from wickline.llm.byte_cnn import ByteCnn
from wickline.llm.jobs import predicted_languages
from wickline.llm.language import (
    LanguageTrainingConfig,
    identify_languages,
    filter_identified_languages,
    train_language_model,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "open": "ba de fi go hu ka le mi no pu ra se",
    "shut": "ab ed if og uh ak el im on up ar es",
    "east": "на по ли ст ко ра",
}


def make_labelled_docs(spark, partitions: int = 2):
    rows = [
        {"lang": lang, "text": random_text(seed, 150, syllables)}
        for lang, syllables in SYLLABLES.items()
        for seed in range(60 if lang == "open" else 6)
    ]
    edge_cases = [
        {"lang": None, "text": "no label"},
        {"lang": "mute"},
        {"lang": "und", "text": "abc"},
    ]
    edge_cases += [{"lang": "digits", "text": "123"}, {"lang": "blank", "text": ""}]
    docs = make_df(spark, rows + rows[:9] + edge_cases, "lang string, text string")
    return docs.repartition(partitions)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_docs(spark))


def test_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    network = ByteCnn(classes=3, widths=(1, 3), filters=4)
    windows = random.integers(0, 256, (5, 9), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss() -> float:
        return -np.log(network.predict(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        param[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.05
        )
        param[max_index] -= 1e-3


def test_classifies_unseen_documents_using_full_text(spark, model):
    texts = [random_text(99, 30, syllables) for syllables in SYLLABLES.values()]
    mostly_east = f"{random_text(98, 2000)} {random_text(97, 9000, SYLLABLES['east'])}"
    predictions_df = identify_languages(
        documents(spark, enumerate([*texts, mostly_east])), model
    )
    assert model.languages == ("east", "open", "shut")
    assert collect_sorted_values(predictions_df, "doc_id", "lang_pred") == list(
        enumerate([*SYLLABLES, "east"])
    )
    assert [
        score > 0.95
        for _, score in collect_sorted_values(predictions_df, "doc_id", "score")
    ] == [1, 1, 1, 0]


def test_training_is_independent_of_partitioning_and_rejects_too_many_labels(
    spark, model
):
    retrained = train_language_model(make_labelled_docs(spark, partitions=7))
    assert all(
        map(np.array_equal, model.network.parameters, retrained.network.parameters)
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            make_labelled_docs(spark), LanguageTrainingConfig(max_languages=2)
        )


def test_only_texts_without_letters_are_undetermined(
    spark, awkward, no_documents, model
):
    predictions_df = identify_languages(awkward, model).cache()
    assert_preserves_rows(predictions_df, "lang_pred", "score")
    undetermined = count_rows_by(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert set(undetermined) == {(2, 0), (3, 0), (4, 0), (None, 0)}
    assert all(
        0 <= score <= 1 for score in collect_sorted_values(predictions_df, "score")
    )

    docs = documents(spark, enumerate(["12 € 🙂", "東", random_text(1, 9), None]))
    identified_df = filter_identified_languages(docs, model, min_score=0)
    assert (
        collect_sorted_values(identified_df, "doc_id") == [1, 2]
        and identified_df.dtypes == docs.dtypes
    )
    assert filter_identified_languages(no_documents, model).count() == 0


def test_model_without_labels_predicts_undetermined_and_keeps_all_rows(awkward):
    model = train_language_model(awkward.withColumn("lang", F.lit(None)))
    assert set(
        count_rows_by(identify_languages(awkward, model), "lang_pred", "score")
    ) == {("und", 0)}
    assert filter_identified_languages(awkward, model).count() == awkward.count()


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = collect_rows(predicted_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(labels)
        and len(is_correct) > 200
        and np.mean(is_correct) >= 0.98
    )
