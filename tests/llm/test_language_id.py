"""Test language identification using held-out accuracy on three synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from rolescout.llm.language_id import TrainingConfig, fit_languages
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, make_corpus

SYLLABLES = {
    "aa": "ta ke mi no ra su",
    "bb": "ta ke mi on ar us",
    "cc": "та ке ми но ра су",
}


def make_labelled_sentences(
    seed: int, n_sentences: int, n_words: int
) -> tuple[list[str], list[str]]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=n_sentences)
    syllable_lists = [SYLLABLES[language].split() for language in languages]
    return [
        " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n_words))
        for syllables in syllable_lists
    ], languages


@pytest.fixture(scope="module")
def labelled(spark):
    texts, languages = make_labelled_sentences(0, 600, 12)
    return make_corpus(
        spark,
        texts + EDGE_CASE_TEXTS,
        lang=languages + ["aa", *[None] * (len(EDGE_CASE_TEXTS) - 1)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled, TrainingConfig(rows_per_language=150, shards=3))


def test_classifies_unseen_texts_regardless_of_existing_label(spark, model):
    texts, languages = make_labelled_sentences(1, 300, 12)
    rows = collect_by_doc_id(
        model.predict(make_corpus(spark, texts, lang=["cc"] * 300))
    )
    assert [row.lang_pred for row in rows] == languages
    assert 0.9 < np.mean([row.score for row in rows]) < 1


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [
        "take mino " * 500 + "таке мино расу нора сута " * 20_000,
        "12 34",
        "ωμέγα",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_doc_id(model.predict(make_corpus(spark, texts)))
    assert rows[0].lang_pred == "cc"
    for row, text in zip(rows, texts, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row[1:] == ("und", 0)
        )


def test_training_is_partition_invariant_and_l1_penalty_zeroes_weights(labelled, model):
    repartitioned_model = fit_languages(
        labelled.repartition(7), TrainingConfig(rows_per_language=150, shards=3)
    )
    np.testing.assert_allclose(repartitioned_model.weights, model.weights, atol=1e-4)
    sparse_model = fit_languages(
        labelled, TrainingConfig(rows_per_language=150, shards=3, l1=0.5)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    (texts, languages), rng = make_labelled_sentences(2, 4000, 12), random.Random(3)
    noisy_labels = [
        rng.choice(list(SYLLABLES)) if rng.random() < 0.3 else language
        for language in languages
    ]
    docs = make_corpus(spark, texts, lang=noisy_labels)
    rows = collect_by_doc_id(
        fit_languages(
            docs.filter(col("doc_id") < 3000), TrainingConfig(shards=3)
        ).predict(docs)
    )[3000:]
    accuracy = np.mean([row.lang_pred == noisy_labels[row.doc_id] for row in rows])
    assert accuracy == pytest.approx(0.8, abs=0.05)
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.05)


@pytest.mark.parametrize(
    ("language", "expected"), [(None, ("und", 0)), ("aa", ("aa", 1))]
)
def test_training_with_zero_or_one_language(spark, language, expected):
    docs = make_corpus(spark, ["take mino"], lang=[language])
    model = fit_languages(docs)
    assert collect_by_doc_id(model.predict(docs)) == [(0, *expected)]
    assert model.predict(make_corpus(spark, [])).collect() == []
