"""Test fingerprint similarity estimates against exact generalised Jaccard similarity."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rolescout.llm import fingerprints
from rolescout.llm.fingerprints import (
    SAMPLES,
    fingerprint_to_hex,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    random_words,
    random_text,
    words_of,
)
from tests.support import executed_plan


def test_sample_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng = random.Random(2)
    vocabulary = random_words("vocabulary", 60)
    weights = [1 / rank for rank in range(1, 61)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=k)) for k in (40, 300, 400, 900)
    ]
    texts += [
        "x",
        "x x",
        "x " * 7,
        "x " * 9 + "y " * 3,
        "x y y y y",
        random_text(1, 100),
        random_text(1, 150),
        random_text(2, 50),
    ]
    sample_sets = [
        set(row.fingerprint)
        for row in collect_by_doc_id(
            fingerprint_documents(make_corpus(spark, texts), 2000)
        )
    ]
    bags = [Counter(words_of(text)) for text in texts]
    for left_samples, left_bag in zip(sample_sets, bags, strict=True):
        for right_samples, right_bag in zip(sample_sets, bags, strict=True):
            similarity = (left_bag & right_bag).total() / (left_bag | right_bag).total()
            standard_error = (similarity * (1 - similarity) / 2000) ** 0.5
            assert len(left_samples & right_samples) / 2000 == pytest.approx(
                similarity, abs=4 * standard_error
            )


def test_term_pruning_does_not_change_fingerprints(spark, monkeypatch):
    docs = make_corpus(
        spark, [random_text(i, 400 * i) + " the end" * i**2 for i in range(1, 25)]
    )
    pruned = collect_by_doc_id(fingerprint_documents(docs))
    monkeypatch.setattr(fingerprints, "_HOPELESS", 1e30)
    assert collect_by_doc_id(fingerprint_documents(docs)) == pruned


def test_fingerprints_are_equal_iff_bags_of_words_are_equal(spark):
    texts = [
        "b a, B",
        "A b b!",
        random_text("long", 50_000),
        random_text("long", 25_000),
        *EDGE_CASE_TEXTS,
    ]
    fingerprint_col = col("fingerprint")
    result = fingerprint_documents(make_corpus(spark, texts)).select(
        "*",
        fingerprint_to_hex(fingerprint_col).alias("hex"),
        fingerprint_similarity(fingerprint_col, fingerprint_col),
    )
    rows = collect_by_doc_id(result)
    bags = [sorted(words_of(text)) for text in texts]
    assert {(len(row.fingerprint), row[-1]) for row in rows} == {(SAMPLES, 1)}
    assert [[a.hex == b.hex for a in rows] for b in rows] == [
        [a == b for a in bags] for b in bags
    ]
    assert not re.search("Python|Arrow|Pandas", executed_plan(result))


def test_empty_corpus(spark):
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []
