"""Test the Kneser-Ney tables against the recursive definition, and the classifier on held-out data."""

import math
import random
import re
from collections import Counter

import pytest

from rolescout.llm import corpus as corpus_module
from rolescout.llm import kneser_ney
from rolescout.llm.toxicity import fit_toxicity
from rolescout.llm.workspace import Workspace, persist_table
from rolescout.operators.bounded import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    random_words,
    count_shuffled_rows,
)
from tests.support import collect_sorted_tuples

VOCABULARY = random_words("everyday", 300)


def prefix_ngrams(term: str) -> list[str]:
    return [f" {term} "[:end] for end in range(2, len(term) + 3)]


def probability(ngram: str, counts: Counter, backoff_prob: float) -> float:
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1] and count
    ]
    return (
        (max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * backoff_prob)
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def test_log_ratios_match_recursive_smoothing(spark):
    rng = random.Random(1)
    terms = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(120)} | {
        "zzz"
    }
    rows = [
        (term, *(rng.choice([0, 0, 1, 5]) * (term != "zzz") for _ in range(2)))
        for term in sorted(terms)
    ]
    class_counts = [
        Counter(
            ngram for row in rows for ngram in prefix_ngrams(row[0]) * row[class_col]
        )
        for class_col in (1, 2)
    ]
    pooled_counts = {4: class_counts[0] + class_counts[1]}
    for order in (3, 2, 1):
        pooled_counts[order] = Counter(
            ngram[-order:] for ngram in pooled_counts[order + 1]
        )

    def log_ratio(ngram: str) -> float:
        backoff_prob = 1 / 256
        for order in (1, 2, 3):
            backoff_prob = probability(
                ngram[-order:], pooled_counts[order], backoff_prob
            )
        return math.log(
            probability(ngram, class_counts[0], backoff_prob)
            / probability(ngram, class_counts[1], backoff_prob)
        )

    with Workspace(spark) as workspace:
        counts = local_table(spark, rows, "term string, a long, b long")
        actual = dict(
            collect_sorted_tuples(
                kneser_ney.compute_log_ratios(counts, "a", "b", workspace)
            )
        )
    for term in terms:
        assert actual.get(term, 0) == pytest.approx(
            sum(map(log_ratio, prefix_ngrams(term))), abs=1e-5
        )


def test_detects_unseen_variants_of_toxic_terms(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(700):
        words = rng.choices(VOCABULARY, k=rng.randint(40, 200))
        # The synthetic toxic terms share one stem, with different suffixes in training and held-out texts.
        suffixes = rng.choices(
            "abcd" if doc_id < 500 else "efgh", k=len(words) // 30 * (doc_id % 5 == 0)
        )
        texts.append(" ".join(words + [f"Zorgul{suffix}!" for suffix in suffixes]))
    texts += [texts[505], " ".join(rng.choices(VOCABULARY, k=40_000)), *EDGE_CASE_TEXTS]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    labels += [(0, 1), (501, None), (502, 7), (None, 1), (10**6, 1), (702, 0)]

    docs = make_corpus(spark, texts)
    rows = collect_by_doc_id(
        fit_toxicity(docs, local_table(spark, labels, "doc_id long, toxic int")).score(
            docs
        )
    )
    assert [row.doc_id for row in rows if row.score >= 0.5] == list(range(0, 701, 5))
    assert rows[700].score == rows[505].score
    assert rows[702][1:] == rows[703][1:] == (0, pytest.approx(0, abs=0.05))


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS], ids=["no documents", "no labels"]
)
def test_predicts_non_toxic_without_training_examples(spark, texts):
    docs = make_corpus(spark, texts)
    rows = collect_by_doc_id(
        fit_toxicity(docs, local_table(spark, [], "doc_id long, toxic int")).score(docs)
    )
    assert [0 < row.score < 0.5 for row in rows] == [True] * len(texts)


def test_character_ngram_vocabulary_is_not_broadcast(spark, capsys):
    rows = [(f"term{i}", i % 2, i % 3) for i in range(20)]
    with Workspace(spark) as workspace:
        counts = workspace.table(
            local_table(spark, rows, "term string, toxic long, ordinary long")
        )
        kneser_ney.compute_log_ratios(counts, "toxic", "ordinary", workspace).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["SortMergeJoin"]


def test_shuffles_terms_rather_than_characters(spark, written_plans):
    rows = [
        (f"{i % 50:04}{word * 5}", i % 2, i % 3) for i, word in enumerate(VOCABULARY)
    ]
    with Workspace(spark) as workspace:
        persist_table(
            kneser_ney.compute_log_ratios(
                local_table(spark, rows, "term string, a long, b long"),
                "a",
                "b",
                workspace,
            )
        )
    assert 0 < count_shuffled_rows(written_plans) < sum(len(term) for term, *_ in rows)


@pytest.mark.parametrize(
    ("module", "setting", "value"),
    [
        (kneser_ney, "MIN_STEM_LENGTH", 99),
        (kneser_ney, "TERMS_PER_TASK", 1),
        (corpus_module, "MAX_BROADCAST_ROWS", 0),
    ],
    ids=["no tails", "no shared stems", "no broadcast"],
)
def test_edge_case_log_ratios_are_independent_of_partitioning(
    spark, monkeypatch, configure, module, setting, value
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    terms = ["", "a", "abc", "abc d", "abcd", "abcde", "日本語のテキスト", "𐐨𐐩𐐪𐐫𐐬𐐭"]
    terms += ["x" * 40, "user", *(f"user{i}" for i in range(30))]
    rows = [(term, i, i % 3, i % 4) for i, term in enumerate([*terms, None])]
    counts = local_table(spark, rows, "term string, frequency long, a long, b long")
    with Workspace(spark) as workspace:
        baseline = collect_sorted_tuples(
            kneser_ney.compute_log_ratios(counts, "a", "b", workspace)
        )
        monkeypatch.setattr(module, setting, value)
        assert (
            collect_sorted_tuples(
                kneser_ney.compute_log_ratios(counts, "a", "b", workspace)
            )
            == baseline
        )
    assert {row[:2] for row in baseline} == {row[:2] for row in rows[:-1]}


def test_skewed_prefixes_are_split_across_tasks(spark):
    rows = [
        (f"{prefix}{i:03}",)
        for prefix, size in (("user", 30), ("page", 20))
        for i in range(size)
    ]
    with Workspace(spark) as workspace:
        stem_counts = (
            kneser_ney._with_stems(
                local_table(spark, rows, "term string"), 20, workspace
            )
            .groupBy("stem")
            .count()
        )
        assert collect_sorted_tuples(stem_counts) == [
            (" page", 20),
            (" user00", 10),
            (" user01", 10),
            (" user02", 10),
        ]
