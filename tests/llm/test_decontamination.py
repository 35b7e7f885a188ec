"""Test the containment search against a brute-force comparison of benchmark items and documents."""

import re

import pytest

from rolescout.llm import corpus as corpus_module
from rolescout.llm.decontamination import find_contamination
from rolescout.operators.bounded import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    random_words,
    count_shuffled_bytes,
    random_text,
    windows,
    words_of,
)
from tests.support import collect_sorted_tuples

ITEM_SIZES = (5, 6, 9, 14, 29, 54, 104, 404)
BENCHMARK_ITEMS = [
    *((size, random_text(f"item{size}", size)) for size in ITEM_SIZES),
    (5, random_text("item5", 5)),
    (6, random_text("same id", 20)),
    (None, random_text("no id", 20)),
    (1, "one"),
    (2, None),
    (3, ""),
]
TEXTS = [
    *(
        f"{random_text((size, padding), padding)} {' '.join(leaked_words)}. {random_text((padding, size), padding)}"
        for size in ITEM_SIZES
        for padding in (0, 40, 3000)
        for words in [random_words(f"item{size}", size)]
        for leaked_words in (
            words,
            words[: 4 + (size - 4) * 4 // 5],
            words[: size // 2],
            replace_random_words(words, 0, 1),
        )
    ),
    random_text("same id", 20).upper() + ",\n" + "; ".join(random_words("no id", 20)),
    f"{random_text('item104', 60)} {random_text('gap', 30_000)} {' '.join(random_words('item104', 104)[56:])}",
    *EDGE_CASE_TEXTS,
]


@pytest.mark.parametrize(
    "broadcast_rows",
    [corpus_module.MAX_BROADCAST_ROWS, 0],
    ids=["broadcast", "shuffled"],
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(corpus_module, "MAX_BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = set()
    for doc_id, doc_shingles in enumerate(
        set(windows(words_of(text), 5)) for text in TEXTS
    ):
        for item_id, text in BENCHMARK_ITEMS:
            if (item_shingles := set(windows(words_of(text), 5))) and (
                containment := len(item_shingles & doc_shingles) / len(item_shingles)
            ) >= 0.8:
                expected.add((doc_id, item_id, containment))
    actual = collect_sorted_tuples(
        find_contamination(
            make_corpus(spark, TEXTS),
            local_table(spark, BENCHMARK_ITEMS, "item_id long, text string"),
        )
    )
    assert {0.8, 1.0} < {containment for *_, containment in expected}
    assert (len(actual), set(actual)) == (len(expected), expected)


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], BENCHMARK_ITEMS), (TEXTS[:3], [])],
    ids=["no documents", "no items"],
)
def test_empty_tables(spark, texts, items):
    assert find_contamination(
        make_corpus(spark, texts),
        local_table(spark, items, "item_id long, text string"),
    ).isEmpty()


def test_shuffles_only_candidate_texts_without_per_item_duplication(
    spark, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = [(item_id, random_text(f"item{item_id}", 8)) for item_id in range(40)]
    texts = [random_text(seed, 2000) for seed in range(40)]
    texts[0] += " " + " ".join(text for _, text in items)
    docs = local_table(spark, enumerate(texts), "doc_id long, text string")
    matches_df = find_contamination(
        docs, local_table(spark, items, "item_id long, text string")
    )
    assert collect_sorted_tuples(matches_df) == [
        (0, item_id, 1.0) for item_id, _ in items
    ]
    assert 0 < count_shuffled_bytes(written_plans) < sum(map(len, texts)) / 4

    # Whole-stage codegen (marked by * in the plan) passes the text between probes without copying it.
    (probe_plan,) = (plan for plan in written_plans if "Expand" in plan)
    assert all(
        "* " in plan_node
        for plan_node in re.search(r".*Expand(?s:.*?)Generate", probe_plan)[
            0
        ].splitlines()
    )


def test_handles_duplicate_ids_null_ids_and_duplicate_texts(spark):
    leaked_text = random_text("leak", 12)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, None),
        (2, leaked_text),
        (None, leaked_text),
        (3, None),
        (4, ""),
        (5, leaked_text),
        (5, "日本"),
    ]
    items = local_table(
        spark,
        [(7, leaked_text), (7, leaked_text), (None, leaked_text), (8, None)],
        "item_id long, text string",
    )
    actual = collect_sorted_tuples(
        find_contamination(local_table(spark, rows, "doc_id long, text string"), items)
    )
    assert (len(actual), set(actual)) == (
        4,
        {(doc_id, item_id, 1.0) for doc_id in (1, 2) for item_id in (7, None)},
    )
