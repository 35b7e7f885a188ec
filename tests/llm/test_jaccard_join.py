"""Test the LSH forest join against a brute-force pairwise comparison."""

from itertools import combinations

import pytest

from rolescout.llm import tiles
from rolescout.llm.jaccard_join import (
    LSHForestConfig,
    find_similar_pairs,
    find_similarity_classes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    replace_random_words,
    jaccard,
    random_words,
    reference_connected_components,
    windows,
    words_of,
)
from tests.support import collect_sorted_tuples

DRIFTING = random_words("drift", 400)
LONG = random_words("long", 40_000)
TEXTS = [
    *(
        " ".join(replace_random_words(random_words("crowd", 150), seed, seed % 4))
        for seed in range(90)
    ),
    *(" ".join(DRIFTING[start : start + 200]) for start in range(0, 200, 20)),
    " ".join(random_words("edge", 14)),
    " ".join(random_words("edge", 12)),
    " ".join(LONG),
    ",\n".join(replace_random_words(LONG, 1, 300)).upper(),
    *(
        " ".join(random_words(seed, 60) + random_words("footer", 30))
        for seed in range(40)
    ),
    *EDGE_CASE_TEXTS,
]


def shingles(text: str | None) -> set:
    words = words_of(text)
    return set(windows(words, 5)) or {tuple(words) or text or ""}


@pytest.fixture(scope="module")
def links() -> dict[tuple[int, int], float]:
    shingle_sets = list(map(shingles, TEXTS))
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
    )
    return {
        (a, b): similarity
        for a, b in pairs
        if (similarity := jaccard(shingle_sets[a], shingle_sets[b])) >= 0.8
    }


@pytest.mark.parametrize(
    "block_shingles", [tiles.BLOCK_SHINGLES, 9000], ids=["one block", "many blocks"]
)
def test_classes_and_link_counts_are_exact(spark, links, monkeypatch, block_shingles):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", block_shingles)
    classes = reference_connected_components(range(len(TEXTS)), links)
    expected = [
        (doc_id, classes[doc_id], sum(doc_id in pair for pair in links))
        for doc_id in range(len(TEXTS))
    ]
    assert 0.8 in links.values()
    assert (
        collect_by_doc_id(find_similarity_classes(make_corpus(spark, TEXTS)))
        == expected
    )


def test_pairs_link_duplicate_group_representatives(spark, links, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 20_000)
    representatives = reference_connected_components(
        range(len(TEXTS)),
        (pair for pair, similarity in links.items() if similarity == 1),
    )
    expected = [
        (a, b, similarity)
        for (a, b), similarity in links.items()
        if representatives[a] == a and representatives[b] in (a, b)
    ]
    assert (
        collect_sorted_tuples(find_similar_pairs(make_corpus(spark, TEXTS))) == expected
    )


def test_prefix_depth_decreases_until_near_threshold_pairs_are_found(spark):
    texts = [
        " ".join(random_words(seed, size)) for seed in range(60) for size in (104, 85)
    ]
    rows = collect_by_doc_id(
        find_similarity_classes(
            make_corpus(spark, texts),
            LSHForestConfig(trees=12, depth=24, target_recall=0.9999),
        )
    )
    assert [row.class_id for row in rows] == [
        doc_id - doc_id % 2 for doc_id in range(len(texts))
    ]


def test_higher_similarity_allows_longer_prefixes():
    assert [
        LSHForestConfig().sufficient_depth(similarity_counts)
        for similarity_counts in ({0.97: 10**6}, {0.84: 10**6}, {})
    ] == [8, 6, 5]
    with pytest.raises(ValueError, match="target recall"):
        LSHForestConfig(threshold=0.1, trees=4)


def test_empty_corpus(spark):
    assert find_similarity_classes(make_corpus(spark, [])).collect() == []
