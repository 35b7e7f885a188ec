"""Test paragraph and passage deduplication against a set-based reference implementation."""

from itertools import combinations

from rolescout.llm import hashing, tiles
from rolescout.llm.spans import remove_spans
from rolescout.llm.substring_dedup import DedupConfig, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    replace_random_words,
    jaccard,
    random_words,
    reference_connected_components,
    random_text,
    windows,
    words_of,
)


def expected_deduplicated_words(texts: list[str | None]) -> list[list[str]]:
    lines_by_doc = [list(map(words_of, (text or "").split("\n"))) for text in texts]
    shingles = {
        (doc_id, line_no): set(windows(line, 5))
        for doc_id, lines in enumerate(lines_by_doc)
        for line_no, line in enumerate(lines)
        if len(line) >= 50
    }
    roots = reference_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if jaccard(*map(shingles.get, pair)) >= 0.8
        ),
    )

    seen, deduplicated = set(), []
    for doc_id, lines in enumerate(lines_by_doc):
        word_origins = [
            (word, roots.get((doc_id, line_no), [doc_id])[0])
            for line_no, line in enumerate(lines)
            for word in line
        ]
        passages = windows([word for word, _ in word_origins], 50)
        covered = {
            pos + offset
            for pos, passage in enumerate(passages)
            if passage in seen
            for offset in range(50)
        }
        deduplicated.append(
            [
                word
                for pos, (word, origin_id) in enumerate(word_origins)
                if origin_id == doc_id and pos not in covered
            ]
        )
        seen.update(passages)
    return deduplicated


def test_deduplication_matches_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 8000)
    common_words = random_words("popular", 70)
    sliding_words = random_words("drift", 200)
    texts = [
        *(
            f"{random_text(n, 20)}\n{' '.join(replace_random_words(common_words, n, n % 3))}\nA short footer."
            for n in range(45)
        ),
        *(
            " ".join(replace_random_words(sliding_words[start : start + 90], start, 1))
            for start in range(0, 20, 2)
        ),
        *(
            f"{random_text(-n, 7 * n)} {random_text('pasted', 46 + n)} {random_text(n + 0.5, 80)}"
            for n in range(1, 12)
        ),
        "\n".join(random_words("pasted", 70)).upper(),
        f"{random_text('long', 30_000)} {random_text('pasted', 60)} {random_text('end', 9)}",
        "\n".join([random_text("chorus", 60)] * 3),
        "ab " * 70,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_doc_id(remove_repeats(make_corpus(spark, texts)))
    assert [
        words_of(row.document.text) for row in actual
    ] == expected_deduplicated_words(texts)
    for row, text in zip(actual, texts, strict=True):
        assert row.document.text == (
            remove_spans(text, row.removed) if row.removed else text
        )
        assert bool(row.removed) == (words_of(row.document.text) != words_of(text))
        assert row.document.removed == {"removed": row.doc_id}


def test_span_removal_cleans_up_punctuation_and_whitespace(spark):
    words = random_words("original", 90)
    passage = " ".join(words[:50])
    near_duplicate = " ".join([*words[:45], "other", *words[46:]])
    quotes = [f"Before, {passage}! After", f"Top\n({passage})\nBottom", passage]
    texts = [" ".join(words), f"Top\n{near_duplicate}.\nBottom", *quotes]
    actual = [
        row.document.text
        for row in collect_by_doc_id(remove_repeats(make_corpus(spark, texts)))
    ]
    assert actual == [texts[0], "Top\nBottom", "Before, After", "Top\nBottom", ""]


def test_lsh_bands_meet_target_recall():
    bands, rows_per_band = DedupConfig().bands()
    assert bands * rows_per_band <= 128
    assert (
        hashing.collision_probability(0.8, rows_per_band, bands)
        >= 0.999
        > hashing.collision_probability(0.8, rows_per_band, bands - 1)
    )
    assert DedupConfig(threshold=0.95).bands()[1] > rows_per_band


def test_empty_corpus(spark):
    assert remove_repeats(make_corpus(spark, [])).collect() == []
