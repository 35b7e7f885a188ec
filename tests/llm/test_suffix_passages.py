"""Test repeated-passage detection against brute-force word n-gram counts. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from rolescout.llm import queries, suffix_dedup
from rolescout.llm.suffix_passages import find_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    replace_random_words,
    random_words,
    random_text,
    windows,
    words_of,
)


def assert_matches_reference(
    spark, texts: list[str | None], width: int, batches: int
) -> None:
    passages_by_doc = [windows(words_of(text), width) for text in texts]
    counts = Counter(passage for passages in passages_by_doc for passage in passages)
    expected = []
    for doc_id, passages in enumerate(passages_by_doc):
        covered = {
            pos
            for start, passage in enumerate(passages)
            if counts[passage] > 1
            for pos in range(start, start + width)
        }
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(passages) + width), covered.__contains__
            )
            if is_duplicate
        ]
        if spans:
            expected.append((doc_id, [(span[0], span[-1] + 1) for span in spans]))
    assert (
        sorted(
            find_repeated_passages(make_corpus(spark, texts), width, batches).collect()
        )
        == expected
        != []
    )


def test_job_counts_passages_below_removal_threshold(spark, tmp_path):
    short = " ".join(f"s{n}" for n in range(51))
    long = " ".join(f"lengthy{n:02}" for n in range(60))
    texts = [
        f"a {short} b",
        f"c {short} d",
        f"<{long}>",
        f"({long})",
        random_text("clean", 200),
        None,
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.suffix_array_dedup(spark, str(tmp_path))

    expected_texts = [texts[0], texts[1], "<>", "()", texts[4], ""]
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_passage_words",
    ]
    rows = collect_by_doc_id(result_df)
    assert [row.n_passage_words for row in rows] == [51, 51, 60, 60, 0, 0]
    assert [row.n_removed for row in rows] == [0, 0, len(long), len(long), 0, 0]
    assert [row.kept_sha256 for row in rows] == [
        hashlib.sha256(text.encode()).hexdigest() for text in expected_texts
    ]


def test_boundaries_match_lengths_normalization_and_intra_document_duplicates(spark):
    full_words = random_words("split", 80)
    gap_words = random_words("gap", 121)
    texts = [
        *(
            f"{delimiter} {random_text(size, size)} {delimiter}"
            for size in (49, 50, 51)
            for delimiter in "xy"
        ),
        *(" ".join(words) for words in (full_words[:40], full_words[40:], full_words)),
        *(" ".join([*gap_words[:60], middle, *gap_words[61:]]) for middle in "xy"),
        random_text("wrapped", 55),
        ",\n".join(random_words("wrapped", 55)).upper(),
        f"{random_text('twice', 52)} {random_text(1, 9)} {random_text('twice', 52)}",
        f"{random_text('long', 25_000)} {random_text('twice', 50)} {random_text(2, 99)}",
        "v " * 50,
        "w " * 51,
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_reference(spark, texts, 50, batches=2)


def test_passages_exclude_adjacent_unique_words(spark):
    texts = [
        f"before{n} {random_text(size, size)} after{n}"
        for size in (49, 50)
        for n in range(200)
    ]
    assert_matches_reference(spark, texts, 50, batches=1)


def test_frequent_and_periodic_passages(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_PIECES_PER_CORE", 3)
    rng = random.Random(5)
    fragments = ["a " * 17, "a b " * 9, f"{random_text(1, 6)} ", "q "]
    texts = [
        *(
            f"{random_text(n, 40)} {random_text('passage', 40 + n)} {random_text(-n - 1, 30)}"
            for n in range(25)
        ),
        *(
            " ".join(replace_random_words(random_words("copied", 200), n, n % 4))
            for n in range(25)
        ),
        *("".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(40)),
    ]
    assert_matches_reference(spark, texts, 50, batches=1)


def test_empty_input_and_invalid_passage_length(spark):
    assert find_repeated_passages(make_corpus(spark, [])).collect() == []
    assert find_repeated_passages(make_corpus(spark, [None, "", "!!!"])).collect() == []
    with pytest.raises(ValueError, match="at least 7 words"):
        find_repeated_passages(make_corpus(spark, []), 6)
