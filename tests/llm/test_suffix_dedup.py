"""Test suffix-array deduplication against brute-force substring counts."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from rolescout.llm import suffix_dedup
from rolescout.llm.corpus import select_document_texts
from rolescout.llm.suffix_dedup import remove_repeated_bytes
from rolescout.llm.suffix_index import SuffixIndex, sample_suffixes
from rolescout.llm.workspace import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    replace_random_words,
    random_words,
    random_text,
)


def assert_matches_reference(
    spark, texts: list[str | None], width: int, batches: int
) -> None:
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[pos : pos + width]
        for content in contents
        for pos in range(len(content) - width + 1)
    )
    for row, content in zip(
        collect_by_doc_id(
            remove_repeated_bytes(make_corpus(spark, texts), width, batches)
        ),
        contents,
        strict=True,
    ):
        covered = [False] * len(content)
        for pos in range(len(content) - width + 1):
            if counts[content[pos : pos + width]] > 1:
                covered[pos : pos + width] = [True] * width
        spans = [
            list(span)
            for is_duplicate, span in groupby(range(len(content)), covered.__getitem__)
            if is_duplicate
        ]
        assert (row.n_bytes, row.removed) == (
            len(content),
            [(span[0], span[-1] + 1) for span in spans],
        )
        assert row.kept == bytes(
            byte
            for byte, is_duplicate in zip(content, covered, strict=True)
            if not is_duplicate
        )


def test_boundaries_match_lengths_and_intra_document_duplicates(spark):
    def make_ascii_text(seed: str, size: int) -> str:
        return random_text(seed, size).replace("é", "z")[:size]

    full_text = make_ascii_text("split", 600)
    texts = [
        *(
            f"{delimiter}{make_ascii_text(str(size), size)}{delimiter}"
            for size in (399, 400, 401)
            for delimiter in "<>"
        ),
        full_text[:300],
        full_text[300:],
        full_text,
        f"é{make_ascii_text('mid-character', 399)}é",
        f"!{make_ascii_text('mid-character', 399)}è",
        f"{make_ascii_text('twice', 450)}|{random_text(1, 50)}/{make_ascii_text('twice', 450)}",
        "x" * 400,
        "y" * 401,
        ("c" * 100 + "d") * 12 + random_text(2, 30),
        f"{random_text('long', 25_000)}{make_ascii_text('twice', 420)}{random_text(3, 99)}",
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_reference(spark, texts, 400, batches=3)


def test_splitting_skewed_cores_preserves_result(spark, monkeypatch, configure):
    monkeypatch.setattr(suffix_dedup, "MAX_PIECES_PER_CORE", 3)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = [
        *(
            f"{random_text(n, 40)} {random_text('passage', 50 + n)} {random_text(-n - 1, 30)}"
            for n in range(25)
        ),
        *(
            " ".join(replace_random_words(random_words("copied", 200), n, n % 4))
            for n in range(25)
        ),
    ]
    assert_matches_reference(spark, texts, 400, batches=1)


def test_highly_repetitive_texts(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_PIECES_PER_CORE", 6)
    rng = random.Random(5)
    fragments = ["a" * 17, "ab" * 9, "\x00" * 11, random_text(1, 6), "é", "q"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(80)]
    assert_matches_reference(spark, texts, 90, batches=2)


def test_index_merges_levels_and_matches_across_batches(spark):
    docs = select_document_texts(
        make_corpus(spark, [random_text(seed, 20_000) for seed in (1, 2, 3, 1)])
    )
    with Workspace(spark) as workspace:
        suffixes = workspace.table(
            sample_suffixes(docs.withColumn("text", col("text").cast("binary")), 400)
        )
        index, history = SuffixIndex(workspace), []
        for doc_id in range(4):
            matched = index.add(suffixes.filter(col("doc_id") == doc_id))
            history.append(
                (
                    len(index.levels),
                    {row.doc_id for row in index.starting_with(matched).collect()},
                )
            )
        assert history == [(1, set()), (1, set()), (2, set()), (1, {0, 3})]
        assert index.levels[0].size == suffixes.count()


def test_empty_corpus_and_invalid_match_length(spark):
    assert remove_repeated_bytes(make_corpus(spark, []), batches=2).collect() == []
    with pytest.raises(ValueError, match="at least 32"):
        remove_repeated_bytes(make_corpus(spark, []), 31)
