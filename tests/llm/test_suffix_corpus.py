"""Test incremental corpus deduplication against brute-force substring counts."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from rolescout.errors import InvalidInputError
from rolescout.llm import suffix_corpus
from rolescout.llm.suffix_corpus import IncrementalCorpus
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text

WIDTH = 100
DELIVERIES = [
    [
        random_text("old", 2000),
        f"{random_text('twice', 30)} | {random_text('twice', 30)}",
        *EDGE_CASE_TEXTS,
    ],
    [f"{random_text(1, 20)} {random_text('old', 40)}", random_text("later", 200)],
    [
        f"{random_text('later', 50)} {random_text(2, 150)}",
        random_text("old", 70),
        random_text("twice", 25),
    ],
]
TEXTS = [text for delivery in DELIVERIES for text in delivery]


def expected_kept_bytes(texts: list[str | None]) -> dict[int, bytes]:
    contents = [(text or "").encode() for text in texts]
    kept_bytes = {}
    counts = Counter(
        content[pos : pos + WIDTH]
        for content in contents
        for pos in range(len(content) - WIDTH + 1)
    )
    for doc_id, content in enumerate(contents):
        duplicate_starts = (
            pos for pos in range(len(content)) if counts[content[pos : pos + WIDTH]] > 1
        )
        covered = {pos + offset for pos in duplicate_starts for offset in range(WIDTH)}
        kept_bytes[doc_id] = bytes(
            byte for pos, byte in enumerate(content) if pos not in covered
        )
    return kept_bytes


def collect_kept_bytes(df) -> list[tuple[int, bytes]]:
    return sorted((row.doc_id, bytes(row.kept)) for row in df.collect())


def test_deduplicates_against_earlier_deliveries_across_runs(spark, tmp_path):
    docs, end = make_corpus(spark, TEXTS), 0
    for delivery in DELIVERIES:
        start, end = end, end + len(delivery)
        # Each delivery also resends all previously ingested documents.
        added_df = IncrementalCorpus(spark, str(tmp_path), WIDTH).add(
            docs.filter(col("doc_id") < end)
        )
        assert (
            collect_kept_bytes(added_df)
            == list(expected_kept_bytes(TEXTS[:end]).items())[start:]
        )
    assert collect_kept_bytes(
        IncrementalCorpus(spark, str(tmp_path), WIDTH).deduplicated()
    ) == list(expected_kept_bytes(TEXTS).items())
    with pytest.raises(InvalidInputError, match="100 bytes"):
        IncrementalCorpus(spark, str(tmp_path)).add(docs)


def test_failed_run_and_empty_delivery_add_no_documents(spark, tmp_path, monkeypatch):
    def simulate_failure(*_):
        raise OSError("cluster lost")

    corpus = IncrementalCorpus(spark, str(tmp_path), WIDTH)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cluster lost"):
        patch.setattr(suffix_corpus, "index_texts", simulate_failure)
        corpus.add(make_corpus(spark, TEXTS))
    assert (
        corpus.add(make_corpus(spark, [])).collect()
        == corpus.deduplicated().collect()
        == []
    )
