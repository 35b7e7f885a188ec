"""Test the helpers shared by the corpus operators."""

import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from rolescout.errors import InvalidInputError
from rolescout.llm import hashing
from rolescout.llm.components import connected_components
from rolescout.llm.corpus import select_document_texts
from rolescout.llm.spans import merge_spans, remove_spans
from rolescout.llm.workspace import Workspace, persist_table
from rolescout.operators.bounded import local_table
from tests.llm.support import make_corpus, reference_connected_components
from tests.support import collect_sorted_tuples


def test_select_document_texts_deduplicates_ids_and_fills_null_text(spark):
    assert collect_sorted_tuples(
        select_document_texts(make_corpus(spark, ["a", None, "b"]))
    ) == [(0, "a"), (1, ""), (2, "b")]
    with pytest.raises(InvalidInputError, match="lang"):
        select_document_texts(make_corpus(spark, ["a"]), "lang")


def test_workspace_uses_checkpoint_dir_and_cleans_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Workspace(spark) as workspace:
        result = persist_table(workspace.table(spark.range(3)))
        assert list(checkpoint_dir.glob("work-*"))
    assert not list(checkpoint_dir.glob("work-*"))
    assert result.count() == 3
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_persist_table_avoids_broadcast_join_for_large_size_estimate(
    spark, monkeypatch, capsys
):
    joined = spark.range(200_000).join(spark.range(100_000), "id")
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        joined.select("id").explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert persist_table(joined).count() == 100_000
    assert "SortMergeJoin" in capsys.readouterr().out
    joined.select("id").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_connected_components_handles_path_star_and_self_loops(spark):
    path_nodes = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark) as workspace:
        actual = collect_sorted_tuples(
            connected_components(
                local_table(spark, edges * 2, "a long, b long"), workspace
            )
        )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4))
def test_each_window_has_one_minimizer_at_same_offset_in_equal_windows(texts):
    symbols = np.array(sum(texts, []), np.uint8)
    boundaries = np.cumsum([0, *map(len, texts)])
    minimizers = hashing.minimizers(hashing.SpanHasher(symbols), boundaries, 2, 6)
    offset_by_window = {}
    starts = []
    for _, position, first, last in zip(*minimizers, strict=True):
        for start in range(first, last + 1):
            assert (
                offset_by_window.setdefault(
                    bytes(symbols[start : start + 6]), position - start
                )
                == position - start
            )
            starts.append(start)
    assert starts == [
        start
        for text_start, text_end in zip(boundaries, boundaries[1:], strict=False)
        for start in range(text_start, text_end - 5)
    ]


def test_minhash_collision_rate_matches_recall_formula():
    rng, shingle_sets = np.random.default_rng(0), []
    for values in rng.integers(0, 2**63, (3000, 50), np.uint64):
        shingle_sets += [values[:45], values[5:]]
    signatures = hashing.min_hashes(shingle_sets, 64)
    collisions = signatures[::2] == signatures[1::2]
    assert collisions.mean() == pytest.approx(0.8, abs=0.005)
    assert collisions.reshape(-1, 8, 8).all(2).any(1).mean() == pytest.approx(
        hashing.collision_probability(0.8, 8, 8), abs=0.025
    )


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6))))
def test_merged_spans_remove_exactly_the_covered_characters(starts_and_lengths):
    text = "abcdefghijklmnopqrstuvwxyz"
    spans = [(start, start + length) for start, length in starts_and_lengths]
    merged = merge_spans(np.array(spans))
    assert all(
        end < start for (_, end), (start, _) in zip(merged, merged[1:], strict=False)
    )
    assert remove_spans(text, merged) == "".join(
        char
        for i, char in enumerate(text)
        if not any(start <= i < end for start, end in spans)
    )
