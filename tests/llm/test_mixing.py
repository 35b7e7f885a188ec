"""Test source mixing: target word counts, block packing and balanced interleaving."""

import random
import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rolescout.llm.mixing import allocate_capped_shares, mix_sources, cycle_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    random_text,
)
from tests.support import executed_plan, collect_sorted_tuples

TEXTS = [
    *(random_text(n, 20 + n % 50) for n in range(600)),
    random_text("long", 20_000),
    "a\x0bb\xa0c",
    *EDGE_CASE_TEXTS,
]
SOURCES = random.Random(0).choices(
    ["hot", "Zed", "é", "", None], [9, 5, 4, 0.3, 4], k=len(TEXTS)
)
SOURCES[TEXTS.index("")] = "blank"


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        make_corpus(spark, TEXTS, source=SOURCES),
        cycle_weights(3, 1, 2),
        block_words=64,
    )


@pytest.fixture(scope="module")
def pieces(mix) -> pd.DataFrame:
    return (
        mix.pieces.join(mix.documents, "doc_id")
        .orderBy("slot", "offset")
        .toPandas()
        .fillna({"source": "null"})
    )


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 100)), max_size=8),
    st.integers(0, 500),
)
def test_capped_shares_match_iterative_redistribution(sources, total):
    weights, limits = (
        {source_id: source[field_index] for source_id, source in enumerate(sources)}
        for field_index in (0, 1)
    )
    expected, uncapped = dict.fromkeys(limits, 0), {
        source for source in limits if weights[source]
    }
    while uncapped:
        share_per_weight = (
            total - sum(expected[s] for s in limits.keys() - uncapped)
        ) / sum(weights[s] for s in uncapped)
        expected |= {
            source: min(limits[source], share_per_weight * weights[source])
            for source in uncapped
        }
        within_limit = {
            source
            for source in uncapped
            if share_per_weight * weights[source] <= limits[source]
        }
        uncapped = within_limit if within_limit != uncapped else set()
    assert allocate_capped_shares(total, weights, limits) == pytest.approx(expected)


def test_computes_document_sizes_and_source_targets(mix):
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in TEXTS]
    totals = {
        name: sum(
            size
            for size, doc_source in zip(sizes, SOURCES, strict=True)
            if doc_source == name
        )
        for name in SOURCES
    }
    weights = {"": 3, "Zed": 1, "blank": 2, "hot": 3, "é": 1, None: 2}
    targets = allocate_capped_shares(
        1.5 * sum(sizes), weights, {name: 2 * total for name, total in totals.items()}
    )
    for row, size, source in zip(
        collect_by_doc_id(mix.documents), sizes, SOURCES, strict=True
    ):
        assert row[1:] == (source, size, totals[source], pytest.approx(targets[source]))
    assert targets[""] == 2 * totals[""]


def test_sources_meet_targets_without_reusing_words_within_an_epoch(pieces):
    by_source = pieces.groupby("source")
    assert (by_source["n_words"].sum() == by_source["target"].first().round()).all()
    word_offsets = (
        pieces.groupby(["doc_id", "epoch"])["n_words"].cumsum() - pieces["n_words"]
    )
    assert (pieces["first_word"] == word_offsets).all()
    assert (word_offsets + pieces["n_words"] <= pieces["size"]).all()
    assert set(pieces["epoch"]) == {0, 1}
    assert by_source["epoch"].is_monotonic_increasing.all()


def test_blocks_have_equal_size_and_sources_are_evenly_interleaved(pieces):
    assert (
        pieces["offset"]
        == pieces.groupby("slot")["n_words"].cumsum() - pieces["n_words"]
    ).all()
    slots = pieces.groupby(["slot", "source"], as_index=False)["n_words"].sum()
    assert slots["slot"].is_unique
    assert (slots[slots.duplicated("source", keep="last")]["n_words"] == 64).all()
    source_indicators = pd.get_dummies(slots["source"])
    assert (source_indicators - source_indicators.mean()).cumsum().abs().max(
        axis=None
    ) < 4


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, configure):
    expected = collect_sorted_tuples(mix.pieces)
    configure({"spark.sql.shuffle.partitions": "13"})
    docs = make_corpus(spark, TEXTS, source=SOURCES).repartition(5)
    assert (
        collect_sorted_tuples(
            mix_sources(docs, cycle_weights(3, 1, 2), block_words=64).pieces
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            mix_sources(docs, cycle_weights(3, 1, 2), block_words=64, seed=1).pieces
        )
        != expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian|SinglePartition",
        executed_plan(mix.pieces),
    )


@pytest.mark.parametrize(
    ("texts", "weights"),
    [([], {}), ([None, ""], {"a": 1}), (["some words"], {"other": 1})],
)
def test_mix_is_empty_when_no_weighted_source_has_words(spark, texts, weights):
    empty_mix = mix_sources(
        make_corpus(spark, texts, source=["a"] * len(texts)), weights
    )
    assert (
        [row.target for row in collect_by_doc_id(empty_mix.documents)],
        empty_mix.pieces.collect(),
    ) == ([0] * len(texts), [])
