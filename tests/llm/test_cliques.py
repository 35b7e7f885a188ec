"""Test clique detection against a brute-force comparison and check that it reduces the tile count."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rolescout.llm import tiles
from rolescout.llm.cliques import summarize_cliques, separate_cliques
from rolescout.llm.workspace import Workspace
from rolescout.operators.bounded import local_table
from tests.llm.support import jaccard


def make_shingle_set(
    set_id: int, n_removed: int, n_added: int, first: int = 0
) -> set[int]:
    """Take 100 consecutive shingles from ``first``, drop ``n_removed`` at random and add ``n_added`` unique ones."""
    unique_start = 1000 * (set_id + 1)
    return {
        *random.Random(set_id).sample(range(first, first + 100), 100 - n_removed),
        *range(unique_start, unique_start + n_added),
    }


def link_single_bucket(
    spark, shingle_sets: list[set[int]], threshold: float
) -> tuple[Counter, int, int]:
    """Return linked copies per set (each set has two copies), the clique member count and the candidate tile count."""
    rows = [
        (set_id, len(shingles), 2, np.array(sorted(shingles), np.uint64).tobytes())
        for set_id, shingles in enumerate(shingle_sets)
    ]
    sets_df = local_table(
        spark, rows, "id long, size long, copies long, shingles binary"
    )
    members = sets_df.select(lit(7).alias("bucket"), "id")
    with Workspace(spark) as workspace:
        assignments = workspace.table(
            tiles.assign_blocks(members, sets_df.drop("shingles"))
        )
        blocks = workspace.table(
            tiles.pack_blocks(assignments.join(sets_df.select("id", "shingles"), "id"))
        )
        assignments, blocks = separate_cliques(
            assignments, blocks, threshold, workspace
        )
        candidate_tiles = workspace.table(
            tiles.find_candidate_tiles(members.join(assignments, "id"))
        )
        clique_rows = summarize_cliques(assignments).collect()
        link_counts = Counter()
        for row in (
            clique_rows
            + tiles.summarize_links(candidate_tiles, blocks, threshold).collect()
        ):
            link_counts[row.id] += row.n_copies
        return link_counts, len(clique_rows), candidate_tiles.count()


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_link_counts_are_exact_near_clique_boundary(spark, monkeypatch, threshold):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 40_000)
    shingle_sets = [
        make_shingle_set(set_id, set_id % 23, set_id // 23 * 2) for set_id in range(299)
    ]
    shingle_sets += [
        make_shingle_set(set_id, 1, 1, first=15) for set_id in range(300, 320)
    ]
    pairs = (
        pair
        for pair in combinations(range(len(shingle_sets)), 2)
        if jaccard(*map(shingle_sets.__getitem__, pair)) >= threshold
    )
    link_counts, n_clique_members, _ = link_single_bucket(
        spark, shingle_sets, threshold
    )
    assert link_counts == Counter(set_id for pair in pairs for set_id in 2 * pair)
    assert 20 < n_clique_members < len(shingle_sets) - 20


def test_tile_count_is_linear_in_blocks_for_large_near_duplicate_group(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 55_000)
    shingle_sets = [
        *(make_shingle_set(set_id, 5, 5) for set_id in range(5000)),
        make_shingle_set(5000, 0, 11),
        make_shingle_set(5001, 0, 14),
    ]
    link_counts, n_clique_members, n_tiles = link_single_bucket(
        spark, shingle_sets, 0.8
    )
    assert (n_clique_members, n_tiles) == (5001, 101 + 1)
    assert link_counts == Counter(
        {**dict.fromkeys(range(5000), 2 * 5000), 5000: 2 * 5001, 5001: 2}
    )
