"""Resolve very large groups of near duplicates in linear time, without pairwise comparisons.

The *centroid* of a group of sets contains the shingles present in most of them. If two sets lack m1 and m2 of its c
shingles and add x1 and x2 others, their intersection is at least c - m1 - m2 and their union at most c + x1 + x2. So at
threshold t, all sets with m + t * x < (1 - t) * c / 2 are guaranteed to match each other. They form a *clique*, whose
edge count follows from its size. The rest of the group is still compared with it in tiles, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, when, xxhash64

from rolescout.llm import tiles
from rolescout.llm.batches import map_partitions, get_bytes_and_offsets
from rolescout.llm.workspace import Workspace
from rolescout.operators.joins import join_totals

# Groups with fewer blocks have so few tiles that comparing them is cheaper than repacking the group.
MIN_CROWD_BLOCKS = 32

_ROUNDING_MARGIN = 1e-6


def separate_cliques(
    assignments: DataFrame, blocks: DataFrame, threshold: float, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Label each large group's clique and move it into separate blocks.

    Takes the materialized ``assignments`` and ``blocks`` from ``tiles`` and returns updated versions of both.
    """
    is_large_group = col("parts") >= MIN_CROWD_BLOCKS
    if assignments.filter(is_large_group).count() == 0:
        return assignments, blocks
    large_groups = workspace.table(
        assignments.filter(is_large_group).select("leader", "block").distinct()
    )
    sample_blocks = blocks.join(
        large_groups.groupBy("leader").agg(F.min("block").alias("block")), "block"
    )
    centroids = workspace.table(
        map_partitions(sample_blocks, _compute_centroids, "leader long, centre binary")
    )

    with_centroids = blocks.join(large_groups.join(centroids, "leader"), "block")
    membership = map_partitions(
        with_centroids,
        partial(_find_sets_near_centroid, threshold),
        f"id {tiles.get_id_type(blocks)}, is_close boolean",
    )
    regrouped = workspace.table(
        assignments.join(membership, "id").withColumn(
            "leader", xxhash64("leader", "is_close")
        )
    )
    reassigned = tiles.split_into_blocks(regrouped).withColumn(
        "clique", when(col("is_close"), col("leader"))
    )
    reassigned = workspace.table(reassigned.select(assignments.columns))

    unpacked = (
        blocks.join(large_groups, "block", "left_semi")
        .select(inline("sets"))
        .drop("block")
    )
    repacked = workspace.table(
        tiles.pack_blocks(unpacked.join(reassigned.select("id", "block"), "id"))
    )
    return assignments.filter(~is_large_group).union(reassigned), blocks.join(
        large_groups, "block", "left_anti"
    ).union(repacked)


def summarize_cliques(assignments: DataFrame) -> DataFrame:
    """Return each member's ``id``, its clique's minimum id (``root``) and the other members' copies (``n_copies``)."""
    members = assignments.filter(col("clique").isNotNull())
    totals = members.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    other_copies = (col("total") - col("copies")).alias("n_copies")
    return join_totals(members, totals, ["clique"]).select("id", "root", other_copies)


def _compute_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Estimate each group's centroid from one block, a random sample of it. A poor estimate only shrinks the clique."""
    for batch in batches:
        for leader, sets in zip(
            batch["leader"].to_pylist(), batch["sets"], strict=True
        ):
            shingles, counts = np.unique(_flatten_shingles(sets)[0], return_counts=True)
            yield [[leader], [shingles[2 * counts > len(sets)].tobytes()]]


def _find_sets_near_centroid(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        for centroid_bytes, sets in zip(batch["centre"], batch["sets"], strict=True):
            centroid, (shingles, offsets) = np.frombuffer(
                centroid_bytes.as_py(), np.uint64
            ), _flatten_shingles(sets)
            overlap = np.diff(
                np.append(0, np.cumsum(np.isin(shingles, centroid)))[offsets]
            )
            distance = (
                len(centroid) - overlap + threshold * (np.diff(offsets) - overlap)
            )
            yield [
                sets.values.field("id"),
                distance < (1 - threshold) * len(centroid) / 2 - _ROUNDING_MARGIN,
            ]


def _flatten_shingles(sets: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of a block's sets and the offsets that delimit each set."""
    data, byte_offsets = get_bytes_and_offsets(sets.values.field("shingles"))
    shingles = data.view(np.uint64)
    return shingles, byte_offsets // shingles.itemsize
