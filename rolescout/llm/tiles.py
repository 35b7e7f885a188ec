"""Exact Jaccard verification of sets that share a hash bucket, without enumerating candidate pairs.

Colliding sets are packed into *blocks* of bounded size. Two blocks that share a bucket form a *tile*, which one task
compares with a matrix product. Each pair of sets belongs to at most one tile, regardless of how many buckets it
shares. A small cluster fits in a single tile, while a large one is distributed over as many tasks as it has tiles.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rolescout.llm.batches import (
    map_partitions,
    get_bytes_and_offsets,
    find_run_offsets,
)
from rolescout.operators.joins import join_totals

# Target number of shingles per block. A fixed overhead per set also bounds the number of sets in a block.
BLOCK_SHINGLES = 250_000
_OVERHEAD_PER_SET = 1_000
_SHINGLES_PER_PRODUCT = 8_192


def assign_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign a block to each of the ``sets`` (id, size, copies, ...) that appears in ``members`` (bucket, id).

    Sets are grouped by ``leader``, the minimum id hash across all of their buckets, to co-locate similar sets.
    ``clique`` is initialized to null.
    """
    bucket_leaders = members.groupBy("bucket").agg(
        F.min(xxhash64("id")).alias("leader")
    )
    set_leaders = (
        join_totals(members, bucket_leaders, ["bucket"])
        .groupBy("id")
        .agg(F.min("leader").alias("leader"))
    )
    return split_into_blocks(sets.join(set_leaders, "id")).withColumn(
        "clique", lit(None).cast("long")
    )


def split_into_blocks(sets: DataFrame) -> DataFrame:
    """Hash-partition each leader's ``sets`` (id, size, leader, ...) into ``parts`` blocks and assign a ``block`` id."""
    num_blocks = ceil(F.sum(col("size") + _OVERHEAD_PER_SET) / BLOCK_SHINGLES).alias(
        "parts"
    )
    with_block_counts = join_totals(
        sets.drop("parts"), sets.groupBy("leader").agg(num_blocks), ["leader"]
    )
    return with_block_counts.withColumn(
        "block", xxhash64("leader", pmod(xxhash64("id"), "parts"))
    )


def pack_blocks(sets: DataFrame) -> DataFrame:
    """Aggregate ``sets`` (block, id, copies, shingles) into one row per block. Shingles are packed 64-bit hashes."""
    return sets.groupBy("block").agg(
        collect_list(struct("block", "id", "copies", "shingles")).alias("sets")
    )


def find_candidate_tiles(members: DataFrame) -> DataFrame:
    """Return the tiles (left, right) of blocks that share a bucket in ``members`` (bucket, block, clique).

    Blocks in the same clique are treated as one group, so pairs within a clique are never generated.
    """
    bucket_blocks = members.select(
        "bucket", coalesce("clique", "block").alias("party"), "block"
    ).distinct()
    bucket_groups = bucket_blocks.select(
        "bucket", col("party").alias("other")
    ).distinct()
    candidates = bucket_blocks.join(bucket_groups, "bucket").filter(
        col("party") < col("other")
    )
    cross_tiles = candidates.join(
        bucket_blocks.toDF("bucket", "other", "right"), ["bucket", "other"]
    ).select("block", "right")
    diagonal_tiles = bucket_blocks.filter(col("party") == col("block")).select(
        "block", "party"
    )
    return cross_tiles.union(diagonal_tiles).toDF("left", "right").distinct()


def summarize_links(tiles: DataFrame, blocks: DataFrame, threshold: float) -> DataFrame:
    """Return one row per tile and set, for sets with at least one link (similarity >= ``threshold``) in that tile.

    ``root`` is the smallest id in the set's connected component within the tile. ``n_sets`` counts the linked sets,
    ``n_copies`` sums their copies, and ``weakest`` is their minimum similarity.
    """
    id_type = get_id_type(blocks)
    schema = f"id {id_type}, root {id_type}, n_sets long, n_copies long, weakest double"
    return map_partitions(
        _gather_tile_sets(tiles, blocks),
        partial(map, partial(_summarize_batch, threshold)),
        schema,
    )


def find_linked_pairs(
    tiles: DataFrame, blocks: DataFrame, threshold: float
) -> DataFrame:
    """Return each linked pair once, as ``left_id`` < ``right_id`` with its ``jaccard`` similarity."""
    id_type = get_id_type(blocks)
    schema = f"left_id {id_type}, right_id {id_type}, jaccard double"
    return map_partitions(
        _gather_tile_sets(tiles, blocks), partial(_list_pairs, threshold), schema
    )


def get_id_type(blocks: DataFrame) -> str:
    return blocks.schema["sets"].dataType.elementType["id"].dataType.simpleString()


def _gather_tile_sets(tiles: DataFrame, blocks: DataFrame) -> DataFrame:
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    ).join(blocks, "block")
    return (
        tile_blocks.groupBy("left", "right")
        .agg(flatten(collect_list("sets")).alias("sets"))
        .select("sets")
    )


def _summarize_batch(threshold: float, batch: pa.RecordBatch) -> list:
    sets = batch["sets"].flatten()
    copies = sets.field("copies").to_numpy()
    roots = np.arange(len(sets))
    min_similarity = np.ones(len(sets))
    n_sets, n_copies = np.zeros((2, len(sets)), np.int64)
    for rows, similarity in _compute_tile_similarities(batch):
        adjacency = similarity >= threshold
        roots[rows] = rows[_find_component_roots(adjacency)]
        n_sets[rows], n_copies[rows] = adjacency.sum(1), adjacency @ copies[rows]
        min_similarity[rows] = similarity.min(1, initial=1, where=adjacency)
    matched = np.flatnonzero(n_sets)
    ids = sets.field("id")
    return [
        ids.take(matched),
        ids.take(roots[matched]),
        n_sets[matched],
        n_copies[matched],
        min_similarity[matched],
    ]


def _list_pairs(threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        ids = batch["sets"].flatten().field("id")
        for rows, similarity in _compute_tile_similarities(batch):
            left, right = np.nonzero(np.triu(similarity >= threshold))
            yield [ids.take(rows[left]), ids.take(rows[right]), similarity[left, right]]


def _compute_tile_similarities(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's set indices, sorted by id, and similarity matrix. Pairs belonging to other tiles are zeroed."""
    sets = batch["sets"].flatten()
    tile_offsets = batch["sets"].offsets.to_numpy()
    ids = sets.field("id").to_pylist()
    block_ids = sets.field("block").to_numpy()
    buffer, offsets = get_bytes_and_offsets(sets.field("shingles"))
    for start, end in pairwise(tile_offsets - tile_offsets[0]):
        rows = np.array(sorted(range(start, end), key=ids.__getitem__))
        similarity = _pairwise_jaccard(
            [buffer[offsets[row] : offsets[row + 1]].view(np.uint64) for row in rows]
        )
        same_block = block_ids[rows, None] == block_ids[rows]
        similarity[
            np.eye(len(rows), dtype=bool) if same_block.all() else same_block
        ] = 0
        yield rows, similarity


def _pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise Jaccard similarity. The incidence matrix only includes shingles shared by multiple sets."""
    sizes = np.array([len(values) for values in sets])
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    frequencies = np.diff(find_run_offsets(shingles[order]))
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    col_idx = np.repeat(np.arange(len(frequencies)), frequencies)

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start, end in pairwise(find_run_offsets(col_idx // _SHINGLES_PER_PRODUCT)):
        incidence = np.zeros(
            (len(sets), col_idx[end - 1] - col_idx[start] + 1), np.float32
        )
        incidence[set_idx[start:end], col_idx[start:end] - col_idx[start]] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        min_neighbor_roots = np.where(adjacency, roots, roots[:, None]).min(1)
        if (min_neighbor_roots == roots).all():
            return roots
        roots = min_neighbor_roots[min_neighbor_roots]
