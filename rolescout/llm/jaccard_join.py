"""Self-join documents on the Jaccard similarity of their word shingles using a MinHash LSH forest.

Each tree of the forest (Bawa, Condie and Ganesan, 2005) is a trie of MinHash paths, stored as sorted leaves.
The search starts with candidates that share a full path and computes their exact similarity. It uses the results
to estimate the number of missed links, then shortens the matched prefix until the target recall is met.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    lit,
    substring,
    xxhash64,
    zeroifnull,
)

from rolescout.llm import hashing, tiles
from rolescout.llm.batches import map_partitions, map_texts, get_bytes_and_offsets
from rolescout.llm.cliques import summarize_cliques, separate_cliques
from rolescout.llm.components import connected_components
from rolescout.llm.corpus import select_document_texts
from rolescout.llm.workspace import Workspace, persist_table

_SYMBOL = np.dtype(np.uint16)


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity criteria and index parameters for the LSH forest."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.recall({}, 1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach the target recall at threshold {self.threshold}"
            )

    def recall(self, link_counts: Mapping[float, float], depth: int) -> float:
        """Estimate recall at ``depth`` from link counts by similarity, assuming one extra link at the threshold."""
        histogram = [*link_counts.items(), (self.threshold, 1)]
        expected_hits = sum(
            count * hashing.collision_probability(similarity, depth, self.trees)
            for similarity, count in histogram
        )
        return expected_hits / sum(count for _, count in histogram)

    def sufficient_depth(self, link_counts: Mapping[float, float]) -> int:
        """Return the longest prefix length that meets the target recall. Empty counts give the shortest ever needed."""
        valid_depths = (
            depth
            for depth in range(1, self.depth + 1)
            if self.recall(link_counts, depth) >= self.target_recall
        )
        return max(valid_depths, default=1)


class _Index(NamedTuple):
    documents: DataFrame
    sets: DataFrame
    leaves: DataFrame
    places: DataFrame
    blocks: DataFrame


def find_similarity_classes(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each document.

    Two documents are linked if their similarity is at least the threshold. ``n_links`` counts a document's
    neighbors, including exact duplicates, and ``class_id`` is the smallest id in its connected component.

    A text shorter than a shingle is treated as one shingle. A text without words, such as a null or empty one, matches
    only identical texts. Documents with a null id are dropped and repeated documents are deduplicated. Other columns
    are ignored, and empty input returns an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = _build_index(select_document_texts(docs), forest, workspace)
        assignments, blocks = separate_cliques(
            index.places, index.blocks, forest.threshold, workspace
        )
        _, tile_summaries = _verify_tiles_bottom_up(
            index.leaves.join(assignments, "id"), blocks, forest, workspace
        )
        summaries = tile_summaries.select("id", "root", "n_copies").union(
            summarize_cliques(assignments)
        )
        components = connected_components(summaries.select("id", "root"), workspace)
        neighbor_counts = summaries.groupBy("id").agg(
            F.sum("n_copies").alias("n_partners")
        )
        classes = index.sets.join(components, "id", "left").join(
            neighbor_counts, "id", "left"
        )
        return persist_table(
            index.documents.join(classes, "digest").select(
                "doc_id",
                coalesce("component", "id").alias("class_id"),
                (col("copies") - 1 + zeroifnull("n_partners")).alias("n_links"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return similar document pairs (``left_id`` < ``right_id``) with their exact ``jaccard`` similarity.

    Documents with identical shingle sets are represented by the smallest id, and the others are paired only with it.
    The output is still quadratic in the number of distinct near-duplicates; ``find_similarity_classes`` only counts
    the pairs.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = _build_index(select_document_texts(docs), forest, workspace)
        verified_tiles, _ = _verify_tiles_bottom_up(
            index.leaves.join(index.places, "id"), index.blocks, forest, workspace
        )
        duplicates = index.documents.join(index.sets, "digest").filter(
            col("id") != col("doc_id")
        )
        links = tiles.find_linked_pairs(verified_tiles, index.blocks, forest.threshold)
        return persist_table(links.union(duplicates.select("id", "doc_id", lit(1.0))))


def _build_index(
    texts: DataFrame, forest: LSHForestConfig, workspace: Workspace
) -> _Index:
    sketch_schema = "doc_id long, digest binary, size long, signature binary"
    sketches = workspace.table(
        map_texts(texts, partial(_sketch_documents, forest), sketch_schema)
    )
    sets = workspace.table(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            *(first(name).alias(name) for name in ("size", "signature")),
        )
    )

    min_depth = forest.sufficient_depth({})
    leaves = workspace.table(_find_leaves_with_siblings(sets, forest, min_depth))
    assignments = workspace.table(
        tiles.assign_blocks(
            leaves.select(_prefix_bucket(min_depth), "id"),
            sets.select("id", "size", "copies"),
        )
    )
    shingled = map_texts(
        assignments.select("block", "id", "copies").join(
            texts.toDF("id", "text"), "id"
        ),
        partial(_shingle_documents, forest),
        "block long, id long, copies long, shingles binary",
    )
    return _Index(
        sketches.select("doc_id", "digest"),
        sets,
        leaves,
        assignments,
        workspace.table(tiles.pack_blocks(shingled)),
    )


def _verify_tiles_bottom_up(
    leaves: DataFrame, blocks: DataFrame, forest: LSHForestConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Verify candidate tiles at decreasing prefix lengths, once each. Return the tiles and their link summaries."""
    depth = forest.depth
    verified_tiles = None
    summary_dfs = []
    while True:
        candidate_tiles = workspace.table(
            tiles.find_candidate_tiles(
                leaves.select(_prefix_bucket(depth), "block", "clique")
            )
        )
        new_tiles = (
            candidate_tiles
            if verified_tiles is None
            else candidate_tiles.join(verified_tiles, ["left", "right"], "left_anti")
        )
        summary_dfs.append(
            workspace.table(tiles.summarize_links(new_tiles, blocks, forest.threshold))
        )
        verified_tiles = candidate_tiles
        summaries = reduce(DataFrame.union, summary_dfs)
        target_depth = forest.sufficient_depth(
            _estimate_link_counts(summaries, forest, depth)
        )
        if target_depth >= depth:
            return verified_tiles, summaries
        depth = target_depth


def _estimate_link_counts(
    summaries: DataFrame, forest: LSHForestConfig, depth: int
) -> dict[float, float]:
    """Estimate the links in each 1% similarity bin as the observed count divided by the collision probability."""
    similarity_bin = greatest(floor(col("weakest") * 100) / 100, lit(forest.threshold))
    observed_counts = (
        summaries.groupBy(similarity_bin).agg(F.sum("n_sets") / 2).collect()
    )
    return {
        similarity: count
        / hashing.collision_probability(similarity, depth, forest.trees)
        for similarity, count in sorted(observed_counts)
    }


def _find_leaves_with_siblings(
    sets: DataFrame, forest: LSHForestConfig, depth: int
) -> DataFrame:
    """Sort the tries and keep the leaves that share a prefix of ``depth`` symbols with an adjacent leaf.

    The range partitioning key includes the id, so a skewed node is spread across multiple tasks.
    """
    path_bytes = forest.depth * _SYMBOL.itemsize
    leaves = sets.withColumn("tree", explode(lit(list(range(forest.trees))))).select(
        "tree",
        substring("signature", col("tree") * path_bytes + 1, path_bytes).alias("path"),
        "id",
    )
    sorted_leaves = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        "tree", "path"
    )
    return map_partitions(
        sorted_leaves,
        partial(_drop_singleton_leaves, depth),
        "tree int, path binary, id long",
    )


def _drop_singleton_leaves(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        prefixes = get_bytes_and_offsets(batch["path"])[0].reshape(batch.num_rows, -1)[
            :, : depth * _SYMBOL.itemsize
        ]
        # Always keep the first and last leaf, since they may have siblings in other batches.
        matches_previous = np.concatenate(
            [[True], (prefixes[1:] == prefixes[:-1]).all(1), [True]]
        )
        yield batch.filter(matches_previous[:-1] | matches_previous[1:]).columns


def _prefix_bucket(depth: int) -> Column:
    return xxhash64("tree", substring("path", 1, depth * _SYMBOL.itemsize)).alias(
        "bucket"
    )


def _shingle_sets(forest: LSHForestConfig, rows: pa.RecordBatch) -> list[np.ndarray]:
    texts = rows["text"].to_pylist()
    words = hashing.split_words(texts)
    sets = hashing.shingle_sets(words, forest.shingle_words, range(len(texts)))
    for wordless_idx in np.flatnonzero(np.diff(words.borders) == 0):
        sets[wordless_idx] = np.frombuffer(
            hashing.digest(texts[wordless_idx].encode(), 8), np.uint64
        )
    return sets


def _sketch_documents(forest: LSHForestConfig, rows: pa.RecordBatch) -> list:
    sets = _shingle_sets(forest, rows)
    signatures = hashing.min_hashes(sets, forest.trees * forest.depth).astype(_SYMBOL)
    return [
        rows["doc_id"],
        list(map(hashing.digest, sets)),
        list(map(len, sets)),
        list(map(bytes, signatures)),
    ]


def _shingle_documents(forest: LSHForestConfig, rows: pa.RecordBatch) -> list:
    return [
        rows["block"],
        rows["id"],
        rows["copies"],
        [shingles.tobytes() for shingles in _shingle_sets(forest, rows)],
    ]
