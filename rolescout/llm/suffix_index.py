"""Incremental suffix index built from a logarithmic number of sparse suffix arrays (Bentley and Saxe, 1980).

Only suffixes that start at a minimizer are indexed (Grabowski and Raniszewski, 2015). Every substring of length
``min_bytes`` contains a minimizer, and identical substrings contain it at the same offset, so no long match is
missed. Each array is a range-partitioned table of these suffixes, sorted by their first ``PREFIX_BYTES`` bytes.
"""

from collections.abc import Iterable
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from rolescout.llm import hashing
from rolescout.llm.batches import map_texts, get_bytes_and_offsets, find_run_offsets
from rolescout.llm.spans import merge_spans
from rolescout.llm.workspace import Workspace

PREFIX_BYTES = 32

# Two levels are merged unless the older one is more than this many times the size of the newer one.
_LEVEL_RATIO = 1.5


class Level(NamedTuple):
    suffixes: DataFrame
    size: int


class SuffixIndex:
    """Suffix arrays of geometrically decreasing size, so each suffix is rewritten O(log n) times."""

    def __init__(self, workspace: Workspace, levels: Iterable[Level] = ()):
        self._work = workspace
        self.levels = list(levels)

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch from ``sample_suffixes`` and return its ``prefix`` values now duplicated in the index."""
        new_level = self._sorted(suffixes)
        prefix_counts = new_level.suffixes.groupBy("prefix").count()
        duplicates = prefix_counts.filter(col("count") > 1).select("prefix")
        for level in self.levels:
            duplicates = duplicates.union(
                level.suffixes.select("prefix").join(
                    prefix_counts.hint("merge"), "prefix", "left_semi"
                )
            )
        duplicates = self._work.table(duplicates.distinct())

        merged_size = new_level.size
        to_merge = [new_level.suffixes]
        while self.levels and self.levels[-1].size <= _LEVEL_RATIO * merged_size:
            level = self.levels.pop()
            merged_size += level.size
            to_merge.append(level.suffixes)
        self.levels.append(
            self._sorted(reduce(DataFrame.union, to_merge))
            if len(to_merge) > 1
            else new_level
        )
        return duplicates

    def starting_with(self, prefixes: DataFrame) -> DataFrame:
        """Return the indexed suffixes that start with one of the ``prefixes``."""
        suffixes = reduce(DataFrame.union, (level.suffixes for level in self.levels))
        return suffixes.join(prefixes, "prefix", "left_semi")

    def _sorted(self, suffixes: DataFrame) -> Level:
        # Include the position in the range partitioning key to spread a hot prefix across many tasks.
        sort_keys = ("prefix", "doc_id", "start")
        suffix_array = self._work.table(
            suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        )
        return Level(suffix_array, suffix_array.count())


def sample_suffixes(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Sample suffixes to index from binary ``texts``, as ``prefix``, ``doc_id``, ``start``, ``end`` and ``pivot``.

    Each suffix represents all substrings of length ``min_bytes`` between ``start`` and ``end``, and begins ``pivot``
    bytes after ``start``. Periodic text would produce many identical spans, so each is emitted once per document.
    Rows with a null prefix mark where such spans repeat within their document.
    """
    if min_bytes < PREFIX_BYTES:
        raise ValueError(f"Matches must be at least {PREFIX_BYTES} bytes long")
    schema = "prefix binary, doc_id long, start int, end int, pivot int"
    return map_texts(
        texts.filter(length("text") >= min_bytes),
        partial(_sample_batch_suffixes, min_bytes),
        schema,
    )


def _sample_batch_suffixes(min_bytes: int, rows: pa.RecordBatch) -> list:
    content, offsets = get_bytes_and_offsets(rows["text"])
    anchors = hashing.minimizers(
        hashing.SpanHasher(content), offsets, PREFIX_BYTES, min_bytes
    )
    doc_starts = offsets[anchors.text]
    spans = np.stack(
        [
            anchors.first - doc_starts,
            anchors.last + min_bytes - doc_starts,
            anchors.position - anchors.first,
        ],
        1,
    )

    sampled = []
    for run_start, run_end in pairwise(find_run_offsets(anchors.text)):
        doc_id, text = (
            rows[name][anchors.text[run_start]].as_py() for name in ("doc_id", "text")
        )
        seen, is_duplicate = {}, np.zeros(run_end - run_start, bool)
        for index, (start, end, pivot) in enumerate(spans[run_start:run_end].tolist()):
            first_index = seen.setdefault(text[start:end], index)
            if first_index == index:
                sampled.append(
                    (
                        text[start + pivot : start + pivot + PREFIX_BYTES],
                        doc_id,
                        start,
                        end,
                        pivot,
                    )
                )
            else:
                is_duplicate[first_index] = is_duplicate[index] = True
        sampled.extend(
            (None, doc_id, start, end, None)
            for start, end in merge_spans(spans[run_start:run_end][is_duplicate])
        )
    return list(zip(*sampled, strict=True))
