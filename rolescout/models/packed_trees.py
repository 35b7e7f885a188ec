"""Compressed tree storage. A deep forest has millions of nodes, and no process needs them all in memory at once."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rolescout.models.trees import LEAF, Trees

NODES_PER_PACK = 200_000

_COLUMNS = tuple(field.name for field in fields(Trees))
_SIDES = ("left", "right")


@dataclass(frozen=True, eq=False)
class PackedTrees:
    """Packs of whole trees, losslessly compressed as Parquet to about one seventh the size of ``Trees``."""

    packs: tuple[bytes, ...]
    num_nodes: int
    expectations: np.ndarray

    def __len__(self) -> int:
        return len(self.expectations)

    @classmethod
    def of(cls, trees: Trees) -> Self:
        return cls(
            tuple(map(_pack_trees, trees.parts(NODES_PER_PACK))),
            trees.num_nodes,
            trees.expectations,
        )

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        packs = tuple(pack for part in parts for pack in part.packs)
        return cls(
            packs,
            sum(part.num_nodes for part in parts),
            np.concatenate([part.expectations for part in parts]),
        )

    def parts(self, nodes_per_part: int) -> Iterator[Trees]:
        """Yield the trees in order, in groups of up to about ``nodes_per_part`` nodes, unpacking one pack at a time."""
        return (
            part
            for pack in self.packs
            for part in unpack_trees([pack]).parts(nodes_per_part)
        )


def unpack_trees(packs: Sequence[bytes]) -> Trees:
    table = pa.concat_tables(
        pq.ParquetFile(pa.BufferReader(pack)).read(use_threads=False) for pack in packs
    )
    arrays = {name: table[name].to_numpy() for name in _COLUMNS if name not in _SIDES}
    node_indices = np.arange(table.num_rows, dtype=np.int32)
    is_split = arrays["slot"] != LEAF
    left = node_indices + table["left"].fill_null(0).to_numpy()
    children = {"left": left, "right": left + table["right"].fill_null(0).to_numpy()}
    return Trees(
        **arrays | {side: np.where(is_split, children[side], LEAF) for side in _SIDES}
    )


def _pack_trees(trees: Trees) -> bytes:
    """Serialize trees to Parquet. Child indices are stored as relative offsets, which vary little between splits."""
    offsets = {
        "left": trees.left - np.arange(trees.num_nodes, dtype=np.int32),
        "right": trees.right - trees.left,
    }
    columns = {name: getattr(trees, name) for name in _COLUMNS}
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(
            columns
            | {side: pa.array(offsets[side], mask=~trees.is_split) for side in _SIDES}
        ),
        sink,
        compression="zstd",
        use_dictionary=[name for name in _COLUMNS if name not in _SIDES],
        column_encoding=dict.fromkeys(_SIDES, "DELTA_BINARY_PACKED"),
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()
