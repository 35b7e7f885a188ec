"""Running numpy steps over the Arrow batches of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolescout.cluster import ship_package

# A slice's working arrays stay in the processor's cache. Charging for each row bounds their number too.
_SLICE_BYTES = 1 << 17
_ROW_BYTES = 64


def map_partitions(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a step that yields its results as one sequence per column of ``schema``."""
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def typed_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in step(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return rows.mapInArrow(typed_results, struct)


def map_texts(
    rows: DataFrame, step: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``step`` to small slices of rows with a column ``text``."""
    return map_partitions(rows, lambda batches: map(step, text_slices(batches)), schema)


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of whole rows with about equally much text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        for start, end in pairwise(find_run_offsets(np.cumsum(sizes) // _SLICE_BYTES)):
            yield batch.slice(start, end - start)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values starts, and lastly the number of values."""
    is_border = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_border[1:-1])
    return np.flatnonzero(is_border)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the borders between the values."""
    wide = column.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    borders = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return np.frombuffer(data, np.uint8)[borders[0] : borders[-1]], borders - borders[0]
