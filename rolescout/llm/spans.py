"""Utilities for text spans, represented as half-open ``[start, end)`` offset ranges."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent (start, end) spans and return them in sorted order."""
    if len(spans) == 0:
        return []
    starts = np.sort(spans[:, 0])
    ends = np.sort(spans[:, 1])
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(),
            ends[np.append(gaps, True)].tolist(),
            strict=True,
        )
    )


def remove_spans[T: (str, bytes)](text: T, spans: Sequence[tuple[int, int]]) -> T:
    """Remove ``spans`` from ``text``. The spans must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return text[:0].join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
