"""Exact order statistics for columns of any size, without sorting or shuffling the input rows.

Each pass builds a histogram, and the next pass subdivides the bin containing a target rank until
that rank is the minimum or maximum of its bin. Only the counts of a bounded number of bins are
shuffled and collected, so frequent values cause no task skew. Millions of values take two passes,
and a trillion take about four.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode_outer,
    floor,
    get,
    log1p,
    posexplode,
    signum,
)

from rolescout.functions.columns import array_literal, numeric_array_literal

# A series has at most 2 * 710 * 256 initial bins over the full double range, and about a thousand in practice.
_CELLS_PER_LOG_UNIT = 256
_CELLS_PER_BRACKET = 8192

type Number = int | float


class OrderStatistics(NamedTuple):
    """The value count of a series and its value at each target rank (``None`` if out of range)."""

    size: int
    values: list[Number | None]


class Quantile(NamedTuple):
    value_count: int
    value: float | None


class _Bracket(NamedTuple):
    """A search interval from ``low`` to ``high``, with the target value's ``rank`` within it."""

    low: Number
    high: Number
    rank: int


class _Histogram(NamedTuple):
    held: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def bracket(self, rank: int, tolerance: int) -> _Bracket:
        """Return the bin containing ``rank``, collapsed to its min or max if within ``tolerance`` ranks of it."""
        cumulative_counts = self.held.cumsum()
        bin_index = np.searchsorted(cumulative_counts, rank)
        low = self.low[bin_index].item()
        high = self.high[bin_index].item()
        count = int(self.held[bin_index])
        rank_in_bin = rank - int(cumulative_counts[bin_index]) + count
        if rank_in_bin - 1 <= tolerance:
            return _Bracket(low, low, rank_in_bin)
        return _Bracket(
            high if count - rank_in_bin <= tolerance else low, high, rank_in_bin
        )


def order_statistics(
    df: DataFrame,
    num_series: int,
    get_ranks: Callable[[list[int]], Sequence[Sequence[int]]],
    rank_error: float = 0.0,
) -> list[OrderStatistics]:
    """Compute the values at target ranks for a few series, given ``series`` (0-based) and ``value`` columns.

    Values must be longs or doubles; nulls are ignored. ``get_ranks`` maps the sizes of all series to the
    1-based target ranks of each. ``rank_error`` is the allowed relative rank error, which saves passes.
    """
    value = col("value")
    non_null_df = df.filter("series IS NOT NULL AND value IS NOT NULL")
    # The initial bins are logarithmic, so they need no known range and outliers do not affect their width.
    log_bin = signum(value) * ceil(
        log1p(F.abs(value.cast("double"))) * _CELLS_PER_LOG_UNIT
    )
    initial_histograms = _build_histograms(non_null_df, "series", num_series, log_bin)

    sizes = [int(histogram.held.sum()) for histogram in initial_histograms]
    target_ranks = get_ranks(sizes)
    tolerances = [math.floor(rank_error * size) for size in sizes]
    brackets = {
        (series, rank): histogram.bracket(rank, tolerances[series])
        for series, histogram in enumerate(initial_histograms)
        for rank in target_ranks[series]
        if 1 <= rank <= sizes[series]
    }
    while spans := sorted(
        {
            (series, low, high)
            for (series, _), (low, high, _) in brackets.items()
            if low < high
        }
    ):
        span_histograms = dict(
            zip(
                spans,
                _build_span_histograms(non_null_df, num_series, spans),
                strict=True,
            )
        )
        for (series, rank), (low, high, rank_in_bin) in brackets.items():
            if low < high:
                brackets[series, rank] = span_histograms[series, low, high].bracket(
                    rank_in_bin, tolerances[series]
                )

    rank_values = {target: bracket.low for target, bracket in brackets.items()}
    return [
        OrderStatistics(size, [rank_values.get((n, rank)) for rank in target_ranks[n]])
        for n, size in enumerate(sizes)
    ]


def _build_span_histograms(
    df: DataFrame, num_series: int, spans: Sequence[tuple[int, Number, Number]]
) -> list[_Histogram]:
    series_ids, lows, highs = zip(*spans, strict=True)
    spans_by_series = [
        [span for span, series_id in enumerate(series_ids) if series_id == series]
        for series in range(num_series)
    ]
    value = col("value")
    low = get(numeric_array_literal(lows), "span")
    high = get(numeric_array_literal(highs), "span")
    candidates_df = df.withColumn(
        "span",
        explode_outer(
            get(array_literal(spans_by_series, "array<array<int>>"), "series")
        ),
    )
    bin_index = floor((value - low) / (high - low) * _CELLS_PER_BRACKET)
    return _build_histograms(
        candidates_df.filter(value.between(low, high)), "span", len(spans), bin_index
    )


def _build_histograms(
    df: DataFrame, group_col: str, num_groups: int, bin_index: Column
) -> list[_Histogram]:
    counts = (
        df.groupBy(group_col, bin_index)
        .agg(
            F.count("*").alias("held"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by([(group_col, "ascending"), ("low", "ascending")])
    )
    group_starts = np.searchsorted(
        np.asarray(counts[group_col]), np.arange(1, num_groups)
    )
    return list(
        map(
            _Histogram,
            *(
                np.split(np.asarray(counts[name]), group_starts)
                for name in _Histogram._fields
            ),
        )
    )


def stack_series(df: DataFrame, series: Iterable[Column]) -> DataFrame:
    """Unpivot expressions of the same type into the input format of ``order_statistics``."""
    return df.select(posexplode(array(*series)).alias("series", "value"))


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probability: float, rank_error: float = 0.0
) -> dict[str, Quantile]:
    """Compute a quantile of each column, ignoring nulls and interpolating linearly between adjacent ranks."""

    def get_fractional_rank(size: int) -> Fraction:
        return Fraction(str(probability)) * (size - 1) + 1

    def get_adjacent_ranks(sizes: list[int]) -> list[tuple[int, int]]:
        return [
            (
                math.floor(get_fractional_rank(size)),
                math.ceil(get_fractional_rank(size)),
            )
            for size in sizes
        ]

    series_df = stack_series(df, (col(name).cast("double") for name in columns))
    statistics = order_statistics(
        series_df, len(columns), get_adjacent_ranks, rank_error
    )
    return {
        name: Quantile(
            size,
            (
                lower + (upper - lower) * float(get_fractional_rank(size) % 1)
                if size
                else None
            ),
        )
        for name, (size, (lower, upper)) in zip(columns, statistics, strict=True)
    }
