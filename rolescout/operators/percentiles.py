"""Percentile ranks and medians for groups that are too large for a single task.

A window partitioned by role would sort the whole table in just five tasks. Instead, these operators bucket
values into ranges, count the rows in each, and offset ranks by the cumulative count of the lower ranges.
A percentile is a row's ascending rank within its group, with ties averaged, divided by the group size.
Rows with a null group or value are kept and get a null percentile.
"""

import math
from collections.abc import Collection

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    rank,
    when,
    xxhash64,
)

from rolescout.cluster import get_shuffle_parallelism
from rolescout.functions.columns import numeric_array_literal
from rolescout.functions.game_stats import all_not_null
from rolescout.operators.bounded import broadcast_if_small, collect_bounded
from rolescout.schema import SEED

_RANGES_PER_TASK = 2
_SAMPLES_PER_RANGE = 20
_MAX_SKETCHED_GROUPS = 100


def compute_midrank_percentiles(
    counts_df: DataFrame, output_col: str, value_col: str, group_col: str
) -> DataFrame:
    """Compute each value's midrank percentile from ``num_rows`` counts per group and value."""
    group_window = Window.partitionBy(group_col)
    num_rows = col("num_rows")
    midrank = F.sum(num_rows).over(group_window.orderBy(value_col)) - (num_rows - 1) / 2
    percentile = midrank / F.sum(num_rows).over(group_window)
    return counts_df.filter(all_not_null([group_col, value_col])).select(
        group_col, value_col, percentile.alias(output_col)
    )


def with_discrete_percentile(
    df: DataFrame, output_col: str, value_col: str, group_col: str
) -> DataFrame:
    """Add the exact percentile of a low-cardinality column, such as the label, without shuffling input rows."""
    counts_df = df.groupBy(group_col, value_col).agg(count("*").alias("num_rows"))
    percentiles_df = broadcast_if_small(
        compute_midrank_percentiles(counts_df, output_col, value_col, group_col)
    )
    return df.join(percentiles_df, [group_col, value_col], "left").select(
        *df.columns, output_col
    )


def with_percentile(
    df: DataFrame, output_col: str, value_col: str, group_col: str
) -> DataFrame:
    """Add the exact percentile of any double column. ``df`` must have a ``row_id`` and should be materialized."""
    bucketed_df = _with_range_index(df, value_col, _sample_range_bounds(df, value_col))

    # A frequent value gets its own range and needs no sorting, so its rows can be salted across tasks.
    salt = when(~col("_tied"), 0).otherwise(
        pmod(xxhash64("row_id"), lit(get_shuffle_parallelism(df.sparkSession)))
    )
    range_window = Window.partitionBy(group_col, "_range", "_salt").orderBy(value_col)
    rank_in_range = when(col("_tied"), (col("_held") + 1) / 2).otherwise(
        (rank().over(range_window) + count("*").over(range_window)) / 2
    )
    return (
        bucketed_df.join(
            broadcast_if_small(_range_sizes(bucketed_df, value_col, group_col)),
            [group_col, "_range"],
            "left",
        )
        .withColumn("_salt", salt)
        .select(
            *df.columns,
            ((col("_below") + rank_in_range) / col("_size")).alias(output_col)
        )
    )


def with_approx_percentile(
    df: DataFrame, output_col: str, value_col: str, group_col: str, error: float
) -> DataFrame:
    """Approximate ``with_percentile`` to within ``error`` without shuffling or sorting input rows.

    Only a small number of groups is supported. All rows in a narrow value range share its midrank, so
    estimates are monotonically non-decreasing and equal values get equal estimates.
    """
    num_bins = math.ceil(1 / error)
    sketch = percentile_approx(
        value_col,
        numeric_array_literal([i / num_bins for i in range(num_bins + 1)]),
        10 * num_bins,
    )
    sketches_df = (
        df.filter(all_not_null([group_col, value_col]))
        .groupBy(group_col)
        .agg(sketch.alias("cuts"))
    )
    bounds = {
        bound
        for row in collect_bounded(sketches_df, "groups", _MAX_SKETCHED_GROUPS)
        for bound in row.cuts
    }
    return with_discrete_percentile(
        _with_range_index(df, value_col, bounds), output_col, "_range", group_col
    ).drop("_range")


def group_medians(
    df: DataFrame, output_col: str, value_col: str, group_col: str
) -> DataFrame:
    """Compute each group's exact median, shuffling and sorting only the distinct values in its median range."""

    def contains_median(offset: Column, row_count: Column) -> Column:
        return col("_size").between(2 * offset, 2 * (offset + row_count))

    bucketed_df = _with_range_index(
        df.select(group_col, value_col), value_col, _sample_range_bounds(df, value_col)
    )
    median_ranges_df = _range_sizes(bucketed_df, value_col, group_col).filter(
        contains_median(col("_below"), col("_held"))
    )
    running_count = col("_below") + F.sum("count").over(
        Window.partitionBy(group_col, "_range").orderBy(value_col)
    )
    return (
        bucketed_df.join(broadcast_if_small(median_ranges_df), [group_col, "_range"])
        .groupBy(group_col, "_range", "_below", "_size", value_col)
        .count()
        .withColumn("_below", running_count - col("count"))
        .filter(contains_median(col("_below"), col("count")))
        .groupBy(group_col)
        .agg(avg(value_col).alias(output_col))
    )


def _sample_range_bounds(df: DataFrame, value_col: str) -> set[float]:
    """Sample bounds for ranges with roughly equal row counts. They affect load balancing only, not results."""
    values_df = df.select(value_col).filter(col(value_col).isNotNull())
    sample_size = (
        get_shuffle_parallelism(df.sparkSession) * _RANGES_PER_TASK * _SAMPLES_PER_RANGE
    )
    samples = values_df.sample(
        sample_size / max(values_df.count(), sample_size), SEED
    ).toArrow()[value_col]
    return set(samples.sort().to_pylist()[::_SAMPLES_PER_RANGE])


def _with_range_index(
    df: DataFrame, value_col: str, bounds: Collection[float]
) -> DataFrame:
    """Bucketize values by ``bounds`` into a ``_range`` index. Each boundary value gets its own range."""
    # Bucketizer orders -0.0 before 0.0. Using -0.0 as the only zero split keeps both in the same range.
    splits = sorted(
        {
            -math.inf,
            -0.0,
            math.inf,
            *bounds,
            *(math.nextafter(bound, math.inf) for bound in bounds),
        }
    )
    return Bucketizer(
        splits=splits, inputCol=value_col, outputCol="_range", handleInvalid="keep"
    ).transform(df)


def _range_sizes(bucketed_df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Compute statistics per group and range.

    Return the row count (``_held``), whether all values are equal (``_tied``), the group's row count in
    lower ranges (``_below``) and the group's total row count (``_size``).
    """
    group_window = Window.partitionBy(group_col)
    return (
        bucketed_df.filter(all_not_null([group_col, value_col]))
        .groupBy(group_col, "_range")
        .agg(
            count("*").alias("_held"),
            (F.min(value_col) == F.max(value_col)).alias("_tied"),
        )
        .withColumn(
            "_below", F.sum("_held").over(group_window.orderBy("_range")) - col("_held")
        )
        .withColumn("_size", F.sum("_held").over(group_window))
    )
