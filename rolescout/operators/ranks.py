"""Row numbering and top-N selection for groups that are too large for a single task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from rolescout.cluster import checkpoint_dataframe
from rolescout.operators.bounded import collect_bounded, lookup_table

_MAX_RANGES = 1_000_000


def with_position(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number over a total ordering, globally or within a few groups with non-null keys.

    A window function would sort each group in a single task. Instead, each task sorts one range partition,
    and the row counts of the preceding partitions are added as an offset.
    """
    # Checkpoint so that recomputation cannot change the sampled partition bounds or the generated IDs.
    sorted_df = checkpoint_dataframe(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    ranges_df = sorted_df.groupBy("_range", *group_cols).agg(
        F.min("_serial").alias("_offset"), count("*")
    )

    running_counts: Counter[tuple] = Counter()
    offsets = []
    for partition_id, *group_key, first_id, row_count in sorted(
        collect_bounded(ranges_df, "sorted ranges", _MAX_RANGES)
    ):
        offsets.append(
            (partition_id, *group_key, running_counts[tuple(group_key)] + 1 - first_id)
        )
        running_counts[tuple(group_key)] += row_count

    joined_df = sorted_df.join(
        lookup_table(df.sparkSession, offsets, ranges_df.schema[:-1]),
        ["_range", *group_cols],
    )
    return joined_df.select(
        *df.columns, (col("_serial") + col("_offset")).alias(output_col)
    )


def top_per_group(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    group_cols: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based row number.

    Spark also applies the limit on the map side, so a skewed group shuffles only ``limit`` rows per task.
    """
    ranked_df = df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.filter(col(output_col) <= limit)
