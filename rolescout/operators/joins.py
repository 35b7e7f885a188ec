"""Joins where both sides grow with the input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def join_totals(
    df: DataFrame, totals_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to totals aggregated by the join keys, allowing Spark's skew join optimization to apply.

    Adaptive query execution (AQE) splits skewed partitions only if both join sides read directly from a
    shuffle. An aggregate already partitioned by the join keys is not reshuffled, which would leave all
    rows with a hot key or null keys in one task. Replacing its keys with equivalent expressions forces
    a shuffle on the smaller, aggregated side.
    """
    return df.join(
        totals_df.withColumns({key: greatest(key, key) for key in join_keys}),
        list(join_keys),
        how,
    )
