"""Feature scaling and champion encoding, fitted on training data only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
    zip_with,
)

from rolescout.functions.columns import record
from rolescout.operators.bounded import broadcast_if_small
from rolescout.operators.ranks import with_position
from rolescout.schema import CHAMPION_SLOT_PREFIX, FEATURES, NULL_CHAMPION_LABEL

# Rounding errors from merging partial aggregates give a constant column a tiny nonzero standard deviation.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def fit_feature_scaling(
    train_df: DataFrame, group_cols: Sequence[str] = ("role",)
) -> DataFrame:
    """Compute feature ``means`` and ``scales`` (population standard deviation, or 1 if constant) per group."""

    def get_scale(mean: Column, stddev: Column) -> Column:
        return when(
            stddev > _CONSTANT_FEATURE_TOLERANCE * F.abs(mean), stddev
        ).otherwise(1.0)

    moments_df = train_df.groupBy(*group_cols).agg(
        array(*map(avg, FEATURES)).alias("means"),
        array(*map(stddev_pop, FEATURES)).alias("deviations"),
    )
    return moments_df.select(
        *group_cols, "means", zip_with("means", "deviations", get_scale).alias("scales")
    )


def standardize(df: DataFrame, scaling_df: DataFrame) -> DataFrame:
    """Replace each feature with its z-score within the role."""
    scaled = {
        name: (col(name) - col("means")[slot]) / col("scales")[slot]
        for slot, name in enumerate(FEATURES)
    }
    return (
        df.join(broadcast_if_small(scaling_df), "role")
        .withColumns(scaled)
        .select(*df.columns)
    )


def fit_champion_categories(train_df: DataFrame) -> DataFrame:
    """Assign a ``category_index`` to each role's distinct champions, in code point order with nulls last."""
    distinct_df = train_df.select("role", "champion_name").distinct()
    indexed_df = with_position(
        distinct_df, "position", [asc_nulls_last("champion_name")], ["role"]
    )
    return indexed_df.select(
        "role",
        "champion_name",
        (col("position") - 1).cast("int").alias("category_index"),
    )


def one_hot_encode(df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Add ``category_index`` (the active one-hot index, null for an unseen champion) and ``num_categories``."""
    # A struct join key is null-safe, so null champions match each other.
    join_key = struct("role", "champion_name").alias("_category")
    index_df = broadcast_if_small(categories_df).select(join_key, "category_index")
    counts_df = broadcast_if_small(
        categories_df.groupBy("role").agg(
            count("*").cast("int").alias("num_categories")
        )
    )
    encoded_df = (
        df.select("*", join_key)
        .join(index_df, "_category", "left")
        .join(counts_df, "role")
    )
    return encoded_df.select(*df.columns, "category_index", "num_categories")


def unpivot_feature_slots(encoded_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot features into ``slot``, ``feature`` and ``slot_value``, omitting inactive one-hot indicators.

    Expects the output of ``standardize`` and ``one_hot_encode``.
    """
    champion = concat(
        lit(CHAMPION_SLOT_PREFIX), coalesce("champion_name", lit(NULL_CHAMPION_LABEL))
    )
    slots = [
        record(slot=lit(i), feature=lit(name), slot_value=col(name))
        for i, name in enumerate(FEATURES)
    ]
    slots.append(
        record(
            slot=col("category_index") + len(FEATURES),
            feature=champion,
            slot_value=lit(1.0),
        )
    )
    return encoded_df.select(*id_cols, inline(array(*slots))).filter(
        col("slot").isNotNull()
    )
