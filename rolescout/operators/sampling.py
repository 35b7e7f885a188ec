"""Exact-size splits, folds and samples that are independent of row order and partitioning.

Each operator computes a few sort key cutoffs and builds a column expression that compares each
row's key with them. Input rows are not shuffled, and task retries are deterministic.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, get, lit, row_number, when

from rolescout.functions.columns import (
    index_of_string,
    numeric_array_literal,
    random_key,
)
from rolescout.operators.quantiles import (
    OrderStatistics,
    order_statistics,
    stack_series,
)
from rolescout.schema import ROLES, SEED

TEST_FRACTION = 0.2
NUM_FOLDS = 3
SAMPLE_SIZE = 1000
BACKGROUND_SIZE = 50


def held_out_flag(
    df: DataFrame,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
    roles: Sequence[str] = ROLES,
) -> Column:
    """Flag a pseudo-random ``fraction`` of each role's rows (rounded up) as test rows, stratified by outcome."""

    def get_test_sizes(sizes: list[int]) -> list[list[int]]:
        test_sizes = []
        for losses, wins in batched(sizes, 2):
            test_size = math.ceil(Fraction(str(fraction)) * (losses + wins))
            test_wins = round(Fraction(test_size * wins, max(losses + wins, 1)))
            test_sizes += [[test_size - test_wins], [test_wins]]
        return test_sizes

    sort_key = random_key("split", seed)
    stratum = _stratum(roles)
    cutoffs = order_statistics(
        _keys(df, stratum, sort_key), 2 * len(roles), get_test_sizes
    )
    return coalesce(sort_key <= _get_group_cutoff(cutoffs, 0, stratum), lit(False))


def fold_number(
    df: DataFrame, num_folds: int = NUM_FOLDS, roles: Sequence[str] = ROLES
) -> Column:
    """Assign 0-based folds as contiguous ``row_id`` blocks within each role and outcome, larger folds first."""

    def get_boundary_ranks(sizes: list[int]) -> list[list[int]]:
        return [
            [
                fold * (size // num_folds) + min(size % num_folds, fold)
                for fold in range(1, num_folds)
            ]
            for size in sizes
        ]

    row_id, stratum = col("row_id"), _stratum(roles)
    cutoffs = order_statistics(
        _keys(df, stratum, row_id), 2 * len(roles), get_boundary_ranks
    )
    return sum(
        (row_id > _get_group_cutoff(cutoffs, fold, stratum)).cast("int")
        for fold in range(num_folds - 1)
    )


def build_first_n_flags(
    df: DataFrame, predicates: Sequence[Column], sizes: Sequence[int]
) -> list[list[Column]]:
    """For each predicate and size, build a flag for the first ``size`` matching rows by ``row_id``."""
    row_id = col("row_id")
    cutoffs = order_statistics(
        stack_series(df, (when(predicate, row_id) for predicate in predicates)),
        len(predicates),
        lambda counts: [[min(size, count) for size in sizes] for count in counts],
    )
    return [
        [
            lit(False) if cutoff is None else predicate & (row_id <= cutoff)
            for cutoff in group_stats.values
        ]
        for predicate, group_stats in zip(predicates, cutoffs, strict=True)
    ]


def sample_per_role(
    df: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Sample up to ``size`` rows per role without replacement, numbered from 1 in the ``draw`` column."""
    sort_key = random_key("sample", seed)
    role_index = index_of_string(roles, col("role"))
    cutoffs = order_statistics(
        _keys(df, role_index, sort_key),
        len(roles),
        lambda counts: [[min(size, count)] for count in counts],
    )
    sample_df = df.filter(sort_key <= _get_group_cutoff(cutoffs, 0, role_index))
    return sample_df.withColumn(
        "draw", row_number().over(Window.partitionBy("role").orderBy(sort_key))
    )


def _stratum(roles: Sequence[str]) -> Column:
    """Return the stratum index for a row's role and outcome: even for losses, odd for wins."""
    return 2 * index_of_string(roles, col("role")) + col("win")


def _keys(df: DataFrame, group_index: Column, sort_key: Column) -> DataFrame:
    return df.select(group_index.alias("series"), sort_key.alias("value"))


def _get_group_cutoff(
    statistics: Sequence[OrderStatistics], rank_index: int, group_index: Column
) -> Column:
    """Return the sort key at one of the target ranks of the row's group, or null if there is none."""
    return get(
        numeric_array_literal(
            [group_stats.values[rank_index] for group_stats in statistics]
        ),
        group_index,
    )
