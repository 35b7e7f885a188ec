"""Build the feature table used by models and rankings from raw player rows and events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    when,
)

from rolescout.functions import game_stats
from rolescout.functions.columns import record
from rolescout.operators.bounded import collect_bounded, local_table
from rolescout.operators.joins import join_totals
from rolescout.operators.quantiles import column_quantiles
from rolescout.schema import (
    CAPPED_STATS,
    DRAGON_KILLS,
    FEATURES,
    OBJECTIVES,
    PLAYER_ROW_COLUMNS,
    RATES,
    ROLES,
    SCORE,
    STATS,
)

CAP_QUANTILE = 0.99

type Caps = Mapping[str, float | None]


def filter_valid_labels(players: DataFrame) -> DataFrame:
    """Keep rows labeled as a win or a loss."""
    return players.filter(game_stats.has_valid_label())


def filter_complete_rows(players: DataFrame) -> DataFrame:
    """Keep the raw rows eligible for the feature table. Eligibility does not depend on caps or events."""
    return filter_valid_labels(players).filter(
        game_stats.all_not_null(STATS) & (col("game_length") != 0)
    )


def filter_roles(df: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    return df.filter(col("role").isin(list(roles)))


def with_rates(df: DataFrame) -> DataFrame:
    """Add the outcome label, game length in minutes and per-minute rates."""
    return df.withColumns(
        {
            "outcome_label": game_stats.outcome_label(),
            "game_length_min": game_stats.game_minutes(),
            **{rate: game_stats.per_minute(stat) for rate, stat in RATES.items()},
        }
    )


def get_valid_rows_with_rates(players: DataFrame) -> DataFrame:
    """Return validly labeled rows with rates, for exploration and fitting caps. Values are uncapped and nullable."""
    return with_rates(filter_valid_labels(players))


def outlier_caps(
    players: DataFrame,
    columns: Sequence[str] = CAPPED_STATS,
    quantile: float = CAP_QUANTILE,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute each column's upper quantile across all roles as ``stat``, ``value_count`` and ``cap``.

    Quantiles are exact by default.
    """
    quantiles = column_quantiles(
        get_valid_rows_with_rates(players), columns, quantile, rank_error
    )
    rows = [(name, *result) for name, result in quantiles.items()]
    return local_table(
        players.sparkSession, rows, "stat string, value_count long, cap double"
    )


def collect_caps(caps_df: DataFrame) -> Caps:
    """Collect a stored caps table into a dict, so batch and streaming jobs can apply it without a join."""
    return {
        row.stat: row.cap for row in collect_bounded(caps_df, "capped columns", 1000)
    }


def fit_caps(
    players: DataFrame,
    columns: Sequence[str] = CAPPED_STATS,
    quantile: float = CAP_QUANTILE,
) -> Caps:
    """Compute exact outlier caps, keyed by column name."""
    return {
        name: result.value
        for name, result in column_quantiles(
            get_valid_rows_with_rates(players), columns, quantile
        ).items()
    }


def with_caps(df: DataFrame, caps: Caps) -> DataFrame:
    """Clip each column to its cap. Nulls are preserved, whereas ``least`` would replace them with the cap."""

    def clip_upper(value: Column, cap: float | None) -> Column:
        return value if cap is None else when(value > cap, cap).otherwise(value)

    return df.withColumns(
        {name: clip_upper(col(name).cast("double"), cap) for name, cap in caps.items()}
    )


def find_values_above_caps(
    df: DataFrame, caps: Caps, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value above its cap, with ``id_cols``, ``stat``, ``raw_value`` and ``cap``."""
    values = [
        record(
            stat=lit(name),
            raw_value=col(name).cast("double"),
            cap=lit(cap).cast("double"),
        )
        for name, cap in caps.items()
    ]
    has_outlier = greatest(
        lit(False), *(value["raw_value"] > value["cap"] for value in values)
    )
    return (
        df.filter(has_outlier)
        .select(*id_cols, inline(array(*values)))
        .filter(col("raw_value") > col("cap"))
    )


def count_objectives(
    events_df: DataFrame, objectives: Sequence[str] = (DRAGON_KILLS,)
) -> DataFrame:
    """Count the given objectives per ``game_id`` and ``killer_id``. Supports batch and streaming input."""
    event_type = col("event_type")
    return (
        events_df.filter(event_type.isin([OBJECTIVES[name] for name in objectives]))
        .filter(game_stats.all_not_null(["game_id", "killer_id"]))
        .groupBy("game_id", "killer_id")
        .agg(
            *(
                count_if(event_type == OBJECTIVES[name]).alias(name)
                for name in objectives
            )
        )
    )


def with_objective_counts(df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join the output of ``count_objectives`` to player rows, defaulting to 0. Preserves the row count."""
    objectives = [name for name in counts_df.columns if name in OBJECTIVES]
    joined_df = join_totals(
        df,
        counts_df.withColumnRenamed("killer_id", "player_id"),
        ["game_id", "player_id"],
        "left",
    )
    return joined_df.select(
        *df.columns, *(coalesce(name, lit(0)).alias(name) for name in objectives)
    )


def with_derived_stats(df: DataFrame, caps: Caps) -> DataFrame:
    """Add rates, apply caps, then add KDA. Order matters: rates use raw stats and KDA uses capped stats."""
    return with_caps(with_rates(df), caps).withColumn("kda", game_stats.kda())


def build_features(
    players: DataFrame, counts_df: DataFrame, caps: Caps, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table from batch or streaming player rows and their dragon kill counts.

    An existing score column is passed through.
    """
    df = with_objective_counts(filter_complete_rows(players), counts_df)
    score_cols = [SCORE] if SCORE in players.columns else []
    return with_derived_stats(df, caps).select(
        *PLAYER_ROW_COLUMNS, *FEATURES, "kda", *score_cols, *extra_cols
    )
