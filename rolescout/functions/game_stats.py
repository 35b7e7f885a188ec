"""Column expressions for per-player, per-game statistics."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide, when


def has_valid_label() -> Column:
    return col("win").isin(0, 1)


def outcome_label() -> Column:
    return when(col("win") == 1, "Win").when(col("win") == 0, "Loss")


def game_minutes() -> Column:
    return col("game_length") / 60.0


def per_minute(stat: str) -> Column:
    """Return a stat per minute of play, or null if the game length is zero or null."""
    return try_divide(col(stat), game_minutes())


def kda() -> Column:
    """Return (kills + assists) / deaths, treating zero deaths as one."""
    deaths = col("player_deaths")
    return (col("player_kills") + col("player_assists")) / when(
        deaths == 0, 1
    ).otherwise(deaths)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
