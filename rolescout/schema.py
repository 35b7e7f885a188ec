"""Schemas of the match tables and the column groups used by each analysis step."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SEED = 42

# Per-game score column that rankings average. Player rows may supply a precomputed score under this name.
SCORE = "performance_percentile"

# Minimum number of games needed to assess a player reliably.
MIN_GAMES = 10

# Team positions. A separate model is trained for each.
ROLES = ("Top", "Jungle", "Mid", "Bot", "Support")

# Model families, in tie-breaking order.
FAMILIES = ("logistic", "forest", "boosted", "perceptron")

# Per-player, per-game stats. Team totals are excluded to prevent target leakage.
STATS = (
    "player_kills",
    "player_deaths",
    "player_assists",
    "total_minions_killed",
    "gold_earned",
    "level",
    "total_damage_dealt",
    "total_damage_dealt_to_champions",
    "total_damage_taken",
    "wards_placed",
    "largest_killing_spree",
    "largest_multi_kill",
)

# Maps each per-minute rate column to its source stat.
RATES = {
    "kills_per_min": "player_kills",
    "gold_per_min": "gold_earned",
    "damage_to_champ_per_min": "total_damage_dealt_to_champions",
}

# Per-player objective count columns and their source event types.
DRAGON_KILLS = "player_dragon_kills"
OBJECTIVES = {
    DRAGON_KILLS: "drake_kill",
    "player_baron_kills": "baron_kill",
    "player_herald_kills": "herald_kill",
    "player_tower_kills": "tower_kill",
}

# Numeric model inputs in feature vector order. The one-hot champion encoding follows them.
FEATURES = (*STATS, *RATES, DRAGON_KILLS)
CHAMPION_SLOT_PREFIX = "champion_name_"
NULL_CHAMPION_LABEL = "nan"

_STREAKS = ("largest_killing_spree", "largest_multi_kill")
DENSITY_RATES = ("kills_per_min", "gold_per_min")
CAPPED_STATS = (
    *(stat for stat in STATS if stat not in ("level", *_STREAKS)),
    "kills_per_min",
    "gold_per_min",
)
CORRELATION_STATS = (*(stat for stat in STATS if stat not in _STREAKS), "game_length")
HISTOGRAM_STATS = (
    "player_kills",
    "player_assists",
    "total_damage_dealt_to_champions",
    "wards_placed",
)


@dataclass(frozen=True)
class Table:
    """An input table definition: its schema, required columns and source CSV file name."""

    name: str
    schema: StructType
    required: tuple[str, ...]
    file_name: str | None = None

    @property
    def delivered_fields(self) -> list[StructField]:
        """The schema fields of the CSV file, excluding ``row_id``, which is assigned at load time."""
        return [field for field in self.schema if field.name != "row_id"]

    @property
    def required_in_file(self) -> list[str]:
        return [name for name in self.required if name != "row_id"]


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


PLAYER_ROW_COLUMNS = (
    "row_id",
    "game_id",
    "player_id",
    "player_name",
    "role",
    "champion_name",
    "win",
)

PLAYER_GAMES = Table(
    name="player_games",
    file_name="game_players_stats.csv",
    required=(*PLAYER_ROW_COLUMNS, "game_length", *STATS),
    schema=StructType(
        _fields(LongType(), "row_id", "game_id", "player_id")
        + _fields(StringType(), "player_name", "role", "champion_name")
        + _fields(IntegerType(), "win")
        + _fields(LongType(), "game_length", *STATS, "team_id")
        + _fields(StringType(), "team_name", "team_side")
        + _fields(LongType(), "team_kills", "tower_kills", "inhibitor_kills")
        + _fields(LongType(), "dragon_kills", "herald_kills", "baron_kills")
    ),
)

GAME_METADATA = Table(
    name="game_metadata",
    file_name="game_metadata.csv",
    required=("game_id", "league_name"),
    schema=StructType(
        _fields(LongType(), "game_id")
        + _fields(StringType(), "league_name")
        + _fields(LongType(), "blue_team_id", "red_team_id")
        + _fields(StringType(), "patch")
        + _fields(TimestampType(), "started_at")
        + _fields(StringType(), "notes")
    ),
)

GAME_EVENTS = Table(
    name="game_events",
    file_name="game_events.csv",
    required=("game_id", "event_type", "killer_id"),
    schema=StructType(
        _fields(LongType(), "event_id", "game_id")
        + _fields(StringType(), "event_type")
        + _fields(LongType(), "killer_id", "victim_id")
        + _fields(ArrayType(LongType()), "assist_ids")
        + _fields(StringType(), "detail")
        + _fields(TimestampType(), "event_time")
    ),
)

MATCH_TABLES = (PLAYER_GAMES, GAME_METADATA, GAME_EVENTS)

ARCHIVE_NAME = "data.zip"

MATCH_FILES = Table(
    name="match_files",
    required=("file_path", "file_bytes"),
    schema=StructType(
        _fields(StringType(), "file_path")
        + _fields(TimestampType(), "modified_at")
        + _fields(BinaryType(), "file_bytes")
    ),
)
