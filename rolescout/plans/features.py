"""Jobs that build the feature table and expose each intermediate step as a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rolescout.cluster import repartition_small_scan
from rolescout.operators import features, quality
from rolescout.schema import (
    CAPPED_STATS,
    GAME_EVENTS,
    OBJECTIVES,
    PLAYER_GAMES,
    RATES,
    ROLES,
)
from rolescout.sources.results import ResultStore
from rolescout.sources.tables import read_table, find_table_path

FEATURE_TABLE = "feature_table"

# Role values are dirty and partition paths cannot distinguish "" from null, so unknown roles share a partition.
_ROLE_PARTITION_COLUMN = "role_folder"
_OTHER_ROLES_PARTITION = "other"


def derive_features(
    players_df: DataFrame, events_df: DataFrame, caps: features.Caps | None = None
) -> DataFrame:
    """Build the feature table lazily from two table scans. Outlier caps are fitted eagerly unless provided."""
    caps = features.fit_caps(players_df) if caps is None else caps
    return features.build_features(
        repartition_small_scan(players_df, "row_id"),
        features.count_objectives(events_df),
        caps,
    )


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features from the match tables in ``data_dir``, or read its stored feature table if they are absent."""
    store = ResultStore(spark, data_dir)
    if store.has(FEATURE_TABLE) and not find_table_path(
        spark, data_dir, PLAYER_GAMES.name
    ):
        return read_stored_features(store)
    return derive_features(
        read_table(spark, data_dir, PLAYER_GAMES),
        read_table(spark, data_dir, GAME_EVENTS),
    )


def read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw player rows that qualify for the feature table, for jobs that need neither caps nor events."""
    return features.filter_complete_rows(read_table(spark, data_dir, PLAYER_GAMES))


def store_features(store: ResultStore, rows: DataFrame) -> DataFrame:
    """Write the feature table partitioned by role and read it back."""
    partition_value = when(col("role").isin(*ROLES), col("role")).otherwise(
        _OTHER_ROLES_PARTITION
    )
    store.write(
        FEATURE_TABLE,
        rows.withColumn(_ROLE_PARTITION_COLUMN, partition_value),
        partition_by=[_ROLE_PARTITION_COLUMN],
    )
    return read_stored_features(store)


def read_stored_features(store: ResultStore, *roles: str) -> DataFrame:
    """Read the stored feature table, optionally pruning partitions to a subset of the five roles."""
    features_df = store.read(FEATURE_TABLE)
    return (
        features_df.filter(col(_ROLE_PARTITION_COLUMN).isin(*roles))
        if roles
        else features_df
    ).drop(_ROLE_PARTITION_COLUMN)


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table used by the models and rankings.

    It contains the player rows with a valid label and no missing stats, with per-minute rates, capped
    outliers, KDA and dragon kills. Counts of the missing values that caused dropped rows are also written.
    """
    store = ResultStore(spark, output_dir)
    players_df = read_table(spark, data_dir, PLAYER_GAMES)
    store.write("missing_counts", quality.missing_counts(players_df))
    return store_features(
        store, derive_features(players_df, read_table(spark, data_dir, GAME_EVENTS))
    )


def per_minute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kills, gold and champion damage per minute for each labelled row to normalize for game length."""
    rates_df = features.get_valid_rows_with_rates(
        read_table(spark, data_dir, PLAYER_GAMES)
    )
    return rates_df.select("row_id", "win", "outcome_label", "game_length_min", *RATES)


def outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 99th percentile of each capped column."""
    return features.outlier_caps(read_table(spark, data_dir, PLAYER_GAMES))


def approx_outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 99th percentiles with a relative rank error of 0.001, usually in one pass at any scale."""
    return features.outlier_caps(
        read_table(spark, data_dir, PLAYER_GAMES), rank_error=0.001
    )


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value above its cap, along with its game and player, for manual review."""
    players_df = read_table(spark, data_dir, PLAYER_GAMES)
    caps = features.fit_caps(players_df)
    context_cols = ["game_id", "player_name", "role"]
    outliers_df = features.find_values_above_caps(
        features.get_valid_rows_with_rates(players_df), caps, ["row_id", *context_cols]
    )
    return outliers_df.select("row_id", "stat", *context_cols, "raw_value", "cap")


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the values of each labelled row to the caps so that outlier games do not skew the models."""
    players_df = read_table(spark, data_dir, PLAYER_GAMES)
    return features.with_caps(
        features.get_valid_rows_with_rates(players_df), features.fit_caps(players_df)
    ).select("row_id", *CAPPED_STATS)


def dragon_kill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dragon kills per game and player from the event log."""
    return features.count_objectives(read_table(spark, data_dir, GAME_EVENTS))


def objective_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player row with the player's individual dragon, baron, herald and tower kill counts."""
    players_df = read_table(spark, data_dir, PLAYER_GAMES).select(
        "row_id", "game_id", "player_id"
    )
    counts_df = features.count_objectives(
        read_table(spark, data_dir, GAME_EVENTS), list(OBJECTIVES)
    )
    return features.with_objective_counts(players_df, counts_df)


JOBS = (
    feature_table,
    per_minute_rates,
    outlier_caps,
    approx_outlier_caps,
    outlier_flags,
    cap_outliers,
    dragon_kill_counts,
    objective_contributions,
)
