"""Streaming jobs that process all available input through a live view, then stop and return the view's table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from rolescout.operators import features, leagues
from rolescout.plans.scoring import BEST_FAMILY, REPORT_FAMILY, select_best_models
from rolescout.schema import GAME_EVENTS, GAME_METADATA, MATCH_FILES, PLAYER_GAMES
from rolescout.sources.model_tables import load_families, load_models
from rolescout.sources.results import ResultStore
from rolescout.sources.tables import read_table
from rolescout.streaming import views
from rolescout.streaming.delivery_log import DeliveryLog
from rolescout.streaming.feeds import open_table_stream


def stream_dragon_kills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update dragon kill counts per player and game as events arrive."""
    store = ResultStore(spark, output_dir)
    return views.dragon_kills(
        open_table_stream(store, data_dir, GAME_EVENTS), store
    ).catch_up()


def stream_dragon_feature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each player row's dragon feature as player rows and events arrive on independent streams."""
    store = ResultStore(spark, output_dir)
    players_df = open_table_stream(store, data_dir, PLAYER_GAMES)
    events_df = open_table_stream(store, data_dir, GAME_EVENTS)
    return views.dragon_feature(players_df, events_df, store).catch_up()


def stream_outcomes_by_league(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update win and loss counts per league as player rows arrive. Game metadata is static."""
    store = ResultStore(spark, output_dir)
    metadata_df = read_table(spark, data_dir, GAME_METADATA)
    listings_df = store.ensure(
        "league_listings",
        lambda: views.cluster_by_game(leagues.league_listings(metadata_df)),
    )
    return views.outcomes_by_league(
        open_table_stream(store, data_dir, PLAYER_GAMES), listings_df, store
    ).catch_up()


def stream_player_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the player leaderboard incrementally as games arrive, without rereading historical data."""
    store = ResultStore(spark, output_dir)
    return views.player_leaderboard(
        open_table_stream(store, data_dir, PLAYER_GAMES), store
    ).catch_up()


def stream_win_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    family: str = REPORT_FAMILY,
) -> DataFrame:
    """Score player rows as they arrive, using static outlier caps and dragon counts."""
    store = ResultStore(spark, output_dir)
    caps, counts_df = _ensure_caps_and_counts(store, data_dir)
    if family == BEST_FAMILY:
        history_df = features.build_features(
            read_table(spark, data_dir, PLAYER_GAMES), counts_df, caps
        )
        models = select_best_models(
            history_df, load_families(spark, model_dir or data_dir)
        )
    else:
        models = load_models(spark, model_dir or data_dir, family)
    return views.win_probability(
        open_table_stream(store, data_dir, PLAYER_GAMES), counts_df, caps, models, store
    ).catch_up()


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Track the saved models' accuracy and F1, overall and by month, to detect model drift."""
    store = ResultStore(spark, output_dir)
    metadata_df = read_table(spark, data_dir, GAME_METADATA)
    caps, counts_df = _ensure_caps_and_counts(store, data_dir)
    game_starts_df = store.ensure(
        "game_starts", lambda: views.cluster_by_game(leagues.game_starts(metadata_df))
    )
    players_df = open_table_stream(store, data_dir, PLAYER_GAMES)
    families = load_families(spark, model_dir or data_dir)
    return views.model_metrics(
        players_df, counts_df, game_starts_df, caps, families, store
    ).catch_up()


def stream_match_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered files as they arrive, publishing a folder's records once it is complete."""
    store = ResultStore(spark, output_dir)
    return (
        DeliveryLog(store)
        .follow(open_table_stream(store, data_dir, MATCH_FILES))
        .catch_up()
    )


def _ensure_caps_and_counts(
    store: ResultStore, data_dir: str
) -> tuple[features.Caps, DataFrame]:
    """Return outlier caps and dragon counts, saving them before the stream starts so restarts reuse them."""
    history_df, events_df = (
        read_table(store.spark, data_dir, table)
        for table in (PLAYER_GAMES, GAME_EVENTS)
    )
    caps_df = store.ensure("outlier_caps", lambda: features.outlier_caps(history_df))
    counts_df = store.ensure(
        "fixed_dragon_counts",
        lambda: views.cluster_by_game(features.count_objectives(events_df)),
    )
    return features.collect_caps(caps_df), counts_df


JOBS = (
    stream_dragon_kills,
    stream_dragon_feature,
    stream_outcomes_by_league,
    stream_player_leaderboard,
    stream_win_probability,
    stream_model_metrics,
    stream_match_files,
)
