"""Jobs that rank players by game outcome, predicted win probability or a user-specified score column."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull

from rolescout.cluster import checkpoint_dataframe, run_concurrently, stage_to_parquet
from rolescout.functions.columns import index_of_string, string_at_index
from rolescout.models import RoleModels
from rolescout.operators import attribution, features, percentiles, ranking, scoring
from rolescout.operators.joins import join_totals
from rolescout.operators.ranks import top_per_group
from rolescout.plans.features import derive_features, read_complete_rows, store_features
from rolescout.plans.ingestion import delivered_files, report_deliveries
from rolescout.plans.scoring import BEST_FAMILY, REPORT_FAMILY, load_features_and_models
from rolescout.schema import (
    DRAGON_KILLS,
    GAME_EVENTS,
    GAME_METADATA,
    MIN_GAMES,
    PLAYER_GAMES,
    SCORE,
)
from rolescout.sources import deliveries
from rolescout.sources.results import ResultStore
from rolescout.sources.tables import read_table, require_numeric

APPROX_PERCENTILE_ERROR = 0.005
SHORTLIST_SIZE = 5

# Columns required by a player summary, in addition to the score.
GAME_COLUMNS = ("game_id", "player_name")


def store_leaderboard(
    store: ResultStore, name: str, leaderboard: DataFrame
) -> DataFrame:
    """Write a leaderboard, its overall top 10 and its top 5 per role; return the leaderboard read from storage."""
    tables = {
        name: leaderboard,
        "top_players": ranking.top_players(leaderboard),
        "top_players_by_role": ranking.top_players_by_role(leaderboard),
    }
    return store.write_all(tables)[name]


def compute_model_percentiles(
    rows: DataFrame, models: RoleModels, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature row's win probability and its exact percentile within the role."""
    scored = stage_to_parquet(
        scoring.with_probability(rows, models, ["row_id", "role", *keep])
    )
    return percentiles.with_percentile(scored, SCORE, "probability", "role")


def performance_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row by its outcome percentile within the role, using the average rank for ties."""
    rows = read_complete_rows(spark, data_dir).select("row_id", "role", "win")
    return percentiles.with_discrete_percentile(rows, SCORE, "win", "role")


def player_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_games: int = MIN_GAMES,
) -> DataFrame:
    """Rank players with at least ``min_games`` games by mean outcome percentile and write the leaderboard."""
    leaderboard = _build_outcome_leaderboard(spark, data_dir, min_games)
    return store_leaderboard(
        ResultStore(spark, output_dir), "player_leaderboard", leaderboard
    )


def top_players(
    spark: SparkSession, data_dir: str, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return the top ten players on the leaderboard."""
    return ranking.top_players(_build_outcome_summary(spark, data_dir, min_games))


def top_players_by_role(
    spark: SparkSession, data_dir: str, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return the top five players in each of the five roles, grouped by primary (most played) role."""
    return ranking.top_players_by_role(
        _build_outcome_summary(spark, data_dir, min_games)
    )


def export_leaderboard_by_role(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the leaderboard as CSV partitioned by primary role and return the data read back from the files."""
    leaderboard = _build_outcome_leaderboard(spark, data_dir)
    exported = ResultStore(spark, output_dir).write_csv(
        "leaderboard_by_role",
        ranking.in_primary_roles(leaderboard),
        partition_by=["primary_role"],
    )
    # Leaderboard player names are never null, so a null read from CSV was originally an empty string.
    return exported.fillna("", ["player_name"])


def leaderboard_by_given_score(
    spark: SparkSession, data_dir: str, score: str = "kda", min_games: int = MIN_GAMES
) -> DataFrame:
    """Rank players by any numeric column of the feature table or the player rows, without normalising it."""
    players = read_table(spark, data_dir, PLAYER_GAMES)
    rows = features.with_derived_stats(
        features.filter_complete_rows(players), features.fit_caps(players)
    )
    if score == DRAGON_KILLS:
        rows = features.with_objective_counts(
            rows, features.count_objectives(read_table(spark, data_dir, GAME_EVENTS))
        )
    require_numeric(rows, score)
    return ranking.leaderboard(ranking.summarise_scores(rows, score, min_games))


def leaderboard_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest delivered files, then write the feature table and a leaderboard with mean KDA and total dragon kills."""
    store = ResultStore(spark, output_dir)
    chunks = deliveries.unpack_and_stage(
        delivered_files(spark, data_dir), [PLAYER_GAMES, GAME_EVENTS]
    )
    sources = report_deliveries(chunks, store)
    loaded_chunks = deliveries.filter_loaded_chunks(chunks, sources)
    players = deliveries.parse_player_records(
        loaded_chunks, sources, PLAYER_GAMES.required_in_file
    )
    events = deliveries.parse_records(
        loaded_chunks, GAME_EVENTS, GAME_EVENTS.required_in_file
    )

    rows = store_features(store, derive_features(stage_to_parquet(players), events))
    extra_aggs = {
        "mean_kda": F.sum("kda") / F.sum("num_rows"),
        "total_dragon_kills": F.sum(DRAGON_KILLS),
    }
    summary = ranking.summarise_standings(
        checkpoint_dataframe(ranking.standings(rows, totals=["kda", DRAGON_KILLS])),
        extras=[expr.alias(name) for name, expr in extra_aggs.items()],
    )
    return store.write(
        "player_leaderboard",
        ranking.leaderboard(summary).select(*ranking.BOARD_COLUMNS, *extra_aggs),
    )


def model_percentile(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str = REPORT_FAMILY,
) -> DataFrame:
    """Convert each row's win probability to a percentile within its role, so scores are comparable across roles."""
    return compute_model_percentiles(
        *load_features_and_models(spark, data_dir, model_dir, family)
    )


def approx_model_percentile(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str = REPORT_FAMILY,
) -> DataFrame:
    """Approximate ``model_percentile`` to within 0.005 without shuffling or sorting the scored rows."""
    rows, models = load_features_and_models(spark, data_dir, model_dir, family)
    scored = stage_to_parquet(
        scoring.with_probability(rows, models, ["row_id", "role"])
    )
    return percentiles.with_approx_percentile(
        scored, SCORE, "probability", "role", APPROX_PERCENTILE_ERROR
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    family: str = REPORT_FAMILY,
) -> DataFrame:
    """Rank players by role-normalised win probability and write the leaderboard."""
    leaderboard = _build_model_leaderboard(spark, data_dir, model_dir, family)
    return store_leaderboard(
        ResultStore(spark, output_dir), "model_leaderboard", leaderboard
    )


def scouting_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank players by each role's best model, report their strongest and weakest stats, and shortlist five per role."""
    rows, models = load_features_and_models(spark, data_dir, model_dir, BEST_FAMILY)
    mean_columns = {"mean_probability": "probability", "mean_score": SCORE}
    leaderboard = ranking.leaderboard(
        ranking.summarise_means(
            compute_model_percentiles(rows, models, GAME_COLUMNS), mean_columns
        )
    )
    players_with_model = ranking.in_primary_roles(leaderboard, list(models))
    shortlist = top_per_group(
        players_with_model,
        "role_place",
        [col("place")],
        ["primary_role"],
        SHORTLIST_SIZE,
    )

    # Compute attributions only for ranked players' primary-role rows, but use the average of all rows as the baseline.
    player_role_keys = players_with_model.select(
        "player_name", col("primary_role").alias("role")
    )
    primary_role_rows = join_totals(
        rows, player_role_keys, player_role_keys.columns, "left_semi"
    )
    attributions = attribution.feature_attributions(
        primary_role_rows,
        attribution.with_average_rows(rows, models),
        ["role", *GAME_COLUMNS],
    )
    strengths = attribution.player_strengths(attributions, min_games=0).drop(
        "role", "num_games"
    )

    family = string_at_index(
        (model.family for model in models.values()),
        index_of_string(models, col("primary_role")),
    )
    report = (
        leaderboard.join(
            shortlist.select("player_name", "role_place"), "player_name", "left"
        )
        .select(
            *leaderboard.columns,
            isnotnull("role_place").alias("is_shortlisted"),
            family.alias("family")
        )
        .join(strengths, "player_name", "left")
    )
    store = ResultStore(spark, output_dir)
    report = store.write("scouting_report", report)
    store.write(
        "shortlists", report.filter("is_shortlisted"), partition_by=["primary_role"]
    )
    return report


def ranking_comparison(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str = REPORT_FAMILY,
) -> DataFrame:
    """Compare the outcome and model leaderboards to find strong players on losing teams."""
    leaderboard_tasks = [
        partial(_build_outcome_leaderboard, spark, data_dir),
        partial(_build_model_leaderboard, spark, data_dir, model_dir, family),
    ]
    return ranking.compare_leaderboards(*run_concurrently(spark, leaderboard_tasks))


def top_players_by_league(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    family: str = REPORT_FAMILY,
) -> DataFrame:
    """Return the top five players per league by model score, for regional scouting."""
    scored = compute_model_percentiles(
        *load_features_and_models(spark, data_dir, model_dir, family), GAME_COLUMNS
    )
    return ranking.top_players_by_league(
        scored, read_table(spark, data_dir, GAME_METADATA)
    )


def _build_outcome_summary(
    spark: SparkSession, data_dir: str, min_games: int = MIN_GAMES
) -> DataFrame:
    return ranking.summarise_players(read_complete_rows(spark, data_dir), min_games)


def _build_outcome_leaderboard(
    spark: SparkSession, data_dir: str, min_games: int = MIN_GAMES
) -> DataFrame:
    return ranking.leaderboard(_build_outcome_summary(spark, data_dir, min_games))


def _build_model_leaderboard(
    spark: SparkSession, data_dir: str, model_dir: str | None, family: str
) -> DataFrame:
    scored = stage_to_parquet(
        compute_model_percentiles(
            *load_features_and_models(spark, data_dir, model_dir, family), GAME_COLUMNS
        )
    )
    summary = ranking.summarise_scores(
        scored, SCORE, extras=[avg("probability").alias("mean_probability")]
    )
    return ranking.leaderboard(summary).select(
        *ranking.BOARD_COLUMNS, "mean_probability"
    )


JOBS = (
    performance_percentile,
    player_leaderboard,
    top_players,
    top_players_by_role,
    export_leaderboard_by_role,
    leaderboard_by_given_score,
    leaderboard_from_files,
    model_percentile,
    approx_model_percentile,
    model_leaderboard,
    scouting_report,
    ranking_comparison,
    top_players_by_league,
)
