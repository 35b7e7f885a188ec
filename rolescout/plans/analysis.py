"""Resumable end-to-end analysis pipeline, from match tables or their CSV files to output tables."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rolescout.cluster import run_concurrently
from rolescout.errors import InvalidInputError, MissingInputError
from rolescout.filesystem import FileSystem
from rolescout.operators import features, quality, ranking
from rolescout.plans import explanation, exploration, ingestion, training
from rolescout.plans.features import (
    FEATURE_TABLE,
    derive_features,
    store_features,
    read_stored_features,
)
from rolescout.schema import MATCH_FILES, MATCH_TABLES, ROLES
from rolescout.sources import deliveries
from rolescout.sources.model_tables import load_best_models
from rolescout.sources.results import ResultStore
from rolescout.sources.tables import MatchTables, read_match_tables, find_table_path
from rolescout.training import grids
from rolescout.training.dataset import select_trainable_rows

MAIN_RESULTS = (
    "table_profile",
    "class_balance",
    "histogram_by_outcome",
    "correlation_matrix",
    "density_by_outcome",
    "outcomes_by_league",
    "missing_counts",
    FEATURE_TABLE,
    "train_role_models",
    "test_confusion",
    "learning_curves",
    "top_features",
    "player_leaderboard",
    "top_players",
    "top_players_by_role",
)

# Written after the input has been loaded and validated.
_SETTINGS = "run_settings"


class _TuningSettings(NamedTuple):
    space: Mapping[str, grids.Candidates]
    sample_size: int | None


def full_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Mapping[str, Iterable[int]] | None = None,
    sample_size: int | None = None,
) -> DataFrame:
    """Explore the data, build features, tune, diagnose and explain the role models, and rank the players.

    ``data_dir`` contains the three match tables or their CSV files, optionally zipped. Each result is
    written as a table under ``output_dir``; the returned DataFrame lists the main ones with their row counts.
    A rerun on the same directories builds only the tables that the previous run did not finish, and
    fails if the input has changed.
    ``candidates`` restricts the hyperparameter search, and ``sample_size`` limits the rows explained per role.
    """
    store = ResultStore(spark, output_dir)
    effort = _TuningSettings(grids.search_space(candidates), sample_size)
    settings = _serialize_run_settings(spark, data_dir, effort)
    store.require_same(_SETTINGS, settings)
    tables = _load_match_tables(store, data_dir)
    store.record(_SETTINGS, settings)
    run_concurrently(
        spark,
        [
            partial(_run_exploration, store, tables),
            partial(_run_modeling_and_ranking, store, tables, effort),
        ],
    )

    row_count = count("*").alias("row_count")
    count_dfs = [
        store.read(name).select(lit(name).alias("output_name"), row_count)
        for name in MAIN_RESULTS
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def _serialize_run_settings(
    spark: SparkSession, data_dir: str, effort: _TuningSettings
) -> str:
    """Serialize the input versions and tuning settings as JSON. A run can resume only if these are unchanged."""
    fs = FileSystem(spark, data_dir)
    table_paths = [
        path
        for table in (*MATCH_TABLES, MATCH_FILES)
        if (path := find_table_path(spark, data_dir, table.name))
    ]
    versions = {
        fs.absolute(path): fs.version(path)
        for path in table_paths or filter(fs.exists, [data_dir])
    }
    candidate_ids = {
        family: list(candidates) for family, candidates in effort.space.items()
    }
    return json.dumps(
        {
            "input": versions,
            "candidates": candidate_ids,
            "sample_size": effort.sample_size,
        }
    )


def _load_match_tables(store: ResultStore, data_dir: str) -> MatchTables:
    spark = store.spark
    if any(find_table_path(spark, data_dir, table.name) for table in MATCH_TABLES):
        return read_match_tables(spark, data_dir)
    if not store.has(_SETTINGS):
        chunks_df = deliveries.unpack_and_stage(
            ingestion.delivered_files(spark, data_dir)
        )
        sources_df = ingestion.report_deliveries(chunks_df, store)
        _validate_deliveries(chunks_df, sources_df, data_dir)
        ingestion.store_match_tables(chunks_df, sources_df, store)
    return read_match_tables(spark, store.root)


def _validate_deliveries(
    chunks_df: DataFrame, sources_df: DataFrame, data_dir: str
) -> None:
    if sources_df.filter("loaded").isEmpty():
        incomplete_folder = deliveries.find_incomplete_folders(sources_df).first()
        missing_files = (
            incomplete_folder.missing_files
            if incomplete_folder
            else ", ".join(table.file_name for table in MATCH_TABLES)
        )
        raise MissingInputError(
            f"{data_dir} holds no match tables and no complete delivery; missing: {missing_files}"
        )
    for table in MATCH_TABLES:
        if missing_cols := deliveries.find_missing_columns(
            deliveries.filter_loaded_chunks(chunks_df, sources_df), table
        ):
            raise InvalidInputError(
                f"{table.file_name} lacks required columns: {', '.join(missing_cols)}"
            )


def _ensure_tables(
    store: ResultStore, builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    run_concurrently(
        store.spark,
        [partial(store.ensure, name, build) for name, build in builders.items()],
    )


def _run_exploration(store: ResultStore, tables: MatchTables) -> None:
    chart_builders = exploration.chart_tables(tables.player_games, tables.game_metadata)
    quality_builders = {
        "table_profile": partial(quality.table_profile, tables._asdict()),
        "table_previews": partial(quality.table_previews, tables._asdict()),
        "missing_counts": partial(quality.missing_counts, tables.player_games),
    }
    _ensure_tables(
        store,
        quality_builders
        | {
            name: build
            for name, build in chart_builders.items()
            if name in MAIN_RESULTS
        },
    )


def _run_modeling_and_ranking(
    store: ResultStore, tables: MatchTables, effort: _TuningSettings
) -> None:
    if not store.has(FEATURE_TABLE):
        caps = features.collect_caps(
            store.ensure(
                "outlier_caps", partial(features.outlier_caps, tables.player_games)
            )
        )
        store_features(
            store, derive_features(tables.player_games, tables.game_events, caps)
        )
    stages = [
        partial(_train_and_explain, store, effort),
        partial(_ensure_learning_curves, store),
        partial(_run_ranking, store),
    ]
    run_concurrently(store.spark, stages)


def _train_and_explain(store: ResultStore, effort: _TuningSettings) -> None:
    features_df = read_stored_features(store, *ROLES)
    if not store.has("train_role_models"):
        training.store_best_models(
            store, select_trainable_rows(features_df), effort.space
        )
    if not store.has("top_features"):
        models = load_best_models(store.spark, store.root)
        importance_df = explanation.store_explanations(
            store, features_df, models, effort.sample_size
        )
        store.write("top_features", importance_df.filter("is_top").drop("is_top"))


def _ensure_learning_curves(store: ResultStore) -> None:
    if not store.has("learning_curves"):
        training.store_learning_curves(
            store,
            select_trainable_rows(read_stored_features(store, training.CURVE_ROLE)),
        )


def _run_ranking(store: ResultStore) -> None:
    features_df = read_stored_features(store)
    leaderboard_df = store.ensure(
        "player_leaderboard",
        lambda: ranking.leaderboard(ranking.summarise_players(features_df)),
    )
    store.ensure("top_players", partial(ranking.top_players, leaderboard_df))
    store.ensure(
        "top_players_by_role", partial(ranking.top_players_by_role, leaderboard_df)
    )


JOBS = (full_analysis,)
