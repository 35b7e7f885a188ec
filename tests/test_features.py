"""Test feature engineering and data exploration on inputs small enough to verify by hand."""

import json

import numpy as np
import pyarrow as pa
import pytest

from rolescout.errors import InvalidInputError, MissingInputError
from rolescout.operators import encoding, features
from rolescout.plans import quality
from rolescout.plans import features as feature_jobs
from rolescout.schema import GAME_EVENTS, MATCH_TABLES, PLAYER_GAMES
from rolescout.sources.results import ResultStore
from rolescout.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    make_player_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def make_players_df(spark, *overrides):
    return make_dataframe(spark, PLAYER_GAMES, make_player_rows(*overrides))


def build_test_features(spark, players_df, events=(), caps=None):
    objective_counts = features.count_objectives(
        make_dataframe(spark, GAME_EVENTS, events)
    )
    return features.build_features(
        players_df,
        objective_counts,
        features.fit_caps(players_df) if caps is None else caps,
    )


def column(df, name):
    return [value for _, value in collect_sorted_tuples(df, "row_id", name)]


def test_computes_rates_before_capping_and_kda_after(spark):
    games = zip([1, 2, 3, 4, 100, None], [30, 30, 30, 30, 50, 30], strict=True)
    players_df = make_players_df(
        spark,
        *(
            {"player_kills": kills, "game_length": 60 * minutes}
            for kills, minutes in games
        ),
    )
    features_df = build_test_features(spark, players_df)
    assert column(features_df, "player_kills") == pytest.approx([1, 2, 3, 4, 96.16])
    assert column(features_df, "kills_per_min")[-1] == pytest.approx(1.925333)
    assert column(features_df, "kda")[-1] == pytest.approx(97.16)


def test_kda_treats_zero_deaths_as_one(spark):
    players_df = make_players_df(
        spark,
        *(
            {"player_kills": 3, "player_assists": 4, "player_deaths": n}
            for n in (0, 2, None)
        ),
    )
    assert column(features.with_derived_stats(players_df, {}), "kda") == [7, 3.5, None]


def test_dragon_kills_join_on_game_and_player_without_adding_rows(spark):
    events = [
        {"game_id": 1, "event_type": "drake_kill", "killer_id": killer_id}
        for killer_id in (7, 7, 9, None)
    ]
    events += [
        {"game_id": 1, "event_type": event_type, "killer_id": 8}
        for event_type in ("baron_kill", "DRAKE_KILL", None)
    ]
    players_df = make_players_df(
        spark,
        *({"game_id": 1, "player_id": player_id} for player_id in (7, 8, 7, None)),
    )
    assert column(
        build_test_features(spark, players_df, events, {}), "player_dragon_kills"
    ) == [2, 0, 2, 0]


def test_scaling_uses_population_stddev_and_handles_constant_features(spark):
    features_df = build_test_features(
        spark,
        make_players_df(
            spark, *({"level": level, "game_length": 1700} for level in (1, 2, 3, 50))
        ),
        caps={},
    )
    scaled_df = encoding.standardize(
        features_df,
        encoding.fit_feature_scaling(features_df.filter("row_id < 3").repartition(3)),
    )
    assert column(scaled_df, "level") == pytest.approx(
        [-1.224745, 0, 1.224745, 58.787754]
    )
    assert column(scaled_df, "kills_per_min") == pytest.approx([0] * 4)


def test_feature_table_role_partitions_are_independently_readable(
    spark, tiny_dir, tmp_path
):
    features_df = feature_jobs.feature_table(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "feature_table/role_folder=Mid")),
        features_df.filter("role = 'Mid'"),
    )
    assert ResultStore(spark, str(tmp_path)).read("missing_counts").count() == 16
    assert_same_rows(feature_jobs.read_features(spark, str(tmp_path)), features_df)


def test_previews_contain_first_three_rows_by_key(spark, messy_dir, tmp_path):
    quality.table_profile(spark, messy_dir, str(tmp_path))
    lowest_ids = run_sql(
        messy_dir,
        "SELECT game_id FROM game_metadata ORDER BY game_id NULLS LAST LIMIT 3",
    )
    assert_same_rows(
        ResultStore(spark, str(tmp_path))
        .read("game_metadata_preview")
        .select("game_id"),
        lowest_ids,
    )
    previews = quality.table_previews(spark, messy_dir).collect()
    for table in MATCH_TABLES:
        records = [
            json.loads(row.record) for row in previews if row.table_name == table.name
        ]
        first_rows = run_sql(
            messy_dir,
            f"FROM {table.name} WHERE #1 IS NOT NULL ORDER BY ALL NULLS FIRST LIMIT 3",
        )
        expected = first_rows.select(table.required)
        assert_same_rows(pa.Table.from_pylist(records, expected.schema), expected)


def test_read_table_casts_to_declared_schema(spark, tmp_path):
    rows = make_player_rows(
        {"win": True, "level": 7.0, "player_id": "8.0"},
        {"win": False, "level": np.nan, "player_id": "?"},
    )
    data_dir = write_tables(tmp_path, player_games=pa.Table.from_pylist(rows))
    typed_df = read_table(spark, data_dir, PLAYER_GAMES)
    assert collect_sorted_tuples(typed_df, "win", "level", "player_id") == [
        (0, None, None),
        (1, 7, 8),
    ]


def test_read_table_reports_missing_tables_and_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        player_games=make_arrow_table(PLAYER_GAMES, []).drop_columns(["win", "level"]),
    )
    with pytest.raises(
        InvalidInputError, match="player_games lacks required columns: win, level"
    ):
        read_table(spark, data_dir, PLAYER_GAMES)
    with pytest.raises(MissingInputError, match="no table game_events"):
        read_table(spark, data_dir, GAME_EVENTS)
