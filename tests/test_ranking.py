"""Test leaderboards with handcrafted games, skewed player names and CSV round trips."""

import pyarrow as pa
import pytest

from rolescout.errors import InvalidInputError
from rolescout.plans import ranking as jobs
from rolescout.plans import ranking_sql
from rolescout.schema import GAME_EVENTS, PLAYER_GAMES
from rolescout.sources.results import ResultStore
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_player_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

GAMES = {
    "A": [("Top", 1), ("Top", 1), ("Mid", 0)],
    "B": [("Top", 0), ("Mid", 1)],
    "C": [("Top", 0), ("Top", 1)],
    "D": [("Mid", 1)],
}

# Synthetic player names that CSV readers and writers tend to alter.
EDGE_CASE_NAMES = [
    "",
    " ",
    " pad ",
    "NA",
    "null",
    "0042",
    'a "b", c',
    '"',
    '""',
    "\\",
    'x\\"',
    "#tag",
]
EDGE_CASE_NAMES += ["é", "e\u0301", "𝕏"]
EDGE_CASE_NAMES += [
    "two\nlines",
    "dos\r\nline",
    "bare\rreturn",
    "\ttab",
    "\ufeffmark",
    "nul\0",
    "\uffff",
    "long" * 5000,
]


def write_players_dir(data_dir, rows):
    players = make_arrow_table(PLAYER_GAMES, make_player_rows(*rows))
    return write_tables(
        data_dir, player_games=players, game_events=make_arrow_table(GAME_EVENTS, [])
    )


def test_leaderboard_matches_expected_scores_roles_and_ranks(spark, tmp_path):
    rows = [
        {"player_name": name, "role": role, "win": win}
        for name, games in GAMES.items()
        for role, win in games
    ]
    rows += [{"player_name": "E", "role": None}] * 2 + [
        {"player_name": None, "role": None}
    ] * 2
    leaderboard_df = jobs.player_leaderboard(
        spark, write_players_dir(tmp_path, rows), min_games=2
    )
    expected = [
        ("A", "Top", 3, 0.644444, 0.8, 0.269430, 1),
        ("B", "Mid", 2, 0.566667, 0.566667, 0.377124, 2),
        ("C", "Top", 2, 0.55, 0.55, 0.353553, 3),
        ("E", None, 2, None, None, None, 4),
    ]
    assert collect_sorted_tuples(leaderboard_df) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_top_player_tables_are_written_with_leaderboard(spark, small_dir, tmp_path):
    jobs.player_leaderboard(spark, small_dir, str(tmp_path))
    store = ResultStore(spark, str(tmp_path))
    assert_same_rows(
        store.read("top_players"), run_sql(small_dir, ranking_sql.TOP_PLAYERS)
    )
    assert_same_rows(
        store.read("top_players_by_role"),
        run_sql(small_dir, ranking_sql.TOP_PLAYERS_BY_ROLE),
    )


def test_accepts_any_numeric_score_column(spark, tmp_path):
    scores = {"A": 0.1, "B": 0.9}
    rows = make_player_rows(
        *(
            {"player_name": name, "performance_percentile": score}
            for name, score in scores.items()
        )
    )
    data_dir = write_tables(tmp_path, player_games=pa.Table.from_pylist(rows))
    leaderboard_df = jobs.leaderboard_by_given_score(
        spark, data_dir, "performance_percentile", min_games=1
    )
    assert collect_sorted_tuples(
        leaderboard_df, "place", "player_name", "mean_score"
    ) == [(1, "B", 0.9), (2, "A", 0.1)]
    assert_same_rows(
        jobs.player_leaderboard(spark, data_dir, min_games=1), leaderboard_df
    )
    with pytest.raises(InvalidInputError, match="no numeric column role"):
        jobs.leaderboard_by_given_score(spark, data_dir, "role")


def test_export_preserves_names_and_overwrites_previous_output(spark, tmp_path):
    previous_dir = write_players_dir(tmp_path / "earlier", [{"role": "Mid"}] * 10)
    single_score_rows = [{"role": None}] * 9 + [{"role": "Top"}]
    data_dir = write_players_dir(
        tmp_path / "later",
        [{"player_name": name} for name in EDGE_CASE_NAMES] * 10 + single_score_rows,
    )
    jobs.export_leaderboard_by_role(spark, previous_dir, str(tmp_path / "out"))
    exported_df = jobs.export_leaderboard_by_role(
        spark, data_dir, str(tmp_path / "out")
    )
    assert_same_rows(
        exported_df, run_sql(data_dir, ranking_sql.LEADERBOARD_OF_FIVE_ROLES)
    )
    assert [path.name for path in tmp_path.glob("out/leaderboard_by_role/*=*")] == [
        "primary_role=Top"
    ]
