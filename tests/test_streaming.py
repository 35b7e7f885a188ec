"""Test streaming views under crashes, restarts and late-arriving data."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rolescout.errors import InvalidInputError
from rolescout.operators.bounded import local_table
from rolescout.plans import features_sql, ranking_sql, scoring_sql
from rolescout.schema import GAME_EVENTS, PLAYER_GAMES, Table
from rolescout.sources.results import ResultStore
from rolescout.streaming import jobs, views
from rolescout.streaming.keyed_table import KeyedTable
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_player_rows,
    run_sql,
    collect_sorted_tuples,
)


def append_input_file(data_dir: Path, table: Table, rows: list[dict]) -> None:
    table_dir = data_dir / table.name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = output_dir.glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    assert last_batch_id > 0
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.stream_dragon_kills, features_sql.DRAGON_KILL_COUNTS, id="dragon_kills"
        ),
        pytest.param(
            jobs.stream_dragon_feature, features_sql.DRAGON_FEATURE, id="dragon_feature"
        ),
        pytest.param(
            jobs.stream_player_leaderboard,
            ranking_sql.PLAYER_LEADERBOARD,
            id="player_leaderboard",
        ),
        pytest.param(
            jobs.stream_model_metrics,
            scoring_sql.MODEL_METRICS_BY_PERIOD,
            id="model_metrics",
        ),
    ],
)
def test_crash_after_write_causes_no_data_loss_or_duplicates(
    spark, tiny_dir, tmp_path, monkeypatch, job, sql
):
    original_upsert = KeyedTable.upsert

    def crash_in_second_batch(table, batch_df, batch_id):
        result = original_upsert(table, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "upsert", crash_in_second_batch)
        job(spark, tiny_dir, str(tmp_path))
    assert_same_rows(job(spark, tiny_dir, str(tmp_path)), run_sql(tiny_dir, sql))


def test_scoring_is_idempotent_on_batch_replay(spark, tiny_dir, tmp_path):
    jobs.stream_win_probability(spark, tiny_dir, str(tmp_path))
    delete_last_commit(tmp_path)
    scored_df = jobs.stream_win_probability(spark, tiny_dir, str(tmp_path))
    assert_same_rows(scored_df, run_sql(tiny_dir, scoring_sql.BOOSTED_PROBABILITIES))


@pytest.mark.parametrize("max_ranges", [32, 0], ids=["pruned", "whole_history"])
def test_late_and_early_events_are_joined_to_player_rows(
    spark, tmp_path, monkeypatch, max_ranges
):
    monkeypatch.setattr(views, "MAX_GAME_RANGES", max_ranges)

    def process_batch(players: list[dict], killer_ids: list[int | None]) -> list[tuple]:
        append_input_file(
            tmp_path / "in",
            PLAYER_GAMES,
            make_player_rows(*({"game_id": 1, **row} for row in players)),
        )
        events = [
            {"game_id": 1, "event_type": "drake_kill", "killer_id": killer_id}
            for killer_id in killer_ids
        ]
        append_input_file(tmp_path / "in", GAME_EVENTS, events)
        feature_df = jobs.stream_dragon_feature(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return collect_sorted_tuples(feature_df, "row_id", "player_dragon_kills")

    assert process_batch(
        [{"row_id": 1, "player_id": 7}, {"row_id": 2, "player_id": None}], [7, 8, None]
    ) == [(1, 1), (2, 0)]
    later_rows = [{"row_id": 3, "player_id": 8}, {"row_id": 4, "player_id": 7}]
    assert process_batch(later_rows, [7, 7]) == [(1, 3), (2, 0), (3, 1), (4, 3)]


def test_ids_stored_as_doubles_are_converted(spark, tmp_path):
    (tmp_path / "game_events").mkdir()
    events = {
        "game_id": [1, 1, 1],
        "event_type": ["drake_kill"] * 3,
        "killer_id": [7.0, 7.0, float("nan")],
    }
    pq.write_table(pa.table(events), tmp_path / "game_events/0.parquet")
    assert collect_sorted_tuples(jobs.stream_dragon_kills(spark, str(tmp_path))) == [
        (1, 7, 2)
    ]


def test_restart_rejects_modified_input_file(spark, tmp_path):
    event = {"game_id": 1, "event_type": "drake_kill", "killer_id": 7}
    pq.write_table(
        make_arrow_table(GAME_EVENTS, [event]), tmp_path / "game_events.parquet"
    )
    assert collect_sorted_tuples(
        jobs.stream_dragon_kills(spark, str(tmp_path), str(tmp_path / "out"))
    ) == [(1, 7, 1)]
    pq.write_table(
        make_arrow_table(GAME_EVENTS, [event, event]), tmp_path / "game_events.parquet"
    )
    with pytest.raises(InvalidInputError, match="another input"):
        jobs.stream_dragon_kills(spark, str(tmp_path), str(tmp_path / "out"))


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    schema, expected = "name string, total long", {}
    table = KeyedTable(
        ResultStore(spark, str(tmp_path)), schema, ["name"], compact_every=2
    )
    for batch_id in range(7):
        changes = {None: batch_id, f"name {batch_id % 4}": batch_id}
        previous_snapshot = expected
        expected = expected | changes
        table.upsert(local_table(spark, changes.items(), schema), batch_id)
        assert dict(collect_sorted_tuples(table.read())) == expected
        assert (
            dict(collect_sorted_tuples(table.read(before=batch_id)))
            == previous_snapshot
        )
    assert len(list(tmp_path.iterdir())) <= 4
