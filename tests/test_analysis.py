"""Test the end-to-end analysis and the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rolescout import cli
from rolescout.plans import analysis, ranking_sql
from rolescout.schema import MATCH_TABLES, PLAYER_GAMES
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def make_csv_files(data_dir: str) -> dict[str, bytes]:
    tables = {
        table: pq.read_table(
            f"{data_dir}/{table.name}.parquet", columns=table.required_in_file
        )
        for table in MATCH_TABLES
    }
    return {
        table.file_name: data.to_pandas().to_csv(index=False).encode()
        for table, data in tables.items()
    }


def write_delivery(data_dir: Path, files: dict[str, bytes]) -> str:
    data_dir.mkdir()
    for name, content in files.items():
        (data_dir / name).write_bytes(content)
    return str(data_dir)


def simulate_crash(*args):
    raise RuntimeError("power cut")


def test_cli_reports_missing_inputs(spark, tiny_dir, tmp_path, capsys):
    files = make_csv_files(tiny_dir)
    bad_header_files = {
        PLAYER_GAMES.file_name: files[PLAYER_GAMES.file_name].replace(
            b"wards_placed", b"wards"
        )
    }
    error_cases = {
        "does not exist": str(tmp_path / "nowhere"),
        "missing: game_events.csv, game_metadata.csv": write_delivery(
            tmp_path / "partial", bad_header_files
        ),
        "lacks required columns: wards_placed": write_delivery(
            tmp_path / "renamed", files | bad_header_files
        ),
    }
    for message, data_dir in error_cases.items():
        assert cli.main(["full_analysis", data_dir, str(tmp_path / "out")]) == 2
        assert message in capsys.readouterr().err


def test_cli_writes_job_results(spark, tiny_dir, tmp_path):
    assert cli.main(["top_players", tiny_dir, str(tmp_path), "--min-games", "10"]) == 0
    assert_same_rows(
        pq.read_table(tmp_path / "top_players"),
        run_sql(tiny_dir, ranking_sql.TOP_PLAYERS),
    )
    assert cli.main(["table_profile", tiny_dir, str(tmp_path)]) == 0
    assert pq.read_table(tmp_path / "table_profile").num_rows == 3
    assert all(name in cli.build_parser().format_help() for name in cli.JOBS)
