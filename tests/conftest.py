import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from pyspark.sql import DataFrameWriter, SparkSession

from rolescout.cluster import session_builder
from rolescout.schema import MATCH_FILES, MATCH_TABLES, STATS

pytest.register_assert_rewrite("tests.support")

settings.register_profile("repeatable", derandomize=True, database=None, deadline=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def written_plans(
    monkeypatch: pytest.MonkeyPatch, capsys: pytest.CaptureFixture
) -> list[str]:
    """Capture the executed plan of each Parquet write in a test, including runtime statistics for each exchange."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        df = writer._df.select("*")
        df.collect()
        df.explain("formatted")
        plans.append(
            capsys.readouterr().out.split("\n\n")[0].split("== Initial Plan ==")[0]
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset with the stored models and empty match and match-file tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    _copy_models(tiny_dir, data_dir)
    for table in (*MATCH_TABLES, MATCH_FILES):
        name = f"{table.name}.parquet"
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}").empty_table(), data_dir / name
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def messy_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the small dataset and inject synthetic nulls, duplicates, skewed keys and outliers.

    Rows are shuffled across several files, and the Bot role has no models.
    """
    data_dir = tmp_path_factory.mktemp("messy")
    rng = np.random.default_rng(7)
    _copy_models(small_dir, data_dir, without_role="Bot")

    def overwrite_sample(rows: pa.Table, fraction: float, **overrides) -> pa.Table:
        mask = rng.random(rows.num_rows) < fraction
        for name, value in overrides.items():
            column = pc.if_else(mask, pa.scalar(value, rows[name].type), rows[name])
            rows = rows.set_column(rows.column_names.index(name), name, column)
        return rows

    players, metadata, events = (
        pq.read_table(f"{small_dir}/{table.name}.parquet") for table in MATCH_TABLES
    )
    players = overwrite_sample(players, 1 / 3, player_name="TBD")
    players = overwrite_sample(players, 0.1, game_id=5, player_id=7)
    players = overwrite_sample(
        players,
        0.1,
        role="Mid",
        champion_name="Same",
        game_length=1800,
        **dict.fromkeys(STATS, 9),
    )
    players = overwrite_sample(
        overwrite_sample(players, 0.001, gold_earned=10**9),
        0.001,
        player_kills=-3,
        game_length=-60,
    )
    events = overwrite_sample(events, 0.02, game_id=5, killer_id=7)

    for table, rows in zip(MATCH_TABLES, (players, metadata, events), strict=True):
        if "row_id" not in rows.column_names:
            rows = pa.concat_tables([rows, rows.slice(0, rows.num_rows // 10)])
        for name in table.required_in_file:
            rows = overwrite_sample(rows, 0.005, **{name: None})
        (data_dir / f"{table.name}.parquet").mkdir()
        for part_index, row_indices in enumerate(
            np.array_split(rng.permutation(rows.num_rows), 3)
        ):
            pq.write_table(
                rows.take(row_indices),
                data_dir / f"{table.name}.parquet" / f"part-{part_index}.parquet",
            )
    return str(data_dir)


def _copy_models(source_dir: str, target_dir: Path, without_role: str = "") -> None:
    for path in Path(source_dir).glob("*_models.parquet"):
        pq.write_table(
            pq.read_table(path).filter(pc.field("role") != without_role),
            target_dir / path.name,
        )
