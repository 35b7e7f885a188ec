"""Helpers for building small test inputs and comparing results."""

import io
import math
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rolescout.models import Slots, WinModel
from rolescout.schema import FAMILIES, FEATURES, MATCH_TABLES, STATS, Table

MODEL_TABLES = [f"{family}_models" for family in FAMILIES]

# The two fastest-training candidates in each hyperparameter grid.
CHEAPEST_CANDIDATES = {
    "logistic": [2, 3],
    "forest": [6, 9],
    "boosted": [18, 36],
    "perceptron": [0, 1],
}


def make_player_rows(*overrides: Mapping) -> list[dict]:
    """Build one complete player row per argument, with sequential IDs and the given values overriding the defaults."""
    defaults = {
        "player_id": 1,
        "player_name": "A",
        "role": "Top",
        "champion_name": "c",
        "win": 1,
        "game_length": 1800,
    }
    return [
        {"row_id": i, "game_id": i, **defaults, **dict.fromkeys(STATS, 1), **values}
        for i, values in enumerate(overrides)
    ]


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(
    data_dir: Path, base_dir: str | None = None, **tables: pa.Table
) -> str:
    """Write the tables as Parquet, copying the remaining match and model tables from ``base_dir`` if given."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in (
        [*(table.name for table in MATCH_TABLES), *MODEL_TABLES] if base_dir else []
    ):
        tables.setdefault(name, pq.read_table(f"{base_dir}/{name}.parquet"))
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def encode_rows(model: WinModel, df: pd.DataFrame) -> Slots:
    return model.encoder.encode(
        df[list(FEATURES)].to_numpy(float), pa.array(df["champion_name"], pa.string())
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET enable_progress_bar = false")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.register(path.stem, pq.read_table(path))
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats may differ by ``tolerance``, relative or absolute."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sortable = [field for field in actual.schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_close = both_floats and math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
            if not is_close and actual_value != expected_value:
                rows = [
                    table.slice(index, 1).to_pylist()[0] for table in (actual, expected)
                ]
                raise AssertionError(
                    f"{name} differs:\n  found  {rows[0]}\n  wanted {rows[1]}"
                )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
