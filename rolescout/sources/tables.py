"""Read Parquet input tables from a data folder."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
)

from rolescout.errors import InvalidInputError, MissingInputError
from rolescout.filesystem import FileSystem
from rolescout.functions.csv_text import parse_typed_value
from rolescout.schema import MATCH_TABLES, Table


class MatchTables(NamedTuple):
    player_games: DataFrame
    game_metadata: DataFrame
    game_events: DataFrame


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path to ``<name>.parquet`` or else ``<name>`` (this package's output layout), or None if absent."""
    fs = FileSystem(spark, data_dir)
    return next(
        filter(fs.exists, (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}")), None
    )


def read_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = find_table_path(spark, data_dir, name)
    if path is None:
        raise MissingInputError(f"{data_dir} holds no table {name}")
    return spark.read.parquet(path)


def require_columns(
    df: DataFrame, table_name: str, required_columns: Iterable[str]
) -> None:
    missing_columns = [
        column for column in required_columns if column not in df.columns
    ]
    if missing_columns:
        raise InvalidInputError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )


def require_numeric(df: DataFrame, column: str) -> None:
    if column not in df.columns or not isinstance(
        df.schema[column].dataType, NumericType
    ):
        raise InvalidInputError(f"There is no numeric column {column}")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table and cast its required columns to their declared types. Other columns pass through."""
    return cast_to_declared_types(read_parquet(spark, data_dir, table.name), table)


def cast_to_declared_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast the required columns of a batch or streaming DataFrame to their declared types where they differ."""
    require_columns(df, table.name, table.required)
    cast_exprs = {
        name: _cast_column(df.schema[name].dataType, table.schema[name])
        for name in table.required
        if df.schema[name].dataType != table.schema[name].dataType
    }
    return df.withColumns(cast_exprs) if cast_exprs else df


def read_match_tables(spark: SparkSession, data_dir: str) -> MatchTables:
    return MatchTables(*(read_table(spark, data_dir, table) for table in MATCH_TABLES))


def _cast_column(source_type: DataType, target_field: StructField) -> Column:
    value = col(target_field.name)
    if isinstance(source_type, StringType):
        return parse_typed_value(value, target_field)
    cast_value = value.try_cast(target_field.dataType)
    # Tools without nullable integers export counts as floats, with NaN for a missing value.
    return (
        when(cast_value == value, cast_value)
        if isinstance(source_type, FractionalType)
        else cast_value
    )
