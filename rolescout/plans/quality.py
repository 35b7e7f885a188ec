"""Data quality jobs that check the match tables before modeling."""

from pyspark.sql import DataFrame, SparkSession

from rolescout.operators import quality
from rolescout.schema import PLAYER_GAMES
from rolescout.sources.results import ResultStore
from rolescout.sources.tables import read_match_tables, read_table


def table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the row count and columns of each match table, and write a three-row preview of each."""
    tables = read_match_tables(spark, data_dir)._asdict()
    previews = {f"{name}_preview": quality.preview(df) for name, df in tables.items()}
    ResultStore(spark, output_dir).write_all(previews)
    return quality.table_profile(tables)


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of each match table as JSON, ordered by the table's first column."""
    return quality.table_previews(read_match_tables(spark, data_dir)._asdict())


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player rows excluded from the models and rankings, with the reason for each."""
    return quality.dropped_rows(read_table(spark, data_dir, PLAYER_GAMES))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature among labelled rows, before incomplete rows are dropped."""
    return quality.missing_counts(read_table(spark, data_dir, PLAYER_GAMES))


def game_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each game's consistency across the three tables to show where joins would drop or duplicate rows."""
    return quality.game_integrity(*read_match_tables(spark, data_dir))


JOBS = (
    table_profile,
    table_previews,
    dropped_rows,
    missing_counts,
    game_integrity_audit,
)
