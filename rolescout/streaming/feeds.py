"""Read input tables as streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from rolescout.filesystem import FileSystem
from rolescout.schema import Table
from rolescout.sources.results import ResultStore
from rolescout.sources.tables import cast_to_declared_types, read_table, find_table_path

MAX_FILES_PER_BATCH = 10_000

# Split a backlog into at least this many micro-batches so an interruption loses only part of the progress.
BACKLOG_BATCHES = 3


def watch_folder(
    spark: SparkSession,
    path: str,
    table: Table,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder, returning the required columns in their declared types.

    The read schema is inferred from existing files, if any. Columns are cast the same way as in the batch jobs.
    """
    source_schema = (
        spark.read.parquet(path).schema
        if _count_backlog_files(spark, path)
        else table.schema
    )
    stream_df = (
        spark.readStream.schema(source_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
    return cast_to_declared_types(stream_df, table).select(*table.required)


def open_table_stream(store: ResultStore, data_dir: str, table: Table) -> DataFrame:
    """Stream all rows of a table. A table stored as a folder is read in place.

    The file source cannot monitor or split a single file, so a single-file table's rows are first staged,
    unchanged, in several files under the output folder. A restart fails if the source file has since changed.
    """
    spark = store.spark
    df = read_table(spark, data_dir, table)
    path = find_table_path(spark, data_dir, table.name)
    fs = FileSystem(spark, path)
    if not fs.is_folder(path):
        staging_table = f"inbox/{table.name}"
        store.record(f"{staging_table}_version", fs.version(path))
        store.ensure(
            staging_table,
            lambda: df.select(*table.required).repartition(
                BACKLOG_BATCHES * _files_per_part(df)
            ),
        )
        path = store.path(staging_table)
    files_per_batch = min(
        max(_count_backlog_files(spark, path) // BACKLOG_BATCHES, 1),
        MAX_FILES_PER_BATCH,
    )
    return watch_folder(spark, path, table, files_per_batch)


def _count_backlog_files(spark: SparkSession, path: str) -> int:
    return sum(
        not name.startswith(("_", "."))
        for name in FileSystem(spark, path).children(path)
    )


def _files_per_part(df: DataFrame) -> int:
    return max(math.ceil(df.rdd.getNumPartitions() / BACKLOG_BATCHES), 1)
