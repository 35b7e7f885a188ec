"""Load delivery folders, each containing three CSV files, either standalone or in ``data.zip``.

The steps are ``unpack`` (split file bytes into record chunks), ``choose_sources`` (select a copy of each
file and check that the folder is complete) and ``parse_records`` (parse chunks into the declared schema).
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_size,
    asc,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    forall,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rolescout.cluster import session_settings, ship_package, stage_to_parquet
from rolescout.functions.columns import record
from rolescout.functions.csv_text import get_field_text, split_fields, parse_typed_value
from rolescout.operators.bounded import broadcast_if_small
from rolescout.operators.joins import join_totals
from rolescout.operators.ranks import with_position
from rolescout.schema import ARCHIVE_NAME, MATCH_TABLES, PLAYER_GAMES, Table
from rolescout.sources.unpacking import CHUNK_SCHEMA, NEEDED_FILES, unpack_batches

SOURCE_KEY = ("folder", "file_name", "found_in")

# Size of the row ID range reserved for each file. Exceeds the maximum record count of a file or archive.
_ROW_IDS_PER_FILE = 1 << 36

# Each row is a whole file, so the default batch size would send most of a partition to a Python worker at once.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def filter_archives(files_df: DataFrame) -> DataFrame:
    return files_df.where(substring_index("file_path", "/", -1) == ARCHIVE_NAME)


def unpack(files_df: DataFrame, tables: Iterable[Table] = MATCH_TABLES) -> DataFrame:
    """Return metadata for each delivered file and required archive member, with record chunks for ``tables``.

    ``files_df`` must have ``file_path`` and ``file_bytes`` columns, or come from ``folders.read_folders``.
    """
    ship_package(files_df.sparkSession)
    unpack_fn = partial(unpack_batches, wanted={table.file_name for table in tables})
    chunks_df = files_df.mapInArrow(unpack_fn, from_arrow_schema(CHUNK_SCHEMA))
    return chunks_df.select(
        regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder"), "*"
    )


def unpack_and_stage(
    files_df: DataFrame, tables: Iterable[Table] = MATCH_TABLES
) -> DataFrame:
    """Stage the output of ``unpack`` to Parquet so downstream steps do not reread the source files."""
    with session_settings(files_df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return stage_to_parquet(unpack(files_df, tables), partition_by=["file_name"])


def choose_sources(chunks_df: DataFrame) -> DataFrame:
    """Return one row per folder and required file, with its location, load status and row and column counts.

    If all three files exist as standalone files, the archive is ignored. Otherwise, archive members take
    precedence over standalone files, and a folder that is still missing a file is skipped entirely.
    """

    def source_stats(name: str, location: str) -> Column:
        is_source = (col("file_name") == name) & (col("found_in") == location)
        stats = record(
            found_in=lit(location),
            row_count=zeroifnull(F.sum(when(is_source, col("num_records")))),
            column_count=zeroifnull(F.max(when(is_source, col("num_columns")))),
        )
        return when(bool_or(is_source), stats)

    standalone_stats = {name: source_stats(name, "loose") for name in NEEDED_FILES}
    all_standalone = least(*(stats.isNotNull() for stats in standalone_stats.values()))
    selected_sources = [
        record(
            file_name=lit(name),
            copy=coalesce(when(~all_standalone, source_stats(name, "archive")), stats),
        )
        for name, stats in standalone_stats.items()
    ]
    is_loaded = col("loaded")
    return (
        chunks_df.withColumn("num_columns", array_size(split_fields(col("header"))))
        .groupBy("folder")
        .agg(array(*selected_sources).alias("files"))
        .select(
            "folder",
            forall("files", lambda file: file["copy"].isNotNull()).alias("loaded"),
            inline("files"),
        )
        .select(
            "folder",
            "file_name",
            coalesce("copy.found_in", lit("missing")).alias("found_in"),
            is_loaded,
            when(is_loaded, col("copy.row_count")).alias("row_count"),
            when(is_loaded, col("copy.column_count")).alias("column_count"),
        )
    )


def find_incomplete_folders(sources_df: DataFrame) -> DataFrame:
    """Return each incomplete folder with the names of its missing files (at most three)."""
    missing_df = sources_df.where(col("found_in") == "missing")
    file_names = array_join(sort_array(collect_set("file_name")), ", ")
    return missing_df.groupBy("folder").agg(file_names.alias("missing_files"))


def find_unreadable_archives(chunks_df: DataFrame, table: Table) -> DataFrame:
    """Return archives from which ``table`` cannot be read, with ``problem`` set to 'damaged' or 'member_missing'."""
    problem = when(bool_or("is_damaged"), "damaged").when(
        count_if(col("file_name") == table.file_name) == 0, "member_missing"
    )
    return (
        filter_archives(chunks_df)
        .groupBy("file_path")
        .agg(problem.alias("problem"))
        .where(col("problem").isNotNull())
    )


def filter_loaded_chunks(chunks_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Keep only chunks from the selected source files of complete folders."""
    return join_totals(
        chunks_df,
        sources_df.where("loaded").select(*SOURCE_KEY),
        SOURCE_KEY,
        "left_semi",
    )


def parse_records(
    chunks_df: DataFrame,
    table: Table,
    columns: Sequence[str] | None = None,
    extra_columns: Sequence[str] = ("folder",),
) -> DataFrame:
    """Parse a table's chunks into typed rows, matching ``columns`` (all by default) by header name.

    ``extra_columns`` may include chunk columns and ``position``, the record's zero-based index in its file.
    """
    column_names = columns or [field.name for field in table.delivered_fields]
    typed_columns = [
        parse_typed_value(col(name), table.schema[name]).alias(name)
        for name in column_names
    ]
    return _extract_raw_fields(chunks_df, table, column_names).select(
        *extra_columns, *typed_columns
    )


def parse_player_records(
    chunks_df: DataFrame, sources_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse player records and assign a unique ``row_id`` that increases in file order.

    In the first folder, ``row_id`` equals the record's position. Folder numbers are joined to the chunks
    before they are exploded, which avoids a record-level join on large folders.
    """
    folders_df = with_position(
        sources_df.where("loaded").select("folder").distinct(),
        "folder_number",
        [asc("folder")],
    )
    first_row_id = (col("folder_number") - 1) * _ROW_IDS_PER_FILE + col(
        "first_position"
    )
    numbered_df = chunks_df.join(broadcast_if_small(folders_df), "folder").withColumn(
        "first_position", first_row_id
    )
    return parse_records(
        numbered_df, PLAYER_GAMES, columns, ["position"]
    ).withColumnRenamed("position", "row_id")


def audit_values(
    chunks_df: DataFrame, tables: Iterable[Table] = MATCH_TABLES
) -> DataFrame:
    """Count absent, empty, unparseable and valid values per file name and required column."""

    def audit_table(table: Table) -> DataFrame:
        column_stats = []
        for index, name in enumerate(table.required_in_file):
            present_count = count_if(col("indexes")[index] >= 0)
            non_empty_count = count(name)
            valid_count = count(parse_typed_value(col(name), table.schema[name]))
            column_stats.append(
                record(
                    file_name=lit(table.file_name),
                    column_name=lit(name),
                    absent_count=count("*") - present_count,
                    empty_count=present_count - non_empty_count,
                    unreadable_count=non_empty_count - valid_count,
                    valid_count=valid_count,
                )
            )
        raw_df = _extract_raw_fields(chunks_df, table, table.required_in_file)
        return raw_df.agg(array(*column_stats).alias("counts")).select(inline("counts"))

    return reduce(DataFrame.unionByName, map(audit_table, tables))


def find_missing_columns(chunks_df: DataFrame, table: Table) -> list[str]:
    """Return the required columns that appear in none of the table's file headers."""
    headers_df = chunks_df.where(col("file_name") == table.file_name).select(
        split_fields(col("header")).alias("names")
    )
    found = headers_df.agg(
        *(bool_or(array_contains("names", name)) for name in table.required_in_file)
    ).first()
    return [
        name
        for name, is_found in zip(table.required_in_file, found, strict=True)
        if not is_found
    ]


def _extract_raw_fields(
    chunks_df: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return one row per record with the raw text of ``columns`` and their field ``indexes`` (-1 if absent)."""
    indexes = array(
        *((array_position("header_names", name) - 1).cast("int") for name in columns)
    )
    return (
        chunks_df.where(
            (col("file_name") == table.file_name) & (col("num_records") > 0)
        )
        .withColumn("header_names", split_fields(col("header")))
        .withColumn("indexes", indexes)
        # Distribute the chunks of a large file across tasks.
        .repartition("file_path", "first_position")
        .select(
            "file_path",
            "folder",
            "first_position",
            "indexes",
            posexplode("records").alias("offset", "record"),
        )
        .withColumn("position", col("first_position") + col("offset"))
        # Wrap the split in explode so it runs once; as a plain column, each filter on a field would re-evaluate it.
        .withColumn("fields", explode(array(split_fields(col("record")))))
        .withColumns(
            {
                name: get_field_text(col("fields"), col("indexes")[index])
                for index, name in enumerate(columns)
            }
        )
    )
