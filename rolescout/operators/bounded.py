"""Size-checked helpers for collecting and broadcasting DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolescout.cluster import stage_to_parquet
from rolescout.errors import TooLargeError

MAX_SMALL_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20


def collect_bounded(
    rows: DataFrame, what: str, limit: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect all rows to the driver. Raise ``TooLargeError`` instead of truncating if they exceed ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooLargeError(f"There are more than {limit:,} {what}")
    return collected


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(list(rows), struct_type), struct_type)


def lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a lookup DataFrame like ``local_table``, with a broadcast hint if it fits ``MAX_BROADCAST_BYTES``."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = _to_arrow(list(rows), struct_type)
    lookup_df = spark.createDataFrame(arrow_table, struct_type)
    return (
        broadcast(lookup_df) if arrow_table.nbytes <= MAX_BROADCAST_BYTES else lookup_df
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Eagerly materialize a lookup table. Broadcast it if small; otherwise leave it for a shuffle join."""
    staged_df = stage_to_parquet(lookup_df)
    head = staged_df.take(MAX_SMALL_ROWS + 1)
    return (
        staged_df
        if len(head) > MAX_SMALL_ROWS
        else lookup_table(lookup_df.sparkSession, head, lookup_df.schema)
    )


def _to_arrow(rows: Sequence[Sequence], schema: StructType) -> pa.Table:
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return pa.Table.from_pydict(columns, to_arrow_schema(schema))
