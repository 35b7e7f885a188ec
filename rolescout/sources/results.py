"""Storage for named result tables, supporting overwrites and resumed runs without duplicating rows."""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rolescout.cluster import run_concurrently, new_temp_path
from rolescout.errors import InvalidInputError, MissingInputError
from rolescout.filesystem import FileSystem

# Written last to act as the commit marker. Also provides the schema for reading an empty table.
_SCHEMA_FILE = "_schema.json"
_SUPERSEDED_FOLDER = "_superseded"

# These options let arbitrary text round-trip through CSV unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ResultStore:
    """Read and write tables under ``root``, each stored as a plain Parquet or CSV folder.

    Writing a table replaces it. An instance deletes only tables that it wrote itself: data left under
    the same name by a previous run is moved to ``_superseded`` for manual cleanup.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_temp_path(spark, "results")
        self._files = FileSystem(spark, self.root)
        self._own_tables: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> "ResultStore":
        """Return a separate store rooted at a subfolder."""
        return ResultStore(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table has been fully written."""
        return self._files.exists(f"{self.path(name)}/{_SCHEMA_FILE}")

    def names(self) -> list[str]:
        return [name for name in self._files.children(self.root) if self.has(name)]

    def read(self, *names: str) -> DataFrame:
        """Read one or more Parquet tables with the same schema into a single DataFrame."""
        schema = self._schema(names[0])
        return (
            self.spark.read.schema(schema)
            .parquet(*map(self.path, names))
            .select(*schema.names)
        )

    def read_csv(self, name: str) -> DataFrame:
        """Read a CSV table using its saved schema. Empty strings are read as null."""
        schema = self._schema(name)
        return (
            self.spark.read.schema(schema)
            .options(**_CSV_OPTIONS)
            .csv(self.path(name))
            .select(*schema.names)
        )

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
        self._vacate(name)
        rows.write.partitionBy(*partition_by).parquet(self.path(name))
        self._finish(name, rows.schema)
        return self.read(name)

    def write_csv(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as CSV with headers and return a DataFrame backed by the written files."""
        self._vacate(name)
        rows.write.partitionBy(*partition_by).options(**_CSV_OPTIONS).csv(
            self.path(name)
        )
        self._finish(name, rows.schema)
        return self.read_csv(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs, strict=True))

    def ensure(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table if it is fully written; otherwise build and write it."""
        return (
            self.read(name)
            if self.has(name)
            else self.write(name, build_fn(), partition_by)
        )

    def require_same(self, name: str, description: str) -> None:
        """Raise if a saved run description differs, to prevent resuming with different inputs or settings."""
        if self.has(name) and (recorded := self.read(name).first()[0]) != description:
            raise InvalidInputError(
                f"{self.root} holds a run with another input or other settings: {recorded}"
            )

    def record(self, name: str, description: str) -> None:
        """Save a description of the run's inputs, or validate it against the one already saved."""
        self.require_same(name, description)
        self.ensure(
            name,
            lambda: self.spark.range(0, 1, 1, 1).select(
                lit(description).alias("description")
            ),
        )

    def discard_own(self, name: str) -> None:
        """Delete a table only if this instance wrote it."""
        if name in self._own_tables:
            self._own_tables.remove(name)
            self._files.remove(f"{self.path(name)}/{_SCHEMA_FILE}")
            self._files.remove(self.path(name))

    def _vacate(self, name: str) -> None:
        self.discard_own(name)
        if self._files.exists(self.path(name)):
            self._files.rename(
                self.path(name),
                self.path(f"{_SUPERSEDED_FOLDER}/{name}-{uuid.uuid4().hex}"),
            )

    def _finish(self, name: str, schema: StructType) -> None:
        self._files.create(f"{self.path(name)}/{_SCHEMA_FILE}", schema.json().encode())
        self._own_tables.add(name)

    def _schema(self, name: str) -> StructType:
        if not self.has(name):
            raise MissingInputError(f"{self.root} holds no finished table {name}")
        return StructType.fromJson(
            json.loads(self._files.read(f"{self.path(name)}/{_SCHEMA_FILE}"))
        )
