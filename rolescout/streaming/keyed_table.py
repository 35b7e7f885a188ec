"""Merge-on-read upserts on plain Parquet: micro-batches write only changed rows, and reads return the latest per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from rolescout.operators.bounded import local_table
from rolescout.operators.joins import join_totals
from rolescout.sources.results import ResultStore

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_VERSION_COLUMN = "batch_id"


class KeyedTable:
    """A table with one row per key, stored as the latest snapshot plus changes from subsequent batches.

    Each part is named by batch ID, so retries are idempotent: a replayed batch overwrites its own part.
    Parts are sorted by ``cluster_by`` to enable data skipping for filters on that column.
    """

    def __init__(
        self,
        store: ResultStore,
        schema: StructType | str,
        keys: Sequence[str],
        cluster_by: str | None = None,
        compact_every: int = 16,
    ):
        self._store = store
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._cluster_by = cluster_by
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df`` and return the written rows. Keys must be unique within ``df``."""
        written_df = self._write(_CHANGES, df, batch_id)
        if len(self._parts(batch_id + 1)) > self._compact_every:
            self.replace(self.read(before=batch_id + 1), batch_id)
        return written_df

    def add(
        self, increments_df: DataFrame, batch_id: int, predicate: Column | None = None
    ) -> DataFrame:
        """Add increments to each key's running totals and return the updated rows.

        All keys must be non-null and satisfy ``predicate``.
        """
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self._schema.names
            if name not in self._keys
        ]
        batch_totals_df = increments_df.groupBy(*self._keys).agg(*sum_exprs).persist()
        try:
            previous_df = self.read(
                batch_id, predicate, matching=batch_totals_df.select(*self._keys)
            )
            return self.upsert(
                batch_totals_df.unionByName(previous_df)
                .groupBy(*self._keys)
                .agg(*sum_exprs),
                batch_id,
            )
        finally:
            batch_totals_df.unpersist()

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write a new full snapshot, retaining the previous version for in-flight reads."""
        previous_parts = self._parts(batch_id)
        self._write(_SNAPSHOT, df, batch_id)
        for name in self._store.names():
            if previous_parts and name < previous_parts[0]:
                self._store.discard_own(name)

    def read(
        self,
        before: int | None = None,
        predicate: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        Rows are filtered by ``predicate`` and semi-joined with ``matching``. Both must reference only
        columns that upserts never change.
        """
        parts = self._parts(before)
        if not parts:
            return local_table(self._store.spark, [], self._schema)
        df = self._store.read(*parts)
        if predicate is not None:
            df = df.filter(predicate)
        if matching is not None:
            df = join_totals(df, matching.distinct(), matching.columns, "left_semi")
        if len(parts) > 1:
            latest_exprs = [
                max_by(name, _VERSION_COLUMN).alias(name)
                for name in self._schema.names
                if name not in self._keys
            ]
            df = df.groupBy(*self._keys).agg(*latest_exprs, F.max(_VERSION_COLUMN))
        return df.select(*self._schema.names)

    def _write(self, part_type: str, df: DataFrame, batch_id: int) -> DataFrame:
        versioned_df = df.select(
            *self._schema.names, lit(batch_id).cast("long").alias(_VERSION_COLUMN)
        )
        if self._cluster_by:
            versioned_df = versioned_df.sortWithinPartitions(self._cluster_by)
        return self._store.write(f"{batch_id:012d}-{part_type}", versioned_df).drop(
            _VERSION_COLUMN
        )

    def _parts(self, before: int | None) -> list[str]:
        part_names = [
            name
            for name in self._store.names()
            if before is None or name < f"{before:012d}"
        ]
        snapshot_indexes = [
            index for index, name in enumerate(part_names) if name.endswith(_SNAPSHOT)
        ]
        return part_names[max(snapshot_indexes, default=0) :]
