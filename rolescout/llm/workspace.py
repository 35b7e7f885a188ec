"""Materialize tables to shared storage to truncate lineage between operator steps and survive executor loss."""

import itertools
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rolescout.cluster import new_temp_path, session_settings
from rolescout.filesystem import FileSystem

# Force skew join optimization during a write, and clean up the shuffle files, which are not needed afterwards.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Spark estimates join input sizes from compressed files and ignores explodes, so the actual size can be 100x larger.
_MAX_ESTIMATED_BROADCAST = "256k"
_ESTIMATED_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_MEASURED_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"


class Workspace:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = new_temp_path(spark, "work")
        self._files = FileSystem(spark, self._folder)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._files.remove(self._folder)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that remains readable until the workspace is closed."""
        return materialize_table(df, f"{self._folder}/{next(self._numbers)}")


def persist_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a table that outlives any workspace."""
    return materialize_table(df, new_temp_path(df.sparkSession, "result"))


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    with session_settings(spark, _WRITE_SETTINGS | _get_broadcast_thresholds(spark)):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def _get_broadcast_thresholds(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep the session's threshold for AQE runtime sizes and use a much lower one for estimates."""
    threshold = spark.conf.get(_ESTIMATED_LIMIT)
    if threshold.startswith("-"):
        return {}
    return {
        _ESTIMATED_LIMIT: _MAX_ESTIMATED_BROADCAST,
        _MEASURED_LIMIT: spark.conf.get(_MEASURED_LIMIT, threshold),
    }
