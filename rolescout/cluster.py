"""Cluster utilities: session configuration, shared storage and shipping this package to executors."""

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rolescout.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Streaming state grows with the number of games, so it is stored off-heap.
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_setup_lock = threading.RLock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. None of the settings affect results."""
    return (
        SparkSession.builder.appName("rolescout")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for actions run in a ``with`` block, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a
    temporary directory. Also sets the context's checkpoint directory if it is unset.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rolescout-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving partitioning and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet, for large results whose later reads benefit from column pruning."""
    path = new_temp_path(df.sparkSession, "staged")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a table scan across all cores if it has too few splits. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, partition_key)
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster is configured to run for a wide transformation."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per context."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        # A package imported from an archive came through --py-files, so the executors already have it.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_temp_path(spark, package_dir.name)}.zip"
        fs = FileSystem(spark, path)
        fs.create(path, zip_buffer.getvalue())
        sc.addPyFile(fs.uri(path))
        _contexts_with_package.add(sc)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
