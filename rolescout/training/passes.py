"""Primitives for iterative training: aggregating cached blocks, updating their state, and routing rows to tasks.

RDD operations are centralised here. A fit makes hundreds of short passes over the same packed
arrays, where planning a DataFrame query each time would cost more than the pass itself.
"""

import gc
import math
import operator
import pickle
import sys
from collections.abc import Callable, Iterable
from functools import cache
from typing import Any, Self

from pyspark import RDD, Broadcast, SparkContext, StorageLevel

from rolescout.errors import TooLargeError

MAX_BROADCAST_BYTES = 512 << 20

# Merge partial aggregates on the driver, avoiding a shuffle, only if their total size is known to be within this limit.
MAX_COLLECTED_BYTES = 48 << 20

SINGLE_SHUFFLE_PARTITIONS = 64
UPDATES_PER_CHECKPOINT = 10


def _broadcast(context: SparkContext, value: Any) -> Broadcast[bytes]:
    payload = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    if len(payload) > MAX_BROADCAST_BYTES:
        raise TooLargeError(
            f"The parameters of one pass exceed {MAX_BROADCAST_BYTES:,} bytes"
        )
    return context.broadcast(payload)


@cache
def _freeze_imports(num_modules: int) -> None:
    """Exclude imported modules from garbage collection, once per distinct module count.

    Spark runs a full collection after each Python task, and scanning the modules would take longer than a pass.
    """
    gc.freeze()


def _merge_by_key(
    pairs: Iterable[tuple[int, Any]], merge_fn: Callable
) -> dict[int, Any]:
    totals = {}
    for key, summary in pairs:
        totals[key] = merge_fn(totals[key], summary) if key in totals else summary
    return totals


def _merge_in_partition_groups(
    summaries: RDD, merge_fn: Callable, num_keys: int
) -> RDD:
    """Pre-aggregate within groups of adjacent partitions, so that no reducer receives input from every partition."""
    num_partitions = summaries.getNumPartitions()
    fan_in = math.isqrt(num_partitions)

    def salt_keys(partition_id: int, pairs: Iterable[tuple[int, Any]]) -> Iterable:
        return (((key, partition_id // fan_in), summary) for key, summary in pairs)

    merged = summaries.mapPartitionsWithIndex(salt_keys).reduceByKey(
        merge_fn, min(num_partitions, num_keys * fan_in)
    )
    return merged.map(lambda pair: (pair[0][0], pair[1]))


def run_aggregation_pass(
    items: RDD,
    requests: dict[int, Any],
    map_fn: Callable[[Any, dict[int, Any]], Iterable[tuple[int, Any]]],
    finalize_fn: Callable[[Any, Any], Any] = lambda total, request: total,
    merge_fn: Callable = operator.add,
    summary_bytes: float = math.inf,
) -> dict[int, Any]:
    """Map each item to partial aggregates, merge them by request key, and apply ``finalize_fn`` to each total.

    ``summary_bytes`` is an upper bound on the combined output of all tasks. If it is omitted or exceeds
    ``MAX_COLLECTED_BYTES``, ``merge_fn`` and ``finalize_fn`` run on the executors, with a two-stage merge
    when there are many partitions.
    """
    if not requests:
        return {}
    broadcast = _broadcast(items.context, requests)

    def map_partition(partition: Iterable) -> Iterable[tuple[int, Any]]:
        _freeze_imports(len(sys.modules))
        local_requests = pickle.loads(broadcast.value)
        return (pair for item in partition for pair in map_fn(item, local_requests))

    def finalize_partition(
        totals: Iterable[tuple[int, Any]],
    ) -> Iterable[tuple[int, Any]]:
        local_requests = pickle.loads(broadcast.value)
        return ((key, finalize_fn(total, local_requests[key])) for key, total in totals)

    try:
        summaries, num_partitions = (
            items.mapPartitions(map_partition),
            items.getNumPartitions(),
        )
        if summary_bytes <= MAX_COLLECTED_BYTES:
            totals = _merge_by_key(
                summaries.mapPartitions(
                    lambda pairs: _merge_by_key(pairs, merge_fn).items()
                ).collect(),
                merge_fn,
            )
            return {
                key: finalize_fn(total, requests[key]) for key, total in totals.items()
            }
        if num_partitions > SINGLE_SHUFFLE_PARTITIONS:
            summaries = _merge_in_partition_groups(summaries, merge_fn, len(requests))
        return (
            summaries.reduceByKey(merge_fn, min(num_partitions, len(requests)))
            .mapPartitions(finalize_partition)
            .collectAsMap()
        )
    finally:
        broadcast.destroy()


def run_in_tasks[T](
    keyed_rdd: RDD, num_tasks: int, task_fn: Callable[[int, Iterable], T]
) -> list[T]:
    """Partition an RDD keyed by task index, apply ``task_fn`` to each partition's values, and collect the results."""
    partitioned = keyed_rdd.partitionBy(num_tasks, int)
    results = partitioned.mapPartitionsWithIndex(
        lambda index, pairs: [task_fn(index, (value for _, value in pairs))]
    ).collect()
    partitioned.cleanShuffleDependencies()
    return results


class RowState:
    """Per-row training state, cached alongside the rows between passes.

    A lost partition is recomputed from its lineage, which periodic checkpoints truncate. Use it as a
    context manager, and run a pass over ``items`` between consecutive updates.
    """

    def __init__(self, items: RDD):
        self.items = items.persist(StorageLevel.MEMORY_AND_DISK)
        self._previous: RDD | None = None
        self._messages: list[Broadcast] = []

    def update(self, message: Any, update_fn: Callable[[Any, Any], Any]) -> None:
        """Replace each item with ``update_fn(item, message)``, evaluated lazily during the next pass."""
        broadcast = _broadcast(self.items.context, message)
        self._messages.append(broadcast)

        def update_partition(partition: Iterable) -> Iterable:
            local_message = pickle.loads(broadcast.value)
            return (update_fn(item, local_message) for item in partition)

        if self._previous is not None:
            self._previous.unpersist()
        self._previous = self.items
        self.items = self.items.mapPartitions(update_partition).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if len(self._messages) % UPDATES_PER_CHECKPOINT == 0:
            self.items.checkpoint()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.items.unpersist()
        if self._previous is not None:
            self._previous.unpersist()
        for broadcast in self._messages:
            broadcast.destroy()
