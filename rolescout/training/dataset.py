"""Feature rows prepared for repeated passes: evenly partitioned, packed into arrays and cached."""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    pmod,
    struct,
    when,
)

from rolescout.cluster import run_concurrently, get_shared_dir, ship_package
from rolescout.errors import InvalidInputError
from rolescout.functions.columns import (
    index_of_string,
    numeric_array_literal,
    random_key,
)
from rolescout.models.encoder import Encoder, Slots, feature_matrix
from rolescout.operators.bounded import collect_bounded
from rolescout.operators.encoding import fit_feature_scaling
from rolescout.operators.features import filter_roles
from rolescout.schema import FEATURES, ROLES, SEED
from rolescout.training.vectors import assemble_feature_vectors

MIN_ROWS_PER_OUTCOME = 10
ROWS_PER_BLOCK = 8192
MAX_ROWS_PER_TASK = 1_000_000
VECTORS_PER_TASK = 50_000

# Encoders are part of the models, which must fit in a single process's memory.
_MAX_TOTAL_COHORT_CHAMPIONS = 5_000_000

# Declare the number of classes so that MLlib does not scan the data to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class RoleRows(NamedTuple):
    """The feature rows of the trainable roles, with a row count per role."""

    rows: DataFrame
    sizes: dict[str, int]

    def num_blocks(self, role: str) -> int:
        return math.ceil(self.sizes[role] / ROWS_PER_BLOCK)


def select_trainable_rows(
    features: DataFrame, roles: Sequence[str] = ROLES
) -> RoleRows:
    """Filter to the given roles that have enough wins and losses to train on. ``features`` should be materialised."""
    if not set(roles) <= set(ROLES):
        raise InvalidInputError(
            f"Models are trained only for the roles {', '.join(ROLES)}"
        )
    counts = filter_roles(features, roles).groupBy("role").agg(count("*"), F.sum("win"))
    trainable_sizes = {
        role: size
        for role, size, wins in collect_bounded(counts, "roles", len(roles))
        if min(wins, size - wins) >= MIN_ROWS_PER_OUTCOME
    }
    sizes = {role: trainable_sizes[role] for role in roles if role in trainable_sizes}
    return RoleRows(filter_roles(features, list(sizes)), sizes)


class Examples(NamedTuple):
    """A batch of rows encoded for one model. ``keys`` are pseudo-random row identifiers."""

    slots: Slots
    wins: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True, eq=False)
class Block:
    """Up to about ``ROWS_PER_BLOCK`` rows of one role, in pseudo-random order, with their subset flags."""

    role: str
    keys: np.ndarray
    features: np.ndarray
    champions: pa.Array
    wins: np.ndarray
    subsets: dict[str, np.ndarray]

    @classmethod
    def joined(cls, blocks: Sequence[Self]) -> Self:
        """Concatenate blocks of the same role into a single block."""
        return cls(
            role=blocks[0].role,
            keys=np.concatenate([block.keys for block in blocks]),
            features=np.concatenate([block.features for block in blocks]),
            champions=pa.concat_arrays([block.champions for block in blocks]),
            wins=np.concatenate([block.wins for block in blocks]),
            subsets={
                name: np.concatenate([block.subsets[name] for block in blocks])
                for name in blocks[0].subsets
            },
        )

    def examples(self, subset: str, encoder: Encoder) -> Examples:
        indices = np.flatnonzero(self.subsets[subset])
        slots = encoder.encode(self.features[indices], self.champions.take(indices))
        return Examples(slots, self.wins[indices], self.keys[indices])


class Cohort(NamedTuple):
    """Identifies a model's training data: the rows of one role within a named subset."""

    role: str
    subset: str


class CohortProfile(NamedTuple):
    encoder: Encoder
    num_rows: int
    num_wins: int


class TrainingSet:
    """Cached blocks of feature rows, with an encoder for each role in each of the ``train_subsets``.

    Subsets are named row predicates, such as folds; ``eval_subsets`` are used only for evaluation.
    Use it as a context manager to release the cache.
    """

    def __init__(
        self,
        source: RoleRows,
        train_subsets: Mapping[str, Column],
        eval_subsets: Mapping[str, Column] | None = None,
    ):
        self.spark = source.rows.sparkSession
        self.source = source
        self.roles = list(source.sizes)
        self._subsets = {**train_subsets, **(eval_subsets or {})}
        get_shared_dir(self.spark)
        self.blocks: RDD[Block] = _build_blocks(source, self._subsets).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        # Checkpoint so that lost blocks are recovered without another shuffle and tasks do not carry the query plan.
        self.blocks.checkpoint()
        self.profiles, _ = run_concurrently(
            self.spark,
            [partial(_profile_cohorts, source.rows, train_subsets), self.blocks.count],
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.blocks.unpersist()

    def rows(self, cohort: Cohort) -> DataFrame:
        return filter_roles(self.source.rows, [cohort.role]).filter(
            self._subsets[cohort.subset]
        )

    def vectors(self, cohort: Cohort) -> DataFrame:
        """Return a cohort's ``label`` and ``features``, partitioned and sorted by key for repeatable MLlib sampling."""
        encoder, num_rows, _ = self.profiles[cohort]
        labelled = self.rows(cohort).withColumns(
            {"label": col("win").cast("double"), "key": _row_key()}
        )
        return (
            assemble_feature_vectors(labelled, encoder, ["label", "key"])
            .repartition(math.ceil(num_rows / VECTORS_PER_TASK), "key")
            .sortWithinPartitions("key")
            .select(
                col("label").alias("label", metadata=_BINARY_LABEL_METADATA), "features"
            )
        )

    def examples(self, cohorts: Iterable[Cohort]) -> RDD[tuple[Cohort, Examples]]:
        """Encode each block's rows per cohort, skipping cohorts that have no rows in the block."""
        encoders = {cohort: self.profiles[cohort].encoder for cohort in cohorts}
        return self.blocks.flatMap(
            lambda block: (
                (cohort, block.examples(cohort.subset, encoder))
                for cohort, encoder in encoders.items()
                if cohort.role == block.role and block.subsets[cohort.subset].any()
            )
        )

    @property
    def tasks_per_role(self) -> float:
        """An upper bound on the average number of tasks that produce partial aggregates for one model."""
        return self.blocks.getNumPartitions() / max(len(self.roles), 1) + 1


def _profile_cohorts(
    rows: DataFrame, subsets: Mapping[str, Column]
) -> dict[Cohort, CohortProfile]:
    subset_names = array(*(when(flag, name) for name, flag in subsets.items()))
    cohort_rows = rows.withColumn("subset", explode(subset_names)).filter(
        col("subset").isNotNull()
    )
    aggregations = count("*").alias("size"), F.sum("win").alias("wins")
    pick_counts = cohort_rows.groupBy(*Cohort._fields, "champion_name").agg(
        *aggregations
    )
    scalings, pick_rows = run_concurrently(
        rows.sparkSession,
        [
            partial(
                collect_bounded,
                fit_feature_scaling(cohort_rows, Cohort._fields),
                "cohorts",
            ),
            partial(
                collect_bounded,
                pick_counts,
                "champions over all roles and folds",
                _MAX_TOTAL_COHORT_CHAMPIONS,
            ),
        ],
    )
    picks_by_cohort = defaultdict(list)
    for pick in pick_rows:
        picks_by_cohort[pick.role, pick.subset].append(pick)

    profiles = {}
    for role, subset, means, scales in scalings:
        cohort_picks = picks_by_cohort[role, subset]
        champions = sorted(
            (pick.champion_name for pick in cohort_picks),
            key=lambda name: (name is None, name),
        )
        encoder = Encoder(np.array(means), np.array(scales), tuple(champions))
        num_rows = sum(pick.size for pick in cohort_picks)
        num_wins = sum(pick.wins for pick in cohort_picks)
        profiles[Cohort(role, subset)] = CohortProfile(encoder, num_rows, num_wins)
    return profiles


def _build_blocks(source: RoleRows, subsets: Mapping[str, Column]) -> RDD[Block]:
    """Bucket each role's rows into blocks by key, and assign each partition a contiguous range of whole blocks.

    Block membership therefore depends only on the data. A larger role spans more partitions, and each
    partition produces partial aggregates for the models of only a few roles.
    """
    spark = source.rows.sparkSession
    block_counts = [source.num_blocks(role) for role in source.sizes]
    parallelism = min(spark.sparkContext.defaultParallelism, sum(block_counts))
    num_partitions = max(
        math.ceil(sum(source.sizes.values()) / MAX_ROWS_PER_TASK), parallelism, 2
    )

    role_index = index_of_string(source.sizes, col("role"))
    key = _row_key()
    block_offset = get(
        numeric_array_literal(list(accumulate(block_counts, initial=0))), role_index
    )
    block_id = block_offset + pmod(
        key, get(numeric_array_literal(block_counts), role_index)
    )
    partition_id = floor(block_id * num_partitions / max(sum(block_counts), 1)).cast(
        "int"
    )
    flags = struct(
        *(coalesce(flag, lit(False)).alias(name) for name, flag in subsets.items())
    )

    ship_package(spark)
    return (
        source.rows.repartitionById(num_partitions, partition_id)
        .withColumns({"block": block_id, "key": key, "subsets": flags})
        .select("block", "key", "subsets", "role", "win", "champion_name", *FEATURES)
        .sortWithinPartitions("block", "key")
        .mapInArrow(_pack_blocks, "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def _row_key() -> Column:
    return random_key("training", SEED)


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's Arrow batches into serialised blocks. The input must be sorted by block ID."""
    chunks = (
        (block_id, batch.filter(pc.equal(batch["block"], block_id)))
        for batch in batches
        for block_id in batch["block"].unique().to_pylist()
    )
    for _, block_chunks in groupby(chunks, key=itemgetter(0)):
        yield _serialize_block(pa.concat_batches([chunk for _, chunk in block_chunks]))


def _serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    block = Block(
        role=rows["role"][0].as_py(),
        keys=np.asarray(rows["key"]).view(np.uint64),
        features=feature_matrix(rows),
        champions=rows["champion_name"],
        wins=np.asarray(rows["win"]) == 1,
        subsets={
            field.name: np.asarray(rows["subsets"].field(field.name))
            for field in rows["subsets"].type
        },
    )
    return pa.record_batch({"block": [pickle.dumps(block)]})
