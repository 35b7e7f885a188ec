"""Test each learner against a single-process reference implementation."""

import pickle
import uuid
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from rolescout.errors import InvalidInputError
from rolescout.models import LogisticModel
from rolescout.models.trees import Trees
from rolescout.schema import FEATURES
from rolescout.training import dataset
from rolescout.training.dataset import (
    Cohort,
    Examples,
    RoleRows,
    TrainingSet,
    select_trainable_rows,
)
from rolescout.training.learner import FitSpec
from rolescout.training.trials import fit_and_assess
from rolescout.training.vectors import assemble_feature_vectors
from tests.support import encode_rows, collect_sorted_tuples

TOP_COHORT = Cohort("Top", "train")


@pytest.fixture(scope="module", autouse=True)
def small_blocks():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataset, "ROWS_PER_BLOCK", 600)
        yield


@pytest.fixture(scope="module")
def games() -> pd.DataFrame:
    """Synthetic games, mostly for the Top role. Features have low cardinality so binning preserves every split."""
    rng, num_rows = np.random.default_rng(3), 2400
    pdf = pd.DataFrame(
        rng.integers(0, 12, (num_rows, len(FEATURES))).astype(float), columns=FEATURES
    )
    pdf["player_dragon_kills"] = 0.0
    pdf["champion_name"] = rng.choice(np.array(["a", "b", "É", "", None]), num_rows)
    log_odds = (
        pdf["player_kills"] - pdf["player_deaths"] + 4 * (pdf["champion_name"] == "a")
    )
    pdf["win"] = (log_odds + rng.logistic(size=num_rows) > 0).astype(np.int32)
    return pdf.assign(
        row_id=range(num_rows), role=rng.choice(["Top", "Mid"], num_rows, p=[0.8, 0.2])
    )


@pytest.fixture(scope="module")
def source(spark, games) -> RoleRows:
    return select_trainable_rows(spark.createDataFrame(games).cache())


@pytest.fixture(scope="module")
def data(source):
    train_subsets = {"train": col("row_id") < 1800, "wins": col("win") == 1}
    with TrainingSet(
        source, train_subsets, {"test": col("row_id") >= 1800, "nothing": lit(False)}
    ) as training_set:
        yield training_set


def fit_models(data: TrainingSet, *learners) -> list:
    models = fit_and_assess(
        data, {FitSpec(TOP_COHORT, learner): () for learner in learners}
    ).models
    return [models[FitSpec(TOP_COHORT, learner)] for learner in learners]


@pytest.fixture(scope="module")
def top(data) -> Examples:
    """All training examples for the Top role, with the encoded features in one dense matrix."""
    blocks = data.examples([TOP_COHORT]).values().collect()
    assert len(blocks) > 2
    arrays = [(block.slots.dense(), block.wins, block.keys) for block in blocks]
    return Examples(*map(np.concatenate, zip(*arrays, strict=True)))


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def nodes_with_rows(trees: Trees, node: int, values: np.ndarray, row_mask: np.ndarray):
    yield node, row_mask
    if trees.slot[node] >= 0:
        goes_left = values[:, trees.slot[node]] <= trees.threshold[node]
        yield from nodes_with_rows(
            trees, trees.left[node], values, row_mask & goes_left
        )
        yield from nodes_with_rows(
            trees, trees.right[node], values, row_mask & ~goes_left
        )


def candidate_split_masks(
    values: np.ndarray, row_mask: np.ndarray, slots
) -> list[np.ndarray]:
    return [
        row_mask & (values[:, slot] <= threshold)
        for slot in slots
        for threshold in np.unique(values[row_mask, slot])[:-1]
    ]


def test_encoder_is_fitted_on_cohort_rows(data, games):
    train_pdf = games.query("role == 'Top' and row_id < 1800")[list(FEATURES)]
    encoder = data.profiles[TOP_COHORT].encoder
    np.testing.assert_allclose(encoder.means, train_pdf.mean())
    np.testing.assert_allclose(encoder.scales, train_pdf.std(ddof=0).replace(0, 1))
    assert encoder.slot_names[16:] == [
        f"champion_name_{name}" for name in ("", "a", "b", "É", "nan")
    ]


def test_mllib_feature_vectors_match_builtin_encoding(data, source, games):
    encoder = replace(data.profiles[TOP_COHORT].encoder, champions=("a", "É", None))
    vectors = [
        vector.toArray()
        for _, vector in collect_sorted_tuples(
            assemble_feature_vectors(source.rows, encoder, ["row_id"])
        )
    ]
    np.testing.assert_array_equal(
        vectors, encode_rows(LogisticModel(encoder, 0, np.zeros(19)), games).dense()
    )


def make_synthetic_role_rows(spark, num_rows: int, num_champions: int) -> RoleRows:
    """Generate synthetic games for the Top role, where the label is a noisy function of kills."""
    stats = {
        name: pmod(xxhash64(lit(name), "id"), lit(50)) for name in (*FEATURES, "luck")
    }
    df = spark.range(num_rows).withColumns(stats).withColumnRenamed("id", "row_id")
    win = (col("player_kills") + col("luck") / 3 > 33).cast("int")
    champion = (col("row_id") % num_champions).cast("string")
    return select_trainable_rows(
        df.withColumns({"role": lit("Top"), "win": win, "champion_name": champion})
    )


def count_jobs(spark, action) -> int:
    job_group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_large_partitions_are_split_into_blocks_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(dataset, "ROWS_PER_BLOCK", 15_000)
    row_id = col("row_id")
    columns = {
        "role": when(row_id < 50, "Mid").otherwise("Top"),
        "win": row_id % 2,
        "champion_name": lit("a"),
    }
    df = (
        spark.range(150_000)
        .toDF("row_id")
        .withColumns(columns | dict.fromkeys(FEATURES, row_id))
    )
    with TrainingSet(
        select_trainable_rows(df), {"train": row_id % 3 == 0}
    ) as training_set:
        blocks = training_set.blocks.collect()
    assert max(len(block.wins) for block in blocks) == pytest.approx(
        dataset.ROWS_PER_BLOCK, rel=0.03
    )
    assert sorted(np.concatenate([block.features[:, 0] for block in blocks])) == list(
        range(150_000)
    )
    assert all(
        (block.subsets["train"] == (block.features[:, 0] % 3 == 0)).all()
        for block in blocks
    )


def test_rejects_unsupported_roles(source):
    with pytest.raises(InvalidInputError, match="only for the roles"):
        select_trainable_rows(source.rows, ["ADC"])
