"""Test Shapley values against their definition, and the reports against pandas reference implementations."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rolescout.models import (
    BoostedModel,
    Encoder,
    ForestModel,
    LogisticModel,
    PerceptronModel,
    Slots,
)
from rolescout.models.trees import Trees
from rolescout.plans import features_sql, ranking
from rolescout.plans.features import read_features
from rolescout.schema import FAMILIES, ROLES
from rolescout.sources.model_tables import load_families, save_models
from rolescout.sources.results import ResultStore
from tests.support import assert_same_rows, encode_rows, run_sql, collect_sorted_tuples


def shapley_values(
    num_players: int, value_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute exact Shapley values by evaluating ``value_fn`` on all coalitions, one boolean mask per row."""
    bitmasks = np.arange(2**num_players)
    coalitions = (bitmasks[:, None] >> np.arange(num_players) & 1).astype(bool)
    values = value_fn(coalitions)
    weights = np.array(
        [
            1 / (num_players * math.comb(num_players - 1, size))
            for size in range(num_players)
        ]
    )
    masks_without_player = [
        bitmasks[~coalitions[:, player]] for player in range(num_players)
    ]
    return np.array(
        [
            weights[np.bitwise_count(masks)]
            @ (values[masks + 2**player] - values[masks])
            for player, masks in enumerate(masks_without_player)
        ]
    )


def tree_shapley_values(trees: Trees, row: np.ndarray) -> np.ndarray:
    """Sum Shapley values over leaves. Slots in the coalition follow the row's branch; others weight branches by cover."""
    phi = np.zeros(len(row))

    def visit(node: int, path: list[tuple[int, bool, float]]) -> None:
        slot = trees.slot[node]
        if slot >= 0:
            goes_left = row[slot] <= trees.threshold[node]
            for child, followed in (
                (trees.left[node], goes_left),
                (trees.right[node], not goes_left),
            ):
                visit(
                    child,
                    [*path, (slot, followed, trees.cover[child] / trees.cover[node])],
                )
        elif path_slots := sorted({slot for slot, _, _ in path}):
            phi[path_slots] += trees.value[node] * shapley_values(
                len(path_slots),
                lambda coalitions: np.prod(
                    [
                        np.where(coalitions[:, path_slots.index(s)], f, cover_ratio)
                        for s, f, cover_ratio in path
                    ],
                    axis=0,
                ),
            )

    for root in trees.roots:
        visit(root, [])
    return phi


def predict_network(model: PerceptronModel, x: np.ndarray) -> np.ndarray:
    for weights, biases in model.layers[:-1]:
        x = np.maximum(x @ weights.T + biases, 0)
    return 1 / (
        1 + np.exp(-x @ model.layers[-1].weights[0] - model.layers[-1].biases[0])
    )


def network_shapley_values(
    model: PerceptronModel, row: np.ndarray, permutations_per_baseline: int = 60
) -> np.ndarray:
    """Estimate Shapley values from enough random slot permutations to keep the error well below the test tolerance."""
    rng, contributions = np.random.default_rng(0), []
    for baseline in model.background:
        ranks = rng.permuted(
            np.tile(np.arange(len(row)), (permutations_per_baseline, 1)), axis=1
        )
        predictions = predict_network(
            model,
            np.where(ranks[:, None] < np.arange(len(row) + 1)[:, None], row, baseline),
        )
        contributions.append(np.take_along_axis(np.diff(predictions), ranks, axis=1))
    return np.mean(contributions, axis=(0, 1))


def random_trees(rng: np.random.Generator, num_trees: int, max_depth: int) -> Trees:
    """Generate unbalanced trees that split repeatedly on four features and two champions. The first is a single leaf."""
    nodes = []

    def build_subtree(tree: int, node_id: int, remaining_depth: int) -> int:
        node = {
            "tree": tree,
            "node": node_id,
            "slot": -1,
            "threshold": 0.0,
            "left_node": -1,
            "right_node": -1,
        }
        cover = rng.integers(1, 500)
        if remaining_depth and (node_id == 0 or rng.random() < 0.75):
            node |= {
                "slot": rng.choice([0, 1, 2, 5, 16, 17]),
                "threshold": rng.choice([-1, 0, 0.5]),
            }
            node |= {"left_node": 2 * node_id + 2, "right_node": 2 * node_id + 1}
            cover = build_subtree(
                tree, node["left_node"], remaining_depth - 1
            ) + build_subtree(tree, node["right_node"], remaining_depth - 1)
        nodes.append(node | {"leaf_value": rng.random(), "cover": cover})
        return cover

    for tree in range(num_trees):
        build_subtree(3 * tree, 0, max_depth if tree else 0)
    return Trees.from_nodes(
        **{name: np.array([node[name] for node in nodes]) for name in nodes[0]}
    )


@pytest.mark.parametrize("num_rows", [5, 5000])
@pytest.mark.parametrize("depth", [0, 1, 3, 7, 11])
def test_tree_attributions_are_exact(depth, num_rows):
    rng = np.random.default_rng(depth)
    encoder = Encoder(np.zeros(16), np.ones(16), ("a", "b", "c"))
    trees = random_trees(rng, 4, depth)
    slots = Slots(
        rng.integers(-2, 3, (num_rows, 16)).astype(float),
        rng.integers(-1, 3, num_rows),
        19,
    )
    expected = np.array([tree_shapley_values(trees, row) for row in slots[-5:].dense()])
    for model, scale in (
        (BoostedModel(encoder, trees, 0.3), 1),
        (ForestModel(encoder, trees), 1 / 4),
    ):
        phi = model.attributions(slots)
        np.testing.assert_allclose(phi[-5:], scale * expected, atol=1e-12)
        np.testing.assert_allclose(
            model.base_value + phi.sum(axis=1), model.output(slots), atol=1e-12
        )
        assert not phi[:, [3, 18]].any()


@pytest.fixture(scope="module")
def families(spark, messy_dir):
    return load_families(spark, messy_dir)


@pytest.fixture(scope="module")
def rows_by_role(messy_dir, families) -> dict[str, pd.DataFrame]:
    df = run_sql(messy_dir, features_sql.FEATURE_TABLE).sort_by("row_id").to_pandas()
    return {
        role: df[df["role"] == role].reset_index(drop=True)
        for role in families["boosted"]
    }


def pool_champion_slots(phi: np.ndarray) -> np.ndarray:
    return np.column_stack([phi[:, :16], phi[:, 16:].sum(axis=1)])


def long_attributions(model, df: pd.DataFrame) -> pd.DataFrame:
    """Return attributions in long format, with one row per input row and slot."""
    slots = encode_rows(model, df)
    slot_names = model.encoder.slot_names
    if isinstance(model, LogisticModel):
        phi = model.weights * (slots.dense() - slots.dense().mean(axis=0))
    else:
        phi = model.attributions(slots)
    scored_df = df.assign(
        family=model.family,
        probability=model.probability(slots),
        log_odds=model.output(slots),
    )
    return scored_df.loc[scored_df.index.repeat(len(slot_names))].assign(
        slot=np.tile(range(len(slot_names)), len(df)),
        feature=np.tile(slot_names, len(df)),
        slot_value=slots.dense().ravel(),
        attribution=phi.ravel(),
        importance=np.abs(phi).ravel(),
    )


@pytest.fixture(scope="module")
def boosted(families, rows_by_role) -> pd.DataFrame:
    role_dfs = [
        long_attributions(families["boosted"][role], df)
        for role, df in rows_by_role.items()
    ]
    return pd.concat(role_dfs, ignore_index=True)


def rank_within_groups(
    df: pd.DataFrame, group_cols: list[str], value_col: str, ascending: bool = False
) -> pd.DataFrame:
    sorted_df = df.assign(order=df[value_col].round(9)).sort_values(
        ["order", "slot"], ascending=[ascending, True]
    )
    return sorted_df.assign(place=sorted_df.groupby(group_cols).cumcount() + 1)


def compute_importances(df: pd.DataFrame) -> pd.DataFrame:
    means = df.groupby(["role", "slot", "family", "feature"], as_index=False)[
        "importance"
    ].mean()
    return rank_within_groups(means, ["role"], "importance").eval("is_top = place <= 3")


def assert_matches(result_df, expected: pd.DataFrame) -> None:
    actual = result_df.toArrow()
    assert_same_rows(
        actual, pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    )


@pytest.fixture(scope="module")
def winners(spark, tiny_dir, tmp_path_factory) -> tuple[str, pd.DataFrame]:
    """Save one model per role, covering all four families, and return the directory and long-format attributions."""
    stored_models = load_families(spark, tiny_dir)
    model_dir = str(tmp_path_factory.mktemp("winners"))
    models = {
        role: stored_models[family][role]
        for role, family in zip(ROLES, FAMILIES * 2, strict=False)
    }
    save_models(ResultStore(spark, model_dir), models)
    df = run_sql(tiny_dir, features_sql.FEATURE_TABLE).to_pandas()
    role_dfs = [
        long_attributions(model, df[df["role"] == role])
        for role, model in models.items()
    ]
    return model_dir, pd.concat(role_dfs, ignore_index=True)


def test_scouting_report_ranks_and_explains_with_mixed_model_families(
    spark, tiny_dir, winners
):
    model_dir, attributions = winners
    games = attributions.query("slot == 0")
    games = games.assign(score=games.groupby("role")["probability"].rank(pct=True))
    leaderboard = (
        ranking.model_leaderboard(spark, tiny_dir, model_dir=model_dir, family="best")
        .orderBy("place")
        .toPandas()
    )
    mean_scores = games.groupby("player_name")["score"].mean()
    np.testing.assert_allclose(
        leaderboard["mean_score"], leaderboard["player_name"].map(mean_scores)
    )

    player_keys = ["player_name", "primary_role"]
    effects = attributions.query("slot < 16").rename(
        columns={"role": "primary_role", "attribution": "effect"}
    )
    effects = effects.groupby(
        [*player_keys, "family", "slot", "feature"], as_index=False
    )["effect"].mean()
    for prefix, ascending in (("best_", False), ("worst_", True)):
        top_effects = rank_within_groups(
            effects, player_keys, "effect", ascending
        ).query("place == 1")
        leaderboard = leaderboard.join(
            top_effects.set_index(player_keys).add_prefix(prefix), on=player_keys
        )
    is_shortlisted = leaderboard["primary_role"].isin(ROLES) & (
        leaderboard.groupby("primary_role").cumcount() < 5
    )
    leaderboard = leaderboard.assign(
        family=leaderboard["best_family"], is_shortlisted=is_shortlisted
    )
    assert_matches(
        ranking.scouting_report(spark, tiny_dir, model_dir=model_dir), leaderboard
    )
