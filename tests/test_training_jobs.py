"""End-to-end tests for the training jobs: holdout performance, reported metrics and persisted outputs."""

import json
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rolescout.plans import (
    features_sql,
    preparation,
    preparation_sql,
    ranking_sql,
    training,
)
from rolescout.plans.features import read_features
from rolescout.schema import FAMILIES, PLAYER_GAMES, ROLES
from rolescout.sources.model_tables import load_models
from rolescout.sources.results import ResultStore
from tests.support import (
    CHEAPEST_CANDIDATES,
    make_arrow_table,
    assert_same_rows,
    encode_rows,
    make_player_rows,
    run_sql,
    write_tables,
)


def f1(labels, predictions) -> float:
    return 2 * (labels * predictions).sum() / (labels.sum() + predictions.sum())


@pytest.fixture(scope="module")
def features(spark, small_dir) -> pd.DataFrame:
    """Feature rows for the five roles, joined with their train/test assignment."""
    features_pdf = run_sql(small_dir, features_sql.FEATURE_TABLE).to_pandas()
    return features_pdf.merge(
        preparation.stratified_split(spark, small_dir).toPandas()
    ).sort_values("row_id")


@pytest.fixture(scope="module")
def slots(small_dir, features) -> dict[str, pd.DataFrame]:
    """Encoded features per role from the reference SQL, indexed by row ID, training flag and label."""
    long_pdf = (
        run_sql(small_dir, preparation_sql.ENCODE_FEATURES)
        .to_pandas()
        .merge(features[["row_id", "win"]])
    )
    return {
        role: role_pdf.pivot_table(
            "slot_value",
            ["row_id", "is_train", "win"],
            ["slot", "feature"],
            fill_value=0,
        )
        for role, role_pdf in long_pdf.groupby("role")
    }


def training_arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    pdf = pdf.xs(True, level="is_train")
    return (
        np.column_stack([np.ones(len(pdf)), pdf]),
        pdf.index.get_level_values("win").to_numpy(),
    )


def test_logistic_probabilities_match_newton_solver(spark, small_dir, slots, tmp_path):
    scored_pdf = (
        training.fit_logistic(spark, small_dir, str(tmp_path))
        .orderBy("row_id")
        .toPandas()
    )
    saved_slot_names = (
        pq.read_table(tmp_path / "logistic_models")
        .to_pandas()
        .set_index("role")["slot_names"]
    )
    for role, actual in scored_pdf.groupby("role"):
        assert list(saved_slot_names[role]) == list(
            slots[role].columns.get_level_values("feature")
        )
        inputs, labels = training_arrays(slots[role])
        weights = np.zeros(inputs.shape[1])
        penalty_mask = np.arange(inputs.shape[1]) > 0
        for _ in range(20):
            probs = 1 / (1 + np.exp(-inputs @ weights))
            hessian = 0.1 * inputs.T * (probs * (1 - probs)) @ inputs + np.diag(
                penalty_mask
            )
            weights -= np.linalg.solve(
                hessian, 0.1 * (probs - labels) @ inputs + penalty_mask * weights
            )
        log_odds = weights[0] + slots[role] @ weights[1:]
        np.testing.assert_allclose(
            actual["probability"], 1 / (1 + np.exp(-log_odds)), rtol=1e-3
        )
        assert (
            actual["is_train"].tolist()
            == slots[role].index.get_level_values("is_train").tolist()
        )


def test_sparse_logistic_minimises_l1_objective(spark, small_dir, slots):
    for role, actual in (
        training.fit_sparse_logistic(spark, small_dir)
        .orderBy("slot")
        .toPandas()
        .groupby("role")
    ):
        (inputs, labels), weights = (
            training_arrays(slots[role]),
            actual["weight"].to_numpy(),
        )
        assert list(zip(actual["slot"], actual["feature"], strict=True)) == [
            (-1, "intercept"),
            *slots[role].columns,
        ]
        losses = np.logaddexp(0, (1 - 2 * labels) * (inputs @ weights))
        np.testing.assert_allclose(
            actual["objective"], 0.1 * losses.sum() + np.abs(weights[1:]).sum()
        )
        gradient = 0.1 * (1 / (1 + np.exp(-inputs @ weights)) - labels) @ inputs
        assert np.abs(gradient).max() < 1.001
        assert gradient @ weights == pytest.approx(-np.abs(weights[1:]).sum(), abs=1e-3)
        assert (weights == 0).mean() > 0.5


@pytest.mark.parametrize("family", FAMILIES[1:])
def test_fitted_models_predict_held_out_games(
    spark, small_dir, features, tmp_path, family
):
    scored_pdf = (
        getattr(training, f"fit_{family}")(spark, small_dir, str(tmp_path))
        .toPandas()
        .merge(features)
    )
    assert len(scored_pdf) == len(features)
    models = load_models(spark, str(tmp_path), family)
    for role, role_pdf in scored_pdf.groupby("role"):
        assert f1(*role_pdf.query("is_test")[["win", "prediction"]].to_numpy().T) > 0.8
        np.testing.assert_allclose(
            role_pdf["probability"],
            models[role].probability(encode_rows(models[role], role_pdf)),
        )


@pytest.mark.parametrize("family", FAMILIES)
def test_grid_search_flags_and_refits_best_candidate(
    spark, small_dir, features, tmp_path, family
):
    grid_search = getattr(training, f"grid_search_{family}")
    results = (
        grid_search(spark, small_dir, str(tmp_path), CHEAPEST_CANDIDATES[family])
        .orderBy("candidate")
        .toPandas()
    )
    np.testing.assert_allclose(
        results["mean_f1"], results.filter(like="f1_fold").mean(axis=1)
    )
    models = load_models(spark, str(tmp_path), family)
    for role in ROLES:
        role_pdf = results[results["role"] == role]
        assert role_pdf["candidate"].tolist() == CHEAPEST_CANDIDATES[family]
        assert role_pdf.index[role_pdf["is_best"]].tolist() == [
            role_pdf["mean_f1"].idxmax()
        ]
        assert role_pdf["mean_f1"].max() > 0.8
        assert models[role].encoder.means[0] == pytest.approx(
            features[features["role"] == role]["player_kills"].mean()
        )


def test_boosted_grid_search_evaluates_all_candidates_by_default(spark, tiny_dir):
    results = training.grid_search_boosted(spark, tiny_dir).toPandas()
    assert sorted(zip(results["role"], results["candidate"], strict=True)) == sorted(
        product(ROLES, range(54))
    )
    assert (results.groupby("role")["mean_f1"].nunique() > 5).all()


def test_backtest_reports_yearly_counts_without_leaking_future_data(
    spark, small_dir, features, tmp_path
):
    results = training.yearly_backtest(spark, small_dir).toArrow()
    years = (
        pd.read_parquet(f"{small_dir}/game_metadata.parquet")
        .groupby("game_id")["started_at"]
        .min()
        .dt.year
    )
    pdf = features.assign(year=features["game_id"].map(years))
    assert results.num_rows == len(ROLES) * (years.nunique() - 1)
    for actual in results.to_pandas().itertuples():
        role_pdf = pdf[pdf["role"] == actual.role]
        test_pdf = role_pdf[role_pdf["year"] == actual.test_year]
        assert actual[3:6] == (
            (role_pdf["year"] < actual.test_year).sum(),
            len(test_pdf),
            test_pdf["win"].sum(),
        )
        assert actual.f1 > 0.8 or actual.n_train < 1000

    players = pq.read_table(f"{small_dir}/player_games.parquet")
    is_future = pc.is_in(
        players["game_id"], pa.array(years.index[years > years.min() + 1], pa.int64())
    )
    truncated_dir = write_tables(
        tmp_path, small_dir, player_games=players.filter(pc.invert(is_future))
    )
    assert_same_rows(
        training.yearly_backtest(spark, truncated_dir),
        results.filter(pc.field("test_year") <= years.min() + 1),
    )


def test_forests_overfit_and_all_families_generalise(spark, small_dir, features):
    gaps = training.generalization_gap(spark, small_dir).toPandas()
    assert len(gaps) == 20
    assert (gaps[["val_f1", "test_f1"]] > 0.8).all(axis=None)
    assert (gaps.query("family == 'forest'")["train_gap"] > 0).all()
    np.testing.assert_allclose(
        gaps["train_gap"] + gaps["test_gap"], gaps["train_f1"] - gaps["test_f1"]
    )
    assert gaps["n_test"].sum() == 4 * features["is_test"].sum()
    assert gaps["n_train"].sum() == 4 * (~features["is_test"]).sum()


def test_learning_curves(spark, small_dir, tmp_path):
    curves = (
        training.learning_curves(spark, small_dir, str(tmp_path))
        .orderBy("family", "step")
        .toPandas()
    )
    folds = run_sql(small_dir, preparation_sql.STRATIFIED_FOLDS).to_pandas()
    max_train_size = len(folds.query("role == 'Top' and fold > 0"))
    assert (
        curves["train_size"].tolist()
        == [
            max_train_size * per_mille // 1000
            for per_mille in (100, 325, 550, 775, 1000)
        ]
        * 4
    )
    assert (curves.query("train_size >= 700")["val_mean"] > 0.8).all()

    store = ResultStore(spark, str(tmp_path))
    scores = store.read("learning_curve_scores").toPandas().groupby(["family", "step"])
    np.testing.assert_allclose(curves["train_mean"], scores["train_f1"].mean())
    np.testing.assert_allclose(curves["val_std"], scores["val_f1"].std(ddof=0))
    bands = store.read("learning_curve_bands").orderBy("family", "step").toPandas()
    np.testing.assert_allclose(bands["val_low"], curves["val_mean"] - curves["val_std"])


def test_key_factors_are_additive_and_rank_gold_per_min_in_top_three(spark, small_dir):
    factors = training.key_factors_by_role(spark, small_dir).orderBy("place").toPandas()
    assert len(factors) == 5 * 17
    for _, role_pdf in factors.groupby("role"):
        reconstructed_log_odds = (
            role_pdf["base_value"] + role_pdf["mean_attribution"].sum()
        )
        np.testing.assert_allclose(
            reconstructed_log_odds, role_pdf["mean_log_odds"], atol=1e-9
        )
        assert role_pdf["importance"].is_monotonic_decreasing
        assert {"gold_per_min", "champion_name"} & set(role_pdf["feature"][:3]) == {
            "gold_per_min"
        }


def test_recruitment_ranking_correlates_with_win_rate_without_copying_labels(
    spark, small_dir, features
):
    leaderboard_df = training.recruitment_ranking(spark, small_dir)
    player_cols = ["player_name", "primary_role", "num_games"]
    assert_same_rows(
        leaderboard_df.select(player_cols),
        run_sql(small_dir, ranking_sql.PLAYER_LEADERBOARD).select(player_cols),
    )
    pdf = (
        leaderboard_df.orderBy("place")
        .toPandas()
        .join(features.groupby("player_name")["win"].mean(), on="player_name")
    )
    assert pdf["place"].tolist() == list(range(1, len(pdf) + 1))
    assert pdf["mean_score"].round(6).fillna(-1).is_monotonic_decreasing
    assert 0.8 < pdf["mean_probability"].corr(pdf["win"]) < 0.9999


@pytest.mark.parametrize("job", training.JOBS, ids=lambda job: job.__name__)
def test_training_skips_roles_with_too_few_wins(spark, empty_dir, tmp_path, job):
    rows = make_player_rows(
        *[{"win": 1}] * 9,
        *[{"win": 0}] * 30,
        *({"role": "ADC", "win": win} for win in [0, 1] * 20),
    )
    result = job(
        spark,
        write_tables(
            tmp_path, empty_dir, player_games=make_arrow_table(PLAYER_GAMES, rows)
        ),
    ).collect()
    assert result == (
        [("A", "ADC", 79, None, None, 1)] if job is training.recruitment_ranking else []
    )
