"""Jobs that train a win classifier for each of the five roles that has at least 10 wins and 10 losses.

Models are saved with their encoders as ``<family>_models`` tables. To use them in the scoring, explanation
and ranking jobs, pass the output directory as ``model_dir``.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rolescout.cluster import run_concurrently, stage_to_parquet
from rolescout.models import RoleModels
from rolescout.operators import attribution, evaluation, ranking, sampling, scoring
from rolescout.operators.bounded import collect_bounded, local_table
from rolescout.operators.features import (
    build_features,
    filter_roles,
    fit_caps,
    count_objectives,
)
from rolescout.operators.joins import join_totals
from rolescout.operators.leagues import game_starts
from rolescout.plans.features import read_features
from rolescout.plans.preparation import outside_last_fold
from rolescout.plans.ranking import (
    GAME_COLUMNS,
    compute_model_percentiles,
    store_leaderboard,
)
from rolescout.schema import (
    FEATURES,
    GAME_EVENTS,
    GAME_METADATA,
    PLAYER_GAMES,
    ROLES,
    SCORE,
    SEED,
)
from rolescout.sources.model_tables import save_models
from rolescout.sources.results import ResultStore
from rolescout.sources.tables import read_table
from rolescout.training import grids, studies
from rolescout.training.boosted import Boosted
from rolescout.training.dataset import RoleRows, select_trainable_rows
from rolescout.training.forest import Forest
from rolescout.training.learner import Learner
from rolescout.training.logistic import Logistic
from rolescout.training.own_families import OwnClassifier, save_custom_models
from rolescout.training.perceptron import Perceptron

CURVE_ROLE = "Top"


def fit_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, c: float = 0.1
) -> DataFrame:
    """Fit L2-regularised logistic models on the first two folds and predict each row's win probability."""
    dataset = _read_training_rows(spark, data_dir)
    is_train = outside_last_fold(dataset.rows)
    models = _fit_and_save(
        ResultStore(spark, output_dir), dataset, is_train, Logistic(c, "l2")
    )
    return scoring.predict(
        dataset.rows.withColumn("is_train", is_train),
        models,
        ["row_id", "role", "win", "is_train"],
    )


def fit_sparse_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, c: float = 0.1
) -> DataFrame:
    """Fit L1-regularised logistic models on the first two folds and report which features have non-zero weights."""
    dataset = _read_training_rows(spark, data_dir)
    weights, models = studies.fit_logistic_weights(
        dataset, outside_last_fold(dataset.rows), Logistic(c, "l1")
    )
    save_models(ResultStore(spark, output_dir), models, [Logistic.family])
    return weights


def fit_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None, learner: Learner
) -> DataFrame:
    """Fit one learner on the training rows of the 80/20 split, save the models and score every row."""
    dataset = _read_training_rows(spark, data_dir)
    is_test = sampling.held_out_flag(dataset.rows)
    models = _fit_and_save(ResultStore(spark, output_dir), dataset, ~is_test, learner)
    return scoring.predict(
        dataset.rows.withColumn("is_test", is_test),
        models,
        ["row_id", "role", "win", "is_test"],
    )


def fit_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest (100 trees, max depth 10) per role, and score training and test rows."""
    return fit_and_score(spark, data_dir, output_dir, Forest())


def fit_boosted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 boosted trees (max depth 3) per role, and score training and test rows."""
    return fit_and_score(spark, data_dir, output_dir, Boosted())


def fit_perceptron(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a multilayer perceptron (100 hidden units) per role, and score training and test rows."""
    return fit_and_score(spark, data_dir, output_dir, Perceptron())


def grid_search_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Iterable[int] | None = None,
) -> DataFrame:
    """Cross-validate the logistic penalty type and strength, then refit and save the best model per role."""
    return _run_grid_search(spark, data_dir, output_dir, Logistic.family, candidates)


def grid_search_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Iterable[int] | None = None,
) -> DataFrame:
    """Cross-validate the forest's depth, split size and tree count, then refit and save the best model per role."""
    return _run_grid_search(spark, data_dir, output_dir, Forest.family, candidates)


def grid_search_boosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Iterable[int] | None = None,
) -> DataFrame:
    """Cross-validate learning rate, depth, tree count and subsampling, then refit and save the best model per role."""
    return _run_grid_search(spark, data_dir, output_dir, Boosted.family, candidates)


def grid_search_perceptron(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Iterable[int] | None = None,
) -> DataFrame:
    """Cross-validate the perceptron's hidden layers and penalty, then refit and save the best model per role."""
    return _run_grid_search(spark, data_dir, output_dir, Perceptron.family, candidates)


def train_role_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Mapping[str, Iterable[int]] | None = None,
    choose_by: str = "f1",
) -> DataFrame:
    """Tune all four families on the training set, evaluate them on the test set and save the best model per role."""
    search_space = grids.search_space(candidates)
    return store_best_models(
        ResultStore(spark, output_dir),
        _read_training_rows(spark, data_dir),
        search_space,
        choose_by,
    )


def store_best_models(
    store: ResultStore,
    source: RoleRows,
    search_space: Mapping[str, grids.Candidates],
    choose_by: str = "f1",
) -> DataFrame:
    """Save each role's best model and its test confusion matrix, then write the metrics last and return them."""
    candidates, models = studies.compare_families(source, search_space, choose_by)
    results = candidates.filter("is_chosen").drop("candidate", "is_chosen")
    save_models(store, models)
    store.write(
        "test_confusion", evaluation.unpivot_confusion_counts(results.filter("is_best"))
    )
    return store.write("train_role_models", results)


def compare_own_families(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Mapping[str, Sequence[Learner]] | None = None,
) -> DataFrame:
    """Tune, refit and evaluate custom classifier families, and save the best model per role.

    ``families`` lists each family's candidates: built-in learners, or any MLlib classifier wrapped in ``OwnClassifier``.
    By default single decision trees are compared with logistic models.
    """
    families = families or {
        "tree": [
            OwnClassifier("tree", DecisionTreeClassifier(maxDepth=depth, seed=SEED))
            for depth in (3, 6, 8)
        ],
        "logistic": [Logistic(c) for c in (0.003, 0.3)],
    }
    search_space = {
        family: dict(enumerate(learners)) for family, learners in families.items()
    }
    results, models = studies.compare_families(
        _read_training_rows(spark, data_dir), search_space
    )
    store = ResultStore(spark, output_dir)
    save_models(store, models)
    save_custom_models(store, models)
    return store.write("compare_own_families", results.drop("accuracy"))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a yearly walk-forward backtest per role, fitting caps, encoder and boosted trees on earlier years only."""
    game_years = game_starts(read_table(spark, data_dir, GAME_METADATA)).select(
        "game_id", F.year("start").alias("year")
    )
    players = read_table(spark, data_dir, PLAYER_GAMES).select(*PLAYER_GAMES.required)
    players = stage_to_parquet(
        join_totals(players, game_years, ["game_id"]), partition_by=["year"]
    )
    dragon_counts = stage_to_parquet(
        count_objectives(read_table(spark, data_dir, GAME_EVENTS))
    )
    year = col("year")

    def backtest_year(test_year: int) -> list[tuple]:
        caps = fit_caps(players.filter(year < test_year))
        is_test = year == test_year
        rows = stage_to_parquet(
            filter_roles(
                build_features(
                    players.filter(year <= test_year), dragon_counts, caps, ["year"]
                )
            )
        )
        roles = list(select_trainable_rows(rows.filter(~is_test)).sizes)
        counts = (
            studies.compute_held_out_counts(
                select_trainable_rows(rows, roles), is_test, Boosted()
            )
            if roles
            else []
        )
        return [(test_year, *role_counts) for role_counts in counts]

    backtest_tasks = [
        partial(backtest_year, row.year)
        for row in collect_bounded(players.select(year).distinct(), "years")
    ]
    schema = (
        "test_year int, role string, n_train long, tp long, fp long, fn long, tn long"
    )
    results = evaluation.with_metrics(
        local_table(spark, chain(*run_concurrently(spark, backtest_tasks)), schema)
    )
    count_columns = (
        "n_train",
        col("num_rows").alias("n_test"),
        (col("tp") + col("fn")).alias("test_wins"),
    )
    return results.filter("num_rows > 0").select(
        "role", "test_year", *count_columns, "tp", "fp", "fn", "tn", "accuracy", "f1"
    )


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each family's training, cross-validation and test F1 at default settings to detect overfitting."""
    return studies.compute_generalization_gaps(
        _read_training_rows(spark, data_dir), grids.DEFAULT_LEARNERS
    )


def learning_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    role: str = CURVE_ROLE,
) -> DataFrame:
    """Compute each family's training and validation F1 at increasing training set sizes for one role."""
    return store_learning_curves(
        ResultStore(spark, output_dir), _read_training_rows(spark, data_dir, [role])
    )


def store_learning_curves(store: ResultStore, source: RoleRows) -> DataFrame:
    """Write the per-fold scores and error bands, then write the learning curves last and return them."""
    scores = studies.learning_curve_scores(source, grids.CURVE_LEARNERS)
    curves = studies.summarise_learning_curves(scores)
    store.write_all(
        {
            "learning_curve_scores": scores,
            "learning_curve_bands": studies.with_bands(curves),
        }
    )
    return store.write("learning_curves", curves)


def key_factors_by_role(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train boosted trees, write per-row feature attributions and rank features by importance for each role."""
    store = ResultStore(spark, output_dir)
    dataset = _read_training_rows(spark, data_dir)
    attributions = attribution.feature_attributions(
        dataset.rows, _fit_boosted_models(store, dataset), ["row_id", "role"]
    )
    return attribution.key_factors(store.write("row_attributions", attributions))


def recruitment_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train boosted trees and rank players by role-normalised win probability."""
    store = ResultStore(spark, output_dir)
    features = stage_to_parquet(read_features(spark, data_dir))
    scored = compute_model_percentiles(
        features,
        _fit_boosted_models(store, select_trainable_rows(features)),
        GAME_COLUMNS,
    )
    summary = ranking.summarise_means(
        scored, {"mean_probability": "probability", "mean_score": SCORE}
    )
    return store_leaderboard(store, "recruitment_ranking", ranking.leaderboard(summary))


def _read_training_rows(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ROLES
) -> RoleRows:
    """Read the training data, excluding player names, entity IDs and team totals to prevent data leakage."""
    rows = filter_roles(read_features(spark, data_dir), roles).select(
        "row_id", "role", "win", "champion_name", *FEATURES
    )
    return select_trainable_rows(stage_to_parquet(rows), roles)


def _fit_and_save(
    store: ResultStore, source: RoleRows, is_train: Column, learner: Learner
) -> RoleModels:
    models = studies.fit_roles(source, is_train, learner)
    save_models(store, models, [learner.family])
    return models


def _fit_boosted_models(store: ResultStore, source: RoleRows) -> RoleModels:
    return _fit_and_save(store, source, ~sampling.held_out_flag(source.rows), Boosted())


def _run_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    family: str,
    numbers: Iterable[int] | None,
) -> DataFrame:
    candidates = grids.candidates(family, numbers)
    results, models = studies.grid_search(
        _read_training_rows(spark, data_dir), candidates
    )
    store = ResultStore(spark, output_dir)
    save_models(store, models, [family])
    return store.write(f"grid_search_{family}", results)


JOBS = (
    fit_logistic,
    fit_sparse_logistic,
    fit_forest,
    fit_boosted,
    fit_perceptron,
    grid_search_logistic,
    grid_search_forest,
    grid_search_boosted,
    grid_search_perceptron,
    train_role_models,
    compare_own_families,
    yearly_backtest,
    generalization_gap,
    learning_curves,
    key_factors_by_role,
    recruitment_ranking,
)
