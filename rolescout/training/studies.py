"""Fit, tune, compare and diagnose the per-role models. Results are returned as DataFrames.

Each encoder is fitted only on its model's training rows, so held-out data cannot leak into either.
"""

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, isnotnull, isnull, lit, stddev_pop, when

from rolescout.models import RoleModels
from rolescout.operators import sampling
from rolescout.operators.bounded import local_table
from rolescout.operators.sampling import NUM_FOLDS
from rolescout.training.dataset import Cohort, RoleRows, TrainingSet
from rolescout.training.grids import Candidates
from rolescout.training.learner import FitSpec, Learner
from rolescout.training.logistic import Logistic, minimise
from rolescout.training.trials import evaluate_trials, fit_and_assess

# The fraction of a fold's training rows used at each step of a learning curve.
CURVE_TRAIN_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)

_TRAIN, _TEST = "train", "test"

# The (training, validation) subset names for each fold.
_FOLDS = [(f"outside_fold{fold}", f"fold{fold}") for fold in range(NUM_FOLDS)]


class StudyResult(NamedTuple):
    results: DataFrame
    models: RoleModels


def fit_roles(source: RoleRows, is_train: Column, learner: Learner) -> RoleModels:
    """Fit one model per role on the rows matching ``is_train``."""
    with TrainingSet(source, {_TRAIN: is_train}) as data:
        return _fit_on_train(data, dict.fromkeys(data.roles, learner))


def fit_logistic_weights(
    source: RoleRows, is_train: Column, learner: Logistic
) -> StudyResult:
    """Fit one logistic model per role. The results have one row per weight; slot -1 is the intercept."""
    with TrainingSet(source, {_TRAIN: is_train}) as data:
        solutions = minimise(
            data, [FitSpec(Cohort(role, _TRAIN), learner) for role in data.roles]
        )
    rows, models = [], {}
    for role, (model, objective) in zip(source.sizes, solutions, strict=True):
        models[role] = model
        weights = zip(
            ["intercept", *model.encoder.slot_names],
            [model.intercept, *model.weights],
            strict=True,
        )
        rows += [
            (role, slot, name, weight, objective)
            for slot, (name, weight) in enumerate(weights, start=-1)
        ]
    schema = "role string, slot int, feature string, weight double, objective double"
    return StudyResult(local_table(data.spark, rows, schema), models)


def grid_search(source: RoleRows, candidates: Candidates) -> StudyResult:
    """Cross-validate one family's candidates on all rows, then refit each role's best candidate on the full dataset."""
    with _build_cv_training_set(source, is_test=None) as data:
        scores = _cross_validate(data, list(candidates.values()))
        best = {
            role: candidates[_select_best_candidate(scores, role, candidates)]
            for role in data.roles
        }
        models = _fit_on_train(data, best)

    rows = []
    for role, (candidate_id, learner) in product(best, candidates.items()):
        fold_f1 = scores[role, learner]
        rows.append(
            (
                role,
                candidate_id,
                *learner.settings().values(),
                *fold_f1,
                fmean(fold_f1),
                learner == best[role],
            )
        )
    columns = {
        "role": "string",
        "candidate": "int",
        **next(iter(candidates.values())).tuned,
        **{f"f1_{val_subset}": "double" for _, val_subset in _FOLDS},
        "mean_f1": "double",
        "is_best": "boolean",
    }
    results = local_table(
        data.spark,
        rows,
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items()),
    )
    return StudyResult(results, models)


def compare_families(
    source: RoleRows, grids: Mapping[str, Candidates], selection_metric: str = "f1"
) -> StudyResult:
    """Tune each family on the training set, refit its best candidate and evaluate it on the test set.

    The results have one row per candidate, with test scores only where ``is_chosen`` is true. For each role, the
    family with the highest test ``f1`` is selected; ties go to the earlier family. Selecting by ``cv_f1`` instead
    keeps the test set out of family selection as well.
    """
    if selection_metric not in ("f1", "cv_f1"):
        raise ValueError("Families are chosen by 'f1' or by 'cv_f1'")
    with _build_cv_training_set(source, sampling.held_out_flag(source.rows)) as data:
        scores = _cross_validate(
            data,
            [
                learner
                for candidates in grids.values()
                for learner in candidates.values()
            ],
        )
        best_fits = {
            (role, family): FitSpec(
                Cohort(role, _TRAIN),
                grids[family][_select_best_candidate(scores, role, grids[family])],
            )
            for role, family in product(data.roles, grids)
        }
        confusions, models = fit_and_assess(
            data, {fit: [_TEST] for fit in best_fits.values()}
        )

    rows, best_models = [], {}
    for role in data.roles:
        fits = {family: best_fits[role, family] for family in grids}
        family_scores = {
            family: (
                confusions[fit, _TEST].f1
                if selection_metric == "f1"
                else fmean(scores[role, fit.learner])
            )
            for family, fit in fits.items()
        }
        best_family = max(family_scores, key=family_scores.get)
        best_models[role] = models[fits[best_family]]
        for family, fit in fits.items():
            test = confusions[fit, _TEST]
            best_id = _select_best_candidate(scores, role, grids[family])
            sizes = data.profiles[fit.cohort].num_rows, test.num_rows
            test_fields = (
                True,
                test.tp,
                test.fp,
                test.fn,
                test.tn,
                test.accuracy,
                test.f1,
                family == best_family,
            )
            untested_fields = False, *[None] * 6, False
            for candidate_id, learner in grids[family].items():
                cv_fields = json.dumps(learner.settings(), default=str), fmean(
                    scores[role, learner]
                )
                rows.append(
                    (
                        role,
                        family,
                        candidate_id,
                        *sizes,
                        *cv_fields,
                        *(test_fields if candidate_id == best_id else untested_fields),
                    )
                )
    schema = (
        "role string, family string, candidate int, n_train long, n_test long, params string, cv_f1 double,"
        " is_chosen boolean, tp long, fp long, fn long, tn long, accuracy double, f1 double, is_best boolean"
    )
    return StudyResult(local_table(data.spark, rows, schema), best_models)


def compute_held_out_counts(
    source: RoleRows, is_test: Column, learner: Learner
) -> list[tuple]:
    """Return ``(role, n_train, tp, fp, fn, tn)`` for each role, evaluated on the rows matching ``is_test``."""
    with TrainingSet(source, {_TRAIN: ~is_test}, {_TEST: is_test}) as data:
        confusions = evaluate_trials(
            data,
            {FitSpec(Cohort(role, _TRAIN), learner): [_TEST] for role in data.roles},
        )
    return [
        (
            fit.cohort.role,
            data.profiles[fit.cohort].num_rows,
            test.tp,
            test.fp,
            test.fn,
            test.tn,
        )
        for (fit, _), test in confusions.items()
    ]


def compute_generalization_gaps(
    source: RoleRows, learners: Sequence[Learner]
) -> DataFrame:
    """Compute training, validation and test F1, and the gaps between them, for each role and learner."""
    with _build_cv_training_set(source, sampling.held_out_flag(source.rows)) as data:
        pairs = list(product(data.roles, learners))
        eval_subsets = {
            train_subset: [train_subset, val_subset]
            for train_subset, val_subset in _FOLDS
        } | {_TRAIN: [_TEST]}
        trials = {
            FitSpec(Cohort(role, name), learner): eval_subsets[name]
            for role, learner in pairs
            for name in eval_subsets
        }
        confusions = evaluate_trials(data, trials)

    rows = []
    for role, learner in pairs:
        fits = {
            train_subset: FitSpec(Cohort(role, train_subset), learner)
            for train_subset in eval_subsets
        }
        train_f1 = fmean(
            confusions[fits[train_subset], train_subset].f1
            for train_subset, _ in _FOLDS
        )
        val_f1 = fmean(
            confusions[fits[train_subset], val_subset].f1
            for train_subset, val_subset in _FOLDS
        )
        test = confusions[fits[_TRAIN], _TEST]
        sizes = source.sizes[role] - test.num_rows, test.num_rows
        rows.append((role, learner.family, *sizes, train_f1, val_f1, test.f1))
    schema = "role string, family string, n_train long, n_test long, train_f1 double, val_f1 double, test_f1 double"
    return local_table(data.spark, rows, schema).withColumns(
        {
            "train_gap": col("train_f1") - col("val_f1"),
            "test_gap": col("val_f1") - col("test_f1"),
        }
    )


def learning_curve_scores(
    source: RoleRows,
    learners: Sequence[Learner],
    train_fractions: Sequence[float] = CURVE_TRAIN_FRACTIONS,
) -> DataFrame:
    """Compute training and validation F1 per family, step and fold for a single role's rows.

    Each step trains on the first N rows by ``row_id`` outside the validation fold, so a fold's training sets are nested.
    """
    fold = sampling.fold_number(source.rows)
    max_train_size = source.rows.filter(fold != 0).count()
    sizes = [
        math.floor(Fraction(str(fraction)) * max_train_size)
        for fraction in train_fractions
    ]
    flags = sampling.build_first_n_flags(
        source.rows, [fold != fold_id for fold_id in range(NUM_FOLDS)], sizes
    )
    names = {
        (step, fold_id): f"step{step}_fold{fold_id}"
        for step in range(len(sizes))
        for fold_id in range(NUM_FOLDS)
    }

    train_subsets = {
        name: flags[fold_id][step] for (step, fold_id), name in names.items()
    }
    with TrainingSet(
        source,
        train_subsets,
        {val_subset: fold == fold_id for fold_id, (_, val_subset) in enumerate(_FOLDS)},
    ) as data:
        points = {
            FitSpec(Cohort(role, name), learner): point
            for role, learner, (point, name) in product(
                data.roles, learners, names.items()
            )
        }
        trials = {
            fit: [fit.cohort.subset, _FOLDS[fold_id][1]]
            for fit, (_, fold_id) in points.items()
        }
        confusions = evaluate_trials(data, trials)

    rows = [
        (
            fit.learner.family,
            step + 1,
            fold_id,
            sizes[step],
            *(confusions[fit, subset].f1 for subset in trials[fit]),
        )
        for fit, (step, fold_id) in points.items()
    ]
    schema = "family string, step int, fold int, train_size long, train_f1 double, val_f1 double"
    return local_table(data.spark, rows, schema)


def summarise_learning_curves(scores: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of training and validation F1 across folds."""
    aggregations = [
        agg_fn(f"{curve}_f1").alias(f"{curve}_{name}")
        for curve in ("train", "val")
        for name, agg_fn in (("mean", avg), ("std", stddev_pop))
    ]
    return scores.groupBy("family", "step", "train_size").agg(*aggregations)


def with_bands(curves: DataFrame) -> DataFrame:
    """Add error band columns one standard deviation below and above each curve's mean."""
    return curves.withColumns(
        {
            f"{curve}_{bound}": col(f"{curve}_mean") + sign * col(f"{curve}_std")
            for curve in ("train", "val")
            for bound, sign in (("low", -1), ("high", 1))
        }
    )


def _build_cv_training_set(source: RoleRows, is_test: Column | None) -> TrainingSet:
    """Build a ``TrainingSet`` with subsets for the optional test split, the full training split and each fold."""
    is_train = lit(True) if is_test is None else ~is_test
    fold = when(is_train, sampling.fold_number(source.rows.filter(is_train)))
    train_subsets = {
        name: col("fold") != fold_id for fold_id, (name, _) in enumerate(_FOLDS)
    }
    eval_subsets = {
        name: col("fold") == fold_id for fold_id, (_, name) in enumerate(_FOLDS)
    }
    return TrainingSet(
        source._replace(rows=source.rows.withColumn("fold", fold)),
        train_subsets | {_TRAIN: isnotnull("fold")},
        eval_subsets | {_TEST: isnull("fold")},
    )


def _fit_on_train(data: TrainingSet, learners: Mapping[str, Learner]) -> RoleModels:
    fits = {
        role: FitSpec(Cohort(role, _TRAIN), learner)
        for role, learner in learners.items()
    }
    models = fit_and_assess(data, dict.fromkeys(fits.values(), ())).models
    return {role: models[fit] for role, fit in fits.items()}


def _cross_validate(
    data: TrainingSet, learners: Sequence[Learner]
) -> dict[tuple[str, Learner], list[float]]:
    """Return the per-fold validation F1 scores for each role and learner."""
    pairs = list(product(data.roles, learners))
    confusions = evaluate_trials(
        data,
        {
            FitSpec(Cohort(role, train_subset), learner): [val_subset]
            for role, learner in pairs
            for train_subset, val_subset in _FOLDS
        },
    )
    return {
        (role, learner): [
            confusions[FitSpec(Cohort(role, train_subset), learner), val_subset].f1
            for train_subset, val_subset in _FOLDS
        ]
        for role, learner in pairs
    }


def _select_best_candidate(
    scores: Mapping[tuple[str, Learner], list[float]], role: str, candidates: Candidates
) -> int:
    """Return the ID of the candidate with the highest mean F1, breaking ties by lowest ID."""
    return max(
        sorted(candidates),
        key=lambda candidate_id: fmean(scores[role, candidates[candidate_id]]),
    )
