"""Run training trials and compute their confusion counts on named subsets."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from rolescout.cluster import run_concurrently
from rolescout.functions.metrics import WIN_THRESHOLD, confusion_counts
from rolescout.models import WinModel
from rolescout.operators.bounded import collect_bounded
from rolescout.operators.scoring import MAX_BROADCAST_PARAMETERS, broadcast_models
from rolescout.training.dataset import Block, TrainingSet
from rolescout.training.learner import FitSpec, Learner
from rolescout.training.own_families import CustomModel
from rolescout.training.passes import run_aggregation_pass


class ConfusionCounts(NamedTuple):
    tn: int = 0
    fp: int = 0
    fn: int = 0
    tp: int = 0

    @property
    def num_rows(self) -> int:
        return sum(self)

    @property
    def accuracy(self) -> float:
        return (self.tp + self.tn) / self.num_rows

    @property
    def f1(self) -> float:
        """F1 score with wins as the positive class, or 0 if undefined."""
        return 2 * self.tp / (2 * self.tp + self.fp + self.fn) if self.tp else 0.0


class TrialResults(NamedTuple):
    confusions: dict[tuple[FitSpec, str], ConfusionCounts]
    models: dict[FitSpec, WinModel]


class _EvaluationTask(NamedTuple):
    """A trained fit, the candidates that share its model, and the subset to evaluate them on."""

    fit: FitSpec
    covered: list[Learner]
    subset: str


def evaluate_trials(
    data: TrainingSet, trials: Mapping[FitSpec, Sequence[str]]
) -> dict[tuple[FitSpec, str], ConfusionCounts]:
    """Return confusion counts per fit and subset. Models are shared between candidates, then discarded."""
    return _run_by_family(data, trials, keep_models=False).confusions


def fit_and_assess(
    data: TrainingSet, trials: Mapping[FitSpec, Sequence[str]]
) -> TrialResults:
    """Train one model per fit and return the models with confusion counts for any requested subsets."""
    return _run_by_family(data, trials, keep_models=True)


def _run_by_family(
    data: TrainingSet, trials: Mapping[FitSpec, Sequence[str]], keep_models: bool
) -> TrialResults:
    trials_by_family = defaultdict(dict)
    for fit, subsets in trials.items():
        trials_by_family[type(fit.learner)][fit] = subsets
    results = TrialResults({}, {})
    for family_results in run_concurrently(
        data.spark,
        [
            partial(_run_trials, data, family_trials, keep_models)
            for family_trials in trials_by_family.values()
        ],
    ):
        results.confusions.update(family_results.confusions)
        results.models.update(family_results.models)
    return results


def _run_trials(
    data: TrainingSet, trials: Mapping[FitSpec, Sequence[str]], keep_models: bool
) -> TrialResults:
    candidates_by_fit: dict[FitSpec, list[Learner]] = defaultdict(list)
    for cohort, learner in trials:
        candidates = (
            [learner]
            if keep_models
            else [fit.learner for fit in trials if fit.cohort == cohort]
        )
        candidates_by_fit[FitSpec(cohort, learner.covered_by(candidates))].append(
            learner
        )

    results = TrialResults({}, {})
    for batch in _batch_fits_by_memory(data, candidates_by_fit):
        two_class_fits = [
            fit
            for fit in batch
            if 0
            < data.profiles[fit.cohort].num_wins
            < data.profiles[fit.cohort].num_rows
        ]
        models = (
            dict(
                zip(
                    two_class_fits,
                    two_class_fits[0].learner.train(data, two_class_fits),
                    strict=True,
                )
            )
            if two_class_fits
            else {}
        )
        tasks = [
            _EvaluationTask(fit, candidates_by_fit[fit], subset)
            for fit in batch
            for subset in {
                name
                for learner in candidates_by_fit[fit]
                for name in trials[FitSpec(fit.cohort, learner)]
            }
        ]
        jvm_tasks = [
            task for task in tasks if isinstance(models.get(task.fit), CustomModel)
        ]
        results.confusions.update(
            _compute_confusion_counts(
                data, models, [task for task in tasks if task not in jvm_tasks]
            )
        )
        for confusions in run_concurrently(
            data.spark,
            [
                partial(_compute_custom_confusion_counts, data, models, task)
                for task in jvm_tasks
            ],
        ):
            results.confusions.update(confusions)
        if keep_models:
            results.models.update(models)
    return results


def _batch_fits_by_memory(
    data: TrainingSet, fits: Iterable[FitSpec]
) -> Iterator[list[FitSpec]]:
    """Batch fits by memory footprint. Each batch spans roles so that all partitions have work."""
    batch, batch_footprint = [], 0
    for fit in sorted(fits, key=lambda fit: (repr(fit.learner), fit.cohort.subset)):
        footprint = fit.learner.footprint(data.profiles[fit.cohort])
        if batch and batch_footprint + footprint > MAX_BROADCAST_PARAMETERS:
            yield batch
            batch, batch_footprint = [], 0
        batch.append(fit)
        batch_footprint += footprint
    yield batch


def _compute_custom_confusion_counts(
    data: TrainingSet, models: Mapping[FitSpec, CustomModel], check: _EvaluationTask
) -> dict[tuple[FitSpec, str], ConfusionCounts]:
    fit, candidates, subset = check
    predictions_df = models[fit].predict_covered(
        data.rows(fit.cohort._replace(subset=subset)), ["win"], candidates
    )
    counts_df = (
        predictions_df.groupBy("candidate")
        .agg(*confusion_counts())
        .select("candidate", *ConfusionCounts._fields)
    )
    counts = {
        index: candidate_counts
        for index, *candidate_counts in collect_bounded(counts_df, "candidates")
    }
    return {
        (FitSpec(fit.cohort, learner), subset): ConfusionCounts(*counts.get(index, ()))
        for index, learner in enumerate(candidates)
    }


def _compute_confusion_counts(
    data: TrainingSet,
    models: Mapping[FitSpec, WinModel],
    tasks: Sequence[_EvaluationTask],
) -> dict[tuple[FitSpec, str], ConfusionCounts]:
    """Compute confusion counts for all tasks. A single-class cohort has no model and always predicts that class."""
    # Broadcast each model separately so that a worker loads only the models for its roles.
    broadcasts = {
        fit: broadcast_models(data.spark, {fit: models[fit]})
        for fit in models.keys() & {task.fit for task in tasks}
    }
    all_win_cohorts = {
        cohort
        for cohort, profile in data.profiles.items()
        if profile.num_wins == profile.num_rows
    }
    batch_size = max((task.fit.learner.blocks_per_batch for task in tasks), default=1)

    def batch_blocks_by_role(blocks: Iterable[Block]) -> Iterator[tuple[Block, ...]]:
        return (
            batch
            for _, role_blocks in groupby(blocks, attrgetter("role"))
            for batch in batched(role_blocks, batch_size)
        )

    def evaluate_batch(
        blocks: Sequence[Block], requests: dict[int, _EvaluationTask]
    ) -> Iterator[tuple[int, np.ndarray]]:
        block = Block.joined(blocks)
        for task_id, (fit, candidates, subset) in requests.items():
            if fit.cohort.role != block.role or not block.subsets[subset].any():
                continue
            probabilities = [float(fit.cohort in all_win_cohorts)] * len(candidates)
            if fit in broadcasts:
                model = broadcasts[fit].value[fit]
                probabilities = fit.learner.probabilities(
                    model, block.examples(subset, model.encoder).slots, candidates
                )
            wins = block.wins[block.subsets[subset]]
            cell_indices = (
                2 * wins + (probability > WIN_THRESHOLD)
                for probability in probabilities
            )
            yield task_id, np.array(
                [
                    np.bincount(indices, minlength=len(ConfusionCounts._fields))
                    for indices in cell_indices
                ]
            )

    try:
        summary_bytes = (
            32 * data.tasks_per_role * sum(len(task.covered) for task in tasks)
        )
        counts = run_aggregation_pass(
            data.blocks.mapPartitions(batch_blocks_by_role),
            dict(enumerate(tasks)),
            evaluate_batch,
            summary_bytes=summary_bytes,
        )
    finally:
        for broadcast in broadcasts.values():
            broadcast.destroy()
    confusions = {}
    for task_id, (fit, candidates, subset) in enumerate(tasks):
        for index, learner in enumerate(candidates):
            candidate_counts = (
                counts[task_id][index].tolist() if task_id in counts else ()
            )
            confusions[FitSpec(fit.cohort, learner), subset] = ConfusionCounts(
                *candidate_counts
            )
    return confusions
