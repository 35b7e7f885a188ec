"""The learner interface used by hyperparameter searches."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from rolescout.cluster import checkpoint_dataframe, run_concurrently
from rolescout.models import Slots, WinModel
from rolescout.training.dataset import Cohort, CohortProfile, TrainingSet


class FitSpec(NamedTuple):
    """The cohort and learner of one model to train."""

    cohort: Cohort
    learner: "Learner"


def group_fits_by_cohort(fits: Sequence[FitSpec]) -> dict[Cohort, list[int]]:
    """Group fit indices by cohort. Fits in the same cohort share its encoded rows."""
    indices_by_cohort = defaultdict(list)
    for index, fit in enumerate(fits):
        indices_by_cohort[fit.cohort].append(index)
    return dict(indices_by_cohort)


@dataclass(frozen=True)
class Learner(ABC):
    """A model family with one hyperparameter configuration."""

    family: ClassVar[str]
    # The hyperparameters that searches tune and report, with their column types.
    tuned: ClassVar[dict[str, str]]
    # The number of blocks per scoring batch. Use more for models that are unpacked for every batch.
    blocks_per_batch: ClassVar[int] = 1

    def settings(self) -> dict:
        return {name: getattr(self, name) for name in self.tuned}

    @classmethod
    @abstractmethod
    def train(cls, data: TrainingSet, fits: Sequence[FitSpec]) -> list[WinModel]:
        """Fit several models of this family together. Assumes that each cohort has both wins and losses."""

    @abstractmethod
    def footprint(self, profile: CohortProfile) -> int:
        """Return an upper bound on the nodes or values one fit stores, which limits how many are trained together."""

    def covered_by(self, candidates: Sequence[Self]) -> Self:
        """Return the learner to fit in place of this candidate, whose model contains this one's as a submodel."""
        return self

    @staticmethod
    def probabilities(
        model: WinModel, slots: Slots, candidates: Sequence[Self]
    ) -> list[np.ndarray]:
        """Return each candidate's predicted probabilities, using its submodel within ``model``."""
        return [model.probability(slots)] * len(candidates)


class MLlibLearner(Learner):
    """A model family trained with MLlib. Fits run concurrently and share their cohort's cached vectors."""

    @abstractmethod
    def fit(self, vectors: DataFrame, profile: CohortProfile) -> WinModel:
        """Fit one model on a cohort's ``label`` and ``features``."""

    @classmethod
    def train(cls, data: TrainingSet, fits: Sequence[FitSpec]) -> list[WinModel]:
        def prepare_vectors(cohort: Cohort) -> tuple[Cohort, DataFrame]:
            # Without the checkpoint, every task of every iteration would carry the query plan.
            return cohort, checkpoint_dataframe(data.vectors(cohort)).cache()

        vectors = dict(
            run_concurrently(
                data.spark,
                [
                    partial(prepare_vectors, cohort)
                    for cohort in group_fits_by_cohort(fits)
                ],
            )
        )
        try:
            return run_concurrently(
                data.spark,
                [
                    partial(learner.fit, vectors[cohort], data.profiles[cohort])
                    for cohort, learner in fits
                ],
            )
        finally:
            for cohort_vectors in vectors.values():
                cohort_vectors.unpersist()
