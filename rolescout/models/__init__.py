"""Fitted win models: their parameters, and the vectorised arithmetic that tasks apply to a batch of rows."""

from rolescout.models.base import RoleModels, WinModel
from rolescout.models.encoder import Encoder, Slots
from rolescout.models.ensembles import BoostedModel, ForestModel
from rolescout.models.logistic import LogisticModel
from rolescout.models.perceptron import PerceptronModel

__all__ = [
    "BoostedModel",
    "Encoder",
    "ForestModel",
    "LogisticModel",
    "PerceptronModel",
    "RoleModels",
    "Slots",
    "WinModel",
    "model_class",
]

_MODEL_CLASSES_BY_FAMILY = {
    cls.family: cls
    for cls in (LogisticModel, ForestModel, BoostedModel, PerceptronModel)
}


def model_class(family: str) -> type[WinModel]:
    if family not in _MODEL_CLASSES_BY_FAMILY:
        raise ValueError(
            f"Unknown model family {family!r}; expected one of {', '.join(_MODEL_CLASSES_BY_FAMILY)}"
        )
    return _MODEL_CLASSES_BY_FAMILY[family]
