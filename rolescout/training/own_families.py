"""Custom model families backed by any MLlib classifier, tuned, evaluated and saved like the built-in ones."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer

from rolescout.models import Encoder
from rolescout.operators.bounded import collect_bounded, local_table, lookup_table
from rolescout.schema import FAMILIES
from rolescout.sources.results import ResultStore
from rolescout.training.dataset import CohortProfile
from rolescout.training.learner import MLlibLearner
from rolescout.training.vectors import assemble_feature_vectors

_TABLE_NAME = "own_models"
_SCHEMA = "role string, family string, means array<double>, scales array<double>, champions array<string>, folder string"

# The driver traverses a tree node by node over Py4J, which is only worth the cost up to this depth.
_MAX_TRAVERSAL_DEPTH = 10


@dataclass(frozen=True, eq=False)
class CustomModel:
    """One role's fitted MLlib classifier and its encoder. Inference runs in the JVM."""

    family: str
    encoder: Encoder
    classifier: Transformer

    def predict(self, rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Score feature rows of this model's role, returning ``keep_columns`` and ``prediction``."""
        predictions = self.classifier.transform(
            assemble_feature_vectors(rows, self.encoder, keep_columns)
        )
        return predictions.select(*keep_columns, col("prediction").cast("int"))

    def predict_covered(
        self,
        rows: DataFrame,
        keep_columns: Sequence[str],
        candidates: Sequence["OwnClassifier"],
    ) -> DataFrame:
        """Return the predictions of each candidate's submodel, with its list index in the ``candidate`` column."""
        if not all(learner.is_plain_tree for learner in candidates):
            return self.predict(rows, keep_columns).withColumn("candidate", lit(0))
        tree = self.classifier
        depths = [learner.estimator.getMaxDepth() for learner in candidates]
        paths = _collect_path_predictions(tree._call_java("rootNode"))
        predictions_by_leaf = enumerate(
            [path[min(depth, len(path) - 1)] for depth in depths] for path in paths
        )
        rows_with_leaf = tree.transform(
            assemble_feature_vectors(rows, self.encoder, keep_columns),
            {tree.leafCol: "_leaf"},
        )
        leaf_lookup = lookup_table(
            rows.sparkSession, predictions_by_leaf, "_leaf double, _cuts array<int>"
        )
        predictions = rows_with_leaf.join(leaf_lookup, "_leaf", "left")
        return predictions.select(
            *keep_columns, posexplode_outer("_cuts").alias("candidate", "prediction")
        )


def _collect_path_predictions(node: JavaObject) -> list[list[int]]:
    """Return the predictions along the path from ``node`` to each leaf, with leaves ordered left to right."""
    prediction = int(node.prediction())
    if node.getClass().getSimpleName() == "LeafNode":
        return [[prediction]]
    return [
        [prediction, *path]
        for child in (node.leftChild(), node.rightChild())
        for path in _collect_path_predictions(child)
    ]


@dataclass(frozen=True)
class OwnClassifier(MLlibLearner):
    """A candidate in the custom family ``name``. The estimator must use MLlib's default column names."""

    name: str
    estimator: Estimator

    def __post_init__(self):
        if self.name in FAMILIES:
            raise ValueError(
                f"An own family needs a name other than {', '.join(FAMILIES)}"
            )

    @property
    def family(self) -> str:
        return self.name

    def settings(self) -> dict:
        explicit_params = filter(self.estimator.isSet, self.estimator.params)
        return {
            param.name: self.estimator.getOrDefault(param) for param in explicit_params
        }

    def footprint(self, profile: CohortProfile) -> int:
        return profile.encoder.num_slots

    @property
    def is_plain_tree(self) -> bool:
        """Whether this is a single decision tree with majority-class leaves that is shallow enough to traverse."""
        tree = self.estimator
        return (
            type(tree) is DecisionTreeClassifier
            and not tree.isSet("thresholds")
            and tree.getMaxDepth() <= _MAX_TRAVERSAL_DEPTH
        )

    def covered_by(self, candidates: Sequence[Self]) -> Self:
        """For a plain tree, return the deepest otherwise identical candidate, as it can be truncated to this one."""
        if not self.is_plain_tree:
            return self
        params = self.settings() | {"maxDepth": None}
        compatible = [
            other
            for other in candidates
            if other.is_plain_tree and other.settings() | {"maxDepth": None} == params
        ]
        return max(compatible, key=lambda other: other.estimator.getMaxDepth())

    def fit(self, vectors: DataFrame, profile: CohortProfile) -> CustomModel:
        return CustomModel(
            self.name, profile.encoder, self.estimator.copy().fit(vectors)
        )


def save_custom_models(store: ResultStore, models: Mapping[str, object]) -> None:
    """Save the custom models among ``models``. A manifest table, written last, records which are active."""
    rows = []
    for role, model in models.items():
        if isinstance(model, CustomModel):
            folder = f"own_classifiers/{uuid.uuid4().hex}"
            encoder = model.encoder
            PipelineModel([model.classifier]).save(store.path(folder))
            rows.append(
                (
                    role,
                    model.family,
                    encoder.means,
                    encoder.scales,
                    encoder.champions,
                    folder,
                )
            )
    store.write(_TABLE_NAME, local_table(store.spark, rows, _SCHEMA))


def load_custom_models(spark: SparkSession, model_dir: str) -> dict[str, CustomModel]:
    """Load the saved custom models, keyed by role."""
    store, models = ResultStore(spark, model_dir), {}
    for role, family, means, scales, champions, folder in collect_bounded(
        store.read(_TABLE_NAME), "own models"
    ):
        encoder = Encoder(np.array(means), np.array(scales), tuple(champions))
        models[role] = CustomModel(
            family, encoder, PipelineModel.load(store.path(folder))
        )
    return models
