"""Score feature rows with per-role models in a single Arrow pass, without a shuffle.

Expressions with thousands of tree nodes or hidden units are too large for Spark code generation, so
the models are broadcast and applied to batches with NumPy. Streaming DataFrames are also supported.
"""

from collections.abc import Collection, Hashable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructField, StructType

from rolescout.cluster import ship_package
from rolescout.errors import TooLargeError
from rolescout.functions import metrics
from rolescout.models import RoleModels, WinModel, model_class
from rolescout.models.encoder import feature_matrix
from rolescout.operators.features import filter_roles
from rolescout.schema import FEATURES

MAX_BROADCAST_PARAMETERS = 50_000_000


def broadcast_models[K: Hashable](
    spark: SparkSession, models: Mapping[K, WinModel]
) -> Broadcast:
    """Validate the model families and total parameter count, then broadcast the models to the executors."""
    for model in models.values():
        model_class(getattr(model, "family", type(model).__name__))
    if (
        sum(model.num_parameters for model in models.values())
        > MAX_BROADCAST_PARAMETERS
    ):
        raise TooLargeError(
            f"The models hold more than {MAX_BROADCAST_PARAMETERS:,} weights and nodes"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(dict(models))


def select_model_inputs(
    features_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select only the columns that must be serialized to the Python workers."""
    return features_df.select(
        *dict.fromkeys([*passthrough_cols, "role", "champion_name", *FEATURES])
    )


def iter_role_indices(
    batch: pa.RecordBatch, roles: Collection[str]
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each requested role present in the batch, along with its row indices."""
    for role in batch["role"].unique().to_pylist():
        if role in roles:
            yield role, np.flatnonzero(
                np.asarray(pc.equal(batch["role"], role).fill_null(False))
            )


def with_probabilities(
    features_df: DataFrame,
    models: Mapping[str, RoleModels],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return the passthrough columns and a win probability per ``models`` entry (null if the role has no model)."""
    output_cols = list(models)
    roles = {role for role_models in models.values() for role in role_models}
    models_broadcast = broadcast_models(
        features_df.sparkSession,
        {
            (name, role): model
            for name in output_cols
            for role, model in models[name].items()
        },
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = feature_matrix(batch)
            probabilities = np.full((len(output_cols), batch.num_rows), np.nan)
            for role, row_indices in iter_role_indices(batch, roles):
                values = matrix[row_indices]
                champions = batch["champion_name"].take(row_indices)
                for name, column in zip(output_cols, probabilities, strict=True):
                    if model := models_broadcast.value.get((name, role)):
                        column[row_indices] = model.probability(
                            model.encoder.encode(values, champions)
                        )
            scores = [
                pa.array(column, mask=np.isnan(column)) for column in probabilities
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(passthrough_cols).columns, *scores],
                [*passthrough_cols, *output_cols],
            )

    schema = StructType(
        [
            *features_df.select(*passthrough_cols).schema,
            *(StructField(name, DoubleType()) for name in output_cols),
        ]
    )
    return select_model_inputs(features_df, passthrough_cols).mapInArrow(
        score_batches, schema
    )


def with_probability(
    features_df: DataFrame, models: RoleModels, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the passthrough columns and ``probability`` for every row (null if the role has no model)."""
    return with_probabilities(features_df, {"probability": models}, passthrough_cols)


def predict(
    features_df: DataFrame, models: RoleModels, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the passthrough columns, ``probability`` and ``prediction`` for rows whose role has a model."""
    scored_df = with_probability(
        filter_roles(features_df, list(models)), models, passthrough_cols
    )
    return scored_df.withColumn("prediction", metrics.predicted_outcome())


def predict_by_family(
    features_df: DataFrame,
    models_by_family: Mapping[str, RoleModels],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Score several model families in one pass, returning one row per input row and ``family`` with a model."""
    roles = sorted({role for models in models_by_family.values() for role in models})
    return (
        with_probabilities(
            filter_roles(features_df, roles), models_by_family, passthrough_cols
        )
        .unpivot(
            list(passthrough_cols), list(models_by_family), "family", "probability"
        )
        .filter(col("probability").isNotNull())
        .withColumn("prediction", metrics.predicted_outcome())
    )
