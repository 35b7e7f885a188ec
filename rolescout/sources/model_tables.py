"""Persist models as tables: ``<family>_models`` stores that family's model and encoder for each role.

Training jobs write these tables and scoring jobs read them, so a training job's output folder can be
used as a scoring job's model folder.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, isnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from rolescout.cluster import run_concurrently, ship_package, stage_to_parquet
from rolescout.errors import InvalidInputError, MissingInputError, TooLargeError
from rolescout.filesystem import FileSystem
from rolescout.models import Encoder, RoleModels, WinModel, model_class
from rolescout.models.ensembles import TreeEnsemble
from rolescout.models.packed_trees import PackedTrees, unpack_trees
from rolescout.schema import FAMILIES
from rolescout.sources.results import ResultStore
from rolescout.sources.tables import find_table_path

MAX_TABLE_BYTES = 512 << 20

# Tree nodes take about 10x their stored size in memory, so larger tables are collected to the driver in packed form.
MAX_UNPACKED_TABLE_BYTES = 4 << 20
_NODES_PER_FILE = 500_000

_ENCODER_COLUMNS = (
    "role string, means array<double>, scales array<double>, champions array<string>"
)


def table_name(family: str) -> str:
    return f"{family}_models"


def table_schema(family: str) -> StructType:
    return StructType.fromDDL(
        f"{_ENCODER_COLUMNS}, {model_class(family).stored_columns}"
    )


def load_models(
    spark: SparkSession, model_dir: str, family: str
) -> dict[str, WinModel]:
    """Load the saved models of one family, keyed by role."""
    schema = table_schema(family)
    name = table_name(family)
    path = find_table_path(spark, model_dir, name)
    if path is None:
        raise MissingInputError(f"{model_dir} holds no table {name}")
    if (size_bytes := FileSystem(spark, path).size(path)) > MAX_TABLE_BYTES:
        raise TooLargeError(f"{path} exceeds {MAX_TABLE_BYTES:,} bytes")

    models_df = spark.read.schema(schema).parquet(path)
    if size_bytes > MAX_UNPACKED_TABLE_BYTES and issubclass(
        model_class(family), TreeEnsemble
    ):
        return _load_packed_models(models_df, family)
    table = models_df.toArrow()
    _reject_incomplete_columns(
        family, [column for column in table.column_names if table[column].null_count]
    )
    roles = sorted(table["role"].unique().to_pylist())
    return {
        role: _deserialize_model(table.filter(pc.field("role") == role), family)
        for role in roles
    }


def _reject_incomplete_columns(family: str, columns_with_nulls: list[str]) -> None:
    if columns_with_nulls:
        raise InvalidInputError(
            f"{table_name(family)} lacks values in: {', '.join(columns_with_nulls)}"
        )


def _deserialize_model(table: pa.Table, family: str) -> WinModel:
    means, scales, champions = (
        table[column][0].as_py() for column in ("means", "scales", "champions")
    )
    return model_class(family).from_rows(
        Encoder(np.array(means), np.array(scales), tuple(champions)), table
    )


def _load_packed_models(df: DataFrame, family: str) -> dict[str, WinModel]:
    """Pack each row's trees on the executors, then concatenate the packs on the driver, ordered by first tree ID."""

    def pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            pa.table(batch.slice(index, 1))
            for batch in batches
            for index in range(batch.num_rows)
        ):
            model = _deserialize_model(row, family)
            payload = pickle.dumps(replace(model, nodes=PackedTrees.of(model.trees)))
            yield pa.record_batch(
                {
                    "role": row["role"].chunk(0),
                    "tree": model.trees.tree[:1],
                    "part": [payload],
                }
            )

    has_nulls = df.agg(
        *(bool_or(isnull(column)).alias(column) for column in df.columns)
    ).first()
    _reject_incomplete_columns(
        family, [column for column in df.columns if has_nulls[column]]
    )
    ship_package(df.sparkSession)
    parts_by_role: dict[str, dict[int, TreeEnsemble]] = {}
    for role, tree_id, payload in stage_to_parquet(
        df.mapInArrow(pack_rows, "role string, tree int, part binary")
    ).toLocalIterator():
        parts_by_role.setdefault(role, {})[tree_id] = pickle.loads(payload)
    return {
        role: replace(
            parts[min(parts)],
            nodes=PackedTrees.joined(
                [parts[tree_id].nodes for tree_id in sorted(parts)]
            ),
        )
        for role, parts in sorted(parts_by_role.items())
    }


def load_families(
    spark: SparkSession, model_dir: str
) -> dict[str, dict[str, WinModel]]:
    """Load all saved models, keyed by family and then by role."""
    family_models = run_concurrently(
        spark, [partial(load_models, spark, model_dir, family) for family in FAMILIES]
    )
    return dict(zip(FAMILIES, family_models, strict=True))


def load_best_models(spark: SparkSession, model_dir: str) -> dict[str, WinModel]:
    """Load models of any family from a folder that contains one model per role."""
    return {
        role: model
        for models in load_families(spark, model_dir).values()
        for role, model in models.items()
    }


def save_models(
    store: ResultStore, models: RoleModels, families: Iterable[str] = FAMILIES
) -> None:
    """Write one table per family, even if empty, so stale models from a previous run are replaced."""
    store.write_all(
        {
            table_name(family): build_model_table(store.spark, models, family)
            for family in families
        }
    )


def build_model_table(
    spark: SparkSession, models: RoleModels, family: str
) -> DataFrame:
    """Serialize one family's models to a DataFrame. ``slot_names`` is informational and not needed for loading."""
    schema = table_schema(family).add("slot_names", ArrayType(StringType()))
    arrow_schema = to_arrow_schema(schema)
    family_models = {
        role: model for role, model in models.items() if model.family == family
    }
    packed = {
        role: model
        for role, model in family_models.items()
        if isinstance(model, TreeEnsemble) and model.stays_packed
    }
    tables = [
        _model_to_arrow(role, model, arrow_schema)
        for role, model in family_models.items()
        if role not in packed
    ]
    small_models_df = spark.createDataFrame(
        pa.concat_tables(tables) if tables else arrow_schema.empty_table(), schema
    )
    return reduce(
        DataFrame.union,
        (_unpack_model_rows(spark, *entry, schema) for entry in packed.items()),
        small_models_df,
    )


def _model_to_arrow(role: str, model: WinModel, schema: pa.Schema) -> pa.Table:
    columns = model.to_columns()
    encoder = model.encoder
    constant_columns = {
        "role": role,
        "means": encoder.means,
        "scales": encoder.scales,
        "champions": encoder.champions,
        "slot_names": encoder.slot_names,
    }
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {name: [value] * num_rows for name, value in constant_columns.items()}
        | columns,
        schema,
    )


def _unpack_model_rows(
    spark: SparkSession, role: str, model: TreeEnsemble, schema: StructType
) -> DataFrame:
    """Build a large model's table rows on the executors, unpacking one pack at a time."""
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    arrow_schema = to_arrow_schema(schema)

    def unpack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack_index in (
            index for batch in batches for index in batch["id"].to_pylist()
        ):
            part = replace(
                broadcast_model.value,
                nodes=unpack_trees([broadcast_model.value.nodes.packs[pack_index]]),
            )
            yield from _model_to_arrow(role, part, arrow_schema).to_batches()

    num_partitions = math.ceil(model.num_parameters / _NODES_PER_FILE)
    return spark.range(0, len(model.nodes.packs), 1, num_partitions).mapInArrow(
        unpack_rows, schema
    )
