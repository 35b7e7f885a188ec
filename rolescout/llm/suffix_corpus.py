"""Incremental suffix-array deduplication of a corpus that grows across runs.

The corpus directory stores the index levels and the texts and duplicate spans of each delivery (ingested batch). A
versioned manifest lists the active tables and is written last, so a failed run leaves the corpus unchanged.
Concurrent writers are not supported.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, flatten

from rolescout.errors import InvalidInputError
from rolescout.filesystem import FileSystem
from rolescout.llm.suffix_dedup import (
    select_binary_texts,
    remove_byte_spans,
    index_texts,
)
from rolescout.llm.suffix_index import Level, SuffixIndex
from rolescout.llm.workspace import Workspace, materialize_table

_SCHEMAS = {
    "texts": "doc_id long, text binary",
    "spans": "doc_id long, spans array<struct<start: int, end: int>>",
}


@dataclass(frozen=True)
class _Manifest:
    """Committed corpus state. ``levels`` maps the delivery that wrote each level to the level's size, oldest first."""

    min_bytes: int
    deliveries: list[str] = field(default_factory=list)
    levels: dict[str, int] = field(default_factory=dict)


class IncrementalCorpus:
    """A new or existing corpus stored in ``folder``. Levels superseded by a merge remain there until cleaned up."""

    def __init__(self, spark: SparkSession, folder: str, min_bytes: int = 400):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)
        self._min_bytes = min_bytes

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a delivery and return its documents, deduplicated against this and all earlier deliveries.

        Existing texts are not reindexed. Any ``doc_id`` already in the corpus is skipped, so ingestion is idempotent.
        The output schema and edge-case handling match ``remove_repeated_bytes``.
        """
        manifest = self._manifest()
        delivery_id = f"delivery-{uuid.uuid4().hex}"
        existing_texts = self._table(manifest, "texts")
        new_texts = materialize_table(
            select_binary_texts(docs).join(existing_texts, "doc_id", "left_anti"),
            self._path(delivery_id, "texts"),
        )
        with Workspace(self._spark) as workspace:
            index = SuffixIndex(workspace, self._levels(manifest))
            duplicate_spans = index_texts(
                index,
                new_texts,
                existing_texts.union(new_texts),
                manifest.min_bytes,
                1,
                workspace,
            )
            spans = materialize_table(duplicate_spans, self._path(delivery_id, "spans"))
            *unchanged_levels, new_level = index.levels
            materialize_table(
                new_level.suffixes.sortWithinPartitions("prefix"),
                self._path(delivery_id, "level"),
            )

        levels = dict(
            [
                *list(manifest.levels.items())[: len(unchanged_levels)],
                (delivery_id, new_level.size),
            ]
        )
        new_manifest = _Manifest(
            manifest.min_bytes, [*manifest.deliveries, delivery_id], levels
        )
        path = self._path("manifests", f"{len(new_manifest.deliveries):09}.json")
        self._files.create(path, json.dumps(asdict(new_manifest)).encode())
        return remove_byte_spans(new_texts, spans)

    def deduplicated(self) -> DataFrame:
        """Apply the stored spans to all deliveries. Equivalent to ``remove_repeated_bytes`` on the full corpus."""
        manifest = self._manifest()
        spans = (
            self._table(manifest, "spans")
            .groupBy("doc_id")
            .agg(flatten(collect_set("spans")).alias("spans"))
        )
        return remove_byte_spans(self._table(manifest, "texts"), spans)

    def _manifest(self) -> _Manifest:
        filenames = [
            name
            for name in self._files.children(self._path("manifests"))
            if name.endswith(".json")
        ]
        if not filenames:
            return _Manifest(self._min_bytes)
        manifest = _Manifest(
            **json.loads(self._files.read(self._path("manifests", filenames[-1])))
        )
        if manifest.min_bytes != self._min_bytes:
            raise InvalidInputError(
                f"{self._folder} is indexed for matches of {manifest.min_bytes} bytes"
            )
        return manifest

    def _levels(self, manifest: _Manifest) -> list[Level]:
        read = self._spark.read.parquet
        return [
            Level(read(self._path(delivery_id, "level")), size)
            for delivery_id, size in manifest.levels.items()
        ]

    def _table(self, manifest: _Manifest, table: str) -> DataFrame:
        paths = [self._path(delivery_id, table) for delivery_id in manifest.deliveries]
        return self._spark.read.schema(_SCHEMAS[table]).parquet(*paths)

    def _path(self, *parts: str) -> str:
        return "/".join([self._folder, *parts])
