"""Incrementally load delivery folders whose files arrive individually and in any order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rolescout.cluster import checkpoint_dataframe, run_concurrently
from rolescout.operators.bounded import collect_bounded
from rolescout.operators.joins import join_totals
from rolescout.schema import MATCH_TABLES, Table
from rolescout.sources import deliveries
from rolescout.sources.results import ResultStore
from rolescout.streaming.keyed_table import KeyedTable
from rolescout.streaming.views import LiveView, checkpointed_writer

_ARRIVALS_SCHEMA = "folder string, arrived_in long"
_MANIFEST_SCHEMA = (
    "folder string, file_name string, found_in string, row_count long, loaded_by long"
)


class DeliveryLog:
    """Maintain typed match tables for all complete folders received so far.

    Files are unpacked once, on arrival. When a batch completes a folder or changes its selected source
    files, it rewrites the folder's records and then commits its batch ID to the manifest. Readers see
    only the records of the committed batch, so each folder is replaced atomically.
    """

    def __init__(self, store: ResultStore):
        self._store = store
        self._chunks = store.folder("unpacked")
        self._records = {
            table.name: store.folder(f"records/{table.name}") for table in MATCH_TABLES
        }
        self._arrivals = KeyedTable(
            store.folder("arrivals"), _ARRIVALS_SCHEMA, ["folder", "arrived_in"]
        )
        self._manifest = KeyedTable(
            store.folder("manifest"), _MANIFEST_SCHEMA, ["folder", "file_name"]
        )

    def follow(self, files_df: DataFrame) -> LiveView:
        return LiveView(
            checkpointed_writer(files_df, self._store, "match_files").foreachBatch(
                self._load
            ),
            self.manifest,
        )

    def manifest(self) -> DataFrame:
        """Return one row per complete folder and required file, with its location and record count."""
        return self._manifest.read().drop("loaded_by")

    def records(self, table: Table) -> DataFrame:
        """Return the committed rows of one of the three match tables, including their ``folder``."""
        store = self._records[table.name]
        committed_df = (
            self._manifest.read()
            .filter(col("file_name") == table.file_name)
            .select("folder", "loaded_by")
        )
        return join_totals(
            store.read(*store.names()), committed_df, committed_df.columns, "left_semi"
        ).drop("loaded_by")

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        part_name = f"{batch_id:012d}"
        batch_id_col = lit(batch_id).cast("long")
        new_chunks_df = self._chunks.write(
            part_name,
            deliveries.unpack(files_df).withColumn("arrived_in", batch_id_col),
        )
        folders_df = self._arrivals.upsert(
            new_chunks_df.select("folder", "arrived_in").distinct(), batch_id
        ).select("folder")

        # Read only the batches that contain files from the affected folders.
        batches_df = (
            self._arrivals.read(batch_id + 1, matching=folders_df)
            .select("arrived_in")
            .distinct()
        )
        part_names = {
            part_name,
            *(
                f"{number:012d}"
                for (number,) in collect_bounded(batches_df, "batches", batch_id + 1)
            ),
        }
        chunks_df = join_totals(
            self._chunks.read(*part_names), folders_df, ["folder"], "left_semi"
        )

        complete_df = checkpoint_dataframe(
            deliveries.choose_sources(chunks_df).filter("loaded")
        )
        committed_df = self._manifest.read(
            before=batch_id, matching=complete_df.select("folder")
        )
        changed_df = complete_df.join(
            committed_df, list(deliveries.SOURCE_KEY), "left_anti"
        )
        sources_df = checkpoint_dataframe(
            complete_df.join(changed_df, "folder", "left_semi")
        )
        loaded_chunks_df = deliveries.filter_loaded_chunks(chunks_df, sources_df)

        def write_records(table: Table) -> None:
            records_df = deliveries.parse_records(loaded_chunks_df, table)
            self._records[table.name].write(
                part_name, records_df.withColumn("loaded_by", batch_id_col)
            )

        run_concurrently(
            files_df.sparkSession,
            [partial(write_records, table) for table in MATCH_TABLES],
        )
        self._manifest.upsert(
            sources_df.withColumn("loaded_by", batch_id_col), batch_id
        )
