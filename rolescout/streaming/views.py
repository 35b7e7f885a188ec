"""Streaming views. Each view function takes streams and returns a ``LiveView`` that can run with any trigger."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_format,
    explode,
    lit,
    shiftright,
    to_date,
)
from pyspark.sql.streaming import DataStreamWriter

from rolescout.functions.metrics import CONFUSION_CELLS, confusion_counts
from rolescout.models import RoleModels
from rolescout.operators import evaluation, features, leagues, ranking, scoring
from rolescout.operators.bounded import local_table
from rolescout.schema import DRAGON_KILLS, MIN_GAMES, OBJECTIVES
from rolescout.sources.results import ResultStore
from rolescout.streaming.keyed_table import KeyedTable

_LEADERBOARD_SCHEMA = (
    "player_name string, primary_role string, num_games long,"
    " mean_score double, median_score double, std_score double, place long"
)
_SCORES_SCHEMA = "row_id long, role string, probability double, prediction int"

_GAME_RANGE_BITS = 20
MAX_GAME_RANGES = 32


class LiveView(NamedTuple):
    """A stream writer that maintains a table, and a function that reads the table's current snapshot."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data in micro-batches, then stop the query and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def checkpointed_writer(
    stream: DataFrame, store: ResultStore, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", store.path(f"checkpoints/{name}")
    )


def cluster_by_game(rows: DataFrame) -> DataFrame:
    """Cluster the static side of a stream-static join by ``game_id`` for storage, so batches can skip other games."""
    return rows.repartitionByRange("game_id").sortWithinPartitions("game_id")


def dragon_kills(events: DataFrame, store: ResultStore) -> LiveView:
    """Count dragon kills per game and killer in Spark's state store, upserting the totals that each batch changes."""
    totals = features.count_objectives(events)
    name = "dragon_kill_counts"
    table = KeyedTable(store.folder(name), totals.schema, ["game_id", "killer_id"])

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(updates, batch_id)

    return LiveView(
        checkpointed_writer(totals, store, name)
        .outputMode("update")
        .foreachBatch(merge_batch),
        table.read,
    )


def outcomes_by_league(
    players: DataFrame, listings: DataFrame, store: ResultStore
) -> LiveView:
    """Count won and lost games per league. Game outcomes are deduplicated, so redelivered rows are not recounted."""
    name = "outcomes_by_league"
    table = KeyedTable(
        store.folder(name),
        "league_name string, win int, num_games long",
        ["league_name", "win"],
    )

    def merge_batch(outcomes: DataFrame, batch_id: int) -> None:
        # Cache the batch so that each action does not recompute it against the state store.
        outcomes.persist()
        try:
            table.add(
                leagues.count_outcomes(
                    outcomes, listings.filter(_build_game_range_filter(outcomes))
                ),
                batch_id,
            )
        finally:
            outcomes.unpersist()

    return LiveView(
        checkpointed_writer(leagues.game_outcomes(players), store, name).foreachBatch(
            merge_batch
        ),
        table.read,
    )


def player_leaderboard(
    players: DataFrame, store: ResultStore, min_games: int = MIN_GAMES
) -> LiveView:
    """Rebuild the outcome leaderboard after each batch from aggregated standings, without rescanning past rows.

    A new game shifts the percentiles of its whole role, so every player's score may change.
    """
    totals = ranking.standings(features.filter_complete_rows(players))
    standings = KeyedTable(
        store.folder("standings"), totals.schema, ["player_name", "role", "win"]
    )
    leaderboard = KeyedTable(
        store.folder("player_leaderboard"), _LEADERBOARD_SCHEMA, ["player_name"]
    )

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        standings.upsert(updates, batch_id)
        summary = ranking.summarise_standings(
            standings.read(before=batch_id + 1), min_games
        )
        leaderboard.replace(ranking.leaderboard(summary), batch_id)

    writer = checkpointed_writer(totals, store, "player_leaderboard")
    return LiveView(
        writer.outputMode("update").foreachBatch(merge_batch), leaderboard.read
    )


def dragon_feature(
    players: DataFrame, events: DataFrame, store: ResultStore
) -> LiveView:
    """Maintain the dragon kill count of every labelled player row, regardless of which stream is ahead.

    A stream-stream outer join would require a watermark. Instead, each batch adds its kills to the
    stored counts, then upserts its new rows along with the stored rows whose count changed.
    """
    row_columns = ["row_id", "game_id", "player_id"]
    kill_keys = ["game_id", "killer_id"]
    kills = events.filter(col("event_type") == OBJECTIVES[DRAGON_KILLS]).select(
        *kill_keys, "event_type"
    )
    combined = (
        features.filter_valid_labels(players)
        .select(*row_columns)
        .unionByName(kills, allowMissingColumns=True)
    )

    def create_table(name: str, columns: list[str], keys: list[str]) -> KeyedTable:
        schema = ", ".join(f"{column} long" for column in [*columns, DRAGON_KILLS])
        return KeyedTable(store.folder(name), schema, keys, cluster_by="game_id")

    counts_table = create_table("dragon_feature_counts", kill_keys, kill_keys)
    feature_table = create_table("dragon_feature", row_columns, ["row_id"])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        game_filter = _build_game_range_filter(batch)
        totals = counts_table.add(
            features.count_objectives(batch), batch_id, game_filter
        )
        changed_keys = totals.select("game_id", col("killer_id").alias("player_id"))

        new_rows = batch.filter(col("row_id").isNotNull()).select(*row_columns)
        rows = new_rows.union(
            feature_table.read(batch_id, game_filter, matching=changed_keys).select(
                *row_columns
            )
        )
        lookup_keys = (
            new_rows.select(*changed_keys.columns).union(changed_keys).toDF(*kill_keys)
        )
        current_counts = counts_table.read(
            batch_id + 1, game_filter, matching=lookup_keys
        )
        feature_table.upsert(
            features.with_objective_counts(rows, current_counts), batch_id
        )

    return LiveView(
        checkpointed_writer(combined, store, "dragon_feature").foreachBatch(
            merge_batch
        ),
        feature_table.read,
    )


def _build_game_range_filter(batch: DataFrame) -> Column:
    """Build a predicate from a few ``game_id`` ranges covering the batch, so Parquet scans skip data outside them."""
    game_id = col("game_id")
    bounds = (
        batch.filter(game_id.isNotNull())
        .groupBy(shiftright(game_id, _GAME_RANGE_BITS))
        .agg(F.min(game_id), F.max(game_id))
    )
    ranges = bounds.take(MAX_GAME_RANGES + 1)
    if len(ranges) > MAX_GAME_RANGES:
        return lit(True)
    return reduce(
        or_, (game_id.between(low, high) for _, low, high in ranges), lit(False)
    )


def win_probability(
    players: DataFrame,
    dragon_counts: DataFrame,
    caps: features.Caps,
    models: RoleModels,
    store: ResultStore,
) -> LiveView:
    """Predict each incoming row's win probability from static caps, dragon counts and models. This is stateless."""
    output_folder = store.folder("win_probability")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        rows = features.build_features(
            batch, dragon_counts.filter(_build_game_range_filter(batch)), caps
        )
        output_folder.write(
            f"{batch_id:012d}", scoring.predict(rows, models, ["row_id", "role"])
        )

    def read_scores() -> DataFrame:
        return (
            output_folder.read(*names)
            if (names := output_folder.names())
            else local_table(store.spark, [], _SCORES_SCHEMA)
        )

    return LiveView(
        checkpointed_writer(players, store, "win_probability").foreachBatch(
            append_batch
        ),
        read_scores,
    )


def model_metrics(
    players: DataFrame,
    dragon_counts: DataFrame,
    start_times: DataFrame,
    caps: features.Caps,
    models_by_family: Mapping[str, RoleModels],
    store: ResultStore,
) -> LiveView:
    """Track each model's accuracy and F1, both overall (period 'all') and by game month from ``start_times``.

    Only confusion counts are stored, so a row counts towards its month however late it arrives.
    """
    model_keys = ["role", "family"]
    count_columns = list(CONFUSION_CELLS)
    schema = ", ".join(
        [
            "role string, family string, period string",
            *(f"{column} long" for column in count_columns),
        ]
    )
    table = KeyedTable(store.folder("model_metrics"), schema, [*model_keys, "period"])
    periods = array_compact(array(lit("all"), date_format(to_date("start"), "yyyy-MM")))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        game_filter = _build_game_range_filter(batch)
        rows = features.build_features(batch, dragon_counts.filter(game_filter), caps)
        predictions = scoring.predict_by_family(
            rows, models_by_family, ["game_id", "role", "win"]
        )
        game_counts = predictions.groupBy("game_id", *model_keys).agg(
            *confusion_counts()
        )
        dated_counts = game_counts.join(
            start_times.filter(game_filter), "game_id", "left"
        )
        table.add(dated_counts.withColumn("period", explode(periods)), batch_id)

    def read_metrics() -> DataFrame:
        return evaluation.with_metrics(table.read()).drop(*count_columns)

    return LiveView(
        checkpointed_writer(players, store, "model_metrics").foreachBatch(merge_batch),
        read_metrics,
    )
