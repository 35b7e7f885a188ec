"""Mix sources to target weights with a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. Slot ``i`` of the
mix is assigned to the source whose share of the unit interval contains the fractional part of ``i`` times the golden
ratio, and a source's n-th slot gets its n-th block. The sequence is distributed evenly enough that every contiguous
range of slots, not just the whole mix, stays close to the target weights.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate, cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from rolescout.cluster import get_shuffle_parallelism
from rolescout.llm.corpus import select_document_texts, literal_table
from rolescout.llm.workspace import persist_table
from rolescout.operators.bounded import collect_bounded

Source = str | None

# A word is a run of non-whitespace characters.
_WORD = r"\S+"

# Fractional part of the golden ratio. Uses Decimal because a double would lose precision in long schedules.
_GOLDEN_FRACTION = Decimal("0.618033988749894848204587")
_RANGES_PER_TASK = 4


class MixPlan(NamedTuple):
    """Document statistics and slot assignments for a source mix.

    ``documents`` has one row per document: ``doc_id``, ``source``, ``size``, ``source_size`` and the source's
    ``target``, with all sizes in words. Each row of ``pieces`` places ``n_words`` words of ``doc_id``, starting at
    ``first_word``, at position ``offset`` of a ``slot``, for the document's given ``epoch``. Indices are zero-based.
    """

    documents: DataFrame
    pieces: DataFrame


def cycle_weights(*weights: float) -> Callable[[Sequence[Source]], dict[Source, float]]:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    ),
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, using each document at most ``max_epochs`` times.

    ``weights`` maps each ``source`` to its weight, or is a function that builds this mapping from the sources sorted
    by code point. Sources without a weight are excluded from the mix. Each source contributes its target rounded to
    whole words, so its last block may be partial and its last document truncated. The plan is deterministic for a
    given seed and set of rows.

    A null source is treated as a separate source and sorts last. Null and empty texts have size 0 and are never
    sampled. Rows with a null ``doc_id`` are dropped, duplicate documents count once, and extra columns are ignored.
    Empty input produces an empty result. Sources are treated as configuration: more than 100,000 raise an error.
    """
    word_count = regexp_count("text", lit(_WORD)).cast("long").alias("size")
    doc_sizes = persist_table(
        select_document_texts(docs, "source").select(
            "doc_id", col("source").cast("string"), word_count
        )
    )
    source_sizes = collect_bounded(
        doc_sizes.groupBy("source").agg(F.sum("size")), "sources"
    )
    source_sizes = dict(
        sorted(source_sizes, key=lambda row: (row.source is None, row.source))
    )
    limits = {source: max_epochs * total for source, total in source_sizes.items()}
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = allocate_capped_shares(
        budget * sum(source_sizes.values()), weights, limits
    )

    source_plans = [
        {
            "name": source,
            "number": index,
            "source_size": source_sizes[source],
            "target": target,
            "quota": round(target),
        }
        for index, (source, target) in enumerate(targets.items())
    ]
    schema = "name string, number int, source_size long, target double, quota long"
    sources = broadcast(literal_table(docs.sparkSession, source_plans, schema))
    documents = doc_sizes.join(sources, col("source").eqNullSafe(col("name")))

    slots = _rank_slots(
        docs, [math.ceil(plan["quota"] / block_words) for plan in source_plans]
    )
    pieces = _build_shuffled_blocks(documents, block_words, seed).join(
        slots, ["number", "block"]
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        pieces.select("slot", "offset", "doc_id", "epoch", "first_word", "n_words"),
    )


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight across the sources in ``limits``, redistributing any excess over a limit."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative")
    shares = dict.fromkeys(limits, 0.0)
    saturation_order = sorted(
        filter(weights.get, limits), key=lambda source: limits[source] / weights[source]
    )
    remaining_weights = list(
        accumulate(weights[source] for source in reversed(saturation_order))
    )
    for source in saturation_order:
        shares[source] = float(
            min(limits[source], total * weights[source] / remaining_weights.pop())
        )
        total -= shares[source]
    return shares


def _build_shuffled_blocks(
    documents: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's quota into blocks, reshuffling every epoch. Return one row per document segment."""
    num_ranges = _RANGES_PER_TASK * get_shuffle_parallelism(documents.sparkSession)
    last_epoch = expr("(quota - 1) div source_size").cast("int")
    doc_epochs = documents.filter((col("size") > 0) & (col("quota") > 0)).select(
        "doc_id",
        "number",
        "size",
        "quota",
        explode(sequence(lit(0), last_epoch)).alias("epoch"),
    )
    shuffle_key = shiftrightunsigned(xxhash64(lit(seed), "epoch", "doc_id"), 32)
    range_id = col("epoch") * num_ranges + shiftright(shuffle_key * num_ranges, 32)
    doc_offsets = _with_running_total(
        doc_epochs, "start", col("size"), range_id, [shuffle_key, col("doc_id")]
    )

    start = col("start")
    end = least(col("start") + col("size"), col("quota"))
    block_starts = sequence(start - start % block_words, end - 1, lit(block_words))
    segments = doc_offsets.filter(start < col("quota")).withColumn(
        "block_start", explode(block_starts)
    )
    segment_start = greatest(start, "block_start")
    segment_end = least(end, col("block_start") + block_words)
    return segments.select(
        "number",
        expr(f"block_start div {block_words}").alias("block"),
        (segment_start - col("block_start")).alias("offset"),
        "doc_id",
        "epoch",
        (segment_start - start).alias("first_word"),
        (segment_end - segment_start).alias("n_words"),
    )


def _rank_slots(docs: DataFrame, block_counts: Sequence[int]) -> DataFrame:
    """Return each ``slot`` with its source ``number`` and, as ``block``, its rank among that source's slots.

    The gap between n golden-ratio points is at most 2 / n, so generating twice as many points as blocks gives every
    source enough slots. Slots with no matching block are dropped later, leaving gaps only near the end of the schedule.
    """
    spark = docs.sparkSession
    total_blocks = sum(block_counts)
    num_cells = len(block_counts)
    # Bin the unit interval into cells to turn the range lookup on cumulative weights into an equi-join.
    interval_rows = [
        {"cell": cell, "number": index, "low": end - count, "high": end}
        for index, (count, end) in enumerate(
            zip(block_counts, accumulate(block_counts), strict=True)
        )
        if count
        for cell in range(
            (end - count) * num_cells // total_blocks,
            (end - 1) * num_cells // total_blocks + 1,
        )
    ]
    intervals = broadcast(
        literal_table(
            spark, interval_rows, "cell long, number int, low long, high long"
        )
    )

    point = floor(
        col("slot").cast("decimal(13, 0)")
        * lit(_GOLDEN_FRACTION)
        % 1
        * lit(Decimal(total_blocks))
    )
    points = (
        spark.range(2 * total_blocks)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
    )
    points = points.withColumn(
        "cell", expr(f"point * {num_cells} div {max(total_blocks, 1)}")
    )
    slots = points.join(intervals, "cell").filter(
        col("point").between(col("low"), col("high") - 1)
    )

    range_id = expr(
        f"slot div {1 + 2 * total_blocks // (_RANGES_PER_TASK * get_shuffle_parallelism(spark))}"
    )
    return _with_running_total(
        slots.select("slot", "number"), "block", lit(1), range_id, [col("slot")]
    )


def _with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    range_id: Column,
    order_by: list[Column],
) -> DataFrame:
    """Add a running total of ``amount`` per source, excluding the current row.

    A window over an entire source would sort it in a single task. Instead, ``range_id`` splits the sort order into a
    bounded number of ranges, which are summed in parallel and then offset by the totals of the preceding ranges.
    """
    ranged_df = df.withColumn("part", range_id)
    range_totals = ranged_df.groupBy("number", "part").agg(F.sum(amount).alias("total"))
    range_offset = F.sum("total").over(
        Window.partitionBy("number").orderBy("part")
    ) - col("total")
    range_window = (
        Window.partitionBy("number", "part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_df = ranged_df.join(
        range_totals.select("number", "part", range_offset.alias("shift")),
        ["number", "part"],
    )
    return offset_df.select(
        *df.columns,
        (col("shift") + F.sum(amount).over(range_window) - amount).alias(output_col),
    )
