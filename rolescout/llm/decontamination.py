"""Find short benchmark items inside long documents by MinHash containment search, using only built-in functions.

A signature consists of a text's smallest shingle hashes. No single length suits all pairs, because the longer the
document and the shorter the item, the less of the document's signature can come from the item. So documents and items
are partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and each pair of partitions gets the signature length
that meets the target recall. Pairs whose signatures collide are verified against their shingles.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    floor,
    grouping,
    inline,
    least,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rolescout.llm.corpus import (
    broadcast_if_few_rows,
    select_document_texts,
    text_or_empty,
    with_column_evaluated_once,
    tokenize_words,
)
from rolescout.llm.workspace import Workspace, persist_table
from rolescout.sources.tables import require_columns

# Maximum ratio between the largest and smallest set sizes within a size partition.
_PARTITION_RATIO = 1.25


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``containment`` is at least ``threshold``.

    Containment is the fraction of an item's distinct word shingles found in the document, ignoring case and
    punctuation. There are no false positives, and the false negative rate at the threshold is at most ``miss_rate``.

    ``items`` must have ``item_id`` and ``text``. Null and empty texts, and those shorter than a shingle, never match.
    For a duplicate or null ``item_id``, all texts are searched and the highest containment is reported. Documents are
    deduplicated by id and null ids are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    require_columns(items, "benchmark", ("item_id", "text"))
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1")
    texts = select_document_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        distinct_items = items.select("item_id", text_or_empty()).distinct()
        item_tokens = distinct_items.select(
            xxhash64("item_id", "text").alias("key"),
            "item_id",
            tokenize_words("text").alias("words"),
        )
        item_tokens = workspace.table(item_tokens.filter(size("words") >= shingle_size))

        # Split the miss rate, since either the item's or the document's signature can cause a false negative.
        index = workspace.table(
            _build_item_signatures(item_tokens, threshold, shingle_size, miss_rate / 2)
        )
        candidates, texts = _find_candidate_pairs(
            texts, index, shingle_size, miss_rate / 2, workspace
        )
        matches = _compute_containment(
            texts, item_tokens, candidates, shingle_size
        ).filter(col("containment") >= threshold)
        return persist_table(
            matches.groupBy("doc_id", "item_id").agg(
                F.max("containment").alias("containment")
            )
        )


def _build_item_signatures(
    item_tokens: DataFrame, threshold: float, shingle_size: int, miss_rate: float
) -> DataFrame:
    """Return rows of ``min_hash``, ``key`` and ``overlap``, the minimum shared shingles for the item's partition."""
    max_length = (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log(1 - threshold))
    )
    hashed = with_column_evaluated_once(
        item_tokens, "hashes", _sorted_hashes(shingle_size)
    )
    min_set_size = F.pow(_PARTITION_RATIO, floor(log(_PARTITION_RATIO, size("hashes"))))
    overlap = ceil(min_set_size * threshold - 1e-9).alias("overlap")
    # A match lacks at most max_missing shingles, so a signature longer than max_missing + 1 only adds false candidates.
    max_missing = floor(size("hashes") * (1 - threshold) + 1e-9).cast("int")
    signature = F.slice("hashes", 1, least(max_missing + 1, lit(max_length)))
    return hashed.select(explode(signature).alias("min_hash"), "key", overlap)


def _find_candidate_pairs(
    texts: DataFrame,
    index: DataFrame,
    shingle_size: int,
    miss_rate: float,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct (doc_id, key) pairs whose signatures collide within the length their partitions require.

    Also returns the texts needed for verification. When the index is broadcast, matching texts are captured in the
    same scan, so the remaining texts are neither reread nor shuffled.
    """

    def get_signature_length(overlap: Column) -> Column:
        # The probability that no shared shingle is among the k smallest of n is at most (1 - k / n) ** overlap.
        return ceil(col("largest") * (1 - F.pow(miss_rate, 1 / overlap))).cast("int")

    min_overlap = index.agg(F.min("overlap")).first()[0] or 1
    hashed = with_column_evaluated_once(
        with_column_evaluated_once(texts, "words", tokenize_words("text")),
        "hashes",
        _sorted_hashes(shingle_size),
    )
    bucketed = hashed.withColumn(
        "largest", F.pow(_PARTITION_RATIO, ceil(log(_PARTITION_RATIO, size("hashes"))))
    )
    signature = F.slice("hashes", 1, get_signature_length(lit(min_overlap)))
    probes = bucketed.select(
        "doc_id", "text", "largest", posexplode(signature).alias("rank", "min_hash")
    )
    lookup = broadcast_if_few_rows(index)
    collisions = probes.join(lookup, "min_hash").filter(
        col("rank") < get_signature_length(col("overlap"))
    )
    if lookup is index:
        # Without a broadcast the probes are shuffled, so drop the text to avoid shuffling one copy per probe.
        return workspace.table(collisions.select("doc_id", "key").distinct()), texts

    # Emit pairs and texts as separate rows, so a text is stored once however many items it collides with.
    grouped = collisions.groupingSets(
        [["doc_id", "key"], ["doc_id", "text"]], "doc_id", "key", "text"
    )
    candidates = workspace.table(grouped.agg((grouping("text") == 1).alias("is_pair")))
    return candidates.filter("is_pair").select("doc_id", "key"), candidates.filter(
        "NOT is_pair"
    ).select("doc_id", "text")


def _compute_containment(
    texts: DataFrame, item_tokens: DataFrame, candidates: DataFrame, shingle_size: int
) -> DataFrame:
    """Compute exact containment for each candidate. Items are grouped by document so that it is shingled only once."""
    item_shingles = item_tokens.select(
        "key",
        struct("item_id", _shingles(shingle_size).alias("shingles")).alias("item"),
    )
    items_by_doc = (
        candidates.join(item_shingles, "key")
        .groupBy("doc_id")
        .agg(collect_list("item").alias("items"))
    )
    doc_tokens = with_column_evaluated_once(
        texts.join(items_by_doc, "doc_id"), "words", tokenize_words("text")
    )
    overlaps = with_column_evaluated_once(
        doc_tokens,
        "present",
        array_intersect(_shingles(shingle_size), flatten("items.shingles")),
    )

    def score_item(item: Column) -> Column:
        containment = size(array_intersect("present", item.shingles)) / size(
            item.shingles
        )
        return struct(item.item_id.alias("item_id"), containment.alias("containment"))

    return overlaps.select("doc_id", inline(transform("items", score_item)))


def _last_words(shingle_size: int) -> Column:
    return F.slice("words", shingle_size, size("words"))


def _shingles(shingle_size: int) -> Column:
    def build_shingle(_: Column, start: Column) -> Column:
        return concat_ws(" ", F.slice("words", start + 1, shingle_size))

    return array_distinct(transform(_last_words(shingle_size), build_shingle))


def _sorted_hashes(shingle_size: int) -> Column:
    def hash_shingle(last_word: Column, start: Column) -> Column:
        return xxhash64(
            *(col("words")[start + offset] for offset in range(shingle_size - 1)),
            last_word
        )

    return sort_array(
        array_distinct(transform(_last_words(shingle_size), hash_shingle))
    )
