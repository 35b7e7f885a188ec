"""Remove every long byte substring that occurs more than once in a corpus, using suffix arrays.

The index finds sampled suffixes that share a prefix. The surrounding text (a *piece*) is fetched only for these
candidates. Pieces are grouped by a substring starting at the pivot (the *core*) and sorted by their forward and
backward context. The longest common prefixes (LCP) of adjacent entries then identify exactly which substrings repeat.
Hash collisions cannot affect the result.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from rolescout.llm.batches import (
    map_partitions,
    get_bytes_and_offsets,
    find_run_offsets,
)
from rolescout.llm.corpus import select_document_texts
from rolescout.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from rolescout.llm.suffix_index import PREFIX_BYTES, SuffixIndex, sample_suffixes
from rolescout.llm.workspace import Workspace, persist_table

MAX_PIECES_PER_CORE = 512
_SPLIT_FACTOR = 8
_CUT_BYTES_TYPE = pa.struct([("kept", pa.binary()), ("removed", SPANS_TYPE)])


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, batches: int = 4
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes``, the ``kept`` bytes and the ``removed`` (start, end) spans.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also occurs at another
    position, in the same document or a different one. All occurrences are removed, and a span boundary may split a
    multi-byte character. ``batches`` sets the number of indexing batches and does not affect the result.

    Nothing is removed from shorter, empty or null texts. Rows with a null ``doc_id`` are dropped, duplicate documents
    count once, and extra columns are ignored. Empty input produces an empty result.
    """
    texts = select_binary_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        spans = persist_table(
            index_texts(
                SuffixIndex(workspace), texts, texts, min_bytes, batches, workspace
            )
        )
    return remove_byte_spans(texts, spans)


def select_binary_texts(docs: DataFrame) -> DataFrame:
    return select_document_texts(docs).withColumn("text", col("text").cast("binary"))


def index_texts(
    index: SuffixIndex,
    new_texts: DataFrame,
    all_texts: DataFrame,
    min_bytes: int,
    batches: int,
    workspace: Workspace,
) -> DataFrame:
    """Index ``new_texts`` and return the resulting duplicate ``spans`` per ``doc_id``, in existing and new texts."""
    sampled = workspace.table(sample_suffixes(new_texts, min_bytes))
    suffixes = sampled.where(col("prefix").isNotNull())
    batch_id = pmod(xxhash64("doc_id"), lit(batches))
    duplicate_prefixes = reduce(
        DataFrame.union,
        [index.add(suffixes.where(batch_id == i)) for i in range(batches)],
    )
    spans = find_repeated_spans(
        all_texts, index.starting_with(duplicate_prefixes), min_bytes, workspace
    )
    spans = spans.union(sampled.where(col("prefix").isNull()).select(*spans.columns))
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def remove_byte_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the given ``spans`` from each binary text. Spans may overlap."""

    @arrow_udf(from_arrow_type(_CUT_BYTES_TYPE))
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_merge_and_remove_spans, text, spans), _CUT_BYTES_TYPE, size=len(text)
        )

    results = texts.join(spans, "doc_id", "left").withColumn(
        "cut", remove_spans_udf("text", "spans")
    )
    return results.select(
        "doc_id", length("text").cast("long").alias("n_bytes"), "cut.*"
    )


def find_repeated_spans(
    texts: DataFrame, suffixes: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    """Extend matched ``suffixes`` to the (doc_id, start, end) spans covered by repeated substrings. Spans may overlap.

    To avoid skew, a hot core (such as one from a very common passage) is never collected in a single task. Its
    identical pieces are resolved by counting, and its distinct pieces are split into narrower ones with longer, more
    selective cores.
    """
    span_text = substring("text", col("start") + 1, col("end") - col("start"))
    pieces = (
        suffixes.drop("prefix")
        .join(texts, "doc_id")
        .select("doc_id", "start", "pivot", span_text.alias("text"))
    )

    num_shifts = min_bytes - PREFIX_BYTES + 1
    pieces_to_compare = []
    spans = []
    while True:
        core_hash = xxhash64(
            substring("text", col("pivot") + 1, min_bytes - num_shifts + 1)
        )
        pieces = workspace.table(pieces.withColumn("core", core_hash))
        hot_cores = workspace.table(
            pieces.groupBy("core").count().where(col("count") > MAX_PIECES_PER_CORE)
        )
        pieces_to_compare.append(pieces.join(hot_cores, "core", "left_anti"))
        if hot_cores.count() == 0:
            break
        hot_pieces = pieces.join(hot_cores, "core", "left_semi")
        first_occurrence = F.min(struct("doc_id", "start")).alias("first")
        copy_count = count("*").alias("copies")
        distinct = workspace.table(
            hot_pieces.groupBy("text", "pivot").agg(first_occurrence, copy_count)
        )
        duplicates = hot_pieces.join(
            distinct.where(col("copies") > 1).hint("merge"),
            ["text", "pivot"],
            "left_semi",
        )
        spans.append(
            duplicates.select("doc_id", "start", col("start") + length("text"))
        )
        if num_shifts == 1:
            break
        num_shifts = math.ceil(num_shifts / _SPLIT_FACTOR)
        pieces = _split_pieces_by_shift(
            distinct.select("first.*", "pivot", "text"), min_bytes, num_shifts
        )

    partitioned = (
        reduce(DataFrame.union, pieces_to_compare)
        .repartition("core")
        .sortWithinPartitions("core")
    )
    matched_spans = map_partitions(
        partitioned,
        partial(_compare_pieces, min_bytes),
        "doc_id long, start int, end int",
    )
    return reduce(DataFrame.union, spans, matched_spans)


def _split_pieces_by_shift(
    pieces: DataFrame, min_bytes: int, num_shifts: int
) -> DataFrame:
    """Split each piece's substrings into buckets of ``num_shifts`` shifts (distances from their start to the pivot)."""
    max_shift = col("pivot")
    min_shift = col("pivot") - length("text") + min_bytes
    buckets = pieces.withColumn(
        "base",
        explode(
            sequence(min_shift - min_shift % num_shifts, max_shift, lit(num_shifts))
        ),
    )
    bucket_max = least(max_shift, col("base") + num_shifts - 1)
    bucket_min = greatest(min_shift, col("base"))
    return buckets.select(
        "doc_id",
        (col("start") + max_shift - bucket_max).alias("start"),
        (bucket_max - col("base")).alias("pivot"),
        substring(
            "text", max_shift - bucket_max + 1, min_bytes + bucket_max - bucket_min
        ).alias("text"),
    )


def _compare_pieces(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Compare pieces sorted by core, buffering each batch's last group because it may continue in the next batch."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        last_group_start = find_run_offsets(pieces["core"].to_numpy())[-2]
        pending = [pieces.slice(last_group_start)]
        if last_group_start:
            yield _find_covered_spans(min_bytes, pieces.slice(0, last_group_start))
    yield from (_find_covered_spans(min_bytes, pieces) for pieces in pending)


def _find_covered_spans(min_bytes: int, pieces: pa.RecordBatch) -> list:
    """Return each piece's span of repeated substrings. The span is contiguous because they all contain the pivot."""
    content, offsets = get_bytes_and_offsets(pieces["text"])
    bytes_before = pieces["pivot"].to_numpy()
    bytes_after = np.diff(offsets) - bytes_before
    pivots = offsets[:-1] + bytes_before
    windows = sliding_window_view(np.pad(content, min_bytes), min_bytes)
    forward_rank, forward_lcp = _build_suffix_array(windows[pivots + min_bytes])
    backward_rank, backward_lcp = _build_suffix_array(windows[pivots, ::-1])

    min_shift = np.full(len(pivots), min_bytes)
    max_shift = np.full(len(pivots), -1)
    for shift in range(bytes_before.max() + 1):
        rows = np.flatnonzero(
            (shift <= bytes_before) & (min_bytes - shift <= bytes_after)
        )
        left_ids = np.cumsum(backward_lcp < shift)[backward_rank[rows]]
        right_ids = np.cumsum(forward_lcp < min_bytes - shift)[forward_rank[rows]]
        _, substring_ids, counts = np.unique(
            left_ids * (len(pivots) + 1) + right_ids,
            return_inverse=True,
            return_counts=True,
        )
        repeated = rows[counts[substring_ids] > 1]
        min_shift[repeated], max_shift[repeated] = (
            np.minimum(min_shift[repeated], shift),
            shift,
        )

    has_match = max_shift >= 0
    doc_pivots = pieces["start"].to_numpy() + bytes_before
    return [
        pieces["doc_id"].filter(has_match),
        (doc_pivots - max_shift)[has_match],
        (doc_pivots - min_shift + min_bytes)[has_match],
    ]


def _build_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lexicographic rank and the LCP array (common prefix length with the previous rank)."""
    order = (
        np.ascontiguousarray(suffixes).view(f"V{suffixes.shape[1]}").ravel().argsort()
    )
    sorted_suffixes = suffixes[order]
    mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
    return order.argsort(), np.append(
        0, np.where(mismatches.any(1), mismatches.argmax(1), suffixes.shape[1])
    )


def _merge_and_remove_spans(text: pa.Scalar, spans: pa.ListScalar) -> tuple:
    removed = merge_spans(np.stack(spans.values.flatten(), 1)) if spans.is_valid else []
    return remove_spans(text.as_py(), removed), removed
