"""Remove paragraphs and passages that already appear in an earlier document.

Paragraphs are matched by MinHash banding, verified by exact Jaccard similarity and clustered by connected components.
Paragraph-level matching misses passages pasted into the middle of a paragraph, so a second pass checks for exact
duplicate passages. It only examines positions where two documents share a sampled word n-gram (an anchor).
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    split,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from rolescout.llm import hashing, tiles
from rolescout.llm.batches import map_texts
from rolescout.llm.cliques import summarize_cliques, separate_cliques
from rolescout.llm.components import connected_components
from rolescout.llm.corpus import text_or_empty, deduplicate_by_doc_id
from rolescout.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from rolescout.llm.workspace import Workspace, persist_table
from rolescout.operators.joins import join_totals

_CUT_TEXT_TYPE = pa.struct([("text", pa.string()), ("removed", SPANS_TYPE)])


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate detection thresholds and the maximum MinHash signature size."""

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.999
    max_hashes: int = 128

    def bands(self) -> tuple[int, int]:
        """The most selective (bands, rows) that finds a pair right at the threshold with the target recall."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if (
                    hashing.collision_probability(self.threshold, rows, bands)
                    >= self.target_recall
                ):
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach the target recall at threshold {self.threshold}"
        )


def remove_repeats(docs: DataFrame, repeats: DedupConfig = DedupConfig()) -> DataFrame:
    """Return one row per document: ``doc_id``, ``document`` (the input row with deduplicated text) and ``removed``.

    Each line is a paragraph. A paragraph of at least ``min_words`` words is removed if its near-duplicate cluster
    includes a document with a smaller id, as are any ``min_words`` consecutive words found in a document with a
    smaller id. Matching ignores case and punctuation. ``removed`` lists the deleted spans as ``start`` and ``end``
    code point offsets into the input.

    Duplicates within a single document are retained, as are short, empty and null texts. Rows with a null ``doc_id``
    are dropped, duplicate documents count once, and extra columns do not affect matching. Empty input produces an
    empty result.
    """
    docs = deduplicate_by_doc_id(docs)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    lines = find_repeated_paragraphs(texts, repeats)
    passages = _find_repeated_passages(texts, repeats.min_words)

    metadata = struct("*").withField("text", lit("")).alias("document")
    annotated = (
        docs.select("doc_id", "text", metadata)
        .join(lines, "doc_id", "left")
        .join(passages, "doc_id", "left")
    )

    @arrow_udf(from_arrow_type(_CUT_TEXT_TYPE))
    def deduplicate_text(
        text: pa.Array, lines: pa.Array, passages: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                partial(_remove_repeated_text, repeats.min_words), text, lines, passages
            ),
            _CUT_TEXT_TYPE,
            size=len(text),
        )

    results = annotated.select(
        "doc_id",
        "document",
        deduplicate_text(col("text").cast("string"), "lines", "passages").alias("cut"),
    )
    document = col("document").withField("text", col("cut.text"))
    return results.select("doc_id", document.alias("document"), "cut.removed")


def find_repeated_paragraphs(texts: DataFrame, repeats: DedupConfig) -> DataFrame:
    """Return, for each affected ``doc_id``, the zero-based ``lines`` whose cluster includes an earlier document."""
    with Workspace(texts.sparkSession) as workspace:
        schema = "doc_id long, line int, id binary, size long, bands array<long>"
        paragraphs = workspace.table(
            map_texts(
                texts, partial(_sketch_paragraphs, repeats, *repeats.bands()), schema
            )
        )
        components = connected_components(
            _find_similar_paragraphs(texts, paragraphs, repeats, workspace), workspace
        )
        clustered = paragraphs.join(components, "id", "left")
        clustered = workspace.table(
            clustered.select(
                "doc_id", "line", coalesce("component", "id").alias("cluster")
            )
        )
        duplicates = _keep_later_occurrences(clustered, "cluster")
        return persist_table(
            duplicates.groupBy("doc_id").agg(collect_list("line").alias("lines"))
        )


def _find_similar_paragraphs(
    texts: DataFrame, paragraphs: DataFrame, repeats: DedupConfig, workspace: Workspace
) -> DataFrame:
    """Return edges connecting distinct paragraphs that share an LSH bucket and pass Jaccard verification."""
    distinct = paragraphs.groupBy("id").agg(
        F.min(struct("doc_id", "line", "size", "bands")).alias("first")
    )
    distinct = workspace.table(distinct.select("id", "first.*"))
    bucket_members = workspace.table(
        _keep_duplicate_keys(
            distinct.select(explode("bands").alias("bucket"), "id"), "bucket"
        )
    )
    assignments = workspace.table(
        tiles.assign_blocks(
            bucket_members, distinct.drop("bands").withColumn("copies", lit(1))
        )
    )

    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line", "text")
    )
    shingled = map_texts(
        assignments.join(lines, ["doc_id", "line"]).select("block", "id", "text"),
        partial(_shingle_paragraphs, repeats),
        "block long, id binary, shingles binary",
    )
    blocks = workspace.table(tiles.pack_blocks(shingled.withColumn("copies", lit(1))))
    assignments, blocks = separate_cliques(
        assignments, blocks, repeats.threshold, workspace
    )
    links = tiles.summarize_links(
        tiles.find_candidate_tiles(bucket_members.join(assignments, "id")),
        blocks,
        repeats.threshold,
    )
    return links.select("id", "root").union(
        summarize_cliques(assignments).select("id", "root")
    )


def _find_repeated_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return, for each affected ``doc_id``, the hashes of the ``passages`` that appear in an earlier document."""
    with Workspace(texts.sparkSession) as workspace:
        anchors = workspace.table(
            map_texts(
                texts, partial(_extract_anchors, min_words), "doc_id long, anchor long"
            )
        )
        shared_anchors = (
            _keep_duplicate_keys(anchors, "anchor")
            .groupBy("doc_id")
            .agg(collect_list("anchor").alias("anchors"))
        )
        candidates = texts.join(workspace.table(shared_anchors), "doc_id")
        passages = workspace.table(
            map_texts(
                candidates,
                partial(_hash_anchored_passages, min_words),
                "doc_id long, passage long",
            )
        )
        duplicates = _keep_later_occurrences(passages, "passage")
        return persist_table(
            duplicates.groupBy("doc_id").agg(collect_list("passage").alias("passages"))
        )


def _keep_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    return join_totals(
        rows, rows.groupBy(key).count().where(col("count") > 1), [key], "left_semi"
    )


def _keep_later_occurrences(rows: DataFrame, key: str) -> DataFrame:
    doc_id_bounds = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_keys = doc_id_bounds.where(col("first") < col("last"))
    return join_totals(rows, shared_keys, [key]).where(col("doc_id") > col("first"))


def _sketch_paragraphs(
    repeats: DedupConfig, bands: int, band_rows: int, rows: pa.RecordBatch
) -> list:
    lines = pc.split_pattern(rows["text"], "\n")
    words = hashing.split_words(lines.flatten().to_pylist())
    eligible_lines = np.flatnonzero(np.diff(words.borders) >= repeats.min_words)
    doc_indices = lines.value_parent_indices().to_numpy()[eligible_lines]

    shingle_sets = hashing.shingle_sets(words, repeats.shingle_words, eligible_lines)
    signatures = hashing.min_hashes(shingle_sets, bands * band_rows).ravel()
    buckets = (
        hashing.SpanHasher(signatures).windows(band_rows)[::band_rows].view(np.int64)
    )
    return [
        rows["doc_id"].take(doc_indices),
        eligible_lines - lines.offsets.to_numpy()[doc_indices],
        list(map(hashing.digest, shingle_sets)),
        list(map(len, shingle_sets)),
        pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1, dtype=np.int32) * bands, buckets
        ),
    ]


def _shingle_paragraphs(repeats: DedupConfig, rows: pa.RecordBatch) -> list:
    words = hashing.split_words(rows["text"].to_pylist())
    shingle_sets = hashing.shingle_sets(
        words, repeats.shingle_words, range(rows.num_rows)
    )
    return [
        rows["block"],
        rows["id"],
        [shingles.tobytes() for shingles in shingle_sets],
    ]


def _sample_word_runs(
    words: hashing.Words, min_words: int
) -> tuple[hashing.Anchors, np.ndarray]:
    """Return each passage's minimizer n-gram and its hash. Identical passages yield the same minimizer."""
    ngram_size = max(1, min_words // 3)
    anchors = hashing.minimizers(words.hasher, words.borders, ngram_size, min_words)
    return anchors, words.hasher.spans(
        anchors.position, anchors.position + ngram_size
    ).view(np.int64)


def _extract_anchors(min_words: int, rows: pa.RecordBatch) -> list:
    anchors, hashes = _sample_word_runs(
        hashing.split_words(rows["text"].to_pylist()), min_words
    )
    return _deduplicate_hashes_per_document(rows, anchors.text, hashes)


def _hash_anchored_passages(min_words: int, rows: pa.RecordBatch) -> list:
    words = hashing.split_words(rows["text"].to_pylist())
    anchors, hashes = _sample_word_runs(words, min_words)
    counts = np.where(
        np.isin(hashes, rows["anchors"].flatten()), anchors.last - anchors.first + 1, 0
    )
    starts = np.repeat(anchors.first + counts - np.cumsum(counts), counts) + np.arange(
        counts.sum()
    )
    passages = words.hasher.spans(starts, starts + min_words).view(np.int64)
    return _deduplicate_hashes_per_document(
        rows, np.repeat(anchors.text, counts), passages
    )


def _deduplicate_hashes_per_document(
    rows: pa.RecordBatch, doc_indices: np.ndarray, hashes: np.ndarray
) -> list:
    unique_indices = np.sort(np.unique(hashes + doc_indices, return_index=True)[1])
    return [rows["doc_id"].take(doc_indices[unique_indices]), hashes[unique_indices]]


def _remove_repeated_text(
    min_words: int, value: pa.Scalar, lines: pa.ListScalar, passages: pa.ListScalar
) -> tuple:
    text, spans = value.as_py(), []
    if lines.is_valid:
        line_starts = np.cumsum([0, *(len(line) + 1 for line in text.split("\n"))])
        spans.append(
            (line_starts[line], min(line_starts[line + 1], len(text)))
            for line in lines.as_py()
        )
    if passages.is_valid:
        words = hashing.split_words([text])
        match_starts = np.flatnonzero(
            np.isin(words.hasher.windows(min_words).view(np.int64), passages.values)
        )
        spans.append(
            _extend_span_over_punctuation(text, words, *span)
            for span in merge_spans(
                np.stack([match_starts, match_starts + min_words], 1)
            )
        )
    if not spans:
        return text, []
    removed = merge_spans(np.array(list(chain(*spans))))
    return remove_spans(text, removed), removed


def _extend_span_over_punctuation(
    text: str, words: hashing.Words, start_word: int, end_word: int
) -> tuple[int, int]:
    """Convert a word span to character offsets, including trailing punctuation and whitespace on the same line.

    A span that covers whole lines also includes the final line break.
    """
    prev_end = words.ends[start_word - 1] if start_word else 0
    next_start = words.starts[end_word] if end_word < len(words.starts) else len(text)
    line_start = text.rfind("\n", prev_end, words.starts[start_word]) + 1
    line_end = text.find("\n", words.ends[end_word - 1], next_start)
    starts_line = start_word == 0 or line_start > 0
    return line_start if starts_line else words.starts[start_word], (
        next_start if line_end < 0 else line_end + starts_line
    )
