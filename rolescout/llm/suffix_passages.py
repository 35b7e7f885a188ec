"""Find long passages that occur more than once in a corpus, measuring length in words rather than bytes.

Each word is replaced by a fixed-width hash. This maps word counts to byte counts, so the suffix arrays used to find
repeated byte strings can also find repeated passages.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from rolescout.llm import hashing
from rolescout.llm.batches import map_texts
from rolescout.llm.corpus import select_document_texts
from rolescout.llm.spans import SPANS_TYPE, merge_spans
from rolescout.llm.suffix_dedup import index_texts
from rolescout.llm.suffix_index import PREFIX_BYTES, SuffixIndex
from rolescout.llm.workspace import Workspace, persist_table

# Two passages that differ in a single word have a hash collision probability of 1 in 2 ** 40.
_WORD_BYTES = 5
_MIN_PASSAGE_WORDS = math.ceil(PREFIX_BYTES / _WORD_BYTES)


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, num_batches: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``passages``, as zero-based (start, end) word spans, for each document with a repeat.

    A word is in a span if it belongs to a window of ``min_words`` consecutive words that also occurs at another
    position, in the same document or a different one. Case and punctuation are ignored. The corpus is indexed in
    ``num_batches`` batches, which does not affect the result.

    Shorter, empty and null texts produce no row. Documents with a null id are dropped and duplicates count once.
    Extra columns are ignored, and empty input returns an empty result.
    """
    if min_words < _MIN_PASSAGE_WORDS:
        raise ValueError(f"Passages must be at least {_MIN_PASSAGE_WORDS} words long")

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def to_word_spans_udf(spans: pa.Array) -> pa.Array:
        return pa.array(map(_to_word_spans, spans), SPANS_TYPE, size=len(spans))

    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.table(
            map_texts(
                select_document_texts(docs), _hash_words, "doc_id long, text binary"
            )
        )
        spans = index_texts(
            SuffixIndex(workspace),
            texts,
            texts,
            min_words * _WORD_BYTES,
            num_batches,
            workspace,
        )
        return persist_table(
            spans.select("doc_id", to_word_spans_udf("spans").alias("passages"))
        )


def _hash_words(rows: pa.RecordBatch) -> list:
    words = hashing.split_words(rows["text"].to_pylist())
    hashes = words.hasher.windows(1).view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES]
    return [
        rows["doc_id"],
        [doc_hashes.tobytes() for doc_hashes in np.split(hashes, words.borders[1:-1])],
    ]


def _to_word_spans(spans: pa.ListScalar) -> list[tuple[int, int]]:
    """Convert byte spans to word spans, rounding inwards because adjacent word hashes can partially match by chance."""
    starts, ends = (offsets.to_numpy() for offsets in spans.values.flatten())
    return merge_spans(np.stack([starts + _WORD_BYTES - 1, ends], 1) // _WORD_BYTES)
