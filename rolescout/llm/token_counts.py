"""Count tokens for a byte-level BPE tokenizer without materializing per-document token ids.

These tokenizers split text into pre-tokens and merge bytes only within a pre-token. Each distinct pre-token in the
corpus is therefore tokenized once, and a document's total is the frequency-weighted sum of its pre-tokens' counts.
"""

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, regexp_extract_all, when
from tokenizers import Tokenizer

from rolescout.errors import InvalidInputError
from rolescout.filesystem import FileSystem
from rolescout.llm.batches import map_partitions
from rolescout.llm.corpus import select_document_texts
from rolescout.llm.term_sums import count_terms, sum_term_values
from rolescout.llm.workspace import Workspace, persist_table

# The pre-tokenization regex of byte-level BPE tokenizers.
_PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches runs of whole pre-tokens, since a pre-token never extends from non-whitespace into the following whitespace.
_PRE_TOKEN_RUN = r"\s*+\S+|\s+"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Counts match that library's output without added special
    tokens, truncation or padding. A special token that appears in the text counts as one token.

    Null or empty text has 0 tokens. Documents with a null id are dropped and duplicates count once. Extra columns
    are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    definition = FileSystem(spark, tokenizer_path).read(tokenizer_path).decode()
    pre_tokens = _pre_tokenize(col("text"), _get_special_tokens(json.loads(definition)))
    documents = select_document_texts(docs).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        pre_tokens.alias("terms"),
    )
    count_tokens_fn = partial(
        _count_term_tokens, spark.sparkContext.broadcast(definition)
    )
    with Workspace(spark) as workspace:
        vocabulary = map_partitions(
            count_terms(documents),
            count_tokens_fn,
            "term string, frequency long, value long",
        )
        doc_totals = sum_term_values(documents, workspace.table(vocabulary), workspace)
        return persist_table(
            doc_totals.select("doc_id", "n_bytes", col("total").alias("n_tokens"))
        )


def _get_special_tokens(definition: dict) -> list[str]:
    """Return the added token strings. Raise ``InvalidInputError`` if counts are not additive over pre-tokens."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition.get("normalizer")
            or definition["model"].get("dropout")
        )
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
    )
    if not is_supported:
        raise InvalidInputError(
            "Only byte-level tokenizers without normalizer or prefix space can be counted"
        )
    return [token["content"] for token in added_tokens]


def _pre_tokenize(text: Column, special_tokens: Sequence[str]) -> Column:
    """Split text into pre-tokens.

    The tokenizer may support a newer Unicode version than the JVM, and it splits around special tokens. Text with
    unassigned code points or special tokens is split only before whitespace, leaving the tokenizer to split each
    distinct run further.
    """
    needs_fallback = text.rlike(r"\p{Cn}")
    for token in special_tokens:
        needs_fallback |= text.contains(token)
    runs, pre_tokens = (
        regexp_extract_all(text, lit(f"(?U){regex}"), 0)
        for regex in (_PRE_TOKEN_RUN, _PRE_TOKEN)
    )
    return when(needs_fallback, runs).otherwise(pre_tokens)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _count_term_tokens(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        encoded = _load_tokenizer(definition.value).encode_batch_fast(
            batch["term"].to_pylist(), add_special_tokens=False
        )
        yield [batch["term"], batch["frequency"], list(map(len, encoded))]
