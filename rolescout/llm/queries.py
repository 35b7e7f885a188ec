"""Jobs that run each corpus operator on a data directory's ``documents`` table with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    count,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from rolescout.llm.corpus import read_documents
from rolescout.llm.decontamination import find_contamination
from rolescout.llm.fingerprints import fingerprint_documents
from rolescout.llm.jaccard_join import find_similarity_classes
from rolescout.llm.language_id import fit_languages
from rolescout.llm.licenses import scan_licenses
from rolescout.llm.mixing import mix_sources, cycle_weights
from rolescout.llm.substring_dedup import remove_repeats
from rolescout.llm.suffix_dedup import remove_repeated_bytes
from rolescout.llm.suffix_passages import find_repeated_passages
from rolescout.llm.token_counts import count_tokens
from rolescout.llm.toxicity import fit_toxicity
from rolescout.sources.tables import read_parquet

SOURCE_WEIGHTS = cycle_weights(3, 1, 2)
TOXIC_SCORE = 0.5
TOKEN_LIMIT = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages found in an earlier document, and report how much text was removed."""
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        _total_length("removed").alias("n_chars_removed"),
        size("removed").cast("long").alias("n_spans"),
        "document.text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items, with the item count and maximum containment."""
    docs = read_documents(spark, data_dir)
    matches = find_contamination(docs, read_parquet(spark, data_dir, "benchmark"))
    per_document = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(matches, "doc_id", "left")
        .groupBy("doc_id")
    )
    return per_document.agg(
        (count("containment") > 0).alias("contaminated"),
        count("containment").alias("n_items"),
        zeroifnull(F.max("containment")).alias("containment"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document.

    The ``base`` columns and word positions describe explicit license mentions. ``labels`` also includes licenses
    matched by their notice text, and ``score`` is the maximum containment of a matched notice, or 0 if none match.
    """
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").cast("long").alias("first_word"),
        array_max("mentions.word").cast("long").alias("last_word"),
        _join_distinct_labels(col("mentions.label")).alias("base_labels"),
        _join_distinct_labels(concat("mentions.label", "notices.label")).alias(
            "labels"
        ),
        zeroifnull(array_max("notices.containment")).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a 1.5-epoch mix with source weights cycling through 3, 1, 2."""
    mix = mix_sources(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    doc_usage = mix.pieces.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    return mix.documents.join(doc_usage, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "first_slot",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions = fit_languages(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. The tokenizer defaults to a file in the local TOKENIZER_DIR directory."""
    path = (
        tokenizer_path
        or f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"
    )
    return count_tokens(read_documents(spark, data_dir), path).withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so that the sample collision rate estimates the weighted similarity of two texts."""
    return fingerprint_documents(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the ``labels`` table, with one fifth ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    scores = fit_toxicity(
        docs, read_parquet(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= TOXIC_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document statistics and a digest of the remaining text.

    A repeated passage of 50 or more words can be shorter than 400 bytes, in which case it is retained.
    ``n_passage_words`` counts the words in all such passages in the input, whether or not they are removed.
    """
    docs = read_documents(spark, data_dir)
    passage_stats = find_repeated_passages(docs).select(
        "doc_id", _total_length("passages").alias("n_passage_words")
    )
    removal_stats = remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return removal_stats.join(passage_stats, "doc_id", "left").fillna(
        0, "n_passage_words"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents, using five-word shingles."""
    return find_similarity_classes(read_documents(spark, data_dir))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


JOBS = (
    substring_dedup,
    benchmark_contamination,
    license_scan,
    source_mix,
    language_id,
    token_counts,
    document_fingerprints,
    toxicity_scores,
    suffix_array_dedup,
    ngram_jaccard_join,
)
