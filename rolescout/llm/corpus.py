"""Corpus loading and normalization helpers shared by all operators."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract_all,
    struct,
    to_json,
)

from rolescout.filesystem import FileSystem
from rolescout.operators.ranks import top_per_group
from rolescout.sources.tables import read_parquet, require_columns, find_table_path

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

MAX_BROADCAST_ROWS = 1_000_000
_ONE_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file would use only one task, so it is repartitioned."""
    docs = read_parquet(spark, data_dir, "documents")
    path = find_table_path(spark, data_dir, "documents")
    fs = FileSystem(spark, data_dir)
    if fs.is_folder(path) or fs.size(path) > _ONE_ROW_GROUP_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Texts are shuffled only if a scan of the ids finds duplicates."""
    require_columns(docs, "documents", ("doc_id", "text"))
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return valid_docs
    row_structs = valid_docs.select("doc_id", struct("*").alias("row"))
    order_by = [col("row.text").desc_nulls_last(), to_json("row")]
    return top_per_group(row_structs, "rank", order_by, ["doc_id"], 1).select("row.*")


def select_document_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and any ``extra_columns``."""
    require_columns(docs, "documents", extra_columns)
    return deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("long"), text_or_empty(), *extra_columns
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(f"{WORD_CHARACTER}+"), 0)


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    The optimizer inlines projections into downstream filters and lambda functions, where they are re-evaluated for
    every array element. It never inlines a generator, so the expression is wrapped in ``explode``.
    """
    return rows.withColumn(name, explode(array(expression)))


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row limit; otherwise joins shuffle."""
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], fields: str
) -> DataFrame:
    """Build a small configuration table, embedded in the query plan as a single JSON literal."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{fields}>>")
    return spark.range(0, 1, 1, 1).select(inline(records))
