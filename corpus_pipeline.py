"""Training corpus pipeline: toxicity filtering, near-duplicate and substring deduplication, decontamination, mixing.

Each stage takes a session, the previous stage's output, and the data directory, which also contains ``labels`` and
``benchmark``. Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id``, treats null text as empty,
passes other columns through regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, size, struct, when

from rolescout.llm.corpus import WORD_CHARACTER, deduplicate_by_doc_id, read_documents
from rolescout.llm.decontamination import find_contamination
from rolescout.llm.jaccard_join import find_similarity_classes
from rolescout.llm.mixing import mix_sources
from rolescout.llm.queries import SOURCE_WEIGHTS, TOXIC_SCORE
from rolescout.llm.substring_dedup import remove_repeats
from rolescout.llm.toxicity import fit_toxicity
from rolescout.llm.workspace import Workspace, persist_table
from rolescout.sources.tables import read_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels. Without labels, all documents are kept."""
    scores = fit_toxicity(docs, read_parquet(spark, sf_dir, "labels")).score(docs)
    return _exclude_documents(docs, scores.filter(col("score") >= TOXIC_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each class of exact and near duplicates. Empty texts form a single class."""
    return _exclude_documents(
        docs, find_similarity_classes(docs).filter(col("doc_id") != col("class_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and update ``n_chars``. Drop documents that lose all their words."""
    document = col("document")
    has_removals = size("removed") > 0
    if "n_chars" in docs.columns:
        length = F.length(document.text).cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(has_removals, length).otherwise(document.n_chars)
        )
    should_keep = ~has_removals | col("document.text").rlike(WORD_CHARACTER)
    # Avoid a filter here: predicate pushdown would evaluate the passage removal twice.
    return remove_repeats(docs).select(inline(when(should_keep, array(document))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return _exclude_documents(
        docs, find_contamination(docs, read_parquet(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix (zero to two). Texts without words are excluded.

    Sorting by ``slot`` and ``offset`` orders occurrences by start position. ``epoch`` distinguishes a document's
    occurrences and ``taken`` is the number of words used. These four columns replace input columns of the same names.
    """
    segments = mix_sources(docs, SOURCE_WEIGHTS).pieces
    start_position = F.min(struct("slot", "offset")).alias("begins")
    word_count = F.sum("n_words").alias("taken")
    occurrences = (
        segments.groupBy("doc_id", "epoch")
        .agg(start_position, word_count)
        .select("doc_id", "begins.*", "epoch", "taken")
    )
    return (
        deduplicate_by_doc_id(docs)
        .drop(*occurrences.columns[1:])
        .join(occurrences, "doc_id")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs, (*cleaning_stages, (_, mixing_stage)) = read_documents(spark, sf_dir), STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return persist_table(mixing_stage(spark, docs, sf_dir))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    docs = deduplicate_by_doc_id(docs)
    return docs.join(
        excluded_docs, docs["doc_id"] == excluded_docs["doc_id"], "left_anti"
    )
