"""Sum term values per document, for vocabularies that grow with the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode_outer,
    floor,
    log2,
    octet_length,
    when,
    zeroifnull,
)

from rolescout.llm.workspace import Workspace

MAX_COMMON_TERMS = 400_000
_MAX_COMMON_BYTES = 32
_TIERS_PER_DOUBLING = 4


def count_terms(documents: DataFrame) -> DataFrame:
    """Return each distinct ``term`` in the ``terms`` arrays with its ``frequency``."""
    # A plain explode would add a filter on the array's size, which computes the array a second time.
    occurrences = documents.select(explode_outer("terms").alias("term")).filter(
        col("term").isNotNull()
    )
    return occurrences.groupBy("term").agg(count("*").alias("frequency"))


def sum_term_values(
    documents: DataFrame, vocabulary: DataFrame, workspace: Workspace
) -> DataFrame:
    """Replace each document's ``terms`` array with the term count (``n_terms``) and sum of term values (``total``).

    The other columns of ``documents`` form the grouping key. ``vocabulary`` is a materialized table that holds each
    ``term`` with its ``frequency`` and an integer ``value``.

    Per-document term frequencies are about as large as the corpus, and common words skew the join. A bounded number
    of the most frequent terms is therefore broadcast and summed map-side. Only the frequencies of the remaining rare
    terms are shuffled for the join with the vocabulary.
    """
    key_cols = [name for name in documents.columns if name != "terms"]
    occurrences = documents.select(*key_cols, explode_outer("terms").alias("term"))
    term_values = occurrences.join(
        broadcast(_select_frequent_terms(vocabulary)), "term", "left"
    )
    rare_term = when(col("value").isNull(), col("term")).alias("rare_term")
    frequencies = workspace.table(
        term_values.groupBy(*key_cols, rare_term).agg(
            count("term").alias("n_terms"), F.sum("value").alias("total")
        )
    )

    common_sums = frequencies.filter(col("rare_term").isNull()).select(
        *key_cols, "n_terms", "total"
    )
    rare_values = frequencies.join(vocabulary, col("rare_term") == col("term"))
    subtotals = common_sums.union(
        rare_values.select(*key_cols, "n_terms", col("n_terms") * col("value"))
    )
    return subtotals.groupBy(*key_cols).agg(
        F.sum("n_terms").alias("n_terms"), zeroifnull(F.sum("total")).alias("total")
    )


def _select_frequent_terms(vocabulary: DataFrame) -> DataFrame:
    """Select up to ``MAX_COMMON_TERMS`` frequent short terms, using a histogram cutoff to avoid a global sort."""
    short_terms = vocabulary.filter(
        (octet_length("term") <= _MAX_COMMON_BYTES) & (col("frequency") > 0)
    )
    tier = floor(log2("frequency") * _TIERS_PER_DOUBLING)
    remaining_capacity = MAX_COMMON_TERMS
    selected_tiers = []
    for tier_id, term_count in sorted(
        short_terms.groupBy(tier).count().collect(), reverse=True
    ):
        remaining_capacity -= term_count
        if remaining_capacity >= 0:
            selected_tiers.append(tier_id)
    return short_terms.filter(tier.isin(selected_tiers)).select("term", "value")
