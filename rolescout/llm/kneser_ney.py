"""Two class-conditional character language models with interpolated Kneser-Ney smoothing, built on DataFrames.

Each class predicts the next character of a term from all preceding characters. Rare and unseen n-grams back off to
trigram, bigram and unigram models of continuation counts. Both classes share these backoff models, so a character
sequence unseen in both classes is equally likely under each.

Exploding to one row per character yields many times more rows than the vocabulary, so few of those rows are shuffled.
Each term is split into a prefix (the stem) and the remainder (the tail). A stem is scored once for all its terms. Tail
contexts are shared only by terms with the same stem, so terms are partitioned by stem and their tails are exploded,
counted and aggregated within each partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    right,
    rint,
    row_number,
    sequence,
    substring,
    try_divide,
    when,
)

from rolescout.cluster import get_shuffle_parallelism
from rolescout.llm.corpus import broadcast_if_few_rows
from rolescout.llm.workspace import Workspace

DISCOUNT = 0.75
BACKOFF_ORDER = 3
UNSEEN_CHARACTER_PROBABILITY = 1 / 256

# Fixed-point units per nat. Logarithms are summed as integers so the result is independent of summation order.
FIXED_POINT_SCALE = 1_000_000

# The stem length includes the start marker. Neither setting affects the computed ratios.
MIN_STEM_LENGTH = 5
TERMS_PER_TASK = 25_000


def compute_log_ratios(
    counts: DataFrame, first: str, second: str, workspace: Workspace
) -> DataFrame:
    """Replace the two class counts of each ``term`` with the ``log_ratio`` of its class-conditional probabilities.

    ``counts`` is a materialized table with one row per term. ``first`` and ``second`` name the columns holding the
    term's frequency in each class, which may be zero. All other columns are preserved.
    """
    class_cols = (first, second)
    passthrough_cols = [name for name in counts.columns if name not in class_cols]
    sum_exprs = [F.sum(name).alias(name) for name in class_cols]
    num_terms = counts.count()
    num_partitions = max(
        get_shuffle_parallelism(counts.sparkSession),
        math.ceil(num_terms / TERMS_PER_TASK),
    )
    terms = _with_stems(counts, math.ceil(num_terms / num_partitions), workspace)

    stems = _explode_char_ngrams(
        workspace.table(terms.groupBy("stem").agg(*sum_exprs)), col("stem"), lit(1)
    )
    tails = _explode_char_ngrams(
        terms.filter(_has_tail()).repartition(num_partitions, "stem"),
        _padded_term(),
        length("stem"),
    )
    stem_ngrams = workspace.table(stems.groupBy("gram").agg(*sum_exprs))
    ngrams = stem_ngrams.unionByName(
        tails.groupBy("stem", "gram").agg(*sum_exprs).drop("stem")
    )
    backoff_model = _fit_shared_backoff(
        ngrams.select("gram", (col(first) + col(second)).alias("count")), workspace
    )

    ngram_scores = _with_lower_order_probability(
        stem_ngrams, backoff_model, BACKOFF_ORDER
    ).select(
        "gram", _fixed_point_log_ratio(*map(_interpolated_probability, class_cols))
    )
    # Force a sort-merge join: Spark estimates the exploded stems as the smaller side despite one row per character.
    stem_scores = (
        stems.hint("merge")
        .join(workspace.table(ngram_scores), "gram")
        .groupBy("stem")
        .agg(F.sum("steps").alias("in_stem"))
    )
    tail_scores = (
        _score_tails(tails, class_cols, backoff_model)
        .groupBy("stem", *passthrough_cols)
        .agg(F.sum("steps").alias("in_tail"))
    )
    stem_only_terms = terms.filter(~_has_tail()).select(
        "stem", *passthrough_cols, lit(0).alias("in_tail")
    )
    scored_terms = (
        workspace.table(tail_scores.unionByName(stem_only_terms))
        .hint("merge")
        .join(workspace.table(stem_scores), "stem")
    )
    return scored_terms.select(
        *passthrough_cols,
        ((col("in_stem") + col("in_tail")) / FIXED_POINT_SCALE).alias("log_ratio"),
    )


def to_fixed_point(nats: Column) -> Column:
    return rint(nats * FIXED_POINT_SCALE).cast("long")


def _padded_term() -> Column:
    """Pad the term with spaces as start and end markers."""
    return concat(lit(" "), "term", lit(" "))


def _has_tail() -> Column:
    return col("stem") != _padded_term()


def _with_stems(
    counts: DataFrame, max_terms_per_stem: int, workspace: Workspace
) -> DataFrame:
    """Add a ``stem`` column, extending skewed stems until none has more than ``max_terms_per_stem`` terms."""
    terms = counts.withColumn("stem", left(_padded_term(), lit(MIN_STEM_LENGTH)))
    extended_stem = when(
        col("crowded"), left(_padded_term(), length("stem") + 1)
    ).otherwise(col("stem"))
    while True:
        stems = (
            terms.filter(_has_tail())
            .groupBy("stem")
            .agg((F.count("*") > max_terms_per_stem).alias("crowded"))
        )
        skewed_stems = workspace.table(stems.filter("crowded"))
        if skewed_stems.isEmpty():
            return terms
        terms = (
            terms.join(broadcast_if_few_rows(skewed_stems), "stem", "left")
            .withColumn("stem", extended_stem)
            .drop("crowded")
        )


def _explode_char_ngrams(
    rows: DataFrame, text: Column, context_length: Column
) -> DataFrame:
    """Explode ``text`` into one ``gram`` row per prefix longer than ``context_length``. At least one must exist."""
    exploded = rows.withColumn(
        "end", explode(sequence(context_length + 1, length(text)))
    )
    return exploded.withColumn("gram", substring(text, 1, col("end"))).drop("end")


def _score_tails(
    tails: DataFrame, class_cols: Sequence[str], backoff_model: DataFrame
) -> DataFrame:
    """Add each character's log ratio as ``steps``. Both windows reuse the stem partitioning and share one sort."""
    context_window = Window.partitionBy("context", "stem")
    ngram_window = Window.partitionBy("context", "stem", "gram").orderBy("term")
    full_ngram_window = ngram_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tail_counts = (
        tails.withColumn("context", _ngram_context())
        .withColumns(
            {name: F.sum(name).over(full_ngram_window) for name in class_cols}
            | {"copy": row_number().over(ngram_window)}
        )
        .withColumns(
            {
                f"{name}_{stat}": value
                for name in class_cols
                for stat, value in _context_counts(
                    when(col("copy") == 1, col(name)), context_window
                ).items()
            }
        )
    )
    probabilities = [
        _smoothed_probability(col(name), col(f"{name}_total"), col(f"{name}_kinds"))
        for name in class_cols
    ]
    return _with_lower_order_probability(
        tail_counts, broadcast_if_few_rows(backoff_model), BACKOFF_ORDER
    ).select("*", _fixed_point_log_ratio(*probabilities))


def _fixed_point_log_ratio(first: Column, second: Column) -> Column:
    return to_fixed_point(log(first / second)).alias("steps")


def _fit_shared_backoff(ngrams: DataFrame, workspace: Workspace) -> DataFrame:
    """Estimate the ``probability`` of each lower-order n-gram's last character from its continuation count."""
    levels = [workspace.table(_count_continuations(ngrams, BACKOFF_ORDER))]
    for order in range(BACKOFF_ORDER - 1, 0, -1):
        levels.insert(0, _count_continuations(levels[0], order))

    model = None
    for order, level in enumerate(levels):
        level = (
            _with_lower_order_probability(level, model, order)
            if order
            else level.withColumn("lower", lit(UNSEEN_CHARACTER_PROBABILITY))
        )
        model = level.select(
            "gram", _interpolated_probability("count").alias("probability")
        )
    return workspace.table(model)


def _count_continuations(ngrams: DataFrame, order: int) -> DataFrame:
    return ngrams.groupBy(_ngram_suffix(order).alias("gram")).agg(
        count_if(col("count") > 0).alias("count")
    )


def _with_lower_order_probability(
    ngrams: DataFrame, model: DataFrame, order: int
) -> DataFrame:
    return ngrams.withColumn("ending", _ngram_suffix(order)).join(
        model.toDF("ending", "lower"), "ending"
    )


def _ngram_suffix(order: int) -> Column:
    return right("gram", lit(order))


def _ngram_context() -> Column:
    return left("gram", length("gram") - 1)


def _interpolated_probability(name: str) -> Column:
    """Return each n-gram's smoothed probability, given one row per n-gram with its count in column ``name``.

    A context has at most one row per character, so window partitions stay small regardless of corpus size.
    """
    return _smoothed_probability(
        col(name), **_context_counts(col(name), Window.partitionBy(_ngram_context()))
    )


def _context_counts(count: Column, context_window: WindowSpec) -> dict[str, Column]:
    return {
        "total": F.sum(count).over(context_window),
        "kinds": count_if(count > 0).over(context_window),
    }


def _smoothed_probability(count: Column, total: Column, kinds: Column) -> Column:
    """Return an n-gram's discounted conditional probability plus the backoff weight times the ``lower`` column."""
    smoothed_count = greatest(count - DISCOUNT, lit(0.0)) + DISCOUNT * kinds * col(
        "lower"
    )
    return coalesce(try_divide(smoothed_count, total), col("lower"))
