"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic text.

Even toxic text consists mostly of non-toxic words. Its likelihood is therefore a per-word mixture of the two models
with a small weight on the toxic one, which keeps a few slurs from being diluted by harmless text. The per-word
log-likelihood ratio is calibrated to a probability on held-out labelled texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asinh,
    col,
    count_if,
    exp,
    explode,
    expm1,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    xxhash64,
    zeroifnull,
)

from rolescout.llm import kneser_ney
from rolescout.llm.corpus import (
    WORD_CHARACTER,
    broadcast_if_few_rows,
    select_document_texts,
)
from rolescout.llm.term_sums import count_terms, sum_term_values
from rolescout.llm.workspace import Workspace, persist_table
from rolescout.operators.bounded import collect_bounded

TOXIC_WORD_SHARE = 0.01

# Longer words, and scripts without spaces, are split into terms of at most this many characters.
TERM_CHARACTERS = 9

# Pseudo-count added to each text's length, so that one unusual word does not dominate the score of a very short text.
NEUTRAL_WORDS = 30

_CALIBRATION_FOLDS = 5

# Prior slope and intercept for when labels are scarce, and the strength of the L2 regularization towards them.
_DEFAULT_CURVE = np.array([3.0, -5.0])
_DEFAULT_PULL = 0.05
_MIN_SLOPE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated classifier. ``counts`` holds the ``toxic`` and ``ordinary`` document frequencies of each ``term``."""

    counts: DataFrame
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``log_ratio`` (toxic vs. non-toxic, in nats per word) and ``score`` for each document.

        The score is the probability of toxicity and depends only on the text. Text with no words, including null or
        empty text, has a log ratio of 0. Documents with a null id are dropped and duplicates count once. Extra
        columns are ignored, and empty input returns an empty result.
        """
        ratios = _compute_document_log_ratios(select_document_texts(docs), self.counts)
        log_odds = self.slope * _compress_log_ratio(col("log_ratio")) + self.intercept
        return ratios.withColumn("score", 1 / (1 + exp(-log_odds)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Other label values, nulls and labels for unknown documents are ignored. Texts are deduplicated per label and terms
    per text, so that spam and repetition do not skew the counts. If there are no labels, no document is scored as
    toxic.
    """
    texts = select_document_texts(docs)
    valid_labels = labels.select(
        "doc_id", col("toxic").try_cast("double").alias("label")
    ).filter(col("label").isin(0, 1))
    with Workspace(docs.sparkSession) as workspace:
        labelled = texts.select("doc_id", xxhash64("text").alias("digest")).join(
            valid_labels, "doc_id"
        )
        examples = labelled.groupBy("digest", "label").agg(
            F.min("doc_id").alias("doc_id")
        )
        is_holdout = (col("digest") % _CALIBRATION_FOLDS == 0).alias("calibrates")
        examples = workspace.table(examples.select("doc_id", "label", is_holdout))

        doc_terms = texts.join(broadcast_if_few_rows(examples), "doc_id")
        doc_terms = doc_terms.withColumn(
            "term", explode(array_distinct(_extract_terms()))
        )
        counts = persist_table(
            doc_terms.groupBy("term", "calibrates").agg(*_class_counts())
        )

        holdout = examples.filter("calibrates")
        holdout_texts = workspace.table(
            texts.join(broadcast_if_few_rows(holdout), "doc_id", "left_semi")
        )
        ratios = _compute_document_log_ratios(
            holdout_texts, counts.filter(~col("calibrates"))
        ).join(holdout, "doc_id")
        histogram = ratios.groupBy(
            F.round(_compress_log_ratio(col("log_ratio")), 2)
        ).agg(*_class_counts())
        coefs = _fit_logistic_curve(
            sorted(collect_bounded(histogram, "steps of evidence"))
        )
    return ToxicityModel(
        counts.groupBy("term").agg(*_sums("toxic", "ordinary")), *coefs
    )


def _compute_document_log_ratios(texts: DataFrame, counts: DataFrame) -> DataFrame:
    documents = texts.select("doc_id", _extract_terms().alias("terms"))
    with Workspace(texts.sparkSession) as workspace:
        terms = count_terms(documents).unionByName(counts, allowMissingColumns=True)
        terms = workspace.table(
            terms.groupBy("term").agg(*_sums("frequency", "toxic", "ordinary"))
        )
        ratios = kneser_ney.compute_log_ratios(terms, "toxic", "ordinary", workspace)
        mixture = log1p(TOXIC_WORD_SHARE * expm1("log_ratio"))
        vocabulary = workspace.table(
            ratios.select(
                "term", "frequency", kneser_ney.to_fixed_point(mixture).alias("value")
            )
        )
        mean_ratio = (
            col("total")
            / kneser_ney.FIXED_POINT_SCALE
            / (col("n_terms") + NEUTRAL_WORDS)
        )
        return persist_table(
            sum_term_values(documents, vocabulary, workspace).select(
                "doc_id", mean_ratio.alias("log_ratio")
            )
        )


def _extract_terms() -> Column:
    return regexp_extract_all(
        lower("text"), lit(f"{WORD_CHARACTER}{{1,{TERM_CHARACTERS}}}"), 0
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("toxic"),
        count_if(col("label") == 0).alias("ordinary"),
    ]


def _sums(*col_names: str) -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in col_names]


def _compress_log_ratio(log_ratio: Column) -> Column:
    """Apply an asinh transform, which is linear in the range of non-toxic texts and logarithmic beyond it."""
    return asinh(log_ratio / TOXIC_WORD_SHARE)


def _fit_logistic_curve(histogram: Sequence[Sequence[float]]) -> tuple[float, float]:
    """Fit a slope and intercept to (compressed log ratio, toxic count, non-toxic count) rows using Newton's method."""
    ratios, n_pos, n_neg = np.array(histogram, float).reshape(-1, 3).T
    inputs, coefs = np.stack([ratios, np.ones_like(ratios)], 1), _DEFAULT_CURVE

    def loss(coefs: np.ndarray) -> float:
        log_loss = n_pos @ np.logaddexp(0, -inputs @ coefs) + n_neg @ np.logaddexp(
            0, inputs @ coefs
        )
        return log_loss + _DEFAULT_PULL / 2 * np.sum((coefs - _DEFAULT_CURVE) ** 2)

    while True:
        probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
        gradient = inputs.T @ ((n_pos + n_neg) * probs - n_pos) + _DEFAULT_PULL * (
            coefs - _DEFAULT_CURVE
        )
        hessian = inputs.T * (
            (n_pos + n_neg) * probs * (1 - probs)
        ) @ inputs + _DEFAULT_PULL * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        next_coefs = min(
            (coefs - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(coefs) - loss(next_coefs) < 1e-9:
            return max(float(coefs[0]), _MIN_SLOPE), float(coefs[1])
        coefs = next_coefs
