"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labeled documents. The weights are trained on a bounded sample using
follow-the-regularized-leader (FTRL) with an elastic-net penalty (McMahan et al., 2013): shards train in parallel, and
their states are averaged after each epoch. Temperature scaling, fitted on a held-out part of the sample, then converts
the logits into calibrated probabilities (Guo et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rolescout.llm.batches import (
    map_partitions,
    map_texts,
    find_run_offsets,
    text_slices,
)
from rolescout.llm.corpus import select_document_texts
from rolescout.llm.hashing import normalize_code_points
from rolescout.llm.workspace import Workspace
from rolescout.operators.bounded import collect_bounded, lookup_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 18
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(1 / 32, 32, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each language is downsampled to about ``rows_per_language`` texts if it has more."""

    rows_per_language: int = 5_000
    max_features: int = 50_000
    shards: int = 8
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class SparseFeatures(NamedTuple):
    """Sparse feature matrix in CSR format. Text ``i`` spans entries ``borders[i]`` to ``borders[i + 1]``."""

    borders: np.ndarray
    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``slot_of`` maps hashed n-grams to rows of ``idf`` and ``weights``, or row 0 if unknown."""

    languages: tuple[str, ...]
    slot_of: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language ``lang_pred`` and its probability ``score`` for each document.

        Predictions use only the text. A text without letters, such as a null or empty one, gets ``und`` with score 0,
        as does every text if the model has no languages. Ties resolve to the first language in code point order.
        Documents with a null id are dropped and repeated documents are deduplicated. Other columns are ignored, and
        empty input returns an empty result.
        """
        predict_batch = partial(
            _predict, docs.sparkSession.sparkContext.broadcast(self)
        )
        return map_texts(
            select_document_texts(docs),
            predict_batch,
            "doc_id long, lang_pred string, score double",
        )

    def features(self, texts: list[str]) -> SparseFeatures:
        """Return an L2-normalized TF-IDF vector for each text, using log-scaled term frequency."""
        offsets, buckets, counts = _count_ngrams(texts)
        indices = self.slot_of.take(buckets)
        values = (1 + np.log(counts.astype(np.float32))) * self.idf.take(indices)
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        return SparseFeatures(
            offsets, indices, values / np.repeat(np.maximum(norms, 1), np.diff(offsets))
        )

    def logits(self, texts: list[str]) -> np.ndarray:
        offsets, indices, values = self.features(texts)
        rows = [
            values[start:end] @ self.weights.take(indices[start:end], 0)
            for start, end in pairwise(offsets)
        ]
        return np.array(rows, float)


def fit_languages(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the ``text`` of documents with a non-null ``lang``. The result is reproducible on any cluster."""
    labeled_docs = (
        select_document_texts(docs, "lang")
        .withColumn("lang", col("lang").cast("string"))
        .dropna(subset="lang")
    )
    doc_counts = dict(
        sorted(
            collect_bounded(
                labeled_docs.groupBy("lang").count(), "languages", MAX_LANGUAGES
            )
        )
    )
    model = _initialize_model(
        labeled_docs, tuple(doc_counts), sum(doc_counts.values()), config.max_features
    )
    if not doc_counts:
        return model

    sampling_rates = [
        (lang, label, config.rows_per_language / count)
        for label, (lang, count) in enumerate(doc_counts.items())
    ]
    docs_with_rates = labeled_docs.join(
        lookup_table(
            docs.sparkSession, sampling_rates, "lang string, label int, rate double"
        ),
        "lang",
    )
    sort_key = xxhash64("doc_id", lit("turn"))
    sample = docs_with_rates.filter(
        xxhash64("doc_id", lit("sample")) / 2.0**64 + 0.5 < col("rate")
    ).select(
        "text",
        "label",
        sort_key.alias("turn"),
        pmod(xxhash64("text"), lit(config.shards + 1)).alias("shard"),
    )
    with Workspace(docs.sparkSession) as workspace:
        sample, is_holdout = workspace.table(sample), col("shard") == config.shards
        model = replace(
            model, weights=_fit_weights(sample.filter(~is_holdout), model, config)
        )
        return replace(
            model, temperature=_fit_temperature(sample.filter(is_holdout), model)
        )


def _initialize_model(
    labeled_docs: DataFrame,
    languages: tuple[str, ...],
    num_docs: int,
    max_features: int,
) -> LanguageModel:
    """Create a zero-weight model whose features are the n-grams with the highest document frequency."""
    partial_counts = map_partitions(
        labeled_docs.select("text"), _document_frequencies, "cell long, amount double"
    )
    doc_freq = _sum_sparse_cells(partial_counts, (1 << _BUCKET_BITS,))
    top_buckets = np.argsort(-doc_freq, kind="stable")[
        : min(max_features, np.count_nonzero(doc_freq))
    ]
    bucket_to_index = np.zeros(len(doc_freq), np.int32)
    bucket_to_index[top_buckets] = np.arange(1, len(top_buckets) + 1)
    idf = np.append(0, 1 + np.log((1 + num_docs) / (1 + doc_freq[top_buckets]))).astype(
        np.float32
    )
    return LanguageModel(
        languages,
        bucket_to_index,
        idf,
        np.zeros((len(idf), len(languages)), np.float32),
    )


def _fit_weights(
    sample: DataFrame, model: LanguageModel, config: TrainingConfig
) -> np.ndarray:
    state = np.zeros((2, *model.weights.shape), np.float32)
    for _ in range(config.epochs):
        state += (
            _sum_sparse_cells(
                _compute_epoch_deltas(sample, model, config, state), state.shape
            )
            / config.shards
        )
    return _compute_ftrl_weights(state, config)


def _compute_epoch_deltas(
    sample: DataFrame, model: LanguageModel, config: TrainingConfig, state: np.ndarray
) -> DataFrame:
    """Train each shard for one epoch and return its FTRL state deltas (adjusted and squared gradient sums)."""
    broadcast_state = sample.sparkSession.sparkContext.broadcast((model, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        model, initial_state = broadcast_state.value
        state = initial_state.copy()
        for rows in text_slices(shard.sort_by("turn").to_batches()):
            offsets, indices, values = model.features(rows["text"].to_pylist())
            for (start, end), label in zip(
                pairwise(offsets), rows["label"].to_pylist(), strict=True
            ):
                state[:, indices[start:end]] = _apply_ftrl_update(
                    state[:, indices[start:end]], values[start:end], label, config
                )
        return pa.table(_nonzero_cells(state - initial_state), ["cell", "amount"])

    return sample.groupBy("shard").applyInArrow(train_shard, "cell long, amount double")


def _compute_ftrl_weights(state: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Return the weights that minimize the regularized cumulative loss. The L1 penalty sets many to exactly 0."""
    grad_sums, squared_sums = state
    denominator = (
        config.smoothing + np.sqrt(squared_sums)
    ) / config.learning_rate + config.l2
    return (
        -np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - config.l1, 0) / denominator
    )


def _apply_ftrl_update(
    state: np.ndarray, values: np.ndarray, label: int, config: TrainingConfig
) -> np.ndarray:
    """Return the updated FTRL state for the active features of one training example."""
    (grad_sums, squared_sums), weights = state, _compute_ftrl_weights(state, config)
    errors = np.exp(_log_softmax(values @ weights))
    errors[label] -= 1
    gradient = np.outer(values, errors)
    new_squared_sums = squared_sums + gradient**2
    return np.stack(
        [
            grad_sums
            + gradient
            - (np.sqrt(new_squared_sums) - np.sqrt(squared_sums))
            / config.learning_rate
            * weights,
            new_squared_sums,
        ]
    )


def _fit_temperature(sample: DataFrame, model: LanguageModel) -> float:
    """Find the temperature that minimizes log loss. Label smoothing prevents overconfidence on an error-free sample."""
    sample_size = sample.count()
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)
    label_smoothing = 1 / (sample_size + 2)

    def compute_losses(rows: pa.RecordBatch) -> list:
        log_probs = _log_softmax(
            broadcast_model.value.logits(rows["text"].to_pylist())
            / _TEMPERATURES[:, None, None]
        )
        label_log_probs = log_probs[
            :, np.arange(rows.num_rows), rows["label"].to_numpy()
        ]
        return _nonzero_cells(
            -(
                (1 - label_smoothing) * label_log_probs
                + label_smoothing * log_probs.mean(2)
            ).sum(1)
        )

    total_losses = _sum_sparse_cells(
        map_texts(sample, compute_losses, "cell long, amount double"),
        _TEMPERATURES.shape,
    )
    return float(_TEMPERATURES[total_losses.argmin()]) if sample_size else 1.0


def _predict(shared: Broadcast, rows: pa.RecordBatch) -> list:
    model = shared.value
    texts = rows["text"].to_pylist()
    if not model.languages:
        return [rows["doc_id"], [UNDETERMINED] * len(texts), np.zeros(len(texts))]
    probabilities = np.exp(_log_softmax(model.logits(texts) / model.temperature))
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    label_names = pa.array([*model.languages, UNDETERMINED])
    predicted_labels = np.where(
        has_letter, probabilities.argmax(1), len(model.languages)
    )
    return [
        rows["doc_id"],
        label_names.take(predicted_labels),
        probabilities.max(1) * has_letter,
    ]


def _count_ngrams(texts: list[str]) -> SparseFeatures:
    """Count the hashed character n-grams in each text, ignoring case and collapsing word separators to one space."""
    code_points = normalize_code_points("".join(f" {text} " for text in texts))
    padded_lengths = np.array([len(text) + 2 for text in texts])
    keep_mask = code_points != 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[np.cumsum(padded_lengths) - padded_lengths] = True
    text_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, padded_lengths
    )[keep_mask]
    code_points = code_points[keep_mask] + 1

    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _NGRAM_HASH_MULTIPLIER
        within_text = text_keys[: len(hashes)] == text_keys[offset:]
        keys.append((text_keys[offset:] | hashes >> (32 - _BUCKET_BITS))[within_text])
    sorted_keys = np.sort(np.concatenate(keys))
    runs = find_run_offsets(sorted_keys)
    distinct_keys = sorted_keys[runs[:-1]]
    return SparseFeatures(
        find_run_offsets(distinct_keys >> _BUCKET_BITS),
        distinct_keys % (1 << _BUCKET_BITS),
        np.diff(runs),
    )


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    doc_freq = np.zeros(1 << _BUCKET_BITS)
    for rows in text_slices(batches):
        np.add.at(doc_freq, _count_ngrams(rows["text"].to_pylist()).slots, 1.0)
    yield _nonzero_cells(doc_freq)


def _nonzero_cells(array: np.ndarray) -> list:
    indices = np.flatnonzero(array)
    return [indices, array.take(indices).astype(float)]


def _sum_sparse_cells(cells: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the tasks' ``_nonzero_cells`` output into a dense array. ``shape`` bounds the rows collected to the driver."""
    sums = cells.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    array = np.zeros(shape)
    array.put(sums["cell"].to_numpy(), sums["amount"].to_numpy())
    return array


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)
