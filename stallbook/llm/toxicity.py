"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Scaling each n-gram by its log-count ratio lets the regression rely on naive Bayes where training
data is sparse and correct it where data is plentiful (Wang and Manning, 2012). Features are
length-normalized n-gram frequencies, so long texts do not score higher just because of their size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc

from stallbook.llm.additive import sigmoid
from stallbook.llm.texts import (
    deterministic_sample,
    sample_labelled_documents,
    iter_rows,
    to_utf8_bytes,
    split_words,
)
from stallbook.session import ship_package, stored

GRAM_SIZES = (4, 5, 6, 7)

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARACTERS_AT_ONCE = 1 << 16
_COUNT_BLOCKS = 64
_EXAMPLES_PER_TASK = 2500
# Critical value of the G-test at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
# Smoothing term added to the text length when computing frequencies per 1,000 bytes.
_EXTRA_BYTES = 500
_RIDGE, _INTERCEPT_RIDGE = 3.0, 1e-3
_TOLERANCE, _MAX_NEWTON_STEPS = 1e-7, 1000


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, their log-count ratios and the regression coefficients."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the character n-gram hashes of a text's lowercased words, padded with single spaces.

    Hashes for long texts are yielded in multiple chunks.
    """
    normalized = (
        (b" %s " % b" ".join(split_words(text))).decode(errors="replace").lower()
    )
    for start in range(0, len(normalized), _CHARACTERS_AT_ONCE):
        chunk = normalized[start : start + _CHARACTERS_AT_ONCE + max(GRAM_SIZES)]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.uint64)
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        ngram_hashes = []
        for size in range(1, max(GRAM_SIZES) + 1):
            hashes = hashes[:-1]
            hashes += code_points[size - 1 :]
            hashes *= _HASH_MULTIPLIER
            if size in GRAM_SIZES:
                ngram_hashes.append(
                    hashes[:_CHARACTERS_AT_ONCE] >> np.uint64(64 - _HASH_BITS)
                )
        yield np.concatenate(ngram_hashes).view(np.int64)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_grams: int = 4000,
) -> ToxicityModel:
    """Train on at most `max_examples` documents labelled 0 or 1 in `labels` (doc_id, label).

    Executors count all n-grams by label. The `max_grams` most significant n-grams are selected, and
    only their frequencies are collected to the driver. Class weights are balanced, so both labels
    have the same total weight.

    Null labels are ignored. With no examples, every score is 0.5; with only one class, every score
    falls on that class's side of 0.5.
    """
    ship_package(documents.sparkSession)
    sample = stored(
        sample_labelled_documents(documents, labels, max_examples), "toxicity-examples"
    )
    counts_by_label = dict(sample.groupBy("label").count().collect())
    class_counts = np.array([counts_by_label.get(0, 0), counts_by_label.get(1, 0)])
    if not class_counts.all():
        prior = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
        return ToxicityModel(np.empty(0, int), np.empty(0), np.empty(0), prior)

    top_ngrams = (
        sample.repartition(int(class_counts.sum()) // _EXAMPLES_PER_TASK + 1)
        .mapInArrow(_count_document_frequencies, "block int, counts binary")
        .groupBy("block")
        .applyInArrow(
            lambda block: _compute_log_count_ratios(block, class_counts),
            "gram long, ratio double, evidence double",
        )
        .orderBy(desc("evidence"), "gram")
        .limit(max_grams)
        .toArrow()
    )
    grams = top_ngrams["gram"].to_numpy()
    ratios = top_ngrams["ratio"].to_numpy()

    @arrow_udf("features array<int>, densities array<float>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        fields = {"features": pa.list_(pa.int32()), "densities": pa.list_(pa.float32())}
        return pa.array(_ngram_frequencies(texts, grams), pa.struct(fields))

    featurized = sample.select(
        "doc_id", "label", extract_features_udf("text").alias("found")
    )
    examples = deterministic_sample(
        featurized.select("doc_id", "label", "found.*"), max_examples
    ).toArrow()
    features, frequencies = (
        examples[name].combine_chunks() for name in ("features", "densities")
    )
    columns = features.flatten().to_numpy()
    scaled = frequencies.flatten().to_numpy() * ratios[columns]
    rows = features.value_parent_indices().to_numpy()
    weights = _fit_logistic_regression(
        rows, columns, scaled, examples["label"].to_numpy(), len(grams)
    )
    return ToxicityModel(grams, ratios, weights[:-1], float(weights[-1]))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add a document-level toxicity score from 0 to 1 as `column`, replacing it if it exists.

    Null and empty texts get the model's base score. Duplicate rows get the same score, other
    columns pass through, and no shuffle is needed.
    """
    ship_package(documents.sparkSession)
    coefficients = model.weights * model.ratios

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        sums = [
            coefficients[features] @ values
            for features, values in _ngram_frequencies(texts, model.grams)
        ]
        return pa.array(sigmoid(model.intercept + np.array(sums)))

    return documents.withColumn(column, score_udf(to_utf8_bytes()))


def _ngram_frequencies(
    texts: pa.Array, grams: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the `grams` present in each text and their log-scaled frequencies."""
    feature_lookup = np.zeros(1 << _HASH_BITS, np.min_scalar_type(len(grams)))
    feature_lookup[grams] = np.arange(1, len(grams) + 1)
    for text in (text.as_py() for text in texts):
        id_chunks = (feature_lookup[hashes] for hashes in hash_ngrams(text))
        counts = sum(
            np.bincount(ids[ids > 0] - 1, minlength=len(grams)) for ids in id_chunks
        )
        features = np.flatnonzero(counts)
        frequencies = counts[features] * 1000 / (len(text) + _EXTRA_BYTES)
        yield features.astype(np.int32), np.log1p(frequencies, dtype=np.float32)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram document frequencies by label, in blocks of n-grams."""
    counts = np.zeros((1 << _HASH_BITS, 2), np.int32)
    for text, label in iter_rows(batches, "text", "label"):
        # NumPy increments a repeated index only once, so each n-gram counts once per document.
        counts[reduce(np.union1d, hash_ngrams(text)), label] += 1
    for block_id, block in enumerate(np.split(counts, _COUNT_BLOCKS)):
        yield pa.record_batch(
            {"block": pa.array([block_id], pa.int32()), "counts": [block.tobytes()]}
        )


def _compute_log_count_ratios(block: pa.Table, class_counts: np.ndarray) -> pa.Table:
    """Return smoothed log-count ratios for the n-grams in a block that pass the G-test."""
    counts = sum(
        np.frombuffer(part.as_py(), np.int32) for part in block["counts"]
    ).reshape(-1, 2)
    expected = (
        np.maximum(counts.sum(1, keepdims=True), 1) * class_counts / class_counts.sum()
    )
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(1)
    selected = np.flatnonzero(
        (g_statistic >= _SIGNIFICANCE_THRESHOLD) & (counts.sum(1) > 1)
    )
    log_p_clean, log_p_toxic = np.log((counts[selected] + 1) / (class_counts + 2)).T
    offset = block["block"][0].as_py() * len(counts)
    return pa.table(
        {
            "gram": offset + selected,
            "ratio": log_p_toxic - log_p_clean,
            "evidence": g_statistic[selected],
        }
    )


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    width: int,
) -> np.ndarray:
    """Fit ridge logistic regression on a sparse matrix by Newton's method; intercept is last."""
    sample_weights = len(labels) / (2 * np.bincount(labels, minlength=2)[labels])
    l2_penalty = np.append(np.full(width, _RIDGE), _INTERCEPT_RIDGE)

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]

    def rmatvec(per_row: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * per_row[rows], width), per_row.sum()
        )

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * matvec(weights))
        return sample_weights @ log_loss + l2_penalty @ weights**2 / 2

    def hessian_matvec(curvature: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return rmatvec(curvature * matvec(direction)) + l2_penalty * direction

    weights = np.zeros(width + 1)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(matvec(weights))
        current_loss = compute_loss(weights)
        gradient = rmatvec(sample_weights * (probs - labels)) + l2_penalty * weights
        step = _solve_conjugate_gradient(
            partial(hessian_matvec, sample_weights * probs * (1 - probs)), gradient
        )
        if gradient @ step <= _TOLERANCE * len(labels):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise ArithmeticError("The toxicity regression did not converge")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` by conjugate gradient, to a relative residual norm of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > rhs @ rhs / 100:
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + direction * (residual @ residual) / residual_norm_sq
    return solution
