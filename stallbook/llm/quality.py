"""Score how closely a text resembles prose, using an additive model over surface statistics.

The features need no word lists, so one model covers all languages with space-delimited words.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from stallbook.llm.additive import AdditiveModel, fit_additive
from stallbook.llm.texts import (
    deterministic_sample,
    sample_labelled_documents,
    to_utf8_bytes,
)
from stallbook.session import ship_package

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "punctuation_share": _PROSE_PUNCTUATION.encode(),
    "symbol_share": "".join(set(string.punctuation) - set(_PROSE_PUNCTUATION)).encode(),
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[b in members for b in range(256)] for members in _BYTE_CLASSES.values()], int
)


def text_statistics(text: bytes) -> dict[str, float]:
    """Compute features over the full text, keyed by feature name."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    word_lengths = np.fromiter(map(len, words), int, len(words))
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return {
        **dict(zip(_BYTE_CLASSES, class_counts / (len(text) or 1))),
        "log_words": math.log1p(len(words)),
        "mean_word_bytes": word_lengths.sum() / n_words,
        "short_word_share": np.count_nonzero((word_lengths > 1) & (word_lengths < 4))
        / n_words,
        "repeated_word_share": (len(words) - len(word_counts)) / n_words,
        "top_word_share": (max(word_counts.values(), default=1) - 1) / n_words,
        "stutter_share": sum(map(eq, words, words[1:])) / n_words,
        "log_words_per_line": math.log1p(len(words) / n_lines),
        "repeated_line_share": (len(lines) - len(set(lines))) / n_lines,
        "finished_line_share": sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    }


FEATURES = tuple(text_statistics(b""))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    cycles: int = 100,
    pairs: int = 8,
) -> AdditiveModel:
    """Fit a model on up to `max_examples` documents labelled 1 or 0 in `labels` (doc_id, label).

    Features are extracted on the executors, so no text is collected to the driver. Null labels are
    ignored and duplicate rows count once. With no examples every score is 0.5; with only one class,
    every score falls on that class's side of 0.5.
    """
    ship_package(documents.sparkSession)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    sample = sample_labelled_documents(documents, labels, max_examples)
    with_features = sample.select(
        "doc_id", "label", extract_features("text").alias("values")
    )
    examples = deterministic_sample(with_features, max_examples).toArrow()
    features = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive(features, examples["label"].to_numpy(), cycles, pairs)


def score_quality(
    documents: DataFrame, model: AdditiveModel, column: str = "score"
) -> DataFrame:
    """Add or replace `column` with the probability that each full text is high quality.

    A null text is scored as an empty one, and duplicate rows get the same score. Other columns pass
    through, and no shuffle is needed.
    """
    ship_package(documents.sparkSession)

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return documents.withColumn(column, predict_proba(to_utf8_bytes()))


def filter_by_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    scored = score_quality(
        documents.select(struct("*").alias("document"), "text"), model
    )
    return scored.filter(col("score") >= threshold).select("document.*")


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    rows = [list(text_statistics(text.as_py()).values()) for text in texts]
    return np.array(rows, float).reshape(-1, len(FEATURES))
