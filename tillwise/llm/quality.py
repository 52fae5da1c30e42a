"""A quality classifier: a factorisation machine over words, structure and metadata.

Every feature has a weight and a short vector of latent factors, and each pair of features adds the
dot product of their factors (Rendle, "Factorization Machines", 2010). The sum over all pairs is
half the difference between a squared sum and a sum of squares, so scoring is linear in text length.

The features are the hashed words, binned statistics of length, repetition and character classes,
and the hashed values of any metadata columns. Scoring needs no shuffle.

A null text is treated as empty, with statistics but no words, and a null metadata value is its own
category. Long texts are not truncated. Each row is scored independently, so duplicate rows get
equal scores. A model trained on empty input scores every row 0.5.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    Words,
    blockwise_udf,
    to_ragged_bytes,
    list_array,
    offsets_of,
    row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    split_words,
    struct_array,
    to_ragged_values,
)
from tillwise.llm.frames import deterministic_sample
from tillwise.storage import materialize

MAX_EXAMPLES = 10_000
NUM_FACTORS = 8
TRAINING_STEPS = 300

_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
_NUM_BINS = 12

# Bytes are counted by these classes, plus one for other ASCII and one for non-ASCII bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (index for index, chars in enumerate(_BYTE_CLASSES) if chr(value) in chars),
            6 + (value > 127),
        )
        for value in range(256)
    ],
    np.uint8,
)
_NUM_BYTE_CLASSES = int(_CLASS_OF_BYTE.max()) + 1

# Feature index layout: words first, then metadata, then the binned statistics.
_WORD_BUCKETS = 1 << 15
_METADATA_BUCKETS = 1 << 10
_STATISTICS = _NUM_BYTE_CLASSES + 5
_NUM_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _STATISTICS * _NUM_BINS


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature vectors as ragged arrays of feature indices and values (CSR layout)."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        positions = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            self.features[positions], self.values[positions], offsets_of(sizes)
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a bias and one ``parameters`` row per feature: its weight, then its factors."""

    bias: float
    parameters: np.ndarray

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's probability, each feature's terms, and the term sums per row."""
        terms = self.parameters[rows.features] * rows.values[:, None]
        sums = row_sums(terms, rows.offsets)
        sum_of_squares = row_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
        )
        logits = (
            self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_examples: int = MAX_EXAMPLES,
    num_factors: int = NUM_FACTORS,
    steps: int = TRAINING_STEPS,
) -> FactorisationMachine:
    """Train on at most ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Examples are sampled by a hash of the label row, and their features are computed in Spark.
    Labels that are null or have no matching document are ignored, and duplicate rows count once.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = F.broadcast(deterministic_sample(matched_labels, max_examples))
    inputs = docs.select("doc_id", "text", _metadata_hashes(metadata).alias("metadata"))

    def featurise(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        rows = _extract_features(texts, metadata_hashes)
        return struct_array(
            features=list_array(rows.features, rows.offsets),
            values=list_array(rows.values, rows.offsets),
        )

    features_udf = blockwise_udf(featurise, "features array<int>, values array<float>")
    examples = inputs.join(sampled_labels, "doc_id").withColumn(
        "row", features_udf("text", "metadata")
    )
    deduplicated = examples.groupBy("doc_id", "quality").agg(F.min("row").alias("row"))
    collected = materialize(deduplicated).toArrow()
    table = collected.sort_by(
        [("doc_id", "ascending"), ("quality", "ascending")]
    ).flatten()
    (features, offsets), (values, _) = (
        to_ragged_values(table[name].combine_chunks())
        for name in ("row.features", "row.values")
    )
    rows = SparseRows(features, values, offsets)
    return fit_factorisation_machine(
        rows, table["quality"].to_numpy(), num_factors, steps
    )


def quality_score(
    text: Column | str,
    model: FactorisationMachine,
    metadata: Sequence[Column | str] = (),
) -> Column:
    """Return the probability that a text has quality 1. Pass the ``metadata`` used in training."""

    def score_quality(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        return pa.array(model.forward(_extract_features(texts, metadata_hashes))[0])

    return blockwise_udf(score_quality, "double")(text, _metadata_hashes(metadata))


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    num_factors: int = NUM_FACTORS,
    steps: int = TRAINING_STEPS,
) -> FactorisationMachine:
    """Minimise the L2-regularised logistic loss with mini-batch AdaGrad, using a fixed seed."""
    parameters = np.zeros((_NUM_FEATURES, 1 + num_factors))
    model = FactorisationMachine(
        np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)), parameters
    )
    if not len(labels):
        return model
    rng = np.random.default_rng(0)
    seen_features = np.flatnonzero(np.bincount(rows.features))
    parameters[seen_features, 1:] = rng.normal(
        0, 0.05, (len(seen_features), num_factors)
    )
    squared_gradient_sums = np.full_like(parameters, 0.1)
    l2_penalty = _BATCH_ROWS / max(len(labels), _BATCH_ROWS)
    for batch_indices in rng.integers(len(labels), size=(steps, _BATCH_ROWS)):
        batch = rows.take(batch_indices)
        probabilities, terms, sums = model.forward(batch)
        term_rows = row_indices(batch.offsets)
        term_gradients = sums[term_rows] - terms
        term_gradients[:, 0] = 1
        term_gradients *= (
            (probabilities - labels[batch_indices])[term_rows] * batch.values
        )[:, None]

        order = np.argsort(batch.features)
        run_starts = np.flatnonzero(run_start_mask(batch.features[order]))
        active_features = batch.features[order[run_starts]]
        gradient = (
            np.add.reduceat(term_gradients[order], run_starts)
            + l2_penalty * parameters[active_features]
        )
        squared_gradient_sums[active_features] += gradient**2
        parameters[active_features] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[active_features])
        )
    return model


def _metadata_hashes(metadata: Sequence[Column | str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(position), column) for position, column in enumerate(metadata)
    )
    return F.array(*hashes).cast("array<long>")


def _extract_features(texts: pa.Array, metadata_hashes: pa.Array) -> SparseRows:
    """Build sparse feature vectors. Word features have unit L2 norm; all others are 0 or 0.5."""
    words = split_words(texts)
    buckets = (words.hashes() % _WORD_BUCKETS).view(np.int64)
    flat_indices, counts = np.unique(
        row_indices(words.offsets) * _NUM_FEATURES + buckets, return_counts=True
    )
    term_freqs = counts / np.diff(words.offsets)[flat_indices // _NUM_FEATURES]

    bins = (
        _compute_text_statistics(
            texts, words, flat_indices // _NUM_FEATURES, term_freqs
        )
        * _NUM_BINS
    ).astype(np.int64)
    statistic_features = (
        np.minimum(bins, _NUM_BINS - 1)
        + np.arange(_STATISTICS) * _NUM_BINS
        + _METADATA_BUCKETS
    )
    metadata_features = (
        to_ragged_values(metadata_hashes)[0].reshape(len(texts), -1) % _METADATA_BUCKETS
    )
    row_starts = np.arange(len(texts) + 1) * _NUM_FEATURES
    non_word_indices = (
        np.hstack([metadata_features, statistic_features])
        + _WORD_BUCKETS
        + row_starts[:-1, None]
    )

    positions = np.searchsorted(flat_indices, non_word_indices.ravel())
    flat_indices = np.insert(flat_indices, positions, non_word_indices.ravel())
    values = np.insert(term_freqs**0.5, positions, 0.5)
    offsets = np.searchsorted(flat_indices, row_starts)
    return SparseRows(
        (flat_indices % _NUM_FEATURES).astype(np.int32),
        values.astype(np.float32),
        offsets,
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, rows: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Return each text's byte-class, length and repetition statistics, scaled to roughly [0, 1]."""
    data, byte_offsets = to_ragged_bytes(texts)
    word_counts = np.maximum(np.diff(words.offsets), 1)
    byte_counts = np.maximum(np.diff(byte_offsets), 1)
    flat_indices = row_indices(byte_offsets) * _NUM_BYTE_CLASSES + _CLASS_OF_BYTE.take(
        data
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * _NUM_BYTE_CLASSES
    ).reshape(-1, _NUM_BYTE_CLASSES)
    repeats_previous_word = ~run_start_mask(words.ids) & ~run_start_mask(
        row_indices(words.offsets)
    )
    return np.column_stack(
        [
            np.sqrt(class_counts / byte_counts[:, None]),
            np.log2(word_counts) / 16,
            row_sums(words.ends - words.starts, words.offsets) / word_counts / 16,
            np.bincount(rows, minlength=len(texts)) / word_counts,
            np.sqrt(np.bincount(rows, term_freqs**2, len(texts))),
            np.sqrt(row_sums(repeats_previous_word, words.offsets) / word_counts),
        ]
    )
