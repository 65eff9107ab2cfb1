"""Document quality classifier based on a small byte-level convolutional network.

Each document is split into overlapping chunks. A chunk's bytes are embedded, convolved and max-pooled, and a hidden
layer turns the pooled features into a logit. The document's logit is the mean over its chunks. Pooling per chunk
lets the model detect repetitive text as well as unexpected symbols, and prevents a single outlier line from
dominating the score of a long document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.labelled import sample_labelled_documents
from shelfwatch.llm.ragged import RaggedArray, spans
from shelfwatch.llm.workers import clean_text, map_blocks, map_texts
from shelfwatch.sources.staging import stage

CHUNK_BYTES, CHUNK_STRIDE = 64, 56
EMBEDDING_SIZE = 8
FILTER_WIDTH = 4
FILTERS = 48
HIDDEN_UNITS = 32

_PADDING_BYTE = 0xFF  # Never occurs in valid UTF-8.
_CHUNK_BATCH_SIZE = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses at most ``max_rows`` labelled documents. Each step uses ``batch_rows`` examples, each made of
    ``batch_chunks`` newly sampled chunks from random offsets in one document.
    """

    max_rows: int = 8192
    steps: int = 1000
    batch_rows: int = 48
    batch_chunks: int = 4
    learning_rate: float = 0.01
    seed: int = 0


def _extract_chunks(
    texts: RaggedArray, row_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return chunks as a byte matrix. Start offsets are clamped so only texts shorter than a chunk are padded."""
    max_starts = np.maximum(texts.lengths - CHUNK_BYTES, 0)
    return texts.windows(
        row_indices,
        np.minimum(starts, max_starts[row_indices]),
        CHUNK_BYTES,
        _PADDING_BYTE,
    )


def split_into_chunks(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks and return (row indices, chunks). An empty text yields one padded chunk."""
    chunk_counts = 1 + -(-np.maximum(texts.lengths - CHUNK_BYTES, 0) // CHUNK_STRIDE)
    row_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    return row_indices, _extract_chunks(
        texts, row_indices, spans(0, chunk_counts) * CHUNK_STRIDE
    )


def _sample_chunks(texts: pa.Array, seeds: pa.Array, count: int) -> pa.Array:
    """Sample ``count`` chunks per text at uniformly random offsets and return their concatenated bytes."""
    text_bytes = RaggedArray.from_strings(texts)
    seeds_and_bounds = zip(
        seeds.to_numpy().view(np.uint64),
        np.maximum(text_bytes.lengths - CHUNK_BYTES, 0) + 1,
    )
    starts = np.array(
        [
            np.random.default_rng(seed).integers(bound, size=count)
            for seed, bound in seeds_and_bounds
        ]
    )
    chunks = _extract_chunks(
        text_bytes, np.repeat(np.arange(len(texts)), count), starts.ravel()
    )
    return (
        RaggedArray.of(chunks.ravel(), [count * CHUNK_BYTES] * len(texts))
        .to_binary()
        .cast(pa.binary())
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class ByteNetwork(NamedTuple):
    """Weights of the byte-level CNN, about 20 KB regardless of corpus size."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, prior: float, rng: np.random.Generator) -> ByteNetwork:
        """Initialize random weights with an output layer that predicts ``prior`` for every input."""
        weights = (
            rng.normal(0, 1, (256, EMBEDDING_SIZE)),
            rng.normal(
                0,
                (FILTER_WIDTH * EMBEDDING_SIZE) ** -0.5,
                (FILTER_WIDTH, EMBEDDING_SIZE, FILTERS),
            ),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.array([np.log(prior / (1 - prior))]),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (positions, chunks, filters)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded, FILTER_WIDTH * EMBEDDING_SIZE, axis=1
        )
        return windows[:, ::EMBEDDING_SIZE].swapaxes(0, 1) @ self.filters.reshape(
            -1, FILTERS
        )

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def ratings(self, chunks: np.ndarray) -> np.ndarray:
        """Return the logit of each chunk."""
        return (
            self._activations(self._responses(chunks).max(axis=0)) @ self.output
            + self.output_bias
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each full text. Empty texts score 0."""
        text_bytes = RaggedArray.from_strings(texts)
        row_indices, chunks = split_into_chunks(text_bytes)
        # Use a fixed batch shape so floating-point rounding does not depend on the other texts in the input.
        batches = np.resize(
            chunks,
            (-(-len(chunks) // _CHUNK_BATCH_SIZE), _CHUNK_BATCH_SIZE, CHUNK_BYTES),
        )
        logits = np.ravel([self.ratings(batch) for batch in batches])[: len(chunks)]
        return pa.array(
            _sigmoid(np.bincount(row_indices, logits) / np.bincount(row_indices))
            * (text_bytes.lengths > 0)
        )

    def gradient(self, examples: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean log loss. ``examples`` has shape (documents, chunks, bytes)."""
        chunks = examples.reshape(-1, CHUNK_BYTES)
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(examples.shape[:2]).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(_sigmoid(logits) - labels, examples.shape[1]) / len(
            chunks
        )
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling only backpropagates to each filter's argmax window. Accumulate by (tap, byte value, filter).
        argmax = (
            (feature_maps == pooled)
            * np.arange(len(feature_maps), dtype=np.uint8)[:, None, None]
        ).max(axis=0)
        grad_bytes = np.empty((FILTER_WIDTH, 256, FILTERS), self.filters.dtype)
        for tap in range(FILTER_WIDTH):
            bins = np.take_along_axis(chunks, argmax + tap, axis=1).astype(
                np.intp
            ) * FILTERS + np.arange(FILTERS)
            grad_bytes[tap] = np.bincount(
                bins.ravel(), grad_pooled.ravel(), 256 * FILTERS
            ).reshape(256, FILTERS)
        return ByteNetwork(
            embedding=(grad_bytes @ self.filters.swapaxes(1, 2)).sum(axis=0),
            filters=self.embedding.T @ grad_bytes,
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )


def _train(
    examples: np.ndarray, labels: np.ndarray, prior: float, config: TrainingConfig
) -> ByteNetwork:
    """Train with Adam, sampling examples without replacement and decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    model = ByteNetwork.initial(prior, rng)
    if len(np.unique(labels)) < 2:
        return model
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in model] for _ in range(2)
    )
    batches = rng.choice(len(labels), (config.steps, config.batch_rows), replace=False)
    for step, batch_indices in enumerate(batches, 1):
        gradients = model.gradient(examples[batch_indices], labels[batch_indices])
        step_size = (
            config.learning_rate
            * (1 - step / config.steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def fit_quality(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train on a bounded sample of the documents that ``labels`` (doc_id, label) marks as good (1) or bad (0).

    If either class is missing, the model predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = stage(
        sample_labelled_documents(documents, labels, config.max_rows, config.seed)
    )
    examples_per_doc = -(-config.steps * config.batch_rows // max(sample.count(), 1))
    sample_fn = partial(_sample_chunks, count=examples_per_doc * config.batch_chunks)
    seed = F.xxhash64("doc_id", F.lit(config.seed))
    chunks = map_blocks(
        sample.sparkSession, sample_fn, "binary", clean_text("text"), seed
    )
    table = (
        sample.select("doc_id", "label", chunks.alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    examples = RaggedArray.from_strings(table["chunks"].combine_chunks()).values
    labels = table["label"].to_numpy().astype(np.float32)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    return _train(
        examples.reshape(-1, config.batch_chunks, CHUNK_BYTES),
        labels.repeat(examples_per_doc),
        prior,
        config,
    )


def _probability_column(documents: DataFrame, model: ByteNetwork) -> Column:
    return map_texts(documents.sparkSession, model.probabilities, "text", "double")


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return (doc_id, score), the probability that each document is high quality based on its full ``text``.

    Produces one output row per input row, including duplicates and rows with a null id, so empty input gives empty
    output. Null or empty text scores 0. Other columns are ignored, and no shuffle is required.
    """
    return documents.select(
        "doc_id", _probability_column(documents, model).alias("score")
    )


def filter_by_quality(
    documents: DataFrame, model: ByteNetwork, min_score: float
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    return documents.filter(_probability_column(documents, model) >= min_score)
