"""A small convolutional network over the UTF-8 bytes of a text.

Each text is split into overlapping chunks. A convolution, max pooling and a hidden layer produce
one logit per chunk. The text's probability is the sigmoid of the mean logit, so all chunks are
weighted equally regardless of text length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from secondcart.llm.batches import flatten_text_bytes, lengths_to_offsets, concat_ranges

FILTER_BYTES = 5
N_FILTERS = 16
N_HIDDEN = 32

# Chunks overlap by the filter width minus one, so every five-byte window falls within a chunk.
STRIDE = 192
CHUNK_BYTES = STRIDE + FILTER_BYTES - 1

# Pads texts that are shorter than a chunk. This byte never occurs in UTF-8.
PADDING = 0xFF

# Sized so that a batch's feature maps fit in the CPU cache.
CHUNKS_PER_BATCH = 16

# Training hyperparameters: texts per step, chunks sampled per text, and AdamW settings.
STEP_TEXTS, STEP_CHUNKS = 48, 3
LEARNING_RATE, WEIGHT_DECAY = 0.02, 0.02
MOMENTUM, SMOOTHING = 0.9, 0.99


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and the number of chunks per text.

    The last chunk is shifted back to align with the end of its text. An empty text produces one
    chunk of padding.
    """
    data, bounds = flatten_text_bytes(texts)
    last_starts = np.maximum(np.diff(bounds) - CHUNK_BYTES, 0)
    counts = 1 - (-last_starts // STRIDE)
    starts = np.minimum(
        STRIDE * concat_ranges(0, counts), np.repeat(last_starts, counts)
    )
    padded = np.pad(data, (0, CHUNK_BYTES))
    windows = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)
    chunks = windows[np.repeat(bounds[:-1], counts) + starts]
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(np.diff(bounds), counts)[:, None]] = (
        PADDING
    )
    return chunks, counts


class ByteNetwork(NamedTuple):
    """Network weights. ``filters`` is indexed by (offset in filter, byte value, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, base_rate: float, seed: int) -> ByteNetwork:
        """Initialise a network with random filters that predicts ``base_rate`` for every text."""
        normal = np.random.default_rng(seed).normal
        base_rate = np.clip(base_rate, 1e-6, 1 - 1e-6)
        return cls(
            normal(-0.05, 0.05, (FILTER_BYTES, 256, N_FILTERS)).astype(np.float32),
            normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(N_HIDDEN),
            np.log([base_rate / (1 - base_rate)]),
        )

    @classmethod
    def fit(
        cls,
        chunks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        seed: int,
    ) -> ByteNetwork:
        """Minimise log loss with AdamW, sampling a few chunks per text in each mini-batch."""
        network = cls.untrained(labels.mean(), seed)
        rng = np.random.default_rng(seed)
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        chunk_offsets = lengths_to_offsets(counts)
        for step in range(1, n_steps + 1):
            text_idx = rng.integers(len(labels), size=STEP_TEXTS)
            chunk_text_idx = np.repeat(text_idx, STEP_CHUNKS)
            batch = chunks[
                chunk_offsets[chunk_text_idx] + rng.integers(counts[chunk_text_idx])
            ]
            lr = LEARNING_RATE * min(1, 2 * (1 - step / (n_steps + 1)))
            gradients = network.gradients(batch, labels[text_idx])
            for weights, gradient, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                m += (1 - MOMENTUM) * (gradient - m)
                v += (1 - SMOOTHING) * (gradient**2 - v)
                scale = np.sqrt(v / (1 - SMOOTHING**step)) + 1e-8
                weights -= lr * (
                    m / (1 - MOMENTUM**step) / scale + WEIGHT_DECAY * weights
                )
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = split_into_chunks(texts)
        batches = np.split(
            chunks, range(CHUNKS_PER_BATCH, len(chunks), CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        logits = self._activations(pooled) @ self.output + self.output_bias
        return _sigmoid(
            np.add.reduceat(logits, lengths_to_offsets(counts)[:-1]) / counts
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean log loss. All texts must have the same number of chunks."""
        feature_maps = self._responses(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations = self._activations(pooled)
        logits = (activations @ self.output + self.output_bias).reshape(len(labels), -1)
        errors = _sigmoid(logits.mean(axis=1)) - labels

        d_output = np.repeat(errors, logits.shape[1]) / len(chunks)
        d_hidden = np.outer(d_output, self.output) * (1 - activations**2)
        d_pooled = d_hidden @ self.hidden.T
        d_filters = np.zeros(self.filters.shape)
        for offset, offset_grad in enumerate(d_filters):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(offset_grad, (input_bytes, np.arange(N_FILTERS)), d_pooled)
        d_dense = [
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_output @ activations,
            d_output.sum(),
        ]
        return [d_filters, *d_dense]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute feature maps indexed by (position, chunk, filter).

        A convolution over one-hot encoded bytes reduces to a sum of table lookups.
        """
        by_position = np.ascontiguousarray(chunks.T, np.intp)
        feature_maps = self.filters[0].take(by_position[:STRIDE], axis=0)
        for offset in range(1, FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                by_position[offset : offset + STRIDE], axis=0
            )
        return feature_maps

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
