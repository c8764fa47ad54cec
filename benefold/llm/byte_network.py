"""A small byte-level convolutional network for text classification, in NumPy.

The layers are a byte embedding, a 1D convolution, global max pooling and a logistic output that
gives a probability. Texts are processed in chunks to bound the memory used by activations. Chunks
overlap by the filter width so that no window is missed.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from benefold.llm.batches import lengths_to_offsets

EMBEDDING, WIDTH, FILTERS = 4, 8, 16
CHUNK = 256
_CHUNKS_AT_ONCE = 32
# Sentinel bytes that never occur in UTF-8. EDGE pads a text and ECHO marks repeated content.
EDGE, ECHO = 0xFF, 0xFE
ECHO_LENGTH, ECHO_REACH = 24, 32


def _mark_repeats(data: np.ndarray) -> np.ndarray:
    """Write `ECHO` at the start of each `ECHO_LENGTH`-byte window that repeats within `ECHO_REACH`.

    Filters are linear and cannot compare bytes, so they could not detect repetition on their own.
    """
    hashes = data.astype(np.uint32)
    for step, factor in ((1, 257), (2, 66_049), (4, 0x9E3779B1)):
        hashes = hashes[:-step] * np.uint32(factor) + hashes[step:]
    hashes = (hashes[:-16] * np.uint32(0x85EBCA77) + hashes[8:-8]) * np.uint32(
        0xC2B2AE3D
    ) + hashes[16:]
    is_repeat = np.zeros(len(data), bool)
    for distance in range(1, ECHO_REACH + 1):
        is_repeat[: len(hashes) - distance] |= hashes[:-distance] == hashes[distance:]
    return np.where(is_repeat & (data != EDGE), ECHO, data)


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks of all texts, one per row, and the row offset of each text.

    Padding isolates adjacent texts. It also gives every text an all-padding window, so padding the
    last chunk does not affect max pooling.
    """
    padding = bytes([EDGE]) * (ECHO_LENGTH + ECHO_REACH)
    counts = [(len(padding) + len(text) - 1) // CHUNK + 1 for text in texts]
    padded = [
        (padding + text).ljust(n * CHUNK, padding[:1]) for text, n in zip(texts, counts)
    ]
    data = _mark_repeats(np.frombuffer(b"".join([*padded, padding]), np.uint8))
    chunks = sliding_window_view(data, CHUNK + WIDTH - 1)[::CHUNK]
    return chunks[: sum(counts)], lengths_to_offsets(counts)


class Network(NamedTuple):
    """The network weights, or arrays of the same shapes such as their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> "Network":
        """Initialize a network with random filters and negative output weights.

        Positively weighted filters would learn features common to most texts, and then misclassify
        short texts, which have few features of any kind, as low quality.
        """
        weights = (
            rng.normal(0, 0.1, (256, EMBEDDING)),
            rng.normal(0, 0.1, (FILTERS, WIDTH * EMBEDDING)),
            np.full(FILTERS, -0.5),
            np.full(1, 3.0),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations of shape (chunk, filter, position) for each small batch of chunks."""
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE):
            embedded = self.embedding.take(
                chunks[start : start + _CHUNKS_AT_ONCE], axis=0
            )
            channels = np.ascontiguousarray(embedded.transpose(0, 2, 1))
            shifted = sliding_window_view(channels, CHUNK, axis=2).transpose(0, 2, 1, 3)
            yield self.filters @ shifted.reshape(
                len(channels), WIDTH * EMBEDDING, CHUNK
            )

    def _combine(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled.astype(np.float64) * self.output).sum(axis=1) + self.bias
        return (1 + np.tanh(logits / 2)) / 2

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, starts = _chunk_texts(texts)
        maxima = np.concatenate(
            [activations.max(axis=2) for activations in self._responses(chunks)]
        )
        return self._combine(np.maximum.reduceat(maxima, starts[:-1]))

    def _strongest_windows(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the byte window with the highest activation for each text and filter."""
        chunks, starts = _chunk_texts(texts)
        peaks = [
            (batch.max(axis=2), batch.argmax(axis=2))
            for batch in self._responses(chunks)
        ]
        maxima, positions = map(np.concatenate, zip(*peaks))
        best_chunks = np.array(
            [start + maxima[start:end].argmax(0) for start, end in pairwise(starts)]
        )
        window_starts = positions[best_chunks, np.arange(FILTERS)]
        return chunks[
            best_chunks[:, :, None], window_starts[:, :, None] + np.arange(WIDTH)
        ]

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> "Network":
        """Return the gradients of the mean cross-entropy loss.

        Max pooling backpropagates to only one window per text and filter.
        """
        windows = self._strongest_windows(texts)
        embedded = self.embedding[windows].reshape(len(texts), FILTERS, -1)
        pooled = (embedded * self.filters).sum(axis=2)
        grad_logits = (self._combine(pooled) - labels) / len(texts)
        grad_pooled = np.outer(grad_logits, self.output)
        grad_embedding = np.zeros(self.embedding.shape)
        grad_bytes = (grad_pooled[:, :, None] * self.filters).reshape(-1, EMBEDDING)
        np.add.at(grad_embedding, windows.ravel(), grad_bytes)
        grad_filters = np.einsum("tf,tfw->fw", grad_pooled, embedded)
        return Network(
            grad_embedding,
            grad_filters,
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )


def train(
    texts: Sequence[bytes],
    labels: Sequence[int],
    steps: int = 400,
    batch_size: int = 16,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> Network:
    """Train deterministically with Adam. With no texts, the network scores every input 0.5."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels)
    network = Network.initial(rng)
    if not texts:
        return Network(*map(np.zeros_like, network))
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=batch_size)
        gradients = network.gradients([texts[i] for i in batch], labels[batch])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
