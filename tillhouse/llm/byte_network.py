"""A small byte-level convolutional network implemented in NumPy.

Each chunk of bytes passes through an embedding, a 1D convolution and global max pooling. A hidden layer maps the
pooled features to the chunk's logit. A document's probability comes from the mean logit of its chunks, so that it
is not biased by document length.
"""

from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from tillhouse.llm.boosting import sigmoid
from tillhouse.llm.texts import TextBatch

CHUNK_BYTES = 128
_FILTER_BYTES = 5
_EMBEDDING = 8
_FILTERS = 32
_HIDDEN = 24
# Chunks overlap enough that every filter window lies entirely within one chunk.
_STRIDE = CHUNK_BYTES - _FILTER_BYTES + 1
# Pads texts shorter than a chunk. This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
# Sized so that a batch's intermediate arrays fit in the CPU cache.
_CHUNKS_PER_BATCH = 48

_BATCH_DOCS, _BATCH_CHUNKS = 32, 3
_RATE = 0.01
_WEIGHT_DECAY = 0.01
_MOMENTUM = 0.9
_VARIANCE_MOMENTUM = 0.99


def split_into_chunks(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks that fully cover each text, one per row, and each text's offset into those rows."""
    lengths = np.diff(texts.offsets)
    max_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    offsets = lengths_to_offsets(1 - (-max_starts // _STRIDE))
    text_idx = offsets_to_parent_indices(offsets)
    starts = texts.offsets[text_idx] + np.minimum(
        concat_ranges(0, np.diff(offsets)) * _STRIDE, max_starts[text_idx]
    )
    padded = np.concatenate([texts.data, np.zeros(CHUNK_BYTES, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PAD_BYTE
    return chunks, offsets


class ByteNetwork(NamedTuple):
    """The network's parameters, ordered from input to output."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialize random weights, with a zeroed output layer so that every text scores 0.5."""

        def init_layer(fan_in: int, fan_out: int) -> list[np.ndarray]:
            return [rng.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)]

        embedding = rng.normal(0, 0.3, (256, _EMBEDDING))
        params = [
            embedding,
            *init_layer(_FILTER_BYTES * _EMBEDDING, _FILTERS),
            *init_layer(_FILTERS, _HIDDEN),
        ]
        return cls(
            *(
                param.astype(np.float32)
                for param in [*params, np.zeros(_HIDDEN), np.zeros(1)]
            )
        )

    @classmethod
    def fit(
        cls,
        chunks: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> Self:
        """Minimize the logistic loss with AdamW. Each step samples a mini-batch of documents and chunks from each."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        means, variances = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        for step in range(1, steps + 1 if len(labels) else 0):
            doc_idx = rng.integers(len(labels), size=_BATCH_DOCS)
            chunk_idx = rng.integers(
                offsets[doc_idx, None],
                offsets[doc_idx + 1, None],
                (_BATCH_DOCS, _BATCH_CHUNKS),
            )
            learning_rate = _RATE * min(1, 2 * (1 - step / steps))
            gradients = network.gradients(chunks[chunk_idx], labels[doc_idx])
            for param, gradient, mean, variance in zip(
                network, gradients, means, variances, strict=True
            ):
                mean += (1 - _MOMENTUM) * (gradient - mean)
                variance += (1 - _VARIANCE_MOMENTUM) * (gradient**2 - variance)
                grad_rms = np.sqrt(variance / (1 - _VARIANCE_MOMENTUM**step)) + 1e-6
                param -= learning_rate * (
                    mean / (1 - _MOMENTUM**step) / grad_rms + _WEIGHT_DECAY * param
                )
        return network

    def probabilities(self, chunks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each document, using all of its chunks."""
        logits = np.empty(len(chunks))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            _, activations = self._convolve(chunks[batch])
            logits[batch] = self._head(activations)[-1]
        return sigmoid(segment_sums(logits, offsets) / np.diff(offsets))

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the gradient of the mean loss. ``chunks`` has shape (documents, chunks per document, bytes)."""
        flat_chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows, activations = self._convolve(flat_chunks)
        pooled, hidden, logits = self._head(activations)
        errors = sigmoid(logits.reshape(len(labels), -1).mean(1)) - labels
        grad_logits = np.repeat(errors / len(flat_chunks), chunks.shape[1]).astype(
            logits.dtype
        )
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T

        # Max pooling propagates the gradient only to the window with each filter's highest activation.
        chunk_idx = np.arange(len(flat_chunks))[:, None]
        max_positions = activations.argmax(0)
        grad_filters = np.einsum(
            "cfw,cf->wf", windows[max_positions, chunk_idx], grad_pooled
        )
        byte_ids = flat_chunks[
            chunk_idx[..., None], max_positions[..., None] + np.arange(_FILTER_BYTES)
        ].ravel()
        grad_inputs = (grad_pooled[..., None] * self.filters.T).reshape(
            len(byte_ids), -1
        )
        grad_embedding = np.column_stack(
            [
                np.bincount(byte_ids, column, len(self.embedding))
                for column in grad_inputs.T
            ]
        )
        grad_head = (
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )
        return type(self)(grad_embedding, grad_filters, grad_pooled.sum(0), *grad_head)

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and the filter activations, both indexed by position and then chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded, len(self.filters), axis=1
        )[:, ::_EMBEDDING]
        windows = np.ascontiguousarray(windows.transpose(1, 0, 2))
        return windows, (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            _STRIDE, len(chunks), -1
        )

    def _head(
        self, activations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pooled = activations.max(0) + self.filter_bias
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return pooled, hidden, hidden @ self.output + self.output_bias
