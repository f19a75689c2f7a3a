"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Every filter is convolved over a chunk and max-pooled.
A hidden layer is applied to each chunk's features, and its activations are mean- and max-pooled
across chunks to produce one probability per text.
"""

from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase
from typing import NamedTuple

import numpy as np

from larder.llm.support.descent import Adam, sigmoid
from larder.llm.support.words import counts_to_offsets, offsets_to_segment_ids

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
# Texts shorter than a chunk are padded with a byte that never occurs in UTF-8.
_PADDING = b"\xff"
_CHUNKS_PER_STEP = 32


class Chunks(NamedTuple):
    """Chunked texts. Text `i` occupies one or more rows, `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray


def chunk_texts(texts: Sequence[bytes]) -> Chunks:
    """Split each full text into overlapping chunks, aligning the last one with the text's end."""
    chunks, counts = [], []
    for text in texts:
        padded = text.ljust(CHUNK_BYTES, _PADDING)
        starts = [
            *range(0, len(padded) - CHUNK_BYTES, CHUNK_STRIDE),
            len(padded) - CHUNK_BYTES,
        ]
        chunks += [padded[start : start + CHUNK_BYTES] for start in starts]
        counts.append(len(starts))
    data = np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, CHUNK_BYTES)
    return Chunks(data, counts_to_offsets(np.array(counts, np.int64)))


class ByteNetwork(NamedTuple):
    """Model weights. `filters[tap, byte]` holds each filter's weight for that byte at that tap."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    response_mean: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks = chunk_texts(texts)
        features = np.vstack(
            [responses.max(axis=0) for responses in self._responses(chunks)]
        )
        return self._head(features, chunks.offsets)[-1].astype(np.float64)

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean log loss gradient with respect to each field except `response_mean`."""
        chunks = chunk_texts(texts)
        maxima = [
            (responses.max(axis=0), responses.argmax(axis=0))
            for responses in self._responses(chunks)
        ]
        features, max_positions = (
            np.vstack(parts) for parts in zip(*maxima, strict=True)
        )
        activations, pooled, probabilities = self._head(features, chunks.offsets)

        grad_logits = (probabilities - labels) / len(labels)
        text_ids = offsets_to_segment_ids(chunks.offsets)
        hidden_size = activations.shape[1]
        is_max = activations == pooled[text_ids, hidden_size:]
        max_weights = (
            is_max
            / np.add.reduceat(is_max, chunks.offsets[:-1], dtype=np.int64)[text_ids]
        )
        mean_weights = 1 / np.diff(chunks.offsets)[text_ids, None]
        weights = (
            mean_weights * self.output[:hidden_size]
            + max_weights * self.output[hidden_size:]
        )
        grad_preactivations = grad_logits[text_ids, None] * weights * (activations > 0)
        grad_features = grad_preactivations @ self.hidden.T

        grad_filters = np.zeros_like(self.filters)
        num_filters = self.filters.shape[2]
        for tap, grad_tap in enumerate(grad_filters):
            input_bytes = np.take_along_axis(
                chunks.data, max_positions + tap, axis=1
            ).astype(np.int64)
            flat_indices = input_bytes * num_filters + np.arange(num_filters)
            grad_tap.flat = np.bincount(
                flat_indices.ravel(), grad_features.ravel(), grad_tap.size
            )
        grad_hidden = (features - self.response_mean).T @ grad_preactivations
        return [
            grad_filters,
            grad_hidden,
            grad_preactivations.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(),
        ]

    def _responses(self, chunks: Chunks):
        """Yield convolution outputs of shape (position, chunk, filter) in cache-sized batches."""
        num_positions = CHUNK_BYTES - len(self.filters) + 1
        for start in range(0, len(chunks.data), _CHUNKS_PER_STEP):
            data = chunks.data[start : start + _CHUNKS_PER_STEP].T.astype(
                np.intp, order="C"
            )
            responses = self.filters[0].take(data[:num_positions], axis=0)
            for tap in range(1, len(self.filters)):
                responses += self.filters[tap].take(
                    data[tap : tap + num_positions], axis=0
                )
            yield responses

    def _head(self, features: np.ndarray, offsets: np.ndarray):
        """Return per-chunk activations, and per-text pooled activations and probabilities."""
        activations = np.maximum(
            (features - self.response_mean) @ self.hidden + self.hidden_bias, 0
        )
        means = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
        pooled = np.hstack([means, np.maximum.reduceat(activations, offsets[:-1])])
        return activations, pooled, sigmoid(pooled @ self.output + self.output_bias)


def fit_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    *,
    filters: int = 32,
    taps: int = 4,
    hidden: int = 16,
    steps: int = 800,
    batch: int = 32,
    rate: float = 0.02,
    decay: float = 0.1,
    augment: float = 0.5,
    step_bytes: int = 16_384,
    seed: int = 0,
) -> ByteNetwork:
    """Train all weights by stochastic gradient descent. With no texts, every prediction is 0.5.

    `augment` is the probability of applying each augmentation to a sampled text: permuting its
    alphabet and cropping it to an excerpt. Both reduce overfitting on small datasets. An excerpt
    may omit the evidence for its label, so excerpts are disabled in the second half of training.
    Texts longer than `step_bytes` are randomly cropped to that size each time they are sampled,
    which bounds the cost of a step.
    """
    rng = np.random.default_rng(seed)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    network = ByteNetwork(
        filters=rng.normal(0, 0.5, (taps, 256, filters)).astype(np.float32),
        hidden=rng.normal(0, 0.5 * filters**-0.5, (filters, hidden)),
        hidden_bias=np.zeros(hidden),
        output=np.zeros(2 * hidden),
        output_bias=np.array([np.log(prior / (1 - prior))]),
        response_mean=np.zeros(filters),
    )
    if not len(labels):
        return network
    # Max-pooled features are far above zero. Centre them so the hidden layer learns from the start.
    initial_responses = network._responses(chunk_texts(texts[: 4 * batch]))
    network.response_mean[:] = np.vstack(
        [responses.max(axis=0) for responses in initial_responses]
    ).mean(axis=0)
    optimizer = Adam(network[:-1])
    for step in range(steps):
        rows = rng.integers(len(labels), size=batch)
        examples = [_random_crop(texts[row], step_bytes, rng) for row in rows]
        for transform in (
            (_sample_excerpt, _permute_alphabet)
            if 2 * step < steps
            else (_permute_alphabet,)
        ):
            examples = [
                transform(e, rng) if rng.random() < augment else e for e in examples
            ]
        learning_rate = rate * (1 - step / steps)
        optimizer.step(network.gradients(examples, labels[rows]), learning_rate)
        for weights in (network.hidden, network.output):
            weights *= 1 - decay * learning_rate
    return network


def _random_crop(text: bytes, length: int, rng: np.random.Generator) -> bytes:
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def _sample_excerpt(text: bytes, rng: np.random.Generator) -> bytes:
    return _random_crop(text, int(CHUNK_BYTES * 2 ** rng.uniform(-2, 3)), rng)


def _permute_alphabet(text: bytes, rng: np.random.Generator) -> bytes:
    letters = rng.permutation(
        np.frombuffer(ascii_lowercase.encode(), np.uint8)
    ).tobytes()
    return text.translate(
        bytes.maketrans(ascii_letters.encode(), letters + letters.upper())
    )
