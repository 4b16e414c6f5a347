"""A convolutional text classifier in NumPy (Kim 2014): embeddings, filters of several widths, max pooling.

A word's embedding is the sum of three hash bucket embeddings: one for the whole word and one each for its
four- and six-byte prefixes, so unseen inflections share weights with their stem. With 2^32 buckets, hash
collisions between benign and toxic words are negligible. Only buckets seen at least twice in training
are stored; all others embed to zero.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillwatch.functions.arrays import lengths_to_offsets, concat_ranges
from tillwatch.llm.words import Words, extract_lowercase_words, mix64

BUCKETS_PER_WORD = 3
_PREFIX_BYTES = (None, 4, 6)
_WINDOWS_PER_STEP = 1 << 13
_TEXTS_PER_COUNT = 256
_WEIGHT_GRID = 2**-8


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. `filters` is the number of filters per width in `widths`."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    weight_decay: float = 1.0
    seed: int = 0


def word_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each unique word, and each word's index into the unique words."""
    codes, unique_hashes = pd.factorize(words.hashes())
    word_indices = np.empty(len(unique_hashes), np.int64)
    word_indices[codes] = np.arange(len(codes))
    unique_words = Words(
        words.data, words.starts[word_indices], words.ends[word_indices], words.offsets
    )
    hashes = [
        mix64(unique_words.hashes(prefix) + salt)
        for salt, prefix in enumerate(_PREFIX_BYTES)
    ]
    return np.column_stack(hashes).astype(np.uint32), codes


@dataclass
class ConvNet:
    """A trained network. The last embedding row is all zeros and is used for padding and out-of-vocabulary buckets.

    `kernels` is indexed by window position, filter and dimension. Narrower filters are zero-padded.
    """

    buckets: pd.Index
    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation. Texts with no words score 0."""
        words = extract_lowercase_words(texts)
        buckets, codes = word_buckets(words)
        vectors = np.vstack([self.embed(self.rows_of(buckets)), self.embeddings[-1]])
        sequence, boundaries = self.padded(codes, words.offsets)

        pooled = np.full((len(self.biases), len(texts)), -np.inf, np.float32)
        for start in range(0, boundaries[-1], _WINDOWS_PER_STEP):
            end = min(start + _WINDOWS_PER_STEP, boundaries[-1])
            feature_maps = self.convolve(
                vectors.take(sequence[start : end + len(self.kernels) - 1], axis=0)
            )
            text_slice = slice(
                np.searchsorted(boundaries, start, side="right") - 1,
                np.searchsorted(boundaries, end),
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(boundaries[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        return np.where(np.diff(words.offsets) > 0, self.judge(pooled.T)[1], 0.0)

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        return self.buckets.get_indexer(buckets.ravel()).reshape(buckets.shape)

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def padded(
        self, items: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Left-pad each text with one window of -1 so no window spans two texts. Return the sequence and text boundaries."""
        width = len(self.kernels)
        lengths = np.diff(offsets)
        boundaries = lengths_to_offsets(lengths + width)
        sequence = np.full((boundaries[-1] + width - 1, *items.shape[1:]), -1, np.int64)
        sequence[concat_ranges(boundaries[:-1] + width, lengths)] = items
        return sequence, boundaries

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Apply each filter to each window and return the feature maps."""
        n_windows = len(vectors) - len(self.kernels) + 1
        return sum(
            kernel @ vectors[offset : offset + n_windows].T
            for offset, kernel in enumerate(self.kernels)
        )

    def judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ReLU activations and predicted probability, given its max-pooled features."""
        activations = np.maximum(pooled + self.biases, 0)
        log_odds = activations.astype(np.float64) @ self.output + self.output_bias
        return activations, np.exp(-np.logaddexp(0, -log_odds))


def train(
    texts: list[np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> ConvNet:
    """Train a network on texts, each given as the hash buckets of its words. Training is deterministic.

    If fewer than two classes are present, the network predicts a constant close to the observed label.
    """
    rng = np.random.default_rng(config.seed)
    net, kernel_mask = _init_network(texts, labels, config, rng)
    if len(np.unique(labels)) < 2:
        net.output[:], net.output_bias[:] = 0, 10 if labels.any() else -10
        return net

    dense_params = [net.kernels, net.biases, net.output, net.output_bias]
    exp_avgs = [np.zeros_like(p) for p in dense_params]
    exp_avg_sqs = [np.zeros_like(p) for p in dense_params]
    for step in range(1, config.steps + 1):
        batch = rng.integers(len(texts), size=config.batch_size)
        batch_rows = net.rows_of(np.concatenate([texts[i] for i in batch]))
        offsets = lengths_to_offsets(np.array([len(texts[i]) for i in batch]))
        grads, active_rows, embedding_grads = _compute_gradients(
            net, batch_rows, offsets, labels[batch]
        )
        grads[0] *= kernel_mask

        # Use Adam for the dense layers and plain SGD for the few embeddings selected by max pooling.
        lr_scale = min(1, 2 * (1 - (step - 1) / config.steps))
        for param, grad, exp_avg, exp_avg_sq in zip(
            dense_params, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            direction = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
            param -= lr_scale * config.learning_rate * direction
        net.kernels *= 1 - lr_scale * config.learning_rate * config.weight_decay
        np.subtract.at(
            net.embeddings,
            active_rows,
            lr_scale * config.embedding_rate * embedding_grads,
        )
        net.embeddings[-1] = 0

    # Quantize the weights so all sums are exact and scores do not depend on a machine's summation order.
    for layer in [*dense_params, net.embeddings]:
        layer[:] = np.rint(layer / _WEIGHT_GRID) * _WEIGHT_GRID
    return net


def _compute_gradients(
    net: ConvNet, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the mean log loss. Return the dense gradients, the active embedding rows and their gradients."""
    sequence, boundaries = net.padded(rows, offsets)
    vectors = net.embed(sequence)
    feature_maps = net.convolve(vectors)
    max_indices = np.array(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in zip(boundaries, boundaries[1:])
        ]
    )
    activations, probabilities = net.judge(
        feature_maps[np.arange(len(feature_maps)), max_indices]
    )

    logit_grads = ((probabilities - labels) / len(labels)).astype(vectors.dtype)
    pooled_grads = logit_grads[:, None] * net.output * (activations > 0)
    windows = max_indices[:, :, None] + np.arange(len(net.kernels))
    kernel_grads = np.einsum("tf,tfpd->pfd", pooled_grads, vectors[windows])
    dense_grads = [
        kernel_grads,
        pooled_grads.sum(axis=0),
        logit_grads @ activations,
        logit_grads.sum(keepdims=True),
    ]
    return (
        dense_grads,
        sequence[windows],
        np.einsum("tf,pfd->tfpd", pooled_grads, net.kernels)[:, :, :, None],
    )


def _init_network(
    texts: list[np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[ConvNet, np.ndarray]:
    """Return an initialized network and a mask of the kernel entries within each filter's width.

    Max pooling passes the gradient to only one window per text, so a randomly initialized network would
    memorize the texts before finding the few informative words. The first embedding dimension is therefore
    initialized from each bucket's log-odds ratio for label 1, and the filters are initialized to respond to it.
    """
    buckets, log_odds = _estimate_bucket_log_odds(texts, labels)
    embeddings = np.zeros((len(buckets) + 1, config.dimensions), np.float32)
    embeddings[:-1] = 0.02 * rng.standard_normal(
        (len(buckets), config.dimensions), np.float32
    )
    embeddings[:-1, 0] = log_odds / BUCKETS_PER_WORD

    widths = np.repeat(config.widths, config.filters)
    kernel_mask = (np.arange(widths.max())[:, None] < widths)[:, :, None]
    kernels = rng.normal(0, 0.3, (widths.max(), len(widths), config.dimensions))
    kernels[0, :, 0] = 1
    layers = [
        kernels * kernel_mask,
        rng.uniform(-1, 0.2, len(widths)),
        rng.normal(0.1, 0.1, len(widths)),
        [-3],
    ]
    return (
        ConvNet(
            pd.Index(buckets),
            embeddings,
            *(np.array(layer, np.float32) for layer in layers)
        ),
        kernel_mask,
    )


def _estimate_bucket_log_odds(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets seen at least twice, and a lower bound on how much each raises the log-odds of label 1.

    A bucket is counted once per unique word in each text, so a stem with many inflections counts more
    than one repeated word. The lower bound comes from a Wilson score interval with z = 2.
    """
    buckets = np.empty(0, np.uint32)
    total = np.empty(0)
    positive = np.empty(0)
    for start in range(0, len(texts), _TEXTS_PER_COUNT):
        deduped_texts = [
            text[np.unique(text[:, 0], return_index=True)[1]]
            for text in texts[start:][:_TEXTS_PER_COUNT]
        ]
        is_positive = np.repeat(
            labels[start:][:_TEXTS_PER_COUNT], [text.size for text in deduped_texts]
        )
        codes, buckets = pd.factorize(
            np.concatenate([buckets, *map(np.ravel, deduped_texts)])
        )
        total = np.bincount(codes, np.concatenate([total, np.ones(len(is_positive))]))
        positive = np.bincount(codes, np.concatenate([positive, is_positive]))
    base_odds = (positive.sum() + 1) / (total.sum() - positive.sum() + 1)

    buckets, total, positive = (
        buckets[total >= 2],
        total[total >= 2],
        positive[total >= 2],
    )
    margin = 2 * np.sqrt(positive * (total - positive) / total + 1)
    lower_bound = np.maximum((positive + 2 - margin) / (total + 4), 1e-9)
    return buckets, np.maximum(np.log(lower_bound / (1 - lower_bound) / base_odds), 0)
