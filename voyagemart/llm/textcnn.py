"""A small NumPy text CNN (Kim, 2014) over feature-hashed words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np
from xxhash import xxh32_intdigest

from voyagemart.llm.texts import chunk_text

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 5
_WINDOW_BATCH_SIZE = 1 << 15
_TEXT_BATCH_SIZE = 1000
_SKETCH_SIZE = 16
_PRIOR_PSEUDOCOUNT = 8


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters.

    A word and its stem are each hashed into one of 2^32 buckets, and the word vector is the sum of their
    embeddings. The large hash space avoids collisions between benign and toxic words. Embeddings are stored only for
    the ``max_embeddings`` most frequent buckets that occur in at least two texts; all others are zero.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 8
    max_embeddings: int = 1 << 18
    epochs: int = 3
    min_steps: int = 6000
    learning_rate: float = 0.05
    embedding_rate: float = 0.02
    word_dropout: float = 0.1
    seed: int = 0


@dataclass
class TextCnn:
    """A trained text CNN. Row 0 of ``embeddings`` is zero, and filters are right-padded with zeros to equal width."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability of label 1, using the full text without truncation."""
        pooled, _ = self._pool(self._rows(hash_words(text)))
        return self._probability(pooled)

    @classmethod
    def train(
        cls, examples: Iterable[tuple[str, int]], settings: CnnSettings = CnnSettings()
    ) -> TextCnn:
        """Fit all layers to texts labelled 0 or 1 by stochastic gradient descent on the log loss.

        Max pooling routes gradients to one window per filter. With fully random initialisation, those windows hold
        arbitrary rare words and the network overfits to them. To avoid this, the first embedding dimension holds the
        bucket's log odds of label 1. Training uses leave-one-out log odds, so each text is encoded as if unseen.

        If either class is missing, the returned model scores every text close to 0.
        """
        rng = np.random.default_rng(settings.seed)
        dataset = _deduplicate_examples(
            (hash_words(text), label) for text, label in examples
        )
        buckets, counts = _count_document_frequencies(dataset, settings.max_embeddings)
        model = cls._untrained(buckets, settings, rng)
        for index, (word_hashes, label) in enumerate(dataset):
            dataset[index] = model._rows(word_hashes), label
        if len({label for _, label in dataset}) < 2:
            model.weights[:], model.intercept[:] = 0, -20
            return model

        positive_rate = np.mean([label for _, label in dataset])
        leave_one_out_log_odds = [
            _log_odds(np.maximum(counts - one_hot, 0), positive_rate)
            for one_hot in np.eye(2)
        ]
        params = (model.filters, model.biases, model.weights, model.intercept)
        squared_grad_sums = [np.full_like(param, 1e-3) for param in params]
        for _ in range(
            max(settings.epochs, math.ceil(settings.min_steps / len(dataset)))
        ):
            for index in rng.permutation(len(dataset)):
                token_ids, label = dataset[index]
                masked_ids = token_ids * (
                    rng.random((len(token_ids), 1)) >= settings.word_dropout
                )
                model.embeddings[masked_ids, 0] = leave_one_out_log_odds[label][
                    masked_ids
                ]
                pooled_ids, word_grads, param_grads = model._gradients(
                    masked_ids, label
                )
                np.subtract.at(
                    model.embeddings,
                    pooled_ids,
                    settings.embedding_rate * word_grads[:, :, None],
                )
                model.embeddings[0] = 0
                for param, squared_grad_sum, grad in zip(
                    params, squared_grad_sums, param_grads
                ):
                    squared_grad_sum += grad * grad
                    param -= settings.learning_rate * grad / np.sqrt(squared_grad_sum)
        model.embeddings[:, 0] = _log_odds(counts, positive_rate)
        return model

    @classmethod
    def _untrained(
        cls, buckets: np.ndarray, settings: CnnSettings, rng: np.random.Generator
    ) -> TextCnn:
        """Initialise random weights, biasing each filter towards the log-odds dimension at one window position."""
        embeddings = 0.05 * rng.standard_normal(
            (len(buckets) + 1, settings.dimensions), np.float32
        )
        embeddings[0] = 0
        widths = np.repeat(settings.widths, settings.filters_per_width)
        filters = rng.normal(0, 0.1, (len(widths), widths.max(), settings.dimensions))
        filters[np.arange(len(widths)), rng.integers(widths), 0] += 0.5
        filters *= (np.arange(widths.max()) < widths[:, None])[:, :, None]
        other_params = (
            -rng.uniform(0, 1.5, len(widths)),
            np.full(len(widths), 0.1),
            np.array([-3.0]),
        )
        return cls(
            buckets,
            embeddings,
            *(param.astype(np.float32) for param in (filters, *other_params)),
        )

    def _rows(self, word_hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to embedding row indices, using 0 for out-of-vocabulary hashes."""
        if not len(self.buckets):
            return np.zeros(word_hashes.shape, np.int32)
        token_ids = np.searchsorted(self.buckets, word_hashes, "right")
        return np.where(
            self.buckets[token_ids - 1] == word_hashes, token_ids, 0
        ).astype(np.int32)

    def _pool(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the token IDs of the window that produced it."""
        num_filters, width, _ = self.filters.shape
        padded = np.zeros((len(token_ids) + 2 * width, 2), np.int32)
        padded[width : width + len(token_ids)] = token_ids
        maxima = np.full(num_filters, -np.inf, np.float32)
        positions = np.zeros(num_filters, np.int64)
        for start in range(0, len(token_ids) + width, _WINDOW_BATCH_SIZE):
            batch = padded[start : start + _WINDOW_BATCH_SIZE + width - 1]
            vectors = self.embeddings.take(batch[:, 0], axis=0) + self.embeddings.take(
                batch[:, 1], axis=0
            )
            windows = np.hstack(
                [
                    vectors[shift : len(batch) - width + 1 + shift]
                    for shift in range(width)
                ]
            )
            responses = self.filters.reshape(num_filters, -1) @ windows.T
            argmax = responses.argmax(axis=1)
            batch_max = responses[np.arange(num_filters), argmax]
            maxima, positions = np.maximum(maxima, batch_max), np.where(
                batch_max > maxima, start + argmax, positions
            )
        return (
            np.maximum(maxima + self.biases, 0),
            padded[positions[:, None] + np.arange(width)],
        )

    def _probability(self, pooled: np.ndarray) -> float:
        return 0.5 + 0.5 * math.tanh(
            float(pooled @ self.weights + self.intercept[0]) / 2
        )

    def _gradients(
        self, token_ids: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """Return the pooled windows' token IDs, their word vector gradients, and the other parameters' gradients."""
        pooled, pooled_ids = self._pool(token_ids)
        error = np.float32(self._probability(pooled) - label)
        conv_grads = error * self.weights * (pooled > 0)
        filter_grads = (
            conv_grads[:, None, None]
            * self.embeddings[pooled_ids].sum(axis=2)
            * (self.filters != 0)
        )
        return (
            pooled_ids,
            conv_grads[:, None, None] * self.filters,
            (filter_grads, conv_grads, error * pooled, error),
        )


def hash_words(text: str) -> np.ndarray:
    """Return the hash buckets of each lowercased word and its stem, one row per word."""
    chunk_hashes = []
    for chunk in chunk_text(text):
        words = _WORD_PATTERN.findall(chunk.lower())
        stems = [word[:_STEM_LENGTH] + "-" for word in words]
        hashes = np.fromiter(
            map(xxh32_intdigest, map(str.encode, words + stems)),
            np.uint32,
            2 * len(words),
        )
        chunk_hashes.append(hashes.reshape(2, -1).T)
    return np.concatenate(chunk_hashes)


def _deduplicate_examples(
    examples: Iterable[tuple[np.ndarray, int]],
) -> list[tuple[np.ndarray, int]]:
    """Keep one example per group of near-duplicates, since a large group would make all its words look predictive."""
    seen, deduplicated = set(), []
    for word_hashes, label in examples:
        trigrams = (word_hashes[:-2, 0] * 31 + word_hashes[1:-1, 0]) * 31 + word_hashes[
            2:, 0
        ]
        sketch = {
            2 * trigram + label
            for trigram in np.unique(trigrams)[:_SKETCH_SIZE].tolist()
        }
        if 2 * len(sketch & seen) <= _SKETCH_SIZE:
            deduplicated.append((word_hashes, label))
            seen |= sketch
    return deduplicated


def _count_document_frequencies(
    examples: list[tuple[np.ndarray, int]], max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent buckets found in at least two texts, and per-label document counts by embedding row."""
    buckets = np.empty(0, np.uint32)
    counts = np.empty((0, 2), np.int32)
    for batch in batched(examples, _TEXT_BATCH_SIZE):
        buckets_per_doc = [np.unique(word_hashes) for word_hashes, _ in batch]
        new_buckets = np.setdiff1d(np.concatenate(buckets_per_doc), buckets)
        positions = buckets.searchsorted(new_buckets)
        buckets = np.insert(buckets, positions, new_buckets)
        counts = np.insert(counts, positions, 0, axis=0)
        for word_hashes, (_, label) in zip(buckets_per_doc, batch):
            counts[buckets.searchsorted(word_hashes), label] += 1
    repeated = np.flatnonzero(counts.sum(axis=1) > 1)
    most_frequent = np.sort(
        repeated[np.argsort(-counts[repeated].sum(axis=1), kind="stable")[:max_buckets]]
    )
    return buckets[most_frequent], np.vstack([[0, 0], counts[most_frequent]])


def _log_odds(counts: np.ndarray, positive_rate: float) -> np.ndarray:
    """Return smoothed log odds of label 1 relative to ``positive_rate``, or 0 for buckets in fewer than two texts."""
    ratio = (counts[:, 1] / positive_rate + _PRIOR_PSEUDOCOUNT) / (
        counts[:, 0] / (1 - positive_rate) + _PRIOR_PSEUDOCOUNT
    )
    return np.where(counts.sum(axis=1) > 1, np.log(ratio), 0).astype(np.float32)
