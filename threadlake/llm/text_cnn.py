"""A small convolutional text classifier in NumPy.

The model applies convolution filters of several widths to hashed word embeddings, followed by
global max pooling and a logistic output layer (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014).
"""

import re
import string
from functools import cached_property
from operator import itemgetter

import numpy as np
from numpy.random import Generator
from xxhash import xxh3_64_intdigest

from threadlake.llm.training import Adagrad, label_associations, sigmoid

NUM_HASH_BUCKETS = 2**23
STEM_BYTES = 6
EMBEDDING_DIM = 16
FILTER_WIDTHS = np.repeat([1, 2, 3], [16, 8, 8])
MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
WORDS_AT_ONCE = 2**15
# The word count feature is clipped to this range so that filler text cannot hide a passage.
INFORMATIVE_LENGTHS = (300, 1500)

MIN_DOC_FREQUENCY = 2
MIN_STEPS = 300
EPOCHS = 4
BATCH_SIZE = 32
EMBEDDING_LEARNING_RATE = 0.05
FILTER_LEARNING_RATE = 0.1
OUTPUT_LEARNING_RATE = 0.3
WORD_DROPOUT = 0.1
INIT_SCALE = 2.0

ASCII_PUNCTUATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Unicode ranges for Latin-1 symbols, general punctuation and CJK punctuation.
UNICODE_PUNCTUATION_PATTERN = re.compile("[\xa0-\xbf\u2000-\u206f\u3000-\u303f]")


def hash_words(text: str) -> np.ndarray:
    """Return hash buckets for each word and its stem, after lowercasing and removing punctuation."""
    words = (
        UNICODE_PUNCTUATION_PATTERN.sub(" ", text.lower())
        .encode()
        .translate(ASCII_PUNCTUATION_TABLE)
        .split()
    )
    keys = words + list(map(itemgetter(slice(STEM_BYTES)), words))
    hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
    return (hashes % NUM_HASH_BUCKETS).astype(np.int32).reshape(2, -1)


class TextCnn:
    """A binary CNN classifier trained on `texts` and their 0/1 `labels`.

    Only buckets that meet `MIN_DOC_FREQUENCY` get an embedding; all others share a zero vector.
    """

    def __init__(self, texts: list[str], labels: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        hashed_texts = [hash_words(text) for text in texts]
        self.buckets, associations = _bucket_label_associations(hashed_texts, labels)
        # Max pooling passes gradients to only a few words per text, so random initialization would
        # be slow to find predictive words. Instead, words associated with label 1 start large in
        # one dimension and each filter starts aligned with one dimension, so several such words
        # activate several filters.
        initial_embeddings = rng.normal(0, 0.01, (len(associations), EMBEDDING_DIM))
        initial_embeddings[
            np.arange(len(associations)), self.buckets % EMBEDDING_DIM
        ] += (INIT_SCALE * associations)
        self.embeddings = np.vstack(
            [np.zeros(EMBEDDING_DIM), initial_embeddings]
        ).astype(np.float32)
        self.reach = (np.arange(MAX_FILTER_WIDTH) < FILTER_WIDTHS[:, None])[:, :, None]
        filters = rng.normal(
            0, 0.05, (len(FILTER_WIDTHS), MAX_FILTER_WIDTH, EMBEDDING_DIM)
        )
        filters[:, 0] += np.resize(np.eye(EMBEDDING_DIM), filters[:, 0].shape)
        self.filters = (filters * self.reach).astype(np.float32)
        self.biases = np.zeros(len(FILTER_WIDTHS))
        self.output = np.concatenate([np.full(len(FILTER_WIDTHS), 0.1), np.zeros(2)])
        if texts:
            self._train(
                [self._rows(bucket_ids) for bucket_ids in hashed_texts], labels, rng
            )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_row_of_bucket"
        }

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        _, _, hidden = self._forward([self._rows(hash_words(text)) for text in texts])
        return sigmoid((hidden * self.output).sum(axis=1))

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        rows = np.zeros(NUM_HASH_BUCKETS, np.int32)
        rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return rows

    def _rows(self, bucket_ids: np.ndarray) -> np.ndarray:
        """Map buckets to embedding row indices, padded so that even empty text has one window."""
        rows = np.zeros((2, bucket_ids.shape[1] + MAX_FILTER_WIDTH), np.int32)
        rows[:, :-MAX_FILTER_WIDTH] = self._row_of_bucket[bucket_ids]
        return rows

    def _strongest_windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the embedding row indices of each filter's maximum-activation window."""
        flat_filters = self.filters.reshape(len(self.filters), -1)
        best_scores = np.full(len(flat_filters), -np.inf)
        best_positions = np.zeros(len(flat_filters), int)
        for start in range(0, rows.shape[1] - MAX_FILTER_WIDTH + 1, WORDS_AT_ONCE):
            chunk = rows[:, start : start + WORDS_AT_ONCE + MAX_FILTER_WIDTH - 1]
            vectors = np.add(*self.embeddings.take(chunk, axis=0))
            shifted = [
                vectors[shift : len(vectors) - MAX_FILTER_WIDTH + 1 + shift]
                for shift in range(MAX_FILTER_WIDTH)
            ]
            activations = flat_filters @ np.concatenate(shifted, axis=1).T
            positions = activations.argmax(axis=1)
            scores = activations[np.arange(len(flat_filters)), positions]
            best_positions = np.where(
                scores > best_scores, start + positions, best_positions
            )
            best_scores = np.maximum(scores, best_scores)
        return rows[:, best_positions[:, None] + np.arange(MAX_FILTER_WIDTH)]

    def _forward(
        self, texts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pooled windows' row indices and vectors, and the logistic layer's inputs.

        The inputs include text length, since longer texts reach higher activations by chance.
        """
        rows = np.array([self._strongest_windows(text) for text in texts], int)
        rows = rows.reshape(len(texts), 2, len(self.filters), MAX_FILTER_WIDTH)
        vectors = self.embeddings[rows].sum(axis=1)
        pooled = np.maximum((vectors * self.filters).sum(axis=(2, 3)) + self.biases, 0)
        lengths = (
            np.clip([text.shape[1] for text in texts], *INFORMATIVE_LENGTHS)
            / INFORMATIVE_LENGTHS[0]
        )
        return (
            rows,
            vectors,
            np.column_stack([pooled, np.log(lengths), np.ones(len(texts))]),
        )

    def _train(
        self, texts: list[np.ndarray], labels: np.ndarray, rng: Generator
    ) -> None:
        embedding_opt = Adagrad(self.embeddings, EMBEDDING_LEARNING_RATE)
        filter_opt = Adagrad(self.filters, FILTER_LEARNING_RATE)
        bias_opt = Adagrad(self.biases, FILTER_LEARNING_RATE)
        output_opt = Adagrad(self.output, OUTPUT_LEARNING_RATE)
        for _ in range(max(MIN_STEPS, EPOCHS * len(texts) // BATCH_SIZE)):
            batch = rng.integers(len(texts), size=BATCH_SIZE)
            masked_texts = [
                texts[i] * (rng.random(texts[i].shape[1]) > WORD_DROPOUT) for i in batch
            ]
            rows, vectors, hidden = self._forward(masked_texts)
            errors = sigmoid(hidden @ self.output) - labels[batch]
            pooled_grad = errors[:, None] * self.output[:-2] * (hidden[:, :-2] > 0)
            unique_rows, inverse = np.unique(rows, return_inverse=True)
            embedding_grad = np.zeros((len(unique_rows), EMBEDDING_DIM))
            np.add.at(
                embedding_grad,
                inverse,
                (pooled_grad[:, :, None, None] * self.filters)[:, None],
            )
            embedding_opt.step(
                embedding_grad[unique_rows > 0], unique_rows[unique_rows > 0]
            )
            filter_opt.step(
                np.einsum("nf,nfsd->fsd", pooled_grad, vectors) * self.reach
            )
            bias_opt.step(pooled_grad.sum(axis=0))
            output_opt.step(errors @ hidden)


def _bucket_label_associations(
    hashed_texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets meeting `MIN_DOC_FREQUENCY` and their association (0-1) with label 1."""
    doc_buckets = [np.unique(bucket_ids) for bucket_ids in hashed_texts]
    flat_buckets = np.concatenate([np.empty(0, np.int32), *doc_buckets])
    flat_labels = np.repeat(labels, [len(bucket_ids) for bucket_ids in doc_buckets])
    buckets, inverse, doc_counts = np.unique(
        flat_buckets, return_inverse=True, return_counts=True
    )
    associations = label_associations(np.bincount(inverse, flat_labels), doc_counts)
    return (
        buckets[doc_counts >= MIN_DOC_FREQUENCY],
        associations[doc_counts >= MIN_DOC_FREQUENCY],
    )
