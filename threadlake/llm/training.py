"""Shared classifier utilities: bounded sampling of labelled texts, and optimisers."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64
from xxhash import xxh3_64_intdigest

from threadlake.llm.frames import text_or_empty, workspace

SKETCH_SIZE = 16
# Log-likelihood ratio threshold above which a word-label association is considered significant.
SIGNIFICANCE = 7.0

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a collected training sample: documents per label and total bytes of text."""

    zeros: int
    ones: int
    text_bytes: int = 32 * 2**20


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[list[str], np.ndarray]:
    """Collect full texts and their labels, sampled deterministically by a hash of the id.

    `labels` has `doc_id` and `label` columns. Excludes labels other than 0 and 1, labels with no
    matching document, near-duplicates and any text that exceeds the byte limit on its own.
    """
    label = col("label").cast("int")
    matched = labels.select("doc_id", label).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    negatives, positives = (
        matched.filter(label == value).orderBy(xxhash64("doc_id")).limit(max_docs)
        for value, max_docs in enumerate((limits.zeros, limits.ones))
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    size = octet_length("text")
    sample = texts.join(broadcast(negatives.union(positives)), "doc_id").filter(
        size <= limits.text_bytes
    )
    sample_key = xxhash64("doc_id", "text", "label").alias("lot")
    with workspace(documents.sparkSession) as materialize_temp:
        sample = materialize_temp(
            sample.select(sample_key, size.alias("size"), "text", "label").distinct()
        )
        sizes = (
            sample.select("lot", "size")
            .orderBy("lot")
            .limit(limits.zeros + limits.ones)
            .collect()
        )
        num_rows = int(
            np.sum(np.cumsum([row.size for row in sizes]) <= limits.text_bytes)
        )
        rows = (
            sample.filter(sample.lot <= sizes[num_rows - 1].lot).collect()
            if num_rows
            else []
        )
    examples = list(deduplicate_examples((row.text, row.label) for row in sorted(rows)))
    return [text for text, _ in examples], np.array(
        [value for _, value in examples], float
    )


def deduplicate_examples(
    examples: Iterable[tuple[str, int]],
) -> Iterator[tuple[str, int]]:
    """Drop examples whose MinHash sketch mostly overlaps earlier examples with the same label.

    Otherwise a model would treat every word of a heavily duplicated text as evidence for its label.
    """
    seen: set[tuple[int, int]] = set()
    for text, label in examples:
        words = text.encode().split()
        shingles = map(b" ".join, zip(words, words[1:], words[2:]))
        hashes = np.unique(np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64))
        sketch = {(label, value) for value in hashes[:SKETCH_SIZE].tolist()}
        if len(sketch & seen) <= 0.6 * len(sketch):
            yield text, label
        seen |= sketch


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def label_associations(label_counts: np.ndarray, doc_counts: np.ndarray) -> np.ndarray:
    """Score each word's association with a label, from 0 to 1.

    Each word occurs in `doc_counts` documents, of which `label_counts` have the label.
    """
    prior = (label_counts.sum() + 1) / (doc_counts.sum() + 2)
    rate = np.clip(label_counts / doc_counts, prior, 1 - 1e-9)
    llr = label_counts * np.log(rate / prior) + (doc_counts - label_counts) * np.log(
        (1 - rate) / (1 - prior)
    )
    return sigmoid(llr - SIGNIFICANCE) * ((rate - prior) / (1 - prior)) ** 2


def minimise(
    objective: Objective, weights: np.ndarray, max_steps: int = 60
) -> np.ndarray:
    """Run L-BFGS on a smooth convex `objective` that returns its value and gradient."""
    value, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(weights + step))[0] > value + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        grad_delta = trial[1] - gradient
        weights, (value, gradient) = weights + step, trial
        if step @ grad_delta <= 1e-9 * abs(value):
            break
        history.append((step, grad_delta))
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction


class Adagrad:
    """Optimiser that updates one array in place, with a decaying learning rate per element."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights, self.rate = weights, learning_rate
        self.squares = np.full_like(weights, 0.1)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self.squares[rows] += gradient**2
        self.weights[rows] -= self.rate * gradient / np.sqrt(self.squares[rows])
