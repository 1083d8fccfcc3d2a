"""Line features for the quality model: shape and word statistics of a line and its neighbours."""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np

from threadlake.llm.crf import ChainLayout
from threadlake.llm.training import label_associations

# Byte classes whose per-line fractions are features: uppercase, digits, punctuation and symbols.
PUNCTUATION = ".,;:'\"()-?"
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    PUNCTUATION,
    "".join(char for char in string.punctuation if char not in PUNCTUATION),
)
SENTENCE_ENDS = tuple(char.encode() for char in '.!?:"”。')

MIN_LABEL_ASSOCIATION = 0.5
# The line size in bytes at which a line's own features are weighted equally with its neighbours'.
HALF_CONFIDENCE_BYTES = 60


def lines_of(text: bytes) -> list[bytes]:
    """Return the non-blank lines, stripped of surrounding whitespace."""
    return [line for line in map(bytes.strip, text.splitlines()) if line]


@dataclass(frozen=True)
class LineFeatures:
    """Extracts line features, using a vocabulary of words associated with low-quality documents."""

    bad_words: frozenset[bytes]

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray) -> "LineFeatures":
        bad_doc_freq, good_doc_freq = doc_freq_by_label = Counter(), Counter()
        for text, label in zip(texts, labels):
            doc_freq_by_label[int(label)].update(set(text.encode().split()))
        words = np.fromiter(bad_doc_freq.keys() | good_doc_freq.keys(), object)
        bad_counts, good_counts = (
            np.array([doc_freq[word] for word in words])
            for doc_freq in doc_freq_by_label
        )
        return cls(
            frozenset(
                words[
                    label_associations(bad_counts, bad_counts + good_counts)
                    > MIN_LABEL_ASSOCIATION
                ]
            )
        )

    def describe(
        self, documents: list[list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray, ChainLayout]:
        """Return per-line features and byte sizes, and the layout that groups lines by document."""
        chains = ChainLayout(np.array([len(lines) for lines in documents], int))
        base_features, sizes = self._own_features(
            [line for lines in documents for line in lines]
        )
        prev_features = np.zeros_like(base_features)
        next_features = np.zeros_like(base_features)
        prev_features[chains.followers] = base_features[chains.followers - 1]
        next_features[chains.followers - 1] = base_features[chains.followers]
        # Ratios computed on a short line are noisy, so its neighbours get more weight.
        confidence = (sizes / (sizes + HALF_CONFIDENCE_BYTES)).astype(np.float32)[
            :, None
        ]
        features = np.hstack(
            [
                base_features,
                base_features * confidence,
                prev_features * (1 - confidence),
                next_features * (1 - confidence),
            ]
        )
        return features, sizes, chains

    def _own_features(self, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.fromiter(map(self._counts, lines), (np.int64, 5), len(lines))
        sizes, word_counts, distinct_counts, bad_word_counts, ends_sentence = counts.T
        columns = [
            np.ones(len(lines)),
            np.log(sizes) / 4 - 1,
            np.log(sizes / word_counts) - 2,
            1 - distinct_counts / word_counts,
            1 - np.log1p(distinct_counts) / np.log1p(word_counts),
            ends_sentence,
            np.sqrt(bad_word_counts / distinct_counts),
            *np.sqrt(_count_byte_classes(lines, sizes).T / sizes),
        ]
        return np.column_stack(columns).astype(np.float32), sizes

    def _counts(self, line: bytes) -> tuple[int, ...]:
        words = line.split()
        distinct_words = set(words)
        bad_word_count = len(distinct_words & self.bad_words)
        return (
            len(line),
            len(words),
            len(distinct_words),
            bad_word_count,
            line.endswith(SENTENCE_ENDS),
        )


def _count_byte_classes(lines: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Count the bytes of each line that fall in each of the `BYTE_CLASSES`."""
    lookup_table = np.zeros(0x100, np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES, 1):
        lookup_table[list(chars.encode())] = class_id
    class_ids = np.frombuffer(b"".join(lines).translate(lookup_table), np.uint8)
    positions = np.flatnonzero(class_ids != 0)
    line_indices = np.searchsorted(np.cumsum(sizes), positions, side="right")
    flat_indices = line_indices * len(BYTE_CLASSES) + class_ids[positions] - 1
    return np.bincount(flat_indices, minlength=len(lines) * len(BYTE_CLASSES)).reshape(
        -1, len(BYTE_CLASSES)
    )
