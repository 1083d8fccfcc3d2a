"""Score document quality by labelling lines with a conditional random field (CRF).

The CRF uses the features of each line and its two neighbours. A document's score is the expected
fraction of its text that is in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from threadlake.llm.batches import iter_utf8_bytes, map_in_chunks
from threadlake.llm.crf import ChainCrf
from threadlake.llm.frames import text_or_empty
from threadlake.llm.line_features import LineFeatures, lines_of
from threadlake.llm.training import SampleLimits, collect_labelled_sample

MIN_SCORE = 0.7
SAMPLE_LIMITS = SampleLimits(zeros=800, ones=4000)
REG_PARAM = 0.3
SPLICED_FRACTION = 0.1
CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class QualityModel:
    features: LineFeatures
    field: ChainCrf

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SAMPLE_LIMITS,
    ) -> "QualityModel":
        """Train on a sample, capped by `limits`, of the documents labelled 1 (good) or 0 (bad).

        Each line inherits its document's label. A few good and bad documents are also spliced
        together so the CRF learns that quality can change within a document. Without any
        labels, every text scores 0.5.
        """
        return cls.fit(*collect_labelled_sample(documents, labels, limits))

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray) -> "QualityModel":
        documents = (lines_of(text.encode()) for text in texts)
        examples = [
            [(line, label) for line in lines] for lines, label in zip(documents, labels)
        ]
        negatives, positives = (
            [examples[n] for n in np.flatnonzero(labels == value)] for value in (0, 1)
        )
        for i in range(int(SPLICED_FRACTION * min(len(negatives), len(positives)))):
            outer, inner = (positives, negatives) if i % 2 else (negatives, positives)
            midpoint = len(outer[i]) // 2
            examples.append(outer[i][:midpoint] + inner[i] + outer[i][midpoint:])
        extractor = LineFeatures.fit(texts, labels)
        features, _, chains = extractor.describe(
            [[line for line, _ in example] for example in examples]
        )
        line_labels = np.array([label for example in examples for _, label in example])
        return cls(extractor, ChainCrf.fit(features, line_labels, chains, REG_PARAM))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, from 0 to 1, and `line_scores`, the probability that each line is good.

        Only `text` is read, without truncation, and all rows are preserved. Blank lines are
        skipped. A null or blank text has no lines and scores 0.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("score double, line_scores array<float>")
        def score_udf(texts: pa.Array) -> pa.Array:
            return map_in_chunks(broadcast_model.value.rate, texts, CHUNK_BYTES)

        scores = score_udf(text_or_empty())
        return documents.withColumns(
            {name: scores[name] for name in ("score", "line_scores")}
        )

    def rate(self, texts: pa.Array) -> pa.StructArray:
        features, sizes, chains = self.features.describe(
            list(map(lines_of, iter_utf8_bytes(texts)))
        )
        good_probs = self.field.marginals(features, chains)
        good_bytes, total_bytes = (
            np.bincount(chains.owner, w, len(texts))
            for w in (good_probs * sizes, sizes)
        )
        line_scores = pa.ListArray.from_arrays(
            chains.offsets, good_probs.astype(np.float32)
        )
        columns = [good_bytes / np.maximum(total_bytes, 1), line_scores]
        return pa.StructArray.from_arrays(columns, ["score", "line_scores"])
