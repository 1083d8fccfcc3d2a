"""Word and comment embeddings built from a stored table of word vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    forall,
    lit,
    octet_length,
    size,
)

from threadlake.functions.text import words
from threadlake.operators.joins import lookup_join
from threadlake.operators.keywords import count_words, explode_words

DIMENSIONS = 100
MAX_BROADCAST_BYTES = 200 * 2**20


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows whose `embedding` consists of exactly `DIMENSIONS` finite values."""
    all_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return vectors.filter((size("embedding") == DIMENSIONS) & all_finite).select(
        "word", "embedding"
    )


def build_vocabulary_vectors(comments: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each word in the comments with its count and embedding, defaulting to zeros."""
    zeros = array_repeat(lit(0).cast("float"), DIMENSIONS)
    return (
        count_words(comments)
        .join(filter_valid_vectors(vectors), "word", "left")
        .select(
            "word",
            "occurrences",
            col("embedding").isNotNull().alias("has_vector"),
            coalesce("embedding", zeros).alias("embedding"),
        )
    )


class MeanEncoder:
    """Add `known_words` and `embedding`, the mean of a comment's word vectors (null if none).

    A vector table within the size limit is broadcast as a matrix and summed with NumPy, which
    avoids a shuffle and is about 3x as fast as 100 `sum` columns. Larger tables use a join.
    """

    def __init__(
        self, vectors: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._vectors = filter_valid_vectors(vectors)
        size_bytes = (
            vectors.agg(F.sum(octet_length("word") + 4 * DIMENSIONS)).first()[0] or 0
        )
        self._mean_of = (
            _build_broadcast_mean_udf(self._vectors)
            if size_bytes <= max_broadcast_bytes
            else None
        )

    def __call__(self, comments: DataFrame) -> DataFrame:
        if self._mean_of:
            encoded = comments.withColumn(
                "mean", self._mean_of(words(col("text_clean")))
            )
            return encoded.select(*comments.columns, "mean.*")
        avg_exprs = ", ".join(f"avg(embedding[{dim}])" for dim in range(DIMENSIONS))
        encoded = (
            lookup_join(explode_words(comments, "id"), self._vectors, "word")
            .groupBy("id")
            .agg(count("*").cast("int"), expr(f"array({avg_exprs})"))
            .toDF("id", "known_words", "embedding")
        )
        return comments.join(encoded, "id", "left").fillna({"known_words": 0})


def _build_broadcast_mean_udf(vectors: DataFrame):
    """Build an Arrow UDF that maps a word array to its in-vocabulary count and mean embedding."""
    table = vectors.toArrow()
    matrix = pc.list_flatten(table["embedding"]).to_numpy().reshape(-1, DIMENSIONS)
    broadcast_vectors = vectors.sparkSession.sparkContext.broadcast(
        (table["word"].combine_chunks(), np.ascontiguousarray(matrix.T))
    )

    @arrow_udf("known_words int, embedding array<double>")
    def mean_pool(word_lists: pa.Array) -> pa.Array:
        vocabulary, values_by_dim = broadcast_vectors.value
        matches = pc.index_in(pc.list_flatten(word_lists), vocabulary)
        word_ids = matches.drop_null().to_numpy().astype(np.intp)
        parent_indices = (
            pc.list_parent_indices(word_lists).filter(matches.is_valid()).to_numpy()
        )
        counts = np.bincount(parent_indices, minlength=len(word_lists))
        has_vectors = counts > 0
        starts = (counts.cumsum() - counts)[has_vectors]
        sums = [
            np.add.reduceat(values[word_ids], starts, dtype=np.float64)
            for values in values_by_dim
        ]
        means = np.stack(sums, axis=1) / counts[has_vectors, None]
        offsets = np.append(0, has_vectors.cumsum() * DIMENSIONS).astype(np.int32)
        embeddings = pa.ListArray.from_arrays(
            offsets, means.ravel(), mask=pa.array(~has_vectors)
        )
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int32()), embeddings], ["known_words", "embedding"]
        )

    return mean_pool
