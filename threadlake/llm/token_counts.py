"""Token counting with a persistent cache, so each text is encoded only once per tokenizer."""

import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length, sha2, unhex

from threadlake.llm.batches import TOKEN_ID_DTYPE
from threadlake.llm.frames import (
    freeing_shuffles,
    text_or_empty,
    join_lookup,
    workspace,
)
from threadlake.llm.tokenizer import Tokenizer
from threadlake.sources.files import Location


class TokenCountCache:
    """Token counts keyed by text SHA-256, stored in an append-only folder per tokenizer version."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer):
        self.spark = spark
        self.tokenizer = tokenizer
        self.location = Location(spark, f"{folder}/tokenizer={tokenizer.version}")
        self.location.make_folder()

    def entries(self) -> DataFrame:
        """Read the cached `key` and `n_tokens`. Concurrent jobs may have written duplicate keys."""
        reader = self.spark.read.schema("key binary, n_tokens bigint")
        return reader.parquet(self.location.path, recursiveFileLookup=True)

    def add_missing(self, texts: DataFrame) -> None:
        """Encode one `text` per uncached `key` and append its token count to the cache."""
        broadcast_tokenizer = self.spark.sparkContext.broadcast(self.tokenizer)

        @arrow_udf("bigint")
        def count_batch_tokens(batch: pa.Array) -> pa.Array:
            byte_lengths = pc.binary_length(
                broadcast_tokenizer.value.encode(batch)
            ).cast(pa.int64())
            return pc.divide(byte_lengths, TOKEN_ID_DTYPE.itemsize)

        with workspace(self.spark) as materialize, freeing_shuffles(self.spark):
            # Materialize the missing keys so Spark knows their size and can broadcast a small set
            # instead of shuffling the text.
            missing_keys = materialize(
                texts.select("key").distinct().join(self.entries(), "key", "left_anti")
            )
            if not missing_keys.isEmpty():
                uncached_texts = texts.dropDuplicates(["key"]).join(
                    missing_keys, "key", "left_semi"
                )
                self._append(
                    uncached_texts.select(
                        "key", count_batch_tokens("text").alias("n_tokens")
                    )
                )

    def _append(self, counts: DataFrame) -> None:
        """Commit a new folder with a single rename, to tolerate concurrent and failed jobs."""
        with self.location.new_draft() as staging:
            counts.write.parquet(staging.path)
            staging.move_to(self.location / uuid.uuid4().hex)


def count_tokens(
    documents: DataFrame,
    cache: TokenCountCache,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for the full text to rows with `doc_id` and `text`.

    Before hashing and counting, null text is replaced with an empty string and `normalize` is
    applied. It defaults to the identity function, since further normalization could change the
    count. All rows are preserved, including duplicates and rows with a null id.
    """
    text = normalize(text_or_empty())
    key = unhex(sha2(text, 256))
    cache.add_missing(documents.select(key.alias("key"), text.alias("text")))
    counts = cache.entries().groupBy("key").agg(F.max("n_tokens").alias("n_tokens"))
    with_byte_counts = documents.withColumn(
        "n_bytes", octet_length(text).cast("bigint")
    )
    return join_lookup(
        with_byte_counts,
        key,
        counts,
        lambda entry: {"n_tokens": entry["n_tokens"]},
        "doc_id",
    )
