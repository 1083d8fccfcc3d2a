"""Queries that run each corpus operator on its full table with production settings.

When an operator's output is as large as the corpus, the query returns a digest of it instead.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from threadlake.llm import batches, bpe, quality, toxicity
from threadlake.llm.corpus import (
    EOS_TOKEN_ID,
    QUALITY,
    TOXICITY,
    corpus_tokenizer,
    read_table,
)
from threadlake.llm.embedding_dedup import near_duplicate_vectors
from threadlake.llm.frames import store, text_or_empty
from threadlake.llm.html_extraction import BlockClassifier, extract_main_text
from threadlake.llm.neighbours import nearest_neighbours
from threadlake.llm.packing import SEQUENCE_LENGTH, pack_documents
from threadlake.llm.simhash import near_duplicate_groups
from threadlake.llm.substring_dedup import remove_repeats
from threadlake.llm.token_counts import TokenCountCache, count_tokens
from threadlake.sources.scratch import create_scratch_folder

QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = corpus_tokenizer()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        arrow_udf(_ids_sha256, "string")("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in the packed training sequences."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), corpus_tokenizer(), EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group, its edge count, and whether it is retained."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens using a fresh cache, and flag documents over the sequence length."""
    cache = TokenCountCache(spark, create_scratch_folder(spark), corpus_tokenizer())
    counts = count_tokens(read_table(spark, data_dir, "documents"), cache)
    over_limit = col("n_tokens") > SEQUENCE_LENGTH
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the `held_out` labels."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.QualityModel.train(
        documents, QUALITY.training_labels(spark, data_dir)
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    held_out = QUALITY.is_held_out().alias("held_out")
    return model.score(documents).select("doc_id", held_out, "score", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, BlockClassifier.train(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` labels.

    `predicted` uses the global default threshold; `rejected` uses the per-language `threshold`.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = TOXICITY.training_labels(spark, data_dir)
    model = toxicity.ToxicityModel.train(documents, labels)
    scores = store(model.score(documents).select("doc_id", "lang", "score"))
    classified = toxicity.apply_thresholds(
        scores, toxicity.calibrate_thresholds(scores.join(labels, "doc_id"))
    )
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    held_out = TOXICITY.is_held_out().alias("held_out")
    return classified.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def _ids_sha256(id_lists: pa.Array) -> pa.Array:
    """Return the SHA-256 of each id list, serialized as comma-separated decimal integers."""
    ids = id_lists.flatten()
    id_strings = pa.array(np.arange(ids.to_numpy().max(initial=0) + 1)).cast(
        pa.string()
    )
    string_lists = pa.LargeListArray.from_arrays(
        batches.list_offsets(id_lists), id_strings.take(ids)
    )
    lines = batches.iter_utf8_bytes(pc.binary_join(string_lists, ","))
    return pa.array((hashlib.sha256(line).hexdigest() for line in lines), pa.string())
