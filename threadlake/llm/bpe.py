"""Byte-level BPE encoding via a table of distinct words, and decoding via a vocabulary lookup.

A corpus has far fewer distinct words than word occurrences, so each word is encoded once and its
token ids are joined back to its occurrences. The join has two parts. The most frequent words,
which would be hot keys, are broadcast up to a fixed size and joined map-side. All other words use
a shuffle join, so the word table can be arbitrarily large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    log2,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from threadlake.llm import batches
from threadlake.llm.frames import store, text_or_empty, join_lookup, workspace
from threadlake.llm.tokenizer import Tokenizer

COMMON_WORD_BYTES = 12 * 2**20
RARE_WORD_INDEX = -1
TEXT_KEY_COLUMNS = ("owner", "text_hash")


def build_word_table(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct `word` in `text` with its frequency (`uses`) and packed token `ids`."""
    if not tokenizer.encodes_by_word:
        raise ValueError(
            "a word table needs a byte-level BPE tokenizer without a normalizer"
        )
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def count_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            counts = tokenizer_bc.value.split_words(batch["text"])[0].value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "uses"])

    @arrow_udf("binary")
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(tokenizer_bc.value.encode_each(words.tolist()), pa.binary())

    texts = documents.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(count_words, "word string, uses bigint")
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    return word_counts.withColumn("ids", encode_words("word"))


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    common_word_bytes: int = COMMON_WORD_BYTES,
) -> DataFrame:
    """Add `ids`, the token ids of the full `text`, to a DataFrame with `doc_id` and `text`.

    All rows are preserved, including duplicates and null ids. Null or empty text yields no tokens.
    `common_word_bytes` limits the broadcast size and does not affect the result.
    """
    spark = documents.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    with workspace(spark) as materialize:
        words = materialize(build_word_table(documents, tokenizer))
        min_frequency = _common_word_threshold(words, common_word_bytes)
        is_common = col("uses") >= min_frequency
        common_words = (
            words.filter(is_common).toArrow().sort_by([("uses", "descending")])
        )
        common_words_bc = spark.sparkContext.broadcast(
            common_words.select(["word", "ids"]).combine_chunks()
        )
        sorted_by_position = sort_array(collect_list(struct("position", "ids")))
        rare_ids = store(
            _explode_rare_words(documents, tokenizer_bc, common_words_bc)
            .join(words.filter(~is_common), "word")
            .repartition(*TEXT_KEY_COLUMNS)
            .select(*TEXT_KEY_COLUMNS, "position", "ids")
            .distinct()
            .groupBy(*TEXT_KEY_COLUMNS)
            .agg(sorted_by_position["ids"].alias("ids"))
            .select(struct(*TEXT_KEY_COLUMNS).alias("key"), "ids")
        )

    # The final shuffle only needs the indices into the common word table, not the texts.
    indexed_df = documents.withColumn(
        "ids", _common_word_indices(tokenizer_bc, common_words_bc)
    )
    join_key = struct(*_text_key())
    return join_lookup(
        indexed_df,
        join_key,
        rare_ids,
        lambda rare: {"ids": _assemble_token_ids(common_words_bc, rare.ids)},
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `decoded`, the text decoded from `ids`, including special tokens.

    The id-to-piece lookup has one row per vocabulary entry. It is broadcast and applied per batch,
    which preserves token order without an explode or a shuffle. Null and unknown ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    pieces = tokenizer.pieces()
    vocab = pa.record_batch(
        {"id": pa.array(list(pieces), pa.int32()), "piece": [*pieces.values()]}
    )
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(vocab)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(ids.flatten(), vocab_bc.value["id"])
        token_bytes = vocab_bc.value["piece"].take(vocab_indices).fill_null(b"")
        texts = batches.iter_utf8_bytes(
            batches.concat_by_offsets(token_bytes, batches.list_offsets(ids))
        )
        return pa.array((text.decode(errors="replace") for text in texts), pa.string())

    return encoded_df.withColumn("decoded", decode_ids("ids"))


def _text_key() -> list[Column]:
    """Build a compact join key for a row's text. The hash only has to be unique per `doc_id`."""
    doc_key = coalesce(col("doc_id").try_cast("bigint"), xxhash64("doc_id"))
    return [
        column.alias(name)
        for column, name in zip((doc_key, xxhash64(text_or_empty())), TEXT_KEY_COLUMNS)
    ]


def _common_word_threshold(words: DataFrame, max_bytes: int) -> int:
    """Estimate the lowest frequency such that all words at or above it fit in `max_bytes`."""
    entry_bytes = octet_length("word") + octet_length("ids") + 8
    histogram = words.groupBy(floor(8 * log2("uses"))).agg(
        F.max("uses"), F.sum(entry_bytes)
    )
    for _, max_frequency, bucket_bytes in sorted(histogram.collect(), reverse=True):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return max_frequency + 1
    return 1


def _explode_rare_words(
    documents: DataFrame, tokenizer_bc: Broadcast, common_words_bc: Broadcast
) -> DataFrame:
    """Return one row per rare word occurrence, with its text key, `position` and `word`."""

    def find_rare_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            words, offsets = tokenizer_bc.value.split_words(batch["text"])
            is_common = pc.is_in(words, common_words_bc.value["word"]).to_numpy(
                zero_copy_only=False
            )
            rare_indices = np.flatnonzero(~is_common)
            row_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
            occurrences = (
                batch.select(TEXT_KEY_COLUMNS)
                .take(row_indices)
                .append_column("position", rare_indices - offsets[row_indices])
            )
            yield occurrences.append_column("word", words.take(rare_indices))

    texts = documents.select(*_text_key(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        find_rare_words, "owner bigint, text_hash bigint, position bigint, word string"
    )


def _common_word_indices(tokenizer_bc: Broadcast, common_words_bc: Broadcast) -> Column:
    """Return each word's index in the common word table, or `RARE_WORD_INDEX`, packed as binary."""

    @arrow_udf("binary")
    def index_words(texts: pa.Array) -> pa.Array:
        words, offsets = tokenizer_bc.value.split_words(texts)
        indices = (
            pc.index_in(words, common_words_bc.value["word"])
            .fill_null(RARE_WORD_INDEX)
            .to_numpy()
        )
        return batches.unflatten_bytes(indices, offsets * indices.itemsize)

    return index_words(text_or_empty())


def _assemble_token_ids(common_words_bc: Broadcast, rare_ids: Column) -> Column:
    """Build a text's token ids from the word indices in `ids` and its ordered rare word ids."""

    @arrow_udf("array<int>")
    def assemble_ids(packed_indices: pa.Array, rare_word_ids: pa.Array) -> pa.Array:
        data, offsets = batches.flatten_bytes(packed_indices)
        indices = data.view(np.int32).copy()
        lookup = pa.concat_arrays(
            [*common_words_bc.value["ids"].chunks, rare_word_ids.flatten()]
        )
        indices[indices == RARE_WORD_INDEX] = np.arange(
            len(common_words_bc.value), len(lookup)
        )
        return batches.unpack_ids(
            batches.concat_by_offsets(lookup.take(indices), offsets // indices.itemsize)
        )

    return assemble_ids("ids", rare_ids)
