"""Pack tokenized documents into fixed-length sequences using shortest-pack-first packing.

The plan is computed from the histogram of piece lengths alone (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021), so its size depends on the sequence length and not on
the corpus. Each piece is then assigned a slot by its rank among pieces of the same length.

Some histograms cannot be packed efficiently: two 600-token pieces never fit in a sequence of 1,024.
The least-filled patterns, those that exceed the padding budget, are therefore concatenated without
padding, and any piece that crosses a sequence boundary is split there.
"""

import heapq
import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode_outer,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    rpad,
    sequence,
    sort_array,
    substring,
    when,
    xxhash64,
)

from threadlake.llm.batches import TOKEN_ID_DTYPE
from threadlake.llm.frames import store, text_or_empty
from threadlake.llm.tokenizer import Tokenizer
from threadlake.operators.joins import get_salt_bucket_count

SEQUENCE_LENGTH = 1024
# The maximum padding, as a fraction of all tokens, allowed in order to avoid splitting pieces.
MAX_PADDING = 0.01
PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "ids")


class PackingPattern(NamedTuple):
    """A combination of piece `lengths` totalling `filled` tokens, repeated `sequences` times."""

    filled: int
    lengths: tuple[int, ...]
    sequences: int


class SlotRange(NamedTuple):
    """The slots that one pattern reserves for pieces of one length within a range of ranks.

    Positions are token offsets across all sequences. The pattern's packs are `stride` tokens apart.
    """

    slot_length: int
    first_rank: int
    end_rank: int
    first_position: int
    stride: int
    per_pack: int


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, split into pieces and assign them to sequences.

    Returns one row per piece: `doc_id`, `start` (token offset within the document), `length`,
    `doc_tokens`, `ids` (unsigned 32-bit, little-endian), `sequence_id` and `offset`. Excluding the
    last sequence, padding is at most `max_padding` times the token count; a document that fits in
    `capacity` is split only to stay within that limit.

    A null or empty text yields only the end id. Duplicate rows and rows with a null id are packed
    like any other, other columns are ignored, and empty input produces empty output.
    """
    return assign_to_sequences(
        split_into_pieces(documents, tokenizer, end_id, capacity), capacity, max_padding
    )


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of `capacity` ids, plus any remainder."""
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("binary")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.encode(texts)

    terminated_ids = concat(
        tokenize_udf(text_or_empty()), lit(struct.pack("<I", end_id))
    )
    starts = sequence(lit(0), _count_packed_ids("all_ids") - 1, lit(capacity))
    return (
        documents.select("doc_id", terminated_ids.alias("all_ids"))
        .withColumn("start", explode_outer(starts))
        .withColumn("ids", _slice_packed_ids("all_ids", col("start"), lit(capacity)))
        .withColumns(
            {
                "length": _count_packed_ids("ids"),
                "doc_tokens": _count_packed_ids("all_ids"),
            }
        )
        .select(*PIECE_COLUMNS)
    )


def assign_to_sequences(
    pieces: DataFrame, capacity: int, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of at most `capacity` ids, splitting as needed."""
    # Up to half of all pieces may be full length, so rank within salt buckets to avoid skew.
    salt = pmod(
        xxhash64("doc_id", "start", "doc_tokens"), lit(get_salt_bucket_count(pieces))
    )
    pieces = store(pieces.select(*PIECE_COLUMNS, salt.alias("lane")))
    bucket_counts = store(pieces.groupBy("length", "lane").count())
    histogram = dict(bucket_counts.groupBy("length").sum("count").collect())

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    ranked = (
        pieces.withColumn("place", row_number().over(bucket_window) - 1)
        .join(bucket_counts.withColumn("earlier", bucket_offset), ["length", "lane"])
        .withColumn("rank", col("earlier") + col("place"))
    )

    # There are at most 3 * capacity patterns, each with under sqrt(2 * capacity) distinct lengths.
    patterns = plan_patterns(histogram, capacity)
    plan = [
        slot_range._asdict()
        for slot_range in _allocate_slots(patterns, capacity, max_padding)
    ]
    schema = pa.schema([(name, pa.int64()) for name in SlotRange._fields])
    slots = broadcast(
        pieces.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))
    )
    rank, length = col("rank"), col("length")
    join_condition = (
        (length == slots.slot_length)
        & (rank >= slots.first_rank)
        & (rank < slots.end_rank)
    )
    slot_index = rank - slots.first_rank
    pack_index = call_function("div", slot_index, slots.per_pack)
    position = (
        slots.first_position
        + pack_index * slots.stride
        + slot_index % slots.per_pack * length
    )
    return _split_at_sequence_boundaries(
        ranked.join(slots, join_condition), position, capacity
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Compute packing patterns that hold `histogram[length]` pieces of each length.

    The longest pieces are placed first, each into the shortest pack if it fits. The remainder go
    into new packs, as many per pack as fit, so a very common short length also packs efficiently.
    """
    heap: list[PackingPattern] = []

    def push_pattern(lengths: tuple[int, ...], num_sequences: int) -> None:
        if lengths and num_sequences:
            heapq.heappush(heap, PackingPattern(sum(lengths), lengths, num_sequences))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0].filled + length <= capacity:
            shortest = heapq.heappop(heap)
            num_assigned = min(remaining, shortest.sequences)
            push_pattern(shortest.lengths, shortest.sequences - num_assigned)
            push_pattern((*shortest.lengths, length), num_assigned)
            remaining -= num_assigned
        per_pack = capacity // length
        push_pattern((length,) * per_pack, remaining // per_pack)
        push_pattern((length,) * (remaining % per_pack), 1)
    return sorted(heap, reverse=True)


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, its packed `ids` padded to `capacity`, and the
    `lengths` of its pieces in order, from which a trainer builds its attention mask."""
    pieces = sort_array(collect_list(F.struct("offset", "length", "ids")))
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids, capacity * TOKEN_ID_DTYPE.itemsize, lit(struct.pack("<I", pad_id))
    )
    return assigned_pieces.groupBy("sequence_id").agg(
        padded.alias("ids"), pieces["length"].alias("lengths")
    )


def _allocate_slots(
    patterns: list[PackingPattern], capacity: int, max_padding: float
) -> Iterator[SlotRange]:
    """Yield slot ranges for the patterns, fullest first, padding each while the budget allows."""
    next_rank: Counter[int] = Counter()
    padding_budget = max_padding * sum(
        pattern.filled * pattern.sequences for pattern in patterns
    )
    position = 0
    for pattern in patterns:
        padding_budget -= (capacity - pattern.filled) * pattern.sequences
        stride = capacity if padding_budget >= 0 else pattern.filled
        offset = 0
        for length, group in groupby(pattern.lengths):
            per_pack = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += per_pack * pattern.sequences
            yield SlotRange(
                length,
                first_rank,
                next_rank[length],
                position + offset,
                stride,
                per_pack,
            )
            offset += per_pack * length
        position += stride * pattern.sequences


def _split_at_sequence_boundaries(
    pieces: DataFrame, position: Column, capacity: int
) -> DataFrame:
    """Assign each piece to the sequence at its `position`, moving any overflow to the next one."""
    remaining_capacity = capacity - position % capacity
    length = col("length")
    head = F.struct(
        lit(0).cast("bigint").alias("skip"),
        least(remaining_capacity, length).alias("size"),
    )
    overflow = F.struct(
        remaining_capacity.alias("skip"), (length - remaining_capacity).alias("size")
    )
    parts = when(length > remaining_capacity, array(head, overflow)).otherwise(
        array(head)
    )
    skip, size = col("skip"), col("size")
    return pieces.select("*", inline(parts)).select(
        "doc_id",
        (col("start") + skip).alias("start"),
        size.alias("length"),
        "doc_tokens",
        _slice_packed_ids("ids", skip, size).alias("ids"),
        call_function("div", position + skip, lit(capacity)).alias("sequence_id"),
        ((position + skip) % capacity).alias("offset"),
    )


def _slice_packed_ids(ids_col: str, offset: Column, count: Column) -> Column:
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    return substring(
        ids_col,
        (offset * bytes_per_id + 1).cast("int"),
        (count * bytes_per_id).cast("int"),
    )


def _count_packed_ids(ids_col: str) -> Column:
    return (octet_length(ids_col) / TOKEN_ID_DTYPE.itemsize).cast("bigint")
