"""Named entity extraction and reports for comments."""

from collections.abc import Callable, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    transform,
    translate,
    when,
    zip_with,
)

from threadlake.functions.text import select_matches, find_matches
from threadlake.operators.changes import compute_count_deltas, filter_text_changes
from threadlake.operators.counting import count_term_and_doc_frequencies
from threadlake.operators.gazetteer import Gazetteer
from threadlake.operators.sentiment import aggregate_sentiment

# Maps (`id`, `text_clean`) rows to (`id`, `start_pos`, `entity_text`, `entity_type`) rows, one
# per mention. A comment without mentions yields one row with `start_pos` 0 and null entity fields.
EntityFinder = Callable[[DataFrame], DataFrame]

ENTITY_KEY = ("entity_text", "entity_type")
CHARTED_TYPES = ("ORG", "PRODUCT", "PERSON")
UNKNOWN_TYPE = "MISC"

CAPITALISED_WORD_PATTERN = r"\p{Upper}(?<!\p{Alnum}.)\p{Lower}++(?!\p{Alnum})"
CAPITALISED_PHRASE_PATTERN = (
    rf"{CAPITALISED_WORD_PATTERN}(?: {CAPITALISED_WORD_PATTERN})++"
)


def get_mention_order() -> list[Column]:
    """Return the sort order for entity reports: most mentioned first."""
    return [desc("mentions"), *(asc(name) for name in ENTITY_KEY)]


def count_mentions(comments: DataFrame, find: EntityFinder) -> DataFrame:
    """Count the `mentions` of each entity found in the comments."""
    mentions = find(comments).filter(col("entity_text").isNotNull())
    return mentions.groupBy(*ENTITY_KEY).agg(count("*").alias("mentions"))


def get_top_entities(
    counts: DataFrame, types: Sequence[str] = CHARTED_TYPES, limit: int = 15
) -> DataFrame:
    """Return the most mentioned entities of the given types."""
    return (
        counts.filter(col("entity_type").isin(*types))
        .orderBy(*get_mention_order())
        .limit(limit)
    )


def aggregate_entity_sentiment(
    labelled: DataFrame, gazetteer: Gazetteer, min_comments: int = 5
) -> DataFrame:
    """Aggregate comment sentiment by entity, counting each comment once per entity it mentions."""
    entity_text = explode(array_distinct(select_matches(col("pieces"))))
    mentions = gazetteer.cut_at_mentions(labelled).withColumn(
        "entity_text", entity_text
    )
    entity_stats = aggregate_sentiment(mentions, "entity_text").filter(
        col("comment_count") >= min_comments
    )
    return gazetteer.names.join(entity_stats, "entity_text")


def count_unlisted(comments: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Count gazetteer candidates: capitalised phrases that do not overlap a known mention.

    Known mentions are masked by replacing each letter with a different one of the same case. This
    preserves phrase positions, so only phrases that overlap no mention are unchanged.
    """

    def mask_mention(segment: Column, index: Column) -> Column:
        masked = translate(
            segment, ascii_letters, ascii_lowercase[::-1] + ascii_uppercase[::-1]
        )
        return when(index % 2 == 1, masked).otherwise(segment)

    def extract_phrases(segments: Column) -> Column:
        return find_matches(array_join(segments, ""), CAPITALISED_PHRASE_PATTERN)

    unchanged = zip_with(
        extract_phrases(col("pieces")),
        extract_phrases(transform("pieces", mask_mention)),
        lambda original, masked: when(original == masked, original),
    )
    segmented = gazetteer.cut_at_mentions(comments)
    candidates = segmented.select(array_compact(unchanged).alias("unlisted"))
    counts = count_term_and_doc_frequencies(
        candidates, "unlisted", "entity_text", "mentions"
    )
    return counts.withColumn("entity_type", lit(UNKNOWN_TYPE)).select(
        *ENTITY_KEY, "mentions", "comment_count"
    )


def compute_mention_changes(
    counts: DataFrame, change_feed: DataFrame, find: EntityFinder
) -> DataFrame:
    """Return each entity's mention count before and after applying a comment change feed.

    Only changed comments are scanned: old mentions are subtracted and new ones are added.
    """
    deltas = compute_count_deltas(
        filter_text_changes(change_feed),
        lambda df: count_mentions(df, find),
        ["mentions"],
    )
    mentions = col("mentions")
    return (
        counts.select(*ENTITY_KEY, mentions.alias("before"), mentions.alias("after"))
        .union(deltas.select(*ENTITY_KEY, lit(0), mentions))
        .groupBy(*ENTITY_KEY)
        .agg(
            F.sum("before").alias("mentions_before"),
            F.sum("after").alias("mentions_after"),
        )
    )
