"""Wide silver tables for exploration: each item's latest record with derived flags and metrics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, least, length, lit, when

from threadlake.functions.numbers import safe_int_divide
from threadlake.functions.text import letter_count, word_count
from threadlake.operators.cleaning import is_flag_set, is_live, with_text_and_time
from threadlake.operators.copies import get_latest_records

FULL_POINTS = 10_000


@dataclass(frozen=True)
class QualityWeights:
    """Comment quality weights for length, having replies and letter ratio, out of `FULL_POINTS`.

    Integer points keep scores, thresholds and histogram bin edges exact.
    """

    per_word: int = 300
    counted_words: int = 20
    for_replies: int = 1_000
    for_letters: int = 3_000

    def score(self) -> Column:
        """Return the quality score in [0, 1]. Deleted, dead and empty comments score 0."""
        num_letters = letter_count(col("text_clean")).cast("bigint")
        points = (
            self.per_word * least("word_count", lit(self.counted_words))
            + self.for_replies * col("has_replies").cast("int")
            + safe_int_divide(self.for_letters * num_letters, col("char_count"))
        )
        return when(is_live() & col("has_text"), points).otherwise(0) / FULL_POINTS


def story_features(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each story, with raw and cleaned text and presence flags."""
    return with_text_and_time(get_latest_records(raw_df)).select(
        "id",
        "author",
        "title",
        "url",
        "score",
        col("descendants").alias("comment_count"),
        "posted_at",
        "text_raw",
        "text_clean",
        (coalesce("url", lit("")) != "").alias("has_url"),
        (col("text_clean") != "").alias("has_text"),
        "item_type",
    )


def comment_features(
    raw_df: DataFrame, weights: QualityWeights = QualityWeights()
) -> DataFrame:
    """Return each comment's latest record, even if removed, with lengths, flags and quality."""
    text = col("text_clean")
    feature_cols = {
        "has_text": text != "",
        "word_count": word_count(text),
        "char_count": length(text),
        "has_replies": coalesce(array_size("kids"), lit(0)) > 0,
        "is_deleted": is_flag_set("deleted"),
        "is_dead": is_flag_set("dead"),
    }
    enriched = with_text_and_time(get_latest_records(raw_df)).withColumns(feature_cols)
    return enriched.select(
        "id",
        "author",
        "parent",
        "posted_at",
        "text_raw",
        "text_clean",
        *feature_cols,
        weights.score().alias("quality_score"),
        "item_type",
    )
