"""Sentence splitting, tokenisation and keyword extraction for cleaned comments.

A keyword is a lower-cased, lemmatised word that is not a stop word.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    length,
    lower,
    posexplode,
)

from threadlake.functions.text import fold_case, extract_ascii_words, sentences, words
from threadlake.operators.counting import count_term_and_doc_frequencies
from threadlake.operators.word_maps import MAX_INLINE_ENTRIES, WordMap

TOP_KEYWORDS = 50
MIN_REPORTED_KEYWORD_LENGTH = 3


class KeywordRules:
    """A lookup table of word replacements: empty for a stop word, otherwise the word's lemma."""

    def __init__(
        self,
        stop_words: DataFrame,
        lemmas: DataFrame,
        max_inline: int = MAX_INLINE_ENTRIES,
    ):
        stop_rules = stop_words.select(
            fold_case(col("word")), array().cast("array<string>")
        )
        rules = stop_rules.union(lemmas.select("form", array("lemma"))).toDF(
            "word", "value"
        )
        # The empty array sorts first, so a stop word that also has a lemma is dropped.
        self.table = rules.groupBy("word").agg(F.min("value").alias("value"))
        self._max_inline = max_inline

    @cached_property
    def word_map(self) -> WordMap:
        return WordMap(self.table, self._max_inline)

    @property
    def is_inline(self) -> bool:
        return self.word_map.is_inline


def split_sentences(comments: DataFrame) -> DataFrame:
    """Return one row per sentence, numbered from 1 within each comment."""
    exploded = posexplode(sentences(col("text_clean"))).alias("at", "sentence")
    return comments.select("id", exploded).select(
        "id", (col("at") + 1).alias("sentence_no"), "sentence"
    )


def explode_words(comments: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per `word` occurrence, along with the comment's `passthrough_cols`."""
    return comments.select(
        *passthrough_cols, explode(words(col("text_clean"))).alias("word")
    )


def count_words(comments: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `word`."""
    return explode_words(comments).groupBy("word").agg(count("*").alias("occurrences"))


def annotate_tokens(comments: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return one row per token with its position, text, lower-case form, stop flag and keyword."""
    tokens = comments.select(
        "id", posexplode(extract_ascii_words(col("text_clean"))).alias("at", "token")
    )
    keyword = _normalise_keyword(col("word"), col("value"))
    return rules.word_map.add_value(tokens.withColumn("word", lower("token"))).select(
        "id",
        (col("at") + 1).alias("token_no"),
        "token",
        col("word").alias("normalized"),
        keyword.isNull().alias("is_stop"),
        keyword.alias("keyword"),
    )


def with_keywords(comments: DataFrame, rules: KeywordRules) -> DataFrame:
    """Add `keywords`, an array of each comment's keywords in text order, including duplicates."""
    return rules.word_map.add_array(
        comments, "keywords", words(col("text_clean")), _normalise_keyword
    )


def explode_keywords(
    comments: DataFrame, rules: KeywordRules, *passthrough_cols: str
) -> DataFrame:
    """Return one row per `keyword` occurrence, along with the comment's `passthrough_cols`."""
    tokens = rules.word_map.add_value(explode_words(comments, "id", *passthrough_cols))
    keyword = explode(_get_replacement(col("word"), col("value")))
    return tokens.select(*passthrough_cols, keyword.alias("keyword"))


def is_reportable_keyword() -> Column:
    """Return whether `keyword` is long enough for the corpus-wide reports."""
    return length("keyword") >= MIN_REPORTED_KEYWORD_LENGTH


def count_keywords(comments: DataFrame, rules: KeywordRules) -> DataFrame:
    """Count each reportable keyword's occurrences and the comments that contain it."""
    keywords_df = with_keywords(comments, rules)
    return count_term_and_doc_frequencies(
        keywords_df, "keywords", "keyword", "occurrences"
    ).filter(is_reportable_keyword())


def keyword_occurrences(comments: DataFrame, rules: KeywordRules) -> DataFrame:
    """Count reportable keyword occurrences, pre-aggregating by word to apply each rule once."""
    return (
        count_words(comments)
        .join(rules.table, "word", "left")
        .withColumn("keyword", _normalise_keyword(col("word"), col("value")))
        .filter(is_reportable_keyword())
        .groupBy("keyword")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def get_most_frequent(counts: DataFrame, limit: int = TOP_KEYWORDS) -> DataFrame:
    return counts.orderBy(desc("occurrences"), "keyword").limit(limit)


def get_top_keywords(
    comments: DataFrame, rules: KeywordRules, limit: int = TOP_KEYWORDS
) -> DataFrame:
    """Return the most frequent keywords in the comments."""
    return get_most_frequent(keyword_occurrences(comments, rules), limit)


def _get_replacement(word: Column, rule: Column) -> Column:
    return coalesce(rule, array(word))


def _normalise_keyword(word: Column, rule: Column) -> Column:
    return get(_get_replacement(word, rule), 0)
