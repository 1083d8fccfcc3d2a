"""Access to the input data directory for predefined queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadlake.jobs.gold import TextProcessors
from threadlake.operators import cleaning, features
from threadlake.operators.gazetteer import Gazetteer
from threadlake.operators.keywords import KeywordRules
from threadlake.operators.sentiment import LexiconLabeller
from threadlake.operators.threads import find_roots
from threadlake.operators.word_maps import LookupConsumer
from threadlake.sources.lake import Lake
from threadlake.sources.layers import (
    Bronze,
    ApiTables,
    LanguageResources,
    StorageConfig,
)
from threadlake.sources.scratch import materialize
from threadlake.sources.topics import FileTopics
from threadlake.sources.versions import FollowedTable

# Each id block holds roughly half a day of the site's items.
MERGEABLE_STORAGE = StorageConfig(mergeable=True, ids_per_block=2**13)


class Inputs:
    """The tables in a data directory, plus commonly used derived DataFrames and text processors."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.fetched = ApiTables(spark, data_dir)
        self.topics = FileTopics(spark, data_dir)
        self.bronze = Bronze(spark, data_dir)
        self.language = LanguageResources(spark, data_dir)

    def raw_stories(self) -> DataFrame:
        return self.bronze.stories.read()

    def raw_comments(self) -> DataFrame:
        return self.bronze.comments.read()

    def stories(self) -> DataFrame:
        return cleaning.clean_stories(self.raw_stories())

    def comments(self) -> DataFrame:
        return cleaning.clean_comments(self.raw_comments())

    def comments_for(self, processor: LookupConsumer) -> DataFrame:
        """Return cleaned comments, materialized if `processor` would otherwise recompute them."""
        return self.comments() if processor.is_inline else materialize(self.comments())

    def analyse(
        self, operator: Callable[..., DataFrame], processor: LookupConsumer
    ) -> DataFrame:
        """Apply `operator` to the cleaned comments using `processor`."""
        return operator(self.comments_for(processor), processor)

    def comments_stored_in(self, lake: Lake) -> FollowedTable:
        """Overwrite the lake's silver comments table with cleaned comments and return the table."""
        lake.silver.comments.replace(self.comments())
        return lake.silver.comments

    def story_features(self) -> DataFrame:
        return features.story_features(self.raw_stories())

    def comment_features(self) -> DataFrame:
        return features.comment_features(self.raw_comments())

    def roots(self) -> DataFrame:
        return find_roots(self.raw_comments(), self.raw_stories())

    def labeller(self) -> LexiconLabeller:
        return LexiconLabeller(self.language.lexicon.read())

    def labelled_comments(self) -> DataFrame:
        labeller = self.labeller()
        return labeller(self.comments_for(labeller))

    def gazetteer(self) -> Gazetteer:
        return Gazetteer(self.language.names.read())

    def keyword_rules(self) -> KeywordRules:
        return KeywordRules(
            self.language.stop_words.read(), self.language.lemmas.read()
        )

    def tools(self) -> TextProcessors:
        return TextProcessors(self.labeller(), self.gazetteer(), self.keyword_rules())
