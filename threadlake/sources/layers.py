"""Table definitions by layer. Each layer is stored in a directory, which layers may share."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from threadlake import schemas
from threadlake.schemas import COMMENTS, STORIES
from threadlake.sources.tables import PARQUET, BatchTable, HourlyTable, Layout, Table
from threadlake.sources.versions import (
    IDS_PER_BLOCK,
    FollowedTable,
    MergeableTable,
    VersionedTable,
)


@dataclass(frozen=True)
class StorageConfig:
    """Storage settings for a layer's tables. Set `mergeable` to allow merges between rebuilds."""

    file_format: str = PARQUET
    mergeable: bool = False
    ids_per_block: int = IDS_PER_BLOCK

    def table(
        self,
        spark: SparkSession,
        folder: str,
        layout: type[Layout],
        name: str,
        schema: str,
    ) -> Layout:
        """Return a `layout` table, using `MergeableTable` for `FollowedTable` if `mergeable`."""
        if self.mergeable and layout is FollowedTable:
            return MergeableTable(
                spark, folder, name, schema, self.file_format, self.ids_per_block
            )
        return layout(spark, folder, name, schema, self.file_format)


DEFAULT_STORAGE = StorageConfig()


class ApiTables:
    """Data fetched from the site's API: front page rankings and per-item responses."""

    def __init__(self, spark: SparkSession, folder: str):
        self.polls = Table(spark, folder, "front_page_polls", schemas.FRONT_PAGE_POLLS)
        self.responses = Table(spark, folder, "api_responses", schemas.API_RESPONSES)


class LanguageResources:
    """Lookup tables for text processing and training data for models."""

    def __init__(self, spark: SparkSession, folder: str):
        self.lexicon = Table(
            spark, folder, "sentiment_lexicon", schemas.SENTIMENT_LEXICON
        )
        self.stop_words = Table(spark, folder, "stop_words", schemas.STOP_WORDS)
        self.lemmas = Table(spark, folder, "lemma_forms", schemas.LEMMA_FORMS)
        self.names = Table(spark, folder, "entity_names", schemas.ENTITY_NAMES)
        self.vectors = Table(spark, folder, "word_vectors", schemas.WORD_VECTORS)
        self.ratings = Table(spark, folder, "comment_labels", schemas.COMMENT_LABELS)
        self.tagged = Table(spark, folder, "tagged_sentences", schemas.TAGGED_SENTENCES)


class Bronze:
    """All ingested records, parsed but not cleaned."""

    def __init__(
        self, spark: SparkSession, folder: str, storage: StorageConfig = DEFAULT_STORAGE
    ):
        table = partial(storage.table, spark, folder)
        self.stories = table(
            BatchTable, "raw_stories", schemas.build_raw_schema(STORIES)
        )
        self.comments = table(
            BatchTable, "raw_comments", schemas.build_raw_schema(COMMENTS)
        )
        self.rejects = table(BatchTable, "rejects", schemas.REJECTS)
        self.by_topic = {STORIES: self.stories, COMMENTS: self.comments}


class Silver:
    """Cleaned, deduplicated items, plus append-only feeds for streaming consumers."""

    def __init__(
        self, spark: SparkSession, folder: str, storage: StorageConfig = DEFAULT_STORAGE
    ):
        table = partial(storage.table, spark, folder)
        self.stories = table(FollowedTable, "stories", schemas.CLEAN_STORIES)
        self.comments = table(FollowedTable, "comments", schemas.CLEAN_COMMENTS)
        self.story_feed = table(BatchTable, "story_feed", schemas.STORY_FEED)
        self.comment_feed = table(BatchTable, "comment_feed", schemas.COMMENT_FEED)
        self.story_features = table(
            VersionedTable, "story_features", schemas.STORY_FEATURES
        )
        self.comment_features = table(
            VersionedTable, "comment_features", schemas.COMMENT_FEATURES
        )
        self.by_topic = {STORIES: self.stories, COMMENTS: self.comments}


class Gold:
    """Labelled comments and the reports derived from them by batch or streaming jobs."""

    def __init__(
        self, spark: SparkSession, folder: str, storage: StorageConfig = DEFAULT_STORAGE
    ):
        table = partial(storage.table, spark, folder)
        report = partial(table, VersionedTable)
        labelled_schema = schemas.LABELLED_COMMENTS
        self.comments_sentiment = table(
            FollowedTable, "comments_sentiment", labelled_schema
        )
        self.entities = report("entities", schemas.ENTITY_COUNTS)
        self.keywords = report("keywords", schemas.KEYWORD_COUNTS)
        self.sentiment_by_domain = report(
            "sentiment_by_domain", schemas.DOMAIN_SENTIMENT
        )
        self.sentiment_windows = report("sentiment_windows", schemas.SENTIMENT_WINDOWS)
        self.learned_vectors = report("learned_vectors", schemas.LEARNED_VECTORS)

        self.label_feed = table(BatchTable, "label_feed", schemas.LABEL_FEED)
        self.sentiment_real_time = table(
            Table, "sentiment_real_time", schemas.SENTIMENT_WINDOWS
        )
        self.keywords_real_time = table(
            HourlyTable, "keywords_real_time", schemas.KEYWORD_WINDOWS
        )
        self.keywords_closed = table(
            BatchTable, "keywords_closed", schemas.CLOSED_KEYWORD_WINDOWS
        )
        self.domains_real_time = report("domains_real_time", schemas.DOMAIN_SENTIMENT)


def list_stored_tables(*layers: Bronze | Silver | Gold) -> list[Table]:
    """Return the tables in the given layers that exist in storage."""
    members = (member for layer in layers for member in vars(layer).values())
    return [
        member for member in members if isinstance(member, Table) and member.exists()
    ]
