"""Declared schemas of the site's JSON items and of every table that is read or stored."""

STORIES = "stories"
COMMENTS = "comments"

# The JSON fields of the items on each topic, with the types that they are read as.
ITEM_FIELDS = {
    STORIES: {
        "id": "bigint",
        "type": "string",
        "by": "string",
        "time": "bigint",
        "title": "string",
        "url": "string",
        "text": "string",
        "score": "int",
        "descendants": "int",
        "kids": "array<bigint>",
    },
    COMMENTS: {
        "id": "bigint",
        "type": "string",
        "by": "string",
        "time": "bigint",
        "text": "string",
        "parent": "bigint",
        "kids": "array<bigint>",
        "deleted": "boolean",
        "dead": "boolean",
    },
}

# JSON fields that are stored under another column name.
FIELD_TO_COLUMN = {
    "type": "item_type",
    "by": "author",
    "time": "unix_time",
    "text": "text_raw",
}


def column_of(field: str) -> str:
    """The name of the column that holds a JSON field."""
    return FIELD_TO_COLUMN.get(field, field)


def build_raw_schema(topic: str) -> str:
    """The schema of a raw table: the item's fields, and where and when the record arrived."""
    item = ", ".join(
        f"{column_of(field)} {kind}" for field, kind in ITEM_FIELDS[topic].items()
    )
    return f"""{item}, posted_at timestamp_ntz, src_partition int, src_offset bigint,
        sent_at timestamp_ntz, ingested_at timestamp_ntz, batch_no bigint"""


# Collected from the site.
TOPIC_RECORDS = """src_partition int, src_offset bigint, sent_at timestamp_ntz,
    msg_key binary, msg_value binary, topic string"""
FRONT_PAGE_POLLS = "poll_id bigint, polled_at timestamp_ntz, story_ids array<bigint>"
API_RESPONSES = "item_id bigint, body string"

# Word lists and training data.
SENTIMENT_LEXICON = "word string, weight int"
STOP_WORDS = "word string"
LEMMA_FORMS = "form string, lemma string"
ENTITY_NAMES = "phrase string, entity_type string"
WORD_VECTORS = "word string, embedding array<float>"
COMMENT_LABELS = "id bigint, sentiment string, holdout boolean"
TAGGED_SENTENCES = (
    "sentence_id bigint, tokens array<string>, tags array<string>, holdout boolean"
)

# Bronze.
REJECTS = """topic string, src_partition int, src_offset bigint, sent_at timestamp_ntz,
    msg_value binary, reason string, batch_no bigint"""

# Silver.
CLEAN_STORIES = """id bigint, author string, title string, url string, domain string, score int,
    descendants int, text_clean string, posted_at timestamp_ntz, ingested_at timestamp_ntz"""
CLEAN_COMMENTS = """id bigint, author string, parent bigint, text_clean string,
    posted_at timestamp_ntz, ingested_at timestamp_ntz"""
STORY_FEED = f"{CLEAN_STORIES}, batch_no bigint"
COMMENT_FEED = f"{CLEAN_COMMENTS}, batch_no bigint"
STORY_FEATURES = """id bigint, author string, title string, url string, score int,
    comment_count int, posted_at timestamp_ntz, text_raw string, text_clean string,
    has_url boolean, has_text boolean, item_type string"""
COMMENT_FEATURES = """id bigint, author string, story_id bigint, parent bigint,
    posted_at timestamp_ntz, text_raw string, text_clean string, has_text boolean,
    word_count int, char_count int, has_replies boolean, is_deleted boolean, is_dead boolean,
    quality_score double, item_type string"""

# Gold.
LABELLED_COMMENTS = """id bigint, author string, parent bigint, text_clean string,
    posted_at timestamp_ntz, sentiment_result string"""
LABEL_FEED = f"{LABELLED_COMMENTS}, batch_no bigint"
ENTITY_COUNTS = "entity_text string, entity_type string, mentions bigint"
ENTITY_COUNT_CHANGES = """entity_text string, entity_type string, mentions_before bigint,
    mentions_after bigint"""
KEYWORD_COUNTS = "keyword string, occurrences bigint"
DOMAIN_SENTIMENT = """domain string, comment_count bigint, positive bigint, negative bigint,
    positive_pct double"""
SENTIMENT_WINDOWS = """window_start timestamp_ntz, window_end timestamp_ntz, total_comments bigint,
    positive_count bigint, negative_count bigint, positive_ratio double"""
KEYWORD_WINDOWS = """window_start timestamp_ntz, window_end timestamp_ntz, keyword string,
    occurrences bigint"""
CLOSED_KEYWORD_WINDOWS = f"{KEYWORD_WINDOWS}, batch_no bigint"
LEARNED_VECTORS = "word string, occurrences bigint, embedding array<float>"

# What streams keep between batches.
SEEN_IDS = "id bigint, seen_in bigint"
LATEST_ARRIVALS = """id bigint,
    arrival struct<ingested_at timestamp_ntz, src_offset bigint, src_partition int>"""
KEYWORD_PANES = "pane_start bigint, keyword string, occurrences bigint, last_use bigint"
STORY_SENTIMENT_COUNTS = """id bigint, domain string, ingested_at timestamp_ntz, comment_count bigint,
    positive bigint, negative bigint"""
