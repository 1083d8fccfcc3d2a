"""Extract plain text from the site's HTML and domains from its URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

# Cleaning rules: the tag pattern, the HTML entities in decoding order (so a double-escaped
# "&amp;lt;" becomes "<"), and the pattern that captures a URL's domain.
TAG_PATTERN = r"<[^>]+>"
HTML_ENTITIES = {
    "&#x27;": "'",
    "&#x2F;": "/",
    "&quot;": '"',
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
}
LINK_DOMAIN_PATTERN = r"https?://(?:www\.)?([^/]+)"

# Matches up to and including the next tag. Anchoring to the end of the previous match makes it
# stop at the first unclosed "<"; retrying from each one would take quadratic time.
UP_TO_NEXT_TAG_PATTERN = rf"\G((?:[^<]++|<>)*+){TAG_PATTERN}"
# Matches any run of whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def plain_text(html: Column) -> Column:
    """Strip tags, normalize whitespace and decode HTML entities. Returns '' for null input.

    Many texts have no tags or no entities, so a much cheaper substring check is used to skip
    those steps.
    """
    tags_as_spaces = regexp_replace(html, UP_TO_NEXT_TAG_PATTERN, "$1 ")
    stripped = when(html.contains("<"), tags_as_spaces).otherwise(html)
    normalized = trim(regexp_replace(stripped, IRREGULAR_WHITESPACE_PATTERN, " "))
    decoded = normalized
    for entity, character in HTML_ENTITIES.items():
        decoded = replace(decoded, lit(entity), lit(character))
    return coalesce(when(html.contains("&"), decoded).otherwise(normalized), lit(""))


def has_visible_text(html: Column) -> Column:
    """Check whether `plain_text` would be non-empty, stopping at the first visible character."""
    return html.isNotNull() & ~html.rlike(rf"\A(?:{TAG_PATTERN}|\s)*+\z")


def link_domain(url: Column) -> Column:
    """Extract the host of the first HTTP(S) URL without a leading "www.", or '' if none matches."""
    return regexp_extract(url, LINK_DOMAIN_PATTERN, 1)
