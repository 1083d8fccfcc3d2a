"""A named entity tagger trained on annotated sentences.

Each token is classified by naive Bayes using features of the token and its neighbours, so unseen
entities can be recognised by shape and context. Tags follow the BIO scheme: 'B-' plus a type
begins an entity, 'I-' continues it and 'O' is outside any entity.

The model is a table of counts: training is one aggregation and inference one join. MLlib's naive
Bayes is not used because it treats every unseen feature as evidence for the rarest tag, causing
many false positives on unfamiliar text. Here unseen features are ignored.

Two lookups filter out most tokens before scoring: a token is tagged 'O' if its word never occurred
in an entity and its shape context occurred often, but never for an entity token. Both lookup
tables are built during training.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    lag,
    last,
    length,
    lit,
    ltrim,
    map_from_entries,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from threadlake.functions.text import find_matches, segment_end_positions
from threadlake.models.clues import hash_token_features, tokens_with_context
from threadlake.operators.joins import lookup_join
from threadlake.sources.scratch import materialize, workspace

OUTSIDE = "O"
MAX_TAGS = 1_000
MAX_BROADCAST_BYTES = 200 * 2**20
# A task holds its text ids and the scores of their candidate tokens (all tokens in the worst case),
# so the task count must scale with both the number and the length of the texts.
TEXTS_PER_TASK = 20_000
TOKENS_PER_TASK = 250_000
# Pseudocount added to each feature, distributed across tags in proportion to their priors.
SMOOTHING = 0.1
MIN_NON_ENTITY_OCCURRENCES = 20

# Matches a token with its leading spaces, so concatenating the matches reconstructs the text.
TOKEN_WITH_SPACES_PATTERN = r" *+(?:\p{javaLetterOrDigit}+|\.\.\.|[^ ])"


class NonEntityFilter(NamedTuple):
    """Lookup tables of non-entity shape contexts (`setting`) and known entity words (`word`)."""

    settings: DataFrame
    name_words: DataFrame

    def left_open(self, tokens: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Return the candidate tokens, dropping those the lookups identify as non-entities."""
        contexts = self.settings.withColumn("is_plain", lit(True))
        entity_words = self.name_words.withColumn("was_named", lit(True))
        context_flagged = lookup_join(
            tokens, contexts, "setting", "left", tasks=num_tasks
        )
        flagged = lookup_join(
            context_flagged, entity_words, "word", "left", tasks=num_tasks
        )
        return flagged.filter("is_plain IS NULL OR was_named")


class NameTagger:
    """An entity finder for comments that can also tag tokenized sentences.

    `counts` holds the number of candidate training tokens (`count`) per feature (`clue`) and `tag`.
    """

    def __init__(self, counts: DataFrame, non_entity_filter: NonEntityFilter):
        self.counts = counts
        self.plain = non_entity_filter
        per_tag = (
            counts.groupBy("tag").agg(F.sum("count"), F.count("*")).take(MAX_TAGS + 1)
        )
        if len(per_tag) > MAX_TAGS:
            raise ValueError(
                f"the training sentences use more than {MAX_TAGS} different tags"
            )
        tags, tag_counts, row_counts = zip(*sorted(per_tag) or [(OUTSIDE, 1, 0)])
        self._priors = {
            tag: count / sum(tag_counts) for tag, count in zip(tags, tag_counts)
        }
        # The row count is an upper bound on the number of features, each with one value per tag.
        self._fits_broadcast = (
            sum(row_counts) * 8 * (len(tags) + 1) <= MAX_BROADCAST_BYTES
        )

    def __call__(self, comments: DataFrame) -> DataFrame:
        """Return one row per mention, or one with `start_pos` 0 for a comment with no mentions."""
        split_text = find_matches(col("text_clean"), TOKEN_WITH_SPACES_PATTERN)
        segments = col("pieces")
        num_tasks = _estimate_task_count(comments, split_text)
        texts = comments.repartition(num_tasks, "id")
        tokenized = texts.withColumn("pieces", split_text).select(
            "id",
            transform(segments, lambda segment: ltrim(segment)).alias("tokens"),
            segments.alias("piece"),
            segment_end_positions(segments).alias("end"),
        )
        sorted_segments = sort_array(collect_list(struct("at", "piece")))["piece"]
        mentions = (
            self._name_tokens(tokenized, num_tasks, "piece", "end")
            .groupBy("id", "name")
            .agg(
                F.min(col("end") - length(ltrim("piece")) + 1).alias("start_pos"),
                ltrim(array_join(sorted_segments, "")).alias("entity_text"),
            )
            .select("id", "start_pos", "entity_text", "name.entity_type")
        )
        # A downstream filter on mentions makes this an inner join, so Spark may broadcast all ids.
        # With the hint, each task holds only its own partition of ids and neither side is sorted.
        ids = texts.select("id").hint("shuffle_hash")
        return ids.join(mentions, "id", "left").fillna({"start_pos": 0})

    def tag(self, sentences: DataFrame) -> DataFrame:
        """Add `predicted_tags`, one per token, to rows of `sentence_id` and `tokens`."""
        num_tasks = _estimate_task_count(sentences, col("tokens"))
        sentences = sentences.repartition(num_tasks, "sentence_id")
        texts = sentences.select(col("sentence_id").alias("id"), "tokens")
        prefix = when(col("at") == col("name.at"), "B-").otherwise("I-")
        entry = struct("at", concat(prefix, "name.entity_type"))
        predictions = (
            self._name_tokens(texts, num_tasks)
            .groupBy(col("id").alias("sentence_id"))
            .agg(map_from_entries(collect_list(entry)).alias("found"))
        )
        tags = transform(
            "tokens", lambda _, pos: coalesce(col("found")[pos], lit(OUTSIDE))
        )
        tagged = sentences.join(predictions, "sentence_id", "left")
        return tagged.select(*sentences.columns, tags.alias("predicted_tags"))

    def save(self, path: str) -> None:
        """Save the model to a new path."""
        for name, table in {"counts": self.counts, **self.plain._asdict()}.items():
            table.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NameTagger":
        filter_tables = (
            spark.read.parquet(f"{path}/{name}") for name in NonEntityFilter._fields
        )
        return cls(
            spark.read.parquet(f"{path}/counts"), NonEntityFilter(*filter_tables)
        )

    def _name_tokens(
        self, texts: DataFrame, num_tasks: int, *aligned_cols: str
    ) -> DataFrame:
        """Return the entity tokens, each with its entity's start position and type in `name`.

        An 'I-' tag that does not follow an entity starts one, and an entity takes the type of its
        first token. Every step groups by `id`, so texts already split by `id` into `num_tasks`
        partitions are not shuffled again.
        """
        pos, tag = col("at"), col("tag")
        window = Window.partitionBy("id").orderBy(pos)
        is_start = tag.startswith("B-") | ~lag(pos).over(window).eqNullSafe(pos - 1)
        entity_start = when(
            is_start, struct(pos, substr(tag, lit(3)).alias("entity_type"))
        )
        tokens = self.plain.left_open(
            tokens_with_context(texts, *aligned_cols), num_tasks
        )
        return (
            self._likeliest_tags(tokens, num_tasks, "id", "at", *aligned_cols)
            .filter(tag != OUTSIDE)
            .withColumn("name", entity_start)
            .withColumn("name", last("name", ignorenulls=True).over(window))
        )

    def _likeliest_tags(
        self, tokens: DataFrame, num_tasks: int, *group_cols: str
    ) -> DataFrame:
        priors = {
            f"tag_{index}": prior for index, prior in enumerate(self._priors.values())
        }
        weight_exprs = (
            f"log1p({tag} / {SMOOTHING * prior}D) {tag}"
            for tag, prior in priors.items()
        )
        scores = (
            expr(f"nvl(sum({tag}), 0) + ln({prior}D)") for tag, prior in priors.items()
        )
        feature_counts = (
            self.counts.groupBy("clue").pivot("tag", list(self._priors)).sum("count")
        )
        feature_weights = feature_counts.toDF("clue", *priors).selectExpr(
            "clue", *weight_exprs
        )
        features = tokens.select(
            *group_cols, explode_outer(hash_token_features()).alias("clue")
        )
        if self._fits_broadcast:
            weighted = features.join(broadcast(feature_weights), "clue", "left")
        else:
            weighted = lookup_join(
                features, feature_weights, "clue", "left", tasks=num_tasks
            )
        scored = weighted.groupBy(*group_cols).agg(array(*scores).alias("scores"))
        best_index = array_position("scores", array_max("scores")) - 1
        return scored.select(
            *group_cols, lit(list(self._priors))[best_index].alias("tag")
        )


def _estimate_task_count(texts: DataFrame, tokens: Column) -> int:
    cores = texts.sparkSession.sparkContext.defaultParallelism
    text_count, token_count = texts.agg(F.count("*"), F.sum(size(tokens))).first()
    required_tasks = max(
        text_count / TEXTS_PER_TASK, (token_count or 0) / TOKENS_PER_TASK
    )
    return max(cores, math.ceil(required_tasks))


def filter_valid_sentences(tagged: DataFrame, holdout: bool) -> DataFrame:
    """Return the training or holdout sentences that have exactly one tag per token."""
    no_nulls = [size(array_compact(name)) == size(name) for name in ("tokens", "tags")]
    is_aligned = (size("tags") == size("tokens")) & no_nulls[0] & no_nulls[1]
    return tagged.filter((col("holdout") == holdout) & is_aligned)


def fit_tagger(tagged: DataFrame) -> NameTagger:
    """Fit a tagger on the training split. Malformed tags are treated as 'O'."""
    training = (
        filter_valid_sentences(tagged, holdout=False)
        .select(col("sentence_id").alias("id"), "tokens", col("tags").alias("mark"))
        .repartition("id")
    )
    raw_tag = col("mark")
    tag = when(raw_tag.like("B-_%") | raw_tag.like("I-_%"), raw_tag).otherwise(OUTSIDE)
    is_entity = col("tag") != OUTSIDE
    with workspace(tagged.sparkSession) as materialize_temp:
        tokens = materialize_temp(
            tokens_with_context(training, "mark").withColumn("tag", tag)
        )
        is_non_entity = (F.count("*") >= MIN_NON_ENTITY_OCCURRENCES) & ~bool_or(
            is_entity
        )
        contexts = (
            tokens.groupBy("setting")
            .agg(is_non_entity.alias("is_plain"))
            .filter("is_plain")
        )
        entity_words = tokens.filter(is_entity).select("word").distinct()
        non_entity_filter = NonEntityFilter(
            materialize(contexts.select("setting")), materialize(entity_words)
        )
        features = non_entity_filter.left_open(tokens).select(
            explode_outer(hash_token_features()).alias("clue"), "tag"
        )
        return NameTagger(
            materialize(features.groupBy("clue", "tag").count()), non_entity_filter
        )
