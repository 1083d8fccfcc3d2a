"""Adapters for pretrained language models saved as Spark ML transformers.

The model must read `text_clean` and add an array of annotations: structs with a `result`, a
0-based `begin` and a `metadata` map. The adapters wrap it as a labeller or an entity finder for
use in any batch job, and in streaming jobs if the model works row by row.
"""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode_outer, get, lit

from threadlake.operators.entities import EntityFinder
from threadlake.operators.sentiment import NEUTRAL, Labeller


def annotation_labeller(model: Transformer, column: str = "sentiment") -> Labeller:
    """Build a labeller that uses each comment's first annotation result, defaulting to neutral."""

    def label_comments(comments: DataFrame) -> DataFrame:
        result = coalesce(get(col(column), 0)["result"], lit(NEUTRAL))
        return model.transform(comments).select(
            *comments.columns, result.alias("sentiment_result")
        )

    return label_comments


def annotation_finder(model: Transformer, column: str = "entities") -> EntityFinder:
    """Build a finder that emits one mention per annotation, typed by its "entity" metadata."""

    def find_entities(comments: DataFrame) -> DataFrame:
        annotated = model.transform(comments).select(
            "id", explode_outer(column).alias("mention")
        )
        return annotated.select(
            "id",
            coalesce(col("mention.begin") + 1, lit(0)).alias("start_pos"),
            col("mention.result").alias("entity_text"),
            col("mention.metadata")["entity"].alias("entity_type"),
        )

    return find_entities
