"""The standard lake layout: topics and medallion layers under one root directory."""

from pyspark.sql import SparkSession

from threadlake.sources.layers import (
    DEFAULT_STORAGE,
    Bronze,
    Gold,
    Silver,
    StorageConfig,
)
from threadlake.sources.scratch import create_scratch_folder
from threadlake.sources.topics import FileTopics


class Lake:
    def __init__(
        self, spark: SparkSession, folder: str, storage: StorageConfig = DEFAULT_STORAGE
    ):
        self.folder, self.storage = folder, storage
        self.topics = FileTopics(spark, f"{folder}/topics")
        self.bronze = Bronze(spark, f"{folder}/bronze", storage)
        self.silver = Silver(spark, f"{folder}/silver", storage)
        self.gold = Gold(spark, f"{folder}/gold", storage)


def create_scratch_lake(
    spark: SparkSession, storage: StorageConfig = DEFAULT_STORAGE
) -> Lake:
    """Create an empty lake in shared scratch storage, deleted when the application exits."""
    return Lake(spark, create_scratch_folder(spark), storage)
