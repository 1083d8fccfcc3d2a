"""Preconfigured Spark sessions for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.app.name": "threadlake",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def create_cluster_session() -> SparkSession:
    """Get or create a session on the master configured by `spark-submit`."""
    return SparkSession.builder.config(map=COMMON_SETTINGS).getOrCreate()


def create_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a session in local mode."""
    settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        # On a local file system, the default manager spawns several processes per file rename.
        "spark.sql.streaming.checkpointFileManagerClass": FS_CHECKPOINT_FILE_MANAGER,
    }
    return SparkSession.builder.config(map=COMMON_SETTINGS | settings).getOrCreate()
