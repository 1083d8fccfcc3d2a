"""Input data access and production settings for the built-in corpus jobs."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from threadlake.llm.tokenizer import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class LabelConfig:
    """A label `column`, the number of `doc_id` hash folds, and the fold held out from training."""

    column: str
    folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        fold = crc32(col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", col(self.column).alias("label"))


QUALITY = LabelConfig("quality", folds=4, held_out_fold=2)
TOXICITY = LabelConfig("toxic", folds=3, held_out_fold=1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def corpus_tokenizer() -> Tokenizer:
    return Tokenizer.named(TOKENIZER_FILE)


def configure_session(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    In local mode, also add the package to the workers' PYTHONPATH. Clusters must have it installed.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "8m")
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.partition("[")[0] == "local" and project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, project_root])
        )
