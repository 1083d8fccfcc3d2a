"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, which
holds the labelled documents used to train the two classifiers. Each stage's output is materialized
before the next stage reads it, so losing an executor only reruns that executor's tasks.

All stages except the last preserve the input schema. They treat null text as empty, process
duplicate rows and rows with a null id like any other row, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from threadlake.llm import corpus, packing, quality, simhash, substring_dedup, toxicity
from threadlake.llm.frames import with_row_struct, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold for their language."""
    train_docs = corpus.read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    labels = corpus.TOXICITY.training_labels(spark, data_dir)
    model = toxicity.ToxicityModel.train(train_docs, labels)
    thresholds = toxicity.calibrate_thresholds(
        model.score(train_docs.join(labels, "doc_id"))
    )
    flagged_df = toxicity.apply_thresholds(
        model.score(with_row_struct(docs, "doc_id", "text", "lang")), thresholds
    )
    return flagged_df.filter(~col("rejected")).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that consist mostly of high-quality lines. Blank documents are dropped."""
    train_docs = corpus.read_table(spark, data_dir, "documents")
    model = quality.QualityModel.train(
        train_docs, corpus.QUALITY.training_labels(spark, data_dir)
    )
    scored_df = model.score(with_row_struct(docs, "text"))
    return scored_df.filter(col("score") >= quality.MIN_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    corpus.configure_session(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update `n_chars`, keeping all rows."""
    corpus.configure_session(spark)
    deduped_df = substring_dedup.remove_repeats(with_row_struct(docs, "doc_id", "text"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and position in a sequence."""
    corpus.configure_session(spark)
    return packing.pack_documents(docs, corpus.corpus_tokenizer(), corpus.EOS_TOKEN_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the packed pieces."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = corpus.read_table(spark, data_dir, "documents")
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, data_dir))
        # Packing materializes its own pieces, so its result outlives the intermediate tables.
        return packing_stage(spark, docs, data_dir)
