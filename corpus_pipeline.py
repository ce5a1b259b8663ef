"""From raw documents to a filtered, deduplicated, mixed and tokenized training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_PATH

Each stage takes the session, the documents that the one before it kept, and the folder of the tables.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loanweave.llm.mixing import mix_documents
from loanweave.llm.near_duplicates import drop_near_duplicates
from loanweave.llm.quality import filter_by_quality_score
from loanweave.llm.repeated_passages import remove_repeated_passages
from loanweave.llm.reports import TRAINING_MIX, fit_quality_on_labels
from loanweave.llm.tokenizing import encode_documents
from loanweave.sources.scratch import Workspace
from loanweave.sources.tables import read_table

# A repeated passage is removed if it reaches either threshold.
MIN_PASSAGE_WORDS = 51
MIN_PASSAGE_BYTES = 300


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table."""
    return filter_by_quality_score(docs, fit_quality_on_labels(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their shingles, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages that reach MIN_PASSAGE_WORDS or MIN_PASSAGE_BYTES.

    Documents left empty are dropped, and `n_chars` is recomputed if present.
    """
    deduped_df = remove_repeated_passages(
        docs, min_bytes=MIN_PASSAGE_BYTES, min_words=MIN_PASSAGE_WORDS
    )
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the target source weights, and shuffle into shards."""
    return mix_documents(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its packed `token_ids` and token count."""
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(
        SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]
    ).write.parquet(sys.argv[2])
