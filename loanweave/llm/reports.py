"""Reports that run each corpus operator, with its production settings, on the full tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding, label) and `pages` (page_id, url).
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    expr,
    length,
    regexp_extract,
    sha2,
)

from loanweave.llm.additive_model import AdditiveModel
from loanweave.llm.embedding_duplicates import embedding_duplicate_groups
from loanweave.llm.joins import to_utf8
from loanweave.llm.language import fit_language_model, identify_language
from loanweave.llm.mixing import MixConfig, Source, Weights, plan_mix
from loanweave.llm.near_duplicates import near_duplicate_groups
from loanweave.llm.neighbours import nearest_neighbours
from loanweave.llm.quality import DEFAULT_MIN_SCORE, fit_quality_model, quality_score
from loanweave.llm.repeated_passages import find_repeated_passages
from loanweave.llm.tokenizing import encode_documents
from loanweave.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, url_path
from loanweave.sources.tables import read_table

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def _tiered_weights(sources: Sequence[Source]) -> Weights:
    return dict(zip(sources, cycle((5, 2, 1))))


TRAINING_MIX = MixConfig(_tiered_weights, share=1.5, max_repeats=2)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _is_quality_holdout() -> Column:
    return _in_fold(2, 4)


def fit_quality_on_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Fit a quality model on `docs`, holding out a quarter of the labels."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts for repeats of 400+ bytes, and a digest of the remaining bytes."""
    passages = find_repeated_passages(
        read_table(spark, data_dir, "documents", ["doc_id", "text"])
    )
    n_bytes = length(to_utf8("text")).cast("bigint")
    return passages.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        array_size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(fit_quality_on_labels(spark, docs, data_dir))
    scored = docs.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DEFAULT_MIN_SCORE).cast("int")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, among all vectors, of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of vectors with the same label and a cosine similarity of at least 0.98."""
    return embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), within="label", min_cosine=0.98
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it is in the 20% held out from training."""
    docs = read_table(
        spark, data_dir, "documents", ["doc_id", "text", "lang"]
    ).withColumn("held_out", _in_fold(0, 5))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of near-duplicate documents that share at least 85% of their shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL_RULES, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page is labelled bad if that
    document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(expr("any(quality = 0 OR toxic = 1) AS bad"))
    )
    doc_id = regexp_extract(url_path("url"), r"/(\d+)(\.\w+)?/?$", 1).try_cast("bigint")
    return classify_urls(
        pages, pages.withColumn("doc_id", doc_id).join(labels, "doc_id"), URL_RULES
    ).drop("url")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return encode_documents(docs, tokenizer_path, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words TRAINING_MIX samples from each document, and their shard assignments."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
