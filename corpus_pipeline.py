"""From raw documents to token ids for language-model training.

Every stage takes a session, the documents that the stage before it kept and
the folder of tables, and returns the documents it keeps with all their
columns. The last one returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import decontamination, jobs, quality_classifier, secret_scan, similar_texts, token_ids
from forgepulse.llm.tables import written


def keep_good_quality(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the learned quality classifier rejects."""
    model = jobs.quality_model(jobs.read(spark, tables, "labels"), documents)
    return documents.where(quality_classifier.score(F.col("text"), model) >= 0.5)


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its runs of five words."""
    return similar_texts.one_per_group(documents, shingle_words=5, threshold=80)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_leaks(documents, jobs.read(spark, tables, "benchmark"))


def redact_secrets(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    found = secret_scan.find_secrets(documents)
    cleaned = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secret_spans")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def encode_tokens(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    ranks = token_ids.read_ranks(jobs.vocabulary(jobs.BYTE_RANKS))
    encoded = documents.select("doc_id", "lang", "source", "text", token_ids.token_ids(F.col("text"), ranks).alias("tokens"))
    exact = F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("tokens.ids").cast("long").alias("n_tokens"),
                          exact.alias("round_trip"), F.col("tokens.ids").alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    documents = jobs.read(spark, tables, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, tables), name.replace(" ", "-"))
    return documents
