"""The corpus operators applied to a folder of Parquet tables.

Every job takes a session and the folder and returns one row per document or
page unless its description says otherwise. Token vocabularies are read from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import (decontamination, license_scan, minhash_groups, page_text, quality_classifier, quality_rules,
                            secret_scan, similar_texts, token_counts, token_ids, url_filter)
from forgepulse.llm.tables import written

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 2048

# Hosts and path beginnings that are allowed or blocked.
URL_RULES = (
    url_filter.Rule("com", "/", url_filter.ALLOW),
    url_filter.Rule("example.com", "/en/", url_filter.BLOCK),
    url_filter.Rule("www.example.com", "/en/", url_filter.ALLOW),
    url_filter.Rule("net", "/es/", url_filter.BLOCK),
    url_filter.Rule("net", "/fr/", url_filter.BLOCK),
)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels never train a model, about a third."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, all spans, and a digest of the base ones."""
    spans = F.col("secret_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin([rule.kind for rule in secret_scan.BASE_RULES]))
    return secret_scan.find_secrets(read(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_span_list(base).cast("binary"), 256).alias("base_sha256"), _span_list(spans).alias("spans"))


def quality_model(labels: DataFrame, documents: DataFrame) -> quality_classifier.QualityModel:
    """A quality model trained on the labels that are not held out."""
    return quality_classifier.fit(labels.where(~is_held_out(F.col("doc_id"))), documents)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The learned quality score of every document, and whether it predicts good quality."""
    documents = read(spark, tables, "documents")
    model = quality_model(read(spark, tables, "labels"), documents)
    return documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                            quality_classifier.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """A row per document that holds a benchmark item, and item."""
    return decontamination.find_leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark")).select(
        "doc_id", "item_id", F.col("n_windows").cast("long").alias("n_windows"), "same_values")


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it.

    Cutoffs are chosen per language from all labelled documents.
    """
    measured = written(read(spark, tables, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("stratum"),
        quality_rules.statistics(F.col("text")).alias("s")).select("doc_id", "stratum", "s.*"), "text-statistics")
    labelled = measured.join(read(spark, tables, "labels").select("doc_id", "quality"), "doc_id")
    cutoffs = quality_rules.select_cutoffs(labelled)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           quality_rules.base_failed().alias("base_failed"), quality_rules.kept(cutoffs).alias("kept"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document is in."""
    return similar_texts.similar_groups(read(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document is in, from MinHash buckets, and whether it stays."""
    return minhash_groups.near_copies(read(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the rules allow or block the address of every page."""
    return url_filter.judge_urls(read(spark, tables, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    return read(spark, tables, "pages").select("page_id", "url", page_text.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licence families that each document names, and where."""
    return read(spark, tables, "documents").select(
        "doc_id", license_scan.license_notices(F.col("text")).alias("notices")).withColumn(
        "families", F.array_sort(F.array_distinct("notices.family")))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the word vocabulary, and whether they exceed a context."""
    definition = token_counts.read_tokenizer(vocabulary(WORD_VOCABULARY))
    text = F.coalesce("text", F.lit(""))
    return read(spark, tables, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(text, definition).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = token_ids.read_ranks(vocabulary(BYTE_RANKS))
    encoded = read(spark, tables, "documents").select("doc_id", token_ids.token_ids(F.col("text"), ranks).alias("tokens"))
    return encoded.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
