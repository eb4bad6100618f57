"""The corpus pipeline's stages on a small table; texts and secrets are made up."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from forgepulse.llm import jobs


def test_stages_decide_and_keep_columns(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = jobs.read(spark, tables, "documents")
    items = jobs.read(spark, tables, "benchmark").where("item_id = 0").first()["text"]
    clean = documents.where(F.length("text") > 1500).orderBy("doc_id").first()
    extra = spark.createDataFrame([
        (900001, clean["text"] + " end", "en", "made", None),
        (900002, "Begin " + items + " here", "en", "made", 5),
        (900003, "some plain words with token=abcdefghijkl inside", "en", "made", 5)], documents.schema)
    some = documents.where(F.col("doc_id") == clean["doc_id"]).unionAll(extra)
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda frame: sorted(r["doc_id"] for r in frame.select("doc_id").collect())

    assert ids(stages["near copies"](spark, some, tables)) == [clean["doc_id"], 900002, 900003]
    assert 900002 not in ids(stages["benchmark decontamination"](spark, some, tables))
    redacted = stages["secrets"](spark, some, tables)
    assert redacted.columns == documents.columns and redacted.count() == some.count()
    assert redacted.where("doc_id = 900003").first()["text"] == "some plain words with [secret] inside"
    assert stages["token ids"](spark, some, tables).where("round_trip").count() == some.count()


def test_whole_pipeline(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, tables)
    n = jobs.read(spark, tables, "documents").count()
    assert 0.5 * n < result.count() < n
