"""The near-copies stage of the corpus pipeline on made-up texts."""

import corpus_pipeline


def test_copy_with_a_fifth_added_is_dropped(spark):
    words = [f"w{i}" for i in range(120)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words)), (3, " ".join(words[60:]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near copies"](spark, documents, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
