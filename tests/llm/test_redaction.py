"""Replacing secrets in long texts. All texts and spans are made up for the tests."""

import random
import time

from pyspark.sql import functions as F

from forgepulse.llm import secret_scan


def redacted_by_hand(text, spans):
    out, end = [], 0
    for start, stop in spans:
        if start > end or end == 0:
            out += [text[end:start], "[secret]"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def test_spans_across_pieces(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(60):
        text = "".join(rng.choices("ab\n é😀", k=rng.choice([0, 50, 4095, 4096, 4097, 13000])))
        starts = sorted(rng.randrange(len(text)) for _ in range(rng.choice([0, 1, 5, 200]))) if text else []
        if text and rng.random() < 0.3:
            starts = [0, *starts]
        rows.append((text, [(s, min(len(text), s + rng.choice([1, 9, 60, 6000])), "made") for s in starts]))
    frame = spark.createDataFrame(rows, f"text string, spans {secret_scan.SPANS}")
    for row in frame.withColumn("clean", secret_scan.redact(F.col("text"), F.col("spans"))).collect():
        assert row.clean == redacted_by_hand(row.text, [(s.start, s.end) for s in row.spans])


def test_a_text_full_of_secrets_takes_linear_time(spark):
    text = "token=abcdefgh " * 32_000
    spans = [(15 * i, 15 * i + 14, "made") for i in range(32_000)]
    frame = spark.createDataFrame([(text, spans)], f"text string, spans {secret_scan.SPANS}")
    start = time.time()
    assert frame.select(secret_scan.redact(F.col("text"), F.col("spans"))).first()[0] == "[secret] " * 32_000
    assert time.time() - start < 30
