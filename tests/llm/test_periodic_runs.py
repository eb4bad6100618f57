"""Repeated passages against a search that tries every period. All texts are made up for the tests."""

import random
import re

from forgepulse.llm import periodic_runs


def runs_by_trying(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            stretch = words[i:j + period]
            smallest = all(stretch[d:] != stretch[:-d] for d in range(1, period))
            if j > i and smallest and len(stretch) >= max(6, 4 * period):
                found.append((i, len(stretch), period))
            i = j + 1
    return sorted(found)


def without_runs(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_texts(n):
    rng = random.Random(5)
    for _ in range(n):
        letters = "ab cd é 😀"[:rng.randint(1, 9)].split() or ["a"]
        words = rng.choices(letters, k=rng.randint(0, 60))
        while rng.random() < 0.6:
            block = rng.choices(letters, k=rng.randint(1, 12))
            words += (block * 12)[:rng.randint(len(block), 9 * len(block))]
        yield rng.choice(["", " ", "\n"]) + "".join(w + rng.choice([" ", "\t\n", "  "]) for w in words)


def check(spark, texts, **options):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = periodic_runs.collapse_runs(documents, **options).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = runs_by_trying(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == without_runs(words, runs)
        assert row.text == texts[row.doc_id]


def test_runs_and_what_is_left(spark):
    check(spark, [None, "", " \n", "a", "no " * 5, "no " * 6, "no " * 3000, *repetitive_texts(300)])


def test_long_texts_shared_out_in_tiles(spark):
    check(spark, ["no " * 700, "x " + "a b c d e f g " * 90 + "y", *repetitive_texts(60)], tile_words=32)


def test_odd_rows_and_column_names(spark):
    rows = [(None, "a b " * 9, 1, 2)] * 2 + [(7, "plain words", 3, 4)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, row int, runs int"))
    assert found.columns == ["doc_id", "text", "row", "runs", "collapsed"]
    assert sorted((r.row, r.collapsed) for r in found.collect()) == [(1, "a b"), (1, "a b"), (3, "plain words")]
    assert periodic_runs.collapse_runs(found.where("row > 3")).count() == 0
