"""Learned quality rules where each language has few labelled texts; the figures are made up."""

from forgepulse.llm import quality_rules

FIELDS = ["stratum", "quality", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]


def labelled(spark, n_good, n_symbols_of_good=0):
    good = [(lang, 1, 100, 500, n_symbols_of_good, 0, 0, 10) for lang in ("a", "b", "c", "d") for _ in range(n_good)]
    bad = [(lang, 0, 100, 500, 90, 0, 0, 10) for lang in ("a", "b", "c", "d") for _ in range(20)]
    return spark.createDataFrame(good + bad, FIELDS)


def n_kept(frame):
    kept = quality_rules.kept(quality_rules.select_cutoffs(frame))
    return {quality: frame.where(kept).where(f"quality = {quality}").count() for quality in (0, 1)}


def test_few_good_texts_prove_a_rule(spark):
    # Without a rejection, 217 good texts prove a risk of 2 % at a doubt of 5 % over four languages.
    assert n_kept(labelled(spark, 217)) == {0: 0, 1: 868}
    assert n_kept(labelled(spark, 216)) == {0: 80, 1: 864}


def test_no_rule_rejects_good_texts_alike(spark):
    assert n_kept(labelled(spark, 300, n_symbols_of_good=90)) == {0: 80, 1: 1200}
