"""Benchmark passages with other names, in short questions and with merged values; all are made up."""

import pytest

from forgepulse.llm import decontamination

MERGED = "The basket on the table holds 5 apples and 3 pears, how many fruits are in it?"
NAMES = "Anna bought 12 pens. Ben bought 7 pens. Carl lost 3 pens."
SHORT = "What is the capital of France?"
SUM = "What is 7 + 5?"
NINE = "What is the largest planet that orbits the sun?"
NUMBERS = "12 + 15 + 18 + 21 + 24 + 27 + 30 + 33 = ?"
COUNTRIES = "Welche Stadt ist Hauptstadt von Frankreich, Spanien, Italien, Polen und Ungarn?"
CHINESE = "法国的首都是哪座城市?"
PROSE = "Where is it? We know what is there and that the largest of them is lost."


def leaks(spark, item, text):
    items = spark.createDataFrame([(1, item), (2, PROSE)], "item_id long, text string")
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return [row.item_id for row in decontamination.find_leaks(documents, items).collect()] == [1]


def test_values_that_became_equal(spark):
    assert leaks(spark, MERGED, MERGED.replace("5", "4").replace("3", "4"))
    assert not leaks(spark, MERGED.replace("3", "5"), MERGED)


def test_names_at_sentence_starts(spark):
    assert leaks(spark, NAMES, "Dora bought 30 pens. Emil bought 9 pens. Fritz lost 4 pens.")


@pytest.mark.parametrize("item,text,found", [
    (SHORT, f"Some text. Question: {SHORT} Answer: Paris.", True),
    (SHORT, "What is the capital of Spain?", True),
    (SHORT, "Paris is the capital of France.", False),
    (SUM, f"Question: {SUM}", True),
    (SUM, "What is 8 + 5?", False),
    (NINE, NINE, True),
    (NINE, f"Question: {NINE}", True),
    (NINE, "Jupiter is the largest planet that orbits the sun.", False)])
def test_short_questions(spark, item, text, found):
    assert leaks(spark, item, text) == found


@pytest.mark.parametrize("item,text,found", [
    (NUMBERS, f"Add these. {NUMBERS} The answer is 180.", True),
    (NUMBERS, NUMBERS.replace("21", "22"), False),
    (COUNTRIES, "Welche Stadt ist Hauptstadt von Schweden, Norwegen, Finnland, Estland und Lettland?", False),
    (CHINESE, "巴黎是一座城市。", False),
    ("Bob goes home.", 'She wrote "Bob goes home" on the wall.', True),
    ("Bob goes home.", "Nobody knows when Bob goes home from work.", False),
    ("?!", "Any text?!", False)])
def test_items_without_a_template(spark, item, text, found):
    assert leaks(spark, item, text) == found


def test_every_exact_copy_is_found(spark):
    """Compared with a plain substring search over all pairs of texts and items."""
    items = [MERGED, NAMES, SHORT, SUM, NINE, NUMBERS, COUNTRIES, CHINESE, "Bob goes home.", "Ja!", "1 2 3 4 5 6 7 8 9 10",
             "Anna Berta Carla Doris Emma Frida Gerda Hanna Ida", "ประเทศไทยมีกี่จังหวัด?", "Is it 5 kg, 7 kg or 9 kg?"]
    texts = [f"{before}{item}{after}" for item in items for before, after in [
        ("", ""), ("Some words first. ", " And more."), ("Question: ", "\n\nAnswer: none"), (f"{PROSE}\n", f"\n{PROSE}")]]
    texts += [PROSE, "", None, " ".join(items), "\n".join(reversed(items))]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    copies = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if item in (text or "")}
    assert copies == {(row.doc_id, row.item_id) for row in found.where("same_values").collect()}
