"""Benchmark passages in documents, also when numbers, names or units changed.

Texts become templates: numbers, names and units are replaced by typed
placeholders. Every run of eight template words of a document is looked up
among those of the benchmark by hash, and shorter items as a whole. For the runs that meet, the replaced
values are compared: a passage counts as leaked only if each value of the
benchmark item stands for one value in the document throughout, so texts that
merely share a form are left alone. Items that are almost only values, which no
template can tell apart, are looked up by their exact words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.expressions import let
from forgepulse.llm.tables import small_side, written

WINDOW = 8
# Of a window's words, this many at least must not be placeholders.
PLAIN_WORDS = 4
# Rows of item windows, with their words below 1 KB each, that every task may hold at once.
BROADCAST_WINDOWS = 100_000
# Neighbouring windows that must match, or all of an item that has fewer.
MIN_WINDOWS = 3

# Units of measure and money that follow a number.
UNITS = ["mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "t", "lb", "oz", "ml", "l", "gal", "s",
         "sec", "min", "h", "hr", "hours", "minutes", "seconds", "days", "weeks", "years", "meters", "metres",
         "kilometers", "miles", "feet", "inches", "grams", "kilograms", "pounds", "liters", "litres", "dollars",
         "euros", "cents", "percent", "usd", "eur"]

MAX_CHARS = 2**31 - 1
# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words; each character counts as a word.
UNSPACED = (r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
            r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]")
# What ends a sentence or quotation, or stands before one.
SENTENCE_END = r"[.!?:;\n\"“”„«»。！？：；]"
NUMBER = r"\p{N}+(?:[.,:]\p{N}+)*"
# A capitalised word that follows another word of its sentence.
NAME = r"\p{Lu}(?<=[^.!?\s]\s\p{Lu})\p{Ll}+(?!\p{L})"
# Any other capitalised word; it may be a name or just start a sentence.
FIRST = r"(?<!\p{L})(\p{Lu}\p{Ll}+)(?!\p{L})"
# Stands before such a word until it is known which; a character for private use.
UNSURE = "\uE000"
UNIT = rf"#n\s*(?:{'|'.join(UNITS)})(?!\p{{L}})"


def spaced(text: Column) -> Column:
    """The text with spaces around characters of ``UNSPACED`` scripts; null gives ''."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)


def common_words(benchmark: DataFrame) -> list[str]:
    """The words that the benchmark also writes in lower case, so they are no names."""
    words = F.regexp_extract_all("text", F.lit(r"(?<!\p{L})\p{Ll}+(?!\p{L})"), F.lit(0))
    return sorted(row.word for row in benchmark.select(F.explode(words).alias("word")).distinct().collect())


def forms(text: Column, common: list[str]) -> Column:
    """The template of a text: its words in lower case, as an array.

    Numbers become ``#n``, a unit after a number ``#u`` and names ``#p``. A
    name is a capitalised word inside a sentence, or at its start if it is not
    among the ``common`` words. Punctuation is dropped. Null gives no words.
    """
    typed = F.regexp_replace(F.regexp_replace(spaced(text), NAME, "#p"), FIRST, f"{UNSURE}$1")
    typed = F.regexp_replace(F.regexp_replace(typed, NUMBER, " #n "), UNIT, "#n #u")
    words = F.regexp_extract_all(F.lower(typed), F.lit(rf"[#{UNSURE}]?\p{{L}}+"), F.lit(0))
    known = [UNSURE + word for word in common]
    return F.transform(words, lambda word: F.when(~word.startswith(UNSURE), word)
                       .when(word.isin(known), F.substring(word, 2, MAX_CHARS)).otherwise("#p"))


def values(text: Column) -> Column:
    """The words of a text as they stand, one for each of ``forms``, in lower case."""
    return F.regexp_extract_all(F.lower(spaced(text)), F.lit(rf"{NUMBER}|\p{{L}}+"), F.lit(0))


def ends(text: Column) -> Column:
    """For each of ``values``, whether a sentence, a quotation or the text ends after it."""
    gaps = F.regexp_extract_all(F.lower(spaced(text)),
                                F.lit(rf"(?:{NUMBER}|\p{{L}}+)([^\p{{L}}\p{{N}}]*)"), F.lit(1))
    return let(gaps, lambda gaps: F.transform(gaps, lambda gap, i: gap.rlike(SENTENCE_END) | (i == F.size(gaps) - 1)))


def _windows(words: Column, length: Column) -> Column:
    """Hash and place of every run of ``length`` words; none in a shorter text."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(
        F.lit([]).cast("array<int>"))
    return let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.transform(
        starts, lambda i: F.struct(F.xxhash64(F.slice(hashes, i, length)).alias("hash"), (i - 1).alias("place"),
                                   length.alias("length"))))


def _plain(words: Column) -> Column:
    """How many (form, value) words are not placeholders."""
    return F.size(F.filter(words, lambda w: ~w["form"].startswith("#")))


def item_windows(benchmark: DataFrame, common: list[str]) -> DataFrame:
    """The windows to look for: item_id, item_key, exact, length, hash, item_place, item_words.

    An item under ``WINDOW`` words is one window. If no window has enough plain
    words to recognise it by its form, the item is ``exact``: hashed by its values.
    What stands before a passage can turn its first word into a name or a
    unit, so the first window is also looked up in these forms.
    """
    words, n = F.col("words"), F.size("words")
    first = words[0]["form"]
    looks = F.when(F.col("exact") | first.startswith("#"), F.array(first)).otherwise(F.array(first, F.lit("#p"), F.lit("#u")))
    hashed = F.when(F.col("exact"), F.col("words.value")).otherwise(
        F.concat(F.array("first"), F.slice("words.form", F.lit(2), n - 1)))
    own = F.slice("words", F.col("place") + 1, F.col("length"))
    size = F.least(n, F.lit(WINDOW))
    by_form = F.exists(F.sequence(F.lit(1), n - size + 1), lambda i: _plain(F.slice(words, i, size)) >= PLAIN_WORDS)
    return (benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item_key"), F.arrays_zip(
                forms(F.col("text"), common).alias("form"), values(F.col("text")).alias("value")).alias("words"))
            .where(n > 0).withColumn("exact", ~by_form)
            .withColumn("first", F.explode(looks))
            .select("item_id", "item_key", "exact", "words", F.inline(_windows(hashed, size)))
            .select("item_id", "item_key", "exact", "length", "hash", F.col("place").alias("item_place"), own.alias("item_words"))
            .where(F.col("exact") | (_plain(F.col("item_words")) >= PLAIN_WORDS)).distinct())


def document_windows(text: Column, common: list[str], kinds: list[tuple[bool, int]]) -> Column:
    """Hash, place and length of a text's windows of each kind: by value or form, and length."""
    found = []
    for by_value, words in ((False, forms(text, common)), (True, values(text))):
        lengths = [length for exact, length in kinds if exact == by_value]
        if lengths:
            found.append(let(words, lambda words: F.concat(*[_windows(words, F.lit(length)) for length in lengths])))
    return F.concat(*found)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, _row_key, item_id, n_windows, same_values.

    One row per document text and item. ``n_windows`` counts the matching
    runs of the longest passage and ``same_values`` tells whether numbers,
    names and units are those of the item or were replaced. Items under eight
    words are looked for as a whole. Those under four could be part of any
    sentence, so they count only where they stand between the ends of sentences,
    quotations or the text. Null and empty texts hold nothing. Repeated rows of one
    id and text give one row; further columns are ignored.
    """
    common = common_words(benchmark)
    items = written(item_windows(benchmark, common), "benchmark-windows")
    kinds = sorted({(False, WINDOW)} | {(row.exact, row.length) for row in items.select("exact", "length").distinct().collect()})
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row_key"))
    places = document_windows(F.col("text"), common, kinds)
    # First only hashes are compared; the words are read again where some met.
    met = written(keyed.select("_row_key", F.explode(places["hash"]).alias("hash"))
                  .join(small_side(items.select("hash").distinct()), "hash", "left_semi")
                  .select("_row_key").distinct(), "documents-with-windows")
    words = F.arrays_zip(forms(F.col("text"), common).alias("form"), values(F.col("text")).alias("value"),
                         ends(F.col("text")).alias("ends"))
    runs = let(words, lambda words: F.transform(places, lambda at: F.struct(
        at["hash"].alias("hash"), at["place"].alias("place"), F.slice(words, at["place"] + 1, at["length"]).alias("words"),
        ((at["place"] == 0) | F.get(words, at["place"] - 1)["ends"]).alias("begins"))))
    # A first word that only looks like a name or unit has to be the item's.
    first = F.col("item_words")[0]
    found = (keyed.join(small_side(met), "_row_key", "left_semi").select("doc_id", "_row_key", F.inline(runs))
             .join(small_side(items, BROADCAST_WINDOWS), "hash")
             .where((F.col("length") >= PLAIN_WORDS) | (F.col("begins") & F.element_at("words", -1)["ends"]))
             .where(first["form"].startswith("#") | (first["value"] == F.col("words")[0]["value"])))
    n_windows = items.groupBy("item_key").agg(F.count_distinct("item_place").alias("n_item"))
    pairs = F.transform(F.filter(F.arrays_zip("item_words", "words"), lambda p: p["item_words"]["form"].startswith("#")),
                        lambda p: F.struct(p["item_words"]["value"].alias("item"), p["words"]["value"].alias("document")))
    passages = (found.groupBy("doc_id", "_row_key", "item_id", "item_key", (F.col("place") - F.col("item_place")).alias("shift"))
                .agg(F.count_distinct("item_place").alias("n_windows"),
                     F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
                .join(small_side(n_windows), "item_key"))
    # Different values of the item may have become equal in the document.
    consistent = F.size(F.array_distinct("pairs.item")) == F.size("pairs")
    return (passages.where(consistent & (F.col("n_windows") >= F.least(F.lit(MIN_WINDOWS), F.col("n_item"))))
            .groupBy("doc_id", "_row_key", "item_id")
            .agg(F.max("n_windows").alias("n_windows"),
                 F.bool_or(F.forall("pairs", lambda p: p["item"] == p["document"])).alias("same_values")))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    leaks = written(find_leaks(documents, benchmark).select("_row_key").distinct(), "leaked-documents")
    return (documents.withColumn("_row_key", F.xxhash64("doc_id", "text"))
            .join(small_side(leaks), "_row_key", "left_anti").drop("_row_key"))
