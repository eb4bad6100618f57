"""The corpus operators against brute force, round trips and held-out accuracy.

All texts, credentials, addresses and pages here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forgepulse.llm import (decontamination, jobs, license_scan, page_layouts, page_text, quality_rules, secret_scan,
                            similar_texts, token_counts, token_ids, trigram_queries, url_filter)

WORD = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " \n\t", "a", "a\n\na\n a\na\r", "é中😀 " * 3]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def random_texts(parts, n, longest, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, longest))) for _ in range(n)]


# Secrets

def base_spans(text):
    found, text = [], text or ""
    rules = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              1, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    for order, (kind, pattern, group, length) in enumerate(rules):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= length]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_secrets_match_brute_force(spark):
    parts = ["token", "secret: ", '="', "abc", "é", "😀", "AKIA", "XYZ0123", "0123456789abcdef", "api_key", " ", "\n",
             "PASSWORD = ", "'"]
    texts = ODD_TEXTS + random_texts(parts, 400, 40)
    base = {rule.kind for rule in secret_scan.BASE_RULES}
    for row in secret_scan.find_secrets(documents(spark, texts)).collect():
        assert [tuple(s) for s in row.secret_spans if s.kind in base] == base_spans(row.text)


def test_many_secrets_in_one_text(spark):
    text = "token=abcdefgh\n" * 1000
    row, = secret_scan.find_secrets(documents(spark, [text])).collect()
    assert [s.start for s in row.secret_spans] == list(range(0, len(text), 15))


def test_redaction_merges_overlapping_secrets(spark):
    text = "é token=" + "0123456789abcdef" * 2 + " end"
    found = secret_scan.find_secrets(documents(spark, [text, None, "plain"]))
    cleaned = [r[0] for r in found.orderBy("doc_id").select(secret_scan.redact(F.col("text"), F.col("secret_spans"))).collect()]
    assert cleaned == ["é [secret] end", None, "plain"]


def test_trigram_queries_hold_for_matches():
    query = trigram_queries.trigram_query
    assert query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert query("(abcd|abce)x?") == {frozenset({"abc", "bcd"}), frozenset({"abc", "bce"})}
    assert query("[0-9a-f]{32,}") is None and query("(abc)?d") is None and query("ab|abc") is None


# Near copies

def brute_components(texts, size=4, threshold=85):
    sets = []
    for text in texts:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_similar_groups_match_all_pairs(spark):
    rng = random.Random(4)
    bases = [rng.choices("abcdefghijklmnopqrstuvwxyz", k=k) for k in (2, 3, 4, 5, 20, 60, 60, 200)]
    texts = list(ODD_TEXTS)
    for _ in range(250):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice("ABCxyz") + str(rng.randint(0, 9))
        texts.append(" ".join(words))
    rows = similar_texts.similar_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text, "a"), (3, text + " more", "b"), (7, "other words here", "c"), (7, "other words here", "c"),
            (8, None, "d"), (None, "", "e")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, count string")
    kept = similar_texts.one_per_group(frame)
    assert kept.columns == frame.columns
    assert sorted(r["count"] for r in kept.collect()) == ["b", "c", "d", "e"]


# Benchmark leaks

ITEM = "There Anna has 12 apples and gives 5 kg to Bob before Anna goes home again at night."


@pytest.mark.parametrize("text,leaks", [
    (f"Some words first. {ITEM} More words.", True),
    (ITEM.replace("Anna", "Carla").replace("12", "30").replace("kg", "lb"), True),
    (ITEM.replace("Anna goes", "Emil goes"), False),
    ("There was no such passage in this text about 12 apples.", False),
    (None, False), ("", False)])
def test_leaks_with_replaced_values(spark, text, leaks):
    items = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, [text, text]), items).collect()
    assert [(r.doc_id, r.item_id) for r in sorted(found)] == ([(0, 1), (1, 1)] if leaks else [])


# Quality

def brute_statistics(text):
    text = text or ""
    words, seen, repeated = re.findall(WORD, text), set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)]


def test_text_statistics_match_brute_force():
    texts = ODD_TEXTS + random_texts(["a ", "b ", "é\n", "#", "\t", "\n", "c d e f g h i j ", "\x0b", "\xa0"], 500, 60)
    rows = quality_rules.text_statistics(pa.array(texts)).to_pylist()
    assert [list(row.values())[:5] for row in rows] == [brute_statistics(text) for text in texts]


def test_risk_bound_is_exact():
    # With no rejection among n, the bound holds once (1 - risk) ** n <= doubt.
    assert not quality_rules.risk_is_bounded(0, 58, 0.05, 0.05)
    assert quality_rules.risk_is_bounded(0, 59, 0.05, 0.05)
    assert not quality_rules.risk_is_bounded(0, 0, 0.05, 0.05)


def test_quality_scores_on_held_out_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.quality_scores(spark, tables).join(jobs.read(spark, tables, "labels"), "doc_id").where("held_out")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()
    assert len(right) == 2 and all(share > 0.9 for _, share in right)


# Addresses

def test_url_rules_match_brute_force(spark):
    hosts = ["example.com", "WWW.example.com", "a.b.www.example.com", "notexample.com", "x.net", "net", "com.org", ""]
    urls = [None, "no address", "://", "a://b?c"] + [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/x", "/es/", "/fr?x#y")]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filter.judge_urls(frame, jobs.URL_RULES).collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fitting = [r for r in jobs.URL_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
        assert (row.host, row.path) == (host, path)
        assert (row.rule, row.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow"))


# Pages

def test_main_text_of_unseen_layouts():
    model, right = page_text.default_model(), 0
    pages = page_layouts.labelled_pages(200, seed=99)
    for (html, main), text in zip(pages, model.main_texts([html for html, _ in pages])):
        nodes = page_text.read_page(html, {}).nodes
        right += text == "\n\n".join(n.text for n in nodes if n.text in main)
    assert right >= 195


def test_odd_pages():
    html = "<nav><a href='/'>Home</a></nav><article><p>A &amp;  b<br>c<p>d</article><script>x()</script>"
    assert page_text.default_model().main_texts([None, "", "<", html])[0::3] == ["", "A & b c\n\nd"]


# Licences

def test_license_notices():
    texts = ["intro\n\nReleased under the MIT License.\nmore", "She lost her driving license at MIT.", None,
             "Licensed under the Apache License, Version 2.0."]
    found = license_scan.find_notices(pa.array(texts), license_scan.default_model())
    assert [[(n["family"], n["line"]) for n in notices] for notices in found] == [[("MIT", 2)], [], [], [("Apache-2.0", 0)]]


# Tokens

TOKEN_PARTS = ["a", "the", "b'", " ", "  ", "\n", "\t", "'s", "é", "9", "12", ".", "!!", "中", "\u0301", "İ", "Σ", "ſ",
               "<|endoftext|>", "\x1c", "\x0b", "'LL", "À", "ª", "²", "×", "\xa0", "\x85", "unbelievableness"]


def test_token_counts_equal_the_library():
    definition = token_counts.read_tokenizer(jobs.vocabulary(jobs.WORD_VOCABULARY))
    library = token_counts.tokenizer(definition)
    counts = token_counts.PreTokenCounts(definition, token_counts.whole_tokens(definition))
    for text in random_texts(TOKEN_PARTS, 3000, 12):
        assert counts.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert counts.count(None) == 0


def test_token_ids_equal_the_library_and_decode_exactly():
    ranks = token_ids.read_ranks(jobs.vocabulary(jobs.BYTE_RANKS))
    encoder = token_ids.encoding(ranks)
    for text in random_texts(TOKEN_PARTS, 2000, 60) + ["x" + " " * 30000 + "y", "word " * 30000, " " * 25000]:
        assert [i for piece in token_ids.safe_pieces(text, 7) for i in encoder.encode_ordinary(piece)] == encoder.encode_ordinary(text)
        ids = token_ids.encode(ranks, text)
        assert ids == encoder.encode_ordinary(text) and encoder.decode_bytes(ids) == text.encode()


def test_jobs_on_empty_tables(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("documents", "labels", "benchmark", "pages"):
        jobs.read(spark, tables, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.secret_spans, jobs.quality_scores, jobs.benchmark_leaks, jobs.rule_verdicts, jobs.similar_documents,
                jobs.url_verdicts, jobs.page_texts, jobs.license_notices, jobs.document_tokens, jobs.token_round_trip):
        assert job(spark, scratch).collect() == []
