"""MinHash groups against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np

from forgepulse.llm import minhash_groups
from forgepulse.llm.text_arrays import mix


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def groups_by_comparing_all(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), least[g], doc_id == least[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def edited_texts(n, seed):
    """Chains and stars of copies with a few words changed, most of them near the threshold."""
    rng = random.Random(seed)
    texts = []
    while len(texts) < n:
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([2, 3, 9, 60, 150]))]
        for _ in range(rng.randint(1, 14)):
            texts.append(" ".join(words))
            changed = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                changed[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            if rng.random() < 0.5:
                words = changed
            else:
                texts.append(" ".join(changed).upper())
    return texts[:n]


def found(spark, rows):
    frame = spark.createDataFrame([(*r, 1, b"x") for r in rows], "doc_id long, text string, key int, set_id binary")
    return sorted(tuple(r) for r in minhash_groups.near_copies(frame).collect())


def test_equals_comparing_all_pairs(spark):
    texts = edited_texts(500, 4) + [None, "", " \n", "a", "A", "a b", "b a"]
    rows = list(zip(random.Random(6).sample(range(10**6), len(texts)), texts))
    assert found(spark, rows) == groups_by_comparing_all(rows)


def test_odd_rows(spark):
    rows = [(4, "one two three four")] * 2 + [(2, "One two three FOUR")]
    assert found(spark, rows) == [(2, 2, 2, True), (4, 2, 2, False), (4, 2, 2, False)]
    assert found(spark, []) == []
    assert found(spark, [(1, None)]) == [(1, 0, 1, True)]


def test_bins_agree_as_often_as_sets_are_similar():
    """Also for sets with far fewer shingles than bins."""
    rng = np.random.default_rng(1)
    for size in (7, 40, 400):
        agree = []
        for _ in range(300):
            hashes = mix(rng.integers(1, 2**63, size + 1).astype(np.uint64))
            both = [np.sort(hashes[:size]), np.sort(hashes)]
            bins = minhash_groups.signatures(np.concatenate(both), np.repeat([0, 1], [size, size + 1]), 2)
            agree.append((bins[0] == bins[1]).mean())
        assert abs(np.mean(agree) - size / (size + 1)) < 0.02
