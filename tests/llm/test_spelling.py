"""Spelling variants against a brute-force search."""

import random
import re
from collections import Counter

import numpy as np

from tidewatch.llm import spelling


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(texts, min_length, min_count, times):
    runs = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        runs.update(r for r in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(r) >= min_length)
    words = {w: n for w, n in runs.items() if n >= min_count}
    rows = {}
    for w, n in words.items():
        near = [x for x in words if one_apart(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        form = best if best and words[best] >= times * n else None
        rows[w] = [form, n, len(near), words[form] if form else None]
    for w in rows:
        root = w
        while rows[root][0]:
            root = rows[root][0]
        rows[w].insert(1, root)
    return {(w, *r) for w, r in rows.items()}


def test_variants_match_brute_force(spark):
    random_ = random.Random(1)
    pool = ["".join(random_.choices("abÉé÷z", k=random_.randrange(3, 7))) for _ in range(150)]
    weights = [4 ** random_.randrange(6) for _ in pool]
    texts = [" ".join(random_.choices(pool, weights, k=60)).title() for _ in range(80)]
    long = "x" * 70 + "yz"  # words beyond the longest own filter
    texts += [f"{long} {long[1:]} {long} {long}y 7{long[:-1]}_{long}", None, "", "1 , é"] * 2
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    found = spelling.spelling_variants(docs, 4, 2, 3)
    expected = brute(texts, 4, 2, 3)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 50
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_rounds_of_small_filters_find_the_same(spark, monkeypatch):
    random_ = random.Random(2)
    words = {"".join(random_.choices("abc", k=random_.randrange(1, 8))): 1 for _ in range(500)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    whole = sorted(map(tuple, spelling.near_words(table).collect()))
    monkeypatch.setattr(spelling, "ROUND_BLOCKS", 20)
    assert sorted(map(tuple, spelling.near_words(table).collect())) == whole
    assert len(whole) == sum(one_apart(a, b) for a in words for b in words)


def test_filters_let_few_strangers_pass(spark):
    random_ = np.random.default_rng(3)
    words = {"".join(map(chr, random_.choice(spelling.LETTERS, 9))) for _ in range(4000)}
    table = spark.createDataFrame([(w,) for w in list(words)[:2000]], "word string")
    filters = spelling.WordFilters({9: 1000}).fill(table)
    letters = np.array([list(w.encode("latin-1")) for w in words], np.uint8)
    held = filters.holds((spelling.CODES[letters] * spelling._powers(9)).sum(axis=1), 9)
    known = {r.word for r in table.collect()}
    assert all(h for w, h in zip(words, held) if w in known)
    assert held.sum() < len(known) + 0.02 * len(words)
