"""Random-walk fingerprints: a plain walk, edited texts and groups of near texts."""

import random

import numpy as np

from tidewatch.llm import walks


def plain_fingerprint(text):
    """The same walk, one character at a time."""
    if not text:
        return bytes(walks.PLACES)
    classes = [1 + int(np.uint32(ord(c) * 0x9E3779B1 & 0xFFFFFFFF) >> 16) % 255 for c in text]
    stretches = [classes[i : i + walks.STRETCH] + [0] for i in range(0, len(classes), walks.STRETCH)]
    out = []
    for row in walks.LADDER:
        place = max(p for p in row.tolist() if p < 2 * len(text))
        stretch, step = stretches[place // walks.STEPS], place % walks.STEPS
        at, symbols = 0, []
        for now in range(step + walks.WINDOW):
            symbols.append(stretch[at])
            at += int(walks.GOES_ON[now, stretch[at]])
        mixed = sum(s * int(m) for s, m in zip(symbols[step:], walks.MIX)) & 0xFFFFFFFF
        out.append(((mixed ^ mixed >> 15) * 0x85EBCA6B & 0xFFFFFFFF) >> 24)
    return bytes(out)


def made_up(random_, n):
    return "".join(random_.choices("etaoin shrdlu,.é漢", k=n))


def test_texts_walk_together_as_they_do_alone(monkeypatch):
    random_ = random.Random(1)
    texts = [made_up(random_, n) for n in (1, 2, 7, 0, 100, 1023, 1024, 1025, 5000, 40_000)] + [None, "😀" * 30]
    expected = [plain_fingerprint(t) for t in texts]
    assert [f.tobytes() for f in walks.fingerprints_of(texts)] == expected
    monkeypatch.setattr(walks, "CHARACTERS", 1000)
    assert [f.tobytes() for f in walks.fingerprints_of(texts)] == expected


def test_likeness_follows_the_edits():
    random_ = random.Random(2)
    texts = [made_up(random_, 3000) for _ in range(60)]

    def edited(text, times):
        for _ in range(times):
            at = random_.randrange(len(text))
            text = text[:at] + random_.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
        return text

    def like(others):
        a, b = (walks.fingerprints_of(t) for t in (texts, others))
        return float((a == b).mean())

    halves = like([t[:1500] + made_up(random_, 1500) for t in texts])
    few, many, none = like([edited(t, 3) for t in texts]), like([edited(t, 60) for t in texts]), like(texts[1:] + texts[:1])
    assert 0.45 < halves < 0.6 and few > 0.8 > many > 0.2 > 0.1 > none


def test_near_texts(spark):
    random_ = random.Random(3)
    base = [made_up(random_, 2000) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, t + "!") for i, t in enumerate(base)] + [(200 + i, t[:1000] + base[i - 1][:1000]) for i, t in enumerate(base)]
    rows += [(300, None), (301, ""), (302, base[0]), (None, base[1]), (None, "alone")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string").repartition(4)
    marked = walks.with_fingerprints(docs, {"text": "fingerprint"})
    assert marked.columns == docs.columns and marked.count() == len(rows)
    found = {r.doc_id: r.component_id for r in marked.join(walks.near_texts(marked), "fingerprint").collect() if r.doc_id is not None}
    expected = {i: i % 100 if i < 200 else i for i, _ in rows if i is not None}
    assert found == expected | {301: 300, 302: 0}
    likeness = marked.selectExpr("fingerprint a", "fingerprint b").select(walks.likeness("a", "b")).distinct().collect()
    assert [tuple(r) for r in likeness] == [(1.0,)]
    assert walks.near_texts(marked.limit(0)).count() == 0
