"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits used as letters become the Latin letters they stand for, and punctuation
and symbols of any script become blanks. An Aho-Corasick
automaton then finds lexicon entries at word starts and exception phrases in
one pass. A word's weight counts once and not at all inside an exception
phrase. The sum is normalised by the text's length and a logistic curve turns
it into a score between 0 and 1.

The lexicon is learned from labelled texts: an entry is the start of a word (or
a whole word) that toxic texts hold far more often than clean ones.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import math
import sys
import unicodedata
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import extended, saved

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
}
#: Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
#: Characters that hide a word from a plain search without being visible.
INVISIBLE = "­​‌‍⁠﻿"
#: Marks after a symbol that choose how it is drawn.
VARIATION_SELECTORS = range(0xFE00, 0xFE10)

#: Insults that count before any label is seen.
SEED_WORDS = ("idiot", "moron", "imbecile", "scum", "stupid", "pathetic", "worthless", "disgusting", "loser")
#: Phrases in which such words are harmless.
EXCEPTIONS = (
    "stupid mistake", "stupid question", "loser bracket", "pond scum", "soap scum", "the idiot by dostoevsky",
    "trash can", "trash bin", "trash bag", "clown fish", "circus clown", "rodeo clown",
)

SHORTEST, LONGEST = 3, 10
WORD_END = " "
#: Log-likelihood ratio from which an entry is more than a chance find among some
#: hundred thousand word starts.
EVIDENCE = 8.0
#: Logarithm of how many times more often toxic texts must hold an entry.
LEAST_WEIGHT = 4.5


def _folding() -> dict[int, str | None]:
    table: dict[int, str | None] = {c: " " for c in range(128) if not chr(c).isalnum()}
    table |= {c: " " for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in "PS"}
    table |= {ord(a): b for a, b in (LOOK_ALIKES | SUBSTITUTES).items()}
    return table | dict.fromkeys([*map(ord, INVISIBLE), *VARIATION_SELECTORS])


FOLDING = _folding()


def fold(text: str) -> str:
    """Text as the lexicon sees it: folded words between blanks."""
    return f" {' '.join(text.lower().translate(FOLDING).split())} "


def word_starts(text: str) -> set[str]:
    """Every distinct start of 3 to 10 letters of the folded words, and each
    whole word, marked by a final blank."""
    found = set()
    for word in set(fold(text).split()):
        found.update(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))
        found.add(word + WORD_END)
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon entries with weights, exception phrases and the logistic curve."""

    lexicon: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-4.0, 2.0, 1.0)

    def weigh(self, text: str | None) -> tuple[float, float]:
        """The summed weight of the text's lexicon words, plain and per 100 words, as logarithms."""
        folded = fold(text or "")
        best: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (length, weight) in _automaton(self).iter(folded):
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
        spared.sort()
        reach = [0, *itertools.accumulate((end for _, end in spared), max)]  # how far the phrases begun so far go
        total = sum(w for at, w in best.items() if reach[bisect.bisect(spared, (at, math.inf))] <= at)
        return math.log1p(total), math.log1p(100 * total / (folded.count(" ") or 1))

    def score(self, text: str | None) -> float:
        """Probability-like score from 0 to 1; a null or empty text weighs nothing."""
        total, density = self.weigh(text)
        x = self.curve[0] + self.curve[1] * total + self.curve[2] * density
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


@functools.lru_cache(maxsize=4)
def _automaton(model: ToxicityModel) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in model.lexicon:
        found.add_word(" " + entry, (len(entry) + 1, weight))
    for phrase in model.exceptions:
        found.add_word(spared := fold(phrase), (len(spared), None))
    if not len(found):
        found.add_word("\0", (1, 0.0))
    found.make_automaton()
    return found


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 6000,
    entries: int = 3000,
    exceptions: tuple[str, ...] = EXCEPTIONS,
) -> ToxicityModel:
    """Learn a model from ``doc_id, text`` of ``docs`` and ``doc_id, toxic`` (0 or 1;
    other labels are ignored) of ``labels``.

    At most ``rows_per_label`` rows of each label are used, chosen by a hash of
    their id, so the driver sees a bounded number of figures whatever the size
    of the table; of equal texts the one with the smallest hash teaches. Half of them give the lexicon of at most ``entries`` entries,
    the other half the curve. Without labels the seed words decide.
    """
    keyed = labels.where("doc_id is not null").select("doc_id", "toxic", F.xxhash64("doc_id").alias("h"))
    ids = functools.reduce(
        DataFrame.union, (keyed.where(F.col("toxic") == x).orderBy("h", "doc_id").limit(rows_per_label) for x in (0, 1))
    )
    chosen = [(r.doc_id, r.toxic, r.h) for r in ids.collect()]
    if not chosen:
        return ToxicityModel(tuple((w, 3.0) for w in SEED_WORDS), exceptions)
    wanted = F.broadcast(docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int, h long"))
    first = F.min(F.struct("h", "doc_id", "toxic")).alias("one")
    sample = docs.select("doc_id", "text").join(wanted, "doc_id").groupBy("text").agg(first)
    sample = saved(sample.select("text", "one.toxic", (F.col("one.h") % 2 == 0).alias("first")), "sample")

    def counted(batches):
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update(word_starts(text or ""))
        for toxic, counts in enumerate(seen):
            words = list(counts)
            for at in range(0, len(words), 50_000):
                part = words[at : at + 50_000]
                columns = [pa.array(part), pa.array([toxic] * len(part), pa.int32()), pa.array([counts[w] for w in part], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["entry", "toxic", "n"])

    first = sample.where("first")
    docs = {x: sum(1 for _, t, h in chosen if t == x and h % 2 == 0) for x in (0, 1)}
    counts = first.select("text", "toxic").mapInArrow(counted, "entry string, toxic int, n long")
    counts = counts.groupBy("entry").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    bad, good = (F.col("bad") + 0.1) / (docs[1] + 0.2), (F.col("good") + 0.1) / (docs[0] + 0.2)
    counts = counts.withColumn("weight", F.log(bad / good))
    expected = (F.col("bad") + F.col("good")) * (docs[1] / max(1, docs[0] + docs[1]))
    evidence = F.col("bad") * F.log(F.col("bad") / expected)
    telling = counts.where((F.col("bad") > 0) & (F.col("weight") >= LEAST_WEIGHT) & (evidence >= EVIDENCE))
    top = telling.orderBy(evidence.desc(), "entry").limit(entries).collect()
    model = ToxicityModel(_pruned({r.entry: float(r.weight) for r in top}), exceptions)

    def weighed(batches):
        for batch in batches:
            pairs = [model.weigh(t) for t in batch.column(0).to_pylist()]
            columns = [pa.array([p[i] for p in pairs], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["total", "density", "toxic"])

    rest = sample.where("not first").select("text", "toxic").mapInArrow(weighed, "total double, density double, toxic int")
    return ToxicityModel(model.lexicon, exceptions, _curve(np.array(sorted(rest.collect()), float).reshape(-1, 3)))


def _pruned(weights: dict[str, float]) -> tuple[tuple[str, float], ...]:
    """Entries without those that a shorter one with about the same weight covers; seed words added."""
    kept = {w: 3.0 for w in SEED_WORDS}
    for entry in sorted(weights, key=len):
        covered = max((kept.get(entry[:n], 0.0) for n in range(SHORTEST, len(entry))), default=0.0)
        if weights[entry] > covered + 1.0:
            kept[entry] = round(weights[entry], 3)
    return tuple(sorted(kept.items()))


def _curve(rows: np.ndarray) -> tuple[float, float, float]:
    """Ridge-penalised logistic regression with non-negative slopes, labels weighted equally."""
    if len(set(rows[:, 2])) < 2:
        return ToxicityModel.curve
    x, y = np.column_stack([np.ones(len(rows)), rows[:, :2]]), rows[:, 2]
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    penalty = np.diag([1e-3, 0.05, 0.05])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weight * (y - p)) - penalty @ beta
        beta = beta + np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty, gradient).clip(-2, 2)
        beta[1:] = beta[1:].clip(0)
    return tuple(round(float(b), 4) for b in beta)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on) for every row.

    Whole texts are scored; only the text decides. Null and empty texts get the
    score of a text without lexicon words. Columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    schema = extended(docs, score="double")
    at = docs.columns.index("text")

    def scored(batches):
        for batch in batches:
            score = pa.array([model.score(t.as_py()) for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, "score"])

    return docs.mapInArrow(scored, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
