"""Spelling variants: words that differ by one letter, grouped under the usual form.

Every word that one deleted or replaced letter can make of a word is looked up in
Bloom filters of the vocabulary, one filter per word length. A filter is cut into
blocks of 64 bits, so a lookup reads one number. Only the edits that a filter
lets pass are joined with the vocabulary itself, which removes false positives. An
inserted letter is a deleted one seen from the other word, so no pair is missed.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.tables import saved

#: What words are made of, once A to Z are lower case: a to z and U+00C0 to U+00FF.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000
#: Letters of words whose edits are made at a time.
CHUNK = 1 << 18
#: Words longer than this share a filter.
LONGEST = 64
#: A block of 64 bits serves two words. Filters are broadcast in rounds of 64 MB at most.
WORDS_PER_BLOCK, ROUND_BLOCKS = 2, 1 << 23

# A word's hash is the sum of its letters' codes times powers of BASE, so that the hash
# of an edit follows from that of the word.
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
UNDO = np.uint64(pow(BASE, -1, 1 << 64))


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: the words of all whole texts with at least ``min_length`` letters
    and ``min_count`` occurrences. A word is a maximal run of letters, A to Z in lower
    case. Null and empty texts have none."""
    word = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def counted(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(word.findall((text.as_py() or b"").lower().decode()))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    partial = docs.select(F.col("text").cast("string")).mapInArrow(counted, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.where(np.arange(size) > 0, np.uint64(BASE), np.uint64(1)))


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the four bits it has there."""
    x = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    bits = np.uint64(1) << (x & np.uint64(63))
    for shift in (6, 12, 18):
        bits |= np.uint64(1) << ((x >> np.uint64(shift)) & np.uint64(63))
    return ((x >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def _by_length(batch: pa.RecordBatch):
    """The batch's words of one length at a time: their rows and their letters."""
    words = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        step = max(1, CHUNK // size)
        for part in (rows[at : at + step] for at in range(0, len(rows), step)):
            yield part, np.frombuffer(b"".join(words[r] for r in part), np.uint8).reshape(len(part), size)


class WordFilters:
    """Bloom filters of words by length, side by side in one array of 64-bit blocks."""

    def __init__(self, blocks: dict[int, int]):
        self.blocks = blocks
        self.first = dict(zip(blocks, np.cumsum([0, *blocks.values()]).tolist()))
        self.bits = np.zeros(sum(blocks.values()), np.uint64)

    def fill(self, words: DataFrame) -> WordFilters:
        """Add all words of the filters' lengths. Tasks set the bits, which Spark
        combines per block; the driver receives the finished filters only."""
        blocks, first = self.blocks, self.first

        def placed(batches):
            for batch in batches:
                for _, letters in _by_length(batch):
                    size = letters.shape[1]
                    at, bits = _places((CODES[letters] * _powers(size)).sum(axis=1), blocks[min(size, LONGEST)])
                    at = at.astype(np.int64) + first[min(size, LONGEST)]
                    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits.view(np.int64))], ["at", "bits"])

        wanted = words.where(F.least(F.length("word"), F.lit(LONGEST)).isin(list(blocks)))
        found = wanted.select("word").mapInArrow(placed, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits"))
        table = found.toArrow()
        self.bits[table.column("at").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
        return self

    def holds(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Whether a word of ``size`` letters with such a hash may be in the vocabulary."""
        size = min(size, LONGEST)
        if size not in self.blocks:
            return np.zeros(hashes.shape, bool)
        at, bits = _places(hashes, self.blocks[size])
        return self.bits[at.astype(np.int64) + self.first[size]] & bits == bits


def edits(letters: np.ndarray, filters: WordFilters):
    """Edits of words of one length that the filters let pass, as arrays of word row and
    position and the new letter, 0 for none. A letter is only replaced by later ones: the
    other word of the pair finds the rest."""
    size = letters.shape[1]
    powers = _powers(size)
    terms = CODES[letters] * powers
    total = terms.sum(axis=1, keepdims=True)
    if size > 1:
        before = np.cumsum(terms, axis=1) - terms
        found = filters.holds(before + (total - before - terms) * UNDO, size - 1)
        found[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # deleting either of two equal letters is the same
        yield *np.nonzero(found), 0
    rest = total - terms
    for letter in LETTERS.tolist():
        yield *np.nonzero(filters.holds(rest + CODES[letter] * powers, size) & (letters < letter)), letter


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every ordered pair of ``words`` (``word, n``, each
    word once) that one inserted, deleted or replaced letter turns into each other."""
    size = F.least(F.length("word"), F.lit(LONGEST))
    counts = dict(sorted(tuple(r) for r in words.groupBy(size).count().collect()))
    blocks = {k: min(ROUND_BLOCKS, 1 + n // WORDS_PER_BLOCK) for k, n in counts.items()}
    rounds: list[list[int]] = []
    for k in blocks:
        if rounds and sum(blocks[x] for x in rounds[-1]) + blocks[k] <= ROUND_BLOCKS:
            rounds[-1].append(k)
        else:
            rounds.append([k])
    found = [_probed(words.where(size.isin(r)), words, {k: n for k, n in blocks.items() if k in r or k + 1 in r}) for r in rounds]
    passed = found[0] if found else words.selectExpr("word", "n", "word edit").limit(0)
    for more in found[1:]:
        passed = passed.union(more)
    pairs = passed.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    there = F.struct("word", "n", F.col("edit").alias("other"), F.col("edit_n").alias("other_n"))
    back = F.struct(F.col("edit").alias("word"), F.col("edit_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select(F.inline(F.array(there, back)))


def _probed(asked: DataFrame, words: DataFrame, blocks: dict[int, int]) -> DataFrame:
    """``word, n, edit``: the edits of the asked words that pass the filters of ``words``."""
    spark: SparkSession = words.sparkSession
    filters = spark.sparkContext.broadcast(WordFilters(blocks).fill(words))

    def probed(batches):
        for batch in batches:
            for rows, letters in _by_length(batch):
                at, made = [], []
                for row, position, letter in edits(letters, filters.value):
                    new = bytes([letter]) if letter else b""
                    for r, p in zip(row.tolist(), position.tolist(), strict=True):
                        word = letters[r].tobytes()
                        made.append((word[:p] + new + word[p + 1 :]).decode("latin-1"))
                    at.append(rows[row])
                if made:
                    part = batch.take(pa.array(np.concatenate(at)))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made)], ["word", "n", "edit"])

    return asked.select("word", "n").mapInArrow(probed, "word string, n long, edit string")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of :func:`word_counts`.

    ``form`` is the most frequent of the ``n_near`` words one letter away (of equally
    frequent ones the first in code-point order), if it occurs at least ``times`` (above
    1) as often as the word, else null. ``root`` is where the forms lead in the end, the word
    itself if it has none. Texts without words, and an empty table, give no rows.
    """
    words = saved(word_counts(docs, min_length, min_count).repartition("word"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.minus") >= times * F.col("n")
    named = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.other")).alias("form"),
        F.when(usual, -F.col("best.minus")).alias("form_n"),
    )
    named = saved(named, "forms")
    # Each step to a form multiplies the frequency, which bounds the steps; a round doubles them.
    steps = math.log((named.agg(F.max("n")).first()[0] or 1) / min_count + 1, times)
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, steps)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
