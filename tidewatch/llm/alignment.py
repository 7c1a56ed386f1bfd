"""Alignment of two tokenizers over the same texts.

A byte-level tokenizer (A) and a SentencePiece model (B) cut a text at different
places. Tokens whose bytes overlap are linked; where both cut at the same place, a
group ends. How often an ID of A is linked with one of B over all documents tells
which tokens correspond.

Equal texts are brought together first, and each distinct text is tokenised once. Its
links count as often as the text occurs, and its figures are joined back to all
documents that hold it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import saved

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts of so many bytes are aligned together.
BATCH_BYTES = 4 << 20
#: Counts of ID pairs that are broadcast at a time: 64 MB.
ROUND_PAIRS = 4_000_000


def default_tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _plain_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters are themselves, the other bytes follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers, and the bytes behind each of their IDs."""

    def __init__(self, bytes_path: str, pieces_path: str):
        with open(bytes_path, encoding="utf-8") as file:
            found = json.load(file)
        special, of = {t["content"] for t in found["added_tokens"]}, _plain_bytes()
        ranks = {bytes(map(of.__getitem__, t)): i for t, i in found["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        size = self.b.get_piece_size()
        self.b_bytes = [self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
        for i in filter(self.b.is_byte, range(size)):
            self.b_bytes[i] = bytes([int(self.b.id_to_piece(i)[3:-1], 16)])
        self.sizes = np.zeros(1 + max(ranks.values()), np.int64), np.array(list(map(len, self.b_bytes)), np.int64)
        for token, i in ranks.items():
            self.sizes[0][i] = len(token)
        self.type = "<u2" if max(map(len, self.sizes)) <= 1 << 16 else "<u4"

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Packed IDs of A and B for each text, led by a blank. A text that its pieces do
        not spell byte by byte gets none."""
        out = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = f" {text}"
            if b"".join(map(self.b_bytes.__getitem__, b)) == whole.encode():
                a = self.a.encode_to_numpy(whole, disallowed_special=())
                out.append((a.astype(self.type).tobytes(), np.array(b, self.type).tobytes()))
            else:
                out.append((b"", b""))
        return out


@functools.lru_cache(maxsize=2)
def tokenizer_pair(bytes_path: str, pieces_path: str) -> TokenizerPair:
    """One pair per Python worker, kept between tasks."""
    return TokenizerPair(bytes_path, pieces_path)


class Aligned:
    """The links of a batch of texts that all have tokens. Each array runs over all texts
    one after the other."""

    def __init__(self, a: list[bytes], b: list[bytes], pair: TokenizerPair):
        self.ids = [np.frombuffer(b"".join(x), pair.type).astype(np.int64) for x in (a, b)]
        width = np.dtype(pair.type).itemsize
        self.counts = [np.array([len(t) // width for t in x], np.int64) for x in (a, b)]
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(pair.sizes, self.ids)]
        cuts = np.zeros((2, int(ends[0][-1]) + 1), bool)
        cuts[0, ends[0]], cuts[1, ends[1]] = True, True
        # Every stretch between two cuts lies in one token of A and one of B: a link.
        stops = np.flatnonzero(cuts[0] | cuts[1])
        before = [np.cumsum(c)[stops] - c[stops] for c in cuts]
        self.linked = self.ids[0][before[0]] * len(pair.sizes[1]) + self.ids[1][before[1]]
        self.both = (cuts[0] & cuts[1])[stops]
        self.last = [cuts[1][ends[0]], cuts[0][ends[1]]]  # whether a token ends its group
        starts = np.concatenate([[0], ends[0][np.cumsum(self.counts[0]) - 1]])[:-1]
        self.first_link = np.searchsorted(stops, starts, side="right")

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per link for each text."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[np.append(self.first_link[1:], len(values))] - total[self.first_link]

    def spelled(self, names: list[bytes]) -> list[bytes]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``. ``names`` holds every ID as text,
        first all followed by a comma, then by a bar, then by a semicolon."""
        group = [np.cumsum(x) - x for x in self.last]
        size = [np.bincount(g) for g in group]
        up_to = [np.cumsum(s) for s in size]
        order, step = np.zeros(len(group[0]) + len(group[1]), np.int64), len(names) // 3
        order[np.arange(len(group[0])) + (up_to[1] - size[1])[group[0]]] = self.ids[0] + step * self.last[0]
        order[np.arange(len(group[1])) + up_to[0][group[1]]] = self.ids[1] + 2 * step * self.last[1]
        parts, at, out = list(map(names.__getitem__, order.tolist())), 0, []
        for n in (self.counts[0] + self.counts[1]).tolist():
            out.append(b"".join(parts[at : at + n])[:-1])
            at += n
        return out


def tokenised(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """``digest, copies, a, b``: each distinct text's MD5, how many rows hold it and its
    packed token IDs. Null and empty texts are left out, and so are texts without tokens."""
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))

    def encoded(batches):
        pair = tokenizer_pair(bytes_path, pieces_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                a, b = zip(*pair.encode(part.column(0).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(a), pa.array(b)], ["digest", "copies", "a", "b"])

    rows = texts.select("text", F.unhex(F.md5("text")).alias("digest"), "copies")
    return rows.mapInArrow(encoded, "digest binary, copies long, a binary, b binary").where("a <> X''")


def _aligned(batches, pair: TokenizerPair):
    """Batches of ``a, b, ...`` in parts of bounded size, with their links."""
    for batch in batches:
        a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        at, size = 0, 0
        for i, ids in enumerate(a):
            if size and size + len(ids) > BATCH_BYTES // 2:
                yield batch.slice(at, i - at), Aligned(a[at:i], b[at:i], pair)
                at, size = i, 0
            size += len(ids)
        if a:
            yield batch.slice(at), Aligned(a[at:], b[at:], pair)


def pair_counts(tokens: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """``pair, b, n, best``: how often two IDs are linked over all documents, and whether
    no ID of A is linked more often with the same ID of B. ``pair`` is the ID of A times
    the number of pieces plus the ID of B."""

    def counted(batches):
        for part, links in _aligned(batches, tokenizer_pair(bytes_path, pieces_path)):
            copies = part.column(2).to_numpy()
            per_link = np.repeat(copies, np.diff(np.append(links.first_link, len(links.linked))))
            for n in np.unique(copies).tolist():
                ids, found = np.unique(links.linked[per_link == n], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found * n)], ["pair", "n"])

    pieces = len(tokenizer_pair(bytes_path, pieces_path).sizes[1])
    counts = tokens.select("a", "b", "copies").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = saved(counts.withColumn("b", F.col("pair") % pieces), "pairs")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def text_measures(tokens: DataFrame, counts: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """``digest, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every row of
    ``tokens``. The counts are broadcast in rounds of bounded size; a pair is in one round."""
    spark = tokens.sparkSession
    counts = saved(counts, "counts")
    rounds = 1 + counts.count() // ROUND_PAIRS
    names = ["digest", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = None
    for round_ in range(rounds):
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(rounds)) == round_).select("pair", "n", "best").toArrow()
        order = np.argsort(pairs := table.column("pair").to_numpy())
        known = [pairs[order], table.column("n").to_numpy()[order], table.column("best").to_numpy(zero_copy_only=False)[order]]
        held = spark.sparkContext.broadcast(known)

        def measured(batches, held=held, first=round_ == 0):
            pair = tokenizer_pair(bytes_path, pieces_path)
            ids = range(max(map(len, pair.sizes)))
            spelling = [b"%d%c" % (i, mark) for mark in b",|;" for i in ids]
            keys, n, best = held.value
            for part, links in _aligned(batches, pair):
                at = np.minimum(np.searchsorted(keys, links.linked), max(len(keys) - 1, 0))
                here = keys[at] == links.linked if len(keys) else np.zeros(len(at), bool)
                sums = [links.per_text(here & best[at]), links.per_text(np.where(here, n[at], 0))]
                hashes = [hashlib.sha256(x).hexdigest() for x in links.spelled(spelling)] if first else [None] * part.num_rows
                plain = [*links.counts, links.per_text(links.both), links.per_text(np.ones(len(at), np.int64))]
                columns = [part.column(2), *(pa.array(x, pa.int64()) for x in (*plain, *sums)), pa.array(hashes, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

        schema = "digest binary, " + ", ".join(f"{c} long" for c in names[1:-1]) + ", groups_sha256 string"
        now = tokens.select("a", "b", "digest").mapInArrow(measured, schema)
        found = now if found is None else found.union(now)
    if rounds > 1:
        same = [F.first(c).alias(c) for c in names[1:5]]
        found = found.groupBy("digest").agg(*same, *(F.sum(c).alias(c) for c in names[5:7]), F.max("groups_sha256").alias("groups_sha256"))
    return found


def align_tokenizers(docs: DataFrame, bytes_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row.

    ``n_best`` counts the links whose ID pair is the most frequent one of its ID of B,
    ties included; ``count_sum`` adds up the frequencies of all links. Null and empty
    texts, and texts that their pieces do not spell exactly, have no tokens: zeros and
    an empty ``groups_sha256``.
    """
    paths = [own or default for own, default in zip((bytes_path, pieces_path), default_tokenizers())]
    tokens = saved(tokenised(docs, *paths), "tokens", compression="zstd")
    measures = text_measures(tokens, pair_counts(tokens, *paths), *paths)
    rows = docs.select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    found = rows.join(measures, "digest", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in measures.columns[1:-1]]
    return found.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
