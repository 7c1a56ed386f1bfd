"""Encoding texts into the pieces of a SentencePiece model, with alternatives.

The pieces that match inside a text form a lattice. A forward Viterbi pass finds
the best score of every prefix. Those scores are the exact remaining cost for an
A* search that runs backward from the end, so it takes out the N best
segmentations one after the other without exploring others.

No piece crosses from a character into a following blank, nor holds a line
break, so a text falls apart into short words whose alternatives combine freely.
The N best segmentations of a text differ from the best one only in the N - 1
words whose second choice costs least. The forward pass tells that cost for every
word, and only those few words need the search.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import operator
import os
import re
import zlib
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
#: A letter, by its character class; raised digits count as word characters too.
LETTER = r"[^\W\d_¹²³]"
SIGN = f"(?:(?!{LETTER})[^{BLANK}\n])"
MIXED = re.compile(f"{LETTER}{SIGN}|{SIGN}{LETTER}")
WORD = re.compile(f"{BLANK}+[^{BLANK}\n]*|[^{BLANK}\n]+|\n")
LETTERS_OR_SIGNS = re.compile(f"{BLANK}*{LETTER}+|{BLANK}*{SIGN}+|{BLANK}+|\n")
#: Words whose segmentations a task remembers before it forgets the later half.
REMEMBERED = 1_000_000
#: What a character without a piece costs beyond the rarest piece.
UNKNOWN_COST = 10.0

Segmentation = tuple[float, bytes]


def packed(ids) -> bytes:
    """Piece IDs as 32-bit integers."""
    return array("I", ids).tobytes()


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """N-best segmentation with the vocabulary of a SentencePiece file.

    A unigram model's piece scores are log-probabilities and used as they are. A
    merge-rank model has ranks only; a piece of rank r then counts as having a
    probability in proportion to 1 / (r + 2), as word frequencies do.
    """

    def __init__(self, path: str, n_best: int, ranks: bool = True):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.n_best = n_best
        size = self.model.get_piece_size()
        plain = [
            i for i in range(size)
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))
        ]
        weigh = (lambda s: -math.log(2 - min(0.0, s))) if ranks else float
        costs = {self.model.id_to_piece(i): (-weigh(self.model.get_score(i)), i) for i in plain}
        self.unknown = max((c for c, _ in costs.values()), default=0.0) + UNKNOWN_COST
        self.single = {piece for piece in costs if len(piece) == 1}
        # Letters and the signs around them are apart if no piece holds both.
        self.words = WORD if any(map(MIXED.search, costs)) else LETTERS_OR_SIGNS
        self.pieces = ahocorasick.Automaton()
        for piece, (cost, i) in costs.items():
            self.pieces.add_word(piece, (len(piece), cost, packed((i,))))
        self.pieces.make_automaton()
        bytes_ = {self.model.id_to_piece(i): i for i in range(size) if self.model.is_byte(i)}
        self.bytes = [bytes_[f"<0x{b:02X}>"] for b in range(256)] if len(bytes_) == 256 else None
        self.spelling = [self.model.id_to_piece(i).encode() for i in range(size)]
        for byte, i in enumerate(self.bytes or ()):
            self.spelling[i] = bytes([byte])
        self.ids: dict[str, bytes] = {}
        self.costs: dict[str, float] = {}
        self.more: dict[str, float] = {}

    def _alone(self, char: str) -> bytes:
        """Packed IDs of a character without a piece: its bytes, or the unknown ID."""
        return packed([self.bytes[b] for b in char.encode()] if self.bytes else [self.model.unk_id()])

    def _matches(self, text: str):
        """Every piece in a text as its last position and (length, cost, packed IDs),
        by position. A character without a piece stands for itself."""
        found = self.pieces.iter(text)
        if self.single.issuperset(text):
            return found
        alone = [(at, (1, self.unknown, self._alone(char))) for at, char in enumerate(text) if char not in self.single]
        return heapq.merge(found, alone, key=operator.itemgetter(0))

    def _forward(self, text: str, matches) -> tuple[list, list, list]:
        """Viterbi: the lowest and second lowest cost of every prefix, and the last
        piece of the cheapest."""
        size = len(text) + 1
        best, second, last = [math.inf] * size, [math.inf] * size, [None] * size
        best[0] = 0.0
        for end, piece in matches:
            end += 1
            total = best[end - piece[0]] + piece[1]
            if total < best[end]:
                second[end], best[end], last[end] = best[end], total, piece
            elif total < second[end]:
                second[end] = total
        return best, second, last

    def _learn(self, text: str) -> None:
        """Remember a word's best IDs, their cost, and how much its second choice costs more."""
        best, second, last = self._forward(text, self._matches(text))
        at, ids, more = len(text), [], math.inf
        while at:
            if second[at] - best[at] < more:
                more = second[at] - best[at]
            size, _, piece = last[at]
            at -= size
            ids.append(piece)
        ids.reverse()
        self.ids[text], self.costs[text], self.more[text] = b"".join(ids), best[-1], more

    def word(self, text: str) -> list[Segmentation]:
        """The N cheapest segmentations of one word, as cost and packed IDs, by backward A*."""
        matches = list(self._matches(text))
        best, _, _ = self._forward(text, matches)
        edges: list[list] = [[] for _ in range(len(text) + 1)]
        for end, (size, step, piece) in matches:
            edges[end + 1].append((end + 1 - size, step, piece))
        # A waiting path: cost of the whole segmentation at best, order, position, cost so far, tail.
        waiting, order, found = [(best[-1], 0, len(text), 0.0, None)], 0, []
        while waiting and len(found) < self.n_best:
            total, _, at, spent, tail = heapq.heappop(waiting)
            if not at:
                ids = []
                while tail:
                    piece, tail = tail
                    ids.append(piece)
                found.append((total, b"".join(ids)))
                continue
            for start, step, piece in edges[at]:
                order += 1
                heapq.heappush(waiting, (best[start] + step + spent, order, start, step + spent, (piece, tail)))
        return found

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        """The N best segmentations of a whole text, best first: log-score and piece
        IDs as 32-bit integers."""
        words = self.words.findall(self.model.normalize(text))
        if len(self.ids) > REMEMBERED:
            for known in (self.ids, self.costs, self.more):  # the words met first are the frequent ones
                for word in list(itertools.islice(known, REMEMBERED // 2, None)):
                    del known[word]
        for new in set(words).difference(self.ids):
            self._learn(new)
        parts, base = list(map(self.ids.__getitem__, words)), math.fsum(map(self.costs.__getitem__, words))
        more = np.fromiter(map(self.more.__getitem__, words), float, len(words))
        keep = min(self.n_best - 1, len(words))
        near = np.argpartition(more, keep - 1)[:keep] if keep else ()
        # The words worth changing, the cheapest second choice first.
        open_ = sorted((more[i], int(i)) for i in near if more[i] < math.inf)
        choices = [(i, self.word(words[i])) for _, i in open_]
        # What lies between those words is the same in every segmentation.
        cuts = sorted(i for _, i in open_)
        between = [b"".join(parts[a:b]) for a, b in zip([0, *(i + 1 for i in cuts)], [*cuts, len(parts)], strict=True)]
        # A waiting text: extra cost, changes as (word, choice), and the next word that may change.
        waiting, out = [(0.0, (), 0)], []
        while waiting and len(out) < self.n_best:
            extra, changes, after = heapq.heappop(waiting)
            changed = {choices[k][0]: choices[k][1][choice][1] for k, choice in changes}
            filled = (same + changed.get(i, parts[i]) for same, i in zip(between, cuts))
            out.append((-(base + extra), b"".join([*filled, between[-1]])))
            if changes:
                k, choice = changes[-1]
                options = choices[k][1]
                if choice + 1 < len(options):
                    step = options[choice + 1][0] - options[choice][0]
                    heapq.heappush(waiting, (extra + step, (*changes[:-1], (k, choice + 1)), after))
            for k in range(after, len(choices)):
                options = choices[k][1]
                heapq.heappush(waiting, (extra + options[1][0] - options[0][0], (*changes, (k, 1)), k + 1))
        return out

    def decode(self, ids: bytes) -> str:
        """The text that packed piece IDs stand for."""
        return self._spell(ids).decode("utf-8", "replace").replace(BLANK, " ")[1:]

    def _spell(self, ids: bytes) -> bytes:
        return b"".join(map(self.spelling.__getitem__, memoryview(ids).cast("I")))

    def same_text(self, ids: bytes, others: bytes) -> bool:
        """Whether two segmentations spell the same text; only the stretch in which
        they differ is decoded."""
        a, b = np.frombuffer(ids, np.uint32), np.frombuffer(others, np.uint32)
        size = min(len(a), len(b))
        apart = np.flatnonzero(a[:size] != b[:size])
        start = int(apart[0]) if len(apart) else size
        apart = np.flatnonzero(a[len(a) - size + start:][::-1] != b[len(b) - size + start:][::-1])
        tail = int(apart[0]) if len(apart) else size - start
        return self._spell(a[start:len(a) - tail].tobytes()) == self._spell(b[start:len(b) - tail].tobytes())


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str, n_best: int) -> PieceEncoder:
    """One encoder per Python worker, kept between tasks."""
    return PieceEncoder(path, n_best)


def segmentations(docs: DataFrame, n_best: int = 3, model: str | None = None) -> DataFrame:
    """``doc_id, rank, score, n_pieces, ids_crc32, round_trip`` of the ``n_best``
    segmentations of every whole text, rank 1 being the best.

    ``ids_crc32`` covers the piece IDs as 32-bit little-endian integers, and
    ``round_trip`` tells whether decoding them gives the text back. A text with
    fewer segmentations has fewer rows; a null or empty text has one without pieces.
    """
    path = model or default_model()

    def encoded(batches):
        encoder = piece_encoder(path, n_best)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                found = encoder.encode(text)
                best = found[0][1]
                whole = encoder.decode(best) == text
                for rank, (score, ids) in enumerate(found, 1):
                    back = whole if rank == 1 or encoder.same_text(best, ids) else encoder.decode(ids) == text
                    rows.append((doc, rank, score, len(ids) // 4, zlib.crc32(ids), back))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, NAMES)

    schema = "doc_id long, rank int, score double, n_pieces long, ids_crc32 long, round_trip boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, schema)


NAMES = ["doc_id", "rank", "score", "n_pieces", "ids_crc32", "round_trip"]
TYPES = [pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.bool_()]
