"""Token IDs of documents in length-delimited binary files.

A file is a row of frames. A frame is::

    length     8 bytes   size of the payload, little-endian
    check      4 bytes   masked CRC-32 of the 8 length bytes
    payload    length    document ID (8 bytes, signed), then token IDs of 2 bytes each
    check      4 bytes   masked CRC-32 of the payload
    newline    1 byte

Token IDs take 4 bytes where the vocabulary has more than 65,536 entries; the
document ID is followed by one byte with the width. A mask keeps the checksum of
data that holds checksums from being trivial. Files are written by Spark's own
writer, so they work on any file system and a repeated task leaves no remains.
A separate Parquet index gives the file, offset and length of each document.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
import zlib
from collections.abc import Iterable
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tidewatch.llm.tables import extended

HEAD = struct.Struct("<QI")
DOC = struct.Struct("<qB")
#: Stands for a null document ID in a payload.
NO_ID = -(1 << 63)
#: UTF-8 bytes of text per file; its tokens fit in memory when the file is read whole.
FILE_BYTES = 32 << 20
#: Lower-case Western letters, which the tokenizer takes as one piece; the signs after
#: them are another.
PLAIN = re.compile(f"[a-zß-öø-ÿ]+[{re.escape(punctuation)}]*")
#: Words whose tokens a task remembers before it forgets the later half.
REMEMBERED = 700_000
#: Characters of text whose new words are encoded together.
CHARACTERS = 500_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def masked(data: bytes) -> int:
    """CRC-32, rotated right by 15 bits and shifted by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class Counts(dict):
    """Numbers of tokens by word. A word that is not there counts as none and is noted."""

    def __init__(self, *items):
        super().__init__(*items)
        self.lacking: list[str] = []

    def __missing__(self, word: str) -> int:
        self.lacking.append(word)
        return 0

    def total(self, words: list[str]) -> tuple[int, list[str]]:
        """The tokens of the words that are there, and the other words."""
        self.lacking = []
        return sum(map(self.__getitem__, words)), self.lacking


class WordEncoder:
    """Encodes texts word by word and remembers what it found for each word.

    The tokenizer never joins text across a blank, so the tokens of a text are
    those of its words in order. With ``counting`` only the number of tokens is kept.
    """

    def __init__(self, path: str, counting: bool = False):
        self.tokenizer, self.bare = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # Plain words are lower case and one piece already: only their bytes are left to map.
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.counting = counting
        self.known: dict[str, bytes | int] = Counts() if counting else {}

    def _kept(self, ids: list[int]) -> bytes | int:
        return len(ids) if self.counting else np.array(ids, self.type).tobytes()

    def _unknown(self, words: Iterable[str]) -> set[str]:
        return set(itertools.filterfalse(self.known.__contains__, words))

    def _learn(self, words: set[str]) -> None:
        """Remember the tokens of new words. Plain words are encoded in one go, as each
        ends with a token that marks a word's end."""
        plain = {w: w.rstrip(punctuation) for w in filter(PLAIN.fullmatch, words)} if self.ends.any() else {}
        stems = list(self._unknown(plain.values()))
        ids = np.array(self.bare.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, self.type)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(stems):  # not a vocabulary of marked word ends after all
            plain = {}
        elif self.counting:
            self.known.update(zip(stems, np.diff(ends, prepend=0).tolist(), strict=True))
        else:
            packed, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
            self.known.update(zip(stems, map(packed.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        signs = {w[len(stem) :] for w, stem in plain.items()}
        others = list(words.difference(plain) | self._unknown(signs))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = self._kept(found.ids)
        self.known.update({w: self.known[stem] + self.known[w[len(stem) :]] for w, stem in plain.items() if w != stem})

    def _forget(self) -> None:
        """Keep the words met first, which are the frequent ones."""
        self.known = type(self.known)(itertools.islice(self.known.items(), REMEMBERED // 2))

    def _words(self, text: str | None) -> list[str]:
        text = (text or "").replace("\n", " ")
        return (text.lower() if _western(text) else text).split(" ")

    def _count(self, texts: list[str | None]) -> list[int]:
        """For each text the number of its tokens. Each word is looked up once, and only
        those that are new a second time."""
        out, at = [], 0
        while at < len(texts):
            found, size = [], 0
            while at < len(texts) and size < CHARACTERS:
                found.append(self.known.total(self._words(texts[at])))
                size, at = size + len(texts[at] or ""), at + 1
            new = set().union(*(lacking for _, lacking in found))
            if new:
                if len(self.known) > REMEMBERED:
                    self._forget()
                self._learn(new)
            out += [n + sum(map(self.known.__getitem__, lacking)) for n, lacking in found]
        return out

    def encode(self, texts: list[str | None]) -> list[bytes] | list[int]:
        """For each text its packed token IDs, or their number."""
        if self.counting:
            return self._count(texts)
        out, at = [], 0
        while at < len(texts):
            split, size, new = [], 0, set()
            while at < len(texts) and size < CHARACTERS:
                words = self._words(texts[at])
                new.update(itertools.filterfalse(self.known.__contains__, words))
                split.append(words)
                size, at = size + len(texts[at] or ""), at + 1
            if new and len(self.known) > REMEMBERED:
                self._forget()
                new = set().union(*split).difference(self.known)
            if new:
                self._learn(new)
            find = self.known.__getitem__
            out += [b"".join(map(find, w)) for w in split]
        return out


def _western(text: str) -> bool:
    """Whether a text holds Latin-1 characters only. Their lower case is the one that
    the tokenizer would choose, whatever stands around them."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


@functools.lru_cache(maxsize=2)
def word_encoder(path: str, counting: bool = False) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, counting)


def with_token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of the whole text (null: 0)."""
    docs, path = docs.drop("n_tokens"), tokenizer or default_tokenizer()
    schema, at = extended(docs, n_tokens="long"), docs.columns.index("text")

    def counted(batches):
        encoder = word_encoder(path, counting=True)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                n = encoder.encode(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(n, pa.int64())], schema.names)

    return docs.mapInArrow(counted, schema)


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One document's frame."""
    payload = DOC.pack(NO_ID if doc_id is None else doc_id, width) + ids
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload)), b"\n"))


def read_frame(data, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Document ID, token IDs and the next frame's offset; fails on a wrong checksum."""
    length, check = HEAD.unpack_from(data, offset)
    start = offset + HEAD.size
    payload = bytes(data[start : start + length])
    (seal,) = struct.unpack_from("<I", data, start + length)
    if check != masked(struct.pack("<Q", length)) or seal != masked(payload):
        raise ValueError(f"damaged record at byte {offset}")
    doc, width = DOC.unpack_from(payload)
    return (None if doc == NO_ID else doc), np.frombuffer(payload, f"<u{width}", offset=DOC.size), start + length + 5


def write_tokens(docs: DataFrame, path: str, end_id: int = 1, tokenizer: str | None = None) -> None:
    """Write the tokens of every whole text, ``end_id`` appended, to files under
    ``path`` in ascending ``doc_id`` order (nulls first).

    A null text is written as an empty one. The folder must not exist.
    """
    tokenizer = tokenizer or default_tokenizer()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def framed(batches):
        encoder = word_encoder(tokenizer)
        width = np.dtype(encoder.type).itemsize
        end = np.array([end_id], encoder.type).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                pairs = zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True)
                frames = [frame(doc, ids + end, width)[:-1] for doc, ids in pairs]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(1 + size // FILE_BYTES, "doc_id")
    frames = ordered.sortWithinPartitions("doc_id").mapInArrow(framed, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", "\n").text(path)


def write_index(spark: SparkSession, path: str, index: str) -> None:
    """Read every file under ``path`` and write its index as Parquet to ``index``.

    Columns: ``doc_id, file, file_no, offset, length, n_tokens, ids_crc32`` and
    ``start_in_file``, the tokens before the document in its file. The checksum
    covers the IDs as little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    names = ["doc_id", "file", "offset", "length", "n_tokens", "start_in_file", "ids_crc32"]

    def indexed(batches):
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data, at, start, rows = memoryview(content.as_buffer()), 0, 0, []
                while at < len(data):
                    doc, ids, after = read_frame(data, at)
                    rows.append((doc, file, at, after - at, len(ids), start, zlib.crc32(ids.astype("<u4").tobytes())))
                    at, start = after, start + len(ids)
                columns = [pa.array(c, pa.string() if n == "file" else pa.int64()) for n, c in zip(names, zip(*rows))]
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"{n} {'string' if n == 'file' else 'long'}" for n in names)
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("int")
    files.mapInArrow(indexed, schema).withColumn("file_no", number).write.parquet(index)


def token_positions(index: DataFrame) -> DataFrame:
    """The index with ``start``: the tokens of all documents before this one, over all files."""
    totals = index.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return index.join(offsets, "file_no").withColumn("start", F.col("base") + F.col("start_in_file")).drop("base")
