"""Language identification with a string kernel.

Two texts are as similar as the sets of character n-grams they hold: the kernel
is the number of shared n-grams over the geometric mean of both counts, blended
over n = 1 to 3. Kernel ridge regression, one language against the rest, is made
affordable by the Nyström method: texts are compared with a fixed set of
landmark texts only. A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.tables import extended

UNKNOWN = "und"
#: n-grams are told apart by a hash of so many bits.
BITS = 14
BATCH = 256
#: Bytes of a text that are turned into n-grams at a time.
CHUNK = 1 << 20


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter. Raised digits, fractions and circled numbers are none."""
    return any(map(str.isalpha, text or ""))


def presence(text: str | None) -> np.ndarray:
    """Which hashed n-grams of 1 to 3 UTF-8 bytes the lower-cased whole text holds."""
    found = np.zeros(1 << BITS, np.uint8)
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data), CHUNK):
        gram = data[at : at + CHUNK + 2].astype(np.uint32)
        found[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = 1
        for _ in range(2):
            gram = gram[:-1] * np.uint32(257) + data[at + 1 + _ : at + _ + len(gram)] + np.uint32(1 << 20)
            found[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = 1
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Landmark n-gram sets and, per language, the weight of each landmark."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Best language and its score (0 to 1) per text; ``und`` and 0 without a letter."""
        names, scores = [], []
        for at in range(0, len(texts), BATCH):
            part = texts[at : at + BATCH]
            lettered = list(map(has_letter, part))
            if self.languages:
                claims = kernel(np.stack([presence(t) for t in part]), self.landmarks) @ self.weights
                best = claims.argmax(axis=1)
                top = ((claims.max(axis=1) + 1) / 2).clip(0, 1)
            for i, known in enumerate(lettered):
                known = known and bool(self.languages)
                names.append(self.languages[best[i]] if known else UNKNOWN)
                scores.append(float(top[i]) if known else 0.0)
        return names, scores


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both texts' counts, for every pair of rows."""
    left, right = left.astype(np.float32), right.astype(np.float32)
    size = np.sqrt(np.outer(left.sum(axis=1), right.sum(axis=1)))
    return (left @ right.T) / np.maximum(size, 1)


def fit_language(
    labelled: DataFrame, rows_per_language: int = 300, landmarks_per_language: int = 32, ridge: float = 1e-2
) -> LanguageModel:
    """Learn a model from ``doc_id, text, lang``; rows without a language, or whose
    text has no letter, teach nothing.

    Per language at most ``rows_per_language`` rows are used, chosen by a hash of
    their id. Only their n-gram sets (2 KB each) reach the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang is not null and doc_id is not null")
        .select("doc_id", "lang", F.row_number().over(order).alias("place"))
        .where(F.col("place") <= rows_per_language)
        .collect()
    )
    spark = labelled.sparkSession
    sample = F.broadcast(spark.createDataFrame([tuple(r) for r in chosen], "doc_id long, lang string, place int"))

    def marked(batches):
        for batch in batches:
            keep = [i for i, t in enumerate(batch.column(0)) if has_letter(t.as_py())]
            batch = batch.take(pa.array(keep, pa.int64()))
            sets = pa.array([np.packbits(presence(t.as_py())).tobytes() for t in batch.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([sets, *batch.columns[1:]], ["grams", "lang", "place"])

    rows = (
        labelled.select("doc_id", "text").join(sample, "doc_id").select("text", "lang", "place")
        .mapInArrow(marked, "grams binary, lang string, place int")
        .collect()
    )
    if not rows:
        return LanguageModel((), np.zeros((0, 1 << BITS), np.uint8), np.zeros((0, 0)))
    rows.sort(key=lambda r: (r.place, r.lang, bytes(r.grams)))
    grams = np.stack([np.unpackbits(np.frombuffer(r.grams, np.uint8)) for r in rows])
    languages = tuple(sorted({r.lang for r in rows}))
    target = np.array([[1.0 if r.lang == x else -1.0 for x in languages] for r in rows])
    marks = grams[: landmarks_per_language * len(languages)]
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(float))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = kernel(grams, marks) @ root
    balance = 1 / np.maximum((target > 0).sum(axis=0), 1)[target.argmax(axis=1)]
    gram = (mapped.T * balance) @ mapped
    solved = np.linalg.solve(gram + ridge * np.eye(len(gram)) * balance.mean(), (mapped.T * balance) @ target)
    return LanguageModel(languages, marks, (root @ solved).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every row, from its whole text alone.

    A null text or one without a letter gets ``und`` and 0. Columns of these
    names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = extended(docs, lang_pred="string", score="double")
    at = docs.columns.index("text")

    def predicted(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                names, scores = model.predict(part.column(at).to_pylist())
                columns = [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predicted, schema)
