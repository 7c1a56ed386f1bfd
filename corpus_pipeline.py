"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of tables; its result is written as Parquet and read back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import language, lines, queries, simhash, toxicity
from tidewatch.llm.tables import read, saved, with_row_key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    scored = toxicity.toxicity_scores(docs, queries.toxicity_model(spark, docs, sf_dir))
    return scored.where("predicted = 0").select(docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told; a text without any letter has none."""
    found = language.predict_language(docs, queries.language_model(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that an earlier one holds. A document of which
    nothing is left goes; the length column follows the text."""
    cut = lines.without_repeated_lines(docs)
    cut = cut.where("n_removed_lines = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each SimHash group: the one with the smallest ID. A row without an
    ID stays only where no row of its group has one; of equal IDs the first row stays."""
    rows = with_row_key(docs)
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(rank).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
