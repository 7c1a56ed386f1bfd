"""The operators applied to the tables of a folder with production parameters.

Each function takes the session and the folder and returns one row per document
or vector (packing: per piece), over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import alignment, language, lines, packing, pieces, records, shards, simhash, topk, toxicity, vectors
from tidewatch.llm.tables import read
from tidewatch.sources.store import fresh_folder


def _bucket(n: int):
    """A document's hold-out bucket, from its ID's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best SentencePiece segmentations of every document."""
    return pieces.segmentations(read(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal size."""
    dealt = shards.deal(read(spark, tables_dir, "documents"), 16)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th vector, the five others with the highest inner product."""
    points = topk.quantised(read(spark, tables_dir, "embeddings"))
    return topk.top_products(points, points.where("vec_id % 50 = 0"), 5)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.95."""
    return vectors.near_vectors(read(spark, tables_dir, "embeddings"))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """Learn toxicity from the labelled documents that are not held out."""
    labels = read(spark, tables_dir, "labels").where(_bucket(3) != 1).select("doc_id", F.col("toxic").cast("int"))
    return toxicity.fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; a third of the labels is held out."""
    docs = read(spark, tables_dir, "documents")
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), toxicity_model(spark, docs, tables_dir))
    return scored.select("doc_id", (_bucket(3) == 1).alias("held_out"), "score", "predicted")


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Learn languages from the documents that are not held out."""
    return language.fit_language(docs.where(_bucket(4) != 2).select("doc_id", "text", "lang"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out."""
    docs = read(spark, tables_dir, "documents")
    found = language.predict_language(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", (_bucket(4) == 2).alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs of 50 words or more that an earlier one holds."""
    return lines.without_repeated_lines(read(spark, tables_dir, "documents"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise every document into binary files and report what the files hold."""
    folder = fresh_folder(spark, "tokens")
    records.write_tokens(read(spark, tables_dir, "documents"), f"{folder}/files")
    records.write_index(spark, f"{folder}/files", f"{folder}/index")
    found = records.token_positions(spark.read.parquet(f"{folder}/index"))
    return found.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by their token counts; equal texts form a duplicate cluster."""
    sized = records.with_token_counts(docs.select("doc_id", "source", "text"))
    return packing.pack(sized.select("doc_id", "n_tokens", "source", F.xxhash64("text").alias("cluster")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, side by side."""
    return alignment.align_tokenizers(read(spark, tables_dir, "documents"))
