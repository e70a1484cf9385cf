"""From raw documents to token ids: quality rules, near-duplicates, secrets, source mix, encoding.

Each stage takes (spark, documents, folder), works on all that the one before it kept and returns a
DataFrame, which is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import bpe, fertility, mixing, secret_scan, simhash
from linetally.llm.queries import MIX_SHARE, MIX_WEIGHTS, MOST_REPEATS, PIECE_BPE, WORD_BPE, tokenizer_file
from linetally.llm.storage import saved


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the counts or the vocabulary's language bands reject."""
    m = F.col("_m")
    measured = docs.withColumn("_m", fertility.text_measures(F.col("text"), tokenizer_file(PIECE_BPE)))
    return measured.where(~fertility.base_failed(m) & fertility.within_band(m, F.col("lang"))).drop("_m")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group: that with the smallest id, or one without an id where no other is."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mark."""
    net = secret_scan.train_on(docs)
    return docs.withColumn("text", secret_scan.redacted(F.col("text"), net)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and cut documents so that the sources reach their weights."""
    return mixing.mixed_documents(docs, MIX_WEIGHTS, MIX_SHARE, MOST_REPEATS)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, as little-endian 32-bit integers, and their number."""
    coded = docs.select("doc_id", "source", bpe.bpe_ids(F.col("text"), tokenizer_file(WORD_BPE)).alias("ids"))
    return coded.select("doc_id", "source", "ids", F.floor(F.octet_length("ids") / 4).alias("n_tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder of Parquet tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
