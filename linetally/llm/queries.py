"""Queries over a folder of Parquet tables, one per operator: `(spark, folder)` to a DataFrame.

Tokenizer files are read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm import bpe, fertility, mixing, secret_scan, simhash
from linetally.llm.centroids import cluster
from linetally.llm.chat_trees import packed_conversations, read_conversations
from linetally.llm.context_mixing import score_texts
from linetally.llm.periodic_runs import repetition
from linetally.llm.pivot_search import top_products
from linetally.llm.repeated_passages import without_repeats
from linetally.llm.storage import saved
from linetally.llm.token_files import token_rows
from linetally.llm.web_archive import archived_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


WORD_BPE, PIECE_BPE, BYTE_BPE = "word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_50k.json"
MIX_WEIGHTS, MIX_SHARE, MOST_REPEATS = (3, 1, 2), 1.5, 2.0


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, folder, "documents")
    coded = docs.select("doc_id", bpe.bpe_digests(F.col("text"), tokenizer_file(WORD_BPE)).alias("x"))
    return coded.select("doc_id", "x.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, how well the vocabulary fits it, and the verdict."""
    docs = _table(spark, folder, "documents")
    measured = docs.select("doc_id", "lang", fertility.text_measures(F.col("text"), tokenizer_file(PIECE_BPE)).alias("m"))
    failed = fertility.base_failed(F.col("m"))
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        failed.alias("base_failed"), (~failed & fertility.within_band(F.col("m"), F.col("lang"))).alias("kept"),
        "m.chars_per_token", "m.byte_share", "m.entropy")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2)
    return found.withColumn("fingerprint", simhash.hex_code(F.col("fingerprint")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, with a digest of the fixed rules' spans."""
    docs = _table(spark, folder, "documents")
    net = secret_scan.train_on(docs)
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), net).alias("found"))

    def count(kind: str):
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    fixed = F.filter("found", lambda x: x["kind"] != "learned")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    sized = mixing.numbered_sizes(_table(spark, folder, "documents"))
    rows, _ = mixing.mix(sized, MIX_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to packed files and describe them from what the files hold."""
    return token_rows(_table(spark, folder, "documents"), tokenizer_file(WORD_BPE), end_id=2)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads once, and describe the records read back."""
    return archived_pages(_table(spark, folder, "pages"), least_bytes=0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model that learns from six sevenths of them."""
    learns = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_texts(_table(spark, folder, "documents"), learns)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat a passage of an earlier one, and a digest of the rest."""
    cleaned = without_repeats(_table(spark, folder, "documents"), window=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster, its squared distance to the centroid, and what describes the clustering."""
    found = cluster(_table(spark, folder, "embeddings"), count=40, rounds=5, width=64,
                    start_order=F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256))
    known = found.centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("center").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"))
    # One row for each centroid.
    return found.members.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The stretches of every document that repeat the same words over and over, and a digest of the text without them."""
    found = docs.select("doc_id", repetition(F.col("text"), least=12).alias("x")).select("doc_id", "x.*")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    greatest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    length = -greatest["col1"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), greatest["start"].alias("start"), length.alias("length"),
        greatest["period"].alias("period"), F.floor(1000 * length / greatest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Pack all conversations into written prefix-tree sequences and describe them from what these hold."""
    packed = saved(packed_conversations(turns, tokenizer_file(BYTE_BPE)), "conversations")
    read = read_conversations(packed, tokenizer_file(BYTE_BPE))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
