"""Word-count jobs and text-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import hash_shard
from linetally.operators import offsets, ordering, sketches, words
from linetally.plans.sql_fragments import SPACE, TOKENS, split
from linetally.sinks import check_output_path, tsv_line, write_sharded, write_tsv
from linetally.session import checkpoint_root, new_work_dir
from linetally.sources import read_table, small_file_packing

TEXT_TABLE = "text_files"
SHARDS = 5


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEXT_TABLE)


def run_word_count_job(lines: DataFrame, out_path: str, input_paths: tuple[str, ...] = ()) -> DataFrame:
    """Count words and write ``word TAB cnt`` lines ascending by word bytes.

    Fails if ``out_path`` exists.  Returns the counts from which the text was
    written: words may hold characters that readers of text take for breaks.
    """
    check_output_path(out_path, input_paths)
    checkpoint_root(lines.sparkSession)
    counts = words.count_words(lines).orderBy("word").checkpoint(eager=True)
    write_tsv(counts, ["word", "cnt"], out_path)
    return counts


def run_small_files_word_count_job(lines: DataFrame, out_path: str,
                                   input_paths: tuple[str, ...] = (),
                                   max_bytes: int = 4 << 20, open_cost: int = 4 << 10) -> DataFrame:
    """The word count over many small inputs, packed into tasks of at most ``max_bytes``.

    Spark folds counts inside each task before the shuffle (a partial
    aggregate), so each task ships one row per distinct word it saw.
    """
    with small_file_packing(lines.sparkSession, max_bytes, open_cost):
        return run_word_count_job(lines, out_path, input_paths)


def run_hash_shard_job(lines: DataFrame, out_path: str, shards: int = SHARDS) -> DataFrame:
    """Word counts split into ``shards`` folders by the classic text hash."""
    checkpoint_root(lines.sparkSession)
    counts = words.count_words(lines).withColumn("shard", hash_shard("word", shards)).checkpoint(eager=True)
    write_sharded(counts, "shard", tsv_line("word", "cnt"), out_path, shards=range(shards))
    return counts.withColumn("shard", F.col("shard").cast("int"))


# Queries over a folder of line tables -------------------------------------------------

def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of all text lines, also written as text."""
    out = new_work_dir(spark, "word-count")
    return run_word_count_job(_text_lines(spark, folder), out, (folder,))


def small_files_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word count with small-input packing and pre-aggregation."""
    out = new_work_dir(spark, "small-files-word-count")
    return run_small_files_word_count_job(_text_lines(spark, folder), out, (folder,))


def hash_shard_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with their shard, written one folder per shard."""
    out = new_work_dir(spark, "hash-shard-words")
    return run_hash_shard_job(_text_lines(spark, folder), out)


def merge_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file partial counts merged into one table."""
    partials = words.word_count_by_file(_text_lines(spark, folder)).select("word", "cnt")
    return words.merge_word_counts(partials)


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count_by_file(_text_lines(spark, folder))


def word_file_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_file_frequency(_text_lines(spark, folder))


def word_weights_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's count in a file times the log of the inverse share of files that have it."""
    lines = _text_lines(spark, folder)
    counts = words.word_count_by_file(lines)
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.select("src_file").distinct().agg(F.count(F.lit(1))).scalar()
    return counts.join(files, "word").select(
        "src_file", "word", "cnt", "files", (F.col("cnt") * F.ln(total / F.col("files"))).alias("weight"))


def text_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    return words.text_file_stats(_text_lines(spark, folder))


def top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties broken by word bytes."""
    counts = words.count_words(_text_lines(spark, folder))
    top = ordering.top_n(counts, [F.col("cnt").desc(), F.col("word").asc()], n, "rank")
    return top.select("rank", "word", "cnt")


def rank_words_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with its place: most frequent first, then by word bytes."""
    counts = words.count_words(_text_lines(spark, folder))
    ranked = ordering.global_position(counts, [F.col("cnt").desc(), F.col("word").asc()])
    return ranked.select("position", "word", "cnt")


def line_byte_offsets(spark: SparkSession, folder: str) -> DataFrame:
    lines = _text_lines(spark, folder).select("src_file", "line_no", "line")
    return offsets.line_byte_offsets(lines).select("src_file", "line_no", "offset", "line")


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words."""
    tokens = words.tokenize(_text_lines(spark, folder))
    return sketches.approx_distinct(tokens, "word", name="words_estimate")


def approx_top_words(spark: SparkSession, folder: str, support: float = 0.001,
                     floor: float = 0.0005) -> DataFrame:
    """Frequent words, found with bounded-memory summaries and then counted."""
    tokens = words.tokenize(_text_lines(spark, folder))
    found = sketches.frequent_items(tokens, "word", support, floor)
    return found.select(F.col("item").alias("word"), "est_cnt")


# Expected-result SQL (DuckDB, over the line tables as views) ---------------------------

WORD_COUNTS_SQL = f"""WITH {TOKENS}
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word"""

_HEX = "'0123456789ABCDEF'"
_BYTES = (f"list_transform(range(0, strlen(word)), lambda i: "
          f"(instr({_HEX}, substr(hex(encode(word)), 2 * i + 1, 1)) - 1) * 16 "
          f"+ instr({_HEX}, substr(hex(encode(word)), 2 * i + 2, 1)) - 1)")
WORD_SHARDS_SQL = f"""WITH {TOKENS},
counts AS (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word),
hashed AS (
  SELECT word, cnt,
         list_reduce(list_transform({_BYTES}, lambda b: CASE WHEN b > 127 THEN b - 256 ELSE b END),
                     lambda h, b: (((h * 31 + b) % 4294967296) + 4294967296) % 4294967296, CAST(1 AS BIGINT)) AS h
  FROM counts)
SELECT word, cnt, CAST((h % 2147483648) % 5 AS INTEGER) AS shard FROM hashed"""

WORD_COUNT_BY_FILE_SQL = f"""WITH {TOKENS}
SELECT src_file, word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY src_file, word"""

WORD_WEIGHTS_SQL = f"""WITH {TOKENS},
c AS (SELECT src_file, word, count(*) AS cnt FROM tokens GROUP BY src_file, word)
SELECT src_file, word, CAST(cnt AS BIGINT) AS cnt, CAST(count(*) OVER (PARTITION BY word) AS BIGINT) AS files,
       cnt * ln((SELECT count(DISTINCT src_file) FROM text_files) / count(*) OVER (PARTITION BY word)) AS weight
FROM c"""

WORD_FILE_FREQUENCY_SQL = f"""WITH {TOKENS}
SELECT word, CAST(count(DISTINCT src_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS cnt
FROM tokens GROUP BY word"""

TEXT_FILE_STATS_SQL = f"""WITH {TOKENS},
per_line AS (
  SELECT src_file, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE line = '') AS BIGINT) AS empty_lines,
         CAST(sum(len({split('line', SPACE)})) AS BIGINT) AS tokens,
         CAST(sum(strlen(line)) AS BIGINT) AS bytes
  FROM text_files GROUP BY src_file),
per_word AS (SELECT src_file, CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
             FROM tokens GROUP BY src_file)
SELECT l.src_file, l.lines, l.empty_lines, l.tokens, CAST(coalesce(w.distinct_words, 0) AS BIGINT) AS distinct_words,
       l.bytes
FROM per_line l LEFT JOIN per_word w ON l.src_file = w.src_file"""

TOP_WORDS_SQL = f"""WITH {TOKENS},
counts AS (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank, word, cnt
           FROM counts)
SELECT rank, word, cnt FROM ranked WHERE rank <= 100"""

RANK_WORDS_BY_COUNT_SQL = f"""WITH {TOKENS},
counts AS (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word ASC) AS BIGINT) AS position, word, cnt
FROM counts"""

LINE_BYTE_OFFSETS_SQL = """
SELECT src_file, line_no,
       CAST(coalesce(sum(strlen(line) + 1) OVER (PARTITION BY src_file ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset",
       line
FROM text_files"""

TOKENS_WITH_POSITION_SQL = f"""
SELECT src_file, line_no, CAST(token_no AS INTEGER) AS token_no, word FROM (
  SELECT src_file, line_no, unnest(t) AS word, unnest(generate_series(0, len(t) - 1)) AS token_no
  FROM (SELECT src_file, line_no, {split('line', SPACE)} AS t FROM text_files))"""
