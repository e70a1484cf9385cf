"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled, laid end to end and cut into blocks of equally many words. The
points of a golden-ratio sequence, mapped through the sources' cumulative weights, say which source
each slot of the mix draws from; a slot's rank among its source's slots picks the block. Any stretch
of the mix then holds the sources close to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.storage import saved
from linetally.llm.text import WORD, arrow_bytes, free_name

GOLDEN = (5**0.5 - 1) / 2
BLOCK_WORDS = 4096
#: Slots scheduled by one call of a task.
CHUNK_SLOTS = 1 << 16


class Share(NamedTuple):
    """What one source gives to the mix; one row per source is all that the driver holds."""

    source: str | None
    size: int
    target: float


def shares(sizes: dict[str | None, int], weights: tuple[float, ...], total: float, most_repeats: float) -> list[Share]:
    """Split the total by weight, sources in code point order, null last, weights repeating.

    No source gives more than `most_repeats` times its size; what is over goes to the others by
    weight, until none is above.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    limit = {s: most_repeats * sizes[s] for s in ordered}
    full: set[str | None] = set()
    while True:
        rest = total - sum(limit[s] for s in full)
        open_weight = sum(weight[s] for s in ordered if s not in full)
        target = {s: limit[s] if s in full else rest * weight[s] / open_weight for s in ordered}
        over = {s for s in ordered if s not in full and target[s] > limit[s]}
        if not over:
            return [Share(s, sizes[s], target[s]) for s in ordered]
        full |= over


def word_count(text: Column) -> Column:
    """Words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _in_stream(sized: DataFrame, seed: int) -> DataFrame:
    """Add `at`: the words before each row in its source's shuffled stream.

    The order comes from hashes of ids and texts; row numbers only part rows that are equal in both.
    The sum runs over ranges of the shuffle key first, so no task holds a whole source.
    """
    bits = max(1, sized.count().bit_length() // 2)
    keyed = sized.withColumn("key", F.xxhash64(F.lit(seed), "code")).withColumn("range", F.shiftrightunsigned("key", 64 - bits))
    before = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("number", "range").agg(F.sum("size").alias("words")).select(
        "number", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("number", "range").orderBy("key", "code", "row").rowsBetween(Window.unboundedPreceding, -1)
    return keyed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, ["number", "range"]).withColumn("at", F.col("start") + F.col("inside")).drop("key", "code", "range", "start", "inside")


def schedule(sized: DataFrame, plan: list[Share], block: int = BLOCK_WORDS) -> DataFrame:
    """(slot, number, block, words): the mix in order, each slot a source's block and the words it takes.

    A source whose points run out early gets its last slots at the end.
    """
    spark = sized.sparkSession
    targets = np.array([min(round(p.target), int(2**62)) for p in plan], np.int64)
    sizes = np.maximum(np.array([p.size for p in plan], np.int64), 1)
    per_pass = -(-sizes // block)
    needed = targets // sizes * per_pass + -(-(targets % sizes) // block)
    slots = int(needed.sum())
    edges = np.cumsum(needed / max(1, slots))[:-1]

    def drawn(chunk: int) -> np.ndarray:
        at = np.arange(chunk * CHUNK_SLOTS, min(slots, (chunk + 1) * CHUNK_SLOTS))
        return np.searchsorted(edges, at * GOLDEN % 1.0, side="right")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column(0).to_pylist():
                sources, counts = np.unique(drawn(chunk), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(sources), chunk)), pa.array(sources), pa.array(counts)], ["chunk", "number", "n"])

    chunks = spark.range(-(-slots // CHUNK_SLOTS))
    so_far = Window.partitionBy("number").orderBy("chunk")
    counts = chunks.mapInArrow(count, "chunk long, number long, n long").withColumn("until", F.sum("n").over(so_far))
    starts = counts.groupBy("chunk").agg(F.map_from_entries(F.collect_list(F.struct("number", F.col("until") - F.col("n")))).alias("starts"))
    ends = {r["number"]: r["until"] for r in counts.groupBy("number").agg(F.max("until").alias("until")).collect()}

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, begun in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                source = drawn(chunk)
                order = np.argsort(source, kind="stable")
                firsts = np.flatnonzero(np.diff(source[order], prepend=-1))
                rank = np.empty(len(source), np.int64)
                rank[order] = np.arange(len(source)) - np.repeat(firsts, np.diff(np.append(firsts, len(source))))
                offsets = dict(begun)
                rank += np.array([offsets[s] for s in source.tolist()], np.int64)
                yield slots_of(np.arange(len(source)) + chunk * CHUNK_SLOTS, source, rank)

    def slots_of(slot: np.ndarray, source: np.ndarray, rank: np.ndarray) -> pa.RecordBatch:
        taken, place = np.divmod(rank, per_pass[source])
        place_words = np.minimum(block, sizes[source] - place * block)
        words = np.clip(targets[source] - taken * sizes[source] - place * block, 0, place_words)
        keep = words > 0
        return pa.record_batch([pa.array(x[keep]) for x in (slot, source, place, words)], ["slot", "number", "block", "words"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, source, rank = (c.to_numpy() for c in batch.columns)
            yield slots_of(slot, source, rank)

    short = [(i, ends.get(i, 0), int(n)) for i, n in enumerate(needed) if ends.get(i, 0) < n]
    late = spark.createDataFrame(short, "number long, first long, needed long").select(
        "number", F.explode(F.sequence("first", F.col("needed") - 1)).alias("rank"))
    kinds = "slot long, number long, block long, words long"
    return starts.mapInArrow(draw, kinds).unionByName(late.select(F.lit(slots).cast("long"), "number", "rank").mapInArrow(add, kinds))


def mix(docs: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float = 2.0,
        block: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of `share` times all words; `docs` has row, id, source, size and `code`, a hash of id and text.

    Returns each row's part (`row`, `taken` words, repeats counted, with its source's size and
    target), and the pieces of the mix in order: `slot`, `row`, and the words `first` to `last`
    (exclusive) of the document. `row` must be unique; ids may repeat or be null, a null source is
    a source of its own, and rows without words take nothing. The result depends only on the rows.
    """
    spark = docs.sparkSession
    sizes = {r["source"]: int(r["size"]) for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    plan = shares(sizes, weights, share * sum(sizes.values()), most_repeats) if any(sizes.values()) else [Share(s, 0, 0.0) for s in sizes]
    named = spark.createDataFrame([(i, *p) for i, p in enumerate(plan)], "number long, name string, source_size long, target double")
    numbered = docs.join(named, docs["source"].eqNullSafe(named["name"])).drop("name")
    placed = saved(_in_stream(numbered, seed), "streams")
    blocks = F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))
    parts = placed.where("size > 0").select("row", "number", "at", "size", F.explode(blocks).alias("block"))
    joined = parts.join(schedule(docs, plan, block), ["number", "block"])
    start, end = F.col("block") * block, F.col("block") * block + F.col("words")
    pieces = joined.select(
        "slot", "row", (F.greatest("at", start) - F.col("at")).alias("first"),
        (F.least(F.col("at") + F.col("size"), end) - F.col("at")).alias("last")).where("first < last")
    taken = pieces.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    rows = placed.join(taken, "row", "left").select(
        "row", "id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return rows, pieces


def numbered_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The input of `mix` for a table of texts, written once so that row numbers stay."""
    return saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"), F.xxhash64(id_column, text_column).alias("code")), "sizes")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number `count`."""
    def run(texts: pa.Array, counts: pa.Array) -> pa.Array:
        wanted = iter(counts.to_pylist())
        return pa.array([_until(t.decode(), next(wanted)) for chunk in arrow_bytes(texts) for t in chunk], pa.string())

    run.__annotations__ = {"texts": pa.Array, "counts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(text.cast("binary"), count)


def _until(text: str, count: int) -> str:
    import re

    end = 0
    for n, word in enumerate(re.finditer(WORD, text), 1):
        if n > count:
            break
        end = word.end()
    return text[:end]


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float = 2.0) -> DataFrame:
    """The documents of the mix: whole ones once per pass, and the start of one that a target cuts.

    Columns are those of `docs`, which needs doc_id, text, source and n_chars; a document without
    words has no place in the mix.
    """
    row, take = free_name(docs, "row"), free_name(docs, "take")
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    sized = numbered.select(F.col(row).alias("row"), F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"),
                            F.xxhash64("doc_id", "text").alias("code"))
    rows, _ = mix(saved(sized, "sizes"), weights, share, most_repeats)
    whole, rest = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    takes = F.concat(F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>")))
    drawn = rows.where("taken > 0").select(F.col("row").alias(row), F.explode(takes).alias(take))
    out = numbered.join(drawn, row)
    text = F.when(F.col(take) < 0, F.col("text")).otherwise(first_words(F.col("text"), F.col(take)))
    return out.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
