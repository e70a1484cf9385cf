"""Near-duplicates by SimHash fingerprints and a hierarchical index in Gray-code order.

Two fingerprints that differ in at most k of 64 bits agree on at least four of k + 4 blocks of bits.
Each distinct fingerprint is therefore sent once for every choice of four blocks; those that agree on
the four meet in one partition. There the codes are sorted by Gray rank, in which neighbours share
most bits. Groups of neighbours form the nodes of an index: a node keeps the bits that all codes
below it share, a child only those that its parent does not have yet. A search adds up the
differences on its way down and drops a whole group as soon as they exceed k.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.components import connected
from linetally.llm.storage import saved
from linetally.llm.text import arrow_bytes, free_name

SEED = 42
FANOUT = 8
SHARED_BLOCKS = 4
#: Codes searched at a time, and codes gathered before a search (whole groups only).
QUERY_ROWS, FLUSH_ROWS = 1 << 14, 1 << 18


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes of all word shingles of the lower-cased text."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    line, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *[e + 1 for e in ends[:-1]]]
    last = ends[shingle - 1:] or ends[-1:]
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, last, strict=False)], ">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The 64-bit fingerprint as a signed long; null and wordless texts have 0."""
    def run(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t, shingle) for chunk in arrow_bytes(texts) for t in chunk]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "long")(text.cast("binary"))


def block_masks(distance: int) -> list[int]:
    """The bits to agree on, for every choice of four of the distance + 4 blocks."""
    cuts = np.linspace(0, 64, distance + SHARED_BLOCKS + 1).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the top: (shared bits, their values) of each node; the lowest level has the codes."""
    values, masks = codes, np.full(len(codes), ~np.uint64(0))
    levels = [(masks, values)]
    while len(values) > FANOUT:
        starts = np.arange(0, len(values), FANOUT)
        first = np.repeat(values[starts], np.diff(np.append(starts, len(values))))
        masks = np.bitwise_and.reduceat(masks & ~(values ^ first), starts)
        values = values[starts] & masks
        levels.append((masks, values))
    return levels[::-1]


def near_pairs(codes: np.ndarray, distance: int, agree: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of codes within the distance that agree on the bits in `agree`.

    `codes` are in Gray order. Every block of queries walks down the index together.
    """
    levels = _levels(codes)
    for start in range(0, len(codes), QUERY_ROWS):
        query = np.arange(start, min(start + QUERY_ROWS, len(codes)))
        nodes = np.arange(len(levels[0][0]))
        who, node = np.repeat(query, len(nodes)), np.tile(nodes, len(query))
        spent = np.zeros(len(who), np.int64)
        above = np.zeros(len(who), np.uint64)
        for depth, (masks, values) in enumerate(levels):
            differs = (codes[who] ^ values[node]) & masks[node] & ~above
            spent = spent + np.bitwise_count(differs)
            keep = np.flatnonzero((spent <= distance) & (differs & agree[who] == 0))
            who, node, spent = who[keep], node[keep], spent[keep]
            if depth + 1 < len(levels):
                above = np.repeat(masks[node], FANOUT)
                who, spent = np.repeat(who, FANOUT), np.repeat(spent, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = node < len(levels[depth + 1][0])
                who, node, spent, above = who[real], node[real], spent[real], above[real]
        yield who[who < node], node[who < node]


def _roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n codes, one member of its group of linked codes."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            low = np.minimum(root[a], root[b])
            if (root[a] == root[b]).all():
                break
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(bands: np.ndarray, codes: np.ndarray, masks: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near codes of whole groups, at most one for each code and band."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for band in np.unique(bands):
        own, mask = codes[bands == band], masks[band]
        _, group, sizes = np.unique(own & mask, return_inverse=True, return_counts=True)
        own = own[sizes[group] > 1]
        if len(own):
            # Agreed bits lead the order, so that groups stay whole in it.
            order = np.lexsort((gray_rank(own), gray_rank(own & mask)))
            own = own[order]
            root = _roots(len(own), near_pairs(own, distance, np.full(len(own), mask)))
            other = root != np.arange(len(own))
            found.append((own[other], own[root[other]]))
    return tuple(np.concatenate([np.zeros(0, np.uint64), *x]) for x in ([a for a, _ in found], [b for _, b in found]))  # type: ignore[return-value]


def near_links(codes: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join every two within the distance.

    `codes` has one long column without repeats. Fingerprints that agree on four blocks can differ
    only in the rest, which bounds every group by the format, whatever the data.
    """
    masks = np.array(block_masks(distance), np.uint64)
    name = codes.columns[0]
    signed = F.array(*[F.lit(int(m)) for m in masks.view(np.int64)])
    sent = codes.select(F.posexplode(signed).alias("band", "mask"), F.col(name).alias("code")).select(
        F.col("band").cast("int"), "code", F.xxhash64("band", F.col("mask").bitwiseAND(F.col("code"))).alias("key"))
    spread = sent.repartition("key").sortWithinPartitions("key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush(final: bool) -> Iterator[pa.RecordBatch]:
            band, code, key = (np.concatenate(x) for x in zip(*held, strict=True))
            whole = len(key) if final else int(np.searchsorted(key, key[-1]))
            held[:] = [(band[whole:], code[whole:], key[whole:])]
            if whole:
                a, b = _links(band[:whole], code[:whole].view(np.uint64), masks, distance)
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append(tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)))
            if sum(len(h[0]) for h in held) >= FLUSH_ROWS:
                yield from flush(False)
        if held:
            yield from flush(True)

    return spread.mapInArrow(search, "a long, b long").distinct()


def _grouped(codes: DataFrame, distance: int) -> DataFrame:
    """`codes`, one row for each fingerprint in its column `code`, with one fingerprint of the group as `root`."""
    roots = connected(near_links(codes.select("code"), distance))
    return codes.join(roots, codes["code"] == roots["node"], "left").withColumn("root", F.coalesce("root", "code")).drop("node")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """(id, fingerprint as long, component_id) for every row of `docs`.

    component_id is the smallest id that can be reached over links between fingerprints at most
    `distance` bits apart. Equal fingerprints are linked; texts without words all have 0. Repeated
    rows come back as often as they occur. A null id is returned as null and never names a group
    that has other ids. Other columns are not read.
    """
    prints = saved(docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle).alias("code")), "fingerprints")
    firsts = saved(prints.groupBy("code").agg(F.min("id").alias("first")), "codes")
    reached = _grouped(firsts, distance)
    groups = reached.groupBy("root").agg(F.min("first").alias("component_id"))
    named = reached.select(F.col("code").alias("_code"), "root").join(groups, "root").select("_code", "component_id")
    return prints.join(named, prints["code"] == named["_code"]).select(
        F.col("id").alias(id_column), F.col("code").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, a null id last.

    Rows are told apart by a written key, not by their id, which can be null or repeat.
    """
    code, key = free_name(docs, "code"), free_name(docs, "key")
    keyed = saved(docs.withColumn(code, fingerprints(F.col(text_column), shingle)).withColumn(key, F.monotonically_increasing_id()), "keyed")
    order = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.col(key).alias("key"))
    firsts = saved(keyed.groupBy(F.col(code).alias("code")).agg(F.min(order).alias("first")), "codes")
    kept = _grouped(firsts, distance).groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.key").alias(key))
    return keyed.join(kept, key, "left_semi").select(docs.columns)


def hex_code(code: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(code), 16, "0"))
