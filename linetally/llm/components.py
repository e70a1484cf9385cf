"""Connected components of a large link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.storage import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or else smaller) neighbours to the smallest node among them and it.

    The smallest neighbour comes from a pre-aggregated table, so a node with very many links is
    never gathered in one place.
    """
    sides = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("low"))
    joined = sides.join(least, "a").withColumn("low", F.least("a", "low"))
    if larger:
        tied = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        pairs = F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))
        tied = joined.select(F.explode(pairs).alias("x")).select("x.*")
    return tied.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link to another; root is the smallest node it reaches.

    `links` has two columns of one ordered type. Links with a null end and links of a node to
    itself add nothing. Each round is written to the shared folder, so lost executors repeat at
    most one round.
    """
    first, second = links.columns
    now = saved(links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct())
    before = None
    while True:
        now = saved(_contract(_contract(now, True), False))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
