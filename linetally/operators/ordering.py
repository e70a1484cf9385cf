"""Sorting, 1-based positions in a global order, and top-n reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import checkpoint_root

_ROW_BITS = 33


def sort_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """Rows in the given order: a parallel range sort, part files in key order."""
    return df.orderBy(*order)


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of every row in a total order over all rows.

    A range sort spreads the rows over many ordered partitions; each row gets
    its partition and its place inside it, the sorted rows are checkpointed
    to the shared folder so the two passes below see the same partitions,
    then a tiny table of per-partition counts (one row per partition) gives
    each partition's starting offset.  Nothing is funnelled through one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright("_rid", _ROW_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    starts = starts.fillna(0, subset=["_start"])
    # One row per partition of the sorted data: a size bounded by the partition count.
    with_part = ordered.withColumn("_part", part)
    positioned = with_part.join(F.broadcast(starts), "_part")
    local = F.col("_rid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return positioned.withColumn(name, (F.col("_start") + local + 1).cast("bigint")).drop(
        "_rid", "_part", "_start")


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of a total order, numbered 1..n in column ``name``.

    ``orderBy().limit()`` keeps only ``n`` rows per task before they meet, so
    at most ``n`` rows per task cross the network; the numbering then runs on
    those ``n`` rows alone.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n.

    A ``row_number() <= n`` filter lets Spark cut every group to ``n`` rows
    inside each task before the shuffle, so a huge group moves only ``n`` rows
    per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= n)
            .withColumn(name, F.col(name).cast("int")))
