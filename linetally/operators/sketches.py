"""Estimates in bounded memory: frequent items, distinct counts, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def frequent_items(df: DataFrame, col: str, support: float, floor: float | None = None) -> DataFrame:
    """Items whose count reaches ``support`` of all rows, with their counts.

    Pass one keeps a bounded frequent-items summary per task (at most
    ``1 / floor`` counters, merged across tasks), which contains every item
    above ``floor`` of all rows plus possibly some below it.  Pass two counts
    just those candidates exactly: the candidate list, bounded by the same
    ``1 / floor``, is broadcast, and all other rows are counted together
    under a null key, which gives the total in the same aggregate.  Items
    with at least ``support * N`` rows are returned; ``floor`` defaults to
    ``support / 2``.

    Returns ``item``, ``est_cnt`` (the exact count) and ``total`` (``N``).
    """
    floor = floor if floor is not None else support / 2
    candidates = (df.freqItems([col], floor)
                  .select(F.explode(f"{col}_freqItems").alias("_item"))
                  .where(F.col("_item").isNotNull()).distinct())
    marked = df.select(F.col(col).alias("_value")).join(
        F.broadcast(candidates), F.col("_value") == F.col("_item"), "left")
    counted = marked.groupBy("_item").agg(F.count(F.lit(1)).alias("_cnt"))
    total = counted.agg(F.sum("_cnt")).scalar()
    return (counted.where(F.col("_item").isNotNull())
            .withColumn("total", total.cast("bigint"))
            .where(F.col("_cnt") >= F.lit(support) * F.col("total"))
            .select(F.col("_item").alias("item"), F.col("_cnt").alias("est_cnt"), "total"))


def approx_distinct(df: DataFrame, col: str, group: list[str] | None = None,
                    rsd: float = 0.01, name: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct values, overall or per group."""
    agg = F.approx_count_distinct(col, rsd).cast("double").alias(name)
    return df.groupBy(*(group or [])).agg(agg)


def approx_quantiles(df: DataFrame, col: str, qs: list[float], group: list[str] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group: rows ``(*group, q, value)``.

    Greenwald-Khanna summaries merged across tasks; the rank error is at
    most ``1 / accuracy`` of the group size.
    """
    arr = F.percentile_approx(col, qs, accuracy).alias("_values")
    out = df.groupBy(*(group or [])).agg(arr)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return (out.select(*(group or []), F.explode(pairs).alias("_p"))
            .select(*(group or []), F.col("_p.q").alias("q"), F.col("_p.value").alias("value")))
