"""Which products customers add to which others: association rules over orders."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import orders
from linetally.plans.sql_fragments import ORDERS
from linetally.session import new_work_dir
from linetally.sources import read_table


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """``products, orders``: every set of products that at least ``least`` of the ``baskets`` hold whole.

    ``baskets`` has one row per order with its distinct ``products``.  The sets come from frequent-pattern
    trees, each task growing those that end in its share of the products.
    """
    total = baskets.count()
    # The miner rounds share x total up; half an order less than `least` is safe from rounding errors.
    share = min(1.0, (least - 0.5) / max(1, total))
    found = FPGrowth(itemsCol="products", minSupport=share).fit(baskets).freqItemsets
    return found.where(F.col("freq") >= least).select(F.array_sort("items").alias("products"), F.col("freq").alias("orders"))


def association_rules(sets: DataFrame, total: int) -> DataFrame:
    """``antecedent, consequent, orders, confidence, lift`` for every set of two or more and each of its products.

    Every part of a frequent set is frequent too, so both counts a rule needs are among the ``sets``.
    """
    rules = sets.where(F.size("products") > 1).select(F.explode("products").alias("consequent"), "products", "orders").select(
        F.array_remove("products", F.col("consequent")).alias("antecedent"), "consequent", "orders")
    before = sets.select(F.col("products").alias("antecedent"), F.col("orders").alias("before"))
    alone = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("consequent"), F.col("orders").alias("alone"))
    confidence = F.col("orders") / F.col("before")
    return rules.join(before, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "orders", confidence.alias("confidence"), (confidence * total / F.col("alone")).alias("lift"))


def product_association_rules_job(spark: SparkSession, folder: str, least_orders: int = 3, per_thousand: int = 1) -> DataFrame:
    """Rules over sets of products that enough orders hold, in number and as a share of all orders."""
    rows = orders.order_rows(read_table(spark, folder, "order_csv"))
    baskets = _written(rows.groupBy("order_id").agg(F.collect_set("p_id").alias("products")).select("products"), "baskets")
    total = baskets.count()
    least = max(least_orders, -(-total * per_thousand // 1000))
    return association_rules(_written(frequent_sets(baskets, least), "frequent-sets"), total)


ASSOCIATION_RULES_SQL = f"""WITH RECURSIVE {ORDERS},
held AS (SELECT DISTINCT order_id, p_id FROM orders),
total AS (SELECT count(DISTINCT order_id) AS n FROM held),
subsets AS (
  SELECT order_id, [p_id] AS products, p_id AS latest FROM held
  UNION ALL
  SELECT s.order_id, list_append(s.products, h.p_id), h.p_id FROM subsets s JOIN held h ON s.order_id = h.order_id AND h.p_id > s.latest),
sets AS (SELECT products, count(*) AS orders FROM subsets GROUP BY products
         HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT n FROM total)),
rules AS (SELECT unnest(products) AS consequent, products, orders FROM sets WHERE len(products) > 1)
SELECT list_filter(r.products, lambda x: x <> r.consequent) AS antecedent, r.consequent, CAST(r.orders AS BIGINT) AS orders,
       r.orders / a.orders AS confidence, r.orders / a.orders * (SELECT n FROM total) / c.orders AS lift
FROM rules r JOIN sets a ON a.products = list_filter(r.products, lambda x: x <> r.consequent)
JOIN sets c ON c.products = [r.consequent]"""
