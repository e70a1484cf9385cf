"""Order and product jobs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import checked_add
from linetally.operators import orders, traffic
from linetally.operators.broadcast import DEFAULT_MAX_ROWS
from linetally.plans.sql_fragments import (
    COMMA,
    DECIMAL_RE,
    FLOWS,
    INTEGER_RE,
    LOOKUP,
    ORDERS,
    PHONE_TOTALS_SELECT,
    PRODUCTS,
    TOTALS,
    float32,
    int32,
    split,
)
from linetally.sinks import check_output_path, format_labeled, write_lines
from linetally.sinks.versioned import VersionedTable
from linetally.session import checkpoint_root, new_work_dir
from linetally.sources import read_table

ORDER_CSV = "order_csv"
ORDER_TSV = "order_tsv"
PRODUCT_CSV = "product_csv"
TOTALS_SCHEMA = "phone string, up_flow bigint, down_flow bigint, sum_flow bigint"
PRODUCT_COLUMNS = ["p_id", "pname", "category_id", "price", "version_count"]
PRODUCT_SCHEMA = ("p_id string, pname string, category_id int, price float, current_src_file string, "
                  "current_line_no bigint, version_count bigint")


def _order_csv(spark, folder):
    return read_table(spark, folder, ORDER_CSV)


def _products(spark, folder):
    return read_table(spark, folder, PRODUCT_CSV)


def _orders(spark, folder):
    return orders.order_rows(_order_csv(spark, folder))


def _current(spark, folder):
    return orders.current_products(_products(spark, folder))


# Jobs --------------------------------------------------------------------------------

def run_lookup_join_job(order_lines: DataFrame, product_lines: DataFrame, out_path: str,
                        quarantine_path: str, input_paths: tuple[str, ...] = (),
                        max_catalogue_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Append the product name to every order line.

    The catalogue is broadcast to every task when it is small enough, so that
    orders stay where they are; a larger one is joined by a shuffle.  Writes the
    ``out_line`` text and a quarantine of malformed order and catalogue lines.
    """
    check_output_path(out_path, input_paths)
    parsed = orders.parse_order_tsv(order_lines)
    catalogue = orders.lookup_catalogue(product_lines)
    checkpoint_root(order_lines.sparkSession)
    joined = orders.join_broadcast_lookup(
        parsed.where(F.col("reason").isNull()), catalogue, catalogue_probe=product_lines,
        max_rows=max_catalogue_rows).select("src_file", "line_no", "out_line").checkpoint(eager=True)
    write_lines(joined, "out_line", out_path)
    bad_orders = parsed.where(F.col("reason").isNotNull()).select(
        "src_file", "line_no", "line", "reason")
    bad_products = (orders.lookup_catalogue_lines(product_lines).where(F.col("reason").isNotNull())
                    .select("src_file", "line_no", "line", "reason"))
    bad_orders.unionByName(bad_products).write.mode("errorifexists").parquet(quarantine_path)
    return joined


def run_orders_ingest(order_lines: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Typed orders table plus quarantine (bad lines and files not named as orders)."""
    parsed = orders.parse_order_csv(order_lines)
    parsed.where(F.col("reason").isNull()).select(*orders.ORDER_COLUMNS).write.mode(
        "errorifexists").parquet(out_path)
    (parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "line", "reason")
     .write.mode("errorifexists").parquet(quarantine_path))
    return order_lines.sparkSession.read.parquet(out_path)


def run_product_catalog_job(product_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Fold product files into the product table: each id's last valid line in file order wins.

    Products of earlier runs stay, and the table remembers where each line came
    from, so files may arrive in any order.  Files applied before are skipped.
    """
    spark = product_lines.sparkSession
    table = VersionedTable(spark, table_path, PRODUCT_SCHEMA)
    fresh = product_lines.join(table.applied_files().select("src_file"), "src_file", "left_anti")
    files = fresh.select("src_file").distinct()
    if not files.isEmpty():
        both = table.current().unionByName(orders.current_products(fresh))
        latest = F.struct("current_src_file", "current_line_no", "pname", "category_id", "price")
        merged = both.groupBy("p_id").agg(F.max(latest).alias("_last"), F.sum("version_count").alias("version_count"))
        version = table.next_version()
        (orders.parse_product_csv(fresh).where(F.col("reason").isNotNull())
         .select("src_file", "line_no", "line", "reason")
         .write.mode("errorifexists").parquet(f"{quarantine_path}/version={version}"))
        table.commit(merged.select("p_id", "_last.*", "version_count"), files, version)
    return table.current().select(*PRODUCT_COLUMNS)


def base_totals(totals_lines: DataFrame) -> DataFrame:
    """Per-phone totals from earlier totals text; a phone on several lines adds up."""
    parsed = traffic.parse_totals_lines(totals_lines).where(F.col("reason").isNull())
    return traffic.flow_totals(parsed.select("phone", "up_flow", "down_flow"))


def upsert_traffic_totals(table: VersionedTable, log_lines: DataFrame,
                          quarantine_path: str | None = None) -> int | None:
    """Fold log files not applied before into the totals table.

    Known phones are updated and new phones inserted (a full outer join of
    the current totals with the new lines' totals).  Files already in the
    table's log are skipped, so applying the same files again changes
    nothing.  Bad lines of the newly applied files go to
    ``quarantine_path/version=N``.  Lines are summed per file and phone
    before files are told apart, so a long log of applied files never makes
    raw lines move.  Returns the new version, or None when there was nothing
    new.
    """
    applied = table.applied_files().select("src_file")
    fresh_files = log_lines.select("src_file").distinct().join(applied, "src_file", "left_anti")
    if fresh_files.isEmpty():
        return None
    per_file = traffic.flow_totals(traffic.flow_records(log_lines, keep=("src_file",)), ("src_file", "phone"))
    new = traffic.flow_totals(per_file.join(applied, "src_file", "left_anti")).select(
        "phone", F.col("up_flow").alias("new_up"), F.col("down_flow").alias("new_down"))
    merged = table.current().join(new, "phone", "full_outer").select(
        "phone",
        checked_add(F.coalesce("up_flow", F.lit(0)), F.coalesce("new_up", F.lit(0))).alias("up_flow"),
        checked_add(F.coalesce("down_flow", F.lit(0)), F.coalesce("new_down", F.lit(0))).alias("down_flow"))
    version = table.next_version()
    if quarantine_path:
        traffic.flow_quarantine(log_lines).join(applied, "src_file", "left_anti").write.mode("errorifexists").parquet(
            f"{quarantine_path}/version={version}")
    return table.commit(traffic.with_sum_flow(merged), fresh_files, version)


def run_traffic_totals_upsert_job(totals_lines: DataFrame, log_lines: DataFrame, table_path: str,
                                  quarantine_path: str) -> DataFrame:
    """Start the totals table from earlier totals, then apply the log (twice is a no-op)."""
    spark = log_lines.sparkSession
    table = VersionedTable(spark, table_path, TOTALS_SCHEMA)
    if table.current_version() is None:
        version = table.next_version()
        (traffic.parse_totals_lines(totals_lines).where(F.col("reason").isNotNull())
         .select("src_file", "line_no", "line", "reason")
         .write.mode("errorifexists").parquet(f"{quarantine_path}/version={version}"))
        table.commit(base_totals(totals_lines), totals_lines.select("src_file"), version)
    upsert_traffic_totals(table, log_lines, quarantine_path)
    return table.current()


LABELS = [("order_id", "order_id"), ("dateString", "date_string"), ("p_id", "p_id"),
          ("amount", "amount"), ("pname", "pname"), ("category_id", "category_id"),
          ("price", "price"), ("flag", "flag")]


def run_shuffle_join_job(folder_lines: DataFrame, out_path: str, quarantine_path: str,
                         input_paths: tuple[str, ...] = ()) -> DataFrame:
    """Orders joined to their current product, written as labelled records.

    One folder holds both tables: files named ``order*`` are orders, all
    others products.  Both sides are keyed by product id; the planner picks
    the join strategy (adaptive execution broadcasts a small catalogue and
    splits a product id that carries a large share of the orders).  Each
    order keeps exactly one row; a miss has no name, category 0 and price
    0.0.  Output lines read ``order_id=..., dateString=..., ...``.
    """
    check_output_path(out_path, input_paths)
    is_order = orders.is_order_file("src_file")
    order_side = orders.order_rows(folder_lines.where(is_order))
    products = orders.current_products(folder_lines.where(~is_order))
    checkpoint_root(folder_lines.sparkSession)
    joined = orders.join_orders_products(order_side, products).drop("unmatched").checkpoint(eager=True)
    write_lines(joined, format_labeled(LABELS), out_path)
    bad_orders = orders.parse_order_csv(folder_lines.where(is_order))
    bad_products = orders.parse_product_csv(folder_lines.where(~is_order))
    (bad_orders.where(F.col("reason").isNotNull()).select("src_file", "line_no", "line", "reason")
     .unionByName(bad_products.where(F.col("reason").isNotNull())
                  .select("src_file", "line_no", "line", "reason"))
     .write.mode("errorifexists").parquet(quarantine_path))
    return joined


# Queries over a folder of line tables ------------------------------------------------

def shuffle_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with product name, category and price, written as labelled text."""
    work = new_work_dir(spark, "shuffle-join")
    lines = _order_csv(spark, folder).unionByName(_products(spark, folder))
    return run_shuffle_join_job(lines, f"{work}/joined", f"{work}/quarantine", (folder,))


def stored_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders joined to their products from tables in matching buckets, for reports that join them often."""
    work = new_work_dir(spark, "stored-join")
    name = f"sales_{work.rsplit('-', 1)[-1]}"
    orders.store_for_product_joins(_orders(spark, folder), _current(spark, folder), name, work,
                                   buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return orders.join_stored_orders(spark, name).drop("unmatched")


def lookup_join_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "lookup-join")
    return run_lookup_join_job(read_table(spark, folder, ORDER_TSV), _products(spark, folder),
                               f"{work}/joined", f"{work}/quarantine", (folder,))


def orders_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "orders-ingest")
    return run_orders_ingest(_order_csv(spark, folder), f"{work}/orders", f"{work}/quarantine")


def product_catalog_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "product-catalog")
    return run_product_catalog_job(_products(spark, folder), f"{work}/products", f"{work}/quarantine")


def traffic_totals_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "traffic-totals-upsert")
    totals_lines = read_table(spark, folder, "totals_file")
    log_lines = read_table(spark, folder, "traffic_log")
    result = run_traffic_totals_upsert_job(totals_lines, log_lines, f"{work}/totals",
                                           f"{work}/quarantine")
    # A rerun over the same files must leave the table as it is.
    upsert_traffic_totals(VersionedTable(spark, f"{work}/totals", TOTALS_SCHEMA), log_lines,
                          f"{work}/quarantine")
    return result


def tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    lines = _order_csv(spark, folder).unionByName(_products(spark, folder))
    return orders.union_tagged(lines)


def split_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """The two sides of the tagged records, written as two outputs and read back."""
    tagged = tagged_union(spark, folder)
    order_side, product_side = orders.split_by_tag(tagged)
    work = new_work_dir(spark, "split-by-tag")
    order_side.select("src_file", "line_no").write.parquet(f"{work}/orders")
    product_side.select("src_file", "line_no").write.parquet(f"{work}/products")
    return (spark.read.parquet(f"{work}/orders").withColumn("side", F.lit("order"))
            .unionByName(spark.read.parquet(f"{work}/products").withColumn("side", F.lit("product"))))


def unmatched_order_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered product ids missing from the catalogue, with lines and units."""
    products = orders.parse_product_csv(_products(spark, folder), category_bits=None)
    ids = products.where(F.col("reason").isNull()).select("p_id").distinct()
    missing = _orders(spark, folder).join(ids, "p_id", "left_anti")
    return missing.groupBy("p_id").agg(F.count(F.lit(1)).alias("order_lines"),
                                       F.sum("amount").cast("bigint").alias("amount"))


def unmatched_lookup_orders(spark: SparkSession, folder: str) -> DataFrame:
    parsed = orders.parse_order_tsv(read_table(spark, folder, ORDER_TSV)).where(F.col("reason").isNull())
    ids = orders.lookup_catalogue(_products(spark, folder)).select("p_id")
    missing = parsed.join(ids, "p_id", "left_anti")
    return missing.groupBy("p_id").agg(F.count(F.lit(1)).alias("order_lines"))


def duplicate_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    cur = _current(spark, folder)
    return (cur.where(F.col("version_count") >= 2)
            .select("p_id", F.col("version_count").alias("versions"), "current_src_file",
                    "current_line_no", "pname", "price"))


def _orders_with_products(spark, folder):
    return orders.join_orders_products(_orders(spark, folder), _current(spark, folder))


def orders_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordered product id: lines, units and the current name.

    Orders are summed per product id first, so the join sees one row per
    ordered id instead of one per order line.
    """
    per_id = _orders(spark, folder).groupBy("p_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("amount").cast("bigint").alias("amount"))
    names = _current(spark, folder).select("p_id", "pname")
    return per_id.join(names, "p_id", "left").select("p_id", "order_lines", "amount", "pname")


def category_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: order lines, units and value after the join.

    Orders are first summed per product id (lines, units), then joined to the
    catalogue, so a product on a large share of lines is one row in the join.
    """
    per_id = _orders(spark, folder).groupBy("p_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("amount").cast("bigint").alias("amount"))
    joined = orders.join_orders_products(per_id, _current(spark, folder))
    return joined.groupBy("category_id").agg(
        F.sum("order_lines").cast("bigint").alias("order_lines"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.sum(F.col("amount").cast("double") * F.col("price").cast("double")).alias("value"))


def orders_by_category_and_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and order date (text as written): order lines, units and value.

    Orders are summed per product id and date before the join.
    """
    per_id = _orders(spark, folder).groupBy("p_id", "date_string").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("amount").cast("bigint").alias("amount"))
    joined = orders.join_orders_products(per_id, _current(spark, folder))
    return joined.groupBy("category_id", "date_string").agg(
        F.sum("order_lines").cast("bigint").alias("order_lines"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.sum(F.col("amount").cast("double") * F.col("price").cast("double")).alias("value"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every two products of one order, the number of orders that hold both.

    Each order's distinct products are listed once and paired inside the row.
    """
    held = _orders(spark, folder).groupBy("order_id").agg(F.array_sort(F.collect_set("p_id")).alias("ids"))
    pairs = held.select(F.posexplode("ids").alias("place", "p_id_a"), "ids").select(
        "p_id_a", F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias("p_id_b"))
    return pairs.groupBy("p_id_a", "p_id_b").agg(F.count(F.lit(1)).alias("orders"))


def daily_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order date (the text as written): lines, distinct orders, units."""
    per_order = _orders(spark, folder).groupBy("date_string", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    return per_order.groupBy("date_string").agg(
        F.sum("lines").cast("bigint").alias("order_lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("bigint").alias("amount"))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    joined = _orders_with_products(spark, folder)
    return joined.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("bigint").alias("amount"),
        F.sum(F.col("amount").cast("double") * F.col("price").cast("double")).alias("value"),
        F.count(F.when(F.col("unmatched"), 1)).alias("unmatched"))


def skewed_join_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return traffic.heavy_keys(_orders(spark, folder), "p_id", share, "order_lines")


# Expected-result SQL (DuckDB, over the line tables as views) ---------------------------

LOOKUP_JOIN_SQL = f"""WITH {LOOKUP}
SELECT o.src_file, o.line_no, o.line || chr(9) || coalesce(l.pname, 'null') AS out_line
FROM tsv_orders o LEFT JOIN lookup l ON o.p_id = l.p_id"""

ORDER_ROWS_SQL = f"""WITH {ORDERS}
SELECT src_file, line_no, order_id, date_string, p_id, amount FROM orders"""

CURRENT_PRODUCTS_SQL = f"""WITH {PRODUCTS}
SELECT p_id, pname, category_id, price, CAST(versions AS BIGINT) AS version_count FROM current_products"""

UPSERTED_TOTALS_SQL = f"""WITH {FLOWS}, {TOTALS},
both_sides AS (SELECT phone, up_flow, down_flow FROM totals
               UNION ALL SELECT phone, up_flow, down_flow FROM flows)
{PHONE_TOTALS_SELECT} FROM both_sides GROUP BY phone"""

_TAGGED_PRODUCTS = f"""
tagged_split AS (SELECT *, {split('line', COMMA)} AS f FROM (
                   SELECT src_file, line_no, line FROM order_csv
                   UNION ALL SELECT src_file, line_no, line FROM product_csv)
                 WHERE NOT starts_with(string_split(src_file, '/')[-1], 'order')),
tagged_products AS (
  SELECT src_file, line_no, f[1] AS p_id, f[2] AS pname, {int32('f[3]')} AS category_id,
         {float32('f[4]')} AS price
  FROM tagged_split
  WHERE len(f) >= 4 AND {int32('f[3]')} IS NOT NULL AND {float32('f[4]')} IS NOT NULL)"""

TAGGED_UNION_SQL = f"""WITH {ORDERS}, {_TAGGED_PRODUCTS}
SELECT src_file, line_no, order_id, date_string, p_id, amount, '' AS pname, 0 AS category_id,
       CAST(0 AS FLOAT) AS price, '0' AS flag FROM orders
UNION ALL
SELECT src_file, line_no, 0, '', p_id, 0, pname, category_id, price, '1' FROM tagged_products"""

SPLIT_BY_TAG_SQL = f"""WITH {ORDERS}, {_TAGGED_PRODUCTS}
SELECT src_file, line_no, 'order' AS side FROM orders
UNION ALL SELECT src_file, line_no, 'product' FROM tagged_products"""

UNMATCHED_ORDER_PRODUCTS_SQL = f"""WITH {ORDERS},
product_split AS (SELECT {split('line', COMMA)} AS f FROM product_csv),
ids AS (SELECT DISTINCT f[1] AS p_id FROM product_split
        WHERE len(f) >= 4 AND regexp_full_match(f[3], {INTEGER_RE}) AND regexp_full_match(f[4], {DECIMAL_RE}))
SELECT p_id, CAST(count(*) AS BIGINT) AS order_lines, CAST(sum(amount) AS BIGINT) AS amount
FROM orders WHERE p_id NOT IN (SELECT p_id FROM ids) GROUP BY p_id"""

UNMATCHED_LOOKUP_ORDERS_SQL = f"""WITH {LOOKUP}
SELECT p_id, CAST(count(*) AS BIGINT) AS order_lines FROM tsv_orders
WHERE p_id NOT IN (SELECT p_id FROM lookup) GROUP BY p_id"""

DUPLICATE_PRODUCT_IDS_SQL = f"""WITH {PRODUCTS}
SELECT p_id, CAST(versions AS BIGINT) AS versions, src_file AS current_src_file, line_no AS current_line_no,
       pname, price
FROM current_products WHERE versions >= 2"""

ORDERS_PER_PRODUCT_SQL = f"""WITH {ORDERS}, {PRODUCTS}
SELECT o.p_id, CAST(count(*) AS BIGINT) AS order_lines, CAST(sum(o.amount) AS BIGINT) AS amount,
       any_value(c.pname) AS pname
FROM orders o LEFT JOIN current_products c ON o.p_id = c.p_id GROUP BY o.p_id"""

CATEGORY_ORDER_AMOUNTS_SQL = f"""WITH {ORDERS}, {PRODUCTS}
SELECT CAST(coalesce(c.category_id, 0) AS INTEGER) AS category_id, CAST(count(*) AS BIGINT) AS order_lines,
       CAST(sum(o.amount) AS BIGINT) AS amount,
       sum(o.amount * CAST(coalesce(c.price, 0) AS DOUBLE)) AS value
FROM orders o LEFT JOIN current_products c ON o.p_id = c.p_id GROUP BY 1"""

CATEGORY_DATE_AMOUNTS_SQL = f"""WITH {ORDERS}, {PRODUCTS}
SELECT CAST(coalesce(c.category_id, 0) AS INTEGER) AS category_id, date_string, CAST(count(*) AS BIGINT) AS order_lines,
       CAST(sum(o.amount) AS BIGINT) AS amount, sum(o.amount * CAST(coalesce(c.price, 0) AS DOUBLE)) AS value
FROM orders o LEFT JOIN current_products c ON o.p_id = c.p_id GROUP BY 1, 2"""

PRODUCT_PAIRS_SQL = f"""WITH {ORDERS}, held AS (SELECT DISTINCT order_id, p_id FROM orders)
SELECT a.p_id AS p_id_a, b.p_id AS p_id_b, CAST(count(*) AS BIGINT) AS orders
FROM held a JOIN held b ON a.order_id = b.order_id AND a.p_id < b.p_id GROUP BY 1, 2"""

DAILY_ORDER_AMOUNTS_SQL = f"""WITH {ORDERS}
SELECT date_string, CAST(count(*) AS BIGINT) AS order_lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(amount) AS BIGINT) AS amount
FROM orders GROUP BY date_string"""

ORDER_TOTALS_SQL = f"""WITH {ORDERS}, {PRODUCTS}
SELECT o.order_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(o.amount) AS BIGINT) AS amount,
       sum(o.amount * CAST(coalesce(c.price, 0) AS DOUBLE)) AS value,
       CAST(count(*) FILTER (WHERE c.p_id IS NULL) AS BIGINT) AS unmatched
FROM orders o LEFT JOIN current_products c ON o.p_id = c.p_id GROUP BY o.order_id"""

SKEWED_JOIN_KEYS_SQL = f"""WITH {ORDERS},
c AS (SELECT p_id, count(*) AS order_lines FROM orders GROUP BY p_id)
SELECT p_id, CAST(order_lines AS BIGINT) AS order_lines, order_lines / (SELECT count(*) FROM orders) AS share
FROM c WHERE order_lines / (SELECT count(*) FROM orders) > 0.01"""

SHUFFLE_JOIN_SQL = f"""WITH {ORDERS}, {_TAGGED_PRODUCTS},
current_tagged AS (SELECT * FROM tagged_products
                   QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY src_file DESC, line_no DESC) = 1)
SELECT o.src_file, o.line_no, o.order_id, o.date_string, o.p_id, o.amount, c.pname,
       coalesce(c.category_id, 0) AS category_id, coalesce(c.price, CAST(0 AS FLOAT)) AS price, '0' AS flag
FROM orders o LEFT JOIN current_tagged c ON o.p_id = c.p_id"""

STORED_JOIN_SQL = f"""WITH {ORDERS}, {PRODUCTS}
SELECT o.src_file, o.line_no, o.order_id, o.date_string, o.p_id, o.amount, c.pname,
       coalesce(c.category_id, 0) AS category_id, coalesce(c.price, CAST(0 AS FLOAT)) AS price, '0' AS flag
FROM orders o LEFT JOIN current_products c ON o.p_id = c.p_id"""
