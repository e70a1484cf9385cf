"""Orders, the product catalogue and the joins between them.

Two inputs share one folder in the shuffle-join layout: a file whose base
name starts with ``order`` (case-sensitive) holds orders
``order_id,date,p_id,amount``; every other file holds products
``p_id,pname,category_id,price``.  The lookup-join layout has TAB-separated
order lines ``order_id TAB p_id TAB amount`` and a comma-separated catalogue
``p_id,pname`` read only up to each file's first empty line.

Product ids match exactly: case and spaces count.  When a product id occurs
on several valid lines, the last one in file order (``src_file`` by bytes,
then ``line_no``) is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import INTEGER_PATTERN, field, parse_delimited, strict_float, strict_int
from linetally.operators.broadcast import DEFAULT_MAX_ROWS, broadcast_if_bounded
from linetally.session import checkpoint_root
from linetally.sources.lines import base_name, lines_before_first_empty

ORDER_PREFIX = "order"
CSV_SEPARATOR = ","
TSV_SEPARATOR = "\t"
NOT_ORDER_FILE = "not_an_order_file"
TOO_FEW_FIELDS = "too_few_fields"
BAD_ORDER_ID = "bad_order_id"
BAD_AMOUNT = "bad_amount"
BAD_CATEGORY = "bad_category"
BAD_PRICE = "bad_price"
ORDER_COLUMNS = ("src_file", "line_no", "order_id", "date_string", "p_id", "amount")


def is_order_file(path_col="src_file", prefix: str = ORDER_PREFIX):
    """True for files whose base name starts with ``prefix``."""
    return base_name(path_col).startswith(prefix)


def parse_order_csv(lines: DataFrame, line_col: str = "line", prefix: str = ORDER_PREFIX) -> DataFrame:
    """Add ``order_id``, ``date_string``, ``p_id``, ``amount`` and ``reason``.

    Lines of files not named as orders get the reason ``not_an_order_file``.
    Valid lines have at least four fields and 32-bit integers in fields 0
    and 3; further fields are ignored.
    """
    parsed = parse_delimited(lines, line_col, CSV_SEPARATOR, lambda f: {
        "_n": F.size(f), "_order_id": strict_int(field(f, 0)), "_date": field(f, 1),
        "_p_id": field(f, 2), "_amount": strict_int(field(f, 3)),
    })
    reason = (F.when(~is_order_file("src_file", prefix), F.lit(NOT_ORDER_FILE))
              .when(F.col("_n") < 4, F.lit(TOO_FEW_FIELDS))
              .when(F.col("_order_id").isNull(), F.lit(BAD_ORDER_ID))
              .when(F.col("_amount").isNull(), F.lit(BAD_AMOUNT)))
    ok = F.col("reason").isNull()
    return (parsed.withColumn("reason", reason)
            .withColumn("order_id", F.when(ok, F.col("_order_id")))
            .withColumn("date_string", F.when(ok, F.col("_date")))
            .withColumn("p_id", F.when(ok, F.col("_p_id")))
            .withColumn("amount", F.when(ok, F.col("_amount")))
            .drop("_n", "_order_id", "_date", "_p_id", "_amount"))

def order_rows(lines: DataFrame, prefix: str = ORDER_PREFIX) -> DataFrame:
    """Valid orders: ``src_file, line_no, order_id, date_string, p_id, amount``."""
    return (parse_order_csv(lines, prefix=prefix).where(F.col("reason").isNull())
            .select(*ORDER_COLUMNS))


def parse_product_csv(lines: DataFrame, line_col: str = "line",
                      category_bits: int | None = 32) -> DataFrame:
    """Add ``p_id``, ``pname``, ``category_id``, ``price`` and ``reason``.

    Valid lines have at least four fields, an integer category (32-bit, or
    any width when ``category_bits`` is None) and a decimal price read as a
    32-bit float.
    """
    parsed = parse_delimited(lines, line_col, CSV_SEPARATOR, lambda f: {
        "_n": F.size(f), "_p_id": field(f, 0), "_pname": field(f, 1),
        "_category": strict_int(field(f, 2)),
        "_category_ok": (strict_int(field(f, 2)).isNotNull() if category_bits == 32
                         else field(f, 2).rlike(INTEGER_PATTERN)),
        "_price": strict_float(field(f, 3)),
    })
    reason = (F.when(F.col("_n") < 4, F.lit(TOO_FEW_FIELDS))
              .when(~F.coalesce(F.col("_category_ok"), F.lit(False)), F.lit(BAD_CATEGORY))
              .when(F.col("_price").isNull(), F.lit(BAD_PRICE)))
    ok = F.col("reason").isNull()
    return (parsed.withColumn("reason", reason)
            .withColumn("p_id", F.when(ok, F.col("_p_id")))
            .withColumn("pname", F.when(ok, F.col("_pname")))
            .withColumn("category_id", F.when(ok, F.col("_category")))
            .withColumn("price", F.when(ok, F.col("_price")))
            .drop("_n", "_p_id", "_pname", "_category", "_category_ok", "_price"))

def product_rows(lines: DataFrame) -> DataFrame:
    """Valid product lines: ``src_file, line_no, p_id, pname, category_id, price``."""
    return (parse_product_csv(lines).where(F.col("reason").isNull())
            .select("src_file", "line_no", "p_id", "pname", "category_id", "price"))


def last_in_file_order(rows: DataFrame, key: str, values: list[str],
                       count_name: str | None = None) -> DataFrame:
    """One row per ``key``: the ``values`` of its last row in file order.

    A max over ``struct(src_file, line_no, ...)`` is an ordinary aggregate, so
    Spark combines it inside each task before the shuffle; a key repeated on
    many lines costs no more than one row per task.
    """
    latest = F.max(F.struct("src_file", "line_no", *values)).alias("_last")
    aggs = [latest] + ([F.count(F.lit(1)).alias(count_name)] if count_name else [])
    out = rows.groupBy(key).agg(*aggs)
    cols = [key] + [F.col(f"_last.{v}").alias(v) for v in values]
    cols += [F.col("_last.src_file").alias("current_src_file"),
             F.col("_last.line_no").alias("current_line_no")]
    if count_name:
        cols.append(count_name)
    return out.select(*cols)


def current_products(product_lines: DataFrame) -> DataFrame:
    """The catalogue: one row per ``p_id`` with its current values and versions."""
    return last_in_file_order(product_rows(product_lines), "p_id",
                              ["pname", "category_id", "price"], count_name="version_count")


def lookup_catalogue_lines(product_lines: DataFrame) -> DataFrame:
    """Catalogue lines for the lookup join, with ``p_id``, ``pname``, ``reason``.

    Each file is read up to its first empty line; the rest is ignored.  A
    line needs two comma-separated fields; further fields are ignored.
    """
    parsed = parse_delimited(lines_before_first_empty(product_lines), "line", CSV_SEPARATOR,
                             lambda f: {"_n": F.size(f), "_p_id": field(f, 0), "_pname": field(f, 1)})
    reason = F.when(F.col("_n") < 2, F.lit(TOO_FEW_FIELDS))
    return (parsed.withColumn("reason", reason)
            .withColumn("p_id", F.when(F.col("reason").isNull(), F.col("_p_id")))
            .withColumn("pname", F.when(F.col("reason").isNull(), F.col("_pname")))
            .drop("_n", "_p_id", "_pname"))


def lookup_catalogue(product_lines: DataFrame) -> DataFrame:
    """``p_id, pname``: the last valid catalogue line of each id in file order."""
    rows = lookup_catalogue_lines(product_lines).where(F.col("reason").isNull())
    return last_in_file_order(rows, "p_id", ["pname"]).select("p_id", "pname")


def parse_order_tsv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``p_id`` (field 1 as written) and ``reason`` to TAB order lines."""
    parsed = parse_delimited(lines, line_col, TSV_SEPARATOR,
                             lambda f: {"_n": F.size(f), "_p_id": field(f, 1)})
    reason = F.when(F.col("_n") < 2, F.lit(TOO_FEW_FIELDS))
    return (parsed.withColumn("reason", reason)
            .withColumn("p_id", F.when(F.col("reason").isNull(), F.col("_p_id")))
            .drop("_n", "_p_id"))

def join_broadcast_lookup(order_lines: DataFrame, catalogue: DataFrame,
                          catalogue_probe: DataFrame | None = None,
                          max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Left-join order lines to the catalogue without shuffling the orders.

    Adds ``pname`` (null on a miss) and ``out_line`` = the raw line, TAB,
    then the name or the text ``null``.  The catalogue is broadcast after its
    size is checked; beyond ``max_rows`` rows the join shuffles both sides.
    """
    side, _ = broadcast_if_bounded(catalogue, probe=catalogue_probe, max_rows=max_rows)
    joined = order_lines.join(side, "p_id", "left")
    return joined.withColumn(
        "out_line", F.concat(F.col("line"), F.lit("\t"), F.coalesce(F.col("pname"), F.lit("null"))))


def join_orders_products(orders: DataFrame, products: DataFrame,
                         strategy: str | None = None, keys: tuple[str, ...] = ("p_id",)) -> DataFrame:
    """Orders with their current product's name, category and price.

    A left join: every order keeps one row; a miss gives ``pname`` null,
    ``category_id`` 0 and ``price`` 0.0.  ``flag`` is ``"0"``.  By default
    the planner picks the strategy; ``strategy="merge"`` forces a sort-merge
    join on product id (both sides shuffled), ``"shuffle_hash"`` a hashed
    one.  Adaptive execution splits product ids that hold a large share of
    the orders.  ``keys`` names the join columns where there are more than the
    product id.
    """
    side = products.select(*keys, "pname", "category_id", "price")
    if strategy:
        side = side.hint(strategy)
    joined = orders.join(side, list(keys), "left")
    return joined.select(
        *[c for c in orders.columns],
        "pname",
        F.coalesce("category_id", F.lit(0)).cast("int").alias("category_id"),
        F.coalesce("price", F.lit(0.0).cast("float")).alias("price"),
        F.lit("0").alias("flag"),
        F.col("category_id").isNull().alias("unmatched"),
    )


def store_for_product_joins(orders: DataFrame, products: DataFrame, name: str, path: str, buckets: int = 64) -> None:
    """Store orders and current products so that joins between them never move the orders again.

    The tables ``<name>_orders`` and ``<name>_products``, with their files below ``path``, are cut into the
    same buckets by product id and slice. A product with more orders than a bucket should hold has several
    slices: its orders are dealt to them by their place in the input, and it is stored once for each.
    """
    keys = ["p_id", "slice"]
    counts = orders.groupBy("p_id").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.withColumn("slices", F.ceil(F.col("n") * buckets / counts.agg(F.sum("n")).scalar()).cast("int"))
    checkpoint_root(orders.sparkSession)
    # Fewer products than there are buckets can each fill more than one.
    common = F.broadcast(shares.where("slices > 1").select("p_id", "slices").checkpoint(eager=True))
    slices = F.coalesce("slices", F.lit(1))
    dealt = orders.join(common, "p_id", "left").withColumn("slice", F.pmod(F.xxhash64("src_file", "line_no"), slices).cast("int"))
    copies = products.join(common, "p_id", "left").withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    for kind, rows in (("orders", dealt.select(*orders.columns, "slice")), ("products", copies.select(*products.columns, "slice"))):
        (rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
         .option("path", f"{path}/{kind}").saveAsTable(f"{name}_{kind}"))


def join_stored_orders(spark: SparkSession, name: str) -> DataFrame:
    """The rows of :func:`join_orders_products` from tables that :func:`store_for_product_joins` wrote."""
    joined = join_orders_products(spark.table(f"{name}_orders"), spark.table(f"{name}_products"), keys=("p_id", "slice"))
    return joined.drop("slice")


TAGGED_COLUMNS = ("order_id", "date_string", "p_id", "amount", "pname", "category_id", "price", "flag")


def union_tagged(order_lines_and_products: DataFrame, prefix: str = ORDER_PREFIX) -> DataFrame:
    """Orders and products of one folder as one eight-field record.

    Orders get ``pname`` '', ``category_id`` 0, ``price`` 0.0 and flag '0';
    products get ``order_id`` 0, ``date_string`` '', ``amount`` 0 and flag
    '1'.  Lines that fail to parse are left out.  No field is null.
    """
    lines = order_lines_and_products
    orders = (parse_order_csv(lines.where(is_order_file("src_file", prefix)), prefix=prefix)
              .where(F.col("reason").isNull())
              .select("src_file", "line_no", "order_id", "date_string", "p_id", "amount",
                      F.lit("").alias("pname"), F.lit(0).alias("category_id"),
                      F.lit(0.0).cast("float").alias("price"), F.lit("0").alias("flag")))
    products = (parse_product_csv(lines.where(~is_order_file("src_file", prefix)))
                .where(F.col("reason").isNull())
                .select("src_file", "line_no", F.lit(0).alias("order_id"),
                        F.lit("").alias("date_string"), "p_id", F.lit(0).alias("amount"),
                        "pname", "category_id", "price", F.lit("1").alias("flag")))
    return orders.unionByName(products)


def split_by_tag(tagged: DataFrame, flag_col: str = "flag") -> tuple[DataFrame, DataFrame]:
    """``(orders, products)``: flag ``'1'`` is a product, anything else an order."""
    is_product = F.col(flag_col).eqNullSafe("1")
    return tagged.where(~is_product), tagged.where(is_product)
