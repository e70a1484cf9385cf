import pytest
from pyspark.sql import functions as F

from linetally.plans.orders import run_product_catalog_job
from linetally.operators import orders
from tests.conftest import line_table

# Sample orders and products in the formats that the jobs read.
ORDER_TSV = ["1001\tpd001\t300", "1001\tpd002\t20", "1002\tpd003\t40", "1003\tpd002\t50"]
PRODUCTS = ["pd001,apple", "pd002,banana", "pd003,orange"]


def _lookup(spark, order_lines, product_lines):
    o = line_table(spark, [("orders.txt", i + 1, x) for i, x in enumerate(order_lines)])
    p = line_table(spark, [("pdts.txt", i + 1, x) for i, x in enumerate(product_lines)])
    parsed = orders.parse_order_tsv(o).where(F.col("reason").isNull())
    joined = orders.join_broadcast_lookup(parsed, orders.lookup_catalogue(p))
    return [r.out_line for r in joined.orderBy("line_no").collect()]


def test_lookup_join_sample(spark):
    assert _lookup(spark, ORDER_TSV, PRODUCTS) == [
        "1001\tpd001\t300\tapple", "1001\tpd002\t20\tbanana", "1002\tpd003\t40\torange",
        "1003\tpd002\t50\tbanana"]


def test_lookup_join_variations(spark):
    assert _lookup(spark, ORDER_TSV + ["1004\tpd999\t1"], PRODUCTS)[-1] == "1004\tpd999\t1\tnull"
    assert _lookup(spark, ORDER_TSV, PRODUCTS + ["pd001,pear"])[0].endswith("\tpear")
    assert _lookup(spark, ORDER_TSV, PRODUCTS + ["pd001,red,apple"])[0].endswith("\tred")
    cut = _lookup(spark, ORDER_TSV, ["pd001,apple", "", "pd002,banana", "pd003,orange"])
    assert cut == ["1001\tpd001\t300\tapple", "1001\tpd002\t20\tnull", "1002\tpd003\t40\tnull",
                   "1003\tpd002\t50\tnull"]
    p = line_table(spark, [("pdts.txt", 1, "pd004,")])
    bad = orders.lookup_catalogue_lines(p).collect()
    assert bad[0].reason == "too_few_fields"


def test_lookup_join_is_broadcast_without_shuffling_orders(spark):
    o = line_table(spark, [("orders.txt", i + 1, x) for i, x in enumerate(ORDER_TSV)])
    p = line_table(spark, [("pdts.txt", i + 1, x) for i, x in enumerate(PRODUCTS)])
    joined = orders.join_broadcast_lookup(orders.parse_order_tsv(o), orders.lookup_catalogue(p))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


ORDER_CSV = ["1001,20150710,P0001,2", "1002,20150710,P0001,3", "1002,20150710,P0002,3",
             "1003,20150710,P0003,3"]
PRODUCT_CSV = ["P0001,小米5,1001,2", "P0002,锤子T1,1000,3", "P0003,锤子,1002,4"]


def _shuffle_join(spark, order_lines, product_lines, order_file="shop/order.txt"):
    rows = [(order_file, i + 1, x) for i, x in enumerate(order_lines)]
    rows += [("shop/product.txt", i + 1, x) for i, x in enumerate(product_lines)]
    lines = line_table(spark, rows)
    joined = orders.join_orders_products(orders.order_rows(lines),
                                         orders.current_products(lines.where(
                                             ~orders.is_order_file("src_file"))))
    return joined.orderBy("line_no").collect()


def test_shuffle_join_sample(spark):
    got = [(r.order_id, r.p_id, r.amount, r.pname, r.category_id, r.price, r.flag)
           for r in _shuffle_join(spark, ORDER_CSV, PRODUCT_CSV)]
    assert got == [(1001, "P0001", 2, "小米5", 1001, 2.0, "0"), (1002, "P0001", 3, "小米5", 1001, 2.0, "0"),
                   (1002, "P0002", 3, "锤子T1", 1000, 3.0, "0"), (1003, "P0003", 3, "锤子", 1002, 4.0, "0")]


def test_shuffle_join_variations(spark):
    rows = _shuffle_join(spark, ORDER_CSV + ["1004,20150710,P0009,1", "1003,20150710,P0003,3"],
                         PRODUCT_CSV + ["P0004,unused,1,1", "P0001,newer,7,9.5"])
    assert len(rows) == 6
    miss = [r for r in rows if r.p_id == "P0009"][0]
    assert (miss.pname, miss.category_id, miss.price) == (None, 0, 0.0)
    assert {r.pname for r in rows if r.p_id == "P0001"} == {"newer"}


def test_capitalised_order_file_is_read_as_products(spark):
    rows = [("shop/Order.txt", 1, "1001,20150710,P0001,2")]
    lines = line_table(spark, rows)
    assert orders.order_rows(lines).count() == 0
    assert orders.parse_product_csv(lines).first().reason == "bad_category"


def test_union_and_split_by_tag(spark):
    rows = [("shop/order.txt", i + 1, x) for i, x in enumerate(ORDER_CSV + ["A1001,1,P1,2"])]
    rows += [("shop/product.txt", i + 1, x) for i, x in enumerate(PRODUCT_CSV + ["P9,x,1,n/a"])]
    tagged = orders.union_tagged(line_table(spark, rows))
    assert tagged.count() == 7
    assert tagged.where(F.col("pname").isNull() | F.col("date_string").isNull()).count() == 0
    order_side, product_side = orders.split_by_tag(tagged)
    assert (order_side.count(), product_side.count()) == (4, 3)
    first = product_side.orderBy("line_no").first()
    assert (first.order_id, first.date_string, first.amount, first.flag) == (0, "", 0, "1")


@pytest.mark.parametrize("price,value", [("2", 2.0), ("1e3", 1000.0), ("12,5", 12.0), ("n/a", None), ("", None)])
def test_product_price_rule(spark, price, value):
    # A comma inside the price splits it; the part after it is an ignored extra field.
    lines = line_table(spark, [("p.csv", 1, f"P1,name,10,{price}")])
    row = orders.parse_product_csv(lines).first()
    assert row.price == value and (row.reason is None) == (value is not None)


def test_shuffle_join_job_writes_labelled_records(spark, scratch):
    from linetally.plans.orders import run_shuffle_join_job
    rows = [("shop/order.txt", i + 1, x) for i, x in enumerate(ORDER_CSV + ["1004,20150710,P0009,1"])]
    rows += [("shop/product.txt", i + 1, x) for i, x in enumerate(PRODUCT_CSV)]
    out = f"{scratch}/joined"
    run_shuffle_join_job(line_table(spark, rows), out, f"{scratch}/q")
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text[0] == ("order_id=1001, dateString=20150710, p_id=P0001, amount=2, pname=小米5, "
                       "category_id=1001, price=2.0, flag=0")
    assert text[-1] == ("order_id=1004, dateString=20150710, p_id=P0009, amount=1, pname=null, "
                        "category_id=0, price=0.0, flag=0")


def test_join_strategy_can_be_forced(spark):
    rows = [("shop/order.txt", i + 1, x) for i, x in enumerate(ORDER_CSV)]
    rows += [("shop/product.txt", i + 1, x) for i, x in enumerate(PRODUCT_CSV)]
    lines = line_table(spark, rows)
    products = orders.current_products(lines.where(~orders.is_order_file("src_file")))
    joined = orders.join_orders_products(orders.order_rows(lines), products, strategy="merge")
    joined.collect()
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 4


def test_product_table_keeps_earlier_products_and_skips_known_files(spark, scratch):
    first = line_table(spark, [("p-2", 1, "P1,new,1,2.5"), ("p-2", 2, "P2,only,1,1"), ("p-2", 3, "")])
    second = line_table(spark, [("p-1", 1, "P1,old,1,2"), ("p-1", 2, "P3,more,2,3")])
    expected = [("P1", "new", 1, 2.5, 2), ("P2", "only", 1, 1.0, 1), ("P3", "more", 2, 3.0, 1)]
    run = lambda lines: run_product_catalog_job(lines, f"{scratch}/products", f"{scratch}/bad")
    assert run(first).count() == 2
    assert sorted(map(tuple, run(second).collect())) == expected
    assert sorted(map(tuple, run(first.union(second)).collect())) == expected


def test_stored_orders_are_joined_without_moving_them(spark, scratch, capsys):
    # Made-up orders, half of them for one product.
    rows = [("shop/order-1.csv", i, i, "20260301", "P1" if i % 2 else f"P{i % 7}", i % 4) for i in range(60)]
    order_side = spark.createDataFrame(rows, "src_file string, line_no long, order_id int, date_string string, p_id string, amount int")
    products = spark.createDataFrame([(f"P{i}", f"name {i}", i, 1.5) for i in range(5)], "p_id string, pname string, category_id int, price float")
    orders.store_for_product_joins(order_side, products, "made_up", f"{scratch}/tables", buckets=4)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        joined = orders.join_stored_orders(spark, "made_up")
        found = sorted(map(tuple, joined.collect()))
        joined.explain()
    finally:
        spark.conf.set(key, before)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert found == sorted(map(tuple, orders.join_orders_products(order_side, products).collect()))
    in_slices = spark.table("made_up_orders").where("p_id = 'P1'").select("slice").distinct()
    assert in_slices.count() == 3
