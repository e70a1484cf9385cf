"""Reports over a few made-up lines, with their rows written out by hand."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from linetally.plans import orders, traffic
from tests.conftest import line_table

A, B, C = "13600000001", "13700000002", "13700000003"
REPEATED = f"7200000\t{A}\t1\t2\t200"
# All files land at 05:00 UTC on 1970-01-01; the first event lies before 1970.
LOG = [("f1", 1, f"-1\t{A}\t10\t20\t200"), ("f1", 2, REPEATED), ("f1", 3, f"7200000\t{B}\t30\t3\t200"),
       ("f2", 1, REPEATED), ("f2", 2, f"x\t{C}\t30\t3\t200"), ("f2", 3, "bad")]
ORDERS = [("shop/order-1.csv", 1, "1,20260301,P1,2"), ("shop/order-1.csv", 2, "1,20260301,P1,2"),
          ("shop/order-1.csv", 3, "2,20260302,P9,5"), ("shop/order-1.csv", 4, "x,20260302,P1,5")]
PRODUCTS = [("shop/product-0.csv", 1, "P1,cup,3,1.5"), ("shop/product-0.csv", 2, "P2,pot,3,4"), ("shop/product-1.csv", 1, "P1,mug,3,2.5")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    line_table(spark, LOG).withColumn("arrived", F.timestamp_seconds(F.lit(18_000))).write.parquet(f"{root}/traffic_log.parquet")
    line_table(spark, ORDERS).write.parquet(f"{root}/order_csv.parquet")
    line_table(spark, PRODUCTS).write.parquet(f"{root}/product_csv.parquet")
    return root


def _utc(hour_start):
    return datetime.fromtimestamp(hour_start.timestamp(), timezone.utc).strftime("%Y-%m-%d %H")


EXPECTED = {
    traffic.duplicate_log_lines: [(REPEATED, 2, "f1", 2)],
    traffic.deduplicated_traffic_totals: [(A, 11, 22, 33), (B, 30, 3, 33), (C, 30, 3, 33)],
    traffic.top_phones_by_total: [(1, A, 12, 24, 36), (2, B, 30, 3, 33), (3, C, 30, 3, 33)],
    traffic.top_phones_per_province: [(0, 1, A, 12, 24, 36), (1, 1, B, 30, 3, 33), (1, 2, C, 30, 3, 33)],
    traffic.province_traffic_summary: [(0, 1, 3, 12, 24, 36), (1, 2, 2, 60, 6, 66)],
    traffic.phone_activity_span: [(A, 3, -1, 7200000), (B, 1, 7200000, 7200000)],
    traffic.late_traffic_lines: [("f1", 1, A, -1, 18000001)],
    traffic.daily_phone_traffic: [(A, date(1969, 12, 31), 1, 10, 20, 30), (A, date(1970, 1, 1), 2, 2, 4, 6),
                                  (B, date(1970, 1, 1), 1, 30, 3, 33)],
    orders.orders_per_product: [("P1", 2, 4, "mug"), ("P9", 1, 5, None)],
    orders.duplicate_product_ids: [("P1", 2, "shop/product-1.csv", 1, "mug", 2.5)],
    orders.unmatched_order_products: [("P9", 1, 5)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_rows(spark, folder, report):
    assert sorted(tuple(r) for r in report(spark, folder).collect()) == EXPECTED[report]


def test_hours_count_events_in_their_own_hour(spark, folder):
    rows = traffic.hourly_traffic_totals(spark, folder).collect()
    assert sorted((_utc(r.hour_start), r.lines, r.phones, r.sum_flow) for r in rows) == [
        ("1969-12-31 23", 1, 1, 30), ("1970-01-01 02", 3, 2, 39)]
