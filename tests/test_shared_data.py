"""Pseudonyms in the traffic log and association rules, on lines made up for the tests."""

import hashlib
import hmac
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linetally.functions import keyed_code
from linetally.operators import traffic
from linetally.plans import associations, pseudonyms
from tests.conftest import line_table

LOG = ["1\t13600000001\tAA:C\t10.0.0.1\t\t\t3\t4\t10\t20\t200", "1\t13600000001\tBB:C\t10.0.0.2\t5\t6\t7\t\t\t",
       "1\t13\t\t\th\ts\t3\t4\t1\t2\t200\t", "1\t13600000001\tAA:C\t10\t20\t200", "1\t13600000001\tAA:C\t10.0.0.1\th\ts\t3\tx\t2\t200", ""]


def _code(value, key):
    return hmac.new(key.encode(), value.encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("key", ["k", "", "ключ" * 20])
def test_codes_are_keyed_digests(spark, key):
    values = ["", "13600000001", "é\t漢"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", keyed_code("v", key).alias("code")).collect()
    assert {r.v: r.code for r in rows} == {v: _code(v, key) for v in values}


def test_shared_log_hides_people_and_keeps_totals(spark, scratch):
    lines = line_table(spark, [("f", i, line) for i, line in enumerate(LOG)])
    shared = pseudonyms.run_traffic_log_pseudonyms_job(lines, f"{scratch}/shared", f"{scratch}/aside", "k")
    got = {r.line_no: r.line for r in shared.collect()}
    phone = _code("13600000001", "k")
    assert got == {
        0: f"1\t136-{phone}\t{_code('AA:C', 'k')}\t{_code('10.0.0.1', 'k')}\t\t\t3\t4\t10\t20\t200",
        1: f"1\t136-{phone}\t{_code('BB:C', 'k')}\t{_code('10.0.0.2', 'k')}\t5\t6\t7\t\t\t",
        2: f"1\t13-{_code('13', 'k')}\t{_code('', 'k')}\t{_code('', 'k')}\th\ts\t3\t4\t1\t2\t200\t"}
    assert sorted(r.value for r in spark.read.text(f"{scratch}/shared/text").collect()) == sorted(got.values())
    assert sorted((r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/aside").collect()) == [
        (3, "too_few_fields"), (4, "bad_measure"), (5, "too_few_fields")]
    kept = traffic.phone_totals(lines.where("line_no < 3"))
    assert sorted(r.sum_flow for r in traffic.phone_totals(shared).collect()) == sorted(r.sum_flow for r in kept.collect())


def test_codes_take_half_their_length_in_storage(spark, scratch):
    lines = spark.range(0, 5000, 1, 1).select(F.lit("f").alias("src_file"), F.col("id").alias("line_no"), F.format_string(
        "1\t136%08d\tAA:%d\t10.0.0.%d\t3\t4\t10\t20\t200", "id", "id", "id").alias("line"))
    shared = pseudonyms.run_traffic_log_pseudonyms_job(lines, f"{scratch}/shared", f"{scratch}/aside", "k")
    length = shared.agg(F.sum(F.length("line"))).first()[0]
    for part in ("text", "lines"):
        assert sum(f.stat().st_size for f in Path(f"{scratch}/shared/{part}").iterdir()) < 0.65 * length


def test_quarantine_stays_apart_from_what_is_shared(spark, scratch):
    with pytest.raises(ValueError):
        pseudonyms.run_traffic_log_pseudonyms_job(line_table(spark, []), f"{scratch}/out", f"{scratch}/out/aside", "k")


@pytest.mark.parametrize("least", [1, 3])
def test_frequent_sets_and_rules_match_counting_every_set(spark, least):
    held = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["b", "c", ""], ["a", "b", "c", ""], ["d"], ["é", "d"]]
    baskets = spark.createDataFrame([(b,) for b in held], "products array<string>")
    count = {}
    for basket in held:
        for size in range(1, len(basket) + 1):
            for part in combinations(sorted(basket), size):
                count[part] = count.get(part, 0) + 1
    count = {part: n for part, n in count.items() if n >= least}
    sets = associations.frequent_sets(baskets, least)
    assert {tuple(r.products): r.orders for r in sets.collect()} == count
    rules = {(tuple(r.antecedent), r.consequent): (r.orders, r.confidence, pytest.approx(r.lift)) for r in associations.association_rules(sets, len(held)).collect()}
    expected = {}
    for part, n in count.items():
        for product in part if len(part) > 1 else ():
            rest = tuple(x for x in part if x != product)
            expected[rest, product] = (n, n / count[rest], n / count[rest] * len(held) / count[product,])
    assert rules == expected


def test_no_orders_give_no_rules(spark, tmp_path):
    line_table(spark, []).write.parquet(f"{tmp_path}/order_csv.parquet")
    assert associations.product_association_rules_job(spark, str(tmp_path)).count() == 0
    line_table(spark, [("order-1.csv", 1, "1,20260301,P1,2"), ("order-1.csv", 2, "1,20260301,P2,2")]).write.mode("overwrite").parquet(f"{tmp_path}/order_csv.parquet")
    assert associations.product_association_rules_job(spark, str(tmp_path)).count() == 0
