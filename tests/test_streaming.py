import datetime as dt

from pyspark.sql import functions as F

from linetally.operators import traffic
from linetally.streaming import jobs, sessions
from tests.conftest import line_table
from tests.test_traffic import BAD_LINES, FLOW_LINES


def _land(df, landing):
    df.write.mode("append").parquet(landing)


def _log_rows(spark, name, lines, hour):
    t = dt.datetime(2026, 3, 1, hour, 5)
    return line_table(spark, [(name, i + 1, t, x) for i, x in enumerate(lines)], with_arrived=True)


def test_running_totals_survive_restarts(spark, scratch):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    first = _log_rows(spark, "a.log", FLOW_LINES[:3] + BAD_LINES[:2], 1)
    second = _log_rows(spark, "b.log", FLOW_LINES[3:] + FLOW_LINES[:1], 2)
    _land(first, landing)
    jobs.traffic_totals_stream(spark, landing, out, ckpt, files_per_batch=1)
    jobs.traffic_totals_stream(spark, landing, out, ckpt, files_per_batch=1)  # nothing new: no change
    _land(second, landing)
    job = jobs.traffic_totals_stream(spark, landing, out, ckpt, files_per_batch=1)
    got = sorted(job.current(spark).collect())
    expected = sorted(traffic.phone_totals(first.unionByName(second)).collect())
    assert got == expected
    bad = jobs.read_output(spark, f"{out}/quarantine", jobs.QUARANTINE_SCHEMA)
    assert bad.count() == 2


def test_ingest_stream_writes_each_line_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(_log_rows(spark, "a.log", FLOW_LINES + BAD_LINES, 1), landing)
    jobs.traffic_ingest_stream(spark, landing, out, ckpt)
    jobs.traffic_ingest_stream(spark, landing, out, ckpt)
    records = jobs.read_output(spark, f"{out}/records", jobs.RECORDS_SCHEMA)
    assert records.count() == len(FLOW_LINES) + 1
    assert records.where(F.col("event_ms").isNull()).count() == 0


def test_watermark_drops_lines_for_closed_hours(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    hour = 3_600_000
    base = 1772323200000  # 2026-03-01 00:00 UTC

    def lines(offsets_h):
        return [f"{base + int(h * hour)}\t13600000001\t1\t1\t200" for h in offsets_h]

    _land(_log_rows(spark, "a.log", lines([0.1, 0.2, 1.5]), 1), landing)
    jobs.hourly_traffic_stream(spark, landing, out, ckpt, lateness="1 hour")
    _land(_log_rows(spark, "b.log", lines([5.5]), 6), landing)
    jobs.hourly_traffic_stream(spark, landing, out, ckpt, lateness="1 hour")
    _land(_log_rows(spark, "c.log", lines([0.3, 6.5]), 7), landing)  # hour 0 is closed by now
    jobs.hourly_traffic_stream(spark, landing, out, ckpt, lateness="1 hour")
    _land(_log_rows(spark, "d.log", lines([9.0]), 9), landing)
    jobs.hourly_traffic_stream(spark, landing, out, ckpt, lateness="1 hour")
    rows = {r.hour_start.hour: r.lines
            for r in jobs.read_output(spark, f"{out}/hours", jobs.HOURLY_SCHEMA).collect()}
    assert rows[0] == 2 and rows[1] == 1 and rows[5] == 1


def test_changelog_snapshot_keeps_current_rows(spark, scratch):
    from linetally.streaming.sinks import ChangelogTable
    table = ChangelogTable(f"{scratch}/t", ["k"], "k string, v bigint")
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v bigint"), 0)
    table.write(spark.createDataFrame([("a", 2)], "k string, v bigint"), 1)
    assert table.snapshot(spark) == 1
    table.write(spark.createDataFrame([("b", 5), ("c", 1)], "k string, v bigint"), 2)
    assert sorted(table.current(spark).collect()) == [("a", 2), ("b", 5), ("c", 1)]
    assert table.snapshot(spark) == 2
    assert table.snapshot(spark) == 2
    assert sorted(table.current(spark).collect()) == [("a", 2), ("b", 5), ("c", 1)]


def test_order_ingest_stream_reports_other_files(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    rows = [("shop/order-1.csv", 1, "1001,20260301,P1,2"), ("shop/order-1.csv", 2, "A1,20260301,P1,2"),
            ("shop/Order-2.csv", 1, "1002,20260301,P1,2")]
    _land(line_table(spark, rows), landing)
    jobs.order_ingest_stream(spark, landing, out, ckpt)
    _land(line_table(spark, [("shop/order-3.csv", 1, "1003,20260302,P2,1")]), landing)
    jobs.order_ingest_stream(spark, landing, out, ckpt)
    got = sorted((r.src_file, r.order_id) for r in
                 jobs.read_output(spark, f"{out}/orders", jobs.ORDERS_SCHEMA).collect())
    assert got == [("shop/order-1.csv", 1001), ("shop/order-3.csv", 1003)]
    bad = jobs.read_output(spark, f"{out}/quarantine", jobs.QUARANTINE_SCHEMA).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(2, "bad_order_id")]
    other = jobs.read_output(spark, f"{out}/other_files", "src_file string, lines bigint").collect()
    assert [(r.src_file, r.lines) for r in other] == [("shop/Order-2.csv", 1)]


def test_lookup_join_stream_appends_names(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    products = line_table(spark, [("pdts.txt", 1, "pd001,apple"), ("pdts.txt", 2, "pd002,banana")])
    _land(line_table(spark, [("o1.tsv", 1, "1001\tpd001\t3"), ("o1.tsv", 2, "1002")]), landing)
    jobs.lookup_join_stream(spark, landing, products, out, ckpt)
    _land(line_table(spark, [("o2.tsv", 1, "1003\tpd009\t1")]), landing)
    jobs.lookup_join_stream(spark, landing, products, out, ckpt)
    joined = sorted(r.out_line for r in jobs.read_output(spark, f"{out}/joined", jobs.JOINED_SCHEMA).collect())
    assert joined == ["1001\tpd001\t3\tapple", "1003\tpd009\t1\tnull"]
    bad = jobs.read_output(spark, f"{out}/quarantine", jobs.QUARANTINE_SCHEMA).collect()
    assert [(r.src_file, r.reason) for r in bad] == [("o1.tsv", "too_few_fields")]


def test_continuous_trigger_can_be_stopped(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(_log_rows(spark, "a.log", FLOW_LINES, 1), landing)
    q = jobs.traffic_ingest_stream(spark, landing, out, ckpt, available_now=False)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert jobs.read_output(spark, f"{out}/records", jobs.RECORDS_SCHEMA).count() == len(FLOW_LINES)


def test_sessions_stream_joins_late_lines_and_updates_many_phones_at_a_time(spark, scratch):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    phones = [f"136{i:08d}" for i in range(2500)]

    def land_and_run(name, times, hour):
        _land(_log_rows(spark, name, [f"{t}\t{p}\t1\t2\t200" for p in phones for t in times], hour), landing)
        return sessions.phone_sessions_stream(spark, landing, out, ckpt, gap_ms=10, state_partitions=2, phone_groups=20)

    job = land_and_run("a.log", [0, 20, 50], 1)
    assert job.queries[0].lastProgress["stateOperators"][0]["numRowsTotal"] == 20
    assert job.current(spark).count() == 3 * len(phones)
    job = land_and_run("b.log", [10, 45], 2)
    assert sorted(map(tuple, job.current(spark).collect())) == [
        row for p in phones for row in ((p, 0, 20, 3, 3, 6, 9), (p, 45, 50, 2, 2, 4, 6))]
