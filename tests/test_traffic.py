from pyspark.sql import functions as F

from linetally.operators import ordering, traffic
from linetally.plans.traffic import rank_order, rank_totals_lines
from tests.conftest import line_table

# Made-up log lines of varying width; line 6 ends in an empty field.
FLOW_LINES = [
    "1\t13600000001\ta\t10\t20\t200",
    "2\t13600000001\ta\tb\tc\t5\t5\t200",
    "3\t13700000002\t30\t10\t200",
    "4\t13800000003\t\t1\t2\t200",
    "5\t13900000004\t100\t200\t200",
    "6\t15000000005\t7\t8\t9\t",
]
BAD_LINES = ["", "7\t13600000009", "8\t13600000009\tx\t1\t200", "9\t13600000009\t1.5\t1\t200",
             "10\t13600000009\t 12\t1\t200", "11\t13\t1\t2\t200"]


def _log(spark, lines):
    return line_table(spark, [("f.log", i + 1, x) for i, x in enumerate(lines)])


def test_totals_ranking_and_provinces(spark):
    totals = traffic.province_totals(_log(spark, FLOW_LINES))
    ranked = totals.orderBy(*rank_order()).collect()
    assert [(r.phone, r.up_flow, r.down_flow, r.sum_flow, r.province_id) for r in ranked] == [
        ("13900000004", 100, 200, 300, 3),
        ("13600000001", 15, 25, 40, 0),
        ("13700000002", 30, 10, 40, 1),
        ("15000000005", 7, 8, 15, 4),
        ("13800000003", 1, 2, 3, 2),
    ]


def test_bad_lines_are_quarantined_not_counted(spark):
    lines = _log(spark, FLOW_LINES + BAD_LINES)
    totals = {r.phone: r.sum_flow for r in traffic.phone_totals(lines).collect()}
    assert "13600000009" not in totals and totals["13"] == 3
    reasons = [r.reason for r in traffic.flow_quarantine(lines).orderBy("line_no").collect()]
    assert reasons == ["too_few_fields", "too_few_fields", "bad_measure", "bad_measure", "bad_measure"]
    short = traffic.flow_quarantine(lines, require_prefix=True).where(F.col("reason") == "short_phone")
    assert [r.line for r in short.collect()] == ["11\t13\t1\t2\t200"]


def test_ranking_ignores_stored_sum(spark):
    rows = ["13480253104\t180\t180\t360", "13502468823\t7335\t110349\t117684",
            "13560436666\t1116\t954\t999", "13560436667\t1\t2"]
    ranked = rank_totals_lines(line_table(spark, [("t", i, x) for i, x in enumerate(rows)]))
    got = [(r.position, r.phone, r.sum_flow) for r in ranked.orderBy("position").collect()]
    assert got == [(1, "13502468823", 117684), (2, "13560436666", 2070), (3, "13480253104", 360),
                   (4, "13560436667", 3)]


def test_global_position_matches_sorted_order(spark):
    # Made-up totals with ties on sum_flow.
    data = [(f"p{i % 97:03d}-{i}", i % 13, (i * 7) % 11) for i in range(3000)]
    df = spark.createDataFrame(data, "phone string, up_flow bigint, down_flow bigint")
    df = traffic.with_sum_flow(df).repartition(7)
    got = [(r.position, r.phone) for r in ordering.global_position(df, rank_order()).collect()]
    expected = sorted(data, key=lambda t: (-(t[1] + t[2]), t[0], t[1], t[2]))
    assert sorted(got) == [(i + 1, t[0]) for i, t in enumerate(expected)]


def test_heavy_keys(spark):
    df = spark.createDataFrame([("hot",)] * 50 + [(f"k{i}",) for i in range(150)], "phone string")
    rows = traffic.heavy_keys(df, "phone", 0.01, "lines").collect()
    assert [(r.phone, r.lines, r.share) for r in rows] == [("hot", 50, 0.25)]


def test_event_hour_and_day(spark):
    df = spark.createDataFrame([(1772323230025,), (-1,)], "ms bigint")
    rows = df.select(traffic.event_hour("ms").cast("string").alias("h"),
                     traffic.event_day("ms").cast("string").alias("d")).collect()
    assert rows[0].h == "2026-03-01 00:00:00" and rows[0].d == "2026-03-01"
    assert rows[1].h == "1969-12-31 23:00:00" and rows[1].d == "1969-12-31"


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.range(1)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        shifted = df.select(F.lit("2026-03-01 23:30:00+00:00").cast("timestamp").alias("t"))
        assert str(shifted.select(traffic.utc_date("t").alias("d")).first().d) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_overflowing_totals_fail_in_either_ansi_mode(spark):
    import pytest
    big = "9223372036854775000"
    lines = _log(spark, [f"1\t13600000001\t{big}\t1\t200", f"2\t13600000001\t{big}\t1\t200"])
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="overflow"):
                traffic.phone_totals(lines).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")
    ok = traffic.phone_totals(_log(spark, [f"1\t13600000001\t{big}\t1\t200"])).first()
    assert ok.sum_flow == 9223372036854775001


def test_quarantine_prefilter_keeps_every_bad_line(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        log = spark.read.parquet(f"{data_dir}/{folder}/traffic_log.parquet")
        parsed = traffic.parse_flow_lines(log)
        full = parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "line", "reason")
        fast = traffic.flow_quarantine(log)
        assert fast.exceptAll(full).count() == 0 and full.exceptAll(fast).count() == 0
        sure = log.where(F.col("line").rlike(traffic.CERTAINLY_VALID))
        assert traffic.parse_flow_lines(sure).where(F.col("reason").isNotNull()).count() == 0


def test_certainly_valid_pattern_on_edge_lines(spark):
    lines = ["1\t2\t3", "x\t1\t2\tz\t\t", "\t\t1\t2\t3", "1\t2\t\t", "1\t2", "1\t99999999999999999999\t3",
             "a\t1\t2\t", ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.m for r in df.select(F.col("line").rlike(traffic.CERTAINLY_VALID).alias("m")).collect()]
    assert got == [True, True, True, False, False, False, False, False]


def test_event_times_beyond_timestamps_do_not_fail(spark):
    # Made-up lines with event times far outside any calendar.
    rows = ["9223372036854775807\t13600000001\t1\t2\t200", "-9223372036854775808\t13600000001\t1\t2\t200",
            "1772323230025\t13600000001\t1\t2\t200"]
    flows = traffic.flow_records(_log(spark, rows))
    got = flows.select(traffic.event_hour("event_ms").alias("h"), traffic.event_day("event_ms").alias("d"))
    rows_out = got.collect()
    assert [r.h is None for r in rows_out] == [True, True, False]
    assert [r.d is None for r in rows_out] == [True, True, False]
