import os

import pytest
from pyspark.sql import functions as F

from linetally.operators import offsets
from linetally.plans import orders as order_plans
from linetally.plans import traffic as traffic_plans
from linetally.plans import words as word_plans
from linetally.sinks import replace_output, write_output
from linetally.sinks.versioned import VersionedTable
from tests.conftest import line_table
from tests.test_traffic import FLOW_LINES


def _read_parts(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def test_word_count_job_writes_sorted_text_and_refuses_existing_output(spark, scratch):
    lines = line_table(spark, [("f", i, x) for i, x in enumerate(["b a", "a\tz", "", "é a"])])
    out = f"{scratch}/wc"
    word_plans.run_word_count_job(lines, out)
    assert _read_parts(out) == ["\t1", "a\t2", "a\tz\t1", "b\t1", "é\t1"]
    with pytest.raises(Exception):
        word_plans.run_word_count_job(lines, out)


def test_ranking_job_overwrites_and_refuses_its_input(spark, scratch):
    rows = ["13480253104\t180\t180\t360", "13502468823\t7335\t110349\t117684"]
    lines = line_table(spark, [("t", i, x) for i, x in enumerate(rows)])
    out = f"{scratch}/rank"
    traffic_plans.run_traffic_ranking_job(lines, out, f"{scratch}/q")
    with pytest.raises(Exception):
        traffic_plans.run_traffic_ranking_job(lines, out, f"{scratch}/q")
    traffic_plans.run_traffic_ranking_job(lines, out, f"{scratch}/q", mode="overwrite")
    assert _read_parts(out) == ["13502468823\t7335\t110349\t117684", "13480253104\t180\t180\t360"]
    with pytest.raises(ValueError):
        traffic_plans.run_traffic_ranking_job(lines, f"{scratch}/in/out", f"{scratch}/q2",
                                              input_paths=(f"{scratch}/in",), mode="overwrite")


def test_output_stays_until_its_successor_is_complete(spark, scratch):
    out = f"{scratch}/rank"
    lines = line_table(spark, [("t", 1, "13480253104\t180\t180\t360")])
    traffic_plans.run_traffic_ranking_job(lines, out, f"{scratch}/q")
    # The second sum is beyond 64 bits, which fails the job.
    bad = line_table(spark, [("t", 1, "13502468823\t1\t2"), ("t", 2, f"13502468823\t{2**63 - 1}\t1")])
    with pytest.raises(Exception):
        traffic_plans.run_traffic_ranking_job(bad, out, f"{scratch}/q", mode="overwrite")
    assert _read_parts(out) == ["13480253104\t180\t180\t360"]
    # A write that dies halfway, with some of its rows written.
    dying = spark.range(100).select(F.when(F.col("id") < 99, "x").otherwise(F.raise_error(F.lit("lost"))).alias("value"))
    with pytest.raises(Exception, match="lost"):
        write_output(dying, out, "overwrite")
    assert _read_parts(out) == ["13480253104\t180\t180\t360"]
    replaced = replace_output(spark, out, lambda path: write_output(spark.range(1).selectExpr("'new' AS value"), path))
    assert (_read_parts(out), _read_parts(replaced)) == (["new"], ["13480253104\t180\t180\t360"])


def test_words_and_phones_with_carriage_returns_keep_their_bytes(spark, scratch):
    # Made-up words that readers of text would cut or trim.
    lines = line_table(spark, [("f", 1, "\ufeffa b\rc"), ("f", 2, "b\rc \r")])
    counts = word_plans.run_word_count_job(lines, f"{scratch}/wc")
    assert [tuple(r) for r in counts.collect()] == [("\r", 1), ("b\rc", 2), ("\ufeffa", 1)]
    shards = word_plans.run_hash_shard_job(lines, f"{scratch}/shards", 3)
    assert {(r.word, r.cnt) for r in shards.collect()} == {("\r", 1), ("b\rc", 2), ("\ufeffa", 1)}
    assert sorted(d for d in os.listdir(f"{scratch}/shards") if d.startswith("shard=")) == ["shard=0", "shard=1", "shard=2"]
    log = line_table(spark, [("f", 1, "1\t136\r1\t5\t6\tok")])
    ranked = traffic_plans.run_totals_and_ranking_job(log, f"{scratch}/chain")
    assert [(r.phone, r.sum_flow) for r in ranked.collect()] == [("136\r1", 11)]


def test_province_job_writes_one_folder_per_province(spark, scratch):
    lines = line_table(spark, [("f.log", i, x) for i, x in enumerate(FLOW_LINES)])
    out = f"{scratch}/prov"
    traffic_plans.run_traffic_by_province_job(lines, out, f"{scratch}/q")
    folders = sorted(d for d in os.listdir(out) if d.startswith("province_id="))
    assert folders == [f"province_id={i}" for i in range(5)]
    assert _read_parts(f"{out}/province_id=0") == ["13600000001\t15\t25\t40"]


def test_hash_shard_job_folders_hold_their_shard(spark, scratch):
    lines = line_table(spark, [("f", 1, "hello 13480253104 小米5 hello")])
    back = word_plans.run_hash_shard_job(lines, f"{scratch}/shards")
    assert {(r.word, r.cnt, r.shard) for r in back.collect()} == {
        ("hello", 2, 3), ("13480253104", 1, 0), ("小米5", 1, 3)}
    assert _read_parts(f"{scratch}/shards/shard=0") == ["13480253104\t1"]


def test_line_offsets_match_brute_force(spark):
    # Made-up files, one split over several small blocks.
    rows = [("big", i + 1, "ab" * (i % 5) + "é" * (i % 3)) for i in range(50)]
    rows += [("small", 1, ""), ("small", 2, "x")]
    got = {(r.src_file, r.line_no): r.offset
           for r in offsets.line_byte_offsets(line_table(spark, rows), block_lines=7).collect()}
    expected, pos = {}, {}
    for src, no, text in rows:
        expected[(src, no)] = pos.get(src, 0)
        pos[src] = pos.get(src, 0) + len(text.encode("utf-8")) + 1
    assert got == expected


def test_upsert_applies_each_file_once(spark, scratch):
    base = line_table(spark, [("totals/p0", 1, "13600000001\t10\t10\t20"),
                              ("totals/p0", 2, "13700000002\t1\t1\t999")])
    log = line_table(spark, [("a.log", 1, FLOW_LINES[0]), ("b.log", 1, FLOW_LINES[2])])
    table = f"{scratch}/totals"
    order_plans.run_traffic_totals_upsert_job(base, log, table, f"{scratch}/q")
    vt = VersionedTable(spark, table, order_plans.TOTALS_SCHEMA)
    first = {r.phone: (r.up_flow, r.down_flow, r.sum_flow) for r in vt.current().collect()}
    assert first == {"13600000001": (20, 30, 50), "13700000002": (31, 11, 42)}
    assert order_plans.upsert_traffic_totals(vt, log) is None
    more = line_table(spark, [("c.log", 1, FLOW_LINES[4]), ("c.log", 2, "bad")])
    version = order_plans.upsert_traffic_totals(vt, log.unionByName(more), f"{scratch}/q")
    bad = spark.read.parquet(f"{scratch}/q/version={version}").collect()
    assert [(r.src_file, r.reason) for r in bad] == [("c.log", "too_few_fields")]
    after = {r.phone: r.sum_flow for r in vt.current().collect()}
    assert after == {"13600000001": 50, "13700000002": 42, "13900000004": 300}


def test_traffic_ingest_replaces_rerun_files(spark, scratch):
    import datetime as dt
    t = dt.datetime(2026, 3, 1, 1, 0)
    lines = line_table(spark, [("a.log", 1, t, FLOW_LINES[0]), ("a.log", 2, t, "bad"),
                               ("b.log", 1, t, FLOW_LINES[2])], with_arrived=True)
    out = f"{scratch}/records"
    traffic_plans.run_traffic_log_ingest(lines, out, f"{scratch}/q")
    again = traffic_plans.run_traffic_log_ingest(lines.where(F.col("src_file") == "a.log"), out,
                                                 f"{scratch}/q")
    assert sorted((r.src_file, r.line_no) for r in again.collect()) == [("a.log", 1), ("b.log", 1)]
    q = traffic_plans.ingest_quarantine(spark, out, f"{scratch}/q").collect()
    assert [(r.src_file, r.reason) for r in q] == [("a.log", "too_few_fields")]


def test_ingest_rerun_when_first_run_had_no_bad_lines(spark, scratch):
    import datetime as dt
    t = dt.datetime(2026, 3, 1, 1, 0)
    good = line_table(spark, [("a.log", 1, t, FLOW_LINES[0])], with_arrived=True)
    out, q = f"{scratch}/records", f"{scratch}/q"
    traffic_plans.run_traffic_log_ingest(good, out, q)
    again = traffic_plans.run_traffic_log_ingest(good, out, q)
    assert again.count() == 1


def test_ingest_rerun_leaves_no_old_rows_of_corrected_or_spoiled_files(spark, scratch):
    import datetime as dt
    t = dt.datetime(2026, 3, 1, 1, 0)
    first = line_table(spark, [("a.log", 1, t, "bad"), ("b.log", 1, t, FLOW_LINES[0])], with_arrived=True)
    second = line_table(spark, [("a.log", 1, t, FLOW_LINES[0]), ("b.log", 1, t, "bad")], with_arrived=True)
    out, q = f"{scratch}/records", f"{scratch}/q"
    traffic_plans.run_traffic_log_ingest(first, out, q)
    again = traffic_plans.run_traffic_log_ingest(second, out, q)
    assert [r.src_file for r in again.collect()] == ["a.log"]
    assert [r.src_file for r in traffic_plans.ingest_quarantine(spark, out, q).collect()] == ["b.log"]


def test_lookup_join_gives_the_same_rows_beyond_the_broadcast_bound(spark, scratch):
    from linetally.plans import orders as order_plans
    orders = line_table(spark, [("o", 1, "1\tP1\t2"), ("o", 2, "2\tP2\t1"), ("o", 3, "3\tP9\t1")])
    products = line_table(spark, [("p", 1, "P1,pen,1,1.0"), ("p", 2, "P2,ink,1,2.0")])
    small, large = (
        order_plans.run_lookup_join_job(orders, products, f"{scratch}/{n}", f"{scratch}/q{n}", max_catalogue_rows=n)
        for n in (100, 1))
    expected = ["1\tP1\t2\tpen", "2\tP2\t1\tink", "3\tP9\t1\tnull"]
    assert sorted(r.out_line for r in small.collect()) == sorted(r.out_line for r in large.collect()) == expected


def test_all_five_province_outputs_exist(spark, scratch):
    import os
    lines = line_table(spark, [("a", 1, FLOW_LINES[0])])
    traffic_plans.run_traffic_by_province_job(lines, f"{scratch}/out", f"{scratch}/q")
    assert sorted(n for n in os.listdir(f"{scratch}/out") if "=" in n) == [f"province_id={i}" for i in range(5)]


def test_unreadable_output_is_not_taken_for_an_empty_one(spark, scratch):
    import os

    import pytest

    from linetally.sources.paths import read_if_written
    assert read_if_written(spark, f"{scratch}/none", "a int") is None
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part.parquet", "w") as f:
        f.write("no parquet")
    with pytest.raises(Exception):
        read_if_written(spark, f"{scratch}/broken").collect()
