import os
import tempfile
from collections.abc import Iterator
from typing import Any

import pandas as pd
import pytest
from pyspark.sql import functions as F

from linetally.operators import custom, traffic, words
from linetally.plans import extensions
from tests.conftest import line_table
from tests.test_traffic import FLOW_LINES


def test_flat_map_rows_runs_setup_and_cleanup_per_task(spark):
    lines = line_table(spark, [("f", i, x) for i, x in enumerate(["a b", "", "  ", " c"])]).repartition(2)
    out = custom.flat_map_rows(lines, extensions._tokenize_row,
                               "src_file string, line_no bigint, token_no int, word string",
                               setup=extensions.TokenizerState, cleanup=extensions.TokenizerState.close,
                               columns=["src_file", "line_no", "line"])
    assert sorted((r.line_no, r.token_no, r.word) for r in out.collect()) == [
        (0, 0, "a"), (0, 1, "b"), (1, 0, ""), (3, 0, ""), (3, 1, "c")]


def test_reduce_groups_with_combiner_equals_builtin(spark):
    # Made-up log with one phone on most lines.
    rows = [("f", i, FLOW_LINES[i % 6] if i % 4 else "1\t13800000000\t5\t6\t200") for i in range(400)]
    flows = traffic.flow_records(line_table(spark, rows)).select("phone", "up_flow", "down_flow")
    expected = sorted(traffic.flow_totals(flows).collect())
    for combiner in (None, extensions._sum_flows):
        got = custom.reduce_groups(flows.repartition(5), ["phone"], extensions._phone_total,
                                   "phone string, up_flow bigint, down_flow bigint, sum_flow bigint",
                                   combiner=combiner, combine_max_rows=3)
        assert sorted(got.collect()) == expected


def test_reduce_groups_streams_a_group_in_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        df = spark.range(1000).select(F.lit("k").alias("k"), F.col("id"))

        def batches_seen(key: tuple[Any, ...], it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sizes = [len(b) for b in it]
            yield pd.DataFrame({"k": [key[0]], "batches": [len(sizes)], "rows": [sum(sizes)]})

        row = custom.reduce_groups(df, ["k"], batches_seen, "k string, batches long, rows long").first()
        assert row.rows == 1000 and row.batches >= 10
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_combine_groups_equals_word_count(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/text_files.parquet")
    got = extensions.user_combine_word_count(spark, f"{data_dir}/sf0.01")
    expected = words.count_words(lines)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_route_by_expression_places_rows_exactly(spark, data_dir):
    routed = extensions.route_by_rule(spark, f"{data_dir}/sf0.01")
    assert routed.rdd.getNumPartitions() == 5
    misplaced = routed.where(F.spark_partition_id() != F.col("partition_id")).count()
    assert misplaced == 0


def test_sorted_group_rows_and_arrays_agree(spark):
    df = spark.createDataFrame([("b", 3, 1), ("a", 2, 1), ("a", 1, 5), ("b", 1, 2), ("a", 1, 4)],
                               "g string, k long, v long")
    grouped = custom.reduce_sorted_groups(df, ["g"], ["k", "v"], [], values_name="vals").orderBy("g").collect()
    assert [(r.g, r.first_key, [(x.k, x.v) for x in r.vals]) for r in grouped] == [
        ("a", 1, [(1, 4), (1, 5), (2, 1)]), ("b", 1, [(1, 2), (3, 1)])]
    flat = custom.sorted_group_rows(df, ["g"], ["k", "v"])
    in_order = [(r.g, r.k, r.v) for r in flat.collect()]
    assert in_order == sorted(in_order)


def test_struct_key_value(spark):
    df = spark.createDataFrame([(1, "x", 2)], "a int, b string, c long")
    row = custom.struct_key_value(df, ["a", "b"], ["c"]).first()
    assert (row.key.a, row.key.b, row.value.c) == (1, "x", 2)


def test_combine_groups_carries_keys_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(f"k{i % 13}", 1) for i in range(500)] + [("hot", 1)] * 300
        df = spark.createDataFrame(rows, "word string, cnt bigint").repartition(3)
        got = custom.combine_groups(df, ["word"], extensions._combine_counts, extensions._finish_counts,
                                    "word string, cnt bigint", combine_max_rows=5)
        expected = {f"k{i}": len([j for j in range(500) if j % 13 == i]) for i in range(13)}
        expected["hot"] = 300
        assert {r.word: r.cnt for r in got.collect()} == expected
        assert got.count() == 14
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_reduce_groups_sets_up_and_cleans_up_once_per_task(spark, scratch):
    def setup():
        name = tempfile.mktemp(dir=scratch)
        return {"name": name, "groups": 0}

    def count(key, batches, state):
        state["groups"] += 1
        yield pd.DataFrame({"k": [key[0]], "rows": [sum(len(b) for b in batches)]})

    def cleanup(state):
        with open(state["name"], "w") as f:
            f.write(str(state["groups"]))

    df = spark.range(100).select(F.when(F.col("id") % 10 > 0, F.col("id") % 10).alias("k"))
    got = custom.reduce_groups(df, ["k"], count, "k long, rows long", setup=setup, cleanup=cleanup).collect()
    assert {r.k: r.rows for r in got} == {k: 10 for k in [None, *range(1, 10)]}
    closed = [open(f"{scratch}/{name}").read() for name in os.listdir(scratch)]
    assert len(closed) <= 8 and sum(map(int, closed)) == 10


def test_reduce_groups_on_plain_rows(spark, scratch):
    def span(key, rows, log):
        values = [v for _, v in rows]
        assert values == sorted(values)
        log.append(key)
        yield key[0], values[0], len(values)

    def cleanup(log):
        with open(tempfile.mktemp(dir=scratch), "w") as f:
            f.write(str(len(log)))

    df = spark.range(30_000).select(F.when(F.col("id") % 10_000 > 0, F.col("id") % 10_000).alias("k"), (-F.col("id")).alias("v"))
    got = custom.reduce_groups(df, ["k"], span, "k long, least long, rows int", setup=list, cleanup=cleanup, order=("v",), plain_rows=True).collect()
    assert {r.k: (r.least, r.rows) for r in got} == {k or None: (-20_000 - k, 3) for k in range(10_000)}
    assert sum(int(open(f"{scratch}/{name}").read()) for name in os.listdir(scratch)) == 10_000


def test_combiner_sees_each_row_a_few_times_at_most(spark):
    seen = spark.sparkContext.accumulator(0)

    def combine(rows):
        seen.add(len(rows))
        return rows.groupby("k", as_index=False)["n"].sum()

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        df = spark.range(0, 20_000, 1, 1).select((F.col("id") % 15_000).alias("k"), F.lit(1).cast("long").alias("n"))
        got = custom.combine_in_tasks(df, combine, 100_000).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 15_000 and sum(r.n for r in got) == 20_000
    assert seen.value < 4 * 20_000


def test_group_sums_beyond_64_bits_are_errors():
    rows = pd.DataFrame({"k": ["a", "a", "b"], "v": [2**62, 2**62, 5]})
    with pytest.raises(OverflowError):
        custom.checked_group_sums(rows, rows["k"], ["v"])
    assert custom.checked_group_sums(rows[1:], rows["k"][1:], ["v"])["v"].to_dict() == {"a": 2**62, "b": 5}


def test_phone_sessions(spark):
    # Made-up event times, out of order, with the extremes of 64 bits and one phone in many batches.
    times = {"a": [10, 0, 5, 31, 20, 20], "b": [2**63 - 1, -2**63], "c": list(range(0, 3000, 10))}
    flows = spark.createDataFrame([(p, 1, 2, t) for p, ts in times.items() for t in ts] + [("d", 1, 1, None)],
                                  "phone string, up_flow long, down_flow long, event_ms long").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = sorted(map(tuple, extensions.phone_sessions(flows, gap_ms=10).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == [("a", 0, 20, 5, 5, 10, 15), ("a", 31, 31, 1, 1, 2, 3), ("b", -2**63, -2**63, 1, 1, 2, 3),
                   ("b", 2**63 - 1, 2**63 - 1, 1, 1, 2, 3), ("c", 0, 2990, 300, 300, 600, 900)]


def test_table_function_in_sql_with_set_up_clean_up_and_partitions(spark, scratch):
    log = f"{scratch}/calls"

    def setup():
        with open(log, "a") as f:
            f.write("open\n")
        return {"total": 0}

    def cleanup(state):
        with open(log, "a") as f:
            f.write(f"close {state['total']}\n")

    def running(row, state):
        state["total"] += row["n"]
        yield row["name"], row["n"], state["total"]

    custom.register_table_function(spark, "running", running, "name string, n int, total int", setup, cleanup)
    spark.createDataFrame([("a", 3), ("b", 5), ("a", 1), ("a", 2)], "name string, n int").createOrReplaceTempView("numbers")
    rows = spark.sql("SELECT * FROM running(TABLE(numbers) PARTITION BY name ORDER BY n)").collect()
    assert sorted(map(tuple, rows)) == [("a", 1, 1), ("a", 2, 3), ("a", 3, 6), ("b", 5, 5)]
    with open(log) as f:
        calls = f.read().splitlines()
    assert calls.count("open") == len(calls) // 2
    assert {"close 6", "close 5"} <= set(calls)
