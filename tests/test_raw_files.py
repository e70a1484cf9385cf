"""Jobs and readers over folders of raw text files; all file contents are made up."""

import os

import pytest
from pyspark.sql import functions as F

from linetally.plans.orders import run_lookup_join_job, run_shuffle_join_job
from linetally.plans.raw_files import line_table_of_files, run_file_compaction_job, run_folder_traffic_job
from linetally.sources.raw import scan_raw_lines, with_line_numbers


def _write(root, files):
    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as f:
            f.write(data)


def _text_in_order(folder):
    """The text of a folder's part files, by name."""
    parts = [f"{folder}/{name}" for name in sorted(os.listdir(folder)) if name.startswith("part-")]
    return "".join(open(part, encoding="utf-8").read() for part in parts)


def _numbered(spark, root, out):
    scan_raw_lines(spark, root).write.parquet(out)
    rows = with_line_numbers(spark.read.parquet(out), F.lit(True)).collect()
    return sorted((r.src_file, r.line_no, r.line) for r in rows)


def test_every_kind_of_line_break(spark, scratch):
    _write(f"{scratch}/in", {
        "a/x [1]+.log": b"\xef\xbb\xbfone\r\ntwo\rthree\n\n\r\rfour", "a/empty": b"", "mark": b"\xef\xbb\xbf",
        "cr": b"p\rq\r", "break": b"\n", "_SUCCESS": b"no", "a/_temporary/y": b"no", "a/.x": b"no"})
    assert _numbered(spark, f"{scratch}/in", f"{scratch}/out") == [
        ("a/x [1]+.log", 1, "one"), ("a/x [1]+.log", 2, "two"), ("a/x [1]+.log", 3, "three"), ("a/x [1]+.log", 4, ""),
        ("a/x [1]+.log", 5, ""), ("a/x [1]+.log", 6, ""), ("a/x [1]+.log", 7, "four"),
        ("break", 1, ""), ("cr", 1, "p"), ("cr", 2, "q")]


def test_a_file_read_in_many_splits_keeps_its_line_numbers(spark, scratch):
    lines = [f"line {i}" + "x" * (i % 50) for i in range(2000)]
    _write(f"{scratch}/in", {"big.log": "".join(x + ("\r\n" if i % 3 else "\n") for i, x in enumerate(lines)).encode()})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert scan_raw_lines(spark, f"{scratch}/in").select("block").distinct().count() > 10
        assert _numbered(spark, f"{scratch}/in", f"{scratch}/out") == [("big.log", i + 1, x) for i, x in enumerate(lines)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_folder_traffic_job(spark, scratch):
    _write(f"{scratch}/in", {
        "c1/a.log": b"0\t139\t1\t2\t200\r\nbad\n0\t138\t5\t5\t200\n", "c1/b.log": b"0\t139\t10\t20\t200",
        "c2/a.log": b"\n0\t139\t7\tx\t200\n0\t139\t3\t4\t200\n", "c2/notes.txt": b"0\t139\t1\t2\t200\n"})
    run = lambda work: run_folder_traffic_job(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/{work}")
    assert sorted(map(tuple, run("w1").collect())) == [("c1", "138", 5, 5, 10), ("c1", "139", 11, 22, 33), ("c2", "139", 3, 4, 7)]
    assert _text_in_order(f"{scratch}/out/folder=c1") == "138\t5\t5\t10\n139\t11\t22\t33\n"
    bad = spark.read.parquet(f"{scratch}/w1/quarantine").collect()
    assert sorted((r.src_file, r.line_no, r.line, r.reason) for r in bad) == [
        ("c1/a.log", 2, "bad", "too_few_fields"), ("c2/a.log", 1, "", "too_few_fields"),
        ("c2/a.log", 2, "0\t139\t7\tx\t200", "bad_measure")]
    with pytest.raises(FileExistsError):
        run("w2")


def test_file_compaction_job(spark, scratch):
    _write(f"{scratch}/in", {"d/a": "é\r\n\r\n".encode(), "d/b": b"", "d/c": b"x\ry", "e/a": b"z\n"})
    index = run_file_compaction_job(spark, f"{scratch}/in", f"{scratch}/archives", f"{scratch}/index")
    assert sorted(map(tuple, index.collect())) == [
        ("d", "d/a", 2, 4, 0, 0), ("d", "d/b", 0, 0, 2, 4), ("d", "d/c", 2, 4, 2, 4), ("e", "e/a", 1, 2, 0, 0)]
    assert _text_in_order(f"{scratch}/archives/folder=d") == "é\n\nx\ny\n"


def test_join_jobs_run_from_folders_of_raw_files(spark, scratch):
    _write(f"{scratch}/in", {
        "shop/order-1.csv": b"7,20260301,A1,2\r\n8,20260302,Z9,1\nbad\n", "shop/goods.csv": b"A1,cup,3,1.5\nA1,mug,3,2.5\n\nZ9,late,1,1\n",
        "tsv/sales.tsv": b"7\tA1\t2\n8\tZ9\t1\n"})
    shop = line_table_of_files(spark, f"{scratch}/in/shop", f"{scratch}/shop")
    joined = run_shuffle_join_job(shop, f"{scratch}/joined", f"{scratch}/bad")
    assert sorted((r.order_id, r.pname, r.price) for r in joined.collect()) == [(7, "mug", 2.5), (8, "late", 1.0)]
    bad = spark.read.parquet(f"{scratch}/bad").where("src_file like 'order%'").collect()
    assert [(r.src_file, r.line_no, r.line) for r in bad] == [("order-1.csv", 3, "bad")]
    sales = line_table_of_files(spark, f"{scratch}/in/tsv", f"{scratch}/tsv")
    goods = line_table_of_files(spark, f"{scratch}/in/shop", f"{scratch}/goods", "goods*")
    named = run_lookup_join_job(sales, goods, f"{scratch}/named", f"{scratch}/bad-sales")
    assert sorted((r.line_no, r.out_line) for r in named.collect()) == [(1, "7\tA1\t2\tmug"), (2, "8\tZ9\t1\tnull")]
