import os
import random
import re

import pytest
from pyspark.sql import functions as F

from linetally.operators import words
from linetally.sources import (
    scan_by_filename,
    scan_small_files,
    scan_text_lines,
    small_file_packing,
)
from tests.conftest import line_table


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_small_files_are_packed_into_few_tasks(spark, scratch):
    # Made-up small files of about 1 KiB each.
    for i in range(200):
        _write(f"{scratch}/small/f{i:03d}.txt", (f"w{i % 7} x " * 128).encode()[:1023] + b"\n")
    with small_file_packing(spark, max_bytes=4 << 20, open_cost=4 << 10):
        packed = scan_small_files(spark, f"{scratch}/small")
        assert packed.rdd.getNumPartitions() == 1
        counts = {r.word: r.cnt for r in words.count_words(packed).collect()}
    plain = {r.word: r.cnt for r in words.count_words(scan_text_lines(spark, f"{scratch}/small")).collect()}
    assert counts == plain and sum(counts.values()) > 0


def test_scan_by_filename_is_case_sensitive(spark):
    lines = line_table(spark, [("shop/order-1.csv", 1, "x"), ("shop/Order-2.csv", 1, "y"),
                               ("orders/product.csv", 1, "z")])
    tagged = {r.src_file: r.is_match for r in scan_by_filename(lines, "order").collect()}
    assert tagged == {"shop/order-1.csv": True, "shop/Order-2.csv": False, "orders/product.csv": False}


def test_file_name_filter_prunes_raw_files(spark, scratch):
    _write(f"{scratch}/mixed/order.txt", b"1001,20150710,P0001,2\n")
    _write(f"{scratch}/mixed/product.txt", b"P0001,x,1,2\n")
    orders_only = (spark.read.text(f"{scratch}/mixed")
                   .where(F.col("_metadata.file_name").startswith("order")))
    assert [r.value for r in orders_only.collect()] == ["1001,20150710,P0001,2"]
    assert scan_text_lines(spark, f"{scratch}/mixed").count() == 2


def test_invalid_utf8_becomes_replacement_characters(spark, scratch):
    # Made-up bytes: a lone continuation byte inside a word.
    _write(f"{scratch}/bad/a.txt", b"ok caf\x80e\n")
    lines = [r.line for r in scan_text_lines(spark, f"{scratch}/bad").collect()]
    assert lines == ["ok caf\ufffde"]


def whole_file_offsets(data: bytes):
    """Offset and text of each line of a file read whole."""
    found, start = [], 0
    for end in re.finditer(rb"\r\n|\r|\n|\Z", data):
        if end.start() < len(data) or start < len(data):
            line = data[start:end.start()]
            line = line.removeprefix(b"\xef\xbb\xbf") if start == 0 else line
            if line or end.start() < len(data):
                found.append((start, line.decode(errors="replace")))
        start = end.end()
    return found


# Made-up files: breaks of all kinds, a byte-order mark, bytes that are not UTF-8, no last break.
EDGE_CASES = [b"a\nb", b"\n", b"a\r", b"\r", b"\r\r\n\n\r", b"\xef\xbb\xbf\r\nx", b"\xef\xbb\xbf", b"\xef\xbb\xbfa", b"\xff\n", b"a b\rc\n"]
