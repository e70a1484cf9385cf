"""Web archives by round trip, and top-k search by brute force."""

import io
import zipfile
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from linetally.llm import pivot_search, web_archive
from linetally.llm.pivot_search import top_products


def test_archived_pages_come_back(spark):
    rows = [(3, "http://a/ b", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "é" * 5000), (5, "u", "é" * 5000), (None, "u", "same")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    expected = Counter()
    for i, _, html in rows:
        body = (html or "").encode()
        revisit = first[html or ""] != i
        expected[i, len(body), b32encode(sha1(body).digest()).decode(), "revisit" if revisit else "response", first[html or ""] if revisit else None] += 1
    got = web_archive.archived_pages(pages).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == expected
    assert web_archive.archived_pages(pages.limit(0)).count() == 0


def test_zip64_members_are_located():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for k in range(66_000):
            package.writestr(f"f{k}", b"")
        with package.open("last", "w", force_zip64=True) as file:
            file.write(b"payload")
    file = pa.BufferReader(out.getvalue())
    found = web_archive.members(file)
    assert len(found) == 66_001
    assert file.read_at(found["last"].size, web_archive.data_start(file, found["last"])) == b"payload"


def test_top_products_are_exact(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(rng.normal(0, 0.3, 8), 1)]) for i in range(3000)]
    odd = [(3000, None), (3050, [1.0, None] + [0.0] * 6), (3100, [float("nan")] * 8), (3150, [float("inf")] * 8), (3200, [])]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    ids = np.array([i for i, _ in rows] + [3200])
    vectors = np.floor(256 * np.array([v for _, v in rows] + [[0.0] * 8], np.float32).astype(float))
    expected = set()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
        expected |= {(int(ids[q]), n + 1, int(ids[k]), int(scores[k])) for n, k in enumerate(best)}
    got = top_products(df, F.col("vec_id") % 50 == 0, k=5).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert top_products(df.limit(0), F.col("vec_id") % 50 == 0, k=5).count() == 0


def test_repeated_ids_give_no_repeated_hits(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)] * 2 + [(100, [1.0, 0.0])] * 3
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = top_products(df, F.col("vec_id") == 100, k=5, scale=1).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(100, n + 1, 8 - n, 8 - n) for n in range(5)]


def test_pivots_rule_out_most_candidates():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(0, 40, (4000, 64)))
    table = pivot_search.pivot_table(vectors, pivot_search.axes(pivot_search.choose_pivots(vectors[:500])))
    bounds, scores = table.most(table), vectors @ vectors.T
    assert (bounds >= scores).all()
    ids, evaluated = np.arange(len(vectors)), 0
    for q in range(0, 4000, 50):
        found, best, looked = pivot_search.search(vectors[q], q, bounds[q], ids, vectors, 5)
        own = np.where(ids == q, -np.inf, scores[q])
        assert found.tolist() == np.lexsort((ids, -own))[:5].tolist() and best.tolist() == own[found].tolist()
        evaluated += looked
    assert evaluated < 0.4 * 80 * len(vectors)
