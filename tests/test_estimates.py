import math

from pyspark.sql import functions as F

from linetally.operators import traffic, words
from linetally.plans import traffic as traffic_plans
from linetally.plans import words as word_plans


def test_frequent_words_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{folder}/text_files.parquet")
    exact = {r.word: r.cnt for r in words.count_words(lines).collect()}
    total = sum(exact.values())
    got = {r.word: r.est_cnt for r in word_plans.approx_top_words(spark, folder).collect()}
    for word, cnt in exact.items():
        if cnt >= 0.001 * total:
            assert word in got
        if cnt < 0.0005 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0005 * total


def test_frequent_items_on_built_rows(spark):
    # Made-up items: one hot item, a few warm ones, many cold ones, repeated keys.
    from linetally.operators.sketches import frequent_items
    rows = [("hot",)] * 400 + [(f"warm{i}",) for i in range(5) for _ in range(40)]
    rows += [(f"cold{i}",) for i in range(400)] + [("",)] * 30
    df = spark.createDataFrame(rows, "w string").repartition(4)
    got = {r.item: (r.est_cnt, r.total) for r in frequent_items(df, "w", 0.03).collect()}
    assert got == {"hot": (400, 1030), **{f"warm{i}": (40, 1030) for i in range(5)}}


def test_distinct_estimates_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact_words = word_plans.word_count_job(spark, folder).count()
    est = word_plans.approx_distinct_words(spark, folder).first().words_estimate
    assert abs(est - exact_words) <= 0.05 * exact_words
    log = spark.read.parquet(f"{folder}/traffic_log.parquet")
    exact = {r.province_id: r.phones for r in traffic.province_summary(log).collect()}
    for r in traffic_plans.approx_distinct_phones_by_province(spark, folder).collect():
        assert abs(r.phones_estimate - exact[r.province_id]) <= 0.05 * exact[r.province_id]


def test_quantiles_rank_condition(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    totals = traffic.province_totals(spark.read.parquet(f"{folder}/traffic_log.parquet"))
    by_province = {}
    for r in totals.collect():
        by_province.setdefault(r.province_id, []).append(r.sum_flow)
    for r in traffic_plans.approx_sum_flow_quantiles(spark, folder).collect():
        values = sorted(by_province[r.province_id])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(rank - r.q * n) <= 0.01 * n + 1 for rank in ranks)


def test_sample_is_repeatable_and_sized(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    n = spark.read.parquet(f"{folder}/traffic_log.parquet").count()
    a = traffic_plans.sample_traffic_lines(spark, folder)
    b = traffic_plans.sample_traffic_lines(spark, folder)
    rows_a = sorted((r.src_file, r.line_no) for r in a.collect())
    assert rows_a == sorted((r.src_file, r.line_no) for r in b.collect())
    assert len(rows_a) == len(set(rows_a))
    assert abs(len(rows_a) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
    other = traffic_plans.sample_traffic_lines(spark, folder, seed=7)
    assert other.select("src_file", "line_no").exceptAll(a.select("src_file", "line_no")).count() > 0
    assert a.where(F.col("line").isNull()).count() == 0
