"""Traffic jobs and reports over raw traffic logs and earlier totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import checked_sum
from linetally.operators import ordering, sketches, traffic
from linetally.plans.sql_fragments import FLOWS, PHONE_TOTALS_SELECT, PROVINCE_FLOWS, TOTALS, long
from linetally.sinks import check_output_path, tsv_line, write_by_bucket, write_output, write_tsv
from linetally.session import checkpoint_root, new_work_dir
from linetally.sources import read_table
from linetally.sources.paths import read_if_written

LOG_TABLE = "traffic_log"
TOTALS_TABLE = "totals_file"
TOTALS_COLUMNS = ["phone", "up_flow", "down_flow", "sum_flow"]
LATE_AFTER_MS = 3 * 3_600_000


def rank_order() -> list:
    """Ranking order: total descending, then phone bytes, then the two measures."""
    return [F.col("sum_flow").desc(), F.col("phone").asc(), F.col("up_flow").asc(),
            F.col("down_flow").asc()]


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_TABLE)


def _totals_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOTALS_TABLE)


# Jobs --------------------------------------------------------------------------------

def run_traffic_totals_job(log_lines: DataFrame, out_path: str, quarantine_path: str,
                           input_paths: tuple[str, ...] = ()) -> DataFrame:
    """Per-phone totals written as TAB text ascending by phone; bad lines set aside.

    Fails if ``out_path`` exists.  Returns the totals from which the text was written.
    """
    check_output_path(out_path, input_paths)
    checkpoint_root(log_lines.sparkSession)
    totals = traffic.phone_totals(log_lines).orderBy("phone").checkpoint(eager=True)
    write_tsv(totals, TOTALS_COLUMNS, out_path)
    traffic.flow_quarantine(log_lines).write.mode("errorifexists").parquet(quarantine_path)
    return totals


def rank_totals_lines(totals_lines: DataFrame) -> DataFrame:
    """Valid totals lines with a recomputed ``sum_flow`` and their ``position``."""
    parsed = traffic.parse_totals_lines(totals_lines).where(F.col("reason").isNull())
    # The line's identity ends the order, so equal rows still have distinct sort keys
    # and the range sort can split a large run of them.
    order = rank_order() + [F.col("src_file").asc(), F.col("line_no").asc()]
    ranked = ordering.global_position(parsed.select(*TOTALS_COLUMNS, "src_file", "line_no"), order)
    return ranked.select("position", *TOTALS_COLUMNS)


def run_traffic_ranking_job(totals_lines: DataFrame, out_path: str, quarantine_path: str,
                            input_paths: tuple[str, ...] = (), mode: str = "errorifexists") -> DataFrame:
    """Rank earlier totals by total traffic, largest first.

    The stored total is ignored and recomputed.  ``mode="overwrite"``
    replaces an existing output, as the ranking step of a rerun pipeline
    does, once the new ranking is complete: a job that dies before leaves the
    old one in place.  An output path equal to or inside an input path is
    refused either way, since replacing it would take the input away.
    """
    check_output_path(out_path, input_paths)
    check_output_path(quarantine_path, input_paths)
    ranked = rank_totals_lines(totals_lines)
    write_tsv(ranked.orderBy("position"), TOTALS_COLUMNS, out_path, mode=mode)
    invalid = traffic.parse_totals_lines(totals_lines).where(F.col("reason").isNotNull())
    write_output(invalid.select("src_file", "line_no", "line", "reason"), quarantine_path, mode, "parquet")
    return ranked


def run_totals_and_ranking_job(log_lines: DataFrame, work_path: str,
                               input_paths: tuple[str, ...] = (),
                               ranking_mode: str = "errorifexists") -> DataFrame:
    """Two chained steps: totals as text, then that text read back and ranked.

    ``ranking_mode="overwrite"`` lets the second step replace its output.
    """
    spark = log_lines.sparkSession
    step1 = f"{work_path}/totals"
    run_traffic_totals_job(log_lines, step1, f"{work_path}/quarantine", input_paths)
    # A phone as written may hold a CR, so only LF ends a line here.
    step1_lines = spark.read.option("lineSep", "\n").text(step1).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    return run_traffic_ranking_job(step1_lines, f"{work_path}/ranking",
                                   f"{work_path}/ranking_quarantine", (step1,), mode=ranking_mode)


def run_traffic_by_province_job(log_lines: DataFrame, out_path: str, quarantine_path: str,
                                input_paths: tuple[str, ...] = ()) -> DataFrame:
    """Per-phone totals in one folder per province, ascending by phone inside."""
    check_output_path(out_path, input_paths)
    checkpoint_root(log_lines.sparkSession)
    totals = traffic.province_totals(log_lines).checkpoint(eager=True)
    write_by_bucket(totals, "province_id", ["phone"], tsv_line(*TOTALS_COLUMNS), out_path,
                    buckets=range(5))
    traffic.flow_quarantine(log_lines, require_prefix=True).write.mode("errorifexists").parquet(
        quarantine_path)
    return totals


RECORD_COLUMNS = ["src_file", "line_no", "arrived", "event_ms", "phone", "up_flow", "down_flow"]


def _latest_run(spark: SparkSession, table_path: str, files_path: str) -> DataFrame:
    """A table's rows, each file's from the latest run that covered it."""
    latest = spark.read.parquet(files_path).groupBy("src_file").agg(F.max("run").alias("run"))
    return spark.read.parquet(table_path).join(latest, ["src_file", "run"]).drop("run")


def ingested_records(spark: SparkSession, out_path: str) -> DataFrame:
    """The current flow records of an ingest output."""
    return _latest_run(spark, f"{out_path}/records", f"{out_path}/files").select(*RECORD_COLUMNS)


def ingest_quarantine(spark: SparkSession, out_path: str, quarantine_path: str) -> DataFrame:
    """The current bad lines of an ingest output."""
    return _latest_run(spark, quarantine_path, f"{out_path}/files").select("src_file", "line_no", "line", "reason")


def run_traffic_log_ingest(log_lines: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Typed flow records partitioned by run and arrival date; bad lines set aside alike.

    Every run writes folders of its own and last the list of files it covered.
    Readers take each file's rows, good and bad, from its latest run, so
    running the job again on some files replaces all their earlier output and
    leaves other files alone.  A run that dies changes nothing.
    """
    spark = log_lines.sparkSession
    done = read_if_written(spark, f"{out_path}/files", "src_file string, run string")
    last = done.agg(F.max("run")).first()[0] if done is not None else None
    run = f"n{int(last[1:13]) + 1 if last else 0:012d}-{uuid.uuid4().hex[:8]}"
    parsed = traffic.parse_flow_lines(log_lines).withColumn("arrived_date", traffic.utc_date("arrived"))
    (parsed.where(F.col("reason").isNull()).select(*RECORD_COLUMNS, "arrived_date")
     .write.partitionBy("arrived_date").parquet(f"{out_path}/records/run={run}"))
    (traffic.flow_quarantine(log_lines).write.parquet(f"{quarantine_path}/run={run}"))
    (log_lines.select("src_file").distinct().withColumn("run", F.lit(run))
     .write.mode("append").parquet(f"{out_path}/files"))
    return ingested_records(spark, out_path)


# Queries over a folder of line tables ------------------------------------------------

def traffic_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "traffic-totals")
    return run_traffic_totals_job(_log(spark, folder), f"{work}/totals", f"{work}/quarantine",
                                  (folder,))


def traffic_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "traffic-ranking")
    return run_traffic_ranking_job(_totals_lines(spark, folder), f"{work}/ranking",
                                   f"{work}/quarantine", (folder,), mode="overwrite")


def traffic_totals_and_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "traffic-totals-and-ranking")
    return run_totals_and_ranking_job(_log(spark, folder), work, (folder,), ranking_mode="overwrite")


def traffic_by_province_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "traffic-by-province")
    return run_traffic_by_province_job(_log(spark, folder), f"{work}/by_province",
                                       f"{work}/quarantine", (folder,))


def traffic_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "traffic-log-ingest")
    return run_traffic_log_ingest(_log(spark, folder), f"{work}/records", f"{work}/quarantine")


def traffic_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail parsing, counted per file and reason."""
    bad = traffic.flow_quarantine(_log(spark, folder))
    return bad.groupBy("src_file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def province_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.province_summary(_log(spark, folder))


def top_phones_per_province(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    totals = traffic.province_totals(_log(spark, folder))
    top = ordering.top_n_per_group(totals, ["province_id"],
                                   [F.col("sum_flow").desc(), F.col("phone").asc()], n)
    return top.select("province_id", "rank", *TOTALS_COLUMNS)


def top_phones_by_total(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    totals = traffic.phone_totals(_log(spark, folder))
    top = ordering.top_n(totals, [F.col("sum_flow").desc(), F.col("phone").asc()], n)
    return top.select("rank", *TOTALS_COLUMNS)


def _timed_flows(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    flows = traffic.flow_records(_log(spark, folder), keep=keep)
    return flows.where(F.col("event_ms").isNotNull())


def hourly_traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per UTC hour of event time, late lines counted in their own hour.

    Times outside the years 1 to 9999 share one row without an hour.
    """
    flows = _timed_flows(spark, folder).withColumn("hour_start", traffic.event_hour("event_ms"))
    per_phone = flows.groupBy("hour_start", "phone").agg(
        F.count(F.lit(1)).alias("lines"), checked_sum("up_flow").alias("up_flow"),
        checked_sum("down_flow").alias("down_flow"))
    out = per_phone.groupBy("hour_start").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("phones"),
        checked_sum("up_flow").alias("up_flow"), checked_sum("down_flow").alias("down_flow"))
    return traffic.with_sum_flow(out)


def daily_phone_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per phone and UTC day of event time; times without a date share a null day."""
    flows = _timed_flows(spark, folder).withColumn("day", traffic.event_day("event_ms"))
    out = flows.groupBy("phone", "day").agg(
        F.count(F.lit(1)).alias("lines"), checked_sum("up_flow").alias("up_flow"),
        checked_sum("down_flow").alias("down_flow"))
    return traffic.with_sum_flow(out)


def phone_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    flows = _timed_flows(spark, folder)
    return flows.groupBy("phone").agg(
        F.count(F.lit(1)).alias("lines"), F.min("event_ms").alias("first_event_ms"),
        F.max("event_ms").alias("last_event_ms"))


def ordered_flow_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow record with its place in its phone's order and the phone's first event time.

    All records are sorted together, so a phone on many of them spans many tasks.
    """
    flows = _timed_flows(spark, folder).select("phone", "event_ms", "up_flow", "down_flow", F.rand(0).alias("tie"))
    placed = ordering.global_position(flows, [F.col(c) for c in flows.columns], "place")
    firsts = placed.groupBy("phone").agg(F.min("place").alias("first"), F.min("event_ms").alias("first_event_ms"))
    return placed.join(firsts, "phone").select(
        "phone", (F.col("place") - F.col("first") + 1).alias("position"), "first_event_ms", "event_ms", "up_flow", "down_flow")


def late_traffic_lines(spark: SparkSession, folder: str, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Valid lines that arrived more than ``late_after_ms`` after their event time.

    A lateness beyond 64 bits is null; its line is listed all the same.
    """
    flows = _timed_flows(spark, folder, keep=("src_file", "line_no", "arrived"))
    lateness = F.try_subtract(F.unix_millis("arrived"), F.col("event_ms"))
    return (flows.withColumn("lateness_ms", lateness)
            .where(F.col("event_ms") < F.unix_millis("arrived") - late_after_ms)
            .select("src_file", "line_no", "phone", "event_ms", "lateness_ms"))


def heavy_phones(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    flows = traffic.flow_records(_log(spark, folder))
    return traffic.heavy_keys(flows, "phone", share, "lines")


def duplicate_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts held by two or more rows, with where each was first seen.

    Digests are counted first, so that only repeated lines are moved and sorted as text.
    """
    lines = _log(spark, folder).withColumn("digest", F.unhex(F.sha2("line", 256)))
    repeated = lines.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    grouped = lines.join(repeated, "digest", "left_semi").groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("src_file", "line_no")).alias("_first"))
    return (grouped
            .select("line", "copies", F.col("_first.src_file").alias("first_src_file"),
                    F.col("_first.line_no").alias("first_line_no")))


def deduplicated_traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone totals where identical line texts count once."""
    flows = traffic.flow_records(_log(spark, folder), keep=("line",))
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    return traffic.flow_totals(flows.select(digest, "phone", "up_flow", "down_flow").distinct())


def totals_file_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    parsed = traffic.parse_totals_lines(_totals_lines(spark, folder))
    return (parsed.where(F.col("reason").isNull() & traffic.stored_sum_mismatch(parsed))
            .select("src_file", "line_no", *[c for c in ["phone", "up_flow", "down_flow"]],
                    "stored_sum", "sum_flow"))


def approx_distinct_phones_by_province(spark: SparkSession, folder: str) -> DataFrame:
    flows = traffic.with_province(traffic.flow_records(_log(spark, folder)))
    return sketches.approx_distinct(flows, "phone", ["province_id"], name="phones_estimate")


def approx_sum_flow_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    totals = traffic.province_totals(_log(spark, folder))
    return sketches.approx_quantiles(totals, "sum_flow", [0.25, 0.5, 0.75], ["province_id"])


def sample_traffic_lines(spark: SparkSession, folder: str, fraction: float = 0.01,
                         seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of log rows.

    Each row is kept when a seeded 64-bit hash of its identity
    ``(src_file, line_no)`` falls below ``fraction``; the draw does not depend
    on how the rows are split into tasks.
    """
    lines = _log(spark, folder).select("src_file", "line_no", "arrived", "line")
    u = F.pmod(F.xxhash64(F.lit(seed), "src_file", "line_no"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return lines.where(u < fraction)


# Expected-result SQL (DuckDB, over the line tables as views) ---------------------------

PHONE_TOTALS_SQL = f"""WITH {FLOWS}
{PHONE_TOTALS_SELECT} FROM flows GROUP BY phone"""

PROVINCE_PHONE_TOTALS_SQL = f"""WITH {PROVINCE_FLOWS}
SELECT CAST(province_id AS INTEGER) AS province_id, phone, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM pflows GROUP BY province_id, phone"""

TOTALS_RANKING_SQL = f"""WITH {TOTALS}
SELECT CAST(row_number() OVER (ORDER BY up_flow + down_flow DESC, phone, up_flow, down_flow) AS BIGINT) AS position,
       phone, up_flow, down_flow, CAST(up_flow + down_flow AS BIGINT) AS sum_flow
FROM totals"""

PHONE_TOTALS_RANKING_SQL = f"""WITH {FLOWS},
t AS ({PHONE_TOTALS_SELECT} FROM flows GROUP BY phone)
SELECT CAST(row_number() OVER (ORDER BY sum_flow DESC, phone, up_flow, down_flow) AS BIGINT) AS position,
       phone, up_flow, down_flow, sum_flow
FROM t"""

FLOW_RECORDS_SQL = f"""WITH {FLOWS}
SELECT src_file, line_no, arrived, event_ms, phone, up_flow, down_flow FROM flows"""

QUARANTINE_REPORT_SQL = f"""WITH {FLOWS.split(',flows AS')[0]}
SELECT src_file, CASE WHEN n < 3 THEN 'too_few_fields' ELSE 'bad_measure' END AS reason,
       CAST(count(*) AS BIGINT) AS lines
FROM flow_parsed WHERE n < 3 OR up_flow IS NULL OR down_flow IS NULL
GROUP BY 1, 2"""

PROVINCE_SUMMARY_SQL = f"""WITH {PROVINCE_FLOWS}
SELECT CAST(province_id AS INTEGER) AS province_id, CAST(count(DISTINCT phone) AS BIGINT) AS phones,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM pflows GROUP BY province_id"""

TOP_PHONES_PER_PROVINCE_SQL = f"""WITH {PROVINCE_FLOWS},
t AS (SELECT province_id, phone, sum(up_flow) AS up_flow, sum(down_flow) AS down_flow,
             sum(up_flow) + sum(down_flow) AS sum_flow FROM pflows GROUP BY province_id, phone),
r AS (SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY sum_flow DESC, phone) AS rank FROM t)
SELECT CAST(province_id AS INTEGER) AS province_id, CAST(rank AS INTEGER) AS rank, phone,
       CAST(up_flow AS BIGINT) AS up_flow, CAST(down_flow AS BIGINT) AS down_flow,
       CAST(sum_flow AS BIGINT) AS sum_flow
FROM r WHERE rank <= 10"""

TOP_PHONES_SQL = f"""WITH {FLOWS},
t AS ({PHONE_TOTALS_SELECT} FROM flows GROUP BY phone),
r AS (SELECT *, row_number() OVER (ORDER BY sum_flow DESC, phone) AS rank FROM t)
SELECT CAST(rank AS INTEGER) AS rank, phone, up_flow, down_flow, sum_flow FROM r WHERE rank <= 100"""

_HOUR = "make_timestamp((event_ms - (((event_ms % 3600000) + 3600000) % 3600000)) * 1000)"
HOURLY_TOTALS_SQL = f"""WITH {FLOWS}
SELECT CASE WHEN event_ms BETWEEN -62135596800000 AND 253402300799999 THEN {_HOUR} END AS hour_start, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT phone) AS BIGINT) AS phones, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM flows WHERE event_ms IS NOT NULL GROUP BY 1"""

_DAY = "CAST(make_timestamp((event_ms - (((event_ms % 86400000) + 86400000) % 86400000)) * 1000) AS DATE)"
DAILY_PHONE_TRAFFIC_SQL = f"""WITH {FLOWS}
SELECT phone, {_DAY} AS day, CAST(count(*) AS BIGINT) AS lines, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM flows WHERE event_ms IS NOT NULL GROUP BY 1, 2"""

PHONE_ACTIVITY_SPAN_SQL = f"""WITH {FLOWS}
SELECT phone, CAST(count(*) AS BIGINT) AS lines, min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms
FROM flows WHERE event_ms IS NOT NULL GROUP BY phone"""

LATE_LINES_SQL = f"""WITH {FLOWS}
SELECT src_file, line_no, phone, event_ms, CAST(epoch_ms(arrived) - event_ms AS BIGINT) AS lateness_ms
FROM flows WHERE event_ms IS NOT NULL AND epoch_ms(arrived) - event_ms > 10800000"""

ORDERED_FLOWS_SQL = f"""WITH {FLOWS}
SELECT phone, CAST(row_number() OVER (PARTITION BY phone ORDER BY event_ms, up_flow, down_flow) AS BIGINT) AS position,
       min(event_ms) OVER (PARTITION BY phone) AS first_event_ms, event_ms, up_flow, down_flow
FROM flows WHERE event_ms IS NOT NULL"""

HEAVY_PHONES_SQL = f"""WITH {FLOWS},
c AS (SELECT phone, count(*) AS lines FROM flows GROUP BY phone)
SELECT phone, CAST(lines AS BIGINT) AS lines, lines / (SELECT count(*) FROM flows) AS share
FROM c WHERE lines / (SELECT count(*) FROM flows) > 0.01"""

DUPLICATE_LINES_SQL = """
SELECT line, CAST(count(*) AS BIGINT) AS copies, arg_min(src_file, (src_file, line_no)) AS first_src_file,
       arg_min(line_no, (src_file, line_no)) AS first_line_no
FROM traffic_log GROUP BY line HAVING count(*) >= 2"""

DEDUPLICATED_TOTALS_SQL = f"""WITH {FLOWS},
d AS (SELECT DISTINCT line, phone, up_flow, down_flow FROM flows)
{PHONE_TOTALS_SELECT} FROM d GROUP BY phone"""

TOTALS_MISMATCH_SQL = f"""WITH {TOTALS}
SELECT src_file, line_no, phone, up_flow, down_flow, stored_sum, CAST(up_flow + down_flow AS BIGINT) AS sum_flow
FROM totals
WHERE {long('stored_sum')} IS NULL OR {long('stored_sum')} <> up_flow + down_flow"""
