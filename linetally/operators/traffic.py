"""Parsing traffic logs and totalling traffic per phone.

A log line is TAB-separated with a varying number ``n`` of fields.  The
phone is field 1; the upload and download measures are counted from the end,
fields ``n-3`` and ``n-2``, because optional inner fields may be absent.  An
empty last field is dropped by the split, which moves both measures one
field to the left.  A line is valid when ``n >= 3`` and both measures are
integers (``[+-]?[0-9]+`` within 64 bits); anything else is quarantined with
a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions import checked_add, checked_sum, field, field_from_end, parse_delimited, strict_long
from linetally.functions.province import has_province_prefix, province_id

FIELD_SEPARATOR = "\t"
TOO_FEW_FIELDS = "too_few_fields"
BAD_MEASURE = "bad_measure"
SHORT_PHONE = "short_phone"
BAD_TIME = "bad_time"
MIN_FLOW_FIELDS = 3


def parse_flow_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``event_ms``, ``phone``, ``up_flow``, ``down_flow`` and ``reason``.

    ``reason`` is null for a valid line.  ``event_ms`` is field 0 when it is
    an integer, else null; it does not affect validity.
    """
    parsed = parse_delimited(lines, line_col, FIELD_SEPARATOR, lambda f: {
        "_n": F.size(f),
        "event_ms": strict_long(field(f, 0)),
        "phone": field(f, 1),
        "_up": strict_long(field_from_end(f, 3)),
        "_down": strict_long(field_from_end(f, 2)),
    })
    reason = (F.when(F.col("_n") < MIN_FLOW_FIELDS, F.lit(TOO_FEW_FIELDS))
              .when(F.col("_up").isNull() | F.col("_down").isNull(), F.lit(BAD_MEASURE)))
    return (parsed.withColumn("reason", reason)
            .withColumn("up_flow", F.when(F.col("reason").isNull(), F.col("_up")))
            .withColumn("down_flow", F.when(F.col("reason").isNull(), F.col("_down")))
            .drop("_n", "_up", "_down"))


def flow_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid flow records: the ``keep`` columns, phone, up_flow, down_flow, event_ms."""
    parsed = parse_flow_lines(lines, line_col)
    return (parsed.where(F.col("reason").isNull())
            .select(*keep, "phone", "up_flow", "down_flow", "event_ms"))


# Lines this matches are valid: at least three fields once trailing TABs are dropped, with
# integers of at most 18 digits (always within 64 bits) in fields n-3 and n-2.
CERTAINLY_VALID = r"(?s)^(?:.*\t)?[+-]?[0-9]{1,18}\t[+-]?[0-9]{1,18}\t[^\t]+\t*\z"


# The same for the event time in field 0.
CERTAINLY_TIMED = r"^[+-]?[0-9]{1,18}\t"


def flow_quarantine(lines: DataFrame, line_col: str = "line",
                    require_prefix: bool = False, require_time: bool = False) -> DataFrame:
    """Invalid lines with ``src_file``, ``line_no``, ``line`` and ``reason``.

    One regular expression first sets aside lines that are certainly valid,
    so only the rest go through the full parse.  ``require_prefix`` and
    ``require_time`` also set aside lines without a province or event time.
    """
    if not require_prefix:
        valid = F.col(line_col).rlike(CERTAINLY_VALID)
        lines = lines.where(~(valid & F.col(line_col).rlike(CERTAINLY_TIMED) if require_time else valid))
    parsed = parse_flow_lines(lines, line_col)
    reason = F.col("reason")
    if require_time:
        reason = F.coalesce(reason, F.when(F.col("event_ms").isNull(), F.lit(BAD_TIME)))
    if require_prefix:
        reason = F.coalesce(reason, F.when(~has_province_prefix("phone"), F.lit(SHORT_PHONE)))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("src_file", "line_no", F.col(line_col).alias("line"), "reason"))


def with_sum_flow(df: DataFrame) -> DataFrame:
    """Add ``sum_flow = up_flow + down_flow`` (an overflow is an error)."""
    return df.withColumn("sum_flow", checked_add("up_flow", "down_flow"))


def flow_totals(flows: DataFrame, keys: tuple[str, ...] = ("phone",)) -> DataFrame:
    """Per key: summed ``up_flow``, ``down_flow`` and their total ``sum_flow``.

    Sums are partial-aggregated inside each task before the shuffle, so a
    phone that carries a large share of all lines costs one row per task.
    A sum outside 64 bits fails the job, whatever the ANSI setting.
    """
    totals = flows.groupBy(*keys).agg(
        checked_sum("up_flow").alias("up_flow"),
        checked_sum("down_flow").alias("down_flow"),
    )
    return with_sum_flow(totals)


def phone_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``phone, up_flow, down_flow, sum_flow`` from raw log lines."""
    return flow_totals(flow_records(lines, line_col))


def with_province(df: DataFrame, phone_col: str = "phone", name: str = "province_id") -> DataFrame:
    """Drop phones shorter than three characters and add the province."""
    return (df.where(has_province_prefix(phone_col))
            .withColumn(name, province_id(phone_col)))


def province_totals(lines: DataFrame) -> DataFrame:
    """Per-phone totals with ``province_id``; phones without a prefix left out."""
    flows = with_province(flow_records(lines))
    return flow_totals(flows, keys=("province_id", "phone"))


def province_summary(lines: DataFrame) -> DataFrame:
    """Per province: distinct phones, lines and summed traffic.

    Two aggregates: per (province, phone) first, so distinct phones need no
    separate distinct-count pass and the hot phone collapses to one row.
    """
    per_phone = (with_province(flow_records(lines))
                 .groupBy("province_id", "phone")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      checked_sum("up_flow").alias("up_flow"),
                      checked_sum("down_flow").alias("down_flow")))
    totals = per_phone.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("phones"),
        F.sum("lines").cast("bigint").alias("lines"),
        checked_sum("up_flow").alias("up_flow"),
        checked_sum("down_flow").alias("down_flow"),
    )
    return with_sum_flow(totals)


def parse_totals_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``phone TAB up TAB down [TAB sum]`` lines written by a totals job.

    Adds ``phone``, ``up_flow``, ``down_flow``, ``stored_sum`` (field 3 as
    written, null when absent), ``sum_flow`` recomputed from the measures, and
    ``reason`` (null when valid).  The stored total is never trusted.
    """
    parsed = parse_delimited(lines, line_col, FIELD_SEPARATOR, lambda f: {
        "_n": F.size(f),
        "phone": field(f, 0),
        "_up": strict_long(field(f, 1)),
        "_down": strict_long(field(f, 2)),
        "stored_sum": field(f, 3),
    })
    reason = (F.when(F.col("_n") < MIN_FLOW_FIELDS, F.lit(TOO_FEW_FIELDS))
              .when(F.col("_up").isNull() | F.col("_down").isNull(), F.lit(BAD_MEASURE)))
    parsed = (parsed.withColumn("reason", reason)
              .withColumn("up_flow", F.when(F.col("reason").isNull(), F.col("_up")))
              .withColumn("down_flow", F.when(F.col("reason").isNull(), F.col("_down")))
              .drop("_n", "_up", "_down"))
    return with_sum_flow(parsed)


def stored_sum_mismatch(parsed_totals: DataFrame) -> Column:
    """True when a valid totals line's stored sum is absent, malformed or wrong."""
    stored = strict_long(F.col("stored_sum"))
    return stored.isNull() | (stored != F.col("sum_flow"))


# Timestamps hold microseconds in 64 bits, so millisecond times beyond this have no timestamp.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775 - 3_600_000


# The years 1 to 9999.
FIRST_HOUR_MS, LAST_HOUR_MS = -62_135_596_800_000, 253_402_300_799_999


def event_hour(event_ms) -> Column:
    """The UTC hour an epoch-millisecond time falls in, as a timestamp (null outside the years 1 to 9999)."""
    c = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    return F.when(c.between(FIRST_HOUR_MS, LAST_HOUR_MS),
                  F.timestamp_millis(c - F.pmod(c, F.lit(3_600_000))))


def event_day(event_ms) -> Column:
    """The UTC calendar date of an epoch-millisecond time (null where no date can hold it)."""
    c = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    day_ms = 86_400_000
    return F.when(c.between(-(2**31) * day_ms, 2**31 * day_ms - 1),
                  F.date_from_unix_date(((c - F.pmod(c, F.lit(day_ms))) / F.lit(day_ms)).cast("int")))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def heavy_keys(df: DataFrame, key: str, share: float = 0.01, count_name: str = "lines") -> DataFrame:
    """Keys carrying more than ``share`` of all rows, with their count and share.

    The total is a scalar subquery over the per-key counts, so it reuses
    their shuffle instead of reading the input a second time; only keys
    above the threshold survive, at most ``1 / share`` of them.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = per_key.agg(F.sum(count_name)).scalar()
    return (per_key
            .withColumn("share", F.col(count_name) / total)
            .where(F.col("share") > share)
            .select(key, count_name, "share"))
