"""The extension points run with user-written logic.

Each query here plugs a small user function into one of the operators in
:mod:`linetally.operators.custom`: a tokenizer as a row function, a traffic
sum as a group function, word counting as a combinable aggregate, the
province rule as a routing rule, and composite key and value records.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.province import province_id
from linetally.operators import custom, traffic
from linetally.operators.folds import fold_sorted_groups
from linetally.plans.sql_fragments import FLOWS, PROVINCE_FLOWS, SPACE, split
from linetally.session import new_work_dir
from linetally.sources import read_table

PROVINCES = 5


def java_style_tokens(line: str) -> list[str]:
    """Split on U+0020: trailing empty tokens dropped, '' is one empty token."""
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return trimmed.split(" ") if trimmed else []


class TokenizerState:
    """Per-task state of the user tokenizer: set up once, closed once."""

    def __init__(self):
        self.open = True
        self.lines = 0

    def close(self):
        self.open = False


def _tokenize_row(row: dict, state: TokenizerState):
    if not state.open:
        raise RuntimeError("tokenizer used after cleanup")
    state.lines += 1
    for i, token in enumerate(java_style_tokens(row["line"])):
        yield (row["src_file"], row["line_no"], i, token)


def user_tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A user row function emitting one row per token of every text line."""
    lines = read_table(spark, folder, "text_files")
    return custom.flat_map_rows(
        lines, _tokenize_row, "src_file string, line_no bigint, token_no int, word string",
        setup=TokenizerState, cleanup=TokenizerState.close,
        columns=["src_file", "line_no", "line"])


def _word_pairs(line: str, state: TokenizerState) -> Iterator[tuple[str, str]]:
    """Each token of a line with the one after it."""
    if not state.open:
        raise RuntimeError("tokenizer used after cleanup")
    tokens = java_style_tokens(line)
    return zip(tokens, tokens[1:])


WORD_PAIRS_QUERY = """
SELECT p.word, p.next_word, count(*) AS cnt
FROM {lines} AS l, LATERAL word_pairs(l.line) AS p
GROUP BY p.word, p.next_word"""


def user_sql_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """A user table function called from SQL: how often each word follows another within a line."""
    custom.register_table_function(spark, "word_pairs", _word_pairs, "word string, next_word string",
                                   setup=TokenizerState, cleanup=TokenizerState.close)
    return spark.sql(WORD_PAIRS_QUERY, lines=read_table(spark, folder, "text_files"))


def _valid_flows(spark: SparkSession, folder: str, job: str, require_prefix: bool = False) -> DataFrame:
    """The valid flow records of the traffic log; invalid lines are set aside with their reason."""
    lines = read_table(spark, folder, "traffic_log")
    traffic.flow_quarantine(lines, require_prefix=require_prefix).write.parquet(f"{new_work_dir(spark, job)}/quarantine")
    return traffic.flow_records(lines)


def _sum_flows(pdf: pd.DataFrame) -> pd.DataFrame:
    return custom.checked_group_sums(pdf, pdf["phone"], ["up_flow", "down_flow"]).reset_index()


def _phone_total(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    up = down = 0
    for batch in batches:
        up += int(batch["up_flow"].sum())
        down += int(batch["down_flow"].sum())
    yield pd.DataFrame({"phone": [key[0]], "up_flow": [up], "down_flow": [down],
                        "sum_flow": [up + down]})


def user_group_reduce_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """A user group function summing each phone's traffic.

    The same sum serves as a combiner inside each task, so the hot phone
    reaches its group function as a handful of partial rows.
    """
    flows = _valid_flows(spark, folder, "group-reduce").select("phone", "up_flow", "down_flow")
    return custom.reduce_groups(
        flows, ["phone"], _phone_total,
        "phone string, up_flow bigint, down_flow bigint, sum_flow bigint", combiner=_sum_flows)


SESSION_GAP_MS = 30 * 60_000
SESSION_SCHEMA = ("phone string, first_event_ms bigint, last_event_ms bigint, lines bigint, "
                  "up_flow bigint, down_flow bigint")


class SessionCutter:
    """Joins stretches of a phone's traffic that lie at most ``gap_ms`` apart.

    A stretch is a row with its first and last event time and its sums.  Stretches
    of parts of the lines join into the same sessions as the lines themselves, so
    every task can first join its own.
    """

    def __init__(self, gap_ms: int = SESSION_GAP_MS):
        self.gap_ms = gap_ms

    def join(self, rows: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows
        rows = rows.sort_values(["phone", "first_event_ms"], ignore_index=True)
        first = rows["first_event_ms"].to_numpy()
        reached = rows.groupby("phone", sort=False)["last_event_ms"].cummax().to_numpy()
        phone = rows["phone"].to_numpy()
        # Unsigned, so that the distance of two extreme times does not wrap.
        distance = first[1:].astype("uint64") - reached[:-1].astype("uint64")
        apart = (first[1:] > reached[:-1]) & (distance > self.gap_ms)
        session = np.concatenate([[0], np.cumsum((phone[1:] != phone[:-1]) | apart)])
        ends = rows.groupby(session).agg({"phone": "first", "first_event_ms": "min", "last_event_ms": "max"})
        return ends.join(custom.checked_group_sums(rows, session, ["lines", "up_flow", "down_flow"]))

    def sessions(self, key: tuple[Any, ...], rows: Iterator[tuple]) -> Iterator[tuple]:
        """A phone's sessions from its stretches by first event time; the last stays open until the end."""
        phone, start, reached, lines, up, down = next(rows)
        for _, first, last, *more in rows:
            if first - reached > self.gap_ms:
                yield phone, start, reached, lines, up, down
                start, reached, (lines, up, down) = first, last, more
            else:
                reached = max(reached, last)
                lines, up, down = lines + more[0], up + more[1], down + more[2]
        yield phone, start, reached, lines, up, down


def _cut_sessions(key, rows, cutter: SessionCutter) -> Iterator[tuple]:
    return cutter.sessions(key, rows)


def phone_sessions(flows: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each phone's traffic in sessions that end where the next line comes more than ``gap_ms`` later.

    Tasks join their own lines before the shuffle: a phone on very many lines
    sends one row per task and session.  Lines without an event time are left out.
    """
    stretches = flows.where(F.col("event_ms").isNotNull()).select(
        "phone", F.col("event_ms").alias("first_event_ms"), F.col("event_ms").alias("last_event_ms"),
        F.lit(1).cast("bigint").alias("lines"), "up_flow", "down_flow")
    cut = custom.reduce_groups(stretches, ["phone"], _cut_sessions, SESSION_SCHEMA,
                               combiner=SessionCutter(gap_ms).join, setup=lambda: SessionCutter(gap_ms),
                               cleanup=lambda cutter: None, order=("first_event_ms",), plain_rows=True)
    return traffic.with_sum_flow(cut)


def phone_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of every phone, written as a table; invalid lines are set aside."""
    work = new_work_dir(spark, "phone-sessions")
    lines = read_table(spark, folder, "traffic_log")
    phone_sessions(traffic.flow_records(lines)).write.parquet(f"{work}/sessions")
    traffic.flow_quarantine(lines).write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/sessions")


BUNDLE_SIZE = 1_000_000
BUNDLE_SCHEMA = ("phone string, bundle bigint, first_event_ms bigint, last_event_ms bigint, lines bigint, "
                 "up_flow bigint, down_flow bigint, used_up boolean")


class DataBundles:
    """A phone's traffic in data bundles: each ends with the record that uses it up."""

    def __init__(self, key: tuple[Any, ...], size: int = BUNDLE_SIZE):
        self.phone, self.size, self.number = key[0], size, 0
        self._open()

    def _open(self) -> None:
        self.number += 1
        self.lines = self.up = self.down = 0
        self.first_ms = self.last_ms = None

    def _row(self) -> tuple:
        return (self.phone, self.number, self.first_ms, self.last_ms, self.lines, self.up, self.down, self.up + self.down >= self.size)

    def add(self, event_ms: int, up_flow: int, down_flow: int) -> list[tuple]:
        if not self.lines:
            self.first_ms = event_ms
        self.last_ms = event_ms
        self.lines, self.up, self.down = self.lines + 1, self.up + up_flow, self.down + down_flow
        if self.up + self.down < self.size:
            return []
        used = self._row()
        self._open()
        return [used]

    def end(self) -> list[tuple]:
        return [self._row()] if self.lines else []


def phone_data_bundles(flows: DataFrame, size: int = BUNDLE_SIZE) -> DataFrame:
    """Bill each phone's records, in time order, in bundles of ``size`` bytes.

    Where a bundle starts depends on all earlier records, so partial sums can't
    help; a phone with very many records is folded range by range instead.
    Records without an event time are left out.
    """
    timed = flows.where(F.col("event_ms").isNotNull()).select("phone", "event_ms", "up_flow", "down_flow")
    return fold_sorted_groups(timed, ["phone"], ["event_ms", "up_flow", "down_flow"],
                              lambda key: DataBundles(key, size), BUNDLE_SCHEMA)


def phone_data_bundles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Data bundles of every phone, written as a table; invalid and untimed lines are set aside."""
    work = new_work_dir(spark, "phone-data-bundles")
    lines = read_table(spark, folder, "traffic_log")
    phone_data_bundles(traffic.flow_records(lines)).write.parquet(f"{work}/bundles")
    traffic.flow_quarantine(lines, require_time=True).write.parquet(f"{work}/quarantine")
    return spark.read.schema(BUNDLE_SCHEMA).parquet(f"{work}/bundles")


def _combine_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.groupby("word", as_index=False, sort=False)["cnt"].sum()


def _finish_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[["word", "cnt"]]


def user_combine_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counting as a user aggregate with a partial and a final step."""
    from linetally.operators.words import tokenize
    tokens = tokenize(read_table(spark, folder, "text_files")).select(
        "word", F.lit(1).cast("bigint").alias("cnt"))
    return custom.combine_groups(tokens, ["word"], _combine_counts, _finish_counts,
                                 "word string, cnt bigint")


def route_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone totals placed in the partition the province rule picks."""
    totals = traffic.flow_totals(traffic.with_province(
        _valid_flows(spark, folder, "route-by-rule", require_prefix=True), name="_province"))
    routed = custom.route_by_expression(totals, province_id("phone"), PROVINCES)
    return routed.select("partition_id", "phone", "up_flow", "down_flow", "sum_flow")


def struct_keyed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals grouped on a (province_id, phone) record, summed into a value record."""
    flows = traffic.with_province(_valid_flows(spark, folder, "struct-keyed-totals", require_prefix=True))
    totals = traffic.flow_totals(flows, ("province_id", "phone"))
    return custom.struct_key_value(totals, ["province_id", "phone"], ["up_flow", "down_flow", "sum_flow"])


def secondary_sort_by_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Each phone's flow records in event-time order, with its first event time."""
    flows = _valid_flows(spark, folder, "secondary-sort").where(F.col("event_ms").isNotNull())
    grouped = custom.reduce_sorted_groups(flows, ["phone"], ["event_ms", "up_flow", "down_flow"], [],
                                          values_name="flows", first_name="first_event_ms")
    return grouped.select("phone", "first_event_ms", "flows")


# Expected-result SQL (DuckDB, over the line tables as views) ---------------------------

WORD_PAIR_COUNTS_SQL = f"""WITH split_lines AS (SELECT {split('line', SPACE)} AS t FROM text_files),
pairs AS (SELECT unnest(t[1:len(t) - 1]) AS word, unnest(t[2:]) AS next_word FROM split_lines WHERE len(t) > 1)
SELECT word, next_word, count(*) AS cnt FROM pairs GROUP BY word, next_word"""

ROUTED_TOTALS_SQL = f"""WITH {PROVINCE_FLOWS}
SELECT CAST(province_id AS INTEGER) AS partition_id, phone, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM pflows GROUP BY province_id, phone"""

STRUCT_KEYED_TOTALS_SQL = f"""WITH {PROVINCE_FLOWS}
SELECT {{'province_id': CAST(province_id AS INTEGER), 'phone': phone}} AS key,
       {{'up_flow': CAST(sum(up_flow) AS BIGINT), 'down_flow': CAST(sum(down_flow) AS BIGINT),
         'sum_flow': CAST(sum(up_flow) + sum(down_flow) AS BIGINT)}} AS value
FROM pflows GROUP BY province_id, phone"""

SORTED_FLOWS_BY_PHONE_SQL = f"""WITH {FLOWS}
SELECT phone, min(event_ms) AS first_event_ms,
       list({{'event_ms': event_ms, 'up_flow': up_flow, 'down_flow': down_flow}}
            ORDER BY event_ms, up_flow, down_flow) AS flows
FROM flows WHERE event_ms IS NOT NULL GROUP BY phone"""

PHONE_SESSIONS_SQL = f"""WITH {FLOWS},
timed AS (SELECT phone, event_ms, up_flow, down_flow,
                 lag(event_ms) OVER (PARTITION BY phone ORDER BY event_ms) AS before
          FROM flows WHERE event_ms IS NOT NULL),
cut AS (SELECT *, sum(CASE WHEN event_ms::HUGEINT - before > {SESSION_GAP_MS} THEN 1 ELSE 0 END)
                  OVER (PARTITION BY phone ORDER BY event_ms) AS session FROM timed)
SELECT phone, min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms, count(*) AS lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM cut GROUP BY phone, session"""


PHONE_BUNDLES_SQL = f"""WITH RECURSIVE {FLOWS},
numbered AS MATERIALIZED (
  SELECT phone, event_ms, up_flow, down_flow, row_number() OVER (PARTITION BY phone ORDER BY event_ms, up_flow, down_flow) AS i
  FROM flows WHERE event_ms IS NOT NULL),
walk AS (
  SELECT phone, i, event_ms, up_flow, down_flow, 1 AS bundle, up_flow::HUGEINT + down_flow AS used FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.phone, n.i, n.event_ms, n.up_flow, n.down_flow, CASE WHEN w.used >= {BUNDLE_SIZE} THEN w.bundle + 1 ELSE w.bundle END,
         CASE WHEN w.used >= {BUNDLE_SIZE} THEN 0 ELSE w.used END + n.up_flow + n.down_flow
  FROM walk w JOIN numbered n ON n.phone = w.phone AND n.i = w.i + 1)
SELECT phone, CAST(bundle AS BIGINT) AS bundle, min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms, count(*) AS lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow, sum(up_flow) + sum(down_flow) >= {BUNDLE_SIZE} AS used_up
FROM walk GROUP BY phone, bundle"""
