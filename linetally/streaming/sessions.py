"""Traffic sessions of every phone, kept up to date while log files arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linetally.operators import traffic
from linetally.operators.custom import combine_in_tasks
from linetally.plans.extensions import SESSION_GAP_MS, SESSION_SCHEMA, SessionCutter
from linetally.streaming.jobs import LOG_SCHEMA, RunningTotals, line_stream

COLUMNS = [c.split()[0] for c in SESSION_SCHEMA.split(", ")]
KEYS = COLUMNS[:2]
#: Phones share a state by hash, and a task holds one such state at a time.
PHONE_GROUPS = 256


def _packed(sessions: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(sessions, preserve_index=False).replace_schema_metadata()
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _missing_from(rows: pd.DataFrame, others: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    """The rows whose values in the columns ``by`` no other row has."""
    found = rows.merge(others[by].drop_duplicates(), "left", by, indicator="found")
    return found.loc[found["found"] == "left_only", COLUMNS]


def session_changes(flows: DataFrame, gap_ms: int = SESSION_GAP_MS, phone_groups: int = PHONE_GROUPS) -> DataFrame:
    """The sessions that each micro-batch adds or alters, by phone and first event time.

    All sessions are kept as state, so a late line finds those that it extends or joins, however late it
    is. A session that is joined to another, or starts earlier now, is taken back by a row with no lines.
    Phones are updated in ``phone_groups`` groups, since a call of user code for each phone would take most
    of the time. A stream must keep its number of groups, by which it finds its state.
    """
    stretches = flows.where(F.col("event_ms").isNotNull()).select(
        "phone", F.col("event_ms").alias("first_event_ms"), F.col("event_ms").alias("last_event_ms"),
        F.lit(1).cast("bigint").alias("lines"), "up_flow", "down_flow")
    cutter = SessionCutter(gap_ms)

    def update(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived = cutter.join(pd.concat([batch[COLUMNS] for batch in batches], ignore_index=True))
        if not state.exists:
            state.update((_packed(arrived),))
            yield arrived
            return
        before = pa.ipc.open_stream(state.get[0]).read_pandas()
        now = cutter.join(pd.concat([before, arrived], ignore_index=True))
        state.update((_packed(now),))
        yield _missing_from(now, before, COLUMNS)
        yield _missing_from(before, now, KEYS).assign(lines=0, up_flow=0, down_flow=0)

    # Each task first joins its own lines: a phone on very many of them brings a few rows.
    cut = combine_in_tasks(stretches, cutter.join, 200_000).withColumn("phones", F.pmod(F.xxhash64("phone"), F.lit(phone_groups)))
    return cut.groupBy("phones").applyInPandasWithState(update, SESSION_SCHEMA, "sessions binary", "update", GroupStateTimeout.NoTimeout)


class RunningSessions(RunningTotals):
    """Sessions kept in the stream's state and published batch by batch."""

    def __init__(self, out: str):
        super().__init__(out, ["phone", "first_event_ms"], SESSION_SCHEMA)

    def current(self, spark: SparkSession) -> DataFrame:
        return traffic.with_sum_flow(super().current(spark).where("lines > 0"))


def phone_sessions_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, gap_ms: int = SESSION_GAP_MS,
                          files_per_batch: int | None = None, state_partitions: int | None = None,
                          phone_groups: int = PHONE_GROUPS, **trigger) -> RunningSessions:
    """Running sessions over arriving traffic log files; invalid and untimed lines are set aside."""
    lines = line_stream(spark, landing, LOG_SCHEMA, files_per_batch)
    job = RunningSessions(out)
    job.run(session_changes(traffic.flow_records(lines), gap_ms, phone_groups), lines,
            lambda bad: traffic.flow_quarantine(bad, require_time=True), checkpoint, state_partitions, **trigger)
    return job
