"""Streaming jobs over landing folders of line files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions import checked_sum
from linetally.operators import orders, traffic, words
from linetally.operators.broadcast import broadcast_if_bounded
from linetally.session import checkpoint_root
from linetally.streaming.sinks import ChangelogTable, read_batches, write_batch

LOG_SCHEMA = "src_file string, line_no bigint, arrived timestamp, line string"
LINES_SCHEMA = "src_file string, line_no bigint, line string"
TOTALS_SCHEMA = "phone string, up_flow bigint, down_flow bigint, sum_flow bigint"
PROVINCE_TOTALS_SCHEMA = "province_id int, phone string, up_flow bigint, down_flow bigint, sum_flow bigint"
WORDS_SCHEMA = "word string, cnt bigint"
RECORDS_SCHEMA = ("src_file string, line_no bigint, arrived timestamp, event_ms bigint, phone string, "
                  "up_flow bigint, down_flow bigint")
ORDERS_SCHEMA = ("src_file string, line_no bigint, order_id int, date_string string, p_id string, "
                 "amount int")
QUARANTINE_SCHEMA = "src_file string, line_no bigint, line string, reason string"
JOINED_SCHEMA = "src_file string, line_no bigint, out_line string"
HOURLY_SCHEMA = ("hour_start timestamp, lines bigint, up_flow bigint, down_flow bigint, "
                 "sum_flow bigint")


def line_stream(spark: SparkSession, landing: str, schema: str = LINES_SCHEMA,
                files_per_batch: int | None = None) -> DataFrame:
    """The line files landing in ``landing``, as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(df: DataFrame, name: str, checkpoint: str, sink, mode: str = "append",
           available_now: bool = True, processing_time: str | None = None,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query.

    ``state_partitions`` sets how many partitions a stateful query keeps its
    state in.  It only counts when the query starts for the first time; the
    checkpoint keeps it from then on.
    """
    writer = (df.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}").outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    if not state_partitions:
        return writer.start()
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def start_quarantine(lines: DataFrame, quarantine_rows, out: str, checkpoint: str,
                     **trigger) -> StreamingQuery:
    """Append each batch's bad lines (``quarantine_rows(lines)``) exactly once."""
    bad = quarantine_rows(lines)
    return _start(bad, "quarantine", checkpoint,
                  lambda df, batch_id: write_batch(df, out, batch_id), **trigger)


class RunningTotals:
    """Per-key totals kept in the stream's state store and published per batch.

    The aggregate runs in update mode: each micro-batch emits only the keys
    whose totals changed, with their new values, into a changelog table.
    State and progress live in the checkpoint, so a restarted stream resumes
    from the first file it has not committed.
    """

    def __init__(self, out: str, keys: list[str], schema: str):
        self.table = ChangelogTable(f"{out}/table", keys, schema)
        self.out = out
        self.queries: list[StreamingQuery] = []

    def run(self, aggregated: DataFrame, lines: DataFrame, quarantine_rows, checkpoint: str,
            state_partitions: int | None = None, **trigger) -> None:
        """Start the stream, and one for its bad lines unless ``quarantine_rows`` is None.

        Blocks until run-once queries have consumed what has landed.
        """
        self.queries = [_start(aggregated, "running_totals", f"{checkpoint}/totals", self.table.write,
                               mode="update", state_partitions=state_partitions, **trigger)]
        if quarantine_rows:
            self.queries.append(start_quarantine(lines, quarantine_rows, f"{self.out}/quarantine",
                                                 f"{checkpoint}/quarantine", **trigger))
        if trigger.get("available_now", True):
            for q in self.queries:
                q.awaitTermination()

    def stop(self) -> None:
        """Stop the running queries (continuous triggers)."""
        for q in self.queries:
            q.stop()

    def current(self, spark: SparkSession) -> DataFrame:
        return self.table.current(spark)


def _flow_quarantine(lines: DataFrame) -> DataFrame:
    return traffic.flow_quarantine(lines)


def _province_quarantine(lines: DataFrame) -> DataFrame:
    return traffic.flow_quarantine(lines, require_prefix=True)


def traffic_totals_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None,
        state_partitions: int | None = None, **trigger) -> RunningTotals:
    """Running per-phone totals over arriving traffic log files."""
    lines = line_stream(spark, landing, LOG_SCHEMA, files_per_batch)
    totals = traffic.flow_totals(traffic.flow_records(lines))
    job = RunningTotals(out, ["phone"], TOTALS_SCHEMA)
    job.run(totals, lines, _flow_quarantine, checkpoint, state_partitions, **trigger)
    return job


def traffic_by_province_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                               files_per_batch: int | None = None,
        state_partitions: int | None = None, **trigger) -> RunningTotals:
    """Running per-phone totals with their province over arriving log files."""
    lines = line_stream(spark, landing, LOG_SCHEMA, files_per_batch)
    totals = traffic.flow_totals(traffic.with_province(traffic.flow_records(lines)),
                                 keys=("province_id", "phone"))
    job = RunningTotals(out, ["phone"], PROVINCE_TOTALS_SCHEMA)
    job.run(totals, lines, _province_quarantine, checkpoint, state_partitions, **trigger)
    return job


def dedup_traffic_totals_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                files_per_batch: int | None = None,
        state_partitions: int | None = None, **trigger) -> RunningTotals:
    """Running per-phone totals where a line text seen before counts once.

    The state store holds a 32-byte digest of every line text seen so far
    (RocksDB keeps it on disk when it outgrows memory).
    """
    lines = line_stream(spark, landing, LOG_SCHEMA, files_per_batch)
    flows = traffic.flow_records(lines, keep=("line",)).select(
        F.unhex(F.sha2("line", 256)).alias("digest"), "phone", "up_flow", "down_flow").dropDuplicates(["digest"])
    totals = traffic.flow_totals(flows)
    job = RunningTotals(out, ["phone"], TOTALS_SCHEMA)
    job.run(totals, lines, _flow_quarantine, checkpoint, state_partitions, **trigger)
    return job


def word_count_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      files_per_batch: int | None = None,
        state_partitions: int | None = None, **trigger) -> RunningTotals:
    """Running word counts over arriving text files."""
    lines = line_stream(spark, landing, LINES_SCHEMA, files_per_batch)
    counts = words.count_words(lines)
    job = RunningTotals(out, ["word"], WORDS_SCHEMA)
    job.run(counts, lines, None, checkpoint, state_partitions, **trigger)
    return job


def traffic_ingest_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Typed flow records and quarantined lines, each line written exactly once."""
    lines = line_stream(spark, landing, LOG_SCHEMA, files_per_batch)
    parsed = traffic.parse_flow_lines(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(F.col("reason").isNull()).select(
            "src_file", "line_no", "arrived", "event_ms", "phone", "up_flow", "down_flow"),
            f"{out}/records", batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()).select(
            "src_file", "line_no", "line", "reason"), f"{out}/quarantine", batch_id)
        batch.unpersist()

    q = _start(parsed, "traffic_ingest", checkpoint, sink, available_now=available_now)
    if available_now:
        q.awaitTermination()
    return q


def order_ingest_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Typed orders, quarantined lines, and a report of files not named as orders."""
    lines = line_stream(spark, landing, LINES_SCHEMA, files_per_batch)
    named = lines.withColumn("_is_order", orders.is_order_file("src_file"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        other = batch.where(~F.col("_is_order")).groupBy("src_file").agg(
            F.count(F.lit(1)).alias("lines"))
        write_batch(other, f"{out}/other_files", batch_id)
        parsed = orders.parse_order_csv(batch.where(F.col("_is_order")).drop("_is_order"))
        write_batch(parsed.where(F.col("reason").isNull()).select(*orders.ORDER_COLUMNS),
                    f"{out}/orders", batch_id)
        write_batch(parsed.where(F.col("reason").isNotNull()).select(
            "src_file", "line_no", "line", "reason"), f"{out}/quarantine", batch_id)
        batch.unpersist()

    q = _start(named, "order_ingest", checkpoint, sink, available_now=available_now)
    if available_now:
        q.awaitTermination()
    return q


def lookup_join_stream(spark: SparkSession, landing: str, product_lines: DataFrame, out: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Order lines with product names appended, against a static catalogue.

    The catalogue is deduplicated once, stored in the shared checkpoint
    folder, and broadcast after its size is checked, so order lines are
    never shuffled and no micro-batch rebuilds it; each batch's output is
    written exactly once.
    """
    checkpoint_root(spark)
    built = orders.lookup_catalogue(product_lines).checkpoint(eager=True)
    catalogue, _ = broadcast_if_bounded(built)
    lines = line_stream(spark, landing, LINES_SCHEMA, files_per_batch)
    parsed = orders.parse_order_tsv(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        joined = orders.join_broadcast_lookup(batch.where(F.col("reason").isNull()), catalogue)
        write_batch(joined.select("src_file", "line_no", "out_line"), f"{out}/joined", batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()).select(
            "src_file", "line_no", "line", "reason"), f"{out}/quarantine", batch_id)
        batch.unpersist()

    q = _start(parsed, "lookup_join", checkpoint, sink, available_now=available_now)
    if available_now:
        q.awaitTermination()
    return q


def hourly_traffic_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          lateness: str = "3 hours", files_per_batch: int | None = None,
                          available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Hourly traffic by event time, each hour written once it closes.

    The watermark trails the latest event time seen by ``lateness``; an hour
    is emitted when the watermark passes its end, and lines for an hour
    already closed are dropped.  Hours still open when the input stops are
    emitted by later data, not by the stop.  Lines without an event time in
    the years 1 to 9999 have no hour, as in the batch report.
    """
    lines = line_stream(spark, landing, LOG_SCHEMA, files_per_batch)
    in_range = F.col("event_ms").between(traffic.FIRST_HOUR_MS, traffic.LAST_HOUR_MS)
    flows = (traffic.flow_records(lines).where(in_range)
             .withColumn("event_time", F.timestamp_millis("event_ms")))
    hourly = (flows.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("lines"), checked_sum("up_flow").alias("up_flow"),
                   checked_sum("down_flow").alias("down_flow")))
    rows = traffic.with_sum_flow(hourly.select(F.col("w.start").alias("hour_start"), "lines", "up_flow", "down_flow"))
    q = _start(rows, "hourly_traffic", checkpoint,
               lambda df, batch_id: write_batch(df, f"{out}/hours", batch_id),
               available_now=available_now, state_partitions=state_partitions)
    if available_now:
        q.awaitTermination()
    return q


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written batch by batch under ``path``, without the batch id."""
    return read_batches(spark, path, schema).drop("batch_id")
