"""A user-written fold over sorted groups that may span many tasks.

Rows are sorted by group and order over all tasks. A task folds every group that starts in its range. It
cannot know whether its first group began in an earlier range, so it sets those rows aside; once the range
before has ended, its last group is handed on, and the waiting rows are folded with it. A group over many
ranges thus goes from task to task, and no task ever holds or reads more than its range.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linetally.session import new_work_dir

BATCH_ROWS = 10_000


class GroupFold(Protocol):
    """What is known of one group so far. It is pickled when its group goes on in another task."""

    def add(self, *values: Any) -> Iterable[tuple]:
        """Take the group's next row (its columns after the keys); give the rows that it completes."""

    def end(self) -> Iterable[tuple]:
        """Rows to give after the group's last row."""


class _Output:
    """Record batches of a range: finished rows, rows that wait for an earlier range, and what is handed on."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows = schema, []

    def flush(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        if len(self.rows) >= least:
            kind = self.schema.field("result").type
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self.rows), kind)]
            yield self._batch("result", pa.StructArray.from_arrays(columns, fields=list(kind)))
            self.rows = []

    def waiting(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        return self._batch("waiting", pa.StructArray.from_arrays(rows.columns, fields=list(self.schema.field("waiting").type)))

    def handed(self, key: tuple, state: GroupFold | None) -> pa.RecordBatch:
        value = {"key": pickle.dumps(key), "state": state and cloudpickle.dumps(state)}
        return self._batch("handed", pa.array([value], self.schema.field("handed").type))

    def _batch(self, name: str, values: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([values if f.name == name else pa.nulls(len(values), f.type) for f in self.schema], schema=self.schema)


def _stretches(rows: pa.RecordBatch, n_keys: int) -> Iterator[tuple[tuple, int, list[tuple]]]:
    """(key, first row, rows without their key) of each stretch of equal keys."""
    at = 0
    for key, group in itertools.groupby(zip(*(c.to_pylist() for c in rows.columns), strict=True), key=lambda row: row[:n_keys]):
        values = [row[n_keys:] for row in group]
        yield key, at, values
        at += len(values)


def fold_sorted_groups(df: DataFrame, keys: list[str], order: list[str], fold: Callable[[tuple], GroupFold],
                       schema: str | StructType, ranges: int | None = None) -> DataFrame:
    """Run a user's fold over each group's rows in the order of the ``order`` columns.

    ``fold(key)`` makes a group's :class:`GroupFold`, which gets the other columns of each row, ``order``
    first, then the rest as in ``df``. Null keys form groups like others.

    The sorted rows are dealt to ``ranges`` tasks, else to as many as Spark's shuffles have. All groups are
    folded side by side, but the ranges of one group only after each other, since its fold may depend on
    all that came before. Every step is written to the shared folder: a lost executor costs one range.
    The driver holds one open group for each range.
    """
    spark = df.sparkSession
    work = new_work_dir(spark, "fold")
    rows = df.select(*keys, *order, *[c for c in df.columns if c not in {*keys, *order}])
    result = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    form = StructType().add("result", result).add("waiting", rows.schema).add("handed", StructType.fromDDL("key binary, state binary"))
    arrow, n_keys = to_arrow_schema(form), len(keys)

    def fold_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, first, key, state = _Output(arrow), None, None, None
        for batch in batches:
            for now, at, values in _stretches(batch, n_keys):
                if first is None or now == first:
                    first = key = now
                    yield out.waiting(batch.slice(at, len(values)))
                    continue
                if now != key:
                    if state is not None:
                        out.rows += state.end()
                    key, state = now, fold(now)
                for row in values:
                    out.rows += state.add(*row)
                yield from out.flush(BATCH_ROWS)
        yield from out.flush()
        if first is not None:
            yield out.handed(key, state)

    def fold_waiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One range: first the group that the range before hands on, then the rows that wait for it.
        out, key, state, goes_on = _Output(arrow), None, None, False
        for batch in batches:
            given = batch.column(0)[0].as_py() if batch.num_rows else None
            if given:
                key, state, goes_on = given["key"] and pickle.loads(given["key"]), given["state"] and pickle.loads(given["state"]), given["goes_on"]
                batch = batch.slice(1)
            for now, _, values in _stretches(pa.RecordBatch.from_struct_array(batch.column(1)), n_keys) if batch.num_rows else ():
                if state is None or now != key:
                    if state is not None:
                        out.rows += state.end()
                    key, state = now, fold(now)
                for row in values:
                    out.rows += state.add(*row)
                yield from out.flush(BATCH_ROWS)
        if state is not None and not goes_on:
            out.rows += state.end()
        yield from out.flush()
        if goes_on:
            yield out.handed(key, state)

    count = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(count, *keys, *order).sortWithinPartitions(*keys, *order)
    ranged.mapInArrow(fold_range, form).withColumn("part", F.spark_partition_id()).write.partitionBy("part").parquet(f"{work}/step=0")
    stored = StructType([*form, *StructType.fromDDL("part int")])
    first_step = spark.read.schema(stored).parquet(f"{work}/step=0")
    last = {r.part: r.handed for r in first_step.where("handed IS NOT NULL").select("part", "handed").collect()}
    # The end closes the last range's group; no rows wait there.
    end = max(last, default=-1) + 1
    before = {part: earlier for earlier, part in itertools.pairwise([None, *sorted(last), end])} if last else {}
    steps = 0
    while before:
        ready = sorted(part for part, earlier in before.items() if earlier is None or last[earlier].state is not None)
        given = [(i, part, None if before[part] is None else last[before[part]].key, None if before[part] is None else last[before[part]].state,
                  part != end and last[part].state is None) for i, part in enumerate(ready)]
        handed = spark.createDataFrame(given, "number int, part int, key binary, state binary, goes_on boolean")
        waiting = first_step.where(F.col("part").isin(ready) & F.col("waiting").isNotNull()).join(F.broadcast(handed.select("number", "part")), "part")
        met = handed.select("number", F.struct("key", "state", "goes_on").alias("given"), F.lit(None).cast(rows.schema).alias("waiting")).unionByName(
            waiting.select("number", F.lit(None).cast("struct<key: binary, state: binary, goes_on: boolean>").alias("given"), "waiting"))
        steps += 1
        (met.repartitionById(len(ready), "number").sortWithinPartitions(F.col("given").isNull(), *[F.col("waiting")[c] for c in order])
         .select("given", "waiting").mapInArrow(fold_waiting, form).withColumn("part", F.spark_partition_id())
         .write.partitionBy("part").parquet(f"{work}/step={steps}"))
        for r in spark.read.schema(stored).parquet(f"{work}/step={steps}").where("handed IS NOT NULL").select("part", "handed").collect():
            last[ready[r.part]] = r.handed
        before = {part: earlier for part, earlier in before.items() if part not in set(ready)}
    return spark.read.schema(StructType([*stored, *StructType.fromDDL("step int")])).parquet(work).where("result IS NOT NULL").select("result.*")
