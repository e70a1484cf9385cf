"""Extension points that run user-written logic on Spark.

* :func:`flat_map_rows` - zero or more output rows per input row, with a
  per-task setup and cleanup (Arrow batches through ``mapInPandas``).
* :func:`register_table_function` - the same for SQL, as a table function.
* :func:`reduce_groups` - one call per group over all of its rows, streamed
  to the function in batches so a huge group never has to fit in memory;
  an optional combiner shrinks every group inside each task before the
  shuffle.  Functions over many small groups can work on plain rows.
* :func:`combine_groups` - an aggregate with a partial and a final step.
* :func:`route_by_expression` - a user rule picks each row's partition.
* :func:`sort_by_expression` - a user ordering given as sort keys.
* :func:`struct_key_value` - composite key and value records.
* :func:`reduce_sorted_groups` / :func:`sorted_group_rows` - group on a
  coarse key with each group's rows in the order of a finer key.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows that a function working on plain rows hands back at a time.
BATCH_ROWS = 10_000


def flat_map_rows(df: DataFrame, fn: Callable[[dict, Any], Iterable[tuple]], schema: str | StructType,
                  setup: Callable[[], Any] | None = None,
                  cleanup: Callable[[Any], None] | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Apply ``fn(row, state)`` to every row; it yields output tuples.

    ``setup()`` runs once per task before the first row and its result is
    passed to every call as ``state``; ``cleanup(state)`` runs after the last
    row, also when the task fails.  Rows arrive in Arrow batches.
    """
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [f.name for f in out_schema.fields]
    cols = columns or df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        try:
            for batch in batches:
                out = []
                for row in batch[cols].to_dict("records"):
                    out.extend(fn(row, state))
                yield pd.DataFrame.from_records(out, columns=names)
        finally:
            if cleanup:
                cleanup(state)

    return df.select(*cols).mapInPandas(run, out_schema)


def register_table_function(spark: SparkSession, name: str, fn: Callable[..., Iterable[tuple]], schema: str | StructType,
                            setup: Callable[[], Any] | None = None,
                            cleanup: Callable[[Any], None] | None = None) -> None:
    """Make ``fn(*arguments, state)`` callable in SQL as the table function ``name``; it yields output tuples.

    In a lateral join it runs for every row of the joined table. With a table argument it gets whole rows,
    and ``PARTITION BY`` and ``ORDER BY`` deal and sort them. As in :func:`flat_map_rows`, ``setup()`` runs
    before a task's first row, or before each partition that the SQL names, its result is the last argument
    of every call, and ``cleanup(state)`` runs after the last row, also when the task fails.
    """
    class TableFunction:
        def __init__(self):
            self.state, self.open = setup() if setup else None, True

        def eval(self, *arguments):
            yield from fn(*arguments, self.state)

        def terminate(self):
            self.cleanup()

        def cleanup(self):
            # Spark ends every partition with terminate(), and the last one, or one that fails, with this.
            if self.open and cleanup:
                cleanup(self.state)
            self.open = False

    spark.udtf.register(name, F.udtf(TableFunction, returnType=schema))


def combine_in_tasks(df: DataFrame, combiner: Callable[[pd.DataFrame], pd.DataFrame],
                      max_rows: int) -> DataFrame:
    """Run ``combiner`` over each task's rows before any shuffle.

    ``combiner`` takes a frame holding many keys and returns a frame of the
    same schema with every key folded (as a reducer reused as a combiner
    does).  Batches are folded into a buffer that is flushed whenever it holds
    more than ``max_rows`` rows, so memory stays bounded.  They wait until they
    hold as many rows as the buffer, so that no row is folded again and again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, folded, waiting = [], 0, 0
        for batch in batches:
            held.append(batch)
            waiting += len(batch)
            if waiting < folded:
                continue
            buffer = combiner(pd.concat(held, ignore_index=True) if len(held) > 1 else batch)
            held, folded, waiting = [buffer], len(buffer), 0
            if folded > max_rows:
                yield buffer
                held, folded = [], 0
        if folded or waiting:
            yield combiner(pd.concat(held, ignore_index=True)) if waiting else held[0]

    return df.mapInPandas(run, df.schema)


def _spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition on ``keys`` into a fixed number of partitions.

    Python work is priced by rows, not bytes: after a combiner the shuffle is
    small, and adaptive execution would merge it into one or two partitions
    and run every group's Python call in a single task.  An explicit count is
    kept as it is, and the grouping after it needs no further shuffle.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)


def _pieces(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Cut batches sorted by ``keys`` where the key changes; nulls are None in the key."""
    for batch in batches:
        names = batch[keys]
        before = names.shift()
        changed = ~(names.eq(before) | (names.isna() & before.isna())).all(axis=1).to_numpy()
        starts = [0, *(i for i in changed.nonzero()[0].tolist() if i)] if len(batch) else []
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            key = tuple(None if pd.isna(v) else v for v in names.iloc[start])
            yield key, batch.iloc[start:end]


def reduce_groups(df: DataFrame, keys: list[str],
                  fn: Callable[..., Iterable[pd.DataFrame]],
                  schema: str | StructType,
                  combiner: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                  combine_max_rows: int = 200_000,
                  setup: Callable[[], Any] | None = None,
                  cleanup: Callable[[Any], None] | None = None,
                  order: tuple[str, ...] = (), plain_rows: bool = False) -> DataFrame:
    """Call ``fn(key, batches)`` once per group; it yields output frames.

    ``batches`` is an iterator over the group's rows in pandas batches, in the
    order of the ``order`` columns, so a group far larger than memory streams
    through.  With ``combiner`` (see :func:`combine_in_tasks`) every task
    first folds its own rows per key, so a key that holds a large share of all
    rows sends only a few partial rows through the shuffle.

    ``setup()`` runs once per task before its first group, and ``fn`` then gets
    its result as a third argument; ``cleanup(state)`` runs after the last
    group, also when the task fails.

    With ``plain_rows``, ``fn`` gets an iterator over the group's rows as tuples
    and yields tuples.  Where groups are many and small, a frame for each would
    cost far more than the work on its rows.
    """
    source = combine_in_tasks(df, combiner, combine_max_rows) if combiner else df

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        extra = (state,) if setup else ()
        try:
            for key, group in itertools.groupby(_pieces(batches, keys), key=lambda piece: piece[0]):
                yield from fn(key, (rows for _, rows in group), *extra)
        finally:
            if cleanup:
                cleanup(state)

    grouped = _spread(source, keys).sortWithinPartitions(*keys, *order)
    if not plain_rows:
        return grouped.mapInPandas(run, schema)
    places = [df.columns.index(k) for k in keys]
    kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def key_of(row: tuple) -> tuple:
        return tuple([None if row[i] != row[i] else row[i] for i in places])

    def run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = to_arrow_schema(kind)
        state = setup() if setup else None
        extra = (state,) if setup else ()
        try:
            rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
            found = (row for key, group in itertools.groupby(rows, key_of) for row in fn(key, group, *extra))
            while part := list(itertools.islice(found, BATCH_ROWS)):
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), fields)], schema=fields)
        finally:
            if cleanup:
                cleanup(state)

    return grouped.mapInArrow(run_rows, kind)


def checked_group_sums(rows: pd.DataFrame, by, columns: list[str]) -> pd.DataFrame:
    """Sums of 64-bit columns per group of ``by``; one beyond 64 bits is an error, not a wrapped value.

    A wrapped sum is off by at least 2**64, which the same sum in floating point shows.
    """
    sums = rows[columns].groupby(by, sort=False, dropna=False).sum()
    rough = rows[columns].astype("float64").groupby(by, sort=False, dropna=False).sum()
    if ((sums - rough).abs() > 2.0**62).to_numpy().any():
        raise OverflowError(f"a sum of {', '.join(columns)} is outside 64 bits")
    return sums


def combine_groups(df: DataFrame, keys: list[str],
                   combine: Callable[[pd.DataFrame], pd.DataFrame],
                   finish: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: str | StructType, combine_max_rows: int = 200_000) -> DataFrame:
    """A user aggregate with a partial step ``combine`` and a final ``finish``.

    ``combine`` folds a frame of many keys into one row per key (same
    schema); it must be associative and commutative.  It runs inside each
    task before the shuffle, then again after the rows are hash-partitioned
    on ``keys`` and sorted by them, so each batch's keys are complete except
    the last, which is carried into the next batch; memory holds one batch.
    ``finish`` turns combined rows into output rows.  Both steps see whole
    batches, so Python runs once per batch, not once per key.
    """
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    partial = combine_in_tasks(df, combine, combine_max_rows)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by key: every key but the batch's last is complete.
        carry = None
        for batch in batches:
            rows = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            if rows.empty:
                continue
            key_rows = rows[keys]
            last = key_rows.iloc[-1]
            is_last = (key_rows.eq(last) | (key_rows.isna() & last.isna())).all(axis=1)
            done = rows[~is_last]
            if len(done):
                yield finish(combine(done))
            carry = combine(rows[is_last])
        if carry is not None and len(carry):
            yield finish(carry)

    return _spread(partial, keys).sortWithinPartitions(*keys).mapInPandas(final, out_schema)


def route_by_expression(df: DataFrame, rule: Column, n: int, name: str = "partition_id") -> DataFrame:
    """Add ``name`` = the rule's result and place each row in that partition.

    The rule must give an integer in ``[0, n)``; the output has exactly ``n``
    partitions and partition ``k`` holds exactly the rows whose rule gives k.
    """
    return df.withColumn(name, rule.cast("int")).repartitionById(n, F.col(name))


def sort_by_expression(df: DataFrame, order: list[Column]) -> DataFrame:
    """Order rows by user sort keys (a parallel range sort)."""
    return df.orderBy(*order)


def struct_key_value(df: DataFrame, key_cols: list[str], value_cols: list[str],
                     key_name: str = "key", value_name: str = "value") -> DataFrame:
    """Pack columns into a composite ``key`` record and a composite ``value`` record."""
    return df.select(F.struct(*key_cols).alias(key_name), F.struct(*value_cols).alias(value_name))


def reduce_sorted_groups(df: DataFrame, group_keys: list[str], sort_keys: list[str],
                         value_cols: list[str], values_name: str = "values",
                         first_name: str = "first_key") -> DataFrame:
    """One row per group: its smallest sort key and its rows in sort-key order.

    The whole group becomes one array, so each group must fit in a task;
    :func:`sorted_group_rows` gives the same order without that limit.
    """
    record = F.struct(*[F.col(c) for c in sort_keys + value_cols])
    out = df.groupBy(*group_keys).agg(
        F.min(F.col(sort_keys[0])).alias(first_name),
        F.sort_array(F.collect_list(record)).alias(values_name))
    return out


def sorted_group_rows(df: DataFrame, group_keys: list[str], sort_keys: list[str]) -> DataFrame:
    """Rows laid out group by group, each group in sort-key order.

    A range partitioning on group and sort keys together splits a large group
    over several tasks; reading the partitions in order replays every group
    in order.
    """
    keys = group_keys + sort_keys
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
