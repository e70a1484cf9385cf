"""Idempotent micro-batch outputs for ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.paths import read_if_written


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``path/batch_id=N``, replacing a partial earlier try."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batches written by :func:`write_batch`, with their ``batch_id``."""
    full = f"{schema}, batch_id bigint"
    written = read_if_written(spark, path, full)
    return spark.createDataFrame([], full) if written is None else written


class ChangelogTable:
    """A keyed table fed by update-mode micro-batches.

    Every batch holds the new values of the keys it changed.  The current
    table is each key's row from its latest batch.  :meth:`snapshot` stores
    the current table as of a batch in a new folder and then records it in
    a snapshot log; reads start from the latest recorded snapshot and add
    only the batches after it, so they do not grow with the stream's age.
    Nothing is overwritten or removed; old batches can be expired by the
    operator once a snapshot covers them.
    """

    def __init__(self, path: str, keys: list[str], schema: str):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def write(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{self.path}/log", batch_id)

    def _latest_snapshot(self, spark: SparkSession) -> int | None:
        log = read_if_written(spark, f"{self.path}/snapshot_log", "upto bigint")
        if log is None:
            return None
        return log.agg(F.max("upto")).first()[0]

    def _rows_with_batch(self, spark: SparkSession) -> DataFrame:
        log = read_batches(spark, f"{self.path}/log", self.schema)
        upto = self._latest_snapshot(spark)
        if upto is None:
            return log
        base = (spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/upto={upto}")
                .withColumn("batch_id", F.lit(upto).cast("bigint")))
        return base.unionByName(log.where(F.col("batch_id") > upto))

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Each key's latest row, over all batches or those up to ``upto``."""
        rows = self._rows_with_batch(spark)
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def snapshot(self, spark: SparkSession) -> int | None:
        """Store the current table as of the latest batch; returns that batch id."""
        rows = self._rows_with_batch(spark)
        upto = rows.agg(F.max("batch_id")).first()[0]
        if upto is None or upto == self._latest_snapshot(spark):
            return upto
        current = self.current(spark, upto)
        current.write.mode("errorifexists").parquet(f"{self.path}/snapshots/upto={upto}")
        spark.createDataFrame([(upto,)], "upto bigint").write.mode("append").parquet(
            f"{self.path}/snapshot_log")
        return upto
