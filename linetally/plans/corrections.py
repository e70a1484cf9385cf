"""Traffic totals that stay right when a log file is delivered again with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import checked_sum
from linetally.operators import traffic
from linetally.sinks.sums import SummedTable
from linetally.sources.paths import read_if_written

SUMS = ["lines", "up_flow", "down_flow"]
SHARE_SCHEMA = "src_file string, phone string, lines bigint, up_flow bigint, down_flow bigint"


class FileTotals:
    """Per-phone totals over the latest delivery of every log file, below the folder ``path``.

    Each delivery keeps what every file adds to every phone, its share. When a file comes again, the totals
    get the difference between its new share and its old one; shares of other files are not touched.
    """

    def __init__(self, spark: SparkSession, path: str, ranges: int = 16):
        self.spark, self.path = spark, path.rstrip("/")
        self.totals = SummedTable(spark, f"{self.path}/totals", "phone", SUMS, "phone string, lines bigint, up_flow bigint, down_flow bigint", ranges)

    def _shares(self, files: DataFrame) -> DataFrame:
        """What the latest deliveries of the ``files`` had added."""
        delivered = read_if_written(self.spark, f"{self.path}/files", "src_file string, delivery string")
        made = self.totals.added()
        if delivered is None or not made:
            return self.spark.createDataFrame([], SHARE_SCHEMA)
        order = self.spark.createDataFrame(list(enumerate(made)), "place int, delivery string")
        latest = (delivered.join(files, "src_file", "left_semi").join(F.broadcast(order), "delivery")
                  .groupBy("src_file").agg(F.max_by("delivery", "place").alias("delivery")))
        shares = self.spark.read.schema(f"{SHARE_SCHEMA}, delivery string").parquet(f"{self.path}/shares")
        return shares.join(latest, ["src_file", "delivery"]).drop("delivery")

    def deliver(self, lines: DataFrame, files: DataFrame, name: str) -> bool:
        """Take the log ``lines`` as the new content of the ``files`` (one column, ``src_file``).

        A file without lines takes back all it had added. Delivering the same content again changes nothing,
        and a ``name`` that was delivered before is passed over, so a run that died can be repeated. Invalid
        lines are set aside with their reason.
        """
        if name in self.totals.added():
            return False
        named = files.select("src_file").distinct()
        flows = traffic.flow_records(lines, keep=("src_file",))
        shares = flows.groupBy("src_file", "phone").agg(
            F.count(F.lit(1)).alias("lines"), checked_sum("up_flow").alias("up_flow"), checked_sum("down_flow").alias("down_flow"))
        old = self._shares(named)
        # Until the totals know the name, nothing reads what is written here; a repeated run writes it anew.
        shares.write.mode("overwrite").parquet(f"{self.path}/shares/delivery={name}")
        named.write.mode("overwrite").parquet(f"{self.path}/files/delivery={name}")
        traffic.flow_quarantine(lines).write.mode("overwrite").parquet(f"{self.path}/quarantine/delivery={name}")
        new = self.spark.read.schema(SHARE_SCHEMA).parquet(f"{self.path}/shares/delivery={name}")
        taken_back = old.select("phone", *[(-F.col(c)).alias(c) for c in SUMS])
        return self.totals.add(new.select("phone", *SUMS).unionByName(taken_back), name)

    def current(self) -> DataFrame:
        """``phone, up_flow, down_flow, sum_flow`` over the latest deliveries."""
        return traffic.with_sum_flow(self.totals.current().select("phone", "up_flow", "down_flow"))
