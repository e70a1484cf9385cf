"""Whether a path holds anything yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_written(spark: SparkSession, path: str, schema: str | None = None,
                    file_format: str = "parquet") -> DataFrame | None:
    """The rows under ``path``, or None when the path does not exist.

    Any other error, such as a storage failure, goes through: taking it for an
    empty output would start a table again.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
