"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linetally.session import new_work_dir


def saved(df: DataFrame, name: str = "step") -> DataFrame:
    """The rows written to the shared folder and read back: later steps never compute them again,
    and a lost executor loses none of them."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
