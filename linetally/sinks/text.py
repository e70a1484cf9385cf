"""Text outputs in the formats downstream line-oriented tools read."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sinks.replace import replace_output
from linetally.sources.paths import read_if_written


def _norm(path: str) -> str:
    if "://" in path:
        scheme, rest = path.split("://", 1)
        if scheme == "file":
            return os.path.normpath(os.path.abspath(rest))
        return f"{scheme}://{os.path.normpath(rest)}"
    return os.path.normpath(os.path.abspath(path))


def check_output_path(out_path: str, input_paths: Iterable[str] = ()) -> None:
    """Refuse an output path that equals or lies inside an input path.

    Overwriting such a path would take the input away before it is read.
    """
    out = _norm(out_path)
    for raw in input_paths:
        src = _norm(raw)
        if out == src or out.startswith(src.rstrip("/") + "/") or src.startswith(out.rstrip("/") + "/"):
            raise ValueError(f"output {out_path!r} overlaps input {raw!r}")


def _text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("null"))


def tsv_line(*cols) -> Column:
    """Join columns with TAB; a null prints as the text ``null``."""
    return F.concat_ws("\t", *[_text(c) for c in cols])


def write_output(df: DataFrame, path: str, mode: str = "errorifexists", file_format: str = "text",
                 folders: tuple[str, ...] = (), compression: str | None = None) -> None:
    """Write ``df`` with one folder per value of the ``folders`` columns.

    ``overwrite`` keeps an existing output until the new one is complete.
    """
    def write(to: str, how: str = "errorifexists") -> None:
        writer = df.write.option("compression", compression) if compression else df.write
        writer.mode(how).partitionBy(*folders).format(file_format).save(to)

    if mode == "overwrite":
        replace_output(df.sparkSession, path, write)
    else:
        write(path, mode)


def write_lines(df: DataFrame, col, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """Write one text line per row from a single string column.

    The default mode fails when ``path`` exists; ``overwrite`` replaces it.
    Text readers unpack files of the ``compression`` gzip by their name.
    """
    c = F.col(col) if isinstance(col, str) else col
    write_output(df.select(c.alias("value")), path, mode, compression=compression)


def write_tsv(df: DataFrame, cols: list, path: str, mode: str = "errorifexists") -> None:
    """Write ``key TAB value ...`` lines with no header and no quoting."""
    write_lines(df, tsv_line(*cols), path, mode)


def format_labeled(labels: list[tuple[str, str]]) -> Column:
    """``label=value, label=value, ...`` text; nulls print as ``null``."""
    template = ", ".join(f"{label}=%s" for label, _ in labels)
    return F.format_string(template, *[_text(c) for _, c in labels])


def write_by_bucket(df: DataFrame, bucket_col: str, sort_cols: list[str], line: Column,
                    path: str, mode: str = "errorifexists", files_per_bucket: int | None = None,
                    buckets: Iterable[int] = ()) -> None:
    """One output folder per bucket value, rows ascending by ``sort_cols`` inside.

    Rows are range-partitioned on the bucket and the sort keys, so a large
    bucket is written by several tasks; its part files follow each other in
    key order.  Those of ``buckets`` that get no rows get an empty output.
    """
    parts = files_per_bucket or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    keyed = (df.repartitionByRange(int(parts), bucket_col, *sort_cols)
             .sortWithinPartitions(bucket_col, *sort_cols)
             .select(line.alias("value"), bucket_col))
    write_output(keyed, path, mode, folders=(bucket_col,))
    _fill_empty(df.sparkSession, path, bucket_col, buckets)


def _fill_empty(spark: SparkSession, path: str, column: str, values: Iterable[int]) -> None:
    for value in values:
        folder = f"{path}/{column}={value}"
        if read_if_written(spark, folder, file_format="text") is None:
            spark.createDataFrame([], "value string").write.text(folder)


def write_sharded(df: DataFrame, shard_col: str, line: Column, path: str,
                  mode: str = "errorifexists", shards: Iterable[int] = ()) -> None:
    """One output folder per shard value, holding exactly that shard's rows.

    No shuffle: every task writes its own rows into the shard folders.  Those
    of ``shards`` that get no rows get an empty output.
    """
    write_output(df.select(line.alias("value"), shard_col), path, mode, folders=(shard_col,))
    _fill_empty(df.sparkSession, path, shard_col, shards)
