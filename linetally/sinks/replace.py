"""Replacing a whole output folder only once its successor is complete."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> str | None:
    """Let ``write`` fill a new folder beside ``path``, then put that in its place.

    If ``write`` fails or the job dies in it, ``path`` stays as it was. The switch is two renames, done by
    the file system without touching data; if the second fails, the first is undone. The replaced output is
    kept under the name that is returned (None where there was none): nothing is deleted here.
    Stores whose renames copy files take longer for the switch.
    """
    jvm, run = spark.sparkContext._jvm, uuid.uuid4().hex[:12]
    target, new, old = (jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + end) for end in ("", f".new-{run}", f".replaced-{run}"))
    write(new.toString())
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = files.exists(target)
    if held and not files.rename(target, old):
        raise OSError(f"{path!r} could not be set aside; its successor is {new.toString()!r}")
    if not files.rename(new, target):
        if held:
            files.rename(old, target)
        raise OSError(f"{new.toString()!r} could not be put in the place of {path!r}")
    return old.toString() if held else None
