"""Structured Streaming versions of the jobs.

Line files land in a folder as they arrive (Parquet line tables: one row per
line with ``src_file``, ``line_no``, ``line`` and, for traffic logs,
``arrived``).  Each job reads that folder as a file stream, keeps its state
in a checkpoint under the folder it is given, and writes every micro-batch
to an output keyed by the batch id, so a batch replayed after a failure
replaces its own earlier output instead of adding to it.
"""
