"""Runnable jobs and queries.

Each module holds path-to-path jobs (``run_*``: read inputs, write outputs
and quarantine tables) and query functions taking ``(spark, folder)`` that
read the line tables stored in ``folder`` and return the result DataFrame.
"""
