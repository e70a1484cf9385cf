"""Splitting delimited lines and parsing their fields strictly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only, nothing else.
# \z anchors at the very end (a plain $ would accept a trailing line break).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal field: digits with an optional fraction, or a bare fraction, and
# an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c, sep: str) -> Column:
    """Split on a single-character delimiter the way line-oriented jobs do.

    Leading and inner empty fields are kept, trailing empty fields are
    dropped, an empty string is one empty field and a string made only of
    delimiters has no fields.  ``sep`` must not be a regex metacharacter.
    """
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when((F.length(c) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, sep, -1))
    )


def field(fields, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, null when absent."""
    return F.get(_col(fields), index)


def field_from_end(fields, k: int) -> Column:
    """Field ``n - k`` of an ``n``-field array (k >= 1), null when absent."""
    return F.try_element_at(_col(fields), F.lit(-k))


def strict_long(c) -> Column:
    """A 64-bit integer if the text is ``[+-]?[0-9]+`` and in range, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def strict_int(c) -> Column:
    """A 32-bit integer if the text is ``[+-]?[0-9]+`` and in range, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_float(c) -> Column:
    """A 32-bit float if the text is a plain decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("float"))


def utf8_length(c) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(_col(c)).cast("bigint")


def parse_delimited(df: DataFrame, line_col: str, sep: str, build) -> DataFrame:
    """Split each line once and add the columns ``build(fields)`` derives from it.

    ``build`` receives the field-array column and returns a dict of column
    name to expression.  The derived columns come out of a generator over a
    one-element array: a filter on them then stays above the parse, instead
    of being pushed below it with the split and the regex checks copied into
    the filter condition and evaluated again for every row.
    """
    staged = df.select("*", split_fields(line_col, sep).alias("_fields"))
    derived = build(F.col("_fields"))
    record = F.struct(*[expr.alias(name) for name, expr in derived.items()])
    return staged.select(*[F.col(c) for c in df.columns], F.inline(F.array(record)))


def checked_sum(c) -> Column:
    """Sum of a 64-bit column that fails on overflow whatever the ANSI setting."""
    c = _col(c)
    total = F.try_sum(c)
    return F.when(total.isNull() & (F.count(c) > 0),
                  F.raise_error(F.lit("64-bit sum overflow"))).otherwise(total).cast("bigint")


def checked_add(a, b) -> Column:
    """``a + b`` for 64-bit columns that fails on overflow whatever the ANSI setting."""
    a, b = _col(a), _col(b)
    total = F.try_add(a, b)
    return F.when(total.isNull() & a.isNotNull() & b.isNotNull(),
                  F.raise_error(F.lit("64-bit addition overflow"))).otherwise(total).cast("bigint")
