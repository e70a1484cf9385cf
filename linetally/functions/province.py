"""The province rule: a phone's first three characters pick its province."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone prefixes and the province each one belongs to; any other prefix is
# the default province.
PROVINCE_PREFIXES = {"136": 0, "137": 1, "138": 2, "139": 3}
DEFAULT_PROVINCE = 4
PROVINCE_COUNT = 5
MIN_PHONE_LENGTH = 3


def province_id(phone, prefixes: dict[str, int] | None = None,
                default: int = DEFAULT_PROVINCE) -> Column:
    """Province of a phone from its first three characters (int, not null).

    Callers must drop phones shorter than three characters first; see
    ``has_province_prefix``.
    """
    phone = F.col(phone) if isinstance(phone, str) else phone
    prefix = F.substring(phone, 1, 3)
    expr = None
    for key, value in (prefixes or PROVINCE_PREFIXES).items():
        expr = (F.when(prefix == key, F.lit(value)) if expr is None
                else expr.when(prefix == key, F.lit(value)))
    return expr.otherwise(F.lit(default)).cast("int")


def has_province_prefix(phone) -> Column:
    """True when the phone is long enough to carry a prefix."""
    phone = F.col(phone) if isinstance(phone, str) else phone
    return F.length(phone) >= MIN_PHONE_LENGTH
