"""Column expressions shared by the operators: field splitting, strict number
parsing, the classic text hash and the province rule.  All of them are
built-in Spark expressions, so they stay inside whole-stage code generation."""

from linetally.functions.fields import (
    DECIMAL_PATTERN,
    checked_add,
    checked_sum,
    INTEGER_PATTERN,
    field,
    field_from_end,
    parse_delimited,
    split_fields,
    strict_float,
    strict_int,
    strict_long,
    utf8_length,
)
from linetally.functions.hashing import hash_shard, keyed_code, text_hash
from linetally.functions.province import PROVINCE_PREFIXES, province_id

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "checked_add", "checked_sum", "PROVINCE_PREFIXES", "field", "field_from_end",
    "hash_shard", "keyed_code", "parse_delimited", "province_id", "split_fields", "strict_float", "strict_int", "strict_long",
    "text_hash", "utf8_length",
]
