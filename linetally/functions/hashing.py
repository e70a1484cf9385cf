"""The classic text hash used by hash partitioners of text keys.

h starts at 1 and, for each byte b of the UTF-8 encoding read as a signed
value, becomes 31 * h + b modulo 2^32.  A shard is (h AND 0x7fffffff) mod n.
Spark's own ``hash`` is a different function, so this one is built from
higher-order array expressions and runs inside the JVM.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _signed_bytes(c: Column) -> Column:
    hex_pairs = F.regexp_extract_all(F.hex(F.encode(c, "UTF-8")), F.lit("(..)"), 1)
    return F.transform(
        hex_pairs,
        lambda p: F.conv(p, 16, 10).cast("int") - F.when(F.conv(p, 16, 10).cast("int") > 127, 256).otherwise(0),
    )


def _unsigned_hash(c: Column) -> Column:
    return F.aggregate(
        _signed_bytes(c), F.lit(1).cast("bigint"),
        lambda acc, b: F.pmod(acc * 31 + b, F.lit(_TWO_32)),
    )


def text_hash(c) -> Column:
    """The signed 32-bit hash of a string column."""
    c = F.col(c) if isinstance(c, str) else c
    h = _unsigned_hash(c)
    return F.when(h >= _TWO_31, h - _TWO_32).otherwise(h).cast("int")


def hash_shard(c, n: int) -> Column:
    """Shard number in [0, n): the hash with its sign bit masked, modulo n."""
    c = F.col(c) if isinstance(c, str) else c
    return F.pmod(_unsigned_hash(c), F.lit(_TWO_31)).__mod__(n).cast("int")


def keyed_code(c, key: str) -> Column:
    """HMAC-SHA-256 of a string column's UTF-8 bytes, as 64 lower-case hexadecimal digits.

    Whoever lacks the key can neither read the value from its code nor find it by trying out values.
    """
    c = F.col(c) if isinstance(c, str) else c
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, c.cast("binary")), 256))), 256)
