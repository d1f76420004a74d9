"""Row keys: the text ``0b`` followed by the unpadded binary digits.

``5`` becomes ``0b101``, ``0`` becomes ``0b0`` and ``-5`` becomes ``-0b101``.
Keys are compared as text, so a key range is not a numeric range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_key(value: Column) -> Column:
    """Row key of an integer column; NULL stays NULL."""
    v = value.cast("long")
    # Spark's bin() of a negative number is two's complement; use the
    # magnitude instead.  The smallest long has no positive twin, but its own
    # two's complement digits are exactly the digits of 2^63.
    magnitude = F.coalesce(F.try_subtract(F.lit(0).cast("long"), v), v)
    return F.when(v >= 0, F.concat(F.lit("0b"), F.bin(v))).otherwise(
        F.concat(F.lit("-0b"), F.bin(magnitude))
    )


def key_value(row_key: Column) -> Column:
    """Inverse of :func:`binary_key`: the integer a row key stands for."""
    negative = F.startswith(row_key, F.lit("-"))
    digits = F.regexp_extract(row_key, r"^-?0b([01]+)$", 1)
    magnitude = F.when(digits != "", F.conv(digits, 2, 10))
    # 2^63 fits no long, but its negative does.
    return F.when(negative, F.concat(F.lit("-"), magnitude).try_cast("long")).otherwise(magnitude.try_cast("long"))
