"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions compile into whole-stage code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 2**53: the largest power of two below which every integer is exact in a double.
_TWO_POW_53 = 9007199254740992.0

# A decimal number in plain notation, optionally signed, with optional
# surrounding spaces: "12", " -3.5 ", ".25", "7.".
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_uniform(seed: int | Column, *cols: str | Column) -> Column:
    """A repeatable uniform number in [0, 1) derived from ``seed`` and the values.

    The value depends only on the row's content, never on partitioning or row
    order, so a sample drawn with it is the same on any cluster layout.
    """
    first = seed if isinstance(seed, Column) else F.lit(int(seed))
    h = F.xxhash64(first, *[col_of(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def revenue(price: str | Column = "l_extendedprice", discount: str | Column = "l_discount") -> Column:
    """Exact ``price * (1 - discount)`` in decimals."""
    return col_of(price) * (F.lit(1) - col_of(discount))


def text_number(c: str | Column) -> Column:
    """Read a text measure as a number; anything that is not a plain decimal gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), F.trim(c).try_cast("double"))


def numeric_measure(df: DataFrame, measure: str) -> Column:
    """The measure as a number: text columns are read leniently, numbers pass through."""
    dtype = df.schema[measure].dataType
    if isinstance(dtype, T.StringType):
        return text_number(measure)
    return F.col(measure)


def stored_width(df: DataFrame) -> Column:
    """Logical width of a row in bytes: UTF-8 length of strings, 8 for any other value, 0 for NULL."""
    terms = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            terms.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            terms.append(F.when(c.isNotNull(), F.lit(8)).otherwise(F.lit(0)))
    total = F.lit(0)
    for t in terms:
        total = total + t
    return total.cast("bigint")
