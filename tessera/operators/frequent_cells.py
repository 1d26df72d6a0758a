"""Cells of a cube that hold at least a given share of all rows, for cubes too wide to compute in full.

A cell can only be frequent if each of its values is frequent by itself, and a
share ``s`` leaves at most ``1 / s`` frequent values per dimension. All other
values are blanked first, so rows that differ only in rare values fall together,
and a row is expanded only to the subsets of the dimensions where its values are
frequent instead of to all ``2^d``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _frequent_values(df: DataFrame, dims: Sequence[str], share: Fraction) -> tuple[int, int, dict[str, list]]:
    """The number of rows, the smallest number that makes a cell frequent, and each dimension's frequent values."""
    counts = df.groupingSets([[F.col(d)] for d in dims], *dims).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("_rows")
    )
    n = df.count()
    least = max(1, ceil(share * n))
    # At most 1 / share values per dimension.
    found: dict[str, list] = {d: [] for d in dims}
    for row in counts.where(F.col("_rows") >= least).collect():
        position = next(i for i in range(len(dims)) if not row["_gid"] >> (len(dims) - 1 - i) & 1)
        found[dims[position]].append(row[position])
    return n, least, found


def _is_one_of(column: str, values: list) -> Column:
    known = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(None in values))


def frequent_cells(df: DataFrame, dims: Sequence[str], measure: str, share: float | str) -> DataFrame:
    """Every cell over any subset of ``dims`` that holds at least ``share`` of the rows.

    Returns ``dims..., grouping_id, rows, share, total``: the rows of the cell,
    their part of all rows and the sum of ``measure``. Rolled-up dimensions are
    NULL, and a real NULL is a value of its own, told apart by ``grouping_id``,
    whose bit ``d-1-i`` is 1 when dimension ``i`` is rolled up. Repeated rows count
    each time; an empty table has no cells.
    """
    dims = list(dims)
    part = Fraction(str(share))
    if not 0 < part <= 1:
        raise ValueError("share must lie above 0 and not above 1")
    n, least, values = _frequent_values(df, dims, part)
    bits = {d: 1 << (len(dims) - 1 - i) for i, d in enumerate(dims)}
    usable = {d: _is_one_of(d, values[d]) for d in dims}
    rare = sum((F.when(usable[d], 0).otherwise(bits[d]) for d in dims), F.lit(0))
    blanked = df.select(*[F.when(usable[d], F.col(d)).alias(d) for d in dims], rare.alias("_gid"), F.col(measure).alias("_measure"))
    cells = blanked.groupBy(*dims, "_gid").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_measure").alias("_total"))
    for d in dims:
        # A frequent value is kept in one copy and rolled up in the other; a rare one is rolled up already.
        kept = F.col("_gid").bitwiseAND(bits[d]) == 0
        choices = F.when(kept, F.array(F.lit(0), F.lit(bits[d]))).otherwise(F.array(F.lit(0)))
        cells = cells.select("*", F.explode(choices).alias("_roll")).withColumn("_gid", F.col("_gid") + F.col("_roll")).drop("_roll")
    shown = [F.when(F.col("_gid").bitwiseAND(bits[d]) == 0, F.col(d)).alias(d) for d in dims]
    found = cells.groupBy(*shown, "_gid").agg(F.sum("_rows").alias("rows"), F.sum("_total").alias("total")).where(F.col("rows") >= least)
    return found.select(
        *dims, F.col("_gid").cast("bigint").alias("grouping_id"), "rows", (F.col("rows") / F.lit(n)).alias("share"), "total"
    )
