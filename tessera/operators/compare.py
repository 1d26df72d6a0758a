"""Compare two result tables cell by cell, matching rows by key, with a tolerance per column.

Rows are matched with a NULL-safe full outer join on the key columns, so a
missing or extra row shows up as a difference instead of shifting every
later row. Each compared column becomes one output row per key (an unpivot),
which keeps the comparison a plain distributed join whatever the table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A tolerance is ("exact", 0), ("abs", x) or ("rel", x): equal values, an
# absolute difference up to x, or a difference up to x times the larger magnitude.
Tolerance = tuple[str, float]


def _within(left: Column, right: Column, tol: Tolerance) -> Column:
    kind, x = tol
    both_null = left.isNull() & right.isNull()
    one_null = left.isNull() != right.isNull()
    if kind == "exact":
        ok = left.eqNullSafe(right)
    elif kind == "abs":
        ok = F.abs(left - right) <= F.lit(float(x))
    elif kind == "rel":
        ok = F.abs(left - right) <= F.lit(float(x)) * F.greatest(F.abs(left), F.abs(right))
    else:
        raise ValueError(f"unknown tolerance kind {kind!r}")
    return F.when(both_null, F.lit(True)).when(one_null, F.lit(False)).otherwise(ok)


def compare_results(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, Tolerance] | None = None,
    columns: Sequence[str] | None = None,
    only_differences: bool = True,
) -> DataFrame:
    """Cells of ``left`` and ``right`` that differ beyond their column's tolerance.

    Returns ``keys..., column, left_value, right_value, within, presence``
    where values are shown as text, ``within`` tells whether the cell passes,
    and ``presence`` is ``both``, ``left_only`` or ``right_only``. Columns
    without a tolerance compare exactly. With ``only_differences=False`` every
    compared cell is listed.
    """
    keys = list(keys)
    tolerances = dict(tolerances or {})
    columns = list(columns) if columns is not None else [c for c in left.columns if c not in keys]
    missing = [c for c in [*keys, *columns] if c not in left.columns or c not in right.columns]
    if missing:
        raise ValueError(f"columns missing on one side: {missing}")
    lt = left.select(*[F.col(c).alias(f"_l_{c}") for c in [*keys, *columns]], F.lit(True).alias("_in_l"))
    rt = right.select(*[F.col(c).alias(f"_r_{c}") for c in [*keys, *columns]], F.lit(True).alias("_in_r"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & lt[f"_l_{k}"].eqNullSafe(rt[f"_r_{k}"])
    joined = lt.join(rt, cond, "full_outer")
    presence = (
        F.when(F.col("_in_l").isNotNull() & F.col("_in_r").isNotNull(), F.lit("both"))
        .when(F.col("_in_l").isNotNull(), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"_l_{c}").cast("string").alias("left_value"),
                F.col(f"_r_{c}").cast("string").alias("right_value"),
                (_within(F.col(f"_l_{c}"), F.col(f"_r_{c}"), tolerances.get(c, ("exact", 0.0))) & (presence == "both")).alias(
                    "within"
                ),
            )
            for c in columns
        ]
    )
    out = joined.select(
        *[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys],
        presence.alias("presence"),
        F.explode(cells).alias("_cell"),
    ).select(*keys, "_cell.column", "_cell.left_value", "_cell.right_value", "_cell.within", "presence")
    return out.where(~F.col("within")) if only_differences else out
