"""Data cube: one aggregate of one measure for every subset of a list of dimensions.

A cell is identified by its dimension values plus ``grouping_id``, whose bit
``d-1-i`` is 1 when dimension ``i`` is rolled up. A rolled-up dimension is NULL
in the output; a real NULL value is a group of its own and is told apart by
``grouping_id``. Only cells that hold rows appear, so empty input gives no rows.

Two strategies give the same cells:

``two_phase``
    Aggregate to the finest cells first (one row per distinct combination of
    all dimensions, with map-side partial aggregation), then expand only those
    cells to the ``2^d`` groupings. Best when many rows share few finest cells.
``direct``
    Let Spark expand every input row to ``2^d`` groupings and aggregate once.
    Best when the dimensions are close to a key, where the first phase of
    ``two_phase`` would cost a shuffle and remove nothing.

Both are plain ``groupBy``/``cube`` plans: Catalyst prunes columns to the
dimensions and the measure, and every aggregate is split into partial and
final steps, so a hot cell (the grand total holds every row) is combined
inside each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.exprs import numeric_measure

FUNCTIONS = ("COUNT", "SUM", "AVG", "MIN", "MAX")
STRATEGIES = ("two_phase", "direct")

# Label pieces: separator between dimension values, the mark of a rolled-up
# dimension, and the text of a real NULL value.
LABEL_SEPARATOR = " , "
ROLLED_UP = "*"
NULL_TEXT = "null"


def _check(df: DataFrame, dims: Sequence[str], measure: str | None, agg: str, strategy: str) -> str:
    agg = agg.upper()
    if agg not in FUNCTIONS:
        raise ValueError(f"unknown aggregate function {agg!r}; expected one of {FUNCTIONS}")
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown cube strategy {strategy!r}; expected one of {STRATEGIES}")
    columns = set(df.columns)
    missing = [d for d in dims if d not in columns]
    if measure is not None and measure not in columns:
        missing.append(measure)
    if missing:
        raise ValueError(f"unknown columns {missing}; the input has {sorted(columns)}")
    if len(set(dims)) != len(dims):
        raise ValueError(f"dimensions repeat: {list(dims)}")
    return agg


def _grouping_id(dims: Sequence[str]) -> Column:
    return F.grouping_id().cast("bigint") if dims else F.lit(0).cast("bigint")


def _finish(value: Column, agg: str, keep_type: bool) -> Column:
    if keep_type or agg == "COUNT":
        return value
    return value.cast("double")


def cube(
    df: DataFrame,
    dims: Sequence[str],
    measure: str | None,
    agg: str = "SUM",
    strategy: str = "two_phase",
    keep_type: bool = False,
    fill: float | None = None,
) -> DataFrame:
    """Cube ``agg(measure)`` over ``dims``.

    Returns ``dims..., grouping_id bigint, value``. ``value`` is a double, or
    ``bigint`` for COUNT; ``keep_type=True`` keeps SUM, MIN and MAX in the
    measure's own type. COUNT counts rows whatever the measure; the other
    functions skip NULL measures and give NULL when a cell has none. A text
    measure is read as a number where it is a plain decimal and skipped
    otherwise. ``fill`` replaces a NULL or unreadable measure by a number
    instead of skipping it.
    """
    dims = list(dims)
    agg = _check(df, dims, measure, agg, strategy)
    m = numeric_measure(df, measure) if measure is not None else F.lit(None)
    if fill is not None:
        m = F.coalesce(m, F.lit(fill))

    if strategy == "direct":
        exprs = {
            "COUNT": F.count(F.lit(1)),
            "SUM": F.sum(m),
            "AVG": F.try_divide(F.sum(m).cast("double"), F.count(m)),
            "MIN": F.min(m),
            "MAX": F.max(m),
        }
        grouped = df.cube(*dims) if dims else df.groupBy()
        out = grouped.agg(
            _grouping_id(dims).alias("grouping_id"),
            _finish(exprs[agg], agg, keep_type).alias("value"),
            F.count(F.lit(1)).alias("_rows"),
        )
    else:
        partial_exprs = {
            "COUNT": [F.count(F.lit(1)).alias("_p0")],
            "SUM": [F.sum(m).alias("_p0")],
            "AVG": [F.sum(m).alias("_p0"), F.count(m).alias("_p1")],
            "MIN": [F.min(m).alias("_p0")],
            "MAX": [F.max(m).alias("_p0")],
        }[agg]
        finest = df.groupBy(*dims).agg(*partial_exprs, F.count(F.lit(1)).alias("_r"))
        merge = {
            "COUNT": F.sum("_p0"),
            "SUM": F.sum("_p0"),
            "AVG": F.try_divide(F.sum("_p0").cast("double"), F.sum("_p1")),
            "MIN": F.min("_p0"),
            "MAX": F.max("_p0"),
        }[agg]
        grouped = finest.cube(*dims) if dims else finest.groupBy()
        out = grouped.agg(
            _grouping_id(dims).alias("grouping_id"),
            _finish(merge, agg, keep_type).alias("value"),
            F.sum("_r").alias("_rows"),
        )
    if not dims:
        out = out.where(F.col("_rows") > 0)
    return out.select(*dims, "grouping_id", "value")


def label_column(dims: Sequence[str], grouping_id: str | Column = "grouping_id") -> Column:
    """Text label of a cell: values in dimension order joined by `` , ``, ``*`` when rolled up, ``null`` for NULL."""
    gid = F.col(grouping_id) if isinstance(grouping_id, str) else grouping_id
    d = len(dims)
    parts = []
    for i, dim in enumerate(dims):
        rolled = F.shiftright(gid, d - 1 - i).bitwiseAND(F.lit(1)) == 1
        parts.append(
            F.when(rolled, F.lit(ROLLED_UP)).otherwise(F.coalesce(F.col(dim).cast("string"), F.lit(NULL_TEXT)))
        )
    if not parts:
        return F.lit("")
    return F.concat_ws(LABEL_SEPARATOR, *parts)


def label_cells(cells: DataFrame, dims: Sequence[str], sort: bool = True) -> DataFrame:
    """``label, value`` view of a cube, sorted by label as text (code-point order)."""
    out = cells.select(label_column(dims).alias("label"), "value")
    return out.orderBy("label") if sort else out


# ---------------------------------------------------------------------------
# Mergeable cubes: cells carrying every partial state, so that the cube of new
# rows can be folded into a stored cube without rereading old rows.

MERGEABLE_STATE = ("rows", "n_measure", "sum_measure", "min_measure", "max_measure")


def cube_state(df: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """Cube with every mergeable statistic of ``measure``.

    Columns: ``dims..., grouping_id, rows, n_measure, sum_measure, min_measure,
    max_measure``. Computed two-phase: finest cells first, then their roll-ups.
    """
    dims = list(dims)
    _check(df, dims, measure, "SUM", "two_phase")
    m = numeric_measure(df, measure)
    finest = df.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(m).alias("n_measure"),
        F.sum(m).alias("sum_measure"),
        F.min(m).alias("min_measure"),
        F.max(m).alias("max_measure"),
    )
    grouped = finest.cube(*dims) if dims else finest.groupBy()
    out = grouped.agg(
        _grouping_id(dims).alias("grouping_id"),
        F.sum("rows").alias("rows"),
        F.sum("n_measure").alias("n_measure"),
        F.sum("sum_measure").alias("sum_measure"),
        F.min("min_measure").alias("min_measure"),
        F.max("max_measure").alias("max_measure"),
    )
    return out.where(F.col("rows") > 0)


def merge_cube_state(stored: DataFrame, delta: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Fold the cube state of new rows into a stored cube state.

    Cells are matched on ``grouping_id`` and the dimension values, NULLs
    matching NULLs (a union followed by one aggregation, so no join is needed).
    Cells present on one side only are kept as they are.
    """
    dims = list(dims)
    cols = [*dims, "grouping_id", *MERGEABLE_STATE]
    both = stored.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(*dims, "grouping_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("n_measure").alias("n_measure"),
        F.sum("sum_measure").alias("sum_measure"),
        F.min("min_measure").alias("min_measure"),
        F.max("max_measure").alias("max_measure"),
    )
