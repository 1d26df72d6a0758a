"""Frequent cells of a wide cube."""

from __future__ import annotations

import pytest

from oracle import duck, same_rows
from tessera.operators.cube import cube
from tessera.operators.frequent_cells import frequent_cells
from tessera.plans.cubes import FREQUENT_LINE_CELLS_SQL, frequent_line_cells


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_the_full_cube_of_ten_columns(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    actual = [tuple(r) for r in frequent_line_cells(spark, root).collect()]
    assert actual and same_rows(actual, duck(root).execute(FREQUENT_LINE_CELLS_SQL).fetchall()) == ""


def test_nulls_ties_and_an_exact_share(spark):
    rows = [("a", None, 1), ("a", None, 2), ("a", 1, None), (None, 1, 4), (None, 2, 5), ("b", 3, 6), ("c", 4, 7), ("d", 5, 8)]
    df = spark.createDataFrame(rows, "d string, e int, m long")
    # A quarter of eight rows is two, and two are enough.
    found = {tuple(r) for r in frequent_cells(df, ["d", "e"], "m", 0.25).select("d", "e", "grouping_id", "rows", "total").collect()}
    full = cube(df, ["d", "e"], None, "COUNT").where("value >= 2").collect()
    assert {r[:4] for r in found} == {tuple(r) for r in full}
    assert (None, None, 3, 8, 33) in found and ("a", None, 0, 2, 3) in found and (None, None, 1, 2, 9) in found


def test_empty_table_and_wrong_share(spark):
    df = spark.createDataFrame([], "d string, m long")
    assert frequent_cells(df, ["d"], "m", 0.5).isEmpty()
    with pytest.raises(ValueError):
        frequent_cells(df, ["d"], "m", 0)
