"""Cubes of any delimited table, and the strict reader of quoted text behind them."""

from __future__ import annotations

import os

import pytest

from tessera.plans.jobs import cube_job
from tessera.sources.tables import read_quoted

SCHEMA = "shop string, day date, amount decimal(9,2)"
HEADER = "shop|day|amount\n"


def written(folder, text):
    path = f"{folder}/rows.txt"
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_quoted_values_are_kept_exactly(spark, scratch_dir):
    path = written(scratch_dir, HEADER + '"a|b"|2020-01-02|1.5\n"say ""hi""\r\nthere"||\n""|2020-01-03|2\n| |\n'.replace("| |", "||3"))
    found = {(r["shop"], str(r["day"]), None if r["amount"] is None else float(r["amount"])) for r in read_quoted(spark, path, SCHEMA).collect()}
    assert found == {("a|b", "2020-01-02", 1.5), ('say "hi"\r\nthere', "None", None), ("", "2020-01-03", 2.0), (None, "None", 3.0)}


@pytest.mark.parametrize(
    "text",
    [
        "shop|date|amount\na|2020-01-02|1\n",
        "shop|day\na|2020-01-02\n",
        HEADER + "a|2020-01-02\n",
        HEADER + "a|2020-01-02|1|2\n",
        HEADER + "a|2020-01-02|one\n",
        HEADER + "a|2020-13-02|1\n",
        HEADER + '"a"b|2020-01-02|1\n',
    ],
    ids=["other header", "short header", "missing field", "extra field", "bad number", "bad date", "stray quote"],
)
def test_bad_text_fails_even_when_only_counted(spark, scratch_dir, text):
    with pytest.raises(Exception):
        read_quoted(spark, written(scratch_dir, text), SCHEMA).count()


def test_cube_of_a_table_with_its_own_schema(spark, scratch_dir):
    path = written(scratch_dir, HEADER + "a|2020-01-02|1.5\na||2\na||2\n")
    cells = cube_job(spark, path, ["shop", "day"], "amount", "SUM", f"{scratch_dir}/cube", "direct", SCHEMA, "delimited")
    assert {(r["label"], r["value"]) for r in cells.collect()} == {
        ("a , 2020-01-02", 1.5),
        ("a , null", 4.0),
        ("a , *", 5.5),
        ("* , 2020-01-02", 1.5),
        ("* , null", 4.0),
        ("* , *", 5.5),
    }


def test_wrong_requests_fail_before_the_input_is_read(spark, scratch_dir):
    missing = f"{scratch_dir}/nothing-here"
    for dims, measure, function in ((["town"], "amount", "SUM"), (["shop"], "price", "SUM"), (["shop"], "amount", "MEDIAN")):
        with pytest.raises(ValueError):
            cube_job(spark, missing, dims, measure, function, f"{scratch_dir}/cube", schema=SCHEMA, fmt="delimited")
    assert not os.path.exists(f"{scratch_dir}/cube")
