"""Reading and writing the order-analytics tables.

Every reader takes a declared schema: types are never inferred, so a file that
does not match fails at once instead of producing silently wrong columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.schemas import TPCH_TABLES, ddl_schema, tpch_schema

TPCH_PREFIX = "tpch_"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def load_tpch(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = TPCH_TABLES,
    prefix: str = TPCH_PREFIX,
) -> dict[str, DataFrame]:
    """Load the order tables as ``{"lineitem": df, ...}`` (keys without prefix).

    The stored columns are selected and cast to the declared types, which is a
    no-op on conforming files and keeps projection and filter pushdown intact.
    """
    tables = {}
    for name in names:
        df = read_table(spark, root, prefix + name)
        declared = tpch_schema(name)
        tables[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    return tables


def check_tpch_schemas(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = TPCH_TABLES,
    prefix: str = TPCH_PREFIX,
) -> DataFrame:
    """One row per order table: stored row count, column count and whether the schema is as declared.

    A missing or unreadable file raises. Row counts come from Parquet footers
    where Spark can use them, so no table is scanned in full.
    """
    rows = []
    for name in names:
        df = read_table(spark, root, prefix + name)
        stored = [(f.name, f.dataType) for f in df.schema.fields]
        declared = [(f.name, f.dataType) for f in tpch_schema(name).fields]
        rows.append((prefix + name, df.count(), len(stored), stored == declared))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("n_columns", T.IntegerType()),
            T.StructField("schema_ok", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = "|",
    header: bool = True,
) -> DataFrame:
    """Read delimited text with a declared schema.

    Empty fields are NULL; spaces around values are kept; there is no quoting.
    A header that names other columns, a line with the wrong number of fields, or
    a value that does not parse as its declared type makes the read fail. The
    first two fail whatever columns are used; a value is parsed only where its
    column is, so read all columns once (for instance into Parquet) to check them.
    """
    if isinstance(schema, str):
        schema = ddl_schema(schema)
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("quote", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("columnPruning", False)
        .csv(path)
    )


# Stands for an empty unquoted field while a file is read, so that "" stays an empty string.
_NO_VALUE = "\x00no value\x00"


def read_quoted(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "|") -> DataFrame:
    """Read delimited text with a header line whose values may be double-quoted, inner quotes doubled.

    Quoted values may hold separators and line breaks. An empty field is NULL and
    ``""`` the empty string; spaces are kept. The read fails on another header, a
    wrong number of fields, a stray quote, or a value of any column that doesn't
    parse, whichever columns are used. Blank lines are skipped. A file is read by
    one task, since only its start tells which line breaks are quoted, so large
    tables should come as many files.
    """
    if isinstance(schema, str):
        schema = ddl_schema(schema)
    rows = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_VALUE)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("dateFormat", "yyyy-MM-dd")
        .option("unescapedQuoteHandling", "RAISE_ERROR")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("columnPruning", False)
        .csv(path)
    )
    # Always true, but it needs every column, so every value is parsed.
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) >= 0)


def read_name_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a one-column CSV name file without a header into ``name string``.

    Values may be double-quoted (inner quotes doubled) and then keep commas and
    spaces; an empty unquoted line is NULL and ``""`` is the empty string. There
    is no header: the first line is data. Every line gives one row, which a
    general CSV reader does not promise for empty lines.
    """
    df = spark.read.schema("line string").text(path)
    line = F.col("line")
    quoted = line.startswith('"') & line.endswith('"') & (F.length(line) >= 2)
    inner = F.substring(line, F.lit(2), F.length(line) - 2)
    name = (
        F.when(line == "", F.lit(None).cast("string"))
        .when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(line)
    )
    return df.select(name.alias("name"))


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write a result table as Parquet or as CSV with a header line; returns the path."""
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        (
            writer.option("header", True)
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def read_result(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`write_result` with its declared schema."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", "")
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    raise ValueError(f"unknown format {fmt!r}")
