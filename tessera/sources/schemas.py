"""Declared schemas of the order-analytics tables.

Keys are ``bigint`` except the region and nation keys (``int``); money,
quantity, discount and tax are ``decimal(15,2)``; dates are ``date``. The SSB
style ``lineorder`` keeps its integer encoding (cents, ``yyyymmdd`` dates).
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_MONEY = "decimal(15,2)"

# Column lists of the TPC-H style tables, in stored order.
_TPCH_DDL: dict[str, str] = {
    "region": "r_regionkey int, r_name string, r_comment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int, n_comment string",
    "supplier": (
        "s_suppkey bigint, s_name string, s_address string, s_nationkey int, s_phone string, "
        f"s_acctbal {_MONEY}, s_comment string"
    ),
    "part": (
        "p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, p_size int, "
        f"p_container string, p_retailprice {_MONEY}, p_comment string"
    ),
    "partsupp": (
        f"ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost {_MONEY}, ps_comment string"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_address string, c_nationkey int, c_phone string, "
        f"c_acctbal {_MONEY}, c_mktsegment string, c_comment string"
    ),
    "orders": (
        f"o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice {_MONEY}, "
        "o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int, o_comment string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        f"l_quantity {_MONEY}, l_extendedprice {_MONEY}, l_discount {_MONEY}, l_tax {_MONEY}, "
        "l_returnflag string, l_linestatus string, l_shipdate date, l_commitdate date, "
        "l_receiptdate date, l_shipinstruct string, l_shipmode string, l_comment string"
    ),
}

LINEORDER_DDL = (
    "lo_orderkey bigint, lo_linenumber int, lo_custkey bigint, lo_partkey bigint, lo_suppkey bigint, "
    "lo_orderdate int, lo_orderpriority string, lo_shippriority int, lo_quantity int, "
    "lo_extendedprice bigint, lo_ordertotalprice bigint, lo_discount int, lo_revenue bigint, "
    "lo_supplycost bigint, lo_tax int, lo_commitdate int, lo_shipmode string"
)

AUTHOR_NAMES_DDL = "rec_id bigint, name string"

NAME_FILE_DDL = "name string"

# The eight order tables in load order (referenced tables first).
TPCH_TABLES: tuple[str, ...] = (
    "region",
    "nation",
    "supplier",
    "part",
    "partsupp",
    "customer",
    "orders",
    "lineitem",
)


_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def _type_of(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def ddl_schema(ddl: str) -> T.StructType:
    """A ``StructType`` from a flat ``name type, name type`` list (no Spark session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_name = part.split(None, 1)
        fields.append(T.StructField(name, _type_of(type_name.strip()), True))
    return T.StructType(fields)


def tpch_schema(table: str) -> T.StructType:
    """The declared ``StructType`` of one TPC-H style table (name without prefix)."""
    return ddl_schema(_TPCH_DDL[table])


def lineorder_schema() -> T.StructType:
    return ddl_schema(LINEORDER_DDL)
