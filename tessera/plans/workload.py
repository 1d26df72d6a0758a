"""The parameterised order-analytics workload (TPC-H style decision-support queries).

Every query is a function of a table mapping (``{"lineitem": df, ...}``, as
returned by :func:`tessera.sources.tables.load_tpch`) and typed parameters, and
returns a lazy DataFrame. Parameters are Python values turned into literals,
never pasted into query text.

Conventions shared by all queries:

* Rows count as stored: a repeated row counts each time, also through joins.
* Money stays ``decimal`` until the final projection, so sums are exact and do
  not depend on the order rows arrive in; results are reported as doubles.
* A NULL term is skipped by sums and averages; a NULL fails every filter and join.
* Text compares exactly (case and trailing spaces matter).
* Filters are written on the scanned columns so they reach the Parquet scan,
  and only the fixed-size ``region`` and ``nation`` tables carry broadcast
  hints; every other join is sized by adaptive execution at run time.

Any of the fact tables may be replaced by a weighted sample; see
:mod:`tessera.operators.approx`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.exprs import revenue

Tables = Mapping[str, DataFrame]


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on the client, so the bound is a literal the scan can use."""
    month0 = day.month - 1 + months
    year = day.year + month0 // 12
    month = month0 % 12 + 1
    # Clamp to the last day of the target month.
    next_month = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_month - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def _fixed(df: DataFrame) -> DataFrame:
    """Broadcast hint for the fixed-size dimension tables (5 regions, 25 nations)."""
    return F.broadcast(df)


def like_escape(text: str) -> str:
    """Escape LIKE wildcards so a parameter matches literally."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def _dbl(c: Column) -> Column:
    return c.cast("double")


# ---------------------------------------------------------------------------
# Q1


def pricing_summary(t: Tables, days: int = 90) -> DataFrame:
    """Pricing summary of lines shipped up to 1998-12-01 minus ``days``, per return flag and line status."""
    cutoff = dt.date(1998, 12, 1) - dt.timedelta(days=int(days))
    li = t["lineitem"].where(F.col("l_shipdate") <= F.lit(cutoff))
    disc_price = revenue()
    charge = disc_price * (F.lit(1) + F.col("l_tax"))
    return (
        li.groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_quantity").alias("_qty"),
            F.count("l_quantity").alias("_nqty"),
            F.sum("l_extendedprice").alias("_price"),
            F.count("l_extendedprice").alias("_nprice"),
            F.sum(disc_price).alias("_disc_price"),
            F.sum(charge).alias("_charge"),
            F.sum("l_discount").alias("_disc"),
            F.count("l_discount").alias("_ndisc"),
            F.count(F.lit(1)).alias("count_order"),
        )
        .select(
            "l_returnflag",
            "l_linestatus",
            _dbl(F.col("_qty")).alias("sum_qty"),
            _dbl(F.col("_price")).alias("sum_base_price"),
            _dbl(F.col("_disc_price")).alias("sum_disc_price"),
            _dbl(F.col("_charge")).alias("sum_charge"),
            F.try_divide(_dbl(F.col("_qty")), F.col("_nqty")).alias("avg_qty"),
            F.try_divide(_dbl(F.col("_price")), F.col("_nprice")).alias("avg_price"),
            F.try_divide(_dbl(F.col("_disc")), F.col("_ndisc")).alias("avg_disc"),
            F.col("count_order").cast("bigint"),
        )
        .orderBy("l_returnflag", "l_linestatus")
    )


# ---------------------------------------------------------------------------
# Q3


def shipping_priority_lines(
    t: Tables, segment: str = "BUILDING", date: str | dt.date = "1995-03-15", keep: Sequence[str] = ()
) -> DataFrame:
    """Lines of unshipped orders of ``segment`` as of ``date``, joined to their order (before aggregation)."""
    day = _date(date)
    cust = t["customer"].where(F.col("c_mktsegment") == F.lit(segment)).select("c_custkey")
    orders = t["orders"].where(F.col("o_orderdate") < F.lit(day)).select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_shippriority"
    )
    li = t["lineitem"].where(F.col("l_shipdate") > F.lit(day)).select(
        "l_orderkey", "l_extendedprice", "l_discount", *keep
    )
    return li.join(orders.join(cust, orders.o_custkey == cust.c_custkey), li.l_orderkey == orders.o_orderkey)


SHIPPING_PRIORITY_GROUP = ("l_orderkey", "o_orderdate", "o_shippriority")


def shipping_priority(t: Tables, segment: str = "BUILDING", date: str | dt.date = "1995-03-15") -> DataFrame:
    """The ten unshipped orders of a market segment with the highest revenue as of ``date``."""
    joined = shipping_priority_lines(t, segment, date)
    return (
        joined.groupBy(*SHIPPING_PRIORITY_GROUP)
        .agg(F.sum(revenue()).alias("_rev"))
        .orderBy(F.col("_rev").desc_nulls_last(), "o_orderdate", "l_orderkey")
        .limit(10)
        .select("l_orderkey", _dbl(F.col("_rev")).alias("revenue"), "o_orderdate", "o_shippriority")
    )


# ---------------------------------------------------------------------------
# Q5


def local_supplier_volume(t: Tables, region: str = "CELDORIA", date: str | dt.date = "1994-01-01") -> DataFrame:
    """Revenue per nation of ``region`` in one order year, from lines whose customer and supplier share a nation."""
    start = _date(date)
    end = add_months(start, 12)
    reg = _fixed(t["region"].where(F.col("r_name") == F.lit(region)).select("r_regionkey"))
    nat = _fixed(t["nation"].join(reg, F.col("n_regionkey") == F.col("r_regionkey")).select("n_nationkey", "n_name"))
    supp = t["supplier"].select("s_suppkey", "s_nationkey").join(nat, F.col("s_nationkey") == F.col("n_nationkey"))
    orders = t["orders"].where((F.col("o_orderdate") >= F.lit(start)) & (F.col("o_orderdate") < F.lit(end)))
    cust_orders = orders.select("o_orderkey", "o_custkey").join(
        t["customer"].select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey")
    )
    li = t["lineitem"].select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount")
    joined = li.join(cust_orders, F.col("l_orderkey") == F.col("o_orderkey")).join(
        supp, (F.col("l_suppkey") == F.col("s_suppkey")) & (F.col("c_nationkey") == F.col("s_nationkey"))
    )
    return (
        joined.groupBy("n_name")
        .agg(F.sum(revenue()).alias("_rev"))
        .orderBy(F.col("_rev").desc_nulls_last(), "n_name")
        .select("n_name", _dbl(F.col("_rev")).alias("revenue"))
    )


# ---------------------------------------------------------------------------
# Q6


def forecast_revenue_change(
    t: Tables,
    date: str | dt.date = "1994-01-01",
    discount: Decimal | str = Decimal("0.06"),
    quantity: int = 24,
) -> DataFrame:
    """Revenue from one year's lines with discount within 0.01 of ``discount`` and quantity below ``quantity``."""
    start = _date(date)
    end = add_months(start, 12)
    d = Decimal(str(discount))
    lo, hi = d - Decimal("0.01"), d + Decimal("0.01")
    li = t["lineitem"].where(
        (F.col("l_shipdate") >= F.lit(start))
        & (F.col("l_shipdate") < F.lit(end))
        & (F.col("l_discount") >= F.lit(lo))
        & (F.col("l_discount") <= F.lit(hi))
        & (F.col("l_quantity") < F.lit(int(quantity)))
    )
    return li.agg(_dbl(F.sum(F.col("l_extendedprice") * F.col("l_discount"))).alias("revenue"))


# ---------------------------------------------------------------------------
# Q7


def volume_shipping_lines(
    t: Tables, nation1: str = "FENWARD", nation2: str = "GALMERE", keep: Sequence[str] = ()
) -> DataFrame:
    """Lines shipped 1995-1996 between the two nations, with ``supp_nation``, ``cust_nation`` and ``l_year``."""
    pair = [nation1, nation2]
    n_supp = _fixed(
        t["nation"].where(F.col("n_name").isin(pair)).select(
            F.col("n_nationkey").alias("sn_key"), F.col("n_name").alias("supp_nation")
        )
    )
    n_cust = _fixed(
        t["nation"].where(F.col("n_name").isin(pair)).select(
            F.col("n_nationkey").alias("cn_key"), F.col("n_name").alias("cust_nation")
        )
    )
    supp = t["supplier"].select("s_suppkey", "s_nationkey").join(n_supp, F.col("s_nationkey") == F.col("sn_key"))
    cust = t["customer"].select("c_custkey", "c_nationkey").join(n_cust, F.col("c_nationkey") == F.col("cn_key"))
    orders = t["orders"].select("o_orderkey", "o_custkey").join(cust, F.col("o_custkey") == F.col("c_custkey"))
    li = t["lineitem"].where(
        (F.col("l_shipdate") >= F.lit(dt.date(1995, 1, 1))) & (F.col("l_shipdate") <= F.lit(dt.date(1996, 12, 31)))
    ).select("l_orderkey", "l_suppkey", "l_shipdate", "l_extendedprice", "l_discount", *keep)
    joined = (
        li.join(supp, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .where(
            ((F.col("supp_nation") == F.lit(nation1)) & (F.col("cust_nation") == F.lit(nation2)))
            | ((F.col("supp_nation") == F.lit(nation2)) & (F.col("cust_nation") == F.lit(nation1)))
        )
    )
    return joined.withColumn("l_year", F.year("l_shipdate").cast("int"))


VOLUME_SHIPPING_GROUP = ("supp_nation", "cust_nation", "l_year")


def volume_shipping(t: Tables, nation1: str = "FENWARD", nation2: str = "GALMERE") -> DataFrame:
    """Revenue shipped between two nations, per supplier nation, customer nation and year, 1995-1996."""
    return (
        volume_shipping_lines(t, nation1, nation2)
        .groupBy(*VOLUME_SHIPPING_GROUP)
        .agg(F.sum(revenue()).alias("_rev"))
        .orderBy(*VOLUME_SHIPPING_GROUP)
        .select(*VOLUME_SHIPPING_GROUP, _dbl(F.col("_rev")).alias("revenue"))
    )


# ---------------------------------------------------------------------------
# Q8


def national_market_share(
    t: Tables,
    nation: str = "BELMORA",
    region: str = "BRUNMARK",
    part_type: str = "ECONOMY ANODIZED STEEL",
) -> DataFrame:
    """Share of ``nation``'s suppliers in ``region``'s revenue for one part type, per order year 1995-1996."""
    reg = _fixed(t["region"].where(F.col("r_name") == F.lit(region)).select("r_regionkey"))
    cust_nat = _fixed(
        t["nation"].join(reg, F.col("n_regionkey") == F.col("r_regionkey")).select(F.col("n_nationkey").alias("cn_key"))
    )
    supp_nat = _fixed(t["nation"].select(F.col("n_nationkey").alias("sn_key"), F.col("n_name").alias("supp_nation")))
    part = t["part"].where(F.col("p_type") == F.lit(part_type)).select("p_partkey")
    cust = t["customer"].select("c_custkey", "c_nationkey").join(cust_nat, F.col("c_nationkey") == F.col("cn_key"))
    orders = (
        t["orders"]
        .where(
            (F.col("o_orderdate") >= F.lit(dt.date(1995, 1, 1)))
            & (F.col("o_orderdate") <= F.lit(dt.date(1996, 12, 31)))
        )
        .select("o_orderkey", "o_custkey", "o_orderdate")
        .join(cust, F.col("o_custkey") == F.col("c_custkey"))
    )
    supp = t["supplier"].select("s_suppkey", "s_nationkey").join(supp_nat, F.col("s_nationkey") == F.col("sn_key"))
    li = t["lineitem"].select("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice", "l_discount")
    joined = (
        li.join(part, F.col("l_partkey") == F.col("p_partkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(supp, F.col("l_suppkey") == F.col("s_suppkey"))
    )
    volume = revenue()
    return (
        joined.groupBy(F.year("o_orderdate").alias("o_year"))
        .agg(
            F.sum(F.when(F.col("supp_nation") == F.lit(nation), volume).otherwise(F.lit(0))).alias("_nation"),
            F.sum(volume).alias("_all"),
        )
        .orderBy("o_year")
        .select(
            F.col("o_year").cast("int"),
            F.try_divide(_dbl(F.col("_nation")), _dbl(F.col("_all"))).alias("mkt_share"),
        )
    )


# ---------------------------------------------------------------------------
# Q9


def product_type_profit(t: Tables, word: str = "green") -> DataFrame:
    """Profit per supplier nation and order year on parts whose name contains ``word`` (case-sensitive)."""
    part = t["part"].where(F.col("p_name").contains(F.lit(word))).select("p_partkey")
    ps = t["partsupp"].select("ps_partkey", "ps_suppkey", "ps_supplycost")
    nat = _fixed(t["nation"].select("n_nationkey", F.col("n_name").alias("nation")))
    supp = t["supplier"].select("s_suppkey", "s_nationkey").join(nat, F.col("s_nationkey") == F.col("n_nationkey"))
    li = t["lineitem"].select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount")
    joined = (
        li.join(part, F.col("l_partkey") == F.col("p_partkey"))
        .join(ps, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")))
        .join(supp, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(t["orders"].select("o_orderkey", "o_orderdate"), F.col("l_orderkey") == F.col("o_orderkey"))
    )
    amount = revenue() - F.col("ps_supplycost") * F.col("l_quantity")
    return (
        joined.groupBy("nation", F.year("o_orderdate").alias("o_year"))
        .agg(F.sum(amount).alias("_profit"))
        .orderBy("nation", F.col("o_year").desc())
        .select("nation", F.col("o_year").cast("int"), _dbl(F.col("_profit")).alias("sum_profit"))
    )


# ---------------------------------------------------------------------------
# Q10


def returned_item_lines(
    t: Tables, date: str | dt.date = "1993-10-01", months: int = 3, keep: Sequence[str] = ()
) -> DataFrame:
    """Returned lines of orders placed in ``[date, date + months)``, joined to customer and nation."""
    start = _date(date)
    end = add_months(start, int(months))
    orders = t["orders"].where((F.col("o_orderdate") >= F.lit(start)) & (F.col("o_orderdate") < F.lit(end)))
    li = t["lineitem"].where(F.col("l_returnflag") == F.lit("R")).select(
        "l_orderkey", "l_extendedprice", "l_discount", *keep
    )
    nat = _fixed(t["nation"].select("n_nationkey", "n_name"))
    cust = t["customer"].join(nat, F.col("c_nationkey") == F.col("n_nationkey"))
    return li.join(orders.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey")).join(
        cust, F.col("o_custkey") == F.col("c_custkey")
    )


RETURNED_ITEM_GROUP = ("c_custkey", "c_name", "c_acctbal", "c_phone", "n_name", "c_address", "c_comment")


def returned_item_reporting(t: Tables, date: str | dt.date = "1993-10-01", months: int = 3) -> DataFrame:
    """Twenty customers with the most revenue on returned lines of orders placed in ``[date, date + months)``."""
    joined = returned_item_lines(t, date, months)
    return (
        joined.groupBy(*RETURNED_ITEM_GROUP)
        .agg(F.sum(revenue()).alias("_rev"))
        .orderBy(F.col("_rev").desc_nulls_last(), "c_custkey")
        .limit(20)
        .select(
            "c_custkey",
            "c_name",
            _dbl(F.col("_rev")).alias("revenue"),
            _dbl(F.col("c_acctbal")).alias("c_acctbal"),
            "n_name",
            "c_address",
            "c_phone",
            "c_comment",
        )
    )


# ---------------------------------------------------------------------------
# Q11


def important_stock(t: Tables, nation: str = "HOLSTRAVA", fraction: Decimal | str = Decimal("0.0001")) -> DataFrame:
    """Parts whose stock value in ``nation`` exceeds ``fraction`` of the nation's total stock value."""
    nat = _fixed(t["nation"].where(F.col("n_name") == F.lit(nation)).select("n_nationkey"))
    supp = t["supplier"].select("s_suppkey", "s_nationkey").join(nat, F.col("s_nationkey") == F.col("n_nationkey"))
    stock = (
        t["partsupp"]
        .select("ps_partkey", "ps_suppkey", "ps_supplycost", "ps_availqty")
        .join(supp, F.col("ps_suppkey") == F.col("s_suppkey"))
        .select("ps_partkey", (F.col("ps_supplycost") * F.col("ps_availqty")).alias("_term"))
    )
    total = stock.agg(F.sum("_term")).scalar()
    per_part = stock.groupBy("ps_partkey").agg(F.sum("_term").alias("_value"))
    return (
        per_part.where(F.col("_value") > total * F.lit(Decimal(str(fraction))))
        .orderBy(F.col("_value").desc(), "ps_partkey")
        .select("ps_partkey", _dbl(F.col("_value")).alias("value"))
    )


# ---------------------------------------------------------------------------
# Q12

HIGH_PRIORITIES = ("1-URGENT", "2-HIGH")


def _late_lines(t: Tables, modes: Sequence[str], date: str | dt.date) -> DataFrame:
    start = _date(date)
    end = add_months(start, 12)
    li = t["lineitem"].where(
        F.col("l_shipmode").isin(list(modes))
        & (F.col("l_commitdate") < F.col("l_receiptdate"))
        & (F.col("l_shipdate") < F.col("l_commitdate"))
        & (F.col("l_receiptdate") >= F.lit(start))
        & (F.col("l_receiptdate") < F.lit(end))
    ).select("l_orderkey", "l_shipmode")
    return li.join(t["orders"].select("o_orderkey", "o_orderpriority"), F.col("l_orderkey") == F.col("o_orderkey"))


def shipping_modes_priority(
    t: Tables, mode1: str = "MAIL", mode2: str = "SHIP", date: str | dt.date = "1994-01-01"
) -> DataFrame:
    """High- and low-priority counts of late-received lines per ship mode; a NULL priority counts in neither."""
    high = F.col("o_orderpriority").isin(list(HIGH_PRIORITIES))
    return (
        _late_lines(t, [mode1, mode2], date)
        .groupBy("l_shipmode")
        .agg(F.count_if(high).alias("high_line_count"), F.count_if(~high).alias("low_line_count"))
        .orderBy("l_shipmode")
    )


def shipping_modes_priority_decode(
    t: Tables, mode1: str = "MAIL", mode2: str = "SHIP", date: str | dt.date = "1994-01-01"
) -> DataFrame:
    """As :func:`shipping_modes_priority`, but a NULL priority counts as low."""
    high = F.coalesce(F.col("o_orderpriority").isin(list(HIGH_PRIORITIES)), F.lit(False))
    return (
        _late_lines(t, [mode1, mode2], date)
        .groupBy("l_shipmode")
        .agg(F.count_if(high).alias("high_line_count"), F.count_if(~high).alias("low_line_count"))
        .orderBy("l_shipmode")
    )


# ---------------------------------------------------------------------------
# Q13


def customer_distribution(t: Tables, word1: str = "special", word2: str = "requests") -> DataFrame:
    """How many customers have each number of orders, ignoring orders whose comment has ``word1`` then ``word2``."""
    pattern = f"%{like_escape(word1)}%{like_escape(word2)}%"
    orders = t["orders"].where(~F.col("o_comment").like(pattern)).select("o_orderkey", "o_custkey")
    per_cust = (
        t["customer"]
        .select("c_custkey")
        .join(orders, F.col("c_custkey") == F.col("o_custkey"), "left")
        .groupBy("c_custkey")
        .agg(F.count("o_orderkey").alias("c_count"))
    )
    return (
        per_cust.groupBy("c_count")
        .agg(F.count(F.lit(1)).alias("custdist"))
        .orderBy(F.col("custdist").desc(), F.col("c_count").desc())
        .select(F.col("c_count").cast("bigint"), F.col("custdist").cast("bigint"))
    )


# ---------------------------------------------------------------------------
# Q14


def promotion_effect(t: Tables, date: str | dt.date = "1995-09-01") -> DataFrame:
    """Percentage of one month's shipped revenue that comes from promotional parts."""
    start = _date(date)
    end = add_months(start, 1)
    li = t["lineitem"].where((F.col("l_shipdate") >= F.lit(start)) & (F.col("l_shipdate") < F.lit(end))).select(
        "l_partkey", "l_extendedprice", "l_discount"
    )
    joined = li.join(t["part"].select("p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey"))
    rev = revenue()
    return joined.agg(
        F.try_divide(
            F.lit(100.0) * _dbl(F.sum(F.when(F.col("p_type").startswith("PROMO"), rev).otherwise(F.lit(0)))),
            _dbl(F.sum(rev)),
        ).alias("promo_revenue")
    )


# ---------------------------------------------------------------------------
# Q15


def top_supplier(t: Tables, date: str | dt.date = "1996-01-01") -> DataFrame:
    """The supplier(s) with the highest revenue in the quarter starting at ``date``; ties are all kept."""
    start = _date(date)
    end = add_months(start, 3)
    per_supp = (
        t["lineitem"]
        .where((F.col("l_shipdate") >= F.lit(start)) & (F.col("l_shipdate") < F.lit(end)))
        .groupBy("l_suppkey")
        .agg(F.sum(revenue()).alias("_total"))
    )
    best = per_supp.agg(F.max("_total")).scalar()
    return (
        per_supp.where(F.col("_total") == best)
        .join(t["supplier"], F.col("l_suppkey") == F.col("s_suppkey"))
        .orderBy("s_suppkey")
        .select("s_suppkey", "s_name", "s_address", "s_phone", _dbl(F.col("_total")).alias("total_revenue"))
    )


# ---------------------------------------------------------------------------
# Q17


def small_quantity_order_revenue(t: Tables, brand: str = "Brand#23", container: str = "MED BOX") -> DataFrame:
    """Yearly revenue lost without lines below 20% of their part's average quantity, for one brand and container."""
    part = t["part"].where((F.col("p_brand") == F.lit(brand)) & (F.col("p_container") == F.lit(container))).select(
        "p_partkey"
    )
    lines = t["lineitem"].select("l_partkey", "l_quantity", "l_extendedprice").join(
        part, F.col("l_partkey") == F.col("p_partkey")
    )
    per_part = lines.groupBy("l_partkey").agg(
        F.sum("l_quantity").alias("_qsum"), F.count("l_quantity").alias("_qn")
    )
    # quantity < 0.2 * (qsum / qn)  <=>  5 * quantity * qn < qsum, exactly, for qn > 0.
    small = lines.join(per_part, "l_partkey").where(
        F.lit(5) * F.col("l_quantity") * F.col("_qn") < F.col("_qsum")
    )
    return small.agg((_dbl(F.sum("l_extendedprice")) / F.lit(7.0)).alias("avg_yearly"))


# ---------------------------------------------------------------------------
# Q18


def large_volume_customer(t: Tables, quantity: int = 300) -> DataFrame:
    """The hundred highest-priced orders whose lines total more than ``quantity`` units."""
    big = (
        t["lineitem"]
        .groupBy("l_orderkey")
        .agg(F.sum("l_quantity").alias("_q"))
        .where(F.col("_q") > F.lit(int(quantity)))
    )
    orders = t["orders"].select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    joined = orders.join(big, F.col("o_orderkey") == F.col("l_orderkey")).join(
        t["customer"].select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey")
    )
    return (
        joined.groupBy("c_name", "c_custkey", "o_orderkey", "o_orderdate", "o_totalprice")
        .agg(F.sum("_q").alias("_q"))
        .orderBy(F.col("o_totalprice").desc(), "o_orderdate", "o_orderkey")
        .limit(100)
        .select(
            "c_name",
            "c_custkey",
            "o_orderkey",
            "o_orderdate",
            _dbl(F.col("o_totalprice")).alias("o_totalprice"),
            _dbl(F.col("_q")).alias("sum_qty"),
        )
    )


# ---------------------------------------------------------------------------
# Q19


def discounted_revenue(
    t: Tables,
    brands: Sequence[str] = ("Brand#12", "Brand#23", "Brand#34"),
    quantities: Sequence[int] = (1, 10, 20),
) -> DataFrame:
    """Revenue of air shipments delivered in person in three brand/container/quantity/size bands.

    ``'AIR REG'`` is kept as the query states it, so only ``'AIR'`` lines match.
    """
    containers = (
        ("SM CASE", "SM BOX", "SM PACK", "SM PKG"),
        ("MED BAG", "MED BOX", "MED PKG", "MED PACK"),
        ("LG CASE", "LG BOX", "LG PACK", "LG PKG"),
    )
    max_size = (5, 10, 15)
    li = t["lineitem"].where(
        F.col("l_shipmode").isin("AIR", "AIR REG")
        & (F.col("l_shipinstruct") == F.lit("DELIVER IN PERSON"))
        & (F.col("l_quantity") >= F.lit(min(quantities)))
        & (F.col("l_quantity") <= F.lit(max(quantities) + 10))
    ).select("l_partkey", "l_quantity", "l_extendedprice", "l_discount")
    part = t["part"].where(
        F.col("p_brand").isin(list(brands))
        & F.col("p_container").isin([c for band in containers for c in band])
        & (F.col("p_size") >= F.lit(1))
        & (F.col("p_size") <= F.lit(max(max_size)))
    ).select("p_partkey", "p_brand", "p_container", "p_size")
    band = F.lit(False)
    for brand, conts, q, size in zip(brands, containers, quantities, max_size):
        band = band | (
            (F.col("p_brand") == F.lit(brand))
            & F.col("p_container").isin(list(conts))
            & (F.col("l_quantity") >= F.lit(q))
            & (F.col("l_quantity") <= F.lit(q + 10))
            & F.col("p_size").between(1, size)
        )
    joined = li.join(part, F.col("l_partkey") == F.col("p_partkey")).where(band)
    return joined.agg(_dbl(F.sum(revenue())).alias("revenue"))


# ---------------------------------------------------------------------------
# Q20


def potential_part_promotion(
    t: Tables, prefix: str = "forest", date: str | dt.date = "1994-01-01", nation: str = "JORVATH"
) -> DataFrame:
    """Suppliers of ``nation`` with more than half a year's shipments in stock for parts named ``prefix...``."""
    start = _date(date)
    end = add_months(start, 12)
    parts = t["part"].where(F.col("p_name").startswith(F.lit(prefix))).select("p_partkey")
    ps = t["partsupp"].select("ps_partkey", "ps_suppkey", "ps_availqty").join(
        parts, F.col("ps_partkey") == F.col("p_partkey"), "left_semi"
    )
    shipped = (
        t["lineitem"]
        .where((F.col("l_shipdate") >= F.lit(start)) & (F.col("l_shipdate") < F.lit(end)))
        .join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
        .groupBy("l_partkey", "l_suppkey")
        .agg(F.sum("l_quantity").alias("_shipped"))
    )
    # availqty > 0.5 * shipped  <=>  2 * availqty > shipped, exactly.
    surplus = ps.join(
        shipped, (F.col("ps_partkey") == F.col("l_partkey")) & (F.col("ps_suppkey") == F.col("l_suppkey"))
    ).where(F.lit(2) * F.col("ps_availqty") > F.col("_shipped"))
    nat = _fixed(t["nation"].where(F.col("n_name") == F.lit(nation)).select("n_nationkey"))
    supp = t["supplier"].join(nat, F.col("s_nationkey") == F.col("n_nationkey"), "left_semi")
    return (
        supp.join(surplus, F.col("s_suppkey") == F.col("ps_suppkey"), "left_semi")
        .select("s_name", "s_address")
        .orderBy("s_name")
    )


# Workload query number -> query function, in the order the workload runs them.
WORKLOAD = {
    1: pricing_summary,
    3: shipping_priority,
    5: local_supplier_volume,
    6: forecast_revenue_change,
    7: volume_shipping,
    9: product_type_profit,
    10: returned_item_reporting,
    11: important_stock,
    12: shipping_modes_priority,
    17: small_quantity_order_revenue,
    18: large_volume_customer,
    19: discounted_revenue,
    20: potential_part_promotion,
}

# Further queries of the same family that run only on the full tables.
EXTRA_QUERIES = {
    8: national_market_share,
    13: customer_distribution,
    14: promotion_effect,
    15: top_supplier,
}


# ---------------------------------------------------------------------------
# Q2, Q4, Q16, Q21, Q22


def minimum_cost_supplier(t: Tables, size: int = 15, metal: str = "BRASS", region: str = "ALTAVERA") -> DataFrame:
    """Suppliers of a region that offer a part at the region's lowest cost, ties kept; the first 100 by balance."""
    parts = t["part"].where((F.col("p_size") == size) & F.col("p_type").endswith(metal)).select("p_partkey", "p_mfgr")
    chosen = _fixed(t["region"].where(F.col("r_name") == region))
    nations = t["nation"].join(chosen, F.col("n_regionkey") == F.col("r_regionkey")).select("n_nationkey", "n_name")
    suppliers = t["supplier"].join(_fixed(nations), F.col("s_nationkey") == F.col("n_nationkey"))
    offers = (
        t["partsupp"]
        .select("ps_partkey", "ps_suppkey", "ps_supplycost")
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"))
        .join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"))
    )
    lowest = F.min("ps_supplycost").over(Window.partitionBy("p_partkey"))
    return (
        offers.withColumn("lowest", lowest)
        .where(F.col("ps_supplycost") == F.col("lowest"))
        .orderBy(F.desc("s_acctbal"), "n_name", "s_name", "p_partkey", "s_suppkey")
        .limit(100)
        .select(
            _dbl(F.col("s_acctbal")).alias("s_acctbal"), "s_name", "n_name", "p_partkey", "p_mfgr", "s_address", "s_phone", "s_comment"
        )
    )


def order_priority_check(t: Tables, date: str | dt.date = "1993-07-01") -> DataFrame:
    """Orders of one quarter with a line received after its commit date, per priority."""
    start = dt.date.fromisoformat(str(date))
    placed = (F.col("o_orderdate") >= F.lit(start)) & (F.col("o_orderdate") < F.lit(add_months(start, 3)))
    late = t["lineitem"].where(F.col("l_commitdate") < F.col("l_receiptdate")).select("l_orderkey")
    return (
        t["orders"]
        .where(placed)
        .join(late, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")
        .groupBy("o_orderpriority")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("o_orderpriority")
    )


def parts_supplier_relationship(
    t: Tables,
    brand: str = "Brand#45",
    type_prefix: str = "MEDIUM POLISHED",
    sizes: tuple[int, ...] = (49, 14, 23, 45, 19, 3, 36, 9),
) -> DataFrame:
    """Suppliers without complaints per brand, type and size, leaving out one brand and one type."""
    wanted = (F.col("p_brand") != brand) & ~F.col("p_type").startswith(type_prefix) & F.col("p_size").isin(list(sizes))
    parts = t["part"].where(wanted).select("p_partkey", "p_brand", "p_type", "p_size")
    complaints = t["supplier"].where(F.col("s_comment").like("%Customer%Complaints%")).select("s_suppkey")
    return (
        t["partsupp"]
        .select("ps_partkey", "ps_suppkey")
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"))
        .join(complaints, F.col("ps_suppkey") == F.col("s_suppkey"), "left_anti")
        .groupBy("p_brand", "p_type", "p_size")
        .agg(F.count_distinct("ps_suppkey").alias("supplier_cnt"))
        .orderBy(F.desc("supplier_cnt"), "p_brand", "p_type", "p_size")
    )


def waiting_suppliers(t: Tables, nation: str = "FENWARD") -> DataFrame:
    """Suppliers of a nation that most often were the only late one in an order with several suppliers.

    One aggregation per order finds its only late supplier, so order lines are read once.
    """
    late = F.when(F.col("l_receiptdate") > F.col("l_commitdate"), F.col("l_suppkey"))
    blamed = (
        t["lineitem"]
        .groupBy("l_orderkey")
        .agg(
            (F.min("l_suppkey") != F.max("l_suppkey")).alias("several"),
            F.min(late).alias("late_suppkey"),
            F.max(late).alias("last_late"),
            F.count(late).alias("late_lines"),
        )
        .where(F.col("several") & (F.col("late_suppkey") == F.col("last_late")))
    )
    chosen = _fixed(t["nation"].where(F.col("n_name") == nation).select("n_nationkey"))
    suppliers = t["supplier"].join(chosen, F.col("s_nationkey") == F.col("n_nationkey")).select("s_suppkey", "s_name")
    finished = t["orders"].where(F.col("o_orderstatus") == "F").select("o_orderkey")
    return (
        blamed.join(suppliers, F.col("late_suppkey") == F.col("s_suppkey"))
        .join(finished, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("s_name")
        .agg(F.sum("late_lines").alias("numwait"))
        .orderBy(F.desc("numwait"), "s_name")
        .limit(100)
    )


def global_sales_opportunity(t: Tables, codes: tuple[str, ...] = ("13", "31", "23", "29", "30", "18", "17")) -> DataFrame:
    """Customers with an above-average balance who never ordered, per country code of their phone."""
    customers = t["customer"].select("c_custkey", "c_acctbal", F.substring("c_phone", 1, 2).alias("cntrycode"))
    customers = customers.where(F.col("cntrycode").isin(list(codes)))
    average = customers.where(F.col("c_acctbal") > 0).agg(F.avg("c_acctbal").alias("average"))
    return (
        customers.join(F.broadcast(average), F.col("c_acctbal") > F.col("average"))
        .join(t["orders"].select("o_custkey"), F.col("c_custkey") == F.col("o_custkey"), "left_anti")
        .groupBy("cntrycode")
        .agg(F.count(F.lit(1)).alias("numcust"), _dbl(F.sum("c_acctbal")).alias("totacctbal"))
        .orderBy("cntrycode")
    )
