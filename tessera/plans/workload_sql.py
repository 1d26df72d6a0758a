"""Reference SQL for the workload queries at their default parameters.

Plain SQL over views named like the stored tables (``tpch_lineitem`` ...),
used by the test suite to check the DataFrame plans with an independent
engine. Money is summed as decimals and cast to double last, as in the plans.
"""

PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus,
       CAST(sum(l_quantity) AS DOUBLE) AS sum_qty,
       CAST(sum(l_extendedprice) AS DOUBLE) AS sum_base_price,
       CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS sum_disc_price,
       CAST(sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS DOUBLE) AS sum_charge,
       CAST(sum(l_quantity) AS DOUBLE) / count(l_quantity) AS avg_qty,
       CAST(sum(l_extendedprice) AS DOUBLE) / count(l_extendedprice) AS avg_price,
       CAST(sum(l_discount) AS DOUBLE) / count(l_discount) AS avg_disc,
       CAST(count(*) AS BIGINT) AS count_order
FROM tpch_lineitem
WHERE l_shipdate <= DATE '1998-09-02'
GROUP BY l_returnflag, l_linestatus
ORDER BY l_returnflag, l_linestatus
"""

SHIPPING_PRIORITY_SQL = """
SELECT l_orderkey, CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue,
       o_orderdate, o_shippriority
FROM tpch_customer, tpch_orders, tpch_lineitem
WHERE c_mktsegment = 'BUILDING' AND c_custkey = o_custkey AND l_orderkey = o_orderkey
  AND o_orderdate < DATE '1995-03-15' AND l_shipdate > DATE '1995-03-15'
GROUP BY l_orderkey, o_orderdate, o_shippriority
ORDER BY sum(l_extendedprice * (1 - l_discount)) DESC NULLS LAST, o_orderdate, l_orderkey
LIMIT 10
"""

LOCAL_SUPPLIER_VOLUME_SQL = """
SELECT n_name, CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue
FROM tpch_customer, tpch_orders, tpch_lineitem, tpch_supplier, tpch_nation, tpch_region
WHERE c_custkey = o_custkey AND l_orderkey = o_orderkey AND l_suppkey = s_suppkey
  AND c_nationkey = s_nationkey AND s_nationkey = n_nationkey AND n_regionkey = r_regionkey
  AND r_name = 'CELDORIA' AND o_orderdate >= DATE '1994-01-01' AND o_orderdate < DATE '1995-01-01'
GROUP BY n_name
ORDER BY revenue DESC
"""

FORECAST_REVENUE_CHANGE_SQL = """
SELECT CAST(sum(l_extendedprice * l_discount) AS DOUBLE) AS revenue
FROM tpch_lineitem
WHERE l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'
  AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
"""

VOLUME_SHIPPING_SQL = """
SELECT supp_nation, cust_nation, l_year, CAST(sum(volume) AS DOUBLE) AS revenue
FROM (
  SELECT n1.n_name AS supp_nation, n2.n_name AS cust_nation,
         CAST(extract(year FROM l_shipdate) AS INTEGER) AS l_year,
         l_extendedprice * (1 - l_discount) AS volume
  FROM tpch_supplier, tpch_lineitem, tpch_orders, tpch_customer, tpch_nation n1, tpch_nation n2
  WHERE s_suppkey = l_suppkey AND o_orderkey = l_orderkey AND c_custkey = o_custkey
    AND s_nationkey = n1.n_nationkey AND c_nationkey = n2.n_nationkey
    AND ((n1.n_name = 'FENWARD' AND n2.n_name = 'GALMERE') OR (n1.n_name = 'GALMERE' AND n2.n_name = 'FENWARD'))
    AND l_shipdate BETWEEN DATE '1995-01-01' AND DATE '1996-12-31'
) shipping
GROUP BY supp_nation, cust_nation, l_year
ORDER BY supp_nation, cust_nation, l_year
"""

NATIONAL_MARKET_SHARE_SQL = """
SELECT o_year,
       CAST(sum(CASE WHEN nation = 'BELMORA' THEN volume ELSE 0 END) AS DOUBLE)
         / CAST(sum(volume) AS DOUBLE) AS mkt_share
FROM (
  SELECT CAST(extract(year FROM o_orderdate) AS INTEGER) AS o_year,
         l_extendedprice * (1 - l_discount) AS volume, n2.n_name AS nation
  FROM tpch_part, tpch_supplier, tpch_lineitem, tpch_orders, tpch_customer,
       tpch_nation n1, tpch_nation n2, tpch_region
  WHERE p_partkey = l_partkey AND s_suppkey = l_suppkey AND l_orderkey = o_orderkey
    AND o_custkey = c_custkey AND c_nationkey = n1.n_nationkey AND n1.n_regionkey = r_regionkey
    AND r_name = 'BRUNMARK' AND s_nationkey = n2.n_nationkey
    AND o_orderdate BETWEEN DATE '1995-01-01' AND DATE '1996-12-31'
    AND p_type = 'ECONOMY ANODIZED STEEL'
) all_nations
GROUP BY o_year
ORDER BY o_year
"""

PRODUCT_TYPE_PROFIT_SQL = """
SELECT nation, o_year, CAST(sum(amount) AS DOUBLE) AS sum_profit
FROM (
  SELECT n_name AS nation, CAST(extract(year FROM o_orderdate) AS INTEGER) AS o_year,
         l_extendedprice * (1 - l_discount) - ps_supplycost * l_quantity AS amount
  FROM tpch_part, tpch_supplier, tpch_lineitem, tpch_partsupp, tpch_orders, tpch_nation
  WHERE s_suppkey = l_suppkey AND ps_suppkey = l_suppkey AND ps_partkey = l_partkey
    AND p_partkey = l_partkey AND o_orderkey = l_orderkey AND s_nationkey = n_nationkey
    AND p_name LIKE '%green%'
) profit
GROUP BY nation, o_year
ORDER BY nation, o_year DESC
"""

RETURNED_ITEM_REPORTING_SQL = """
SELECT c_custkey, c_name, CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue,
       CAST(c_acctbal AS DOUBLE) AS c_acctbal, n_name, c_address, c_phone, c_comment
FROM tpch_customer, tpch_orders, tpch_lineitem, tpch_nation
WHERE c_custkey = o_custkey AND l_orderkey = o_orderkey
  AND o_orderdate >= DATE '1993-10-01' AND o_orderdate < DATE '1994-01-01'
  AND l_returnflag = 'R' AND c_nationkey = n_nationkey
GROUP BY c_custkey, c_name, c_acctbal, c_phone, n_name, c_address, c_comment
ORDER BY sum(l_extendedprice * (1 - l_discount)) DESC NULLS LAST, c_custkey
LIMIT 20
"""

IMPORTANT_STOCK_SQL = """
WITH stock AS (
  SELECT ps_partkey, ps_supplycost * ps_availqty AS term
  FROM tpch_partsupp, tpch_supplier, tpch_nation
  WHERE ps_suppkey = s_suppkey AND s_nationkey = n_nationkey AND n_name = 'HOLSTRAVA'
)
SELECT ps_partkey, CAST(sum(term) AS DOUBLE) AS value
FROM stock
GROUP BY ps_partkey
HAVING sum(term) > (SELECT sum(term) * 0.0001 FROM stock)
ORDER BY value DESC
"""

SHIPPING_MODES_PRIORITY_SQL = """
SELECT l_shipmode,
       CAST(count(*) FILTER (WHERE o_orderpriority IN ('1-URGENT', '2-HIGH')) AS BIGINT) AS high_line_count,
       CAST(count(*) FILTER (WHERE o_orderpriority NOT IN ('1-URGENT', '2-HIGH')) AS BIGINT) AS low_line_count
FROM tpch_orders, tpch_lineitem
WHERE o_orderkey = l_orderkey AND l_shipmode IN ('MAIL', 'SHIP')
  AND l_commitdate < l_receiptdate AND l_shipdate < l_commitdate
  AND l_receiptdate >= DATE '1994-01-01' AND l_receiptdate < DATE '1995-01-01'
GROUP BY l_shipmode
ORDER BY l_shipmode
"""

SHIPPING_MODES_PRIORITY_DECODE_SQL = """
SELECT l_shipmode,
       CAST(sum(CASE WHEN o_orderpriority IN ('1-URGENT', '2-HIGH') THEN 1 ELSE 0 END) AS BIGINT) AS high_line_count,
       CAST(sum(CASE WHEN o_orderpriority IN ('1-URGENT', '2-HIGH') THEN 0 ELSE 1 END) AS BIGINT) AS low_line_count
FROM tpch_orders, tpch_lineitem
WHERE o_orderkey = l_orderkey AND l_shipmode IN ('MAIL', 'SHIP')
  AND l_commitdate < l_receiptdate AND l_shipdate < l_commitdate
  AND l_receiptdate >= DATE '1994-01-01' AND l_receiptdate < DATE '1995-01-01'
GROUP BY l_shipmode
ORDER BY l_shipmode
"""

CUSTOMER_DISTRIBUTION_SQL = """
SELECT CAST(c_count AS BIGINT) AS c_count, CAST(count(*) AS BIGINT) AS custdist
FROM (
  SELECT c_custkey, count(o_orderkey) AS c_count
  FROM tpch_customer LEFT OUTER JOIN tpch_orders
    ON c_custkey = o_custkey AND o_comment NOT LIKE '%special%requests%'
  GROUP BY c_custkey
) c_orders
GROUP BY c_count
ORDER BY custdist DESC, c_count DESC
"""

PROMOTION_EFFECT_SQL = """
SELECT 100.0 * CAST(sum(CASE WHEN p_type LIKE 'PROMO%' THEN l_extendedprice * (1 - l_discount) ELSE 0 END) AS DOUBLE)
       / CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS promo_revenue
FROM tpch_lineitem, tpch_part
WHERE l_partkey = p_partkey AND l_shipdate >= DATE '1995-09-01' AND l_shipdate < DATE '1995-10-01'
"""

TOP_SUPPLIER_SQL = """
WITH revenue AS (
  SELECT l_suppkey AS supplier_no, sum(l_extendedprice * (1 - l_discount)) AS total_revenue
  FROM tpch_lineitem
  WHERE l_shipdate >= DATE '1996-01-01' AND l_shipdate < DATE '1996-04-01'
  GROUP BY l_suppkey
)
SELECT s_suppkey, s_name, s_address, s_phone, CAST(total_revenue AS DOUBLE) AS total_revenue
FROM tpch_supplier, revenue
WHERE s_suppkey = supplier_no AND total_revenue = (SELECT max(total_revenue) FROM revenue)
ORDER BY s_suppkey
"""

SMALL_QUANTITY_ORDER_REVENUE_SQL = """
SELECT CAST(sum(l_extendedprice) AS DOUBLE) / 7.0 AS avg_yearly
FROM tpch_lineitem, tpch_part
WHERE p_partkey = l_partkey AND p_brand = 'Brand#23' AND p_container = 'MED BOX'
  AND l_quantity < (SELECT 0.2 * avg(l_quantity) FROM tpch_lineitem l2 WHERE l2.l_partkey = p_partkey)
"""

LARGE_VOLUME_CUSTOMER_SQL = """
SELECT c_name, c_custkey, o_orderkey, o_orderdate, CAST(o_totalprice AS DOUBLE) AS o_totalprice,
       CAST(sum(l_quantity) AS DOUBLE) AS sum_qty
FROM tpch_customer, tpch_orders, tpch_lineitem
WHERE o_orderkey IN (SELECT l_orderkey FROM tpch_lineitem GROUP BY l_orderkey HAVING sum(l_quantity) > 300)
  AND c_custkey = o_custkey AND o_orderkey = l_orderkey
GROUP BY c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice
ORDER BY o_totalprice DESC, o_orderdate, o_orderkey
LIMIT 100
"""

DISCOUNTED_REVENUE_SQL = """
SELECT CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue
FROM tpch_lineitem, tpch_part
WHERE (p_partkey = l_partkey AND p_brand = 'Brand#12'
       AND p_container IN ('SM CASE', 'SM BOX', 'SM PACK', 'SM PKG')
       AND l_quantity >= 1 AND l_quantity <= 11 AND p_size BETWEEN 1 AND 5
       AND l_shipmode IN ('AIR', 'AIR REG') AND l_shipinstruct = 'DELIVER IN PERSON')
   OR (p_partkey = l_partkey AND p_brand = 'Brand#23'
       AND p_container IN ('MED BAG', 'MED BOX', 'MED PKG', 'MED PACK')
       AND l_quantity >= 10 AND l_quantity <= 20 AND p_size BETWEEN 1 AND 10
       AND l_shipmode IN ('AIR', 'AIR REG') AND l_shipinstruct = 'DELIVER IN PERSON')
   OR (p_partkey = l_partkey AND p_brand = 'Brand#34'
       AND p_container IN ('LG CASE', 'LG BOX', 'LG PACK', 'LG PKG')
       AND l_quantity >= 20 AND l_quantity <= 30 AND p_size BETWEEN 1 AND 15
       AND l_shipmode IN ('AIR', 'AIR REG') AND l_shipinstruct = 'DELIVER IN PERSON')
"""

POTENTIAL_PART_PROMOTION_SQL = """
SELECT s_name, s_address
FROM tpch_supplier, tpch_nation
WHERE s_suppkey IN (
    SELECT ps_suppkey FROM tpch_partsupp
    WHERE ps_partkey IN (SELECT p_partkey FROM tpch_part WHERE p_name LIKE 'forest%')
      AND ps_availqty > (
        SELECT 0.5 * sum(l_quantity) FROM tpch_lineitem
        WHERE l_partkey = ps_partkey AND l_suppkey = ps_suppkey
          AND l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'))
  AND s_nationkey = n_nationkey AND n_name = 'JORVATH'
ORDER BY s_name
"""

MINIMUM_COST_SUPPLIER_SQL = """
WITH offers AS (
    SELECT * FROM tpch_part, tpch_partsupp, tpch_supplier, tpch_nation, tpch_region
    WHERE p_partkey = ps_partkey AND s_suppkey = ps_suppkey AND s_nationkey = n_nationkey
      AND n_regionkey = r_regionkey AND r_name = 'ALTAVERA' AND p_size = 15 AND p_type LIKE '%BRASS')
SELECT CAST(s_acctbal AS DOUBLE), s_name, n_name, p_partkey, p_mfgr, s_address, s_phone, s_comment
FROM offers o
WHERE ps_supplycost = (SELECT min(ps_supplycost) FROM offers i WHERE i.p_partkey = o.p_partkey)
ORDER BY s_acctbal DESC, n_name, s_name, p_partkey, s_suppkey LIMIT 100
"""

ORDER_PRIORITY_CHECK_SQL = """
SELECT o_orderpriority, count(*) AS order_count
FROM tpch_orders
WHERE o_orderdate >= DATE '1993-07-01' AND o_orderdate < DATE '1993-10-01'
  AND EXISTS (SELECT 1 FROM tpch_lineitem WHERE l_orderkey = o_orderkey AND l_commitdate < l_receiptdate)
GROUP BY o_orderpriority ORDER BY o_orderpriority NULLS FIRST
"""

PARTS_SUPPLIER_RELATIONSHIP_SQL = """
SELECT p_brand, p_type, p_size, count(DISTINCT ps_suppkey) AS supplier_cnt
FROM tpch_partsupp, tpch_part
WHERE p_partkey = ps_partkey AND p_brand <> 'Brand#45' AND p_type NOT LIKE 'MEDIUM POLISHED%'
  AND p_size IN (49, 14, 23, 45, 19, 3, 36, 9)
  AND ps_suppkey NOT IN (SELECT s_suppkey FROM tpch_supplier WHERE s_comment LIKE '%Customer%Complaints%')
GROUP BY p_brand, p_type, p_size ORDER BY supplier_cnt DESC, p_brand, p_type, p_size
"""

WAITING_SUPPLIERS_SQL = """
SELECT s_name, count(*) AS numwait
FROM tpch_supplier, tpch_lineitem l, tpch_orders, tpch_nation
WHERE s_suppkey = l.l_suppkey AND o_orderkey = l.l_orderkey AND o_orderstatus = 'F'
  AND l.l_receiptdate > l.l_commitdate AND s_nationkey = n_nationkey AND n_name = 'FENWARD'
  AND EXISTS (SELECT 1 FROM tpch_lineitem x WHERE x.l_orderkey = l.l_orderkey AND x.l_suppkey <> l.l_suppkey)
  AND NOT EXISTS (SELECT 1 FROM tpch_lineitem y WHERE y.l_orderkey = l.l_orderkey
                  AND y.l_suppkey <> l.l_suppkey AND y.l_receiptdate > y.l_commitdate)
GROUP BY s_name ORDER BY numwait DESC, s_name LIMIT 100
"""

GLOBAL_SALES_OPPORTUNITY_SQL = """
WITH chosen AS (
    SELECT *, substr(c_phone, 1, 2) AS cntrycode FROM tpch_customer
    WHERE substr(c_phone, 1, 2) IN ('13', '31', '23', '29', '30', '18', '17'))
SELECT cntrycode, count(*) AS numcust, CAST(sum(c_acctbal) AS DOUBLE) AS totacctbal
FROM chosen
WHERE c_acctbal > (SELECT avg(c_acctbal) FROM chosen WHERE c_acctbal > 0)
  AND NOT EXISTS (SELECT 1 FROM tpch_orders WHERE o_custkey = c_custkey)
GROUP BY cntrycode ORDER BY cntrycode
"""
