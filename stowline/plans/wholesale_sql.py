"""DuckDB SQL equivalents of the wholesale sales reports."""

from stowline.plans.sql_parts import DISCOUNT, QUANTITY, UNIT_PRICE

_PRICED_LINES = f"""(
SELECT orderid, productid, units, price::DECIMAL(24, 2) * units * (1 - rebate) AS net
FROM (SELECT orderid, productid, {QUANTITY} AS units, {UNIT_PRICE} AS price, {DISCOUNT} AS rebate
      FROM order_details)
WHERE net IS NOT NULL)"""

MONTHLY_CATEGORY_NET_SALES = f"""
SELECT order_month, categoryid, count(*) AS line_count, sum(units)::BIGINT AS units,
       sum(net)::DECIMAL(38, 4) AS net_sales
FROM (
    SELECT units, net,
           (SELECT date_trunc('month', min(order_date))::DATE FROM trade_orders
            WHERE order_id = l.orderid) AS order_month,
           (SELECT min(categoryid) FROM products p WHERE p.productid = l.productid) AS categoryid
    FROM {_PRICED_LINES} l
)
GROUP BY order_month, categoryid
"""

TOP_PRODUCTS_BY_COUNTRY = f"""
WITH lines AS (
    SELECT (SELECT min(ship_country) FROM trade_orders WHERE order_id = orderid) AS ship_country,
           productid, {QUANTITY} AS units
    FROM order_details
)
SELECT ship_country,
       (row_number() OVER (PARTITION BY ship_country ORDER BY sum(units) DESC, productid))::INT
           AS sales_rank,
       productid, sum(units)::BIGINT AS total_units_sold
FROM lines WHERE ship_country IS NOT NULL AND productid IS NOT NULL AND units IS NOT NULL
GROUP BY ship_country, productid
QUALIFY sales_rank <= 10
"""

TOP_CUSTOMERS_BY_NET_SALES = f"""
WITH lines AS (
    SELECT (SELECT min(customer_id) FROM trade_orders WHERE order_id = orderid) AS customer_id, *
    FROM {_PRICED_LINES}
), totals AS (
    SELECT customer_id, count(DISTINCT orderid) AS order_count,
           sum(net)::DECIMAL(38, 4) AS net_sales
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id,
       (SELECT min(companyname) FROM trade_customers WHERE customerid = customer_id) AS companyname,
       order_count, net_sales
FROM totals ORDER BY net_sales DESC, customer_id LIMIT 10
"""

SHIPPER_PERFORMANCE = """
SELECT ship_via, count(*) AS order_count, count(*) - count(shipped_date) AS unshipped,
       count(*) FILTER (shipped_date > required_date) AS shipped_late,
       avg(shipped_date - order_date) AS avg_days_to_ship,
       max(shipped_date - order_date)::INT AS max_days_to_ship,
       sum(freight)::DECIMAL(38, 2) AS total_freight
FROM (SELECT DISTINCT * FROM trade_orders) GROUP BY ship_via
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH held AS (
    SELECT orderid, productid, count(*) OVER (PARTITION BY productid) AS orders
    FROM (SELECT DISTINCT orderid, productid FROM order_details
          WHERE orderid IS NOT NULL AND productid IS NOT NULL)
)
SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b
FROM held a JOIN held b ON a.orderid = b.orderid AND a.productid < b.productid
GROUP BY ALL HAVING count(*) >= 2
"""
