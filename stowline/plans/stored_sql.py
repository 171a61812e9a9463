"""DuckDB SQL for the expected results of the reports that write tables."""

from stowline.plans.sql_parts import DISCOUNT, QUANTITY, SAMPLES_WITH_USAGE, UNIT_PRICE

SHOP_LOAD_OUTCOMES = """
WITH screened AS (
    SELECT customerid,
           CASE WHEN customerid IS NULL THEN 'null_key'
                WHEN greatest(length(lastname), length(firstname), length(city)) > 255
                     OR length(state) > 2 THEN 'too_long'
                WHEN row_number() OVER (PARTITION BY customerid, lastname, firstname, city, state)
                     > 1 THEN 'repeated_row' END AS fault
    FROM shop_customers
), customers AS (
    SELECT customerid,
           coalesce(fault, CASE WHEN count_if(fault IS NULL) OVER (PARTITION BY customerid) > 1
                                THEN 'key_conflict' ELSE 'loaded' END) AS outcome
    FROM screened
), outcomes AS (
    SELECT 'shop_customers' AS table_name, outcome FROM customers
    UNION ALL
    SELECT 'shop_products',
           CASE WHEN length(name) > 100 OR length(sizes) > 100 OR length(category) > 50
                THEN 'too_long' ELSE 'loaded' END
    FROM shop_products
    UNION ALL
    SELECT 'shop_orders',
           CASE WHEN customerid IS NULL
                  OR customerid IN (SELECT customerid FROM customers WHERE outcome = 'loaded')
                THEN 'loaded' ELSE 'unknown_customer' END
    FROM shop_orders
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
"""

PRICE_LIST_AFTER_SALE = """
SELECT productid,
       CASE WHEN productid IN (545, 549) THEN 29.95 ELSE p.listprice END::DECIMAL(10, 2)
           AS listprice,
       factor IS NOT NULL AS on_sale,
       round(p.listprice * factor, 2)::DECIMAL(10, 2) AS saleprice
FROM shop_products p
LEFT JOIN (VALUES ('Accessories', 0.70), ('Mens', 0.75)) markdowns(category, factor)
USING (category)
"""

FEBRUARY_ORDERS = (
    "SELECT * FROM shop_orders WHERE year(orderdate) = 2024 AND month(orderdate) = 2"
)

CUSTOMERS_AT_LOCATION = (
    "SELECT * FROM shop_customers WHERE city = 'Miami' AND state = 'FL'"
)

ORDER_TOTALS_BY_COUNTRY = """
SELECT nullif(ship_country, '') AS ship_country, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_orders, sum(freight)::DECIMAL(38, 2) AS total_freight,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM trade_orders GROUP BY 1
"""

TYPED_ORDER_LINES = f"""
WITH typed AS (
    SELECT orderid, productid, {UNIT_PRICE} AS unitprice, {QUANTITY} AS quantity,
           {DISCOUNT} AS discount, shard
    FROM order_details
), judged AS (
    SELECT *, concat_ws(',', if(orderid IS NULL, 'orderid', NULL),
                             if(productid IS NULL, 'productid', NULL),
                             if(unitprice IS NULL, 'unitprice', NULL),
                             if(quantity IS NULL, 'quantity', NULL),
                             if(discount IS NULL, 'discount', NULL)) AS bad_columns
    FROM typed
)
SELECT * EXCLUDE (bad_columns), bad_columns = '' AS accepted, bad_columns FROM judged
"""

MEMORY_USAGE_POINTS = f"""
SELECT 'Custom/Memory' AS namespace, 'MemUsage' AS metric_name, instance_id, sampled_at,
       usage AS metric_value, 'Percent' AS unit
FROM {SAMPLES_WITH_USAGE} WHERE usage IS NOT NULL
"""

SALE_TABLES_BY_STAGE = """
WITH sale AS (
    SELECT productid, category,
           round(listprice * if(category = 'Mens', 0.75, 0.70), 2)::DECIMAL(10, 2) AS price
    FROM shop_products WHERE category IN ('Accessories', 'Mens'))
SELECT 'created' AS stage, 'SaleProducts' AS table_name, productid, price
FROM sale WHERE category = 'Accessories'
UNION ALL SELECT 'appended', 'SaleProducts', productid, price FROM sale
UNION ALL SELECT 'updated', 'Product', productid, if(productid IN (545, 549), 29.95, listprice)
FROM shop_products
"""

PRIMARY_KEY_STEPS = """
WITH keys AS (
    SELECT customerid, count(*) AS n, customerid IS NULL OR count(*) > 1 AS offends
    FROM shop_customers GROUP BY 1
), counts AS (
    SELECT coalesce(sum(n) FILTER (offends), 0)::BIGINT AS bad,
           count(*) FILTER (NOT offends) AS good, count(customerid) FILTER (offends) AS shared
    FROM keys)
SELECT 1 AS step, bad = 0 AS accepted, bad AS offending_rows, good + bad AS rows_after,
       bad = 0 AS has_key FROM counts
UNION ALL SELECT 2, true, bad, good, bad = 0 FROM counts
UNION ALL SELECT 3, true, 0, good, true FROM counts
UNION ALL SELECT 4, bad = 0, bad, good, true FROM counts
UNION ALL SELECT 5, true, 0, good + shared, true FROM counts
UNION ALL SELECT 6, shared = 0, shared, good + shared, true FROM counts
"""

SALES_WITH_DETAILS = f"""
WITH lines AS (
    SELECT orderid, productid, {UNIT_PRICE} AS unitprice, {QUANTITY} AS quantity,
           {DISCOUNT} AS discount
    FROM order_details
), orders AS (
    SELECT DISTINCT ON (order_id) order_id AS orderid, order_date, customer_id, ship_country
    FROM trade_orders ORDER BY order_date, customer_id, ship_country
), articles AS (
    SELECT DISTINCT ON (productid) productid, categoryid, productname
    FROM products ORDER BY categoryid, productname
), customers AS (
    SELECT customerid AS customer_id, min(companyname) AS companyname
    FROM trade_customers GROUP BY 1)
SELECT orderid, productid, unitprice, quantity, discount,
       (unitprice::DECIMAL(24, 2) * quantity * (1 - discount))::DECIMAL(38, 4) AS net_value,
       order_date, date_trunc('month', order_date)::DATE AS order_month, customer_id, ship_country,
       categoryid, productname, companyname
FROM lines LEFT JOIN orders USING (orderid) LEFT JOIN articles USING (productid)
     LEFT JOIN customers USING (customer_id)
WHERE net_value IS NOT NULL
"""
