"""DuckDB reference queries for the shop reports."""

CUSTOMER_CITIES = "SELECT city, state FROM shop_customers"

CUSTOMER_LOCATIONS = "SELECT DISTINCT city, state FROM shop_customers"

CUSTOMERS_IN_CITY = """
SELECT 'city' AS rule_name, lastname, firstname FROM shop_customers WHERE city = 'Miami'
UNION ALL
SELECT 'city_and_state', lastname, firstname FROM shop_customers
WHERE city = 'Miami' AND state = 'FL'
"""

CUSTOMERS_BY_STATE_RULES = """
SELECT 'ny_or_fl' AS rule_name, lastname, firstname FROM shop_customers WHERE state IN ('NY', 'FL')
UNION ALL
SELECT 'not_ny', lastname, firstname FROM shop_customers WHERE state <> 'NY'
UNION ALL
SELECT 'ny_cities', lastname, firstname FROM shop_customers
WHERE state = 'NY' AND city IN ('New York', 'Albany')
"""

CUSTOMERS_BY_ID_RANGE = """
SELECT 'above' AS rule_name, lastname, firstname FROM shop_customers WHERE customerid > 500
UNION ALL
SELECT 'between', lastname, firstname FROM shop_customers WHERE customerid BETWEEN 200 AND 250
"""

CUSTOMERS_BY_NAME_PREFIX = (
    "SELECT * FROM shop_customers WHERE starts_with(lastname, 'A')"
)

CUSTOMERS_IN_LISTED_CITIES = """
SELECT * FROM shop_customers WHERE city IN ('New York', 'Atlanta', 'Chicago')
"""

CUSTOMER_FULL_NAMES = """
SELECT customerid, firstname || ' ' || lastname AS custname FROM shop_customers WHERE state = 'NY'
"""

PRODUCTS_WITHOUT_SIZES = "SELECT * FROM shop_products WHERE sizes IS NULL"

PRODUCTS_WITH_SIZES = "SELECT * FROM shop_products WHERE sizes IS NOT NULL"

PRODUCT_DEPARTMENTS = (
    "SELECT productid, name, category AS department FROM shop_products"
)

CATEGORY_AVERAGE_PRICE = """
SELECT avg(listprice)::DOUBLE AS avgprice FROM shop_products WHERE category = 'Womens'
"""

CATEGORY_PRODUCT_COUNT = """
SELECT count(productid) AS countaccessories FROM shop_products WHERE category = 'Accessories'
"""

PRODUCTS_PER_CATEGORY = """
SELECT category, count(*) AS countbycategory,
       row_number() OVER (ORDER BY category NULLS FIRST) AS sort_position
FROM shop_products GROUP BY category
"""

ORDERS_NEWEST_FIRST = """
SELECT *, row_number() OVER (ORDER BY orderdate DESC NULLS LAST, orderid DESC) AS sort_position
FROM shop_orders
"""

FEBRUARY_ORDER_TOTAL = """
SELECT sum(subtotal)::DECIMAL(38, 2) AS ordertotal FROM shop_orders
WHERE year(orderdate) = 2024 AND month(orderdate) = 2
"""

DELIVERY_WAIT_STATS = """
SELECT avg(days) AS avgcustwait, max(days)::INT AS maxcustwait, min(days)::INT AS mincustwait
FROM (SELECT deliverydate - orderdate AS days FROM shop_orders)
"""

_ORDERS_WITH_NAMES = (
    "SELECT orderid, firstname, lastname, orderdate FROM shop_customers"
)

CUSTOMER_ORDERS_INNER = f"{_ORDERS_WITH_NAMES} JOIN shop_orders USING (customerid)"

CUSTOMER_ORDERS_LEFT = f"{_ORDERS_WITH_NAMES} LEFT JOIN shop_orders USING (customerid)"

CUSTOMER_ORDERS_RIGHT = (
    f"{_ORDERS_WITH_NAMES} RIGHT JOIN shop_orders USING (customerid)"
)

CUSTOMER_SPEND_SUMMARY = """
SELECT customerid, count(orderid) AS order_count, sum(subtotal)::DECIMAL(38, 2) AS total_spent,
       min(orderdate) AS first_order, max(orderdate) AS last_order,
       avg(deliverydate - orderdate) AS avg_wait_days
FROM (SELECT DISTINCT customerid FROM shop_customers WHERE customerid IS NOT NULL)
LEFT JOIN shop_orders USING (customerid)
GROUP BY customerid
"""
