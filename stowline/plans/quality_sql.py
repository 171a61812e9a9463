"""DuckDB reference queries for the data quality audits."""

from stowline.plans.sql_parts import DISCOUNT, QUANTITY, UNIT_PRICE

_REQUIRED_COLUMNS = {
    "products": ("productid", "productname", "discontinued"),
    "order_details": ("orderid", "productid", "unitprice", "quantity", "discount"),
    "trade_customers": ("customerid", "companyname"),
    "trade_orders": ("order_id",),
    "shop_customers": ("customerid",),
}

_MAX_LENGTHS = {
    "shop_customers": {"lastname": 255, "firstname": 255, "city": 255, "state": 2},
    "products": {"productname": 40, "quantityperunit": 20},
    "trade_customers": {
        "customerid": 40,
        "companyname": 40,
        "contactname": 30,
        "contacttitle": 30,
        "address": 60,
        "city": 15,
        "region": 15,
        "postalcode": 10,
        "country": 15,
        "phone": 24,
    },
}

_PRIMARY_KEYS = {
    "shop_customers": "customerid",
    "products": "productid",
    "trade_customers": "customerid",
    "trade_orders": "order_id",
    "order_details": "orderid, productid",
}

_FOREIGN_KEYS = (
    ("shop_orders", "customerid", "shop_customers", "customerid"),
    ("order_details", "productid", "products", "productid"),
    ("order_details", "orderid", "trade_orders", "order_id"),
    ("trade_orders", "customer_id", "trade_customers", "customerid"),
)

NOT_NULL_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(*) = count({column}) AS passed
        FROM {table}"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS cell_value,
               {limit} AS max_length, length({column})::INT AS actual_length, count(*) AS row_count
        FROM {table} WHERE length({column}) > {limit} GROUP BY {column}"""
    for table, limits in _MAX_LENGTHS.items()
    for column, limit in limits.items()
)

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, parts[1] AS key_1, parts[2] AS key_2,
               if(list_count(parts) < len(parts), 'null_key', 'duplicate_key') AS violation,
               row_count
        FROM (SELECT [{key}]::VARCHAR[] AS parts, count(*) AS row_count FROM {table} GROUP BY 1)
        WHERE row_count > 1 OR violation = 'null_key'"""
    for table, key in _PRIMARY_KEYS.items()
)

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{column}' AS column_name,
               c.{column}::VARCHAR AS missing_key, count(*) AS row_count
        FROM {child} c
        WHERE c.{column} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})
        GROUP BY c.{column}""" for child, column, parent, key in _FOREIGN_KEYS
)

_ORDER_LINE_VALUES = {
    "orderid": "orderid",
    "productid": "productid",
    "unitprice": UNIT_PRICE,
    "quantity": QUANTITY,
    "discount": DISCOUNT,
}

ORDER_LINE_ERRORS = " UNION ALL ".join(
    f"""
    SELECT shard, '{column}' AS column_name, if({column} IS NULL, 'missing', 'malformed') AS fault,
           count(*) AS row_count
    FROM order_details WHERE {value} IS NULL GROUP BY ALL"""
    for column, value in _ORDER_LINE_VALUES.items()
)
