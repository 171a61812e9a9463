"""Schemas for the wholesale data warehouse and its source CSV exports.

IDs use bigint because real values exceed 32 bits. Monetary amounts use decimal for exact sums.
"""

from stowline.schemas.spec import Field, ForeignKey, TableSpec

MONEY_TYPE = "decimal(10,2)"
DISCOUNT_TYPE = "decimal(4,2)"
QUANTITY_TYPE = "smallint"

# Names match the export headers. Numeric measures are read as strings since they may be malformed.
PRODUCT_FILE_SCHEMA = (
    "productid bigint, productname string, supplierid bigint, categoryid bigint, "
    "quantityperunit string, unitprice string, unitsinstock string, unitsonorder string, "
    "reorderlevel string, discontinued string"
)
CUSTOMER_FILE_SCHEMA = (
    "customerid string, companyname string, contactname string, contacttitle string, "
    "address string, city string, region string, postalcode string, country string, "
    "phone string, fax string"
)
ORDER_LINE_FILE_SCHEMA = "orderid bigint, productid bigint, unitprice string, quantity string, discount string"

# Warehouse tables, with each column's type, maximum length and nullability.
CATEGORIES = TableSpec(
    "categories",
    (
        Field("category_id", "bigint", required=True),
        Field("category_name", required=True, max_length=15),
        Field("description"),
    ),
    primary_key=("category_id",),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", required=True, max_length=40),
        Field("company_name", required=True, max_length=40),
        Field("contact_name", max_length=30),
        Field("contact_title", max_length=30),
        Field("address", max_length=60),
        Field("city", max_length=15),
        Field("region", max_length=15),
        Field("postal_code", max_length=10),
        Field("country", max_length=15),
        Field("phone", max_length=24),
    ),
    primary_key=("customer_id",),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        Field("employee_id", "bigint", required=True),
        Field("last_name", required=True, max_length=20),
        Field("first_name", required=True, max_length=10),
        Field("title", max_length=30),
        Field("title_of_courtesy", max_length=25),
        Field("birth_date", "date"),
        Field("hire_date", "date"),
        Field("address", max_length=60),
        Field("city", max_length=15),
        Field("region", max_length=15),
        Field("postal_code", max_length=10),
        Field("country", max_length=15),
        Field("home_phone", max_length=24),
        Field("extension", max_length=4),
        Field("notes"),
        Field("reports_to", "bigint"),
        Field("photo_path", max_length=255),
        Field("salary", MONEY_TYPE),
    ),
    primary_key=("employee_id",),
)

ORDER_DETAILS = TableSpec(
    "order_details",
    (
        Field("order_id", "bigint", required=True),
        Field("product_id", "bigint", required=True),
        Field("unit_price", MONEY_TYPE, required=True),
        Field("quantity", QUANTITY_TYPE, required=True),
        Field("discount", DISCOUNT_TYPE, required=True),
    ),
    primary_key=("order_id", "product_id"),
    foreign_keys=(
        ForeignKey("order_id", "orders"),
        ForeignKey("product_id", "products"),
    ),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", "bigint", required=True),
        Field("customer_id"),
        Field("employee_id", "bigint"),
        Field("order_date", "date"),
        Field("required_date", "date"),
        Field("shipped_date", "date"),
        Field("ship_via", "bigint"),
        Field("freight", MONEY_TYPE),
        Field("ship_name", max_length=40),
        Field("ship_address", max_length=60),
        Field("ship_city", max_length=15),
        Field("ship_region", max_length=15),
        Field("ship_postal_code", max_length=10),
        Field("ship_country", max_length=15),
    ),
    primary_key=("order_id",),
    foreign_keys=(ForeignKey("customer_id", "customers"),),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", "bigint", required=True),
        Field("product_name", required=True, max_length=40),
        Field("supplier_id", "bigint"),
        Field("category_id", "bigint"),
        Field("quantity_per_unit", max_length=20),
        Field("unit_price", MONEY_TYPE),
        Field("units_in_stock", QUANTITY_TYPE),
        Field("units_on_order", QUANTITY_TYPE),
        Field("reorder_level", QUANTITY_TYPE),
        Field("discontinued", "int", required=True),
    ),
    primary_key=("product_id",),
)

SHIPPERS = TableSpec(
    "shippers",
    (
        Field("shipper_id", "bigint", required=True),
        Field("company_name", required=True, max_length=40),
        Field("phone", max_length=24),
    ),
    primary_key=("shipper_id",),
)

SUPPLIERS = TableSpec(
    "suppliers",
    (
        Field("supplier_id", "bigint", required=True),
        Field("company_name", required=True, max_length=40),
        Field("contact_name", max_length=30),
        Field("contact_title", max_length=30),
        Field("address", max_length=60),
        Field("city", max_length=15),
        Field("region", max_length=15),
        Field("postal_code", max_length=10),
        Field("country", max_length=15),
        Field("phone", max_length=24),
        Field("fax", max_length=24),
        Field("homepage"),
    ),
    primary_key=("supplier_id",),
)

TABLES = (
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)


def export_pattern(table: TableSpec) -> str:
    """Return a regex for a table's export file, directory or shards, optionally compressed."""
    stem = "orders_details" if table.name == ORDER_DETAILS.name else table.name
    return rf"{stem}\.csv(\.-?[0-9]+)?(\.gz|\.bz2)?"
