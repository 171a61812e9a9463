"""Table schemas for the clothing shop database."""

from stowline.schemas.spec import Field, ForeignKey, TableSpec

PRICE_TYPE = "decimal(10,2)"

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customerid", "bigint", required=True),
        Field("lastname", max_length=255),
        Field("firstname", max_length=255),
        Field("city", max_length=255),
        Field("state", max_length=2),
    ),
    primary_key=("customerid",),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("productid", "bigint", required=True),
        Field("name", max_length=100),
        Field("listprice", PRICE_TYPE),
        Field("sizes", max_length=100),
        Field("category", max_length=50),
    ),
    primary_key=("productid",),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("orderid", "bigint", required=True),
        Field("customerid", "bigint"),
        Field("subtotal", "decimal(19,2)"),
        Field("delivery", "decimal(6,2)", default="0.00"),
        Field("orderdate", "date", default="CURRENT_DATE()"),
        Field("shipdate", "date"),
        Field("deliverydate", "date"),
    ),
    primary_key=("orderid",),
    foreign_keys=(ForeignKey("customerid", "customers"),),
)
