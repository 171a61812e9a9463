"""Schemas for the reports' raw input tables, each a ``<name>.parquet`` in the data directory."""

from stowline.schemas import feeds, flights, reviews, shop, wholesale

SCHEMAS = {
    "shop_customers": shop.CUSTOMERS.schema,
    "shop_products": shop.PRODUCTS.schema,
    "shop_orders": shop.ORDERS.schema,
    "products": wholesale.PRODUCT_FILE_SCHEMA,
    "order_details": f"{wholesale.ORDER_LINE_FILE_SCHEMA}, shard int",
    "trade_customers": wholesale.CUSTOMER_FILE_SCHEMA,
    "trade_orders": wholesale.ORDERS.schema,
    "flights": flights.FLIGHTS.schema,
    "product_reviews": f"{reviews.FILE_SCHEMA}, folder string",
    "store_batches": feeds.WRITE_REQUESTS_SCHEMA,
    "stream_records": feeds.RECORDS_SCHEMA,
    "memory_samples": feeds.MEMORY_SAMPLES_SCHEMA,
}
