"""Run a sale campaign: write a table of discounted prices, then update the list prices."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from stowline.functions.money import apply_discount
from stowline.schemas.shop import PRICE_TYPE
from stowline.sources.stored_table import StoredTable


@dataclass(frozen=True)
class Campaign:
    """Price multipliers by category, and new list prices by product id to apply afterwards."""

    name: str
    factors: Mapping[str, Decimal]
    list_prices: Mapping[int, Decimal] = field(default_factory=dict)


def run_campaign(campaign: Campaign, products: StoredTable, sale: StoredTable) -> None:
    """Create the sale table from the first category, append the others, then update list prices.

    Each step is one write with an idempotency token based on the campaign name. A rerun skips
    completed steps, so it never discounts a price that the campaign itself has updated.
    """
    for _ in iter_campaign_steps(campaign, products, sale):
        continue


def iter_campaign_steps(
    campaign: Campaign, products: StoredTable, sale: StoredTable
) -> Iterator[str]:
    """Run the campaign, yielding "created", "appended" or "updated" after each write."""
    products_df = products.read()
    for step, (category, factor) in enumerate(campaign.factors.items()):
        sale_price = (
            apply_discount(col("listprice"), factor).cast(PRICE_TYPE).alias("saleprice")
        )
        sale_df = products_df.where(col("category") == category).select(
            "productid", sale_price
        )
        write = sale.append if step else sale.replace
        write(sale_df, token=f"{campaign.name}.{step}")
        yield "appended" if step else "created"
    if campaign.list_prices:
        price_map = create_map(
            *map(lit, chain.from_iterable(campaign.list_prices.items()))
        )
        products.update(
            col("productid").isin(*campaign.list_prices),
            {
                "listprice": price_map.cast(f"map<bigint, {PRICE_TYPE}>")[
                    col("productid")
                ]
            },
            token=campaign.name,
        )
        yield "updated"


def build_price_list(products: StoredTable, sale: StoredTable) -> DataFrame:
    """Return each product's list price, ``on_sale`` flag and sale price."""
    sale_df = sale.read().withColumn("offered", lit(True))
    on_sale = col("offered").isNotNull().alias("on_sale")
    joined_df = products.read().join(sale_df, "productid", "left")
    return joined_df.select("productid", "listprice", on_sale, "saleprice")
