"""Generators for small test tables of edge-case values.

All data is synthetic, including the phone numbers, email addresses and deliberately malformed
text. Every table is skewed towards one hot key or one duplicated row.
"""

from __future__ import annotations

import base64
import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BIG_ID = 9_007_199_254_740_993

_BLANK_EDGE_CASES = [None, "", " ", " padded ", "tab\there", "NULL", "null", "#first"]
_CSV_EDGE_CASES = ['say "hi"', '"', '""', "a,b", "back\\", 'back\\"quote']
_CSV_EDGE_CASES += ["two\nlines", "cr\r\nlf", "\r"]
_UNICODE_EDGE_CASES = ["é", "é", "￮", "\U0001f600", "\U0001f600" * 15, "x" * 41]
TEXTS = _BLANK_EDGE_CASES + _CSV_EDGE_CASES + _UNICODE_EDGE_CASES
_PARTITION_PATH_EDGE_CASES = [
    "a/b",
    "A/B",
    "..",
    "007",
    "7",
    "50%",
    "%41",
    "k=v",
    "_x",
    "*",
    "a:b",
]

_PHONES = [
    "(171) 555-2222",
    " 555-3967 ",
    "40.32.21.21",
    "+44 (171) 555-0123",
    "12345-6789",
]
_PHONE_NEAR_MISSES = [
    "55-3967",
    "05432-043",
    "2020-01-31",
    "555-3967\n",
    "١" * 7,
    " 05432-043",
]
_PHONES_IN_TEXT = [
    "ring (200) 555-0142 or +1 (200)555-0143",
    "x12345 (200) 555-01429",
    "(200) 555-0142x",
]
PHONE_LIKE = _PHONES + _PHONE_NEAR_MISSES + _PHONES_IN_TEXT

_BAD_NUMBERS = [
    None,
    "",
    " ",
    "+5",
    "1e2",
    "12\n",
    "\t3",
    "٣",
    "1,5",
    "-",
    ".5",
    "5.",
    "NaN",
]
COUNTS = ["1", "7", " 12 ", "007", "-3", "-0", "32767", "-32768", "0" * 30 + "9"] * 4
COUNTS += ["32768", "2.5", "9" * 30, *_BAD_NUMBERS]
PRICES = ["14", "9.8", " 0.05 ", "-2.50", "99999999.99"] * 8 + [
    "123456789",
    "1.005",
    *_BAD_NUMBERS,
]
DISCOUNTS = ["0", "0.05", "-99.99", "1"] * 10 + ["100", "5%", *_BAD_NUMBERS]

DAYS = [None, date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29), date(2024, 3, 1)]

Row = dict[str, object]


def write_tables(output_dir: Path, schema_dir: Path, size: int, seed: int = 7) -> None:
    """Write every table with about ``size`` rows, using the table schemas in ``schema_dir``."""
    for name, make_rows in _TABLE_GENERATORS.items():
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        rows = make_rows(random.Random(f"{seed}{name}"), size)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _generate_rows(rng: random.Random, size: int, **pools: list) -> list[Row]:
    rows = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(size)
    ]
    return rows + rows[: size // 10] + rows[:1] * (size // 3)


def _numbered(rows: list[Row], id_column: str, start: int) -> list[Row]:
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, start)]


def _make_id_pool(count: int) -> list[int | None]:
    return [None, -1, BIG_ID, *range(1, count), *[1] * (count // 2)]


def _generate_products(rng: random.Random, size: int) -> list[Row]:
    return _generate_rows(
        rng,
        size // 6,
        productid=_make_id_pool(24),
        productname=TEXTS,
        supplierid=_make_id_pool(3),
        categoryid=_make_id_pool(4),
        quantityperunit=TEXTS,
        unitprice=PRICES,
        unitsinstock=COUNTS,
        unitsonorder=COUNTS,
        reorderlevel=COUNTS,
        discontinued=COUNTS,
    )


def _generate_order_details(rng: random.Random, size: int) -> list[Row]:
    numeric_pools = {"unitprice": PRICES, "quantity": COUNTS, "discount": DISCOUNTS}
    return _generate_rows(
        rng,
        size,
        orderid=_make_id_pool(50),
        productid=_make_id_pool(30),
        shard=[-1, 0, 2, 10],
        **numeric_pools,
    )


def _generate_trade_customers(rng: random.Random, size: int) -> list[Row]:
    contact_columns = ("companyname", "contactname", "contacttitle", "phone", "fax")
    address_columns = ("address", "city", "region", "postalcode", "country")
    return _generate_rows(
        rng,
        size,
        customerid=TEXTS,
        **dict.fromkeys(contact_columns + address_columns, TEXTS + PHONE_LIKE),
    )


def _generate_trade_orders(rng: random.Random, size: int) -> list[Row]:
    return _generate_rows(
        rng,
        size // 4,
        order_id=_make_id_pool(45)[1:],
        customer_id=[*TEXTS, "stranger"],
        order_date=DAYS,
        required_date=DAYS,
        shipped_date=DAYS,
        ship_via=_make_id_pool(3),
        freight=[None, Decimal("0.01"), Decimal("99999999.99")],
        ship_name=TEXTS,
        ship_country=TEXTS + _PARTITION_PATH_EDGE_CASES,
    )


def _generate_shop_customers(rng: random.Random, size: int) -> list[Row]:
    return _generate_rows(
        rng,
        size,
        customerid=[*_make_id_pool(80), 199, 200, 250, 251, 500, 501],
        lastname=[*TEXTS, "A", "Abel", "abel", " Abel", "Åse", "y" * 255, "y" * 256],
        firstname=TEXTS,
        city=[None, "", "Miami", "miami", "Miami ", "New York", "Albany", "Atlanta"],
        state=[None, "", "NY", "NY", "ny", "NY ", "FL", "FL", "N.Y.", "\U0001f600" * 2],
    )


def _generate_shop_products(rng: random.Random, size: int) -> list[Row]:
    rows = _generate_rows(
        rng,
        size,
        name=[*TEXTS, "n" * 100, "n" * 101],
        listprice=[None, *map(Decimal, ["0", "9.95", "-9.95", "0.02", "99999999.99"])],
        sizes=TEXTS,
        category=[*TEXTS, "Mens ", "mens", *["Mens", "Womens", "Accessories"] * 8],
    )
    return _numbered(rows, "productid", 500)


def _generate_shop_orders(rng: random.Random, size: int) -> list[Row]:
    rows = _generate_rows(
        rng,
        size,
        customerid=_make_id_pool(100),
        subtotal=[None, *map(Decimal, ["0.01", "-5.10", "99999999999999999.99"])],
        delivery=[None, Decimal("8.50")],
        **dict.fromkeys(("orderdate", "shipdate", "deliverydate"), DAYS),
    )
    return _numbered(rows, "orderid", BIG_ID)


def _generate_flights(rng: random.Random, size: int) -> list[Row]:
    airports = [
        None,
        "",
        "aaa",
        "AAA ",
        *["AAA"] * 20,
        *(f"X{number}" for number in range(60)),
    ]
    return _generate_rows(
        rng,
        size,
        **dict.fromkeys(("origin", "dest"), airports),
        **dict.fromkeys(("tailnum", "origincityname", "div5tailnum"), TEXTS),
        **dict.fromkeys(("cancelled", "diverted", "arrdel15"), [None, 0, 0, 1, 2]),
        **dict.fromkeys(
            ("quarter", "month", "dayofmonth", "dayofweek"), [None, -1, 1, 2, 4, 5]
        ),
        yr=[None, 2015, 2016, 2017],
        carrier=[None, "", "1X", "1x"],
        flightnum=[None, "", "007", "7", "￮", "\U0001f600"],
        crsdeptime=[None, "", "0005", "2400", "noon"],
        arrdelay=[None, -20, 0, 14, 15, 2_147_483_647],
        distance=[None, 90, 2_147_483_647],
        year=[
            "",
            "16",
            "999",
            "02016",
            "2015",
            "2016 ",
            "unknown",
            "a/b",
            "%41",
            *["2016"] * 9,
        ],
    )


def _generate_product_reviews(rng: random.Random, size: int) -> list[Row]:
    review_dirs = [
        "product-reviews/",
        "product-reviews/a b/",
        "product-reviews/a/_late/",
    ]
    dates = [
        None,
        "1/2/14",
        "02/29/16",
        "2/29/15",
        "13/1/15",
        "1/1/99",
        "1/1/2015",
        "0/1/14",
    ]
    rows = _generate_rows(
        rng,
        size,
        **dict.fromkeys(("product_id", "product_title", "product_category"), TEXTS),
        **dict.fromkeys(("review_headline", "review_body"), TEXTS + PHONE_LIKE),
        **dict.fromkeys(("helpful_votes", "total_votes"), [*COUNTS, "9" * 9, "9" * 10]),
        **dict.fromkeys(
            ("vine", "verified_purchase"), [None, "", "1 \t(Y)", "0 \t(N)", " 1", "Y"]
        ),
        review_id=[None] * 20
        + ["", *["R0"] * 40, *(f"R{number}" for number in range(200))],
        star_rating=[None, "1", "5", "5", "0", "6", "05", "5\n", "five"],
        review_date=dates,
        sentiment_grcry=[
            None,
            "",
            "positive",
            "Positive",
            "negaitve",
            "negative",
            "end\r",
        ],
        folder=[
            *review_dirs * 3,
            "product-reviews-old/",
            "old/product-reviews/",
            "../",
            "",
        ],
    )
    return _numbered(rows, "num", -3)


def _generate_store_batches(rng: random.Random, size: int) -> list[Row]:
    numbers = [
        "12",
        "12.0",
        "9",
        "100",
        "-0.5",
        "1e2",
        " 12",
        "0.12345678901",
        "9" * 9,
        "",
    ]
    values = [{"N": text} for text in numbers] + [
        {"S": text} for text in ["12", *TEXTS[1:]]
    ]
    values += [{"BOOL": True}, {"L": [{"S": "nested"}]}]
    timestamps = [
        "2020-07-4T9:05Z",
        "2020-07-04T09:05Z",
        "2020-02-30T1:00Z",
        "2020-1-1T1:60Z",
        "soon",
    ]
    client_ids = [
        *["chris@example.com"] * 8,
        "Chris@example.com",
        "",
        *_UNICODE_EDGE_CASES,
    ]

    def generate_request() -> object:
        if rng.random() < 0.05:
            return rng.choice(
                [None, 7, {}, {"DeleteRequest": {}}, {"PutRequest": {"Item": {}}}]
            )
        names = [
            "sku",
            "category",
            "colour",
            "qty",
            "price",
            "size",
            "Size",
            "odd.name",
        ]
        item = [
            (name, rng.choice(values))
            for name in rng.sample(names, rng.choice([0, 0, 6]))
        ]
        item.append(("clientid", {rng.choice("SSSSSSSN"): rng.choice(client_ids)}))
        item.append(("created", {"S": rng.choice(timestamps)}))
        return {"PutRequest": {"Item": dict(rng.sample(item, len(item)))}}

    def generate_body() -> str:
        store = rng.choice([*["mystore"] * 12, "outlet", "MyStore"])
        json_options = {
            "indent": rng.choice([None, 2]),
            "ensure_ascii": rng.random() < 0.5,
        }
        text = json.dumps(
            {store: [generate_request() for _ in range(rng.randrange(8))]},
            **json_options,
        )
        malformed = [
            text[:-1],
            text + "}",
            text + text,
            text.replace('"', "'"),
            "",
            "[]",
            f"[{text}]",
        ]
        return rng.choice([text] * 30 + malformed)

    return [
        {"batch_id": batch_id, "body": generate_body()}
        for batch_id in rng.sample(range(-9, 999), size // 3)
    ]


def _generate_stream_records(rng: random.Random, size: int) -> list[Row]:
    def generate_payload() -> str:
        line = f"5,{rng.choice(['', '0', ' '])}{rng.randrange(30)},1.0,{rng.choice(COUNTS)},0"
        text = rng.choice(
            [line, line, line, line + ",", rng.choice(TEXTS[1:] + PHONE_LIKE)]
        )
        payload = rng.choice(
            [text.encode()] * 20 + [b"\xff\xfe", b"\xed\xa0\x80", b"\xc0\x80"]
        )
        encoded = base64.b64encode(payload).decode()
        malformed = [encoded + "\n", "QQ", "Q===", "====", "QQ==QQ==", "Q-_Q"]
        return rng.choice([encoded] * 30 + malformed)

    start = datetime(2024, 3, 10, 1, 58)
    records = [
        {
            "sequence_number": BIG_ID + offset,
            "stream_name": rng.choice(["order-lines"] * 4 + ["probes", ""]),
            "partition_key": rng.choice(
                ["7001"] * 4 + ["07001", "", " ", "\U0001f600"]
            ),
            "arrived_at": start
            + timedelta(seconds=rng.choice([0, 59.999999, 60, 120, 90_000])),
            "data": generate_payload(),
        }
        for offset in rng.sample(range(10 * size), size)
    ]
    return records + records[: size // 10] + records[:1] * (size // 3)


def _generate_memory_samples(rng: random.Random, size: int) -> list[Row]:
    # On this date, 02:00-03:00 falls in the North American daylight saving time gap.
    start = datetime(2024, 3, 10, 1, 40)
    minute_offsets = [*range(45), 79, 80, 139, 200, 3000]
    readings = [
        (1_000_000, mem_available)
        for mem_available in (0, 100_000, 150_000, 190_000, 200_000)
    ] * 6
    readings += [
        (1_000_000, 710_000),
        (5, 5),
        (0, 0),
        (5, 6),
        (5, -1),
        (None, 1),
        (5, None),
    ]
    rows = []
    for _ in range(size):
        sampled_at = start + timedelta(
            minutes=rng.choice(minute_offsets), seconds=rng.choice([0, 59.999999])
        )
        total, available = rng.choice(readings)
        rows.append(
            {
                "instance_id": rng.choice(
                    [None, "", " ", "VM", *["vm"] * 4, *["vm "] * 3]
                ),
                "sampled_at": sampled_at,
                "received_at": sampled_at
                + timedelta(seconds=rng.choice([-5, 1, 600, 600.000001, 9e4])),
                "mem_total": total,
                "mem_available": available,
            }
        )
    return rows + rows[:1] * (size // 3)


_TABLE_GENERATORS: dict[str, Callable[[random.Random, int], list[Row]]] = {
    "products": _generate_products,
    "order_details": _generate_order_details,
    "trade_customers": _generate_trade_customers,
    "trade_orders": _generate_trade_orders,
    "shop_customers": _generate_shop_customers,
    "shop_products": _generate_shop_products,
    "shop_orders": _generate_shop_orders,
    "flights": _generate_flights,
    "product_reviews": _generate_product_reviews,
    "store_batches": _generate_store_batches,
    "stream_records": _generate_stream_records,
    "memory_samples": _generate_memory_samples,
}
