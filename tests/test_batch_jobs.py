"""Tests for batch job outputs, including crash recovery and idempotent reruns.

All names and phone numbers are synthetic test data.
"""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from stowline.jobs.redact_files import redact_files
from stowline.jobs.sale import build_price_list, run_campaign
from stowline.jobs.shop_database import (
    build_shop_database,
    create_order_table,
    insert_rows,
)
from stowline.jobs.top_products import (
    compute_order_file_distribution,
    write_top_products,
)
from stowline.jobs.warehouse import load_warehouse, get_record_outcomes, stage_export
from stowline.operators.constraints import enforce_constraints
from stowline.plans.stored import SEASON_SALE
from stowline.schemas import shop, wholesale
from stowline.sources.catalog import (
    Database,
    DatabaseNotEmpty,
    create_scratch_database,
    drop_database,
)
from stowline.sources.storage import exists
from stowline.sources.stored_table import StoredTable
from stowline.sources.tables import create_literal_df
from tests.crashes import Crash, crash_at_write
from tests.support import (
    PRODUCT_HEADER,
    get_compression_codecs,
    make_df,
    write_order_line_file,
    collect_sorted_rows,
    write_file,
)

PRODUCT_ROWS = [
    (545, "Muffler", "24.95", None, "Accessories"),
    (546, "Beret", "9.95", None, "Accessories"),
    (547, "Vest", None, "S,M", "Mens"),
    (548, "Parka", "49.95", "L", "Mens"),
    (549, "Bib", "5.00", None, "mens"),
]


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    products = [
        '1,"Tea, green",,,,9.8,,,,0',
        "2,Rye,,,,n/a,,,,0",
        *["3,Oats,,,,,,,,"] * 2,
    ]
    write_file(export_dir / "products.csv", "\n".join([PRODUCT_HEADER, *products]))
    write_order_line_file(
        export_dir / "orders_details.csv.1", "10,2,1,6,0", "11,1,1, 4 ,0", "11,3,1,5,0"
    )
    write_order_line_file(
        export_dir / "orders_details.csv.12", "11,1,1,2,0", ",1,1,2.5,0", "12,9,1,99,0"
    )
    write_order_line_file(export_dir / "orders_details.csv.1.bak", "10,2,1,6,0")
    return str(export_dir)


def test_top_products_overwrites_existing_report(spark, exports, tmp_path):
    output_dir = tmp_path / "ranking"
    write_top_products(spark, exports, str(output_dir), limit=1)
    write_top_products(spark, exports, str(output_dir))
    (report,) = output_dir.glob("*.csv")
    expected_lines = [
        "productid,productname,total_units_sold",
        "3,Oats,10",
        '1,"Tea, green",6',
        "2,Rye,6",
    ]
    assert report.read_text().splitlines() == expected_lines

    unmatched_df = spark.sql(
        "SELECT orderid FROM orders_details ANTI JOIN products USING (productid)"
    )
    assert collect_sorted_rows(unmatched_df) == [(12,)]


def test_top_products_rejects_output_path_containing_input(spark, exports):
    with pytest.raises(ValueError, match="must not hold"):
        write_top_products(spark, exports, exports)


def test_order_can_span_multiple_files(spark, exports):
    expected = [
        (None, 1, 1, 12, 12),
        (10, 1, 1, 1, 1),
        (11, 3, 2, 1, 12),
        (12, 1, 1, 12, 12),
    ]
    assert (
        collect_sorted_rows(compute_order_file_distribution(spark, exports)) == expected
    )


def test_warehouse_row_counts_reconcile_after_rerun(database, exports):
    load_warehouse(database, exports)
    summary_df = load_warehouse(database, exports)

    assert collect_sorted_rows(summary_df) == [
        ("order_details", 6, 5, 1),
        ("products", 4, 1, 3),
    ]
    products_df = (
        database.table("products")
        .read()
        .select("product_id", "product_name", "unit_price")
    )
    assert collect_sorted_rows(products_df) == [(1, "Tea, green", Decimal("9.80"))]
    rejected_df = (
        database.table("order_details_rejected").read().select("raw.quantity", "reason")
    )
    assert collect_sorted_rows(rejected_df) == [
        ("2.5", "order_id:missing,quantity:malformed")
    ]
    assert database.table("employees").read().count() == 0


def test_top_products_handles_mixed_line_endings(spark, exports, tmp_path):
    header = "orderid,productid,unitprice,quantity,discount\r\n"
    write_file(Path(exports) / "orders_details.csv.1", header + "10,2,1,1,0\n" * 1000)
    ranking_df = write_top_products(spark, exports, str(tmp_path / "out"), limit=1)
    assert collect_sorted_rows(ranking_df) == [(2, "Rye", 1000)]


def test_malformed_lines_are_rejected_individually(database, tmp_path):
    malformed_lines = "1,7,12,50,5,0", '2,7,"12,5,0'
    write_order_line_file(
        tmp_path / "orders_details.csv", *malformed_lines, *["3,7,12,5,0"] * 100
    )
    assert collect_sorted_rows(load_warehouse(database, str(tmp_path))) == [
        ("order_details", 102, 100, 2)
    ]
    rejected_df = (
        database.table("order_details_rejected")
        .read()
        .select("malformed_record", "reason")
    )
    assert collect_sorted_rows(rejected_df) == [
        (line, "record:malformed") for line in malformed_lines
    ]


def test_each_order_record_has_an_outcome(database, tmp_path):
    records = (
        "1,2024-02-29,Graz",
        "2,2023-02-29,Graz",
        ",x,Graz",
        "4",
        "5,,Klagenfurt am See",
    )
    write_file(
        tmp_path / "orders.csv", "\r\n".join(["orderid,orderdate,shipcity", *records])
    )
    load_warehouse(database, str(tmp_path), [wholesale.ORDERS])
    outcomes_df = get_record_outcomes(database, wholesale.ORDERS).select(
        "order_date", "outcome"
    )
    rejections = [
        (None, reason) for reason in ("bad_value", "malformed", "null_key", "too_long")
    ]
    assert collect_sorted_rows(outcomes_df) == [
        *rejections,
        (date(2024, 2, 29), "loaded"),
    ]


def test_drop_database_requires_cascade_and_ownership(spark, tmp_path):
    products_df = create_literal_df(spark, shop.PRODUCTS, PRODUCT_ROWS)
    products_df.write.parquet(str(tmp_path / "external"))
    scratch_db = create_scratch_database(spark, "to_drop")
    scratch_db.declare(shop.PRODUCTS, str(tmp_path / "external"))
    managed_files = scratch_db.store("copy", products_df).read().inputFiles()
    with pytest.raises(DatabaseNotEmpty):
        drop_database(spark, "to_drop")
    drop_database(spark, "to_drop", cascade=True)
    assert not spark.catalog.databaseExists("to_drop") and not exists(
        spark, managed_files[0]
    )
    assert spark.read.parquet(str(tmp_path / "external")).count() == len(PRODUCT_ROWS)

    Database.create(spark, "someone_elses", str(tmp_path))
    with pytest.raises(PermissionError):
        drop_database(spark, "someone_elses", cascade=True)


def test_warehouse_parses_dates_and_drops_undeclared_columns(database, tmp_path):
    header = "photo,employeeid,lastname,firstname,birthdate,postalcode"
    lines = header, "x,1,Oak,Al,1980-02-29,010", "x,2,Elm,Bo,1981-02-29,020"
    write_file(tmp_path / "employees.csv", "\n".join(lines))
    load_warehouse(database, str(tmp_path), [wholesale.EMPLOYEES])
    loaded_df = (
        database.table("employees").read().select("birth_date", "postal_code", "salary")
    )
    assert collect_sorted_rows(loaded_df) == [(date(1980, 2, 29), "010", None)]


def test_missing_exports_raise_file_not_found(spark, database, tmp_path):
    with pytest.raises(FileNotFoundError):
        write_top_products(spark, str(tmp_path), str(tmp_path / "ranking"))
    with pytest.raises(FileNotFoundError):
        load_warehouse(database, str(tmp_path), [wholesale.SHIPPERS])


def test_staging_reports_header_mismatches(spark, tmp_path):
    write_file(tmp_path / "in" / "a.csv", "phone,companyname,shipperid\n,Swift,1\n")
    write_file(
        tmp_path / "in" / "b.csv", "shipper_id,company_name,motto\n2,Slow,soon\n"
    )
    source_path = str(tmp_path / "in")
    table_path = str(tmp_path / "table")
    staged_df, (mismatch,) = stage_export(
        spark, source_path, wholesale.SHIPPERS, table_path
    )
    assert collect_sorted_rows(staged_df) == [("1", "Swift", None), ("2", "Slow", None)]
    assert (mismatch.surplus, mismatch.missing) == (["motto"], ["phone"])


def test_redaction_masks_phone_numbers_and_reports_columns(spark, tmp_path):
    write_file(tmp_path / "in" / "a.csv", "id,tel.home,note\nA,030-5550142,05432-043\n")
    write_file(
        tmp_path / "in" / "deep" / "b.csv",
        "id,note\nB,ring (200) 555-0143/(200)555-0144",
    )
    redact_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    first, second = spark.read.parquet(str(tmp_path / "out")).orderBy("id").collect()
    assert first == ("A", "******", "05432-043", [("tel.home", "PHONE_NUMBER", 1)])
    assert second == ("B", None, "ring******/******", [("note", "PHONE_NUMBER", 2)])
    assert get_compression_codecs(tmp_path / "out") == {"SNAPPY"}


def test_shop_database_enforces_constraints_on_rerun(spark, database):
    customer_rows = [(1, "Ash", "NY")] * 3 + [
        (2, "Fir", "NY"),
        (2, "Yew", "NY"),
        (3, "Box", "N.Y."),
    ]
    customers_df = make_df(
        spark, "customerid long, lastname string, state string", customer_rows
    )
    order_rows = [(7, 1, None), (8, 2, None), (9, None, None)]
    orders_df = make_df(
        spark, "orderid long, customerid long, orderdate date", order_rows
    )
    products_df = create_literal_df(spark, shop.PRODUCTS, [])
    build_shop_database(database, customers_df, products_df, orders_df)
    outcomes_df = build_shop_database(database, customers_df, products_df, orders_df)

    assert collect_sorted_rows(outcomes_df) == [
        ("customers", "key_conflict", 2),
        ("customers", "loaded", 1),
        ("customers", "repeated_row", 2),
        ("customers", "too_long", 1),
        ("orders", "loaded", 2),
        ("orders", "unknown_customer", 1),
    ]
    database.use()
    try:
        spark.sql("INSERT INTO orders (orderid, delivery) VALUES (10, NULL)")
        stored_rows = collect_sorted_rows(
            spark.sql("SELECT orderid, delivery, orderdate IS NULL FROM orders")
        )
    finally:
        spark.sql("USE default")
    assert stored_rows == [
        (7, Decimal(0), True),
        (9, Decimal(0), True),
        (10, None, False),
    ]


def test_insert_applies_defaults_only_to_omitted_columns(spark, database):
    table = create_order_table(database, run_date=date(2024, 7, 1))
    table.insert(
        create_literal_df(
            spark, shop.ORDERS, [(1, 5, "9.90", None, None, "2024-02-16", None)]
        )
    )
    table.insert(make_df(spark, "customerid long, orderid long", [(5, 2)]))
    assert collect_sorted_rows(
        table.read().select("orderid", "delivery", "orderdate", "shipdate")
    ) == [
        (1, None, None, date(2024, 2, 16)),
        (2, Decimal(0), date(2024, 7, 1), None),
    ]


def test_insert_rejects_existing_keys(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    insert_rows(
        table, shop.PRODUCTS, create_literal_df(spark, shop.PRODUCTS, PRODUCT_ROWS[:2])
    )
    incoming_df = create_literal_df(spark, shop.PRODUCTS, PRODUCT_ROWS[1:3]).withColumn(
        "name", lit("New")
    )
    rejected_df = insert_rows(table, shop.PRODUCTS, incoming_df)
    assert collect_sorted_rows(rejected_df.select("productid", "outcome")) == [
        (546, "key_taken")
    ]
    assert [row[1] for row in collect_sorted_rows(table.read())] == [
        "Muffler",
        "Beret",
        "New",
    ]


def test_enforces_composite_primary_key(spark):
    keys = [(1, 11), (11, 1), (1, 1), (1, None), (1, 5)]
    order_lines = [(*key, 1, 1, 0) for key in keys] + [(1, 1, 2, 2, 0)]
    parent_df = make_df(spark, "id long", [(1,), (11,)])
    table = wholesale.ORDER_DETAILS
    outcomes_df = enforce_constraints(
        create_literal_df(spark, table, order_lines),
        table,
        {"orders": parent_df, "products": parent_df},
    )
    assert collect_sorted_rows(
        outcomes_df.select("order_id", "product_id", "outcome")
    ) == [
        (1, None, "null_key"),
        (1, 1, "key_conflict"),
        (1, 1, "key_conflict"),
        (1, 5, "unknown_product"),
        (1, 11, "loaded"),
        (11, 1, "loaded"),
    ]


def test_sale_campaign_recovers_from_crash_and_is_idempotent(spark, tmp_path):
    products_table = StoredTable(spark, tmp_path / "products", ["productid"])
    sale_table = StoredTable(spark, tmp_path / "sale")
    original_rows = collect_sorted_rows(
        products_table.replace(create_literal_df(spark, shop.PRODUCTS, PRODUCT_ROWS))
    )
    with pytest.raises(Crash), crash_at_write(tmp_path, 3, finished=False):
        run_campaign(SEASON_SALE, products_table, sale_table)
    assert collect_sorted_rows(products_table.read()) == original_rows

    run_campaign(SEASON_SALE, products_table, sale_table)
    run_campaign(SEASON_SALE, products_table, sale_table)
    assert collect_sorted_rows(build_price_list(products_table, sale_table)) == [
        (545, Decimal("29.95"), True, Decimal("17.47")),
        (546, Decimal("9.95"), True, Decimal("6.97")),
        (547, None, True, None),
        (548, Decimal("49.95"), True, Decimal("37.46")),
        (549, Decimal("29.95"), False, None),
    ]
