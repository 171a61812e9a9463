"""Tests that results remain correct when Spark retries tasks that fail mid-execution."""

import pytest

from stowline.plans import shop, shop_sql, store, store_sql, streams, streams_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (shop.orders_newest_first, shop_sql.ORDERS_NEWEST_FIRST),
        (store.store_load_and_update, store_sql.TYPED_ITEMS),
        (streams.stream_key_order, streams_sql.POSITIONS_BY_KEY),
    ],
    ids=["positions", "upserts", "sequences"],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, large_table_plans, failures, report, sql
):
    assert_matches_sql(report(spark, awkward_dir), sql, awkward_dir)
    assert any(failures.iterdir())
