"""Tests for the on-disk key-value store. Clients, orders and malformed requests are synthetic."""

import json
import re
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from stowline.functions.attributes import (
    get_number_attributes,
    get_string_attribute,
    get_string_attributes,
)
from stowline.jobs import item_store
from stowline.jobs.item_store import ItemStore
from stowline.operators import items
from stowline.plans.store import store_load_and_update, store_scan_one_item
from stowline.plans.store_sql import TYPED_ITEMS
from stowline.plans.stored import store_request_export
from stowline.plans.streams import store_stream_upsert
from stowline.schemas.feeds import WRITE_REQUESTS_SCHEMA
from stowline.schemas.shop import PRODUCTS
from stowline.sources.sizing import estimate_size_bytes
from stowline.sources.storage import cached
from stowline.sources.stored_table import StoredTable
from tests.crashes import Crash, crash_at_write
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    make_df,
    list_parquet_files,
    physical_plan,
    collect_sorted_rows,
    run_duckdb_sql,
    count_scanned_rows,
    settings,
    read_table_rows,
)


def put(client_id, created, **attributes):
    item = {"clientid": {"S": client_id}, "created": {"S": created}, **attributes}
    return {"PutRequest": {"Item": item}}


def make_batch_request(*entries):
    return json.dumps({"mystore": entries})


IMPORT_BATCH = (
    1,
    make_batch_request(
        put("a", "1", colour={"S": "Red"}, size={"N": "12"}), put("b", "1")
    ),
)
UPDATE_BATCH = (
    5,
    make_batch_request(
        put("a", "1", colour={"S": "Tan"}), put("a", "1", colour={"S": "Blue"})
    ),
)
LATE_BATCH = (
    3,
    make_batch_request(
        put("a", "1", colour={"S": "Grey"}), put("a", "2", size={"S": "12"})
    ),
)


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = ItemStore(spark, str(tmp_path))
    seeded_store.apply(make_df(spark, WRITE_REQUESTS_SCHEMA, [IMPORT_BATCH]))
    return seeded_store


@pytest.fixture
def upserted(store, monkeypatch):
    """Capture the DataFrames passed to subsequent ``store.items.upsert`` calls."""
    captured_dfs = []
    original_upsert = store.items.upsert

    def upsert_spy(df):
        captured_dfs.append(df)
        return original_upsert(df)

    monkeypatch.setattr(store.items, "upsert", upsert_spy)
    return captured_dfs


def collect_non_key_attributes(items_df):
    return {
        (row.clientid, row.created): {
            k: v for k, v in row.item.items() if k not in items.KEY_COLUMNS
        }
        for row in items_df.collect()
    }


def assert_one_scan_and_no_item_shuffled(df):
    plan = physical_plan(df)
    exchanges = re.findall(r"\) Exchange\nInput.*", plan)
    assert plan.count(") Scan parquet") == len(exchanges) == 1
    assert "item#" not in exchanges[0]


def test_latest_put_replaces_item_regardless_of_arrival_order(spark, store):
    for batch in (UPDATE_BATCH, LATE_BATCH, UPDATE_BATCH):
        store.apply(make_df(spark, WRITE_REQUESTS_SCHEMA, [batch]))
    assert collect_non_key_attributes(store.scan()) == {
        ("a", "1"): {"colour": {"S": "Blue"}},
        ("a", "2"): {"size": {"S": "12"}},
        ("b", "1"): {},
    }
    assert list(collect_non_key_attributes(store.lookup("b"))) == [("b", "1")]
    scans = [
        line
        for line in physical_plan(store.lookup("b")).splitlines()
        if "Pushed" in line
    ]
    assert scans and all("EqualTo(clientid,b)" in scan for scan in scans)


def test_store_is_scanned_once_after_update(spark, awkward_dir, large_table_plans):
    typed_df = store_load_and_update(spark, awkward_dir)
    assert_one_scan_and_no_item_shuffled(typed_df)
    assert_matches_sql(typed_df, TYPED_ITEMS, awkward_dir)


def test_store_is_scanned_once_after_streaming_upserts(
    spark, tmp_path, large_table_plans
):
    edge_case_batches = [
        (6, make_batch_request(put(None, "1"), None)),
        (7, None),
        (8, make_batch_request()),
    ]
    for batches in (
        [IMPORT_BATCH],
        [UPDATE_BATCH, *edge_case_batches],
        [LATE_BATCH, UPDATE_BATCH],
    ):
        requests_df = make_df(spark, WRITE_REQUESTS_SCHEMA, batches)
        requests_df.write.parquet(str(tmp_path / "store_batches.parquet"), "append")
        stored_df = store_stream_upsert(spark, str(tmp_path), str(tmp_path / "store"))
    assert_one_scan_and_no_item_shuffled(stored_df)
    assert collect_sorted_rows(stored_df) == [
        ("a", "1", 5, 2, None, "Blue", None),
        ("a", "2", 3, 2, None, None, None),
        ("b", "1", 1, 2, None, None, None),
    ]


@pytest.mark.parametrize(
    ("options", "method"), [({}, "Broadcast"), (LARGE_DATA_CONF, "Window")]
)
def test_projected_scan_excludes_superseded_versions(spark, store, options, method):
    edge_case_body = make_batch_request(
        put("b", "1", colour={"S": ""}, size={"N": "x"}), put(None, "1"), None
    )
    for batches in ([UPDATE_BATCH, UPDATE_BATCH], [], [(6, edge_case_body), (7, None)]):
        store.apply(make_df(spark, WRITE_REQUESTS_SCHEMA, batches))
    columns = [*get_string_attributes("colour"), *get_number_attributes("size")]
    with settings(spark, options):
        projected_df = store.scan(*columns)
        assert method in physical_plan(projected_df)
        assert collect_sorted_rows(projected_df) == [
            ("a", "1", "Blue", None),
            ("b", "1", "", None),
        ]
        assert collect_sorted_rows(projected_df) == collect_sorted_rows(
            store.scan().select(*items.KEY_COLUMNS, *columns)
        )


def test_update_scans_only_items_that_could_supersede_it(
    spark, store, upserted, large_table_plans
):
    for batch in (UPDATE_BATCH, LATE_BATCH):
        store.apply(make_df(spark, WRITE_REQUESTS_SCHEMA, [batch]))
    in_order_df, late_df = upserted
    assert "Join" not in physical_plan(in_order_df)
    assert (count_scanned_rows(in_order_df), count_scanned_rows(late_df)) == (0, 1)


@pytest.mark.parametrize(("advised", "files"), [("64MB", 1), ("1k", 8)])
def test_update_file_count_depends_on_advisory_partition_size(
    spark, store, tmp_path, advised, files
):
    keys = [(f"client-{i:03d}", "1") for i in range(200)]
    update_df = make_df(
        spark,
        WRITE_REQUESTS_SCHEMA,
        [(2, make_batch_request(*(put(*key) for key in keys)))],
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": advised}):
        store.apply(update_df)
    output_files = list_parquet_files(tmp_path / "items" / "0000000002")
    client_ids_per_file = [
        pq.read_table(file)["clientid"].to_pylist() for file in output_files
    ]
    assert len(client_ids_per_file) == files and sum(
        map(len, client_ids_per_file)
    ) == len(keys)
    assert all(client_ids == sorted(client_ids) for client_ids in client_ids_per_file)


def test_null_or_reused_batch_ids_preserve_version_order(spark, store):
    def make_red_put(client_id):
        return put(client_id, "1", colour={"S": "Red"})

    for batches in (
        [
            (
                None,
                make_batch_request(
                    make_red_put("b"), make_red_put("c"), make_red_put("d")
                ),
            ),
            (9, make_batch_request(make_red_put("e"))),
        ],
        [(9, make_batch_request(put("e", "1")))],
        [(1, make_batch_request(put("c", "1"), put("a", "1")))],
        [],
    ):
        store.apply(make_df(spark, WRITE_REQUESTS_SCHEMA, batches))
    assert collect_sorted_rows(
        store.scan().select(
            "clientid", *items.VERSION_COLUMNS, get_string_attribute("colour")
        )
    ) == [
        ("a", 1, 2, None),
        ("b", 1, 2, None),
        ("c", 1, 1, None),
        ("d", None, 3, "Red"),
        ("e", 9, 1, "Red"),
    ]


def test_cached_puts_size_is_close_to_request_size(spark, tmp_path, monkeypatch):
    cached_sizes = []

    @contextmanager
    def cache_and_record_size(df):
        with cached(df):
            yield df
            cached_sizes.append(estimate_size_bytes(df))

    monkeypatch.setattr(item_store, "cached", cache_and_record_size)
    attributes = {
        name: {"S": "plain"} for name in ("sku", "category", "colour", "brand")
    }
    body = make_batch_request(
        *(put(f"client-{i}", "1", **attributes) for i in range(100))
    )
    ItemStore(spark, str(tmp_path)).apply(
        make_df(spark, WRITE_REQUESTS_SCHEMA, [(1, body)])
    )
    assert len(body) / 2 < sum(cached_sizes) < 2 * len(body)


def test_stored_and_rejected_edge_case_items_match_parsed_entries(spark, tmp_path):
    edge_case_attrs = {
        "": {"S": ""},
        "note": {"S": 'a "b" \\ \n \x00 \ud800 😀'},
        "qty": {"N": 1.5},
        "absent": None,
        "untagged": {},
        "blank": {"S": None},
        "sizes": {"L": [{"N": "1"}, None]},
        "both": {"S": "first", "again": "second"},
    }
    store = ItemStore(spark, str(tmp_path))
    select_exprs = ["clientid", "to_json(item)"]
    for batch_id, extra_attrs in enumerate(
        [{}, {"colour": {"S": {"x": 1}}, "price": 3}]
    ):
        entries = (
            put(str(batch_id), "1", **edge_case_attrs, **extra_attrs),
            put("", "1", **edge_case_attrs),
            {"PutRequest": {}},
        )
        body = make_batch_request(*entries).replace(
            '"again"', '"N"' if extra_attrs else '"S"'
        )
        requests_df = make_df(spark, WRITE_REQUESTS_SCHEMA, [(batch_id, body)] * 2)
        store.apply(requests_df)
        parsed_df = items.read_entries(requests_df)
        batch_filter = f"batch_id = {batch_id}"
        stored_rows = collect_sorted_rows(
            store.lookup(str(batch_id)).selectExpr(*select_exprs)
        )
        assert len(stored_rows) == 1 and stored_rows == collect_sorted_rows(
            items.get_latest_puts(parsed_df).selectExpr(*select_exprs)
        )
        rejected_rows = collect_sorted_rows(store.refused.read().where(batch_filter))
        assert len(rejected_rows) == 2 and rejected_rows == collect_sorted_rows(
            items.get_rejected_entries(parsed_df).distinct()
        )


def test_large_nested_value_is_not_truncated(spark, store):
    values = ["x" * 1000] * 21_000
    body = make_batch_request(put("c", "1", notes={"L": values}))
    store.apply(make_df(spark, WRITE_REQUESTS_SCHEMA, [(2, body)]))
    assert json.loads(store.lookup("c").first().item["notes"]["L"]) == values


def test_crash_during_update_causes_no_data_loss(spark, store, tmp_path):
    initial_state = collect_non_key_attributes(store.scan())
    update_df = make_df(spark, WRITE_REQUESTS_SCHEMA, [UPDATE_BATCH])
    with pytest.raises(Crash), crash_at_write(tmp_path, 2, finished=False):
        store.apply(update_df)
    assert collect_non_key_attributes(store.scan()) == initial_state
    store.apply(update_df)
    assert collect_sorted_rows(
        store.lookup("a").select(get_string_attribute("colour"))
    ) == [("Blue",)]


def test_invalid_entries_are_quarantined_once(spark, store):
    truncated_body = make_batch_request(put("c", "1"))[:-1]
    missing_key_body = make_batch_request(put("", "1"), put("", "1"), put("d", "1"))
    invalid_df = make_df(
        spark,
        WRITE_REQUESTS_SCHEMA,
        [(7, truncated_body), (8, missing_key_body), (8, missing_key_body)],
    )
    store.apply(invalid_df)
    store.apply(invalid_df)

    rejected_rows = collect_sorted_rows(store.refused.read())
    assert rejected_rows[0] == (7, 0, "unreadable_file", truncated_body)
    assert [row[:3] for row in rejected_rows[1:]] == [
        (8, 1, "missing_key"),
        (8, 2, "missing_key"),
    ]
    assert set(collect_non_key_attributes(store.scan())) == {
        ("a", "1"),
        ("b", "1"),
        ("d", "1"),
    }
    assert store.next_batch_id() == 9


@pytest.mark.parametrize("tail", [',"x":1', "}", "]", ",{}", '],"x":[1', " x"])
def test_rejects_trailing_content_after_request_json(spark, tail):
    entries_df = items.read_entries(
        make_df(
            spark,
            WRITE_REQUESTS_SCHEMA,
            [(1, make_batch_request(put("a", "1")) + tail)],
        )
    )
    assert collect_sorted_rows(entries_df.select("refusal")) == [("unreadable_file",)]


def test_deduplicates_attributes_and_rejects_object_valued_keys(spark):
    duplicate_attr_body = make_batch_request(
        put("a", "1", size={"N": "1"}, other={"S": "L"})
    ).replace("other", "size")
    object_key_body = make_batch_request(
        put({"x": 1}, "1"), put('{"x":1}', "1", S={"S": "an attribute named S"})
    )
    entries_df = items.read_entries(
        make_df(
            spark,
            WRITE_REQUESTS_SCHEMA,
            [(1, duplicate_attr_body), (2, object_key_body)],
        )
    )
    assert collect_sorted_rows(items.get_rejected_entries(entries_df).drop("text")) == [
        (2, 1, "missing_key")
    ]
    decoded_df = items.decode_attributes(items.get_latest_puts(entries_df)).where(
        "attribute NOT LIKE 'c%'"
    )
    assert collect_sorted_rows(
        decoded_df.select("clientid", "attribute", "value_text")
    ) == [
        ("a", "size", "1"),
        ('{"x":1}', "S", "an attribute named S"),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_decoded_export_matches_source_table(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (row[0], name, "S" if isinstance(value, str) else "N", str(value))
        for row in read_table_rows(data_dir, "shop_products", *PRODUCTS.columns)
        for name, value in zip(PRODUCTS.columns, row)
        if value is not None
    ]
    for _ in range(2):
        attributes_df = store_request_export(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(attributes_df.drop("request_id")) == collect_sorted_rows(
        expected
    )
    bodies = (
        json.loads(body)
        for _, body in collect_sorted_rows(StoredTable(spark, tmp_path).read())
    )
    batch_sizes = [len(body["mystore"]) for body in bodies]
    assert set(batch_sizes[:-1]) <= {25} and sum(batch_sizes) == len(
        {row[0] for row in expected}
    )


@pytest.mark.parametrize("limit", [1, 5, 10_000])
def test_scan_with_limit_returns_only_stored_items(spark, awkward_dir, limit):
    query = f"SELECT clientid, created, sku, category FROM ({TYPED_ITEMS})"
    _, stored_rows = run_duckdb_sql(query, awkward_dir)
    scanned_rows = collect_sorted_rows(store_scan_one_item(spark, awkward_dir, limit))
    assert (
        len(scanned_rows)
        == len(set(scanned_rows) & set(stored_rows))
        == min(limit, len(stored_rows))
    )


def test_keyset_pagination_resumes_after_last_key(spark):
    keys = [
        ("A", "9"),
        ("a", "10"),
        ("a", "2"),
        ("a", "3"),
        ("a ", "1"),
        ("￮", "1"),
        ("😀", "1"),
    ]
    stored_df = make_df(spark, "clientid string, created string", reversed(keys))
    fetched_rows, last_key = [], None
    while page := items.get_next_page(stored_df, 3, last_key).collect():
        fetched_rows += [
            (*key, len(fetched_rows) // 3 + 1, position)
            for position, key in enumerate(page, 1)
        ]
        last_key = tuple(page[-1])
    assert [row[:2] for row in fetched_rows] == keys
    assert collect_sorted_rows(items.paginate(stored_df, 3)) == fetched_rows
