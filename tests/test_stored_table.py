"""Tests for mutable stored tables and the underlying storage utilities."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, upper

from stowline.sources import storage
from stowline.sources import stored_table as stored_table_module
from stowline.sources.stored_table import KeyViolation, StoredTable
from tests.crashes import Crash, crash_at_write
from tests.support import make_df, collect_sorted_rows, write_file


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "odd [name], {1}", ["id"])


def make_key_value_df(spark, *rows):
    return make_df(spark, "id int, value string", rows).coalesce(1)


def test_replace_append_upsert_and_update(spark, table):
    assert not table.exists()
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b")))
    snapshot = table.read()
    table.append(make_key_value_df(spark, (3, "c")).select("value", "id"))
    table.upsert(make_key_value_df(spark, (2, None), (4, "d")))
    table.update(col("value") > "b", {"value": upper("value")})

    expected = [(1, "a"), (2, None), (3, "C"), (4, "D")]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(StoredTable(spark, table.path).read()) == expected
    assert collect_sorted_rows(
        table.lookup(make_key_value_df(spark, (2, "x"), (2, "y"), (9, "z")))
    ) == [(2, None)]
    assert collect_sorted_rows(snapshot) == [(1, "a"), (2, "b")]

    table.replace(table.read().where("id > 3").select("id"))
    assert collect_sorted_rows(table.read()) == [(4,)]


def test_skips_write_with_duplicate_idempotency_token(spark, table):
    table.append(make_key_value_df(spark, (1, "first")), "delivery-1")
    retry_df = table.append(make_key_value_df(spark, (2, "second")), "delivery-1")
    assert (
        collect_sorted_rows(retry_df)
        == collect_sorted_rows(table.read())
        == [(1, "first")]
    )


def test_uncommitted_write_is_invisible_and_retryable(spark, table, tmp_path):
    table.replace(make_key_value_df(spark, (1, "old")))
    with pytest.raises(Crash), crash_at_write(tmp_path, 1, finished=False):
        table.replace(make_key_value_df(spark, (1, "new")), "change")
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(make_key_value_df(spark, (1, "new")), "change")
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_compaction_preserves_rows_and_limits_folder_count(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table_module, "FOLDERS_PER_MERGE", 3)
    rng, expected = random.Random(3), {}
    for step in range(20):
        is_upsert = step % 7 < 4
        keys = rng.sample(range(8), 3) if is_upsert else [100 + step]
        write = table.upsert if is_upsert else table.append
        write(
            make_key_value_df(spark, *((key, str(step)) for key in keys)),
            f"batch-{step}",
        )
        expected |= dict.fromkeys(keys, str(step))
    table.upsert(make_key_value_df(spark, (1, "repeated")), "batch-2")

    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len(list(Path(table.path).glob("*/_SUCCESS"))) <= 6


def test_rejects_invalid_writes(spark, table):
    table.replace(make_key_value_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="has columns"):
        table.append(make_df(spark, "id int, value int", [(2, 2)]))
    with pytest.raises(ValueError, match="cannot update"):
        table.update(lit(True), {"id": lit(2)})
    with pytest.raises(ValueError, match="token"):
        table.append(make_key_value_df(spark, (2, "b")), "../elsewhere")
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, f"{table.path}-keyless").upsert(
            make_key_value_df(spark, (1, "b"))
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_rejects_conflicting_concurrent_write(spark, table, monkeypatch):
    table.append(make_key_value_df(spark, (1, "a")))

    def simulate_concurrent_write(state):
        StoredTable(spark, table.path).append(make_key_value_df(spark, (2, "theirs")))
        return state

    monkeypatch.setattr(table, "_merge_recent", simulate_concurrent_write)
    with pytest.raises(RuntimeError, match="two writers"):
        table.append(make_key_value_df(spark, (3, "mine")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "theirs")]


def test_sql_reads_latest_snapshot_of_registered_table(spark, table):
    table.register("Stock").replace(make_key_value_df(spark, (1, "a"), (2, "b")))
    before_update_df = spark.sql("SELECT * FROM Stock")
    table.update(col("id") == 2, {"value": lit("c")})
    assert collect_sorted_rows(spark.sql("SELECT * FROM Stock")) == [(1, "a"), (2, "c")]
    assert collect_sorted_rows(before_update_df) == [(1, "a"), (2, "b")]


def test_primary_key_is_validated_persisted_and_enforced(spark, tmp_path):
    def collect_key_violations(operation, argument):
        with pytest.raises(KeyViolation) as exc_info:
            operation(argument)
        return collect_sorted_rows(exc_info.value.rows)

    table = StoredTable(spark, tmp_path)
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b"), (2, "b"), (None, "c")))
    assert collect_key_violations(table.add_primary_key, ["id"]) == [
        (None, "c"),
        (2, "b"),
        (2, "b"),
    ]
    assert table.primary_key == []
    table.replace(table.read().where("id = 1"))
    table.add_primary_key(["id"])

    reopened = StoredTable(spark, tmp_path)
    assert collect_key_violations(
        reopened.append, make_key_value_df(spark, (1, "x"), (3, "y"))
    ) == [(1, "x")]
    reopened.append(make_key_value_df(spark, (3, "y")))
    assert reopened.primary_key == ["id"] and collect_sorted_rows(table.read()) == [
        (1, "a"),
        (3, "y"),
    ]


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_list_names_handles_special_characters(spark, tmp_path):
    names = ["a,b", "c}", "{d", "é 50%"]
    for name in names:
        write_file(tmp_path / "x,y" / name, "")
    assert storage.list_names(spark, str(tmp_path / "x,y")) == names
    assert storage.list_names(spark, str(tmp_path / "missing")) == []


def test_materialize_writes_to_configured_shared_folder(spark):
    files = storage.materialize(make_key_value_df(spark, (1, "a"))).inputFiles()
    shared_folder = spark.conf.get(storage.SHARED_FOLDER_SETTING)
    assert files and all(file.startswith(f"file://{shared_folder}/") for file in files)


def test_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    storage.require_disjoint_paths(spark, f"{tmp_path}/in", f"{tmp_path}/in-cleaned")
    with pytest.raises(ValueError, match="must not hold"):
        storage.require_source_outside_output(
            spark, f"{tmp_path}/in", f"file:{tmp_path}/out/.."
        )
    with pytest.raises(ValueError, match="must not lie inside"):
        storage.require_disjoint_paths(
            spark, f"{tmp_path}/in", f"{tmp_path}/in/cleaned"
        )
