"""A Parquet table with atomic overwrites, appends and upserts.

Spark cannot update Parquet rows in place, and a failed directory overwrite loses data. Each write
therefore goes to a new numbered directory and is committed once Spark adds the ``_SUCCESS`` marker.
A commit log entry per write records the directories in that snapshot, so reads never need to list
the table's history. Written data is never modified or deleted. A table supports one writer at a
time and any number of readers.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stowline.functions.cells import column, equals_any, sql_name
from stowline.operators.constraints import split_by_key_validity
from stowline.sources import storage
from stowline.sources.parquet import cluster_by_range
from stowline.sources.sizing import fits_broadcast
from stowline.sources.tables import create_empty_df

# Streaming adds a directory per micro-batch. Compaction merges this many recent ones into one.
FOLDERS_PER_MERGE = 16
# Maximum number of leading key values a lookup pushes down. Above this, it uses only a lower bound.
MAX_PUSHDOWN_VALUES = 256

_COMMIT_LOG_DIR = "_writes"
_TOKEN_PATTERN = re.compile(r"[\w.-]+")
_WRITE_NUMBER_COLUMN = "_write"
_PART_COLUMN = "_part"


class KeyViolation(ValueError):
    """Raised when ``rows`` violate a primary key constraint. The table is left unchanged."""

    def __init__(self, key: Sequence[str], rows: DataFrame) -> None:
        super().__init__(
            f"some rows have a null or repeated primary key {', '.join(key)}"
        )
        self.rows = rows


class _TableSnapshot(NamedTuple):
    """Table metadata after a write: its directories, oldest first, and which contain upserts."""

    folders: list[int]
    upserts: list[int]
    divided: list[int]
    schema: dict
    key: list[str]
    enforced: bool


class StoredTable:
    """A Parquet table at ``path``. Upserts and lookups require a unique, non-null ``key``.

    Every write returns the written rows. ``token`` makes retries idempotent: a write with an
    already committed token is skipped and returns the rows of the original write.
    Compacted directories are clustered by ``layout``, which defaults to the key. If ``divided``,
    they are also partitioned by the leading key column, which must be an integer such as an hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        layout: Sequence[str] = (),
        divided: bool = False,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._key = list(key)
        self._layout = list(layout)
        self._divided = divided
        self._view: str | None = None
        self._begun = 0
        self._known: _TableSnapshot | None = None

    @property
    def key(self) -> list[str]:
        """The configured key columns, falling back to those in the table metadata."""
        return self._key or (state.key if (state := self._state()) else [])

    @property
    def primary_key(self) -> list[str]:
        """The key enforced by :meth:`add_primary_key`, if any."""
        return state.key if (state := self._state()) and state.enforced else []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._state() is not None

    def read(self, *columns: Column | str) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        With ``columns``, return the key and those expressions. The projection is applied to every
        row version before deduplication, so a narrow scan shuffles little data.
        """
        state = self._required_state()
        return self._resolve(state, state.folders, columns)

    def register(self, name: str) -> StoredTable:
        """Register the table as a temp view that is refreshed after each write by this instance."""
        self._view = sql_name(name)
        self._refresh_view()
        return self

    def lookup(
        self, rows: DataFrame, on: Sequence[str] = (), where: Column | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``rows`` on the key, or on its leading columns ``on``.

        Lookup values are pushed down to the scan to prune partitions, files and pages. Row
        versions are compared only for the matching keys.

        ``where`` filters the scan further, and the join is skipped if no stored row satisfies it.
        It must hold for a key's latest version whenever it holds for an older one.
        """
        state = self._required_state()
        key = self._required_key()
        if where is not None:
            # Unlike isEmpty(), first() opens no further files once it has found a row.
            first_match = (
                self._scan(state, state.folders)
                .where(where)
                .select(_WRITE_NUMBER_COLUMN)
                .first()
            )
            if first_match is None:
                return create_empty_df(self.spark, StructType.fromJson(state.schema))
        keys_df = rows.select(*(on or key))
        leading_key = col(key[0])
        sorted_values_df = (
            keys_df.select(leading_key).dropna().distinct().orderBy(leading_key)
        )
        values = [value for (value,) in sorted_values_df.take(MAX_PUSHDOWN_VALUES + 1)]
        if len(values) <= MAX_PUSHDOWN_VALUES:
            stored_df = self._scan(state, state.folders, values).where(
                equals_any(leading_key, values)
            )
        else:
            stored_df = self._scan(state, state.folders).where(
                leading_key >= lit(values[0])
            )
        if where is not None:
            stored_df = stored_df.where(where)
        return self._newest(
            state, stored_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def read_parts(self, key_range: range, where: Column) -> DataFrame:
        """Read a range of the leading key column, filtered by a predicate on the key columns."""
        state = self._required_state()
        leading_key = col(self._required_key()[0])
        df = self._scan(
            state,
            state.folders,
            key_range if len(key_range) <= MAX_PUSHDOWN_VALUES else None,
        )
        return self._newest(
            state,
            df.where(leading_key.between(key_range.start, key_range.stop - 1) & where),
        )

    def replace(self, rows: DataFrame, token: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._write_once("replace", rows, token)

    def append(self, rows: DataFrame, token: str | None = None) -> DataFrame:
        """Append rows atomically. If the table has a key, their keys must not already exist."""
        return self._write_once("append", rows, token)

    def upsert(self, rows: DataFrame, token: str | None = None) -> DataFrame:
        """Insert or replace rows by key. The input must have one row per key."""
        self._required_key()
        return self._write_once("upsert", rows, token)

    def update(
        self, where: Column, assignments: Mapping[str, Column], token: str | None = None
    ) -> DataFrame:
        """Update rows like SQL ``UPDATE ... SET ... WHERE``. Only matching rows are written."""
        df = self.read()
        if invalid_columns := [
            name for name in assignments if name in self.key or name not in df.columns
        ]:
            raise ValueError(
                f"cannot update key or unknown columns: {', '.join(invalid_columns)}"
            )
        cast_exprs = {
            name: value.cast(df.schema[name].dataType)
            for name, value in assignments.items()
        }
        return self.upsert(df.where(where).withColumns(cast_exprs), token)

    def add_primary_key(self, key: Sequence[str]) -> None:
        """Enforce a key on existing rows and later writes, like ``ALTER TABLE ... ADD PRIMARY KEY``.

        Raises :class:`KeyViolation` with the offending rows, as do writes that violate the key.
        """
        state, df = self._required_state(), self.read()
        if state.key not in ([], list(key)):
            raise ValueError(f"{self.path} already has the key {', '.join(state.key)}")
        _validate_primary_key(df, key)
        self._write(df.limit(0), None, state._replace(key=list(key), enforced=True))

    def superseded_folders(self) -> list[str]:
        """List directories of overwritten, compacted or aborted writes, which new readers skip."""
        active_folders = self._required_state().folders
        write_numbers = (
            int(name)
            for name in storage.list_names(self.spark, self.path)
            if name.isdigit()
        )
        return [
            self._folder(n)
            for n in write_numbers
            if n < active_folders[-1] and n not in active_folders
        ]

    def _write_once(self, kind: str, rows: DataFrame, token: str | None) -> DataFrame:
        if token is not None and not _TOKEN_PATTERN.fullmatch(token):
            raise ValueError(
                f"a token may hold letters, digits and '_.-' only: {token!r}"
            )
        if token and storage.exists(self.spark, self._note(f"token-{token}")):
            number = int(
                storage.read_text(self.spark, self._note(f"token-{token}")) or 0
            )
            if committed_state := self._state_after(number):
                return self._resolve(committed_state, [number])
        state = self._state() or _TableSnapshot([], [], [], {}, [], False)
        state = state._replace(
            key=state.key if state.enforced else self._key or state.key
        )
        if state.enforced:
            _validate_primary_key(
                rows, state.key, self.lookup(rows) if kind == "append" else None
            )
        if kind == "replace" or not state.folders:
            return self._write(rows, token, state._replace(folders=[]))
        schema = StructType.fromJson(state.schema)
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.path} has columns {schema.simpleString()}, not {rows.dtypes}"
            )
        aligned_df = rows.select(*map(column, schema.names))
        return self._write(
            aligned_df, token, self._merge_recent(state), kind == "upsert"
        )

    def _write(
        self,
        rows: DataFrame,
        token: str | None,
        base_state: _TableSnapshot,
        is_upsert: bool = False,
        is_partitioned: bool = False,
    ) -> DataFrame:
        """Commit a directory on top of ``base_state``. Fail if another writer took its number."""
        number = self._begun + 1
        state = base_state._replace(
            folders=[*base_state.folders, number],
            upserts=[n for n in base_state.upserts if n in base_state.folders]
            + [number] * is_upsert,
            divided=[n for n in base_state.divided if n in base_state.folders]
            + [number] * is_partitioned,
            schema=rows.schema.jsonValue(),
        )
        if not storage.write_text_if_absent(
            self.spark, self._note(number), json.dumps(state._asdict())
        ):
            raise RuntimeError(f"two writers made write {number} of {self.path}")
        if token:
            storage.write_text(self.spark, self._note(f"token-{token}"), str(number))
        partition_columns = {_PART_COLUMN: col(state.key[0])} if is_partitioned else {}
        versioned_df = rows.withColumns(
            {_WRITE_NUMBER_COLUMN: lit(number).cast("bigint"), **partition_columns}
        )
        writer = versioned_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            self._folder(number), "append", list(partition_columns), "snappy"
        )
        self._refresh_view()
        return self._resolve(state, [number])

    def _merge_recent(self, state: _TableSnapshot) -> _TableSnapshot:
        """Compact recent directories if they cover at least twice as many writes as their oldest.

        This keeps read and write amplification logarithmic in the number of writes. The table's
        first directory may be a bulk load, so it is excluded unless it needs to be partitioned.
        """
        recent = state.folders[0 if self._divided else 1 :][-FOLDERS_PER_MERGE:]
        older = state.folders[: -len(recent) or None]
        if len(recent) < FOLDERS_PER_MERGE or 2 * recent[0] > recent[-1] + max(
            older, default=0
        ):
            return state
        df = self._resolve(state, recent)
        cluster_columns = self._layout or state.key
        compacted_df = (
            cluster_by_range(df, cluster_columns)
            if cluster_columns
            else df.hint("rebalance")
        )
        is_upsert = any(number in state.upserts for number in recent)
        self._write(
            compacted_df, None, state._replace(folders=older), is_upsert, self._divided
        )
        return self._required_state()

    def _resolve(
        self,
        state: _TableSnapshot,
        folders: Sequence[int],
        columns: Sequence[Column | str] = (),
    ) -> DataFrame:
        df = self._scan(state, folders)
        if columns:
            df = df.select(*state.key, *columns, _WRITE_NUMBER_COLUMN)
        if upserts := [number for number in folders[1:] if number in state.upserts]:
            # Aggregate only upserted keys. While they can be broadcast, the table is not shuffled.
            versions_by_key = self._scan(state, upserts).groupBy(*state.key)
            latest_df = versions_by_key.agg(
                F.max(_WRITE_NUMBER_COLUMN).alias("_newest")
            )
            if columns and not fits_broadcast(latest_df):
                # Use a window: the join would also shuffle every row, and scan the upserts twice.
                # Full-row reads keep the join, as it lets filters on any column run pre-shuffle.
                return self._newest(state, df)
            key_conditions = [df[name] == latest_df[name] for name in state.key]
            is_older = df[_WRITE_NUMBER_COLUMN] < latest_df["_newest"]
            df = df.join(latest_df, [*key_conditions, is_older], "left_anti")
        return df.drop(_WRITE_NUMBER_COLUMN)

    def _newest(self, state: _TableSnapshot, df: DataFrame) -> DataFrame:
        if any(number in state.upserts for number in state.folders[1:]):
            latest_write = F.max(_WRITE_NUMBER_COLUMN).over(
                Window.partitionBy(*state.key)
            )
            df = df.withColumn("_newest", latest_write).where(
                f"{_WRITE_NUMBER_COLUMN} = _newest"
            )
        return df.drop(_WRITE_NUMBER_COLUMN, "_newest")

    def _scan(
        self,
        state: _TableSnapshot,
        folders: Sequence[int],
        partition_values: Sequence | None = None,
    ) -> DataFrame:
        partitioned_folders = (
            []
            if partition_values is None
            else [number for number in folders if number in state.divided]
        )
        partition_paths = (
            self._folder(n, f"{_PART_COLUMN}={value}")
            for n, value in product(partitioned_folders, partition_values or ())
        )
        paths = [
            self._folder(number)
            for number in folders
            if number not in partitioned_folders
        ]
        paths += (path for path in partition_paths if storage.exists(self.spark, path))
        reader = self.spark.read.schema(
            StructType.fromJson(state.schema).add(_WRITE_NUMBER_COLUMN, "long")
        )
        return reader.parquet(
            *map(storage.escape_glob, paths), recursiveFileLookup=True
        )

    def _refresh_view(self) -> None:
        if self._view and self.exists():
            self.read().createOrReplaceTempView(self._view)

    def _required_key(self) -> list[str]:
        if not (key := self.key):
            raise ValueError(f"upserts and lookups need the key of {self.path}")
        return key

    def _required_state(self) -> _TableSnapshot:
        if not (state := self._state()):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return state

    def _state(self) -> _TableSnapshot | None:
        """Return the latest committed snapshot, if any.

        Commit log entries are numbered consecutively, so exponential search finds the last one.
        """

        def is_missing(number: int) -> bool:
            return not storage.exists(self.spark, self._note(number))

        step = 1
        while not is_missing(self._begun + step):
            self._begun, step = self._begun + step, 2 * step
        self._begun += bisect_left(
            range(self._begun + 1, self._begun + step), True, key=is_missing
        )
        unread_writes = range(
            self._begun, self._known.folders[-1] if self._known else 0, -1
        )
        self._known = next(
            filter(None, map(self._state_after, unread_writes)), self._known
        )
        return self._known

    def _state_after(self, number: int) -> _TableSnapshot | None:
        if not storage.exists(self.spark, self._folder(number, "_SUCCESS")):
            return None
        return _TableSnapshot(
            **json.loads(storage.read_text(self.spark, self._note(number)))
        )

    def _note(self, name: int | str) -> str:
        return storage.join_path(self.path, _COMMIT_LOG_DIR, str(name))

    def _folder(self, number: int, *segments: str) -> str:
        return storage.join_path(self.path, f"{number:010d}", *segments)


def register_stored_tables(spark: SparkSession, folder: str) -> None:
    """Register each stored table directly under ``folder`` as a temp view of the same name."""
    for name in filter(str.isidentifier, storage.list_names(spark, folder)):
        StoredTable(spark, storage.join_path(folder, name)).register(name)


def _validate_primary_key(
    rows: DataFrame, key: Sequence[str], stored_df: DataFrame | None = None
) -> None:
    _, violations_df = split_by_key_validity(rows, key, stored_df)
    if not violations_df.isEmpty():
        raise KeyViolation(key, violations_df)
