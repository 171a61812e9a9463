"""Shared full-load logic: write a table and its rejected rows together, then publish both."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from stowline.schemas.spec import Field, TableSpec
from stowline.sources.catalog import Database
from stowline.sources.parquet import write_accepted_and_rejected
from stowline.sources.storage import join_path, generate_unique_name


class LoadResult(NamedTuple):
    """The loaded and rejected rows, read back from storage."""

    loaded: DataFrame
    rejected: DataFrame


def publish_load(
    database: Database,
    spec: TableSpec,
    df: DataFrame,
    is_accepted: Column,
    reject_fields: Sequence[Field],
    partition_keys: Sequence[str] = (),
) -> LoadResult:
    """Publish accepted rows to the target table and the rest to ``<name>_rejected``.

    Each load writes to a new directory, and the tables are repointed only once it completes.
    A failed load therefore leaves the previous one intact, and reruns do not create duplicates.
    """
    load_path = join_path(database.location, spec.name, generate_unique_name("load"))
    accepted_path, rejected_path = write_accepted_and_rejected(
        df, is_accepted, load_path, partition_keys
    )
    rejected_spec = TableSpec(f"{spec.name}_rejected", tuple(reject_fields))
    return LoadResult(
        database.publish(spec, accepted_path, partition_keys)
        .read()
        .select(*spec.columns),
        database.publish(rejected_spec, rejected_path, partition_keys).read(),
    )
