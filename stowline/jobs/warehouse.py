"""Load the wholesale CSV exports into typed warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stowline.jobs.loading import LoadResult, publish_load
from stowline.operators.conform import (
    RAW_COLUMN,
    REASON_COLUMN,
    conform_to_schema,
    is_valid_row,
)
from stowline.operators.rowwise import repartition_if_small
from stowline.schemas import wholesale
from stowline.schemas.spec import Field, TableSpec
from stowline.session import run_concurrently
from stowline.sources.catalog import Database
from stowline.sources.delimited import (
    MALFORMED,
    CsvFormat,
    CsvFileGroup,
    read_csv_by_header,
)
from stowline.sources.storage import find_matching_paths
from stowline.sources.stored_table import StoredTable
from stowline.sources.tables import create_literal_df

log = logging.getLogger(__name__)

_LOAD_AUDIT = TableSpec(
    "account",
    (
        Field("table_name"),
        *(Field(f"rows_{name}", "bigint") for name in ("read", "loaded", "rejected")),
    ),
)
_MALFORMED_REASON = "record:malformed"


class HeaderMismatch(NamedTuple):
    """Files whose header has extra (``surplus``) or ``missing`` columns. Extras are dropped."""

    files: tuple[str, ...]
    surplus: list[str]
    missing: list[str]

    def __str__(self) -> str:
        file_summary = f"{len(self.files)} file(s) like {self.files[0]}"
        return f"{file_summary} have surplus columns {self.surplus} and lack columns {self.missing}"


def load_warehouse(
    database: Database,
    source_dir: str,
    tables: Sequence[TableSpec] = wholesale.TABLES,
    multi_line: bool = False,
) -> DataFrame:
    """Load every table that has an export in ``source_dir`` and reconcile the row counts.

    A table without an export is left unchanged, or created empty. Returns one row per loaded table
    with ``rows_read`` from the input and ``rows_loaded`` and ``rows_rejected`` from the output.
    The job fails if the counts do not reconcile. Set ``multi_line`` if order-line fields may
    contain newlines, as the other exports can; those files are then not split across tasks.
    """
    spark = database.spark
    load_tasks = []
    for table in tables:
        if files := find_matching_paths(
            spark, source_dir, wholesale.export_pattern(table)
        ):
            csv_format = CsvFormat(
                multi_line=multi_line or table != wholesale.ORDER_DETAILS
            )
            load_tasks.append(partial(_load_export, database, table, files, csv_format))
        else:
            database.create_table(table)
    if not load_tasks:
        raise FileNotFoundError(f"{source_dir} holds no export of a warehouse table")
    return create_literal_df(spark, _LOAD_AUDIT, run_concurrently(spark, *load_tasks))


def load_raw_rows(
    database: Database, table: TableSpec, raw_df: DataFrame
) -> LoadResult:
    """Write the rows that conform to the table schema and quarantine the rest.

    Quarantined rows keep their ``raw`` values, the rejection ``reason`` and, for malformed CSV
    records, the original text. Columns of ``raw_df`` that are not in the schema pass through to
    both outputs. Key constraints are not enforced; the audits report violations.
    """
    known_columns = [*table.columns, MALFORMED]
    extra_fields = tuple(
        Field(name, dtype) for name, dtype in raw_df.dtypes if name not in known_columns
    )
    validated_df = conform_to_schema(repartition_if_small(raw_df), table)
    output_spec = TableSpec(table.name, table.fields + extra_fields)
    error_fields = Field(RAW_COLUMN, dict(validated_df.dtypes)[RAW_COLUMN]), Field(
        REASON_COLUMN
    )
    if MALFORMED in raw_df.columns:
        reason = when(col(MALFORMED).isNotNull(), _MALFORMED_REASON).otherwise(
            col(REASON_COLUMN)
        )
        validated_df = validated_df.withColumn(REASON_COLUMN, reason)
        error_fields = (*error_fields, Field(MALFORMED))
    return publish_load(
        database,
        output_spec,
        validated_df,
        is_valid_row(),
        output_spec.fields + error_fields,
    )


def get_record_outcomes(database: Database, table: TableSpec) -> DataFrame:
    """Return each record's ``outcome`` in the table's last load, with its values if it was loaded.

    The outcome of a rejected record is "malformed", "null_key", "bad_value" or "too_long".
    """
    reason = col(REASON_COLUMN)
    error_type = (
        when(reason == _MALFORMED_REASON, "malformed")
        .when(reason.rlike(f"(^|,)({'|'.join(table.primary_key)}):missing"), "null_key")
        .when(reason.rlike(":(malformed|missing)"), "bad_value")
        .otherwise("too_long")
    )
    rejected_df = (
        database.table(f"{table.name}_rejected")
        .read()
        .select(error_type.alias("outcome"))
    )
    loaded_df = database.table(table.name).read().withColumn("outcome", lit("loaded"))
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def stage_export(
    spark: SparkSession, files: str | list[str], table: TableSpec, path: str
) -> tuple[DataFrame, list[HeaderMismatch]]:
    """Stage an export's raw values under the table's column names, without validation.

    Returns the staged data and any mismatches between the file headers and the table schema.
    """
    raw_df, file_groups = read_csv_by_header(spark, files, table.columns)
    return StoredTable(spark, path).replace(raw_df), _find_header_mismatches(
        file_groups, table
    )


def _find_header_mismatches(
    file_groups: Sequence[CsvFileGroup], table: TableSpec
) -> list[HeaderMismatch]:
    mismatches = []
    for group in file_groups:
        extra_columns = group.surplus(table.columns)
        missing_columns = group.missing(table.columns)
        if extra_columns or missing_columns:
            mismatches.append(
                HeaderMismatch(group.files, extra_columns, missing_columns)
            )
            log.warning("%s: %s", table.name, mismatches[-1])
    return mismatches


def _load_export(
    database: Database, table: TableSpec, files: list[str], csv_format: CsvFormat
) -> tuple[str, int, int, int]:
    spark = database.spark
    raw_df, file_groups = read_csv_by_header(
        spark, files, table.columns, csv_format, keep_malformed=True
    )
    _find_header_mismatches(file_groups, table)
    result = load_raw_rows(database, table, raw_df)
    rows_read, rows_loaded, rows_rejected = run_concurrently(
        spark, raw_df.count, result.loaded.count, result.rejected.count
    )
    if rows_read != rows_loaded + rows_rejected:
        raise RuntimeError(
            f"{table.name}: {rows_read} records read, but {rows_loaded + rows_rejected} stored"
        )
    return table.name, rows_read, rows_loaded, rows_rejected
