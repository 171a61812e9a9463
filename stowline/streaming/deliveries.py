"""Incremental ingestion jobs that process each file in an input directory exactly once."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, split

from stowline.functions.cells import parse_cell
from stowline.functions.phones import MASK
from stowline.jobs.item_store import ItemStore
from stowline.models.phone_detector import PhoneDetector
from stowline.operators.items import STORE_NAME
from stowline.operators.redaction import REPORT_COLUMN, RedactionPolicy, redact_table
from stowline.schemas import wholesale
from stowline.sources.delimited import MALFORMED, CsvFormat, read_csv_by_header
from stowline.sources.storage import cached, escape_glob, require_disjoint_paths
from stowline.streaming.runner import pin_settings, run_batches, stream_files
from stowline.streaming.state import merge_aggregates, output_table

log = logging.getLogger(__name__)

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MAX_FILES_PER_BATCH = 10_000


def redact_new_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    columns: Sequence[str] | None = None,
    mask: str = MASK,
    sensitivity: str | None = None,
    detector: PhoneDetector | None = None,
    spare: Sequence[str] = (),
    multi_line: bool = True,
    every: str | None = None,
) -> DataFrame:
    """Redact unprocessed CSV files and append their records to the ``redacted`` table.

    Each file's header is matched by name to ``columns``, which defaults to the columns of the first
    batch. A malformed file does not block the others: malformed records are quarantined in the
    ``rejected`` table with all digits masked.
    """
    require_disjoint_paths(spark, input_path, output)
    file_stream = _stream_file_paths(spark, input_path)
    policy = RedactionPolicy.of(mask, sensitivity, detector)
    pin_settings(file_stream, output, **policy.settings)
    redacted_table, rejected_table = (
        output_table(file_stream, output, name) for name in ("redacted", "rejected")
    )

    def process_batch(files_df: DataFrame, token: str) -> None:
        column_names = (
            redacted_table.read().drop(REPORT_COLUMN).columns
            if redacted_table.exists()
            else columns
        )
        with cached(_read_file_batch(files_df, column_names, multi_line)) as raw_df:
            masked_record = array_join(split(MALFORMED, r"\p{Nd}+"), mask).alias(
                MALFORMED
            )
            rejected_table.append(
                raw_df.select(masked_record).dropna().hint("rebalance"), token
            )
            valid_df = raw_df.where(col(MALFORMED).isNull()).drop(MALFORMED)
            if valid_df.columns:
                redacted_table.append(redact_table(valid_df, policy, spare), token)

    run_batches(file_stream, output, process_batch, every)
    return redacted_table.read()


def total_product_units(
    spark: SparkSession,
    input_path: str,
    output: str,
    multi_line: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Maintain line counts and units sold per product in ``totals`` as order-line files arrive.

    Files are deduplicated by name, so a redelivered file is skipped regardless of its directory.
    The ``applied`` table tracks ingested files, and ``rejected`` holds their malformed records.
    """
    require_disjoint_paths(spark, input_path, output)
    file_stream = _stream_file_paths(spark, input_path)
    applied_table, rejected_table = (
        output_table(file_stream, output, name) for name in ("applied", "rejected")
    )
    totals_table = output_table(file_stream, output, "totals", ("productid",))
    agg_exprs = {
        "line_count": count("*"),
        "total_units_sold": F.sum(parse_cell(col("quantity"), wholesale.QUANTITY_TYPE)),
    }

    def process_batch(files_df: DataFrame, token: str) -> None:
        files_df = files_df.groupBy("file_name").agg(F.min("path").alias("path"))
        if applied_table.exists():
            files_df = files_df.join(applied_table.read(), "file_name", "left_anti")
        batch_totals_df = (
            _read_file_batch(
                applied_table.append(files_df, token),
                ["productid", "quantity"],
                multi_line,
            )
            .groupBy(
                parse_cell(col("productid"), "bigint").alias("productid"), MALFORMED
            )
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        )
        with cached(batch_totals_df):
            rejected_table.append(
                batch_totals_df.select(MALFORMED, "line_count").dropna(), token
            )
            valid_totals_df = batch_totals_df.dropna(subset="productid").drop(MALFORMED)
            merge_aggregates(
                totals_table, valid_totals_df, dict.fromkeys(agg_exprs, F.sum), token
            )

    run_batches(file_stream, output, process_batch, every)
    return totals_table.read()


def follow_requests(
    requests: DataFrame,
    output: str,
    store_name: str = STORE_NAME,
    every: str | None = None,
) -> DataFrame:
    """Apply a stream of requests to the item store at ``output`` and return its items.

    Requests are idempotent, so a replayed batch needs no special handling.
    """
    store = ItemStore(requests.sparkSession, output, store_name)
    run_batches(requests, output, lambda batch_df, _: store.apply(batch_df), every)
    return store.scan()


def _stream_file_paths(spark: SparkSession, input_path: str) -> DataFrame:
    """Stream file names and paths only. Each micro-batch then loads its files with a batch read."""
    return stream_files(
        spark,
        input_path,
        _FILE_LISTING_SCHEMA,
        "binaryFile",
        maxFilesPerTrigger=_MAX_FILES_PER_BATCH,
    ).select("_metadata.file_name", "path")


def _read_file_batch(
    files_df: DataFrame, columns: Sequence[str] | None, multi_line: bool
) -> DataFrame:
    paths = [escape_glob(row["path"]) for row in files_df.collect()]
    raw_df, layouts = read_csv_by_header(
        files_df.sparkSession,
        paths,
        columns,
        CsvFormat(multi_line=multi_line),
        keep_malformed=True,
    )
    for layout in layouts:
        if missing_columns := layout.missing(raw_df.drop(MALFORMED).columns):
            log.warning(
                "%d file(s) like %s lack %s",
                len(layout.files),
                layout.files[0],
                missing_columns,
            )
    return raw_df
