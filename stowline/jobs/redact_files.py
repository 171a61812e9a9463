"""Redact phone numbers from CSV files and write the result as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stowline.functions.phones import MASK
from stowline.models.phone_detector import PhoneDetector
from stowline.operators.redaction import RedactionPolicy, redact_table
from stowline.sources.delimited import CsvFormat, read_csv_by_header
from stowline.sources.parquet import write_parquet
from stowline.sources.storage import require_disjoint_paths


def redact_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    mask: str = MASK,
    partition_keys: Sequence[str] = (),
    mode: str = "errorifexists",
    sensitivity: str | None = None,
    detector: PhoneDetector | None = None,
    spare: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Redact CSV files of any schema under ``input_path`` and write Snappy-compressed Parquet.

    Phone numbers are detected by fixed rules, or by format and context if a ``sensitivity`` or a
    trained ``detector`` is given. Returns the output only after the write completes.
    """
    require_disjoint_paths(spark, input_path, output_path)
    raw_df, _ = read_csv_by_header(
        spark, input_path, csv_format=CsvFormat(multi_line=multi_line)
    )
    redacted_df = redact_table(
        raw_df, RedactionPolicy.of(mask, sensitivity, detector), spare
    )
    return write_parquet(redacted_df, output_path, partition_keys, mode)
