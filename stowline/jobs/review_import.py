"""Import the review files listed in a manifest into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowline.functions.cells import cast_if_matches, leading_flag, parse_cell
from stowline.functions.clock import slashed_date
from stowline.schemas import reviews
from stowline.sources.manifest import load_manifest, read_manifest_files
from stowline.sources.stored_table import StoredTable

_COUNT_COLUMNS = ("star_rating", "helpful_votes", "total_votes")
_FLAG_COLUMNS = ("vine", "verified_purchase")


def import_reviews(
    spark: SparkSession,
    manifest_path: str,
    output_path: str,
    data_root: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``output_path`` with the manifest's reviews and return it."""
    manifest = load_manifest(spark, manifest_path, data_root)
    raw_df = read_manifest_files(spark, manifest, reviews.COLUMNS)
    return StoredTable(spark, output_path).replace(cast_review_columns(raw_df))


def cast_review_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the count, flag and date columns. Values that cannot be parsed become null."""
    return raw_df.withColumns(
        {
            "num": parse_cell(col("num"), "bigint"),
            **{
                name: cast_if_matches(col(name), "-?[0-9]{1,9}", "int")
                for name in _COUNT_COLUMNS
            },
            **{name: leading_flag(col(name)) for name in _FLAG_COLUMNS},
            "review_date": slashed_date(col("review_date")),
        }
    )
