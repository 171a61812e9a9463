"""Phone number detection and redaction reports for customer and review data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stowline.functions import phones
from stowline.models.phone_detector import PhoneDetector, build_weakly_labelled_examples
from stowline.operators.redaction import (
    RedactionPolicy,
    detection_report,
    get_text_columns,
)
from stowline.operators.rowwise import with_columns_evaluated_once, repartition_if_small
from stowline.sources.tables import load_table

_REVIEW_TEXT_COLUMNS = ("review_headline", "review_body")


def phone_detection_report(
    spark: SparkSession, data_dir: str, table: str = "trade_customers"
) -> DataFrame:
    """Count the phone numbers in each string column of a table without exposing their values."""
    return detection_report(load_table(spark, data_dir, table))


def review_text_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and count the phone numbers in each review's headline and body."""
    return load_table(spark, data_dir, "product_reviews").select(
        "num",
        *(phones.redact_text(col(name)).alias(name) for name in _REVIEW_TEXT_COLUMNS),
        sum(
            phones.count_phones_in_text(col(name)) for name in _REVIEW_TEXT_COLUMNS
        ).alias("phone_count"),
    )


def phone_entity_detection_model(
    spark: SparkSession, data_dir: str, sensitivity: str = "HIGH"
) -> DataFrame:
    """Train a phone number detector and return the customer and review cells it flags, redacted.

    Unlike rule-based detection, it finds national formats in free text and ignores long postal
    codes.
    """
    customers_df = load_table(spark, data_dir, "trade_customers")
    reviews_df = load_table(spark, data_dir, "product_reviews").select(
        "num", *_REVIEW_TEXT_COLUMNS
    )
    detector = PhoneDetector.fit(
        build_weakly_labelled_examples(customers_df).union(
            build_weakly_labelled_examples(reviews_df)
        )
    )
    policy = RedactionPolicy(sensitivity=sensitivity, detector=detector)

    def unpivot_text_columns(table: str, df: DataFrame, row_key: Column) -> DataFrame:
        keyed_df = repartition_if_small(df).withColumns(
            {"table_name": lit(table), "row_key": row_key}
        )
        return keyed_df.unpivot(
            ["table_name", "row_key"], get_text_columns(df), "column_name", "cell"
        )

    cells_df = unpivot_text_columns(
        "trade_customers", customers_df, phones.redact_cell(col("customerid"))
    ).union(
        unpivot_text_columns("product_reviews", reviews_df, col("num").cast("string"))
    )
    return (
        with_columns_evaluated_once(
            cells_df, found=policy.redact(col("cell"), col("column_name"))
        )
        .withColumns(
            {"phone_count": col("found.count"), "redacted_text": col("found.text")}
        )
        .where(col("phone_count") > 0)
        .drop("cell", "found")
    )
