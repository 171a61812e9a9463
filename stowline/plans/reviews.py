"""Reports on product reviews."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from stowline.functions.cells import cast_if_matches, leading_flag
from stowline.functions.clock import month_start, slashed_date
from stowline.models.sentiment import score_sentiment
from stowline.operators.keyed import earliest_per_key
from stowline.schemas.reviews import NEGATIVE, POSITIVE
from stowline.sources.tables import load_table

log = logging.getLogger(__name__)


def review_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings, verified purchases and helpful votes by product, after deduplication."""
    reviews_df = _deduplicate_reviews(
        load_table(spark, data_dir, "product_reviews"),
        col("product_id"),
        cast_if_matches(col("star_rating"), "[1-5]", "int").alias("stars"),
        leading_flag(col("verified_purchase")).alias("verified"),
        cast_if_matches(col("helpful_votes"), "[0-9]{1,9}", "int").alias("votes"),
    )
    return (
        reviews_df.where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("review_count"),
            count("stars").alias("rated_count"),
            avg("stars").alias("avg_stars"),
            count_if("verified").alias("verified_count"),
            coalesce(F.sum("votes"), lit(0)).alias("helpful_votes"),
        )
    )


def review_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of positive reviews by category and month, after deduplication."""
    label = col("sentiment_grcry")
    reviews_df = _deduplicate_reviews(
        load_table(spark, data_dir, "product_reviews"),
        col("product_category"),
        month_start(slashed_date(col("review_date"))).alias("review_month"),
        when(label.isin(POSITIVE, NEGATIVE, "negative"), label == POSITIVE).alias(
            "positive"
        ),
    )
    return reviews_df.groupBy("product_category", "review_month").agg(
        count("*").alias("review_count"),
        count_if("positive").alias("positive_count"),
        count_if(~col("positive")).alias("negative_count"),
        avg(col("positive").cast("int")).alias("positive_share"),
    )


def review_sentiment_model(
    spark: SparkSession, data_dir: str, training_year: int = 2014
) -> DataFrame:
    """Train on ``training_year``, score every review and log the ROC AUC on the other years."""
    is_training_year = col("review_date").endswith(f"/{training_year % 100:02d}")
    scored_df, auc = score_sentiment(
        load_table(spark, data_dir, "product_reviews"), is_training_year
    )
    log.info("area under the ROC curve for reviews outside %d: %s", training_year, auc)
    return scored_df


def _deduplicate_reviews(reviews_df: DataFrame, *columns: Column) -> DataFrame:
    """Keep the first exported row per review ID. Rows without an ID are treated as distinct."""
    fallback_key = when(col("review_id").isNull(), col("num")).alias("unidentified")
    projected_df = reviews_df.select("review_id", fallback_key, "num", *columns)
    return earliest_per_key(projected_df, ["review_id", "unidentified"], ["num"])
