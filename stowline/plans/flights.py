"""Flight reports. Each reads only a few of the 110 columns and does not deduplicate rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    nullif,
    percentile_approx,
)

from stowline.models.delays import score_delays
from stowline.operators.graph import shortest_path_lengths, page_rank
from stowline.operators.ordering import top_n_per_group
from stowline.sources.storage import materialize
from stowline.sources.tables import load_table

log = logging.getLogger(__name__)

LATE_THRESHOLD_MINUTES = 15

# 2^15 registers give the distinct counts a standard error of about 0.6 percent.
_SKETCH_REGISTER_BITS = 15
# The rank error of a percentile is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 2000


def carrier_monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations, diversions and arrival delays by carrier and month."""
    return (
        _load_flights(spark, data_dir)
        .groupBy("carrier", "yr", "month")
        .agg(
            count("*").alias("flight_count"),
            count_if(col("cancelled") == 1).alias("cancelled_count"),
            count_if(col("diverted") == 1).alias("diverted_count"),
            avg("arrdelay").alias("avg_arrdelay"),
            F.max("arrdelay").alias("max_arrdelay"),
            avg((col("arrdelay") >= LATE_THRESHOLD_MINUTES).cast("int")).alias(
                "late_share"
            ),
        )
    )


def busiest_routes_by_year(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` routes by departure count for each ``year`` partition."""
    routes_df = (
        _load_flights_with_routes(spark, data_dir)
        .groupBy("year", "origin", "dest")
        .agg(count("*").alias("total_departures"))
    )
    order_by = [desc("total_departures"), "origin", "dest"]
    ranked_df = top_n_per_group(routes_df, ["year"], order_by, limit, "route_rank")
    return ranked_df.select("year", "route_rank", "origin", "dest", "total_departures")


def origin_distinct_aircraft_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and estimate distinct aircraft per origin using HyperLogLog."""
    sketch = hll_sketch_agg(nullif("tailnum", lit("")), _SKETCH_REGISTER_BITS)
    aircraft_estimate = hll_sketch_estimate(sketch).alias("aircraft_estimate")
    return (
        _load_flights(spark, data_dir)
        .where(col("origin").isNotNull())
        .groupBy("origin")
        .agg(count("*").alias("departures"), aircraft_estimate)
    )


def carrier_delay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p95 arrival delay per carrier using a mergeable sketch."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    estimates = percentile_approx(
        "arrdelay", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        _load_flights(spark, data_dir)
        .where(col("arrdelay").isNotNull())
        .groupBy("carrier")
        .agg(
            count("*").alias("arrivals"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def airport_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum leg count from the busiest origin to each airport; null if unreachable."""
    edges_df = _build_route_graph(spark, data_dir)
    busiest_origin = (
        _count_departures(edges_df).orderBy(desc("departures"), "node").first()
    )
    return shortest_path_lengths(
        edges_df, busiest_origin["node"] if busiest_origin else None
    ).toDF("airport", "legs")


def airport_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's departure count and PageRank, with edges weighted by flight count."""
    edges_df = _build_route_graph(spark, data_dir)
    return (
        page_rank(edges_df)
        .join(_count_departures(edges_df), "node", "left")
        .fillna({"departures": 0})
        .select(col("node").alias("airport"), "departures", "score")
    )


def flight_delay_model(
    spark: SparkSession, data_dir: str, from_year: int = 2017
) -> DataFrame:
    """Score flights from ``from_year`` onward for late arrival and log the ROC AUC."""
    scored_df, auc = score_delays(_load_flights(spark, data_dir), from_year)
    log.info("area under the ROC curve for flights from %d on: %s", from_year, auc)
    return scored_df


def _load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flights")


def _load_flights_with_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_flights(spark, data_dir).where(
        col("origin").isNotNull() & col("dest").isNotNull()
    )


def _build_route_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build route edges weighted by non-cancelled flight count, materialized to avoid rescans."""
    return materialize(
        _load_flights_with_routes(spark, data_dir)
        .where(~col("cancelled").eqNullSafe(1))
        .groupBy(col("origin").alias("source"), col("dest").alias("target"))
        .agg(count("*").alias("weight"))
    )


def _count_departures(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
