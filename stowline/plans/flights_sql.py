"""DuckDB reference queries for the exact (non-approximate) flight reports."""

CARRIER_MONTHLY_PUNCTUALITY = """
SELECT carrier, yr, month, count(*) AS flight_count,
       count(*) FILTER (cancelled = 1) AS cancelled_count,
       count(*) FILTER (diverted = 1) AS diverted_count,
       avg(arrdelay) AS avg_arrdelay, max(arrdelay) AS max_arrdelay,
       count(*) FILTER (arrdelay >= 15) / nullif(count(arrdelay), 0) AS late_share
FROM flights GROUP BY carrier, yr, month
"""

BUSIEST_ROUTES_BY_YEAR = """
SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, origin, dest))::INT
           AS route_rank,
       origin, dest, count(*) AS total_departures
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY year, origin, dest
QUALIFY route_rank <= 10
"""

AIRPORT_FEWEST_LEGS = """
WITH RECURSIVE routes AS (
    SELECT origin, dest, count(*) AS flown FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND cancelled IS DISTINCT FROM 1
    GROUP BY origin, dest
), airports AS (
    SELECT DISTINCT unnest([origin, dest]) AS airport FROM routes
), trips(airport, legs) AS (
    (SELECT origin, 0 FROM routes GROUP BY origin ORDER BY sum(flown) DESC, origin LIMIT 1)
    UNION
    SELECT dest, legs + 1 FROM trips JOIN routes ON origin = airport
    WHERE legs < (SELECT count(*) FROM airports)
)
SELECT airport, min(legs) AS legs FROM airports LEFT JOIN trips USING (airport) GROUP BY airport
"""
