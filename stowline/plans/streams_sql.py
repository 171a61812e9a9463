"""DuckDB SQL for the expected results of the streaming jobs once all input is processed."""

from stowline.plans.sql_parts import (
    QUANTITY,
    SAMPLES_WITH_USAGE,
    count_phones,
    redacted_text,
)
from stowline.plans.store_sql import STORED_ITEMS, number_attribute, text_of

_RECORDS = """(
SELECT *, try(decode(payload)) AS payload_text
FROM (SELECT DISTINCT *,
             CASE WHEN regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AND length(data) % 4 = 0
                  THEN from_base64(data) END AS payload
      FROM stream_records))"""

DECODED_RECORDS = f"""
SELECT sequence_number, stream_name, partition_key, arrived_at,
       CASE WHEN payload IS NULL THEN 'invalid' WHEN payload_text IS NULL THEN 'binary'
            ELSE 'text' END AS status,
       octet_length(payload)::INT AS payload_bytes, payload_text
FROM {_RECORDS}
"""

POSITIONS_BY_KEY = """
SELECT sequence_number, stream_name, partition_key, row_number() OVER puts AS key_position,
       lag(sequence_number) OVER puts AS previous_sequence_number
FROM (SELECT DISTINCT * FROM stream_records)
WINDOW puts AS (PARTITION BY stream_name, partition_key ORDER BY sequence_number)
"""

MINUTE_THROUGHPUT = f"""
SELECT stream_name, date_trunc('minute', arrived_at) AS minute_start, count(*) AS record_count,
       count(DISTINCT partition_key) AS key_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) - count(payload) AS invalid_records
FROM {_RECORDS} GROUP BY 1, 2
"""

DEDUPLICATED_PUTS = """
SELECT sequence_number, stream_name, partition_key, data, arrived_at,
       count(*) OVER retries AS put_count
FROM (SELECT DISTINCT * FROM stream_records)
WINDOW retries AS (PARTITION BY stream_name, partition_key, data)
QUALIFY sequence_number = min(sequence_number) OVER retries
"""

REDACTED_RECORDS = f"""
SELECT sequence_number, stream_name, {redacted_text("payload_text")} AS redacted_text,
       {count_phones("payload_text")}::INT AS phone_count
FROM {_RECORDS} WHERE payload_text IS NOT NULL
"""

STREAMED_BEST_SELLERS = f"""
WITH lines AS (
    SELECT try_cast(fields[2] AS BIGINT) AS productid, fields[4] AS quantity
    FROM (SELECT string_split(payload_text, ',') AS fields FROM {_RECORDS}
          WHERE stream_name = 'order-lines')
    WHERE len(fields) = 5 AND regexp_full_match(fields[2], '[0-9]{{1,18}}')
)
SELECT productid, productname, sum({QUANTITY})::BIGINT AS total_units_sold
FROM lines
JOIN (SELECT productid, min(productname) AS productname FROM products GROUP BY 1) USING (productid)
GROUP BY 1, 2 HAVING total_units_sold IS NOT NULL
ORDER BY total_units_sold DESC, productid LIMIT 10
"""

ITEMS_WITH_LATEST_PUT = f"""
SELECT clientid, created, batch_id, put_position, {text_of("category")} AS category,
       {text_of("colour")} AS colour, {number_attribute("qty")} AS qty
FROM {STORED_ITEMS}
"""

MINUTE_METRIC = f"""
SELECT instance_id, date_trunc('minute', sampled_at) AS minute_start, count(*) AS samples,
       avg(usage) AS avg_usage, max(usage) AS max_usage
FROM {SAMPLES_WITH_USAGE} WHERE usage IS NOT NULL GROUP BY 1, 2
"""

ALARM_STATES = f"""
SELECT instance_id, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS period_start, count(*) AS samples,
       avg(usage) AS avg_usage, if(avg(usage) > 80, 'ALARM', 'OK') AS alarm_state
FROM {SAMPLES_WITH_USAGE} WHERE usage IS NOT NULL GROUP BY 1, 2
"""

# Assumes all samples arrive in a single batch, so none arrives after its period has closed.
CLOSED_ALARM_STATES = f"""
SELECT instance_id, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS period_start, count(*) AS samples,
       avg(usage) AS avg_usage, if(avg(usage) > 80, 'ALARM', 'OK') AS alarm_state
FROM {SAMPLES_WITH_USAGE}
WHERE usage IS NOT NULL AND sampled_at <= received_at + INTERVAL 10 MINUTE GROUP BY 1, 2
"""

ALARM_TRANSITIONS = f"""
WITH minutes AS ({MINUTE_METRIC}), states AS (
    SELECT instance_id, minute_start,
           if((SELECT count(*) FROM minutes near
               WHERE near.instance_id = m.instance_id AND near.avg_usage > 80
                 AND near.minute_start BETWEEN m.minute_start - INTERVAL 2 MINUTE AND m.minute_start
              ) = 3, 'ALARM', 'OK') AS new_state
    FROM minutes m
)
SELECT * FROM states
QUALIFY new_state <> lag(new_state, 1, 'OK') OVER (PARTITION BY instance_id ORDER BY minute_start)
"""

REPORTING_GAPS = """
SELECT *, date_diff('minute', gap_start, gap_end) AS missing_minutes
FROM (
    SELECT instance_id, reported + INTERVAL 1 MINUTE AS gap_start,
           lead(reported) OVER (PARTITION BY instance_id ORDER BY reported) AS gap_end
    FROM (SELECT DISTINCT instance_id, date_trunc('minute', sampled_at) AS reported
          FROM memory_samples WHERE instance_id <> '')
)
WHERE gap_start < gap_end
"""

TIMELY_MINUTE_METRIC = f"""
SELECT date_trunc('minute', sampled_at) AS minute_start,
       count(usage) FILTER (NOT overdue) AS timely_samples,
       count(usage) FILTER (overdue) AS late_samples,
       count(*) - count(usage) AS invalid_samples,
       avg(usage) FILTER (NOT overdue) AS avg_usage
FROM (SELECT *, received_at > sampled_at + INTERVAL 10 MINUTE AS overdue FROM {SAMPLES_WITH_USAGE})
GROUP BY 1
"""

HOURLY_PERCENTILES = f"""
SELECT hour_start, samples, usages[(samples * 50 + 99) // 100] AS p50,
       usages[(samples * 95 + 99) // 100] AS p95
FROM (SELECT date_trunc('hour', sampled_at) AS hour_start, count(*) AS samples,
             list(usage ORDER BY usage) AS usages
      FROM {SAMPLES_WITH_USAGE} WHERE usage IS NOT NULL GROUP BY 1)
"""
