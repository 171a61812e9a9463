"""Schemas for the streaming input feeds."""

RECORDS_SCHEMA = (
    "sequence_number bigint, stream_name string, partition_key string, "
    "arrived_at timestamp_ntz, data string"
)

MEMORY_SAMPLES_SCHEMA = (
    "instance_id string, sampled_at timestamp_ntz, received_at timestamp_ntz, "
    "mem_total bigint, mem_available bigint"
)

WRITE_REQUESTS_SCHEMA = "batch_id bigint, body string"
