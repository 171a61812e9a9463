"""File stream sources and exactly-once micro-batch processing.

A job stores its checkpoint and tables under one output directory and resumes when restarted with
the same directory. ``every`` is a trigger interval such as "1 minute"; if omitted, the job
processes all available data and returns.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stowline.sources import storage
from stowline.sources.tables import create_empty_df

BatchHandler = Callable[[DataFrame, str], None]

_CHECKPOINT_DIR = "_checkpoint"
_SETTINGS_FILE = "_settings.json"

# Process a backlog in batches of this size, so an interruption loses at most one batch of work.
_BATCH_BYTES_PER_CORE = 512 << 20

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    **options: str | int | bool,
) -> DataFrame:
    """Read a directory (recursively) or a single file as a stream.

    ``options`` are passed to the reader; ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` sets
    the batch size.
    """
    pattern = storage.escape_glob(path)
    if storage.is_file(spark, path):
        # The file source only accepts directories and globs, so express the file path as a glob.
        parent_dir, _, file_name = storage.escape_glob(
            storage.qualify_path(spark, path)
        ).rpartition("/")
        pattern = f"{parent_dir}/{{{file_name}}}"
    reader_options = {
        "recursiveFileLookup": True,
        "maxFileAge": _UNLIMITED_FILE_AGE,
        **options,
    }
    if "maxFilesPerTrigger" not in reader_options:
        cores = spark.sparkContext.defaultParallelism
        reader_options.setdefault("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**reader_options)
        .load(pattern)
    )


def pin_settings(
    stream: DataFrame, output: str, **settings: float | str | None
) -> None:
    """Persist a job's settings and reject changes on restart to keep its results consistent."""
    spark = stream.sparkSession
    path = storage.join_path(output, _SETTINGS_FILE)
    if not storage.exists(spark, storage.join_path(output, _CHECKPOINT_DIR)):
        storage.write_text(spark, path, json.dumps(settings))
    elif (pinned := json.loads(storage.read_text(spark, path))) != settings:
        raise ValueError(
            f"{output} was started with {pinned}; {settings} needs a new folder"
        )


def run_batches(
    stream: DataFrame,
    output: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``handler(batch_df, token)`` for each micro-batch.

    After a crash, Spark replays the last batch with the same rows and the same token. Passing the
    token to table writes therefore makes them idempotent.

    Apply filters and projections to ``stream``; they are not pushed down from inside a handler.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, f"{query_id}.{batch_id}")

    _run(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output,
        every,
    )
    if set(storage.list_names(spark, output)) <= {_CHECKPOINT_DIR, _SETTINGS_FILE}:
        handler(create_empty_df(spark, stream.schema), "no-input-yet")


def _run(writer: DataStreamWriter, output: str, every: str | None) -> None:
    """Start a streaming query with its checkpoint under ``output`` and await termination."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = storage.join_path(output, _CHECKPOINT_DIR)
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
