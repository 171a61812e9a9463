"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from stowline.llm.arrays import chunk_by_size
from stowline.sources.storage import materialize, scratch_path, write_bytes

# Bytes of text that a task processes at a time. Intermediate arrays are tens of times larger.
BATCH_BYTES = 2 << 20

# The columns of an output batch, in schema order: lists, NumPy arrays or Arrow arrays.
Columns = Sequence[Sequence]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[rows] for rows in _slice_by_bytes(batch["text"], target_bytes)
        )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Sequence],
    return_type: str,
    target_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``target_bytes`` of whole texts at a time.

    The UDF is marked non-deterministic only to stop Catalyst from duplicating it into a filter.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            _to_arrow_array(func(texts[rows]), arrow_type)
            for rows in _slice_by_bytes(texts, target_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    distribute_library(spark)
    return arrow_udf(_copy_function_name(func, apply), return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    distribute_library(df.sparkSession)
    return df.mapInArrow(_copy_function_name(func, apply), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns plain columns.

    The caller is responsible for bounding the size of each group.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    distribute_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(_copy_function_name(func, apply), schema)


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize the small result of large shuffles and clean up the shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors as a zip, wherever the driver imported it from."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = scratch_path(spark, f"{package_dir.name}_modules.zip")
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)


def _slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        _to_arrow_array(values, arrow_type)
        for values, arrow_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _copy_function_name(func: Callable, wrapper: Callable) -> Callable:
    """Give ``wrapper`` the name of ``func`` so that query plans show what the step does."""
    wrapper.__name__ = getattr(func, "func", func).__name__
    return wrapper
