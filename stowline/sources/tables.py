"""Load tables from a data directory and create DataFrames from literal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import StructType

from stowline.schemas.data_folder import SCHEMAS
from stowline.schemas.spec import TableSpec
from stowline.sources.storage import escape_glob, list_names, join_path

_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet``, which may be a single file or a directory."""
    return join_path(data_dir, name + _SUFFIX)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from the data directory, skipping schema inference if a schema is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(escape_glob(table_path(data_dir, name)))


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each table in the data directory as a temp view of the same name."""
    for entry in list_names(spark, data_dir):
        name = entry.removesuffix(_SUFFIX)
        if name != entry and name.isidentifier():
            load_table(spark, data_dir, name).createOrReplaceTempView(f"`{name}`")


def create_literal_df(
    spark: SparkSession, spec: TableSpec, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows in column order, like a SQL ``VALUES`` list.

    Values are cast to the types in ``spec``, so "2024-02-15" in a date column becomes a date.
    """
    if not rows:
        return create_empty_df(spark, StructType.fromDDL(spec.schema))
    row_structs = [
        struct(
            *(
                lit(value).cast(field.type).alias(field.name)
                for field, value in zip(spec.fields, row, strict=True)
            )
        )
        for row in rows
    ]
    return spark.tvf.inline(array(*row_structs))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike ``createDataFrame([])``."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
