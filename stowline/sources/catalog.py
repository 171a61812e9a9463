"""Manage databases, external tables and partitions in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stowline.functions.cells import sql_name, to_sql_literal
from stowline.schemas.spec import TableSpec
from stowline.sources import storage

_CREATED_BY_PROPERTY = "made_by_application"


class DatabaseNotEmpty(ValueError):
    """Raised when dropping a database that contains tables without ``cascade``."""


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table. Dropping it keeps its files, unless :meth:`Database.store` created it."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Read the table. For a partitioned table, only registered partitions are included."""
        return self.spark.table(self.name)

    def insert(self, df: DataFrame) -> None:
        """Append by column name. Missing columns get their default; explicit nulls stay null."""
        self.spark.sql(
            f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}", rows=df
        )

    def discover_partitions(self) -> None:
        """Register every ``column=value`` directory under the table location as a partition."""
        self.spark.catalog.recoverPartitions(self.name)

    def register_partitions(
        self, column: str, locations: Mapping[int | str, str]
    ) -> None:
        """Register partitions from a mapping of partition value to location."""
        partition_clauses = " ".join(
            f"PARTITION ({sql_name(column)} = {to_sql_literal(value)}) {_location_clause(self.spark, location)}"
            for value, location in locations.items()
        )
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )


@dataclass(frozen=True)
class Database:
    """A database in the Spark catalog."""

    spark: SparkSession
    name: str

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> Database:
        """Create the database if it does not exist, and return it."""
        location_clause = _location_clause(spark, location) if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(name)} {location_clause}")
        return cls(spark, name)

    @property
    def location(self) -> str:
        """The root directory for the database's managed tables."""
        return unquote(self.spark.catalog.getDatabase(sql_name(self.name)).locationUri)

    def use(self) -> None:
        """Set this as the session's current database."""
        self.spark.sql(f"USE {sql_name(self.name)}")

    def table(self, name: str) -> CatalogTable:
        """Return a reference to a table in this database."""
        return CatalogTable(self.spark, f"{sql_name(self.name)}.{sql_name(name)}")

    def declare(
        self,
        spec: TableSpec,
        location: str,
        file_format: str = "parquet",
        partitioned_by: Sequence[str] = (),
    ) -> CatalogTable:
        """Create an external table at ``location`` if it does not exist. No files are read."""
        table = self.table(spec.name)
        columns_ddl = ", ".join(field.ddl for field in spec.fields)
        partition_keys = ", ".join(map(sql_name, partitioned_by))
        partition_clause = (
            f"PARTITIONED BY ({partition_keys})" if partition_keys else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.name} ({columns_ddl}) USING {sql_name(file_format)} "
            f"{partition_clause} {_location_clause(self.spark, location)}"
        )
        return table

    def create_table(self, spec: TableSpec) -> CatalogTable:
        """Create an empty table with the spec's types and defaults if it does not exist."""
        location = storage.join_path(self.location, spec.name, "initial")
        storage.make_folder(self.spark, location)
        return self.declare(spec, location)

    def store(self, name: str, df: DataFrame) -> CatalogTable:
        """Save ``df`` as a managed table. Dropping the table or its database deletes the files."""
        table = self.table(name)
        df.write.format("parquet").saveAsTable(table.name)
        return table

    def publish(
        self, spec: TableSpec, location: str, partitioned_by: Sequence[str] = ()
    ) -> CatalogTable:
        """Point a table at a fully written Parquet directory, so readers switch over atomically.

        Partitions have their own locations, so a partitioned table is dropped and recreated instead.
        """
        table = self.table(spec.name)
        if self.spark.catalog.tableExists(table.name):
            if dict(table.read().dtypes) != {
                field.name: field.type for field in spec.fields
            }:
                raise ValueError(f"the table {table.name} exists with other columns")
            if self.spark.catalog.getTable(table.name).tableType != "EXTERNAL":
                raise ValueError(f"the table {table.name} exists and owns its files")
            if partitioned_by:
                self.spark.sql(f"DROP TABLE {table.name}")
            else:
                self.spark.sql(
                    f"ALTER TABLE {table.name} SET {_location_clause(self.spark, location)}"
                )
                self.spark.catalog.refreshTable(table.name)
        self.declare(spec, location, partitioned_by=partitioned_by)
        if partitioned_by:
            table.discover_partitions()
        return table


def create_scratch_database(spark: SparkSession, name: str) -> Database:
    """Create a database in scratch space. Fails if the database already exists."""
    location_clause = _location_clause(spark, storage.scratch_path(spark, "database"))
    owner = f"{to_sql_literal(_CREATED_BY_PROPERTY)} = {to_sql_literal(spark.sparkContext.applicationId)}"
    spark.sql(
        f"CREATE DATABASE {sql_name(name)} {location_clause} WITH DBPROPERTIES ({owner})"
    )
    return Database(spark, name)


def create_unique_scratch_database(spark: SparkSession, prefix: str) -> Database:
    """Create a scratch database with a name that is unique across runs."""
    return create_scratch_database(spark, storage.generate_unique_name(prefix))


def drop_database(spark: SparkSession, name: str, cascade: bool = False) -> None:
    """Drop a database, including its tables if ``cascade`` is set. External files are kept.

    Dropping deletes the database directory, and this library only deletes data it created in the
    same run. Only scratch databases created by the current application can therefore be dropped.
    """
    metadata = dict(spark.sql(f"DESCRIBE DATABASE EXTENDED {sql_name(name)}").collect())
    if (
        f"({_CREATED_BY_PROPERTY},{spark.sparkContext.applicationId})"
        not in metadata["Properties"]
    ):
        raise PermissionError(
            f"the database {name} was not made by this run; drop it in SQL"
        )
    tables_df = spark.sql(f"SHOW TABLES IN {sql_name(name)}").where("NOT isTemporary")
    if not cascade and not tables_df.isEmpty():
        raise DatabaseNotEmpty(f"the database {name} holds tables")
    spark.sql(f"DROP DATABASE {sql_name(name)} {'CASCADE' if cascade else 'RESTRICT'}")


@contextmanager
def temporary_database(spark: SparkSession, prefix: str) -> Iterator[Database]:
    """Yield a scratch database, then drop it and its tables on exit."""
    database = create_unique_scratch_database(spark, prefix)
    try:
        yield database
    finally:
        drop_database(spark, database.name, cascade=True)


def _location_clause(spark: SparkSession, path: str) -> str:
    return f"LOCATION {to_sql_literal(storage.qualify_path(spark, path))}"
