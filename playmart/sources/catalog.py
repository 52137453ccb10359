"""Expose warehouse tables to Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playmart.model import STAR_TABLES, Field, Table
from playmart.sources.layout import period_name
from playmart.sources.warehouse import TableVersion, Warehouse, period_of


class TransientCatalogError(RuntimeError):
    """Raised when the catalog is in-memory, so tables would not outlive the application."""


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root`` and register its star tables as temporary views."""
    warehouse = Warehouse(spark, root)
    create_views(warehouse)
    return warehouse


def create_views(warehouse: Warehouse) -> None:
    """Create or replace a temporary view over the latest commit of each star table.

    The views are ``songplays``, ``users``, ``songs``, ``artists`` and ``time``. They preserve
    bucketing, so plays join to users without being shuffled. ``songplays`` and ``time`` have an
    extra ``period`` column, such as ``2024-10``, for partition pruning. Neither optimisation
    applies to adopted data until it is compacted.
    """
    for table in STAR_TABLES:
        _read_with_layout(warehouse, table).createOrReplaceTempView(table.name)


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL statement after :func:`create_views`. ``parameters`` bind to ``:name`` markers."""
    create_views(warehouse)
    return warehouse.spark.sql(statement, args=dict(parameters or {}))


def register_tables(
    warehouse: Warehouse, database: str, tables: Iterable[Table] = STAR_TABLES
) -> None:
    """Register the tables' current files in a metastore, for tools that don't use this library.

    No data is copied. Unlike :func:`run_sql`, such tools see new loads only after re-registration.
    """
    if warehouse.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        raise TransientCatalogError(
            "Without a metastore, the names would end with this session"
        )
    for table in tables:
        snapshot = warehouse.existing(table)
        if snapshot.adopted or snapshot.patches:
            raise ValueError(
                f"Compact {table.name} first: some of its rows are not laid out"
            )
        declare_table(warehouse, database, snapshot)


def declare_table(warehouse: Warehouse, database: str, snapshot: TableVersion) -> str:
    """Register a table version as an external table and return its qualified name.

    The catalog entry includes column lengths, keys, partitioning and bucketing.
    """
    spark = warehouse.spark
    table = snapshot.declaration
    name = f"{_quote_identifier(database)}.{_quote_identifier(table.name)}"
    version = f"{warehouse.root}@{snapshot.number}"
    # Dropping a database deletes its folder, so that folder must not contain the tables' files.
    db_location = f"{warehouse.root}/databases/{database}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_text(db_location)}"
    )
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so replacing it could lose data"
            )
        if (
            spark.sql(f"SHOW TBLPROPERTIES {name} ('playmart.version')").first().value
            == version
        ):
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE {name}")

    spark.sql(_create_statement(name, snapshot, warehouse.data_path(table)))
    partitions = [
        f"PARTITION (period = {_text(period_of(folder))}, piece = {index}) "
        f"LOCATION {_text(warehouse.data_path(table, folder))}"
        for index, folder in enumerate(snapshot.folders)
    ]
    if partitions:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(partitions)}")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('playmart.version' = {_text(version)})"
    )
    return name


def _read_with_layout(warehouse: Warehouse, table: Table) -> DataFrame:
    snapshot = warehouse.existing(table)
    if snapshot.adopted or not (table.bucket_by or table.dated_by):
        df = warehouse.read(table, version=snapshot.number)
    else:
        # Spark reads bucketing metadata only from its catalog.
        database = f"playmart_{sha256(warehouse.root.encode()).hexdigest()[:16]}"
        base_df = warehouse.spark.table(declare_table(warehouse, database, snapshot))
        df = warehouse.with_patches(table, base_df, snapshot.patches)
    if not table.dated_by:
        return df.select(*table.columns)
    period = (
        df["period"] if "period" in df.columns else period_name(table, snapshot.layout)
    )
    return df.select(*table.columns, period.alias("period"))


def _create_statement(name: str, snapshot: TableVersion, location: str) -> str:
    table = snapshot.declaration
    bucket_clause = ""
    if table.bucket_by:
        bucket_clause = (
            f"CLUSTERED BY ({_quote_identifier(table.bucket_by)}) "
            f"SORTED BY ({_quote_identifier(table.sort_by or table.bucket_by)}) "
            f"INTO {snapshot.layout.buckets} BUCKETS"
        )
    metadata = {"key": table.key, "sort_by": table.sort_by}
    metadata |= {f"foreign_key.{field.name}": field.points_to for field in table.fields}
    properties = (
        f"'playmart.{key}' = {_text(value)}" for key, value in metadata.items() if value
    )
    return (
        f"CREATE TABLE {name} ({', '.join(map(_column, table.fields))}) USING parquet "
        f"PARTITIONED BY (period string, piece int) {bucket_clause} LOCATION {_text(location)} "
        f"TBLPROPERTIES ({', '.join(properties)})"
    )


def _column(field: Field) -> str:
    type_name = f"varchar({field.max_length})" if field.max_length else field.type
    return f"{_quote_identifier(field.name)} {type_name}{' NOT NULL' if field.required else ''}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
