"""Create, drop, reset and compact the warehouse's tables."""

from __future__ import annotations

import json
from collections.abc import Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.concurrency import map_jobs
from playmart.model import LOG_FILES, STAGING_TABLES, STAR_TABLES, Table
from playmart.operators.joins import union_all
from playmart.sources.layout import bucket_number
from playmart.sources.warehouse import Warehouse

ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES)

_FIELDS_TYPE = "array<struct<name:string,type:string,max_length:int,required:boolean,points_to:string>>"


def creation_order(tables: Sequence[Table]) -> list[Table]:
    """Sort ``tables`` topologically, so each follows the tables its foreign keys reference."""
    by_name = {table.name: table for table in tables}
    dependencies = {
        table: [
            by_name[field.points_to]
            for field in table.fields
            if field.points_to in by_name
        ]
        for table in tables
    }
    return list(TopologicalSorter(dependencies).static_order())


def create_tables(warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES) -> None:
    """Create any missing tables, with dimensions before the tables that reference them."""
    for table in creation_order(tables):
        warehouse.create(table)


def drop_tables(warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES) -> None:
    """Drop existing tables in reverse dependency order to avoid dangling foreign keys."""
    for table in reversed(creation_order(tables)):
        warehouse.drop(table)


def reset(warehouse: Warehouse) -> None:
    """Drop and recreate the staging and star tables, leaving unrelated tables unchanged.

    Incremental loads and streams into these tables restart from their first file.
    """
    warehouse.drop(LOG_FILES)
    drop_tables(warehouse)
    create_tables(warehouse)


def compact(
    warehouse: Warehouse, tables: Sequence[Table] = STAR_TABLES, min_folders: int = 1
) -> None:
    """Rewrite tables with their declared bucketing and sort order, without changing any rows.

    This applies the layout to adopted tables and merges the small files left by repeated appends.
    Raise ``min_folders`` to compact only partitions spread across at least that many folders.
    """
    map_jobs(
        warehouse.spark, lambda table: warehouse.compact(table, min_folders), tables
    )


def count_table_rows(
    warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, pinned to its current snapshot."""
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables
    )


def describe_tables(
    warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Return one row per column in each table's stored schema, with the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        count_df = count_table_rows(warehouse, [table])
        fields = [vars(field) for field in warehouse.version(table).declaration.fields]
        exploded_fields = F.posexplode(
            F.from_json(F.lit(json.dumps(fields)), _FIELDS_TYPE)
        )
        return count_df.select("*", exploded_fields.alias("place", "field")).select(
            "table_name", (F.col("place") + 1).alias("ordinal"), "field.*", "row_count"
        )

    return union_all(map(describe_table, tables)).withColumnRenamed(
        "name", "column_name"
    )


def summarise_quarantine(
    warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Count distinct quarantined records by table, rejection reason and invalid column."""
    rejected_df = union_all(
        warehouse.quarantine(table).withColumn("table_name", F.lit(table.name))
        for table in tables
    )
    grouped = rejected_df.groupBy("table_name", "reason", "bad_column")
    return grouped.agg(F.count("*").alias("record_count"))


def measure_bucket_skew(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> DataFrame:
    """Measure how evenly each of ``columns`` would distribute rows across buckets, in one pass.

    ``skew`` is the ratio of the largest bucket size to the mean. It estimates how much longer the
    slowest task of a bucketed join would run than the average task.
    """
    bucket_ids = F.posexplode(
        F.array(*(bucket_number(name, num_buckets) for name in columns))
    )
    sizes = (
        df.select(bucket_ids.alias("place", "bucket"))
        .groupBy("place", "bucket")
        .count()
    )
    return sizes.groupBy(F.get(F.lit(list(columns)), "place").alias("column_name")).agg(
        F.count("*").alias("used_buckets"),
        F.max("count").alias("largest_bucket_rows"),
        (F.max("count") * num_buckets / F.sum("count")).alias("skew"),
    )


def audit_layout(
    warehouse: Warehouse, tables: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Count each table's rows, distinct keys, files and out-of-order rows within files."""

    def audit_table(table: Table) -> DataFrame:
        df = warehouse.read(table).select(
            F.col(table.key).alias("key"),
            F.col(table.sort_by).alias("sort_value"),
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("place"),
        )
        previous_value = F.lag("sort_value").over(
            Window.partitionBy("file").orderBy("place")
        )
        return df.withColumn("unsorted", F.col("sort_value") < previous_value).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("key").alias("key_count"),
            F.count_if("unsorted").alias("unsorted_rows"),
            F.count_if(F.col("place") == 0).alias("file_count"),
        )

    return union_all(map(audit_table, tables))
