"""Compare two star schemas key by key, for instance to see what a full reload would change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import map_jobs
from playmart.functions.compare import fingerprint
from playmart.model import SONGPLAYS, STAR_TABLES, Table, nullable_fields
from playmart.operators.joins import union_all
from playmart.operators.lookups import join_lookups
from playmart.plans.facts import PLAY_KEY
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

# The distinct rows from either side for every key that differs between the two.
DIFFERENCES = Table(
    "warehouse_differences",
    nullable_fields(
        table_name="string",
        key="string",
        status="string",
        row="string",
        stored_copies="bigint",
        rebuilt_copies="bigint",
    ),
)

_FULL_PRECISION_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def compare_star_schemas(
    stored: Mapping[str, DataFrame], rebuilt: Mapping[str, DataFrame], target: Warehouse
) -> DataFrame:
    """Count each table's keys and rows by status, and write :data:`DIFFERENCES` to ``target``.

    A key's status is ``only_stored``, ``only_rebuilt``, ``changed`` if its distinct rows differ,
    ``repeated`` if only the row counts differ, or otherwise ``same``. Plays are keyed by start time,
    user and session, because surrogate ids differ between builds. Comparisons are null-safe.
    """

    def compare(table: Table) -> tuple[DataFrame, DataFrame]:
        return _compare_table(table, stored[table.name], rebuilt[table.name])

    counts, differences = zip(*map_jobs(target.spark, compare, STAR_TABLES))
    target.replace(DIFFERENCES, union_all(differences))
    return union_all(counts)


def _compare_table(
    table: Table, stored: DataFrame, rebuilt: DataFrame
) -> tuple[DataFrame, DataFrame]:
    is_fact = table == SONGPLAYS
    columns = table.value_columns if is_fact else table.columns
    key = F.struct(*(PLAY_KEY if is_fact else [table.key])).alias("key")
    combined = union_all(
        df.select(key, *columns, F.lit(is_stored).alias("is_old"))
        for is_stored, df in ((True, stored), (False, rebuilt))
    )
    count_exprs = F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias(
        "new"
    )
    stored_count = F.sum("old")
    rebuilt_count = F.sum("new")
    status = (
        F.when(rebuilt_count == 0, "only_stored")
        .when(stored_count == 0, "only_rebuilt")
        .when(F.min(F.least("old", "new")) == 0, "changed")
        .when(stored_count != rebuilt_count, "repeated")
        .otherwise("same")
    )
    # Compare row hashes first, then fetch full rows only for the keys that differ.
    grouped_by_key = (
        combined.groupBy("key", fingerprint(*columns)).agg(*count_exprs).groupBy("key")
    )
    key_statuses = materialize(
        grouped_by_key.agg(
            status.alias("status"),
            stored_count.alias("old"),
            rebuilt_count.alias("new"),
        )
    )

    table_name = F.lit(table.name).alias("table_name")
    counts = key_statuses.groupBy(table_name, "status").agg(
        F.count("*").alias("key_count"),
        stored_count.alias("stored_rows"),
        rebuilt_count.alias("rebuilt_rows"),
    )
    diff_keys = key_statuses.filter(F.col("status") != "same").select("key", "status")
    diff_rows = join_lookups(combined, (diff_keys, ["key"])).filter(
        F.isnotnull("status")
    )
    diff_columns = (
        F.to_json("key", _FULL_PRECISION_JSON_OPTIONS),
        "status",
        F.to_json(F.struct(*columns), _FULL_PRECISION_JSON_OPTIONS),
    )
    return counts, diff_rows.groupBy(table_name, *diff_columns).agg(*count_exprs).toDF(
        *DIFFERENCES.columns
    )
