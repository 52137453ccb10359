"""Erase users from all tables and quarantines, rewriting only the affected folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import map_jobs
from playmart.model import Table
from playmart.operators.conform import REJECTION_COLUMN
from playmart.operators.lookups import join_lookups
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

_USER_COLUMNS = ("user_id", "userid")

# Matches a user id in a raw log line. Uses a regex because rejected lines may not be valid JSON.
_USER_ID_PATTERN = r'"userId": *"?(0|-?[1-9]\d*)(?!\d)'


class IncompleteErasureError(RuntimeError):
    """Rows of an erased user remain, in a table or in files that this process may not remove."""


def erase_users(warehouse: Warehouse, users: DataFrame) -> list[str]:
    """Delete all rows for the ``user_id`` values in ``users`` and verify by reading back.

    Null, duplicate and unknown ids are ignored. Each table is scanned and committed independently,
    so an interrupted erasure can safely be rerun. Superseded and uncommitted writes are deleted if
    this process created them. Returns the paths of the remaining ones, and of any adopted table
    that contained matching rows. The erasure is complete only once those paths are also deleted.
    """
    users = get_distinct_user_ids(users)
    tables = [
        table for table in warehouse.tables() if set(table.columns) & set(_USER_COLUMNS)
    ]
    remaining = map_jobs(
        warehouse.spark,
        lambda table: _erase_from_table(warehouse, table, users),
        tables,
    )
    dropped = [table for table in warehouse.tables() if not table.columns]
    return [
        path
        for paths in (*remaining, *map(warehouse.discard_unused, dropped))
        for path in paths
    ]


def get_distinct_user_ids(users: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids as a lookup table for :func:`match_rows_to_users`."""
    ids = (
        users.select(F.col("user_id").cast("bigint").alias("named")).dropna().distinct()
    )
    return materialize(ids.withColumn("is_requested", F.lit(True)))


def match_rows_to_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Return each stored or rejected row once per requested user it references (in ``named``)."""
    user_ids = F.array(_user_id_column(df))
    if REJECTION_COLUMN in df.columns:
        extracted_ids = F.regexp_extract_all(
            _rejected_record_text(), F.lit(_USER_ID_PATTERN)
        ).try_cast("array<bigint>")
        user_ids = F.coalesce(extracted_ids, user_ids)
    exploded = df.withColumn("named", F.explode(user_ids))
    return join_lookups(exploded, (users, ["named"])).filter("is_requested")


def _erase_from_table(
    warehouse: Warehouse, table: Table, users: DataFrame
) -> list[str]:
    state = warehouse.existing(table)
    external_paths = []
    if state.adopted:
        adopted = warehouse.spark.read.schema(table.schema).parquet(state.adopted)
        external_paths = (
            [] if match_rows_to_users(adopted, users).isEmpty() else [state.adopted]
        )
    if external_paths or _find_folders_with_users(
        warehouse, table, state.patches, users
    ):
        warehouse.compact(table)
        state = warehouse.existing(table)

    if affected_folders := _find_folders_with_users(
        warehouse, table, state.folders + state.quarantine, users
    ):
        df = warehouse.read_folders(table, affected_folders)
        rejected = warehouse.read_folders(
            table, affected_folders.intersection(state.quarantine)
        )
        matched_lines = match_rows_to_users(rejected, users).select(
            _rejected_record_text().alias("line"), F.lit(True).alias("names")
        )
        keyed = df.withColumns(
            {
                "line": _rejected_record_text(),
                "named": F.when(_rejected_record_text().isNull(), _user_id_column(df)),
            }
        )
        flagged = join_lookups(
            keyed, (users, ["named"]), (materialize(matched_lines.distinct()), ["line"])
        )
        warehouse.replace_folders(
            table, affected_folders, flagged.filter("(is_requested OR names) IS NULL")
        )

        new_state = warehouse.existing(table)
        new_folders = {*new_state.folders, *new_state.quarantine} - {
            *state.folders,
            *state.quarantine,
        }
        if _find_folders_with_users(warehouse, table, list(new_folders), users):
            raise IncompleteErasureError(f"{table.name} still has rows of erased users")
    return external_paths + warehouse.discard_unused(table)


def _find_folders_with_users(
    warehouse: Warehouse, table: Table, folders: list[str], users: DataFrame
) -> set[str]:
    """Return the subset of ``folders`` containing rows for any of the given users."""
    if not folders:
        return set()
    df = warehouse.read_folders(table, folders).withColumn(
        "file", F.col("_metadata.file_path")
    )
    folder = F.regexp_extract("file", r"([^/]+/[^/]+)/[^/]+$", 1)
    return {
        name
        for (name,) in match_rows_to_users(df, users)
        .select(folder)
        .distinct()
        .collect()
    }


def _user_id_column(df: DataFrame) -> Column:
    return F.col(next(name for name in _USER_COLUMNS if name in df.columns))


def _rejected_record_text() -> Column:
    """Return the text of a rejected raw record, or null for any other row."""
    return F.when(
        F.isnotnull(f"{REJECTION_COLUMN}.file_path"),
        F.col(f"{REJECTION_COLUMN}.record"),
    )
