"""Row-count, foreign-key and duplicate-key checks, and the quality gate that enforces them.

All checks on a table's key share one *key counts* DataFrame: the row count per key value in that
table and in each table that references it. This takes one shuffle and no join. Rows are partially
aggregated before the shuffle, so even a user or song with a third of all plays causes no skew.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.compare import fingerprint
from playmart.model import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table
from playmart.operators.joins import union_all
from playmart.sources.scratch import checkpoint

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


class QualityError(ValueError):
    """Raised when at least one data quality check fails."""


@dataclass(frozen=True)
class Check(ABC):
    """A check on the key counts of ``table``: ``key`` plus an ``in_<name>`` row count per table."""

    check_id: int
    name: str
    table: Table

    @property
    def subject(self) -> Table:
        """The table that contains the offending rows when the check fails."""
        return self.table

    @property
    @abstractmethod
    def description(self) -> str:
        """A human-readable statement of the condition being checked."""

    @property
    def offends(self) -> str:
        """SQL predicate that is true for key values that violate the check."""
        return "false"

    @property
    @abstractmethod
    def observed(self) -> str:
        """SQL aggregate that computes the observed count over all key values."""

    @property
    def passed(self) -> str:
        """SQL expression that is true if the check passes."""
        return f"{self.observed} = 0"


class HasRows(Check):
    """Checks that a table is not empty by counting its rows."""

    @property
    def description(self) -> str:
        return f"{self.table.name} is not empty"

    @property
    def observed(self) -> str:
        return f"coalesce(sum(in_{self.table.name}), 0)"

    @property
    def passed(self) -> str:
        return f"{self.observed} > 0"


class UniqueKey(Check):
    """Checks key uniqueness by counting duplicated key values, not the extra rows."""

    @property
    def description(self) -> str:
        return f"{self.table.key} is unique in {self.table.name}"

    @property
    def offends(self) -> str:
        return f"in_{self.table.name} > 1"

    @property
    def observed(self) -> str:
        return f"count_if({self.offends})"


@dataclass(frozen=True)
class ForeignKey(Check):
    """Counts orphaned ``child`` rows, whose same-named key column has no match in ``table``."""

    child: Table
    allow_null: bool = False

    @property
    def subject(self) -> Table:
        return self.child

    @property
    def description(self) -> str:
        qualifier = "non-null " if self.allow_null else ""
        return f"each {qualifier}{self.table.key} of {self.child.name} is in {self.table.name}"

    @property
    def offends(self) -> str:
        is_missing = f"if(key IS NULL, {not self.allow_null}, in_{self.table.name} = 0)"
        return f"in_{self.child.name} > 0 AND {is_missing}"

    @property
    def observed(self) -> str:
        return f"coalesce(sum(in_{self.child.name}) FILTER (WHERE {self.offends}), 0)"


CHECKS = (
    HasRows(1, "rows_songplays", SONGPLAYS),
    HasRows(2, "rows_users", USERS),
    HasRows(3, "rows_songs", SONGS),
    HasRows(4, "rows_artists", ARTISTS),
    HasRows(5, "rows_time", TIME),
    ForeignKey(6, "fk_play_user", USERS, child=SONGPLAYS),
    ForeignKey(7, "fk_play_song", SONGS, child=SONGPLAYS, allow_null=True),
    ForeignKey(8, "fk_play_artist", ARTISTS, child=SONGPLAYS, allow_null=True),
    ForeignKey(9, "fk_play_time", TIME, child=SONGPLAYS),
    ForeignKey(10, "fk_song_artist", ARTISTS, child=SONGS),
    UniqueKey(11, "dup_users", USERS),
    UniqueKey(12, "dup_songs", SONGS),
    UniqueKey(13, "dup_artists", ARTISTS),
    UniqueKey(14, "dup_time", TIME),
    UniqueKey(15, "dup_songplays", SONGPLAYS),
)


def named(*names: str) -> list[Check]:
    """Return the checks with the given names."""
    by_name = {check.name: check for check in CHECKS}
    return [by_name[name] for name in names]


def report(tables: Tables, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check: ``check_id``, ``description``, ``observed`` and ``passed``."""
    weighted_tables = {
        name: df.selectExpr("*", "1 AS copies") for name, df in tables.items()
    }
    result_dfs = []
    for key_counts, key_checks in _key_counts_with_checks(weighted_tables, checks):
        exprs = (
            f"({c.check_id}, '{c.description}', {c.observed}, {c.passed})"
            for c in key_checks
        )
        result_dfs.append(
            key_counts.selectExpr(f"array({', '.join(exprs)}) AS verdicts")
        )
    report_df = union_all(result_dfs).select(F.inline("verdicts"))
    return report_df.toDF("check_id", "description", "observed", "passed")


def run_quality_gate(
    tables: Tables, checks: Sequence[Check] = CHECKS, *, enforce: bool = True
) -> DataFrame:
    """Run all checks, log each result and the totals, and return the :func:`report`.

    If ``enforce`` is set and any check fails, raise one :class:`QualityError` after all have run.
    """
    report_df = checkpoint(report(tables, checks))
    rows = sorted(report_df.collect())
    for row in rows:
        level, status = (
            (logging.INFO, "passed") if row.passed else (logging.WARNING, "FAILED")
        )
        log.log(
            level,
            "Check %d %s: %s (%d)",
            row.check_id,
            status,
            row.description,
            row.observed,
        )
    failed = [row.description for row in rows if not row.passed]
    log.info("%d checks passed and %d failed", len(rows) - len(failed), len(failed))
    if failed and enforce:
        raise QualityError(
            f"{len(failed)} of {len(rows)} checks failed: {'; '.join(failed)}"
        )
    return report_df


def compare_check_results(
    before: Tables, after: Tables, *, enforce: bool = True
) -> DataFrame:
    """Call :func:`run_quality_gate` on ``after`` and return its counts with those of ``before``."""
    after_report = run_quality_gate(after, enforce=enforce)
    before_report = report(before).selectExpr("check_id", "observed AS observed_before")
    return before_report.join(after_report, "check_id").selectExpr(
        "check_id", "observed_before", "observed AS observed_after", "passed"
    )


def find_offending_keys(tables: Tables, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return the key values that fail a check, as strings, with total and distinct row counts.

    A key with one distinct row only needs deduplication; one with more needs conflict resolution.
    """
    keys = {check.table.key for check in checks}

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*sorted(keys & set(df.columns)), fingerprint(*df.columns))
        return grouped.agg(F.count("*").alias("copies"))

    def build_result(check: Check) -> Column:
        return F.struct(
            F.expr(check.offends).alias("offends"),
            F.lit(check.check_id).alias("check_id"),
            F.col(f"in_{check.subject.name}").alias("row_count"),
            F.col(f"distinct_{check.subject.name}").alias("distinct_rows"),
        )

    weighted_tables = {name: deduplicate_with_counts(df) for name, df in tables.items()}
    results = union_all(
        key_counts.select(
            _format_key(key_counts).alias("key_value"),
            F.inline(F.array(*map(build_result, key_checks))),
        )
        for key_counts, key_checks in _key_counts_with_checks(weighted_tables, checks)
    )
    return results.filter("offends").select(
        "check_id", "key_value", "row_count", "distinct_rows"
    )


def _key_counts_with_checks(
    tables: Tables, checks: Sequence[Check]
) -> Iterator[tuple[DataFrame, list[Check]]]:
    """Yield the key counts and checks for each key. Each table must have a ``copies`` column."""
    for table in dict.fromkeys(check.table for check in checks):
        key_checks = [check for check in checks if check.table == table]
        table_names = sorted(
            {table.name, *(check.subject.name for check in key_checks)}
        )
        all_keys = union_all(
            tables[name].selectExpr(f"{table.key} AS key", f"copies AS `{name}`")
            for name in table_names
        )
        key_counts = all_keys.groupBy("key").agg(
            *(
                F.expr(f"coalesce(sum(`{name}`), 0) AS in_{name}")
                for name in table_names
            ),
            *(F.expr(f"count(`{name}`) AS distinct_{name}") for name in table_names),
        )
        yield key_counts, key_checks


def _format_key(key_counts: DataFrame) -> Column:
    key_str = F.col("key").cast("string")
    if dict(key_counts.dtypes)["key"] != "timestamp_ntz":
        return key_str
    # Pad to six decimals: ``date_format`` would shift times in a DST gap of the session time zone.
    with_point = F.when(key_str.contains("."), key_str).otherwise(
        F.concat(key_str, F.lit("."))
    )
    return F.rpad(with_point, len("2024-01-31 08:05:09.000000"), "0")
