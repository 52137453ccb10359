"""Validate rows against a table's declared types, lengths and required columns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.model import Field, Table

# Records why a row was rejected and how many identical rows it represents. It is null for valid
# rows.
REJECTION_COLUMN = "rejection"
REJECTION_TYPE = (
    "struct<reason:string,bad_column:string,file_path:string,line_no:bigint,record:string,"
    "copies:bigint>"
)

# Flag column set by :func:`carried` on rows that are already stored.
IS_STORED_COLUMN = "is_stored"


def rejection(
    reason: Column,
    bad_column: Column,
    record: Column,
    file_path: Column | None = None,
    line_no: Column | None = None,
) -> Column:
    """Build a ``rejection`` struct. Only raw records have a file path and line number."""
    details = F.struct(
        reason, bad_column, F.lit(file_path), F.lit(line_no), record, F.lit(1)
    )
    return details.cast(REJECTION_TYPE)


def carried(df: DataFrame) -> DataFrame:
    """Flag rows as already stored, so a rewrite keeps them even if they fail validation."""
    return df.withColumn(IS_STORED_COLUMN, F.lit(True))


def fits(df: DataFrame, table: Table) -> Column:
    """Build a predicate for whether a row passes ``table``'s validation rules. Never null."""
    return ~F.expr(
        " OR ".join(violation for _, _, violation in _validation_rules(df, table))
        or "false"
    )


def filter_valid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the valid rows, cast to ``table``'s types, without writing them."""
    cast_exprs = [
        _cast_expr(field, df) for field in table.fields if field.name in df.columns
    ]
    return df.filter(fits(df, table)).selectExpr(*cast_exprs)


def judged(df: DataFrame, table: Table) -> DataFrame:
    """Cast each row to the table's types and add a ``rejection`` for the first rule it violates.

    An existing rejection takes precedence. No values are truncated and no rows are dropped.
    """
    expected_cols = table.value_columns if table.generated_key else table.columns
    if missing_cols := [name for name in expected_cols if name not in df.columns]:
        raise ValueError(f"Rows for {table.name} lack the columns {missing_cols}")

    input_cols = ", ".join(f"`{name}`" for name in table.columns if name in df.columns)
    cast_exprs = (_cast_expr(field, df) for field in table.with_hidden.fields)
    return df.selectExpr(
        *cast_exprs,
        f"{verdict(df, table, f'struct({input_cols})')} AS {REJECTION_COLUMN}",
    )


def verdict(df: DataFrame, table: Table, record: str) -> str:
    """Build the SQL expression for a row's ``rejection``, storing the ``record`` struct as JSON."""
    is_new = (
        f"{IS_STORED_COLUMN} IS NULL AND " if IS_STORED_COLUMN in df.columns else ""
    )
    rejection_exprs = [
        f"if({is_new}{violation}, CAST(('{reason}', '{name}', NULL, NULL, to_json({record}), 1)"
        f" AS {REJECTION_TYPE}), NULL)"
        for name, reason, violation in _validation_rules(df, table)
    ]
    existing = (
        REJECTION_COLUMN
        if REJECTION_COLUMN in df.columns
        else f"CAST(NULL AS {REJECTION_TYPE})"
    )
    return f"coalesce({', '.join([existing, *rejection_exprs])})"


def _cast_expr(field: Field, df: DataFrame) -> str:
    value = f"`{field.name}`" if field.name in df.columns else "NULL"
    return f"try_cast({value} AS {field.type}) AS `{field.name}`"


def _validation_rules(df: DataFrame, table: Table) -> Iterator[tuple[str, str, str]]:
    """Yield the column name, rejection reason and SQL violation condition for each rule."""
    input_types = dict(df.dtypes)
    for field in table.fields:
        if field.name not in input_types:
            continue
        value = f"`{field.name}`"
        is_not_null = f"{value} IS NOT NULL"
        if field.required and not (table.generated_key and field.name == table.key):
            yield field.name, "missing_value", f"{value} IS NULL"
        if field.max_length is not None:
            yield field.name, "too_long", f"{is_not_null} AND length({value}) > {field.max_length}"
        if input_types[field.name] != field.type:
            cast_fails = f"try_cast({value} AS {field.type}) IS NULL"
            yield field.name, "bad_value", f"{is_not_null} AND {cast_fails}"
