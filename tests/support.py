"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.functions.times import to_epoch_millis
from playmart.model import Table
from playmart.sources.warehouse import Warehouse
from playmart.statements import statement

NOISE_BYTES = 1000


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else schema.schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    if not records:
        return spark.createDataFrame([], struct)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def play(time: str | None, userid: int | None = 1, **values: Any) -> dict[str, Any]:
    """Build a staged song play event at the given ISO timestamp."""
    ts = to_epoch_millis(datetime.fromisoformat(time)) if time else None
    return {"page": "NextSong", "ts": ts, "userid": userid, "sessionid": 1, **values}


def generate_incompressible_text(seed: int) -> str:
    """Generate random text that resists compression, so each shuffle of it shows in the metrics."""
    return random.Random(seed).randbytes(NOISE_BYTES // 2).hex()


def bag(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Return rows as an unordered multiset, with floats rounded to ten significant digits."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_comparable, row)) for row in collected)


def _to_comparable(value: Any) -> Any:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def get_expected_rows(
    query_name: str, data_dir: str | Path, table: Table
) -> list[tuple]:
    """Run the named reference SQL and return its rows, projected to the columns of ``table``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement(query_name)).select(*table.columns).fetchall()


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that ``result_df`` matches the named reference SQL on all deterministic columns."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement(query_name))
        nondeterministic_columns = {
            "songplay_id",
            "file_count",
            "files_before",
            "files_after",
        }
        assert (
            set(result_df.columns) - set(expected.columns) <= nondeterministic_columns
        )
        assert bag(result_df.select(*expected.columns)) == bag(expected.fetchall())


def get_final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@dataclass
class JobMetrics:
    """Physical plans and read, shuffle, write and broadcast metrics for a set of Spark jobs."""

    plans: str = ""
    read: int = 0
    shuffled: int = 0
    written: int = 0
    shuffled_bytes: int = 0
    broadcasts: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield :class:`JobMetrics` for a ``with`` block, populated from the event log on exit."""
    [log_path], metrics = (
        Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"),
        JobMetrics(),
    )
    listener_bus = spark._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(0, os.SEEK_END)
        yield metrics
        listener_bus.waitUntilEmpty()
        for event in map(json.loads, log_file):
            accumulables = event.get("Stage Info", {}).get("Accumulables", [])
            totals = {acc["Name"]: acc["Value"] for acc in accumulables}
            metrics.plans += event.get("physicalPlanDescription", "")
            metrics.read += totals.get("internal.metrics.input.recordsRead", 0)
            metrics.shuffled += totals.get(
                "internal.metrics.shuffle.write.recordsWritten", 0
            )
            metrics.written += totals.get("internal.metrics.output.recordsWritten", 0)
            metrics.shuffled_bytes += totals.get(
                "internal.metrics.shuffle.write.bytesWritten", 0
            )
            if event["Event"] == "SparkListenerStageCompleted":
                metrics.broadcasts += "BroadcastExchange" in str(
                    event["Stage Info"]["RDD Info"]
                )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class CrashingWarehouse(Warehouse):
    """A warehouse that crashes after writing the files for ``table`` but before publishing them."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        super().__init__(warehouse.spark, warehouse.root, warehouse.layout)
        self.fatal = table.name

    def publish(self, pending_write, notes=None):
        if pending_write.state.declaration.name == self.fatal:
            raise SimulatedCrash(f"stopped before publishing {self.fatal}")
        return super().publish(pending_write, notes)
