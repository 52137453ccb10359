"""Streaming file sources with a bounded micro-batch size, regardless of the backlog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.model import Table
from playmart.operators.conform import REJECTION_COLUMN
from playmart.sources.raw_json import parse_records

BATCH_BYTES = 256 << 30
BATCH_FILES = 5000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream rows from Parquet files arriving under ``path``, including subfolders."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path, recursiveFileLookup=True)


def read_json_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    json_paths: Mapping[str, str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream rows of ``table`` from JSON Lines files arriving under ``folder``.

    Invalid lines are skipped here; the folder's staging stream quarantines them.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    lines = reader.text(folder, recursiveFileLookup=True)
    records = lines.selectExpr("NULL AS file_path", "NULL AS line_no", "value AS body")
    # ``explode`` blocks predicate pushdown, which would repeat the casts inside the filter.
    is_valid = F.explode(F.array(F.isnull(REJECTION_COLUMN)))
    parsed = parse_records(records, table, json_paths).withColumn("loads", is_valid)
    return parsed.filter("loads").select(*table.columns)


def read_path_stream(
    spark: SparkSession, folder: str, batch_files: int = BATCH_FILES
) -> DataFrame:
    """Stream the ``path`` of each file arriving under ``folder``, without opening the files."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(maxFilesPerTrigger=batch_files, recursiveFileLookup=True)
        .load(folder)
        .select("path")
    )
