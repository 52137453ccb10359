"""Read raw JSON records from folders and parse them into typed rows.

Records are DataFrames of ``file_path``, ``line_no`` and ``body``, whether they come from files,
from a table or from a stream.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from playmart.functions import json_values
from playmart.functions.json_values import STANDARD_JSON, JsonPath
from playmart.model import Table
from playmart.operators.conform import REJECTION_COLUMN, rejection
from playmart.sources.scratch import checkpoint, is_single_machine, materialize

RECORD_SCHEMA = "file_path string, line_no bigint, body string"

# At five numbers per split, this caps the broadcast at about 320 MB (500 TB in 128 MB splits).
MAX_BROADCAST_SPLITS = 4_000_000

# Setting any of these makes the split size independent of the number of available cores.
_SPLIT_SETTINGS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.leafNodeDefaultParallelism",
    "spark.default.parallelism",
)

_SENTINEL_KEY = "playmart_end_of_record"


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read plain or compressed files from ``paths``, one record per line.

    Large files are read in parallel splits. A first scan counts the lines per split; each line
    number is then its position in the split plus the line count of earlier splits. Both scans must
    use the same split boundaries, and the second fails rather than misnumber a line. If the
    boundaries would depend on the number of active executors, the lines are first materialized to
    a scratch table; set ``spark.sql.files.minPartitionNum`` on a cluster to avoid that copy.
    """
    lines = spark.read.text(list(paths), recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path", metadata={}),
        F.col("_metadata.file_block_start").alias("split", metadata={}),
        F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("body"),
    )
    if not _has_fixed_splits(spark):
        lines = materialize(lines)
    # Key each split by the task that read it, plus a hash to distinguish that task's few splits.
    split_key = ["task", "split_hash"]
    lines = lines.withColumn("split_hash", F.xxhash64("file_path", "split"))
    splits = lines.groupBy("file_path", "split", *split_key).agg(
        F.max("place").alias("last_place"), F.count("*").alias("lines")
    )
    last_line = F.sum("lines").over(Window.partitionBy("file_path").orderBy("split"))
    split_ends = checkpoint(
        splits.withColumn("last_line", last_line).drop("file_path", "split")
    )
    if split_ends.count() <= MAX_BROADCAST_SPLITS:
        split_ends = F.broadcast(split_ends)

    end_offset = F.col("last_place") - F.col("place")
    split_error = F.raise_error(
        F.lit("The files were split differently when their lines were counted")
    )
    line_no = F.when(
        end_offset.between(0, F.col("lines") - 1), F.col("last_line") - end_offset
    )
    return lines.join(split_ends, split_key, "left").select(
        "file_path", line_no.otherwise(split_error).alias("line_no"), "body"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` of each file under ``folder``, without opening the files."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(F.col("path").alias("file_path"))


def read_listed_lines(files: DataFrame) -> DataFrame:
    """Call :func:`read_lines` on a single-column DataFrame of paths, escaping glob characters."""
    escaped_paths = [
        re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for (path,) in files.collect()
    ]
    return read_lines(files.sparkSession, *escaped_paths)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``folder``, one record per file. A record may span multiple lines."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_to_records(
        files.select("_metadata.file_path", F.col("value").alias("body"))
    )


def files_to_records(files: DataFrame) -> DataFrame:
    """Convert whole files, given as ``file_path`` and ``body``, to records with ``line_no`` 1."""
    return files.select("file_path", F.lit(1).cast("bigint").alias("line_no"), "body")


def with_json_values(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``values`` struct with a string field (``v0``, ``v1``, ...) per given top-level key.

    The struct is null unless the body is exactly one valid JSON object. Keys are case-sensitive.
    """
    return _with_single_object(
        records, _parse_json_objects(F.col("body"), keys), "values"
    )


def with_json_entries(records: DataFrame) -> DataFrame:
    """Add an ``entries`` map of all top-level keys to string values, including duplicate keys.

    The map is null unless the body is exactly one valid JSON object.
    """
    objects = F.from_json(
        _append_sentinel(F.col("body")), "array<map<string,string>>", STANDARD_JSON
    )
    return _with_single_object(records, objects, "entries")


def parse_records(
    records: DataFrame,
    table: Table,
    json_paths: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each non-blank record into a row of ``table``, setting ``rejection`` if it is invalid.

    ``json_paths`` maps column names to JSON paths; unmapped columns are null. If it is omitted,
    each column is read from the top-level key with exactly the same name. A record is parsed once
    for all top-level values and once more per nested path. It is reparsed only if a string column
    may contain a number, to preserve that number's original formatting. The input columns listed
    in ``keep`` are passed through.

    The rejection reason is either ``not_one_object`` or ``bad_value``. The latter also reports the
    alphabetically first column that failed to cast.
    """
    column_paths = _parse_column_paths(table, json_paths)
    keys = sorted({path[0] for path in column_paths.values() if _is_top_level(path)})
    body = F.col("body")

    def extract_text(
        name: str, values_col: str = "values", json_col: Column = body
    ) -> Column:
        if name not in column_paths:
            return F.lit(None).cast("string")
        if _is_top_level(column_paths[name]):
            return F.col(f"{values_col}.v{keys.index(column_paths[name][0])}")
        return json_values.extract_json_text(json_col, column_paths[name])

    raw_cols = {name: extract_text(name) for name in table.columns}
    cast_types = {
        field.name: field.type for field in table.fields if field.type != "string"
    }
    string_cols = [name for name in table.columns if name not in cast_types]
    typed_cols = {
        name: json_values.try_cast_text(raw_cols[name], cast_types[name])
        for name in cast_types
    }
    for name in string_cols:
        verbatim = json_values.unquote_numbers(
            extract_text(name, "quoted_values", F.col("quoted"))
        )
        typed_cols[name] = F.coalesce(verbatim, raw_cols[name])
    bad_column = F.coalesce(
        *(
            F.when(F.isnull(name) & (F.trim(raw_cols[name]) != ""), name)
            for name in sorted(cast_types)
        ),
        F.lit(None),
    )
    source = {
        "record": body,
        "file_path": F.col("file_path"),
        "line_no": F.col("line_no"),
    }
    rejection_col = F.when(
        F.isnull("values"), rejection(F.lit("not_one_object"), F.lit(None), **source)
    ).when(bad_column.isNotNull(), rejection(F.lit("bad_value"), bad_column, **source))

    parsed = with_json_values(records.filter(~json_values.is_blank(body)), keys)
    needs_reparse = F.isnotnull("values") & json_values.may_contain_number(
        [raw_cols[n] for n in string_cols]
    )
    parsed = parsed.withColumn(
        "quoted", F.when(needs_reparse, json_values.quote_numbers(body))
    )
    parsed = parsed.withColumn(
        "quoted_values", F.get(_parse_json_objects(F.col("quoted"), keys), 0)
    )
    return parsed.withColumns(typed_cols).select(
        *table.columns, *keep, rejection_col.alias(REJECTION_COLUMN)
    )


def _has_fixed_splits(spark: SparkSession) -> bool:
    return is_single_machine(spark) or any(
        spark.conf.get(name, None) for name in _SPLIT_SETTINGS
    )


def _parse_column_paths(
    table: Table, json_paths: Mapping[str, str] | None
) -> dict[str, JsonPath]:
    if json_paths is None:
        return {name: (name,) for name in table.columns}
    column_paths = {
        name.lower(): json_values.parse_json_path(path)
        for name, path in json_paths.items()
    }
    if unknown_cols := sorted(column_paths.keys() - set(table.columns)):
        raise ValueError(
            f"{table.name} has no columns {unknown_cols} to map JSON paths to"
        )
    return column_paths


def _is_top_level(path: JsonPath) -> bool:
    return len(path) == 1 and isinstance(path[0], str)


def _parse_json_objects(body: Column, keys: Sequence[str]) -> Column:
    schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL_KEY)]
    )
    positional_fields = "".join(f"v{index}:string," for index in range(len(keys)))
    objects = F.from_json(_append_sentinel(body), ArrayType(schema), STANDARD_JSON)
    return objects.cast(f"array<struct<{positional_fields}{_SENTINEL_KEY}:string>>")


def _append_sentinel(body: Column) -> Column:
    """Build a JSON array of the body followed by a sentinel object containing its checksum.

    The array parses to exactly these two elements only if the body is a single complete value, so
    one parse both validates and reads the record.
    """
    return F.concat(
        F.lit("["), body, F.lit(f',{{"{_SENTINEL_KEY}":'), _checksum(body), F.lit("}]")
    )


def _checksum(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def _with_single_object(
    records: DataFrame, objects: Column, output_col: str
) -> DataFrame:
    # The generator blocks predicate pushdown, which would repeat the parse in every later filter.
    parsed = records.withColumn("objects", F.explode_outer(F.array(objects)))
    is_valid = F.get("objects", 1)[_SENTINEL_KEY] == _checksum(F.col("body"))
    return parsed.withColumn(output_col, F.when(is_valid, F.get("objects", 0))).drop(
        "objects"
    )
