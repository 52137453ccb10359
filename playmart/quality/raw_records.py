"""Diagnostics for raw JSON: load errors, schema drift and late-arriving events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import json_values
from playmart.functions.times import millis_to_date
from playmart.model import CATALOGUE, EVENTS
from playmart.operators.conform import REJECTION_COLUMN
from playmart.operators.joins import union_all
from playmart.sources.raw_json import parse_records, with_json_entries, with_json_values


def find_load_errors(
    logs: DataFrame, songs: DataFrame, log_paths: Mapping[str, str]
) -> DataFrame:
    """Return the location and reason for each record staging would reject, without loading data."""
    parsed = {
        "logs": parse_records(logs, EVENTS, log_paths),
        "songs": parse_records(songs, CATALOGUE),
    }
    # Filter after ``inline`` so that the type conversions are not evaluated again in the filter.
    parse_results = union_all(
        df.select(F.lit(source).alias("source"), F.inline(F.array(REJECTION_COLUMN)))
        for source, df in parsed.items()
    )
    rejected = parse_results.filter(F.isnotnull("reason"))
    return rejected.select("source", "file_path", "line_no", "reason", "bad_column")


def profile_json_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count each top-level key and JSON type per source, and report the first file containing it.

    The fixed schemas ignore unknown keys, so use this to detect new or renamed fields. If an object
    has a duplicate key, its last value is used, as in a load.
    """
    records = union_all(
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    tagged = records.withColumn("body", json_values.tag_strings(F.col("body")))
    # Most records in a file share a schema, so aggregate by schema before exploding the keys.
    first_chars = F.transform(
        F.map_values("entries"), lambda value: F.substring(value, 1, 1)
    )
    schema_cols = F.map_keys("entries").alias("keys"), first_chars.alias("firsts")
    schema_counts = (
        with_json_entries(tagged).groupBy("source", "file_path", *schema_cols).count()
    )

    later_keys = F.slice("keys", F.col("place") + 2, F.size("keys"))
    return (
        schema_counts.select("*", F.posexplode("keys").alias("place", "key"))
        .filter(~F.array_contains(later_keys, F.col("key")))
        .groupBy(
            "source",
            json_values.untag_string(F.col("key")).alias("json_key"),
            json_values.infer_tagged_type(F.get("firsts", "place")).alias("json_type"),
        )
        .agg(
            F.sum("count").alias("record_count"),
            F.count_distinct("file_path").alias("file_count"),
            F.min("file_path").alias("first_file"),
        )
    )


def compute_arrival_delays(logs: DataFrame) -> DataFrame:
    """Count events by delivery date and arrival delay in days.

    The delivery date is parsed from the file name prefix. ``cumulative_share`` is the fraction of a
    delivery that an incremental load captures with a lookback window of ``days_late`` days.
    """
    file_date = F.regexp_extract("file_path", r"(?:\A|/)(\d{4}-\d\d-\d\d)[^/]*\z", 1)
    dated_logs = logs.withColumn("delivery_date", file_date.try_cast("date"))
    ts = F.col("values.v0")
    days_late = F.date_diff("delivery_date", millis_to_date(ts.try_cast("bigint")))
    counts = (
        with_json_values(dated_logs.filter(F.isnotnull("delivery_date")), ["ts"])
        .filter(ts.rlike(r"\A\d{1,14}\z"))
        .groupBy("delivery_date", days_late.alias("days_late"))
        .agg(F.count("*").alias("event_count"))
    )
    window = Window.partitionBy("delivery_date")
    running_total = F.sum("event_count").over(window.orderBy("days_late"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("event_count").over(window)
    )
