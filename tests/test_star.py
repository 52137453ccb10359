"""Tests for the star schema and dashboard, using a small dataset with hand-computed results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playmart import star
from playmart.analytics import dashboard
from playmart.model import (
    ARTISTS,
    CATALOGUE,
    EVENTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    USERS,
)
from playmart.operators.conform import filter_valid_rows
from playmart.plans.full_load import build_star
from playmart.quality import checks
from playmart.sources.catalog import run_sql
from playmart.sources.layout import Layout
from playmart.sources.warehouse import Warehouse
from tests.support import bag, create_df, play

SUNDAY = datetime(2018, 11, 4)
MONDAY = datetime(2018, 11, 5, 1)
NEW_YEARS_EVE = datetime(2018, 12, 31, 22, 59, 59)

ADA = {
    "userid": 1,
    "firstname": "Ada",
    "lastname": "Lee",
    "song": "Alpha",
    "artist": "Ann",
}
BO = {"userid": 2, "firstname": "Bo", "song": "Beta", "artist": "Zed feat. Ann"}
CY = {
    "userid": 3,
    "firstname": "Cy",
    "lastname": "Ng",
    "song": "Gamma",
    "artist": "Ann",
}
EVENT_ROWS = [
    play("2018-11-04 00:00:00.100", **ADA, level="free", length=200.5),
    play("2018-11-04 00:00:00.900", **ADA, level="free", length=200.5),
    play("2018-11-05 01:00:00", **ADA, level="paid", length=200.50001),
    play("2018-11-06 01:00:00", **ADA, level="free", page="Home"),
    play("2018-11-06 01:00:01", None, page="Home"),
    play("2018-11-06 01:00:02", 4, page="Home"),
    play("2018-12-31 22:59:59", **BO, level="free", length=100.123456),
    play("2018-11-04 00:00:00.500", **CY, level="paid", length=50.0),
]
RECORD_COLUMNS = ("song_id", "title", "artist_id", "artist_name", "duration", "year")
RECORD_ROWS = [
    ("S1", "Alpha", "A1", "Ann", 200.5, 0),
    ("S1", "Alpha", "A1", "Ann", 200.5, 2004),
    ("S2", "Beta", "A2", "Zed feat. Ann", 100.123456, 1999),
    ("S2", "Beta", "A2", "Zed", 100.123456, None),
    ("S3", "Gamma", "A1", "Ann", 50.0, 2001),
    ("S4", "Gamma", "A1", "Ann", 50.0, 2002),
    (None, "Eps", "A3", "Mo", 20.0, 2000),
    (None, "Zeta", "A3", None, 30.0, 2000),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("star")), Layout("month", 2)
    )
    catalogue = create_df(
        spark, CATALOGUE, [dict(zip(RECORD_COLUMNS, row)) for row in RECORD_ROWS]
    )
    build_star(warehouse, create_df(spark, EVENTS, EVENT_ROWS), catalogue, strict=True)
    return warehouse


@pytest.fixture
def tables(built):
    return built.star()


def test_user_attributes_come_from_latest_play(tables):
    assert bag(tables["users"].drop("gender")) == bag(
        [(1, "Ada", "Lee", "paid"), (2, "Bo", None, "free"), (3, "Cy", "Ng", "paid")]
    )


def test_song_deduplication_orders_by_year_desc_nulls_first(tables):
    songs = {row.song_id: (row.year, row.duration) for row in tables["songs"].collect()}
    assert songs["S1"] == (2004, Decimal("200.5"))
    assert songs["S2"] == (None, Decimal("100.12346"))


def test_artist_deduplication_orders_by_name_asc_nulls_last(tables):
    names = tables["artists"].select("artist_id", "name")
    assert dict(names.collect()) == {"A1": "Ann", "A2": "Zed", "A3": "Mo"}


def test_plays_are_deduplicated_and_joined_to_every_exact_match(tables):
    assert bag(
        tables["songplays"].select("start_time", "user_id", "song_id", "artist_id")
    ) == bag(
        [
            (SUNDAY, 1, "S1", "A1"),
            (SUNDAY, 3, "S3", "A1"),
            (SUNDAY, 3, "S4", "A1"),
            (MONDAY, 1, None, None),
            (NEW_YEARS_EVE, 2, "S2", "A2"),
        ]
    )


def test_time_dimension_uses_sunday_as_zero_iso_week_and_calendar_year(tables):
    assert bag(tables["time"]) == bag(
        [
            (SUNDAY, 0, 4, 44, 11, 2018, 0),
            (MONDAY, 1, 5, 45, 11, 2018, 1),
            (NEW_YEARS_EVE, 22, 31, 1, 12, 2018, 1),
        ]
    )


def test_deduplication_does_not_fall_back_when_top_ranked_row_is_invalid(spark):
    events = [play("2024-01-01", level="free"), play("2024-01-02", level="x" * 11)]
    records = [
        {
            "song_id": "S",
            "year": 1,
            "duration": 1.0,
            "artist_id": "A",
            "artist_name": "b",
        },
        {"song_id": "S", "year": 2, "duration": 99_999.999995},
        {"artist_id": "A", "artist_name": "a", "artist_latitude": 1000.0},
    ]
    catalogue = create_df(spark, CATALOGUE, records)
    assert filter_valid_rows(
        star.user_rows(create_df(spark, EVENTS, events)), USERS
    ).isEmpty()
    assert filter_valid_rows(star.song_rows(catalogue), SONGS).isEmpty()
    assert filter_valid_rows(star.artist_rows(catalogue), ARTISTS).isEmpty()


def test_timestamps_truncate_toward_zero_and_out_of_range_values_are_rejected(spark):
    events = [play(None, ts=ts) for ts in (-1500, 1500, 2**63 - 1, -(2**63))]
    valid_df = filter_valid_rows(
        star.play_rows(create_df(spark, EVENTS, events)), SONGPLAYS
    )
    assert sorted(row.start_time for row in valid_df.collect()) == [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1, 0, 0, 1),
    ]


def test_dashboard_publishes_individual_and_combined_panels(built):
    panels = {}
    for row in sorted(dashboard.refresh_dashboard(built).collect()):
        panels.setdefault(row.panel, []).append((row.label, row.play_count))
    assert panels == {
        "top_songs": [("Gamma - Ann", 2), ("Alpha - Ann", 1), ("Beta - Zed", 1)],
        "plays_by_hour": [("0", 3), ("1", 1), ("22", 1)],
        "plays_by_level": [("free", 2), ("paid", 3)],
        "top_users": [("1", 2), ("3", 2), ("2", 1)],
        "plays_by_weekday": [("Sunday", 3), ("Monday", 2)],
    }
    published = {table.name: table for table in built.tables()}
    for panel, rows in panels.items():
        assert built.read(published[f"dashboard_{panel}"]).count() == len(rows)


def test_plays_by_level_rounds_half_to_even_and_title_cases_labels(spark):
    plays = create_df(spark, "level string", [("semi-PRO",)] + [("éa b2c",)] * 15)
    assert bag(dashboard.plays_by_level(plays).select("level_label", "pct")) == bag(
        [("Semi-Pro", Decimal("6.2")), ("Éa B2C", Decimal("93.8"))]
    )


def test_run_sql_supports_named_parameters(built):
    sql = "SELECT count(*) FROM songplays JOIN time USING (start_time) WHERE weekday = :day"
    assert run_sql(built, sql, {"day": 0}).first()[0] == 3


def get_failed_checks(tables):
    return {
        row.check_id: row.observed
        for row in checks.report(tables).collect()
        if not row.passed
    }


def test_clean_tables_pass_quality_gate(tables):
    observed = [
        row.observed for row in sorted(checks.run_quality_gate(tables).collect())
    ]
    assert observed == [5, 3, 4, 3, 3] + [0] * 10


def test_empty_tables_fail_only_row_count_checks(tables):
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    assert get_failed_checks(empty_tables) == dict.fromkeys(range(1, 6), 0)


@pytest.mark.parametrize(
    ("name", "keep", "expected"),
    [
        ("users", "user_id <> 1", {6: 2}),
        ("songs", "song_id <> 'S1'", {7: 1}),
        ("artists", "artist_id <> 'A1'", {8: 3, 10: 3}),
        ("time", "day <> 4", {9: 3}),
    ],
)
def test_checks_count_orphans_when_dimension_row_is_missing(
    tables, name, keep, expected
):
    assert get_failed_checks({**tables, name: tables[name].filter(keep)}) == expected


def test_song_with_null_artist_id_counts_as_orphan(tables):
    songs = tables["songs"].withColumn("artist_id", F.nullif("artist_id", F.lit("A2")))
    assert get_failed_checks({**tables, "songs": songs}) == {10: 1}


def test_quality_gate_counts_duplicate_keys_and_raises_after_all_checks(tables, caplog):
    for table in STAR_TABLES:
        first_row_df = tables[table.name].orderBy(table.key).limit(1)
        tables[table.name] = tables[table.name].union(first_row_df).union(first_row_df)
    assert get_failed_checks(tables) == dict.fromkeys(range(11, 16), 1)

    with caplog.at_level("INFO", "playmart"), pytest.raises(
        checks.QualityError, match="5 of 15"
    ):
        checks.run_quality_gate(tables)
    assert "10 checks passed and 5 failed" in caplog.text
