"""Definitions of the two staging tables and the five star schema tables.

Each definition is the single source of truth for a table's read schema, write-time constraints,
file layout and key checks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``points_to`` names the referenced table."""

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False
    points_to: str | None = None


@dataclass(frozen=True)
class Table:
    """A table's columns, primary key and storage layout.

    Types, lengths and required columns are enforced on write. Key constraints are validated by
    the data quality checks instead.

    Attributes:
        key: the primary key column.
        generated_key: whether the warehouse generates a surrogate ``key`` for rows without one.
        bucket_by: the bucketing column. Identically bucketed tables join on it without a shuffle.
        sort_by: the sort column within each file.
        dated_by: the date or timestamp column used for partitioning, so jobs can prune by day.
        identity: the merge key columns that an upsert uses to match the row it replaces.
        hidden: internal metadata columns. They are written if present, and read only through
            :attr:`with_hidden`.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    generated_key: bool = False
    bucket_by: str | None = None
    sort_by: str | None = None
    dated_by: str | None = None
    identity: tuple[str, ...] = ()
    hidden: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """The names of all non-key columns."""
        return [name for name in self.columns if name != self.key]

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def with_hidden(self) -> Table:
        """A copy of this definition that exposes the hidden columns for reading."""
        return replace(self, fields=self.fields + self.hidden, hidden=())

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Table:
        """Deserialise a table definition from the output of ``dataclasses.asdict``."""
        columns = {
            attr: tuple(Field(**field) for field in data.get(attr, ()))
            for attr in ("fields", "hidden")
        }
        return cls(**{**data, **columns, "identity": tuple(data.get("identity", ()))})


def nullable_fields(**types: str) -> tuple[Field, ...]:
    """Build nullable, unconstrained fields from ``name="type"`` arguments."""
    return tuple(Field(name, type_name) for name, type_name in types.items())


EVENTS = Table(
    "events_data",
    nullable_fields(
        artist="string",
        auth="string",
        firstname="string",
        gender="string",
        iteminsession="smallint",
        lastname="string",
        length="double",
        level="string",
        location="string",
        method="string",
        page="string",
        registration="double",
        sessionid="bigint",
        song="string",
        status="smallint",
        ts="bigint",
        useragent="string",
        userid="bigint",
    ),
    hidden=nullable_fields(file_path="string"),
)

# Staged play events retained from previous loads.
ARCHIVE = replace(EVENTS, name="archived_events")

CATALOGUE = Table(
    "song_data",
    nullable_fields(
        num_songs="int",
        artist_id="string",
        artist_latitude="double",
        artist_longitude="double",
        artist_location="string",
        artist_name="string",
        song_id="string",
        title="string",
        duration="double",
        year="smallint",
    ),
)

USERS = Table(
    "users",
    (
        Field("user_id", "bigint", required=True),
        Field("first_name", max_length=100),
        Field("last_name", max_length=100),
        Field("gender", max_length=10),
        Field("level", max_length=10),
    ),
    key="user_id",
    bucket_by="user_id",
    sort_by="user_id",
    identity=("user_id",),
    # The row's source play event, if known. A known event may still have a null timestamp.
    hidden=nullable_fields(last_play="struct<ts:bigint>"),
)

ARTISTS = Table(
    "artists",
    (
        Field("artist_id", required=True),
        Field("name", max_length=255),
        Field("location"),
        Field("latitude", "decimal(9,6)"),
        Field("longitude", "decimal(9,6)"),
    ),
    key="artist_id",
    sort_by="artist_id",
)

SONGS = Table(
    "songs",
    (
        Field("song_id", required=True),
        Field("title"),
        Field("artist_id", points_to="artists"),
        Field("year", "smallint"),
        Field("duration", "decimal(10,5)"),
    ),
    key="song_id",
    sort_by="song_id",
)

TIME = Table(
    "time",
    (
        Field("start_time", "timestamp_ntz", required=True),
        Field("hour", "smallint"),
        Field("day", "smallint"),
        Field("week", "smallint"),
        Field("month", "smallint"),
        Field("year", "smallint"),
        Field("weekday", "smallint"),
    ),
    key="start_time",
    sort_by="start_time",
    dated_by="start_time",
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("songplay_id", "bigint", required=True),
        Field("start_time", "timestamp_ntz", required=True, points_to="time"),
        Field("user_id", "bigint", required=True, points_to="users"),
        Field("level", max_length=10),
        Field("song_id", points_to="songs"),
        Field("artist_id", points_to="artists"),
        Field("session_id", "bigint"),
        Field("location"),
        Field("user_agent"),
    ),
    key="songplay_id",
    generated_key=True,
    bucket_by="user_id",
    sort_by="start_time",
    dated_by="start_time",
)

# Log files ingested by incremental loads, each with its batch (``delivery``) number.
LOG_FILES = Table(
    "loaded_log_files", nullable_fields(file_path="string", delivery="int")
)

STAGING_TABLES = (EVENTS, CATALOGUE)

# Listed in commit order.
STAR_TABLES = (USERS, SONGS, ARTISTS, SONGPLAYS, TIME)
