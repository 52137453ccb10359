"""Generate small random tables of edge cases allowed by their schemas. All data is synthetic.

Values are drawn from short lists, so ties, duplicates and boundary values are common. The data is
skewed: a third of the rows belong to one user's session, and many rows duplicate a single row.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.functions.times import to_epoch_millis
from playmart.model import (
    ARCHIVE,
    ARTISTS,
    CATALOGUE,
    EVENTS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    Table,
)
from playmart.plans.full_load import LOG_KEYS

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,5)": pa.decimal128(10, 5),
    "decimal(9,6)": pa.decimal128(9, 6),
}

BASE_TIMESTAMPS = [
    datetime(2024, 7, 31, 23, 50),
    datetime(2024, 9, 1),
    datetime(2024, 10, 6, 2, 10),
    datetime(2024, 10, 21),
    datetime(2024, 11, 3, 23, 55),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 1, 19),
    datetime(2025, 1, 20),
]
TIME_DELTAS_MS = [
    0,
    0,
    1,
    -1,
    999,
    29_999,
    30_000,
    600_000,
    -600_000,
    1_800_000,
    21_600_000,
]
TITLES = [
    "Lune",
    " lune",
    "LUNE ",
    "Lunes",
    "Luna 🎵",
    "Lúne",
    "Дом",
    "дом",
    "",
    "ab",
    "Tide",
    "～",
]
NAMES = [
    "Ann",
    " ann",
    "Ann feat. Zed",
    "Émi",
    "émi ",
    "Zed",
    " ",
    "n" * 255,
    "n" * 256,
]
LENGTHS = [
    200.0,
    200.0,
    202.0,
    204.000005,
    206.5,
    300.0,
    1.0,
    0.0,
    -1.0,
    99999.999995,
    math.nan,
]
LEVELS = ["free"] * 6 + ["paid"] * 6 + ["Paid", "semi-pro 2", "", "eleven long"]
PAGES = ["NextSong"] * 10 + ["Error", "Plans", "UpgradeDone", "Home", "nextsong"]
AGENTS = ["App/1 (Phone; OS 2) E/5", '"App/2 ( Tab ) (x)"', "bare", " /1 (", "(a/b", ""]
PLACES = ["North", "north", "", "Øst"]
COORDINATES = [12.3456785, -0.0000005, 90.0, 999.9999995, 4e6, math.inf, math.nan]
FIRST_NAMES = ["Ada", "ada", "", "Žo", "🎵" * 100]
JSON_PATH_TEMPLATES = ["$.%s", "$['%s']", '$["%s"]']
SONG_IDS = [f"S{i}" for i in range(40)]
ARTIST_IDS = [f"A{i}" for i in range(14)]


def write_tables(folder: Path, seed: int) -> None:
    """Write all twelve tables of a dataset."""
    rng = _RandomDataGenerator(seed)
    plays = rng.with_copies([rng.stored_play() for _ in range(700)])
    tables = {
        EVENTS: rng.with_copies([rng.event() for _ in range(900)]),
        CATALOGUE: rng.with_copies([rng.record() for _ in range(90)]),
        SONGPLAYS: plays,
        USERS: rng.with_copies([rng.user() for _ in range(16)]),
        SONGS: rng.with_copies([rng.song() for _ in range(50)]),
        ARTISTS: rng.with_copies([rng.artist() for _ in range(30)]),
        TIME: [rng.time_row(row["start_time"]) for row in rng.sample(plays, 300)],
    }
    for table, rows in tables.items():
        name = table.name if table in (EVENTS, CATALOGUE) else f"stored_{table.name}"
        _write(rows, table, folder / f"{name}.parquet")

    files = [
        "a/2024-10-22-c0.json",
        "a/b/2025-01-20.json",
        "2024-02-30.json",
        "2024-10-22/x.json",
    ]
    logs = [{key: row[key.lower()] for key in LOG_KEYS} for row in tables[EVENTS][:400]]
    raw_tables = {
        "log_lines": [
            {
                "file_path": rng.choice(files),
                "line_no": line_no,
                "body": rng.body(record),
            }
            for line_no, record in enumerate(logs, start=1)
        ],
        "song_files": [
            {"file_path": f"songs/{i}.json", "body": rng.body(record, indent=1)}
            for i, record in enumerate(tables[CATALOGUE])
        ],
        "log_paths": [
            {
                "column_name": key.lower(),
                "json_path": rng.choice(JSON_PATH_TEMPLATES) % key,
            }
            for key in LOG_KEYS
            if key != "method"
        ],
        "erasure_requests": [
            {"request_id": request_id, "user_id": user_id}
            for request_id, user_id in enumerate([1, 1, -1, 5, 0, 404, None])
        ],
    }
    for name, rows in raw_tables.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    archived_events = rng.with_copies(
        [rng.staged_copy(row) for row in rng.choices(plays, k=900)]
    )
    _write(archived_events, ARCHIVE, folder / f"{ARCHIVE.name}.parquet")


def _write(rows: list[dict], table: Table, path: Path) -> None:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class _RandomDataGenerator(random.Random):
    def maybe(self, values: Any) -> Any:
        return None if self.random() < 0.05 else self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + [rows[0]] * (len(rows) // 4) + self.choices(rows, k=len(rows) // 8)
        )
        self.shuffle(rows)
        return rows

    def millis(self, timestamps: list[datetime]) -> int:
        return to_epoch_millis(self.choice(timestamps)) + sum(
            self.choices(TIME_DELTAS_MS, k=3)
        )

    def session(self) -> tuple[int, int | None]:
        if self.random() < 1 / 3:
            return 5_000_000_000, 7
        return self.randrange(-1, 14), self.maybe(range(8))

    def event(self) -> dict:
        user_id, session_id = self.session()
        ts = self.millis([*BASE_TIMESTAMPS, datetime(1970, 1, 1)])
        return {
            "artist": self.maybe(NAMES),
            "auth": self.maybe(["SignedIn", "  "]),
            "firstname": self.maybe([*FIRST_NAMES, "f" * 101]),
            "gender": self.maybe(["F", "M"]),
            "iteminsession": self.maybe([*range(-1, 200), 32_767]),
            "lastname": self.maybe(["Lee", "Wu"]),
            "length": 86_400.0 if self.random() < 0.005 else self.maybe(LENGTHS),
            "level": self.maybe(LEVELS),
            "location": self.maybe(PLACES),
            "method": "PUT",
            "page": self.maybe(PAGES),
            "registration": self.maybe([0.0, -1.0, float(ts), 1.73e12, math.nan]),
            "sessionid": session_id,
            "song": self.maybe(TITLES),
            "status": self.maybe([99, 100, 200, 599, 600]),
            "ts": None if self.random() < 0.01 else ts,
            "useragent": self.maybe(AGENTS),
            "userid": self.maybe([user_id]),
        }

    def record(self) -> dict:
        return {
            "num_songs": self.maybe([1]),
            "artist_id": self.maybe(ARTIST_IDS[2:]),
            "artist_latitude": self.maybe(COORDINATES[:3] * 3 + COORDINATES),
            "artist_longitude": self.maybe(COORDINATES[:3]),
            "artist_location": self.maybe(PLACES),
            "artist_name": self.maybe(NAMES[:2] * 4 + NAMES),
            "song_id": self.maybe(SONG_IDS),
            "title": self.maybe(TITLES[:2] * 5 + TITLES),
            "duration": self.maybe(LENGTHS),
            "year": self.maybe([0, 1899, 1900, 2004, 2030, 2031]),
        }

    def stored_play(self) -> dict:
        user_id, session_id = self.session()
        seconds = self.millis(BASE_TIMESTAMPS[:5]) // 1000
        return {
            "songplay_id": self.randrange(-5, 3000),
            "start_time": datetime(1970, 1, 1) + timedelta(seconds=seconds),
            "user_id": user_id,
            "level": self.maybe(LEVELS[:-1]),
            "song_id": self.maybe(SONG_IDS),
            "artist_id": self.maybe(ARTIST_IDS[1:]),
            "session_id": session_id,
            "location": self.maybe(PLACES),
            "user_agent": self.maybe(AGENTS),
        }

    def staged_copy(self, play: dict) -> dict:
        overrides = {
            "userid": play["user_id"],
            "sessionid": play["session_id"],
            "level": play["level"],
        }
        return (
            self.event()
            | overrides
            | {"ts": to_epoch_millis(play["start_time"]) + self.randrange(1000)}
        )

    def user(self) -> dict:
        choices = FIRST_NAMES, ["Lee", "Wu"], ["F", "M"], ["free", "paid"]
        return dict(zip(USERS.columns, [self.session()[0], *map(self.maybe, choices)]))

    def song(self) -> dict:
        years = [0, 1999, 2004, 2030, 9999]
        durations = [Decimal(200), Decimal("0.5")]
        choices = TITLES, ARTIST_IDS[1:], years, durations
        return dict(
            zip(SONGS.columns, [self.choice(SONG_IDS), *map(self.maybe, choices)])
        )

    def artist(self) -> dict:
        choices = NAMES[:-1], PLACES, [Decimal("12.345679")], [Decimal(90)]
        return dict(
            zip(ARTISTS.columns, [self.choice(ARTIST_IDS), *map(self.maybe, choices)])
        )

    def time_row(self, time: datetime) -> dict:
        _, week, weekday = time.isocalendar()
        values = [time.hour, time.day, week, time.month, time.year, weekday % 7]
        if self.random() < 0.2:
            values[self.randrange(6)] = self.choice([None, -1, 7, 99])
        return dict(zip(TIME.columns, [time, *values]))

    def body(self, record: dict, indent: int | None = None) -> str:
        """Serialize a record as JSON with fuzzed fields and, occasionally, malformed output."""
        # JSON cannot represent NaN or infinity.
        payload = {
            k: None if str(v) in ("nan", "inf") else v for k, v in record.items()
        }
        key = self.choice(list(payload))
        payload[key] = self.choice(
            [f" {payload[key]} ", "", 3.5, 70_000, True, {"ts": 1}, [1]]
        )
        payload[self.choice(['k"\\', key.upper(), "é"])] = payload.pop(
            self.choice(list(payload))
        )
        text = json.dumps(payload, indent=indent, ensure_ascii=self.random() < 0.5)
        malformed = [
            "",
            " \t",
            text[:-9],
            text * 2,
            f"{text},{text}",
            f"{text}]",
            f"[{text}]",
            "null",
        ]
        return self.choice(malformed) if self.random() < 0.15 else text
