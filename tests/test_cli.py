"""End-to-end CLI tests, from JSON ingestion to the dashboard."""

from __future__ import annotations

import json

import pytest

from playmart.cli import main
from playmart.model import EVENTS, SONGPLAYS, USERS
from playmart.plans.full_load import LOG_KEYS
from playmart.streaming.follow import STREAM_JOBS

SONG = {
    "song_id": "S1",
    "title": "Tide",
    "artist_id": "A1",
    "artist_name": "Ann",
    "duration": 9.5,
}
PLAY = {
    "page": "NextSong",
    "song": "Tide",
    "artist": "Ann",
    "length": 9.5,
    "userId": "7",
}


@pytest.fixture
def run(warehouse):
    return lambda *args: main(
        [*map(str, args), "--warehouse", warehouse.root, "--buckets", "2"]
    )


@pytest.fixture
def delivery(tmp_path):
    def write_batch(name, *events):
        logs = tmp_path / name / "logs"
        songs = tmp_path / name / "songs"
        for folder, text in (
            (logs, "\n".join(map(json.dumps, events))),
            (songs, json.dumps(SONG)),
        ):
            (folder / "nested").mkdir(parents=True)
            (folder / "nested" / "part.json").write_text(text)
        return "--logs", logs, "--songs", songs

    return write_batch


def test_end_to_end_from_initial_load_to_dashboard(
    run, delivery, warehouse, tmp_path, capsys
):
    assert run("check") == 1
    assert run("reset") == 0
    assert run("check") == 1
    assert run("check", "--only", "dup_users") == 0

    first_batch = delivery("first", {**PLAY, "ts": 86_400_000, "level": "free"})
    assert run("load", *first_batch) == run("load", *first_batch) == 0
    assert warehouse.read(SONGPLAYS).count() == 1

    jsonpaths_file = tmp_path / "paths.json"
    jsonpaths_file.write_text(
        json.dumps({"jsonpaths": [f"$.event['{key}']" for key in LOG_KEYS]})
    )
    second_batch = delivery(
        "second", {"event": {**PLAY, "ts": 172_800_000, "level": "paid"}}
    )
    assert run("stage", *second_batch, "--log-paths", jsonpaths_file) == 0
    for command in (
        ["refresh"],
        ["reload", "1970-01-03", "1970-01-04"],
        ["repair"],
        ["compact"],
    ):
        assert run(*command) == 0
    assert warehouse.read(USERS).first().level == "paid"

    assert run("dashboard") == run("sql", "SELECT count(*) * 111 FROM songplays") == 0
    stdout = capsys.readouterr().out
    assert "Tide - Ann" in stdout and "222" in stdout

    assert run("unused") == 0
    unused = capsys.readouterr().out.splitlines()
    active_paths = [
        warehouse.data_path(USERS, folder)
        for folder in warehouse.version(USERS).folders
    ]
    assert unused and not any(
        path.startswith(folder) for path in active_paths for folder in unused
    )


def test_streaming_keeps_loaded_warehouse_consistent(run, delivery, warehouse):
    assert run("load", *delivery("first", {**PLAY, "ts": 1000})) == 0
    _, logs, _, _ = delivery(
        "second", {**PLAY, "ts": 2000, "userId": 8}, {"ts": "soon"}
    )
    assert run("stream", *STREAM_JOBS, "--logs", logs) == 0
    assert run("check") == 0
    assert [row.song_id for row in warehouse.read(SONGPLAYS).collect()] == ["S1", "S1"]
    assert warehouse.quarantine(EVENTS).first().line_no == 2


def test_incremental_load_and_maintenance_commands(run, delivery, warehouse, capsys):
    sources = delivery("only", {**PLAY, "ts": 1000}, {**PLAY, "ts": 2000, "userId": 8})
    assert (
        run("reset")
        == run("increment", *sources)
        == run("increment", *sources[:2])
        == 0
    )
    assert run("rematch") == run("merge-files") == run("compare", warehouse.root) == 0
    assert run("register", "lasting") == 1

    capsys.readouterr()
    assert run("erase", 7) == 1
    assert f"{warehouse.root}/songplays/data/write-" in capsys.readouterr().out
    assert [row.user_id for row in warehouse.read(SONGPLAYS).collect()] == [8]


def test_queries_can_be_listed_and_run(spark, sample_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "top_users: The ten users" in capsys.readouterr().out
    assert (
        main(
            ["query", "top_users", "--data", sample_dir, "--output", f"{tmp_path}/top"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10


def test_failed_checks_fail_load_without_rollback(run, delivery, warehouse, capsys):
    sources = delivery("only", {**PLAY, "ts": 1000, "firstName": "f" * 101})
    assert run("load", *sources, "--strict") == 1
    assert not warehouse.exists(SONGPLAYS)
    assert run("load", *sources) == 1
    assert warehouse.read(SONGPLAYS).count() == 1
    assert run("quarantine") == 0
    assert "too_long|first_name" in capsys.readouterr().out
