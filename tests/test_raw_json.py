"""Tests for JSON ingestion. The malformed records are synthetic test data."""

from __future__ import annotations

import gzip
import json
import re

import pytest
from pyspark.sql import functions as F

from playmart.functions.json_values import may_contain_number, parse_json_path
from playmart.model import CATALOGUE, EVENTS, Table, nullable_fields
from playmart.plans.full_load import run_etl, stage_catalogue, stage_events
from playmart.quality.raw_records import profile_json_keys
from playmart.sources.dataset import Dataset
from playmart.sources.raw_json import RECORD_SCHEMA, parse_records, read_lines
from playmart.sources.warehouse import RejectedRowsError
from tests.support import assert_matches_sql, bag, create_df, measured, settings

TABLE = Table("parsed", nullable_fields(text="string", whole="smallint", real="double"))

NOT_ONE_OBJECT = ("not_one_object", None)
CASES = {
    '{"whole": 7, "real": 2}': (None, 7, 2.0),
    ' {"whole": " -39 ", "real": "1e2"}\r': (None, -39, 100.0),
    '{"text": "", "whole": "", "real": "  "}': ("", None, None),
    '{"text": null, "Whole": 1, "other": {"whole": 2}}': (None, None, None),
    '{"text": 978}': ("978", None, None),
    '{"text": 1.50, "real": 1.50}': ("1.50", None, 1.5),
    '{"x": "a\\" 2.0", "text": 1e3}': ("1e3", None, None),
    '{"text": 12345678.9}': ("12345678.9", None, None),
    '{"text": -1e999}': ("-1e999", None, None),
    '{"text": "1.50 \\"Infinity\\""}': ('1.50 "Infinity"', None, None),
    '{"text": [0.10, "0.10", {"a": -0}]}': ('[0.10,"0.10",{"a":-0}]', None, None),
    '{"text": {"a": [true, null]}}': ('{"a":[true,null]}', None, None),
    '{"text": "null", "whole": 1, "whole": 2}': ("null", 2, None),
    '{\n  "text": "a\\"b"\n}': ('a"b', None, None),
    "{}": (None, None, None),
    '{"whole": 3.0}': ("bad_value", "whole"),
    '{"whole": 1e2}': ("bad_value", "whole"),
    '{"whole": 32768}': ("bad_value", "whole"),
    '{"whole": true}': ("bad_value", "whole"),
    '{"whole": "1\\n"}': ("bad_value", "whole"),
    '{"whole": "abc", "real": "1d"}': ("bad_value", "real"),
    '{"real": "NaN"}': ("bad_value", "real"),
    '{"real": 1e999}': ("bad_value", "real"),
    '{"real": [1]}': ("bad_value", "real"),
    '{"whole": 1': NOT_ONE_OBJECT,
    '{"whole": 1}{"whole": 2}': NOT_ONE_OBJECT,
    '{"whole": 1}, {"whole": 2}': NOT_ONE_OBJECT,
    '{"whole": 1} #again': NOT_ONE_OBJECT,
    '{"whole": 1}]': NOT_ONE_OBJECT,
    '{"whole": 1},{"playmart_end_of_record": 1}]': NOT_ONE_OBJECT,
    '{"whole": 1,}': NOT_ONE_OBJECT,
    '{"whole": 01}': NOT_ONE_OBJECT,
    '{"other": NaN}': NOT_ONE_OBJECT,
    "{'whole': 1}": NOT_ONE_OBJECT,
    '[{"whole": 1}]': NOT_ONE_OBJECT,
    "null": NOT_ONE_OBJECT,
    '"{}"': NOT_ONE_OBJECT,
}


def create_raw_records_df(spark, bodies):
    return create_df(
        spark, RECORD_SCHEMA, [("file", n, body) for n, body in enumerate(bodies, 1)]
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_record_is_fully_parsed_or_rejected_with_reason(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = parse_records(
            create_raw_records_df(spark, [*CASES, "", " \t\r"]), TABLE, keep=["body"]
        )
        outcomes = {
            row.body: row.rejection[:2] if row.rejection else row[:3]
            for row in parsed.collect()
        }
    assert outcomes == CASES


def test_json_paths_resolve_nested_values_and_case_sensitive_keys(spark):
    table = Table(
        "parsed",
        nullable_fields(a="int", b="int", c="string", d="int", e="int", f="int"),
    )
    paths = {"a": "$.u.id", "b": '$["l"][1]', "c": "$['x.y']", "d": "$.ID", "E": "$.id"}
    bodies = [
        '{"u": {"id": "5"}, "l": [1, 2], "x.y": "dot", "ID": 3, "id": 4, "f": 9}',
        json.dumps({"u": '{"id": 5}', "l": [1, None], "x": {"y": "nested"}}),
    ]
    assert bag(
        parse_records(create_raw_records_df(spark, bodies), table, paths)
    ) == bag([(5, 2, "dot", 3, 4, None, None), (None,) * 7])


@pytest.mark.parametrize("path", ["", "$", "a.b", "$.a[*]", "$.*", "$..a", "$['a'"])
def test_json_path_must_select_single_value(path):
    with pytest.raises(ValueError, match="JSON path"):
        parse_json_path(path)


def test_typical_record_is_parsed_only_once(spark):
    raw_df = create_raw_records_df(spark, ["{}"]).repartition(2)
    execution = (
        parse_records(raw_df, EVENTS).filter("rejection IS NULL")._jdf.queryExecution()
    )
    _, second_parse, first_parse = (
        execution.optimizedPlan().toString().split("from_json")
    )
    assert "body#" in first_parse and "CASE WHEN" in second_parse
    assert re.search(r"concat\(\[, (\w+)#", second_parse)[1] == "quoted"
    text_columns = [F.lit(text) for text in ("Tide", "", None, '"App/1.2"', "Route 66")]
    assert spark.range(1).select(may_contain_number(text_columns)).first() == (False,)


def test_key_profile_distinguishes_types_and_uses_last_duplicate_key(spark):
    bodies = [
        '{"a": "1", "a": 1, "b": {"c": 1, "c": 2}}',
        json.dumps({'q" \\': "", "a": "{"}),
    ]
    profile = profile_json_keys({"logs": create_raw_records_df(spark, bodies)})
    assert bag(profile.select("json_key", "json_type", "record_count")) == bag(
        [
            ("a", "number", 1),
            ("a", "string", 1),
            ("b", "object", 1),
            ('q" \\', "string", 1),
        ]
    )


def test_line_numbers_are_preserved_across_splits_directories_and_compression(
    spark, tmp_path
):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 2001)]
    nested_dir = tmp_path / "2025" / "day=01"
    nested_dir.mkdir(parents=True)
    (nested_dir / "plain.json").write_text("\n".join(lines))
    (tmp_path / "packed.json.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        rows = read_lines(spark, str(tmp_path)).collect()
    assert bag(
        (path.rsplit("/")[-1], line_no, body) for path, line_no, body in rows
    ) == bag(
        (name, line_no, body)
        for name in ("plain.json", "packed.json.gz")
        for line_no, body in enumerate(lines, 1)
    )


@pytest.fixture
def numbered_files(tmp_path):
    """Create a directory of equal- and unequal-sized files where each line is its line number."""
    for index, line_count in enumerate([3000, 3000, 700, 40, 40, 1]):
        (tmp_path / f"{index}.json").write_text(
            "".join(f"{n + 1}\n" for n in range(line_count))
        )
    return str(tmp_path)


def get_split_size_config(size):
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.files.openCostInBytes": 1,
    }


def test_line_numbering_does_not_write_or_shuffle_lines(spark, numbered_files):
    with settings(spark, get_split_size_config(5000)), measured(spark) as metrics:
        rows = read_lines(spark, numbered_files).filter("body LIKE '%7'").collect()
    assert len(rows) == 678 and all(row.line_no == int(row.body) for row in rows)
    assert metrics.written == 0 and metrics.shuffled < 100


def test_changed_input_splits_raise_instead_of_misnumbering_lines(
    spark, numbered_files
):
    lines = read_lines(spark, numbered_files)
    with settings(spark, get_split_size_config(5000)), pytest.raises(
        Exception, match="split differently"
    ):
        lines.collect()


def test_line_numbers_are_stable_on_cluster_when_splits_change(
    spark, numbered_files, monkeypatch
):
    monkeypatch.setattr("playmart.sources.raw_json.is_single_machine", lambda _: False)
    lines = read_lines(spark, numbered_files)
    with settings(spark, get_split_size_config(5000)):
        rows = lines.collect()
    assert len(rows) == 6781 and all(row.line_no == int(row.body) for row in rows)


def test_rejected_lines_are_quarantined_or_fail_strict_load(warehouse, tmp_path):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    (logs_dir / "a.json").write_text(
        '{"userId": "7"}\n\n{"userId": "n/a"}\n{"userId": 7}\n'
    )
    stage_events(warehouse, str(logs_dir))
    assert bag(warehouse.read(EVENTS).select("userid")) == bag([(7,), (7,)])
    [rejected] = warehouse.quarantine(EVENTS).collect()
    assert rejected.file_path.endswith("a.json")
    assert (rejected.line_no, rejected.reason, rejected.bad_column) == (
        3,
        "bad_value",
        "userid",
    )
    assert rejected.record == '{"userId": "n/a"}'

    (logs_dir / "b.json").write_text('{"userId": 8}')
    with pytest.raises(RejectedRowsError, match="1 with bad_value in userid"):
        stage_events(warehouse, str(logs_dir), strict=True)
    assert warehouse.read(EVENTS).count() == 2


def test_etl_from_directories_matches_reference_sql(warehouse, data_root, tmp_path):
    dataset = Dataset(warehouse.spark, data_root / "sf0.001")
    for path, _, body in sorted(
        dataset.log_lines().collect() + dataset.song_files().collect()
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        with open(tmp_path / path, "a", encoding="utf-8") as file:
            print(body, file=file)

    input_dirs = f"{tmp_path}/logs", f"{tmp_path}/songs"
    report = run_etl(warehouse, *input_dirs, dataset.log_paths(), enforce=False)
    assert_matches_sql(report, "run_full_etl", dataset.folder)
    assert_matches_sql(warehouse.read(EVENTS), "stage_event_logs", dataset.folder)
    assert_matches_sql(warehouse.read(CATALOGUE), "stage_song_files", dataset.folder)


def test_song_file_must_contain_exactly_one_object(warehouse, tmp_path):
    nested_dir = tmp_path / "songs" / "A" / "B"
    nested_dir.mkdir(parents=True)
    (nested_dir / "one.json").write_text(
        json.dumps({"title": "Дом", "year": "1987"}, indent=2)
    )
    (nested_dir / "two.json").write_text('{"title": "a"}\n{"title": "b"}\n')
    (nested_dir / "blank.json").write_text("\n")
    write_result = stage_catalogue(warehouse, str(tmp_path / "songs"))
    assert bag(warehouse.read(CATALOGUE).select("title", "year")) == bag(
        [("Дом", 1987)]
    )
    [rejected] = write_result.rejected.collect()
    assert (
        rejected.file_path.endswith("two.json") and rejected.reason == "not_one_object"
    )


def test_nested_path_preserves_number_formatting(spark):
    records = create_df(spark, RECORD_SCHEMA, [("a.json", 1, '{"a": [{"b": 1.50}]}')])
    assert parse_records(records, TABLE, {"text": "$.a[0].b"}).first().text == "1.50"
