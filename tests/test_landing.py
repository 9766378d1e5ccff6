"""Tests for parsing and loading landing files. The malformed inputs are synthetic."""

import json
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import DataType

from plugatlas.operators.documents import explode_site_records
from plugatlas.plans.medallion.bronze import (
    BRONZE_TABLE,
    FILE_QUARANTINE_TABLE,
    BadSnapshotError,
    load_bronze,
)
from plugatlas.plans.medallion.unknown_fields import (
    bronze_unknown_fields,
    extract_unknown_values,
)
from plugatlas.plans.quality.files import validate_files
from plugatlas.plans.quality.schema_drift import infer_fields
from plugatlas.schemas import SITE_JSON
from plugatlas.sources.datasets import LANDING_FILES
from plugatlas.sources.landing import (
    NoSnapshotError,
    parse_files,
    find_latest_snapshot,
    read_landing,
    snapshot_files,
)
from tests.made_up import make_dataframe, landed
from tests.support import physical_plan, rows

VERDICTS = {
    "unreadable": [None],
    "malformed": [
        "",
        " ",
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}],[{}]",
        "[{}],[1]]",
        "[{},]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
    ],
    "not_array": ["{}", "null", "1", '"[]"', "true"],
    "not_records": ["[1]", "[null]", "[[{}]]", '[{}, "{}"]'],
    "empty": ["[]", " [\n] "],
    "ok": ["[{}]", '\n[ {"a": 1, "a": 2} ]\n'],
}


def make_files_df(spark, *texts):
    return make_dataframe(
        spark,
        LANDING_FILES,
        [landed(f"a/{i:02d}.json", text) for i, text in enumerate(texts)],
    )


def write(path, text, mtime):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (mtime, mtime))


def test_validation_classifies_files_and_quarantines_invalid_ones(spark, warehouse):
    cases = [(verdict, text) for verdict, texts in VERDICTS.items() for text in texts]
    validated_df = validate_files(
        make_files_df(spark, *(text for _, text in cases)), warehouse
    )
    assert [verdict for _, verdict in rows(validated_df, "file_path", "verdict")] == [
        verdict for verdict, _ in cases
    ]
    assert [row[1:] for row in rows(warehouse.read(FILE_QUARANTINE_TABLE))] == cases[
        :-4
    ]


def test_type_mismatches_become_null_without_affecting_other_fields(spark):
    text = """[
        {"ID": "1", "UUID": 7, "AddressInfo": {"Town": {"a": 1}, "Postcode": 501, "Latitude": 3}, "Connections": {}},
        {"ID": 1.5, "UUID": true, "AddressInfo": [], "Connections": [1, {"ID": 4, "Amps": "16"}]},
        {"id": 3, "ID": 99999999999999999999, "UUID": "é\\n", "AddressInfo": {"town": "x", "Latitude": 1e1}},
        {"Connections": [[{"ID": 5}], null, {"ID": 6}], "ID": 7, "UUID": "\\"Town\\":true", "AddressInfo": null}]"""
    records_df = explode_site_records(parse_files(make_files_df(spark, text)))
    address_cols = ("addressinfo.town", "addressinfo.postcode", "addressinfo.latitude")
    assert rows(
        records_df,
        "record_no",
        "id",
        "uuid",
        *address_cols,
        "connections.id",
        "connections.amps",
    ) == [
        (1, None, "7", None, "501", 3.0, None, None),
        (2, None, None, None, None, None, [None, 4], [None, None]),
        (3, None, "é\n", None, None, 10.0, None, None),
        (4, 7, '"Town":true', None, None, None, [None, None, 6], [None, None, None]),
    ]


def test_valid_files_are_parsed_only_once(spark, sample_dir):
    records_df = explode_site_records(
        parse_files(LANDING_FILES.read(spark, sample_dir)).filter("verdict = 'ok'")
    )
    assert physical_plan(records_df).count("from_json(ArrayType(ArrayType(") == 1


def test_latest_snapshot_is_selected_by_mtime_then_path(spark, tmp_path):
    landing_dir = tmp_path / "landing area+1"
    write(landing_dir / "z/1.json", "[]", 100)
    write(landing_dir / "a b+%/1.json", '["é"]', 300)
    write(landing_dir / "a/1.json", "[]", 200)
    write(landing_dir / "z/2.JSON", "[]", 400)
    write(landing_dir / "z/3.json.tmp", "[]", 400)
    files_df = read_landing(spark, landing_dir)
    assert rows(
        snapshot_files(files_df, find_latest_snapshot(files_df)),
        "file_path",
        "file_text",
    ) == [("a b+%/1.json", '["é"]')]
    write(landing_dir / "single.json", "[]", 300)
    assert find_latest_snapshot(read_landing(spark, landing_dir)) == "single.json"


def test_load_uses_single_whole_second_timestamp_and_quarantines_invalid_files(
    spark, warehouse
):
    start_time = int(time.time())
    files_df = make_files_df(
        spark, '[{"ID": 1}, {"ID": 1}]', "[", '[{"GeneralComments": "kept"}]'
    )
    version = load_bronze(warehouse, files_df, max_bad_share=0.5)
    bronze_df = warehouse.table(BRONZE_TABLE).read()
    ((ingest_micros,),) = rows(
        bronze_df.select(unix_micros("ingest_timestamp")).distinct()
    )
    assert (
        ingest_micros % 10**6 == 0
        and start_time <= ingest_micros // 10**6 <= time.time()
    )
    assert (version.base_rows, rows(bronze_df, "id", "generalcomments")) == (
        3,
        [(None, "kept"), (1, None), (1, None)],
    )
    assert rows(warehouse.table(FILE_QUARANTINE_TABLE).read()) == [
        ("a/01.json", "malformed", "[")
    ]


def test_rejected_load_leaves_bronze_unchanged(spark, warehouse):
    initial_version = load_bronze(warehouse, make_files_df(spark, "[{}]"))
    with pytest.raises(NoSnapshotError):
        load_bronze(
            warehouse, make_dataframe(spark, LANDING_FILES, [landed("a/1.txt", "[{}]")])
        )
    with pytest.raises(NoSnapshotError):
        load_bronze(warehouse, make_files_df(spark, "[{}]"), snapshot="elsewhere")
    with pytest.raises(BadSnapshotError, match="2 of the 3"):
        load_bronze(
            warehouse, make_files_df(spark, "[{}]", "", None), max_bad_share=0.5
        )
    assert warehouse.table(BRONZE_TABLE).version().number == initial_version.number


def test_inferred_schema_preserves_unknown_fields_at_any_depth(spark, warehouse):
    text = """[
        {"ID": 1, "id": "low", "Tags": ["a"], "Odd key": 1, "Status": {"Up": true}, "Connections": [{"Level": 2}]},
        {"ID": 2, "Odd key": "text", "Blank": {}, "AddressInfo": {"Height": 1.5}, "OperatorInfo": null}]"""
    load_bronze(warehouse, make_files_df(spark, text), keep_unknown=True)
    unknown_cols = (
        "id_",
        "tags",
        "odd key",
        "status.Up",
        "blank",
        "connections.level",
        "addressinfo.height",
    )
    assert rows(
        warehouse.table(BRONZE_TABLE).read(), "id", *unknown_cols, "operatorinfo.title"
    ) == [
        (1, "low", ["a"], "1", True, None, [2], None, None),
        (2, None, None, "text", None, "{}", None, 1.5, None),
    ]


def test_schema_inference_on_empty_input_returns_declared_schema(spark, warehouse):
    baseline_version = load_bronze(warehouse, make_files_df(spark, "[]"))
    assert (
        load_bronze(warehouse, make_files_df(spark, "[]"), keep_unknown=True).schema
        == baseline_version.schema
    )


def test_field_types_are_inferred_from_json_literals(spark):
    text = """[
        {"whole": 1, "point": 1.0, "power": 1e2, "huge": 99999999999999999999, "mixed": 1, "none": null, "list": [1]},
        {"whole": null, "point": 2, "point": 3, "mixed": {"in": true}, "Whole": "a",
         "list": [[[[[[{"deep": {"er": 1}}]]]]]]}]"""
    assert rows(
        infer_fields(make_files_df(spark, text)),
        "field_path",
        "inferred_type",
        "filled_values",
    ) == [
        ("Whole", "string", 1),
        ("huge", "double", 1),
        ("list", "array", 2),
        ("list.deep", "struct", 1),
        ("list.deep.er", "long", 1),
        ("mixed", "string", 2),
        ("mixed.in", "boolean", 1),
        ("none", "string", 0),
        ("point", "double", 2),
        ("power", "double", 1),
        ("whole", "long", 1),
    ]


def test_zero_byte_file_is_quarantined_and_fully_invalid_snapshot_is_rejected(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing area"
    write(landing_dir / "old/1.json", "[{}]", 100)
    write(landing_dir / "new +%/1.json", "", 200)
    with pytest.raises(BadSnapshotError, match="1 of the 1"):
        load_bronze(warehouse, read_landing(spark, landing_dir))
    assert rows(warehouse.table(FILE_QUARANTINE_TABLE).read()) == [
        ("new +%/1.json", "malformed", "")
    ]
    assert warehouse.table(BRONZE_TABLE).version() is None


def test_unknown_values_are_extracted_with_json_pointers(spark, warehouse):
    text = """[
        {"ID": 1, "StatusType": {"Title": {"en": "Open"}}, "Media": {"Title": ["a", null]}, "Blank": {}, "Cost": 2,
         "OperatorInfo": {"Title": {"en": "misfit"}}, "Mixed": {"a": [1, true]}, "a/b~": false, "source_name": "own",
         "Connections": [7, {"ID": 3, "Level": 1, "Level": 2}]},
        {"ID": "x", "Cost": 0.5, "Mixed": "text", "None": null, "AddressInfo": [], "Blanks": [{}]},
        {"ID": 3, "AddressInfo": {"Town": true, "town": true}}]"""
    load_bronze(warehouse, make_files_df(spark, text), keep_unknown=True)
    assert [
        row[1:] for row in rows(extract_unknown_values(warehouse.table(BRONZE_TABLE)))
    ] == [
        (1, "/Connections/1/Level", 1, "long", "2", None),
        (1, "/Cost", 1, "double", None, 2.0),
        (1, "/Media/Title/0", 1, "string", "a", None),
        (1, "/Mixed", 1, "string", '{"a":[1,true]}', None),
        (1, "/StatusType/Title/en", 1, "string", "Open", None),
        (1, "/a~1b~0", 1, "boolean", "false", None),
        (1, "/source_name", 1, "string", "own", None),
        (2, "/Cost", None, "double", None, 0.5),
        (2, "/Mixed", None, "string", "text", None),
        (3, "/AddressInfo/town", 3, "boolean", "true", None),
    ]
    assert set(
        rows(
            warehouse.table(BRONZE_TABLE).read(),
            "operatorinfo.title",
            "addressinfo.town",
        )
    ) == {(None, None)}
    load_bronze(warehouse, make_files_df(spark, text))
    assert extract_unknown_values(warehouse.table(BRONZE_TABLE)).isEmpty()


def test_extracts_all_undeclared_values_from_sample_files(spark, sample_dir):
    def iter_undeclared_values(value, pointer, declared_type):
        if isinstance(value, dict):
            field_types = {field.name: field.dataType for field in declared_type or []}
            for key, member in value.items():
                yield from iter_undeclared_values(
                    member, f"{pointer}/{key}", field_types.get(key)
                )
        elif isinstance(value, list):
            for index, element in enumerate(value):
                yield from iter_undeclared_values(
                    element,
                    f"{pointer}/{index}",
                    declared_type and declared_type.elementType,
                )
        elif value is not None and not isinstance(declared_type, DataType):
            yield pointer, value

    actual = {
        row[:3]: (
            row.value_text
            if row.inferred_type == "string"
            else json.loads(row.value_text or str(row[-1]))
        )
        for row in bronze_unknown_fields(spark, sample_dir).collect()
    }
    files_df = LANDING_FILES.read(spark, sample_dir)
    verdict_by_path = dict(
        rows(
            parse_files(snapshot_files(files_df, find_latest_snapshot(files_df))),
            "file_path",
            "verdict",
        )
    )
    assert actual and actual == {
        (file["file_path"], record_no, pointer): value
        for file in pq.read_table(LANDING_FILES.path(sample_dir)).to_pylist()
        if verdict_by_path.get(file["file_path"]) == "ok"
        for record_no, record in enumerate(json.loads(file["file_text"]), 1)
        for pointer, value in iter_undeclared_values(record, "", SITE_JSON)
    }
