"""Test imports and exports using real files."""

import gzip
import json
from datetime import date

import pytest

from orderflow import schemas
from orderflow.jobs import imports
from orderflow.plans.exchange import publish_order_messages
from orderflow.sources import files
from orderflow.sources.collection import DocumentCollection
from orderflow.sources.store import load_table
from tests.awkward_data import ORDER_CSV
from tests.support import make_df, settings, values

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {n}" * (n % 4) for n in range(300)]
        for name in ("a.csv", "b.csv.gz")
    }
    (tmp_path / "a.csv").write_text("\r\n".join(lines_by_file["a.csv"]))
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(lines_by_file["b.csv.gz"]).encode())
    )
    with settings(spark, {SPLIT_SIZE_SETTING: "500"}):
        lines_df = files.read_text_lines(spark, str(tmp_path))
    with settings(spark, {SPLIT_SIZE_SETTING: "700"}):
        actual = [
            (name.split("/")[-1], line_no, text)
            for name, line_no, text in values(lines_df)
        ]
    assert actual == [
        (name, n, text)
        for name in lines_by_file
        for n, text in enumerate(lines_by_file[name], 1)
    ]


def test_json_export_round_trips(spark, store, awkward_dir, tmp_path):
    live_df = load_table(spark, awkward_dir, "live_orders")
    path = str(tmp_path / "export")
    files.write_orders_json(live_df, path)
    for _ in range(2):
        imports.import_order_json(store, path)
    assert values(store.read("live_orders")) == values(live_df)


def test_csv_export_round_trips_and_can_be_imported(
    spark, store, awkward_dir, tmp_path
):
    live_df = load_table(spark, awkward_dir, "live_orders")
    path = str(tmp_path / "export")
    documents_df = live_df.select(schemas.DOCUMENT.names)
    files.write_orders_csv(live_df, path)
    assert values(files.read_orders_csv(spark, path)) == values(documents_df)
    imports.import_order_files(store, path)
    expected_df = documents_df.dropna(subset="order_info")
    assert values(store.live.read(), *documents_df.columns) == values(expected_df)


def test_each_archived_document_is_published_once_with_all_fields(spark, awkward_dir):
    archived_df = load_table(spark, awkward_dir, "archived_orders").distinct()
    documents_df = archived_df.withColumnsRenamed(schemas.WIRE_NAMES).select(
        schemas.WIRE_DOCUMENT.names
    )
    payloads = values(publish_order_messages(spark, awkward_dir), "message_text")
    published = sorted(json.dumps(json.loads(payload)) for payload in payloads)
    assert published == sorted(map(json.dumps, documents_df.toArrow().to_pylist()))


def test_export_fails_if_output_path_exists(spark, awkward_dir, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        files.write_orders_csv(
            load_table(spark, awkward_dir, "live_orders"), str(tmp_path)
        )


def test_file_import_is_idempotent_for_orders_and_rejects(store, tmp_path):
    input_file = tmp_path / "orders.csv"
    input_file.write_text("\n".join(text or "" for text in ORDER_CSV))
    for _ in range(2):
        assert imports.import_order_files(
            store, str(input_file)
        ) == imports.RecordCounts(6, 9)
    assert store.live.read().count() == 6
    assert values(store.rejected_lines("live_orders").read(), "line_no", "fault") == [
        (9, "empty_order"),
        (10, "cell_count"),
        (11, "cell_count"),
        (12, "bad_order_items"),
        (13, "bad_order_items"),
        (14, "bad_order"),
        (15, "bad_order"),
        (16, "cell_count"),
        (17, "bad_order_items"),
    ]


def test_dimension_load_keeps_last_valid_record_per_key(store, tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "2025-05-01.csv").write_text(
        "1,Old,North,1\n2,Kept,North,2\n1,Older,North,3\n"
    )
    (input_dir / "2025-05-02.csv").write_text("1,New,,\n2,Bad,South,high\n")
    result = imports.load_dimension_files(store, "couriers", str(input_dir))
    assert result.records == imports.RecordCounts(valid=4, rejected=1)
    assert values(store.read("couriers")) == [
        (1, "New", None, None),
        (2, "Kept", "North", 2.0),
    ]
    assert values(store.rejected_lines("couriers").read(), "fault") == ["bad_rating"]


def test_dimension_export_round_trips_edge_case_strings(spark, tmp_path):
    names = [
        "a\r\nb",
        "a\rb",
        "\n",
        " ",
        "\t",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "null",
        "\0",
    ]
    names.append("long" * 9000)
    schema = schemas.DIMENSIONS["couriers"]
    path = str(tmp_path / "couriers")
    rows = [
        {"courier_id": n, "name": name, "rating": 0.1 * n}
        for n, name in enumerate(names)
    ]
    couriers_df = make_df(spark, rows, schema).coalesce(1)
    files.write_dimension_csv(couriers_df, path)
    assert values(files.read_dimension_csv(spark, path, schema)) == values(couriers_df)


def test_legacy_archive_with_narrow_types_is_imported_once(spark, store, tmp_path):
    path = str(tmp_path / "inherited")
    legacy_df = spark.range(4).selectExpr(
        "string(id DIV 2) AS _id",
        "named_struct('order_id', 7, 'total_amount', float(2.5)) AS order",
        "DATE '2025-03-01' AS order_date",
    )
    legacy_df.write.partitionBy("order_date").parquet(path)
    for _ in range(2):
        source = DocumentCollection(spark, {"path": path}, connector="parquet")
        imports.import_collection(store, "archived_orders", source)
    imported = values(
        store.archive.read(), "doc_id", "order_info.total_amount", "order_date"
    )
    assert imported == [(doc_id, 2.5, date(2025, 3, 1)) for doc_id in "01"]


def test_legacy_summary_import_preserves_ids(spark, store, tmp_path):
    (tmp_path / "summaries.json").write_text('{"_id": "a", "total_orders": 3}')
    source = DocumentCollection(
        spark, {"path": f"{tmp_path}/summaries.json"}, connector="json"
    )
    for _ in range(2):
        imports.import_collection(store, "archive_summaries", source)
    assert values(store.summaries.read(), "summary_id", "total_orders") == [("a", 3)]
