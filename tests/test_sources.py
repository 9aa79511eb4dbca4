"""Test raw file reads and processed batch writes. All file contents are synthetic, some deliberately malformed."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import HEADER, to_multiset, csv_records, connect_duckdb, tables
from tillmart.operators.frames import run_concurrently
from tillmart.schema import RAW_COLUMNS
from tillmart.sources import archive, queries, storage
from tillmart.sources.dataset import read_archive
from tillmart.sources.processed import read_processed, write_processed
from tillmart.sources.raw_csv import RawScan


def read_archived_files(folder: str) -> list[tuple[int, bytes]]:
    return (
        connect_duckdb(folder)
        .sql("SELECT file_id, file_bytes FROM feed_files")
        .fetchall()
    )


@pytest.mark.parametrize("dataset", ["shop", "dirty_shop"])
def test_records_match_reference_csv_reader(request, spark, dataset):
    folder = request.getfixturevalue(dataset)
    expected = [
        (file_id, *record)
        for file_id, content in read_archived_files(folder)
        for record in csv_records(content)
    ]
    assert to_multiset(queries.csv_read_lines(spark, folder)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("split_bytes", "lines_per_block"), [(97, 1000), (700, 3), (5000, 1)]
)
def test_large_file_parses_correctly_across_input_splits(
    spark, tmp_path, settings, split_bytes, lines_per_block
):
    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    rng = Random(split_bytes)
    fields = [
        "",
        "007",
        "caf\xe9",
        '5" nail',
        "back\\",
        '""',
        '"a,b"',
        '"say ""hi""\r\n"',
        '"' + "a,line\n" * 40 + '"',
    ]
    records = (
        ",".join(rng.choices(fields, [9] * 8 + [1], k=rng.randint(0, 10)))
        for _ in range(60)
    )
    content = ("\n" * 200 + HEADER + ',"more\nnotes"\r\n' + "\n".join(records)).encode(
        "latin-1"
    )
    (tmp_path / "1_a b+c%.csv").write_bytes(content)
    lines_df = RawScan.of_folder(spark, str(tmp_path), lines_per_block).lines
    assert to_multiset(lines_df) == to_multiset(
        (1, "1_a b+c%.csv", *record) for record in csv_records(content)
    )


@pytest.mark.parametrize("lines_per_block", [1, 1000])
def test_rejected_files_and_records_with_extra_fields_are_quarantined(
    spark, tmp_path, lines_per_block
):
    contents = {
        "empty.csv": "",
        "utf8.csv": f"\ufeff{HEADER}\n1,A",
        "blank.csv": "\r\n" * 50,
        "semicolons.csv": HEADER.replace(",", ";") + "\n1;A\n",
        "open.csv": f'{HEADER}\n0,Z\n1,A,"never closed\n2,B\n',
        "open header.csv": f'{HEADER},"never closed\n2,B\n',
        "long.csv": f"{HEADER}\n1,A,,,,,,,\n2,B\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    scan = RawScan.of_folder(spark, str(tmp_path), lines_per_block).land(
        storage.make_scratch_folder(spark, "test")
    )
    assert to_multiset(
        scan.quarantine.select("file_name", "record_no", "reason")
    ) == to_multiset(
        [
            ("empty.csv", 0, "no_header"),
            ("blank.csv", 0, "no_header"),
            ("semicolons.csv", 0, "missing_columns"),
            ("open.csv", 2, "unclosed_quote"),
            ("open header.csv", 0, "unclosed_quote"),
            ("utf8.csv", 0, "missing_columns"),
            ("long.csv", 1, "too_many_fields"),
        ]
    )
    assert to_multiset(
        scan.lines.select("record_no", "stock_code", "country")
    ) == to_multiset([(1, "Z", None), (2, "B", None)])


def test_reads_subfolders_on_hadoop_only_file_system(spark, tmp_path):
    for name in ("1_a.csv", "may/2_a.csv", "june/2_a.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{HEADER}\n{name}\n")
    (tmp_path / "may" / "no bytes.csv").touch()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./drop", tmp_path.as_uri()
    )
    scan = RawScan.of_folder(spark, "viewfs://shop/drop")
    assert to_multiset(
        scan.lines.filter("file_name = invoice_no").select("file_id")
    ) == to_multiset([(1,), (2,), (2,)])
    assert to_multiset(scan.refused_files.select("file_name", "reason")) == to_multiset(
        [("may/no bytes.csv", "no_header")]
    )


def test_header_check_reports_missing_columns(spark, dirty_shop):
    results_by_file = {
        row.file_id: row[2:]
        for row in queries.csv_header_check(spark, dirty_shop).collect()
    }
    assert results_by_file == {
        **dict.fromkeys([9, 10, 5, 100], (8, "", True)),
        -1: (10, "", True),
        3: (1, ",".join(RAW_COLUMNS), False),
        4: (7, "InvoiceNo", False),
        6: (0, ",".join(RAW_COLUMNS), False),
    }


def test_archived_files_are_restored_byte_for_byte_inside_target_folder(
    spark, dirty_shop, tmp_path
):
    target_folder = tmp_path / "a drop 100%"
    archive.restore_files(read_archive(spark, dirty_shop), str(target_folder))
    restored = [
        (int(path.name.split("_")[0]), path.read_bytes())
        for path in target_folder.iterdir()
    ]
    assert sorted(restored) == sorted(read_archived_files(dirty_shop))


def test_write_processed_round_trips_edge_cases_and_overwrites_previous_output(
    spark, tmp_path
):
    strings = [
        "007",
        " a ",
        "NA",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "\n",
        "\r",
        "\r\n",
        "#x",
        "﻿x",
        "a\0b",
        "😀",
    ]
    timestamps = [
        datetime(1500, 2, 28),
        datetime(2022, 3, 13, 2, 30, 0, 1),
        datetime(9999, 12, 31),
    ]
    batch = tables(
        spark,
        customers=[(None, None), (None, None), (-(2**63), None)],
        products=[(value, value, Decimal("-99999999.99")) for value in strings],
        orders=[("1", 1, timestamp) for timestamp in timestamps],
    )
    write_processed(
        spark, tables(spark, order_items=[("old", "old", 1)]), str(tmp_path)
    )
    row_counts = write_processed(spark, batch, str(tmp_path))
    assert row_counts == {
        "customers": 3,
        "products": len(strings),
        "orders": 3,
        "order_items": 0,
    }
    assert (tmp_path / "orders" / "_row_count").read_text() == "3"
    for name, df in read_processed(spark, str(tmp_path)).items():
        assert to_multiset(df) == to_multiset(batch[name])


def test_read_processed_rejects_partially_written_batch(spark, tmp_path):
    batch = tables(spark, order_items=[("1", "A", 1)])
    write_processed(spark, batch, str(tmp_path))
    failing_df = batch["order_items"].withColumn(
        "quantity", F.raise_error("stopped by the test").cast("int")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        write_processed(spark, batch | {"order_items": failing_df}, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No finished batch"):
        read_processed(spark, str(tmp_path))
    write_processed(spark, batch, str(tmp_path))
    assert read_processed(spark, str(tmp_path))["order_items"].count() == 1


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = storage.make_scratch_folder(spark, "test")
    with storage.scratch_scope(spark, "test"):
        scoped_folders = run_concurrently(
            spark, lambda purpose: storage.make_scratch_folder(spark, purpose), "ab"
        ).values()
        assert all(storage.exists(spark, folder) for folder in scoped_folders)
    assert storage.exists(spark, unscoped_folder) and not any(
        storage.exists(spark, folder) for folder in scoped_folders
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(stub_session)
