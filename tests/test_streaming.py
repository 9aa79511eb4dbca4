"""Test that streaming jobs match batch results regardless of micro-batch boundaries, failures and restarts."""

from __future__ import annotations

import os
import time
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    HEADER,
    create_arrow_table,
    to_multiset,
    connect_duckdb,
    get_file_mtimes,
    create_df,
    tables,
)
from tillmart import cli
from tillmart.feed.cleaning import clean, cast_integer_columns
from tillmart.schema import FEED_SCHEMA, ORDER_ITEMS, ORDERS
from tillmart.sources.queries import csv_read_lines
from tillmart.streaming.csv_ingest import CsvIngest
from tillmart.streaming.job import StreamJob, read_parquet_stream
from tillmart.streaming.pairing import OrdersWithItems
from tillmart.streaming.queries import stream_csv_ingest
from tillmart.streaming.resent import DropResentLines
from tillmart.streaming.sinks import UpsertTable, newest

# Split the dirty_shop feed into two batches at a delivery boundary.
BATCH_FILTERS = ("delivered_on < '2023-02-02'", "delivered_on >= '2023-02-02'")


class Stopped(Exception):
    """A failure injected by a test."""


def fail_once_after(
    monkeypatch, target, method_name: str, should_fail=lambda *args: True
) -> None:
    original = getattr(target, method_name)

    def call_then_fail(*args):
        original(*args)
        if should_fail(*args):
            monkeypatch.undo()
            raise Stopped

    monkeypatch.setattr(target, method_name, call_then_fail)


def run_stream_to_completion(job: StreamJob, input_folder) -> None:
    job.start(
        read_parquet_stream(job.spark, str(input_folder), FEED_SCHEMA)
    ).awaitTermination()


def write_feed_batch(dataset: str, input_folder, batch_index: int) -> None:
    connect_duckdb(dataset).sql(
        f"FROM invoice_lines WHERE {BATCH_FILTERS[batch_index]}"
    ).write_parquet(f"{input_folder}/{batch_index}.parquet")


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


def collect_by_day(df, *columns: str):
    return to_multiset(df.select(F.day("delivered_on"), *columns))


def test_dropped_duplicate_refreshes_ttl_and_expired_state_is_evicted(spark, tmp_path):
    job = DropResentLines(spark, str(tmp_path))
    for batch_id, days in enumerate([[0, 0], [30], [60], [91]]):
        lines = [
            (day, date(2023, 1, 1) + timedelta(day), "1", *[None] * 7) for day in days
        ]
        job.write_batch(create_df(spark, FEED_SCHEMA, lines), batch_id)
    assert to_multiset(job.result().select("line_id")) == to_multiset(
        [(0,), (0,), (91,)]
    )
    assert job.memory_after(3).count() == 1


def test_streaming_csv_ingest_matches_batch_read(spark, dirty_shop):
    expected = to_multiset(
        clean(cast_integer_columns(csv_read_lines(spark, dirty_shop)))
    )
    assert expected and to_multiset(stream_csv_ingest(spark, dirty_shop)) == expected


def test_each_file_is_ingested_or_quarantined_exactly_once(
    spark, inbox, tmp_path, monkeypatch
):
    def ingest() -> None:
        assert cli.main(["stream-files", str(inbox), str(tmp_path)]) == 0

    # Synthetic files: one sale plus a record with too many fields, an empty file, and an unrecognized header.
    csv_content = f"{HEADER}\n1,A,mug,2,1/2/2023 9:00,1.5,17.0,Aa\n{',' * 8}\n"
    (inbox / "1_a [b].csv").write_text(csv_content)
    (inbox / "2_empty.csv").touch()
    ingest()
    (inbox / "3_again.csv").write_text(csv_content)
    (inbox / "4_other.csv").write_text("a,b\n")
    fail_once_after(monkeypatch, CsvIngest, "write_batch")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest()
    ingest()
    job = CsvIngest(spark, str(tmp_path), str(inbox))
    mtimes_before = get_file_mtimes(job.lines.folder)
    ingest()
    assert get_file_mtimes(job.lines.folder) == mtimes_before
    assert to_multiset(job.result().select("file_id", "record_no")) == to_multiset(
        [(1, 1), (3, 1)]
    )
    expected_reasons = [
        (1, "too_many_fields"),
        (2, "no_header"),
        (3, "too_many_fields"),
        (4, "missing_columns"),
    ]
    assert to_multiset(
        job.quarantine.read().select("file_id", "reason")
    ) == to_multiset(expected_reasons)


def test_stream_join_uses_rocksdb_state_and_recovers_from_failed_batch(
    spark, inbox, tmp_path, monkeypatch
):
    def write_inputs(batch_index: int, orders: list, items: list) -> None:
        for table, rows in ((ORDERS, orders), (ORDER_ITEMS, items)):
            (inbox / table.name).mkdir(exist_ok=True)
            pq.write_table(
                create_arrow_table(table.schema, rows),
                inbox / table.name / f"{batch_index}.parquet",
            )

    def run_join() -> list[dict]:
        query = job.start(
            *(
                read_parquet_stream(spark, str(inbox / t.name), t.schema)
                for t in (ORDERS, ORDER_ITEMS)
            )
        )
        query.awaitTermination()
        return query.lastProgress["stateOperators"]

    job = OrdersWithItems(spark, str(tmp_path))
    write_inputs(0, [("1", 7, None)], [("2", "early", 1)])
    assert all(
        "rocksdbSstFileSize" in operator["customMetrics"] for operator in run_join()
    )
    write_inputs(1, [("2", 8, None), ("1", 7, None)], [("1", "late", 2)])
    fail_once_after(monkeypatch, OrdersWithItems, "write_batch")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_join()
    run_join()
    assert to_multiset(job.result()) == to_multiset(
        [("1", "late", 2, 7, None), ("2", "early", 1, 8, None)]
    )


def test_time_bounded_stream_join_matches_only_rows_within_interval(
    spark, inbox, tmp_path
):
    rows_by_table = {
        ORDERS: [("1", 7, None, date(2023, 1, 10)), ("1", 7, None, date(2023, 1, 11))],
        ORDER_ITEMS: [
            ("1", "early", 1, date(2023, 1, 5)),
            ("1", "too late", 1, date(2023, 3, 1)),
        ],
    }
    streams = []
    for table, rows in rows_by_table.items():
        schema = f"{table.schema}, day date"
        folder = inbox / table.name
        folder.mkdir()
        pq.write_table(create_arrow_table(schema, rows), folder / "rows.parquet")
        streams.append(
            read_parquet_stream(spark, str(folder), schema).withColumn(
                "arrived_at", F.to_timestamp("day")
            )
        )
    job = OrdersWithItems(spark, str(tmp_path), patience="10 days")
    job.start(*streams).awaitTermination()
    assert to_multiset(job.result()) == to_multiset([("1", "early", 1, 7, None)])


@pytest.mark.parametrize(("combine", "expected"), [(newest, 4), (F.sum, 10)])
def test_upsert_table_is_consistent_after_compaction_and_batch_retries(
    spark, tmp_path, combine, expected
):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], combine, fold_every=2)
    table.write(create_df(spark, schema, [("a", 0)]), 0)
    for batch_id in (1, 1, 2, 3, 3, 4, 4):
        table.write(create_df(spark, schema, [(None, batch_id)]), batch_id)
    assert to_multiset(table.read()) == to_multiset([(None, expected), ("a", 0)])
    assert sorted(path.name for path in tmp_path.glob("changes/*")) == [
        "batch_id=2",
        "batch_id=3",
        "batch_id=4",
    ]
