"""End-to-end tests that run the jobs through the CLI."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    HEADER,
    to_multiset,
    csv_records,
    connect_duckdb,
    get_file_mtimes,
    tables,
)
from tillmart import cli
from tillmart.plans import queries
from tillmart.quality.gate import QualityGateError
from tillmart.schema import RAW_COLUMNS
from tillmart.sources.storage import write_table

# Synthetic CSV exports. The second contains one new order and one late-arriving order.
FIRST_EXPORT = f"""{HEADER}
1,007,caf\xe9 cup,2,01/02/2023 09:00,1.50,17.0,Aa
1,007,,1,01/02/2023 09:00,2.005,17.0,Aa
C2,007,caf\xe9 cup,-1,02/02/2023 09:00,2.00,17.0,Aa
3,B,plate,5,03/02/2023 09:00,4,,Aa
"""
SECOND_EXPORT = f"""{HEADER}
4,B,plate,1,01/03/2023 09:00,4,18.0,Bb
5,B,plate,2,15/01/2023 09:00,4,18.0,Bb
"""


@pytest.fixture
def drop(tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text(FIRST_EXPORT, encoding="latin-1")
    return landing_dir


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


def read_archived_records(dataset_dir: str) -> list[tuple]:
    files = (
        connect_duckdb(dataset_dir)
        .sql("SELECT file_bytes FROM feed_files ORDER BY file_id")
        .fetchall()
    )
    return [record[1:] for (content,) in files for record in csv_records(content)]


def parse_integer(text: str | None, bits: int) -> int | None:
    number = (
        int(Decimal(text))
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text or "")
        else None
    )
    return (
        number
        if number is not None and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
        else None
    )


@pytest.mark.parametrize("dataset", ["shop", "dirty_shop"])
def test_extract_counts_nulls_per_column(request, spark, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    records = read_archived_records(dataset_dir)
    null_ranking = sorted(
        (-values.count(None), name) for name, values in zip(RAW_COLUMNS, zip(*records))
    )
    expected = [
        (name, len(records), -count, rank)
        for rank, (count, name) in enumerate(null_ranking, 1)
    ]
    assert to_multiset(queries.extract_job(spark, dataset_dir)) == to_multiset(expected)


def test_missing_source_fails_and_logs_path(spark, tmp_path, caplog):
    for command in ("extract", "transform", "reports"):
        assert run(command, tmp_path / "nowhere", tmp_path / "out") == 1
    assert caplog.text.count(f"{tmp_path}/nowhere") == 3
    assert not get_file_mtimes(tmp_path)


def test_file_with_missing_column_is_reported_or_fails_in_strict_mode(
    spark, drop, tmp_path, caplog
):
    (drop / "narrow.csv").write_text(SECOND_EXPORT.replace("Country", "Land"))
    assert run("transform", drop, tmp_path / "out", "--strict") == 1
    assert "narrow.csv is refused: missing_columns Country" in caplog.text
    assert not (tmp_path / "out").exists()
    assert run("extract", drop, tmp_path / "out") == 0
    rejected_files_df = spark.read.parquet(f"{tmp_path}/out/refused_files")
    assert to_multiset(rejected_files_df) == to_multiset(
        [(None, "narrow.csv", "missing_columns", "Country")]
    )


def test_query_command_prints_and_saves_result(spark, small_shop, tmp_path, capsys):
    assert run("query", "row_counts", small_shop, "--save", tmp_path) == 0
    assert "order_items" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/row_counts").count() == 4
