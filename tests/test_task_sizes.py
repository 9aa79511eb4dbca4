"""Test that each modelling task processes a small input split, regardless of feed size."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.feed.modelling import DimensionalModel
from tillmart.operators import frames
from tillmart.plans.transform import run_transform
from tillmart.schema import LINE_COLUMNS, RAW_COLUMNS
from tillmart.streaming.replay import replay

LINE_COUNT = 200_000

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def feed(spark) -> DataFrame:
    """Generate about 40 MB of synthetic invoice lines."""
    return spark.range(LINE_COUNT, numPartitions=1).selectExpr(
        *(
            "id AS line_id",
            "DATE '2023-02-02' AS delivered_on",
            "string(id % 100) AS invoice_no",
            "'A' AS stock_code",
        ),
        *(
            "rpad(string(id), 200, '.') AS description",
            "1 AS quantity",
            "'01/02/2023 09:00' AS invoice_date",
        ),
        *("'1.50' AS unit_price", "17L AS customer_id", "'Aa' AS country"),
    )


@pytest.fixture
def lines_per_task(settings, monkeypatch) -> list[int]:
    """Record the row count of each model input partition. Use full-size splits to simulate a much larger table."""
    settings(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.parquet.compression.codec": "none",
        }
    )
    partition_sizes = []
    original_tables = DimensionalModel.tables

    def record_partition_sizes(model: DimensionalModel):
        partition_sizes.extend(
            size
            for _, size in model.lines.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_tables(model)

    monkeypatch.setattr(DimensionalModel, "tables", record_partition_sizes)
    return partition_sizes


def assert_complete_in_small_splits(
    items_df: DataFrame, lines_per_task: list[int]
) -> None:
    assert (
        items_df.agg(F.sum("quantity")).first()[0] == sum(lines_per_task) == LINE_COUNT
    )
    assert max(lines_per_task) < LINE_COUNT / 2


def test_raw_files_are_modelled_in_small_splits(spark, feed, lines_per_task, tmp_path):
    input_folder = str(tmp_path / "drop")
    feed.select(*LINE_COLUMNS).toDF(*RAW_COLUMNS).write.csv(input_folder, header=True)
    assert_complete_in_small_splits(
        run_transform(spark, input_folder, str(tmp_path / "output"))["order_items"],
        lines_per_task,
    )


@pytest.mark.parametrize(("usual", "within"), [("1g", str(16 << 20)), ("1m", "1m")])
def test_small_splits_caps_split_size_and_restores_config(
    spark, settings, usual, within
):
    settings({MAX_PARTITION_BYTES_KEY: usual})
    with frames.small_splits(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == within
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY) == usual
        and spark.conf.get("parquet.block.size", None) is None
    )
