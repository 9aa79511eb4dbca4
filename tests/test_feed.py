"""Tests for cleaning, modelling, date repair and returns, mostly using synthetic invoice lines."""

from __future__ import annotations
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, explain_plan
from tillmart.feed import cleaning, dates, deliveries, queries
from tillmart.feed.modelling import DimensionalModel
from tillmart.feed.quarantine import CleanedFeed
from tillmart.functions import parsing
from tillmart.schema import FEED_SCHEMA, MissingColumnsError, require_columns
from tillmart.sources.dataset import read_feed

SALE = {
    "delivered_on": date(2023, 3, 8),
    "invoice_no": "1",
    "stock_code": "A",
    "description": "mug",
    "quantity": 1,
    "invoice_date": "7/3/2023 9:05",
    "unit_price": "2.50",
    "customer_id": 7,
    "country": "Aa",
}


def feed(spark, *overrides: dict):
    """Create a feed DataFrame with one row per dict of overrides to the ``SALE`` defaults."""
    return create_df(
        spark,
        FEED_SCHEMA,
        [
            (line_id, *(SALE | override).values())
            for line_id, override in enumerate(overrides)
        ],
    )


def test_rejection_reason_is_first_failed_rule(spark):
    feed_df = feed(
        spark,
        {"customer_id": None, "invoice_date": "soon"},
        {"invoice_date": "soon", "invoice_no": None},
        {"invoice_no": None, "quantity": 0},
        {"invoice_no": "C1", "quantity": -1},
        {"quantity": None, "unit_price": "free"},
        {"unit_price": "0.005"},
        {"invoice_no": " C1", "stock_code": None, "country": None},
    )
    reasons = [
        row.reason
        for row in cleaning.with_rejection_reason(feed_df).orderBy("line_id").collect()
    ]
    assert reasons == [
        "no_customer",
        "bad_date",
        "no_invoice",
        "cancelled",
        "bad_quantity",
        "bad_price",
        None,
    ]
    assert to_multiset(cleaning.clean(feed_df).select("line_id")) == to_multiset([(6,)])


def test_every_line_is_either_clean_or_quarantined_and_counted(
    spark, dirty_shop, tmp_path
):
    feed_df = read_feed(spark, dirty_shop)
    rejected_df = cleaning.quarantine_rejected(feed_df, str(tmp_path))
    valid_ids, rejected_ids, all_ids = (
        to_multiset(df.select("line_id"))
        for df in (cleaning.clean(feed_df), rejected_df, feed_df)
    )
    assert valid_ids + rejected_ids == all_ids
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/rejection_counts")
    ) == to_multiset(rejected_df.groupBy("reason").count())


def test_latest_values_skip_nulls_and_break_ties_by_line_id(spark):
    feed_df = feed(
        spark,
        {
            "invoice_date": "8/3/2023 9:05",
            "description": None,
            "unit_price": "3",
            "country": None,
        },
        {"description": "cup", "country": "Bb", "customer_id": 8},
        {"description": "jug", "country": "Cc"},
        {"description": " pot\xa0", "country": "Dd", "quantity": 2**31 - 1},
        {"invoice_date": "9/3/2023 9:05", "unit_price": "0", "country": "Ee"},
    )
    model = DimensionalModel(
        cleaning.clean(feed_df.orderBy("description").repartition(3))
    )
    assert to_multiset(model.customers()) == to_multiset([(7, "Dd"), (8, "Bb")])
    assert to_multiset(model.products()) == to_multiset([("A", "pot", Decimal(3))])
    assert to_multiset(model.orders()) == to_multiset(
        [("1", 8, datetime(2023, 3, 7, 9, 5))]
    )
    assert to_multiset(model.order_items()) == to_multiset([("1", "A", 2**31 + 2)])


def test_repairs_month_first_delivery_with_ambiguous_dates(spark):
    feed_df = feed(
        spark,
        {},
        {"invoice_date": "2023-03-07 10:00:00"},
        {"delivered_on": date(2023, 3, 9), "invoice_date": "3/8/2023 9:05"},
        {"delivered_on": date(2023, 3, 9), "invoice_date": "3/8/2023 9:06"},
        {"delivered_on": date(2023, 3, 9), "invoice_date": "27/2/2023 9:00"},
    )
    sales = (
        cleaning.clean(dates.with_repaired_dates(feed_df)).orderBy("line_id").collect()
    )
    assert [(f"{row.invoice_date:%d %b}", row.date_written) for row in sales] == [
        ("07 Mar", None),
        ("07 Mar", "iso"),
        ("08 Mar", "month_first"),
        ("08 Mar", "month_first"),
        ("27 Feb", None),
    ]


def test_repairs_mixed_format_delivery_with_late_arriving_lines(spark):
    expected = {
        date(2023, 3, 22): {
            "03/21/2023": "21/03/2023",
            "3/20/2023": "20/03/2023",
            "11/03/2023": "11/03/2023",
        },
        date(2023, 5, 20): {f"{day}/05/2023": f"{day}/05/2023" for day in range(10, 20)}
        | {"04/11/2023": "11/04/2023"},
        # Parsed as month-first, the last line would be closer to its delivery date, but no other line in that delivery uses that format.
        date(2023, 6, 20): {f"{day}/06/2023": f"{day}/06/2023" for day in range(10, 20)}
        | {"06/05/2023": "06/05/2023"},
        date(2023, 7, 7): {"07/06/2023": "06/07/2023", "12/25/2023": "12/25/2023"},
    }
    feed_df = feed(
        spark,
        *(
            {"delivered_on": d, "invoice_date": f"{text} 09:05"}
            for d in expected
            for text in expected[d]
        ),
    )
    repaired = dates.with_repaired_dates(feed_df).orderBy("line_id").collect()
    assert [row.invoice_date[:10] for row in repaired] == [
        text for repairs in expected.values() for text in repairs.values()
    ]


def test_repaired_dates_never_exceed_delivery_date(spark, large_shop):
    swapped = (
        queries.repaired_dates(spark, large_shop)
        .filter("date_written = 'month_first'")
        .collect()
    )
    assert swapped and all(
        datetime.strptime(r.invoice_date[:10], "%d/%m/%Y").date() <= r.delivered_on
        for r in swapped
    )


def get_flagged_days(feed_df) -> dict[date, str]:
    volumes = deliveries.compute_delivery_volumes(feed_df).collect()
    return {row.delivered_on: row.status for row in volumes if row.status != "normal"}


def test_flags_volume_anomalies_in_steady_feed_but_not_weekly_closures(spark):
    days = [
        date(2023, 1, 2) + timedelta(offset) for offset in range(70) if offset % 7 != 6
    ]
    codes_by_day = dict.fromkeys(days, range(100)) | {
        days[30]: [*range(100)] * 2,
        days[35]: range(50),
        days[40]: [],
    }
    codes_by_day[days[50]] = range(200)
    feed_df = feed(
        spark,
        *(
            {"delivered_on": day, "stock_code": str(code)}
            for day in days
            for code in codes_by_day[day]
        ),
    )
    assert get_flagged_days(feed_df) == {
        days[30]: "doubled",
        days[35]: "low",
        days[40]: "missing",
        days[50]: "high",
    }


def test_detects_injected_volume_anomalies_in_noisy_feed_with_few_false_positives(
    spark, shop, large_shop
):
    doubled, halved, removed = (
        [date(2023, 2, start_day) + timedelta(25 * n) for n in range(20)]
        for start_day in (1, 9, 17)
    )
    feed_df = read_feed(spark, large_shop)
    day = F.col("delivered_on")
    is_dropped = day.isin(removed) | (day.isin(halved) & (F.xxhash64("invoice_no") < 0))
    flagged = get_flagged_days(
        feed_df.filter(~is_dropped).union(feed_df.filter(day.isin(doubled)))
    )
    assert {flagged.pop(day, None) for day in doubled} == {"doubled"}
    assert {flagged.pop(day, None) for day in removed} == {"missing"}
    assert [flagged.pop(day, None) for day in halved].count("low") >= 16
    assert (
        len(flagged) <= 0.02 * 578
        and len(get_flagged_days(read_feed(spark, shop))) <= 0.02 * 578
    )


def test_timestamp_parser_accepts_only_valid_timestamps(spark):
    expected = {
        "1/12/2010 8:26:07": datetime(2010, 12, 1, 8, 26, 7),
        "01-12-2010 08:26": datetime(2010, 12, 1, 8, 26),
        "29.2.2024": datetime(2024, 2, 29),
    }
    invalid = [
        "29.2.2023",
        "1/13/2010",
        "1/12-2010",
        "2010-12-01",
        " 1/12/2010",
        "1/12/2010 ",
        "1/1/0000",
        "",
        None,
    ]
    invalid += [
        "1/12/2010 24:00",
        "1/12/2010 8:26:60",
        "1/12/2010 8:6",
        "1/12/2010 8",
        "1/12/10",
        "1/12/2010\n",
    ]
    input_df = create_df(spark, "text string", zip([*expected, *invalid]))
    parsed_df = input_df.select(
        "text", parsing.make_timestamp_parser(parsing.DAY_FIRST_FORMATS)(F.col("text"))
    )
    assert dict(parsed_df.collect()) == expected | dict.fromkeys(invalid)
    with pytest.raises(ValueError, match="yyyy"):
        parsing.make_timestamp_parser(["dd/MM/yy"])


def test_quarantine_replay_is_idempotent(spark, tmp_path):
    feed_df = feed(
        spark,
        {},
        {"invoice_date": "7.3.2023"},
        {"invoice_date": "7.3.2023", "quantity": 0},
        {"quantity": 0},
    )
    cleaned_feed = CleanedFeed.store(feed_df, str(tmp_path))
    for expected_released in (1, 0):
        outcomes_df = cleaned_feed.replay(
            parsing.make_timestamp_parser(parsing.DAY_FIRST_FORMATS)
        )
        assert outcomes_df.filter("outcome = 'released'").count() == expected_released
        sales_df = cleaned_feed.sales().select("line_id", "invoice_date")
        assert to_multiset(sales_df) == to_multiset(
            [(0, datetime(2023, 3, 7, 9, 5)), (1, datetime(2023, 3, 7))]
        )
        assert to_multiset(
            cleaned_feed.quarantine().select("line_id", "reason")
        ) == to_multiset([(2, "bad_quantity"), (3, "bad_quantity")])


def test_require_columns_trims_names_and_reports_all_missing_columns(spark):
    padded_df = spark.range(1).toDF(" line_id ")
    assert require_columns(padded_df, ["line_id"]).columns == ["line_id"]
    with pytest.raises(MissingColumnsError, match="quantity, country"):
        require_columns(padded_df, ["line_id", "quantity", "country"])


def test_cleaning_needs_no_shuffle_and_parses_each_date_once(spark, small_shop):
    plan = explain_plan(queries.clean_lines(spark, small_shop))
    assert "Exchange" not in plan
    assert plan.count("regexp_replace(invoice_date") == 1
    assert "IsNotNull(customer_id)" in plan and "GreaterThan(quantity,0)" in plan


def test_model_table_prunes_unused_columns(spark, small_shop):
    assert "description" not in explain_plan(
        queries.model_order_items(spark, small_shop)
    )
