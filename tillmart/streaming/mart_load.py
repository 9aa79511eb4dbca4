"""Incrementally load the warehouse from the feed as deliveries arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.feed.cleaning import TimestampParser, clean
from tillmart.feed.modelling import DimensionalModel
from tillmart.functions.parsing import day_first_time
from tillmart.functions.rules import first_matching_rule
from tillmart.operators.frames import cached, run_concurrently, union_all
from tillmart.quality.screening import too_long
from tillmart.schema import LOAD_STEPS, TABLES, ForeignKey, union_tables
from tillmart.sources import storage
from tillmart.streaming.job import StreamJob
from tillmart.warehouse.ledger import Ledger
from tillmart.warehouse.target import LoadTarget

# Sentinel delivery date meaning "through the end of this batch".
_MAX_DATE = "DATE '9999-12-31'"

_PARENT_TABLES = {fk.parent for table in TABLES.values() for fk in table.foreign_keys}

# Row counts by table and outcome.
_Counts = dict[str, dict[str, int]]


class MartLoad(StreamJob):
    """Insert rows with new keys from a stream of complete deliveries that arrive in date order.

    This is equivalent to modelling and loading each delivery separately, but the number of joins per
    batch does not depend on the number of deliveries. Each batch is fully validated and its ledger
    persisted before any table is modified. Revalidating after a crash would treat parent rows inserted
    by the same batch as pre-existing and accept child rows that arrived before them.
    """

    def __init__(
        self,
        target: LoadTarget,
        folder: str,
        timestamp_parser: TimestampParser = day_first_time,
    ):
        super().__init__(target.spark, folder)
        self.target = target
        self.read_time = timestamp_parser

    def ledger(self, batch_id: int | None = None) -> Ledger:
        """Return the ledger for one batch, or for all batches if ``batch_id`` is omitted."""
        return Ledger(
            self.target, f"{self.folder}/ledger", batch_id, ("delivered_on date",)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self.ledger(batch_id)
        marker_path = f"{self.folder}/ledger/_judged-{batch_id}"
        is_retry = storage.exists(self.spark, marker_path)
        if not is_retry:
            storage.write_marker(
                self.spark, marker_path, self._record_verdicts(batch_df, ledger)
            )
        for name, counts in storage.read_marker(self.spark, marker_path).items():
            if counts["inserted"]:
                self._insert(name, ledger.inserted(name), is_retry)

    def result(self) -> DataFrame:
        """Return all rows inserted by the stream."""
        return union_tables(
            {name: self.ledger().inserted(name).drop("delivered_on") for name in TABLES}
        )

    def _record_verdicts(self, batch_df: DataFrame, ledger: Ledger) -> _Counts:
        counts = {}
        with cached(clean(batch_df, self.read_time)) as sales:
            tables = DimensionalModel(sales, per=["delivered_on"]).tables()
            keys = self.target.locate(TABLES, sales)
            existing_keys = run_concurrently(
                self.spark, lambda name: self.target.keys_near(name, keys), TABLES
            )

            def record_outcomes(name: str) -> dict[str, int]:
                return ledger.record(
                    name,
                    self._judge(
                        name, tables[name], existing_keys[name], ledger, counts
                    ),
                )

            for step in LOAD_STEPS:
                counts |= run_concurrently(self.spark, record_outcomes, step)
        return counts

    def _insert(self, name: str, df: DataFrame, is_retry: bool) -> None:
        if is_retry:
            missing_df = df.join(
                self.target.keys_near(name, df), list(TABLES[name].key), "left_anti"
            )
            df = storage.materialize(missing_df, "absent-rows")
            if df.isEmpty():
                return
        self.target.append(name, df.select(*TABLES[name].columns))

    def _judge(
        self,
        name: str,
        incoming_df: DataFrame,
        existing_keys: DataFrame,
        ledger: Ledger,
        counts: _Counts,
    ) -> DataFrame:
        """Assign a load outcome per key and delivery. The earliest valid row of a new key is marked for insertion.

        Parent rows are modelled from the same lines as their children, so they arrive in the same delivery.
        Only quarantined parents can be missing, so the others do not need to be read.
        """
        table = self.target.definition(name)
        delivery_date = F.col("delivered_on")
        df = table.conform(incoming_df, "delivered_on")
        violations = {"too_long": too_long(table)}
        for fk in table.foreign_keys:
            # Without a delivery date, there is no way to confirm that the parent arrived in time.
            violations[fk.violation] = delivery_date.isNull()
            if counts[fk.parent]["unfit"] or counts[fk.parent]["orphan"]:
                df = df.join(_find_missing_parents(ledger, fk), fk.column, "left")
                violations[fk.violation] |= delivery_date <= F.col(
                    f"{fk.parent}_missing_through"
                )
        df = df.join(
            existing_keys.withColumn("known", F.lit(True)), list(table.key), "left"
        )
        # A key has at most one row per delivery date, and the window reuses the partitioning of the join above.
        key_window = Window.partitionBy(*table.key)
        df = df.withColumn("reason", first_matching_rule(violations)).select(
            "*",
            F.min(delivery_date).over(key_window).alias("offered_on"),
            F.min(F.when(F.col("reason").isNull(), delivery_date))
            .over(key_window)
            .alias("admitted_on"),
        )
        outcomes = {
            "unfit": F.col("reason") == "too_long",
            "present": F.col("known") | (delivery_date > F.col("admitted_on")),
            "orphan": F.col("reason").isNotNull(),
        }
        columns = [
            *table.columns,
            delivery_date,
            first_matching_rule(outcomes).otherwise("inserted").alias("outcome"),
            "reason",
        ]
        if name in _PARENT_TABLES:
            # Tag a new key's first row with the last date the key is missing, in case that row is quarantined.
            missing_through = F.expr(
                f"IF(admitted_on > offered_on, date_sub(admitted_on, 1), {_MAX_DATE})"
            )
            is_first = F.col("known").isNull() & (delivery_date == F.col("offered_on"))
            columns.append(F.when(is_first, missing_through).alias("missing_through"))
        return self.target.apply_own_rules(name, df.select(*columns))


def _find_missing_parents(ledger: Ledger, fk: ForeignKey) -> DataFrame:
    """Return each parent key the batch initially rejected, with the last delivery date on which it is missing."""
    quarantined_df = replace(
        ledger, more_columns=("missing_through date",)
    ).quarantined(fk.parent)
    missing_df = quarantined_df.filter("missing_through IS NOT NULL")
    return missing_df.select(
        fk.column, F.col("missing_through").alias(f"{fk.parent}_missing_through")
    )
