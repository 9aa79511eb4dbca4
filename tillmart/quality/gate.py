"""Quality gate between transform and load: a batch with primary or foreign key violations is never published."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.quality.checks import (
    ALL_ORPHANS,
    NULL_KEY_ROWS,
    DUPLICATE_ROWS,
    unpivot_check_counts,
    key_findings,
    violations,
)
from tillmart.schema import TABLES, Tables
from tillmart.sources.processed import write_processed
from tillmart.sources.storage import materialize

log = logging.getLogger(__name__)


class QualityGateError(ValueError):
    """Raised when a batch fails the gate. ``failures`` maps each failed ``table.check`` to its violation count."""

    def __init__(self, failures: dict[str, int]):
        summary = ", ".join(f"{check} ({count})" for check, count in failures.items())
        super().__init__(f"The batch failed these checks: {summary}")
        self.failures = failures


def run_gate_checks(tables: Tables) -> DataFrame:
    """Return (table_name, check_name, violations, passed) for each of the eleven gate checks.

    The gate is stricter than the audit: a newly modelled order always has a customer, so a null
    customer ID counts as an unknown customer.
    """
    counts = []
    for name, table in TABLES.items():
        counts.append(violations(name, NULL_KEY_ROWS).alias(f"{name}:null_key"))
        counts.append(violations(name, DUPLICATE_ROWS).alias(f"{name}:repeated_key"))
        for fk in table.foreign_keys:
            counts.append(
                violations(fk.parent, ALL_ORPHANS).alias(f"{name}:{fk.violation}")
            )
    results = unpivot_check_counts(key_findings(tables).agg(*counts))
    name_parts = F.split("check_name", ":")
    return results.select(
        name_parts[0].alias("table_name"),
        name_parts[1].alias("check_name"),
        "violations",
        "passed",
    )


def _collect_failures(results: DataFrame) -> dict[str, int]:
    return {
        f"{row.table_name}.{row.check_name}": row.violations
        for row in results.collect()
        if not row.passed
    }


def enforce_quality_gate(tables: Tables) -> None:
    """Run the gate checks and, if any fail, raise ``QualityGateError`` listing every failure."""
    if failures := _collect_failures(run_gate_checks(tables)):
        raise QualityGateError(failures)


def publish_if_valid(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """Write the tables to ``folder`` only if every check passes; return the check results either way."""
    results = materialize(run_gate_checks(tables), "gate")
    if failures := _collect_failures(results):
        log.warning("Nothing published to %s; failed checks: %s", folder, failures)
    else:
        write_processed(spark, tables, folder)
    return results
