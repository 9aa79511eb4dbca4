"""The audit job: run the twelve data quality checks and save the findings. Input tables are never modified."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators.frames import union_with_label
from tillmart.quality import checks
from tillmart.schema import Tables
from tillmart.sources.storage import materialize, write_tables


def run_audit(
    spark: SparkSession, layers: Mapping[str, Tables], output_dir: str
) -> DataFrame:
    """Audit the four tables in each layer and return the results.

    Writes ``results``, ``repeated_keys`` and ``missing_parents`` under ``output_dir``. All three are derived
    from the same key findings, so each table's keys are shuffled only once.
    """
    findings = union_with_label(
        {layer: checks.key_findings(tables) for layer, tables in layers.items()},
        "layer",
    )
    findings = materialize(findings, "key-findings")
    results = {
        layer: checks.audit(tables, findings.filter(F.col("layer") == layer))
        for layer, tables in layers.items()
    }
    outputs = {
        "results": union_with_label(results, "layer"),
        "repeated_keys": findings.filter("holders > 1")
        .drop("null_key", "children")
        .withColumnRenamed("holders", "cnt"),
        "missing_parents": checks.missing_parents(findings),
    }
    return write_tables(spark, outputs, output_dir)["results"]
