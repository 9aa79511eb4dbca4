"""Named queries that run the jobs on a dataset directory and write their outputs to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.audit import run_audit
from tillmart.plans.end_to_end import run_end_to_end, run_from_files
from tillmart.plans.extract import run_extract
from tillmart.plans.history import read_run_history
from tillmart.plans.load import run_load
from tillmart.plans.reporting import publish_reports
from tillmart.plans.transform import run_transform
from tillmart.schema import SUMMED_QUANTITY_TYPE, union_tables
from tillmart.sources.archive import restore_files
from tillmart.sources.dataset import read_archive, read_mart, read_staged, table_path
from tillmart.sources.storage import make_scratch_folder


def extract_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the archived CSV files from a directory and report the missing values per column.

    Profiles the raw files before any cleaning. Returns one row per required column; rejected files and overlong
    records are excluded.
    """
    work_dir = make_scratch_folder(spark, "extract")
    return run_extract(
        spark,
        restore_files(read_archive(spark, dataset), f"{work_dir}/drop"),
        f"{work_dir}/output",
    )


def transform_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Transform the archived CSV files into the four processed tables and return their union.

    Records are cleaned, modelled and validated for key uniqueness and referential integrity. ``table_name``
    identifies the table each row belongs to.
    """
    work_dir = make_scratch_folder(spark, "transform")
    return union_tables(
        run_transform(
            spark,
            restore_files(read_archive(spark, dataset), f"{work_dir}/drop"),
            f"{work_dir}/output",
        )
    )


def quality_audit_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the twelve data quality checks on the mart and on the staged batch.

    Returns one row per layer and check. Unlike the quality gate, the audit reports failed checks without raising.
    """
    layers = {"mart": read_mart(spark, dataset), "staged": read_staged(spark, dataset)}
    return run_audit(spark, layers, make_scratch_folder(spark, "audit"))


def analytics_job(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish the nine standard reports and return their control totals.

    Returns one row per written report, with its row count and the sum of its control column, which consumers can
    use to reconcile their copy.
    """
    return publish_reports(
        read_mart(spark, dataset), make_scratch_folder(spark, "reports")
    )
