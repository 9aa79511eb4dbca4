"""Helpers for running NumPy code on executors and limiting the disk usage of multi-step operators."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, suppress
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators.frames import repartition_for_fanout
from tillmart.sources import storage

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Processing a text batch allocates intermediate arrays about 20x its size.
MAX_BATCH_BYTES = 4 << 20

Result = TypeVar("Result")

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()
_gc_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set the Arrow batch byte limit unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, MAX_BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            code_dir = storage.make_application_folder(spark, "code")
            archive_path = f"{code_dir}/{code_dir.rpartition('/')[2]}.zip"
            storage.write_file_atomically(spark, archive_path, _zip_package())
            spark.sparkContext.addPyFile(archive_path)
            _prepared_contexts.add(spark.sparkContext)


def _zip_package() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()


def _release_unused_memory(result: Result) -> Result:
    """Release unused memory to the OS, since workers are reused across tasks. Return ``result`` unchanged."""
    pa.default_memory_pool().release_unused()
    # NumPy uses the same allocator as the system pool.
    pa.system_memory_pool().release_unused()
    return result


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], kind: str
) -> Callable[..., Column]:
    """Wrap ``func`` in a vectorized Arrow UDF with return type ``kind``."""
    prepare_workers(spark)
    return F.arrow_udf(lambda values: _release_unused_memory(func(values)), kind)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(_release_unused_memory, func(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    return (
        repartition_for_fanout(df, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda table: _release_unused_memory(func(table)), schema)
    )


def count_partitions(total: int | None, partition_size: int) -> int:
    """Return ``total / partition_size`` rounded up, with a minimum of one partition."""
    return max(1, -(-(total or 0) // partition_size))


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of finished jobs' shuffle files, which Spark only removes after a garbage collection."""
    # Spark's listeners keep a reference to the latest query, so run an empty one first to replace it.
    spark.range(0).collect()
    _collect_garbage(spark)
    _trim_native_memory(spark)


def _collect_garbage(spark: SparkSession) -> None:
    """Run a full GC, temporarily lowering MaxHeapFreeRatio to shrink the heap unless the deployment has set it.

    By default the JVM retains a heap over 3x the live data, which grows as Spark accumulates execution history.
    """
    jvm = spark._jvm
    max_free_option = "MaxHeapFreeRatio"
    with _gc_lock, ExitStack() as stack:
        # Not every JVM has these options.
        with suppress(Py4JError):
            bean_class = jvm.java.lang.Class.forName(
                "com.sun.management.HotSpotDiagnosticMXBean"
            )
            bean = jvm.java.lang.management.ManagementFactory.getPlatformMXBean(
                bean_class
            )
            original = bean.getVMOption(max_free_option)
            if original.getOrigin().name() in ("DEFAULT", "MANAGEMENT"):
                bean.setVMOption(
                    max_free_option, bean.getVMOption("MinHeapFreeRatio").getValue()
                )
                stack.callback(bean.setVMOption, max_free_option, original.getValue())
        jvm.System.gc()


def _trim_native_memory(spark: SparkSession) -> None:
    """Return freed native memory, mostly left over from compilation, to the OS if the JVM supports it."""
    jvm = spark._jvm
    java_class = spark._jvm.Class
    new_array = spark.sparkContext._gateway.new_array
    with suppress(Py4JError):
        bean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        args_by_type = {
            "javax.management.ObjectName": bean_name,
            "java.lang.String": "systemTrimNativeHeap",
            "[Ljava.lang.Object;": None,
            "[Ljava.lang.String;": None,
        }
        arg_types = new_array(java_class, len(args_by_type))
        arg_values = new_array(jvm.Object, len(args_by_type))
        for i, (type_name, value) in enumerate(args_by_type.items()):
            arg_types[i], arg_values[i] = java_class.forName(type_name), value
        # Py4J resolves methods on the concrete class, so look this one up on the public interface via reflection.
        method = java_class.forName("javax.management.MBeanServer").getMethod(
            "invoke", arg_types
        )
        method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arg_values,
        )


def materialize_and_free_shuffle(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize a step with a corpus-sized shuffle and release its shuffle files before the next step starts."""
    materialized = storage.materialize(df, step_name)
    release_shuffles(df.sparkSession)
    return materialized


def materialize_and_clean_up(
    spark: SparkSession, step_name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then clean up its intermediate tables and shuffle files."""
    output_dir = storage.make_scratch_folder(spark, step_name)
    with storage.scratch_scope(spark, step_name):
        result = storage.write_table(compute(), f"{output_dir}/rows")
    release_shuffles(spark)
    return result
