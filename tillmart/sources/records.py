"""Read CSV files as chunks: consecutive, complete text records along with their file's header.

Spark's CSV source applies one header to all files, cannot number records, and reads each file in a single task
when fields may contain line breaks. Instead, Spark's text source splits and reads the files, and the lines are
grouped into blocks. A block may start inside a quoted field, so each is summarised for both initial quote states,
and a pass over a file's summaries resolves the actual state. The few records that span blocks are stitched
together separately.

A chunk has the columns ``file_name`` (the path relative to the source folder), ``header`` (null if the file has no
records), ``first_record_no`` (the header is record 0), ``records`` and ``unclosed_quote`` (whether the chunk holds
only the start of an unterminated record).
"""

from __future__ import annotations

import codecs
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions import csv_text
from tillmart.operators.frames import (
    repartition_for_fanout,
    union_all,
    with_columns_evaluated_once,
)
from tillmart.sources.storage import materialize, qualify_path, require_path

ENCODING = "ISO-8859-1"

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# A task processes one block at a time, but holds several copies of it in memory.
LINES_PER_BLOCK = 20_000

_BLOCK_KEY = ["file_name", "split", "part"]


def read_chunks(
    spark: SparkSession, source: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Read ``source`` as chunks. It may be a single file or a folder, which is read recursively."""
    require_path(spark, source)
    text_df = spark.read.options(**TEXT_OPTIONS).text(source)
    blocks = _materialize_blocks(with_file_metadata(text_df), source, lines_per_block)
    return _pieces(blocks).unionByName(
        empty_file_chunks(
            _list_file_names(text_df, source).join(blocks, "file_name", "left_anti")
        )
    )


def lines_to_chunks(
    lines: DataFrame, source: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Convert lines to chunks.

    ``lines`` must be the unshuffled output of ``with_file_metadata`` and cover complete files from ``source``.
    """
    return _pieces(_materialize_blocks(lines, source, lines_per_block))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file URI, file size and split offset to each line of a batch or streaming text source."""
    metadata_exprs = (
        "_metadata.file_path AS uri",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS split",
    )
    return text_df.selectExpr("value", *metadata_exprs)


def empty_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``file_name`` of each zero-byte file. Spark lists these files but produces no rows for them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    non_empty_files = files.select(
        _relative_file_name(spark, F.col("_metadata.file_path"), source)
    )
    return _list_file_names(files, source).join(
        non_empty_files, "file_name", "left_anti"
    )


def empty_file_chunks(files: DataFrame) -> DataFrame:
    """Build one placeholder chunk with a null header for each empty file."""
    placeholder_exprs = (
        "string(NULL) AS header",
        "0L AS first_record_no",
        "array(string(NULL)) AS records",
    )
    return files.selectExpr("file_name", *placeholder_exprs, "false AS unclosed_quote")


def _list_file_names(files: DataFrame, source: str) -> DataFrame:
    spark = files.sparkSession
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    return uris.select(_relative_file_name(spark, F.col("uri"), source))


def _relative_file_name(spark: SparkSession, uri: Column, source: str) -> Column:
    depth = (
        urlsplit(qualify_path(spark, source).replace("?", "_"), allow_fragments=False)
        .path.rstrip("/")
        .count("/")
    )
    relative_path = F.regexp_replace(
        uri, f"^[^/]*(?://[^/]*)?+(?:/[^/]+){{0,{depth}}}/", ""
    )
    # A plus sign is literal in a URI path, so escape it to stop url_decode from turning it into a space.
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _concat_in_order(order_by: str, text_col: str, separator: str) -> Column:
    return F.array_join(
        F.expr(f"sort_array(collect_list(struct({order_by}, {text_col}))).{text_col}"),
        separator,
    )


def _has_unclosed_quote(records_col: str) -> Column:
    return csv_text.ends_in_quotes(F.try_element_at(records_col, F.lit(-1))).eqNullSafe(
        True
    )


def _materialize_blocks(
    lines: DataFrame, source: str, lines_per_block: int
) -> DataFrame:
    """Materialize each block's text with summaries for both initial states: outside and inside quotes."""
    # A single task reads a split's lines in order, so monotonically increasing IDs preserve that order.
    numbered_lines = lines.withColumn("line", F.monotonically_increasing_id())
    numbered_lines = numbered_lines.withColumn(
        "part", F.expr(f"line DIV {lines_per_block}")
    )
    text = F.concat(
        F.decode(_concat_in_order("line", "value", "\n").cast("binary"), ENCODING),
        F.lit("\n"),
    )
    blocks = repartition_for_fanout(numbered_lines, "uri", "split", "part").groupBy(
        "uri", "file_size", "split", "part"
    )
    parsed_blocks = with_columns_evaluated_once(
        blocks.agg(text.alias("text")),
        from_outside=csv_text.records(F.col("text")),
        from_inside=csv_text.records(F.concat(F.lit('"'), "text")),
    )
    summaries = parsed_blocks.select(
        _relative_file_name(lines.sparkSession, F.col("uri"), source),
        *("file_size", "split", "part", "text"),
        F.length("text").alias("bytes"),
        F.get("from_outside", 0).alias("opening"),
        _has_unclosed_quote("from_outside").alias("open_if_outside"),
        _has_unclosed_quote("from_inside").alias("open_if_inside"),
        F.size("from_outside").alias("records_if_outside"),
        (F.size("from_inside") - 1).alias("records_if_inside"),
    )
    return materialize(summaries, "csv-blocks")


def _resolve_quote_states(blocks: DataFrame) -> DataFrame:
    """Resolve each block's start and end quote states (``inside``, ``ends_inside``) and which records start in it.

    A block whose end state is the same for both initial states resets the state. Any other block
    either toggles or preserves it. The windows operate on one row per block.
    """
    file_window = Window.partitionBy("file_name").orderBy("split", "part")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flips_at_last_reset = F.max(
        F.expr("IF(open_if_outside = open_if_inside, flips, NULL)")
    ).over(preceding_window)
    # The text source strips the UTF-8 BOM. Restore it, since it shows that the file uses a different encoding.
    stripped_bom = F.when(
        F.col("file_size") > F.sum("bytes").over(full_window),
        codecs.BOM_UTF8.decode(ENCODING),
    )
    resolved = (
        blocks.withColumn("flips", F.count_if("open_if_outside").over(preceding_window))
        .withColumn(
            "inside",
            (F.col("flips") - F.coalesce(flips_at_last_reset, F.lit(0))) % 2 == 1,
        )
        .withColumn(
            "ends_inside", F.expr("IF(inside, open_if_inside, open_if_outside)")
        )
        .withColumn(
            "count", F.expr("IF(inside, records_if_inside, records_if_outside)")
        )
        .withColumn(
            "first_record_no",
            F.coalesce(F.sum("count").over(preceding_window), F.lit(0)),
        )
    )
    first_record = F.max(F.expr("IF(first_record_no = 0, opening, NULL)")).over(
        full_window
    )
    return resolved.select(
        *_BLOCK_KEY,
        *("inside", "ends_inside", "count", "first_record_no"),
        F.concat(stripped_bom.otherwise(""), first_record).alias("header"),
        F.when(
            F.last("ends_inside").over(full_window),
            F.sum("count").over(full_window) - 1,
        ).alias("unclosed_record"),
        (F.row_number().over(file_window) == 1).alias("is_first"),
    )


def _pieces(blocks: DataFrame) -> DataFrame:
    quote_states = materialize(_resolve_quote_states(blocks), "csv-readings")
    parsed_blocks = with_columns_evaluated_once(
        blocks.select(*_BLOCK_KEY, "text").join(quote_states, _BLOCK_KEY),
        found=csv_text.records(F.expr("""concat(IF(inside, '"', ''), text)""")),
    )
    block_chunks = parsed_blocks.filter("header IS NOT NULL").selectExpr(
        *("file_name", "header", "first_record_no", "false AS unclosed_quote"),
        "slice(found, 1 + int(inside), greatest(count - int(ends_inside), 0)) AS records",
    )
    stitched_chunks = materialize(_stitch_split_records(parsed_blocks), "csv-records")
    stitched_headers = stitched_chunks.filter("first_record_no = 0").selectExpr(
        "file_name", "records[0] AS long_header"
    )
    chunks = block_chunks.unionByName(stitched_chunks).join(
        stitched_headers, "file_name", "left"
    )
    chunks = chunks.withColumn("header", F.coalesce("long_header", "header")).drop(
        "long_header"
    )
    return union_all(
        [chunks, empty_file_chunks(quote_states.filter("is_first AND header IS NULL"))]
    )


def _stitch_split_records(parsed_blocks: DataFrame) -> DataFrame:
    """Build a chunk for each record that crosses a block boundary. Unterminated records keep only their start."""
    continuation_fragment = "inside AND NOT first_record_no - 1 <=> unclosed_record, first_record_no - 1, substr(found[0], 2)"
    start_fragment = (
        "ends_inside AND count > 0, first_record_no + count - 1, element_at(found, -1)"
    )
    return (
        parsed_blocks.filter("inside OR ends_inside")
        .selectExpr(
            *_BLOCK_KEY,
            "header",
            "unclosed_record",
            f"stack(2, {continuation_fragment}, {start_fragment}) AS (is_cut, number, text)",
        )
        .filter("is_cut")
        .withColumns(
            {
                "first_record_no": F.col("number"),
                "unclosed_quote": F.expr("number <=> unclosed_record"),
            }
        )
        .groupBy("file_name", "header", "first_record_no", "unclosed_quote")
        .agg(F.array(_concat_in_order("split, part", "text", "")).alias("records"))
    )
