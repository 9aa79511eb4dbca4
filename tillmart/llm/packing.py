"""Pack documents into fixed-capacity sequences using hierarchical residual best-fit bin packing.

Items are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly
full bins are finalized. Underfilled bins from several groups become the items of a best-fit pass at the next tree
level, until one group remains. Packing uses only item ids and lengths; payloads are joined back at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm.corpus import nest_row, byte_slices, unnest_row
from tillmart.llm.runtime import map_groups, count_partitions
from tillmart.llm.tokens import ID_TYPE, pack_ids, token_ids
from tillmart.sources.storage import materialize


def split_into_chunks(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, token_ids). Null or empty text yields only ``end_id``. Duplicate rows
    and rows with a null doc_id are kept. Other columns are ignored.
    """
    bytes_per_token = ID_TYPE.itemsize
    ids = F.concat(
        token_ids(docs.sparkSession, F.col("text"), tokenizer_file),
        F.lit(pack_ids([end_id])),
    )
    chunks = byte_slices("ids", capacity * bytes_per_token, capacity * bytes_per_token)
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select("doc_id", F.posexplode(chunks).alias("piece", "token_ids"))
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(token_ids) DIV {bytes_per_token} AS length",
            "token_ids",
        )
    )


def pack(
    items: DataFrame,
    capacity: int,
    *,
    min_fill_ratio: float = 0.995,
    items_per_group: int = 16_384,
    fan_in: int = 16,
) -> DataFrame:
    """Pack rows by ``length`` into gapless sequences of at most ``capacity``, adding ``sequence_id`` and ``offset``.

    Bins that reach ``min_fill_ratio`` are finalized; the remaining bins of every ``fan_in`` groups are repacked
    together at the next level. Each row, including duplicates, is assigned exactly once, and ties in length are
    broken arbitrarily. A null length counts as 0, and a row longer than ``capacity`` gets its own sequence.
    Empty input returns an empty DataFrame.
    """
    if capacity < 1 or not 2 <= fan_in <= items_per_group:
        raise ValueError(
            "capacity must be positive, and fan_in between 2 and items_per_group"
        )
    size = F.greatest(F.col("length").cast("long"), F.lit(0)).alias("size")
    indexed_items = materialize(
        nest_row(items, F.monotonically_increasing_id().alias("item"), size), "items"
    )
    num_groups = count_partitions(indexed_items.count(), items_per_group)
    pending = indexed_items.select(
        "item", "size", F.pmod(F.xxhash64("item"), F.lit(num_groups)).alias("group")
    )
    pack_group = partial(
        _pack_group,
        capacity=capacity,
        full=capacity * min_fill_ratio,
        most_open=items_per_group // fan_in,
    )
    levels = []
    while True:
        assignments = map_groups(
            pending,
            ["group"],
            pack_group,
            "group long, item long, bin long, offset long, open_load long",
        )
        if num_groups == 1:
            break
        levels.append(materialize(assignments, "bins"))
        open_bins = levels[-1].filter("open_load IS NOT NULL")
        pending = open_bins.selectExpr(
            "bin AS item", "open_load AS size", f"group DIV {fan_in} AS group"
        )
        num_groups = count_partitions(num_groups, fan_in)
    for level in reversed(levels):
        parent_bins = assignments.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS shift"
        )
        assignments = level.join(parent_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return unnest_row(
        indexed_items.join(assignments, "item"),
        sequence_id=F.col("bin"),
        offset=F.col("offset"),
    )


def concat_in_order(order_col: str, value_col: str) -> Column:
    """Return an aggregate that concatenates the binary ``value_col`` in ascending order of ``order_col``."""
    sorted_values = (
        f"array_sort(collect_list(struct({order_col}, {value_col}))).{value_col}"
    )
    return F.expr(
        f"cast(array_join(cast({sorted_values} AS array<string>), '') AS binary)"
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into (sequence_id, token_ids, contents); ``contents`` lists each chunk's position."""
    contents = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
    )
    ids = concat_in_order("offset", "token_ids")
    return chunks.groupBy("sequence_id").agg(
        ids.alias("token_ids"), contents.alias("contents")
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in, and return the items' bin ids and offsets.

    A bin's id is the index of its first item.
    """
    bins, offsets = [], []
    bins_by_free_space: list[tuple[int, int]] = []
    for item_idx, size in enumerate(sizes):
        best_idx = bisect_left(bins_by_free_space, (size, 0))
        free_space, bin_id = (
            bins_by_free_space.pop(best_idx)
            if best_idx < len(bins_by_free_space)
            else (capacity, item_idx)
        )
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        insort(bins_by_free_space, (free_space - size, bin_id))
    return bins, offsets


def _pack_group(rows: pa.Table, capacity: int, full: float, most_open: int) -> pa.Table:
    """Pack one group with best-fit decreasing, setting ``open_load`` on the first item of each bin left open.

    Only the ``most_open`` emptiest underfilled bins stay open for the next level, so group size does not grow with
    tree height. At most one bin per group is half full or less, and it is always among them.
    """
    rows = rows.sort_by([("size", "descending"), ("item", "ascending")])
    items = rows["item"].to_numpy()
    sizes = rows["size"].to_numpy()
    bins, offsets = map(np.array, pack_best_fit(sizes.tolist(), capacity))
    loads = np.bincount(bins, sizes, len(items)).astype(np.int64)
    underfilled = np.flatnonzero((bins == np.arange(len(items))) & (loads < full))
    is_final = np.ones(len(items), bool)
    is_final[underfilled[np.argsort(loads[underfilled], kind="stable")[:most_open]]] = (
        False
    )
    assignments = {
        "item": items,
        "bin": items[bins],
        "offset": offsets,
        "open_load": pa.array(loads, mask=is_final),
    }
    return pa.table({"group": rows["group"], **assignments})
