"""Exact substring deduplication with suffix arrays: remove passages that occur in an earlier document.

A *window* is a substring of ``min_length`` bytes within one document. It is a duplicate if it also occurs in a
document with a smaller doc_id. Every byte covered by a duplicate window is removed.

1. The corpus is hash-partitioned into shards. Each shard finds its local duplicates with suffix and LCP arrays.
2. Merging all pairs of shards would be quadratic, so a window is only compared with its potential duplicates.
   Its *anchor* (minimizer) is the minimum hash of its fixed-length substrings; equal windows have equal anchors.
   Each shard's distinct anchors are shuffled, and those found in multiple shards get a *route* (a shuffle key).
   Adjacent windows usually share a route, so they are shuffled as whole passages.
3. Passages are hash-partitioned by route into *zones*. Each zone's suffix arrays are merged by binary search.
4. Hot anchors are salted across several zones to limit skew. Their remaining windows, one copy per zone, are
   repartitioned by window hash and merged again.

Hashes only decide where bytes are compared, so a collision adds work but never changes the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    splitmix64_hash,
)
from tillmart.llm.corpus import (
    IDENTITY_COLUMNS,
    nest_row,
    byte_slices,
    build_identity_columns,
    unnest_row,
)
from tillmart.llm.runtime import (
    materialize_and_clean_up,
    map_groups,
    count_partitions,
    prepare_workers,
    materialize_and_free_shuffle,
)
from tillmart.llm.suffix_array import (
    MAX_TEXT_BYTES,
    find_first_occurrences,
    sliding_view,
)
from tillmart.operators.frames import (
    repartition_for_fanout,
    union_all,
    with_columns_evaluated_once,
)
from tillmart.sources.storage import materialize

# Rows with a null route are spans to remove. The others are candidate passages to shuffle to a zone.
FINDINGS_SCHEMA = (
    "doc long, version long, start long, length long, route long, content binary"
)

# Route bit flags: ROUTED is set on every route, SALTED only on routes of salted anchors.
ROUTED, SALTED = 2, 1

# Anchors that first occur in the same block of this many bytes share a route.
ROUTE_BYTES = 4096

# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PartitionSizes:
    """Partition size settings. These affect performance only, not the result."""

    shard_bytes: int = 1 << 19
    zone_bytes: int = 1 << 21
    shards_per_bucket: int = 24
    uses_per_route: int = 4096

    @property
    def chunk_bytes(self) -> int:
        """Size above which a text is split across shards, in chunks that overlap so that no window is lost."""
        return max(self.shard_bytes // 16, 1)

    @property
    def array_bytes(self) -> int:
        """Size above which text is split across multiple suffix arrays."""
        return 2 * self.shard_bytes


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_bytes``, ``spans`` and ``kept_bytes`` columns.

    ``spans`` are the maximal removed byte ranges (start, end) of the UTF-8 text, and ``kept_bytes`` holds exactly
    the remaining bytes. ``text`` also drops partial characters at span boundaries. Duplicates are detected on the
    original input, and repeats within one doc_id are kept. Null text stays null and counts as zero bytes. Duplicate
    rows all get the same result. Empty input gives empty output. Other columns are passed through.
    """
    spans = materialize_and_clean_up(
        docs.sparkSession,
        "repeats",
        lambda: _find_duplicate_spans(docs, min_length, sizes),
    )
    rows = with_columns_evaluated_once(
        nest_row(docs, *build_identity_columns()).join(
            spans, list(IDENTITY_COLUMNS), "left"
        ),
        content=F.expr("binary(coalesce(row.text, ''))"),
        removed=F.expr("coalesce(spans, array())"),
    )

    def build_retained_text_sql(start: str, end: str) -> str:
        slice_sql = f"(start, end) -> string(substring(bytes, int({start}) + 1, int({end} - {start})))"
        gaps_sql = "array_prepend(removed.end, 0L), array_append(removed.start, bigint(length(content)))"
        return f"transform(array(content), bytes -> array_join(zip_with({gaps_sql}, {slice_sql}), ''))[0]"

    is_char_boundary = (
        "place -> substring(bytes, int(place) + 1, 1) NOT BETWEEN X'80' AND X'BF'"
    )
    next_boundary = f"array_min(filter(sequence(start, start + 3), {is_char_boundary}))"
    prev_boundary = (
        f"array_max(filter(sequence(greatest(end - 3, 0), end), {is_char_boundary}))"
    )
    return unnest_row(
        rows,
        text=F.expr(
            f"if(spans IS NULL, row.text, {build_retained_text_sql(next_boundary, prev_boundary)})"
        ),
        n_bytes=F.expr("bigint(length(content))"),
        spans=F.col("removed"),
        kept_bytes=F.expr(
            f"if(spans IS NULL, content, binary({build_retained_text_sql('start', 'end')}))"
        ),
    )


def _find_duplicate_spans(
    docs: DataFrame, min_length: int, sizes: PartitionSizes
) -> DataFrame:
    """Merge overlapping or adjacent duplicate ranges into one ``spans`` array per affected document."""
    doc_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _find_duplicate_ranges(docs, min_length, sizes)
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*IDENTITY_COLUMNS, "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.array_sort(F.collect_list("range")).alias("spans"))
    )


def _find_duplicate_ranges(
    docs: DataFrame, min_length: int, sizes: PartitionSizes
) -> DataFrame:
    if (
        min_length < 2
        or sizes.array_bytes + sizes.chunk_bytes + min_length > MAX_TEXT_BYTES
    ):
        raise ValueError(
            "min_length must be at least 2, and shards small enough for a suffix array"
        )
    findings = [
        materialize_and_free_shuffle(
            _search_shards(docs, min_length, sizes), "findings"
        )
    ]
    search_zone = partial(_search_zone, min_length=min_length, sizes=sizes)
    while (
        pending_bytes := (pending := findings[-1].filter("route IS NOT NULL"))
        .agg(F.sum("length"))
        .first()[0]
    ):
        zoned = pending.withColumn(
            "zone",
            F.pmod(
                F.xxhash64("route"),
                F.lit(count_partitions(pending_bytes, sizes.zone_bytes)),
            ),
        )
        findings.append(
            materialize(
                map_groups(zoned, ["zone"], search_zone, FINDINGS_SCHEMA), "findings"
            )
        )
    return (
        union_all(findings)
        .filter("route IS NULL")
        .selectExpr(*IDENTITY_COLUMNS, "start", "start + length AS end")
    )


def _search_shards(
    docs: DataFrame, min_length: int, sizes: PartitionSizes
) -> DataFrame:
    """Find each shard's local duplicates and the passages to compare across shards.

    Routes are materialized first so that the anchor shuffle is freed before the search.
    """
    texts = docs.select(
        *build_identity_columns(), F.expr("binary(string(text)) AS content")
    )
    texts = texts.filter(F.length("content") >= min_length)
    num_shards = count_partitions(
        texts.agg(F.sum(F.length("content"))).first()[0], sizes.shard_bytes
    )
    slices = byte_slices(
        "content",
        sizes.chunk_bytes,
        sizes.chunk_bytes + min_length - 1,
        shortest=min_length,
    )
    chunks = texts.select(
        *IDENTITY_COLUMNS, F.posexplode(slices).alias("chunk", "content")
    )
    chunks = chunks.selectExpr(
        *IDENTITY_COLUMNS, f"chunk * {sizes.chunk_bytes}L AS start", "content"
    )
    chunks = chunks.withColumn(
        "shard", F.expr(f"pmod(xxhash64(doc, version, start), {num_shards})")
    )
    # Duplicate rows would all hash to the same shard and cause skew.
    shards = repartition_for_fanout(chunks, "shard").dropDuplicates(
        ["shard", *IDENTITY_COLUMNS, "start"]
    )

    prepare_workers(docs.sparkSession)
    shard_anchors = shards.groupBy("shard").applyInArrow(
        lambda rows: _list_anchors(
            rows,
            min_length,
            buckets=count_partitions(num_shards, sizes.shards_per_bucket),
        ),
        "bucket long, shard long, anchors binary, stretches binary, uses binary",
    )
    assign_routes = partial(_assign_routes, uses_per_route=sizes.uses_per_route)
    routes = map_groups(
        shard_anchors,
        ["bucket"],
        assign_routes,
        "asker long, anchors binary, routes binary",
    )
    return (
        shards.groupBy("shard")
        .cogroup(
            repartition_for_fanout(
                materialize_and_free_shuffle(routes, "routes"), "asker"
            ).groupBy("asker")
        )
        .applyInArrow(
            lambda rows, route_lookup: _search_shard(
                rows, route_lookup, min_length, sizes
            ),
            FINDINGS_SCHEMA,
        )
    )


class PassageBuffer:
    """Rows (doc, version, start, content) concatenated in doc order. Masks and hashes have one entry per byte."""

    def __init__(self, rows: pa.Table, min_length: int) -> None:
        self.rows = rows.sort_by(
            [(name, "ascending") for name in (*IDENTITY_COLUMNS, "start")]
        )
        self.min_length = min_length
        self.text, self.borders = flatten_bytes(self.rows["content"])
        window_counts = np.diff(self.borders) - (min_length - 1)
        run_lengths = np.column_stack(
            [window_counts, np.full_like(window_counts, min_length - 1)]
        )
        self.is_window = np.repeat(
            np.tile([True, False], len(window_counts)), run_lengths.ravel()
        )

    def per_byte(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(self.borders))

    def hashes(self, length: int) -> np.ndarray:
        """Hash the ``length`` bytes starting at each position."""
        hashed_bytes = min(length, 8)
        hashes = sliding_view(self.text, "<u8") << (64 - 8 * hashed_bytes)
        hashes ^= hashes >> 32
        while hashed_bytes < length:
            step = min(hashed_bytes, length - hashed_bytes)
            hashes[:-step] += hashes[step:] * pow(
                _HASH_MULTIPLIER, hashed_bytes, 1 << 64
            )
            hashed_bytes += step
        hashes *= _HASH_MULTIPLIER
        return hashes

    def anchor_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode the window anchors as (anchors, run boundaries). Runs without windows get anchor 0."""
        anchor_length = self.min_length * 3 // 5
        hashes_per_window = self.min_length - anchor_length + 1
        min_hashes, width = self.hashes(anchor_length), 1
        scratch = min_hashes.copy()
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            np.minimum(min_hashes[:-step], min_hashes[step:], out=scratch[:-step])
            min_hashes, scratch, width = scratch, min_hashes, width + step
        boundaries = find_run_boundaries(min_hashes, self.is_window)
        return (splitmix64_hash(min_hashes[boundaries[:-1]]) | 1) * self.is_window[
            boundaries[:-1]
        ], boundaries

    def repeated(self, array_bytes: int) -> np.ndarray:
        """Return a mask of the positions whose window also occurs in a passage with a smaller ``doc``."""
        array_offsets = self.borders[
            find_run_boundaries(self.borders[:-1] // array_bytes)
        ]
        doc_offsets = self.borders[find_run_boundaries(self.rows["doc"].to_numpy())]
        doc_starts = np.repeat(doc_offsets[:-1].astype(np.int32), np.diff(doc_offsets))
        return (
            find_first_occurrences(
                self.text, self.is_window, self.min_length, array_offsets
            )
            < doc_starts
        )

    def findings(self, is_duplicate: np.ndarray, routes: np.ndarray) -> pa.Table:
        """Return a span per run of duplicate windows, and a passage per run of other windows that share a route."""
        routes = routes * (self.is_window & ~is_duplicate)
        boundaries = find_run_boundaries(routes, is_duplicate)
        should_emit = (routes[boundaries[:-1]] > 0) | is_duplicate[boundaries[:-1]]
        starts = boundaries[:-1][should_emit]
        lengths = np.diff(boundaries)[should_emit] + self.min_length - 1
        row_indices = np.searchsorted(self.borders, starts, "right") - 1
        payload_lengths = lengths * ~is_duplicate[starts]
        return pa.table(
            {
                **{
                    name: self.rows[name].take(row_indices) for name in IDENTITY_COLUMNS
                },
                "start": self.rows["start"].to_numpy()[row_indices]
                + starts
                - self.borders[row_indices],
                "length": lengths,
                "route": pa.array(
                    routes[starts].astype(np.int64), mask=is_duplicate[starts]
                ),
                "content": to_binary_array(
                    self.text[concat_ranges(starts, payload_lengths)],
                    lengths_to_offsets(payload_lengths),
                ),
            }
        )


def _column_to_numpy(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return flatten_bytes(rows[name])[0].view(kind)


def _hashes_to_routes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 34 << 2 | ROUTED).astype(np.uint32)


def _list_anchors(rows: pa.Table, min_length: int, buckets: int) -> pa.Table:
    """List a shard's distinct anchors by bucket, each with the block of its first occurrence and its count."""
    anchors, boundaries = PassageBuffer(rows, min_length).anchor_runs()
    is_valid = anchors > 0
    anchors, first_indices, counts = np.unique(
        anchors[is_valid], return_index=True, return_counts=True
    )
    bucket_ids = ((anchors >> 32) * buckets >> 32).astype(np.int64)
    offsets = find_run_boundaries(bucket_ids)
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "shard": pa.repeat(rows["shard"][0], len(offsets) - 1),
            "anchors": to_binary_array(anchors, offsets),
            "stretches": to_binary_array(
                (boundaries[:-1][is_valid][first_indices] // ROUTE_BYTES).astype(
                    np.uint8
                ),
                offsets,
            ),
            "uses": to_binary_array(
                np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
            ),
        }
    )


def _assign_routes(rows: pa.Table, uses_per_route: int) -> pa.Table:
    """Assign routes to a bucket's anchors that occur in multiple shards, and return them grouped by shard."""
    rows = rows.sort_by("shard")
    content, offsets = flatten_bytes(rows["anchors"])
    anchors = content.view(np.uint64)
    offsets = offsets // 8
    # Sorting the anchors' low bits packed with their indices is much faster than an argsort.
    index_bits = len(anchors).bit_length()
    sorted_keys = np.sort(
        anchors << index_bits | np.arange(len(anchors), dtype=np.uint64)
    )
    counts = np.diff(find_run_boundaries(sorted_keys >> index_bits))
    shared_indices = (
        sorted_keys[np.repeat(counts > 1, counts)] & ((1 << index_bits) - 1)
    ).astype(np.int64)
    counts = counts[counts > 1]
    group_offsets = lengths_to_offsets(counts)

    first_indices = shared_indices[group_offsets[:-1]]
    origin_keys = rows["shard"].to_numpy()[
        np.searchsorted(offsets, first_indices, "right") - 1
    ]
    origin_keys = splitmix64_hash(
        origin_keys << 8 | _column_to_numpy(rows, "stretches", np.uint8)[first_indices]
    )
    cumulative_uses = lengths_to_offsets(
        _column_to_numpy(rows, "uses", np.uint16)[shared_indices]
    )
    salts = (
        (cumulative_uses[:-1] - np.repeat(cumulative_uses[group_offsets[:-1]], counts))
        // uses_per_route
    ).astype(np.uint64)
    is_salted = np.repeat(salts[group_offsets[1:] - 1] > 0, counts)

    routes = np.zeros(len(anchors), np.uint32)
    routes[shared_indices] = (
        _hashes_to_routes(splitmix64_hash(np.repeat(origin_keys, counts) + salts))
        | is_salted * SALTED
    )
    routed = np.flatnonzero(routes)
    shard_offsets = np.searchsorted(routed, offsets)
    columns = {
        "anchors": to_binary_array(anchors[routed], shard_offsets),
        "routes": to_binary_array(routes[routed], shard_offsets),
    }
    return pa.table({"asker": rows["shard"], **columns}).filter(
        np.diff(shard_offsets) > 0
    )


def _search_shard(
    rows: pa.Table, route_lookup: pa.Table, min_length: int, sizes: PartitionSizes
) -> pa.Table:
    passages = PassageBuffer(rows, min_length)
    anchors, boundaries = passages.anchor_runs()
    lookup_indices = pc.index_in(
        anchors, pa.array(_column_to_numpy(route_lookup, "anchors", np.uint64))
    )
    routes = (
        pa.array(_column_to_numpy(route_lookup, "routes", np.uint32))
        .take(lookup_indices)
        .fill_null(0)
        .to_numpy()
    )
    return passages.findings(
        passages.repeated(sizes.array_bytes), np.repeat(routes, np.diff(boundaries))
    )


def _search_zone(rows: pa.Table, min_length: int, sizes: PartitionSizes) -> pa.Table:
    passages = PassageBuffer(rows, min_length)
    is_salted = passages.per_byte(passages.rows["route"].to_numpy() & SALTED > 0)
    routes = np.zeros(len(passages.text), np.uint32)
    if is_salted.any():
        routes[is_salted] = _hashes_to_routes(passages.hashes(min_length)[is_salted])
    return passages.findings(passages.repeated(sizes.array_bytes), routes)
