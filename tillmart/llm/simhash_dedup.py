"""Detect near-duplicate documents with SimHash and an anchor-point similarity join (Afrati et al. 2012).

The anchors are the codewords of the length-31 Hamming code, a perfect covering code of radius 1: every 31-bit
string is within one bit of exactly one anchor, its nearest anchor (``home``). Replicating a string to all anchors
within Hamming distance 1 + t therefore co-locates it with every string within distance t, at that string's
nearest anchor.

A code over all 64 bits would need thousands of replicas per fingerprint, so each half has its own anchors. Two
fingerprints within 4 bits are within 2 bits in the first half or within 1 in the second. With 67 million anchors
per half, there are few spurious candidate pairs and no false negatives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.arrays import find_component_roots, concat_ranges, find_run_boundaries
from tillmart.llm.components import find_connected_components
from tillmart.llm.corpus import (
    IDENTITY_COLUMNS,
    nest_row,
    build_identity_columns,
    unnest_row,
)
from tillmart.llm.runtime import materialize_and_clean_up, map_batches
from tillmart.llm.simhash import fingerprints
from tillmart.operators.frames import repartition_for_fanout
from tillmart.operators.joins import skew_join
from tillmart.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHECK_BITS = 5
CODE_LENGTH = 2**CHECK_BITS - 1
COVERING_RADIUS = 1

# Larger distances would require thousands of replicas per fingerprint.
MAX_HAMMING_DISTANCE = 7


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_bits: int = 4,
    bucket_size: int = 128,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_bits``.

    Returns (doc_id, fingerprint, component_id), where component_id is the smallest doc_id in the component.

    Fingerprints are deduplicated before comparison. Those with the same nearest anchor are split into buckets of
    about ``bucket_size``, which does not affect the result.

    Text shorter than one shingle is treated as a single shingle. Null, empty or blank text has fingerprint 0 and
    is matched like any other. Duplicate rows produce one row. A null doc_id is used as component_id only if the
    component has no other id. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    groups = _assign_components(docs, shingle_words, max_bits, bucket_size)
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_bits: int = 4,
    bucket_size: int = 128,
) -> DataFrame:
    """Keep the row with the smallest doc_id, unchanged, from each group found by ``near_duplicate_groups``.

    Ties between different texts with the same doc_id are broken by hash. Among duplicate rows, an arbitrary one is kept.
    """
    groups = _assign_components(docs, shingle_words, max_bits, bucket_size)
    canonical_keys = groups.filter(
        "doc = first.doc AND version = first.version"
    ).select(*IDENTITY_COLUMNS)
    return unnest_row(
        nest_row(docs, *build_identity_columns())
        .join(canonical_keys, list(IDENTITY_COLUMNS), "left_semi")
        .dropDuplicates(list(IDENTITY_COLUMNS))
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's SimHash from the XXH64 of its word shingles, counting repeats and lowercasing A-Z."""
    text = F.col("text").cast("string")
    # For ASCII text, lower() is equivalent to translate() and much faster.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(translated)
    tokenized = docs.select(
        *build_identity_columns(),
        "doc_id",
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    tokenized = tokenized.withColumn(
        "shingles",
        F.expr(f"greatest(size(words) - {shingle_words - 1}, int(size(words) > 0), 0)"),
    )

    def build_shingle_sql(position: str) -> str:
        words = ", ".join(f"get(words, {position} + {i})" for i in range(shingle_words))
        return f"if({position} < shingles, concat_ws(' ', {words}), NULL)"

    return fingerprints(
        tokenized, [*IDENTITY_COLUMNS, "doc_id"], "shingles", build_shingle_sql
    ).drop("features")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_bits: int, bucket_size: int
) -> DataFrame:
    """Fingerprint the documents and add each component's canonical document as the ``first`` column."""
    if shingle_words < 1 or not 0 <= max_bits <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_bits between 0 and {MAX_HAMMING_DISTANCE}"
        )

    def label_components() -> DataFrame:
        fingerprints_df = materialize(
            compute_fingerprints(docs, shingle_words), "fingerprints"
        )
        roots = find_connected_components(
            find_spanning_edges(fingerprints_df, max_bits, bucket_size)
        ).toDF("fingerprint", "root")
        return fingerprints_df.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    members = materialize_and_clean_up(
        docs.sparkSession, "near-duplicates", label_components
    )
    return skew_join(
        members,
        members.groupBy("root").agg(
            F.min(F.struct(*IDENTITY_COLUMNS, "doc_id")).alias("first")
        ),
        "root",
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, max_bits: int, bucket_size: int
) -> DataFrame:
    """Return edges (a, b) that yield the same connected components as all fingerprint pairs within ``max_bits``."""
    nearest_anchors = _assign_nearest_anchors(
        fingerprints_df.select("fingerprint").distinct()
    )
    bucket_counts = nearest_anchors.groupBy(F.col("home").alias("anchor")).agg(
        F.ceil(F.count("*") / bucket_size).alias("packs")
    )
    skewed_anchors = materialize(bucket_counts.filter("packs > 1"), "anchors")
    replicas = (
        nearest_anchors.join(
            F.broadcast(_build_probe_masks(fingerprints_df.sparkSession, max_bits)),
            ["half", "syndrome"],
        )
        .withColumn("anchor", F.expr("word ^ step"))
        # Matching fingerprints probe each other's nearest anchor, so comparing at the higher anchor is enough.
        .filter("anchor >= home")
        .join(skewed_anchors, "anchor", "left")
        .fillna({"packs": 1})
        .selectExpr("*", "explode(sequence(0, packs - 1)) AS pack")
        .selectExpr(
            "anchor",
            "pack",
            "fingerprint",
            "anchor = home AND pack = pmod(hash(fingerprint), packs) AS lives",
        )
    )
    candidates = repartition_for_fanout(
        replicas, "anchor", "pack"
    ).sortWithinPartitions("anchor", "pack", F.desc("lives"))
    return map_batches(
        candidates, partial(_compare_at_anchors, max_bits=max_bits), "a long, b long"
    )


def _assign_nearest_anchors(fingerprints_df: DataFrame) -> DataFrame:
    """Return one row per fingerprint half with its ``word``, ``syndrome`` and nearest anchor (``home``).

    ``word`` holds 31 bits of the half, prefixed with the half's index. The syndrome is the XOR of the 1-based
    positions of the set bits among those 31. Anchors have syndrome 0.
    """
    parity_masks = [
        sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> i & 1)
        for i in range(CHECK_BITS)
    ]
    syndrome = " + ".join(
        f"shiftleft(bit_count(word & {mask}) & 1, {i})"
        for i, mask in enumerate(parity_masks)
    )
    half_bits = f"shiftrightunsigned(fingerprint, 32 * half) & {(1 << CODE_LENGTH) - 1}"
    return (
        fingerprints_df.selectExpr("fingerprint", "explode(array(0, 1)) AS half")
        .withColumn(
            "word", F.expr(f"shiftleft(bigint(half), {CODE_LENGTH}) | ({half_bits})")
        )
        .withColumn("syndrome", F.expr(syndrome))
        .withColumn("home", F.expr("word ^ shiftright(shiftleft(1L, syndrome), 1)"))
    )


def _build_probe_masks(spark: SparkSession, max_bits: int) -> DataFrame:
    """Build the XOR masks within each half's probe radius, keyed by the syndrome they cancel. At most 73,000 rows."""
    thresholds = (max_bits // 2, (max_bits - 1) // 2)
    masks = [
        {
            "half": half,
            "syndrome": reduce(xor, positions, 0),
            "step": sum(1 << (pos - 1) for pos in positions),
        }
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
        for weight in range(COVERING_RADIUS + threshold + 1)
        for positions in combinations(range(1, CODE_LENGTH + 1), weight)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(masks))


def _compare_at_anchors(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row with its bucket's primary rows and yield a spanning forest of the matches.

    Input must be sorted by (anchor, pack), with the primary rows (``lives``) first in each bucket.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        anchors, buckets, hashes, is_primary = (
            column.to_numpy(zero_copy_only=False) for column in rows.columns
        )
        boundaries = find_run_boundaries(anchors, buckets)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        primary_counts = np.add.reduceat(is_primary, starts, dtype=np.int64)
        carryover = [rows.slice(starts[-1], primary_counts[-1])]

        pair_counts = np.repeat(primary_counts, sizes)
        left = np.repeat(np.arange(len(rows)), pair_counts)
        right = concat_ranges(np.repeat(starts, sizes), pair_counts)
        is_match = (left > right) & (
            np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64)) <= max_bits
        )
        if is_match.any():
            nodes, node_ids = np.unique(hashes, return_inverse=True)
            roots = nodes[
                find_component_roots(
                    len(nodes), node_ids[left[is_match]], node_ids[right[is_match]]
                )
            ]
            yield pa.record_batch(
                {"a": nodes[roots != nodes], "b": roots[roots != nodes]}
            )
