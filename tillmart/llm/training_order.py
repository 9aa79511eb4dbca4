"""Write a corpus as token shards that are already in shuffled training order.

Documents are concatenated in doc_id order, each followed by an end token, and the stream is split into fixed-length
sequences. A keyed Feistel permutation assigns each sequence a slot (its position in training order) without a sort
or lookup table. A shard stores a range of slots as fixed-size records, so a trainer can read sequentially and
resume with a single seek.

    <folder>/shards/shard=<n>/part-*   records: little-endian ids, followed by ``id_bytes`` line feeds
    <folder>/index                     Parquet: the sequence and the documents in each slot
    <folder>/manifest.json             the ``ShardLayout``; written last to mark the export as complete

The output bytes depend only on the documents and settings, never on partitioning or retries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.arrays import to_binary_array, lengths_to_offsets, splitmix64_hash
from tillmart.llm.bpe import codec
from tillmart.llm.corpus import IDENTITY_COLUMNS, byte_slices, build_identity_columns
from tillmart.llm.packing import concat_in_order
from tillmart.llm.runtime import make_arrow_udf, map_batches, release_shuffles
from tillmart.operators.frames import get_shuffle_partitions
from tillmart.sources import storage

FEISTEL_ROUNDS = 8

RECORD_SCHEMA = "slot long, shard long, byte_offset long, token_ids binary"


def permute(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``indices`` through the pseudorandom permutation of ``range(count)`` determined by ``key``.

    A Feistel network permutes a domain rounded up to a power of four. Out-of-range values are permuted again until
    they are below ``count`` (cycle walking), which takes fewer than four passes on average.
    """
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    if (permuted >= count).any():
        raise ValueError(f"Only numbers below {count} have a slot")
    pending = np.arange(len(permuted))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64_hash(right ^ round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= count]
    return permuted.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read an export. The stream's last sequence is padded with ``end_id``."""

    key: str
    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    end_id: int

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> ShardLayout:
        storage.require_path(spark, f"{folder}/manifest.json")
        return cls(**storage.read_marker(spark, f"{folder}/manifest.json"))

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def sequence_bytes(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def stride(self) -> int:
        return self.sequence_bytes + self.id_bytes

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard that contains ``slot`` and the byte offset of its record."""
        shard, record_index = divmod(slot, self.sequences_per_shard)
        return shard, record_index * self.stride


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    key: str,
    *,
    end_token: str = "<|endoftext|>",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 2,
) -> ShardLayout:
    """Tokenize (doc_id, text) rows with byte-level BPE and export them to ``folder``, which must not exist.

    Shards are written in ``waves`` batches, so only one batch's tokens are in a Spark shuffle at a time.
    Null or empty text produces only the end token, and long text spans multiple sequences. Duplicate rows
    are all written. Rows with the same doc_id are ordered by text hash, and null ids sort last. Empty input
    produces an export with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    vocabulary = codec(tokenizer_file)
    end_id = vocabulary.special_ids[end_token]
    id_bytes = 2 if vocabulary.size <= 1 << 16 else 4
    with storage.scratch_scope(spark, "tokens"):
        stream, num_tokens = _build_token_stream(docs, tokenizer_file, end_id, id_bytes)
        layout = ShardLayout(
            key, num_tokens, sequence_length, sequences_per_shard, id_bytes, end_id
        )
        segments = _split_into_sequences(stream, layout)
        for start, end in pairwise(
            sorted({layout.shards * wave // waves for wave in range(waves + 1)})
        ):
            release_shuffles(spark)
            _write_shard_range(segments, range(start, end), layout, f"{folder}/shards")
        doc_ids = F.expr(
            "array_sort(collect_list(struct(position, doc_id))).doc_id"
        ).alias("doc_ids")
        index = segments.groupBy("slot", "sequence_id").agg(
            F.sum("length").alias("n_tokens"), doc_ids
        )
        index.write.parquet(f"{folder}/index")
    storage.write_marker(spark, f"{folder}/manifest.json", asdict(layout))
    return layout


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read (slot, sequence_id, n_tokens, doc_ids) rows, where sequence_id is the position before shuffling."""
    return spark.read.parquet(f"{folder}/index")


def read_shards(spark: SparkSession, folder: str, from_slot: int = 0) -> DataFrame:
    """Read (slot, shard, byte_offset, token_ids) rows starting at ``from_slot``. Earlier shards are not opened."""
    layout = ShardLayout.of(spark, folder)
    if not layout.shards:
        return spark.createDataFrame([], RECORD_SCHEMA)
    records = byte_slices("content", layout.stride, layout.sequence_bytes)
    return (
        spark.read.format("binaryFile")
        .load(f"{folder}/shards")
        .filter(F.col("shard") >= layout.locate(from_slot)[0])
        .select(
            F.col("shard").cast("long"),
            F.posexplode(records).alias("record", "token_ids"),
        )
        .selectExpr(
            f"shard * {layout.sequences_per_shard} + record AS slot",
            "shard",
            f"record * {layout.stride}L AS byte_offset",
            "token_ids",
        )
        .filter(F.col("slot") >= from_slot)
    )


def _build_token_stream(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_bytes: int
) -> tuple[DataFrame, int]:
    """Return (doc_id, start, length, ids) rows and the total token count. ``start`` is the global token offset."""
    spark = docs.sparkSession
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("text").cast("string"),
            *build_identity_columns(),
        )
        .repartitionByRange(get_shuffle_partitions(docs), *IDENTITY_COLUMNS)
        .sortWithinPartitions(*IDENTITY_COLUMNS)
        .select(F.spark_partition_id().alias("slice"), "doc_id", "text")
    )
    encode = partial(
        _encode_slice, tokenizer_file=tokenizer_file, end_id=end_id, id_bytes=id_bytes
    )
    encoded = map_batches(
        sorted_docs,
        encode,
        "slice int, doc_id long, start long, length long, ids binary",
    )
    path = f"{storage.make_scratch_folder(spark, 'stream')}/rows"
    encoded.write.parquet(path, compression="zstd")
    materialized = spark.read.schema(encoded.schema).parquet(path)
    # Collects only one row per partition to the driver.
    totals = (
        materialized.groupBy("slice")
        .agg(F.sum("length").alias("length"))
        .toArrow()
        .sort_by("slice")
    )
    offsets = lengths_to_offsets(totals["length"].to_numpy())
    base_offsets = spark.createDataFrame(
        pa.table({"slice": totals["slice"], "base": offsets[:-1]})
    )
    stream = materialized.join(F.broadcast(base_offsets), "slice").selectExpr(
        "doc_id", "base + start AS start", "length", "ids"
    )
    return stream, int(offsets[-1])


def _encode_slice(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    batch_start = 0
    for batch in batches:
        ids, offsets = codec(tokenizer_file).encoder.encode(batch["text"])
        ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        columns = {
            "start": batch_start + offsets[:-1],
            "length": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
        yield pa.record_batch(
            {"slice": batch["slice"], "doc_id": batch["doc_id"], **columns}
        )
        batch_start += len(ids)


def _split_into_sequences(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and tag each segment with its sequence's slot."""
    seq_len = layout.sequence_length
    id_bytes = layout.id_bytes

    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), layout.sequences, layout.key))

    return (
        stream.selectExpr(
            "*",
            f"explode(sequence(start DIV {seq_len}, (start + length - 1) DIV {seq_len})) AS sequence_id",
        )
        .withColumn("position", F.expr(f"greatest(start, sequence_id * {seq_len})"))
        .withColumn(
            "length",
            F.expr(f"least(start + length, (sequence_id + 1) * {seq_len}) - position"),
        )
        .withColumn(
            "ids",
            F.expr(
                f"substring(ids, int(position - start) * {id_bytes} + 1, int(length) * {id_bytes})"
            ),
        )
        .withColumn(
            "slot",
            make_arrow_udf(stream.sparkSession, assign_slots, "long")("sequence_id"),
        )
    )


def _write_shard_range(
    segments: DataFrame, shards: range, layout: ShardLayout, path: str
) -> None:
    """Write a contiguous range of shards. Slots are dense, so partition bounds are known without sampling.

    Spark's text writer passes bytes through unchanged, and its commit protocol publishes each file exactly once,
    even if executors fail.
    """
    num_tasks = min(len(shards), get_shuffle_partitions(segments))
    padding = layout.end_id.to_bytes(layout.id_bytes, "little")
    (
        segments.selectExpr(
            f"slot DIV {layout.sequences_per_shard} AS shard", "slot", "position", "ids"
        )
        .filter(F.col("shard").between(shards[0], shards[-1]))
        .withColumn(
            "task",
            F.expr(f"int((shard - {shards[0]}) * {num_tasks} DIV {len(shards)})"),
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task", "shard", "slot")
        .agg(
            F.rpad(
                concat_in_order("position", "ids"),
                layout.sequence_bytes,
                F.lit(padding),
            ).alias("record")
        )
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("record").cast("string"))
        .write.mode("append")
        .partitionBy("shard")
        .option("maxRecordsPerFile", 0)
        .text(path, compression="none", lineSep="\n" * layout.id_bytes)
    )
