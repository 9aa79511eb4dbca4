"""Test that shards contain the full token stream, in an order determined only by the permutation key."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_tokenising import BYTE_TOKENIZER_PATH, reference_token_ids
from tillmart.llm import queries
from tillmart.llm.training_order import (
    ShardLayout,
    permute,
    read_index,
    read_shards,
    write_shards,
)

EOS_TOKEN_ID = 50256
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, prose(1, 3000)),
    (21, "twice"),
    (21, "twice"),
    (None, "no id"),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 32, "sequences_per_shard": 50}


def read_shard_files(export_dir: Path) -> list[bytes]:
    shards = sorted(
        export_dir.glob("shards/shard=*"),
        key=lambda shard: int(shard.name.split("=")[1]),
    )
    return [
        part_file.read_bytes()
        for shard in shards
        for (part_file,) in [shard.glob("part-*")]
    ]


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> Path:
    export_dir = tmp_path_factory.mktemp("shards") / "export"
    write_shards(
        with_conflicting_columns(documents(spark, ROWS)),
        str(export_dir),
        BYTE_TOKENIZER_PATH,
        "first",
        **SMALL_SHARD_OPTIONS,
    )
    return export_dir


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permute_is_a_bijection(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(20_000)
    permutation_a, permutation_b = (permute(indices, len(indices), key) for key in "ab")
    for other in (indices, permutation_b, np.roll(permutation_a, 1)):
        assert abs(np.corrcoef(permutation_a, other)[0, 1]) < 0.03
    assert (permute(indices[::7], len(indices), "a") == permutation_a[::7]).all()
    assert permute(indices, 10**15, "a").max() < 10**15


def test_raw_shard_files_contain_full_token_stream(spark, export):
    stream = [
        token_id
        for _, text in ROWS
        for token_id in (*reference_token_ids(BYTE_TOKENIZER_PATH, text), EOS_TOKEN_ID)
    ]
    layout = ShardLayout.of(spark, str(export))
    files = read_shard_files(export)
    assert layout.tokens == len(stream) and len(files) == layout.shards > 2
    assert {len(file) for file in files[:-1]} == {50 * layout.stride}
    records = np.frombuffer(b"".join(files), "<u2").reshape(-1, 33)[:, :32]
    unshuffled = records[
        permute(np.arange(layout.sequences), layout.sequences, "first")
    ]
    assert unshuffled.ravel().tolist() == stream + [EOS_TOKEN_ID] * (-len(stream) % 32)


def test_read_shards_resumes_from_slot(spark, export):
    layout = ShardLayout.of(spark, str(export))
    files = read_shard_files(export)
    rows = sorted(read_shards(spark, str(export), from_slot=77).collect())
    assert [row.slot for row in rows] == list(range(77, layout.sequences))
    assert all((row.shard, row.byte_offset) == layout.locate(row.slot) for row in rows)
    assert all(
        files[row.shard][row.byte_offset :][:64] == row.token_ids for row in rows
    )


def test_index_lists_doc_ids_for_each_slot(spark, export):
    token_doc_ids = [
        doc_id
        for doc_id, text in ROWS
        for _ in range(len(reference_token_ids(BYTE_TOKENIZER_PATH, text)) + 1)
    ]
    for row in read_index(spark, str(export)).collect():
        sequence_doc_ids = token_doc_ids[row.sequence_id * 32 :][:32]
        assert row.n_tokens == len(sequence_doc_ids) and list(
            dict.fromkeys(row.doc_ids)
        ) == list(dict.fromkeys(sequence_doc_ids))


def test_shard_bytes_are_independent_of_partition_and_wave_counts(
    spark, export, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "3"})
    write_shards(
        documents(spark, ROWS[::-1]),
        str(tmp_path / "again"),
        BYTE_TOKENIZER_PATH,
        "first",
        waves=1,
        **SMALL_SHARD_OPTIONS,
    )
    assert read_shard_files(tmp_path / "again") == read_shard_files(export)


def test_rejects_overwriting_existing_or_reading_incomplete_export(
    spark, export, tmp_path
):
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, ROWS), str(export), BYTE_TOKENIZER_PATH, "first")
    with pytest.raises(FileNotFoundError):
        read_shards(spark, str(tmp_path))


def test_training_shards_query_exports_full_corpus(spark, small_shop):
    rows = queries.training_shards(spark, small_shop).collect()
    num_tokens = sum(
        len(reference_token_ids(BYTE_TOKENIZER_PATH, text)) + 1
        for (text,) in read_table_rows(small_shop, "documents", "text")
    )
    assert sum(row.n_tokens for row in rows) == num_tokens
    assert (
        sorted(row.slot for row in rows)
        == sorted(row.sequence_id for row in rows)
        == list(range(len(rows)))
    )
