"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "row doc version start end length lines words hash fingerprint item bin content removed key cell".split()

# Edge cases for tokenizers and text splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Straße İSTANBUL ΟΔΟΣ café 日本語のテキスト 🙂🙂",
    "it's  two\xa0 spaces\u2003\u2003 here \u0301x\r\n\r\n\x0bnul\x00byte \x1f\x85 end  ",
    "a\n\n<|endoftext|> b <|endoftext|><|startoftext|> <|ENDOFTEXT|> <b",
    "12345 3.14 --- 'll 'LL",
    "a" * 3000,
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def prose(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def apply_random_edits(text: str, seed: int, num_edits: int = 1) -> str:
    """Return ``text`` with random word substitutions, insertions or deletions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for word in words(seed, num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice([[word], [word, tokens[index]], []])
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def create_vectors_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def has_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def read_table_rows(dataset_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(os.path.join(dataset_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return groups
