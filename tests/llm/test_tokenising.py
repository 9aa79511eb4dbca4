"""Test the BPE and word-by-word encoders against reference token IDs from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import tracemalloc
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    has_conflicting_columns,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillmart.llm import bpe, queries
from tillmart.llm.tokens import (
    WordByWordEncoder,
    library_encoder,
    pack_ids,
    tokenizer_path,
    unpack_ids,
)

BYTE_TOKENIZER_PATH = tokenizer_path(queries.BYTE_VOCABULARY)
WORD_TOKENIZER_PATH = tokenizer_path(queries.WORD_VOCABULARY)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\u3000",
        "\x85",
        "'s",
        "<",
        "<|endoftext|>",
        "the",
        "\u0301",
    ]
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join)


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_batch_encoding_matches_reference(texts):
    for path, encoder in (
        (BYTE_TOKENIZER_PATH, bpe.codec(BYTE_TOKENIZER_PATH).encoder),
        (WORD_TOKENIZER_PATH, library_encoder(WORD_TOKENIZER_PATH)),
    ):
        encoded = encoder(pa.array(texts, pa.string())).to_pylist()
        assert list(map(unpack_ids, encoded)) == [
            reference_token_ids(path, text) for text in texts
        ]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300), max_size=8))
def test_decoding_matches_reference(ids):
    decoded = bpe.codec(BYTE_TOKENIZER_PATH).decode(pa.array([pack_ids(ids)]))
    assert decoded.to_pylist() == [
        library(BYTE_TOKENIZER_PATH).decode(ids, skip_special_tokens=False)
    ]


def test_unicode_character_classes_match_reference():
    characters = [
        chr(code)
        for code in [*range(0x500), *range(0x500, 0x32000, 23)]
        if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{c}B {c}{c}1{c}. {c}" for c in characters] + [
        text for text in EDGE_CASE_TEXTS if text
    ]
    for path, encoder in (
        (BYTE_TOKENIZER_PATH, bpe.codec(BYTE_TOKENIZER_PATH).encoder),
        (WORD_TOKENIZER_PATH, library_encoder(WORD_TOKENIZER_PATH)),
    ):
        assert list(map(unpack_ids, encoder(pa.array(texts)).to_pylist())) == [
            reference_token_ids(path, t) for t in texts
        ]


def test_forced_cuts_align_with_reference_token_boundaries():
    word = "theqZjXquickQzfox"
    split_offsets = 1 + np.flatnonzero(
        bpe.codec(BYTE_TOKENIZER_PATH).merges.forced_cuts(
            np.frombuffer(word.encode(), np.uint8)
        )
    )
    assert len(split_offsets) > 2 and set(split_offsets) <= {
        start for start, _ in library(BYTE_TOKENIZER_PATH).encode(word).offsets
    }


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec(json.loads(Path(WORD_TOKENIZER_PATH).read_bytes()))
    with pytest.raises(ValueError, match="independently"):
        WordByWordEncoder(
            lambda words: pa.array(
                [pack_ids([len(word)]) for word in words.to_pylist()]
            ),
            [],
        )


def test_round_trip_preserves_edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, prose(1, 150_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    decoded_rows = bpe.decode(
        bpe.encode(docs_df, BYTE_TOKENIZER_PATH), BYTE_TOKENIZER_PATH
    ).collect()
    assert len(decoded_rows) == len(rows) and has_conflicting_columns(decoded_rows)
    assert all(
        unpack_ids(row.token_ids) == reference_token_ids(BYTE_TOKENIZER_PATH, row.text)
        for row in decoded_rows
    )
    assert all(row.decoded == (row.text or "") for row in decoded_rows)
    assert to_multiset(bpe.round_trip(docs_df, BYTE_TOKENIZER_PATH)) == to_multiset(
        decoded_rows
    )


def test_bpe_round_trip_query_matches_reference_digests(spark, small_shop):
    def compute_digests(text: str) -> tuple:
        ids = reference_token_ids(BYTE_TOKENIZER_PATH, text)
        return (
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in read_table_rows(small_shop, "documents", "doc_id", "text")
    ]
    assert to_multiset(queries.bpe_round_trip(spark, small_shop)) == to_multiset(
        expected
    )


def test_peak_memory_is_bounded_with_many_distinct_words():
    texts = [prose(seed, 1000) for seed in range(400)]
    encoder = bpe.codec(BYTE_TOKENIZER_PATH).encoder
    tracemalloc.start()
    try:
        encoded = encoder(pa.array(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 << 20
    assert list(map(unpack_ids, encoded.to_pylist())) == [
        reference_token_ids(BYTE_TOKENIZER_PATH, text) for text in texts
    ]


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    texts = ["", "\n\n", "the", "end\n\n", None, "x"]
    encoded = bpe.codec(BYTE_TOKENIZER_PATH).encoder(pa.array(texts)).to_pylist()
    assert list(map(unpack_ids, encoded)) == [
        reference_token_ids(BYTE_TOKENIZER_PATH, text) for text in texts
    ]
