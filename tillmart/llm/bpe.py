"""Byte-level BPE encoding and decoding.

Text is split at guaranteed token boundaries: at the start of each pre-token, and between byte pairs that
occur in no token (see ``merges``). The fragments are merged independently and their ids concatenated.
Each distinct word is encoded once per batch, and no shuffle is needed.

Null text is encoded as an empty string, and null ids decode to an empty string. Rows are independent, so duplicate
rows and null keys need no special handling, and text can be of any length. Other columns are passed through.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillmart.llm.arrays import to_binary_array, flatten_bytes
from tillmart.llm.corpus import nest_row, unnest_row
from tillmart.llm.merges import MERGED_SENTINEL, MergeTable
from tillmart.llm.runtime import make_arrow_udf
from tillmart.llm.tokens import (
    BYTE_CLASSES,
    ID_TYPE,
    SPACE,
    WordByWordEncoder,
    needs_special_handling,
    is_plain_bpe,
    pack_word_ids,
)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Encode ``text`` into packed ``token_ids`` using the vocabulary at ``path``. Special tokens are recognised."""
    encode_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: codec(path).encoder(texts), "binary"
    )
    return docs.withColumn("token_ids", encode_udf(F.col("text").cast("string")))


def decode(df: DataFrame, path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda ids: codec(path).decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF call."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec(path).encoder(texts)
        return pa.StructArray.from_arrays(
            [ids, codec(path).decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_arrow_udf(
        docs.sparkSession, encode_and_decode, "token_ids binary, decoded string"
    )
    nested = nest_row(docs, round_trip_udf(F.col("text").cast("string")).alias("coded"))
    return unnest_row(
        nested, token_ids=F.col("coded.token_ids"), decoded=F.col("coded.decoded")
    )


class BpeCodec:
    """Byte-level BPE encoder and decoder, built from a config in the JSON format of the ``tokenizers`` library."""

    def __init__(self, description: dict) -> None:
        pre_tokenizer = description["pre_tokenizer"] or {}
        options = [
            pre_tokenizer.get(name)
            for name in ("type", "use_regex", "add_prefix_space")
        ]
        if (
            options != ["ByteLevel", True, False]
            or description["normalizer"]
            or not is_plain_bpe(description)
        ):
            raise ValueError("Not a plain byte-level BPE vocabulary")
        self.merges = MergeTable(description["model"])
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        id_to_bytes = self.merges.spellings | {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.size = max(id_to_bytes) + 1
        # Unknown ids map to the empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.large_binary(),
        )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self.encoder = WordByWordEncoder(self._encode_words, longest_first)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Split words into pre-tokens (runs of one character class with an optional leading space) and encode them.

        Contractions, special tokens and characters that cannot be classified by byte fall back to the full regex.
        """
        data, offsets = flatten_bytes(words)
        classes = BYTE_CLASSES[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        class_changes = (classes[1:] != classes[:-1]) & ~is_boundary[1:-1]
        is_boundary[1:-1] |= class_changes & (data[:-1] != ord(" "))
        is_boundary[:-2] |= class_changes & (classes[:-1] == SPACE)
        special_spans = []
        for word_index in np.flatnonzero(
            needs_special_handling(words, r"[^\x00-\x7f\p{L}]", self.special_ids)
        ):
            start = offsets[word_index]
            is_boundary[start : offsets[word_index + 1]] = False
            for length, special_id in self._pieces(words[word_index].as_py()):
                is_boundary[start] = True
                if special_id is not None:
                    special_spans.append((start, length, special_id))
                start += length
        ids = self.merges.encode(data, is_boundary)
        for start, length, special_id in special_spans:
            ids[start], ids[start + 1 : start + length] = special_id, MERGED_SENTINEL
        return pack_word_ids(ids, offsets)

    def _pieces(self, word: str) -> Iterator[tuple[int, int | None]]:
        """Yield (byte length, special token id or None) for each pre-token in ``word``."""
        for part in self._special.split(word):
            if part in self.special_ids:
                yield len(part.encode()), self.special_ids[part]
            else:
                yield from (
                    (len(symbols), None)
                    for symbols, _ in self._splitter.pre_tokenize_str(part)
                )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        token_bytes, token_offsets = flatten_bytes(
            self._spellings.take(np.minimum(data.view(ID_TYPE), self.size))
        )
        texts = to_binary_array(token_bytes, token_offsets[offsets // ID_TYPE.itemsize])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


@lru_cache(maxsize=1)
def codec(path: str) -> BpeCodec:
    """Load the codec for the vocabulary at ``path``. Each worker caches it across tasks."""
    return BpeCodec(json.loads(Path(path).read_bytes()))
