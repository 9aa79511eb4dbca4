"""Batch tokenization that encodes each distinct word only once per batch.

Token ids are stored in Spark as one binary value per row, four little-endian bytes per id. This is much cheaper
to transfer than an array, and works directly with ``substring``, ``crc32`` and ``sha2``.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tillmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    find_run_boundaries,
)
from tillmart.llm.merges import MERGED_SENTINEL, MergeTable
from tillmart.llm.runtime import make_arrow_udf

ID_TYPE = np.dtype("<u4")

# Approximate batch size for BPE merging. Each input byte needs about 80 bytes of working memory.
MERGE_BYTES = 1 << 19

ASCII_SPACES = b" \t\n\x0b\x0c\r"

# UTF-8 lead bytes of non-ASCII whitespace characters.
WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

SPACE, DIGIT, LETTER, OTHER = range(4)

# Character class of each byte value, assuming that all non-ASCII characters are letters.
BYTE_CLASSES = np.array(
    [
        (
            SPACE
            if byte.isspace()
            else (
                DIGIT
                if byte.isdigit()
                else LETTER if byte.isalpha() or byte > b"\x7f" else OTHER
            )
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)

# Normalizer and pre-tokenizer steps of vocabularies with end-of-word suffixes, as listed in their tokenizer files.
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Matches anything except ASCII and the Latin and Cyrillic letters that the steps above only lowercase.
_NEEDS_NORMALISING = r"[^\x00-\x7fÀ-ÖØ-öø-įı-ſЀ-џ]"

# Sample text used to check that a tokenizer encodes words independently.
PROBE_TEXT = "It's  a\ttest,\n\nof 12 cafés   and\r\nMORE. "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder`` (default ``$TOKENIZER_DIR``). It must also exist on executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, ID_TYPE).tolist()


def pack_word_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the output of ``MergeTable.encode`` into one binary value per pair of consecutive byte ``offsets``."""
    is_token = ids != MERGED_SENTINEL
    return to_binary_array(
        ids[is_token].astype(ID_TYPE), lengths_to_offsets(is_token)[offsets]
    )


def is_plain_bpe(config: dict) -> bool:
    """Return whether a tokenizer config uses BPE without any of the uncommon model or special token options."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[name]
        for token in added_tokens
        for name in ("lstrip", "rstrip", "single_word")
    ]
    return model["type"] == "BPE" and not any(options)


def needs_special_handling(
    words: pa.Array, char_class: str, special_tokens: Sequence[str]
) -> pa.Array:
    """Flag words that contain a character in the regex ``char_class``, an apostrophe or a special token."""
    return pc.match_substring_regex(
        words,
        "|".join([char_class, "'", *(rf"\Q{token}\E" for token in special_tokens)]),
    )


class WordByWordEncoder:
    """Encodes texts word by word, using a function that maps distinct words to their packed ids.

    A word starts at the last whitespace before a non-whitespace character, where pre-tokenizers also split.
    Text is never split just before a special token, since that would change how the whitespace is grouped.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.Array],
        special_tokens: Sequence[str],
    ) -> None:
        self.encode_words = encode_words
        no_split_bytes = (
            ASCII_SPACES
            + WIDE_SPACE_LEADS
            + b"".join(token.encode()[:1] for token in special_tokens)
        )
        self.is_space = bytes(byte in ASCII_SPACES for byte in range(256))
        self.is_visible = bytes(byte not in no_split_bytes for byte in range(256))
        if self(pa.array([PROBE_TEXT])) != encode_words(pa.array([PROBE_TEXT])):
            raise ValueError(
                "This tokenizer does not encode words independently of each other"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        content = data.tobytes()
        is_space, is_visible = (
            np.frombuffer(content.translate(table), bool)
            for table in (self.is_space, self.is_visible)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_space[:-1] & is_visible[1:]
        # The start of the next text must not split this text's trailing whitespace.
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        packed, packed_offsets = flatten_bytes(
            self._encode_in_parts(words.dictionary).take(words.indices)
        )
        return (
            packed.view(ID_TYPE),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _encode_in_parts(self, words: pa.Array) -> pa.Array:
        starts = flatten_bytes(words)[1][:-1]
        chunks = [
            self.encode_words(words[start:end])
            for start, end in pairwise(find_run_boundaries(starts // MERGE_BYTES))
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return to_binary_array(*self.encode(texts))


class LibraryWordEncoder:
    """Encodes words to the same ids as the ``tokenizers`` library.

    A library call costs ten times as much per word as vectorized BPE merging. For vocabularies with end-of-word
    suffixes, the library is only a fallback for words that need its normalizer or edge cases of its split pattern.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        config = json.loads(Path(path).read_bytes())
        self.special_tokens = [token["content"] for token in config["added_tokens"]]
        steps = (config["normalizer"] or {}).get("normalizers", [])
        steps += (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.merges = (
            MergeTable(config["model"])
            if steps == _WORD_END_STEPS and is_plain_bpe(config)
            else None
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __call__(self, words: pa.Array) -> pa.Array:
        if not self.merges:
            return self._by_library(words)
        needs_fallback = needs_special_handling(
            words, _NEEDS_NORMALISING, self.special_tokens
        )
        fast_path_ids = self._by_merges(pc.if_else(needs_fallback, "", words))
        return pc.replace_with_mask(
            fast_path_ids,
            needs_fallback,
            self._by_library(words.filter(needs_fallback)),
        )

    def _by_library(self, words: pa.Array) -> pa.Array:
        encodings = (
            self.tokenizer.encode(word, add_special_tokens=False)
            for word in words.to_pylist()
        )
        return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())

    def _by_merges(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pc.utf8_lower(words))
        classes = BYTE_CLASSES[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == DIGIT)
        is_boundary[offsets] = True
        return pack_word_ids(
            np.where(
                classes == SPACE, MERGED_SENTINEL, self.merges.encode(data, is_boundary)
            ),
            offsets,
        )


@lru_cache(maxsize=1)
def library_encoder(path: str) -> WordByWordEncoder:
    """Load the encoder for a ``tokenizers`` file. Each worker caches it across tasks."""
    word_encoder = LibraryWordEncoder(path)
    return WordByWordEncoder(word_encoder, word_encoder.special_tokens)


def token_ids(spark: SparkSession, text: Column, path: str) -> Column:
    """Encode ``text`` to packed ids as ``tokenizers`` would, adding no special tokens. Null is treated as empty."""
    return make_arrow_udf(spark, lambda texts: library_encoder(path)(texts), "binary")(
        text.cast("string")
    )
