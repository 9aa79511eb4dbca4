"""Identify languages by cross-parsing (Ziv and Merhav 1993).

Each language is modelled by a suffix automaton built from a labelled text sample. A document is parsed greedily
into the longest phrases that occur in that sample. Encoding a phrase costs the logarithm of the sample length, so
the total cost per byte estimates the cross entropy. The language with the lowest cross entropy is predicted.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm.arrays import flatten_bytes, concat_ranges
from tillmart.llm.corpus import nest_row, unnest_row
from tillmart.llm.runtime import make_arrow_udf, map_groups

UNDETERMINED = "und"

LETTER = r"\p{L}"

# Hash buckets per requested passage, enough that few texts of a rare language collide in the same bucket.
STRATA_PER_PASSAGE = 8

# Texts are split into segments of this size for vectorised parsing. Each starts a new phrase in every language.
SEGMENT_BYTES = 256

# Map ASCII non-letters to a space, which frees byte 0 for padding segments.
_BYTE_NORMALISATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)

_FILLER, _UNSEEN = 0, 1


@dataclass(frozen=True)
class SuffixAutomaton:
    """The suffix automaton of one language's sample, as edges (source, byte, target). The initial state is 0."""

    lang: str
    sample_bytes: int
    edges: np.ndarray

    @property
    def bits_per_phrase(self) -> float:
        """The cost of encoding a phrase as either an offset into the sample or a literal byte absent from it."""
        return math.log2(self.sample_bytes + 256)

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy longest-match parse of each column of a byte matrix."""
        byte_to_symbol, table, restart_offset = self._parsing_table()
        symbols = np.frombuffer(
            segments.tobytes().translate(byte_to_symbol), np.uint8
        ).reshape(segments.shape)
        row_offsets = np.full(segments.shape[1], restart_offset, np.int32)
        phrase_counts = np.zeros(segments.shape[1], np.int32)
        for current_symbols in symbols:
            row_offsets = table.take(row_offsets + current_symbols)
            phrase_counts += row_offsets >= restart_offset
        return phrase_counts

    def _parsing_table(self) -> tuple[bytes, np.ndarray, int]:
        """Return the byte-to-symbol map, a flat transition table of row offsets, and the first restart row's offset.

        When the automaton has no transition for a symbol, that symbol starts a new phrase. Each symbol has a
        restart row after the automaton's own rows, so the target row indicates whether a new phrase started.
        """
        sources, edge_bytes, targets = self.edges.T
        alphabet = np.flatnonzero(np.bincount(edge_bytes))
        byte_to_symbol = np.full(256, _UNSEEN, np.uint8)
        byte_to_symbol[0], byte_to_symbol[alphabet] = (
            _FILLER,
            np.arange(len(alphabet)) + 2,
        )
        num_states = int(targets.max()) + 1
        width = len(alphabet) + 2
        table = np.tile(
            (num_states + np.arange(width, dtype=np.int32)) * width,
            (num_states + width, 1),
        )
        table[:, _FILLER] = 0
        table[sources, byte_to_symbol[edge_bytes]] = targets * width
        table[num_states + 2 :] = table[table[0, 2:] // width]
        return byte_to_symbol.tobytes(), table.ravel(), num_states * width


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the edges of the minimal suffix automaton matching every substring of ``sample`` (Blumer et al. 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ],
        np.int32,
    )


def train(
    labelled: DataFrame,
    *,
    passages_per_language: int = 256,
    passage_chars: int = 256,
    max_languages: int = 256,
) -> list[SuffixAutomaton]:
    """Train one automaton per ``lang`` on a deterministic, bounded sample of (text, lang) rows.

    The sample takes one passage from each of at most ``passages_per_language`` texts; texts and offsets are chosen
    by hash. Rows with no language, no letters or the label ``und`` are ignored.
    """
    start_expr = f"int(pmod(lot, greatest(length(text) - {passage_chars}, 0) + 1)) + 1"
    passages = (
        labelled.selectExpr(
            "string(lang) AS lang", "string(text) AS text", "xxhash64(text) AS lot"
        )
        .filter((F.col("lang") != UNDETERMINED) & F.col("text").rlike(LETTER))
        .selectExpr(
            "lang", "lot", f"substring(text, {start_expr}, {passage_chars}) AS passage"
        )
        # Keep the smallest hash per bucket to mitigate skew from a dominant language and bound its task's input.
        .groupBy(
            "lang", F.pmod("lot", F.lit(STRATA_PER_PASSAGE * passages_per_language))
        )
        .agg(F.min(F.struct("lot", "passage")).alias("drawn"))
        .select("lang", "drawn.*")
    )
    train_automaton = partial(_train_language_automaton, passages=passages_per_language)
    automata_df = map_groups(
        passages,
        ["lang"],
        train_automaton,
        "lang string, sample_bytes long, edges binary",
    )
    rows = automata_df.orderBy("lang").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"More than {max_languages} languages")
    return [
        SuffixAutomaton(lang, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, size, edges in rows
    ]


def identify_language(docs: DataFrame, automata: list[SuffixAutomaton]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` columns, computed from the full ``text`` only.

    The score is the predicted language's share of the total likelihood; ties go to the first in ``automata``.
    A text that is null or has no letters gets ``und``, score 0 and null entropy, as does every text if ``automata``
    is empty. Rows are processed independently, and other columns are passed through.
    """
    output_columns = ("lang_pred", "score", "bits_per_byte")
    return unnest_row(
        _score_documents(docs, automata),
        **{name: F.col(name) for name in output_columns},
    )


def filter_by_language_score(
    docs: DataFrame, automata: list[SuffixAutomaton], min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, for which ``identify_language`` finds a language scoring at least ``min_score``."""
    return unnest_row(
        _score_documents(docs, automata).filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )


def _score_documents(docs: DataFrame, automata: list[SuffixAutomaton]) -> DataFrame:
    schema = "lang_pred string, score double, bits_per_byte double"
    predict_udf = make_arrow_udf(
        docs.sparkSession, partial(_judge, automata=automata), schema
    )
    # Wrap the UDF in a generator so that filters on its outputs do not evaluate it a second time.
    return nest_row(docs, F.inline(F.array(predict_udf(F.col("text").cast("string")))))


def _normalise_texts(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of ASCII non-letters to one space. Return the flat bytes and offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_BYTE_NORMALISATION_TABLE), np.uint8)
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == ord(" ")) & (data[:-1] == ord(" "))
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _train_language_automaton(rows: pa.Table, passages: int) -> pa.Table:
    sample, _ = _normalise_texts(
        pa.array([" ".join(rows.sort_by("lot")["passage"][:passages].to_pylist())])
    )
    edges = build_suffix_automaton(sample.tobytes())
    return pa.table(
        {
            "lang": rows["lang"][:1],
            "sample_bytes": [len(sample)],
            "edges": [edges.tobytes()],
        }
    )


def _judge(texts: pa.Array, automata: list[SuffixAutomaton]) -> pa.Array:
    data, offsets = _normalise_texts(texts)
    lengths = np.diff(offsets)
    segment_counts = -(-lengths // SEGMENT_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), segment_counts)
    bytes_left = (
        lengths[text_idx]
        - concat_ranges(np.zeros_like(segment_counts), segment_counts) * SEGMENT_BYTES
    )
    segments = np.zeros((len(text_idx), SEGMENT_BYTES), np.uint8)
    segments[np.arange(SEGMENT_BYTES) < bytes_left[:, None]] = data
    segments = np.ascontiguousarray(segments.T)

    bits = np.zeros((max(len(automata), 1), len(texts)))
    for lang_idx, automaton in enumerate(automata):
        bits[lang_idx] = (
            np.bincount(text_idx, automaton.count_phrases(segments), len(texts))
            * automaton.bits_per_phrase
        )
    min_bits = bits.min(axis=0)
    is_identifiable = pc.match_substring_regex(texts, LETTER).fill_null(False).to_numpy(
        zero_copy_only=False
    ) & bool(automata)
    languages = pa.array([automaton.lang for automaton in automata] + [UNDETERMINED])
    columns = {
        "lang_pred": languages.take(
            np.where(is_identifiable, bits.argmin(axis=0), len(automata))
        ),
        "score": is_identifiable / np.exp2(min_bits - bits).sum(axis=0),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(lengths, 1), mask=~is_identifiable
        ),
    }
    return pa.record_batch(columns).to_struct_array()
