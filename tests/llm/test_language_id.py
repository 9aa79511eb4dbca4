"""Test cross-parsing phrase counts and language identification on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    has_conflicting_columns,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tillmart.llm import language_id, queries

ENGLISH = (
    "the weather is nice and the children are playing in the garden with their friends"
)
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden im garten"


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.fixture(scope="module")
def automata(spark):
    rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        ("ab", "xx"),
        (None, "fr"),
        ("123", "es"),
        ("hi", None),
    ]
    return language_id.train(
        with_conflicting_columns(create_df(spark, "text string, lang string", rows))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=40), st.text("abcé", max_size=40))
def test_phrase_count_matches_greedy_parsing(sample, text):
    automaton = language_id.SuffixAutomaton(
        "xx", len(sample), language_id.build_suffix_automaton(sample.encode())
    )
    segment = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert automaton.count_phrases(segment).tolist() == [
        count_greedy_phrases(text.encode(), sample.encode())
    ]


def test_identification_and_filtering_handle_edge_cases(spark, automata):
    expected = {
        None: "und",
        "": "und",
        "12 + 3 = 15 …": "und",
        "THE FRIENDS are in the garden!": "en",
        "Die Kinder sind im Garten": "de",
        ENGLISH * 30 + GERMAN * 20_000: "de",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*expected, ""]])
    )
    rows = language_id.identify_language(docs_df, automata).collect()
    assert [automaton.lang for automaton in automata] == ["de", "en", "xx"]
    assert len(rows) == 7 and has_conflicting_columns(rows)
    assert all(row.lang_pred == expected[row.text] for row in rows)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )
    filtered_df = language_id.filter_by_language_score(docs_df, automata)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 3


def test_tie_breaking_empty_training_set_and_language_limit(spark):
    docs_df = documents(spark, [(1, ENGLISH)])
    same_text_df = create_df(
        spark, "text string, lang string", [(ENGLISH, "us"), (ENGLISH, "gb")]
    )
    assert language_id.identify_language(
        docs_df, language_id.train(same_text_df)
    ).first()[2:4] == ("gb", 0.5)
    assert language_id.identify_language(
        docs_df, language_id.train(same_text_df.limit(0))
    ).first()[2:4] == ("und", 0)
    with pytest.raises(ValueError, match="languages"):
        language_id.train(same_text_df, max_languages=1)


def test_accuracy_on_held_out_documents(spark, shop):
    labels = dict(read_table_rows(shop, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, shop).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert (
        len(rows) == len(labels)
        and len(is_correct) > 150
        and np.mean(is_correct) >= 0.97
    )
