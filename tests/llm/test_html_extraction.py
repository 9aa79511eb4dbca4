"""Test exact message passing and article extraction from held-out pages."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    has_conflicting_columns,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tillmart.llm import html_extraction, queries
from tillmart.llm.html_tree import PageParser
from tillmart.llm.page_layouts import generate_synthetic_pages
from tillmart.llm.tree_model import Forest

# A synthetic article and the hand-written page layouts that contain it.
BLOCKS = [
    "Tides & times",
    prose(1, 60),
    "Yes.",
    "Second part",
    prose(2, 40),
    "one item",
    "another item",
]
BODY = "<p>{1}</p><p>{2}<h2>{3}</h2><p>{4}</p><ul><li>{5}<li>{6}</ul>".format(*BLOCKS)
TITLE = "<h1>Tides &amp; times</h1>"
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
COMMENTS_HTML = "".join(
    f"<div><b>reader{n}</b><p>{prose(10 + n, 80)}</p></div>" for n in range(4)
)
LAYOUTS = [
    f"<header><h1>The Daily</h1><nav>{LINKS}</nav></header><main><article><header>{TITLE}</header>{BODY}"
    f"<footer>Tags: sea</footer></article><section id=comments>{COMMENTS_HTML}</section></main><footer>© us</footer>",
    f"<div id=cookieBar><p>{prose(3, 30)}</p></div><div class='layout has-sidebar'><div class=entry>{TITLE}"
    f"<div class='ad-slot'>{prose(4, 20)}</div>{BODY}</div><div class=sidebar><p>{prose(5, 90)}</p></div></div>",
    f"<div>{LINKS}</div><div><div>{TITLE}{BODY}</div><div><h3>More</h3>{LINKS}</div></div><div>{prose(6, 12)}</div>",
    f"<form><table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td>{prose(7, 9)}</table></form>",
    f"<article>{TITLE}{BODY}<aside>{prose(8, 40)}</aside><form><p>{prose(9, 15)}<input></form>"
    f"<div class=comments>{COMMENTS_HTML}</div></article>",
    TITLE + BODY,
]


@pytest.fixture(scope="module")
def model(spark):
    return html_extraction.train(generate_synthetic_pages(spark, 1200))


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    node_scores = rng.normal(size=(7, 3))
    edge_scores = rng.normal(size=(7, 3, 3))
    expected = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        indices = range(7), states[parents], states
        expected[indices] += np.exp(
            node_scores[range(7), states].sum()
            + edge_scores[indices][parents != range(7)].sum()
        )
    expected /= expected[0].sum()
    beliefs, joint = Forest(parents, np.array([0, 1, 2, 2, 1, 0, 1])).marginals(
        node_scores, edge_scores
    )
    assert np.allclose(beliefs, expected.sum(axis=1)) and np.allclose(
        joint[1:5], expected[1:5]
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<P>a<B>b</B> \n\t c&nbsp;&#233;&lt;i&gt; </p>d", ["ab c é<i>", "d"]),
        (
            "<title>t</title><script>x = '</p>'</script>a<!-- <p>b --><style>p {}</style>c",
            ["ac"],
        ),
        (
            "<p title='a > b'>1 < 2<br>3</div></b><p hidden>x<p><i style='display: none'>y</i>4",
            ["1 < 2", "3", "4"],
        ),
        ("<p>a<svg/>b<button>press<p>c<a href='x", ["ab", "c"]),
        ("a<script>never closed<p>b", ["a"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    parser = PageParser()
    parser.read(source)
    assert list(parser.texts.values()) == blocks


def test_extract_handles_unseen_layouts_and_edge_cases(spark, model):
    paragraphs = [prose(n, 1 + n % 30) for n in range(8000)]
    expected = dict.fromkeys(LAYOUTS, "\n".join(BLOCKS)) | {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
    }
    expected[f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}"] = "\n".join(
        paragraphs
    )
    expected["<div>" * 3000 + TITLE + BODY] = "\n".join(BLOCKS)
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            "html string, text string",
            [(page, "old") for page in [*expected, ""]],
        )
    )
    rows = html_extraction.extract(pages_df, model).collect()
    assert [row.text for row in rows] == [
        *expected.values(),
        "",
    ] and has_conflicting_columns(rows)


def test_accuracy_on_held_out_synthetic_pages(spark, model):
    pages_df = generate_synthetic_pages(
        spark, 400, first_seed=10_000
    ).withColumnRenamed("text", "wanted")
    assert (
        html_extraction.extract(pages_df, model).filter("text = wanted").count()
        >= 0.9 * 400
    )


def test_training_requires_labels(spark):
    with pytest.raises(ValueError, match="no labelled pages"):
        html_extraction.train(
            create_df(spark, "html string, text string", [("<p>a", None)])
        )


def test_page_texts_query_extracts_articles(spark, large_shop):
    def extract_article(source: str) -> str:
        blocks = re.split(
            "<p>|</h1>", source[source.index("<article>") : source.index("</article>")]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article(source)
        for page_id, source in read_table_rows(large_shop, "pages", "page_id", "html")
    }
    rows = queries.page_texts(spark, large_shop).collect()
    assert {row.page_id: row.text for row in rows} == expected and all(
        row.n_chars == len(row.text) for row in rows
    )
