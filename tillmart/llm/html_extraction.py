"""Extract the main text of web pages with a graphical model on the element tree.

Every block element and text block is in one of three states: boilerplate, a wrapper around the article, or
content. Node potentials use markup and text statistics rather than words, so the model is language-independent.
Parent-child potentials couple the states: a short line inside the article is kept, while a long comment outside
it is dropped. Sum-product message passing gives each block's marginal probability of being content. The weights
are fitted to labelled pages by maximum likelihood.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm.arrays import lengths_to_offsets
from tillmart.llm.html_tree import Hint, Kind, Node, PageParser
from tillmart.llm.runtime import make_arrow_udf, count_partitions
from tillmart.llm.tree_model import NodeFeatures, Forest, TreeModel

STATES = BOILERPLATE, WRAPPER, CONTENT = range(3)

# Position of a node relative to another on the same page. ABOVE is an ancestor and BELOW is a descendant.
RELATIVE_POSITIONS = ABSENT, BEFORE, ABOVE, SAME, BELOW, AFTER = range(6)

# Text weights for locating the main content: inside page furniture (navigation, footers and similar boilerplate),
# and inside elements marked up as content.
FURNITURE_WEIGHT, DECLARED_WEIGHT = 0.002, 5.0

PAGES_PER_BATCH = 64


def extract(
    pages: DataFrame, model: TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, one per line in document order.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty html produces an
    empty string. Rows are processed independently, so duplicates and null keys need no special handling. Other
    columns are passed through.
    """
    predict = partial(_predict_main_texts, model=model, min_probability=min_probability)
    return pages.withColumn(
        "text",
        make_arrow_udf(pages.sparkSession, predict, "string")(F.expr("string(html)")),
    )


def train(
    labelled: DataFrame,
    *,
    max_pages: int = 2000,
    max_chars: int = 100_000,
    steps: int = 200,
) -> TreeModel:
    """Fit the model to (html, text) rows, where ``text`` is the expected output of ``extract``.

    Training drops rows with nulls and samples at most ``max_pages`` pages of at most ``max_chars`` characters.
    """
    sample = sample_pages(
        labelled.select("html", "text").dropna(), max_pages, max_chars
    ).toArrow()
    if not len(sample):
        raise ValueError("There are no labelled pages to learn from")
    batches = []
    for rows in sample.combine_chunks().to_batches(PAGES_PER_BATCH):
        pages = PageBatch(rows["html"].to_pylist())
        batches.append((pages.evidence, pages.states(rows["text"].to_pylist())))
    initial_model = TreeModel(
        np.zeros((pages.feature_count, len(STATES))),
        np.zeros((3 * len(Kind), len(STATES), len(STATES))),
    )
    return initial_model.fitted(batches, steps)


def sample_pages(
    pages: DataFrame, max_pages: int, max_chars: int = 100_000
) -> DataFrame:
    """Deterministically sample at most ``max_pages`` rows whose ``html`` has at most ``max_chars`` characters."""
    html_hash = F.xxhash64("html")
    sampled = pages.filter(
        F.pmod(html_hash, F.lit(count_partitions(pages.count(), 2 * max_pages))) == 0
    )
    return (
        sampled.filter(F.length("html") <= max_chars)
        .orderBy(html_hash)
        .limit(max_pages)
    )


def label_from_markup(pages: DataFrame) -> DataFrame:
    """Derive (html, text) training rows from markup, with null text where the main text is ambiguous.

    A page is unambiguous if it has one ``<article>``, containing the headline and only headings and paragraphs.
    """
    article_text_udf = make_arrow_udf(
        pages.sparkSession, _extract_article_texts, "string"
    )
    return pages.select("html", article_text_udf("html").alias("text"))


class PageBatch:
    """The nodes of a batch of pages, stored as arrays. Counts cover each node's entire subtree."""

    def __init__(self, sources: Iterable[str | None]) -> None:
        parser = PageParser()
        for html in sources:
            parser.read(html or "")
        self.texts = parser.texts
        self.own = Node(
            *np.array(parser.nodes, np.int64).reshape(-1, len(Node._fields)).T
        )
        self.forest = forest = Forest(self.own.parent, self.own.depth)
        self.numbers = np.arange(len(parser.nodes))
        self.page = np.cumsum(self.own.kind == Kind.PAGE) - 1
        self.ends = self.numbers + forest.sum_up(np.ones(len(self.numbers)))
        self.is_text = self.own.kind == Kind.TEXT
        self.blocks = forest.sum_up(self.is_text)
        self.has_controls = forest.sum_up(np.isin(self.numbers, parser.controls)) > 0
        self.is_title = (self.own.kind == Kind.TITLE) & (self.blocks > 0)

    def joined(self, mask: np.ndarray) -> list[str]:
        """Return each page's text blocks selected by ``mask``, joined with newlines."""
        lines: list[list[str]] = [[] for _ in self.forest.roots]
        leaves = np.flatnonzero(mask & self.is_text)
        for leaf, page in zip(leaves.tolist(), self.page[leaves].tolist(), strict=True):
            lines[page].append(self.texts[leaf])
        return ["\n".join(blocks) for blocks in lines]

    def states(self, main_texts: Sequence[str]) -> np.ndarray:
        """Return the ground-truth state of each node.

        The article is the lowest common ancestor of all content, and its ancestors are wrappers.
        """
        expected_lines = [set(text.split("\n")) for text in main_texts]
        is_content = np.zeros(len(self.numbers), bool)
        is_content[
            [
                leaf
                for leaf, text in self.texts.items()
                if text in expected_lines[self.page[leaf]]
            ]
        ] = True
        content_counts = self.forest.sum_up(is_content)
        article = self._best(
            self.own.depth + 1,
            (content_counts > 0) & (content_counts == self._of_page(content_counts)),
        )
        return np.select(
            [self._place(article) == ABOVE, content_counts > 0],
            [WRAPPER, CONTENT],
            BOILERPLATE,
        )

    @property
    def feature_count(self) -> int:
        return sum(cardinality for _, cardinality in self._features)

    @property
    def evidence(self) -> NodeFeatures:
        values, cardinalities = zip(*self._features, strict=True)
        return NodeFeatures(
            self.forest,
            np.array(values) + lengths_to_offsets(np.array(cardinalities))[:-1, None],
            values[0],
        )

    @cached_property
    def _features(self) -> list[tuple[np.ndarray, int]]:
        """The per-node values and cardinality of each feature. The first feature also selects the edge potential."""
        forest = self.forest
        kind = self.own.kind
        hint = self.own.hint
        chars = forest.sum_up(self.own.chars)
        link_chars = forest.sum_up(self.own.link_chars)
        has_title = forest.sum_up(self.is_title) > 0
        is_large = chars - link_chars > 0.3 * self._of_page(chars - link_chars)
        # A name like "with-sidebar" does not imply boilerplate if the element holds the title and much of the text.
        has_boilerplate_markup = np.isin(kind, [Kind.FURNITURE, Kind.FORM]) | (
            hint == Hint.FURNITURE
        )
        is_boilerplate = has_boilerplate_markup & ~(has_title & is_large)
        boilerplate_depth = forest.sum_down(is_boilerplate)
        declares_content = (
            np.isin(kind, [Kind.ARTICLE, Kind.MAIN]) | (hint == Hint.CONTENT)
        ) & (boilerplate_depth == 0)
        in_declared_content = forest.sum_down(declares_content) > 0
        weight = FURNITURE_WEIGHT ** np.minimum(boilerplate_depth, 4) * np.where(
            in_declared_content, DECLARED_WEIGHT, 1
        )
        text_score = forest.sum_up((self.own.chars - self.own.link_chars) * weight)

        # Reference nodes: the element with the most weighted text in its own paragraphs, the last title before
        # that element ends, and their lowest common ancestor.
        main_node = self._best(
            np.bincount(
                forest.parents, text_score * (self.blocks == 1), len(text_score)
            ),
            self.blocks > 1,
        )
        title = self._best(
            weight * (1 + self.numbers / len(text_score)),
            self.is_title & (self._place(main_node) != AFTER),
        )
        is_common_ancestor = np.isin(self._place(main_node), [ABOVE, SAME]) & np.isin(
            self._place(title), [ABOVE, ABSENT]
        )
        article_position = self._place(
            self._best(self.own.depth + 1, is_common_ancestor)
        ), len(RELATIVE_POSITIONS)

        structure = np.where(self.is_text, 0, 1 + (self.blocks > 1)), 3
        text_share = _bucketise(
            text_score / np.maximum(self._of_page(text_score), 1e-12),
            0.001,
            0.02,
            0.1,
            0.3,
            0.6,
            0.9,
            0.99,
        )
        return [
            _cross_features((kind, len(Kind)), structure),
            _cross_features((kind, len(Kind)), (has_title, 2)),
            _cross_features((hint, len(Hint)), (has_title, 2)),
            _cross_features((is_boilerplate, 2), (boilerplate_depth > 0, 2)),
            _cross_features(
                (in_declared_content, 2),
                (self._of_page(forest.sum_up(declares_content)) > 0, 2),
                (has_title, 2),
            ),
            _cross_features(
                _bucketise(link_chars / np.maximum(chars, 1), 0.01, 0.2, 0.5, 0.8),
                structure,
            ),
            _cross_features(
                _bucketise(chars / np.maximum(self.blocks, 1), 1, 12, 30, 80, 200),
                structure,
            ),
            _cross_features(text_share, structure),
            _cross_features(text_share, (self.has_controls, 2)),
            _cross_features(
                (self._place(main_node), len(RELATIVE_POSITIONS)), article_position
            ),
            _cross_features(
                (self._place(title), len(RELATIVE_POSITIONS)), article_position
            ),
        ]

    def _of_page(self, totals: np.ndarray) -> np.ndarray:
        return totals[self.forest.roots][self.page]

    def _best(self, scores: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Return each page's highest-scoring eligible node, or -1 if there is none. Ties go to the last node."""
        scores = scores * eligible
        top_nodes = np.flatnonzero(
            eligible
            & (scores == np.maximum.reduceat(scores, self.forest.roots)[self.page])
        )
        best = np.full(len(self.forest.roots), -1)
        np.maximum.at(best, self.page[top_nodes], top_nodes)
        return best

    def _place(self, reference_nodes: np.ndarray) -> np.ndarray:
        """Return each node's position relative to its page's reference node."""
        nodes = self.numbers
        reference = reference_nodes[self.page]
        cases = [
            reference < 0,
            self.ends <= reference,
            nodes < reference,
            nodes == reference,
            nodes < self.ends[reference],
        ]
        return np.select(cases, [ABSENT, BEFORE, ABOVE, SAME, BELOW], AFTER)


def _bucketise(values: np.ndarray, *bin_edges: float) -> tuple[np.ndarray, int]:
    return np.digitize(values, bin_edges), len(bin_edges) + 1


def _cross_features(*features: tuple[np.ndarray, int]) -> tuple[np.ndarray, int]:
    values, cardinalities = zip(*features, strict=True)
    return np.ravel_multi_index(
        [value.astype(np.int64) for value in values], cardinalities
    ), int(np.prod(cardinalities))


def _predict_main_texts(
    sources: pa.Array, model: TreeModel, min_probability: float
) -> pa.Array:
    pages = PageBatch(sources.to_pylist())
    marginals, _ = model.marginals(pages.evidence)
    return pa.array(pages.joined(marginals[:, CONTENT] >= min_probability), pa.string())


def _extract_article_texts(sources: pa.Array) -> pa.Array:
    pages = PageBatch(sources.to_pylist())
    is_article = pages.own.kind == Kind.ARTICLE
    in_article = pages.forest.sum_down(is_article) > 0
    is_prose = np.isin(
        pages.own.kind, [Kind.TEXT, Kind.PARAGRAPH, Kind.TITLE, Kind.HEADING]
    ) & (pages.own.hint == 0)
    article_counts, title_counts, non_prose_counts = (
        np.bincount(pages.page, mask)
        for mask in (is_article, in_article & pages.is_title, in_article & ~is_prose)
    )
    return pa.array(
        pages.joined(in_article),
        pa.string(),
        mask=(article_counts != 1) | (title_counts != 1) | (non_prose_counts > 1),
    )
