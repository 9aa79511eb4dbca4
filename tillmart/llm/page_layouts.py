"""Generate labelled synthetic training pages from common web layouts.

Crawled pages are rarely labelled, and those that can be labelled from their markup are the easy cases. Synthetic
pages cover the hard ones: boilerplate inside the article, long comment threads, misleading class names, and markup
with no semantic hints. The text is random letters, since the extraction model uses no lexical features.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.runtime import make_arrow_udf, count_partitions

PAGES_PER_TASK = 400


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of (html, text). Each page is deterministic given its seed."""

    def generate_batch(seeds: pa.Array) -> pa.Array:
        pages = [SyntheticPage(seed) for seed in seeds.to_pylist()]
        return pa.array(
            [{"html": page.html, "text": "\n".join(page.content)} for page in pages]
        )

    seeds = spark.range(
        first_seed,
        first_seed + num_pages,
        numPartitions=count_partitions(num_pages, PAGES_PER_TASK),
    )
    return seeds.select(
        F.inline(
            F.array(
                make_arrow_udf(spark, generate_batch, "html string, text string")("id")
            )
        )
    )


class SyntheticPage:
    """A random page with its markup in ``html`` and its article text blocks in ``content``.

    Elements are generated in document order.
    """

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.content: list[str] = []
        self.uses_tags, self.uses_names = self.chance(0.5), self.chance(0.7)
        self.usual_words = self.random.choice(
            [6, 15, 30, 30, 60] if self.uses_tags or self.uses_names else [25, 50]
        )
        self.words = [
            "".join(self.random.choices(string.ascii_lowercase, k=2 + n % 8))
            for n in range(40)
        ]
        body = self.table_layout() if self.chance(0.08) else self.box_layout()
        self.html = f"<html><head><title>{self.text(5)}</title></head><body>{self.wrapped(body)}</body></html>"

    def box_layout(self) -> str:
        top = self.some(
            self.notice, self.site_header, self.menu, self.menu, self.advert
        )
        middle = (
            self.some(self.sidebar, self.menu, share=0.25)
            + self.column()
            + self.some(self.sidebar, self.advert)
        )
        return (
            top
            + self.wrapped(middle)
            + self.some(self.teasers, self.footer, self.notice, share=0.6)
        )

    def table_layout(self) -> str:
        rows = [
            [self.text(5)],
            [self.links(1), self.story(True), self.some(self.advert)],
            [self.text(10)],
        ]
        return f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows)}</table>"

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def some(self, *builders, share: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self.chance(share))

    def several(self, builder, max_count: int) -> str:
        return "".join(builder() for _ in range(self.random.randint(1, max_count)))

    def text(self, median_words: int) -> str:
        num_words = max(1, round(median_words * self.random.lognormvariate(0, 0.8)))
        return " ".join(self.random.choices(self.words, k=num_words)) + str(
            self.random.randrange(100)
        )

    def link(self, median_words: int = 1) -> str:
        return f'<a href="/">{self.text(median_words)}</a> '

    def box(
        self,
        inner: str,
        tag: str = "div",
        name: str = "",
        *,
        always_named: bool = False,
    ) -> str:
        """Wrap ``inner`` in an element, randomly omitting its semantic tag and class based on the page's style."""
        tag = tag if self.uses_tags and self.chance(0.9) else "div"
        has_class = (self.uses_names and self.chance(0.9)) or (
            always_named and tag in ("div", "section")
        )
        return f'<{tag} class="{name if has_class else ""}">{inner}</{tag}>'

    def wrapped(self, inner: str) -> str:
        wrappers = (
            ["{}"] * 6
            + ["<div>{}</div>"] * 4
            + ['<div class="with-sidebar">{}</div>', "<form>{}</form>"]
        )
        wrappers += [
            '<div id="content">{}</div>',
            "<table><tr><td>{}</td></tr></table>",
        ]
        return self.random.choice(wrappers).format(inner)

    def links(self, median_words: int) -> str:
        item, container = self.random.choice(
            [("<li>{}</li>", "<ul>{}</ul>")] * 3 + [("{}| ", "{}"), ("<p>{}</p>", "{}")]
        )
        return container.format(
            "".join(
                item.format(self.link(median_words))
                for _ in range(self.random.randint(2, 7))
            )
        )

    def menu(self) -> str:
        return self.box(self.links(1), "nav", "menu")

    def site_header(self) -> str:
        tag = self.random.choice(["h1", "div", "div"])
        logo = f"<{tag}>{self.link(2) if self.chance(0.7) else self.text(2)}</{tag}>"
        return self.box(
            logo + self.some(lambda: f"<p>{self.text(6)}</p>", self.menu),
            "header",
            "site-header",
        )

    def notice(self) -> str:
        return self.box(
            f"<p>{self.text(18)}</p>"
            + self.some(self.link, lambda: "<button>OK</button>"),
            name="notice",
        )

    def advert(self, inside: bool = False) -> str:
        inner = self.random.choice(
            [self.text(10), self.link(6), f"<p>{self.text(20)}</p>{self.link(2)}"]
        )
        if inside and self.chance(0.2):
            return f'<p class="sponsored">{self.text(20)}</p>'
        return self.box(
            inner, self.random.choice(["div", "aside"]), "ad", always_named=inside
        )

    def teasers(self) -> str:
        return self.box(f"<h3>{self.text(2)}</h3>{self.links(6)}", "aside", "related")

    def form(self) -> str:
        inner = f"<p>{self.text(10)}</p><label>{self.text(1)}</label><input><button>Send</button>"
        return (
            f"<form>{inner}</form>"
            if self.chance(0.8)
            else self.box(inner, name="newsletter")
        )

    def sidebar(self) -> str:
        def build_widget() -> str:
            return self.box(
                f"<h3>{self.link(4)}</h3><p>{self.text(25)}</p>",
                self.random.choice(["article", "div"]),
            )

        return self.box(
            self.teasers()
            + self.some(build_widget, build_widget, self.form, self.advert),
            "aside",
            "sidebar",
        )

    def footer(self) -> str:
        small_print = self.random.choice(["{}", "<p>{}</p>"]).format(self.text(12))
        return self.box(
            self.some(lambda: self.links(1)) + small_print, "footer", "footer"
        )

    def comments(self, inside: bool = False) -> str:
        def build_comment() -> str:
            author = f"<div>{self.link() if self.chance(0.5) else self.text(2)}</div>"
            return self.box(
                author + self.several(lambda: f"<p>{self.text(30)}</p>", 2),
                "article",
                "comment",
            )

        thread = self.several(
            build_comment if self.chance(0.8) else lambda: f"<p>{self.text(30)}</p>", 7
        )
        inner = f"<h3>{self.text(2)}</h3>{thread}{self.some(self.form)}"
        return self.box(
            inner, "section", "comments", always_named=inside or self.chance(0.5)
        )

    def column(self) -> str:
        title_outside = self.chance(0.15)
        inner = self.some(self.menu, self.advert, share=0.2) + (
            self.title() if title_outside else ""
        )
        inner += self.box(self.story(not title_outside), "article", "post")
        inner += self.some(self.teasers, self.form, self.comments, share=0.4)
        return (
            self.box(inner, "main", "main")
            if title_outside or self.chance(0.6)
            else inner
        )

    def story(self, with_title: bool) -> str:
        inner = self.title() if with_title and self.chance(0.9) else ""
        paragraph_template = self.random.choice(
            ["<p>{}</p>"] * 6 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        for _ in range(self.random.choice([1, 1, 1, 2, 4])):
            blocks = self.several(
                lambda: self.block(paragraph_template),
                self.random.choice([2, 6, 12, 24]),
            )
            inner += self.box(blocks, "section", "text") if self.chance(0.4) else blocks
        # Simulate verse, listings and transcripts, which consist of many very short blocks.
        inner += self.some(
            lambda: self.several(lambda: paragraph_template.format(self.prose(2)), 150),
            share=0.05,
        )
        return inner + self.some(
            self.teasers, self.form, lambda: self.comments(inside=True), share=0.12
        )

    def title(self) -> str:
        tag = self.random.choice(["h1"] * 8 + ["h2", "div"])
        inner = f"<{tag}>{self.prose(7)}</{tag}>" + self.some(
            lambda: f"<p>{self.prose(12)}</p>", share=0.2
        )
        return self.box(inner, "header", "post-header") if self.chance(0.3) else inner

    def block(self, paragraph_template: str) -> str:
        def build_row() -> str:
            return f"<tr>{self.several(lambda: f'<td>{self.prose(3)}</td>', 3)}</tr>"

        extras = [
            lambda: f"<h2>{self.prose(4)}</h2>",
            lambda: f"<ul>{self.several(lambda: f'<li>{self.prose(10)}</li>', 5)}</ul>",
            lambda: f"<blockquote><p>{self.prose(25)}</p></blockquote>",
            lambda: f"<figure><img><figcaption>{self.prose(8)}</figcaption></figure>",
            lambda: f"<table>{self.several(build_row, 3)}</table>",
            lambda: f"<div>{self.prose(self.usual_words)}</div>",
            lambda: self.advert(inside=True),
        ]
        return paragraph_template.format(self.prose(self.usual_words)) + self.some(
            *extras, share=0.04
        )

    def prose(self, median_words: int) -> str:
        """Append a text block to ``content`` and return its HTML, sometimes linking the first word or whole block."""
        self.content.append(text := self.text(median_words))
        link_text = self.random.choices(["", text.split()[0], text], [85, 13, 2])[0]
        return (
            f'<a href="/">{link_text}</a>{text.removeprefix(link_text)}'
            if link_text
            else text
        )
