"""Synthetic web pages with common layouts and ground-truth main text, for training a content extractor.

The text is filler because the extractor only uses structure. A page marks its sections with semantic tags,
descriptive class names, a mix of both, or neither.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventgate.llm.dom import HINT_KEYWORDS
from eventgate.llm.frames import map_batches

_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PAGES_PER_TASK = 500


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 1500, first_seed: int = 0
) -> DataFrame:
    """Generate one page per seed, with the columns ``html`` and ``main_text``."""
    seeds_df = spark.range(
        first_seed, first_seed + n_pages, numPartitions=n_pages // _PAGES_PER_TASK + 1
    )
    return map_batches(seeds_df, _generate_batch, "html string, main_text string")


def _generate_batch(batch: pa.RecordBatch) -> dict:
    pages = [_SyntheticPage(seed) for seed in batch["id"].to_pylist()]
    return {
        "html": [page.html for page in pages],
        "main_text": ["\n\n".join(page.main_blocks) for page in pages],
    }


class _SyntheticPage:
    """A random HTML page generated from a seed."""

    def __init__(self, seed: int) -> None:
        self._chance = random.Random(seed)
        self._semantic, self._named = self._chance.choice(
            [(1, 1), (1, 0.5), (0.5, 1), (0, 1), (0, 0.6), (0, 0)]
        )
        self._busy = self._chance.choice([0, 0.3, 0.6, 1, 1, 1, 1.5])
        self.main_blocks = []
        body = (
            self._some("menu", "advert", rate=0.2)
            + self._article()
            + self._some("sidebar", "comment", "form")
        )
        if self._maybe(0.6):
            body = (
                self._tag("main", body)
                if self._maybe(self._semantic)
                else self._box("content", body, 0)
            )
        body = self._wrapped(
            self._some("sidebar", rate=0.3)
            + body
            + self._some("sidebar", "comment", "advert")
        )
        header = self._some("notice", "header", "menu", "advert", rate=0.6)
        footer = self._some("footer", "notice")
        self.html = self._wrapped(header + body + footer)

    def _maybe(self, rate: float) -> bool:
        return self._chance.random() < rate

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._chance.random())
        letters = "".join(self._chance.choices(string.ascii_lowercase, k=6))
        return " ".join([letters[: self._chance.randint(3, 6)]] * count)

    def _tag(self, tag: str, inner_html: str, class_name: str = "") -> str:
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _box(
        self, hint: str, inner_html: str, semantic_rate: float | None = None
    ) -> str:
        if hint in _SEMANTIC_TAGS and self._maybe(
            self._semantic if semantic_rate is None else semantic_rate
        ):
            return self._tag(_SEMANTIC_TAGS[hint], inner_html)
        class_name = (
            self._chance.choice(HINT_KEYWORDS[hint].split())
            if self._maybe(self._named)
            else ""
        )
        return self._tag(
            self._chance.choice(["div", "div", "section"]), inner_html, class_name
        )

    def _wrapped(self, inner_html: str) -> str:
        while self._maybe(0.35):
            inner_html = self._tag(
                "div",
                inner_html,
                self._chance.choice(["", "", "", "content", "with-sidebar", "form"]),
            )
        return (
            f"<table><tr><td>{inner_html}</td></tr></table>"
            if self._maybe(0.05)
            else inner_html
        )

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="#">{self._words(1, max_words)}</a>'
            for _ in range(self._chance.randint(1, 7))
        ]
        if self._maybe(0.3):
            return " | ".join(links)
        return self._tag("ul", "".join(self._tag("li", link) for link in links))

    def _some(self, *hints: str, rate: float = 0.4) -> str:
        return "".join(
            self._box(hint, self._clutter(hint))
            for hint in hints
            if self._maybe(rate * self._busy)
        )

    def _clutter(self, hint: str) -> str:
        heading = self._tag(
            self._chance.choice(["h2", "h3"]), self._words(1, 3)
        ) * self._maybe(0.6)
        text = (
            self._tag("p", self._words(3, 60))
            if self._maybe(0.5)
            else self._words(2, 60)
        )
        if hint == "menu":
            return self._links(2)
        if hint == "header":
            site_name = self._tag(self._chance.choice(["a", "span"]), self._words(1, 4))
            return self._tag(
                self._chance.choice(["h1", "div"]), site_name
            ) + self._some("menu", "form")
        if hint == "comment":
            return heading + "".join(
                self._comment() for _ in range(self._chance.randint(1, 6))
            )
        if hint == "form":
            return f"{heading}<label>{self._words(1, 15)}</label><input><button>{self._words(1, 2)}</button>"
        if hint == "sidebar":
            return heading + text * self._maybe(0.4) + self._links(9)
        return text + self._links(3) * self._maybe(0.3)

    def _comment(self) -> str:
        author = self._tag(
            "div", self._tag(self._chance.choice(["a", "b"]), self._words(1, 4))
        )
        inner_html = author * self._maybe(0.8) + self._tag("p", self._words(4, 90))
        return (
            self._tag("article", inner_html)
            if self._maybe(self._semantic * 0.2)
            else self._box("comment", inner_html)
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(1, 4)
        has_link = len(text) > 40 and self._maybe(0.25)
        self.main_blocks.append(f"{text} {link_text}" if has_link else text)
        return self._tag(
            tag, f'{text} <a href="#">{link_text}</a>' if has_link else text
        )

    def _article(self) -> str:
        title = (
            self._main(self._chance.choice(["h1", "h1", "h1", "h2"]), 1, 14)
            if self._maybe(0.85)
            else ""
        )
        title = self._box("header", title) if self._maybe(0.2) else title
        paragraph_tag = self._chance.choice(["p", "p", "p", "div"])
        max_words = self._chance.choice([4, 40, 150, 150, 600])
        parts = [
            self._part(paragraph_tag, max_words)
            for _ in range(round(30 ** self._chance.random()))
        ]
        if self._maybe(0.15):
            parts = [
                self._tag("section", "".join(parts[start : start + 3]))
                for start in range(0, len(parts), 3)
            ]
        body = (
            self._box("content", "".join(parts), 0)
            if self._maybe(0.3)
            else "".join(parts)
        )
        return (
            title + self._box("content", body)
            if self._maybe(0.1)
            else self._box("content", title + body)
        )

    def _part(self, paragraph_tag: str, max_words: int) -> str:
        part = self._main("h2", 1, 9) if self._maybe(0.1) else ""
        part += self._main(
            paragraph_tag, self._chance.choice([1, max_words // 4]), max_words
        )
        if self._maybe(0.06):
            part += self._tag(
                "ul",
                "".join(
                    self._main("li", 1, 25) for _ in range(self._chance.randint(2, 5))
                ),
            )
        if self._maybe(0.03):
            rows = (
                self._tag("tr", self._main("td", 1, 5) + self._main("td", 1, 9))
                for _ in range(3)
            )
            part += self._tag("table", "".join(rows))
        if self._maybe(0.04):
            part += self._tag("blockquote", self._main("p", 4, 50))
        if self._maybe(0.1 * self._busy):
            hint = self._chance.choice(
                [
                    "advert",
                    "advert",
                    "sidebar",
                    "form",
                    "notice",
                    "footer",
                    "menu",
                    "comment",
                ]
            )
            part += self._tag(
                "div",
                self._clutter(hint),
                self._chance.choice(HINT_KEYWORDS[hint].split()),
            )
        return part + self._tag("div", self._links(8)) * self._maybe(0.02 * self._busy)
