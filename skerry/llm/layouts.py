"""Synthetic labelled pages for training an extractor when no hand-labelled data is available.

The extractor uses only page structure and ignores the words, so pages contain placeholder text in
random layouts: semantic elements, ``div`` elements with descriptive classes, or generic markup.
"""

import random
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from skerry.sources.tables import literal_table

SEMANTIC = "semantic"
CLASSES = "classes"
MUTE = "mute"

# Maps each page component to its semantic element, if any, and a typical CSS class.
_MARKUP = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "main": ("main", "content"),
    "article": ("article", "post"),
    "text": ("section", "entry-content"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "advert"),
    "related": (None, "related"),
    "comments": (None, "comments"),
    "comment": (None, "comment"),
}


def build_synthetic_pages(spark: SparkSession, n_pages: int = 600) -> DataFrame:
    """Build a deterministic ``(html, main_text)`` DataFrame of ``n_pages`` synthetic pages."""
    return literal_table(
        spark, generate_pages(n_pages), "html string, main_text string"
    )


def generate_pages(
    n_pages: int,
    seed: int = 0,
    styles: tuple[str, ...] = (SEMANTIC, SEMANTIC, CLASSES, MUTE),
) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs, each in a style sampled from ``styles``."""
    rng = random.Random(seed)
    for _ in range(n_pages):
        page = _PageGenerator(rng, rng.choice(styles))
        yield page.html(), "\n".join(page.content)


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str):
        self.draw, self.style = rng, style
        self.content: list[str] = []
        self._serials = count()

    def html(self) -> str:
        before = self._some(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        main = self._story() if self._chance(0.95) else ""
        main += self._some(
            self._comments, self._related, self._teasers, self._form, chance=0.25
        )
        if self._chance(0.5):
            main = self._part("main", main)
        after = self._some(
            self._sidebar, self._advert, self._form, self._footer, self._notice
        )
        body = before + main + after
        if self._chance(0.15):
            rows = (
                self._prose(1, 8) + before,
                f"{self._links(2)}<td>{main}",
                self._prose(3, 30),
            )
            body = f"<table><tr><td>{'<tr><td>'.join(rows)}</table>{after}"
        return f"<html><body>{self._maybe_boxed(body)}</body></html>"

    def _story(self) -> str:
        omit_wrappers, title = self._chance(0.1), ""
        if self._chance(0.85):
            tag = self.draw.choice(["h1", "h1", "h1", "h2"])
            title = self._maybe_boxed(f"<{tag}>{self._kept(1, 12)}</{tag}>", chance=0.1)
            if self.style != MUTE and not omit_wrappers and self._chance(0.25):
                title = self._part("header", title)
        template = self.draw.choice(
            [*["<p>{}</p>"] * 4, "<div>{}</div>", "<div><p>{}</p></div>"]
        )
        sections = [
            self._section(template) for _ in range(self.draw.choice([1, 1, 1, 2, 3]))
        ]
        if not omit_wrappers and self._chance(0.4):
            sections = [self._part("text", section) for section in sections]
        article = title + "".join(sections)
        return article if omit_wrappers else self._part("article", article)

    def _section(self, template: str) -> str:
        blocks = [self._paragraph(template)]
        for _ in range(self.draw.choice([0, 1, 2, 4, 6])):
            if self.style != MUTE and self._chance(0.15):
                builders = (
                    self._advert,
                    self._related,
                    self._sidebar,
                    self._form,
                    self._comments,
                )
                blocks.append(self.draw.choice(builders)())
            blocks.append(
                self._paragraph(template) if self._chance(0.7) else self._other_block()
            )
        return "".join(blocks)

    def _paragraph(self, template: str) -> str:
        words = self._kept(
            *self.draw.choice([(1, 3), (3, 20), (20, 60), (40, 160)])
        ).split()
        if len(words) > 2 and self._chance(0.3):
            n_link_words = self.draw.randint(1, len(words) // 2)
            words[-n_link_words:] = [
                f'<a href="/">{" ".join(words[-n_link_words:])}</a>'
            ]
        return template.format(" ".join(words))

    def _other_block(self) -> str:
        outer, inner, max_items = self.draw.choice(
            [
                ("{}", "<h2>{}</h2>", 1),
                ("{}", "<pre>{}</pre>", 1),
                ("<ul>{}</ul>", "<li>{}</li>", 4),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 3),
            ]
        )
        return outer.format(
            "".join(inner.format(self._kept(1, 9)) for _ in self._times(1, max_items))
        )

    def _header(self) -> str:
        template = self.draw.choice(
            ['<h1><a href="/">{}</a></h1>', "<h1>{}</h1>", "<p>{}</p>", "{}"]
        )
        return self._part(
            "header", template.format(self._filler(1, 6)) + self._some(self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _related(self) -> str:
        return self._part("related", f"<h3>{self._filler(1, 3)}</h3>{self._links(9)}")

    def _teasers(self) -> str:
        template = '<article><h3><a href="/">{}</a></h3><p>{}</p></article>'
        teasers = (
            template.format(self._filler(2, 8), self._filler(5, 25)) for _ in range(3)
        )
        return f"<section>{''.join(teasers)}</section>"

    def _sidebar(self) -> str:
        inner_html = self._some(
            lambda: self._links(6), lambda: self._prose(5, 90), chance=0.7
        )
        return self._part("sidebar", f"<h3>{self._filler(1, 3)}</h3>{inner_html}")

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(lambda: self._links(2)) + self._prose(3, 40)
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._prose(6, 50) + self._some(lambda: self._links(2))
        )

    def _advert(self) -> str:
        return self._part("advert", self._prose(2, 50))

    def _form(self) -> str:
        return self._part("form", f"{self._prose(2, 20)}<input><button>Go</button>")

    def _comments(self) -> str:
        comments = (
            self._part(
                "comment", f"<b>{self._filler(1, 2)}</b><p>{self._filler(3, 120)}</p>"
            )
            for _ in self._times(1, 4)
        )
        return self._part(
            "comments", f"<h3>{self._filler(1, 2)}</h3>{''.join(comments)}"
        )

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._filler(1, max_words)}</a>' for _ in self._times(2, 5)
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.5)
            else " | ".join(links)
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        return self.draw.choice(["{}", "<p>{}</p>"]).format(
            self._filler(min_words, max_words)
        )

    def _part(self, component: str, inner_html: str) -> str:
        tag, css_class = _MARKUP[component]
        if self.style == SEMANTIC and tag and self._chance(0.9):
            return f"<{tag}>{inner_html}</{tag}>"
        if self.style == MUTE or self._chance(0.05):
            return f"<div>{inner_html}</div>"
        return f'<div class="{css_class}">{inner_html}</div>'

    def _maybe_boxed(self, inner_html: str, chance: float = 0.3) -> str:
        return f"<div>{inner_html}</div>" if self._chance(chance) else inner_html

    def _kept(self, min_words: int, max_words: int) -> str:
        self.content.append(self._filler(min_words, max_words))
        return self.content[-1]

    def _filler(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text that is unique within the page."""
        return f"n{next(self._serials)}" + " lorem" * (
            self.draw.randint(min_words, max_words) - 1
        )

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(build() for build in builders if self._chance(chance))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self.draw.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self.draw.random() < probability
