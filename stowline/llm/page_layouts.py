"""Synthetic labelled pages in common web layouts, used to train the main-text extractor.

A corpus rarely has labels, and labels derived from its markup only cover the easy pages.
These pages are generated by rule in three markup styles: semantic elements, descriptive class
names, and anonymous divs. The text is random filler, since the model only uses structure, lengths
and boilerplate phrases.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

from stowline.llm.dom import ARTICLE_WORDS, BOILERPLATE_WORDS

_MARKUP_STYLES = ("semantic", "named", "anonymous")


def generate_labelled_layouts(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[str]]]:
    """Yield ``count`` synthetic pages as (HTML, main-text blocks) pairs."""
    rng = random.Random(seed)
    for _ in range(count):
        page_generator = _PageGenerator(rng)
        yield page_generator.page(), page_generator.blocks


def _to_table_layout(rows: list[list[str]]) -> str:
    """Render a legacy table-based layout, replacing non-nested divs with table cells."""

    def render_cell(html: str) -> str:
        is_single_div = html.count("<div>") == 1
        return f"<td>{html.removeprefix('<div>').removesuffix('</div>') if is_single_div else html}"

    return (
        "<table>"
        + "".join("<tr>" + "".join(map(render_cell, row)) for row in rows)
        + "</table>"
    )


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.blocks: list[str] = []
        self._random = rng
        self._dialect = rng.choice(_MARKUP_STYLES)

    def page(self) -> str:
        article = self._maybe(0.95, self._article) + self._maybe(0.5, self._comments)
        if self._random.random() < 0.5:
            article = self._box(article, "main", "main")
        columns = [
            article,
            self._maybe(0.6, self._sidebar),
            self._maybe(0.4, self._advert),
        ]
        self._random.shuffle(columns)
        if self._dialect == "anonymous" and self._random.random() < 0.25:
            return _to_table_layout([[self._masthead()], columns, [self._footer()]])
        page = self._maybe(0.3, self._notice) + self._maybe(0.9, self._masthead)
        page += self._maybe(0.4, self._advert) + self._wrapped("".join(columns))
        page += self._maybe(0.3, self._form) + self._maybe(0.9, self._footer)
        return self._wrapped(page + self._maybe(0.2, self._notice))

    def _article(self) -> str:
        title = self._maybe(
            0.9, lambda: self._block(self._random.choice(["h1"] * 5 + ["h2"]), 1, 12)
        )
        if self._random.random() < 0.2:
            title = self._box(title, "header", "entry-header")
        builders = [self._paragraph] * 12 + [self._structure] * 3
        if self._dialect != "anonymous":
            builders += self._advert, self._random.choice(
                [self._sidebar, self._form, self._notice]
            )
        n_parts = self._random.choice([0, 1, 2, 4, 7, 12])
        body = self._paragraph() + "".join(
            self._random.choice(builders)() for _ in range(n_parts)
        )
        if self._random.random() < 0.3:
            body = self._box(
                body, "section", self._random.choice(sorted(ARTICLE_WORDS))
            )
        if self._dialect != "anonymous":
            body += self._maybe(0.15, self._footer) + self._maybe(0.15, self._comments)
        return self._box(
            title + body, "article", self._random.choice(sorted(ARTICLE_WORDS))
        )

    def _paragraph(self) -> str:
        max_words = self._random.choice([4, 30, 80, 200])
        return self._block("div" if self._random.random() < 0.08 else "p", 1, max_words)

    def _structure(self) -> str:
        outer_tags, inner_tag, max_blocks = self._random.choice(
            [
                ("", "h2", 1),
                ("", "h3", 1),
                ("", "h4", 1),
                ("", "pre", 1),
                ("", "blockquote", 1),
                ("blockquote", "p", 2),
                ("section", "p", 4),
                ("div", "p", 4),
                ("figure", "figcaption", 1),
                ("ul", "li", 5),
                ("ol", "li", 5),
                ("dl", "dt", 3),
                ("dl", "dd", 3),
                ("table tr", "td", 4),
                ("table tr", "th", 4),
            ]
        )
        max_words = 60 if inner_tag in ("p", "pre", "blockquote") else 10
        html = self._several(
            1, max_blocks, lambda: self._block(inner_tag, 1, max_words)
        )
        for tag in reversed(outer_tags.split()):
            html = f"<{tag}>{html}</{tag}>"
        return html

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        words = (
            self._words(min_words, max_words) + self._maybe(0.02, lambda: " comments")
        ).split()
        self.blocks.append(" ".join(words))
        n_linked = (
            self._random.randint(0, len(words)) if self._random.random() < 0.15 else 0
        )
        return f"<{tag}><a>{' '.join(words[:n_linked])}</a> {' '.join(words[n_linked:])}</{tag}>"

    def _masthead(self) -> str:
        menu = self._box(self._links(3), "nav", "menu")
        if self._random.random() < 0.4:
            return menu
        tag = self._random.choice(["h1", "div", "p"])
        name = self._random.choice(["<a>{}</a>", "{}"]).format(self._words(1, 4))
        tagline = self._maybe(0.4, lambda: f"<p>{self._words(3, 15)}</p>")
        return self._box(
            f"<{tag}>{name}</{tag}>{tagline}{self._maybe(0.7, lambda: menu)}", "header"
        )

    def _sidebar(self) -> str:
        heading = self._maybe(0.6, lambda: f"<h3>{self._words(1, 3)}</h3>")
        about = self._maybe(0.5, lambda: f"<p>{self._words(8, 70)}</p>")
        links = self._maybe(
            1 if self._dialect == "anonymous" else 0.7, lambda: self._links(10)
        )
        return self._box(heading + about + links, "aside")

    def _comments(self) -> str:
        def build_comment() -> str:
            name = self._words(1, 3)
            author = self._random.choice(["<a>{}</a>", "{} says:", "{}", "{}"]).format(
                name
            )
            author = self._random.choice(["<div>{}</div>", "<b>{}</b>"]).format(author)
            body = self._several(1, 2, lambda: f"<p>{self._words(4, 90)}</p>")
            reply = self._maybe(0.3, lambda: "<a>Reply</a>")
            return f"<{tag}>{author}{body}{reply}</{tag}>" if show_author else body

        tag = self._random.choice(
            ["div", "li", "article" if self._dialect == "semantic" else "div"]
        )
        show_author = self._dialect == "anonymous" or self._random.random() < 0.7
        heading = self._maybe(0.4, lambda: "<h3>Comments</h3>")
        thread = (
            heading + self._several(1, 5, build_comment) + self._maybe(0.3, self._form)
        )
        return self._box(thread, self._random.choice(["div", "section"]))

    def _advert(self) -> str:
        templates = ["<a>{}</a>", "Advertisement {}", "<p>{}</p><a>Read more</a>"]
        if self._dialect != "anonymous":
            templates += "{}", "{}", "<p>{}</p>"
        html = self._random.choice(templates).format(self._words(2, 40))
        return self._box(
            html, "div" if "<p>" in html else self._random.choice(["div", "div", "p"])
        )

    def _notice(self) -> str:
        return self._box(
            f"<p>{self._words(5, 20)} cookies</p><button>{self._words(1, 2)}</button>"
        )

    def _form(self) -> str:
        intro = self._maybe(0.5, lambda: f"<p>{self._words(4, 25)}</p>")
        return f"<form>{intro}<label>{self._words(1, 3)}</label><input><button>Send</button></form>"

    def _footer(self) -> str:
        template = self._random.choice(
            ["© {}", "<p>© {}</p>", "<p>{}</p><a>Privacy</a>"]
        )
        html = template.format(self._words(2, 30)) + self._maybe(
            0.5, lambda: self._links(3)
        )
        return self._box(html, "footer")

    def _links(self, max_words: int) -> str:
        item, wrapper = self._random.choice(
            [("<li><a>{}</a></li>", "<ul>{}</ul>"), ("<a>{}</a> ", "{}")]
        )
        return wrapper.format(
            self._several(2, 5, lambda: item.format(self._words(1, max_words)))
        )

    def _box(self, html: str, tag: str = "div", class_name: str | None = None) -> str:
        """Wrap ``html`` in the page's markup style. Omit ``class_name`` for boilerplate."""
        if self._dialect == "anonymous":
            return f"<div>{html}</div>"
        is_generic = tag in ("div", "p", "section")
        if self._dialect == "semantic" and (class_name or not is_generic):
            return f"<{tag}>{html}</{tag}>"
        tag = tag if is_generic else "div"
        class_name = class_name or self._random.choice(sorted(BOILERPLATE_WORDS))
        return f'<{tag} class="{class_name}">{html}</{tag}>'

    def _wrapped(self, html: str) -> str:
        """Randomly add a wrapper, whose class or tag may misleadingly suggest boilerplate."""
        wrappers = (
            ["{}"] * 8 + ["<div>{}</div>"] * 5 + ['<div id="content">{}</div>'] * 2
        )
        misleading = ['<div class="has-sidebar">{}</div>', "<form>{}</form>"]
        plain_only = "<form>" in html or "<h1>" not in html
        return self._random.choice(
            wrappers if plain_only else wrappers + misleading
        ).format(html)

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(f"{self._random.getrandbits(20):x}" for _ in range(count))

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, probability: float, builder: Callable[[], str]) -> str:
        return builder() if self._random.random() < probability else ""
