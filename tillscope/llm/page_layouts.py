"""Generate training data for the block labeller without manual annotation.

Pages with an `article` element can be labelled from their markup, but a model trained only on
those would overfit to that markup. Their text is therefore also rendered into synthetic layouts
with semantic tags, descriptive class names, or neither, where the labels are known by construction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from html import escape
from random import Random

from tillscope.llm.page_blocks import (
    NAMES_BY_ROLE,
    TAGS_BY_ROLE,
    Block,
    parse_blocks,
    role_bits,
)

LabelledPage = tuple[list[Block], list[bool]]

_ARTICLE_MASK = role_bits("article")
_BOILERPLATE_MASK = role_bits(
    "menu", "footer", "sidebar", "notice", "advert", "form", "comments"
)

# Unicode private-use character that marks article blocks so they can be identified after parsing.
_MARKER_CHAR = "\ue000"
_WRAPPER_TEMPLATES = ("<div>{}</div>", "<table><tr><td>{}</td></tr></table>")
_PLACEHOLDER_TEXT = "Some words that stand in for the text of an article, where no page has any to offer."


def labelled_by_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label non-boilerplate `article` blocks as main text. Return None if the page has none."""
    labels = [
        b.element.path & (_ARTICLE_MASK | _BOILERPLATE_MASK) == _ARTICLE_MASK
        for b in blocks
    ]
    return (blocks, labels) if any(labels) else None


class LayoutGenerator:
    """Generates synthetic labelled pages using words sampled from `texts`."""

    def __init__(self, texts: Sequence[str], seed: int = 0):
        self._words = (
            escape(" ".join(texts).replace(_MARKER_CHAR, " ")).split()
            or _PLACEHOLDER_TEXT.split()
        )
        self._random = Random(seed)
        self._style = "tags"
        self._box = _WRAPPER_TEMPLATES[0]

    def page(self) -> LabelledPage:
        """Generate a labelled page with a random layout."""
        self._style = self._random.choices(
            ["tags", "names", "mixed", "bare"], [2, 2, 2, 3]
        )[0]
        self._box = self._random.choices(_WRAPPER_TEMPLATES, [3, 1])[0]
        top = self._some(self._notice, 0.3) + self._some(self._header, 0.6)
        top += self._some(self._menu, 0.7) + self._some(self._advert, 0.3)
        content = (
            self._some(self._menu, 0.15)
            + self._article()
            + self._some(self._advert, 0.15)
        )
        content += self._some(self._comments, 0.35) + self._some(self._form, 0.25)
        if self._style != "bare" and self._chance(0.4):
            content = f"<main>{content}{self._some(self._sidebar, 0.3)}</main>"
        middle = (
            self._some(self._sidebar, 0.25) + content + self._some(self._sidebar, 0.45)
        )
        bottom = self._some(self._footer, 0.85) + self._some(self._notice, 0.2)

        blocks = parse_blocks(
            f"<body>{self._wrapped(top + self._wrapped(middle) + bottom)}"
        )
        labels = [_MARKER_CHAR in block.text for block in blocks]
        return [
            replace(block, text=block.text.replace(_MARKER_CHAR, ""))
            for block in blocks
        ], labels

    def _article(self) -> str:
        tag = self._random.choices(["h1", "h2"], [9, 1])[0]
        title = f"<{tag}>{_MARKER_CHAR}{self._text(2, 12)}</{tag}>" * self._chance(0.9)
        render_passage = self._random.choices(
            [self._passage, self._boxed, self._broken], [8, 1, 1]
        )[0]
        parts = [render_passage() for _ in range(self._size(1, 14))]
        for render_boilerplate in (
            self._advert,
            self._sidebar,
            self._form,
            self._menu,
            self._notice,
        ):
            parts.insert(
                self._random.randint(0, len(parts)),
                self._some(render_boilerplate, 0.12),
            )
        body = self._wrapped("".join(parts))
        if self._style == "bare":
            return self._box.format(title + body)
        trailing_html = self._some(self._footer, 0.15) + self._some(
            self._comments, 0.15
        )
        if self._chance(0.15):
            title = f"<header>{title}</header>"
        if self._uses_tags():
            tag = self._random.choices(["article", "main"], [4, 1])[0]
            return f"<{tag}>{title}{body}{trailing_html}</{tag}>"
        if self._chance(0.15):
            return f"<div>{title}{self._region('content', body + trailing_html)}</div>"
        return self._region("content", title + body + trailing_html)

    def _passage(self) -> str:
        def render_tags(tag: str, count: int, max_words: int) -> str:
            texts = (self._text(1, max_words) for _ in range(count))
            return "".join(f"<{tag}>{_MARKER_CHAR}{text}</{tag}>" for text in texts)

        link = f" <a>{self._text(1, 4)}</a> {self._text(1, 30)}"
        renderers = [
            (
                12,
                lambda: f"<p>{_MARKER_CHAR}{self._text(1, 120)}{link * self._chance(0.25)}</p>",
            ),
            (2, lambda: render_tags("h2", 1, 8) + render_tags("p", 1, 120)),
            (
                1,
                lambda: f"<section>{render_tags('h2', 1, 8)}{render_tags('p', self._size(1, 4), 120)}</section>",
            ),
            (1, lambda: f"<ul>{render_tags('li', self._size(2, 6), 20)}</ul>"),
            (
                1,
                lambda: f"<blockquote>{render_tags(self._random.choice('pb'), 1, 60)}</blockquote>",
            ),
            (
                0.5,
                lambda: f"<table><tr>{render_tags('td', self._size(2, 8), 6)}</table>",
            ),
            (0.5, lambda: f"<figure>{render_tags('figcaption', 1, 20)}</figure>"),
            (0.3, self._boxed),
            (0.3, self._broken),
        ]
        return self._random.choices(renderers, [weight for weight, _ in renderers])[0][
            1
        ]()

    def _boxed(self) -> str:
        tag = self._random.choice("pb")
        return f"<div><{tag}>{_MARKER_CHAR}{self._text(10, 120)}</{tag}></div>"

    def _broken(self) -> str:
        return f"<br>{_MARKER_CHAR}{self._text(3, 120)}<br>"

    def _header(self) -> str:
        tag = self._random.choice(["div", "a"] + ["h1", "p"] * (self._style != "bare"))
        site_title = (
            f"<{tag}>{self._text(1, 5)}</{tag}>{self._line(3, 15) * self._chance(0.3)}"
        )
        return self._region("header", site_title + self._some(self._menu, 0.5))

    def _menu(self) -> str:
        return self._region("menu", self._links(3))

    def _sidebar(self) -> str:
        heading = f"<h3>{self._text(1, 4)}</h3>" * self._chance(0.6)
        blurb = self._line(5, 25 if self._style == "bare" else 80) * self._chance(0.5)
        return self._region(
            "sidebar", heading + blurb + self._links(10) * self._chance(0.8)
        )

    def _advert(self) -> str:
        return self._region(
            "advert", self._line(2, 15 if self._style == "bare" else 60)
        )

    def _notice(self) -> str:
        return self._region(
            "notice", self._line(5, 20 if self._style == "bare" else 60)
        )

    def _form(self) -> str:
        fields = f"{self._line(2, 30)}<label>{self._text(1, 3)}</label><input>"
        return (
            self._region("form", fields)
            if self._style != "bare"
            else f"<form>{fields}</form>"
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._uses_tags() else "div"]
        )
        author_tag = self._random.choices(["a", "b", "div", "p"], [4, 2, 1, 1])[0]
        has_author = self._chance(0.85 if self._style == "bare" else 0.6)
        authors = [
            f"<{author_tag}>{self._text(1, 5)}</{author_tag}>" * has_author
            for _ in range(self._size(1, 8))
        ]
        posts = [
            f"<{tag}>{author}<p>{self._text(3, 80)}</p></{tag}>" for author in authors
        ]
        heading = f"<h3>{self._text(1, 3)}</h3>" * self._chance(0.6)
        return self._region("comments", heading + "".join(posts))

    def _footer(self) -> str:
        legal = f"{'© ' * self._chance(0.7)}{self._text(2, 30)}"
        legal = f"<p>{legal}</p>" if self._chance(0.5) else f"<div>{legal}</div>"
        return self._region("footer", self._links(3) * self._chance(0.4) + legal)

    def _region(self, role: str, inner_html: str) -> str:
        if self._style == "bare":
            return self._box.format(inner_html)
        if role in TAGS_BY_ROLE and self._uses_tags():
            tag = TAGS_BY_ROLE[role].split()[0]
            return f"<{tag}>{self._wrapped(inner_html)}</{tag}>"
        tag = self._random.choices(["div", "section"], [3, 1])[0]
        class_name = self._random.choice(NAMES_BY_ROLE[role].split())
        return f'<{tag} class="{class_name}">{self._wrapped(inner_html)}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        """Randomly wrap `inner_html` in an element unrelated to its role, or return it as is."""
        if self._chance(0.04):
            return _WRAPPER_TEMPLATES[1].format(inner_html)
        if self._style != "bare" and self._chance(0.08):
            return f'<div class="content">{inner_html}</div>'
        return f"<div>{inner_html}</div>" if self._chance(0.2) else inner_html

    def _links(self, max_words: int) -> str:
        links = [f"<a>{self._text(1, max_words)}</a>" for _ in range(self._size(2, 7))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _line(self, min_words: int, max_words: int) -> str:
        text = self._text(
            min_words, max_words
        ) + f" <a>{self._text(1, 3)}</a>" * self._chance(0.4)
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _text(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(self._words, k=self._size(min_words, max_words))
        return " ".join(words) + "." * self._chance(0.8 if max_words >= 15 else 0.1)

    def _size(self, min_size: int, max_size: int) -> int:
        return round(min_size * (max_size / min_size) ** self._random.random() ** 0.6)

    def _some(self, render: Callable[[], str], probability: float) -> str:
        return render() if self._chance(probability) else ""

    def _uses_tags(self) -> bool:
        return self._style == "tags" or self._style == "mixed" and self._chance(0.5)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
