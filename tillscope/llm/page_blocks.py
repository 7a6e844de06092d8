"""Parse web pages into text blocks and convert each block to a feature vector."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.words import EncodedTexts

# HTML tags that indicate each element role. All of these tags start a new block.
TAGS_BY_ROLE = {
    "article": "article",
    "main": "main",
    "section": "section",
    "box": "div center body html details dialog address",
    "menu": "nav menu",
    "header": "header hgroup",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form fieldset legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "paragraph": "p",
    "list": "ul ol dl li dt dd",
    "quotation": "blockquote pre",
    "table": "table thead tbody tfoot tr td th caption",
    "figure": "figure figcaption",
}

# Common keywords in class, id or role attributes that indicate each element role.
NAMES_BY_ROLE = {
    "content": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tags toolbar",
    "header": "banner head header logo masthead top topbar",
    "footer": "bottom contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related share side sidebar "
    "social widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "advert": "ad ads advert advertisement advertising promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply responses",
}

_INVISIBLE_TAGS = set(
    "button iframe noscript script select style svg template textarea title".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag closes a `p`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))

# An element has the "titled" role from its first direct h1 child onwards.
ROLES = (*(TAGS_BY_ROLE | NAMES_BY_ROLE), "titled")
_TAG_BITS, _NAME_BITS = (
    {
        word: 1 << ROLES.index(role)
        for role, words in mapping.items()
        for word in words.split()
    }
    for mapping in (TAGS_BY_ROLE, NAMES_BY_ROLE)
)
# Modifier classes such as "has-sidebar" and "border-bottom" do not indicate the element's role.
_MODIFIER_PATTERN = re.compile(
    r"\b(?:has|no|with|without|tag|category|align|border|margin|padding)[-_]"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keywords that indicate a role even inside compound names such as "topnav" or "commentlist".
_ROLE_STEM_PATTERN = re.compile(
    "advert|article|comment(?!ary)|content|cookie|footer|header|menu|nav$|sidebar"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_WORD_BUCKETS = 32
_NUM_SHAPE_FEATURES = 14
VECTOR_SIZE = 2 * len(ROLES) + _NUM_SHAPE_FEATURES + _WORD_BUCKETS


def role_bits(*roles: str) -> int:
    """Encode `roles` as a bitmask in the format of `Element.path`."""
    return sum(1 << ROLES.index(role) for role in roles)


_CONTAINER_MASK = ~role_bits(
    "title", "heading", "paragraph", "list", "quotation", "table", "figure"
)
_TITLED_MASK = role_bits("titled")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `own` is its role bitmask, and `path` also includes its ancestors' roles.

    `container` is the id of the nearest container (an element that groups text rather than
    formatting it), and `depth` is the container nesting depth.
    """

    tag: str
    own: int = 0
    path: int = 0
    depth: int = 0
    container: int = 0
    in_link: bool = False
    unseen: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A span of visible text between block-level tags, with its enclosing element."""

    text: str
    element: Element
    link_share: float


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return one feature row per block: role flags, shape features and hashed word frequencies."""
    blocks = [block for page in pages for block in page]
    masks = np.array(
        [(b.element.path, b.element.own) for b in blocks], np.int64
    ).reshape(-1, 2, 1)
    role_flags = (masks >> np.arange(len(ROLES)) & 1).reshape(-1, 2 * len(ROLES))
    shape_features = np.array(
        [row for page in pages for row in _shape_features(page)]
    ).reshape(-1, _NUM_SHAPE_FEATURES)

    words = EncodedTexts.split(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    flat_indices = words.owners * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    return np.hstack(
        [role_flags, shape_features, counts / (words.lengths[:, None] + 10)],
        dtype=np.float32,
    )


def _shape_features(page: Sequence[Block]) -> list[tuple[float, ...]]:
    non_link_chars: Counter[int] = Counter()
    for block in page:
        non_link_chars[block.element.container] += (
            len(block.text) * (1 - block.link_share) + 1
        )
    total_chars = sum(non_link_chars.values())
    max_chars = max(non_link_chars.values(), default=1)
    titled_containers = {
        b.element.container for b in page if b.element.path & _TAG_BITS["h1"]
    }
    elements = [
        Element("", container=-1),
        *(b.element for b in page),
        Element("", container=-1),
    ]
    return [
        (
            min(len(block.text) / 40, 1),
            min(len(block.text) / 300, 1),
            block.link_share,
            block.link_share > 0.9,
            block.text[-1] in ".!?",
            "©" in block.text,
            non_link_chars[element.container] / total_chars,
            non_link_chars[element.container] == max_chars,
            element.container in titled_containers,
            element.container == prev_element.container,
            element.container == next_element.container,
            element.container < prev_element.container,
            max(-1, min((element.depth - prev_element.depth) / 3, 1)),
            max(-1, min((element.depth - next_element.depth) / 3, 1)),
        )
        for block, prev_element, element, next_element in zip(
            page, elements, elements[1:], elements[2:]
        )
    ]


@lru_cache(maxsize=4096)
def _role_bits_from_names(names: str) -> int:
    semantic_names = " ".join(filterfalse(_MODIFIER_PATTERN.search, names.split()))
    parts = [part.lower() for part in _NAME_PART_PATTERN.findall(semantic_names)]
    parts += [
        stem
        for part in parts
        if part not in _NAME_BITS
        for stem in _ROLE_STEM_PATTERN.findall(part)
    ]
    return sum({_NAME_BITS.get(part, 0) for part in parts})


class _BlockParser(HTMLParser):
    """Lenient HTML parser that tracks nesting in constant time per tag, regardless of depth."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("")]
        self._open_blocks = [self._open[0]]
        self._open_tags: Counter[str] = Counter()
        self._containers = 0
        self._parts: list[str] = []
        self._around: Element | None = None
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _TAG_BITS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and (open_tag := self._open_blocks[-1].tag) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(open_tag)

        parent = self._open[-1]
        role_mask = _TAG_BITS.get(tag, 0)
        is_hidden = tag in _INVISIBLE_TAGS
        for name, value in attrs if tag not in ("html", "body") else ():
            if name in ("class", "id", "role", "itemprop"):
                role_mask |= _role_bits_from_names(value or "")
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True
        if (
            is_block
            and parent.tag == "td"
            and parent.container == self._open[-2].container
        ):
            # A table cell with block-level children is used for page layout, not tabular data.
            self._containers += 1
            parent.container, parent.depth = self._containers, parent.depth + 1
        if tag == "h1":
            parent.path |= _TITLED_MASK
        is_container = role_mask & _CONTAINER_MASK
        self._containers += bool(is_container)
        element = Element(
            tag,
            role_mask if is_block else role_mask | parent.own,
            role_mask | parent.path,
            parent.depth + bool(is_container),
            self._containers if is_container else parent.container,
            parent.in_link or tag == "a",
            parent.unseen or is_hidden,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _TAG_BITS:
                self._open_blocks.pop()
                self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        self._parts.append(data)
        if not data.isspace():
            self._linked += len(data) * element.in_link
            if (
                self._around is None
                or element.path.bit_count() < self._around.path.bit_count()
            ):
                self._around = element

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do, since the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._around and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, self._around, min(self._linked / len(text), 1))
            )
        self._parts, self._around, self._linked = [], None, 0
