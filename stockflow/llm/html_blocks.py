"""Split HTML into blocks of visible text, each annotated with its structural context in the page."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache
from itertools import count
from typing import NamedTuple

# Elements that end the current block and start a new one.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw-text elements, whose content is not parsed as markup, and other elements whose text is treated as invisible.
_RAW_TAGS = "script|style|title|textarea|iframe|noscript|noembed|noframes"
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object option select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and ARIA roles that indicate boilerplate, followed by class and id keywords for articles and boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog aside banner complementary contentinfo dialog footer menu menubar nav navigation search".split()
)
_ARTICLE_WORDS = frozenset(
    "article articlebody content entry main post prose story".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies copyright discussion disqus foot footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Classes with these prefixes describe the page or its topic, not the element.
_MODIFIERS = ("category-", "has-", "no-", "tag-", "with-")

_MAX_ANCESTOR_CONTAINERS = 4

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>[^<]+|<(?![a-z/!?]))
      | <(?P<raw>{_RAW_TAGS})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | <!(?=--).*?(?:-->|\Z)
      | <[^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"\s(?:class|id|itemprop|role|style|hidden)\b", re.IGNORECASE
)


class Element(NamedTuple):
    """An open element with its own and inherited context flags.

    ``side_box`` is the start tag of the innermost enclosing form or container whose name suggests boilerplate.
    """

    tag: str = ""
    block_tag: str = ""
    depth: int = 0
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False
    named_article: bool = False
    in_boilerplate: bool = False
    side_box: str = ""


class Block(NamedTuple):
    """A text block, the element holding its longest text run, and its nearest container ids, innermost first."""

    text: str
    link_share: float
    element: Element
    boxes: list[int]


def text_blocks(page: str) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    reader = _BlockReader()
    for token in _TOKEN.finditer(page):
        text, _, closing, tag, attributes = token.groups()
        if text:
            reader.add_text(text)
        elif tag and closing:
            reader.close(tag.lower())
        elif tag:
            reader.open(tag.lower(), attributes)
    reader.end_block()
    return reader.blocks


class _BlockReader:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element()]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._boxes, self._box_numbers = [0], count(1)
        self._child = cache(_child)

    def add_text(self, text: str) -> None:
        if not self._stack[-1].unseen:
            self._runs.append((html.unescape(text), self._stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._stack[-1].block_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close(self._stack[-1].block_tag)
        if tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag not in _BLOCK_TAGS
        ):
            self._stack.append(
                self._child(
                    self._stack[-1],
                    tag,
                    attributes if _RELEVANT_ATTRIBUTE.search(attributes) else "",
                )
            )
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._boxes[self._stack[-1].depth :] = [next(self._box_numbers)]

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed = self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def end_block(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        raw_text = "".join(text for text, _ in runs)
        if text := " ".join(raw_text.split()):
            primary_element = max(runs, key=lambda run: len(run[0].strip()))[1]
            link_chars = sum(
                len(run.strip()) for run, element in runs if element.in_link
            )
            container_ids = self._boxes[
                max(
                    primary_element.depth + 1 - _MAX_ANCESTOR_CONTAINERS, 0
                ) : primary_element.depth
                + 1
            ]
            self.blocks.append(
                Block(
                    text,
                    min(1, link_chars / len(text)),
                    primary_element,
                    container_ids[::-1],
                )
            )


def _parse_attribute_markers(attributes: str) -> tuple[bool, str, set[str]]:
    """Return whether the element is hidden, its role, and the words in its class, id and itemprop attributes."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in values or bool(
        re.search(r"(?i)display:\s*none|visibility:\s*hidden", values.get("style", ""))
    )
    names = " ".join(values.get(key, "") for key in ("class", "id", "itemprop")).split()
    words = re.findall(
        "[A-Z]*[a-z]*",
        " ".join(name for name in names if not name.startswith(_MODIFIERS)),
    )
    return is_hidden, values.get("role", "").lower(), {word.lower() for word in words}


def _child(parent: Element, tag: str, attributes: str) -> Element:
    is_hidden, role, words = (
        _parse_attribute_markers(attributes)
        if attributes and tag not in ("html", "body")
        else (False, "", set())
    )
    named_article = parent.named_article or bool(words & _ARTICLE_WORDS)
    # A header inside the article holds its title, so only headers outside it count as boilerplate.
    outside_article = not (parent.in_article or parent.in_main or named_article)
    is_boilerplate_container = (
        tag == "form"
        or words & _BOILERPLATE_WORDS
        or (outside_article and "header" in words)
    )
    return Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block_tag,
        parent.depth + (tag in _BLOCK_TAGS),
        parent.unseen or is_hidden or tag in _INVISIBLE_TAGS,
        parent.in_link or tag == "a",
        parent.in_article or "article" in (tag, role),
        parent.in_main or "main" in (tag, role),
        named_article,
        parent.in_boilerplate
        or bool({tag, role} & _BOILERPLATE_ROLES)
        or (outside_article and tag == "header"),
        tag + attributes if is_boilerplate_container else parent.side_box,
    )
