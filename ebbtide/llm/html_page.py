"""Parse a page of possibly malformed HTML into text blocks and select the blocks that make up its article."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Prefix that identifies tag tokens. It is stripped from all input text.
TAG_MARK = "\0"

# Tag categories: block-level elements, paragraph containers, void elements, and those implicitly closed by a sibling.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, landmark roles, and class or ID keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related search share sidebar social sponsor sponsored subscribe""".split()
)

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
        | (?P<tag>/?[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# Tags repeat often, so parsed tags are cached. Longer ones, such as inline images, bypass the cache.
_MAX_SHORT_TAG_LENGTH = 500
# An eight-digit decimal character reference is already out of range, and Python refuses to parse thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names such as "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")


# Score multipliers for containers that are marked up as an article or that follow the headline.
_ARTICLE_WEIGHT = 4
_LEAD_WEIGHT = 8


@dataclass(eq=False, slots=True)
class Container:
    """An element that contains paragraphs. ``token`` encodes its tag name and classes."""

    name: str = ""
    token: str = ""
    parent: Container | None = None

    def is_like(self, other: Container) -> bool:
        return self.parent is other.parent and self.token == other.token


class Block(NamedTuple):
    """A block of visible text.

    ``tags`` holds the block-level tags since the previous block; ``furniture`` counts enclosing boilerplate elements.
    """

    tags: str
    text: str
    container: Container
    article: Container | None
    furniture: int
    in_main: bool
    is_headline: bool
    is_links: bool


class _Tag(NamedTuple):
    name: str
    token: str
    closes: bool
    is_empty: bool
    is_furniture: bool
    is_header: bool
    is_article: bool
    is_main: bool


class _Context(NamedTuple):
    name: str = ""
    block_name: str = ""
    container: Container = Container()
    article: Container | None = None
    furniture: int = 0
    in_main: bool = False
    in_link: bool = False
    is_muted: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    html = html.replace(TAG_MARK, "").removeprefix("\N{BYTE ORDER MARK}")
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        if source := markup["tag"]:
            parser.add_tag(
                _parse_short_tag(source)
                if len(source) <= _MAX_SHORT_TAG_LENGTH
                else _parse_tag(source)
            )
        position = markup.end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


def token_stream(blocks: list[Block]) -> str:
    """Serialize a page as tag tokens and words separated by single spaces."""
    return " ".join(block.tags + block.text for block in blocks)


def find_article_blocks(
    blocks: Sequence[Block], non_template_texts: Sequence[str]
) -> list[int]:
    """Return the indices of the article's blocks, given each block's text with the host's template removed.

    An ``article`` element with a headline takes precedence. Otherwise, select the container with the most
    non-template, non-link text and its matching siblings, from the headline to the last paragraph. Comments and
    sidebars score low because each one has a separate container.
    """
    content = _find_non_boilerplate_blocks(blocks)
    prose = [i for i in content if non_template_texts[i] and not blocks[i].is_links]
    if titled_articles := {
        blocks[i].article for i in content if blocks[i].is_headline
    } - {None}:
        return [i for i in content if blocks[i].article in titled_articles]
    if not prose:
        return [i for i in content if blocks[i].article]

    body = _select_best_container(
        [blocks[i] for i in prose], [non_template_texts[i] for i in prose]
    )
    if article_indices := [
        i for i in content if blocks[i].article and blocks[i].article.is_like(body)
    ]:
        return article_indices

    def is_in_body(container: Container) -> bool:
        return (
            container.is_like(body)
            or container.name in ("section", "td")
            and container.parent.is_like(body)
        )

    body_indices = [i for i in prose if is_in_body(blocks[i].container)]
    start = max(
        (i for i in prose if blocks[i].is_headline and i <= body_indices[0]),
        default=body_indices[0],
    )
    return [i for i in prose if start <= i <= body_indices[-1]]


def _find_non_boilerplate_blocks(blocks: Sequence[Block]) -> list[int]:
    """Return the indices of non-boilerplate blocks, preferring those inside ``main``.

    If a headline and all prose are inside boilerplate, such as a page-wide form, it is treated as a plain wrapper.
    """
    has_prose = any(not block.furniture and not block.is_links for block in blocks)
    wrapper_depth = (
        0
        if has_prose
        else min((block.furniture for block in blocks if block.is_headline), default=0)
    )
    content = [i for i, block in enumerate(blocks) if block.furniture <= wrapper_depth]
    return [i for i in content if blocks[i].in_main] or content


def _select_best_container(prose: Sequence[Block], texts: Sequence[str]) -> Container:
    scores: Counter[Container] = Counter()
    for block, text in zip(prose, texts):
        scores[block.article or block.container] += len(text) * (
            _ARTICLE_WEIGHT if block.article else 1
        )
    for lead in {
        block.article or block.container
        for prev, block in zip(prose, prose[1:])
        if prev.is_headline
    }:
        scores[lead] *= _LEAD_WEIGHT
    return max(scores, key=scores.get)


@lru_cache(maxsize=4096)
def _parse_short_tag(source: str) -> _Tag:
    return _parse_tag(source)


def _parse_tag(source: str) -> _Tag:
    (name, _), *attr_pairs = _ATTRIBUTE.findall(source.lower())
    attrs = {attribute: value.strip("\"'") for attribute, value in attr_pairs}
    labels = " ".join(attrs.get(attribute, "") for attribute in ("class", "id", "role"))
    keywords = (
        set()
        if name in ("html", "body")
        else set(re.findall("[a-z]+", _DESCRIPTIVE_NAME.sub("", labels)))
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    # Ignore digits in IDs, since they identify instances rather than element types.
    selectors = attrs.get("class", "").split() + re.findall(
        r"[^\s\d]+", attrs.get("id", "")
    )
    is_end_tag = source.startswith("/")
    return _Tag(
        name=name,
        token=TAG_MARK + "/" * is_end_tag + ".".join([name, *selectors]) + " ",
        closes=is_end_tag,
        is_empty=name in _VOID_TAGS
        or source.endswith("/")
        and name not in _BLOCK_TAGS
        and name != "a",
        is_furniture=name in _BOILERPLATE_TAGS
        or is_hidden
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS),
        is_header=name == "header"
        or "header" in keywords
        and keywords.isdisjoint(("article", "entry", "post")),
        is_article=name == "article" or attrs.get("role") == "article",
        is_main=name == "main" or attrs.get("role") == "main",
    )


class _PageParser:
    """A parser with a stack of open elements. End tags close any open descendants; unmatched end tags are ignored."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open, self._depths = [_Context()], Counter()
        self._tags: list[str] = []
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        context = self._open[-1]
        if not context.is_muted:
            self._pieces.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._link_chars += context.in_link and len(self._pieces[-1].strip())

    def add_tag(self, tag: _Tag) -> None:
        is_block = tag.name in _BLOCK_TAGS
        if is_block:
            self.end_block()
            self._tags.append(tag.token)
        if tag.closes:
            self._close(tag.name)
        elif not tag.is_empty:
            if is_block:
                self._close("p")
            if self._open[-1].block_name in _IMPLIED_END_TAGS.get(tag.name, ()):
                self._close(self._open[-1].block_name)
            self._enter(tag, is_block)

    def end_block(self) -> None:
        if text := self._pieces and " ".join("".join(self._pieces).split()):
            context, tags, self._tags = self._open[-1], "".join(self._tags), []
            is_headline = context.block_name == "h1"
            is_link_heavy = 2 * self._link_chars > len(text) and not is_headline
            context_fields = (
                context.container,
                context.article,
                context.furniture,
                context.in_main,
            )
            self.blocks.append(
                Block(tags, text, *context_fields, is_headline, is_link_heavy)
            )
        self._pieces, self._link_chars = [], 0

    def _enter(self, tag: _Tag, is_block: bool) -> None:
        parent = self._open[-1]
        # Treat a header outside the content as the site header, and a nested article as a comment.
        is_boilerplate = (
            tag.is_furniture or tag.is_header and not (parent.article or parent.in_main)
        )
        is_boilerplate |= tag.is_article and parent.article is not None
        is_container = tag.name in _CONTAINER_TAGS or tag.is_article
        container = (
            Container(tag.name, tag.token, parent.container)
            if is_container
            else parent.container
        )
        self._depths[tag.name] += 1
        self._open.append(
            _Context(
                tag.name,
                tag.name if is_block else parent.block_name,
                container,
                container if tag.is_article else parent.article,
                0 if tag.is_main else parent.furniture + (is_boilerplate and is_block),
                parent.in_main or tag.is_main,
                parent.in_link or tag.name == "a",
                parent.is_muted or is_boilerplate and not is_block,
            )
        )

    def _close(self, name: str) -> None:
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            if self._open[-1].name in _BLOCK_TAGS:
                self.end_block()
            self._depths[self._open.pop().name] -= 1
