"""Parse HTML, including malformed markup, into text blocks and the tags between them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import count
from typing import NamedTuple

from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</(?P=raw)\s*>|\Z)
           | [!?][^>]*+(?:>|\Z)
           | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# HTML elements, grouped by how they affect text flow.
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_CONTAINER_TAGS = frozenset(
    "article aside dialog div footer form header main menu nav section".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dd dt td th tr option".split())
_OTHER_BLOCK_TAGS = "address body caption center details dl fieldset figcaption figure hr html ol summary table ul".split()
_BLOCK_TAGS = (
    PROSE_TAGS
    | _CONTAINER_TAGS
    | _IMPLICITLY_CLOSED_TAGS
    | frozenset(_OTHER_BLOCK_TAGS)
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tags, and keywords in a class, id or role, that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split())
# Keywords that cancel a boilerplate hint because the name describes layout or topic: "has-sidebar", "tag-social".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Keywords that mark a header as part of the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())


@dataclass(slots=True)
class Block:
    """A block of ``text``, or a tag between blocks, with its token counts by type."""

    article: int
    """The id of the innermost enclosing article element, or 0 if there is none."""
    in_main: bool
    boxes: tuple[int, int]
    """The ids of the two innermost enclosing block elements, excluding ``PROSE_TAGS``."""
    tokens: dict[str, int] = field(default_factory=dict)
    text: str = ""


class _OpenElement(NamedTuple):
    """An open element and the context its descendants inherit."""

    name: str = ""
    block: str = ""
    article: int = 0
    in_main: bool = False
    boxes: tuple[int, int] = (0, 0)
    in_link: bool = False
    is_furniture: bool = False


def split_blocks(html: str, use_hints: bool = True) -> list[Block]:
    """Return the page's blocks in order. With ``use_hints``, each element marked as boilerplate becomes one token."""
    parser, position = _BlockParser(use_hints), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        slash, name, attributes = markup.group("slash", "name", "attributes")
        if slash:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self, use_hints: bool):
        self.blocks: list[Block] = []
        self._use_hints = use_hints
        self._numbers = count(1)
        self._stack = [_OpenElement()]
        self._open_count = Counter()
        self._parts, self._tokens = [], {}

    def text(self, raw: str) -> None:
        current = self._stack[-1]
        if not current.is_furniture:
            self._parts.append(text := unescape(raw))
            self._count("link word" if current.in_link else "word", len(text.split()))

    def start_tag(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCK_TAGS
        enclosing_block = self._stack[-1].block
        if is_block:
            self.end_block()
            if enclosing_block == "p" or (
                enclosing_block == name and name in _IMPLICITLY_CLOSED_TAGS
            ):
                self._close(enclosing_block)
        parent = self._stack[-1]
        element = self._opened(name, attributes, parent)
        if name == "br":
            self.text(" ")
        if not parent.is_furniture:
            self._add_tag("furniture" if element.is_furniture else name, is_block)
        if name not in _VOID_TAGS and (is_block or not attributes.endswith("/")):
            self._stack.append(element)
            self._open_count[name] += 1

    def end_tag(self, name: str) -> None:
        current = self._stack[-1]
        if name in _BLOCK_TAGS:
            self.end_block()
        if self._open_count[name] and (
            name in _BLOCK_TAGS or current.name not in _BLOCK_TAGS
        ):
            self._close(name)
        if not current.is_furniture:
            self._add_tag(name, name in _BLOCK_TAGS)

    def end_block(self) -> None:
        if self._tokens:
            current = self._stack[-1]
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(
                    current.article, current.in_main, current.boxes, self._tokens, text
                )
            )
        self._parts, self._tokens = [], {}

    def _opened(self, name: str, attributes: str, parent: _OpenElement) -> _OpenElement:
        _, block, article_id, in_main, container_ids, in_link, is_boilerplate = parent
        if name in _BLOCK_TAGS:
            block = name
            container_ids = (
                container_ids
                if name in PROSE_TAGS
                else (next(self._numbers), container_ids[0])
            )
        if self._use_hints:
            parsed_attributes = {
                key.lower(): value.strip("\"'")
                for key, value in _ATTRIBUTE.findall(attributes)
            }
            if name == "main" or parsed_attributes.get("role") == "main":
                in_main, is_boilerplate = True, False
            elif name not in ("html", "body"):
                is_boilerplate = is_boilerplate or _has_boilerplate_hint(
                    name, parsed_attributes, article_id > 0
                )
            if name == "article":
                article_id = container_ids[0]
        return _OpenElement(
            name,
            block,
            article_id,
            in_main,
            container_ids,
            in_link or name == "a",
            is_boilerplate,
        )

    def _close(self, name: str) -> None:
        closed = None
        while closed != name:
            closed = self._stack.pop().name
            self._open_count[closed] -= 1

    def _add_tag(self, name: str, is_block: bool) -> None:
        current = self._stack[-1]
        if is_block:
            token_type = "div" if name in _CONTAINER_TAGS else name
            self.blocks.append(
                Block(current.article, current.in_main, current.boxes, {token_type: 1})
            )
        else:
            self._count("inline tag", 1)

    def _count(self, token_type: str, num_tokens: int) -> None:
        if num_tokens:
            token_type = (
                f"{token_type} in prose"
                if self._stack[-1].block in PROSE_TAGS
                else token_type
            )
            self._tokens[token_type] = self._tokens.get(token_type, 0) + num_tokens


def _has_boilerplate_hint(
    name: str, attributes: dict[str, str], in_article: bool
) -> bool:
    """Check the tag and attributes for boilerplate hints. An article's header is exempt, as it holds the headline."""
    if name in _BOILERPLATE_TAGS and not (name == "header" and in_article):
        return True
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    for label in (
        label
        for key in ("class", "id", "role")
        if key in attributes
        for label in attributes[key].split()
    ):
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)}
        if in_article or words & _ARTICLE_WORDS:
            words.discard("header")
        if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
            return True
    return False
