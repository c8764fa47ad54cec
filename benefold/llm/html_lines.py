"""Split an HTML page into lines of text, annotated with metadata from the markup.

The parser runs in linear time and tolerates unclosed, misnested and truncated tags.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")

# Void tags have no content, block tags start a new line, and boilerplate tags are never the article.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside button dialog footer label menu nav select svg".split())
# Tokens in class names, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe widget".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `suspect` marks likely boilerplate that may turn out to wrap the article."""

    tag: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    article: "Element | None" = None
    in_main: bool = False
    in_link: bool = False
    furniture: bool = False
    suspect: bool = False
    holds_content: bool = False


class Line(NamedTuple):
    """The text between two line breaks, its enclosing `block`, and whether it is all link text."""

    text: str
    block: Element
    is_link: bool


def _create_element(tag: str, raw_attrs: str, parent: Element) -> Element:
    element = Element(tag, parent, article=parent.article)
    attrs = {}
    element.furniture = tag in _BOILERPLATE_TAGS or tag == (
        "article" if parent.article else "header"
    )
    if raw_attrs:
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        identifiers = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
        element.names = frozenset(map(str.lower, _NAME_PART.findall(identifiers)))
        style = attrs.get("style", "").replace(" ", "").lower()
        element.furniture |= "hidden" in attrs or "display:none" in style
    if not parent.article and (
        tag == "article" or attrs.get("itemprop") == "articleBody"
    ):
        element.article = element
    is_main = tag == "main" or attrs.get("role") == "main"
    has_boilerplate_name = tag not in ("html", "body") and bool(
        element.names & _BOILERPLATE_NAMES
    )
    element.suspect = has_boilerplate_name or tag in ("form", "header")
    element.holds_content = is_main or tag == "h1"
    element.in_main, element.in_link = (
        is_main or parent.in_main,
        tag == "a" or parent.in_link,
    )
    return element


def _scan(page: str) -> tuple[list[Element], list[tuple[int, Element, str]]]:
    """Parse `page` into elements, parents first, and (line number, element, text) text nodes."""
    current = Element("body")
    elements = [current]
    text_nodes = []
    open_counts = Counter()
    line_no = 0
    parts = _MARKUP.split(page)
    for text, closing, tag, raw_attrs in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text_nodes.append((line_no, current, text))
        if not tag:
            continue
        tag = tag.lower()
        line_no += tag in _BLOCK_TAGS
        if tag in _VOID_TAGS:
            continue
        # Implied end tags: a block closes an open paragraph, and an item or cell closes its sibling.
        closes_sibling = tag == current.tag and tag in (
            "li",
            "td",
            "th",
            "dd",
            "dt",
            "a",
        )
        tag_to_close = (
            tag if closing or closes_sibling else "p" if tag in _BLOCK_TAGS else None
        )
        while open_counts[tag_to_close]:
            closed, current = current, current.parent
            open_counts[closed.tag] -= 1
            if closed.tag == tag_to_close:
                break
        if not closing and not (tag == "svg" and raw_attrs.endswith("/")):
            elements.append(current := _create_element(tag, raw_attrs, current))
            open_counts[tag] += 1
    return elements, [*text_nodes, (line_no, current, parts[-1])]


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text


def extract_text_lines(page: str) -> list[Line]:
    """Return the text lines of `page`, excluding any marked up as boilerplate (menus, ads, etc.)."""
    elements, text_nodes = _scan(page)
    for element in reversed(elements[1:]):
        element.parent.holds_content |= element.holds_content
    blocks = {elements[0]: elements[0]}
    for element in elements[1:]:
        is_boilerplate = element.suspect and not element.holds_content
        element.furniture |= is_boilerplate or element.parent.furniture
        blocks[element] = (
            element if element.tag in _BLOCK_TAGS else blocks[element.parent]
        )

    lines = []
    for _, group in groupby(
        (node for node in text_nodes if not node[1].furniture), lambda node: node[0]
    ):
        fragments = [(element, _decode_entities(text)) for _, element, text in group]
        if text := " ".join("".join(fragment for _, fragment in fragments).split()):
            unlinked = [
                fragment for element, fragment in fragments if not element.in_link
            ]
            is_link = len(unlinked) < len(fragments) and not any(
                map(str.isalnum, "".join(unlinked))
            )
            lines.append(Line(text, blocks[fragments[0][0]], is_link))
    return lines
