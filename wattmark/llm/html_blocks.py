"""Split an HTML page into text blocks annotated with the context of their enclosing elements."""

import html
import re
from collections import defaultdict
from typing import NamedTuple

from wattmark.llm.batches import BoundedCache

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<opaque>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
             (?:[^>]*/>|.*?(?:</(?P=opaque)[^>]*>|\Z))
           | (?P<closing>/?)(?P<name>[a-z][^\s/>]*)
             (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
           | [!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# HTML element categories: void (no content), inline, and paragraph-level.
VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_ELEMENTS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
PARAGRAPH_ELEMENTS = set("p h1 h2 h3 h4 h5 h6 li dd dt td th pre figcaption".split())
# Elements that only group paragraphs within their parent container.
GROUPING_ELEMENTS = set("blockquote dl figure ol table tbody thead tr ul".split())
# Treat <td> as a container because legacy sites use tables for column layout.
_NON_CONTAINER_ELEMENTS = (INLINE_ELEMENTS | PARAGRAPH_ELEMENTS | GROUPING_ELEMENTS) - {
    "td"
}

# Elements and class/id/role keywords that indicate boilerplate.
BOILERPLATE_ELEMENTS = set("aside button dialog footer menu nav select svg".split())
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar sponsor sponsored
    subscribe toolbar""".split()
)
# Keywords that distinguish an article header from a page header.
ARTICLE_WORDS = set("article entry post story".split())
# A class like "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_LABEL_WORD = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none")
MAX_TRACKED_CONTAINERS = 32


class Scope(NamedTuple):
    """Parser context for an open element.

    `main` and `article` are the page offsets of the enclosing main and article elements.
    `containers` lists the nearest enclosing paragraph containers, innermost last. They are keyed by
    class, so that siblings with the same class are grouped, falling back to their offset. `hints`
    counts the enclosing elements whose class, id or role suggests boilerplate. `is_furniture` is
    set for hidden elements and those that the markup clearly identifies as boilerplate.
    """

    name: str = ""
    containers: tuple[str | int, ...] = (0,)
    main: int | None = None
    article: int | None = None
    hints: int = 0
    is_furniture: bool = False
    is_form: bool = False
    is_link: bool = False


class Block(NamedTuple):
    """A paragraph of text and the tag tokens seen since the previous block."""

    tags: str
    text: str
    is_links: bool
    scope: Scope


class _Tag(NamedTuple):
    """Context-independent properties of a tag. `token` is the tag text with whitespace removed."""

    name: str
    token: str
    closes: bool
    opens: bool
    classes: str | None
    role: str
    names_article: bool
    names_furniture: bool
    names_header: bool
    is_hidden: bool


def split_into_blocks(page: str) -> list[Block]:
    """Return the page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    Scripts, styles and comments are skipped. An end tag also closes any unclosed descendants, and
    unmatched end tags are ignored.
    """
    blocks, tags, parts = [], [], []
    scopes, depth = [Scope()], defaultdict(int)
    link_chars = position = 0

    def flush_block() -> None:
        nonlocal link_chars
        if text := _collapse_whitespace("".join(parts)):
            scope = scopes[-1]
            if scope.name in INLINE_ELEMENTS:
                scope = next(
                    outer
                    for outer in reversed(scopes)
                    if outer.name not in INLINE_ELEMENTS
                )
            blocks.append(
                Block(" ".join(tags), text, 2 * link_chars > len(text), scope)
            )
            tags.clear()
        parts.clear()
        link_chars = 0

    def close_element(name: str) -> None:
        closed = None
        while closed != name and depth[name]:
            closed = scopes.pop().name
            depth[closed] -= 1

    for markup in [*_MARKUP.finditer(page), None]:
        start, end = markup.span() if markup else (len(page), len(page))
        scope = scopes[-1]
        if start > position and not (
            scope.is_furniture and scope.name in INLINE_ELEMENTS
        ):
            parts.append(html.unescape(page[position:start]))
            if scope.is_link:
                link_chars += len(parts[-1])
        position = end
        if markup is None or markup.lastgroup != "attributes":
            continue
        tag = _TAG_CACHE[page[start:end]]
        name = tag.name
        if name not in INLINE_ELEMENTS:
            if parts:
                flush_block()
            tags.append(tag.token)
            if depth["p"] and name != "br":
                close_element("p")
        if tag.closes:
            close_element(name)
        elif tag.opens:
            if name == scopes[-1].name and name in PARAGRAPH_ELEMENTS:
                close_element(name)
            scopes.append(_opened(scopes[-1], tag, position))
            depth[name] += 1
    flush_block()
    return blocks


def _collapse_whitespace(text: str) -> str:
    """Strip the text and collapse each run of whitespace to a single space.

    Space is the only printable whitespace character, so most inputs can skip the split and join.
    """
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _parse_tag(text: str) -> _Tag:
    markup = _MARKUP.match(text)
    name = markup["name"].lower()
    attributes = (
        _parse_attributes(markup["attributes"]) if name not in ("html", "body") else {}
    )
    is_hidden = "hidden" in attributes or bool(
        _DISPLAY_NONE.search(attributes.get("style", ""))
    )
    words = _label_words(name, attributes)
    return _Tag(
        name,
        token="".join(text.split()),
        closes=bool(markup["closing"]),
        opens=name not in VOID_ELEMENTS
        and not (name != "a" and markup["attributes"].endswith("/")),
        classes=attributes.get("class"),
        role=attributes.get("role", name),
        names_article=bool(words & ARTICLE_WORDS),
        names_furniture=bool(words & BOILERPLATE_WORDS),
        names_header="header" in words,
        is_hidden=is_hidden,
    )


# Cache parsed tags, since pages from the same host share most of them.
_TAG_CACHE = BoundedCache(_parse_tag, capacity=10_000, longest=256)


def _opened(parent: Scope, tag: _Tag, offset: int) -> Scope:
    """Return the scope of a newly opened element.

    Some sites wrap the whole page in a form, so main and article elements reset `is_form`.
    """
    (
        name,
        _,
        _,
        _,
        classes,
        role,
        has_article_label,
        has_boilerplate_label,
        has_header_label,
        is_hidden,
    ) = tag
    containers = parent.containers
    if name not in _NON_CONTAINER_ELEMENTS:
        container_key = classes or (name if name == "section" else offset)
        containers = (*containers[-MAX_TRACKED_CONTAINERS:], container_key)

    is_main = role == "main"
    is_article = "article" in (name, role) and parent.article is None
    is_page_level = (
        parent.article is None and parent.main is None and not has_article_label
    )
    has_hint = has_boilerplate_label or (has_header_label and is_page_level)
    # Trust boilerplate hints on inline elements, except in code, where they are syntax highlighting.
    has_inline_hint = (
        has_hint and name in INLINE_ELEMENTS and parent.name not in ("code", "pre")
    )
    is_boilerplate = (
        name in BOILERPLATE_ELEMENTS
        or (name == "header" and is_page_level)
        or has_inline_hint
    )
    is_boilerplate = is_hidden or (
        not is_main and (parent.is_furniture or is_boilerplate)
    )
    main = offset if is_main else parent.main
    article = offset if is_article else parent.article
    hints = 0 if is_main else parent.hints + has_hint
    is_form = name == "form" or (parent.is_form and not is_main and not is_article)
    is_link = parent.is_link or name == "a"
    return Scope(
        name, containers, main, article, hints, is_boilerplate, is_form, is_link
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return {key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(text)}


def _label_words(name: str, attributes: dict[str, str]) -> set[str]:
    """Return the lowercased words in an element's class, role and id.

    Ids on paragraph-level and inline elements are ignored because heading and anchor ids are
    generated from the article text.
    """
    keys = ["class", "role"] + ["id"] * (
        name not in PARAGRAPH_ELEMENTS and name not in INLINE_ELEMENTS
    )
    labels = _LAYOUT_CLASS.sub(
        "", " ".join(attributes[key] for key in keys if key in attributes)
    )
    return {word.lower() for word in _LABEL_WORD.findall(labels)}
