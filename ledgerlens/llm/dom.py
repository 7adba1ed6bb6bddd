"""A small reading of HTML as block elements, with features that tell content from page furniture."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*)>"
    r"|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_SPLIT = re.compile(r"[^a-z]+")

#: Elements that run inside a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
#: Elements that hold page furniture by their meaning.
FURNITURE = frozenset("nav header footer aside form menu button dialog fieldset".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd td".split())
#: Elements left out with all they hold, each with its end tag.
DROPPED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in
           "script style template title noscript svg iframe object select textarea".split()}
#: Of those, the ones whose content can look like the tags of a page.
_CODE = frozenset("script style template".split())
_PAGE_PART = re.compile(r"</head\s*>|<body(?![\w:-])", re.I)
#: Words in class, id or role that name page furniture, and those that name content.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert author banner breadcrumb breadcrumbs byline comment comments cookie cookies "
    "copyright disclaimer discussion disqus footer form gdpr header login menu meta modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promotion recommended related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe tags teaser toolbar trending warning widget".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
#: Elements that close an open one of the same group when they begin.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_SCOPES = frozenset("ul ol dl table body html article div section".split())
#: Tags of text and its blocks, none of which a drawing has.
_TEXT_TAG = re.compile(r"</?(?:%s)(?![\w:-])" % "|".join(sorted(
    INLINE - {"a", "font"} | FURNITURE | PROSE | _SCOPES | {"head", "main", "li", "dt", "tr", "th", "hr"})), re.I)
_FOREIGN = re.compile(r"<foreignobject(?![\w:-])", re.I)


@dataclass
class Page:
    """Block elements in page order (element 0 is the page) and the blocks of text directly inside them."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[int] = field(default_factory=lambda: [0])
    owners: list[int] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def _named(attributes: str) -> int:
    """1 if class, id or role name furniture, plus 2 if they name content."""
    found = 0
    for value in _NAMES.findall(attributes):
        words = set(_SPLIT.split(value.lower()))
        found |= bool(words & FURNITURE_NAMES) | 2 * bool(words & CONTENT_NAMES)
    return found


def _after_dropped(source: str, tag: str, at: int, ends: dict[str, tuple[int, int]]) -> int:
    """Where reading goes on after a dropped element whose content begins at ``at``.

    Without its end tag, the element ends where the text of the page goes on. A
    drawing ends there in any case, as a later end tag belongs to another one.
    ``ends`` keeps the next end tag of each kind, so that none is searched twice.
    """
    if tag not in ends or ends[tag][0] < at:
        found = DROPPED[tag].search(source, at)
        ends[tag] = found.span() if found else (len(source), -1)
    start, end = ends[tag]
    if end >= 0 and tag != "svg":
        return end
    text = (_PAGE_PART if tag in _CODE else _TEXT_TAG).search(source, at, start)
    if end >= 0 and (not text or _FOREIGN.search(source, at, text.start())):
        return end
    return text.start() if text else len(source)


def parse(source: str) -> Page:
    """Read a page leniently: unclosed and stray tags are mended, scripts, styles and comments left out."""
    page, stack, parts, links, in_link = Page(), [0], [], 0, False
    ends: dict[str, tuple[int, int]] = {}

    def end_block() -> None:
        nonlocal links
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                page.owners.append(stack[-1])
                page.blocks.append(text)
                page.linked.append(min(links, len(text)))
            parts.clear()
        links = 0

    at = 0
    while token := _TOKEN.search(source, at):
        if token.start() > at:
            parts.append(source[at:token.start()])
            links += (token.start() - at) * in_link
        at = token.end()
        tag = token[2]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in DROPPED:
            # only a drawing can close itself
            if not token[1] and not (tag == "svg" and token[3].endswith("/")):
                at = _after_dropped(source, tag, at, ends)
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not token[1]
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        in_link = False
        if token[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if page.tags[stack[depth]] == tag:
                    del stack[depth:]
                    break
            continue
        if page.tags[stack[-1]] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            stack.pop()
        for depth in range(len(stack) - 1, 0, -1):
            open_tag = page.tags[stack[depth]]
            if open_tag in _CLOSES.get(tag, ()):
                del stack[depth:]
                break
            if open_tag in _SCOPES:
                break
        if tag in VOID or tag in ("html", "head", "body"):
            continue
        page.tags.append(tag)
        page.parents.append(stack[-1])
        page.names.append(_named(token[3]) if token[3] else 0)
        if not token[3].endswith("/"):
            stack.append(len(page.tags) - 1)
    if at < len(source):
        parts.append(source[at:])
    end_block()
    return page


FEATURES = ("depth", "text", "link share", "furniture tag", "furniture name", "inside furniture", "content name or tag",
            "inside content", "prose tag", "text per element", "sentence marks", "siblings", "like siblings", "sibling text",
            "place", "share of parent")


def features(page: Page, hidden: frozenset[str] = frozenset()) -> np.ndarray:
    """One row of ``FEATURES`` per element; tags in ``hidden`` count as plain ones."""
    size = len(page.tags)
    parents = page.parents
    text, linked, marks, elements = ([0] * size for _ in range(4))
    for owner, block, link in zip(page.owners, page.blocks, page.linked):
        text[owner] += len(block)
        linked[owner] += link
        marks[owner] += block.count(".") + block.count(",")
    children: list[int] = [0] * size
    alike: dict[tuple[int, str], int] = {}
    for i in range(size - 1, 0, -1):
        parent = parents[i]
        text[parent] += text[i]
        linked[parent] += linked[i]
        marks[parent] += marks[i]
        elements[parent] += elements[i] + 1
        children[parent] += 1
        key = parent, page.tags[i]
        alike[key] = alike.get(key, 0) + 1
    out = np.zeros((size, len(FEATURES)))
    depth, furniture, content = [0] * size, [0] * size, [0] * size
    rows = []
    for i, tag in enumerate(page.tags):
        plain = tag in hidden
        own_furniture, own_name = tag in FURNITURE and not plain, page.names[i] & 1
        own_content = (tag in ("article", "main") and not plain) or page.names[i] >= 2
        parent = parents[i]
        if i:
            depth[i] = depth[parent] + 1
        above_furniture, above_content = (furniture[parent], content[parent]) if i else (0, 0)
        furniture[i] = above_furniture or own_furniture or own_name
        content[i] = above_content or own_content
        own = text[i]
        others = max(children[parent] - 1, 1) if i else 1
        rows.append((depth[i], own, linked[i] / max(own, 1), own_furniture, own_name, above_furniture, own_content,
                     above_content, tag in PROSE, own / (elements[i] + 1), marks[i] / max(own, 1),
                     children[parent] if i else 1, alike[parent, tag] / children[parent] if i else 1,
                     (text[parent] - own) / others if i else 0, i / size, own / max(text[parent], 1) if i else 1))
    out[:] = rows
    for column in (1, 9, 13):
        out[:, column] = np.log1p(out[:, column])
    return out
