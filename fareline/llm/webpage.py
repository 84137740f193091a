"""HTML pages as text blocks, each inside a branch of containers.

A container is an element that groups others (``div``, ``ul``, ``article`` ...). Its name is its
tag with its class or id, longer numbers left out, so that equal places of a site's pages have equal
names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Elements whose content is never shown as text, or is filled in by the reader.
_HIDDEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg",
           "canvas", "audio", "video", "form", "select", "textarea", "button", "datalist", "dialog"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}
_TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote",
                "figcaption", "caption", "tr", "td", "th", "summary", "address"}
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "ul", "ol", "dl", "table",
               "thead", "tbody", "tfoot", "figure", "details", "fieldset", "center", "nav",
               "aside", "footer", "header", "menu", "hgroup", "search"}
# A new element of the first kind ends an open one of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Names that say what a branch is: tags, roles, and words of classes and ids.
_SIDE_TAGS = {"nav", "aside", "footer", "menu", "search"}
_SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
_SIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs",
               "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu",
               "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
               "promotion", "related", "share", "sharing", "sidebar", "social", "sponsor",
               "sponsored", "subscribe", "widget"}
_MAIN_TAGS = {"html", "body", "main", "article"}
_DEPTH = 40                     # containers nested deeper belong to the branch around them
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A run of text, the containers around it from the outside in, and whether their names alone
    say that it stands beside the main text."""

    branch: tuple[str, ...]
    text: str
    beside: bool


class _Open(NamedTuple):
    tag: str
    branch: tuple[str, ...]
    beside: bool
    hidden: bool
    in_article: bool


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.styles: dict[tuple[str, ...], list[str]] = defaultdict(list)
        self.open = [_Open("", (), False, False, False)]
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append(Block(self.open[-1].branch, text, self.open[-1].beside))

    def pop_to(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                self.flush()
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self.text.append(" " if tag in ("br", "wbr", "hr") else "")
            return
        container, block = tag in _CONTAINERS, tag in _CONTAINERS or tag in _TEXT_BLOCKS
        if not block and tag not in _HIDDEN:
            return
        if block:
            self.pop_to({"p"}, _CONTAINERS)
            if tag in _ENDS:
                self.pop_to(_ENDS[tag], _CONTAINERS)
            self.flush()
        if tag == "body":                            # a head left open ends here
            del self.open[1:]
        parent = self.open[-1]
        if block and not parent.hidden:
            self.styles[parent.branch].append(tag)
        branch, beside = parent.branch, parent.beside
        if container and len(branch) < _DEPTH:
            values = {name: value or "" for name, value in attrs}
            label = values.get("class") or values.get("id") or ""
            branch += (f"{tag}.{re.sub('[0-9]{2,}', '', label)}" if label else tag,)
            beside = beside or _beside(tag, values, parent.in_article)
        self.open.append(_Open(tag, branch, beside, parent.hidden or tag in _HIDDEN,
                               parent.in_article or tag in ("article", "main")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)             # browsers ignore the slash of <div/>

    def handle_endtag(self, tag: str) -> None:
        if tag in _TEXT_BLOCKS:
            self.pop_to({tag}, _CONTAINERS)
        elif tag in _CONTAINERS or tag in _HIDDEN:
            self.pop_to({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.text.append(data)


def _beside(tag: str, attrs: dict[str, str], in_article: bool) -> bool:
    if tag in _MAIN_TAGS:
        return False
    words = {word.lower() for name in ("class", "id") for word in _WORD.findall(attrs.get(name, ""))}
    page_header = not in_article and (tag == "header" or "header" in words)
    return (page_header or tag in _SIDE_TAGS or attrs.get("role", "").lower() in _SIDE_ROLES
            or not words.isdisjoint(_SIDE_WORDS))


def read_page(html: str | None) -> tuple[list[Block], dict[tuple[str, ...], list[str]]]:
    """The text blocks of a page in their order, and the tags found directly in each container."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks, parser.styles
