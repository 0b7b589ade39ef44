"""Main text of web pages by tree scoring.

Every block of text gives points for its length and its commas to the elements
around it: all to the nearest, half to the next, then ever less.  An element's
points are discounted by the share of its text that lies in links.  The element
with the most points holds the article; siblings that score well or read like
prose belong to it too.  Adverts, comments and the like are left out before
scoring, by tag, role or class.  So are forms and what a name calls a menu, a
sidebar or a header, unless nearly all of the page's prose is in there: then it
is a wrapper of the whole page, whatever its name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hourscope.session import ship_library

#: Elements that never hold article text.
SKIPPED = frozenset(
    "head title script style noscript template iframe object svg canvas nav aside footer button select textarea "
    "input dialog menu audio video".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Blocks of text whose points go to their parent rather than to themselves.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption".split())
#: What a page's head may hold; any other element ends it.
HEAD_ONLY = frozenset("title meta link script style base noscript template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Start tags that end an open paragraph or an open element of their own kind.
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
#: Words in class and id names that mark what never belongs to an article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|comments?|disqus|respon[ds]\w*|replies|cookies?|consent|"
    r"notice|gdpr|popup|modal|overlay|newsletter|subscribe|signup|related|recommended|share|sharing|social)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words that name a part of the page's layout, which may be a wrapper of the article too.
LAYOUT = re.compile(
    r"(?:^|[\s_-])(?:sidebar|side|widget|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|footer|header|masthead|"
    r"toolbar|login|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that only tell whether there is such a part, and an article's own header.
NO_PART = re.compile(r"(?:^|(?<=\s))(?:(?:has|no|with|without)[_-]\S+|(?:entry|post|article|story)[_-]header)(?=\s|$)", re.IGNORECASE)
#: A part of the layout that holds this share of the page's prose is a wrapper.
WRAPPER = 0.9
#: Characters of a paragraph that counts as prose.
PROSE = 80


class Element:
    __slots__ = ("tag", "parent", "depth", "skipped", "layout", "points", "chars", "linked", "prose", "branch")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, layout: bool = False):
        self.tag, self.parent, self.skipped, self.layout = tag, parent, skipped, layout
        self.depth = parent.depth + 1 if parent else 0
        self.points, self.chars, self.linked, self.prose, self.branch = 0.0, 0, 0, 0, None

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


class PageBlocks(HTMLParser):
    """Collects (element, text, linked characters) for each block, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = Element("", None, False)
        self.elements = [self.at]
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[Element, str, int]] = []
        self.parts: list[str] = []
        self.in_links = 0
        self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.block_element(), text, min(self.in_links, len(text))))
        self.parts, self.in_links = [], 0

    def block_element(self) -> Element:
        node = self.at
        while node.tag in INLINE:
            node = node.parent
        return node

    def leave(self, tags: frozenset[str], stop: frozenset[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``stop`` lies between."""
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        while self.at is not node.parent:
            self.links -= self.at.tag == "a"
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_ONLY:
            self.leave(frozenset({"head"}), frozenset())
        if tag not in INLINE:
            self.end_block()
            self.leave(frozenset({"p"}), frozenset({"table", "button", "object"}))
            if tag in CLOSED_BY_SAME:
                self.leave(frozenset({tag}), frozenset({"ul", "ol", "dl", "table", "select"}))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        named = dict(attrs)
        skipped, layout = tag in SKIPPED or "hidden" in named, tag == "form"
        if tag not in ("html", "body", "article", "main"):
            names = NO_PART.sub("", f"{named.get('class') or ''} {named.get('id') or ''}")
            role = (named.get("role") or "").lower()
            skipped = skipped or bool(BESIDE.search(names)) or role in ROLES and role != "form"
            layout = layout or bool(LAYOUT.search(names)) or role == "form"
        # A page header is left out, an article's own header holds its title.
        layout = layout or tag == "header" and not (self.open["article"] or self.open["main"])
        self.at = Element(tag, self.at, self.at.skipped or skipped, layout)
        self.elements.append(self.at)
        self.open[tag] += 1
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag not in VOID:
            self.leave(frozenset({tag}), frozenset() if tag not in INLINE else TEXT_BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.parts.append(data)
            if self.links:
                self.in_links += len(data)


def _without_layout(page: PageBlocks) -> list[tuple[Element, str, int]]:
    """The blocks outside menus, sidebars, forms and the like."""
    for element, text, linked in page.blocks:
        if element.tag == "p" and len(text) > PROSE:
            element.prose += len(text) - linked
    for element in reversed(page.elements[1:]):
        element.parent.prose += element.prose
    enough = max(WRAPPER * page.elements[0].prose, 1)
    for element in page.elements[1:]:
        element.skipped = element.skipped or element.parent.skipped or element.layout and element.prose < enough
    return [block for block in page.blocks if not block[0].skipped]


def main_text(html: str) -> str:
    """Blocks of the article joined by line feeds; empty when the page has no text of its own."""
    page = PageBlocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = _without_layout(page)
    if not blocks:
        return ""
    for element, text, linked in blocks:
        node = element.parent if element.tag in TEXT_BLOCKS else element
        node.points += 1 + text.count(",") + min(len(text) / 100, 3)
        node.chars += len(text)
        node.linked += linked
    # Elements are listed before those within them, so each passes on what it has gathered.
    for element in reversed(page.elements[1:]):
        element.parent.points += element.points / 2
        element.parent.chars += element.chars
        element.parent.linked += element.linked
    best = max((e for e in page.elements if e.chars), key=lambda e: (e.score(), e.depth))
    # An element that says it is the article outranks the part of it that scored best.
    node = best
    while node:
        best = node if node.tag in ("article", "main") else best
        node = node.parent
    # The branch of an element is what it lies in beside the best one.
    for element in page.elements:
        if element.depth >= best.depth:
            element.branch = element if element.depth == best.depth else element.parent.branch
    wanted = best.score() / 5
    lines = []
    for element, text, linked in blocks:
        branch = element.branch
        if branch is best or branch and branch.parent is best.parent and _belongs(element, branch, text, linked, best, wanted):
            lines.append(text)
    return "\n".join(lines)


def _belongs(element: Element, branch: Element, text: str, linked: int, best: Element, wanted: float) -> bool:
    """Whether a block in a branch beside the best element is part of the article."""
    if branch.tag in HEADINGS or element.tag == "h1":
        return linked < len(text) / 2
    if branch.tag == "p":
        return linked < len(text) / 4 and (len(text) > 80 or text[-1] in ".!?")
    return branch.tag == best.tag and branch.score() > wanted


def extract_main_text(spark: SparkSession, html: Column) -> Column:
    """The article text of a column of HTML; empty for null and for pages without any."""
    ship_library(spark)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) if p else "" for p in pages], dtype=object)

    return extract(html)
