"""Extracts the main text of web pages by composite text density.

Every element's density is its characters per tag, lowered by the share of them in links. The
element whose children have the largest sum of densities lies in the article. On the way from there up
to the page's root, parts that are as dense as the sparsest element of that way belong to the article too.
Parts whose tag, or a whole role, class or id, names them as something else are left out.

The time grows in proportion to the page, however deep it is nested.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never belong to an article, and those that only do within one.
NEVER = frozenset(
    "aside button canvas dialog footer form head iframe input menu nav noscript object script select style svg template "
    "textarea title".split()
)
ONLY_INSIDE = frozenset(["header"])
#: Those of them whose content is never shown as text, whatever it holds.
HIDDEN = frozenset("button canvas iframe input object script select style svg template textarea title".split())
#: Elements that only running text has.
STRUCTURE = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Words in a class, id or role that name such parts. A longer name counts only if all its words are listed here or below.
OTHER_PARTS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
PLAIN_WORDS = frozenset(
    "area bar block bottom box container form global group inner item items label left links list main outer page panel primary "
    "reader readers right secondary section site slot thread top unit user wrap wrapper".split()
)
#: Those that name readers' replies, which can be longer than the article they follow.
REPLIES = frozenset(["comment", "comments", "disqus"])
#: What a form, and a part named as something else, must hold besides most of the page's text to be the article's frame.
FRAMED_BY_FORM = frozenset("article h1 main p".split())
FRAMED_BY_NAME = frozenset("article h1 main".split())
#: A part whose children's densities add up to this share of the highest sum is a further part of the article.
FURTHER_PART = 0.2
#: An open element on the left ends where one on the right starts.
CLOSED_BY = {
    "p": BLOCKS,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}


class Element:
    __slots__ = (
        "tag", "parent", "block", "children", "other", "named", "replies", "holds", "shown",
        "chars", "tags", "link_chars", "link_tags", "density", "total",
    )

    def __init__(self, tag: str, parent: Element | None, other: bool = False, named: bool = False, replies: bool = False):
        self.tag, self.parent, self.other, self.named, self.replies = tag, parent, other or named, named, replies
        self.block: Element | None = self if tag in BLOCKS or tag in CLOSED_BY or not parent else parent.block
        self.children: list[Element | str] = []
        self.holds: frozenset[str] = frozenset()
        self.shown = True
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    """Builds elements from a page, however badly nested. `root` stands for the whole page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.order = [self.root]
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in CLOSED_BY.get(self.at.block.tag, ()):
            self._close(self.at.block)
        names = [
            {word for word in re.split(r"[^a-z]+", name) if word}
            for key, value in attrs
            if key in ("class", "id", "role")
            for name in (value or "").lower().split()
        ]
        names = [words for words in names if words <= OTHER_PARTS | PLAIN_WORDS and words & OTHER_PARTS]
        outside = tag in ONLY_INSIDE and not self.open["article"] and not self.open["main"]
        element = Element(tag, self.at, tag in NEVER or outside, bool(names), any(words & REPLIES for words in names))
        self.at.children.append(element)
        self.order.append(element)
        if tag not in VOID:
            self.at = element
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            element = self.at
            while element.tag != tag:
                element = element.parent
            self._close(element)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _close(self, element: Element) -> None:
        """Ends an open element and all within it."""
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one a line.

    White space within a block becomes one space. Null and empty pages, and pages of links alone, give an empty text.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return "\n".join(_blocks([_article(tree)]))


def _article(tree: _Tree) -> Element:
    """The element that holds the article. What else it holds is marked as other."""
    _keep_frames(tree)
    for element in reversed(tree.order):  # children come after their parents
        _measure(element)
    whole = best = tree.root
    for element in tree.order:
        element.density = composite_density(element, whole)
        if element.parent:
            element.shown = element.parent.shown and not element.other
            if not element.other:
                element.parent.total += element.density
    for element in tree.order:
        if element.shown and element.total > best.total:
            best = element
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(element.density for element in path)
    # An article's own element holds nothing but the article, so only what lies around it is judged.
    top = next((element for element in reversed(path) if element.tag in ("article", "main")), best)
    for inner, outer in pairwise(path[path.index(top) :]):
        for child in outer.children:
            if isinstance(child, Element) and child.tag in BLOCKS and not child.other and child is not inner:
                if _belongs(child, least, best):
                    top = outer
                else:
                    child.other = True
    if best is whole:
        for child in whole.children:
            if isinstance(child, Element) and child.tag in BLOCKS and _mostly_links(child):
                child.other = True
    return top


def _keep_frames(tree: _Tree) -> None:
    """Keeps forms, and parts named as something else, that frame the article: they hold most text outside links."""
    size = dict.fromkeys(tree.order, 0)
    for element in reversed(tree.order):
        if element.tag in HIDDEN or element.tag == "a":
            size[element] = 0
            continue
        size[element] += sum(len("".join(child.split())) for child in element.children if isinstance(child, str))
        if element.parent and size[element]:
            size[element.parent] += size[element]
            element.parent.holds |= element.holds | (FRAMED_BY_FORM & {element.tag})
    for element in tree.order:
        if 2 * size[element] > size[tree.root] and not element.replies:
            if element.holds & (FRAMED_BY_NAME if element.named else FRAMED_BY_FORM if element.tag == "form" else frozenset()):
                element.other = False


def _belongs(element: Element, least: float, best: Element) -> bool:
    """Whether a part beside the densest one is article too: by its densities, or as running text or the page's title."""
    if not element.chars or _mostly_links(element):
        return False
    dense = element.density >= least or element.total >= FURTHER_PART * best.total
    return dense or element.tag in STRUCTURE or "h1" in element.holds


def _mostly_links(element: Element) -> bool:
    return 0 < element.chars <= 2 * element.link_chars


def _measure(element: Element) -> None:
    """Sums characters and tags of an element and of all below it, and those of links."""
    for child in element.children:
        if isinstance(child, str):
            element.chars += len(child) - child.count(" ") if child.isspace() else len(child)
        elif not child.other:
            element.chars += child.chars
            element.tags += child.tags + 1
            element.link_chars += child.link_chars
            element.link_tags += child.link_tags + (child.tag == "a")
    if element.tag == "a":
        element.link_chars = element.chars


def composite_density(element: Element, whole: Element) -> float:
    """Characters per tag, scaled down the more of an element's characters and tags are links.

    The inner logarithm is at least 2. The usual lower end, 1, divides by almost 0 and so favours very short texts.
    """
    chars, links = element.chars, element.link_chars
    if not chars:
        return 0.0
    tags, link_tags = max(1, element.tags), max(1, element.link_tags)
    base = math.log(chars / max(1, chars - links) * links + whole.link_chars / max(1, whole.chars) * chars + math.e**2)
    return chars / tags * max(0.0, math.log(chars / max(1, links) * tags / link_tags)) / math.log(base)


def _blocks(elements: list[Element]) -> Iterator[str]:
    pieces: list[str] = []
    waiting: list[Element | str | None] = list(reversed(elements))  # None ends a block
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            pieces.append(item)
            continue
        if item is None or item.tag in BLOCKS:
            if text := " ".join("".join(pieces).split()):
                yield text
            pieces.clear()
        if item is not None and not item.other:
            if item.tag == "br":
                pieces.append(" ")
            if item.tag in BLOCKS:
                waiting.append(None)
            waiting.extend(reversed(item.children))
    if text := " ".join("".join(pieces).split()):
        yield text


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds `text`, the main text, to pages with an `html` column.

    All rows, repeated ones too, and all other columns stay; a column named `text` is replaced. Null pages have an empty text.
    """

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in html], dtype="object")

    return pages.withColumn("text", texts("html"))
