"""Main text of web pages by scoring their element tree.

Paragraphs pass points for their length and commas to the elements around them, less the share
of their text that is links. The article is the best element and all that stands beside it or beside what holds it, except
lists of links.
Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out. Names
such as ``has-sidebar`` also stand on what holds the article, so an element isn't left out for its
name or role if it is or holds an article, or holds most of the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.llm.storage import table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
LEFT_OUT = frozenset("head script style noscript template nav footer aside button select textarea iframe "
                     "object embed svg canvas audio video menu dialog title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article main".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details div dl fieldset figcaption figure footer "
                           "form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: A start tag closes an open element of these kinds, unless one of the stops lies between.
SIBLINGS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
            "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
FURNITURE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                      "comentarios cookie cookies consent copyright disqus footer login masthead menu modal nav navbar navigation "
                      "newsletter notice notices pagination popup promo promoted related replies respond share sharing "
                      "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
READERS = frozenset("comment comments comentarios disqus replies respond".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
LONG_NAMES = re.compile("|".join(sorted((f"^{word}|{word}$" for word in FURNITURE if len(word) > 5))))
CUT_TAG = re.compile(r"<[!/?a-zA-Z][^<>]*\Z")


class Element:
    __slots__ = ("tag", "parent", "children", "left_out", "named", "score", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, left_out: bool):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.children: list[Element | str] = []
        self.named: frozenset[str] = frozenset()
        self.score, self.chars, self.link_chars = 0.0, 0, 0


def is_furniture(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element is left out whatever it holds."""
    return tag in LEFT_OUT or any(name == "hidden" for name, _ in attributes)


def furniture_names(tag: str, attributes: list[tuple[str, str | None]]) -> frozenset[str]:
    """Words in an element's class, id and role, or its tag, that suggest furniture. Names such as ``newsletterbox`` count."""
    found = {tag} if tag == "form" else set()
    for name, value in attributes:
        if not value or tag in ("html", "body"):
            continue
        if name in ("class", "id"):
            parts = [part.lower() for part in NAME_PARTS.findall(value)]
            found.update(FURNITURE.intersection(parts), *(LONG_NAMES.findall(part) for part in parts))
        elif name == "role" and value.lower() in FURNITURE_ROLES:
            found.add(value.lower())
    return frozenset(found)


class TreeBuilder(HTMLParser):
    """Builds the element tree, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("#root", None, False)
        self.named: list[Element] = []

    def close_open(self, kinds, stops) -> None:
        element = self.at
        while element.parent is not None and element.tag not in stops:
            if element.tag in kinds:
                self.at = element.parent
                return
            element = element.parent

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_PARAGRAPH:
            self.close_open(("p",), CONTAINERS)
        if tag == "body":
            self.close_open(("head",), ())
        if tag in SIBLINGS:
            kinds, stops = SIBLINGS[tag]
            self.close_open(kinds.split(), stops.split())
        element = Element(tag, self.at, self.at.left_out or is_furniture(tag, attrs))
        if tag == "header" and not self.inside(CONTAINERS):
            element.left_out = True
        if not element.left_out and (names := furniture_names(tag, attrs)):
            element.named = names
            self.named.append(element)
        self.at.children.append(element)
        if tag not in VOID:
            self.at = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div", "span", "a", "script", "style"):
            self.handle_endtag(tag)

    def inside(self, kinds) -> bool:
        element = self.at
        while element is not None:
            if element.tag in kinds:
                return True
            element = element.parent
        return False

    def handle_endtag(self, tag):
        element = self.at
        while element.parent is not None:
            if element.tag == tag:
                self.at = element.parent
                return
            if tag in INLINE and element.tag not in INLINE:
                return
            element = element.parent

    def handle_data(self, data):
        if not self.at.left_out:
            self.at.children.append(data)


def blocks(top: Element) -> Iterator[tuple[Element, str, int]]:
    """(element, text, characters in links) of each block below ``top``, in page order."""
    owner, parts, linked = top, [], 0
    stack: list = [(top, iter(top.children), False)]
    while stack:
        element, children, in_link = stack[-1]
        child = next(children, None)
        if isinstance(child, str):
            if not parts:
                owner = next(e for e, _, _ in reversed(stack) if e.tag not in INLINE or e is top)
            parts.append(child)
            linked += len(child) * in_link
            continue
        inline = child is not None and child.tag in INLINE
        if child is None:
            stack.pop()
            inline = element.tag in INLINE
        elif not child.left_out:
            stack.append((child, iter(child.children), in_link or child.tag == "a"))
        if child is not None and child.tag == "br":
            parts.append(" ")
        elif not inline and parts:
            if text := " ".join("".join(parts).split()):
                yield owner, text, linked
            parts, linked = [], 0
    if text := " ".join("".join(parts).split()):
        yield owner, text, linked


def around_articles(root: Element) -> set[Element]:
    """The page's articles, ``main``, and all elements that hold one; comments marked up as articles don't count."""
    around: set[Element] = set()
    stack = [(root, False, False)]
    while stack:
        element, in_article, in_comments = stack.pop()
        comment = in_article or in_comments and not READERS.isdisjoint(element.named)
        if element.tag == "main" or element.tag == "article" and not comment:
            above = element
            while above is not None and above not in around:
                around.add(above)
                above = above.parent
        in_article = in_article or element.tag == "article"
        in_comments = in_comments or not READERS.isdisjoint(element.named)
        stack.extend((child, in_article, in_comments) for child in element.children
                     if isinstance(child, Element) and not child.left_out)
    return around


def plain_chars(root: Element) -> tuple[dict[Element, int], dict[Element, int]]:
    """Characters outside links in each element: all, and those in no named element further down."""
    held: dict[Element, int] = {}
    own: dict[Element, int] = {}
    for element, text, linked in blocks(root):
        plain, nearest = max(0, len(text) - linked), True
        while element is not None:
            held[element] = held.get(element, 0) + plain
            if nearest:
                own[element] = own.get(element, 0) + plain
            nearest = nearest and not element.named
            element = element.parent
    return held, own


def leave_out_named(root: Element, named: list[Element]) -> None:
    """Leave out the elements with furniture names, except articles, what holds one, and what holds most text."""
    around = around_articles(root)
    held, own = plain_chars(root)
    others = []
    for element in named:
        if element in around:
            continue
        if READERS.isdisjoint(element.named):
            others.append(element)
            continue
        # Comments may be longer than the article, so there must be hardly any text beside them.
        beside, above = 0, element.parent
        while above is not None:
            if above.named or above is root:
                beside += own.get(above, 0)
            above = above.parent
        element.left_out = 2 * held.get(element, 0) <= held.get(root, 0) or 20 * beside >= held[element]
    held, _ = plain_chars(root)
    # Beside a marked article with text, furniture may hold most of the page.
    marked = any(element.tag in CONTAINERS and held.get(element) for element in around)
    for element in others:
        element.left_out = marked or 2 * held.get(element, 0) <= held.get(root, 0)


def main_text(html: str | None) -> str:
    """The article's blocks, in page order, joined by a space; empty if the page has no text."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(CUT_TAG.sub("", html))
    builder.close()
    if builder.named:
        leave_out_named(builder.root, builder.named)
    scored: list[Element] = []
    for element, text, linked in blocks(builder.root):
        share = min(1.0, linked / len(text))
        points = (1 + text.count(",") + text.count("，") + len(text) / 100) * (1 - share)
        weight, above = 1.0, element if element.tag in ("div", "td", "#root") or element.parent is None else element.parent
        around = element
        while around is not None:
            around.chars += len(text)
            around.link_chars += linked
            around = around.parent
        while above is not None:
            if not above.score:
                scored.append(above)
            above.score += points * weight + 1e-9
            weight, above = weight / 2, above.parent
    if not scored:
        return ""
    best = max(scored, key=lambda e: e.score * (1 - min(1.0, e.link_chars / max(1, e.chars))))
    around = best
    while around is not None:
        if around.tag in CONTAINERS:
            best = around
        around = around.parent
    path, marked = {best}, best.tag in CONTAINERS
    while best.tag != "body" and best.parent is not None:
        for element in best.parent.children:
            if isinstance(element, Element) and element not in path and element.tag not in INLINE:
                element.left_out = element.left_out or is_link_list(element)
        best = best.parent
        path.add(best)
        if marked:
            break
    if len(path) == 1:
        return " ".join(text for _, text, _ in blocks(best))
    # Bare text beside the best element, with the links in it, is judged block by block.
    beside = path - {min(path, key=lambda e: e.chars)}
    return " ".join(text for owner, text, linked in blocks(best) if owner not in beside or 2 * linked < len(text))


def is_link_list(element: Element) -> bool:
    """Whether an element beside the article is a list of links instead of a part of it. A linked headline or paragraph isn't."""
    return element.tag not in HEADINGS and element.tag != "p" and element.link_chars >= 0.3 * max(1, element.chars)


def article_text(html: str | Column) -> Column:
    """Main text of an HTML column; NULL and text-free pages give the empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its main text and that text's length."""
    pages = table(spark, folder, "pages").select("page_id", "url", article_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
