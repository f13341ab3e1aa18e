"""Main text of web pages by tag-path ratios.

A page is cut into text blocks, each with the path of elements from the root
down to it.  Blocks of one path play one role: the paragraphs of an article
share a path, and so do the entries of a menu.  Text length and punctuation
per block are therefore averaged over each path, smoothed along the page and
multiplied; the paths that come near the best one hold running text.  The
smallest element around them is the article, and all of its blocks are kept,
headings and short paragraphs too.  Where a page marks its article, by an
``article`` element or a main heading, only the paths inside are compared, so
that comments and other stories do not count, however long they are.  Lists of links are left out unless they
stand in an ``article`` element, where they are its sources.

Elements that are something else, such as ``nav`` or ``footer``, never take
part.  Nor do those whose class, id or role says so, such as a ``div`` of class
``comments``, unless they hold the article: wrappers are often named after one
of their parts.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Comments, elements without readable content, declarations, tags; an unfinished one runs to the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe|xmp)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*(?:>|\Z))", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|\s(hidden)(?=[\s/>])", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
MARKS = re.compile(r"[,.;:!?…。，、；：！？]")

#: Elements that run inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never belong to an article's text.
OTHER = frozenset("head nav aside footer form button select noscript template svg math canvas audio video object dialog menu".split())
#: Words in the class, id or role of such elements.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice notices alert nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar aside complementary footer contentinfo share sharing social "
    "related recommended newsletter subscribe subscription popup modal overlay pager pagination widget toolbar copyright login search hidden".split())
#: Words in the class or id of what readers wrote, which may be much longer than the article.
COMMENT_NAMES = frozenset("comment comments commentlist reply replies respond disqus discussion".split())
#: The same outside articles only, where they name a page's head and not an article's.
PAGE_HEAD = frozenset(("header", "masthead", "topbar"))
#: What an element's start ends, up to the nearest of the elements that may hold both.
ENDS = {"li": ("li", {"ul", "ol"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}), "tr": ("tr", {"table"}), "td": ("td th", {"tr", "table"}),
        "th": ("td th", {"tr", "table"})}

#: Parts of an article, not what holds one.
PARTS = HEADINGS | frozenset("p pre ul ol li dl dt dd blockquote figure figcaption section header details summary address".split())

#: Share of the best path's score from which a path counts as running text.
NEAR_BEST = 0.15
#: Share of link text from which a path is a list of links.
LINKS = 0.7


class Page:
    """The text blocks of one page, and the elements that hold them."""

    def __init__(self, source: str):
        self.tags, self.parents, self.paths, self.apart, self.named, self.comments = ["root"], [0], [""], [False], [False], [False]
        self.open, self.blocks, self.text, self.links, self.in_link = [0], [], [], 0, False
        at = 0
        for mark in MARKUP.finditer(source):
            self.read(source[at:mark.start()])
            at = mark.end()
            if mark[3]:
                self.tag(mark[3].lower(), bool(mark[2]), mark[4])
        self.read(source[at:])
        self.close_block()
        if any(self.named) or any(self.comments):
            self.drop_named()

    def drop_named(self) -> None:
        """Drop the blocks of comments and of elements with a name of ``OTHER_NAMES``, save what holds the article.

        An element named after comments holds the article if it has a main
        heading or an article that is no comment, or if there is no running
        text elsewhere; any other one if it has most of the running text.
        """
        own, held = self.running_text()
        articles = "article" in self.tags
        heads = [tag in ("h1", "main") or tag == "article" and not comment for tag, comment in zip(self.tags, self.comments)]
        for element in range(len(heads) - 1, 0, -1):
            heads[self.parents[element]] |= heads[element]
        for element in range(1, len(held)):
            # A single text beside an article wraps nothing, however short the article is.
            small = 2 * held[element] <= held[0] or (articles and held[element] == own[element])
            other = self.named[element] and self.tags[element] != "article" and small
            if self.comments[element]:
                other = not heads[element] and held[element] < held[0]
            self.apart[element] = self.apart[element] or self.apart[self.parents[element]] or other
        self.blocks = [block for block in self.blocks if not self.apart[block[0]]]

    def running_text(self) -> tuple[list[int], list[int]]:
        """Length of the sentences directly in each element, and of all in it."""
        own = [0] * len(self.tags)
        for element, text, links in self.blocks:
            own[element] += len(text) * (links < LINKS and bool(MARKS.search(text)))
        held = own.copy()
        for element in range(len(held) - 1, 0, -1):
            held[self.parents[element]] += held[element]
        return own, held

    def main_element(self) -> int | None:
        """The article that the page is about: with a main heading, if any has one, and the most running text.

        Pages without articles have a main heading; the nearest element around
        it that also holds running text is the article then.
        """
        held = self.running_text()[1]
        heads = [e for e, tag in enumerate(self.tags) if tag == "h1" and not self.apart[e]]
        around = {e for head in heads for e in self.within(head)}
        articles = [e for e, tag in enumerate(self.tags) if tag == "article" and held[e] and not any(self.tags[a] == "article" for a in self.within(e)[:-1])]
        if articles:
            return max(articles, key=lambda e: (e in around, held[e]))
        chains = [[e for e in self.within(head)[::-1] if held[e] and self.tags[e] not in PARTS] for head in heads]
        return max((chain[0] for chain in chains if chain), key=lambda e: held[e], default=None)

    def read(self, text: str) -> None:
        if text and not self.apart[self.open[-1]]:
            self.text.append(html.unescape(text))
            self.links += len(text) * self.in_link

    def close_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.open[-1], text, self.links / len(text)))
        self.text, self.links, self.in_link = [], 0, False

    def tag(self, name: str, end: bool, rest: str) -> None:
        if name == "a":
            self.in_link = not end
        if name == "br":
            self.text.append(" ")
        if name in INLINE and not self.is_other(name, rest) or name in VOID and name != "hr":
            return
        self.close_block()
        if end:
            self.close({name}, set())
        elif name != "hr":
            self.close({"p"}, {"table", "td", "li", "blockquote", "div", "article", "section"})
            if name in ENDS:
                self.close(set(ENDS[name][0].split()), ENDS[name][1])
            parent = self.open[-1]
            self.open.append(len(self.tags))
            self.tags.append(name)
            self.parents.append(parent)
            self.paths.append(f"{self.paths[parent]}/{name}")
            self.apart.append(self.apart[parent] or name in OTHER)
            self.named.append(self.is_other(name, rest))
            self.comments.append("=" in rest and name not in ("html", "body", "main") and bool(self.names(rest) & COMMENT_NAMES))

    def close(self, names: set[str], within: set[str]) -> None:
        """End the innermost open element of these names, unless one of ``within`` is further in."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                del self.open[depth:]
            if tag in names or tag in within:
                return

    def names(self, rest: str) -> set[str]:
        """The words in an element's class, id and role."""
        return {w.lower() for m in NAMED.finditer(rest) for w in NAME_PART.findall(m[2] or m[3] or m[4] or m[5] or "")}

    def is_other(self, name: str, rest: str) -> bool:
        if name in OTHER:
            return True
        if name in ("html", "body", "main") or ("=" not in rest and "hidden" not in rest and name != "header"):
            return False
        words = self.names(rest) | {name}
        in_article = any(self.tags[i] in ("article", "main") for i in self.open)
        return bool(words & OTHER_NAMES) or (not in_article and bool(words & PAGE_HEAD))

    def within(self, element: int) -> list[int]:
        """The element and all around it, outermost first."""
        chain = [element]
        while chain[-1]:
            chain.append(self.parents[chain[-1]])
        return chain[::-1]

    def article_around(self, element: int) -> int:
        """The ``article`` that holds an element, or else the nearest element that can hold a whole one."""
        chain = self.within(element)[::-1]
        return next((e for e in chain if self.tags[e] == "article"), next(e for e in chain if self.tags[e] not in PARTS))


def main_text(source: str | None) -> str:
    """The article of a page: white space as single spaces, its blocks joined by one."""
    page = Page(source or "")
    if not page.blocks:
        return ""
    main = page.main_element()
    inside = [main is None or main in page.within(element) for element, *_ in page.blocks]
    page.blocks = [block for block, own in zip(page.blocks, inside) if own]
    by_path = defaultdict(list)
    for number, (element, text, links) in enumerate(page.blocks):
        by_path[page.paths[element]].append((number, len(text), len(MARKS.findall(text)), links * len(text)))
    ratios = [0.0] * len(page.blocks)
    link_share = {}
    for path, found in by_path.items():
        _, lengths, marks, links = zip(*found)
        link_share[path] = sum(links) / sum(lengths)
        score = sum(lengths) / len(found) * (1 + sum(marks) / len(found)) * (1 - min(1.0, link_share[path]))
        for number, *_ in found:
            ratios[number] = score
    padded = [ratios[0], *ratios, ratios[-1]]
    smooth = [(padded[i] + 2 * padded[i + 1] + padded[i + 2]) / 4 for i in range(len(ratios))]
    scores = {path: sum(min(smooth[n], ratios[n] * 2) for n, *_ in found) / len(found) for path, found in by_path.items()}
    best = max(scores.values())
    chains = [page.within(e) for e, _, _ in page.blocks if scores[page.paths[e]] >= NEAR_BEST * best]
    article = page.article_around([same[0] for same in zip(*chains) if len(set(same)) == 1][-1])
    marked = page.tags[article] == "article"
    kept = [text for e, text, _ in page.blocks if article in page.within(e) and (marked or link_share[page.paths[e]] < LINKS or page.tags[e] in HEADINGS)]
    return " ".join(kept)


def extracted_text(source: Column) -> Column:
    """The main text of a page's HTML; empty for a null page or one without text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(source)
