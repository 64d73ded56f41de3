"""A web page as a tree of blocks, with figures that tell main text from the rest."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import log1p

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
# Their contents are no text of the page.
SILENT = frozenset("head title script style template noscript svg math textarea select iframe object".split())
# A new one of these ends an open one.
SINGLE = frozenset("p li dt dd tr td th option".split())

MAIN_TAGS = frozenset(("article", "main"))
TEXT_TAGS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 figcaption dd".split())
SIDE_TAGS = frozenset("nav header footer aside form button menu dialog fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol li dl table tr td".split())

# Words in class, id and role that name the main text of a page.
MAIN_WORDS = frozenset("article articlebody blog body content copy entry main post prose story text".split())
# Words in class, id and role that name what stands around it.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement alert author banner breadcrumb breadcrumbs byline comment comments consent cookie cookies "
    "disclaimer footer form gdpr header login masthead menu meta modal nav navbar navigation newsletter notice overlay pager "
    "pagination popup promo promotion recommended related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe tags teaser toolbar topbar widget".split())

_WORD = re.compile(r"[a-z]+")
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_MARKS = re.compile(r"[.,;:!?]")


class PageTree(HTMLParser):
    """Blocks of a page in page order, each with its parent, and the pieces of text in them.

    Inline elements belong to their block. Tags left open are closed where the
    next block or an outer end tag closes them.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words, self.marks = ["#page"], [-1], [()], [None]
        self.pieces: list[tuple[int, int, bool, str]] = []  # block, run of text, in a link, text
        self._open, self._count, self._run, self._silent = [("#page", 0)], Counter(), 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._run += 1
            if self._count["p"] or (tag in SINGLE and tag != "p" and self._inner(tag)):
                self._close("p" if self._count["p"] else tag)
            found = dict(attrs)
            names = " ".join(filter(None, map(found.get, ("class", "id", "role"))))
            if tag not in VOID:
                self.tags.append(tag)
                self.parents.append(self._open[-1][1])
                self.words.append(tuple(_WORD.findall(_HUMP.sub(" ", names).lower())) if names else ())
                self.marks.append(found.get("data-main"))
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self._open.append((tag, self._open[-1][1] if tag in INLINE else len(self.tags) - 1))
            self._count[tag] += 1
            self._silent += tag in SILENT

    def _inner(self, tag: str) -> bool:
        """Whether an open ``tag`` is the innermost block."""
        return self._count[tag] > 0 and self.tags[self._open[-1][1]] == tag

    def _close(self, tag: str) -> None:
        while True:
            last, _ = self._open.pop()
            self._count[last] -= 1
            self._silent -= last in SILENT
            if last == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._run += 1
            if self._count[tag]:
                self._close(tag)
        elif self._count[tag]:
            for last, _ in reversed(self._open):
                if last not in INLINE:
                    return
                if last == tag:
                    return self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self.pieces.append((self._open[-1][1], self._run, self._count["a"] > 0, data))

    def figures(self) -> list[tuple[float, ...]]:
        """One row of ``FIGURES`` for each block."""
        n = len(self.tags)
        text, linked, marks, blocks, children = [0] * n, [0] * n, [0] * n, [1] * n, [[] for _ in range(n)]
        for block, _, link, data in self.pieces:
            length = len(data) - data.count(" ")
            text[block] += length
            linked[block] += length * link
            marks[block] += len(_MARKS.findall(data))
        for block in range(n - 1, 0, -1):
            parent = self.parents[block]
            for sums in (text, linked, marks, blocks):
                sums[parent] += sums[block]
            children[parent].append(block)
        depth, main, side, place, alike = [0] * n, [0] * n, [0] * n, [0.0] * n, [1.0] * n
        rows = []
        for block, tag in enumerate(self.tags):
            parent = max(self.parents[block], 0)
            own_main = sum(word in MAIN_WORDS for word in self.words[block]) + (tag in MAIN_TAGS)
            own_side = sum(word in SIDE_WORDS for word in self.words[block]) + (tag in SIDE_TAGS)
            if block:
                depth[block] = depth[parent] + 1
                main[block], side[block] = main[parent] + (own_main > 0), side[parent] + (own_side > 0)
            same = Counter(self.tags[child] for child in children[block])
            for i, child in enumerate(reversed(children[block])):
                place[child], alike[child] = i / len(children[block]), same[self.tags[child]] / len(children[block])
            rows.append((tag in MAIN_TAGS, tag in TEXT_TAGS, tag in SIDE_TAGS, tag in HEADINGS, tag in LISTS, own_main, own_side,
                         main[parent], side[parent], depth[block], log1p(text[block]), linked[block] / max(text[block], 1),
                         log1p(text[block] / blocks[block]), marks[block] / max(text[block], 1),
                         text[block] / max(text[parent], 1), text[block] / max(text[0], 1), len(children[parent]),
                         place[block], alike[block]))
        return rows


FIGURES = ("main tag", "text tag", "side tag", "heading", "list", "main words", "side words", "main words above", "side words above",
           "depth", "text", "links", "text per block", "punctuation", "share of parent", "share of page", "siblings", "place among them",
           "siblings alike")
