"""Main text of web pages by the distribution of line blocks.

Markup is stripped so that each block of text becomes a line.  Menus, footers,
adverts, forms and the like leave blank lines.  The text lengths are summed over
a sliding window of lines.  The article begins where the sum surges and ends where
it dives for good; what lies between is kept.  An ``article`` or ``main`` element
with at least as much text as the longest stretch outside such elements says
itself where the article is.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW_LINES = 3
#: Windows with less than this share of the fullest one's text lie before the surge or after the dive.
SURGE_SHARE = 1 / 8
#: Elements whose short lines may open or close an article, unlike the items of a menu.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Elements that may stand in a head; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements whose text is never part of the article.
SKIPPED = frozenset("head title nav footer aside button select option textarea dialog menu noscript template "
                    "iframe object svg canvas audio video map".split())
#: Elements whose content is no markup.
RAW = "script|style|noscript|template|textarea|title|iframe|svg"
#: Elements that stay within a line.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
WHOLE = frozenset(("article", "main"))
#: Words in a class, id or role that mark an element to skip, unless the article is in it.
CUES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                 "complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav "
                 "navbar navigation newsletter notice notices pagination popup promo promoted related replies search "
                 "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Beside these a cue tells what a page has or lacks, as in has-sidebar or ad-free.
LAYOUT = frozenset("free has no with without".split())

#: A quote opens a value only after an equals sign.  A tag without an end reaches to the end of the page.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPLIT = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")


def _is_cued(name: str, attributes: str) -> bool:
    if name == "form":
        return True
    if name in ("html", "body") or "=" not in attributes:
        return False
    for m in _NAMES.finditer(attributes):
        for label in m[m.lastindex].split():
            words = {word.lower() for word in _SPLIT.split(label)}
            if words & CUES and not words & LAYOUT:
                return True
    return False


Line = tuple[str, int, bool]


def _without_cued(lines: list[Line], cued: list[tuple[int, int]], wholes: list[tuple[int, int]],
                  articles: list[tuple[int, int]]) -> list[Line]:
    """The lines with those of cued elements blanked.

    An element stays if it holds an article about as long as the page's main
    one, or more than half of the text of the main one (without any, of the page).
    """
    if not cued:
        return lines
    before = [0, *accumulate(len(line[0]) for line in lines)]

    def size(part: tuple[int, int]) -> int:
        return max(0, before[part[1]] - before[part[0]])

    around = max(wholes, key=size, default=(0, len(lines)))
    main = max(articles, key=size, default=around)
    # A main element may hold the article with longer comments, or the text beside a mere teaser.
    if 8 * size(main) < size(around):
        main = around
    # ends[i]: where the first of the long articles ends that begin at line i or later.
    ends = [len(lines) + 1] * (len(lines) + 2)
    for first, last in [main, *articles]:
        if 2 * size((first, last)) >= size(main):
            ends[first] = min(ends[first], last)
    for i in range(len(lines), -1, -1):
        ends[i] = min(ends[i], ends[i + 1])
    edges = [0] * (len(lines) + 1)
    for first, last in cued:
        within = first >= main[0] and last <= main[1] and 2 * size((first, last)) > size(main)
        if not within and ends[first] > last:
            edges[first] += 1
            edges[last] -= 1
    kept: list[Line] = []
    for line, blank in zip(lines, accumulate(edges)):
        kept += [("", *line[1:])] * WINDOW_LINES if blank else [line]
    return kept


def text_lines(html: str) -> list[Line]:
    """The page's lines: text with single blanks, the number of the article or
    main element around it (0: none), and whether it stands in prose.  Skipped elements leave blank lines; tags
    with no text between them leave none."""
    lines: list[Line] = []
    parts: list[str] = []
    opened: list[tuple[str, bool, bool, int, int]] = []  # name, skipped, cued, whole element around it, first line
    cued: list[tuple[int, int]] = []
    elements: list[tuple[int, int]] = []
    articles: list[tuple[int, int]] = []
    names: Counter[str] = Counter()  # of the open elements
    skipped = whole = wholes = at = 0

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            block = next((o[0] for o in reversed(opened) if o[0] not in INLINE), "")
            lines.append((text, whole, block in PROSE))
        parts.clear()

    def close() -> str:
        nonlocal skipped, whole
        name, was_skipped, was_cued, outer, first = opened.pop()
        names[name] -= 1
        skipped -= was_skipped
        if was_skipped and not skipped:
            lines.extend([("", whole, False)] * WINDOW_LINES)
        if name in WHOLE:
            if not skipped:
                elements.append((first, len(lines)))
                if name == "article" and not was_cued:
                    articles.append((first, len(lines)))
            whole = outer
        elif was_cued:
            end_line()
            cued.append((first, len(lines)))
        return name

    for m in _TOKEN.finditer(html):
        if not skipped:
            parts.append(html[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name not in INLINE:
            end_line()
        if m[2]:
            if names[name]:
                while close() != name:
                    pass
            continue
        if opened and opened[-1][0] == "head" and name not in IN_HEAD:
            close()
        if name not in VOID and not m[4].endswith("/"):
            skip = name in SKIPPED or name == "header" and not whole
            cue = not skip and not skipped and _is_cued(name, m[4])
            if skip or cue:
                end_line()
            opened.append((name, skip, cue, whole, len(lines)))
            names[name] += 1
            skipped += skip
            if name in WHOLE and not whole:
                wholes += 1
                whole = wholes
    if not skipped:
        parts.append(html[at:])
    end_line()
    while opened:
        close()
    return _without_cued(lines, cued, elements, articles)


def between_surge_and_dive(lines: list[Line]) -> list[Line]:
    """The lines from the first surge of text to the last dive.

    The short lines at either end that share a window with the article belong to it
    only if they are prose.
    """
    lines = [line for line in lines if line[0]]
    size = [len(line[0]) for line in lines]
    sums = [sum(size[i:i + WINDOW_LINES]) for i in range(max(1, len(size) - WINDOW_LINES + 1))]
    level = max(sums) * SURGE_SHARE
    full = [i for i, total in enumerate(sums) if total >= level]
    first, last = full[0], min(len(lines), full[-1] + WINDOW_LINES) - 1
    belongs = [line[2] or n * WINDOW_LINES >= level for line, n in zip(lines, size)]
    while first < last and not belongs[first]:
        first += 1
    while first < last and not belongs[last]:
        last -= 1
    return lines[first:last + 1]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by single blanks.

    Null, empty and textless pages give an empty string.  Of several equally
    long article elements the first is kept.
    """
    lines = text_lines(html or "")
    inside: dict[int, int] = {}
    for text, whole, _ in lines:
        inside[whole] = inside.get(whole, 0) + len(text)
    inside.pop(0, None)
    whole = max(inside, key=inside.get, default=0)
    if whole:
        outside = [0 if w else len(t) for t, w, _ in lines]
        longest = stretch = 0
        for i, length in enumerate(outside):
            stretch = stretch + length if sum(outside[i:i + WINDOW_LINES]) else 0
            longest = max(longest, stretch)
        if longest <= inside[whole]:
            return " ".join(t for t, w, _ in lines if t and w == whole)
    return " ".join(t for t, _, _ in between_surge_and_dive(lines))


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extracted(html: Column | str) -> Column:
    """Column with the main text of each page."""
    return _main_text(html)
