"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of a page becomes a line. Text lengths
are summed over a window of neighbouring lines; where the sum surges the main
text begins, where it dives the text ends. Lines of menus, adverts and the like
weigh nothing, as does all that stands outside an element marked as the
article, so short articles are found as well as long ones.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Lines on either side that count towards the text around a line.
REACH = 3
# Share of the densest window's text at which the text surges or dives on pages without an article element.
SURGE_SHARE = 0.1
# Characters of a line that count towards the densest window, so that long blocks do not hide ordinary paragraphs.
PARAGRAPH = 400

# Attributes end at the next tag if their own tag is never closed. So each character is read a few times at most,
# however broken a page is. A quote that nothing closes is a character like others.
_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^<>'"]|["'])*+"""
_END = r"(?:>|(?=<)|\Z)"
_HIDDEN = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|"
    rf"<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b{_ATTRIBUTES}{_END}.*?(?:</\1\s*>|\Z)"
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({_ATTRIBUTES}){_END}|<[!?][^<>]*+{_END}")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_UNSEEN = re.compile(r"""(?i)(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that run on within a line; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in the names of elements, that hold something other than the article.
ASIDE_TAGS = frozenset("nav header footer aside form button dialog menu head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notices overlay pager pagination popup promo promotion promoted recommended related replies "
    "reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar "
    "widget widgets".split()
)
# Words that say nothing about what an element holds. Beside any other word a name means something else: a "share-price"
# is no sharing button, and a page "with-sidebar" is more than the sidebar.
PLAIN_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons center column container content form global group "
    "holder inner item items left link links list main message more outer page panel post posts primary region right row "
    "section secondary site slot stories story text title top unit wrap wrapper".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))


class Line(NamedTuple):
    text: str
    in_links: int
    in_article: bool


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article; an article's own title may stand in a header."""
    if tag in ASIDE_TAGS:
        return not (tag == "header" and in_article)
    if not attributes or tag in ("body", "html") or tag in ARTICLE_TAGS and not in_article and "omment" not in attributes:
        return False
    for name in " ".join("".join(names) for names in _NAMES.findall(attributes)).split():
        words = {w.lower() for w in _WORD.findall(name) if len(w) > 1}
        told = words & ASIDE_WORDS - ({"header"} if in_article else set())
        if told and words <= ASIDE_WORDS | PLAIN_WORDS:
            return True
    return _UNSEEN.search(attributes) is not None


def page_lines(page: str) -> list[Line]:
    """The page's blocks of text in order, without markup and without what surrounds the article."""
    lines: list[Line] = []
    parts: list[str] = []
    linked = 0
    aside, depth = "", 0  # the element being skipped, and how many of its name are open
    link, articles = False, 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, min(linked, len(text)), articles > 0))
        parts.clear()
        linked = 0

    at = 0
    page = _HIDDEN.sub(lambda m: "" if m[0].startswith("<!") else " ", page)
    for tag in _TAG.finditer(page):
        if not aside and at < tag.start():
            text = page[at : tag.start()]
            parts.append(text)
            linked += len(text) if link else 0
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if aside:
            if name == aside:
                depth += -1 if closing else 1
            # An article inside a menu or advert means that its end tag is missing.
            lost = name in ARTICLE_TAGS and not closing and not articles and not _is_aside(name, attributes, True)
            if depth and not lost or lost and aside in ("section", "article"):
                continue
            aside, depth = "", 0
            if not lost:
                continue
        if name == "a":
            link = not closing
        if name not in INLINE:
            end_line()
        if not closing and name not in EMPTY and _is_aside(name, attributes, articles > 0):
            aside, depth = name, 1
        elif name in ARTICLE_TAGS:
            articles = max(0, articles + (-1 if closing else 1))
    if not aside:
        parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The text between surge and dive, blocks joined by one space; empty for null and for pages without text."""
    lines = page_lines(page) if page else []
    marked = any(line.in_article for line in lines)
    if marked:
        weights = [len(line.text) * line.in_article for line in lines]
    else:
        weights = [len(line.text) * (2 * line.in_links < len(line.text)) for line in lines]
    windows = [weights[max(0, i - REACH) : i + REACH + 1] for i in range(len(lines))]
    most = max((sum(min(w, PARAGRAPH) for w in window) for window in windows), default=0)
    least = 1 if marked else max(1, SURGE_SHARE * most)
    dense = [i for i, window in enumerate(windows) if sum(window) >= least]
    main = slice(dense[0], dense[-1] + 1) if dense else slice(0)
    return " ".join(line.text for line, w in zip(lines[main], weights[main]) if w)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each whole page.

    Returns ``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points) for
    every row, repeated ones included. A null or empty page has an empty text;
    other columns are not read.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
            columns.append(pa.array(map(len, texts), pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    out = pages.select(id_col, url_col, html_col).mapInArrow(
        extracted, f"id {kind}, url string, text string, n_chars bigint"
    )
    return out.withColumnsRenamed({"id": id_col, "url": url_col})
