"""Main text of web pages by scoring the tree of their elements.

Paragraphs give points for their length and their commas to the elements
around them, less the farther out. An element's points are discounted by the
share of its text that lies in links. The element with most points is the
article; siblings that score well, and headings beside it, belong to it too.
Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments count for nothing and are left out. They are known by their
tags and names, but a part is a wrapper of the article, whatever it is called, if it
holds a main heading and more text than all unmarked parts, or most of a page without headings.

All steps take time in proportion to the page, however broken its markup is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from sparkrecs.llm.words import text_blocks

_TAG = re.compile(r"<(?:!--|(/?)([a-zA-Z][^\s/>]*)|[/!?])")
_TAG_STOP = re.compile(r"""[>"']""")
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "select", "object", "math", "xmp"}
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_APART = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head", "fieldset"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_HINTS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Words in class, id and role names that mark an element as no part of the article.
_BOILERPLATE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promotion related replies search share sharing sidebar social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)


#: Parts of such names that tell something about a wrapper, as in with-sidebar or menu-closed.
_STATES = set("has with without no not is js show hide enable disable open closed left right none on off".split())


def _apart(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether the tag or the names of an element mark it as no part of the article."""
    if tag in _APART or (tag == "header" and not inside_article) or (attributes and _HIDDEN.search(attributes)):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name in " ".join("".join(m) for m in _HINTS.findall(attributes)).lower().split():
        parts = re.split(r"[^a-z]+", name)
        if not _BOILERPLATE.isdisjoint(parts) and _STATES.isdisjoint(parts):
            return True
    return False


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash, lower-case name and attributes of all tags; comments and declarations have no name.

    A ">" in quotes doesn't end a tag unless no other does.
    """
    at, last, quotes = 0, {q: page.rfind(q) for q in "\"'>"}, True
    while (m := _TAG.search(page, at)) and m.start() < last[">"]:
        if m[0] == "<!--":
            end = page.find("-->", m.end())
            yield m.start(), (end + 3 if end >= 0 else len(page)), "", "", ""
            at = end + 3 if end >= 0 else len(page)
            continue
        end = m.end()
        while quotes and (stop := _TAG_STOP.search(page, end)) and stop[0] != ">":
            end = page.index(stop[0], stop.end()) + 1 if stop.start() < last[stop[0]] else stop.end()
        if quotes and not stop:  # from here on quotes don't match up
            quotes, end = False, m.end()
        at = page.find(">", end) + 1
        name = (m[2] or "").lower()
        if name in _RAW and not m[1] and page[at - 2] != "/":
            close = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
            name = ""
        yield m.start(), at, m[1] or "", "" if name in _RAW else name, page[m.end() : at - 1] if name else ""


class _Page:
    """The elements of a page in order, and its blocks of text: (element, text, characters in links)."""

    def __init__(self, page: str):
        self.parent, self.tags, self.apart, self.blocks = [0], ["body"], [False], []
        inside, opened, text = [False], Counter(), []
        node = at = linked = 0
        in_link = False

        def end_block() -> None:
            nonlocal linked
            words = " ".join(unescape("".join(text)).split())
            if words:
                self.blocks.append((node, words, min(linked, len(words))))
            text.clear()
            linked = 0

        def leave() -> None:
            nonlocal node
            opened[self.tags[node]] -= 1
            node = self.parent[node]

        for start, end, slash, tag, attributes in _tags(page):
            text.append(page[at:start])
            linked += (start - at) * in_link
            at = end
            if tag == "a":
                in_link = not slash
            if slash and tag:
                if tag not in _INLINE or opened[tag]:
                    end_block()
                    in_link = False
                if opened[tag]:
                    while self.tags[node] != tag:
                        leave()
                    leave()
            elif tag == "br":
                text.append(" ")
            elif tag and (tag not in _INLINE or (attributes and _apart(tag, attributes, True) and tag not in _VOID)):
                end_block()
                if tag in _VOID:
                    continue
                if self.tags[node] == "p" or (tag == self.tags[node] and tag in ("li", "td", "th", "tr", "dt", "dd", "option")):
                    leave()
                self.parent.append(node)
                self.tags.append(tag)
                self.apart.append(_apart(tag, attributes, inside[node]))
                inside.append(inside[node] or tag in ("article", "main"))
                opened[tag] += 1
                node = len(self.tags) - 1
        text.append(page[at:])
        end_block()

    def total(self, values: list[float], share: float = 1) -> list[float]:
        """Add the values of all elements to those around them, times ``share`` for each step out."""
        for i in range(len(values) - 1, 0, -1):
            values[self.parent[i]] += share * values[i]
        return values

    def per_element(self, numbers: Iterator[tuple[int, float]]) -> list[float]:
        values = [0] * len(self.tags)
        for element, number in numbers:
            values[element] += number
        return values


def main_text(page: str) -> str:
    """The article of one page, a block per line; empty if the page has no text of its own."""
    tree = _Page(page)
    parent, tags = tree.parent, tree.tags
    length = tree.total(tree.per_element((e, len(words) - links) for e, words, links in tree.blocks))
    headings = tree.total([int(tag == "h1") for tag in tags])
    marked = list(tree.apart)
    for i in range(1, len(tags)):
        marked[i] = marked[i] or marked[parent[i]]
    plain = sum(len(words) - links for e, words, links in tree.blocks if not marked[e])
    gone = [False] * len(tags)
    for i in range(1, len(tags)):
        wrapper = length[i] > plain if headings[i] else 2 * length[i] > length[0] and not headings[0]
        gone[i] = gone[parent[i]] or (tree.apart[i] and not wrapper)
    blocks = [block for block in tree.blocks if not gone[block[0]]]
    if not blocks:
        return ""

    texts = ("p", "pre", "li", *_HEADINGS)
    points = tree.total(tree.per_element(
        (parent[e] if tags[e] in texts else e, 1 + words.count(",") + min(len(words) / 100, 3)) for e, words, _ in blocks if tags[e] not in _HEADINGS
    ), 0.5)
    length = tree.total(tree.per_element((e, len(words)) for e, words, _ in blocks))
    links = tree.total(tree.per_element((e, linked) for e, _, linked in blocks))
    points = [p * (1 - k / max(n, 1)) for p, k, n in zip(points, links, length)]
    best = max(range(len(points)), key=points.__getitem__)
    up = best
    while up and tags[up] not in ("article", "main"):
        up = parent[up]
    best = up or best
    inside = [i == best for i in range(len(tags))]
    for i in range(1, len(tags)):
        beside = best and parent[i] == parent[best] and (
            tags[i] in _HEADINGS or points[i] >= max(2, points[best] / 5) or (tags[i] == "p" and length[i] > 80 and links[i] < length[i] / 4)
        )
        inside[i] = inside[i] or inside[parent[i]] or bool(beside)
    return "\n".join(words for element, words, _ in blocks if inside[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars), one row per input row.

    ``pages`` needs page_id, url and html; other columns are ignored and page_id
    and url pass through, nulls too. A null or empty html, or one without text
    outside boilerplate, gives an empty text. An empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, html in text_blocks(batch.column("html")):
                texts = [main_text(page) for page in html.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, end - first) for c in ("page_id", "url")),
                     pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    rows = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
