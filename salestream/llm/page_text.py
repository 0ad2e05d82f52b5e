"""Main text of web pages by tag-path ratios.

Text blocks of a page are grouped by the path of tags from the root to them. Article
paragraphs share a path that gathers much text and much punctuation in few nodes; menus
share one with many nodes and little of either. The ratios are smoothed along the page,
multiplied, and held against a threshold, which gives the content paths; what stands in the
same container (headings, quotes, lists) belongs to the article too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salestream.llm.flat_text import map_texts

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose text is never shown as prose.
SILENT = {"script", "style", "template", "noscript", "textarea", "svg", "title", "iframe", "math", "object"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var"}
# A start tag of these ends an open element of the same kind.
SELF_CLOSING = {"li", "dt", "dd", "tr", "td", "th", "option"}
AROUND = {"nav", "footer", "aside", "button", "select", "menu", "dialog"}
# Words in class, id or role that mark what stands around an article.
AROUND_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "consent", "cookie", "cookies", "disqus", "footer", "login", "masthead", "menu", "modal", "nav",
                "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
                "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that may stand beside those in a name; any other word gives the name another sense (has-sidebar, related-work).
BESIDE_WORDS = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form", "icons",
                "inner", "item", "items", "link", "links", "list", "main", "page", "post", "posts", "section", "site", "slot",
                "text", "title", "top", "unit", "wrap", "wrapper"}
MARKS = re.compile(r"[.,;:!?…。、，！？]")
THRESHOLD = 0.2
# What each element with such a name takes from the ratio of the text in it.
LOWERED = 0.01


def named_around(names: str) -> bool:
    """Whether one of the names says that its element stands around an article."""
    parts = [{x for x in re.split(r"[^a-z0-9]+", name) if x and not x.isdigit()} for name in names.split()]
    return any(own & AROUND_WORDS and own <= AROUND_WORDS | BESIDE_WORDS for own in parts)


@dataclass
class Elements:
    """The different paths of a page as a tree; a parent stands before its children."""
    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: [""])
    around: list[bool] = field(default_factory=lambda: [False])  # by the names of the element
    ids: dict[tuple[int, str], int] = field(default_factory=dict)

    def child(self, parent: int, tag: str, names: str) -> int:
        found = self.ids.setdefault((parent, f"{tag}.{names}"), len(self.tags))
        if found == len(self.tags):
            self.parents.append(parent)
            self.tags.append(tag)
            self.around.append(tag not in ("html", "body", "main", "article") and named_around(names))
        return found


def blocks(page: str) -> tuple[Elements, list[tuple[int, str]]]:
    """The page's elements, and (element, text) of each text block outside menus and the like.

    Every part of the page is read once, whatever is left open in it.
    """
    elements, found = Elements(), []
    path: list[tuple[str, int, bool]] = []  # tag, element, whether the tag stands around an article
    opened: Counter = Counter()
    text: list[str] = []
    at = 0

    def flush() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line and not opened["around"]:
            found.append((path[-1][1] if path else 0, line))

    def close() -> None:
        tag, _, around = path.pop()
        opened.subtract([f"<{tag}"] + ["around"] * around)

    while mark := MARKUP.search(page, at):
        text.append(page[at:mark.start()])
        at = mark.end()
        closing, tag, rest = mark[1], (mark[2] or "").lower(), mark[3] or ""
        if not tag or tag in INLINE:
            continue
        if tag in SILENT and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in VOID:
            text.append(" ")
        elif closing:
            flush()
            if opened[f"<{tag}"]:
                while path[-1][0] != tag:
                    close()
                close()
        else:
            flush()
            if path and (path[-1][0] == "p" or tag in SELF_CLOSING and path[-1][0] == tag):
                close()
            names = " ".join("".join(x) for x in NAMES.findall(rest)).lower()
            around = tag in AROUND or tag == "header" and not (opened["<article"] or opened["<main"])
            path.append((tag, elements.child(path[-1][1] if path else 0, tag, names), around))
            opened.update([f"<{tag}"] + ["around"] * around)
    text.append(page[at:])
    flush()
    return elements, found


def outside_forms(elements: Elements, found: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The blocks that are in no form, or in one around the page: it has over half of the text, and paragraphs."""
    if "form" not in elements.tags:
        return found
    letters, prose = np.zeros(len(elements.tags), np.int64), np.array([tag in ("p", "article", "main") for tag in elements.tags])
    for element, line in found:
        letters[element] += len(line)
    for element in range(len(letters) - 1, 0, -1):
        letters[elements.parents[element]] += letters[element]
        prose[elements.parents[element]] |= prose[element]
    inside = [False]
    for element in range(1, len(letters)):
        small = elements.tags[element] == "form" and not (prose[element] and 2 * letters[element] > letters[0])
        inside.append(small or inside[elements.parents[element]])
    return [x for x in found if not inside[x[0]]]


def main_text(page: str) -> str:
    """The article's blocks joined by line ends; empty if the page has none."""
    elements, found = blocks(page)
    found = outside_forms(elements, found)
    if not found:
        return ""
    nodes, letters, marks = Counter(), Counter(), Counter()
    for element, line in found:
        nodes[element] += 1
        letters[element] += len(line)
        marks[element] += len(MARKS.findall(line))
    named = [0]
    for element in range(1, len(elements.tags)):
        named.append(named[elements.parents[element]] + elements.around[element])
    ratios = np.array([[letters[x] / nodes[x], 1 + marks[x] / nodes[x]] for x, _ in found])
    near = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (near[:-2] + 2 * ratios + near[2:]) / 4
    fused = smooth.prod(axis=1) * np.array([letters[x] * LOWERED ** named[x] for x, _ in found])
    least = THRESHOLD * fused.max()
    homes = {max(elements.parents[x], 0) for (x, _), value in zip(found, fused) if value >= least}
    kept = [0 in homes]
    for element in range(1, len(elements.tags)):
        kept.append(element in homes or kept[elements.parents[element]] and not elements.around[element])
    return "\n".join(line for element, line in found if kept[element])


def extract_pages(pages: DataFrame, keep: list[str], column: str = "html") -> DataFrame:
    """Columns ``keep`` of every page, its main text and n_chars; null or empty pages give empty texts."""
    def work(texts: list[bytes]) -> list[pa.Array]:
        found = [main_text(x.decode("utf-8", "replace")) for x in texts]
        return [pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())]
    return map_texts(pages, column, keep, "text string, n_chars bigint", work)
