"""The main text of web pages, by how much text each line has for its tags.

A streaming parser turns a page into lines, one for each block of text. A line's ratio is
its text outside links over its tags. Ratios are smoothed along the page with a Gaussian,
and lines above a threshold drawn from the page's own ratios are taken for content. The
part of the page that holds nearly all content, with whatever else is only content around it, is the
article, short lines included. Parts named like menus, adverts or comments don't count, unless
the page has no other text to speak of: then the name was that of a layout around the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import load

# Elements that hold no part of an article.
SKIPPED = {
    "aside", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "header", "iframe", "math", "menu",
    "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
# Elements that begin a new line of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
TRACKED = {"a", "span", "td", "th"}  # other elements that can hold what is no part of an article
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in an element's class, id or role that mark it as no part of an article.
ASIDE_WORDS = {
    "ad", "ads", "adsense", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
    "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "pager", "pagination", "popup", "promo", "related", "replies", "respond", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
ASIDE_ARTICLES = {"ad", "advert", "comment", "comments", "promo", "related", "sponsored"}
# An article's own header, of which the headings stay.
HEADER_WORDS = {"header", "masthead"}
OWN_WORDS = {"article", "entry", "post", "story"}
HIDING = re.compile(r"display\s*:\s*none")
NOT_LETTERS = re.compile("[^a-z]+")
SPREAD = 1.0  # standard deviation of the smoothing, in lines
MOST = 0.8  # share of the content that the article holds
LEAST = 0.2  # share of the text that is left when the right parts are hidden


class Element:
    """An open or closed element, and the lines that it holds."""

    __slots__ = ("tag", "parent", "skipped", "linked", "in_article", "mark", "first", "end")

    def __init__(self, tag, parent, skipped, mark, first):
        self.tag, self.parent, self.skipped, self.mark, self.first, self.end = tag, parent, skipped, mark, first, None
        self.linked = tag == "a" or parent is not None and parent.linked
        self.in_article = tag == "article" or parent is not None and parent.in_article


class Lines(HTMLParser):
    """Collects (text, ratio, heading) for every line outside skipped parts, and the page's elements.

    What is kept of an element doesn't grow with its depth, so pages with very many unclosed elements take
    no more than others.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple] = []
        self.elements: list[Element] = []
        self.open: list[Element] = []
        self.opened: Counter = Counter()  # number of open elements by tag
        self.fresh()

    def fresh(self):
        self.text, self.tags, self.linked = [], 0, 0

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            ratio = max(0, len(text) - self.linked) / max(1, self.tags)
            self.lines.append((text, ratio, any(element.tag in HEADINGS for element in self.open[-2:])))
        self.fresh()

    def updatepos(self, i, j):
        return j  # line numbers aren't needed

    def pop(self):
        element = self.open.pop()
        element.end = len(self.lines)
        self.opened[element.tag] -= 1

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        last = self.open[-1].tag if self.open else None
        if tag in BLOCKS:
            self.flush()
            if last == "p" or tag in ("li", "tr", "dt", "dd") and last == tag:
                self.pop()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag not in VOID and (tag in BLOCKS or tag in SKIPPED or tag in TRACKED):
            parent = self.open[-1] if self.open else None
            skipped, mark = self.judged(tag, dict(attrs))
            if parent is not None and parent.skipped:  # headings of an article stay, though its header is skipped
                skipped = skipped or not (tag in HEADINGS and parent.skipped == "title")
            elif tag == "header" and parent is not None and parent.in_article:
                skipped = "title"
            self.open.append(Element(tag, parent, skipped, mark, len(self.lines)))
            self.opened[tag] += 1
            self.elements.append(self.open[-1])

    @staticmethod
    def judged(tag, attrs) -> tuple[bool, str | None]:
        """Whether an element is certainly no part of an article, and else whether its name says so.

        The name counts in full ("all"), or for all but the headings ("title").
        """
        if tag in SKIPPED or not attrs:
            return tag in SKIPPED, None
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or HIDING.search(attrs.get("style") or ""):
            return True, None
        if tag in ("html", "body", "main"):
            return False, None
        words = set(NOT_LETTERS.split(" ".join(attrs.get(x) or "" for x in ("class", "id", "role")).lower()))
        marks = words & (ASIDE_ARTICLES if tag == "article" else ASIDE_WORDS)
        if not marks or tag not in BLOCKS:  # a marked part of a line goes at once
            return bool(marks), None
        return False, "title" if marks <= HEADER_WORDS and words & OWN_WORDS else "all"

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS or tag in SKIPPED:
            self.flush()
        if self.opened[tag]:
            while self.open[-1].tag != tag:
                self.pop()
            self.pop()

    def handle_data(self, data):
        if not (self.open and self.open[-1].skipped):
            self.text.append(data)
            if self.open and self.open[-1].linked:
                self.linked += len(data)

    def close(self):
        super().close()
        self.flush()
        while self.open:
            self.pop()

    def visible(self) -> np.ndarray:
        """Which lines no element hides by its name."""
        n = len(self.lines)
        sizes = np.concatenate([[0], np.cumsum([len(text) for text, _, _ in self.lines])])
        plain = np.array([not heading for _, _, heading in self.lines])
        # How many elements of each kind begin, less those that end, at each line.
        begun = {kind: np.zeros(n + 1, int) for kind in ("all", "title", "article")}

        def count(element, kind, by=1):
            begun[kind][element.first] += by
            begun[kind][element.end] -= by

        for element in self.elements:
            if element.mark:
                count(element, element.mark)
            if element.tag in ("article", "main"):
                count(element, "article")
        in_article = np.cumsum(begun["article"])[:n] > 0
        layouts = (e for e in self.elements if e.mark and 3 * (sizes[e.end] - sizes[e.first]) > sizes[n])
        while True:
            seen = (np.cumsum(begun["all"])[:n] == 0) & ~(plain & (np.cumsum(begun["title"])[:n] > 0))
            if (in_article & seen).any() or np.diff(sizes)[seen].sum() >= LEAST * sizes[n]:
                return seen
            layout = next(layouts, None)  # from the outermost
            if layout is None:
                return seen
            count(layout, layout.mark, -1)


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to content, by their smoothed ratios."""
    reach = int(3 * SPREAD)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    smooth = np.convolve(ratios, kernel)[reach : reach + len(ratios)]
    smooth /= np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]
    return smooth >= smooth.mean() - smooth.std()


def main_text(html: str | None) -> str:
    """A page's article as blocks of text, two line feeds between them; empty if it has none.

    Character references are decoded and white space within a block is one space.
    """
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    if not parser.lines:
        return ""
    visible = parser.visible()
    place = np.concatenate([[0], np.cumsum(visible)])  # of each line among the visible ones
    lines = [line for line, seen in zip(parser.lines, visible) if seen]
    if not lines:
        return ""
    ratios = np.array([ratio for _, ratio, _ in lines])
    content = content_lines(ratios)
    held = np.concatenate([[0], np.cumsum([len(line[0]) * chosen for line, chosen in zip(lines, content)])])
    share = lambda element: held[place[element.end]] - held[place[element.first]]
    parts = [x for x in parser.elements if x.tag not in ("p", "span", "a", *HEADINGS) and share(x) >= MOST * held[-1]]
    if not parts:
        return "\n\n".join(line[0] for line in lines)
    articles = [x for x in parts if x.tag in ("article", "main")]
    chosen = articles[-1] if articles else parts[-1]
    first, end = place[chosen.first], place[chosen.end]
    if not articles:
        # Whatever else is only content or headings around it belongs to the article as well. Beside a
        # short heading, smoothing can hide a line of content, which its own ratio shows.
        content |= ratios >= ratios[content].mean() / 2
        fits = np.concatenate([[0], np.cumsum(content | [line[2] for line in lines])])
        around = chosen.parent
        while around is not None:
            low, high = place[around.first], place[around.end]
            if fits[first] - fits[low] < first - low or fits[high] - fits[end] < high - end:
                break
            first, end, around = low, high, around.parent
        # What stands before the first or after the last content is no part of it.
        marked = first + np.flatnonzero(content[first:end])
        start = marked[0]
        while start > first and lines[start - 1][2]:
            start -= 1
        first, end = start, marked[-1] + 1
    return "\n\n".join(line[0] for line in lines[first:end])


def extracted(batches):
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Null and empty pages have an empty text. Repeated rows stay, and other columns are not read.
    """
    return pages.select("page_id", "url", "html").mapInArrow(extracted, "page_id bigint, url string, text string, n_chars bigint")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(load(spark, data_dir, "pages"))
