"""The main text of web pages, from the standard library's parser events.

A page becomes lines: the text between two block-level tags.  Each line's ratio
of text to tags is smoothed along the page by a Gaussian, and lines cluster by
a threshold on it.  Where an article or main element holds content lines, every
region (the nearest enclosing section or other container) with such a line is
taken whole, and an article or main element is one region with all that is in it.
On other pages the smallest element that holds all content lines is taken whole.
So short lines between long ones stay.  Menus, adverts, comments and the like are
known by their tags, roles and class names and never become lines.  Pages are
independent rows, so a repeated page gives a repeated row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article body div main section table td".split())
DROPPED = frozenset("aside button canvas dialog fieldset footer form head iframe menu nav noscript object script select style svg template textarea title".split())
# Start tags that end an open element whose end tag was left out, unless a list or table was opened in it.
_CELLS, _ROWS = ["td", "th"], ["tr", "tbody", "tfoot"]
ENDED_BY = {"li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "td": _CELLS + _ROWS, "th": _CELLS + _ROWS, "tr": _ROWS, "option": ["option", "optgroup"]}
LISTS = frozenset("dl menu ol select table ul".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|disclaimer|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
SIGMA = 1.0
# A line is content from this share of the page's mean smoothed ratio.
THRESHOLD = 0.5


class PageLines(HTMLParser):
    """Collects (text, tags, region, in an article) of each line of one page, and the lines each element holds."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self.spans: list[tuple[int, int]] = []  # first line and line after the last, of each closed element
        self.text: list[str] = []
        self.tags = 0
        self.open: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]  # tag, region, in an article or main element, first line
        self.n_open: Counter[str] = Counter()
        self.n_regions = 0
        self.skipped: list[str] = []  # a dropped element and the open ones in it

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, *self.open[-1][1:3]))
        self.text, self.tags = [], 0

    def _dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED or tag == "header" and not self.open[-1][2]:
            return True
        if tag in ("html", "body", "article", "main") or not attrs:
            return False
        a = {k: v or "" for k, v in attrs}
        hidden = "hidden" in a or a.get("aria-hidden") == "true" or "display:none" in a.get("style", "").replace(" ", "").lower()
        return hidden or a.get("role", "").lower() in ROLES or bool(NAMES.search(a.get("class", "")) or NAMES.search(a.get("id", "")))

    def _ends_skipped(self, tag: str) -> bool:
        """Whether a start tag ends the dropped element, whose own end tag may be left out."""
        if self.skipped[0] == "p":
            return tag not in INLINE
        return tag in ENDED_BY.get(self.skipped[0], ()) and LISTS.isdisjoint(self.skipped[1:])

    def _close(self, tag: str) -> None:
        """End the innermost open element of this name and all in it."""
        while self.n_open[tag]:
            name, _, _, first = self.open.pop()
            self.n_open[name] -= 1
            self.spans.append((first, len(self.lines)))
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if not self._ends_skipped(tag):
                if tag not in VOID:
                    self.skipped.append(tag)
                return
            self.skipped = []
        if tag not in INLINE:
            self.end_line()
            if self.open[-1][0] == "p" and tag not in VOID:
                self._close("p")
        if tag in VOID:
            self.text.append(" ")
        elif self._dropped(tag, attrs):
            self.skipped = [tag]
        elif tag not in INLINE:
            _, region, whole, _ = self.open[-1]
            if tag in CONTAINERS and not whole:
                self.n_regions += 1
                region = self.n_regions
            self.open.append((tag, region, whole or tag in ("article", "main"), len(self.lines)))
            self.n_open[tag] += 1
        self.tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
                return
            if not self.n_open[tag]:
                return
            self.skipped = []  # the end of an element around the dropped one ends both
        if tag not in INLINE:
            self.end_line()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)

    def finish(self) -> None:
        self.close()
        self.end_line()
        self.spans += [(first, len(self.lines)) for *_, first in self.open]


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian smoothing in which lines beyond the ends carry no weight."""
    reach = max(1, round(3 * sigma))
    kernel = np.exp(-(np.arange(-reach, reach + 1) ** 2) / (2 * sigma**2))
    middle = slice(reach, reach + len(ratios))
    return np.convolve(ratios, kernel)[middle] / np.convolve(np.ones(len(ratios)), kernel)[middle]


def main_text(html: str | None) -> str:
    """The content lines of a page, joined by an empty line; empty if there are none."""
    page = PageLines()
    page.feed(html or "")
    page.finish()
    if not page.lines:
        return ""
    ratio = smoothed(np.array([len(text) / max(1, tags) for text, tags, _, _ in page.lines]))
    content = np.flatnonzero(ratio >= THRESHOLD * ratio.mean()).tolist()
    if any(page.lines[k][3] for k in content):
        regions = {page.lines[k][2] for k in content}
        return "\n\n".join(text for text, _, region, _ in page.lines if region in regions)
    # An element with a single line is a paragraph, whatever its tag, so it doesn't count as the smallest one.
    around = [(end - first, first) for first, end in page.spans if first <= content[0] and content[-1] < end and end - first > 1]
    size, first = min(around, default=(len(page.lines), 0))
    return "\n\n".join(text for text, *_ in page.lines[first : first + size])


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each page; a null or empty html has empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            n = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), n], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
