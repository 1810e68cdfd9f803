"""The main text of web pages, by the share of text to tags along the page."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements that never hold a page's main text.
_DROPPED = frozenset("""head title script style noscript template nav header footer aside form button select
    textarea option dialog menu svg iframe object canvas audio video""".split())
#: Words in class, id, role or aria-label that mark the same.
_DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|sidebar|menu|"
    r"nav\w*|breadcrumbs?|header|masthead|footer|comments?|replies|disqus|related|share|social|newsletter|"
    r"subscribe|login|search|complementary|contentinfo)(?:$|[\s_-])", re.I)
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split())
_REGIONS = frozenset("article main section div td body".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What each element ends without an end tag, and the elements beyond which it does not reach.
_ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
         "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",))}
_SPACES = re.compile(r"[\x20\x09-\x0D]+")
#: Width of the Gaussian, in lines.
SIGMA = 1.0


class _Lines(HTMLParser):
    """Collects (region, text, tags) for each line, which is what a block element shows."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # element, dropped, region
        self.lines: list[tuple[int, str, int]] = []
        self.regions, self.parts, self.tags = 0, [], 0

    def end_line(self) -> None:
        text = _SPACES.sub(" ", "".join(self.parts)).strip(" ")
        if text:
            self.lines.append((self.open[-1][2] if self.open else 0, text, self.tags))
            self.tags = 0
        self.parts = []

    def end_open(self, names: Collection[str], within: Collection[str]) -> None:
        """End the innermost open element of these names, if none of ``within`` is inside it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in names:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_line()
            self.end_open(("p",), _BLOCKS)
            if tag in _ENDS:
                self.end_open(*_ENDS[tag])
        _, dropped, region = self.open[-1] if self.open else ("", False, 0)
        self.tags += not dropped
        if tag in _VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        dropped = dropped or tag in _DROPPED or tag not in ("html", "body", "article", "main") and any(
            k in ("class", "id", "role", "aria-label") and v and _DROPPED_NAMES.search(v) for k, v in attrs)
        if tag in _REGIONS and not any(t in ("article", "main") for t, _, _ in self.open):
            self.regions += 1
            region = self.regions
        self.open.append((tag, dropped, region))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def content_lines(lines: list[tuple[int, str, int]]) -> list[str]:
    """The lines of all regions in which the smoothed text-to-tag ratio passes the page's
    threshold, its standard deviation. A region is an article or another container."""
    ratio = np.array([len(text) / max(1, tags) for _, text, tags in lines])
    reach = np.arange(-3, 4)
    weight = np.exp(-(reach / SIGMA) ** 2 / 2)
    padded = np.pad(ratio, 3, mode="edge")
    smooth = np.convolve(padded, weight / weight.sum(), "valid")
    chosen = {lines[i][0] for i in np.flatnonzero(smooth >= min(smooth.std(), smooth.max()))}
    return [text for region, text, _ in lines if region in chosen]


def main_text(html: str) -> str:
    """The page's main text, one line for each block; empty if there is none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return "\n".join(content_lines(parser.lines)) if parser.lines else ""


def extract_text(pages: DataFrame, carry: list[str], html: str = "html") -> DataFrame:
    """The ``carry`` columns of every page and its main ``text``.

    The parser reads each page once, as a stream of tags and text. Null and empty pages
    have an empty text; a tag cut off by the end of the page counts as text. Every row
    stands by itself; ``carry`` must not name ``text``.
    """
    schema = T.StructType([*[pages.schema[c] for c in carry], T.StructField("text", T.StringType())])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column(len(carry))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], pa.array(texts, pa.string())],
                                             names=schema.names)

    return pages.select(*carry, F.col(html).alias("_html")).mapInArrow(extracted, schema)
