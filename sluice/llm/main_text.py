"""Main text of web pages by text-to-tag ratio.

The standard library's parser reports a page as a stream of tags and text.  Each
block of the page is a line with a ratio of text to tags; Gaussian smoothing
spreads it over neighbours, and a threshold between the two clusters of ratios
tells content from clutter.  Regions of the page with a line above it are kept
whole, with all that stands between them but lines of mere links, so that short
headings, paragraphs and lists stay with their article.  Where the markup names
one article, that region is the content, however short it is.  Parts
that their markup names as something else than content don't count.  A class, id,
role or form tag may also lie around a whole page, so an article inside such a
part counts unless another one lies in fewer of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section
summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose end tags matter for nesting.
NESTED = frozenset("""article aside audio body button canvas datalist details dialog div dl fieldset figure footer form head header
iframe main map menu nav noscript object ol script search section select style svg table td template textarea title ul video""".split())
#: Elements that belong to the region around them.
PARTS = frozenset("dl figure ol table ul".split())
#: Elements that never hold main text.
CLUTTER = frozenset("""aside audio button canvas datalist dialog footer head iframe map menu nav noscript object script search
select style svg template textarea title video""".split())
#: Classes and ids of such parts, and roles that name them.
CLUTTER_NAMES = frozenset("""ad ad-container ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
comment-form comment-list comment-respond comments comments-area consent cookie cookie-banner cookie-bar cookie-consent cookie-notice
cookies disqus disqus_thread footer-widgets main-menu main-nav main-navigation menu modal nav-links nav-menu navbar navigation
newsletter newsletter-signup notice notices popup post-navigation promo promotion related related-articles related-posts replies
respond share share-buttons sharing sidebar site-navigation social social-links social-share sponsor sponsored subscribe toolbar
widget widget-area""".split())
CLUTTER_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
#: Elements that mark an article as such.
ARTICLES = frozenset(("article", "main"))
#: Smoothing weights over neighbouring lines.
GAUSSIAN = np.exp(-np.arange(-2, 3) ** 2 / 2.0)


class Element(NamedTuple):
    """An open element: whether it is clutter by its kind or by its names, its region, and how many parts named so it lies in."""

    tag: str = ""
    never: bool = False
    named: bool = False
    region: int = 0
    depth: int = 0
    article: str = ""


class Line(NamedTuple):
    """A block of text; ``linked`` if all of it lies in links."""

    region: int
    text: str
    tags: int
    depth: int
    article: str
    linked: bool


class PageLines(HTMLParser):
    """Collects the blocks of a page as lines; a region is an article or the nearest container."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[Element] = []
        self.open_tags: Counter[str] = Counter()
        self.text: list[str] = []
        self.in_link, self.linked = False, True
        self.tags = self.regions = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            inside = self.open[-1] if self.open else Element()
            self.lines.append(Line(inside.region, text, self.tags, inside.depth if inside.article else 0, inside.article,
                                   self.linked))
            self.tags = 0
        self.text = []
        self.in_link, self.linked = False, True

    def in_clutter(self) -> bool:
        return bool(self.open) and (self.open[-1].never or self.open[-1].named)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "img"):
            self.text.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag in NESTED:
            _, never, named, region, depth, article = self.open[-1] if self.open else Element()
            if not article and tag not in PARTS:
                self.regions += 1
                region = self.regions
            values = dict(attrs)
            never = never or tag in CLUTTER or tag == "header" and not article or "hidden" in values
            if tag in ARTICLES:
                named, article = values.get("role") in CLUTTER_ROLES, tag
            elif self.is_named_clutter(tag, values):
                named, depth = True, depth + 1
            self.open.append(Element(tag, never, named, region, depth, article))
            self.open_tags[tag] += 1
        # elements count once, by their start, and not in clutter: they would weigh on the text after them
        self.tags += not self.in_clutter()

    @staticmethod
    def is_named_clutter(tag: str, attrs: dict[str, str | None]) -> bool:
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()
        return tag == "form" or attrs.get("role") in CLUTTER_ROLES or tag != "body" and not CLUTTER_NAMES.isdisjoint(names)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "a":
            self.in_link = False
        while tag in NESTED and self.open_tags[tag]:
            closed = self.open.pop().tag
            self.open_tags[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.in_clutter():
            self.text.append(data)
            self.linked = self.linked and (self.in_link or not data.strip())


def threshold(ratios: np.ndarray) -> float:
    """The middle between the means of the two clusters of ratios."""
    low, high = ratios.min(), ratios.max()
    for _ in range(20):
        near_high = ratios > (low + high) / 2
        if near_high.all() or not near_high.any():
            break
        low, high = ratios[~near_high].mean(), ratios[near_high].mean()
    return (low + high) / 2


def main_text(html: str | None) -> str:
    """Blocks of main text joined by an empty line; empty if the page has none."""
    page = PageLines()
    # no tag ends behind the last '>', and looking for one from each '<' takes the parser very long
    tags, end, rest = (html or "").rpartition(">")
    page.feed(tags + end)
    page.close()
    page.handle_data(unescape(rest))
    page.end_line()
    if not page.lines:
        return ""
    # an article among comments or teasers lies in more parts named as clutter than the page's own
    depth = min([line.depth for line in page.lines if line.article == "article"] or [line.depth for line in page.lines if line.article] or [0])
    lines = [line for line in page.lines if line.depth <= depth]
    ratios = np.array([len(line.text) / max(1, line.tags) for line in lines])
    weights = np.convolve(np.ones(len(ratios)), GAUSSIAN, "full")[2:-2]
    smooth = np.convolve(ratios, GAUSSIAN, "full")[2:-2] / weights
    # short neighbours don't lower the ratio of a long line; by logarithms, one half as dense as the densest is still near it
    smooth = np.log(np.maximum(ratios, smooth))
    bar = threshold(smooth)
    content = {line.region for line, ratio in zip(lines, smooth) if ratio >= bar}
    marked = {line.region for line in lines if line.article}
    if len(marked) == 1 and not depth:
        content = marked
    keep = np.array([line.region in content for line in lines])
    ends: dict[int, tuple[int, int]] = {}
    for i, (line, ratio) in enumerate(zip(lines, smooth)):
        if line.region in content and ratio >= bar:
            ends[line.region] = ends.get(line.region, (i, i))[0], i
    for first, last in ends.values():
        keep[first:last + 1] = True
    if not marked:
        kept = np.flatnonzero(keep)
        between = slice(kept[0], kept[-1] + 1)
        keep[between] |= np.array([not line.linked for line in lines[between]])
    return "\n\n".join(line.text for line, kept in zip(lines, keep) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text, in place of ``html``.

    NULL and empty pages have an empty text.  Other columns stay; a ``text``
    column of the input is replaced.
    """
    pages = pages.drop("text")
    schema = StructType([*(f for f in pages.schema.fields if f.name != "html"), StructField("text", StringType())])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in schema.names[:-1]), texts], schema.names)

    return pages.mapInArrow(extract, schema)


def with_length(texts: DataFrame) -> DataFrame:
    """Adds ``n_chars``, the code points of ``text``."""
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
