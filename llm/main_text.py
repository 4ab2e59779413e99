"""Main text of web pages by text-to-tag ratio.

A streaming parser turns a page into blocks of text with the number of tags
inside each. The ratios of text to tags are smoothed along the page with a
Gaussian, and blocks above a threshold show where the content lies; the
smallest element around it, or the page's articles, gives the text.

An element whose class, id or role names a menu, an advert or the like is left
out, unless the content shows that it lies around the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from llm.hashed_text import string_runs

#: Elements that never hold main text.
BOILERPLATE_TAGS = frozenset(
    "nav footer aside form script style noscript template iframe object svg math canvas audio video button select textarea dialog menu title".split()
)
#: Words in a class, id or role that mark an element as probably no part of the text.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|"
    r"newsletter|subscribe|signup|login|search|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|footer|masthead|topbar|toolbar|pagination|"
    r"pager|related|recommended|share|sharing|social|comments?|replies|respond|disqus|complementary|contentinfo|alert|skip)(?:$|[\s_-])",
    re.I,
)
_PAGE_HEADER = re.compile(r"(?:^|[\s_-])(?:header|banner)(?:$|[\s_-])", re.I)
#: Class names that tell what an element has, not what it is.
_TRAITS = re.compile(r"(?:^|(?<=\s))(?:has|with|without|no)[_-]\S+", re.I)
#: Share of the content from which a marked element may lie around the text.
_MOST = 0.5
_ARTICLES = ("article", "main")
_CONTAINERS = frozenset("html body div section article main header table tbody tr td ul ol dl blockquote center figure details".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr br th thead tfoot caption figcaption address fieldset summary head".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Blocks(HTMLParser):
    """Collects (text, tags inside, elements around) of each block outside boilerplate tags, and which elements are marked by name."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, int]] = []
        self.articles: set[int] = set()
        self.marked: set[int] = set()
        self.around_titles: set[int] = set()
        self.around_article: set[int] = set()
        self.text: list[str] = []
        self.tags = self.elements = 0
        self.skipped = ""
        self.depth = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.tags, tuple(i for _, i in self.open)))
        self.text, self.tags = [], 0

    def _is_boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in BOILERPLATE_TAGS or (tag == "header" and not self._in_article()):
            return True
        hidden = any(name == "hidden" or (name == "style" and value and re.search(r"display\s*:\s*none", value)) for name, value in attrs)
        return hidden and tag not in ("html", "body")

    def _is_marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        names = [_TRAITS.sub("", value) for name, value in attrs if name in ("class", "id", "role") and value]
        return any(BOILERPLATE_NAMES.search(n) or (_PAGE_HEADER.search(n) and not self._in_article()) for n in names)

    def _in_article(self) -> bool:
        return any(t in _ARTICLES for t, _ in self.open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            # A paragraph ends where the next block starts, whether closed or not.
            if self.skipped != "p" or tag not in _BLOCKS or tag == "br":
                self.depth += tag == self.skipped
                return
            self.skipped = ""
        if tag in _BLOCKS:
            self.end_block()
            if self.open and (self.open[-1][0] == "p" and tag != "br" or self.open[-1][0] == tag == "li"):
                self.open.pop()
        self.tags += 1
        if tag in _VOID:
            return
        if self._is_boilerplate(tag, attrs):
            self.end_block()
            self.skipped, self.depth = tag, 1
            return
        marked = self._is_marked(tag, attrs)
        if marked:
            self.end_block()
        # Inside a marked element, others of its tag count too, so that each end finds its start.
        if marked or tag in _CONTAINERS or any(t == tag for t, _ in self.open):
            self.elements += 1
            self.open.append((tag, self.elements))
            if marked:
                self.marked.add(self.elements)
            if tag in _ARTICLES:
                self.articles.add(self.elements)
                self.around_article = self.around_article or {i for _, i in self.open}
        if tag == "h1":
            self.around_titles.update(i for _, i in self.open)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag == self.skipped:
                self.depth -= 1
                if not self.depth:
                    self.skipped = ""
                return
            if self.skipped in ("script", "style") or tag not in _ARTICLES + ("body", "html"):
                return
            # The element around an unclosed one has ended.
            self.skipped = ""
        at = next((i for i in reversed(range(len(self.open))) if self.open[i][0] == tag), None)
        if tag in _BLOCKS or at is not None:
            self.end_block()
        if at is not None:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)


def _content(blocks: list[tuple[str, int, tuple[int, ...]]]) -> tuple[list[tuple[str, int, tuple[int, ...]]], Counter[int]]:
    """Blocks whose smoothed ratio of text to tags passes the threshold, and their characters inside each element."""
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _ in blocks])
    smooth = np.convolve(ratio, _SMOOTHING, "full")[2:-2] / np.convolve(np.ones(len(ratio)), _SMOOTHING, "full")[2:-2]
    chosen = [block for block, high in zip(blocks, smooth >= min(smooth.std(), smooth.max())) if high]
    inside: Counter[int] = Counter()
    for text, _, around in chosen:
        inside.update(dict.fromkeys(around, len(text)))
    return chosen, inside


def _outside_marked(parser: _Blocks) -> list[tuple[str, int, tuple[int, ...]]]:
    """The blocks without those of marked elements, but for marked elements that lie around the text.

    Such an element holds most of the content and a title; on pages without
    titles the first article, and without articles the start of the content.
    """
    around_text = parser.marked & (parser.around_titles or parser.around_article or parser.marked)
    blocks = [block for block in parser.blocks if (parser.marked - around_text).isdisjoint(block[2])]
    if around_text and blocks:
        chosen, inside = _content(blocks)
        total = sum(len(text) for text, _, _ in chosen)
        around_text = {i for i in around_text if inside[i] >= _MOST * total}
        if not parser.around_titles and not parser.around_article:
            around_text &= set(chosen[0][2])
    return [block for block in blocks if (parser.marked - around_text).isdisjoint(block[2])]


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in page order, joined by one space.

    White space within a block counts as one space. A null or empty page, or
    one without text, gives an empty text.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = _outside_marked(parser)
    if not blocks:
        return ""
    chosen, inside = _content(blocks)
    total = sum(len(text) for text, _, _ in chosen)
    if 2 * sum(len(text) for text, _, around in chosen if not parser.articles.isdisjoint(around)) >= total:
        kept = parser.articles
    else:
        # Later elements lie deeper, so the last one with all of the content is the smallest.
        kept = {max((i for i, n in inside.items() if n == total), default=0)}
    return " ".join(text for text, _, around in blocks if not kept.isdisjoint(around) or kept == {0})


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to pages with ``html``, which is dropped."""
    kept = [f for f in pages.schema.fields if f.name not in ("html", "text", "n_chars")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for run in string_runs(batch["html"]) for h in run]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(texts, pa.string()), sizes], names=schema.names)

    return pages.select(*(f.name for f in kept), "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
