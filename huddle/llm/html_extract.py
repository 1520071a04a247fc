"""The main text of web pages, from where text is dense and markup is thin.

The standard library's streaming parser turns a page into blocks of text. A block's density is its
length over the number of tags since the block before. Densities are smoothed with a Gaussian, so
that a short paragraph between long ones counts as one of them, and blocks above the threshold mark
the content. The article with most of the marked text is the content region. Without one it is the
smallest element that holds nearly all of that text. The region's blocks are the text. Scripts,
navigation and reader comments never count, nor do forms and parts that are named as adverts,
notices and the like, unless the article or nearly all of the page's text lies in them.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never part of the main text.
SKIPPED = frozenset(
    "script style noscript template head title nav header footer aside button select textarea iframe object svg canvas dialog menu".split()
)
#: Elements that don't break a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that name what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice popup modal newsletter"
    " subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination footer masthead share sharing social related recommended"
    " complementary contentinfo alert search".split()
)
COMMENTS = frozenset("comment comments disqus replies".split())
#: Words that may stand beside those in a name. With any other word, as in has-sidebar or social-impact, it names something else.
BESIDE = frozenset(
    "site page main article post posts articles reader user top bottom left right inline list area section box block bar link links widget widgets"
    " container wrapper wrap button buttons signup form thread slot unit side header primary secondary global".split()
)
_MAIN = frozenset(["article", "main"])


def _names_one_of(words: frozenset[str], names: str) -> bool:
    """Whether one of the space-separated names consists of such words and words that may stand beside them."""
    for name in names.lower().split():
        parts = [x for x in re.split("[_-]+", name) if x and not x[0].isdigit()]
        if not words.isdisjoint(parts) and all(x in SURROUNDINGS or x in COMMENTS or x in BESIDE for x in parts):
            return True
    return False


class BlockReader(HTMLParser):
    """Collects blocks: text, tags since the last block, and the numbers of the elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # name, number, whether its content is skipped
        self.n_open: Counter[str] = Counter()
        self.parent: list[int] = [-1]
        self.names: list[str] = [""]
        self.around: list[bool] = [False]  # whether it is a form or named as something around an article
        self.blocks: list[tuple[str, int, int]] = []  # text, tags, element number
        self.text: list[str] = []
        self.tags = 0

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((text, self.tags, self.open[-1][1] if self.open else 0))
            self.tags = 0

    def _close(self, depth: int) -> None:
        self._flush()
        self.n_open.subtract(name for name, _, _ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self._flush()
        if tag in VOID:
            return
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and self.open and self.open[-1][0] == tag:
            self._close(len(self.open) - 1)
        number = len(self.names)
        self.parent.append(self.open[-1][1] if self.open else 0)
        self.names.append(tag)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v) if tag not in ("html", "body", "main") else ""
        self.around.append(tag == "form" or tag != "article" and _names_one_of(SURROUNDINGS, names))
        skipped = bool(self.open and self.open[-1][2]) or tag in SKIPPED or _names_one_of(COMMENTS, names)
        skipped = skipped or tag not in ("html", "body", *_MAIN) and any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        self.open.append((tag, number, skipped))
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in INLINE:
            return
        if not self.n_open[tag]:
            return self._flush()
        depth = len(self.open) - 1
        while self.open[depth][0] != tag:
            depth -= 1
        self._close(depth)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self._flush()


def _smoothed(density: np.ndarray, spread: float) -> np.ndarray:
    reach = int(3 * spread)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    padded = np.pad(density, reach, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def _sizes(parent: list[int], blocks: list[tuple[str, int, int]]) -> list[int]:
    """How much text of the blocks each element holds. Elements have higher numbers than those around them."""
    sizes = [0] * len(parent)
    for text, _, element in blocks:
        sizes[element] += len(text)
    for element in range(len(parent) - 1, 0, -1):
        sizes[parent[element]] += sizes[element]
    return sizes


def _article(names: list[str], sizes: list[int]) -> int:
    """The innermost article with over half of the text, or 0."""
    return max((e for e, name in enumerate(names) if name in _MAIN and 2 * sizes[e] > sizes[0]), default=0)


def _without_surroundings(reader: BlockReader) -> list[tuple[str, int, int]]:
    """The page's blocks but for those in forms and in parts named as something around an article."""
    parent, sizes = reader.parent, _sizes(reader.parent, reader.blocks)
    skipped = [around and 10 * size <= 9 * sizes[0] for around, size in zip(reader.around, sizes, strict=True)]
    element = _article(reader.names, sizes)
    while element > 0:
        skipped[element] = False
        element = parent[element]
    for element in range(1, len(parent)):
        skipped[element] = skipped[element] or skipped[parent[element]]
    kept, passed = [], 0
    for text, tags, element in reader.blocks:
        passed += tags
        if not skipped[element]:
            kept.append((text, passed, element))
            passed = 0
    return kept


def main_text(html: str | None, spread: float = 1.0) -> str:
    """The blocks of the page's content region, one a line. Null and empty pages, and pages without text, give an empty text."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks = _without_surroundings(reader)
    if not blocks:
        return ""
    density = np.array([len(text) / max(tags, 1) for text, tags, _ in blocks])
    smooth = _smoothed(density, spread)
    marked = smooth >= min(smooth.std(), smooth.max())
    sizes = _sizes(reader.parent, [block for block, is_content in zip(blocks, marked, strict=True) if is_content])
    region = _article(reader.names, sizes)
    if not region:
        region = max(element for element, size in enumerate(sizes) if 10 * size >= 9 * sizes[0])
        if region and reader.names[region] not in ("div", "section", "body", "td", "html"):
            region = reader.parent[region]
    inside = [False] * len(sizes)
    for element, around in enumerate(reader.parent):
        inside[element] = element == region or element > region and inside[around]
    return "\n".join(text for text, _, element in blocks if inside[element])


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by the main text as ``text_col``.

    Other columns are kept, but for one named ``text_col``. Null and empty pages give an empty text,
    repeated rows repeated results and an empty table an empty one.
    """
    others = [c for c in pages.columns if c not in (html_col, text_col)]
    places = [f"other_{i}" for i in range(len(others))]

    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = pa.array([main_text(h) for h in part.column(0).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([texts, *part.columns[1:]], names=["page", *places])

    source = pages.select(F.col(html_col).cast("string"), *others).toDF("page", *places)
    return source.mapInArrow(run, source.schema).toDF(text_col, *others).select(*others, text_col)
