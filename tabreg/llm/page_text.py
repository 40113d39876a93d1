"""Main text of web pages by comparing each page with its nearest neighbour.

Pages of a site share a template: lines that a page has in common with the
page of the nearest URL path on its host are the template's, not its own.  The
lines of both pages are aligned by a longest common subsequence and the shared
ones are deleted.  Passages that an article quotes or reprints are also
shared, and menus or adverts can be unique to a page, so markup has the last
word where it speaks: lines inside an ``article`` or ``main`` element stay,
lines inside navigation, footers, adverts and the like go.  Names that only
remind of such parts, like ``related-work``, prove nothing: what they hold goes
if the neighbour has it too.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tabreg.llm.rows import SLICE_ROWS, map_rows, written

#: Larger tables of common lengths are halved until they fit.
TABLE_BITS = 1 << 28

#: Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|textarea|title|iframe|svg"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>", re.S | re.I
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MAIN = frozenset(("article", "main"))
#: Elements that are never template, whatever their attributes say.
_NEVER = _MAIN | {"html", "body", "h1", "h2", "h3", "h4", "h5", "h6"}
_TEMPLATE = frozenset("nav header footer aside menu dialog button select head".split())
#: Words in class, id or role attributes that mark parts around an article.
_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|nav\w*|"
    r"newsletter|notice|popup|promo|related|replies|share|sidebar|social|sponsor\w*|subscribe)"
)
#: A name like ``site-footer`` only hints at such a part: ``share-price`` is
#: text, and ``no-sidebar`` says something about the elements inside.  A word of
#: its own names the part.
_HINTS = re.compile(rf"(?:class|id|role)\s*=\s*[\"']?(?:[^\"'>]*[\s_-])?{_WORDS}(?=[\s\"'_>-]|$)", re.I)
_NAMES = re.compile(rf"(?:class|id|role)\s*=\s*(?:\"(?:[^\">]*\s)?|'(?:[^'>]*\s)?)?{_WORDS}(?=[\s\"'>]|$)", re.I)
PLAIN, HINTED, FORM, NAMED = 0, 1, 2, 3
#: Lines in ``DOUBT`` lie in an article, inside an element that hints at template.
OWN, ARTICLE, TEMPLATE, DOUBT = 0, 1, 2, 3


class Line(NamedTuple):
    """One block of page text, and what its markup says about it."""

    text: str
    part: int


class Element:
    """An element of a page, and what is known of it once the page is read."""

    __slots__ = ("name", "parent", "sign", "articles", "mains", "chars", "aside", "part")

    def __init__(self, name: str, parent: Element | None, sign: int):
        self.name, self.parent, self.sign = name, parent, sign
        self.articles = self.mains = self.chars = 0  # inside this element
        self.aside, self.part = False, OWN


def sign_of(name: str, attributes: str) -> int:
    """Whether an element's tag or attributes look like a template part's."""
    if name in _NEVER:
        return PLAIN
    if name in _TEMPLATE:
        return NAMED
    if attributes and _HINTS.search(attributes):
        return NAMED if _NAMES.search(attributes) else HINTED
    return FORM if name == "form" else PLAIN


def judge(elements: list[Element]) -> None:
    """Set the part that each element belongs to; ``elements`` are in the order
    in which they open, and the first one is the page.

    An element that only hints at being template, or that holds a ``main``,
    merely wraps the articles in it.  Articles in an element that names itself
    template are teasers or comments, unless the page has no others.  A form or
    a hint around most of the page's text is no sign of template either.
    """
    page = elements[0]
    for e in reversed(elements[1:]):
        e.parent.articles += e.articles + (e.name == "article")
        e.parent.mains += e.mains + (e.name == "main")
    others = False
    for e in elements[1:]:
        e.aside = e.parent.aside or (e.sign == NAMED and not e.mains)
        others = others or (e.name in _MAIN and not e.aside)
    for e in reversed(elements[1:]):
        if not e.aside:
            e.parent.chars += e.chars

    for e in elements[1:]:
        if e.articles or e.mains:
            template = e.sign == NAMED and not e.mains and others
        elif e.sign == FORM:
            template = 2 * e.chars <= page.chars
        else:
            # an article's header holds its title
            template = e.sign == NAMED and not (e.name == "header" and e.parent.part in (ARTICLE, DOUBT))
        if e.parent.part == TEMPLATE or template:
            e.part = TEMPLATE
        elif e.sign == HINTED and e.parent.part == ARTICLE and 2 * e.chars <= page.chars:
            e.part = DOUBT
        else:
            e.part = ARTICLE if e.name in _MAIN else e.parent.part


def page_lines(html: str | None) -> list[Line]:
    """The text blocks of a page in order, character references decoded and
    white space collapsed.  Unclosed and stray tags are tolerated."""
    html = html or ""
    page = Element("", None, PLAIN)
    elements, open_tags = [page], [page]
    lines: list[tuple[str, Element]] = []
    held: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join("".join(held).split())
        if text:
            lines.append((text, open_tags[-1]))
            open_tags[-1].chars += len(text)
        held.clear()

    def close(name: str) -> None:
        for k in range(len(open_tags) - 1, 0, -1):
            if open_tags[k].name == name:
                del open_tags[k:]
                return
            if name == "p" and open_tags[k].name in _BLOCKS:
                return

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            held.append(unescape(html[at : token.start()]))
        at = token.end()
        if not token[3]:
            continue
        name = token[3].lower()
        if name in _BLOCKS:
            flush()
            if not token[2]:
                close("p")
        elif name == "br":
            held.append(" ")
        if token[2]:
            close(name)
        elif name not in _VOID and not token[4].endswith("/"):
            if name == "body":
                close("head")
            elements.append(Element(name, open_tags[-1], sign_of(name, token[4])))
            open_tags.append(elements[-1])
    held.append(unescape(html[at:]))
    flush()
    judge(elements)
    return [Line(text, element.part) for text, element in lines]


def _common_lengths(lines: list[int], others: list[int]) -> list[int]:
    """Length of a longest common subsequence of ``lines`` with each beginning
    of ``others``, from the empty one to the whole."""
    row = _rows(lines, others)[-1]
    return [0, *accumulate(bit == "0" for bit in reversed(f"{row:0{len(others)}b}"))]


def _rows(lines: list[int], others: list[int], keep: bool = False) -> list[int]:
    """The table of common lengths, one number per beginning of ``lines``: bit
    j is 0 where the length grows with the j-th of ``others``.  Only the last
    row unless ``keep``."""
    places: dict[int, int] = {}
    for j, line in enumerate(others):
        places[line] = places.get(line, 0) | 1 << j
    full = row = (1 << len(others)) - 1
    rows = [row]
    for line in lines:
        match = row & places.get(line, 0)
        row = ((row + match) | (row - match)) & full
        if keep:
            rows.append(row)
    return rows if keep else [row]


def _align(lines: list[int], others: list[int]) -> list[int]:
    """Places in ``lines`` of a longest common subsequence with ``others``."""
    if not lines or not others:
        return []
    if len(lines) > 1 and len(lines) * len(others) > TABLE_BITS:
        # both halves of the lines meet where their common lengths add up to most
        half = len(lines) // 2
        ahead = _common_lengths(lines[:half], others)
        behind = _common_lengths(lines[half:][::-1], others[::-1])[::-1]
        cut = max(range(len(others) + 1), key=lambda j: ahead[j] + behind[j])
        return _align(lines[:half], others[:cut]) + [half + i for i in _align(lines[half:], others[cut:])]
    rows, found = _rows(lines, others, keep=True), []
    i, j = len(lines), len(others)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> (j - 1) & 1:
                found.append(i)
                j -= 1
    return found[::-1]


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``others``."""
    codes = {line: k for k, line in enumerate(set(lines) & set(others))}
    places = [i for i, line in enumerate(lines) if line in codes]
    return {places[i] for i in _align([codes[lines[i]] for i in places], [codes[line] for line in others if line in codes])}


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    """The page's own lines, joined by blank lines.

    ``neighbour`` is a page with other lines; one with the same lines would
    tell nothing about the template.
    """
    parts = {line.part for line in lines}
    stays, compared = (ARTICLE, DOUBT) if parts & {ARTICLE, DOUBT} else (None, OWN)
    others = neighbour if neighbour and compared in parts else ()
    shared = shared_lines([line.text for line in lines], [line.text for line in others])
    return "\n\n".join(line.text for i, line in enumerate(lines) if line.part == stays or (line.part == compared and i not in shared))


def is_decided(lines: list[Line]) -> bool:
    """Whether markup alone decides on every line of a page."""
    parts = {line.part for line in lines}
    return ARTICLE in parts and DOUBT not in parts


class Page(NamedTuple):
    """A page's path, and its lines."""

    path: str
    lines: list[Line]


class Copies:
    """Neighbouring pages of a site with the same lines, and the pages with
    other lines before and after them."""

    __slots__ = ("site", "texts", "last", "before", "after", "complete")

    def __init__(self, site: tuple, texts: list[str], page: Page, before: Page | None):
        self.site, self.texts, self.last, self.before = site, texts, page, before
        self.after, self.complete = None, False

    def nearer(self, path: str) -> list[Line] | None:
        """The lines of the neighbour whose path shares the longer beginning
        with ``path``."""
        near = [p for p in (self.before, self.after) if p]
        return max(near, key=lambda p: len(os.path.commonprefix([p.path, path]))).lines if near else None


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first key of a sorted partition, and the keys of its outer pages: the
    first and the last with lines, and next to each the nearest that differs."""
    first, head, tail = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            first = first or row
            if row["lines"] is not None:
                if len(head) < 2 and (not head or head[0]["lines"] != row["lines"]):
                    head.append(row)
                tail = _moved(tail, row)
    if first:
        yield pa.RecordBatch.from_pylist([{"first": first, "head": head, "tail": tail}], schema=to_arrow_schema(_ENDS))


def _moved(nearest: list, page) -> list:
    """The nearest page, and the nearest with other lines than that, once
    ``page`` has been passed."""
    return [page, *(nearest[1:] if nearest and nearest[0]["lines"] == page["lines"] else nearest[:1])]


_KEY = ("page host", "page path", "page hash")
_PLACE = "`page host` string, `page path` string, `page hash` long"
_SPOT = StructType(
    [StructField("page host", StringType()), StructField("page path", StringType()), StructField("page hash", LongType()), StructField("lines", BinaryType())]
)
_ENDS = StructType([StructField("first", _SPOT), StructField("head", ArrayType(_SPOT)), StructField("tail", ArrayType(_SPOT))])


def _digests(columns: dict[str, list]) -> dict[str, list]:
    """A digest of each page's site and lines; null if there is nothing to
    compare."""
    found = []
    for host, html in zip(columns["page host"], columns["page html"]):
        lines = page_lines(html) if host else []
        found.append(blake2b("\0".join([host, *(line.text for line in lines)]).encode("utf-8", "surrogatepass"), digest_size=16).digest() if lines else None)
    return {"lines": found}


def _stretches(placed: DataFrame) -> tuple[list[tuple], list[tuple]]:
    """Cut the sorted pages into stretches: the first key of each, and the keys
    of the pages outside that its own pages are compared with, each with the
    stretch's number."""
    spark = placed.sparkSession
    digests = written(map_rows(placed, lambda: _digests, reads=("page host", "page html"), adds="lines binary", keeps=_KEY), "page-lines")
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), digests.count() // SLICE_ROWS))
    # one row per partition
    ends = digests.repartitionByRange(parts, *_KEY).sortWithinPartitions(*_KEY).mapInArrow(_ends, _ENDS).collect()
    ends.sort(key=lambda e: e["first"][:3])
    visits = []
    for numbers, side in ((range(len(ends)), "tail"), (reversed(range(len(ends))), "head")):
        nearest: list = []
        for k in numbers:
            visits += [(*page[:3], k) for page in nearest]
            for page in reversed(ends[k][side]):
                nearest = _moved(nearest, page)
    return [e["first"][:3] for e in ends], visits


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", keeps: tuple[str, ...] | None = None) -> DataFrame:
    """``pages`` with ``main_text``, the text of each page without its template.

    Pages are sorted by host and path, and each is compared with the nearest
    page before or after it that has other lines, whichever path is nearer.
    The order is cut into stretches that are read in parallel; the pages next
    to a stretch are read with it, so the cuts don't change any text.  A page
    alone on its host, or without a URL, is judged by its markup alone.  Null
    html gives an empty text; pages of any length are read whole.  ``keeps`` limits the columns that the result
    carries.
    """
    kept = [f for f in pages.schema if f.name != "main_text" and (keeps is None or f.name in keeps)]
    names = [f.name for f in kept]
    placed = pages.select(
        *[F.col(f"`{c}`") for c in names],
        F.col(f"`{html}`").alias("page html"),
        F.coalesce(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1), F.lit("")).alias("page host"),
        F.coalesce(F.regexp_extract(url, r"^\w+://[^/?#]*([^?#]*)", 1), F.lit("")).alias("page path"),
        # the hash spreads pages that share one URL
        F.xxhash64(html).alias("page hash"),
    )
    starts, visits = _stretches(placed.select("page html", *_KEY))
    spark = pages.sparkSession
    limits = spark.createDataFrame([(starts,)], f"`page limits` array<struct<{_PLACE}>>")
    before = F.filter("page limits", lambda start: start <= F.struct(*_KEY))
    at_home = placed.crossJoin(F.broadcast(limits)).select(*[f"`{c}`" for c in placed.columns], (F.size(before) - 1).alias("stretch"), F.lit(False).alias("visits"))
    visitors = (
        placed.select("page html", *_KEY)
        .join(F.broadcast(spark.createDataFrame(visits, f"{_PLACE}, stretch int")), list(_KEY))
        .groupBy(*_KEY, "stretch").agg(F.first("page html").alias("page html"))
        .withColumn("visits", F.lit(True))
    )
    ordered = (
        at_home.unionByName(visitors, allowMissingColumns=True)
        .repartitionById(max(1, len(starts)), "stretch")
        .sortWithinPartitions("stretch", *_KEY)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(part: pa.RecordBatch, found: list[tuple[Page, Copies | None]]) -> pa.RecordBatch:
            texts = [main_text(page.lines, copies and copies.nearer(page.path)) for page, copies in found]
            return pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*names, "main_text"])

        copies: Copies | None = None
        waiting: deque = deque()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                found, awaited = [], None
                for stretch, host, path, body, visitor in zip(*[part.column(c).to_pylist() for c in ("stretch", *_KEY[:2], "page html", "visits")]):
                    page, near = Page(path, page_lines(body)), None
                    if host and page.lines:
                        site, texts = (stretch, host), [line.text for line in page.lines]
                        if copies and copies.site == site and copies.texts == texts:
                            page = copies.last = Page(path, copies.last.lines if copies.last.lines == page.lines else page.lines)
                        else:
                            previous, copies = copies, Copies(site, texts, page, copies.last if copies and copies.site == site else None)
                            if previous:
                                previous.after, previous.complete = page if previous.site == site else None, True
                        near = None if is_decided(page.lines) else copies
                    if not visitor:
                        found.append((page, near))
                        awaited = near or awaited
                # filtering copies the kept columns, so that waiting rows don't hold the pages
                waiting.append((part.select(names).filter(pc.invert(part.column("visits"))), found, awaited))
                while waiting and (waiting[0][2] is None or waiting[0][2].complete):
                    yield result(*waiting.popleft()[:2])
        for part, found, _ in waiting:
            yield result(part, found)

    return ordered.mapInArrow(run, StructType([*kept, StructField("main_text", StringType())]))
