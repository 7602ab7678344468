"""The main text of web pages.

A page's markup settles most of it: menus, headers, footers, side bars, notices, adverts, forms and reader
comments go, and the paragraphs and headings of an ``article`` or ``main`` element stay, also when a form or an
element with such a name is wrapped around the article. What the markup
leaves open, such as loose lines between paragraphs or pages without an article element, is settled by page
differencing: each page is paired with the page of its host that has other open lines and the nearest URL path,
their open lines are aligned by a longest common subsequence, and lines that both share are taken for the site's
template. Pages with the same open lines are paired once, by the first of their paths.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.session import new_work_dir

# A host's pages are paired in stretches of the path order of about this size, whose ends are chosen among one page in
# ``SAMPLED_PAGES``.
LOT_PAGES = 5000
SAMPLED_PAGES = 50

# Never text, wherever they stand.
_NOT_TEXT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "audio", "video", "head",
             "nav", "aside", "footer", "button", "select", "textarea", "dialog", "menu"}
_ARTICLE = {"article", "main"}
_BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
           "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
           "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr",
           "ul", "aside", "dialog", "menu"}
# Elements whose text is running text when they stand in an article.
_TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "td", "th", "caption",
                "figcaption"}
# Elements that enclose others and are closed by their own end tag.
_CONTAINERS = _NOT_TEXT | _ARTICLE | {"form", "div", "section", "header", "ul", "ol", "table", "figure", "blockquote", "details",
                                      "span", "dl"}
# A class, id or role name with one of these words marks an element as no part of the article, unless the name also has
# words that are neither here nor in ``_PLAIN``.
_MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
          "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead",
          "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pagination", "popup",
          "promo", "promoted", "recommended", "related", "replies", "responses", "search", "share", "sharing", "sidebar",
          "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words for any part of a page.
_PLAIN = {"area", "bar", "block", "box", "buttons", "container", "content", "form", "inner", "item", "items", "links", "list",
          "main", "page", "panel", "post", "posts", "reader", "section", "site", "slot", "top", "unit", "user", "wrap", "wrapper"}
# Where one of these begins, an element around it that is never closed has ended.
_ARTICLE_STARTS = _ARTICLE | {"h1"}
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


class _PageReader(HTMLParser):
    """Collects (text, is running text of an article, is in an article) per block."""

    def __init__(self, kept: frozenset[int] = frozenset(), unclosed: frozenset[int] = frozenset()) -> None:
        """``kept``: containers, by number, that are read in spite of their names; ``unclosed``: skipped ones without
        an end tag."""
        super().__init__(convert_charrefs=True)
        self.has_plain_article = False
        self.wrapped: list[frozenset[int]] = []  # the containers that keep an article element from being read
        self.unclosed: set[int] = set()
        self._kept, self._known_unclosed, self._count = kept, unclosed, 0
        self._wraps: list[int] = []
        self.lines: list[tuple[str, bool, bool]] = []
        # Containers: tag, whether it is skipped, whether by its name, and its number.
        self._open: list[tuple[str, bool, bool, int]] = []
        self._skipped = self._articles = 0
        self._parts: list[str] = []
        self._block = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_block(tag)
        elif tag == "br":
            self._parts.append(" ")
        if tag in _ARTICLE_STARTS and self._known_unclosed:
            while any(number in self._known_unclosed for *_, number in self._open):
                self._close()
        if tag in _CONTAINERS:
            self._count += 1
            never = tag in _NOT_TEXT
            wraps = not never and self._count not in self._kept and (
                tag == "form" or (tag == "header" and not self._articles) or self._is_marked(attrs))
            self._open.append((tag, never or wraps, wraps, self._count))
            self._skipped += never or wraps
            if wraps:
                self._wraps.append(self._count)
            if tag in _ARTICLE:
                self._articles += 1
                if not self._skipped:
                    self.has_plain_article |= tag == "article"
                elif self._skipped == len(self._wraps):  # not in an aside, nav or the like
                    self.wrapped.append(frozenset(self._wraps))
        elif tag == "body":
            while self._open and self._open[-1][0] == "head":  # a head that was never closed
                self._close()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_block(self._block)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block("")
        if any(tag == name for name, *_ in self._open):
            while self._open[-1][0] != tag:
                self._leave_unclosed()
            self._close()

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._parts.append(data)

    def end_page(self) -> None:
        self.close()
        self.end_block("")
        while self._open:
            self._leave_unclosed()

    def _leave_unclosed(self) -> None:
        _, skipped, _, number = self._open[-1]
        if skipped:
            self.unclosed.add(number)
        self._close()

    def _close(self) -> None:
        tag, skipped, wraps, _ = self._open.pop()
        self._skipped -= skipped
        if wraps:
            self._wraps.pop()
        self._articles -= tag in _ARTICLE

    def _is_marked(self, attrs: list[tuple[str, str | None]]) -> bool:
        names = (_WORD.findall(one) for name, value in attrs if name in ("class", "id", "role") and value
                 for one in value.split())
        names = ({word.lower() for word in words if not word.isdigit()} for words in names)
        return any(words & _MARKS and words <= _MARKS | _PLAIN for words in names)

    def end_block(self, following: str) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append((text, self._articles > 0 and self._block in _TEXT_BLOCKS, self._articles > 0))
        self._parts, self._block = [], following


def _read(html: str, kept: frozenset[int] = frozenset(), unclosed: frozenset[int] = frozenset()) -> _PageReader:
    reader = _PageReader(kept, unclosed)
    reader.feed(html)
    reader.end_page()
    return reader


def _size(lines: list[tuple[str, bool, bool]], sure: bool) -> int:
    return sum(len(text) for text, is_sure, _ in lines if is_sure or not sure)


def page_lines(html: str) -> list[dict]:
    """A page's lines in order, without what the markup rules out; ``open`` ones may be template text.

    A skipped element without an end tag ends where an article, a ``main`` element or a first heading begins.
    If all articles stand in elements that would be skipped, the least wrapped ones are read nevertheless. Should
    they hold less than the text around them, they may be teasers, and all of it is left open.
    """
    reader, unclosed = _read(html), frozenset()
    if reader.unclosed:
        unclosed = frozenset(reader.unclosed)
        reader = _read(html, unclosed=unclosed)
    lines = reader.lines
    has_article = any(sure for _, sure, _ in lines)
    if reader.wrapped and not (has_article and reader.has_plain_article):
        fewest = min(map(len, reader.wrapped))
        wider = _read(html, frozenset().union(*(w for w in reader.wrapped if len(w) == fewest)), unclosed).lines
        if _size(wider, True) - _size(lines, True) > _size(lines, has_article):
            lines, has_article = wider, True
        elif not has_article:
            lines = wider
    if has_article:
        return [{"text": t, "open": not sure} for t, sure, inside in lines if inside]
    return [{"text": t, "open": True} for t, _, _ in lines]


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Places in ``lines`` that belong to a longest common subsequence with ``others``."""
    places: dict[str, list[int]] = {}
    for i, line in enumerate(others):
        places.setdefault(line, []).append(i)
    ends: list[int] = []  # the smallest last place in ``others`` of a common subsequence, by length
    links: list[tuple] = []
    for i, line in enumerate(lines):
        for j in reversed(places.get(line, ())):
            n = bisect_left(ends, j)
            link = (i, links[n - 1] if n else None)
            ends[n:n + 1], links[n:n + 1] = [j], [link]
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _common_prefix(a: str, b: str | None) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b or "")) if x != y), min(len(a), len(b or "")))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the html by the page's lines, its open lines, and a digest of these (null without any)."""
    kind = pa.list_(pa.struct([("text", pa.string()), ("open", pa.bool_())]))
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            lines = [page_lines(html or "") for html in part.column(part.num_columns - 1).to_pylist()]
            own = [[line["text"] for line in page if line["open"]] for page in lines]
            digests = [blake2b("\n".join(page).encode("utf-8", "replace"), digest_size=16).digest() if page else None
                       for page in own]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(lines, kind), pa.array(own, pa.list_(pa.string())),
                 pa.array(digests, pa.binary())], names=[*part.schema.names[:-1], "lines", "own", "digest"])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each open line of a page, whether it is template text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            shared = []
            for path, own, before, after in zip(*(part.column(i).to_pylist() for i in range(2, 6))):
                near = [x for x in (before, after) if x]
                gone: set[int] = set()
                if near:
                    gone = shared_lines(own, max(near, key=lambda x: _common_prefix(path, x["path"]))["own"])
                shared.append([i in gone for i in range(len(own))])
            yield pa.record_batch({"host": part.column(0), "digest": part.column(1),
                                   "shared": pa.array(shared, pa.list_(pa.bool_()))})


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = []
            for lines, shared in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                template = iter(shared or ())
                texts.append("\n\n".join(line["text"] for line in lines if not (line["open"] and next(template, False))))
            yield pa.record_batch({"page_id": part.column(0), "url": part.column(1), "text": pa.array(texts, pa.string())})


def _template_lines(pages: DataFrame) -> DataFrame:
    """``host``, ``digest`` and ``shared`` (per open line) for all different open lines of a host's pages.

    Each stretch of the path order also holds the pages just before it and the first one after it, so that
    every page meets both of its neighbours.
    """
    first = pages.groupBy("host", "digest").agg(F.min(F.struct("path", "own")).alias("first"))
    first = first.select("host", "digest", F.struct("first.path", "digest").alias("place"), "first.own")
    every = max(LOT_PAGES // SAMPLED_PAGES, 1)
    ends = (first.where(F.pmod(F.xxhash64("place"), F.lit(SAMPLED_PAGES)) == 0)
            .groupBy("host").agg(F.array_sort(F.collect_list("place")).alias("places"))
            .where(F.size("places") > every)
            .select("host", F.expr("transform(sequence(%d, size(places) - 1, %d), i -> struct(places[i - 1] as early, "
                                   "places[i] as start))" % (every, every)).alias("ends")))
    lots = F.expr("""if(ends is null, array(0), filter(sequence(0, size(ends)), i ->
        (i = 0 or ends[i - 1].early <= place) and (i = size(ends) or place <= ends[i].start)))""")
    home = F.expr("if(ends is null, 0, size(filter(ends, x -> x.start <= place)))")
    dealt = (first.join(F.broadcast(ends), "host", "left")
             .select("host", "digest", "place", "own", home.alias("home"), F.explode(lots).alias("lot")))
    in_order = Window.partitionBy("host", "lot").orderBy("place")
    page = F.struct("place.path", "own")
    return (dealt.withColumns({"before": F.lag(page).over(in_order), "after": F.lead(page).over(in_order)})
            .where("lot = home").select("host", "digest", "place.path", "own", "before", "after")
            .mapInArrow(_difference, "host string, digest binary, shared array<boolean>"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages`` (``page_id`` long, ``url``, ``html``): the main
    text's blocks in page order, joined by an empty line; white space within a block is one space. A null or
    empty html has an empty text. Pages without a readable URL are compared with each other.
    """
    spark = pages.sparkSession
    place = F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z]+://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z]+://([^/?#]*)([^?#]*)", 2)
    kind = ("page_id long, url string, host string, path string, lines array<struct<text:string,open:boolean>>, "
            "own array<string>, digest binary")
    folder = new_work_dir(spark, "main_text")
    (pages.select("page_id", "url", F.lower(place).alias("host"), path.alias("path"), "html")
     .mapInArrow(_parse, kind).write.parquet(folder))
    lines = spark.read.schema(kind).parquet(folder)
    unsettled = lines.where("digest is not null")
    compared = unsettled.select("page_id", "url", "lines", "host", "digest").join(
        _template_lines(unsettled), ["host", "digest"], "left").select("page_id", "url", "lines", "shared")
    settled = lines.where("digest is null").select("page_id", "url", "lines", F.lit(None).cast("array<boolean>").alias("shared"))
    return settled.unionByName(compared).mapInArrow(_join_lines, "page_id long, url string, text string")
