"""Main text of web pages, by comparing neighbouring pages of a site.

Pages of a host that lie next to each other by URL path mostly share their template.  Their text
lines are aligned by a longest common subsequence, and lines that a page shares with a neighbour
are deleted: they are the template.  Markup has the last word where it is explicit: what is marked as
navigation, form, advert or comment goes even if no neighbour has it, and what stands in an article stays even if
the neighbour is a copy of it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.llm.words import bound_batches, hash_words, read_table
from maskloop.operators.ordering import with_global_rank
from maskloop.session import stage

#: Pages that one task compares at a time.
BLOCK_PAGES = 256

#: Elements whose text is no text of the page, and elements around an article.
SILENT = frozenset("script style noscript template head title svg math iframe object canvas audio video select textarea".split())
FURNITURE = frozenset("nav footer aside form menu button dialog fieldset".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that do not begin a new block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rb rp rt s
samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of class names, ids and roles that mark what surrounds an article.
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation
menu breadcrumb breadcrumbs sidebar footer topbar toolbar cookie cookies consent gdpr notice notification alert
popup modal newsletter subscribe signup login share sharing social related recommended comment comments disqus respond replies
complementary contentinfo search pagination pager widget copyright disclaimer""".split())
#: A page's header goes, an article's own stays.
HEADER_NAMES = frozenset(("header", "masthead", "hgroup"))
#: Elements around whole pages, or left open before an article.
LOOSE = frozenset("nav form menu header".split())

_NAME = re.compile(r"[a-z]+")


class PageLines(HTMLParser):
    """The text blocks of a page in ``lines``, each with ``kinds``: ``article``, ``furniture`` or
    ``open`` where markup does not tell."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.kinds: list[str] = []
        self._open: list[tuple[str, str]] = []
        self._count: dict[str, int] = {}
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def _kind(self) -> str:
        return self._open[-1][1] if self._open else "open"

    def _end_block(self) -> None:
        if self._text and self._kind() != "silent":
            line = " ".join("".join(self._text).split())
            self._text.clear()
            if line:
                self.lines.append(line)
                self.kinds.append(self._kind())

    def _declared(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        around = self._kind()
        names = {name for key, value in attrs if value and key in ("class", "id", "role")
                 for name in _NAME.findall(value.lower())} if tag not in ("html", "body") else set()
        if around == "silent" or tag in SILENT or tag in INLINE and names & FURNITURE_NAMES:
            return "silent"
        if tag in FURNITURE or names & FURNITURE_NAMES or around == "open" and (tag in HEADER_NAMES or names & HEADER_NAMES):
            return "furniture"
        if tag in ARTICLE or names & ARTICLE:
            # An article in a menu that was never closed is one; a teaser or a comment among others is not.
            outermost = next((name for name, kind in self._open if kind == "furniture"), None)
            if outermost is None or tag in ARTICLE and outermost in LOOSE:
                return "article"
        return around

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE and tag not in SILENT:
            self._end_block()
            # A new block ends a paragraph that was left open.
            while self._open and self._open[-1][0] == "p":
                self._close(len(self._open) - 1)
        if tag not in VOID and (tag not in INLINE or tag in ("a", "span")):
            self._open.append((tag, self._declared(tag, attrs)))
            self._count[tag] = self._count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in SILENT:
            self._end_block()
        if self._count.get(tag):
            self._close(max(place for place, (name, _) in enumerate(self._open) if name == tag))

    def _close(self, place: int) -> None:
        for name, _ in self._open[place:]:
            self._count[name] -= 1
        del self._open[place:]

    def handle_data(self, data: str) -> None:
        if self._kind() != "silent":
            self._text.append(data)


def shared_lines(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of a longest common subsequence.

    Each row of the table of common lengths is one long number with a bit for every element of
    ``b``.  Only every so many rows are kept, and those between are computed again on the way back, so memory grows
    with the length to the power of one and a half.
    """
    ends = min(len(a), len(b))
    differ = np.flatnonzero(a[:ends] != b[:ends])
    head = int(differ[0]) if len(differ) else ends
    differ = np.flatnonzero(a[len(a) - ends + head:][::-1] != b[len(b) - ends + head:][::-1])
    tail = int(differ[0]) if len(differ) else ends - head
    inner_a = head + np.flatnonzero(np.isin(a[head:len(a) - tail], b[head:len(b) - tail]))
    inner_b = head + np.flatnonzero(np.isin(b[head:len(b) - tail], a[head:len(a) - tail]))
    found_a, found_b = [*range(head)], [*range(head)]
    if len(inner_a):
        places: dict[int, int] = {}
        for at, value in enumerate(b[inner_b].tolist()):
            places[value] = places.get(value, 0) | 1 << at
        masks = [places[value] for value in a[inner_a].tolist()]
        everything = (1 << len(inner_b)) - 1

        def follow(row: int, masks: list[int]) -> list[int]:
            rows = []
            for mask in masks:
                common = row & mask
                row = (row + common | row - common) & everything
                rows.append(row)
            return rows

        step = max(1, int(len(masks) ** 0.5))
        kept = [everything]
        for start in range(0, len(masks), step):
            kept.append(follow(kept[-1], masks[start:start + step])[-1])
        pairs, column = [], len(inner_b) - 1
        for block in range(len(kept) - 2, -1, -1):
            rows = [kept[block], *follow(kept[block], masks[block * step:(block + 1) * step])]
            line = len(rows) - 1
            while line and column >= 0:
                if rows[line] >> column & 1:
                    column -= 1
                elif rows[line - 1] >> column & 1:
                    line -= 1
                    pairs.append((block * step + line, column))
                    column -= 1
                else:
                    line -= 1
        found_a += [int(inner_a[i]) for i, _ in reversed(pairs)]
        found_b += [int(inner_b[j]) for _, j in reversed(pairs)]
    return (np.array(found_a + [*range(len(a) - tail, len(a))], np.int64),
            np.array(found_b + [*range(len(b) - tail, len(b))], np.int64))


def _parse(urls: pd.Series, pages: pd.Series) -> pd.DataFrame:
    """Host, path, candidate lines, and for pages without a marked article the hashes of all lines
    with the places of the candidates."""
    rows = []
    for url, html in zip(urls, pages):
        try:
            address = urlsplit(url or "")
            host, path = address.netloc.lower(), f"{address.path}?{address.query}"
        except ValueError:
            host, path = "", url
        page = PageLines(html or "")
        wanted = "article" if "article" in page.kinds else "open"
        places = [i for i, kind in enumerate(page.kinds) if kind == wanted]
        hashes = hash_words([line.encode("utf-8", "replace") for line in page.lines]).view(np.int64)
        rows.append((host, path, [page.lines[i] for i in places], hashes, places if wanted == "open" else []))
    return pd.DataFrame(rows, columns=["host", "path", "lines", "hashes", "undecided"])


def _compare(pages: pd.DataFrame) -> pd.DataFrame:
    """Candidates of each undecided page that one of its neighbours shares."""
    pages = pages.sort_values("rank")
    ranks, hosts, hashes, undecided = (pages[name].tolist() for name in ("rank", "host", "hashes", "undecided"))
    shared = [set() for _ in ranks]
    for i in range(len(ranks) - 1):
        neighbours = hosts[i] == hosts[i + 1] and ranks[i] + 1 == ranks[i + 1]
        if neighbours and (len(undecided[i]) or len(undecided[i + 1])) and not np.array_equal(hashes[i], hashes[i + 1]):
            for page, places in zip((i, i + 1), shared_lines(hashes[i], hashes[i + 1])):
                shared[page].update(places.tolist())
    rows = [(row, [k for k, place in enumerate(places) if place in found])
            for row, places, found, block, rank in zip(pages["row"], undecided, shared, pages["block"], ranks)
            if rank // BLOCK_PAGES == block and found]
    return pd.DataFrame([r for r in rows if r[1]], columns=["row", "template"])


def with_page_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``page_text`` in place of ``html``: its blocks of main text, joined by line breaks.

    Each page is compared with the pages before and behind it in the order of host and URL path.  A copy of the
    page there says nothing about the template and is passed over.
    Null and empty pages, and pages of template lines only, have an empty text.  Pages with a null
    or broken address count as one host.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    parse = F.pandas_udf(_parse, "host string, path string, lines array<string>, hashes array<bigint>, undecided array<int>")
    parsed = pages.select(F.struct(*[c for c in pages.columns if c != html]).alias("page"), parse(F.col(url), F.col(html)).alias("p"))
    parsed = stage(spark, parsed.select("page", "p.*", F.monotonically_increasing_id().alias("row")), "page_lines")
    narrow = parsed.select("row", "host", "path", "hashes", "undecided")
    ranked = with_global_rank(narrow, ["host", "path", "row"])
    # The first page of a block is also the last neighbour of the block before, and the other way round.
    around = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.floor((F.col("rank") + d) / BLOCK_PAGES)))
    template = (ranked.withColumn("block", F.explode(around)).groupBy("block")
                .applyInPandas(_compare, "row long, template array<int>").withColumnRenamed("row", "_row"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "template")
    left = F.when(F.col("template").isNull(), F.col("lines")).otherwise(F.transform(places, lambda at: F.get("lines", at)))
    # Only pages without a marked article are shuffled to meet what their neighbours say.
    decided = F.size("undecided") == 0
    compared = parsed.where(~decided).join(template, F.col("row") == F.col("_row"), "left").select("page", left.alias("lines"))
    return parsed.where(decided).select("page", "lines").union(compared).select(
        *[F.col("page")[c].alias(c) for c in pages.columns if c not in (html, "page_text")],
        F.array_join("lines", "\n").alias("page_text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    rows = with_page_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return rows.select("page_id", "url", F.col("page_text").alias("text"), F.length("page_text").cast("long").alias("n_chars"))
