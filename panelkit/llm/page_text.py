"""Main text of web pages, by markup and by comparison with the page of the nearest address.

Pages become lines, one per block of text. Markup already tells menus, forms and
the like apart, and an article element tells what the page is about. What is left
undecided is compared with the page whose URL path is nearest on the same host:
the lines of both are aligned by their longest common subsequence, and shared
lines, which belong to the site and not to the page, are deleted.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

#: Elements that never hold main text.
DROPPED = frozenset("head title script style noscript template nav header footer aside button select textarea "
                    "iframe svg canvas object menu dialog".split())
#: Elements that may stand in a page's head; any other one ends it.
HEAD = frozenset("head title meta link script style base noscript template".split())
#: Words in a class or id that mark the same kinds of element.
DROPPED_NAMES = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice "
                          "nav navbar navigation menu breadcrumb breadcrumbs sidebar header footer comment comments reply "
                          "replies share sharing social related newsletter subscribe popup modal".split())
ARTICLE = frozenset(("article", "main"))
#: Elements whose edges end a line of text.
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr "
                   "html li main ol p pre section summary table tbody td tfoot th thead tr ul form".split()) | DROPPED
#: A class that begins so tells what a page has or lacks, not what its element is.
_STATES = frozenset("no not has with without is hide show".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAMES = re.compile(r"[a-z]+")
#: What markup says of an element's text: it may be main text, only a form speaks against it, or it is none.
KEPT, IN_FORM, GONE = range(3)
#: A page's place is the number of its range and, in these lower bits, its place inside it.
RANGE_BITS = 33


def is_named_away(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role says that the element is no main text; those of the whole page don't count."""
    if tag in ("html", "body", "main"):
        return False
    for attribute, value in attrs:
        if attribute in ("class", "id", "role"):
            for name in (value or "").lower().split():
                words = _NAMES.findall(name)
                if words and words[0] not in _STATES and not DROPPED_NAMES.isdisjoint(words):
                    return True
    return False


class _Lines(HTMLParser):
    """Collects (in_article, text) for every block of text outside dropped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[bool, str]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.lines.append((bool(self.open) and self.open[-1][2], text))

    def leave(self, tag: str, unless: frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` with all inside it, unless an element of ``unless`` is open in it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
            elif self.open[i][0] not in unless:
                continue
            return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in HEAD:
            self.leave("head")
        if tag in BLOCKS:
            self.end_line()
            # A block ends the paragraph before it, whose end tag may be left out.
            self.leave("p", unless=BLOCKS - {"p"})
        _, dropped, inside = self.open[-1] if self.open else ("", KEPT, False)
        if tag in ARTICLE and dropped == IN_FORM:
            # A form may stand around a whole page.
            dropped = KEPT
        own = GONE if tag in DROPPED or is_named_away(tag, attrs) else IN_FORM if tag == "form" else KEPT
        # Inside a dropped element every element counts, so that the right end tag ends it.
        if tag not in _VOID and (own or dropped or (tag in BLOCKS and tag != "p")):
            self.open.append((tag, max(dropped, own), inside or tag in ARTICLE))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def page_lines(html: str) -> list[tuple[bool, str]]:
    """(stands in an article element, text) for every line that markup does not rule out."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of the longest common subsequence with ``other``.

    The nth copy of a line is matched with the nth copy there, which keeps the
    work close to linear when one line fills a page.
    """
    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter[str] = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    where = {line: i for i, line in enumerate(numbered(other))}
    ends: list[int] = []
    last: list[int] = []
    before: dict[int, int] = {}
    for i, line in enumerate(numbered(own)):
        if line in where:
            at = bisect_left(ends, where[line])
            before[i] = last[at - 1] if at else -1
            ends[at:at + 1] = [where[line]]
            last[at:at + 1] = [i]
    out, i = set(), last[-1] if last else -1
    while i >= 0:
        out.add(i)
        i = before[i]
    return out


LINE_LIST = pa.list_(pa.field("element", pa.struct([("inside", pa.bool_()), ("line", pa.string())])))
LINES = StructType().add("lines", ArrayType(StructType().add("inside", "boolean").add("line", "string")))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[{"inside": a, "line": t} for a, t in page_lines(h or "")] for h in batch.column("html").to_pylist()]
        yield pa.record_batch([*(batch.column(c) for c in ("rest", "host", "path")), pa.array(found, LINE_LIST)],
                              names=["rest", "host", "path", "lines"])


EDGE = pa.struct([("place", pa.int64()), ("own", pa.bool_()), ("host", pa.string()), ("path", pa.string()), ("lines", LINE_LIST)])


def _near(path: str, other: str) -> int:
    """Length of the common beginning of two paths."""
    for i, (a, b) in enumerate(zip(path, other)):
        if a != b:
            return i
    return min(len(path), len(other))


def _main_text(lines: list[dict], neighbour: list[dict] | None) -> str:
    if any(x["inside"] for x in lines):
        return "\n".join(x["line"] for x in lines if x["inside"])
    own = [x["line"] for x in lines]
    gone = shared_lines(own, [x["line"] for x in neighbour]) if neighbour else set()
    # Pages that share all their lines are copies of one page, and hold no site frame to tell apart.
    return "\n".join(x for i, x in enumerate(own) if i not in gone) if len(gone) < len(own) else "\n".join(own)


Page = tuple[str, str, list[dict]]


def _settle(before: Page | None, page: Page, after: Page | None) -> str:
    """Main text of a page, compared with the nearer of its two neighbours on the same host."""
    host, path, lines = page
    beside = [p for p in (before, after) if p is not None and p[0] == host and host]
    nearest = max(beside, key=lambda p: _near(path, p[1]), default=None)
    return _main_text(lines, nearest[2] if nearest else None)


def _rows(rests: list[pa.Array], texts: list[str | None], edges: list[dict | None]) -> pa.Table:
    return pa.table([pa.concat_arrays(rests), pa.array(texts, pa.string()), pa.array(edges, EDGE)], names=["rest", "text", "edge"])


def _differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main text of every page of a range, which arrives sorted by host and path.

    The first and last page lack a neighbour that lies in another range. They come as
    ``edge`` instead of a text, with their place and lines, and so do copies of the pages
    beside them, which are not ``own``.
    """
    first, place, near = TaskContext.get().partitionId() << RANGE_BITS, 0, []

    def edge(i: int, own: bool) -> tuple[pa.Array, None, dict]:
        rest, (host, path, lines), at = near[i]
        return rest, None, {"place": first + at, "own": own, "host": host, "path": path, "lines": lines}

    for batch in batches:
        out = []
        for i, page in enumerate(zip(*(batch.column(c).to_pylist() for c in ("host", "path", "lines")))):
            near.append((batch.column("rest")[i:i + 1], page, place))
            if place < 2:
                out.append(edge(-1, own=place == 0))
            if len(near) == 3:
                out.append((near[1][0], _settle(*(page for _, page, _ in near)), None))
                del near[0]
            place += 1
        if out:
            yield from _rows(*zip(*out)).to_batches()
    if place > 1:
        yield from _rows(*zip(edge(-1, own=True), edge(-2, own=False))).to_batches()


def _settle_edges(last: bool):
    """Compare the edges of neighbouring ranges; unless these are all there are, return the outermost as edges again."""
    def run(table: pa.Table) -> pa.Table:
        found = {}
        for i, edge in enumerate(table["edge"].to_pylist()):
            if edge["own"] or edge["place"] not in found:
                found[edge["place"]] = i, edge, (edge["host"], edge["path"], edge["lines"])
        order, rests, out = [found[place] for place in sorted(found)], table["rest"].combine_chunks(), []
        open_ends = set() if last else {0, len(order) - 1}
        for k, (i, edge, page) in enumerate(order):
            if edge["own"] and k not in open_ends:
                out.append((rests[i:i + 1], _settle(order[k - 1][2] if k else None, page,
                                                    order[k + 1][2] if k + 1 < len(order) else None), None))
            if not open_ends.isdisjoint((k - 1, k, k + 1)):
                out.append((rests[i:i + 1], None, edge | {"own": edge["own"] and k in open_ends}))
        return _rows(*zip(*out))

    return run


def extract_page_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Return ``pages`` with a column ``text`` of main text in place of the html.

    Lines are joined by newlines in page order, with character references decoded
    and white space inside a line reduced to single spaces. A page with an article
    or main element consists of that element's lines; on other pages the lines shared
    with the nearest page go. Null and empty html give an empty text. Pages without a
    host in their address have no neighbour. An input column named ``text`` is dropped.

    Pages are parsed first, so only their lines are shuffled. They are dealt out by ranges
    of host and path, so one host with a third of all pages is spread over many tasks. The
    first and last page of each range are compared apart, first for a thousand ranges each and
    then for what is left between those.
    """
    spark = pages.sparkSession
    rest = [c for c in pages.columns if c not in (html, "text")]
    address = F.coalesce(F.col(url).cast("string"), F.lit(""))
    placed = pages.select(F.struct(*rest).alias("rest"),
                          F.lower(F.regexp_extract(address, r"^[^:/]*://([^/?#]*)", 1)).alias("host"),
                          F.regexp_extract(address, r"^[^:/]*://[^/?#]*([^?#]*)", 1).alias("path"),
                          F.col(html).cast("string").alias("html"))
    parsed = placed.mapInArrow(_parse, StructType([*placed.drop("html").schema, *LINES]))
    # The number of ranges is fixed, so both readers of the result below see the same ones.
    order = ["host", "path", F.xxhash64("rest")]
    ordered = parsed.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    made = StructType([placed.schema["rest"], StructField("text", StringType()), StructField("edge", StructType(
        [StructField("place", LongType()), StructField("own", BooleanType()), StructField("host", StringType()),
         StructField("path", StringType()), *LINES]))])
    inner = ordered.mapInArrow(_differ, made)
    open_ = F.col("edge").isNotNull()
    outer = inner.where(open_).groupBy(F.shiftright("edge.place", RANGE_BITS + 10)).applyInArrow(_settle_edges(last=False), made)
    rest_of_all = outer.where(open_).groupBy(F.lit("all")).applyInArrow(_settle_edges(last=True), made)
    return inner.where(~open_).union(outer.where(~open_)).union(rest_of_all).select("rest.*", "text")
