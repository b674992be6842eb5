"""The main text of web pages.

A page is told apart from its neighbours. Within a host, copies (pages with equal lines)
are merged, so that they don't delete each other's text, and pages are sorted by URL path,
so that neighbours mostly come from one template. The lines of a page are aligned with
those of the page before and after it by their longest common subsequence. What a
neighbour shares belongs to the template, the rest is the page's own text.

Markup then corrects this. Menus, footers, side bars, notices, adverts, forms and reader
comments often differ from page to page; what markup, class or id names as such is left
out. Articles may repeat a passage of their neighbour; on pages that mark articles
(``article`` or ``main``) these are therefore kept or deleted whole, and nothing else is
kept. An article goes if every neighbour shares all its lines, as with promoted articles
that stand on each page, unless that leaves none. On other pages, also those whose article
is empty, single lines that a neighbour shares are deleted.

A part that holds the article is kept, whatever its name. Of several articles, those inside
such parts (comments, teasers) count only if there is no other.

A line is the text of one block element, with character references decoded and
white space made single blanks. Lines are joined by blanks in page order. Null
and empty pages have an empty text; unclosed and wrongly nested tags are accepted;
a page without neighbours on its host keeps all its lines. Repeated rows and copies
are kept and have equal texts. Without an article, pages that differ in a few lines only
are no copies and lose what they share, unless they have the same id.
Only neighbouring pages meet, by digests of their lines, so a host of any size is spread
over all tasks and texts are moved once.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarewise.operators.ordering import with_positions
from tarewise.session import shared_dir

_ARTICLES = {"article", "main"}
_DROPPED = {
    "nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "head", "title",
    "iframe", "object", "audio", "video", "canvas",
}
_HIDDEN = "script|style|noscript|template|svg"
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Parts of a formula, which stay on its line with blanks between them.
_FORMULA = set((
    "math semantics annotation mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup "
    "munder mover munderover mmultiscripts mprescripts mtable mtr mtd"
).split())
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Whole classes, ids and roles that name a part as no article text.
_ASIDE_NAMES = set((
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related respond share sharing sidebar skip social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper comment-list comment-respond comments-area cookie-banner cookie-consent cookie-notice "
    "nav-links newsletter-signup post-navigation related-articles related-posts share-buttons sharedaddy site-footer site-header "
    "site-navigation social-links social-share widget-area"
).split())

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
# A tag up to the next bracket, for what follows a quote that is never closed.
_LOOSE = re.compile(
    rf"<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)([^>]*)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE
)
_OPENING = re.compile("<(?:/?[a-zA-Z]|[!?])")
_NAMED = re.compile(r"""(?<![\w:-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


def _tags(page: str) -> Iterator[re.Match]:
    """The tags of a page in time that grows with its length, however it is broken."""
    pattern, at = _TAG, 0
    while opening := _OPENING.search(page, at):
        tag = pattern.match(page, opening.start())
        if not tag and pattern is _TAG:
            pattern = _LOOSE
            continue
        if not tag:
            # No bracket is left that could close a tag.
            return
        yield tag
        at = tag.end()


def lines_of(page: str | None) -> list[tuple[int, str]]:
    """The page's lines outside dropped parts, each with the number of its article (from 1), or 0 outside of articles."""
    kept: set[int] = set()
    while True:
        found, holders = _read(page or "", kept)
        if not holders:
            return found
        # Parts that hold the article were dropped: read again with them.
        kept |= holders


def _read(page: str, kept: set[int]) -> tuple[list[tuple[int, str]], set[int]]:
    """The lines, and where the dropped elements start that hold the article.

    Elements that start at ``kept`` are not dropped. An article inside another one is part of it.
    """
    found: list[tuple[int, str]] = []
    parts: list[str] = []
    # Open elements: (name, where it starts if it is dropped, whether it is an article).
    stack: list[tuple[str, int | None, bool]] = []
    open_: Counter[str] = Counter()
    # How many articles are open, and the number of the last outermost one with text.
    articles = number = 0
    fresh = False
    # Where the open dropped elements start, and for each dropped element the one around it.
    dropped: list[int] = []
    around: dict[int, int | None] = {}
    # For each article in dropped elements, how many these are and the innermost.
    wrapped: dict[str, list[tuple[int, int]]] = {"main": [], "article": []}
    free = set()

    def close() -> str:
        nonlocal articles
        name, start, article = stack.pop()
        open_[name] -= 1
        articles -= article
        if start is not None:
            dropped.pop()
        return name

    def close_line() -> None:
        nonlocal number, fresh
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            if articles and fresh:
                number, fresh = number + 1, False
            found.append((number if articles else 0, text))
        parts.clear()

    at = 0
    for tag in _tags(page):
        if not dropped and tag.start() > at:
            parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _FORMULA:
            parts.append(" ")
        elif name not in _INLINE:
            close_line()
        if tag[2]:
            while open_[name] and close() != name:
                pass
        elif name not in _VOID and not tag[4].endswith("/"):
            drop = name in _DROPPED or (name == "header" and not articles)
            if not drop and name not in ("html", "body") and "=" in tag[4]:
                drop = any(not _ASIDE_NAMES.isdisjoint(m[1].strip("\"'").lower().split()) for m in _NAMED.finditer(tag[4]))
            drop = drop and tag.start() not in kept
            if drop:
                close_line()
            if name in ("p", "li") and stack and stack[-1][0] == name:
                close()
            stack.append((name, tag.start() if drop else None, name in _ARTICLES))
            open_[name] += 1
            if drop:
                around[tag.start()] = dropped[-1] if dropped else None
                dropped.append(tag.start())
            if name in _ARTICLES:
                fresh = fresh or not articles
                articles += 1
                if dropped:
                    wrapped[name].append((len(dropped), dropped[-1]))
                else:
                    free.add(name)
    if not dropped:
        parts.append(page[at:])
    close_line()
    # A main part stands for the article; one that is not dropped leaves the others alone, and so does an article.
    holders = next((wrapped[name] for name in ("main", "article") if wrapped[name] and name not in free), [])
    # Articles in fewer dropped elements come first: comments may stand inside the part that holds the article.
    fewest, found_around = min(holders, default=(0, 0))[0], set()
    for depth, start in holders:
        while depth == fewest and start is not None and start not in found_around:
            found_around.add(start)
            start = around[start]
    return found, found_around


def common_lines(a: Sequence[str], b: Sequence[str]) -> tuple[list[int], list[int]]:
    """The places in ``a`` and in ``b`` of a longest common subsequence."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    # For each length, the lowest end in b of a common subsequence, and its chain of pairs.
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, [])):
            k = bisect_left(ends, j)
            chain = (i, j, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            elif j < ends[k]:
                ends[k], chains[k] = j, chain
    pairs = []
    chain = chains[-1] if chains else None
    while chain:
        pairs.append(chain[:2])
        chain = chain[2]
    return [i for i, _ in reversed(pairs)], [j for _, j in reversed(pairs)]


def _parts(page: str | None) -> tuple[list[str], list[int], list[str]]:
    """(the page's lines, the number of each one's article, the texts that are kept or deleted whole).

    These texts are the articles or, on pages without any, the lines; such pages have no numbers.
    """
    found = lines_of(page)
    lines, parts = [text for _, text in found], [number for number, _ in found]
    if not any(parts):
        return lines, [], lines
    articles: list[list[str]] = [[] for _ in range(max(parts))]
    for number, text in found:
        if number:
            articles[number - 1].append(text)
    return lines, parts, [" ".join(a) for a in articles]


def _key(host: str, lines: list[str], parts: list[int]) -> bytes:
    """The same for copies of a page on one host, and for them only."""
    return blake2b("\n".join([host, *lines, str(parts)]).encode(), digest_size=16).digest()


def template_texts(parts: Sequence[int], shared: Sequence[Sequence[int]]) -> list[int]:
    """The places of a page's texts that belong to the template, from the lines that each neighbour shares.

    ``parts`` holds the number of each line's article, nothing on pages without articles.
    """
    if not parts:
        return sorted({i for places in shared for i in places})
    articles = set(parts) - {0}
    # An article has text of its own if a neighbour lacks one of its lines.
    own = {parts[i] for places in shared for i in set(range(len(parts))).difference(places)}
    repeated = articles - own if shared else set()
    return sorted(number - 1 for number in repeated) if repeated != articles else []


def _template_parts(pages: DataFrame) -> DataFrame:
    """(key, template): the places of the texts to delete, for pages that share some with their neighbours on the host."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_parts(p.as_py())[:2] for p in batch.column("html")]
            keys = [_key(host.as_py(), *f) for host, f in zip(batch.column("host"), found, strict=True)]
            lines = [[int.from_bytes(blake2b(line.encode(), digest_size=8).digest(), "big", signed=True) for line in f[0]] for f in found]
            made = [pa.array(keys, pa.binary()), pa.array(lines, pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.list_(pa.int32()))]
            yield pa.record_batch([*batch.select(["host", "path", "page_id"]).columns, *made], names=["host", "path", "page_id", "key", "lines", "parts"])

    digests = pages.mapInArrow(digest, "host string, path string, page_id bigint, key binary, lines array<bigint>, parts array<int>")
    # Copies take part as one page, the first of them.
    first = F.min(F.struct("path", "page_id", "host", "lines", "parts")).alias("page")
    distinct = digests.where(F.size("lines") > 0).groupBy("key").agg(first).select("key", "page.*")
    placed = with_positions(distinct, ["host", "path", "page_id", "key"], "place")
    # Each page also goes to the places before and after its own.
    near = placed.withColumn("at", F.explode(F.array(F.col("place") - 1, "place", F.col("place") + 1)))
    groups = near.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("place", "host", "page_id", "key", "lines", "parts"))).alias("pages"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, group in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = next((p for p in group if p["place"] == at), None)
                if page is None:
                    continue
                others = [p for p in group if p["host"] == page["host"] and p["page_id"] != page["page_id"]]
                shared = [
                    common_lines(p["lines"], page["lines"])[1] if p["place"] < at else common_lines(page["lines"], p["lines"])[0] for p in others
                ]
                if template := template_texts(page["parts"], shared):
                    rows.append((page["key"], template))
            yield pa.record_batch([pa.array([k for k, _ in rows], pa.binary()), pa.array([t for _, t in rows], pa.list_(pa.int32()))], names=["key", "template"])

    return groups.mapInArrow(compare, "key binary, template array<int>")


def extract_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) of every page."""
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    host, path = (F.coalesce(F.try_parse_url("url", F.lit(part)), F.lit("")) for part in ("HOST", "PATH"))
    rows = rows.withColumn("host", host).withColumn("path", path)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_parts(p.as_py()) for p in batch.column("html")]
            keys = [_key(host.as_py(), lines, parts) for host, (lines, parts, _) in zip(batch.column("host"), found, strict=True)]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(keys, pa.binary()), pa.array([t for *_, t in found], pa.list_(pa.string()))]
            yield pa.record_batch(columns, names=["page_id", "url", "key", "texts"])

    texts = rows.mapInArrow(split, "page_id bigint, url string, key binary, texts array<string>")
    kept = F.when(F.col("template").isNull(), F.col("texts")).otherwise(F.filter("texts", lambda _, i: ~F.array_contains("template", i)))
    return texts.join(_template_parts(rows), "key", "left").select("page_id", "url", F.array_join(kept, " ").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
