"""Main text of web pages, without what the site repeats on every page.

A page is read into elements. The subtree of each element is hashed (tags and
text), Spark counts on how many pages of a host each hash occurs, and subtrees
that recur on many of them are deleted: they are the site's template. Only
pages whose other main text differs count, so a page or story that is published
again stays whole. Elements whose tag, role or class says that they are no main
text (menus, footers, adverts, forms, reader comments) go as well, since a
host with few pages shows no repetition. Class words such as "has-sidebar" and
forms do not set aside what is built around the article, and words with other
uses, such as "widget", count only on elements that hold little of the text.
When a page marks its article, only text inside it counts; share boxes and
notices repeated between different articles are deleted there too, but no
single paragraphs. Headings, list items and cells alone are never template: many
articles share them.

Defined results: null html is empty and gives an empty text; a page without a
url belongs to one common host; unclosed elements end with their parents, but
an unclosed script or style runs to the end;
repeated rows give equal texts each; an empty table gives an empty result;
other columns play no part.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|noscript|iframe|svg|template|title|select|button)(?=[\s/>])[^>]*+(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*+>"
    r"|[^<]++|<",
    re.S | re.I,
)
#: Elements whose content is skipped up to their end tag, if there is one.
SKIPPED = ["textarea", "noscript", "iframe", "svg", "template", "title", "select", "button"]
UNCLOSED = {tag: re.compile(rf"<{tag}(?=[\s/>])[^>]*+>?", re.I) for tag in SKIPPED}
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements that end an open element of the same kind.
SELF_CLOSING = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
ASIDE = frozenset("nav footer aside menu dialog head search".split())
#: Elements that many different articles share and that are no template by themselves.
ITEMS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption legend".split())
#: In articles, whole paragraphs are none either.
ARTICLE_ITEMS = ITEMS | {"p", "pre", "blockquote", "figure"}
#: Words in class, id or role that mark text other than the main text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies dialog disqus footer form gdpr menu nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: Those that also name the parts of an article.
LOOSE_NAMES = frozenset("banner menu notice promo related search share sharing social widget".split())
#: Elements named by a loose word, or forms, are set aside only with at most this share of the text, or so many characters.
LITTLE = {"loose": (0.1, 200), "form": (0.5, 0)}
MAIN = frozenset(["article", "main"])


class Element:
    """An element: whether its text is set aside or inside an article, its parent, and its template key.

    ``named``: its tag, class, id or role says that it is no main text;
    "loose" and "form" hold only where it has little of the text. ``first`` and
    ``stop`` bound its blocks, ``size`` counts their characters.
    """

    __slots__ = ("tag", "aside", "named", "main", "parent", "digest", "text_sum", "holds_main", "first", "stop", "size")

    def __init__(self, tag: str, aside: bool, named: str, main: bool, parent: Element | None, first: int):
        self.tag, self.aside, self.named, self.main, self.parent = tag, aside, named, main, parent
        self.digest = hashlib.blake2b(tag.encode(), digest_size=8)
        self.text_sum, self.holds_main = 0, tag in MAIN
        self.first, self.stop, self.size = first, first, 0


def _signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "little", signed=True)


def without_unclosed(page: str) -> str:
    """The page without start tags that would skip everything after them for want of an end tag."""
    lower = page.lower()
    for tag in SKIPPED:
        last = lower.rfind(f"</{tag}") + 1
        if lower.find(f"<{tag}", last) >= 0:
            page = page[:last] + UNCLOSED[tag].sub(lambda m: m[0] if m[0].endswith("/>") else "", page[last:])
            lower = page.lower()
    return page


def read_page(page: str) -> tuple[list[str], list[tuple[int, int, int, int]], int]:
    """The blocks of main text; the subtrees that hold some, as (subtree, rest, first block, block after the last); the page's key.

    Subtrees are named by hash. The rest of a subtree is a hash of the main
    text around it, in its article or else in the page. Subtrees that hold an
    article are left out.
    """
    elements = [Element("", False, "", False, None, 0)]
    stack, text = elements[:], []
    blocks: list[tuple[str, Element]] = []

    def flush() -> None:
        words = "".join(text).split()
        text.clear()
        if words:
            block = " ".join(words)
            stack[-1].digest.update(b"\0" + block.encode("utf-8", "replace"))
            blocks.append((block, stack[-1]))

    def close() -> None:
        flush()
        done = stack.pop()
        done.stop = len(blocks)
        stack[-1].digest.update(b"\1" + done.digest.digest())

    for m in MARKUP.finditer(without_unclosed(page)):
        if m[3] is None:
            if m[1] is None and page[m.start()] != "<" or m[0] == "<":
                text.append(html.unescape(m[0]))
            continue
        tag = m[3].lower()
        if tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br":
                text.append(" ")
            continue
        if tag not in BLOCKS:
            continue
        flush()
        if m[2]:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in SELF_CLOSING:
            ends = SELF_CLOSING[tag].split()
            while stack[-1].tag in ends:
                close()
        names = {w for a in ATTRIBUTE.finditer(m[4]) for w in re.split(r"[^a-z]+", (a[2] or a[3] or a[4] or "").lower())} if m[4] else ()
        top = stack[-1]
        aside = top.aside or tag in ASIDE or tag == "header" and not top.main
        telling = ASIDE_NAMES.intersection(names) if tag not in ("html", "body") else ()
        named = "" if not telling else "loose" if LOOSE_NAMES.issuperset(telling) else "sure"
        if tag == "form" and named != "sure":
            named = "form"
        stack.append(Element(tag, aside, named, not aside and (top.main or tag in MAIN), top, len(blocks)))
        elements.append(stack[-1])
    while len(stack) > 1:
        close()
    flush()
    elements[0].stop = len(blocks)
    return _main_blocks(elements, blocks)


def _set_aside(elements: list[Element]) -> None:
    """Let ``named`` elements set their content aside, except those around the article or with much of the text.

    These are the elements around ``main``, and around the articles that lie
    in the fewest named elements: others are teasers or readers' comments.
    """

    def clear(inner: list[Element]) -> None:
        done = set()
        for e in inner:
            while (e := e.parent) and e not in done:
                done.add(e)
                e.named = ""

    if any(e.named for e in elements):
        clear([e for e in elements if e.tag == "main" and e.main])
        depth = {None: 0}
        for e in elements:
            depth[e] = depth[e.parent] + bool(e.named)
        articles = [e for e in elements if e.tag == "article" and e.main and not e.named]
        least = min((depth[e] for e in articles), default=0)
        if least:
            clear([e for e in articles if depth[e] == least])
        for kind, (share, characters) in LITTLE.items():
            # Of a page builder's boxes each is small, but together they hold the article.
            inside = any(e.main for e in elements)
            whole = sum(e.size for e in elements if e.tag in MAIN and e.main and not e.parent.main) if inside else elements[0].size
            outer = [e for e in elements if e.named == kind and e.main == inside]
            among, held = set(), 0
            for e in outer:
                if e.parent not in among:
                    held += e.size
                among.add(e)
            if held > max(share * whole, characters):
                for e in outer:
                    e.named = ""
    for e in elements[1:]:
        e.aside |= bool(e.named) or e.parent.aside
        e.main &= not e.aside


def _main_blocks(elements: list[Element], blocks: list[tuple[str, Element]]) -> tuple[list[str], list[tuple[int, int, int, int]], int]:
    for block, e in blocks:
        e.size += len(block)
    for e in reversed(elements[1:]):
        e.parent.size += e.size
    _set_aside(elements)
    marked = any(e.main for e in elements)
    places, kept = [0], []
    for block, e in blocks:
        if e.main if marked else not e.aside:
            kept.append(block)
            e.text_sum += _number(hashlib.blake2b(block.encode("utf-8", "replace"), digest_size=8).digest())
        places.append(len(kept))
    for e in reversed(elements[1:]):
        e.parent.text_sum += e.text_sum
        e.parent.holds_main |= e.holds_main
    subtrees = []
    article = {elements[0]: elements[0]}
    for e in elements[1:]:
        article[e] = e if e.tag in MAIN else article[e.parent]
        if places[e.first] < places[e.stop] and not e.holds_main and e.tag not in (ARTICLE_ITEMS if e.main else ITEMS):
            rest = _signed(article[e].text_sum - e.text_sum)
            subtrees.append((_number(e.digest.digest()), rest, places[e.first], places[e.stop]))
    return kept, subtrees, _signed(elements[0].text_sum)


def host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [("subtree", pa.int64()), ("rest", pa.int64()), ("first", pa.int32()), ("stop", pa.int32())]
    kinds = {"host": pa.string(), "page": pa.int64(), "texts": pa.list_(pa.string()), "seen": pa.list_(pa.struct(parts))}
    for batch in batches:
        for low in range(0, batch.num_rows, 200):
            part = batch.slice(low, 200)
            columns: dict[str, list] = {k: [] for k in kinds}
            for url, page in zip(part.column("url").to_pylist(), part.column("html").to_pylist()):
                blocks, subtrees, key = read_page(page)
                columns["host"].append(host(url))
                columns["page"].append(key)
                columns["texts"].append(blocks)
                columns["seen"].append([dict(zip(("subtree", "rest", "first", "stop"), t)) for t in subtrees])
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), *(pa.array(columns[k], t) for k, t in kinds.items())], ["page_id", "url", *kinds])


def main_texts(pages: DataFrame, min_pages: int = 8) -> DataFrame:
    """One row for each page: page_id, url, text, n_chars.

    A subtree is template when it occurs on at least ``min_pages`` different
    pages of its host, with as many different texts around it.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    columns = "page_id bigint, url string, host string, page bigint, texts array<string>, seen array<struct<subtree:bigint,rest:bigint,first:int,stop:int>>"
    read = stored(rows.mapInArrow(_read, columns), "page-blocks")
    seen = read.select("host", "page", F.inline("seen")).groupBy("host", "subtree")
    repeated = seen.agg(F.least(F.count_distinct("page"), F.count_distinct("rest")).alias("pages")).where(F.col("pages") >= min_pages)
    templates = stored(repeated.groupBy("host").agg(F.collect_list("subtree").alias("template")), "templates")
    gone = F.filter("seen", lambda s: F.coalesce(F.array_contains("template", s["subtree"]), F.lit(False)))
    found = read.join(templates, "host", "left").select("page_id", "url", "texts", gone.alias("gone"))
    left = F.filter("texts", lambda t, k: ~F.exists("gone", lambda g: (k >= g["first"]) & (k < g["stop"])))
    return found.select("page_id", "url", F.array_join(left, "\n").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
