"""The main text of web pages, by merging the pages of each site into one style tree.

A page's elements are named by their tags and classes from the root down. Merged over a site's pages,
an element has two importances, each the entropy of what it holds, as a share of the most it could be
(0: always the same, 1: always something else): its presentation, the kinds of elements within it, and
its content, its own text. A branch that is low in both is the site's furniture and is removed from
each page: menus, notices and footers repeat, articles don't.

Two things are known without counting. Elements that HTML or their class declares as furniture
(``nav``, ``footer``, ``aside``, ``form``, adverts, comments and so on) are never important, even when
their text changes. What stands in an ``article`` or ``main`` element is important unless so declared,
even on a site whose pages are all copies. If a page has such an element, nothing outside counts.

Texts are cut into blocks at block elements, character references are decoded, runs of white space
become one space, and blocks are joined by an empty line. Broken markup is read as browsers do in the
common cases: unclosed elements end with their parent, paragraphs and list items at the next one.

Null and empty pages have an empty text. Pages without a URL or host, or of a site with fewer than
``FEWEST`` pages, are judged by declared elements only. Pages of a site with the same HTML count once
in its tree, so stored copies don't make an article look like furniture. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import batches_of, staged

LEAST_IMPORTANCE = 0.3
FEWEST = 5
SALTS = 64

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>|(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^"'>])*+)>|(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?+""")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

# Elements that have no end tag, whose content isn't text of the page, and that start a new block.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_OPAQUE = frozenset("script style noscript template svg iframe object canvas textarea select title head".split())
_BLOCK = frozenset("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Declared furniture: elements, and words of classes, ids and roles.
_FURNITURE = frozenset("nav aside footer form button dialog menu".split())
_FURNITURE_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice notices popup promo related reply replies share sharing sidebar social sponsor sponsored subscribe widget".split())
_MAIN = frozenset(("article", "main"))


def _declared(tag: str, attributes: str, in_main: bool) -> tuple[bool, str]:
    """Whether an element is declared furniture, and its name in the style tree. Only whole names of
    classes, ids and roles declare it: ``category-social`` is no box of social links."""
    given = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = {name for attribute in ("class", "id", "role") for name in given.get(attribute, "").lower().split()}
    hidden = "hidden" in given or bool(_INVISIBLE.search(given.get("style", "")))
    furniture = tag in _FURNITURE or tag == "header" and not in_main or hidden or tag not in ("html", "body", *_MAIN) and not names.isdisjoint(_FURNITURE_WORDS)
    return furniture, ".".join([tag, *sorted({word for name in names for word in _WORDS.findall(name)})])


def page_blocks(html: str) -> Iterator[tuple[str, str, bool]]:
    """(path in the style tree, text, whether in a main element) of each block that isn't declared
    furniture, in page order."""
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, path, furniture, main
    held: list[str] = []
    place = stack[-1]
    at = 0

    def block():
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        return [(place[1], text, place[3])] if text and not place[2] else []

    while True:
        found = _TAG.search(html, at)
        if not stack[-1][2]:
            held.append(html[at : found.start() if found else len(html)])
        if not found:
            yield from block()
            return
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if tag in _BLOCK:
            yield from block()
        elif tag == "br":
            held.append(" ")
        if found[1] or found[4]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag in _OPAQUE:
            if tag != "head":
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif tag not in _VOID:
            if tag in _BLOCK:
                _close_open(stack, tag)
            _, path, furniture, main = stack[-1]
            declared, name = _declared(tag, found[3] or found[6] or "", main)
            stack.append((tag, f"{path}/{name}", furniture or declared, main or tag in _MAIN))
        if tag in _BLOCK:
            place = stack[-1]


def _close_open(stack: list[tuple[str, str, bool, bool]], tag: str) -> None:
    """End the paragraph, or the item of the same kind, that a new block element ends."""
    ended = _CLOSED_BY_NEXT.get(tag, set()) | {"p"}
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] in ended:
            del stack[i:]
        elif stack[i][0] in _BLOCK:
            return


def main_text(html: str | None, furniture: set[str]) -> str:
    """The page's text without the branches of ``furniture``."""
    blocks = list(page_blocks(html or ""))
    if any(main for _, _, main in blocks):
        return "\n\n".join(text for _, text, main in blocks if main)
    return "\n\n".join(text for path, text, _ in blocks if path not in furniture)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, page, nodes): what the elements of each page hold, text or kinds of elements, and how
    often. ``page`` is a hash of the HTML; copies that a task has just met are left out."""
    node = pa.struct([("path", pa.string()), ("kind", pa.string()), ("held", pa.int64()), ("n", pa.int64())])
    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("nodes", pa.list_(node))])

    def rows():
        met: set[tuple[str, int]] = set()
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                page = _code(html or "")
                if (host, page) in met:
                    continue
                if len(met) >= 100_000:
                    met.clear()
                met.add((host, page))
                yield host, page, [(path, kind, _code(held), n) for (path, kind, held), n in _held(html or "").items()]

    yield from batches_of(rows(), schema, 500)


def _code(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _held(html: str) -> Counter:
    """How often each element (path, kind, held) of the page holds what."""
    seen: Counter = Counter()
    inner: dict[str, list[str]] = {}
    for path, text, _ in page_blocks(html):
        seen[path, "content", text] += 1
        parent, _, name = path.rpartition("/")
        inner.setdefault(parent, []).append(name)
    for path, names in inner.items():
        seen[path, "presentation", " ".join(names)] += 1
    return seen


def site_furniture(pages: DataFrame) -> DataFrame:
    """(host, furniture): the paths of each site's branches of low importance. ``pages`` has the
    columns host and html."""
    held = pages.filter("host IS NOT NULL").mapInArrow(_nodes, "host string, page long, nodes array<struct<path:string,kind:string,held:long,n:long>>")
    distinct = held.dropDuplicates(["host", "page"]).select("host", F.inline("nodes"))
    counts = distinct.groupBy("host", "path", "kind", "held").agg(F.sum("n").alias("n"))
    total = F.sum("n")
    entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
    importance = staged(counts.groupBy("host", "path", "kind").agg(total.alias("n"), entropy.alias("importance")).filter(F.col("n") >= FEWEST), "style-tree")
    content = importance.filter("kind = 'content'").withColumn("parent", F.regexp_replace("path", "/[^/]*$", ""))
    around = importance.filter("kind = 'presentation'").select("host", F.col("path").alias("parent"), F.col("importance").alias("around"))
    low = content.join(around, ["host", "parent"], "left").filter((F.col("importance") < LEAST_IMPORTANCE) & (F.coalesce("around", F.lit(0.0)) < LEAST_IMPORTANCE))
    return low.groupBy("host").agg(F.collect_set("path").alias("furniture"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def rows():
        for batch in batches:
            for r in batch.to_pylist():
                yield r["key"], r["url"], main_text(r["html"], set(r["furniture"] or ()))

    yield from batches_of(rows(), schema, 500)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(``key``, ``url``, ``text``) for each page."""
    read = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"))
    read = read.withColumn("host", F.when(F.col("host") != "", F.col("host")))
    # A site can have most of the pages, so they are spread over copies of its short list.
    furniture = site_furniture(read.select("host", "html")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = read.withColumn("salt", F.pmod(F.xxhash64("key", "url"), F.lit(SALTS)).cast("int"))
    joined = salted.join(furniture, ["host", "salt"], "left")
    return joined.select("key", "url", "html", "furniture").mapInArrow(_extract, "key long, url string, text string").withColumnsRenamed({"key": key, "url": url})
