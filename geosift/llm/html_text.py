"""Main text of web pages, by removing what a site repeats around it.

Every element around the article, and every box in it, is hashed with all it holds.
A subtree that recurs on many pages of one host is part of the site's template, and
is deleted from those pages.  Elements whose tag or class name says that they are not main
text (menus, adverts, forms, comments) go as well, so that the few pages of a
small site, whose templates cannot be counted, come out clean too.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm.common import table
from geosift.session import checkpoint

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|select)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*)>|<[a-z/!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""",
    re.I | re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
#: Start tags that end an open paragraph, and those that end an open element beside them.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr
    main nav ol p pre section table ul""".split())
SIBLINGS = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"),
            "td": ("td", "th", "p"), "th": ("td", "th", "p")}
CONTENT = frozenset(["article", "main"])
#: Elements that can hold a notice or an advert inside an article; a paragraph that recurs there is the article's own.
BOXES = frozenset("div section aside table ul ol dl figure fieldset center".split())
#: Elements that never hold main text, and words of a class, id or role that say so.
ASIDE_TAGS = frozenset("nav footer aside form dialog menu button head".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar
    social sponsor sponsored subscribe""".split())


class Open:
    """An element that has not ended yet."""
    __slots__ = ("tag", "name", "first", "inside", "aside", "wrapper", "held")

    def __init__(self, tag: str, name: str, first: int, inside: bool, aside: bool, wrapper: bool):
        self.tag, self.name, self.first, self.inside, self.aside = tag, name, first, inside, aside
        self.wrapper, self.held = wrapper, False


def read_page(html: str) -> tuple[list[str], list[tuple[int, int, int, bool]]]:
    """The blocks of text of a page, and (hash, first block, end, inside) of each element that may be template.

    Blocks inside elements that are aside by their tag or class name are left out of the text: they are empty.
    A class name, or a form, does not put aside what holds the main text: the longest ``article``, or else
    ``main``, or else an ``h1``.  No element that holds an ``article``, ``main`` or ``h1`` is template, and of
    those ``inside`` an ``article`` or ``main`` only boxes can be.
    """
    blocks: list[str] = []
    asides: list[tuple[int, int, bool]] = []
    subtrees: list[tuple[int, int, int, bool]] = []
    cores: dict[str, list[tuple[int, int]]] = {"article": [], "main": [], "h1": []}
    parts: list[str] = []
    stack = [Open("", "", 0, False, False, False)]

    def flush() -> None:
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                blocks.append(text)
            parts.clear()

    def close() -> None:
        e = stack.pop()
        if e.tag in INLINE:
            return
        flush()
        if e.aside:
            asides.append((e.first, len(blocks), e.wrapper))
        if e.tag in cores and len(blocks) > e.first:
            cores[e.tag].append((e.first, len(blocks)))
        if e.held or e.tag in cores:
            stack[-1].held = True
        elif (not e.inside or e.tag in BOXES) and len(blocks) > e.first:
            subtrees.append((hash_of(e.tag, e.name, blocks[e.first:]), e.first, len(blocks), e.inside))

    def block() -> int:
        return next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag not in INLINE)

    for m in TOKEN.finditer(html):
        if m["text"]:
            parts.append(m["text"])
        elif m["tag"]:
            tag = m["tag"].lower()
            if m["end"]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                while at and len(stack) > at:
                    close()
                continue
            if tag == "br":
                parts.append(" ")
            elif tag not in INLINE:
                ended = SIBLINGS.get(tag) or (("p",) if tag in ENDS_PARAGRAPH else ())
                while ended and stack[at := block()].tag in ended:
                    while len(stack) > at:
                        close()
                flush()
            if tag not in VOID:
                inside = stack[-1].inside or tag in CONTENT
                name = " ".join(x.strip("\"'") for x in NAMES.findall(m["attributes"])).lower() if m["attributes"] else ""
                by_tag = tag in ASIDE_TAGS or (tag == "header" and not inside)
                aside = by_tag or (
                    name != "" and tag not in ("html", "body") and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", name)))
                stack.append(Open(tag, name, len(blocks), inside, aside, not by_tag or tag == "form"))
    while len(stack) > 1:
        close()
    flush()
    size = lambda core: sum(map(len, blocks[core[0]:core[1]]))
    core = [max(cores["article"], key=size)] if cores["article"] else cores["main"] or cores["h1"]
    for a, b, _ in [x for x in asides if not (x[2] and any(x[0] <= c and d <= x[1] for c, d in core))]:
        blocks[a:b] = [""] * (b - a)
    return blocks, subtrees


def hash_of(tag: str, name: str, blocks: list[str]) -> int:
    """A signed 64-bit hash of an element: its tag, its class, id and role, and the text under it."""
    from xxhash import xxh64_intdigest

    return xxh64_intdigest("\n".join([tag, name, *blocks]).encode("utf-8", "surrogatepass")) - (1 << 63)


def main_text(html: str, template: set[int]) -> str:
    """The text of a page without its template: subtrees whose hash is in ``template``.

    Where they make up most of an article, other pages are copies of this one, and the article stays whole.
    """
    blocks, subtrees = read_page(html)
    found = [s for s in subtrees if s[0] in template] if template else []
    for inside in (False, True):
        places = {i for _, a, b, within in found if within == inside for i in range(a, b)}
        if inside and 2 * sum(len(blocks[i]) for i in places) > sum(map(len, blocks)):
            break
        for i in places:
            blocks[i] = ""
    return "\n".join(filter(None, blocks))


def extract_text(pages: DataFrame, min_pages: int = 5, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every page: its blocks of main text, each on a line.

    A subtree is template if at least ``min_pages`` pages of the host have it.  Only hashes are counted and
    joined; a page's html moves only where many pages have template subtrees.  Null html gives an empty text.  A
    null URL is a host of its own.  Rows that repeat an id count as one page.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))).alias("host")

    def subtrees(batches):
        for batch in batches:
            rows = [(page, host, found) for page, host, html in zip(*(c.to_pylist() for c in batch.columns))
                    for found in {s[0] for s in read_page(html or "")[1]}]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (zip(*rows) if rows else [()] * 3)],
                                             ["page", "host", "found"])

    seen = checkpoint(pages.select(F.col("page_id").cast("long"), host, "html").mapInArrow(
        subtrees, "page long, host long, found long"))
    recurring = checkpoint(seen.groupBy("host", "found").count().where(F.col("count") >= min_pages))
    template = checkpoint(seen.join(recurring, ["host", "found"]).groupBy("page").agg(F.collect_set("found").alias("template")))

    def clean(batches):
        for batch in batches:
            html, template = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            texts = [main_text(h or "", set(t or ())) for h, t in zip(html, template)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    fields = pages.schema
    return pages.join(template, F.col("page_id").cast("long") == F.col("page"), "left").select(
        "page_id", "url", "html", "template").mapInArrow(
        clean, f"page_id {fields['page_id'].dataType.simpleString()}, url string, text string").select(
        F.col("page_id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, tables_dir, "pages"))
