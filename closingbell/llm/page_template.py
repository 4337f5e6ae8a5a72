"""Main text of web pages by template deduction from the pages of each host.

A page is a sequence of tokens: its tags and its blocks of text. Tokens that occur equally often in
each page of a host, that is with the same occurrence vector, form an equivalence class if enough pages
hold them. A class is valid if its tokens come in one order on its pages and lie in the same gap of the
class around them, but for a few odd pages; the valid classes, nested, are the host's template. What the template does not fix are its
slots, and the main text is the slots outside menus, forms, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.common import add_columns, map_batches, small
from closingbell.sources.tables import stage

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*(?<=/)>"  # an empty drawing
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|select|object)(?=[\s/>]|\Z)(?:\"[^\"]*\"|'[^']*'|[^>\"'])*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|</[^>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|\b(hidden)\b", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold main text, and words in class, id and role that say the same of others.
ASIDE = frozenset("head nav footer aside form button menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs captcha comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification overlay pagination popup promo "
    "promotion recommended related replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# "has-sidebar" describes the element around the sidebar
ABOUT_OTHERS = frozenset("has with no without is not".split())
WHOLE = frozenset("html body main article".split())
# Such elements often hold articles of their own, which are not the page's.
OTHER_ARTICLES = frozenset("comment comments disqus promo recommended related replies reply sponsored".split())
# How surely an element lies aside: by a word in its attributes or as a form, which may enclose a whole page, or in any case.
MARKED, ASIDE_ANYWAY = 1, 2


@dataclass(frozen=True)
class Page:
    """``tokens`` in page order; ``blocks`` has the text, token number and region of each text block."""

    tokens: list[int]
    blocks: list[tuple[str, int, str]]


def _aside(tag: str, attributes: str, inside_main: bool) -> tuple[int, bool]:
    """How surely an element lies aside, and whether it may hold articles that are not the page's."""
    if tag in ASIDE and tag != "form" or tag == "header" and not inside_main:
        return ASIDE_ANYWAY, False
    marked, others = int(tag == "form"), False
    if tag in WHOLE and tag != "article" or not attributes.strip():
        return marked, False
    for name, a, b, c, hidden in ATTRIBUTE.findall(attributes):
        value = a or b or c
        if hidden or name.lower() == "aria-hidden" and value == "true" or name.lower() == "style" and "display:none" in value.replace(" ", ""):
            return ASIDE_ANYWAY, False
        if name.lower() in ("class", "id", "role"):
            for part in value.split():
                words = [w.lower() for w in WORD.findall(part)]
                if words and words[0] not in ABOUT_OTHERS and not ASIDE_WORDS.isdisjoint(words):
                    marked, others = MARKED, others or not OTHER_ARTICLES.isdisjoint(words)
    return marked, others


def read_page(html: str | None) -> Page:
    """The tokens and text blocks of a page. Elements left open end with the one around them, markup left open with the page.

    An element around the page's main or article element is not aside for a word in its attributes.
    """
    page, around = _read(html or "", frozenset())
    return _read(html or "", around)[0] if around else page


def _read(html: str, around: frozenset[int]) -> tuple[Page, frozenset[int]]:
    """The page, and where the marked elements start that enclose its main or article element; those in ``around`` count as unmarked."""
    tokens: list[int] = []
    blocks: list[tuple[str, int, str]] = []
    stack: list[tuple[str, int, bool]] = []  # tag, how surely it lies aside, lies in the article
    marks: list[tuple[int, bool] | None] = []  # start of each marked element of the stack, and whether it may hold other articles
    enclosing: dict[str, frozenset[int]] = {}
    held: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            aside, main = stack[-1][1:] if stack else (0, False)
            region = ("main" if main else "body", "marked", "aside")[aside]
            blocks.append((text, len(tokens), region))
            tokens.append(xxhash.xxh64_intdigest(text) >> 1)

    def leave(tag: str, within: frozenset[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == tag:
                del stack[i:], marks[i:]
                return
            if stack[i][0] in within:
                return

    end = 0
    for found in MARKUP.finditer(html):
        held.append(html[end : found.start()])
        end = found.end()
        closing, tag, attributes = found[2], (found[3] or "").lower(), found[4] or ""
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                held.append(" ")
            if closing or tag in VOID or not _aside(tag, attributes, True)[0]:
                if closing and any(t == tag and a for t, a, _ in stack[-1:]):
                    close_block()
                    stack.pop()
                    marks.pop()
                continue
        close_block()
        tokens.append(xxhash.xxh64_intdigest(f"<{closing}{tag}>") >> 1)
        if closing:
            leave(tag)
        elif tag not in VOID:
            if tag not in INLINE:
                leave("p", frozenset({"td", "th", "li", "div", "section", "article", "main", "body", "blockquote"}))
            if tag == "li":
                leave("li", frozenset({"ul", "ol", "menu"}))
            aside, main = stack[-1][1:] if stack else (0, False)
            own, others = _aside(tag, attributes, main)
            if found.start() in around:
                own = 0
            stack.append((tag, max(aside, own), main or tag in ("article", "main")))
            marks.append((found.start(), others) if own == MARKED else None)
            if tag in ("article", "main") and tag not in enclosing and stack[-1][1] < ASIDE_ANYWAY:
                marked = [m for m in marks if m]
                if tag == "main" or not any(holds_others for _, holds_others in marked):
                    enclosing[tag] = frozenset(start for start, _ in marked)
    held.append(html[end:])
    close_block()
    return Page(tokens, blocks), frozenset().union(*enclosing.values())


def main_text(page: Page, template: frozenset[int] = frozenset()) -> str:
    """The slots that hold main text, two line feeds apart.

    A page with an article gives that, another all that is not aside. If the template covers
    everything, as where a host has only copies of one page, its text counts as content. Where nothing
    else is left, the slots of elements that only a word in their attributes puts aside are the text.
    """
    for region in ("main", "body"):
        own = [(text, page.tokens[at]) for text, at, where in page.blocks if where == region]
        slots = [text for text, token in own if token not in template] or [text for text, _ in own]
        if slots:
            return "\n\n".join(slots)
    return "\n\n".join(text for text, at, where in page.blocks if where == "marked" and page.tokens[at] not in template)


def class_shapes(tokens: list[int], classes: dict[int, int], pages: dict[int, int]) -> list[tuple[int, int, int]]:
    """For each class on a page: its name, a hash of its tokens' order, and a hash of the gap it lies in.

    A class that occurs several times must repeat its order; its gap is what stands before it in
    the closest class around it that is on no fewer ``pages``, for a rarer one is not always there.
    """
    runs: dict[int, list[tuple[int, int]]] = {}
    for at, token in enumerate(tokens):
        if token in classes:
            runs.setdefault(classes[token], []).append((at, token))
    shapes = []
    spans = {name: (own[0][0], own[-1][0]) for name, own in runs.items()}
    for name, own in runs.items():
        order = [token for _, token in own]
        cycle = order[: len(set(order))]
        regular = order == cycle * (len(order) // len(cycle))
        first, last = spans[name]
        around = [n for n, (lo, hi) in spans.items() if n != name and lo < first and hi > last and pages[n] >= pages[name]]
        parent = min(around, key=lambda n: (spans[n][1] - spans[n][0], n), default=None)
        gap = None
        if parent is not None:
            before = [token for at, token in runs[parent] if at < first]
            after = [token for at, token in runs[parent] if at > last]
            gap = (parent, before[-1], after[0])
        shapes.append((name, xxhash.xxh64_intdigest(repr(cycle if regular else at)) >> 1, xxhash.xxh64_intdigest(repr(gap)) >> 1))
    return shapes


def host_templates(pages: DataFrame, least_pages: int = 8, support: float = 0.5, regular: float = 0.9) -> DataFrame:
    """The text tokens of each host's template: ``host`` and ``template``. ``pages`` has ``page_id, host, html``.

    Occurrence vectors are compared by a fingerprint that is built up page by page, so a host of
    any size is reduced before the shuffle. Hosts of fewer than ``least_pages`` pages have no template:
    there what is common to all pages may well be chance. Elsewhere a class needs that many pages and a
    share of ``support`` of the host's, and one shape on a share of ``regular`` of its own. Empty pages do not count.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page_id, host, html in zip(*(batch[c].to_pylist() for c in ("page_id", "host", "html")), strict=True):
                page = read_page(html)
                text = {page.tokens[at] for _, at, _ in page.blocks}
                rows += [
                    (host, token, xxhash.xxh64_intdigest(f"{page_id} {times}") >> 1, times, token in text) for token, times in Counter(page.tokens).items()
                ]
                if page.tokens:
                    rows.append((host, -1, 0, 1, False))  # counts the page itself
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "token", "part", "times", "is_text"])

    seen = map_batches(pages, occurrences, "host string, token long, part long, times long, is_text boolean")
    vectors = stage(
        seen.groupBy("host", "token")
        .agg(F.bit_xor("part").alias("vector"), F.count("*").alias("pages"), F.sum("times").alias("times"), F.max("is_text").alias("is_text"))
        .where(F.col("pages") >= least_pages),
        "page-vectors",
    )
    hosts = vectors.where("token = -1").select("host", F.col("pages").alias("all_pages"))
    frequent = vectors.where("token <> -1").join(hosts, "host").where(F.col("pages") >= F.col("all_pages") * support)
    named = frequent.select("host", "token", "is_text", "pages", F.xxhash64("vector", "pages", "times").alias("class"))
    # only hosts with some fixed text need their classes checked
    classes = stage(
        named.groupBy("host").agg(F.max("is_text").alias("any_text"), F.collect_list(F.struct("token", "class", "is_text", "pages")).alias("tokens")).where("any_text").drop("any_text"),
        "page-classes",
    )

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html, tokens in zip(*(batch[c].to_pylist() for c in ("host", "html", "tokens")), strict=True):
                classes, counts = {t["token"]: t["class"] for t in tokens}, {t["class"]: t["pages"] for t in tokens}
                rows += [(host, *shape) for shape in class_shapes(read_page(html).tokens, classes, counts)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "class", "order", "gap"])

    shaped = map_batches(pages.select("host", "html").join(small(classes, 2000), "host"), shapes, "host string, class long, order long, gap long")
    alike = shaped.groupBy("host", "class", "order", "gap").agg(F.count("*").alias("n"))
    valid = alike.groupBy("host", "class").agg((F.max("n") >= F.sum("n") * regular).alias("valid")).where("valid")
    text = classes.select("host", F.explode("tokens").alias("t")).select("host", "t.*").where("is_text")
    return text.join(valid, ["host", "class"]).groupBy("host").agg(F.collect_set("token").alias("template"))


def extract(pages: DataFrame, least_pages: int = 8) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; the text is empty where there is none.

    A null page is empty. Pages without a readable address count as one host. Character references are
    decoded once, white space inside a block becomes one space. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string"))
    templates = stage(host_templates(rows.select("page_id", "host", "html"), least_pages), "page-templates")

    def text(batch: pa.RecordBatch) -> list[pa.Array]:
        found = zip(batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True)
        return [pa.array([main_text(read_page(html), frozenset(template or ())) for html, template in found], pa.string())]

    found = add_columns(rows.join(small(templates, 500), "host", "left"), text, "text string")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
