"""Main text of web pages by wrappers inferred from pages of the same host.

Pages of a host come from few templates. What its pages have in common is its
wrapper: slots, each a path of elements, whose texts are the same on many pages or
vary. Each page gives a row for every block with its path and a mark of its text;
these rows are counted by path and text, so a host with most pages takes no more
room in any task than others.

The wrapper tells where a host keeps its article: in an ``article`` or ``main``
element, or else in the part that holds most of the text that varies. Inside it,
blocks whose text stands on many pages beside other texts belong to the template.
Blocks on the same path with another text stay.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.common import in_pieces, written

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end a block of text. Others don't, unless they hold one of these and are not INLINE.
BLOCK = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul".split())
#: Elements nested deeper count as parts of the one at this depth.
DEEPEST = 200
#: Blocks of running text: never a container of the article, nor dropped for being the same on all pages.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre figcaption caption #run".split())
#: An element that starts closes these open ones.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ASIDE_TAGS = frozenset("head nav footer aside button select dialog menu svg object".split()) | RAW
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright discussion disqus footer gdpr "
    "legal login masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo promotion recommended related "
    "reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Those that are subjects of articles too, as in ``<section id="discussion">``.
SUBJECTS = frozenset("advertising banner comment consent cookies copyright discussion legal menu navigation notice notices notification promotion related reply search share sharing social subscription".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A text belongs to the template if it stands in so many different surroundings, in half of those with a block on its path, and on a thousandth of a host's pages.
TEMPLATE_PAGES = 3
#: The part with the article has this share of the varying text beside it.
MOST = 0.7
#: A block of a page: ``kind`` is 0 for article, 1 for main, 2 for other containers, 3 for the rest; ``part`` is 1 if a template may have it.
SLOT = "host string, path long, up long, kind int, part int, mark long, outer long, first int, length long"


@dataclass
class Element:
    """An element of a page; children are elements and texts.

    ``named`` tells that its names hint at a part beside the article: 2 clearly, 1 if they can be a subject;
    ``remark`` that they hint at a reader's comment. ``measure`` sets the rest.
    """

    label: str
    aside: bool = False
    children: list = field(default_factory=list)
    named: int = 0
    remark: bool = False
    inline: bool = False
    path: int = 0
    mark: int | None = None
    own: int = 0
    own_mark: int = 0

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]


def _hint(tag: str, names: set[str], anchor: set[str]) -> int:
    """How clearly class and role (``names``) and id (``anchor``) hint at a part beside the article.

    Some sites wrap whole pages in a form, so a form is a hint too.
    """
    if tag == "form":
        return 2
    if tag in INLINE or tag in HEADINGS or tag in ("html", "body", "article", "main"):
        return 0
    if tag in TEXTUAL:
        anchor = set()  # the target of a link
    if names & ASIDE_WORDS - SUBJECTS or ("header" in names | anchor and not (names | anchor) & {"article", "post", "entry", "story"}):
        return 2
    if anchor & ASIDE_WORDS - SUBJECTS and anchor <= ASIDE_WORDS | {"area", "bar", "box", "list", "section", "wrapper"}:
        return 2
    return int(bool((names | anchor) & ASIDE_WORDS))


def _element(tag: str, attributes: str, in_article: bool) -> Element:
    names, anchor, hidden = set(), set(), False
    for name, *values in ATTRIBUTE.findall(attributes) if attributes.strip("/ ") else ():
        value = "".join(values).lower()
        if name.lower() == "hidden" or (name.lower() == "aria-hidden" and value == "true"):
            hidden = True
        else:
            (anchor if name.lower() == "id" else names).update(re.findall(r"[a-z]+", value))
    aside = hidden or tag in ASIDE_TAGS or (tag == "header" and not in_article)
    remark = bool((names | anchor) & {"comment", "comments", "reply"})
    return Element(".".join([tag, *sorted(names)]), aside, named=_hint(tag, names, anchor), remark=remark, inline=tag not in BLOCK)  # ids differ from page to page


def settle(page: Element) -> Element:
    """Make named parts asides unless they hold the article or a section of it.

    A part stays if the largest ``article`` or ``main`` is in it, if it has the title,
    or if it is the largest one and has more text than all that no name hints at. One
    named like a subject also stays if it has a heading and mostly running text.
    """
    parts: list[tuple[Element, tuple[Element, ...], int, bool]] = []
    places: list[tuple[bool, int, int, Element, tuple[Element, ...]]] = []

    def weigh(node: Element, above: tuple[Element, ...]) -> tuple[int, int, int, set[str]]:
        """Text outside named parts, all text, text in links, and the headings."""
        place = node.tag in ("article", "main") and not node.remark
        inside = (*above, node) if node.named or place else above
        own = whole = linked = 0
        headings = {node.tag} & HEADINGS
        for child in node.children:
            if isinstance(child, str):
                own, whole = own + len(child.strip()), whole + len(child.strip())
            elif not child.aside:
                text, every, links, titles = weigh(child, inside)
                own += 0 if child.named else text
                whole, linked = whole + every, linked + (every if child.tag == "a" else links)
                headings |= titles
        if node.named == 1 and headings and 2 * own > whole and 2 * linked < whole:
            node.named = 0
        if node.named:
            parts.append((node, above, own, "h1" in headings))
        if place and whole:
            places.append((node.tag == "article", whole, own, node, above))
        return own, whole, linked, headings

    outside = weigh(page, ())[0]
    if not parts:
        return page
    kept: list[Element] = []
    candidates = parts
    if places:
        _, _, outside, article, above = max(places, key=lambda p: p[:2])
        kept += above
        candidates = [p for p in parts if any(e is article for e in p[1])]
    largest = max(candidates, key=lambda p: p[2], default=None)
    for part in candidates:
        if part[3] or (part is largest and part[2] > outside):
            kept += (part[0], *part[1])
    for element in kept:
        element.named = 0
    for element, *_ in parts:
        element.aside = element.aside or element.named > 0
    return page


def parse(html: str) -> Element:
    """The elements of a page; end tags that are missing or too many do no harm."""
    root = Element("html")
    stack, beyond, at = [root], [], 0  # beyond: open tags deeper than DEEPEST
    while at < len(html):
        found = TAG.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            stack[-1].children.append(unescape(text))
        if not found:
            break
        at = found.end()
        end, tag = found[1], (found[2] or "").lower()
        if not tag or tag == "html":
            continue
        if end and tag in beyond:
            del beyond[len(beyond) - 1 - beyond[::-1].index(tag) :]
            continue
        if end:
            place = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if place:
                del stack[place:]
            continue
        if tag in BLOCK and tag not in EMPTY:
            place = next((k for k in range(len(stack) - 1, 0, -1) if not stack[k].inline), 0)
            if stack[place].tag == "p" or stack[place].tag in CLOSES.get(tag, ()):
                del stack[place:]
                if tag == "tr" and stack[-1].tag == "tr":
                    stack.pop()
        element = _element(tag, found[3], any(e.tag in ("article", "main") for e in stack))
        stack[-1].children.append(element)
        if tag in BLOCK and tag not in EMPTY:
            for holder in reversed(stack):
                if not holder.inline:
                    break
                holder.inline = holder.tag in INLINE
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif tag not in EMPTY and len(stack) < DEEPEST:
            stack.append(element)
        elif tag not in EMPTY:
            beyond.append(tag)
    return root


def blocks(element: Element) -> list[str]:
    """Texts of the blocks of an element in page order, white space as it is."""
    out = [""]

    def walk(node: Element) -> None:
        for child in node.children:
            if isinstance(child, str):
                out[-1] += child
            elif not child.aside:
                if child.inline:
                    walk(child)
                else:
                    out.append("")
                    walk(child)
                    out.append("")

    walk(element)
    return out


def joined(texts: list[str]) -> str:
    return " ".join(" ".join(texts).split())


def _parts(element: Element) -> list[Element]:
    return [c for c in element.children if isinstance(c, Element) and not c.inline and c.tag not in EMPTY]


def measure(element: Element, path: int = 0) -> Element:
    """Set the path, the text mark, and length and mark of the own text of all blocks."""
    text, marks = [], []
    for child in element.children:
        if isinstance(child, str):
            text.append(child)
        elif child.inline:
            if not child.aside:
                text.append(joined(blocks(child)))
        elif child.tag not in EMPTY and not child.aside:
            marks.append(measure(child, zlib.crc32(f"/{child.label}".encode(), path)).mark)
    own = joined(text)
    element.path, element.own, element.own_mark = path, len(own), zlib.crc32(own.encode())
    element.mark = zlib.crc32(f"{own}|{marks}".encode()) if own or any(marks) else 0
    return element


def slots(page: Element) -> list[tuple[int, ...]]:
    """The blocks of a page after ``measure`` and ``settle``, as in SLOT without the host."""
    rows: list[tuple[int, ...]] = []

    def walk(node: Element, up: int, outer: int, first: int) -> tuple[int, bool]:
        length, article, seen = node.own, node.tag in ("article", "main"), set()
        parts = [] if node.aside else [c for c in _parts(node) if c.mark is not None]
        for child in parts:
            inner, found = walk(child, node.path, node.mark, int(child.path not in seen))
            seen.add(child.path)
            length, article = length + inner, article or found
        if parts and node.own:
            rows.append((zlib.crc32(b"/#run", node.path), node.path, 3, 0, node.own_mark, node.mark, 1, node.own))
        length = 0 if node.aside else length
        kind = 3 if node.aside or node.tag in TEXTUAL else 0 if node.tag == "article" else 1 if node.tag == "main" else 2 if parts else 3
        rows.append((node.path, up, kind, int(node.tag not in TEXTUAL and not article and node.mark != 0), node.mark, outer, first, length))
        return length, article

    walk(page, -1, page.mark, 1)
    return rows


def _without_template(element: Element, fixed: frozenset[tuple[int, int]]) -> None:
    for child in _parts(element):
        if (child.path, child.mark) in fixed:
            child.aside = True
        elif not child.aside:
            _without_template(child, fixed)


def _all(element: Element) -> Iterator[Element]:
    """The element and all in it that is no aside, each before what it holds."""
    yield element
    for child in element.children:
        if isinstance(child, Element) and not child.aside:
            yield from _all(child)


def article_of(page: Element) -> Element:
    """Where a page without a wrapper has its article."""
    size = lambda e: len(joined(blocks(e)))
    for tag in ("article", "main"):
        if found := max((e for e in _all(page) if e.tag == tag), key=size, default=None):
            if size(found):
                return found
    while True:
        parts = [c for c in _parts(page) if not c.aside]
        largest = max(parts, key=size, default=None)
        if largest is None or largest.tag in TEXTUAL or not _parts(largest) or size(largest) < MOST * size(page):
            return page
        page = largest


@lru_cache(maxsize=4096)
def _rule(value: str) -> tuple[int, frozenset[tuple[int, int]]]:
    """The path of the article and the template's blocks."""
    rule = json.loads(value)
    steps, at = {s["up"]: s["path"] for s in rule["steps"]}, 0
    while at in steps:
        at = steps.pop(at)
    return rule.get("article", at), frozenset((f["path"], f["mark"]) for f in rule["fixed"])


def main_text(html: str, rule: str | None) -> str:
    """The article of a page under its host's rule; a page of another shape is read by its own."""
    if rule:
        path, fixed = _rule(rule)
        page = measure(parse(html))
        _without_template(page, fixed)
        found: list[str] = []
        waiting = [settle(page)]
        while waiting:
            node = waiting.pop()
            if node.path == path and node.mark is not None:
                found[:0] = blocks(node)
            else:
                waiting += [c for c in _parts(node) if not c.aside]
        if text := joined(found):
            return text
    page = settle(parse(html))
    return joined(blocks(article_of(page))) or joined(blocks(page))


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SLOT.split(", ")]
    types = [pa.int32() if c.endswith("int") else pa.int64() for c in SLOT.split(", ")[1:]]
    for batch in in_pieces(batches, "html"):
        hosts, rows = [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            own = slots(settle(measure(parse(html))))
            hosts += [host] * len(own)
            rows += own
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *columns], names)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host and rule (JSON: path of the article, or steps to it, and the template's blocks) of every host of ``pages`` (host, html); neither is null."""
    same = [F.max("up").alias("up"), F.min("kind").alias("kind"), F.min("part").alias("part"), F.sum("length").alias("length")]
    found = pages.select("host", "html").mapInArrow(_slots, SLOT).groupBy("host", "path", "mark", "outer").agg(*same, F.max("first").alias("first"))
    texts = written(found.groupBy("host", "path", "mark").agg(*same, F.sum("first").alias("first"), F.count("*").alias("places")), "slots")
    paths = texts.groupBy("host", "path").agg(F.max("up").alias("up"), F.min("kind").alias("kind"), F.sum("first").alias("all_places"), F.sum("length").alias("length"))
    hosts = paths.where("path = 0").select("host", F.col("all_places").alias("pages"), F.col("length").alias("whole"))
    fixed = (texts.where(F.col("places") >= TEMPLATE_PAGES).select("host", "path", "mark", "part", "places", F.col("length").alias("fixed"))
             .join(paths.select("host", "path", "all_places"), ["host", "path"]).where("2 * places >= all_places").join(hosts, "host").where("1000 * places >= pages"))
    varying = (paths.join(fixed.groupBy("host", "path").agg(F.sum("fixed").alias("fixed")), ["host", "path"], "left")
               .select("host", "path", "up", "kind", (F.col("length") - F.coalesce("fixed", F.lit(0))).alias("length")).where("length > 0"))
    beside = varying.groupBy("host", "up").agg(F.sum("length").alias("beside"))
    steps = varying.where("kind < 3").join(beside, ["host", "up"]).where(F.col("length") >= MOST * F.col("beside")).join(hosts, "host").where("100 * length >= whole")
    # few rows of each host are left: parts with a hundredth of its text, and texts on a thousandth of its pages
    step, block = "struct<up: long, path: long>", "struct<path: long, mark: long>"
    article = "struct<article: boolean, length: long, path: long>"
    none = lambda kind: F.lit(None).cast(kind)
    rows = (hosts.select("host", none(article).alias("article"), none(step).alias("step"), none(block).alias("block"))
            .union(paths.where("kind < 2 and length > 0").select("host", F.struct((F.col("kind") == 0).alias("article"), "length", "path"), none(step), none(block)))
            .union(steps.select("host", none(article), F.struct("up", "path"), none(block)))
            .union(fixed.where("part = 1").select("host", none(article), none(step), F.struct("path", "mark"))))
    rules = rows.groupBy("host").agg(F.max("article").alias("article"), F.collect_list("step").alias("steps"), F.collect_list("block").alias("fixed"))
    return rules.select("host", F.to_json(F.struct(F.col("article.path").alias("article"), "steps", F.array_sort("fixed").alias("fixed"))).alias("rule"))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, "html"):
        texts = [main_text(h, r) for h, r in zip(batch.column("html").to_pylist(), batch.column("rule").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Null and empty pages give an empty text. Pages without a host in their url are
    read by their own shape.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#:]+)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url"), host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    rules = written(infer_wrappers(rows.where("host != '' and html != ''")).withColumnRenamed("host", "of"), "wrapper-rules")
    return rows.join(rules, F.col("host") == F.col("of"), "left").select("page_id", "url", "html", "rule").mapInArrow(_extracted, "page_id long, url string, text string")
