"""Extract the main text of web pages as a maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score one, tags score
below zero, and one linear scan finds the contiguous region with the highest
total: running text wins, link lists and form fields lose. How much a tag
costs, and which elements hold only boilerplate, is learned from pages whose
authors marked the article: a tag costs the more, the more often it stands
outside of one.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.sources.tables import read_table

LABELLED_PAGES = 20_000  # about so many marked pages are used to learn the weights
TAG_COST = 2.0  # of a tag that never occurs in an article
ARTICLE_TAGS = ("article", "main")
# Elements and words of class or id attributes that hold boilerplate unless marked pages
# show otherwise, and how many words of evidence that presumption is worth.
BOILERPLATE_TAGS = ("nav", "header", "footer", "aside", "form", "menu", "dialog", "button",
                    "select", "noscript", "template", "iframe", "svg")
BOILERPLATE_NAMES = ("ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment",
                     "comments", "consent", "cookie", "footer", "menu", "nav", "navbar",
                     "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
                     "sidebar", "social", "sponsored", "subscribe", "widget")
PRESUMED_WORDS = 50
INLINE_TAGS = frozenset((
    "a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr").split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Many end tags may be left out. These start tags end an open paragraph.
PARAGRAPH_ENDS = frozenset((
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search "
    "section summary table ul").split())
_CELLS = ("table", "td", "th", "caption", "button", "object", "template")
_ROWS = ("thead", "tbody", "tfoot", "tr")
# These end open elements of the first kind, unless one of the second is open within them.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")),
    "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)), **{tag: (_ROWS, ("table",)) for tag in _ROWS[:3]},
    "option": (("option",), ("select",)), "optgroup": (("option", "optgroup"), ("select",))}
# Elements that hold a text as a whole, in which the best region is widened.
TEXT_HOLDERS = (*ARTICLE_TAGS, "section", "div", "td")
CONTENT_TAGS = ("html", "body", *ARTICLE_TAGS)  # never boilerplate, nor is what holds them

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^\"'>])*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                    re.IGNORECASE)


def _names(tag: str, attributes: str) -> list[str]:
    """What may tell an element's role: its tag, and the words of its class, id and role."""
    if "=" not in attributes:
        return [tag]
    words = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
    return [tag, *("." + w for w in re.findall(r"[a-z0-9]+", words))]


def read_markup(page: str) -> Iterator[tuple[str, str, str, str]]:
    """``(text before, tag, "/" if it closes, attributes)`` in page order.

    Comments, scripts, styles and broken tags count as nothing (an empty tag).
    """
    at = 0
    for m in _MARKUP.finditer(page):
        yield page[at:m.start()], (m["tag"] or "").lower(), m["close"] or "", m["attributes"] or ""
        at = m.end()
    yield page[at:], "", "", ""


def element_ends(markup: list[tuple[str, str, str, str]]) -> tuple[dict[int, int], set[int]]:
    """``{place of a start tag: place of the tag that ends its element}``, and content's places.

    An element ends at its end tag, at that of an element around it, or at a
    start tag that implies its end. The second result has the start tags of
    ``CONTENT_TAGS`` and of all elements that hold one; an article within an
    article, such as a comment, doesn't count.
    """
    ends: dict[int, int] = {}
    content: set[int] = set()
    opened: list[int] = []
    depths: dict[str, list[int]] = defaultdict(list)  # of open elements by tag, "" for blocks

    def last(*tags: str) -> int:
        return max((depths[t][-1] for t in tags if depths[t]), default=-1)

    def end_from(depth: int, at: int) -> None:
        while len(opened) > depth:
            start = opened.pop()
            ends[start] = at
            tag = markup[start][1]
            depths[tag].pop()
            if tag not in INLINE_TAGS:
                depths[""].pop()

    for at, (_, tag, close, _) in enumerate(markup):
        if not tag:
            continue
        if close:
            # The end tag of an inline element doesn't end blocks within it.
            if last(tag) > (last("") if tag in INLINE_TAGS else -1):
                end_from(last(tag), at)
            continue
        if tag in PARAGRAPH_ENDS and last("p") > last(*_CELLS):
            end_from(last("p"), at)
        if tag in IMPLIED_ENDS:
            ended, around = IMPLIED_ENDS[tag]
            while last(*ended) > last(*around):
                end_from(last(*ended), at)
        if tag in VOID_TAGS:
            continue
        nested = tag == "article" and bool(depths[tag])
        depths[tag].append(len(opened))
        if tag not in INLINE_TAGS:
            depths[""].append(len(opened))
        opened.append(at)
        if tag in CONTENT_TAGS and not nested:
            for start in reversed(opened):
                if start in content:
                    break
                content.add(start)
    return ends, content


def count_marked(page: str) -> Counter:
    """``(name, inside an article) -> uses`` of one page; empty unless one article is marked.

    Tags count by occurrence, names of elements that hold text by their words.
    """
    counts: Counter = Counter()
    article = next((t for t in ARTICLE_TAGS
                    if len(re.findall(rf"<{t}[\s>]", page, re.IGNORECASE)) == 1), None)
    if article is None:
        return counts
    inside, open_elements = False, []
    for text, tag, close, attributes in read_markup(page):
        words = len(text.split())
        for _, names in open_elements if words else ():
            for name in names:
                counts["in " + name, inside] += words
        if tag == article:
            inside = not close
        elif tag:
            counts[tag, inside] += 1
            if close:
                for i in range(len(open_elements) - 1, -1, -1):
                    if open_elements[i][0] == tag:
                        del open_elements[i:]
                        break
            elif tag not in VOID_TAGS:
                names = [n for n in _names(tag, attributes) if n[0] == "." or n in BOILERPLATE_TAGS]
                if names:
                    open_elements.append((tag, names))
    return counts


class ContentWeights:
    """Tag costs and boilerplate names from ``{(name, inside): uses}``."""

    def __init__(self, counts: dict[tuple[str, bool], int]):
        presumed = {f"in {n}" for n in BOILERPLATE_TAGS} | {f"in .{n}" for n in BOILERPLATE_NAMES}
        self.costs: dict[str, float] = {}
        self.boilerplate: set[str] = set()
        for name in {n for n, _ in counts} | presumed:
            within, outside = counts.get((name, True), 0), counts.get((name, False), 0)
            if not name.startswith("in "):
                self.costs[name] = TAG_COST * outside / (within + outside)
            elif 4 * within < outside + PRESUMED_WORDS * (name in presumed):
                self.boilerplate.add(name[3:])

    def main_text(self, page: str) -> str:
        """The text of the element that holds the best region, without boilerplate in it."""
        parts: list[str] = []  # texts and breaks of the page, boilerplate left out
        places: list[int] = []  # where in the markup each of them stands
        best, best_span = 0.0, (0, 0)
        score, start = 0.0, 0
        markup = list(read_markup(page))
        ends, content = element_ends(markup)
        skipped, end = "", -1  # the last boilerplate element, and the place of the tag that ends it
        for at, (text, tag, close, attributes) in enumerate(markup):
            if text and at > end:
                parts.append(text)
                places.append(at)
                words = len(text.split())
                if words:
                    score += words
                    if score > best:
                        best, best_span = score, (start, len(parts))
            if not tag:
                continue
            if at < end or at == end and close and tag == skipped:
                continue
            if tag not in INLINE_TAGS:
                parts.append(" ")
                places.append(at)
            score -= self.costs.get(tag, TAG_COST / 2)
            if score <= 0:
                score, start = 0.0, len(parts)
            if (not close and tag not in VOID_TAGS and at not in content
                    and not self.boilerplate.isdisjoint(_names(tag, attributes))):
                skipped, end = tag, ends.get(at, len(markup))
        if best:
            first, last = places[best_span[0]], places[best_span[1] - 1]
            around = [s for s, end in ends.items() if s < first and last <= end
                      and markup[s][1] in TEXT_HOLDERS]
            # The article, where one is marked; else the innermost element.
            marked = [s for s in around if markup[s][1] in ARTICLE_TAGS and s in content]
            holder = max(marked or around, default=None)
            if holder is not None:
                best_span = (bisect_right(places, holder), bisect_right(places, ends[holder]))
        return " ".join(html.unescape("".join(parts[slice(*best_span)])).split())


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter = Counter()
    for batch in batches:
        for page in batch.column(0).to_pylist():
            total.update(count_marked(page or ""))
    yield pa.RecordBatch.from_arrays(
        [pa.array([n for n, _ in total], pa.string()), pa.array([i for _, i in total], pa.bool_()),
         pa.array(list(total.values()), pa.int64())], names=["name", "inside", "uses"])


def learn_weights(pages: DataFrame, most_pages: int = LABELLED_PAGES) -> ContentWeights:
    """Learn from about ``most_pages`` pages with a marked article, drawn by a hash of the page."""
    marked = pages.select("html").where(F.lower("html").rlike(r"<(?:article|main)[\s>]"))
    share = min(1.0, most_pages / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = (drawn.mapInArrow(_count_batches, "name string, inside boolean, uses long")
              .groupBy("name", "inside").agg(F.sum("uses").alias("uses")).collect())
    return ContentWeights({(r.name, r.inside): r.uses for r in counts})


def _extract_batches(batches: Iterator[pa.RecordBatch], weights: ContentWeights
                     ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [weights.main_text(page or "") for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
            names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages``.

    Character references are decoded and white space becomes single spaces.
    The text is empty for a null or empty page and where no region has text.
    """
    rows = pages.select("page_id", "url", "html")
    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("page_id", "url")]
    return rows.mapInArrow(partial(_extract_batches, weights=weights),
                           ", ".join([*kinds, "text string"]))


def extract_main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all ``pages``."""
    pages = read_table(spark, data_dir, "pages")
    return (extract_main_text(pages, learn_weights(pages))
            .withColumn("n_chars", F.length("text").cast("long")))
