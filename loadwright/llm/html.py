"""Main text of web pages, by the maximum-scoring stretch of each page.

A page becomes a sequence in which words score positive and tags negative. How
much depends on where they stood in labelled pages: tags that are common inside
articles cost little, those around menus and notices a lot. One pass finds the
contiguous stretch with the largest sum. Elements that cannot be part of an
article are taken out first: those of some tags, and those whose class, id or role
names a menu, an advert or the like. A name says nothing if the element holds
nearly all words of the page, if it only tells what the layout has (``no-sidebar``),
or if it is the anchor of a heading or paragraph.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages that the weights are learned from.
FIT_PAGES = 2000
#: What a tag costs that never stands in an article, in words.
TAG_COST = 4.0

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
#: Elements without text of the article.
OUTSIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "svg", "object",
           "dialog", "menu", "audio", "video", "canvas"}
#: Elements that are never taken out as a whole, nor with anything around them.
CONTENT = {"html", "body", "main", "article", "h1"}
#: Words in class, id or role that mark what surrounds an article.
SURROUNDING = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alerts?"
    r"|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related"
    r"|recommend\w*|trending|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager"
    r"|footer|masthead|toolbar|contentinfo|complementary|search)(?![a-z])", re.I)
#: Words that mark what readers wrote, which may be longer than the article.
REPLIES = re.compile(r"(?<![a-z])(?:comments?|commentlist|disqus|replies|respond)(?![a-z])", re.I)
#: Names that tell what a layout has or lacks.
LAYOUT = re.compile(r"(?<![\w-])(?:no|has|have|with|without|hide|show)[-_][\w-]+", re.I)
#: An element with a larger share of a page's words is its layout, whatever its names.
LAYOUT_SHARE = 0.8
#: Elements whose ids are anchors.
ANCHORS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
NAMES = re.compile(r"\b(?P<kind>class|id|role)\s*=\s*(?P<value>\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])|display\s*:\s*none", re.I)
VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed"}
#: Elements inside a line of text; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
#: Elements that make up running text; unless pages tell otherwise, they cost next to nothing.
TEXTUAL = INLINE | {"article", "main", "p", "h1", "h2", "h3", "h4", "h5", "h6", "br", "hr", "ul", "ol", "li",
                    "dl", "dt", "dd", "blockquote", "pre", "table", "thead", "tbody", "tr", "th", "td",
                    "figure", "figcaption"}
WORD, LINKED = "#word", "#linked word"

Part = tuple[str, str, str]  # tag name or "", "/" for an end tag, attributes or text
#: Stands where something was taken out; it ends a block and costs nothing.
GAP: Part = ("#gap", "", "")


def parse(html: str) -> list[Part]:
    """Tags and texts of a page in order, without comments, scripts and the like."""
    parts, at = [], 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            parts.append(("", "", html[at:token.start()]))
        at = token.end()
        if name := token["name"]:
            parts.append((name.lower(), token["close"], token["attributes"]))
        elif token["raw"]:
            parts.append(GAP)
    parts.append(("", "", html[at:]))
    return parts


def _ends(parts: list[Part]) -> dict[int, int]:
    """Position of the end tag of each element that has one."""
    opened, ends = {}, {}
    for i, (name, close, _) in enumerate(parts):
        if name and name not in VOID:
            if not close:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                ends[opened[name].pop()] = i
    return ends


def _surrounds(part: Part, inside_article: bool, share: float) -> bool:
    """Whether an element with this ``share`` of the page's words is not of the article."""
    name, _, attributes = part
    if name == "header":
        return not inside_article
    if name in OUTSIDE:
        return True
    if not attributes:
        return False
    said = " ".join(LAYOUT.sub("", found["value"]) for found in NAMES.finditer(attributes)
                    if name not in ANCHORS or found["kind"].lower() != "id")
    return bool(REPLIES.search(said) or share < LAYOUT_SHARE and SURROUNDING.search(said)
                or HIDDEN.search(NAMES.sub("", attributes)))


def article_parts(html: str) -> list[Part]:
    """``parse`` without the elements that cannot belong to an article."""
    parts = parse(html)
    ends, kept, at, article_until = _ends(parts), [], 0, -1
    content = [i for i, (name, close, _) in enumerate(parts) if name in CONTENT and not close]
    words = [0, *accumulate(0 if name else len(text.split()) for name, _, text in parts)]
    while at < len(parts):
        name, close, _ = part = parts[at]
        if name == "article" and not close:
            article_until = max(article_until, ends.get(at, len(parts)))
        if name and not close and name not in CONTENT and at in ends and _surrounds(
                part, at < article_until, (words[ends[at]] - words[at]) / max(words[-1], 1)) and (
                name in {"head", "nav", "header"} or not any(at < i < ends[at] for i in content)):
            at = ends[at]
            part = GAP
        kept.append(part)
        at += 1
    return kept


def _counts(parts: list[Part]) -> Iterator[tuple[str, int]]:
    """What each part adds to the score: a tag by its name, or words."""
    linked = False
    for name, close, text in parts:
        if name == "a":
            linked = not close
        yield (name, int(name != GAP[0])) if name else (LINKED if linked else WORD, len(text.split()))


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the largest sum; (0, 0) if none is positive."""
    best, total, first, chosen = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, first = 0.0, i + 1
        elif total > best:
            best, chosen = total, (first, i + 1)
    return chosen


def extract(html: str, inside: dict[str, float]) -> str:
    """Text of the best stretch of a page; blocks are joined by one space.

    ``inside`` gives the share of each tag, and of words, that stands in articles.
    """
    parts, scores = article_parts(html), []
    for kind, count in _counts(parts):
        share = inside.get(kind, 0.98 if kind in TEXTUAL or kind == WORD else 0.5)
        scores.append(count * (share if kind in (WORD, LINKED) else -TAG_COST * (1 - share)))
    first, last = best_stretch(scores)
    text = [unescape(text) if not name else "" if name in INLINE else " "
            for name, _, text in parts[first:last]]
    return " ".join("".join(text).split())


def label(html: str) -> tuple[Counter, Counter] | None:
    """Tags and words inside the only article element of a page, and on the whole page.

    None for a page that has no such element, or several.
    """
    parts = article_parts(html)
    starts = [i for i, (name, close, _) in enumerate(parts) if name == "article" and not close]
    end = _ends(parts).get(starts[0]) if len(starts) == 1 else None
    if end is None:
        return None
    inside, everywhere = Counter(), Counter()
    for i, (kind, count) in enumerate(_counts(parts)):
        everywhere[kind] += count
        inside[kind] += count * (starts[0] <= i <= end)
    return inside, everywhere


def learn_weights(pages: DataFrame, fit_pages: int = FIT_PAGES) -> dict[str, float]:
    """Share of each tag, and of words, that stands in articles.

    Pages that mark their article as an element are the labelled ones; at most
    ``fit_pages`` pages are looked at. Tags seen in few pages are left out.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, everywhere = Counter(), Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                if found := label(html or ""):
                    inside += found[0]
                    everywhere += found[1]
        yield pa.record_batch([pa.array(list(everywhere), pa.string()),
                               pa.array([inside[k] for k in everywhere], pa.int64()),
                               pa.array(list(everywhere.values()), pa.int64())],
                              ["kind", "inside", "everywhere"])

    counts = (pages.select("html").limit(fit_pages)
              .mapInArrow(run, "kind string, inside bigint, everywhere bigint")
              .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("everywhere").alias("n"))
              .where("n >= 10"))
    return {r["kind"]: (r["inside"] + 1) / (r["n"] + 2) for r in counts.collect()}


def extract_texts(pages: DataFrame, inside: dict[str, float]) -> DataFrame:
    """page_id, url and main text of each row of ``pages``; a NULL html has an empty text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [extract(x.as_py() or "", inside) for x in rows.column("html")]
                yield pa.record_batch([rows.column("page_id"), rows.column("url"),
                                       pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_texts(pages, learn_weights(pages)).withColumn(
        "n_chars", F.char_length("text").cast("long"))
