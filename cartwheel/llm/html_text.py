"""Main text of web pages: the best-scoring contiguous stretch of a page.

A page is a sequence of words and tags. Words score positive, but negative inside elements
that rarely hold content; tags score negative. One linear scan finds the
contiguous stretch with the highest sum, which is the article; parts known to be no main text
are passed over at no cost. The scores are learned from
labelled pages: those whose authors marked the content with ``article`` or ``main``.
"""

from __future__ import annotations

import functools
import html
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import scan

#: Comments, elements whose content is no text, other tags (also one cut off at the end), text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)|[^<]+|<""",
    re.I | re.S,
)
MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[a-z]+|\d+", re.I)

#: Elements that stay within a line of text; all others end a block. ``br`` is white space.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that divide a page into parts; only they and named elements set a context.
SECTIONS = frozenset("article aside body footer form header main nav section dialog menu head button".split())
CONTENT = frozenset(("article", "main"))
#: Names of parts that are not main text, known before any page is seen.
ASIDES = frozenset(
    "nav navigation navbar menu header footer aside sidebar form button dialog head ad ads advert adverts advertisement banner promo sponsored "
    "sponsor notice cookie cookies consent popup modal newsletter subscribe signup comment comments reply replies disqus related share social "
    "breadcrumb breadcrumbs pagination pager search login toolbar widget".split()
)
#: Elements whose names describe the page or its title, never a part beside the main text.
WHOLE = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
#: Class names that tell what a page has or allows, such as ``has-sidebar`` or ``comments-open``.
ABOUT = re.compile(r"(?:has|with|without|no|is)[-_]|.*[-_](?:open|closed|enabled|disabled)\Z")
#: Score of each of ``ASIDES``.
ASIDE_SCORE = -3.0
#: Pages that teach the scores, about, and words or tags that a name needs in them for a score.
TRAINING_PAGES, SUPPORT = 2000, 5
#: Most negative score of a tag; a word scores 1, so a lone word outweighs the tags around it.
TAG_FLOOR = -0.2


def part_names(element: str, attributes: str) -> list[str]:
    """Words of the class names, id and role of an element that say which part of a page it is."""
    out = []
    for name in " ".join(itertools.chain.from_iterable(MARK.findall(attributes))).lower().split():
        words = WORD.findall(name)
        out += [w for w in words if w not in ASIDES] if element in WHOLE or ABOUT.match(name) else words
    return out


def parsed(page: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """Tokens of a page in order: (tag name or "", text, names of the parts they lie in)."""
    open_parts: list[tuple[str, tuple[str, ...]]] = []
    context: tuple[str, ...] = ()
    for m in TOKEN.finditer(page):
        name = m[3]
        if name is None:
            text = m[0]
            if text[0] != "<" or text == "<":
                yield "", text, context
            continue
        name = name.lower()
        # the end of a paragraph or list item may be left out
        last = open_parts[-1][0] if open_parts else None
        if last == "p" and name not in INLINE and not (m[2] and name == "p") or last == "li" == name and not m[2]:
            context = open_parts.pop()[1]
        if m[2]:
            at = next((i for i in range(len(open_parts) - 1, -1, -1) if open_parts[i][0] == name), None)
            if at is not None:
                context = open_parts[at][1]
                del open_parts[at:]
            yield name, "", context
            continue
        yield name, "", context
        if name in VOID:
            continue
        marks = part_names(name, m[4]) if "=" in m[4] else []
        if name in ("p", "li") and ASIDES.isdisjoint(marks):
            marks = []
        in_item = name in ("ul", "ol") and any(part == "li" for part, _ in open_parts)
        if marks or name in SECTIONS or in_item or any(part == name for part, _ in open_parts):
            open_parts.append((name, context))
            context = (*context, *dict.fromkeys([name, *marks] if name in SECTIONS else marks))


def telling_parts(context: tuple[str, ...]) -> tuple[str, ...]:
    """``context`` without a form around the content and a header within an article: both hold main text."""
    content = next((i for i, part in enumerate(context) if part in CONTENT), 0)
    article = context.index("article") if "article" in context else len(context)
    return tuple(p for i, p in enumerate(context) if not (p == "form" and i < content or p == "header" and i > article))


def seen_names(page: str) -> list[tuple[str, int, int]]:
    """Per part name, and per tag as ``<name``: words, or tags, inside and outside the content.

    Only pages that mark their content count; others give nothing. Adverts, comments and the
    like within the content are left out.
    """
    inside, outside = Counter(), Counter()
    for name, text, context in parsed(page):
        counts = inside if CONTENT & {*context} or name in CONTENT else outside
        if name:
            counts["<" + name] += 1
        elif (n := len(text.split())) and (counts is outside or not ASIDES & {*telling_parts(context)}):
            for part in context:
                counts[part] += n
    return [(k, inside[k], outside[k]) for k in inside.keys() | outside.keys()] if any("<" + c in inside for c in CONTENT) else []


def learn_scores(pages: DataFrame, rows: int = TRAINING_PAGES) -> dict[str, float]:
    """Scores of part names and tags from about ``rows`` pages, chosen by a hash of the page.

    Many copies of one page may all be chosen, so twice as many pages are taken at most.
    """
    share = min(1.0, rows / max(1, pages.count()))
    some = pages.select("html").filter(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * rows)

    def count(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("name", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))
        return pa.array([[dict(zip(("name", "inside", "outside"), x, strict=True)) for x in seen_names(t)] if t else [] for t in texts.to_pylist()], kind)

    found = some.select(F.explode(F.arrow_udf(count, "array<struct<name:string,inside:bigint,outside:bigint>>")("html")).alias("x"))
    sums = found.groupBy("x.name").agg(F.sum("x.inside").alias("i"), F.sum("x.outside").alias("o")).filter(F.col("i") + F.col("o") >= SUPPORT)
    return scores_from((r.name, r.i, r.o) for r in sums.collect())


def scores_from(counts) -> dict[str, float]:
    """Log-odds of content for part names, and small negative scores for tags.

    ``ASIDES`` keep their score whatever the counts say.
    """
    scores = dict.fromkeys(ASIDES, ASIDE_SCORE)
    for name, inside, outside in counts:
        if name.startswith("<"):
            scores[name] = max(TAG_FLOOR, min(-0.01, TAG_FLOOR * outside / (inside + outside)))
        elif name not in ASIDES and name not in ("body", "html"):
            scores[name] = math.log((inside + 1) / (outside + 1))
    return scores


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The article of one page, one line per block; empty if it has none."""
    if not page:
        return ""

    @functools.cache
    def word_score(context: tuple[str, ...]) -> float:
        worst = min((scores.get(part, 0.0) for part in telling_parts(context)), default=0.0)
        return 1.0 if worst >= 0 else max(-3.0, worst)

    @functools.cache
    def left_out(context: tuple[str, ...]) -> bool:
        return not ASIDES.isdisjoint(telling_parts(context))

    best, start, end, total, since = 0.0, 0, 0, 0.0, 0
    tokens = list(parsed(page))
    for i, (name, text, context) in enumerate(tokens):
        # known asides never reach the output, so text may go on after them at no cost
        if not left_out(context):
            total += scores.get("<" + name, TAG_FLOOR) if name else word_score(context) * len(text.split())
        if total <= 0:
            total, since = 0.0, i + 1
        elif total > best:
            best, start, end = total, since, i + 1
    # a short ending after a costly part cannot win its cost back, so the stretch is widened to
    # the whole of the part that holds it
    shared = tuple(x[0] for x in itertools.takewhile(lambda x: len({*x}) == 1, zip(*(c for n, t, c in tokens[start:end] if t.strip() and word_score(c) > 0), strict=False)))
    if {*shared} - {"body"}:
        while start and tokens[start - 1][2][: len(shared)] == shared:
            start -= 1
        while end < len(tokens) and tokens[end][2][: len(shared)] == shared:
            end += 1
    blocks, line = [], []
    for name, text, context in tokens[start:end]:
        if name and name not in INLINE:
            blocks.append("".join(line))
            line = []
        elif name == "br":
            line.append(" ")
        elif text and word_score(context) > 0:
            line.append(text)
    blocks.append("".join(line))
    lines = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(x for x in lines if x)


def extracted(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; null pages have an empty one."""
    extract = F.arrow_udf(lambda htmls: pa.array([main_text(h, scores) for h in htmls.to_pylist()], pa.string()), "string")
    return pages.withColumn("text", extract("html"))


def run_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = scan(spark, data_dir, "pages").select("page_id", "url", "html")
    out = extracted(pages, learn_scores(pages))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
