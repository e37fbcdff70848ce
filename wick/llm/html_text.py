"""Main text of web pages as a maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive and tags negative;
the contiguous region with the largest sum, found by one linear scan, is the
content. The weights come from pages that mark their article themselves:
they tell how often each tag, and text inside links, stands inside and outside
an article. On a page with such a mark, words inside it score more and words
outside less. Menus, forms and other named page parts are cut before the scan.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.sources.tables import read_table

#: Elements that never hold main text.
CUT_TAGS = frozenset(("head", "title", "script", "style", "noscript", "template", "svg", "iframe",
                      "object", "nav", "aside", "footer", "form", "button", "select", "textarea",
                      "dialog", "menu"))
#: Words in a class, id or role that name such an element.
CUT_NAMES = frozenset(("ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb",
                       "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
                       "disqus", "footer", "login", "menu", "nav", "navbar", "navigation",
                       "newsletter", "notice", "popup", "promo", "related", "replies", "share",
                       "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
                       "subscribe", "toolbar", "widget"))
#: What readers wrote: a class, id or role beginning with one of these words.
READERS = re.compile(r"""(?:^|[\s"'])(?:comments?|disqus|replies|reply)\b""", re.IGNORECASE)
#: Elements that mark the article itself.
ARTICLE_TAGS = frozenset(("article", "main"))
#: Tags inside a line of text; all others separate blocks.
INLINE_TAGS = frozenset(("a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em",
                         "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
                         "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
VOID_TAGS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "source", "track", "wbr"))
#: Elements whose end tag may be left out: the next one of their name ends them.
OPEN_ENDED = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+(?:>|\Z)|[^<]++|<",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

#: Scores before any labelled page is seen; a tag not listed scores TAG.
WORD, LINKED_WORD, TAG = 1.0, -0.5, -0.2
#: What a word gains inside a marked article, what it loses outside, and what a
#: region loses where it enters or leaves one.
INSIDE, OUTSIDE, CROSSING = 1.0, 0.5, 50.0
#: The least and most that a learned tag takes off.
LEAST, MOST = 0.01, 0.5
#: Tags that are learned: standard names have at most 10 letters, and of the counts
#: by tag and place the 400 greatest are used. Other tags, such as custom elements, score TAG.
TAG_LETTERS, TAG_COUNTS = 10, 400


def tokens(page: str) -> list[tuple[str, str, str]]:
    """(kind, name, text or attributes) of a page; kind is open, close or text.

    Comments, declarations and the content of raw elements are left out.
    """
    found = []
    for match in _TOKEN.finditer(page):
        if match[3]:
            found.append(("close" if match[2] else "open", match[3].lower(), match[4]))
        elif match[1] is None and match[0][:2] not in ("<!", "<?"):
            found.append(("text", "", match[0]))
    return found


def _by_readers(name: str, attributes: str) -> bool:
    return name not in ("html", "body") and any(map(READERS.search, _NAMES.findall(attributes)))


def _named_unwanted(name: str, attributes: str) -> bool:
    if name in ARTICLE_TAGS or name in ("html", "body"):
        return False
    named = " ".join(_NAMES.findall(attributes)).lower()
    return bool(named) and not CUT_NAMES.isdisjoint(re.split(r"[^a-z]+", named))


def _ends(found: list[tuple[str, str, str]]) -> dict[int, int]:
    """For every opening tag that is closed, the position of its end."""
    open_at: dict[str, list[int]] = {}
    ends = {}
    for i, (kind, name, _) in enumerate(found):
        if kind == "text" or name in VOID_TAGS:
            continue
        waiting = open_at.setdefault(name, [])
        if waiting and (kind == "close" or name in OPEN_ENDED):
            ends[waiting.pop()] = i if kind == "close" else i - 1
        if kind == "open":
            waiting.append(i)
    return ends


def wanted(page: str) -> list[tuple[str, str, bool]]:
    """Tokens outside unwanted elements: (tag name or '', text, inside an article).

    An element with an unwanted name stays if it holds an article or most of the
    page's words, as layout wrappers do; unwanted parts inside it are still cut.
    What readers wrote is cut at any length, unless it holds the page's first article.
    """
    found = tokens(page)
    ends, kept, i, article_end = _ends(found), [], 0, -1
    words = [0, *accumulate(len(rest.split()) if kind == "text" else 0 for kind, _, rest in found)]
    articles = [0, *accumulate(kind == "open" and name in ARTICLE_TAGS and not _by_readers(name, rest)
                               for kind, name, rest in found)]

    def unwanted(start: int, end: int, name: str, attributes: str) -> bool:
        holds = articles[end] > articles[start]
        if _by_readers(name, attributes):
            return articles[start] > 0 or not holds
        return _named_unwanted(name, attributes) and not holds and \
            2 * (words[end] - words[start]) <= words[-1]

    while i < len(found):
        kind, name, rest = found[i]
        if kind == "open" and name in ARTICLE_TAGS and not _by_readers(name, rest):
            article_end = max(article_end, ends.get(i, len(found)))
        if kind == "open" and i in ends and (
                name in CUT_TAGS or (name == "header" and i > article_end)
                or unwanted(i, ends[i], name, rest)):
            i = ends[i] + 1
            kept.append(("div", "", i <= article_end))
            continue
        kept.append((name, rest if kind == "text" else "/" * (kind == "close"), i <= article_end))
        i += 1
    return kept


def main_text(page: str | None, weights: dict[str, float] | None = None) -> str:
    """The text of the best-scoring region of ``page``; empty for a null page.

    White space becomes single spaces, also between blocks. Where a page marks
    its article, that is preferred, but a much longer text outside it still wins.
    """
    weights = weights or {}
    kept = wanted(page or "")
    marked = any(inside for *_, inside in kept)
    best, best_range, total, start, linked = 0.0, (0, 0), 0.0, 0, 0
    for i, (name, text, inside) in enumerate(kept):
        if name:
            score = weights.get(name, TAG)
            linked = max(0, linked + (-1 if text else 1)) if name == "a" else linked
        else:
            each = weights.get("linked word", LINKED_WORD) if linked else weights.get("word", WORD)
            if marked:
                each += INSIDE if inside else -OUTSIDE
            score = each * len(text.split())
        if i and inside != kept[i - 1][2]:
            total -= CROSSING
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_range = total, (start, i + 1)
    pieces = ["" if name in INLINE_TAGS else " " if name else html.unescape(text)
              for name, text, _ in kept[slice(*best_range)]]
    return " ".join("".join(pieces).split())


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often tags and words stand inside and outside marked articles."""
    counts: Counter = Counter()
    for batch in batches:
        for page in batch["html"]:
            depth = linked = 0
            for kind, name, text in tokens(page):
                if name in ARTICLE_TAGS:
                    depth = max(0, depth + (1 if kind == "open" else -1))
                elif name and len(name) <= TAG_LETTERS:
                    counts[name, depth > 0] += 1
                    linked += (name == "a") * (1 if kind == "open" else -1)
                elif text:
                    counts["linked word" if linked > 0 else "word", depth > 0] += len(text.split())
    yield pd.DataFrame([(n, i, c) for (n, i), c in counts.items()], columns=["name", "inside", "n"])


def learn_weights(pages: DataFrame, sample: int = 500) -> dict[str, float]:
    """Token weights from up to ``sample`` pages that mark their article.

    The sample is the different pages of the least hashes, so only hashes are
    sorted. A tag loses the log-odds of standing outside an article, within fixed
    bounds; words always gain.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("html")
    key = F.xxhash64("html")
    least = marked.select(key.alias("key")).distinct().orderBy("key").limit(sample)
    bound = least.agg(F.max("key")).first()[0]
    labelled = marked.where(key <= F.lit(bound).cast("long")).distinct()
    counts = {(r.name, r.inside): r.n for r in labelled.mapInPandas(
        _occurrences, "name string, inside boolean, n long").groupBy("name", "inside")
        .agg(F.sum("n").alias("n")).orderBy(F.col("n").desc()).limit(TAG_COUNTS).collect()}
    weights = {}
    for name in {n for n, _ in counts}:
        odds = math.log((counts.get((name, False), 0) + 1) / (counts.get((name, True), 0) + 1))
        weights[name] = -min(MOST, max(LEAST, odds))
    weights["word"] = WORD
    weights["linked word"] = min(LINKED_WORD, weights.get("linked word", LINKED_WORD))
    return weights


def extract(pages: DataFrame, weights: dict[str, float], html_col: str = "html") -> DataFrame:
    """``doc``, the row without its page, and ``text``, the page's main text."""
    rest = [c for c in pages.columns if c != html_col]
    source = pages.select(F.struct(*rest).alias("doc"), F.col(html_col).alias("html"))

    @F.pandas_udf("string")
    def text_of(batch: pd.Series) -> pd.Series:
        return batch.map(lambda page: main_text(page, weights))

    return source.select("doc", text_of("html").alias("text"))


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract(pages, learn_weights(pages.select("html")))
    return texts.select("doc.page_id", "doc.url", "text",
                        F.length("text").cast("long").alias("n_chars"))
