"""Main text of web pages: flat blocks judged by a decision tree.

A page becomes a row of text blocks. Each has its word count and link density, those of the
blocks before and after it, and what its enclosing elements say they hold. A decision tree
trained on a small table of labelled pages keeps the blocks of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import read_table
from skyledger.llm.labelled_pages import LABELLED_PAGES
from skyledger.session import ship_package

_WITHIN = r"(?:[^>\"'/]++|/(?!>)|\"[^\"]*\"|'[^']*')*+"  # attributes; never tried twice, so broken tags cost no more than others
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(?:svg|math)(?=[\s/])" + _WITHIN + "/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title|math|object)(?=[\s/>])" + _WITHIN + r"/?>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)(" + _WITHIN + r"/?|[^>]*+)>|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_TARGET = re.compile(r"(?:^|[\s\"'])href\s*=", re.IGNORECASE)
HINTS = ("class", "id", "role", "aria-label", "itemprop")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
FURNITURE = frozenset("nav header footer aside menu dialog button fieldset head".split())
ARTICLE = frozenset("article main".split())
_NOISE = re.compile(
    r"(?:^|\s)(?!(?:has|no|with|without|tag|tagged|category|cat)[_-])(?:[^\s_-]+[_-]+)*(?:ads?|advert\w*|sponsor\w*|promo\w*|banner\w*|nav\w*|menu\w*|breadcrumb\w*|header|masthead|footer|sidebar\w*|side|widget\w*|related|recommend\w*"
    r"|comments?|commentlist|replies|reply|respond|disqus\w*|cookies?\w*|consent|gdpr|notice\w*|alert|popup|modal|overlay|subscribe|newsletter|signup|login|share|sharing|social|toolbar|pagination|pager|tags?|copyright|legal|disclaimer|hidden|search|form)"
    r"(?:[_-]+(?:\d+|area|bar|block|body|box|container|content|inner|items?|links?|list|section|slot|text|title|top|bottom|left|right|wrap|wrapper))*(?:$|\s)",
    re.IGNORECASE,
)
_BODY = re.compile(r"(?:^|[\s_-])(?:article|main|content|post|entry|story|body|text|articlebody)(?:$|[\s_-])", re.IGNORECASE)
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article", "page_article")
_SPACES = re.compile(r"\s+")


def _kind(tag: str, attributes: str) -> str:
    """What an element says it holds: ``furniture``, ``article``, nothing, or ``noise`` where only its names say so."""
    if tag in FURNITURE:
        return "furniture"
    if attributes:
        hints = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)}
        if "hidden" in hints or hints.get("aria-hidden", "").lower() == "true" or "display:none" in hints.get("style", "").replace(" ", "").lower():
            return "furniture"
        said = " ".join(hints[k] for k in HINTS if k in hints)
        if said and tag not in ("html", "body") and tag not in ARTICLE:
            if _NOISE.search(said):
                return "noise"
            if _BODY.search(said):
                return "article"
    return "article" if tag in ARTICLE else "noise" if tag == "form" else ""


def _mark_noise(facts: np.ndarray, spans: list[tuple[int, int]]) -> None:
    """Marks the blocks of elements named like noise as furniture.

    One that holds half of the words or more, and all blocks marked as article, wraps the page
    and is left as it is.
    """
    words, article = (np.concatenate(([0], np.cumsum(x))) for x in (facts[:, 0], facts[:, 3] * (1 - facts[:, 2])))
    for a, b in spans:
        if 2 * (words[b] - words[a]) < words[-1] or article[b] - article[a] < article[-1]:
            facts[a:b, 2] = 1


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Text blocks of a page in order, and a row of ``FEATURES`` for each.

    Character references are decoded, white space becomes single spaces; markup, comments,
    scripts and styles are no text. Unclosed and stray tags are taken as browsers do: an end
    tag closes the nearest element of its name, or nothing, and a tag that the page breaks off
    in is no text. A link ends with the element around it at the latest.
    """
    html += ">"  # ends a tag that the page breaks off in
    texts: list[str] = []
    facts: list[tuple[float, float, bool, bool]] = []
    parts: list[str] = []
    linked, link, at = 0, 0, 0  # ``link`` is the depth of the element around an open link, from 1
    stack: list[tuple[str, str, int]] = []
    opened: Counter[str] = Counter()
    noise: list[tuple[int, int]] = []
    furniture = article = 0

    def close() -> None:
        nonlocal linked
        text = _SPACES.sub(" ", unescape("".join(parts))).strip()
        if text:
            words = text.count(" ") + 1
            texts.append(text)
            facts.append((words, min(1.0, linked / words), furniture > 0, article > 0))
        parts.clear()
        linked = 0

    def hear(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if link:
                linked += len(text.split())

    def leave() -> str:
        nonlocal furniture, article, link
        name, kind, first = stack.pop()
        opened[name] -= 1
        link = 0 if link > len(stack) + 1 else link
        furniture -= kind == "furniture"
        article -= kind == "article"
        if kind == "noise" and first < len(texts):
            noise.append((first, len(texts)))
        return name

    for token in _TOKEN.finditer(html):
        hear(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close()
        if tag == "a":
            link = 0 if token[2] or not _TARGET.search(token[4] or "") else len(stack) + 1
        if tag in VOID or tag in INLINE:
            continue
        if not token[2]:
            if stack and stack[-1][0] in SELF_CLOSING and stack[-1][0] == tag or stack and stack[-1][0] == "p":
                leave()
            kind = "" if tag == "header" and article > 0 else _kind(tag, token[4] or "")
            stack.append((tag, kind, len(texts)))
            opened[tag] += 1
            furniture += kind == "furniture"
            article += kind == "article"
            continue
        if opened[tag]:
            while leave() != tag:
                pass
    hear(html[at:-1])
    close()
    while stack:
        leave()
    if not texts:
        return texts, np.zeros((0, len(FEATURES)))
    f = np.array(facts, float)
    _mark_noise(f, noise)
    near = np.zeros((len(f) + 2, 2))
    near[1:-1] = f[:, :2]
    whole = np.full((len(f), 1), float((f[:, 3] * (1 - f[:, 2])).any()))
    return texts, np.hstack((f[:, :2], near[:-2], near[2:], f[:, 2:], whole))


class DecisionTree:
    """A binary classification tree grown on Gini impurity, with ``least`` rows a leaf; applied to whole arrays.

    ``first`` are the numbers of features that it asks for before it chooses for itself.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int = 6, least: int = 6, first: tuple[int, ...] = ()) -> None:
        self.value = float(y.mean()) >= 0.5
        self.split: tuple[int, float, DecisionTree, DecisionTree] | None = None
        best = (2 * y.mean() * (1 - y.mean()) * len(y) - 1e-9, -1, 0.0)
        for k in first[:1] or range(x.shape[1]) if depth and 0 < y.mean() < 1 else ():
            for cut in (np.unique(x[:, k])[1:] + np.unique(x[:, k])[:-1]) / 2:
                low = x[:, k] < cut
                if least <= low.sum() <= len(y) - least:
                    loss = sum(2 * p.mean() * (1 - p.mean()) * len(p) for p in (y[low], y[~low]))
                    best = min(best, (loss, k, float(cut)))
        if best[1] >= 0:
            low = x[:, best[1]] < best[2]
            self.split = (best[1], best[2], DecisionTree(x[low], y[low], depth - 1, least, first[1:]), DecisionTree(x[~low], y[~low], depth - 1, least, first[1:]))

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.split is None:
            return np.full(len(x), self.value)
        k, cut, below, above = self.split
        return np.where(x[:, k] < cut, below.predict(x), above.predict(x))


@lru_cache(maxsize=1)
def block_tree() -> DecisionTree:
    """The tree of the labelled pages; their main blocks start with ``+``, the others with ``-``.

    Every page is learned twice, the second time without what its elements say they hold. The
    tree first asks for furniture and for pages that mark their article; on all others, words
    and links decide.
    """
    found = [page_blocks(page) for page in LABELLED_PAGES]
    x = np.vstack([x for _, x in found])
    y = np.array([text[0] == "+" for texts, _ in found for text in texts], float)
    return DecisionTree(np.vstack((x, x * (np.arange(len(FEATURES)) < FEATURES.index("furniture")))), np.tile(y, 2), first=(FEATURES.index("furniture"), FEATURES.index("page_article")))


def main_text(html: str | None) -> str:
    """The article of a page, one line a block; empty where there is none."""
    texts, x = page_blocks(html or "")
    return "\n".join(t for t, keep in zip(texts, block_tree().predict(x), strict=True) if keep)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with the main text of ``column`` as ``text`` and its length in code points as ``n_chars``.

    A NULL page has an empty text. Other columns are kept, but for one named text or n_chars.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text)

    return pages.withColumn("text", extract(F.col(column).cast("string"))).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
