"""Main text of web pages by line-block distribution.

The markup of a page is stripped to one line per block of text.  Lines in
menus, footers, adverts and other furniture are left out, so that they do not
part the text around them, and the words of links count as empty.  A name alone
makes no furniture: a form or a "widget" that holds most of the page's text is
part of it.  Text lengths
are summed over a sliding window of lines; a stretch of text starts where the
sums surge above zero and ends where they dive back to it.  It is kept, however
short, unless its lines are links with little between them.  An article that holds part of the text found this
way is kept with its lines of links, such as a list of references.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.llm.common import read_table

WINDOW = 3
# Least share of characters outside links in those lines of a stretch that have any.
LEAST_DENSITY = 1 / 3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ROLES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = set("nav header footer aside menu dialog button select head".split())
# Words in class names, ids and roles: parts that no main text lies in, and parts of a page's frame.
_FURNITURE_ROLES = set(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs complementary cookie cookies disqus newsletter promo"
    " related sponsor sponsored subscribe".split()
)
_FRAME_ROLES = set(
    "banner contentinfo footer masthead menu modal nav navbar navigation notice popup search share sharing sidebar"
    " social widget".split()
)
# Words that turn the one after them around, as in "no-sidebar".
_WITHOUT = {"no", "not", "without", "hide", "has", "with"}
_RIGHTS = re.compile(r"(?:copyright\s*)?(?:©|\(c\))\s*(?:copyright\s*)?\d{4}\b|.*\ball rights reserved\b", re.IGNORECASE)
# Longest line that can be a mere copyright notice.
NOTICE_CHARS = 200


def _kind(name: str, attributes: str) -> int:
    """2 for furniture, 1 for what may be furniture or a frame around the whole page, else 0."""
    if name in _FURNITURE:
        return 2
    if name in ("html", "body", "main", "article"):
        return 0
    named = " ".join("".join(groups) for groups in _ROLES.findall(attributes)) if attributes else ""
    words = re.split(r"[\s_-]+", named.lower())
    told = [word for before, word in zip(["", *words], words) if before not in _WITHOUT]
    if any(word in _FURNITURE_ROLES or word.startswith("comment") for word in told):
        return 2
    return int(name == "form" or any(word in _FRAME_ROLES for word in told))


def page_lines(html: str) -> list[tuple[str, int, int]]:
    """Lines outside furniture in order as (text, characters outside links, innermost article).

    Articles (``article`` and ``main`` elements) are numbered from 1; 0 is none.
    What may be furniture is none if the page's title or an article lies in it
    with more than half of the text outside links.
    """
    lines: list[tuple[str, int, int]] = []
    frames_of: list[tuple[int, ...]] = []
    frames: list[int] = []
    with_body: set[int] = set()
    n_frames = 0
    open_elements: list[tuple[str, int, bool]] = []
    articles = [0]
    texts: list[str] = []
    linked = furniture = n_articles = links = at = 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split())
        if text and not furniture:
            notice = len(text) <= NOTICE_CHARS and not articles[-1] and _RIGHTS.match(text)
            if not notice:
                lines.append((text, max(len(text) - linked, 0), articles[-1]))
                frames_of.append(tuple(frames))
        texts.clear()
        linked = 0

    for tag in _MARKUP.finditer(html):
        text = html[at : tag.start()]
        at = tag.end()
        texts.append(text)
        linked += len(unescape(text)) if links else 0
        name = (tag[3] or tag[6] or "").lower()
        if not name:
            if tag[1] and tag[1].lower() in ("title", "textarea"):
                end_line()
            continue
        if name not in _INLINE:
            end_line()
        if name in _VOID:
            continue
        if tag[2] or tag[5]:
            place = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name), None)
            closed = open_elements[place:] if place is not None else []
            if any(kind for _, kind, _ in closed):
                end_line()
            for other, kind, is_link in closed:
                furniture -= kind == 2
                if kind == 1:
                    frames.pop()
                links -= is_link
                if other in ("article", "main"):
                    articles.pop()
            del open_elements[len(open_elements) - len(closed) :]
        else:
            attributes = tag[4] or tag[7] or ""
            kind = _kind(name, attributes)
            is_link = name == "a" and "href" in attributes.lower()
            if kind:
                end_line()
            open_elements.append((name, kind, is_link))
            furniture += kind == 2
            if kind == 1:
                n_frames += 1
                frames.append(n_frames)
            links += is_link
            if name in ("article", "main", "h1"):
                with_body.update(frames)
            if name in ("article", "main"):
                n_articles += 1
                articles.append(n_articles)
    texts.append(html[at:])
    end_line()
    held = Counter({frame: 0 for frame in with_body})
    for (_, count, _), around in zip(lines, frames_of):
        held.update({frame: count for frame in around if frame in with_body})
    around_all = {frame for frame, count in held.items() if 2 * count > sum(n for _, n, _ in lines)}
    return [line for line, around in zip(lines, frames_of) if around_all.issuperset(around)]


def main_text(html: str | None, window: int = WINDOW) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    lines = page_lines(html or "")
    sums = [sum(count for _, count, _ in lines[i : i + window]) for i in range(len(lines))]
    kept: set[int] = set()
    i = 0
    while i < len(lines):
        if not sums[i]:
            i += 1
            continue
        dive = next((j for j in range(i, len(lines)) if not sums[j]), len(lines))
        size = sum(len(text) for text, count, _ in lines[i:dive] if count)
        if sum(count for _, count, _ in lines[i:dive]) >= LEAST_DENSITY * size:
            kept.update(range(i, dive))
        i = dive
    articles = {lines[i][2] for i in kept if lines[i][1]} - {0}
    return "\n".join(text for i, (text, _, article) in enumerate(lines) if i in kept or article in articles)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every row of ``pages``.

    A null page counts as empty.  Columns of these names are replaced.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None).astype(object)

    rows = pages.drop(*(c for c in ("text", "n_chars") if c != html))
    return rows.withColumn("text", extracted(F.col(html))).withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
