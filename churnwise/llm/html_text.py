"""Main text of web pages by two passes of block rules.

The first pass decides the clear blocks: link lists, menus, adverts and other
marked regions are boilerplate; long blocks rich in stop words are text.  A mark
on a region that holds most of the article is taken for a layout name.  The second
pass gives each short, undecided block the label of the nearest decided
blocks, looking only inside its own article where the page marks one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from he in is it of on or that the this to was were with
    au aux avec ce dans de des du elle en est et il la le les pas pour que qui sur un une
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    con del el es los las más no para por se su una y
""".split())
# Words in a class, id or role that mark a region as something other than the article.
MARKED = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer form login menu modal nav navbar navigation newsletter notice notices pagination popup promo
    related replies search share sharing sidebar signup social sponsor sponsored subscribe widget
""".split())
NOISE_TAGS = frozenset("nav footer aside form menu dialog select button figcaption".split())
RAW_TAGS = frozenset("script style noscript template textarea title iframe svg object math".split())
INLINE_TAGS = frozenset("""
    a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike
    strong sub sup time tt u var wbr
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

LINK_SHARE = 0.35
LONG_BLOCK = 70
STOP_SHARE = 0.08

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
                  re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """Text between two block borders, and where it stands."""

    text: str
    linked: int
    marks: tuple[int, ...]
    article: int
    noise: bool = False


def _is_marked(attributes: str) -> bool:
    names = " ".join(m[1] for m in _NAMES.finditer(attributes))
    return bool(MARKED.intersection(re.split(r"[^a-z]+", names.lower()))) or bool(_HIDDEN.search(attributes))


def blocks(html: str) -> Iterator[Block]:
    """The text blocks of a page in order; broken and unclosed markup is tolerated."""
    open_tags: list[tuple[str, tuple[int, ...], int]] = []
    pieces: list[str] = []
    linked, in_link, articles, at = 0, False, 0, 0

    def take(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw)
            pieces.append(text)
            linked += len(text.strip()) if in_link else 0

    def finish() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            yield Block(text, linked, *(open_tags[-1][1:] if open_tags else ((), 0)))
        pieces.clear()
        linked = 0

    while found := _TAG.search(html, at):
        take(html[at:found.start()])
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in RAW_TAGS:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name in INLINE_TAGS:
            if name == "a":
                in_link = not closing
            elif name == "br":
                pieces.append(" ")
            if not (name == "span" and not closing and _is_marked(attributes)):
                continue
        yield from finish()
        in_link = False
        if closing:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == name:
                    del open_tags[depth:]
                    break
        elif name not in VOID_TAGS and name not in ("p", "span") and not attributes.endswith("/"):
            marks, article = open_tags[-1][1:] if open_tags else ((), 0)
            noise = name in NOISE_TAGS or name == "header" and not article
            if name in ("article", "main") and not article:
                articles += 1
                article = articles
            if noise or name not in ("html", "body") and _is_marked(attributes):
                marks = (*marks, found.start())
            open_tags.append((name, marks, article))
    take(html[at:])
    yield from finish()


def _settle_marks(found: list[Block]) -> bool:
    """Set ``noise`` on the blocks of marked regions; True when the page marks its article.

    A region that holds most of the article is not noise.  The article is the
    ``article`` or ``main`` element with the most text outside links.  It is the
    whole page when there is none, or only small ones inside marked regions.
    """
    size = lambda some: sum(len(b.text) - b.linked for b in some)
    inside = [b for b in found if b.article]
    has_article = any(not b.marks for b in inside) or 2 * size(inside) > size(found)
    inside.sort(key=lambda b: b.article)
    article = max((list(own) for _, own in groupby(inside, lambda b: b.article)), key=size) if has_article else found
    held, half = Counter(), size(article) / 2
    for block in article:
        held.update(dict.fromkeys(block.marks, len(block.text) - block.linked))
    for block in found:
        block.noise = any(held[mark] <= half for mark in block.marks)
    return has_article


def _decide(block: Block, has_article: bool) -> bool | None:
    """True for text, False for boilerplate, None when the block is too short to tell."""
    if block.noise or has_article and not block.article or block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    words = _WORDS.findall(block.text.lower())
    stops = sum(word in STOP_WORDS for word in words)
    return True if words and stops >= STOP_SHARE * len(words) else None


def main_text(html: str) -> str:
    """Text blocks of the article, joined by one space; empty when there are none."""
    found = list(blocks(html))
    has_article = _settle_marks(found)
    labels = [_decide(b, has_article) for b in found]
    kept = []
    for i, (block, label) in enumerate(zip(found, labels)):
        if label is None:
            near = _nearest(found, labels, i)
            label = not min(near)[1] if near else True
        if label:
            kept.append(block.text)
    return " ".join(kept)


def _nearest(found: list[Block], labels: list[bool | None], i: int) -> list[tuple[int, bool]]:
    """Distance and kind of the next decided block on each side, in the same article."""
    near = []
    for way in (range(i - 1, -1, -1), range(i + 1, len(found))):
        for j in way:
            if labels[j] is not None and found[j].article == found[i].article and not found[j].noise:
                near.append((abs(j - i), not labels[j]))
                break
    return near


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Character references are decoded, white space inside a block becomes one
    space and blocks are joined in page order by one space.  Null and empty
    pages give an empty text; repeated rows are handled each; other input
    columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
