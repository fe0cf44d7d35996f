"""The main text of web pages, by the contiguous region of the highest score.

A page is read as words and tags.  Words score positive and tags negative, with weights
learned from labelled pages: those whose markup names the article.  A tag that articles hardly
ever hold costs more than one that they are full of.  One scan finds the region with the
highest total.

Page furniture (menus, adverts, forms, comments and so on, told by the element's name or class)
has no scoring words, but its tags count, and the region may run across it.  The region then
grows to the paragraphs beside it in the element that holds it, so short first and last
paragraphs stay, and furniture inside it is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About how many pages the weights are learned from at most.
TRAINING_PAGES = 20_000
#: What a tag costs at least and at most, in the unit of a word's score.
LEAST_COST, MOST_COST = 0.1, 5.0
#: Counts that every fit starts from, (inside articles, outside), for pages without any label.
TYPICAL = {"word": (900, 100), "p": (60, 6), "h": (6, 4), "a": (10, 40), "li": (4, 40), "div": (4, 30)}

#: Elements whose content is no text of the page.
UNSEEN = frozenset("head script style noscript template svg math iframe object canvas audio video title "
                   "textarea select datalist".split())
#: Elements whose content holds no tags.
RAW = frozenset("script style textarea title iframe noscript".split())
#: Elements that never belong to the article.
FURNITURE = frozenset("nav footer aside form button dialog menu fieldset".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = frozenset("""
    ad ads adv advert adverts advertisement advertisements advertising adsense sponsor sponsored promo promotion
    nav navbar navigation menu breadcrumb breadcrumbs pager pagination sidebar sidebars complementary contentinfo
    footer masthead topbar toolbar banner cookie cookies consent gdpr notice notices alert popup modal overlay
    newsletter subscribe subscription signup login search share sharing social related recommended recommendations
    widget widgets comment comments commentlist disqus respond replies reply discussion
    """.split())
#: Words in a class that only tell what else is on the page, as in "has-sidebar".
ABOUT = frozenset("has with no without open closed".split())
#: Elements that hold the article where a page names it.
NAMED = frozenset("article main".split())
#: Elements that start a block of text of their own.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th caption figcaption summary address".split())
BLOCKS = PARAGRAPHS | FURNITURE | NAMED | frozenset(
    "html body div section header hgroup ul ol dl table thead tbody tfoot tr figure details hr center option".split())
EMPTY = frozenset("hr".split())
#: Elements that belong to an article if they stand beside its text and are no mere links.
BESIDE = PARAGRAPHS | frozenset("header hgroup figure ul ol dl table thead tbody tfoot tr".split())
#: Open elements that a start tag closes, up to the nearest element of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?=[\s/]|$))""",
                   re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    name: str
    parent: int
    #: Whether it or an element around it is page furniture, or holds the labelled article.
    furniture: bool = False
    article: bool = False


@dataclass
class Page:
    """Elements in page order, and tokens: (tag or "word", element, number of words, block)."""

    elements: list[Element] = field(default_factory=lambda: [Element("", -1)])
    tokens: list[tuple[str, int, int, int]] = field(default_factory=list)
    #: The text of each block, its element, and whether all of it is linked.
    blocks: list[tuple[str, int, bool]] = field(default_factory=list)


def _marks(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is page furniture, and whether it is named as the article."""
    furniture = name in FURNITURE or name == "header" and not in_article
    article = name in NAMED
    if "=" in attributes or "hidden" in attributes:
        for key, value in NAMES.findall(attributes):
            key, value = key.lower(), value.strip("\"'")
            if key in ("hidden", "aria-hidden"):
                furniture |= value.lower() not in ("false", "until-found")
            elif key == "itemprop" or key == "role":
                article |= value.lower() in ("articlebody", "main")
            if key != "itemprop" and name not in ("html", "body", "main"):
                for one in value.split():
                    words = {w.lower() for w in WORD.findall(one)}
                    furniture |= bool(words & FURNITURE_WORDS) and not words & ABOUT
    return furniture, article and not furniture


def read_page(html: str) -> Page:
    """Splits a page into tokens and blocks of text; tolerates tags that are missing or misplaced."""
    page = Page()
    elements, tokens, blocks = page.elements, page.tokens, page.blocks
    open_elements, text, at, end = [0], [], 0, len(html)
    in_link, plain_text = False, False

    def close_block() -> None:
        nonlocal plain_text
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            tokens.append(("word", open_elements[-1], joined.count(" ") + 1, len(blocks)))
            blocks.append((joined, open_elements[-1], not plain_text))
        plain_text = False

    def close(names: set[str] | frozenset[str], until: set[str] | frozenset[str] = frozenset()) -> None:
        for depth in range(len(open_elements) - 1, 0, -1):
            name = elements[open_elements[depth]].name
            if name in until:
                return
            if name in names:
                del open_elements[depth:]
                return

    while at < end:
        tag = TAG.search(html, at)
        piece = html[at:tag.start() if tag else end]
        if piece:
            text.append(unescape(piece) if "&" in piece else piece)
            plain_text |= not in_link and not piece.isspace()
        if not tag:
            break
        at = tag.end()
        if not (name := (tag[2] or "").lower()):
            continue
        if not tag[1] and (name in UNSEEN or name in RAW):
            # Unseen elements are skipped whole; one without an end hides only its tag.
            stop = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            if name == "head":
                body = re.compile(r"<body\b", re.I).search(html, at)
                at = min(stop.end() if stop else end, body.start() if body else end) if stop or body else at
            elif stop:
                at = stop.end()
            elif name in RAW:
                at = end
            continue
        if name == "a":
            in_link = not tag[1]
        if name not in BLOCKS:
            if name == "br":
                text.append(" ")
            elif not tag[1]:
                tokens.append((name, open_elements[-1], 0, len(blocks)))
            continue
        close_block()
        if tag[1]:
            close({name}, NAMED - {name})
        else:
            if name in CLOSES:
                close(*CLOSES[name])
            if elements[open_elements[-1]].name == "p":
                open_elements.pop()
            if name in NAMED:
                # An article cannot be part of a menu that was never closed.
                while elements[open_elements[-1]].furniture:
                    open_elements.pop()
            around = elements[open_elements[-1]]
            furniture, article = _marks(name, tag[3], around.article)
            elements.append(Element(name, open_elements[-1], around.furniture or furniture, around.article or article))
            if name not in EMPTY:
                open_elements.append(len(elements) - 1)
        tokens.append((name, open_elements[-1], 0, len(blocks)))
    close_block()
    return page


def _kind(name: str) -> str:
    return "h" if len(name) == 2 and name[0] == "h" and name[1] in "123456" else name


def count_tokens(pages: Iterator[Page]) -> Counter:
    """How often words and each tag stand inside and outside of the articles that pages name."""
    counts: Counter = Counter()
    for page in pages:
        if any(e.article for e in page.elements):
            for name, element, words, _ in page.tokens:
                place = page.elements[element]
                counts[_kind(name), place.article and not place.furniture] += words or 1
    return counts


def weights_of(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Scores by token: log-odds of standing in an article, a word's being 1.

    Words score more than nothing and tags less, whatever the counts.  "" stands for tags
    never seen.
    """
    names = {name for name, _ in counts} | set(TYPICAL) | {""}
    inside, outside = ({n: counts.get((n, side), 0) + TYPICAL.get(n, (1, 5))[k] for n in names}
                       for k, side in enumerate((True, False)))
    base = log(sum(inside.values()) / sum(outside.values()))
    odds = {n: log(inside[n] / outside[n]) - base for n in names}
    word = max(odds["word"], LEAST_COST)
    return {n: 1.0 if n == "word" else -min(max(-odd / word, LEAST_COST), MOST_COST) for n, odd in odds.items()}


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest total, the first of equals."""
    best = total = 0.0
    start, found = 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str, weights: dict[str, float]) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    page = read_page(html)
    elements, unknown = page.elements, weights[""]
    scores = [0.0 if words and elements[element].furniture else words or weights.get(_kind(name), unknown)
              for name, element, words, _ in page.tokens]
    start, end = best_region(scores)
    inside = [b for _, _, words, b in page.tokens[start:end] if words and not elements[page.blocks[b][1]].furniture]
    if not inside:
        return ""

    def way_up(element: int) -> list[int]:
        way = [element]
        while way[-1] > 0:
            way.append(elements[way[-1]].parent)
        return way

    # The article that the region is in, or else the innermost element that holds it with others.
    first, last = inside[0], inside[-1]
    ways = [way_up(page.blocks[b][1]) for b in (first, last)]
    parents = {e.parent for e in elements}
    around = [e for e in ways[0] if e in ways[1] and e in parents and elements[e].name not in PARAGRAPHS] or [0]
    named = [e for e in around if elements[e].name == "article"]
    holder = (named or around)[0]
    # Articles whose paragraphs stand in elements such as <div> have more of these beside them.
    plain = BESIDE | {elements[e].name for b in inside for e in (page.blocks[b][1],) if elements[e].parent == holder}

    def belongs(block: int) -> bool:
        """Whether a block beside the region is a part of the article too."""
        _, element, linked = page.blocks[block]
        way = way_up(element)
        if named or holder not in way:
            return holder in way
        return not linked and all(elements[e].name in plain for e in way[:way.index(holder)])

    def grown(block: int, step: int, stop: int) -> int:
        """The last block in one direction that belongs to the region, furniture left out."""
        reached = block
        while (block := block + step) != stop:
            if not elements[page.blocks[block][1]].furniture:
                if not belongs(block):
                    break
                reached = block
        return reached

    first, last = grown(first, -1, -1), grown(last, 1, len(page.blocks))
    return "\n".join(text for text, element, _ in page.blocks[first:last + 1] if not elements[element].furniture)


def fit_weights(pages: DataFrame, most: int = TRAINING_PAGES) -> dict[str, float]:
    """Weights learned from about ``most`` pages at most, an even share chosen by a hash."""
    share = most / max(most, pages.count())
    chosen = pages.where(F.col("html").isNotNull()
                         & (F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)).select("html")

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = count_tokens(map(read_page, frame["html"]))
            yield pd.DataFrame([(*key, n) for key, n in counts.items() if key[0] in BLOCKS or len(key[0]) < 11],
                               columns=["name", "inside", "n"])

    # Names beyond these are made up by single pages.
    known = chosen.mapInPandas(counted, "name string, inside boolean, n long").groupBy("name", "inside").agg(
        F.sum("n").alias("n")).orderBy(F.desc("n"), "name", "inside").limit(1000).collect()
    return weights_of({(r.name, r.inside): r.n for r in known})


def with_main_text(pages: DataFrame, weights: dict[str, float], name: str = "text") -> DataFrame:
    """The pages with a column of their main text, which replaces one of that name.

    Null and empty pages and pages without words have an empty text.
    """
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in pages], dtype=object)

    return pages.withColumn(name, extracted(F.coalesce(F.col("html").cast("string"), F.lit(""))))
