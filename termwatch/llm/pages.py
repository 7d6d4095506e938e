"""Main text of web pages by consensus of each host's pages.

Every page scores its containers by the text they hold.  The containers'
paths of tags and classes, with digits taken out, collect these scores as
votes over all pages of a host.  Each page is then read again, and its text
is what lies under the winning path.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.llm.tables import as_record, stored

# Elements that never hold main text, elements that have no end, and elements inside a line of text.
_SKIPPED = set("script style noscript template head nav footer aside form button select textarea iframe svg canvas object dialog menu".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
_TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre figcaption td th tr caption".split())
# A class or id marks what is not main text if one of its words does, and the others only say what kind of box it is.
_ASIDE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation"
    " breadcrumb breadcrumbs cookie cookies consent notice popup modal comment comments disqus respond share sharing social"
    " related recommended recommendations newsletter subscribe footer widget widgets pagination".split()
)
_BOX = set(
    "area articles bar block box button buttons container content form group inner item items left links list main message outer"
    " page panel posts right section site slot stories title top bottom unit wrap wrapper".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_MAIN = {"article": 1.5, "main": 1.25}
#: What a container gets of the score of one that it holds.
_INHERITED = 0.9
#: Hosts whose winning paths are sent to every task; beyond it pages and paths are dealt by host and a part of the page.
_BROADCAST_HOSTS = 200_000
_HOST_PARTS = 32


def is_aside(names: str) -> bool:
    """Whether one of the names in a class or id attribute marks menus, adverts, comments and the like."""
    for name in names.lower().split():
        words = set(re.split(r"[-_]+", re.sub(r"\d+", "", name))) - {""}
        if words & _ASIDE and words <= _ASIDE | _BOX:
            return True
    return False


class Block(NamedTuple):
    """A block of text with its element and the paths of the containers around it."""

    text: str
    paths: list[str]
    tag: str


class _Reader(HTMLParser):
    """Text blocks of a page, each with the paths of the containers around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, path, skipped
        self.blocks: list[Block] = []
        self.text: list[str] = []

    def _end_block(self) -> None:
        if words := " ".join("".join(self.text).split()):
            self.blocks.append(Block(words, [path for _, path, _ in self.open if path], self.open[-1][0] if self.open else ""))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            return
        self._end_block()
        if tag in _VOID:
            return
        if self.open and self.open[-1][0] in _TEXT_BLOCKS and (tag in _TEXT_BLOCKS or self.open[-1][0] == "p"):
            if tag != "li" or self.open[-1][0] in ("li", "p"):
                self.open.pop()  # its end tag was left out
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".strip()
        inside_main = any(t in _MAIN for t, _, _ in self.open)
        skipped = bool(
            self.open and self.open[-1][2]
            or tag in _SKIPPED
            or tag == "header" and not inside_main
            or "hidden" in given
            or tag not in ("html", "body", "article", "main") and is_aside(names)
        )
        above = next((path for _, path, _ in reversed(self.open) if path), "")
        classes = "".join(f".{c}" for c in sorted(re.sub(r"\d+", "", given.get("class") or "").split()))
        self.open.append((tag, "" if tag in _TEXT_BLOCKS else f"{above}/{tag}{classes}", skipped))

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE or tag in _VOID:
            return
        self._end_block()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def text_blocks(html: str) -> list[Block]:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._end_block()
    return reader.blocks


def container_scores(blocks: list[Block]) -> dict[str, float]:
    scores: dict[str, float] = defaultdict(float)
    for block in blocks:
        share = float(len(block.text))
        for path in reversed(block.paths):
            scores[path] += share * _MAIN.get(path.rpartition("/")[2].partition(".")[0], 1.0)
            share *= _INHERITED
    return scores


def best_container(blocks: list[Block]) -> str | None:
    """The container of highest score, or one around it that only adds the article's headline and lead."""
    scores = container_scores(blocks)
    best = max(sorted(scores), key=scores.__getitem__, default=None)
    while best and (around := best.rpartition("/")[0]) in scores:
        added = [b for b in blocks if around in b.paths and best not in b.paths]
        told = all(b.paths[-1] == around and b.tag in _HEADINGS | {"p"} for b in added)
        if not told or not any(b.tag in _HEADINGS for b in added):
            break
        best = around
    return best


def text_under(blocks: list[Block], winner: str | None) -> str:
    """The blocks under the winning path, or under the page's own best one if it lacks that path."""
    if not any(winner in b.paths for b in blocks):
        winner = best_container(blocks)
    return " ".join(b.text for b in blocks if winner is None or winner in b.paths)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``url`` and ``html``) with the main text of each page as ``text``.

    A NULL or empty page has an empty text.  Pages without a host vote
    together.  A column named ``text`` is replaced.  Votes are summed before
    they are shuffled, and the pages of a host are read again in many tasks,
    so a host with very many pages is no hot spot.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))

    def votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            total: dict[tuple[str, str], float] = defaultdict(float)
            for name, html in zip(frame["host"], frame["html"]):
                if best := best_container(text_blocks(html)):
                    total[name, best] += 1.0
            yield pd.DataFrame([(*key, n) for key, n in total.items()], columns=["host", "path", "votes"])

    known = pages.select(host.alias("host"), "html").where("html is not null")
    counted = known.mapInPandas(votes, "host string, path string, votes double").groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    winners = counted.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("winner"))
    winners = stored(winners, "winning-paths")

    @F.pandas_udf("string")
    def read_again(html: pd.Series, winner: pd.Series) -> pd.Series:
        return pd.Series([text_under(text_blocks(h or ""), w) for h, w in zip(html, winner)], dtype=object)

    page = pages.select(as_record(pages).alias("page"), host.alias("host"))
    if winners.count() <= _BROADCAST_HOSTS:
        joined = page.join(F.broadcast(winners), "host", "left")
    else:
        part = F.pmod(F.xxhash64("page.url", "page.html"), F.lit(_HOST_PARTS)).cast("int")
        parts = F.explode(F.sequence(F.lit(0), F.lit(_HOST_PARTS - 1)))
        joined = page.withColumn("part", part).join(winners.withColumn("part", parts), ["host", "part"], "left")
    kept = [F.col("page").getField(c).alias(c) for c in pages.columns if c.lower() != "text"]
    return joined.select(*kept, read_again(F.col("page.html"), F.col("winner")).alias("text"))
