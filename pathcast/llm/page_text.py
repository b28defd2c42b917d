"""Extract the main text of pages by the container paths that a host's pages agree on.

Every page scores its containers by their text outside links and votes for their
paths. The text of nested sections counts for the container that holds the whole
article, with its title. A path is the list of tags and classes from the root, with digits masked,
so that pages made from one template share it. Each host's winning path is then
used to extract all of its pages; a page without it falls back on its own best.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.text import rows
from pathcast.operators.relational import bounded_broadcast

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Elements that start and end a block of text; the second group can hold several blocks.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr td th address hr".split())
CONTAINERS = set("html body main article section div table ul ol dl figure details center".split())

# Elements, and classes and ids but for a number at their end, that never hold an article's text.
SKIPPED = set("head script style noscript template nav footer aside form button select textarea iframe svg dialog".split())
SKIPPED_NAMES = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies
    consent disclaimer footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split())

# Elements that mean the article itself; a path is cut behind the first of them.
ARTICLE = {"article", "main"}

# Elements that hold the whole page. Their classes and those of articles tell what else is there, not what they are.
PAGE = {"html", "body"}

# A container with a smaller share of the text around it is one of several parts of an article.
PART = 2 / 3

# A page's own text belongs to an article if the two make up this share of the page.
NEARLY_ALL = 0.9

# Votes that a page shares out among its containers.
VOTES = 1000

# Containers in a path; text nested deeper counts for the last of them.
DEEPEST = 64


class _Open(NamedTuple):
    """An element that is not closed yet."""

    tag: str
    skipped: bool
    path: str
    depth: int  # containers in the path; DEEPEST if it goes no deeper


OUTSIDE = _Open("", False, "", 0)


class _Blocks(HTMLParser):
    """Collects ``[path, text, characters in links]`` of each block of a page, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.counts: Counter = Counter()
        self.blocks: list[tuple[str, str, int]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.innermost().path, text, self.linked))
        self.parts, self.linked = [], 0

    def innermost(self) -> _Open:
        return self.open[-1] if self.open else OUTSIDE

    def leave(self) -> _Open:
        """Take the innermost element off the open ones."""
        left = self.open.pop()
        self.counts[left.tag] -= 1
        return left

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            else:
                self.parts.append(" ")
            return
        if tag in TEXT_BLOCKS or tag in CONTAINERS:
            self.end_block()
            self.handle_endtag("p")
            if tag == "li" and self.innermost().tag == "li":
                self.leave()
        given = dict(attrs)
        names = {name.rstrip("-_0123456789") for name in f"{given.get('class') or ''} {given.get('id') or ''}".lower().split()}
        around = self.innermost()
        skipped = around.skipped or tag in SKIPPED or (
            tag not in ARTICLE | PAGE and not SKIPPED_NAMES.isdisjoint(names)) or (
            tag == "header" and not any(self.counts[name] for name in ARTICLE))
        if skipped and not around.skipped:
            self.end_block()
        path, depth = around.path, around.depth
        if tag in CONTAINERS and depth < DEEPEST:
            classes = ".".join(sorted((given.get("class") or "").split()))
            name = re.sub(r"\d+", "0", f"{tag}.{classes}" if classes else tag)
            path, depth = f"{path}>{name}" if depth else name, DEEPEST if tag in ARTICLE else depth + 1
        self.open.append(_Open(tag, skipped, path, depth))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open ``tag``, if there is one, and all within it."""
        if not self.counts[tag]:
            return
        for entry in reversed(self.open):
            if entry.tag == tag:
                if tag in TEXT_BLOCKS or tag in CONTAINERS or entry.skipped:
                    self.end_block()
                break
        while self.leave().tag != tag:
            pass

    def close(self) -> None:
        super().close()
        self.end_block()

    def handle_data(self, data: str) -> None:
        if self.innermost().skipped:
            return
        self.parts.append(data)
        if self.counts["a"]:
            self.linked += len(data)


def blocks(html: str) -> list[tuple[str, str, int]]:
    parser = _Blocks()
    parser.feed(re.sub(r"<[a-zA-Z/!?][^<>]*\Z", "", html))  # a tag cut off at the end of the page
    parser.close()
    return parser.blocks


def scores(page: list[tuple[str, str, int]]) -> Counter:
    """Text outside links in each container of a page."""
    found: Counter = Counter()
    for path, text, linked in page:
        found[path] += max(0, len(text) - 2 * linked)
    return found


def within(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}>")


def tag_of(path: str) -> str:
    return path.rpartition(">")[2].partition(".")[0]


def article_path(found: Counter) -> str | None:
    """The container of a page's article, from the scores of its containers.

    It is the one with most text, or one around it that has text of its own, such
    as a title, or that holds several parts of similar size.
    """
    if not found:
        return None
    chosen = outer = min(found, key=lambda path: (-found[path], path))
    held = lambda container: sum(score for path, score in found.items() if within(path, container))
    while ">" in outer and tag_of(chosen) not in ARTICLE:
        outer = outer.rpartition(">")[0]
        if any(tag_of(path) in ARTICLE for path in found if within(path, outer)):
            break
        if tag_of(outer) in PAGE:
            belongs = found[outer] > 0 and held(chosen) + found[outer] >= NEARLY_ALL * held(outer)
        else:
            belongs = found[outer] > 0 or held(chosen) < PART * held(outer)
        if belongs:
            chosen = outer
    return chosen


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the container path with most votes among all pages of a host."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows(batches):
            votes: Counter = Counter()
            for host, html in batch:
                found = scores(blocks(html or ""))
                total = sum(found.values())
                article = article_path(found)
                gathered: Counter = Counter()
                for path, score in found.items():
                    gathered[article if within(path, article) else path] += score
                for path, score in gathered.items():
                    votes[host, path] += VOTES * score // total if total else 0
            hosts, paths = zip(*votes) if votes else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                                              pa.array(votes.values(), pa.int64())], ["host", "path", "votes"])

    totals = pages.select("host", "html").mapInArrow(vote, "host string, path string, votes long").groupBy(
        "host", "path").agg(F.sum("votes").alias("votes"))
    return totals.groupBy("host").agg(F.min(F.struct((-F.col("votes")).alias("rank"), "path")).alias("won")).select(
        F.col("host").alias("of_host"), "won.path")


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the article of every page, its blocks joined by a blank line.

    Null pages and pages without text give an empty text. Pages without a host
    vote together. White space within a block becomes one space. Repeated rows
    stay, other columns are ignored, and an empty table gives no rows.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    winners = bounded_broadcast(host_paths(pages).checkpoint())
    placed = pages.join(winners, F.col("host") == F.col("of_host"), "left").select("page_id", "url", "html", "path")

    def extract(html: str, path: str | None) -> str:
        page = blocks(html)
        inside = lambda path: [text for at, text, _ in page if within(at, path)]
        return "\n\n".join((inside(path) if path is not None else []) or inside(article_path(scores(page))))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(html or "", path) for html, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return placed.mapInArrow(apply, "page_id long, url string, text string")
