"""The main text of web pages, found where pages of the same host agree that it stands.

Each page's containers are scored by the running text in them, outside of links. The
best container's path, its tags and classes with digits left out, is the page's vote.
Pages of a host mostly share a template, so the path with most votes holds the article
even on pages where a long menu or a short article would mislead a single page. Every page
is then read again at its host's path, or at its own best one where it has no such place.

Votes are counted by Spark and combined before they are shuffled; a host with a third of
all pages costs a row per task.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emporium.session import stored

#: Comments, declarations, elements whose content is no markup, tags, and text. An unclosed comment or script runs to the end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time "
    "tt u var wbr".split())
#: Elements that hold running text itself, rather than other blocks.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption address br hr ul ol dl summary".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Never part of an article, and names of classes, ids and roles that say the same.
OUTSIDE_TAGS = frozenset("head nav footer aside form button select option dialog menu svg canvas object audio video".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted recommended related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget widgets".split())
#: A name such as "has-sidebar" or "no-ads" describes what an article is laid out with.
LAID_OUT = frozenset("has with no without".split())
#: An opening tag ends these open elements, as browsers do when the closing tag is left out.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}

LONGEST_PATH = 1000


def _is_outside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in OUTSIDE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main", "article"):
        # An article element can still be a reader's comment.
        return tag == "article" and "comment" in attributes.lower()
    for names in NAMES.findall(attributes):
        for name in names.strip("\"'").split():
            parts = [p.lower() for p in PART.findall(name)]
            if parts and parts[0] not in LAID_OUT and not OUTSIDE_NAMES.isdisjoint((parts[0], parts[-1])):
                return True
    return False


class Page:
    """A page's containers and text blocks, without what never belongs to an article."""

    def __init__(self, source: str):
        #: Per container: path, parent, characters of text, in links, in headings; totals include nested containers.
        self.containers: list[list] = [["", -1, 0, 0, 0]]
        self.blocks: list[tuple[int, str]] = []
        self._read(source)
        for path, parent, *sizes in reversed(self.containers[1:]):
            for i, size in enumerate(sizes, 2):
                self.containers[parent][i] += size

    def _read(self, source: str) -> None:
        # Open elements: tag, its container, whether it is outside any article, inside an article element.
        stack = [("", 0, False, False)]
        words: list[str] = []
        links = open_links = 0
        heading = False

        def close_block() -> None:
            nonlocal links
            text = " ".join("".join(words).split())
            if text:
                at = stack[-1][1]
                self.blocks.append((at, text))
                box = self.containers[at]
                box[2] += len(text)
                box[3] += min(links, len(text))
                box[4] += len(text) if heading else 0
            words.clear()
            links = 0

        for token in TOKEN.finditer(source):
            text = token["text"]
            if text is not None:
                if not stack[-1][2]:
                    text = html.unescape(text)
                    words.append(text)
                    links += len(text) if open_links else 0
                continue
            if token["tag"] is None:
                continue
            tag, ends = token["tag"].lower(), bool(token["end"])
            if tag == "a":
                open_links = max(0, open_links + (-1 if ends else 1))
            if tag not in INLINE:
                close_block()
                heading = tag in HEADINGS and not ends
                open_links = 0
            if tag in VOID:
                continue
            if ends:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
                    if tag in INLINE and stack[depth][0] not in INLINE:
                        break
                continue
            if tag not in INLINE:
                # A block ends an open paragraph and whatever was left open in it.
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == "p" or stack[depth][0] in ENDS.get(tag, ()):
                        del stack[depth:]
                        break
                    if stack[depth][0] not in INLINE and stack[depth][0] not in HEADINGS:
                        break
            _, at, outside, in_article = stack[-1]
            outside = outside or _is_outside(tag, token["attributes"], in_article)
            in_article = in_article or tag == "article"
            if tag not in INLINE and tag not in LINES and not outside:
                classes = CLASS.search(token["attributes"])
                named = sorted(re.sub(r"\d+", "", classes[1].strip("\"'")).split()) if classes else []
                above = self.containers[at][0]
                # Thousands of elements left open would otherwise make ever longer paths.
                path = above if len(above) > LONGEST_PATH else ".".join([f"{above}/{tag}", *named])
                self.containers.append([path, at, 0, 0, 0])
                at = len(self.containers) - 1
            stack.append((tag, at, outside, in_article))
        close_block()

    def best(self) -> tuple[str, int]:
        """Path and score of the container with most running text of its own.

        An article element stands for all that is in it. So does a parent that adds only headings.
        """
        scores = [0.0] * len(self.containers)
        own = [box[2] - 2 * box[3] for box in self.containers]
        for (_, parent, *_), score in zip(self.containers, own):
            if parent >= 0:
                own[parent] -= score
        for i, score in enumerate(own):
            at = i
            while at > 0 and not self._is_article(at):
                at = self.containers[at][1]
            if at > 0:
                scores[at] += score
            else:
                scores[i] += score
                if i:
                    scores[self.containers[i][1]] += score / 2
        found = max(range(len(scores)), key=lambda i: (scores[i], -i))
        while (parent := self.containers[found][1]) > 0 and not self.containers[parent][0].rpartition("/")[2].startswith("body"):
            added, headings = (self.containers[parent][k] - self.containers[found][k] for k in (2, 4))
            if added != headings:
                break
            found = parent
        return self.containers[found][0], max(0, int(scores[found]))

    def _is_article(self, at: int) -> bool:
        return self.containers[at][0].rpartition("/")[2].split(".")[0] == "article"

    def text(self, path: str) -> str:
        """The blocks inside all containers with this path, in page order."""
        inside = [False] * len(self.containers)
        for i, (own, parent, *_) in enumerate(self.containers):
            inside[i] = own == path or (parent >= 0 and inside[parent])
        return " ".join(text for at, text in self.blocks if inside[at])


@F.pandas_udf(StructType([StructField("path", StringType()), StructField("score", LongType())]))
def _vote(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([Page(p or "").best() for p in pages], columns=["path", "score"])


@F.pandas_udf(StringType())
def _text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, paths in batches:
        texts = []
        for source, path in zip(pages, paths):
            page = Page(source or "")
            texts.append((page.text(path) if path is not None else "") or page.text(page.best()[0]))
        yield pd.Series(texts, dtype=str)


def host(url: str) -> Column:
    """The host of an address in lower case, '' if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """Per host the container path that most of its pages vote for; pages without text don't vote."""
    votes = pages.select(host("url").alias("host"), _vote("html").alias("vote")).filter("vote.score > 0")
    counted = votes.groupBy("host", "vote.path").agg(F.count(F.lit(1)).alias("pages"), F.sum("vote.score").alias("score"))
    # The most pages, then the most text, then the first path by name.
    best = counted.groupBy("host").agg(F.min(F.struct((-F.col("pages")).alias("p"), (-F.col("score")).alias("s"), "path")).alias("best"))
    return best.select("host", "best.path")


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with the column ``text``, replaced if it exists.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by one space. NULL, empty and text-free pages give ''. A page
    without a usable address belongs to the host ''. Repeated pages each vote.
    """
    # Stored, so that Spark knows its size and sends it to the pages only while it is small.
    paths = stored(host_paths(pages)).select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    joined = pages.drop("text").withColumn("_at", host("url")).join(paths, F.col("_at") == F.col("_host"), "left")
    return joined.withColumn("text", _text("html", "_path")).drop("_at", "_host", "_path")
