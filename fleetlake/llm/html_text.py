"""Main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a list of text blocks. Each block is described by its own and its neighbours' word count and link density, and
by the containers around it (article, navigation, advert, comments and so on). Names of containers can mislead or say nothing,
so length and neighbours decide there. The tree is trained on a small labelled table of blocks from made-up page layouts.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.trees import Tree, tree_of
from fleetlake.llm.texts import table, texts

TRAINING_PAGES = 1000

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not page text; the first group holds raw text, in which tags do not count.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
UNSEEN = frozenset("head noscript template svg math button select datalist object canvas audio video".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var img wbr br input".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Words in class, id and role names that speak for menus, headers, footers, sidebars, notices, adverts and forms.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs"
    " header masthead footer sidebar aside widget complementary contentinfo cookie cookies consent gdpr notice notices alert popup modal"
    " dialog overlay newsletter subscribe signup login search social share sharing related recommended pagination pager toolbar"
    " copyright legal disclaimer".split())
COMMENT_NAMES = frozenset("comment comments reply replies respond discussion disqus".split())
ARTICLE_NAMES = frozenset("article content main post entry story body text".split())
#: With one of these, a header is that of the article: it holds the title.
TITLED_NAMES = frozenset("article post entry story".split())
#: The word after one of these tells how a page is laid out, not what a container holds, as in content-with-sidebar.
LAYOUT_WORDS = frozenset("with has no without".split())
#: How much a tag and a mere name speak for boilerplate.
BY_TAG, BY_NAME = 1.0, 0.5


def container_names(attributes: str) -> set[str]:
    """The lower-case words of the class, id and role names that speak of what a container holds."""
    names: set[str] = set()
    for value in _NAMES.findall(attributes):
        words = [part.lower() for part in _NAME_PARTS.findall(value)]
        names.update(word for before, word in zip(["", *words], words) if before not in LAYOUT_WORDS)
    return names


def text_blocks(page: str) -> list[tuple[str, int, int, float, int]]:
    """(text, characters in links, in an article, in boilerplate, in comments) of each text block, in page order.

    Block-level tags end a block; inline tags do not. A link around blocks covers the text of all of them. Character references are decoded and white space is one space.
    """
    blocks: list[tuple[str, int, int, float, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    stack = [("", 0, 0, 0, 0, 0)]  # tag, article, boilerplate, comments, unseen, link

    def close() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                _, article, boilerplate, comments, _, _ = stack[-1]
                blocks.append((text, sum(len("".join(x.split())) for x in linked), article, boilerplate, comments))
            parts.clear()
            linked.clear()

    def say(raw: str) -> None:
        if raw and not stack[-1][4]:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            if stack[-1][5]:
                linked.append(text)

    at = 0
    while found := _TOKEN.search(page, at):
        say(page[at : found.start()])
        at = found.end()
        ends, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            say(" ")
        if tag not in INLINE:
            close()
        if ends:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth and not (tag in INLINE and any(t not in INLINE for t, *_ in stack[depth:])):
                del stack[depth:]
            elif depth and tag == "a":  # blocks in the link are still open
                stack[depth:] = [("" if i == 0 else t, *rest, 0) for i, (t, *rest, _) in enumerate(stack[depth:])]
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in VOID or attributes.endswith("/") and tag not in ("a", "p", "div", "span"):
            continue
        if tag not in INLINE:
            inline = next((i for i in range(len(stack), 0, -1) if stack[i - 1][0] not in INLINE), 1)
            if stack[inline - 1][0] == "p":  # left open
                del stack[inline - 1 :]
            else:  # a link may hold blocks
                stack[inline:] = [level for level in stack[inline:] if level[0] == "a"]
            if tag == "li" and stack[-1][0] == "li":
                stack.pop()
        elif tag != "a" and not attributes:
            continue
        _, article, boilerplate, comments, unseen, link = stack[-1]
        names = container_names(attributes) if attributes and tag not in ("html", "body") else set()
        if article or names & TITLED_NAMES:
            names.discard("header")
        if names & COMMENT_NAMES:
            comments = 1
        if tag in ARTICLE_TAGS:
            article, boilerplate = 1, 0
        elif tag in BOILERPLATE_TAGS or tag == "header" and not article:
            boilerplate = BY_TAG
        elif tag != "header" and names & BOILERPLATE_NAMES:
            boilerplate = max(boilerplate, BY_NAME)
        elif names & ARTICLE_NAMES:
            article = 1
        stack.append((tag, article, boilerplate, comments, unseen or tag in UNSEEN, link or tag == "a" and "href" in attributes.lower()))
    say(page[at:])
    close()
    return blocks


def block_features(blocks: list[tuple[str, int, int, float, int]]) -> np.ndarray:
    """For each block: word count and link density of it, the one before and the one after, then its three containers."""
    own = np.array([(text.count(" ") + 1, links / max(1, len(text) - text.count(" "))) for text, links, *_ in blocks])
    edge = np.zeros((1, 2))
    around = np.concatenate([own, np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])], axis=1)
    return np.concatenate([around, np.array([b[2:] for b in blocks], float)], axis=1)


def labelled_blocks(pages: int = TRAINING_PAGES, seed: int = 7) -> list[tuple[np.ndarray, int]]:
    """The training table: features and label (1: main text) of the blocks of ``pages`` made-up page layouts."""
    r = random.Random(seed)
    main = lambda low=1, high=90: " ".join(["main"] * r.randint(low, high))
    rest = lambda low=1, high=30: " ".join(["rest"] * r.randint(low, high))
    links = lambda: "".join(f"<li><a href='/x'>{rest(1, 4)}</a></li>" for _ in range(r.randint(2, 8)))
    before = [lambda: f"<nav><ul>{links()}</ul></nav>", lambda: f"<header><div>{rest(1, 90)}</div></header>", lambda: f"<ul>{links()}</ul>",
              lambda: f"<div class='ad'>{rest()}</div>", lambda: f"<div class='cookie-notice'><p>{rest()}</p></div>",
              lambda: f"<div id='sidebar'><p>{rest()}</p><ul>{links()}</ul></div>", lambda: f"<form>{rest(1, 90)}</form>",
              lambda: f"<div>{rest(1, 6)}</div>", lambda: f"<a href='/z'><div>{rest(1, 90)}</div><div>{rest()}</div></a>"]
    after = [lambda: f"<footer>{rest(1, 90)}</footer>", lambda: f"<aside><p>{rest(1, 90)}</p><p>{rest(1, 90)}</p></aside>", lambda: f"<div class='related'><ul>{links()}</ul></div>",
             lambda: f"<section id='comments'><p>{rest(1, 90)}</p><p>{rest(1, 90)}</p></section>",
             lambda: f"<div class='comment'><article><p>{rest(1, 90)}</p></article></div>", lambda: f"<p><a href='/'>{rest(1, 5)}</a></p>",
             lambda: f"<div>{rest(1, 6)}</div>", lambda: f"<a href='/z'><h3>{rest(1, 9)}</h3><p>{rest(1, 90)}</p></a>"]
    inside = [lambda: f"<div class='advert'>{rest()}</div>", lambda: f"<aside>{rest(1, 90)}</aside>", lambda: f"<div class='share'>{rest(1, 8)}</div>"]
    shells = ["<article>{}</article>", "<main><div>{}</div></main>", "<div class='post-content'>{}</div>", "<div>{}</div>",
              "<section>{}</section>", "<table><tr><td>{}</td></tr></table>", "<div class='page sidebar-right'>{}</div>", "<div id='banner-layout'>{}</div>"]
    unnamed = shells[3:]  # in these containers only length and neighbours tell
    rows = []
    for _ in range(pages):
        shell = r.choice(shells)
        low = 1 if shell not in unnamed else 35 if "sidebar" in shell or "banner" in shell else 12
        title = [f"<h1>{main(2, 15)}</h1>"] if r.random() < (0.9 if shell in unnamed else 0.6) else []
        body = [*title, *(f"<p>{main(low)} <a href='/y'>main</a></p>" if r.random() < 0.2 else f"<p>{main(low)}</p>"
                        for _ in range(r.randint(1, 9)))]
        if low == 1:
            for _ in range(r.randint(0, 2)):
                body.insert(r.randint(1, len(body)), r.choice(inside)())
        top, bottom = ("".join(part() for part in r.sample(kinds, r.randint(0, 3))) for kinds in (before, after))
        blocks = text_blocks(f"<html><body>{top}{shell.format(''.join(body))}{bottom}</body></html>")
        rows += [(f, int(b[0].startswith("main"))) for f, b in zip(block_features(blocks), blocks, strict=True)]
    return rows


def train_block_tree(spark: SparkSession) -> Tree:
    """A decision tree over the labelled blocks: 1 for main text."""
    rows = [(float(label), Vectors.dense(features.tolist())) for features, label in labelled_blocks()]
    frame = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    return tree_of(DecisionTreeClassifier(maxDepth=8, maxBins=128, minInstancesPerNode=10, seed=1).fit(frame))


def main_text(page: str, tree: Tree) -> str:
    blocks = text_blocks(page)
    if not blocks:
        return ""
    main = tree.predict(block_features(blocks)) > 0.5
    return "\n".join(block[0] for block, keep in zip(blocks, main, strict=True) if keep)


def with_main_text(pages: DataFrame, tree: Tree, source: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of their ``source`` column as ``name``; empty for a NULL page or one without main text."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page, tree) for page in texts(batch)], pa.string())

    return pages.withColumn(name, extract.asNondeterministic()(F.col(source)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return with_main_text(pages, train_block_tree(spark)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
