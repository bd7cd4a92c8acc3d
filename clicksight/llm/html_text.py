"""Main text of web pages by removing what a site's pages share.

Pages of a host are cut into element subtrees, from whole sections down to
single paragraphs and list items; inline elements stay with their sentence.
Spark counts, per host, on how many different pages each subtree occurs; one
that recurs on many of them is part of the site's template and is deleted.
Elements whose tag or class says that they are no content (menus, forms, adverts,
comments) go as well, since a host with few pages shows no template.

Where a page marks its article, only that is read. Articles may quote each other,
so what lies inside them counts apart and is a template, such as a notice, only if
it recurs on half of the host's pages. Headings of an article stay, and so does an
article that holds nothing but templates.

An existing column of the output's name stays; the new one then gets an underscore
in front. Null pages give empty text. Pages with the same content count once as evidence
for a template, whatever surrounds it, and are extracted one by one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from clicksight.llm.common import free_name, saved

MIN_PAGES = 5
MIN_SHARE = 0.1
MIN_ARTICLE_SHARE = 0.5

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.I | re.S,
)
LABELS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that begin and end a block of text.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr figcaption address caption summary hr".split())
CONTAINERS = frozenset("body div section article main nav header footer aside form ul ol dl table thead tbody tfoot figure details dialog menu fieldset select button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN_TEXT = ("article", "main")
# Elements and whole class names that mark a subtree as no content.
NO_CONTENT = frozenset("nav footer aside form menu dialog select button".split())
NO_CONTENT_LABELS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead "
    "menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe widget "
    "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice main-nav nav-menu related-posts "
    "share-buttons site-footer site-header site-nav social-share".split()
)
# Class names of lists whose articles are not the page's own.
OTHER_ARTICLES = frozenset("comment comments comment-list comments-area disqus related related-posts".split())


class Block(NamedTuple):
    """Text of one element, with that element and the numbers of the containers around it."""

    text: str
    tag: str
    attributes: str
    around: tuple[int, ...]


class Page:
    """Blocks of text of one page and the container elements around them."""

    def __init__(self, source: str):
        self.source = source
        self.blocks: list[Block] = []
        self.tags: list[str] = ["html"]
        self.dropped: list[bool] = [False]
        self.others: list[bool] = [False]
        self.hashes: dict[int, int] = {}
        self.spans: list[list[int]] = [[0, len(source)]]
        self._read()

    def _read(self) -> None:
        stack, pieces, position, element = [0], [], 0, ("", "")

        def end_block() -> None:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                self.blocks.append(Block(text, *element, tuple(stack)))
            pieces.clear()

        for token in TOKEN.finditer(self.source):
            pieces.append(self.source[position : token.start()])
            position = token.end()
            tag = (token["tag"] or "").lower()
            if tag == "br":
                pieces.append(" ")
            if tag in TEXT_BLOCKS:
                end_block()
                element = ("", "") if token["end"] else (tag, token["attributes"])
            elif tag in CONTAINERS:
                end_block()
                element = ("", "")
                if not token["end"]:
                    stack.append(self._open(tag, token["attributes"], token.start(), stack))
                elif tag in (open_tags := [self.tags[i] for i in stack]):
                    while stack[-1] and self.tags[stack[-1]] != tag:
                        self.spans[stack.pop()][1] = token.start()
                    if open_tags[0] != tag:
                        self.spans[stack.pop()][1] = position
        pieces.append(self.source[position:])
        end_block()

    def _open(self, tag: str, attributes: str, start: int, stack: list[int]) -> int:
        labels = {name for found in LABELS.findall(attributes) for value in found for name in value.lower().split()}
        site_header = tag == "header" and not self.in_main_text(stack)
        no_content = tag in NO_CONTENT or site_header or not NO_CONTENT_LABELS.isdisjoint(labels)
        if tag == "main" or tag == "article" and not any(self.others[i] for i in stack):
            # What holds the main text is content, whatever its name says.
            for i in stack:
                self.dropped[i] = False
        self.tags.append(tag)
        self.dropped.append(no_content and tag not in ("body", *MAIN_TEXT))
        self.others.append(not OTHER_ARTICLES.isdisjoint(labels) and tag not in ("body", *MAIN_TEXT))
        self.spans.append([start, len(self.source)])
        return len(self.tags) - 1

    def in_main_text(self, around: Iterable[int]) -> bool:
        return any(self.tags[i] in MAIN_TEXT for i in around)

    def content(self, templates: set[int] = frozenset()) -> list[str]:
        """Blocks outside templates and dropped elements, only those of the article where one is marked."""
        kept = [block for block in self.blocks if not any(self.dropped[i] for i in block.around)]
        for mark in MAIN_TEXT:
            if marked := [block for block in kept if any(self.tags[i] == mark for i in block.around)]:
                own = [block for block in marked if templates.isdisjoint(self.subtrees(block)[block.tag in HEADINGS :])]
                return [block.text for block in own or marked]
        return [block.text for block in kept if templates.isdisjoint(self.subtrees(block))]

    def _element(self, i: int) -> int:
        if i not in self.hashes:
            self.hashes[i] = hashed(self.source[slice(*self.spans[i])])
        return self.hashes[i]

    def subtrees(self, block: Block) -> list[int]:
        """Hashes of the subtrees that hold a block, the block itself first.

        The lowest bit tells whether the block belongs to a marked main text.
        """
        hashes = [hashed(f"<{block.tag}{block.attributes}>{block.text}"), *(self._element(i) for i in block.around if self.tags[i] not in ("html", "body"))]
        inside = self.in_main_text(block.around)
        return [h & ~1 | inside for h in hashes]


def hashed(content: str) -> int:
    return xxh64_intdigest(content.encode("utf-8", "replace")) - (1 << 63)


@F.arrow_udf(T.StructType([T.StructField("page", T.LongType()), T.StructField("trees", T.ArrayType(T.LongType()))]))
def page_subtrees(pages: pa.Array) -> pa.Array:
    """A hash of each page's content, and those of all its subtrees."""

    def hashes(source: str) -> dict:
        page = Page(source)
        return {"page": hashed("\n".join(page.content())), "trees": list({h for block in page.blocks for h in page.subtrees(block)})}

    return pa.array((hashes(page.as_py() or "") for page in pages), pa.struct([("page", pa.int64()), ("trees", pa.list_(pa.int64()))]))


@F.arrow_udf(T.StringType())
def page_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array(("\n".join(Page(p.as_py() or "").content(set(t.as_py() or ()))) for p, t in zip(pages, templates)), pa.string())


def host(url):
    """Lower-case host of a URL; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE, min_article_share: float = MIN_ARTICLE_SHARE) -> DataFrame:
    """Template subtrees of each host: (host, templates).

    A template recurs on at least ``min_share`` of a host's different pages, or on
    ``min_article_share`` of them if it lies in their main text. So a host has at most
    1 / ``min_share`` times as many as a page has subtrees.
    """
    trees = pages.select(host(F.col("url")).alias("host"), page_subtrees("html").alias("found")).select("host", "found.*")
    # The null entry stands for the page itself.
    each = trees.select("host", "page", F.explode(F.array_append("trees", F.lit(None).cast("long"))).alias("tree")).distinct()
    counts = saved(each.groupBy("host", "tree").count(), "site-subtrees")
    totals = counts.where("tree is null").select("host", F.col("count").alias("n_pages"))
    common = counts.where(F.col("tree").isNotNull() & (F.col("count") >= min_pages)).join(totals, "host")
    share = F.when(F.col("tree").bitwiseAND(F.lit(1)) == 1, min_article_share).otherwise(min_share)
    return common.where(F.col("count") >= share * F.col("n_pages")).groupBy("host").agg(F.collect_list("tree").alias("templates"))


def with_main_text(pages: DataFrame, output: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in a new column."""
    site, templates = free_name(pages, "site_host"), free_name(pages, "site_templates")
    found = saved(site_templates(pages), "site-templates").select(F.col("host").alias(site), F.col("templates").alias(templates))
    joined = pages.withColumn(site, host(F.col("url"))).join(found, site, "left")
    return joined.withColumn(free_name(pages, output), page_text("html", templates)).drop(site, templates)


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
