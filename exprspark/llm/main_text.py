"""The main text of web pages, by the style tree of the site they belong to."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import re
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.llm.common import save, table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li", "main", "ol", "p", "pre", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that never hold text of the page, and those made for what surrounds an article.
SILENT = {"head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio",
          "video", "select", "textarea", "button", "datalist", "title"}
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
ARTICLE = {"article", "main"}
# Class names, ids and roles that sites give to what surrounds an article.
HINTS = set("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
complementary contentinfo cookie cookies consent disqus footer form gdpr header masthead menu modal nav navbar
navigation newsletter notice notices pagination popup promo promotion recommended related replies search share
sharing sidebar social sponsor sponsored subscribe toolbar widget
comment-list comments-area cookie-banner cookie-bar cookie-consent cookie-notice footer-nav main-menu main-nav
main-navigation nav-menu page-footer page-header primary-menu related-posts search-form share-buttons side-bar
site-footer site-header site-nav site-navigation skip-link social-links top-bar widget-area""".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# What markup says about a block weighs PRIOR, what its site's other pages show the rest.
PRIOR = 0.6
IMPORTANT = 0.5


class BlockReader(HTMLParser):
    """Reads a page into blocks of text with their place in the style tree."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: tag, path, silent, what the markup says (0 around, 0.5 nothing, 1 article),
        # and whether an article may still begin below names that say otherwise.
        self.open: list[tuple[str, int, bool, float, bool]] = [("", 0, False, 0.5, True)]
        self.blocks: list[tuple[int, int, float, str]] = []
        self.text: list[str] = []
        self.inner: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in AROUND:
            self._end_block()
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd") or tag[0] == "h" and tag[1:].isdigit():
                self._close({tag, "p"} if tag != "p" else {"p"})
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag not in BLOCKS and tag not in AROUND and tag not in SILENT:
            self.inner.append(tag)  # inline markup belongs to the look of its block
            return
        _, path, silent, says, may_begin = self.open[-1]
        own = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "style", "hidden", "aria-hidden")}
        names = " ".join(own.get(k, "") for k in ("class", "id", "role")).lower().replace("_", "-").split()
        if "hidden" in own or own.get("aria-hidden") == "true" or HIDDEN.search(own.get("style", "")):
            silent = True
        if tag in AROUND and not (tag == "header" and says == 1):
            says = 0.0
            may_begin = may_begin and tag == "form"  # some sites wrap the whole page in a form
        elif tag != "body" and HINTS.intersection(names):  # names of the body describe the page
            says = 0.0
        elif tag in ARTICLE and (says or may_begin):
            # Articles further in, such as single comments, stay what their surroundings are.
            says, may_begin = 1.0, False
        look = f"{path} {tag} {own.get('class', '')}".encode()
        self.open.append((tag, xxhash.xxh3_64_intdigest(look) >> 1, silent or tag in SILENT, says, may_begin))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in AROUND or tag in SILENT:
            self._end_block()
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    return
            if tag == "p":
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)

    def _close(self, tags: set[str]) -> None:
        # An unclosed paragraph or item ends where the next one begins, within its container.
        while self.open[-1][0] in tags:
            self.open.pop()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, path, _, says, _ = self.open[-1]
            look = xxhash.xxh3_64_intdigest(" ".join(self.inner).encode()) >> 1
            self.blocks.append((path, look, says, text))
        self.text, self.inner = [], []


def read_blocks(html: str | None) -> list[tuple[int, int, float, str]]:
    """Blocks of a page in order: path in the style tree, look, what the markup says, and text."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    return reader.blocks


def page_blocks(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``blocks`` in place of ``html``."""
    source = pages.select("page_id", "url", F.lower(F.coalesce(F.regexp_extract(
        "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))).alias("host"), "html")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("path", pa.int64()), ("look", pa.int64()), ("says", pa.float64()), ("text", pa.string())]))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [[dict(zip(("path", "look", "says", "text"), b)) for b in read_blocks(html)]
                         for html in part.column("html").to_pylist()]
                yield pa.record_batch([part.column("page_id"), part.column("url"), part.column("host"),
                                       pa.array(found, kind)], names=["page_id", "url", "host", "blocks"])

    schema = source.select("page_id", "url", "host", F.lit(None).cast(
        "array<struct<path:long,look:long,says:double,text:string>>").alias("blocks")).schema
    return source.mapInArrow(work, schema)


def site_tree(blocks: DataFrame) -> DataFrame:
    """Importance of every node of each host's style tree, by how much its pages differ there.

    The pages of a host are merged by path.  Content importance is the entropy of the texts found
    at a node, presentation importance that of their inline markup, each as a share of the most
    that the number of blocks allows.  A node that says the same everywhere has 0, and one seen
    once has 1.  Copies of a page count once, so that they don't make an article look like a menu.
    Returns ``host, path, says, importance``, the latter with the markup's word.
    """
    pages = blocks.select("host", F.transform("blocks", lambda b: F.struct(
        b.path.alias("path"), b.says.alias("says"), b.look.alias("look"), F.xxhash64(b.text).alias("text"))).alias("blocks")).distinct()
    seen = pages.select("host", F.explode("blocks").alias("b")).select(
        "host", "b.path", "b.says", F.explode(F.array(
            F.struct(F.lit(0).alias("kind"), F.col("b.text").alias("value")),
            F.struct(F.lit(1).alias("kind"), F.col("b.look").alias("value")))).alias("v"))
    counts = seen.groupBy("host", "path", "says", "v").agg(F.count(F.lit(1)).alias("n"))

    def entropy(kind: int):
        own = F.when(F.col("v.kind") == kind, F.col("n"))
        total = F.sum(own)
        return F.when(total > 1, (F.log(total) - F.sum(own * F.log("n")) / total) / F.log(total)).otherwise(1.0)

    site = counts.groupBy("host", "path", "says").agg((0.8 * entropy(0) + 0.2 * entropy(1)).alias("differs"))
    return site.select("host", "path", "says", (PRIOR * F.col("says") + (1 - PRIOR) * F.col("differs")).alias("importance"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the article of every page without what surrounds it.

    Blocks at nodes of low importance in the site's tree are removed.  Markup outweighs the
    statistics: an article stays even if all pages of its site repeat it, and a menu goes even
    if every page has its own.  Character references are decoded, white space within a block
    becomes one space, and blocks are joined by line breaks.  Null and empty pages have no text.
    """
    blocks = save(page_blocks(pages), "page-blocks")
    # Saved first, so that Spark knows its size: while it is small, no page text is shuffled.
    low = save(site_tree(blocks).where(F.col("importance") < IMPORTANT)
               .groupBy("host").agg(F.collect_set(F.struct("path", "says")).alias("low")), "site-trees")
    kept = F.filter("blocks", lambda b: F.col("low").isNull() | ~F.array_contains(
        F.col("low"), F.struct(b.path.alias("path"), b.says.alias("says"))))
    return blocks.join(low, "host", "left").select("page_id", "url", F.coalesce(
        F.array_join(F.transform(kept, lambda b: b.text), "\n"), F.lit("")).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages`` and its length in characters."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
