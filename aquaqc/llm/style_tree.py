"""Main text of web pages by site style trees.

The pages of a host share their frame: menus, notices and footers stand in the
same branch of every page and say much the same, while articles differ.  All
pages of a host are merged into one tree.  A text's importance is how little it
is spread over the pages that have its branch: 1 on one page, near 0 on all of many.
A branch's importance is the mean of its texts'.  A text goes if both together
are low, so one of a single page always stays and one of every page goes,
whatever else the page has.  Few pages tell little, so each branch is taken to have
some more pages without its texts.  Branches named as a frame, such as ``nav``
or ``comments``, go whole, as comments differ like articles do, unless nearly
all that differs on the site stands in them and some of it is long.  So the only
long text of a site of one page stays, however the elements around it are named.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaqc.llm.corpus import read_table, text_or_empty
from aquaqc.session import materialize

UNSEEN_PAGES = 6  # pages that each branch is taken to have besides, on which its texts are not
MOST = 0.5  # share of a site's differing text that no frame has, unless
LITTLE = 0.1  # more than this part of it stands outside all frames
LONG = 160  # characters of a text, times the pages of its branch, that tell an article from a menu

# Elements that begin a new block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is not text of the page.
UNSEEN = frozenset("""applet audio button canvas datalist embed head iframe math noscript object option
    script select style svg template textarea title video""".split())
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}}
# Names and classes of frames, and of articles.
FRAME = frozenset("""ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer form header login menu modal nav navbar navigation
    newsletter notice notices pager pagination popup promo related replies search share sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split())
ARTICLE = frozenset("article main post story".split())
_words = re.compile(r"[a-z]+").findall


class PageParser(HTMLParser):
    """Cuts a page into blocks of text, each with the branch of elements that it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str]] = []  # element and its label
        self.unseen: list[str] = []
        self.parts: list[str] = []
        self.blocks: list[tuple[str, str]] = []
        self.feed(html)
        self.close()
        while self.stack:
            self._pop()
        self._end_block()

    def branch(self) -> str:
        return "/".join(label for _, label in self.stack)

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((self.branch(), text))

    def _pop(self) -> None:
        self._end_block()
        self.stack.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unseen or tag in UNSEEN:
            if tag not in EMPTY:
                self.unseen.append(tag)
            return
        if tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS:
            return
        self._end_block()
        while self.stack and (self.stack[-1][0] == "p" or self.stack[-1][0] in CLOSES_ITSELF.get(tag, ())):
            self._pop()
        if tag in EMPTY:
            return
        given = dict(attrs)
        names = _words(f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
        label = ".".join([tag, *dict.fromkeys(names)])
        self.stack.append((tag, label))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN and self.unseen:
            self.unseen.pop()

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[len(self.unseen) - 1 - self.unseen[::-1].index(tag):]
            return
        if any(tag == name for name, _ in self.stack):
            while self.stack[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)


@lru_cache(10_000)
def roles(path: str) -> tuple[tuple[str, ...], bool]:
    """The branches on the path that are named as a frame, and whether it is in an article outside them."""
    frames, article, labels = [], False, path.split("/")
    for n, label in enumerate(labels, 1):
        element, *_ = names = label.split(".")
        names = set(names)
        if element != "body" and names & FRAME and not (article and names & FRAME == {"header"}):
            frames.append("/".join(labels[:n]))
        article = article or bool(names & ARTICLE)
    return tuple(frames), article and not frames


def _key(branch: str, text: str = "") -> int:
    """What a branch, or a text in it, is known by."""
    return xxhash.xxh3_64_intdigest(f"{branch}\n{text}") >> 1


def _site(url: str) -> Column:
    return F.coalesce(F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))), F.lit(""))


def tree_texts(pages: DataFrame) -> DataFrame:
    """(site, branch, key, chars, pages): on how many different pages of its site each text is.

    A row with no ``chars`` counts the pages that have the branch.  Pages with
    the same article, or without one with the same text, count as one page.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site, html in zip(batch["site"], batch["html"]):
                blocks = PageParser(html).blocks
                said = [text for branch, text in blocks if roles(branch)[1]] or [text for _, text in blocks]
                page = _key("\n".join(said))
                rows += [(site, page, branch, _key(branch, text), len(text)) for branch, text in set(blocks)]
                rows += [(site, page, branch, _key(branch), 0) for branch in {branch for branch, _ in blocks}]
            yield pd.DataFrame(rows, columns=["site", "page", "branch", "key", "chars"])

    found = pages.mapInPandas(features, "site string, page long, branch string, key long, chars long")
    return found.distinct().groupBy("site", "branch", "key", "chars").agg(F.count("*").alias("pages"))


def site_marks(pages: DataFrame) -> DataFrame:
    """(site, marks): keys of the texts of low importance, and of branches wrongly named as a frame."""
    texts = materialize(tree_texts(pages), "tree_texts")
    is_text, n = F.col("chars") > 0, F.col("pages")
    # A text on n of a branch's m pages has the importance 1 - log n / log (m and the unseen pages).
    nodes = texts.groupBy("site", "branch").agg(
        F.max(F.when(~is_text, n)).alias("of"),
        F.sum(F.when(is_text, n)).alias("seen"), F.sum(F.when(is_text, n * F.log(n))).alias("spread"),
        F.sum(n * F.col("chars")).alias("length"), F.sum(n * F.log(n) * F.col("chars")).alias("spread_length"),
        F.max("chars").alias("longest"))
    many = F.log(F.col("of") + UNSEEN_PAGES)

    @F.pandas_udf("struct<frames:array<string>,article:boolean>")
    def told(paths: pd.Series) -> pd.DataFrame:
        found = [roles(path) for path in paths]
        return pd.DataFrame({"frames": [list(f) for f, _ in found], "article": [a for _, a in found]})

    nodes = materialize(nodes.select(
        "site", "branch", "of", (1 - F.col("spread") / F.col("seen") / many).alias("importance"),
        (F.col("length") - F.col("spread_length") / many).alias("differing"),
        (F.col("longest") * F.col("of")).alias("long"), told("branch").alias("told"))
        .select("*", "told.*").drop("told"), "tree_nodes")

    # In an article, only what most pages say can be a notice.
    low = (1 - F.log(n) / many + F.col("importance") <= 1) & (~F.col("article") | (2 * n > F.col("of")))
    repeated = (texts.where(is_text & (n > 1)).join(nodes, ["site", "branch"])
                .where(low).select("site", "key"))

    differing = F.sum("differing")
    sites = nodes.groupBy("site").agg(
        differing.alias("all"), F.sum(F.when(F.size("frames") == 0, F.col("differing")).otherwise(0)).alias("free"))
    key = F.udf(lambda frame: _key(frame), "long")
    wrappers = (nodes.select("site", "long", "differing", F.explode("frames").alias("frame"))
                .groupBy("site", "frame").agg(differing.alias("inside"), F.max("long").alias("long"))
                .join(sites, "site").where((F.col("long") >= LONG) & (F.col("inside") > MOST * F.col("all"))
                                           & (F.col("free") < LITTLE * F.col("all")))
                .select("site", key("frame").alias("key")))
    return repeated.unionByName(wrappers).groupBy("site").agg(F.collect_set("key").alias("marks"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the blocks of each page that are not of its site's frame, two newlines apart.

    White space in a block becomes one space.  Null or empty pages, and pages
    without an article, have an empty text.  Pages whose URL has no host form one
    site together.
    """
    pages = pages.select("page_id", "url", text_or_empty("html").alias("html"), _site("url").alias("site"))
    marks = materialize(site_marks(pages.select("site", "html")), "site_marks")

    @F.pandas_udf("string")
    def article(htmls: pd.Series, lists: pd.Series) -> pd.Series:
        texts = []
        for html, marked in zip(htmls, lists):
            marked = set() if marked is None else set(marked.tolist())
            texts.append("\n\n".join(
                text for branch, text in PageParser(html).blocks
                if all(_key(frame) in marked for frame in roles(branch)[0]) and _key(branch, text) not in marked))
        return pd.Series(texts, dtype=object)

    return pages.join(marks, "site", "left").select("page_id", "url", article("html", "marks").alias("text"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page and its length."""
    articles = extract_articles(read_table(spark, tables_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))
