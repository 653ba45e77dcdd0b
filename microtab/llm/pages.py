"""Main text of web pages, by markup and by text that a host repeats.

Markup says what most of a page is: an ``article`` holds the text, and menus,
footers and the like never do.  Pages without a marked text are cleaned with
the suffixes of their host's pages.  The words outside marked texts form one
stream for each page.  Suffixes that begin alike on enough different pages are
boilerplate; the words they share are removed and the rest stays.  A few equal
words must open suffixes on most pages of the host, as menus do, since common
phrases recur on some; a long run of words needs a fixed number of pages.  Only
these beginnings matter, so the order of the suffixes is kept as groups of equal
beginnings, which Spark counts without gathering a host.

Marked texts are searched too, since notices also stand inside an ``article``.
A notice is a block of its own there, so only suffixes that begin a block are
entered, and they have to agree to the block's end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from microtab.session import new_run_dir

#: Words of a run that is boilerplate when it recurs on more than half of a host's pages, and on so many at least.
SHORT_RUN, FEWEST_PAGES = 5, 3
#: Words of a run that is boilerplate when it recurs on so many pages, however large the host is.
LONG_RUN, MANY_PAGES = 25, 10
#: Numbers in the sketch of a page, and how many must agree in near-copies.
SKETCH, ALIKE = 32, 24

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the main text.
CHROME = set("head nav footer aside button select textarea dialog script style noscript template svg iframe object canvas".split())
#: Names in class, id or role of such elements.
COMMENT_NAMES = set("comment comments respond disqus".split())
CHROME_NAMES = COMMENT_NAMES | set("related recommended cookie cookies consent breadcrumb breadcrumbs pagination".split())
#: Names of page furniture that are also given to what surrounds a whole page or text.
LOOSE_NAMES = set(
    "ad ads advert advertisement sponsored promo sidebar menu nav navbar navigation footer share sharing social newsletter "
    "subscribe signup popup modal widget login search complementary contentinfo more teaser teasers".split()
)
INNER_NAMES = CHROME_NAMES | LOOSE_NAMES
#: Names that mean furniture outside a text, and its title or a remark inside.
OUTER_NAMES = set("header banner notice alert".split())
#: What a name of several parts may hold besides, as in ``share-buttons``; ``related-work`` is no furniture.
FILLERS = set(
    "area bar block box buttons container form inner links list news outer panel post posts read reader section site slot stories "
    "top bottom unit user wrap wrapper".split()
)
#: Elements that end an open one beside them, and the elements that bound where it is looked for.
BESIDE = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
MAIN_NAMES = set(
    "main article content post entry story body main-content page-content article-content article-body post-content post-body "
    "entry-content story-body".split()
)


_BLOCKS = StructType().add("text", StringType()).add("plain", ArrayType(StringType())).add("chrome", ArrayType(StringType()))


class _Blocks(HTMLParser):
    """Splits a page into blocks of text, each with its kind and the loose furniture around it.

    Forms, hidden elements and elements with a loose name are furniture on most
    pages and surround the whole text on others.  They are numbered, and
    ``wrappers`` tells them apart when the page has been read.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, tuple[int, ...]]] = []
        self.words: list[str] = []
        self.blocks: list[tuple[str, str, tuple[int, ...]]] = []
        #: For each loose element, the elements that show it to surround a text; none are left once one was met.
        self.loose: list[tuple[str, ...]] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((text, *(self.open[-1][1:] if self.open else ("plain", ()))))
        self.words = []

    def _place(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[str, tuple[int, ...]]:
        """Kind of an element, and the numbers of the loose elements around it, itself included."""
        outer, around = self.open[-1][1:] if self.open else ("plain", ())
        if outer == "chrome" or tag in CHROME:
            return "chrome", around
        for i in around:
            if tag in self.loose[i]:
                self.loose[i] = ()
        if not attrs and tag not in ("article", "main", "form", "header"):
            return outer, around
        given = dict(attrs)
        classes = (given.get("class") or "").lower().split()
        names = {*classes, *(given.get("role") or "").lower().split()}
        # The id of a heading or section is an anchor made from its title, unless it names the readers' comments.
        own = (given.get("id") or "").lower()
        if tag in ("div", "ul", "ol", "table") and "section" not in classes:
            names.add(own)
        elif tag == "section" and COMMENT_NAMES & set(re.split(r"[^a-z]+", own)):
            names.add(own)
        hidden = "hidden" in given or given.get("aria-hidden") == "true"
        loose = hidden or tag == "form" or (tag == "header" and outer != "main")
        if tag not in ("html", "body", "article", "main"):
            furniture = INNER_NAMES if outer == "main" else INNER_NAMES | OUTER_NAMES
            for name in names:
                parts = {part for part in re.split(r"[^a-z]+", name) if part}
                if parts & furniture and parts <= furniture | FILLERS:
                    if parts & CHROME_NAMES:
                        return "chrome", around
                    loose = True
        if loose:
            around = (*around, len(self.loose))
            self.loose.append(("article", "main") if hidden else () if tag == "form" else ("article", "main", "p"))
        if tag in ("article", "main") or (tag in ("div", "section") and names & MAIN_NAMES):
            return "main", around
        return outer, around

    def wrappers(self) -> set[int]:
        """Loose elements that surround a text: they hold at least as much as stands beside them."""
        held, beside = [0] * len(self.loose), {-1: 0}
        outside: dict[int, int] = {}
        for text, kind, around in self.blocks:
            for outer, i in zip((-1, *around), around):
                outside[i] = outer
                held[i] += len(text) if kind != "chrome" else 0
            if kind != "chrome":
                last = around[-1] if around else -1
                beside[last] = beside.get(last, 0) + len(text)
        return {i for i, outer in outside.items() if not self.loose[i] and held[i] >= max(1, beside.get(outer, 0))}

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_block()
            # A new block ends an open paragraph, and whatever was left open in it.
            inside = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] not in INLINE), -1)
            if inside >= 0 and self.open[inside][0] == "p":
                del self.open[inside:]
            ended, bounds = BESIDE.get(tag, ((), ()))
            for i in range(len(self.open) - 1, -1, -1) if ended else ():
                if self.open[i][0] in ended:
                    del self.open[i:]
                    break
                if self.open[i][0] in bounds:
                    break
        elif tag == "br":
            self.words.append(" ")
        if tag not in VOID:
            self.open.append((tag, *self._place(tag, attrs)))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data):
        self.words.append(data)

    def read(self, html: str | None) -> list[tuple[str, str]]:
        self.feed(html or "")
        self.close()
        self._end_block()
        wrappers = self.wrappers() if self.loose else set()
        return [(text, kind if wrappers.issuperset(around) else "chrome") for text, kind, around in self.blocks]


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """Text blocks of a page in order, each with ``main``, ``chrome`` or ``plain``."""
    return _Blocks().read(html)


@pandas_udf(_BLOCKS)
def _parsed(html: pd.Series) -> pd.DataFrame:
    """The text that is marked as main, or null, and the blocks around it or instead of it."""
    rows = []
    for page in html:
        blocks = page_blocks(page)
        marked, plain, chrome = ([text for text, kind in blocks if kind == wanted] for wanted in ("main", "plain", "chrome"))
        rows.append(("\n".join(marked) or None, plain, chrome))
    return pd.DataFrame(rows, columns=_BLOCKS.names)


def _stream(plain: Iterable[str], chrome: Iterable[str]) -> tuple[list[list[str]], list[str]]:
    """Words of the plain blocks, and the page's stream: those words, then the page furniture's."""
    blocks = [text.split(" ") for text in plain]
    return blocks, [word for block in chain(blocks, (text.split(" ") for text in chrome)) for word in block]


def _runs(words: list[str], length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words that start at each word; those of long runs are odd."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    n = max(0, len(words) - length + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return (runs << np.uint64(1) | np.uint64(length == LONG_RUN)).view(np.int64)


def _sketch(runs: np.ndarray) -> np.ndarray:
    """The least of the runs in each of ``SKETCH`` orders; two pages agree in about the share of runs they have in common."""
    factors = np.random.default_rng(1).integers(1, 1 << 63, SKETCH, dtype=np.uint64) | np.uint64(1)
    mixed = runs.view(np.uint64) ^ (runs.view(np.uint64) >> np.uint64(31))
    return np.array([(mixed * f).min() for f in factors]).view(np.int64)


@pandas_udf(ArrayType(ArrayType(LongType())))
def _summary(marked: pd.Series, plain: pd.Series, chrome: pd.Series) -> pd.Series:
    """The distinct runs of each page's stream, and its sketch, which is empty for a page with marked text or without a run."""
    rows = []
    for has_text, *page in zip(marked, plain, chrome):
        blocks, stream = _stream(*page)
        short = _runs(stream, SHORT_RUN)
        own = short[: max(0, sum(map(len, blocks)) - SHORT_RUN + 1)]
        rows.append([np.unique(np.concatenate([short, _runs(stream, LONG_RUN)])), _sketch(own) if len(own) and not has_text else own[:0]])
    return pd.Series(rows, dtype=object)


@pandas_udf(StringType())
def _unique_text(plain: pd.Series, chrome: pd.Series, repeated: pd.Series) -> pd.Series:
    """Plain blocks without the words that a repeated run covers."""
    texts = []
    for *page, known in zip(plain, chrome, repeated):
        blocks, stream = _stream(*page)
        gone = np.zeros(len(stream), bool)
        if known is not None:
            for length in (SHORT_RUN, LONG_RUN):
                starts = np.flatnonzero(np.isin(_runs(stream, length), known))
                for k in range(length):
                    gone[starts + k] = True
        kept, at = [], 0
        for block in blocks:
            left = [w for k, w in enumerate(block, at) if not gone[k]]
            at += len(block)
            kept += [" ".join(left)] if left else []
        texts.append("\n".join(kept))
    return pd.Series(texts, dtype=object)


def _near_copies(summaries: DataFrame) -> DataFrame:
    """``host`` and ``page`` of pages that nearly repeat another page of the host, which is not listed itself."""
    sketched = summaries.select("host", "page", F.col("summary")[1].alias("sketch")).filter(F.size("sketch") > 0)
    parts = sketched.select("host", "page", "sketch", F.posexplode("sketch").alias("at", "least"))
    first = parts.groupBy("host", "at", "least").agg(F.min(F.struct("page", "sketch")).alias("first"))
    agree = F.size(F.filter(F.zip_with("sketch", "first.sketch", lambda a, b: a == b), lambda same: same))
    near = parts.join(first, ["host", "at", "least"]).filter((F.col("page") != F.col("first.page")) & (agree >= ALIKE))
    return near.select("host", "page").distinct()


def _repeated_runs(summaries: DataFrame) -> DataFrame:
    """``host`` and ``run`` of the runs that are boilerplate there."""
    different = summaries.join(_near_copies(summaries), ["host", "page"], "left_anti")
    sizes = different.groupBy("host").agg(F.count("summary").alias("host_pages"))
    return (
        different.select("host", F.explode(F.col("summary")[0]).alias("run")).groupBy("host", "run").agg(F.count("*").alias("n"))
        .filter(F.col("n") >= FEWEST_PAGES)
        .join(sizes, "host")
        .filter((2 * F.col("n") > F.col("host_pages")) | ((F.col("run") % 2 != 0) & (F.col("n") >= MANY_PAGES)))
        .select("host", "run")
    )


def _site_notices(parsed: DataFrame) -> DataFrame:
    """``host`` and ``notices``: hashes of the blocks in marked texts that are boilerplate there."""
    long_blocks = F.filter(F.split("text", "\n"), lambda block: F.size(F.split(block, " ")) >= SHORT_RUN)
    starts = parsed.filter("text is not null").select(
        "host", "page", F.array_distinct(F.transform(long_blocks, lambda block: F.xxhash64(block))).alias("starts")
    ).dropDuplicates(["host", "page"])
    sizes = starts.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (
        starts.select("host", F.explode("starts").alias("start")).groupBy("host", "start").agg(F.count("*").alias("n"))
        .filter(F.col("n") >= FEWEST_PAGES)
        .join(sizes, "host")
        .filter(2 * F.col("n") > F.col("host_pages"))
        .groupBy("host").agg(F.collect_list("start").alias("notices"))
    )


def _without_notices(text: Column, notices: Column) -> Column:
    """A marked text without its host's notices; one that is mostly repeated is a copy of another page's and stays whole."""
    left = F.array_join(F.filter(F.split(text, "\n"), lambda block: ~F.array_contains(notices, F.xxhash64(block))), "\n")
    return F.when(2 * F.length(left) > F.length(text), left).otherwise(text)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Takes ``page_id``, ``url`` and ``html``.  Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by line
    feeds.  A null or empty page has an empty text.  Pages without a host share
    the empty host.  Copies and near-copies count as one page, so they do not
    remove each other's text; repeated rows each get a row.

    Every page is parsed once, and its text and the blocks around it are stored
    under ``spark.checkpoint.dir``.  Every host is searched for text that it
    repeats: for whole blocks in marked texts, and word by word where pages are
    unmarked.
    """
    spark = pages.sparkSession
    stored = new_run_dir(spark, "pages")
    host = F.coalesce(_host(F.col("url")), F.lit(""))
    # An empty page has no number, as it tells nothing about its host.
    page = F.when(F.col("html") != "", F.xxhash64("html"))
    pages.select("page_id", "url", host.alias("host"), page.alias("page"), _parsed("html").alias("found")).write.parquet(stored)
    parsed = spark.read.parquet(stored).select("page_id", "url", "host", "page", "found.*")
    unmarked = parsed.filter("text is null and page is not null")
    hosts = unmarked.select("host").distinct()
    # Every use needs the whole summary, so Spark makes and shuffles the summaries once.
    around = parsed.filter("page is not null").select("host", "page", F.col("text").isNotNull().alias("marked"), "plain", "chrome")
    summaries = (
        around.join(hosts, "host", "left_semi")
        .select("host", "page", _summary("marked", "plain", "chrome").alias("summary")).dropDuplicates(["host", "page"])
    )
    found = (
        summaries.filter(F.size(F.col("summary")[1]) > 0)
        .select("host", "page", F.explode(F.col("summary")[0]).alias("run"))
        .join(_repeated_runs(summaries), ["host", "run"])
        .groupBy("host", "page").agg(F.collect_set("run").alias("repeated"))
    )
    by_host = unmarked.join(found, ["host", "page"], "left").select(
        "page_id", "url", _unique_text("plain", "chrome", "repeated").alias("text")
    )
    # Stored, the notices have a known size, and few of them are joined without shuffling the texts.
    noticed = new_run_dir(spark, "notices")
    _site_notices(parsed).write.parquet(noticed)
    marked = parsed.filter("text is not null or page is null").join(spark.read.parquet(noticed), "host", "left")
    by_markup = marked.select("page_id", "url", F.coalesce(_without_notices(F.col("text"), F.col("notices")), F.lit("")).alias("text"))
    return by_markup.union(by_host).withColumn("n_chars", F.length("text").cast("long"))
