"""Extract the main text of web pages with a style tree of their site.

The pages of a host are laid over each other.  A branch of the page structure
that says the same on page after page, built alike, matters little; one whose
content and make-up vary matters much.  That variety, as an entropy, and what
the markup itself says about a branch (an article, a menu, an advert) give its
importance, and branches of low importance are cut from each page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import BROADCAST_ROWS, cut_lineage, lookup_side
from tessera.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style noscript template svg iframe object select textarea button "
                   "title canvas audio video map datalist".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# What an opening tag ends when it was left open.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",), "body": ("head",)}
MAIN = frozenset(["article", "main"])
ASIDE = frozenset("nav aside footer menu dialog".split())
AROUND = frozenset(["header", "form"])  # beside the article, unless the article lies within
ASIDE_NAMES = re.compile(
    r"(site-?|page-?|main-?|top-?|bottom-?)?(ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|comments?|reader-comments?"
    r"|disqus\w*|cookies?|consent|notices?|alerts?|menu|nav|navbar|navigation|breadcrumbs?|footer|header|related"
    r"|share|sharing|social|newsletter|subscribe|popup|modal|widget|pagination|toolbar|masthead)([-_]\w+)*", re.I)
# What markup and variety add to the importance of a branch at most.
MARKUP_SHARE, VARIETY_SHARE = 0.6, 0.4

Step = tuple[str, float]


class _Reader(HTMLParser):
    """Text blocks of a page, each with its branch: the labels of the open
    elements, outermost first, and how important the markup calls them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, float]] = []  # tag, label, importance by markup
        self.blocks: list[tuple[tuple[str, ...], float, str]] = []
        self.parts: list[str] = []
        self.unseen = 0
        self.main = False

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            steps = [x for x in self.open if x[0] not in INLINE]
            self.blocks.append((tuple(x[1] for x in steps), steps[-1][2] if steps else 0.5, text))

    def _close(self, index: int) -> None:
        for tag, _, _ in self.open[index:]:
            self.unseen -= tag in UNSEEN
            if tag not in INLINE:
                self._end_block()
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in INLINE:
                self.parts.append(" " if tag == "br" else "")
            else:
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            ends = ENDS.get(tag, ())
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends or self.open[i][0] == "p" and tag not in UNSEEN:
                    self._close(i)
                    break
                if self.open[i][0] not in INLINE and self.open[i][0] not in ends:
                    break
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        names = " ".join(named.values()).split()
        above = self.open[-1][2] if self.open else 0.5
        if tag in ASIDE or any(ASIDE_NAMES.fullmatch(n) for n in names) and tag not in ("html", "body"):
            value = 0.0
        elif tag in MAIN or named.get("role") in MAIN:
            value, self.main = (0.0 if above == 0.0 else 1.0), True
        elif tag in AROUND and above != 1.0 or tag == "form":
            value = 0.1
        else:
            value = above
        self.open.append((tag, ".".join([tag, *sorted(names)]), value))
        self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close(i)
                return

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)


def read_page(html: str | None) -> list[tuple[tuple[str, ...], float, str]]:
    """``(branch, importance by markup, text)`` of each block in page order.

    Importance is 1 inside an article, 0 in menus, adverts, comments and the
    like, 0.1 in forms and page headers, and 0.5 where the markup does not
    tell; the last becomes 0.2 on a page that marks its article.
    """
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader._close(0)
    reader._end_block()
    return [(b, 0.2 if reader.main and v == 0.5 else v, t) for b, v, t in reader.blocks]


def _key(parts: tuple[str, ...], markup: float) -> int:
    return xxhash.xxh64_intdigest("\0".join((*parts, f"{markup}")).encode("utf-8", "replace")) - (1 << 63)


def host_of(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased, or an empty string."""
    host = F.regexp_extract(url, "^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def _by_markup(markup: float, least_importance: float) -> bool | None:
    """Whether a branch stays if markup alone decides that, else None."""
    if MARKUP_SHARE * markup >= least_importance:
        return True
    return False if MARKUP_SHARE * markup + VARIETY_SHARE < least_importance else None


def _page_key(url: Column, html: Column) -> Column:
    return F.xxhash64(host_of(url), html)


def open_branches(pages: DataFrame, least_importance: float = 0.5) -> DataFrame:
    """The branches of each page that markup alone neither keeps nor cuts:
    ``host, page, copy, branch, markup, content, style``.

    ``page`` stands for equal pages of a host; ``copy`` also for pages that
    differ in menus, adverts and the like only.
    """
    @F.pandas_udf("array<struct<copy: long, branch: long, markup: double, content: long, style: long>>")
    def branches(htmls: pd.Series) -> pd.Series:
        out = []
        for html in htmls:
            below: dict[tuple[tuple[str, ...], float], tuple[list[str], list[str]]] = {}
            blocks = read_page(html)
            for branch, markup, text in blocks:
                if _by_markup(markup, least_importance) is None:
                    texts, labels = below.setdefault((branch, markup), ([], []))
                    texts.append(text)
                    labels.append(branch[-1] if branch else "")
            copy = below and _key(tuple(part for b, markup, text in blocks if markup > 0.1 for part in (*b, text)), 0)
            out.append([{"copy": copy, "branch": _key(*at), "markup": at[1], "content": _key(tuple(texts), 0),
                         "style": _key(tuple(labels), 0)} for at, (texts, labels) in below.items()])
        return pd.Series(out)

    return pages.select(host_of(F.col("url")).alias("host"), _page_key(F.col("url"), F.col("html")).alias("page"),
                        F.inline(branches("html")))


def branch_importance(seen: DataFrame) -> DataFrame:
    """Merge the pages of each host: ``host, branch, importance`` of the
    branches in ``seen``, made by :func:`open_branches`.

    For every branch, the entropy of its content over the pages that have it
    and the entropy of its make-up (the labels below it) are scaled to 0..1 by
    the most they could be.  A branch seen once counts as varied, and copies of
    a page, whatever menus and adverts surround them, count as one page.
    Markup has six tenths of the say, so that where it names a branch, it
    decides.
    """
    seen = seen.select("host", "copy", "branch", "markup", "content", "style").distinct()
    variants = seen.select("host", "branch", "markup", F.explode(F.array(
        F.struct(F.lit(0.75).alias("share"), F.col("content").alias("variant")),
        F.struct(F.lit(0.25).alias("share"), F.col("style").alias("variant")))).alias("of"))
    counts = variants.groupBy("host", "branch", "markup", "of").agg(F.count("*").alias("n"))
    total, spread = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    entropy = F.when(total > 1, (F.log(total) - spread / total) / F.log(total)).otherwise(1.0)
    varied = counts.groupBy("host", "branch", "markup", F.col("of.share").alias("share")).agg(entropy.alias("entropy"))
    return varied.groupBy("host", "branch", "markup").agg(
        F.sum(F.col("share") * F.col("entropy")).alias("variety")).select(
        "host", "branch", (MARKUP_SHARE * F.col("markup") + VARIETY_SHARE * F.col("variety")).alias("importance"))


def cut_branches(pages: DataFrame, least_importance: float = 0.5) -> DataFrame:
    """``page, cut``: for each page, those of its own branches that its site
    shows to be of low importance.  Pages without any give no row."""
    seen = cut_lineage(open_branches(pages, least_importance))
    low = lookup_side(branch_importance(seen).where(F.col("importance") < least_importance).select("host", "branch"))
    return seen.join(low, ["host", "branch"]).groupBy("page").agg(F.collect_set("branch").alias("cut"))


def extract_text(pages: DataFrame, least_importance: float = 0.5) -> DataFrame:
    """Add ``main_text`` to every row of ``pages`` (``url, html``).

    Blocks are joined by line breaks in page order, white space inside a block
    is one space, character references are decoded.  Null or empty pages give
    an empty text; pages without a host are merged as one site; repeated rows
    are all returned.
    """
    cut = cut_lineage(cut_branches(pages, least_importance)).select(F.col("page").alias("_of"), F.col("cut").alias("_cut"))
    # Keeps the pages where they are, if the lists are short.
    numbers = cut.agg(F.sum(F.size("_cut") + 1)).first()[0] or 0
    cut = F.broadcast(cut) if numbers <= BROADCAST_ROWS else cut

    @F.pandas_udf("string")
    def texts(htmls: pd.Series, cuts: pd.Series) -> pd.Series:
        def kept(html: str | None, low: set[int]) -> Iterator[str]:
            for branch, markup, text in read_page(html):
                stays = _by_markup(markup, least_importance)
                if stays or stays is None and _key(branch, markup) not in low:
                    yield text
        return pd.Series(["\n".join(kept(h, set() if c is None else set(c.tolist())))
                          for h, c in zip(htmls, cuts)], dtype=object)

    return (pages.withColumn("_page", _page_key(F.col("url"), F.col("html")))
            .join(cut, F.col("_page") == F.col("_of"), "left")
            .withColumn("main_text", texts("html", "_cut")).drop("_page", "_of", "_cut"))


def main_text_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``folder`` and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                      F.length("main_text").cast("long").alias("n_chars"))
