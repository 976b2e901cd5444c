"""Main text of web pages, with the templates of their sites removed.

Every element of a page is hashed with all it holds.  A subtree that half of
a host's pages have, inside a marked article too, belongs to the site's template and
goes, as do elements that name themselves menus, footers, adverts and the like.
Pages of equal content count once, so a text that is published again stays.
What is left is the main text; where a page marks an article, only that is meant.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm.tables import read_table
from harmonia.session import stage

# Pages of a host, different in content, that must share a subtree: so many, and such a part of them all.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.5
# Pages with template parts up to which their list is sent to all tasks; beyond, pages are shuffled.
BROADCAST_PAGES = 200_000

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_MAIN = frozenset(["article", "main"])
_DROPPED = frozenset(
    "aside button datalist dialog footer form head header iframe input menu nav noscript object option script select "
    "style svg template textarea title".split()
)
_DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# An open element of the first kind ends where one of the second begins.
_ENDED_BY = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
        "menu nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
_NAMES = re.compile(r"[a-z]+")


class _Page(HTMLParser):
    """The elements of a page (tag, parent, dropped, in main) and its blocks of text (element, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[str, int, bool, bool]] = [("", -1, False, False)]
        self.blocks: list[tuple[int, list[str]]] = []
        self.open = [0]
        self.fresh = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.fresh = True
            while (ended := _ENDED_BY.get(self._block())) and tag in ended:
                self._leave(self._block())
        elif tag == "br" and self.blocks:
            self.blocks[-1][1].append(" ")
        if tag in _VOID:
            return
        parent = self.open[-1]
        _, _, dropped, main = self.elements[parent]
        if not dropped:
            named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
            dropped = (
                tag in _DROPPED
                or named.get("role", "") in _DROPPED_ROLES
                or tag not in ("html", "body", *_MAIN)
                and not _DROPPED_NAMES.isdisjoint(_NAMES.findall(named.get("class", "") + " " + named.get("id", "")))
                or tag in _MAIN
                and not _DROPPED_NAMES.isdisjoint(_NAMES.findall(named.get("class", "")))
            )
            main = main or tag in _MAIN or named.get("role") in _MAIN
        self.open.append(len(self.elements))
        self.elements.append((tag, parent, dropped, main))

    def _block(self) -> str:
        """The innermost open element that isn't inline."""
        return next((tag for i in reversed(self.open) if (tag := self.elements[i][0]) not in _INLINE), "")

    def _leave(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[depth]][0] == tag:
                del self.open[depth:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.fresh = True
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        if self.fresh or not self.blocks:
            self.blocks.append((self.open[-1], []))
            self.fresh = False
        self.blocks[-1][1].append(data)

    def texts(self) -> list[tuple[int, str]]:
        return [(at, text) for at, parts in self.blocks if (text := " ".join("".join(parts).split()))]

    def subtrees(self) -> np.ndarray:
        """A hash of each element with all it holds, 0 for those without text or dropped anyway."""
        held = [xxhash.xxh64(tag) for tag, *_ in self.elements]
        full = [False] * len(self.elements)
        for at, text in self.texts():
            held[at].update(text)
            full[at] = True
        found = np.zeros(len(held), np.int64)
        for i in range(len(held) - 1, 0, -1):
            _, parent, dropped, _ = self.elements[i]
            digest = held[i].digest()
            held[parent].update(digest)
            full[parent] = full[parent] or full[i]
            if full[i] and not dropped:
                found[i] = int.from_bytes(digest, "little", signed=True)
        return found

    def main_text(self, templates: frozenset[int] = frozenset()) -> str:
        gone = [dropped for _, _, dropped, _ in self.elements]
        blocks = [(at, text) for at, text in self.texts() if not gone[at]]
        marked = any(self.elements[at][3] for at, _ in blocks)
        if templates:
            for i, subtree in enumerate(self.subtrees().tolist()):
                gone[i] = gone[i] or subtree in templates or i > 0 and gone[self.elements[i][1]]
        return "\n\n".join(text for at, text in blocks if not gone[at] and (self.elements[at][3] or not marked))


@F.arrow_udf(T.StructType().add("content", T.LongType()).add("found", T.ArrayType(T.LongType())))
def _subtrees(pages: pa.Array) -> pa.Array:
    contents, found = [], []
    for html in pages:
        page = _Page(html.as_py() or "")
        contents.append(xxhash.xxh64_intdigest(page.main_text()))
        found.append(np.setdiff1d(page.subtrees(), [0]))
    offsets = np.cumsum([0, *map(len, found)])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
    return pa.StructArray.from_arrays([pa.array(np.array(contents, np.uint64).view(np.int64)), lists], ["content", "found"])


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array(
        [_Page(html.as_py() or "").main_text(frozenset(t.as_py() or ())) for html, t in zip(pages, templates)], pa.string()
    )


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.try_parse_url(url, F.lit("HOST"))), F.lit(""))


def site_templates(pages: DataFrame, least_pages: int = TEMPLATE_PAGES, least_share: float = TEMPLATE_SHARE) -> DataFrame:
    """The subtrees of each page that belong to the template of its host: page, templates.

    At least ``least_pages`` pages of the host hold them, and ``least_share`` of all its
    pages.  Pages of one host with the same main text, templates included, count as one.
    """
    parsed = stage(
        pages.select(F.col("page_id").alias("page"), host_of(F.col("url")).alias("host"), _subtrees("html").alias("parts")),
        "subtrees",
    ).select("page", "host", "parts.*")
    different = parsed.groupBy("host", "content").agg(F.min("found").alias("found"))
    least = different.groupBy("host").agg(F.greatest(F.lit(least_pages), F.count("*") * least_share).alias("least"))
    shared = (
        different.select("host", F.explode("found").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
        .where(F.col("count") >= least_pages)
        .join(least, "host")
        .where(F.col("count") >= F.col("least"))
        .select("host", "subtree")
    )
    held = parsed.select("page", "host", F.explode("found").alias("subtree"))
    return held.join(shared, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("templates"))


def main_texts(pages: DataFrame, least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``pages`` (page_id, url, html) with the column ``text``: blocks of main text with an empty line between.

    Character references are decoded, and white space inside a block becomes one
    space.  Null, empty and wholly removed pages have an empty text; pages without a
    host share one.  Other columns stay, but for one named text.
    """
    templates = stage(site_templates(pages, least_pages), "templates")
    if templates.count() <= BROADCAST_PAGES:
        templates = F.broadcast(templates)
    columns = [pages[f"`{c}`"] for c in pages.columns if c != "text"]
    return pages.join(templates, pages.page_id == templates.page, "left").select(
        *columns, _main_text(pages.html, templates.templates).alias("text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of the pages table."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_texts(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
