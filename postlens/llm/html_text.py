"""Main text of web pages by site style trees.

Markup often declares the article, and what stands beside it, by its elements and
their names.  The rest is told by merging the element trees of a site: pages
share a template, so branches that say the same on page after page (menus,
notices, adverts) belong to it, and others carry content of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import materialize, text_function

#: Elements inside a line of text; they neither end a block nor form a branch.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr input link meta param source track".split())
#: Elements that hold no text of the page, or controls.
SILENT = frozenset("head title script style noscript template svg math iframe object canvas audio video button select "
                   "textarea".split())
#: Elements that HTML defines for content beside the article.
ASIDE = frozenset("nav aside footer menu dialog".split())
#: Names in class, id and role that declare a branch as something else than the article.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner sidebar comment comments "
                        "cookie cookies consent notice notices popup modal menu nav navbar navigation breadcrumb "
                        "breadcrumbs footer header related share social newsletter subscribe".split())
#: Of these, names that parts of an article have too.
HEADS = frozenset(["header"])
#: First parts of names that tell what a branch holds or lacks, not what it is.
HOLDS = frozenset("has with no without".split())
#: Elements that declare the article.
CONTENT = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements that hold or head the article, whatever they are named.
NEVER_ASIDE = CONTENT | HEADINGS | frozenset(["html", "body"])
#: Elements that end an open element of the given kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
NUMBERS = re.compile(r"[0-9]+")
PARTS = re.compile(r"[^a-z]+")
#: What markup declares a branch as.  ``DOUBTFUL`` ones have a part of a name or a form
#: around them, which may hold the whole page; ``NESTED`` is an article in such a branch.
BESIDE, DOUBTFUL, NESTED, OTHER, ARTICLE = range(5)
ROOT = ("", "", OTHER, False)


class PageBlocks(HTMLParser):
    """Splits a page into blocks of text, each with its branch.

    A branch is the path of elements from the root with their classes, and
    its role is what the markup declares it as; ``blocks`` gets (branch, role,
    text).  White space in a block is turned into single spaces.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int, bool]] = []  # tag, branch, role, silent
        self.text: list[str] = []
        self.blocks: list[tuple[str, int, str]] = []

    def flush(self) -> None:
        if self.text:
            _, branch, role, _ = self.open[-1] if self.open else ROOT
            if text := " ".join("".join(self.text).split()):
                self.blocks.append((branch, role, text))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            return
        if tag in VOID:
            self.text.append(" ")
            return
        self.flush()
        ended = ENDS.get(tag, ())
        while self.open and (self.open[-1][0] == "p" or self.open[-1][0] in ended):
            self.open.pop()
        _, parent, role, silent = self.open[-1] if self.open else ROOT
        # Numbers tell pages apart, not branches.
        names = sorted({NUMBERS.sub("0", n) for k, v in attrs if k in ("class", "id", "role") and v
                        for n in v.lower().split()})
        self.open.append((tag, f"{parent}/{' '.join([tag, *names])}", self.declared(tag, names, role),
                          silent or tag in SILENT))

    def declared(self, tag: str, names: list[str], around: int) -> int:
        """The role of an element in a branch of the role ``around``."""
        in_article = around in (ARTICLE, NESTED)
        whole = ASIDE_NAMES - HEADS if in_article else ASIDE_NAMES
        if tag in ASIDE or (tag not in NEVER_ASIDE and not whole.isdisjoint(names)):
            return BESIDE
        if tag == "main":
            return ARTICLE
        if tag == "article" and around in (OTHER, DOUBTFUL):
            return ARTICLE if around == OTHER else NESTED
        if tag == "form" and in_article or tag == "header" and around == OTHER:
            return BESIDE
        if around != OTHER or tag in NEVER_ASIDE:
            return around
        parts = [PARTS.split(n) for n in names]
        return DOUBTFUL if tag == "form" or any(p[0] not in HOLDS and not ASIDE_NAMES.isdisjoint(p) for p in parts) else OTHER

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.flush()
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][3]):
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, int, str]]:
    """The blocks of a page as ``BESIDE``, ``OTHER`` or ``ARTICLE``: what is in doubt
    stands beside the rest of the page, or is the page if there is no rest."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    roles = {role for _, role, _ in parser.blocks}
    settled = {NESTED: BESIDE if ARTICLE in roles else ARTICLE,
               DOUBTFUL: OTHER if roles <= {BESIDE, DOUBTFUL} else BESIDE}
    return [(branch, settled.get(role, role), text) for branch, role, text in parser.blocks]


def branch_number(branch: str | bytes) -> int:
    return xxhash.xxh64_intdigest(branch) - (1 << 63)


def style_tree(pages: DataFrame, trust: int = 10) -> DataFrame:
    """Importance of every undeclared branch of every site: ``host``, ``branch``, ``importance``.

    ``pages`` has ``host`` and ``html``.  Pages of equal content count as one,
    whatever stands beside it, so a text that only copies repeat is no template.
    Two entropies, each from 0 to 1 for the number of pages with the branch,
    make up the importance, which is 1 for a branch on one page:

    - presentation (a tenth): how much pages differ in the number of blocks
      that the branch has;
    - content (the rest): how rarely its texts return on other pages.

    The importance that the branch has over all hosts counts like ``trust`` pages
    more, so it decides for small sites and matters less and less for larger ones.
    Only hashes are counted, and a host may have any number of pages.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The undeclared branches of each page, with a hash of its content."""
        for batch in batches:
            found = []
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                blocks = [(branch_number(b), r, branch_number(t)) for b, r, t in page_blocks(html) if r != BESIDE]
                own = [(b, t) for b, r, t in blocks if r == OTHER]
                if own:
                    seen = [{"branch": b, "content": False, "value": n} for b, n in Counter(b for b, _ in own).items()]
                    seen += [{"branch": b, "content": True, "value": t} for b, t in set(own)]
                    content = np.array([(b, t) for b, _, t in blocks], np.int64)
                    found.append((host, branch_number(content.tobytes()), seen))
            columns = list(zip(*found)) or [[]] * 3
            types = [pa.string(), pa.int64(), pa.list_(pa.struct(
                [("branch", pa.int64()), ("content", pa.bool_()), ("value", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "page", "nodes"])

    seen = materialize(pages.select("host", "html").mapInArrow(
        nodes, "host string, page long, nodes array<struct<branch:long,content:boolean,value:long>>")
        .dropDuplicates(["host", "page"]), "style-tree")

    def importance(distinct: DataFrame, *by: str) -> DataFrame:
        counts = (distinct.select(*by[:-1], F.explode("nodes").alias("node")).select(*by[:-1], "node.*")
                  .groupBy(*by, "content", "value").count())
        n, layout = F.col("count"), ~F.col("content")
        log_pages = F.log(F.col("pages"))
        presentation = 1 - F.col("layouts") / F.col("pages") / log_pages
        content = 1 - F.col("returns") / log_pages
        return (counts.groupBy(*by).agg(F.sum(F.when(layout, n)).alias("pages"),
                                        F.sum(F.when(layout, n * F.log(n))).alias("layouts"),
                                        F.avg(F.when(~layout, F.log(n))).alias("returns"))
                .select(*by, "pages", F.when(F.col("pages") > 1, 0.1 * presentation + 0.9 * content)
                        .otherwise(1.0).alias("importance")))

    everywhere = importance(seen.dropDuplicates(["page"]), "branch").select("branch", F.col("importance").alias("overall"))
    blended = (F.col("pages") * F.col("importance") + trust * F.col("overall")) / (F.col("pages") + trust)
    return importance(seen, "host", "branch").join(everywhere, "branch").select("host", "branch", blended.alias("importance"))


def kept_texts(html: str | None, noise: set[int]) -> Iterator[str]:
    """The texts of the article and of undeclared branches that aren't ``noise``.
    An undeclared heading stays or goes with what follows it in the same element."""
    kept, after, keep_after = [], "", False
    for branch, role, text in reversed(page_blocks(html)):
        around, _, element = branch.rpartition("/")
        keep = role == ARTICLE or (role == OTHER and branch_number(branch) not in noise)
        if role == OTHER and element.split(" ", 1)[0] in HEADINGS and after.startswith(f"{around}/"):
            keep = keep_after
        if keep:
            kept.append(text)
        after, keep_after = branch, keep
    return reversed(kept)


def main_text(pages: DataFrame, least: float = 0.5, key: str = "page_id", url: str = "url",
              html: str = "html") -> DataFrame:
    """The main text of every whole page: ``key``, ``url`` and ``text``.

    Declared articles stay whole, and what is declared as something beside them
    goes.  Undeclared branches below an importance of ``least`` in the style tree of
    their site go too; scripts, styles and controls hold no text.  The other blocks are
    joined in page order by a space.  Null and empty pages have an empty text;
    repeated rows are extracted each; pages without a host in their address form one site.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(key), F.col(url), F.col(html).alias("html"), host.alias("host"))
    noise = materialize(style_tree(rows).where(F.col("importance") < least)
                        .groupBy("host").agg(F.collect_set("branch").alias("noise")), "noise")

    def extract(bodies: list[str | None], low: list[list[int] | None]) -> pa.Array:
        return pa.array([" ".join(kept_texts(body, set(removed or ()))) for body, removed in zip(bodies, low)], pa.string())

    text = text_function(extract, "string")(F.col("html"), F.col("noise"))
    return rows.join(noise, "host", "left").select(key, url, text.alias("text"))
