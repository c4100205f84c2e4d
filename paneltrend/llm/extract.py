"""Main text of web pages.

Markup names the article on most pages: everything outside it, and menus, adverts, forms or comments
inside it, is left out. Pages that name no main part keep all text that isn't plainly such an element.
What remains of a site's furniture is found by its repetition, on all pages: the token streams of a
host's pages are joined and their suffixes sorted, so that neighbours show the runs that stand on distinct
pages, and only the text in between is kept. Each task sorts the suffixes of its own pages, and equal runs
of different tasks are brought together by hash, so a host is searched as a whole.

Articles quote each other and come in several versions. Inside a named article, a run is therefore
furniture only if it is made of whole blocks and stands in most of the host's articles.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate, groupby

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltrend.llm.batches import parts
from paneltrend.sources.tables import stored

MAIN = {"article", "main"}
WHOLE = {*MAIN, "body", "html"}  # never furniture, whatever their class says
FURNITURE = {"nav", "aside", "footer", "form", "script", "style", "noscript", "template", "iframe", "svg", "button", "select", "textarea", "dialog", "head", "title"}
# Names in an element's class, id or role that mark menus, notices, adverts, sharing and comments.
MARKS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
    "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related", "respond", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Words that may stand beside such a name, as in "top-menu" or "sidebar-2"; with others it means something else.
LAYOUT = {"", "area", "bar", "block", "bottom", "box", "container", "inner", "left", "list", "main", "outer", "page", "right", "section", "site", "slot", "top", "wrap", "wrapper"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}

MIN_RUN = 8  # tokens from which a run shared by pages is furniture
MIN_ARTICLES = 10  # articles of a host from which repetition tells anything about their insides
SORTED_BYTES = 1 << 20  # text whose suffixes are sorted at once


@lru_cache(maxsize=100_000)
def is_furniture(names: str) -> bool:
    """Whether one of the names in a class, id or role marks furniture: "ad", "site-footer", not "market-share"."""
    parts = [set(regex.split(r"[^a-z]+", name)) for name in names.lower().split()]
    return any(not MARKS.isdisjoint(p) and p <= MARKS | LAYOUT for p in parts)


class MainText(HTMLParser):
    """Collects a page's text: ``main`` from its named main part, ``rest`` from everywhere else.

    None stands where a block begins or ends.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.main, self.rest, self.named = [], [], False
        self.inside, self.skipped, self.depth = 0, None, 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.handle_data(None)
        if tag in VOID:
            return
        marked = tag not in WHOLE and any(k in ("class", "id", "role") and v and is_furniture(v) for k, v in attrs)
        dropped = tag in FURNITURE or marked or (tag == "header" and not self.inside)
        if tag in MAIN and not dropped:
            if not self.inside:  # an element left open before the main part ends here
                self.skipped = None
            self.named = True
            self.inside += self.skipped is None
        if self.skipped:
            self.depth += tag == self.skipped
        elif dropped:
            self.skipped, self.depth = tag, 1

    def handle_startendtag(self, tag, attrs):
        self.handle_data(None)

    def handle_endtag(self, tag):
        if self.skipped:
            if tag == self.skipped:
                self.depth -= 1
                if not self.depth:
                    self.skipped = None
            elif tag in MAIN and self.inside:
                self.skipped, self.inside = None, self.inside - 1
        elif tag in MAIN and self.inside:
            self.inside -= 1
        if tag not in INLINE:
            self.handle_data(None)

    def handle_data(self, data):
        if not self.skipped:
            (self.main if self.inside else self.rest).append(data)


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """A page's blocks of text with single spaces, and whether the page names its main part."""
    parser = MainText()
    parser.feed(html or "")
    parser.close()
    found = groupby(parser.main if parser.named else parser.rest, lambda data: data is None)
    blocks = (" ".join("".join(data).split()) for between, data in found if not between)
    return [b for b in blocks if b], parser.named


def page_text(html: str | None) -> tuple[str, bool]:
    """A page's text with single spaces, and whether the page names its main part."""
    blocks, named = page_blocks(html)
    return " ".join(blocks), named


def hashed(text: str) -> int:
    """A hash that fits a long column."""
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def token_runs(text: str, named: bool) -> list[tuple[int, int]]:
    """Token ranges of a text (a line per block) that are furniture if other pages have them too.

    These are all runs of MIN_RUN tokens, or in a named article the shortest runs of whole blocks with at
    least as many, from each block onwards and back from each block.
    """
    ends = [0, *accumulate(b.count(" ") + 1 for b in text.split("\n"))]
    if not named:
        return [(i, i + MIN_RUN) for i in range(ends[-1] - MIN_RUN + 1)]
    onwards = {(e, ends[i]) for e in ends if (i := bisect_left(ends, e + MIN_RUN)) < len(ends)}
    return sorted(onwards | {(ends[i], e) for e in ends if (i := bisect_right(ends, e - MIN_RUN) - 1) >= 0})


def sorted_runs(texts: DataFrame) -> DataFrame:
    """(run, _site, _gist, _row, first, last): where each run of the texts stands, named by a hash with its site."""
    columns = ["run", "_site", "_gist", "_row", "first", "last"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, SORTED_BYTES):
            suffixes = []  # each is read as far as its run goes
            for page, (text, named, site) in enumerate(zip(*(batch[c].to_pylist() for c in ("text", "_named", "_site")), strict=True)):
                words = text.split()
                suffixes += [(site, " ".join(words[first:last]), page, first, last) for first, last in token_runs(text, named)]
            suffixes.sort()
            runs = [key for (site, words), same in groupby(suffixes, lambda s: s[:2]) for key in [hashed(f"{site} {words}")] * len([*same])]
            pages = pa.array([s[2] for s in suffixes], pa.int32())
            places = [pa.array([s[i] for s in suffixes], pa.int32()) for i in (3, 4)]
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.int64()), *(batch[c].take(pages) for c in columns[1:4]), *places], columns)

    return texts.select("text", "_named", "_site", "_gist", "_row").mapInArrow(run, "run long, _site long, _gist long, _row long, first int, last int")


def furniture(texts: DataFrame) -> DataFrame:
    """(_row, _places): the token ranges of furniture in each of the texts that has any."""
    runs = sorted_runs(texts)
    sites = texts.groupBy("_site", "_named").agg(F.count_distinct("_gist").alias("all"))
    shared = runs.groupBy("run", "_site").agg(F.count_distinct("_gist").alias("n")).where("n > 1").join(sites, "_site")
    shared = stored(shared.where(~F.col("_named") | (F.col("all") >= MIN_ARTICLES) & (2 * F.col("n") > F.col("all"))).select("run"), "shared-runs")
    return stored(runs.join(shared, "run").groupBy("_row").agg(F.collect_list(F.struct("first", "last")).alias("_places")), "furniture")


def without(text: str, places: list[dict] | None) -> str:
    """The text in one line, without the tokens in these ranges."""
    dropped = {i for p in places or [] for i in range(p["first"], p["last"])}
    return " ".join(w for i, w in enumerate(text.split()) if i not in dropped) if dropped else text.replace("\n", " ")


def main_text(pages: DataFrame, keep: list[str], html: str = "html", url: str = "url") -> DataFrame:
    """The ``keep`` columns of every page and ``text``, its main text (empty if it has none).

    White space is collapsed, blocks are joined by a space, character references are decoded. Furniture
    without markup is looked for among all pages of a host, and a large host is spread over many tasks.
    Pages with equal text don't make each other furniture, nor do articles with the same longest block,
    which are versions of one article.
    """
    keep = [c for c in keep if c != "text"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keep).schema]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(h.as_py()) for h in batch.column(0)]
            texts = pa.array(["\n".join(blocks) for blocks, _ in found], pa.string())
            gists = pa.array([hashed(max(blocks, key=len, default="") if named else " ".join(blocks)) for blocks, named in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts, pa.array([named for _, named in found], pa.bool_()), gists], [*keep, "_host", "text", "_named", "_gist"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [without(t, p) for t, p in zip(batch["text"].to_pylist(), batch["_places"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(kept, pa.string())], [*keep, "text"])

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"://([^/?#]*)", 1))
    rows = pages.select(F.col(html).alias("_html"), *keep, host.alias("_host")).mapInArrow(parse, ", ".join([*fields, "_host string, text string, _named boolean, _gist long"]))
    rows = rows.withColumn("_site", F.xxhash64("_host", "_named")).withColumn("_row", F.monotonically_increasing_id()).drop("_host")
    rows = stored(rows, "page-texts")
    return rows.join(furniture(rows), "_row", "left").select(*keep, "text", "_places").mapInArrow(cut, ", ".join([*fields, "text string"]))
