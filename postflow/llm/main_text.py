"""Extract the main text of web pages and remove what a site repeats.

Elements that by their kind or name are menus, adverts, forms and the like
are left out while a page is read. Site templates are found by repetition:
every element's subtree is hashed, Spark counts on how many different pages of
its host each one occurs, and subtrees that half of these share are
removed. If most of the remaining text lies in ``article`` or ``main``
elements, only that counts.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.url_rules import host_of
from postflow.operators.joins import broadcast_if_small
from postflow.workspace import new_run_dir

#: A subtree on this many different pages of a host, and on this share of them, belongs to the site, not to a page.
#: On small hosts, common sentences can stand on a third of the pages.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.5
#: Templates of up to this many hosts go to every task, so that no page's text is shuffled.
_BROADCAST_HOSTS = 20_000

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table"
    " tbody td tfoot th thead tr ul".split()
)
#: Elements that can be a template; the whole page cannot.
_REPEATABLE = _BLOCKS - {"html", "body"}
_NEVER_TEXT = frozenset(
    "aside audio button canvas dialog footer form head iframe map menu nav noscript object script search select"
    " style svg template textarea title video".split()
)
#: Words in an element's class, id or role that mark what surrounds an article.
_SURROUNDING = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notification"
    " pagination popup promo related replies respond share sharing sidebar signup social sponsor sponsored subscribe"
    " widget".split()
)
#: Words that only say where or how an element is laid out, and don't change what a name means.
_LAYOUT = frozenset(
    "area article block bottom box column container entry group inner item items left list main outer page panel post"
    " posts right section site top wrap wrapper".split()
)
_PART = re.compile(r"[a-z]+")
#: An open element of the first kind ends when one of the second begins.
_ENDED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


def _surrounds(name: str) -> bool:
    """Whether a name is made up of listed words, layout aside: ``comment-list`` is, ``has-sidebar`` and ``post`` are not."""
    return any((parts := set(_PART.findall(token)) - _LAYOUT) and parts <= _SURROUNDING for token in name.lower().split())


class _Element:
    """``skipped`` holds by the element's kind and for good, ``named`` by its name and until an article is found inside."""

    __slots__ = ("tag", "parent", "skipped", "named", "central", "first", "start", "hash")

    def __init__(self, tag: str, parent: _Element | None, skipped: bool, named: bool, central: bool, first: int, name: str):
        self.tag, self.parent, self.skipped, self.named, self.central, self.first = tag, parent, skipped, named, central, first
        self.start = f"<{tag} {name}>".encode("utf-8", "surrogatepass")
        self.hash = xxhash.xxh64(self.start)


class PageText(HTMLParser):
    """Reads one page into blocks of text, and notes which of them each element's subtree holds."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None, False, False, False, 0, "")]
        # Found without walking all open elements, of which a broken page can have very many.
        self.open_tags: Counter[str] = Counter()
        self.open_blocks: list[int] = []
        self.open_named: list[_Element] = []
        self.blocks: list[tuple[str, bool]] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.pending: list[tuple[str, _Element]] = []
        self._read: list[tuple[list[tuple[str, _Element]], bool]] = []
        self._elements = self.open[:]
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end_element()
        self._end_block()
        self._leave_out_named()

    def _end_block(self) -> None:
        if self.pending:
            self._read.append((self.pending, self.open[-1].central))
            self.pending = []

    def _leave_out_named(self) -> None:
        """Make blocks of what was read, now that it is known which named elements hold an article."""
        left_out, before = {None: False}, [0]
        for element in self._elements:
            left_out[element] = element.named or left_out[element.parent]
        for pieces, central in self._read:
            text = " ".join("".join(data for data, element in pieces if not left_out[element]).split())
            if text:
                self.blocks.append((text, central))
            before.append(len(self.blocks))
        self.subtrees = [(key, before[first], before[end]) for key, first, end in self.subtrees if before[first] < before[end]]

    def _end_element(self) -> None:
        if self.open[-1].tag in _BLOCKS:
            self._end_block()
        done = self.open.pop()
        self.open_tags[done.tag] -= 1
        if done.tag in _BLOCKS:
            self.open_blocks.pop()
        if self.open_named and self.open_named[-1] is done:
            self.open_named.pop()
        self.open[-1].hash.update(done.start if done.named else done.hash.digest())
        if done.tag in _REPEATABLE and done.first < len(self._read):
            self.subtrees.append((done.hash.intdigest() - (1 << 63), done.first, len(self._read)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_block()
        if tag in _VOID:
            self.pending += [(" ", self.open[-1])] if tag == "br" else []
            return
        if self.open_blocks and tag in _ENDED_BY.get(self.open[self.open_blocks[-1]].tag, ()):
            depth = self.open_blocks[-1]
            while len(self.open) > depth:
                self._end_element()
        parent, named = self.open[-1], dict(attrs)
        name = " ".join(filter(None, (named.get(k) for k in ("class", "id", "role"))))
        central = parent.central or tag in ("article", "main")
        skipped = (
            parent.skipped
            or tag in _NEVER_TEXT
            or (tag == "header" and not parent.central)
            or "hidden" in named
        )
        # An article inside another one is a comment or the like, and its name counts.
        story = tag == "article" and not self.open_tags["article"]
        if story:
            for element in self.open_named:
                element.named = False
            self.open_named.clear()
        surrounds = not story and tag not in ("html", "body", "main") and _surrounds(name)
        element = _Element(tag, parent, skipped, surrounds, central, len(self._read), name)
        if tag in _BLOCKS:
            self.open_blocks.append(len(self.open))
        if surrounds:
            self.open_named.append(element)
        self.open_tags[tag] += 1
        self.open.append(element)
        self._elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self.open[-1].tag != tag:
                self._end_element()
            self._end_element()
        elif tag in _BLOCKS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.pending.append((data, self.open[-1]))
            self.open[-1].hash.update(data.encode("utf-8", "surrogatepass"))

    def main_blocks(self) -> list[tuple[str, bool]]:
        """The page's blocks, and whether each lies in an ``article`` or ``main`` element."""
        return self.blocks


_READ = "page_id long, url string, host string, texts array<string>, central array<boolean>, hashes array<long>, firsts array<int>, ends array<int>"


def _read(pages: DataFrame) -> DataFrame:
    """Blocks of every page, and the hash, first block and end of each subtree."""

    def read_batches(batches):
        for batch in batches:
            rows = []
            for html in batch.pop("html"):
                page = PageText(html)
                rows.append([*_columns(page.main_blocks(), 2), *_columns(page.subtrees, 3)])
            yield batch.join(pd.DataFrame(rows, index=batch.index, columns=["texts", "central", "hashes", "firsts", "ends"], dtype=object))

    html = F.coalesce("html", F.lit(""))
    return pages.select("page_id", "url", host_of(F.col("url")).alias("host"), html.alias("html")).mapInPandas(read_batches, _READ)


def _columns(rows: list[tuple], width: int) -> list[list]:
    return [list(column) for column in zip(*rows)] or [[] for _ in range(width)]


def _templates(read: DataFrame, template_pages: int) -> DataFrame:
    """The subtrees that each host repeats. Pages with the same text count as one, and pages without a host share no site."""
    distinct = read.where("host != ''").groupBy("host", F.xxhash64("texts").alias("content")).agg(F.min("hashes").alias("hashes"))
    pages = distinct.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    seen = distinct.select("host", F.explode(F.array_distinct("hashes")).alias("subtree")).groupBy("host", "subtree").count()
    repeated = seen.where(F.col("count") >= template_pages).join(pages, "host").where(F.col("count") >= F.col("pages") * TEMPLATE_SHARE)
    return repeated.groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def _main_text(texts, central, hashes, firsts, ends, templates) -> str:
    """The blocks outside all templates, with an empty line between them; only the central ones if they hold most of the text."""
    edges = [0] * (len(texts) + 1)
    if templates is not None:
        site = set(templates)
        for subtree, first, end in zip(hashes, firsts, ends):
            if subtree in site:
                edges[first] += 1
                edges[end] -= 1
    kept = [(text, inside) for text, inside, removed in zip(texts, central, accumulate(edges)) if not removed]
    article = [text for text, inside in kept if inside]
    mostly = 2 * sum(map(len, article)) > sum(len(text) for text, _ in kept)
    return "\n\n".join(article if mostly else [text for text, _ in kept])


def extract(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    White space inside a block becomes one space, and an empty line separates
    blocks. Null and empty pages have an empty text. Pages are read once, into
    a folder of their own, for counting and for removing what is repeated.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "main-text")
    _read(pages).write.parquet(folder)
    read = spark.read.parquet(folder)

    def clean_batches(batches):
        for batch in batches:
            columns = [batch[c] for c in ("texts", "central", "hashes", "firsts", "ends", "templates")]
            yield batch[["page_id", "url"]].assign(text=pd.Series([_main_text(*row) for row in zip(*columns)], index=batch.index, dtype=object))

    templates = broadcast_if_small(_templates(read, template_pages).checkpoint(), _BROADCAST_HOSTS)
    cleaned = read.join(templates, "host", "left").mapInPandas(clean_batches, "page_id long, url string, text string")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the whole ``pages`` table."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
