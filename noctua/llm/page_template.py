"""Main text of web pages by deducing the template that pages of a host share.

Pages of one host are compared. Every container element and every text is a
token with an occurrence vector: how often it stands in each page, which may be
never. Tokens with equal vectors that stand on enough pages and keep their order
form a class that the template printed. What lies between template tokens are the
slots. The other tokens are then told apart by their slot and compared again, so
classes nest, and a word of the menu is not mistaken for the same word in a story.
The slots show which container holds the article. Everything in it belongs to the
article, headings that all articles share included.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noctua.llm.key_filter import key_filter
from noctua.operators.joins import broadcast_if_small
from noctua.session import materialize

GROUP_PAGES = 200
# Texts count as template only if this many different pages agree on them.
ENOUGH_PAGES = 8
# On this share of a group's pages, a class is common to all layouts; a few pages may lack it.
COMMON = 0.9

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)",
                     re.DOTALL | re.IGNORECASE)
# A quote that is not closed soon does not hide the end of its tag. Nothing is matched twice, so time grows with the page.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]{0,99}+)((?:[^>"']++|"[^"]{0,4096}+"|'[^']{0,4096}+'){0,400}+>|[^>]*+>)|<[/!?][^>]*+>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html head body main article section div aside nav header footer form ul ol dl table menu "
                       "dialog fieldset figure details button select".split())
ASIDE = frozenset("head nav header footer aside form menu dialog button select".split())
ASIDE_NAMES = re.compile(
    r"(?!(?:no|with|has|without)[-_])(?:[a-z]+[-_])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|"
    r"contentinfo|cookies?|disclaimer|discussion|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|"
    r"pagination|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)"
    r"(?:[-_][a-z0-9]+)*")


_HEADER = re.compile(r".*(?:header|masthead).*")


@dataclass(frozen=True)
class Element:
    """A container by tag and names. `aside` ones never hold the article, but a `header`
    inside the article is its own."""

    tag: str
    names: tuple[str, ...]
    aside: bool
    header: bool

    @property
    def main(self) -> bool:
        return not self.aside and (self.tag in ("article", "main") or "main" in self.names)


def element(tag: str, attributes: str) -> Element:
    names = tuple(sorted({n for m in _NAMES.finditer(attributes) for n in "".join(filter(None, m.groups())).lower().split()}))
    named = [n for n in names if tag not in ("html", "body", "main") and ASIDE_NAMES.fullmatch(n)]
    header = tag == "header" or tag not in ASIDE
    return Element(tag, names, tag in ASIDE or bool(named), header and all(map(_HEADER.fullmatch, named)))


Path = tuple[Element, ...]


def outside(path: Path) -> bool:
    """Whether a container keeps the text out of the article."""
    inside = False
    for e in path:
        if e.aside and not (inside and e.header):
            return True
        inside |= e.main
    return False


def page_blocks(page: str) -> list[tuple[Path, str, tuple[int, ...]]]:
    """The texts of a page in order, each with the containers around it and their numbers
    on the page. A container itself stands where it opens, as an empty text. Character
    references are decoded and white space is single spaces."""
    page = _HIDDEN.sub("", page)
    blocks, path, numbers, text, at = [], [], [], [], 0

    def close():
        if joined := " ".join(html.unescape("".join(text)).split()):
            blocks.append((tuple(path), joined, tuple(numbers)))
        text.clear()

    for m in _TAG.finditer(page, 0, page.rfind(">") + 1):
        text.append(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if tag in INLINE or not tag:
            continue
        if tag == "br":
            text.append(" ")
            continue
        close()
        if tag not in CONTAINERS:
            continue
        if not m[1]:
            path.append(element(tag, m[3][:-1]))
            numbers.append(len(blocks))
            blocks.append((tuple(path), "", tuple(numbers)))
        elif any(e.tag == tag for e in path):
            while path.pop().tag != tag:
                pass
            del numbers[len(path):]
    text.append(page[at:])
    close()
    return blocks


def valid_classes(pages: list[list]) -> list[tuple[dict[int, int], set]]:
    """Tokens with equal occurrence vectors on enough pages, if they come in one order
    on all of them. Vectors list the pages that have the tokens. None is no token."""
    vectors: dict = defaultdict(Counter)
    for i, page in enumerate(pages):
        for token in page:
            if token is not None:
                vectors[token][i] += 1
    class_of = {token: tuple(v.items()) for token, v in vectors.items() if len(v) >= ENOUGH_PAGES}
    orders: dict[tuple, set] = defaultdict(set)
    for page in pages:
        members = defaultdict(list)
        for token in dict.fromkeys(page):
            if token in class_of:
                members[class_of[token]].append(token)
        for vector, tokens in members.items():
            orders[vector].add(tuple(tokens))
    return [(dict(vector), set(*found)) for vector, found in orders.items() if len(found) == 1]


def printed_blocks(pages: list[list[tuple[Path, str]]]) -> list[list[bool]]:
    """For each block of each page, whether the template printed it.

    Classes that only some pages have belong to one of several layouts, or to
    articles that resemble each other or quote the same passage. They count as
    layout if the same pages share a container too and most of the remaining text of
    these pages is not in such classes."""
    different = [p for p in dict.fromkeys(map(tuple, pages)) if any(text for _, text in p)]
    number = {block: n for n, block in enumerate(dict.fromkeys(block for p in different for block in p))}
    blocks = [[number[block] for block in p] for p in different]
    elements = {n for (_, text), n in number.items() if not text}
    tokens: list[list] = [[(n, None) for n in p] for p in blocks]
    printed = [[False] * len(p) for p in different]
    sizes = [[0 if outside(path) else len(text) for path, text in p] for p in different]
    with_element: set[tuple] = set()
    while len(different) >= ENOUGH_PAGES:
        classes = valid_classes(tokens)
        common = [c for c in classes if len(c[0]) >= COMMON * len(different)]
        # Tokens that stand more often on some pages may have several roles; they wait until slots tell these apart.
        even = [c for c in classes if len(set(c[0].values())) == 1]
        found = set().union(*(members for vector, members in even if len(vector) >= COMMON * len(different)))
        if not found:
            with_element |= {tuple(vector) for vector, members in classes if any(n in elements for n, _ in members)}
            partial = [c for c in even if tuple(c[0]) in with_element]
            shared = set().union(*(members for _, members in partial))
            own = {i for i, page in enumerate(tokens)
                   if 2 * sum(n for t, n in zip(page, sizes[i], strict=True) if t in shared)
                   <= sum(n for t, n in zip(page, sizes[i], strict=True) if t is not None)}
            found = set().union(*(members for vector, members in partial if 2 * len(own & vector.keys()) > len(vector)))
        found = found or set().union(*(members for _, members in common))
        if not found:
            break
        for i, page in enumerate(tokens):
            slot = (None, None)
            for at, token in enumerate(page):
                if token in found:
                    printed[i][at], page[at] = True, None
                if printed[i][at]:
                    slot = (blocks[i][at], slot[0])
                elif token is not None:
                    page[at] = (blocks[i][at], slot)
    known = dict(zip(different, printed, strict=True))
    return [known.get(tuple(p), [False] * len(p)) for p in pages]


def article_texts(pages: list[str | None]) -> list[str]:
    """The articles of pages of one host, blocks joined by an empty line."""
    parsed = [page_blocks(p or "") for p in pages]
    printed = printed_blocks([[(path, text) for path, text, _ in page] for page in parsed])
    # Texts that may belong to the article, and whether each is the page's own.
    texts = [[(path, text, numbers, not known) for (path, text, numbers), known in zip(page, marks, strict=True)
              if text and not outside(path)] for page, marks in zip(parsed, printed, strict=True)]
    # Without an article element, the container is the deepest one that holds most of the slots' text.
    weight: Counter = Counter()
    for page in texts:
        for path, text, _, own in page:
            if own and not any(e.main for e in path):
                for depth in range(len(path) + 1):
                    weight[path[:depth]] += len(text)
    container = max((p for p, w in weight.items() if 3 * w >= 2 * weight[()]), key=len, default=())
    return ["\n\n".join(_article(page, container)) for page in texts]


def _article(page: list[tuple[Path, str, tuple[int, ...], bool]], container: Path) -> list[str]:
    """All texts of the article element or, without one, of each place where the
    container holds own text, from the first of these to the last."""
    if any(e.main for path, *_ in page for e in path):
        return [text for path, text, *_ in page if any(e.main for e in path)]
    depth = len(container)
    if not any(own and path[:depth] == container for path, _, _, own in page):
        depth, container = 0, ()
    ends: dict[tuple, list[int]] = {}
    for i, (path, _, numbers, own) in enumerate(page):
        if own and path[:depth] == container:
            ends.setdefault(numbers[:depth], [i, i])[1] = i
    return [text for i, (_, text, numbers, _) in enumerate(page)
            if numbers[:depth] in ends and ends[numbers[:depth]][0] <= i <= ends[numbers[:depth]][1]]


def _copies(rows: DataFrame, first: bool) -> DataFrame:
    """Of the rows with a page_key, those whose key comes for the first time in their
    task, or else the others, without the page."""
    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            new = []
            for key in batch["page_key"].to_pylist():
                new.append((key not in seen) == first)
                seen.add(key)
            batch = batch.filter(pa.array(new, pa.bool_()))
            if first:  # what no article holds need not be shuffled
                page = pa.array([_HIDDEN.sub("", p.as_py()) for p in batch["page"]], pa.string())
            else:
                page = pa.nulls(len(batch), pa.string())
            yield batch.set_column(batch.schema.get_field_index("page"), "page", page)

    return rows.where("page_key IS NOT NULL").mapInArrow(pick, rows.schema)


def page_groups(rows: DataFrame) -> DataFrame:
    """The pages of each host with their `part`, about 200 different pages to each.

    Of equal pages only the first one of each task is there."""
    sizes, _ = broadcast_if_small(rows.where("page_key IS NOT NULL").groupBy("host").agg(
        F.ceil(F.approx_count_distinct("page_key") / GROUP_PAGES).alias("groups")))
    # One key for host and part: by two, Spark could keep a host's pages in one task.
    part = F.concat_ws(" ", "host", F.pmod(F.xxhash64("page_key"), "groups")).alias("part")
    return _copies(rows, True).join(sizes, "host").select("row", "page", "page_key", part)


def extract_articles(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add `text`, the page's article, and n_chars, its length in code points.

    Null and empty pages have an empty text. Pages are grouped by host, those
    without one together; hosts with many different pages are dealt into groups of
    about 200, each of which deduces the template for itself. Of equal pages of a host
    each task reads one and the others share its article, however many there are.
    Every other column and every repeated row is kept; existing columns text and
    n_chars are replaced, and the page itself is dropped.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    rest = [c for c in pages.columns if c not in (page, "text", "n_chars")]
    rows = pages.select(F.struct(*rest).alias("row"), F.col(page).alias("page"), host.alias("host")).withColumn(
        "page_key", F.when(F.length("page") > 0, F.unhex(F.md5(F.concat("host", F.lit(" "), "page")))))

    def extract(table: pa.Table) -> pa.Table:
        texts = article_texts(table["page"].to_pylist())
        return pa.table({"row": table["row"], "page_key": table["page_key"], "text": pa.array(texts, pa.string())})

    columns = T.StructType([rows.schema["row"], rows.schema["page_key"]]).add("text", "string")
    articles = materialize(page_groups(rows).groupBy("part").applyInArrow(extract, columns), "articles", "zstd")
    copies = _copies(rows, False).select("row", "page_key")
    short = F.xxhash64("page_key")
    copied = pages.sparkSession.sparkContext.broadcast(key_filter(copies.select(short.alias("key"))))

    @F.arrow_udf("boolean")
    def has_copies(keys: pa.Array) -> pa.Array:
        return pa.array(copied.value.passes(np.asarray(keys).view(np.uint64)))

    shared = articles.where(has_copies(short)).groupBy("page_key").agg(F.any_value("text").alias("text"))
    empty = rows.where("page_key IS NULL").select("row", F.lit("").alias("text"))
    return (articles.select("row", "text").unionByName(copies.join(shared, "page_key").select("row", "text")).unionByName(empty)
            .select("row.*", "text", F.length("text").cast("long").alias("n_chars")))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
