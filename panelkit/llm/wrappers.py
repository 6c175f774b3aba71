"""Main text of web pages, by wrappers inferred from pages of the same host.

Pages of one host share a template. Text that most of its pages repeat belongs
to the template. The other text of a page, as slots in its layout containers
with repeated runs folded, gives the page's outline. The outlines of a host are
aligned one after the other: what differs becomes optional, and neighbouring
copies become one repeated group. The result is a regular expression without
alternatives, the host's wrapper, with the amount of text in each slot. The
container with most of that text holds the article, and its text is taken from
every page, without what the template repeats.

Classes and ids of few pages, such as tags and slugs, are left out of the outlines.
A host's outlines are aligned in groups of bounded size, then the results of the
groups, until one wrapper is left.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm import bpe
from panelkit.llm.exprs import text_or_empty
from panelkit.operators.keys import broadcast_row_limit
from panelkit.runtime import materialize

#: Elements whose content is not markup, each read up to its end tag.
RAW = "script|style|textarea|title|noscript|iframe|template"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^>]*+>|<[a-zA-Z/!?][^>]*+\Z""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end no paragraph, although some of them end a block of text.
IN_PARAGRAPH = VOID - {"hr"} | frozenset("audio button canvas map meter object output picture progress select svg video".split())
#: Elements that hold no part of an article. Some sites put a whole page into one form.
ASIDE = frozenset("nav footer aside head button select menu dialog svg object canvas audio video".split())
#: Names (of classes, ids and roles) of parts beside the article, and of readers' remarks, which may be longer than it.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing "
    "sidebar social sponsored subscribe".split()
)
REMARKS = frozenset("comment comments disqus".split())
#: Words that may stand beside these in one name, as in "comment-list"; "has-sidebar" tells of a layout instead.
PART_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content footer form global header inner item items left "
    "links list main media message outer panel popup posts primary right secondary section site slot text thread top "
    "unit widget widgets wrap wrapper".split()
)
ARTICLE = ("article", "main")
#: Elements that head a part of an article.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption summary".split())
#: Elements that lay out a page. Only they can hold the article.
LAYOUT = frozenset(["div", "section", "td", "header", *ARTICLE])
#: How much more text counts that the page itself marks as an article.
MARKED = 3
#: Pages of a host that must repeat a text before it belongs to the template, and their share of all its pages.
MIN_REPEATS = 3
REPEATED_SHARE = 0.5
#: The share of a host's pages, two at least, that must use a class or id before it belongs to the template.
NAME_SHARE = 0.1
#: The longest run of outline parts that is recognised when it repeats.
LONGEST_UNIT = 6
#: Wrappers of a host that are aligned by one task, on average.
GROUP = 64


class Heading(str):
    """The text of a heading, which articles may share without it being part of the template."""

    __slots__ = ()


class Container(str):
    """An element's name with the names of its class, id and role, and whether it is set aside."""

    __slots__ = ("aside", "size")


def walk(page: str) -> list[tuple[str, str, tuple[Container, ...]]]:
    """The page as (kind, value, open containers): kind is "open", "break" or "text".

    Missing end tags are made up for when an outer element ends. A paragraph
    also ends where the next block starts. What only its name or a form sets
    aside is kept if it holds most of the page's text, unless it holds remarks.
    """
    steps = list(_steps(page))
    total = 0
    for kind, value, path in steps:
        if kind == "text" and (size := len(value.strip())):
            total += size
            for container in path:
                container.size += size
    for kind, _, path in steps:
        if kind == "open":
            path[-1].aside = _is_aside(path[-1], 2 * path[-1].size > total)
    return steps


def _steps(page: str) -> Iterator[tuple[str, str, tuple[Container, ...]]]:
    path: list[Container] = []
    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            yield "text", page[at : m.start()], tuple(path)
        at = m.end()
        if m[3] is None:
            continue
        name = m[3].lower()
        if name not in INLINE:
            if path and path[-1].split(".")[0] == "p" and name not in IN_PARAGRAPH:
                path.pop()
            yield "break", name, tuple(path)
        if m[2]:
            tags = [p.split(".")[0] for p in path]
            if name in tags:
                del path[len(tags) - 1 - tags[::-1].index(name) :]
        elif name not in VOID:
            container = _container(name, m[4])
            if name not in INLINE or _is_aside(container, False):
                path.append(container)
                yield "open", container, tuple(path)
    if at < len(page):
        yield "text", page[at:], tuple(path)


def _container(name: str, attributes: str) -> Container:
    given = " ".join("".join(n) for n in NAMES.findall(attributes)).lower() if "=" in attributes else ""
    names = re.findall(r"[a-z](?:[a-z_-]*[a-z])?", given)
    container = Container(".".join([name, *names]))
    container.aside, container.size = False, 0
    return container


@lru_cache(10_000)
def _is_aside(container: str, holds_most: bool) -> bool:
    name, *names = container.split(".")
    if name in ASIDE:
        return True
    if name in ("html", "body"):
        return False
    words = [set(re.split("[_-]+", n)) for n in names]
    if any(w & REMARKS and w <= REMARKS | ASIDE_NAMES | PART_WORDS for w in words):
        return True
    return not holds_most and (name == "form" or any(w & ASIDE_NAMES and w <= ASIDE_NAMES | PART_WORDS for w in words))


def text_blocks(page: str | None) -> list[tuple[str, str]]:
    """The layout containers and the text of each block outside of asides."""
    blocks: list[tuple[str, str]] = []
    place, pieces, kind_of_text = "", [], str
    for kind, value, path in [*walk(page or ""), ("break", "", ())]:
        if kind == "text" and not any(p.aside for p in path):
            if not pieces:
                place = "/".join(p for p in path if p.split(".")[0] in LAYOUT)
                kind_of_text = Heading if any(p.split(".")[0] in HEADINGS for p in path) else str
            pieces.append(html.unescape(value))
        elif kind == "break" and pieces:
            if text := " ".join("".join(pieces).split()):
                blocks.append((place, kind_of_text(text)))
            pieces = []
    return blocks


def text_key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def outline(page: str) -> str:
    """The page's text slots in order, with repeated runs folded, as JSON."""
    return outline_of([(place, 0, len(text)) for place, text in text_blocks(page)], frozenset())


def names_of(place: str) -> Iterator[str]:
    """Each class, id and role at a place, with its element."""
    for element, *names in (c.split(".") for c in place.split("/")):
        yield from (f"{element}.{name}" for name in names)


def shared_place(place: str, names: Collection[str] | None) -> str:
    """The place with only those ``names`` that many pages share; None keeps all."""
    if names is None:
        return place
    containers = (c.split(".") for c in place.split("/"))
    return "/".join(".".join([element, *(n for n in own if f"{element}.{n}" in names)]) for element, *own in containers)


def outline_of(blocks: Iterable[tuple[str, int, int]], repeated: Collection[int], names: Collection[str] | None = None) -> str:
    """The outline of (place, text key, length) blocks without ``repeated`` texts."""
    parts = [[[shared_place(place, names)], False, False, [size]] for place, key, size in blocks if key not in repeated]
    return json.dumps(fold(parts), ensure_ascii=False)


def fold(parts: list[list]) -> list[list]:
    """Turn neighbouring copies of up to ``LONGEST_UNIT`` parts into one repeated part."""
    out: list[list] = []
    for part in parts:
        out.append(part)
        for n in range(1, LONGEST_UNIT + 1):
            last, before = out[-n:], out[-2 * n : -n]
            if len(before) == n and [p[0] for p in last] == [p[0] for p in before]:
                units = [u for p in before for u in p[0]]
                optional = all(p[2] for p in before) and (n > 1 or part[2])
                out[-2 * n :] = [[units, True, optional, _sums(before, last)]]
                break
            if len(out) > n and out[-n - 1][1] and out[-n - 1][0] == [u for p in last for u in p[0]]:
                out[-n - 1 :] = [[*out[-n - 1][:3], _sums(out[-n - 1 : -n], last)]]
                break
    return out


def _sums(a: list[list], b: list[list]) -> list[int]:
    """The amounts of text in the slots of two runs of equal parts."""
    return [x + y for x, y in zip((n for p in a for n in p[3]), (n for p in b for n in p[3]), strict=True)]


def align(outlines: Iterable[str]) -> str:
    """One wrapper for several outlines or wrappers, as JSON; equal ones count once.

    Its parts are (units, repeated, optional, amounts of text in the units).
    """
    wrapper: list[list] | None = None
    for text in sorted(set(outlines)):
        other = json.loads(text)
        if wrapper is None:
            wrapper = other
            continue
        joined: list[list] = []
        a, b = ([tuple(p[0]) for p in side] for side in (wrapper, other))
        for kind, i, j, k, n in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
            if kind == "equal":
                joined += [[p[0], p[1] or q[1], p[2] or q[2], _sums([p], [q])] for p, q in zip(wrapper[i:j], other[k:n], strict=True)]
            else:
                joined += [[p[0], p[1], True, p[3]] for p in wrapper[i:j] + other[k:n]]
        wrapper = fold(joined)
    return json.dumps(wrapper or [], ensure_ascii=False)


def main_container(wrapper: str) -> str | None:
    """The place of the container that holds the article, found from the outside in.

    Each step goes to the container with more than half of the text, and the
    last one is an article element or has text of its own. None if the text is
    spread over the page.
    """
    own: Counter[str] = Counter()
    for units, _, _, sizes in json.loads(wrapper):
        for place, size in zip(units, sizes, strict=True):
            kinds = {c.split(".")[0] for c in place.split("/")}
            if "header" not in kinds or not kinds.isdisjoint(ARTICLE):
                own[place] += size * (1 if kinds.isdisjoint(ARTICLE) else MARKED)
    main: list[str] = []
    while not main or (main[-1].split(".")[0] != "article" and not own["/".join(main)]):
        within: Counter[str] = Counter()
        for place, size in own.items():
            path = place.split("/")
            if path[: len(main)] == main:
                within[path[len(main)] if len(path) > len(main) else ""] += size
        inner, most = max(within.items(), key=lambda c: (c[1], c[0]), default=("", 0))
        if not inner or 2 * most <= within.total():
            break
        main.append(inner)
    return "/".join(main) or None


def _own_article(blocks: list[tuple[str, str]]) -> str | None:
    """The place of the article element with most text, else of such a main element."""
    for name in ARTICLE:
        sizes: Counter[str] = Counter()
        for place, text in blocks:
            path = place.split("/")
            if found := next((i for i, c in enumerate(path, 1) if c.split(".")[0] == name), None):
                sizes["/".join(path[:found])] += len(text)
        if sizes:
            return max(sizes, key=sizes.__getitem__)  # the first on the page among equals
    return None


def without_repeated(texts: list[str], repeated: Collection[int]) -> list[str]:
    """The texts that the template does not repeat, with the headings of what is left."""
    kept: list[str] = []
    heads_text = False
    for text in reversed(texts):
        heads_text = text_key(text) not in repeated or (heads_text and isinstance(text, Heading))
        if heads_text:
            kept.append(text)
    return kept[::-1]


def main_text(
    page: str | None, main: str | None, repeated: Collection[int] = frozenset(), names: Collection[str] | None = None
) -> str:
    """The text at the place ``main``, given in shared ``names``, without ``repeated`` texts.

    If the page has no text there, its own article or else all text outside of
    asides and page headers. A page that consists mostly of repeated texts is a
    copy and keeps them.
    """
    blocks = text_blocks(page)

    def inside(place: str | None) -> list[str]:
        if place is None:
            return [text for at, text in blocks if "header" not in (c.split(".")[0] for c in at.split("/"))]
        return [text for at, text in blocks if f"{at}/".startswith(f"{place}/")]

    texts = [text for at, text in blocks if main and f"{shared_place(at, names)}/".startswith(f"{main}/")]
    texts = texts or inside(_own_article(blocks))
    if repeated:
        varying = without_repeated(texts, repeated)
        if 2 * sum(map(len, varying)) >= sum(map(len, texts)):
            texts = varying
    return " ".join(texts)


def with_host(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add what is known of each row's host; pages are not shuffled for it unless there are very many hosts."""
    if hosts.count() <= broadcast_row_limit(rows.sparkSession) // 10:  # a host's row is about ten times a usual one
        hosts = F.broadcast(hosts)
    return rows.join(hosts, "host", "left")


def marks_of(blocks: list[tuple[str, int, int]]) -> list[str]:
    """The text keys and names of a page, once each, after an empty mark that stands for the page."""
    return ["", *{str(key) for _, key, _ in blocks}, *{name for place, _, _ in blocks for name in names_of(place)}]


def shared_marks(seen: DataFrame) -> DataFrame:
    """``host`` and its ``shared`` marks: the keys of texts that most of its pages repeat, and names that many use."""
    is_name = F.col("mark").contains(".")
    counts = seen.select("host", F.explode("marks").alias("mark")).groupBy("host", "mark").agg(F.count("*").alias("n"))
    totals = counts.where("mark = ''").select("host", F.col("n").alias("n_pages"))
    return (
        counts.where((F.col("mark") != "") & (F.col("n") >= F.when(is_name, 2).otherwise(MIN_REPEATS)))
        .join(totals, "host")
        .where(F.col("n") >= F.when(is_name, NAME_SHARE).otherwise(REPEATED_SHARE) * F.col("n_pages"))
        .groupBy("host")
        .agg(F.array_join(F.sort_array(F.collect_list("mark")), " ").alias("shared"))
    )


@lru_cache(1_000)
def texts_and_names(shared: str | None) -> tuple[frozenset[int], frozenset[str] | None]:
    """The keys of repeated texts, and the shared names; no names, but None, for a host whose pages share nothing."""
    marks = (shared or "").split()
    names = frozenset(m for m in marks if "." in m)
    return frozenset(int(m) for m in marks if m not in names), names if marks else None


def aligned_in_rounds(wrappers: DataFrame) -> DataFrame:
    """``host`` and ``wrapper``, at most ``GROUP`` for each host."""

    def aligned(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [align(rows["wrapper"])]})

    wrappers = materialize(wrappers.distinct(), "wrappers")
    while (most := wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > GROUP:
        grouped = wrappers.withColumn("group", F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // GROUP))))
        # A fixed number of tasks: by size, all these short rows would go to one.
        dealt = grouped.repartition(int(wrappers.sparkSession.conf.get("spark.sql.shuffle.partitions")), "host", "group")
        wrappers = materialize(dealt.groupBy("host", "group").applyInPandas(aligned, "host string, wrapper string"), "wrappers")
    return wrappers


def host_templates(pages: DataFrame) -> DataFrame:
    """``host``, the place of its ``main`` container and its ``shared`` marks, from ``host`` and ``html``.

    Pages with equal text count once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, bpe.ROWS_AT_ONCE):
                part = batch.slice(at, bpe.ROWS_AT_ONCE)
                found = [[(place, text_key(text), len(text)) for place, text in text_blocks(p)] for p in part.column(1).to_pylist()]
                blocks = pa.array([json.dumps(page, ensure_ascii=False) for page in found], pa.string())
                marks = pa.array([marks_of(page) for page in found], pa.list_(pa.string()))
                yield pa.record_batch([part.column(0), blocks, marks], names=["host", "blocks", "marks"])

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
            found = pa.array([outline_of(json.loads(blocks), *texts_and_names(shared)) for blocks, shared in rows], pa.string())
            yield pa.record_batch([batch.column(0), found], names=["host", "wrapper"])

    def chosen(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": rows["host"].iloc[:1], "main": [main_container(align(rows["wrapper"]))]})

    read_once = pages.select("host", "html").mapInArrow(read, "host string, blocks string, marks array<string>")
    seen = materialize(read_once.dropDuplicates(["host", "blocks"]), "page-blocks")
    shared = materialize(shared_marks(seen), "shared-marks")
    wrappers = with_host(seen.select("host", "blocks"), shared).mapInArrow(outlines, "host string, wrapper string")
    mains = aligned_in_rounds(wrappers).groupBy("host").applyInPandas(chosen, "host string, main string")
    return materialize(mains.join(shared, "host", "left"), "host-templates")


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page.

    A NULL or empty page has an empty text. Pages without a host share one
    template. Repeated rows are returned once each.
    """
    source = pages.select(
        pages[id_col].alias("page_id"),
        pages[url_col].alias("url"),
        F.lower(F.regexp_extract(text_or_empty(pages[url_col]), r"^[^/?#]*//([^/?#]*)", 1)).alias("host"),
        text_or_empty(pages[html_col]).alias("html"),
    )
    joined = with_host(source, host_templates(source)).select("page_id", "url", "html", "main", "shared")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, bpe.ROWS_AT_ONCE):
                part = batch.slice(at, bpe.ROWS_AT_ONCE)
                rows = zip(*(part.column(c).to_pylist() for c in (2, 3, 4)), strict=True)
                found = [main_text(page, main, *texts_and_names(shared)) for page, main, shared in rows]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(found, pa.string())], names=["page_id", "url", "text"])

    fields = joined.schema
    return joined.mapInArrow(texts, f"page_id {fields['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
