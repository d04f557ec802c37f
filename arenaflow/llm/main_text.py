"""Extract the main text of web pages, without what the site puts around it.

What a page's markup says is taken first: parts named as menus, notices, adverts,
forms or comments go, an ``article`` or ``main`` element is the text. Pages
without such an element leave open which of their blocks are text. These
are judged by the other pages of the host: the token streams of its pages are
joined into one, a suffix array finds long runs of words that also occur on
another page, and blocks that such runs cover are boilerplate.

Markup has to come first. An article that a host shows on two pages repeats as
much as its menu does, and on a host with one page nothing repeats.

A host with very many pages is dealt into sections by a hash of the url, each
with its own suffix array. Runs that stand in several sections are found by their
hashes, so a page is judged by all pages of its host however many there are.
Few runs do, and hashes hardly compress. So the sections first compare one short
mark for several neighbouring runs, and then the hashes of those runs only whose
mark another section has as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.shared_files import new_shared_dir
from arenaflow.llm.words import hashed_words, mix, run_starts, runs, slices
from arenaflow.session import write_table

#: Words that must repeat in a row on another page, a power of two.
LONG_RUN = 8
#: Characters of html whose words one suffix array orders.
SECTION_CHARS = 4 << 20
#: Words of the shorter runs of which each long run has the least hash as its mark.
MARK_RUN = 4
#: Bits of a mark for a host with one section. With these, about one in a hundred agrees with another by chance.
MARK_BITS = 24
#: Sections whose hashes would fill one group if each gave all of its own.
SECTIONS_A_GROUP = 16

# What the blocks of a page are, by its markup. Parts inside a line of text that do not belong to it are left unread.
ARTICLE, OPEN, CHROME, UNREAD = "a", "o", "c", "u"

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("html body main article section aside nav header footer div form table td th ul ol dl".split())
_UNREAD_TAGS = frozenset("script style noscript template title button select textarea iframe object svg canvas audio video".split())
_CHROME_TAGS = frozenset("nav footer aside form dialog menu".split())
_CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Words in the class or id of parts that are not the main text.
_CHROME_NAMES = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu breadcrumb "
                          "breadcrumbs header footer masthead sidebar cookie cookies consent notice notices popup modal newsletter subscribe "
                          "related share sharing social comment comments disqus".split())


class _Blocks(HTMLParser):
    """The text blocks of one page in order, each with what its markup says of it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.pieces: list[str] = []
        self.piece_kind = OPEN
        self.blocks: list[tuple[str, str]] = []

    def kind(self) -> str:
        return self.open[-1][1] if self.open else OPEN

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.blocks.append((text, self.piece_kind))
            self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        if tag in _VOID:
            return
        if tag not in _INLINE and tag not in _UNREAD_TAGS:
            self.end_block()
            if tag in ("p", "li", "dt", "dd", "tr", "option"):
                self.close_open(tag)
        before = self.kind()
        kind = self.inner_kind(tag, dict(attrs), before)
        if kind == CHROME != before and tag in _INLINE:
            kind = UNREAD
        self.open.append((tag, kind))

    def inner_kind(self, tag: str, attrs: dict[str, str | None], outer: str) -> str:
        if outer == UNREAD or tag in _UNREAD_TAGS:
            return UNREAD
        if outer == CHROME or tag in _CHROME_TAGS or (tag == "header" and outer != ARTICLE):
            return CHROME
        if attrs:
            role = (attrs.get("role") or "").lower()
            if role in _CHROME_ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true":
                return CHROME
            names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()
            if tag not in ("html", "body", "main") and names != " " and not _CHROME_NAMES.isdisjoint(re.split(r"[^a-z]+", names)):
                return CHROME
            if role == "main" or attrs.get("itemprop") == "articleBody":
                return ARTICLE
        if tag == "article":  # an article within an article is a comment on it
            return CHROME if any(t == "article" for t, _ in self.open) else ARTICLE
        return ARTICLE if tag == "main" else outer

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE and tag not in _UNREAD_TAGS:
            self.end_block()
        self.close_open(tag)

    def close_open(self, tag: str) -> None:
        """Close the innermost open ``tag`` and what was left open in it; other parts than containers end with theirs."""
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == tag:
                del self.open[i:]
                return
            if name in _CONTAINERS and tag not in _CONTAINERS:
                return

    def handle_data(self, data: str) -> None:
        kind = self.kind()
        if kind == UNREAD:
            return
        if not self.pieces or kind != self.piece_kind:
            self.end_block()
            self.piece_kind = kind
        self.pieces.append(data)


def page_blocks(html: str) -> tuple[str, str]:
    """The blocks of a page, one a line, and the kind of each as one letter."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return "\n".join(text for text, _ in parser.blocks), "".join(kind for _, kind in parser.blocks)


def _unzip(data: bytes) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()


def pack(numbers: np.ndarray) -> bytes:
    """Ascending numbers of 64 bits in little space: the steps between them, all first bytes, then all second ones, and so on."""
    steps = np.diff(numbers, prepend=np.uint64(0)).astype("<u8")
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(_unzip(data), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u8").ravel(), dtype=np.uint64)


def _unpack_all(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(unpack, table["numbers"].to_pylist())])


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "site", "section", "sections"]
    for part in slices(batches, "html"):
        made = [page_blocks(html or "") for html in part.column("html").to_pylist()]
        blocks = pa.array([pa.compress(text.encode(), codec="zstd", asbytes=True) for text, _ in made], pa.binary())
        kinds = pa.array([kinds for _, kinds in made], pa.string())
        yield pa.record_batch([*(part.column(c) for c in names), blocks, kinds], names=[*names, "blocks", "kinds"])


def _blocks_of(table: pa.Table) -> pa.Array:
    return pa.array([_unzip(data).decode() for data in table["blocks"].to_pylist()], pa.string())


def _runs_and_marks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every long run in a section's pages, and its mark. Equal runs have equal marks."""
    words, rows = hashed_words(_blocks_of(table))
    starts, _ = run_starts(rows, LONG_RUN)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    short, count = runs(words, MARK_RUN), len(words) - LONG_RUN + 1
    least = np.minimum.reduce([short[i:i + count] for i in range(LONG_RUN - MARK_RUN + 1)])
    unread = np.uint64(max(64 - MARK_BITS - table["sections"][0].as_py().bit_length(), 0))
    return runs(words, LONG_RUN)[starts], mix(least, np.uint64(0))[starts] >> unread << unread


def _to_compare(table: pa.Table, hashes: np.ndarray) -> pa.Table:
    """A section's hashes, dealt by their size into groups that meet those of the host's other sections."""
    hashes = np.unique(hashes)
    groups = table["sections"][0].as_py() // SECTIONS_A_GROUP + 1
    cuts = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32), np.arange(groups + 1, dtype=np.uint64))
    filled = np.flatnonzero(np.diff(cuts))
    site, section = (np.full(len(filled), table[c][0].as_py()) for c in ("site", "section"))
    return pa.table({"site": site, "part": filled, "section": section,
                     "numbers": pa.array([pack(hashes[cuts[i]:cuts[i + 1]]) for i in filled], pa.binary())})


def _section_marks(table: pa.Table) -> pa.Table:
    return _to_compare(table, _runs_and_marks(table)[1])


def _marked_runs(table: pa.Table, marks: pa.Table) -> pa.Table:
    """The runs of a section whose marks other sections have too."""
    if not marks.num_rows:
        return _to_compare(table, np.zeros(0, np.uint64))
    hashes, own = _runs_and_marks(table)
    return _to_compare(table, hashes[np.isin(own, _unpack_all(marks))])


def _in_several(table: pa.Table) -> pa.Table:
    """Of each section's hashes, those that another section has too."""
    hashes = [unpack(data) for data in table["numbers"].to_pylist()]
    _, which, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    several = np.split(counts[which] > 1, np.cumsum([len(own) for own in hashes])[:-1])
    return pa.table({"site": table["site"], "section": table["section"],
                     "numbers": pa.array([pack(own[kept]) for own, kept in zip(hashes, several)], pa.binary())})


def repeated_words(texts: pa.Array, run: int = LONG_RUN, elsewhere: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a run of ``run`` words that another text holds too, and where each text's words start.

    ``elsewhere`` has the hashes of runs that texts not given here hold.

    Suffixes of the joined texts are ranked by their first 1, 2, 4, ... words, each time by the ranks of two halves.
    Those of equal rank then share a prefix of ``run`` words.
    """
    words, rows = hashed_words(texts)
    starts, owners = run_starts(rows, run)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(starts):
        rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
        size = 1
        while size < run:
            after = np.zeros_like(rank)
            after[:-size] = rank[size:] + 1
            rank = np.unique(rank * (len(words) + 1) + after, return_inverse=True)[1].astype(np.int64)
            size *= 2
        rank = rank[starts]
        least, most = np.full(rank.max() + 1, len(texts)), np.full(rank.max() + 1, -1)
        np.minimum.at(least, rank, owners)
        np.maximum.at(most, rank, owners)
        repeats = least[rank] < most[rank]
        if elsewhere is not None and len(elsewhere):
            repeats |= np.isin(runs(words, run)[starts], elsewhere)
        shared = starts[repeats]
        np.add.at(covered, shared, 1)
        np.add.at(covered, shared + run, -1)
    return np.cumsum(covered)[:-1] > 0, rows


def _keep_main(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
    """Text of each page of a section of a host, given the runs that other sections hold too."""
    blocks = _blocks_of(table)
    repeated, rows = repeated_words(blocks, elsewhere=_unpack_all(elsewhere))
    texts = []
    for page, kinds, at, end in zip(blocks.to_pylist(), table["kinds"].to_pylist(), rows[:-1].tolist(), rows[1:].tolist()):
        lines = page.split("\n") if kinds else []
        if ARTICLE not in kinds and OPEN in kinds:
            ends = at + np.cumsum([len(line.split()) for line in lines])
            known = np.concatenate([[0], np.cumsum(repeated[at:end])])[np.concatenate([[at], ends]) - at]
            unique = 2 * np.diff(known) < np.diff(ends, prepend=at)
            texts.append("\n".join(line for line, kind, own in zip(lines, kinds, unique) if kind == OPEN and own))
        else:
            texts.append("\n".join(line for line, kind in zip(lines, kinds) if kind == ARTICLE))
    shared = np.concatenate([[0], np.cumsum(repeated)])[rows]
    return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(texts, pa.string()),
                     "n_words": pa.array(np.diff(rows)), "n_repeated": pa.array(np.diff(shared))})


def _keep_main_of_host(table: pa.Table) -> pa.Table:
    """Text of each page of a host that is one section."""
    return _keep_main(table, pa.table({"numbers": pa.array([], pa.binary())}))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def extract_main_text(pages: DataFrame, section_chars: int = SECTION_CHARS) -> DataFrame:
    """``page_id, url, text, n_words, n_repeated``: the main text of each page, its blocks joined by line breaks.

    ``n_words`` counts the words of the whole page and ``n_repeated`` those in long runs that other pages of the host
    hold too. White space in a block becomes one space. A NULL or empty page has an empty text. Pages without a url
    count as one host. Repeated rows are pages of their own; an empty table gives no rows; other columns are not read.
    """
    named = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    large = named.groupBy("host").agg(F.expr(f"sum(length(html)) div {section_chars} + 1").alias("sections")).filter("sections > 1")
    # Written first, so that its size is known and the pages need no shuffle to meet it while it is small.
    large = write_table(large, new_shared_dir(pages.sparkSession, "large-hosts"))
    section = F.expr("coalesce(pmod(xxhash64(url, page_id), sections), 0)").alias("section")
    dealt = named.join(large, "host", "left").select(
        "page_id", "url", "html", F.xxhash64("host").alias("site"), section, F.coalesce("sections", F.lit(1)).alias("sections"))
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = f"page_id {kind}, url string, site bigint, section bigint, sections bigint, blocks binary, kinds string"
    kept = f"page_id {kind}, url string, text string, n_words bigint, n_repeated bigint"
    whole = dealt.filter("sections = 1").mapInArrow(_read_pages, parsed).groupBy("site").applyInArrow(_keep_main_of_host, kept)
    # Grouped the same way each time, so Spark moves the pages' text once for all three steps.
    sections = dealt.filter("sections > 1").mapInArrow(_read_pages, parsed).groupBy("site", "section")

    def in_several(found: DataFrame) -> GroupedData:
        several = found.groupBy("site", "part").applyInArrow(_in_several, "site bigint, section bigint, numbers binary")
        return several.groupBy("site", "section")

    to_compare = "site bigint, part bigint, section bigint, numbers binary"
    marks = in_several(sections.applyInArrow(_section_marks, to_compare))
    elsewhere = in_several(sections.cogroup(marks).applyInArrow(_marked_runs, to_compare))
    return whole.union(sections.cogroup(elsewhere).applyInArrow(_keep_main, kept))


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "n_words", "n_repeated")
