"""Main text of web pages, with each host's repeated passages as evidence.

All text of a host's pages that isn't certainly an article's own stands in one
suffix array: menus, footers and adverts, containers inside articles, and whole
pages that mark no article.  A passage that begins equal suffixes on several
different pages is boilerplate.  Containers made up of such passages go; pages
without an article lose the passages and keep the runs between them.  Names and
tags then remove the boilerplate that a host shows too rarely to repeat.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quilha.llm.words import WHITE_SPACE, Words, slices, split_words, word_rule
from quilha.session import stage

PASSAGE = 8
PAGES = 3
PAGES_AT_ONCE = 512
BREAK = "\n\n"

# Elements that hold no article text by their tag, and containers whose whole class, id or role says so.
OUTSIDE_TAGS = frozenset(
    "head nav header footer aside form button select textarea noscript template iframe svg object dialog menu".split()
)
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disclaimer footer header masthead menu nav navbar navigation newsletter notice notices "
    "popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words that such a name may have besides, as in "related-posts".
FILLERS = frozenset("area box button buttons container item items link links list posts slot thread unit wrapper".split())
CONTAINERS = frozenset("div section ul ol".split())
NAMED_TAGS = CONTAINERS | {"article", "li"}
# Readers of a page don't see what these hold.
UNSEEN_TAGS = frozenset("head noscript template iframe svg object".split())
# These hide an element of any kind.
ADVERTS = frozenset("ad ads advert adverts advertisement sponsored".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
    "p": BLOCK_TAGS - {"caption", "tbody", "td", "tfoot", "th", "thead", "title", "tr", "body", "html"},
}
_WALLS = frozenset("table td th ul ol dl body html".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?<![\w:-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Piece:
    """Blocks of one container: an article's ``own`` text, or boilerplate by its tag or name (``named``), or in doubt."""

    text: str
    own: bool = False
    named: bool = False


@dataclass(frozen=True)
class Page:
    """Pieces of a page, and whether it marks an article.

    Versions of a page have the same ``core``: the article's longest block, or
    all text where no article is marked.
    """

    pieces: list[Piece]
    marked: bool
    core: str

    @property
    def outline(self) -> list[str | None]:
        """The pieces' texts, without the article's own."""
        return [None if x.own else x.text for x in self.pieces]


def _is_outside(tag: str, attributes: str) -> bool:
    if tag in OUTSIDE_TAGS:
        return True
    values = [_NAME.findall("".join(m.groups("")).lower()) for m in _NAMES.finditer(attributes)]
    names, fillers = (OUTSIDE_NAMES, FILLERS) if tag in NAMED_TAGS else (ADVERTS, frozenset())
    return any(not names.isdisjoint(words) and (names | fillers).issuperset(words) for words in values)


def read_page(source: str | None) -> Page:
    """Splits a page into pieces and tells what they are by their markup."""
    source = source or ""
    inside, elsewhere, words = [], [], []
    named, aside = [], []
    open_tags: list[tuple[str, bool | str, bool, int]] = []
    hidden = in_article = found_article = False
    own_header = "header"  # a value of hidden: of an article's own header, only the headings are text
    unseen = "unseen"
    container = containers = 0  # the innermost container inside an article; 0: the article itself
    place = 0

    def end_block() -> None:
        if words:
            text = " ".join("".join(words).split())
            if text:
                (inside if in_article else elsewhere).append((text, container))
            words.clear()
        if aside:
            aside.append(" ")

    def end_aside() -> None:
        text = " ".join("".join(aside).split())
        if text:
            named.append(Piece(text, named=True))
        aside.clear()

    for match in _MARKUP.finditer(source):
        if match.start() > place and hidden != unseen:
            (aside if hidden else words).append(html.unescape(source[place : match.start()]))
        place = match.end()
        if not (tag := match[3]):
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            end_block()
        elif tag == "br":
            words.append(" ")
        depth = len(open_tags)
        if match[2]:
            depth = next((i for i in range(depth - 1, -1, -1) if open_tags[i][0] == tag), depth)
        else:
            for i in range(depth - 1, -1, -1):
                if tag in ENDED_BY.get(open_tags[i][0], ()):
                    depth = i
                    break
                if open_tags[i][0] in _WALLS:
                    break
        if depth < len(open_tags):
            if any(x[0] in BLOCK_TAGS for x in open_tags[depth:]):
                end_block()
            hidden, in_article, container = open_tags[depth][1:]
            del open_tags[depth:]
            if aside and not hidden:
                end_aside()
        if match[2] or tag in VOID_TAGS or match[4].endswith("/"):
            continue
        open_tags.append((tag, hidden, in_article, container))
        if hidden == own_header and tag in HEADINGS:
            hidden = False
        elif hidden in (False, own_header) and _is_outside(tag, match[4]):
            hidden = own_header if tag == "header" and in_article else unseen if tag in UNSEEN_TAGS else True
        elif not hidden and tag in ("article", "main"):
            in_article = found_article = True
            container = 0
        elif in_article and not hidden and tag in CONTAINERS:
            container = containers = containers + 1
    if place < len(source) and hidden != unseen:
        (aside if hidden else words).append(html.unescape(source[place:]))
    end_block()
    end_aside()
    if not found_article:
        text = BREAK.join(text for text, _ in elsewhere)
        return Page([Piece(text), *named] if text else named, False, text)
    core, body = max(inside, key=lambda x: len(x[0]), default=("", 0))
    pieces = []
    for number, blocks in groupby(inside, key=lambda x: 0 if x[1] == body else x[1]):
        pieces.append(Piece(BREAK.join(text for text, _ in blocks), own=number == 0))
    return Page(pieces + named, True, core)


def suffix_order(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``length`` words, and the rank of each suffix.

    Ranks by 1 word give those by 2, these give those by 4, and so on.  Equal
    beginnings have equal ranks.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    known = 1
    while True:
        step = min(known, length - known)
        later = np.full(len(rank), -1, dtype=np.int64)
        later[: len(rank) - step] = rank[step:]
        order = np.lexsort((later, rank))
        changed = (np.diff(rank[order]) != 0) | (np.diff(later[order]) != 0)
        rank = np.empty_like(rank)
        rank[order] = np.concatenate(([0], np.cumsum(changed)))
        known += step
        if known >= length or rank.max() == len(rank) - 1:
            return order, rank


def repeated_words(
    words: np.ndarray, texts: np.ndarray, length: int = PASSAGE, least: int = PAGES, pages: np.ndarray | None = None
) -> np.ndarray:
    """True for words in a passage of ``length`` words that stands on ``least`` pages or more.

    ``texts`` holds each word's text; passages never run from one text into the
    next.  ``pages`` holds each word's page, if a page has several texts.
    """
    covered = np.zeros(len(words), dtype=bool)
    if len(words) < length:
        return covered
    pages = texts if pages is None else pages
    order, rank = suffix_order(words, length)
    whole = np.zeros(len(words), dtype=bool)
    whole[: len(words) - length + 1] = texts[length - 1 :] == texts[: len(words) - length + 1]
    order = order[whole[order]]
    owners = np.unique(np.stack([rank[order], pages[order]], axis=1), axis=0)[:, 0]
    counts = np.bincount(owners, minlength=len(words))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    starts = order[counts[rank[order]] >= least]
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def _words_of(outlines: list[list[str | None]], cores: list[str]) -> tuple[Words, np.ndarray]:
    """Words of all texts in the outlines, and the page of each text; versions of a page are one page."""
    words = split_words(pa.array([x for outline in outlines for x in outline], pa.string()), word_rule(WHITE_SPACE))
    pages = np.unique(np.array(cores, dtype=object), return_inverse=True)[1]
    return words, np.repeat(pages, [len(x) for x in outlines])


def passage_counts(outlines: list[list[str | None]], cores: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all passages of ``PASSAGE`` words, and on how many different pages each stands."""
    words, pages = _words_of(outlines, cores)
    firsts, hashes = words.runs(PASSAGE)
    owners = pages[np.searchsorted(words.bounds, firsts, side="right") - 1]
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (np.diff(hashes) != 0) | (np.diff(owners) != 0)
    return np.unique(hashes[new], return_counts=True)


def without_passages(
    outlines: list[list[str | None]], marked: list[bool], cores: list[str], common: np.ndarray | None = None
) -> list[list[str | None]]:
    """What is left of one host's texts without the passages that stand on ``PAGES`` of its pages; null: all of it.

    On pages that mark an article a text goes as a whole or stays.  ``common``
    holds hashes of passages that go because of the host's other pages.
    """
    words, pages = _words_of(outlines, cores)
    sizes = np.diff(words.bounds)
    repeated = repeated_words(words.hashes, np.repeat(np.arange(len(sizes)), sizes), PASSAGE, PAGES, np.repeat(pages, sizes))
    if common is not None and len(common):
        firsts, hashes = words.runs(PASSAGE)
        for start in firsts[np.isin(hashes, common)]:
            repeated[start : start + PASSAGE] = True
    bounds = iter(zip(words.bounds, words.bounds[1:]))
    found = []
    for outline, whole in zip(outlines, marked):
        left = []
        for text, (start, end) in zip(outline, bounds):
            gone = repeated[start:end]
            if not gone.any() or whole and not gone.all():
                left.append(None)
            else:
                left.append("" if gone.all() else _cut(text, gone))
        found.append(left)
    return found


def _cut(text: str, gone: np.ndarray) -> str:
    kept, start = [], 0
    for block in text.split(BREAK):
        own = block.split(" ")
        kept.append(" ".join(w for w, out in zip(own, gone[start : start + len(own)]) if not out))
        start += len(own)
    return BREAK.join(filter(None, kept))


def main_texts(sources: list[str | None]) -> list[str]:
    """Main text of the pages of one host; versions of a page count once."""
    pages = [read_page(x) for x in sources]
    left = without_passages([x.outline for x in pages], [x.marked for x in pages], [x.core for x in pages])
    found = []
    for page, rest in zip(pages, left):
        texts = [piece.text if x is None else x for piece, x in zip(page.pieces, rest) if not piece.named]
        found.append(BREAK.join(filter(None, texts)))
    return found


def _digest(*parts: str | None) -> str:
    return hashlib.blake2b("\0".join("\1" if x is None else x for x in parts).encode(), digest_size=16).hexdigest()


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = pa.list_(pa.struct([("text", pa.string()), ("own", pa.bool_()), ("named", pa.bool_())]))
    for batch in batches:
        for part in slices(batch, "html"):
            pages = [read_page(x) for x in part.column("html").to_pylist()]
            outlines = [_digest(str(x.marked), *x.outline) for x in pages]
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(x) for x in ("page_id", "url", "host")),
                    pa.array([[vars(piece) for piece in x.pieces] for x in pages], pieces),
                    pa.array([x.marked for x in pages], pa.bool_()),
                    pa.array([_digest(x.core) if x.core else outline for x, outline in zip(pages, outlines)], pa.string()),
                    pa.array(outlines, pa.string()),
                ],
                names=["page_id", "url", "host", "pieces", "marked", "core", "digest"],
            )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of ``pages`` (``page_id``, ``url``, ``html``).

    Text blocks are joined by an empty line, with references decoded and white
    space made single; a page without main text, or without html, gets an empty
    text.  Every page is compared with the others of its host, versions of a page
    counting once; an article's own text is no boilerplate however often it
    stands there.  A large host is read in parts of about ``PAGES_AT_ONCE``, but
    its passages are counted over all parts.  Pages without url count as one
    host.  Other columns are ignored.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#:]*)", 1)
    read = pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(
        _read_pages,
        "page_id long, url string, host string, pieces array<struct<text string, own boolean, named boolean>>, "
        "marked boolean, core string, digest string",
    )
    outline = F.transform("pieces", lambda x: F.when(~x["own"], x["text"])).alias("outline")
    outlines = stage(
        read.where(F.exists("pieces", lambda x: ~x["own"])).select("host", "core", "digest", "marked", outline).distinct(),
        "page-outlines",
    )
    large = stage(outlines.groupBy("host").count().where(F.col("count") > PAGES_AT_ONCE), "large-hosts")
    parts = F.coalesce(F.ceil(F.col("count") / PAGES_AT_ONCE), F.lit(1))
    dealt = outlines.join(large, "host", "left").select(
        "host", F.pmod(F.xxhash64("core"), parts).alias("part"), "core", "digest", "marked", "outline", (parts > 1).alias("divided")
    )

    def counted(table: pa.Table) -> pa.Table:
        passages, counts = passage_counts(table.column("outline").to_pylist(), table.column("core").to_pylist())
        keys = [pa.repeat(table.column(x)[0], len(passages)) for x in ("host", "part")]
        return pa.table([*keys, pa.array(passages.view(np.int64)), pa.array(counts)], ["host", "part", "passage", "pages"])

    def without_repeats(table: pa.Table, common: pa.Table) -> pa.Table:
        passages = common.column("passage").to_numpy().view(np.uint64) if common.num_rows else None
        left = without_passages(*(table.column(x).to_pylist() for x in ("outline", "marked", "core")), passages)
        changed = pa.array([any(x is not None for x in rest) for rest in left], pa.bool_())
        found = table.select(["host", "digest"]).append_column("rest", pa.array(left, pa.list_(pa.string())))
        return found.filter(changed)

    counts = dealt.where("divided").groupBy("host", "part").applyInArrow(
        counted, "host string, part long, passage long, pages long"
    )
    everywhere = F.sum("pages").over(Window.partitionBy("host", "passage"))
    # What stands on enough pages of one part is found there.
    common = counts.withColumn("everywhere", everywhere).where((F.col("everywhere") >= PAGES) & (F.col("pages") < PAGES))
    left = dealt.groupBy("host", "part").cogroup(common.groupBy("host", "part")).applyInArrow(
        without_repeats, "host string, digest string, rest array<string>"
    )
    # Stored first, so that few outlines are sent to the pages instead of the pages to them.
    left = stage(left.dropDuplicates(["host", "digest"]), "repeated-passages")
    texts = F.transform("pieces", lambda x, i: F.when(~x["named"], F.coalesce(F.get("rest", i), x["text"])))
    text = F.array_join(F.filter(texts, lambda x: x != ""), BREAK)
    return read.join(left, ["host", "digest"], "left").select("page_id", "url", text.alias("text"))
