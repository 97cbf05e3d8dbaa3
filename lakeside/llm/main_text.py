"""The main text of web pages: flat text blocks, classified by a small decision tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.trees import Tree, apply, bin_edges, binned, grow
from lakeside.session import read_table

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td"
    " tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset(
    "script style noscript template head title svg math iframe object canvas audio video select textarea button datalist".split()
)
_BESIDE = frozenset("nav footer aside menu dialog search".split())
#: Words in class, id and role attributes that name a part beside the article, or a wrapper of the whole page.
_BESIDE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar sidenav aside complementary footer foot masthead topbar cookie cookies consent gdpr notice alert popup"
    " modal overlay newsletter subscribe signup login search comment comments respond disqus reply replies related recommended"
    " share sharing social widget toolbar pagination pager contentinfo".split()
)
#: Of these, the names that mark an advert within a paragraph.
_ADVERTS = frozenset("ad ads advert advertisement advertising sponsor sponsored promo promotion".split())
#: What can stand in the head of a page; anything else begins the body.
_HEAD = frozenset("html head title style script noscript template base link meta".split())
#: Tags that start text of the page even where a button or an advert before them was never closed.
_STARTS = frozenset("article main section p h1 h2 h3 h4 h5 h6".split())
#: Tags around the main text often name what else is on the page; for them only these words count.
_MARKS = {"html": frozenset(), "body": frozenset(), "main": frozenset(), "article": frozenset("ad comment reply promo sponsored".split())}
#: Names such as has-sidebar or comments-open tell what else a page has, not what the element is.
_STATE = re.compile("(?:has|no|with|without)[-_].*|.*[-_](?:open|closed|enabled|disabled)")

#: Labelled blocks, made up for training: words and link share of the block, of the one before and of the one
#: after, whether it lies in an article, whether it lies in a part beside it, the share of the page's text in the
#: named part around it (1 without one), how much text stands around that part, as a share of both (0 without
#: one), and whether it belongs to the main text.
TRAINING = np.array(
    [
        (0, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1.0, 0.0, 0),
        (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 1.0, 0.0, 0),
        (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 1.0, 0.0, 0),
        (2, 1.0, 1, 1.0, 14, 0.0, 0, 1, 1.0, 0.0, 0),
        (12, 0.0, 2, 1.0, 9, 0.0, 0, 1, 1.0, 0.0, 0),
        (40, 0.0, 12, 0.0, 9, 0.0, 0, 1, 1.0, 0.0, 0),
        (90, 0.1, 60, 0.0, 30, 0.0, 0, 1, 1.0, 0.0, 0),
        (25, 0.0, 80, 0.0, 60, 0.0, 1, 1, 1.0, 0.0, 0),
        (3, 0.0, 80, 0.0, 60, 0.0, 1, 1, 1.0, 0.0, 0),
        (2, 1.0, 40, 0.0, 2, 1.0, 1, 1, 1.0, 0.0, 0),
        (60, 0.0, 70, 0.0, 0, 0.0, 1, 1, 1.0, 0.0, 0),
        (8, 0.0, 12, 0.0, 60, 0.0, 1, 0, 1.0, 0.0, 1),
        (1, 0.0, 60, 0.0, 40, 0.0, 1, 0, 1.0, 0.0, 1),
        (1, 0.0, 8, 0.0, 10, 0.0, 1, 0, 1.0, 0.0, 1),
        (1, 1.0, 40, 0.0, 50, 0.0, 1, 0, 1.0, 0.0, 1),
        (6, 1.0, 1, 0.0, 1, 1.0, 1, 0, 1.0, 0.0, 1),
        (50, 0.0, 8, 0.0, 70, 0.0, 1, 0, 1.0, 0.0, 1),
        (120, 0.1, 50, 0.0, 10, 0.2, 1, 0, 1.0, 0.0, 1),
        (30, 0.4, 90, 0.0, 12, 0.0, 1, 0, 1.0, 0.0, 1),
        (9, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1.0, 0.0, 1),
        (45, 0.0, 9, 0.0, 80, 0.0, 0, 0, 1.0, 0.0, 1),
        (80, 0.1, 45, 0.0, 4, 0.0, 0, 0, 1.0, 0.0, 1),
        (4, 0.0, 80, 0.0, 70, 0.0, 0, 0, 1.0, 0.0, 1),
        (60, 0.0, 1, 1.0, 1, 1.0, 0, 0, 1.0, 0.0, 1),
        (22, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1.0, 0.0, 1),
        (5, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1.0, 0.0, 1),
        (3, 1.0, 4, 1.0, 3, 1.0, 0, 0, 1.0, 0.0, 0),
        (1, 1.0, 60, 0.0, 2, 1.0, 0, 0, 1.0, 0.0, 0),
        (7, 0.9, 50, 0.0, 6, 1.0, 0, 0, 1.0, 0.0, 0),
        (14, 0.8, 8, 1.0, 90, 0.0, 0, 0, 1.0, 0.0, 0),
        (35, 0.9, 3, 1.0, 2, 0.5, 0, 0, 1.0, 0.0, 0),
        (3, 0.0, 12, 0.0, 9, 0.0, 0, 0, 0.02, 0.98, 0),
        (40, 0.0, 60, 0.0, 30, 0.0, 0, 0, 0.1, 0.9, 0),
        (90, 0.1, 60, 0.0, 45, 0.0, 0, 0, 0.5, 0.5, 0),
        (60, 0.0, 70, 0.0, 50, 0.0, 0, 0, 0.85, 0.15, 0),
        (30, 0.0, 2, 1.0, 50, 0.0, 0, 0, 0.1, 0.0, 0),
        (12, 0.0, 40, 0.0, 0, 0.0, 0, 0, 0.2, 0.0, 0),
        (2, 0.0, 80, 0.0, 60, 0.0, 1, 0, 0.02, 0.98, 0),
        (25, 0.0, 80, 0.0, 60, 0.0, 1, 0, 0.2, 0.8, 0),
        (70, 0.0, 40, 0.0, 60, 0.0, 1, 0, 0.8, 0.2, 0),
        (8, 0.0, 2, 1.0, 60, 0.0, 0, 0, 0.95, 0.02, 1),
        (60, 0.0, 8, 0.0, 70, 0.0, 0, 0, 0.9, 0.0, 1),
        (45, 0.1, 60, 0.0, 2, 1.0, 0, 0, 0.8, 0.0, 1),
        (50, 0.0, 9, 0.0, 60, 0.0, 1, 0, 0.9, 0.03, 1),
        (5, 0.0, 50, 0.0, 60, 0.0, 1, 0, 0.85, 0.0, 1),
        (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0.9, 0.0, 0),
    ]
)


class Block(NamedTuple):
    text: str
    words: int
    linked: float
    in_article: bool
    beside: bool
    share: float
    apart: float


def _name(tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
    """The first name of an element that may mark it as beside the article; a form may also hold the whole page."""
    return _marked(attrs, _MARKS.get(tag, _BESIDE_NAMES)) or (tag if tag == "form" else None)


def _marked(attrs: list[tuple[str, str | None]], marks: frozenset[str]) -> str | None:
    for name in " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split():
        if not marks.isdisjoint(re.findall("[a-z]+", name)) and not _STATE.fullmatch(name):
            return name
    return None


class _Blocks(HTMLParser):
    """Cuts a page into blocks at tags that start a new line of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = []
        #: Named parts by the part around them and their name; part 0 is the page.
        self.named: dict[tuple[int, str], int] = {}
        self.counts: dict[str, int] = {}
        #: Open elements whose text isn't read, with the number of open blocks around them.
        self.silent: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.links, self.linked = 0, 0
        self.found: list[tuple[str, int, float, bool, bool, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        within = self.silent[-1][0] if self.silent else None
        if tag == "body" or (within == "head" and tag not in _HEAD):
            self.silent.clear()
        elif tag in _STARTS and within and (within == "button" or within not in _SILENT):
            self.silent.pop()
        inline = tag not in _BLOCKS and tag not in _EMPTY
        if tag in _SILENT or (inline and (tag == within or _marked(attrs, _ADVERTS))):
            self.silent.append((tag, len(self.open)))
        elif tag == "a":
            self.links = int(any(k == "href" for k, _ in attrs))
        elif tag == "br":
            self.parts.append(" ")
        if tag in _BLOCKS:
            self.end_block()
            in_article, beside, part = self.place()
            if tag == "main":
                beside, part = False, 0
            hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
            beside |= tag in _BESIDE or hidden or (tag == "header" and not in_article)
            name = _name(tag, attrs)
            if name:
                part = self.named.setdefault((part, name), len(self.named) + 1)
            if tag not in _EMPTY:
                self.open.append((tag, in_article or tag in ("article", "main"), beside, part))
                self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _EMPTY or tag in _BLOCKS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if any(tag == x for x, _ in self.silent):
            while self.silent.pop()[0] != tag:
                pass
        elif tag == "a":
            self.links = 0
        if tag in _BLOCKS:
            self.end_block()
            if self.counts.get(tag):
                last = None
                while last != tag:
                    last = self.open.pop()[0]
                    self.counts[last] -= 1
                while self.silent and self.silent[-1][1] > len(self.open):
                    self.silent.pop()

    def handle_data(self, data: str) -> None:
        if self.silent and self.silent[-1][0] == "head" and data.strip():
            self.silent.clear()
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())

    def place(self) -> tuple[bool, bool, int]:
        """Whether the text here lies in an article and in a part beside it, and the named part around it."""
        return self.open[-1][1:] if self.open else (False, False, 0)

    def end_block(self) -> None:
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                self.found.append((" ".join(words), len(words), min(1.0, self.linked / len(words)), *self.place()))
            self.parts.clear()
        self.linked = 0


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, without markup, scripts, styles and form fields."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    weights = _part_weights(parser)
    return [Block(*found, *weights[part]) for *found, part in parser.found]


def _part_weights(parser: _Blocks) -> list[tuple[float, float]]:
    """For each named part, its share of the page's text, and the share of the text around it in both.

    A wrapper holds nearly all text and has next to none around it; a sidebar or
    a list of comments stands in or beside other text. Links and parts beside the
    article don't count as text. Parts of one name in the same place count as one.
    """
    around = [0, *(outer for outer, _ in parser.named)]
    own = [0.0] * len(around)
    for _, words, linked, _, beside, part in parser.found:
        own[part] += 0 if beside else words * (1 - linked)
    held, rest = own.copy(), [0.0] * len(around)
    for part in range(len(around) - 1, 0, -1):
        held[around[part]] += held[part]
    weights = [(1.0, 0.0)]
    for part in range(1, len(around)):
        rest[part] = rest[around[part]] + own[around[part]]
        weights.append((held[part] / held[0], rest[part] / (held[part] + rest[part])) if held[part] else (0.0, 1.0))
    return weights


def block_features(blocks: list[Block]) -> np.ndarray:
    """Word count and link share of each block and of its neighbours, where it lies, and the weight of its named part."""
    own = np.array([(b.words, b.linked) for b in blocks], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([(b.in_article, b.beside, b.share, b.apart) for b in blocks], float).reshape(-1, 4)
    return np.hstack([own, around[:-2], around[2:], place])


def fit_block_tree(table: np.ndarray = TRAINING) -> Tree:
    """The decision tree for `table`: features as in `block_features`, then 1 for main text."""
    x, y = table[:, :-1], table[:, -1]
    edges = bin_edges(x)
    return grow(binned(x, edges), edges, 0.5 - y, np.ones(len(y)), 5, 1.0, 1e-9)


def main_text(html: str | None, tree: Tree) -> str:
    """Main-text blocks of a page, white space within them as single spaces, joined by line feeds."""
    blocks = text_blocks(html or "")
    chosen = apply(tree, block_features(blocks)) > 0
    return "\n".join(b.text for b, keep in zip(blocks, chosen) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, the main `text` and its length `n_chars` for each row of `pages`.

    Whole pages are read; a NULL or empty page has an empty text.
    """
    tree = fit_block_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), tree) for html in batch.column("html")]
            sizes = pa.array([len(x) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint"
    )


def run_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all `pages`."""
    return extract_main_text(read_table(spark, root, "pages"))
