"""The main text of web pages, by two passes of rules over their blocks.

The first pass looks at each block alone: many links make it boilerplate, and many function words
make a longer one content; short blocks and those with few function words are undecided.  In the
second pass an undecided block takes the label of its nearest decided neighbours; on a page where
no block is content by itself, as in a language without these words, the longer ones are.  What the
markup itself names as a menu, footer, advert and the like is left out, and what it names as the
article is content unless it consists of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.llm.workers import map_batches

#: Elements whose text is never part of an article.
LEFT_OUT = frozenset("""head title script style noscript template nav footer aside button select textarea
    svg math iframe object canvas audio video dialog menu""".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot
    tr td th caption blockquote pre figure figcaption header address hr details summary fieldset legend form""".split()) | LEFT_OUT
#: Elements that hold running text, in which whole sentences may be links.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end when a sibling starts, and where to look for that sibling.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in a class, id or role that name something other than the article.
OTHER_PARTS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|
    sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|share|sharing|social|related|newsletter|subscribe|
    popup|modal|complementary|contentinfo|search)(?:$|[\s_-])""", re.IGNORECASE | re.VERBOSE)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.IGNORECASE)
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""the of and a to in is that it was for on are as with his they at be this from have or by one had not but
    what all were when we there can an your which their if will each about how up out them then she many some so these would
    der die das und ist von den mit für auf nicht ein eine als auch es dem zu im sich des wie aus wird bei oder
    le la les de des et est un une que qui dans pour par sur pas au avec en du il ne se ce plus
    el los las y que en por con para no su una del se lo como más pero sus al""".split())

SHORT, LONG = 70, 200
LINKS_MOST, ARTICLE_LINKS_MOST = 0.2, 0.6
STOP_WORDS_SOME, STOP_WORDS_MANY = 0.15, 0.25
_OPEN_TAG_AT_END = re.compile(r"<[A-Za-z/!][^<>]*\Z")


class Block(NamedTuple):
    """Text of a block, how many of its characters are in links, and where it stands."""

    text: str
    linked: int
    tag: str
    in_article: bool
    #: The parts around it that their markup names as something other than the article.
    other_parts: tuple[int, ...]


class _Element(NamedTuple):
    tag: str
    left_out: bool = False
    in_article: bool = False
    other_parts: tuple[int, ...] = ()


class _Blocks(HTMLParser):
    """Collects every block outside the elements that are always left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[_Element] = []
        self._text: list[str] = []
        self._linked, self._links, self._parts = 0, 0, 0

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                tag, _, in_article, parts = self._open[-1] if self._open else _Element("")
                self.blocks.append(Block(text, self._linked, tag, in_article, parts))
            self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._links = 1
        elif tag == "br":
            self._text.append(" ")
        if tag not in BLOCKS:
            return
        self._end_block()
        self._links = 0
        if self._open and self._open[-1].tag == "p":
            self._open.pop()
        if self._open and self._open[-1].tag in SIBLINGS.get(tag, ()):
            self._open.pop()
        if tag in VOID:
            return
        _, left_out, article, parts = self._open[-1] if self._open else _Element("")
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        container = tag not in ("html", "body", "article", "main")
        left_out = (left_out or tag in LEFT_OUT or tag == "header" and not article
                    or container and bool(named and COMMENTS.search(named)))
        if tag == "form" or container and named and OTHER_PARTS.search(named):
            self._parts += 1
            parts = (*parts, self._parts)
        self._open.append(_Element(tag, left_out, article or tag in ("article", "main"), parts))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = 0
        if tag in BLOCKS and any(tag == element.tag for element in self._open):
            self._end_block()
            while self._open.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].left_out):
            self._text.append(data)
            if self._links:
                self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def without_other_parts(blocks: list[Block]) -> list[Block]:
    """The blocks outside menus, adverts, forms and the like.

    A part with such a name is the frame of the page if it holds most of its text and any marked
    article; it is then no reason to leave a block out.
    """
    if not any(block.other_parts for block in blocks):
        return blocks
    sizes: dict[int, int] = {}
    for block in blocks:
        for part in block.other_parts:
            sizes[part] = sizes.get(part, 0) + len(block.text)
    whole = sum(len(block.text) for block in blocks)
    articles = [set(block.other_parts) for block in blocks if block.in_article]
    frames = {part for part, size in sizes.items() if 2 * size > whole}.intersection(*articles)
    return [block for block in blocks if frames.issuperset(block.other_parts)]


def label(block: Block) -> bool | None:
    """First pass: True for content, False for boilerplate, None for a block too short or with too few function words to tell."""
    links = block.linked / len(block.text)
    if block.in_article:
        if links > ARTICLE_LINKS_MOST and block.tag not in TEXT_BLOCKS:
            return False
    elif links > LINKS_MOST:
        return False
    if len(block.text) < SHORT:
        return None
    words = block.text.lower().split()
    stop_words = sum(word.strip(".,;:!?") in STOP_WORDS for word in words) / len(words)
    return stop_words >= (STOP_WORDS_SOME if len(block.text) > LONG else STOP_WORDS_MANY) or None


def settle(labels: list[bool | None], between: bool = False) -> list[bool]:
    """Second pass: undecided blocks take the nearest decided label, or ``between`` if two as near differ."""
    decided = [i for i, known in enumerate(labels) if known is not None]
    if not decided:
        return [between] * len(labels)
    settled, at = [], 0
    for i, known in enumerate(labels):
        while at + 1 < len(decided) and decided[at + 1] <= i:
            at += 1
        before, after = decided[at], decided[min(at + 1, len(decided) - 1)]
        near = sorted((abs(i - j), labels[j] != between, labels[j]) for j in (before, after))
        settled.append(bool(near[0][2]) if known is None else known)
    return settled


def _content(blocks: list[Block], in_article: bool) -> list[bool]:
    """Which blocks are content: of a marked article, or of a page's text outside one."""
    labels = [label(block) for block in blocks]
    if True not in labels:
        labels = [(in_article or len(block.text) >= SHORT or None) if known is None else known
                  for block, known in zip(blocks, labels)]
    return settle(labels, between=in_article)


def main_text(html: str | None) -> str:
    """The blocks of a page's article, in order, with an empty line between them; empty if it has none."""
    parser = _Blocks()
    parser.feed(_OPEN_TAG_AT_END.sub("", html or ""))
    parser.close()
    blocks = without_other_parts(parser.blocks)
    article = [block for block in blocks if block.in_article]
    inside = iter(_content(article, True))
    # A marked article counts as content for the text around it.
    around = iter(settle([True if block.in_article else label(block) for block in blocks]) if article
                  else _content(blocks, False))
    keep = [next(inside) & next(around) if block.in_article else next(around) for block in blocks]
    return "\n\n".join(block.text for block, kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    A NULL html, or a page without an article, gives an empty text; repeated rows stay repeated.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(list(map(len, texts)), pa.int64())})

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_batches(rows, extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
