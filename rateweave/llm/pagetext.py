"""Main text of web pages by block rules in two passes.

A page is cut into blocks of text.  The first pass decides each block by its
length, the share of its text inside links and the share of very common words,
if the page is in a language whose common words are known.  Short blocks stay
undecided; the second pass gives them the label of the nearest decided block,
or keeps them if no block was found to be main text.

Markup is one more hint.  It decides where text can't: a reader's comment or a
cookie notice reads like an article, and a list of links can belong to one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import Enum, auto
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.tables import load
from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

# The commonest words of English, French, German and Spanish.
COMMON_WORDS = frozenset("""
a an and are as at be by for from had has have he her his i in is it not of on or she that the they this to was we were
which with you
au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas pour que qui se sur un une vous
als auf aus bei das dem den der die ein eine er es hat ich im ist mit nicht sich sie sind und von war wie wir zu zum
al con del el ella es esta la las lo los más no o para pero por que se sin su sus un una y yo
""".split())
BLOCK_TAGS = frozenset("""
address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot
th thead title tr ul
""".split())
# Parts of a page that are never its main text, and names that mark such parts in class, id and role.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
BOILERPLATE_NAMES = frozenset("""
ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment comments consent
contentinfo cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notification pager
pagination popup promo promotion related respond search share sharing sidebar social sponsor sponsored subscribe toolbar
widget
""".split())
# What a name may add without changing what it marks, as in ad-box or site-footer.  A has-sidebar is no sidebar.
NEUTRAL_NAMES = frozenset("area block box item items links list site".split())
CONTENT_TAGS = frozenset("article main".split())
NESTING_TAGS = BOILERPLATE_TAGS | CONTENT_TAGS | frozenset("blockquote div figure form header li ol section table td tr ul".split())

# In a tag, a quote opens a value only behind an equals sign; others are strays.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<title\b(?:(?!<(?:/head|body|title)\b).)*?</title\s*>"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)"
    r"|<[/a-z!?][^>]*(?:>|\Z)"
    r"|(?P<text><?[^<]*)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Part(Enum):
    """What the markup says about a part of the page; the last two depend on the rest of the page."""

    MAIN = auto()
    BOILERPLATE = auto()
    UNKNOWN = auto()
    FORM = auto()
    ENCLOSED_ARTICLE = auto()


@dataclass
class Block:
    """A piece of text with what the rules need: how much of it is linked, and what its part of the page says."""

    part: Part = Part.UNKNOWN
    in_form: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    main: bool | None = None
    text: str = ""


def page_blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page, in order, with white space reduced to single spaces."""
    blocks, block = [], Block()
    open_tags = [("", Part.UNKNOWN, False)]  # with what is known about each, and whether it is in a form
    opened = Counter()
    links = 0
    for token in _TOKEN.finditer(page):
        if text := token["text"]:
            block.parts.append(text)
            if links:
                block.linked += len(text)
            continue
        tag = (token["tag"] or "").lower()
        if tag == "a":
            links = 0 if token["close"] else 1
        if tag not in BLOCK_TAGS:
            continue
        if block.parts:
            blocks.append(block)
        if tag in NESTING_TAGS:
            if not token["close"]:
                _, outer, in_form = open_tags[-1]
                open_tags.append((tag, _part(tag, token["attributes"], outer), in_form or tag == "form"))
                opened[tag] += 1
            elif opened[tag]:
                name = None
                while name != tag:
                    name = open_tags.pop()[0]
                    opened[name] -= 1
        block = Block(*open_tags[-1][1:])
        if tag == "title" and not token["close"]:  # one that is never closed ends at the next block
            block.part = Part.BOILERPLATE
    if block.parts:
        blocks.append(block)
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    blocks = [block for block in blocks if block.text]
    _settle(blocks)
    return blocks


def _part(tag: str, attributes: str, outer: Part) -> Part:
    """What the markup says about an element, given what it says about the element around it."""
    if tag == "main":
        return Part.MAIN
    if tag == "article":
        return Part.ENCLOSED_ARTICLE if outer in (Part.BOILERPLATE, Part.ENCLOSED_ARTICLE) else Part.MAIN
    if outer is Part.BOILERPLATE or tag in BOILERPLATE_TAGS or tag == "header" and outer in (Part.UNKNOWN, Part.FORM):
        return Part.BOILERPLATE
    for name in " ".join("".join(match) for match in _NAMES.findall(attributes)).lower().split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if words & BOILERPLATE_NAMES and words <= BOILERPLATE_NAMES | NEUTRAL_NAMES:
            return Part.BOILERPLATE
    return Part.FORM if tag == "form" else outer


def _settle(blocks: list[Block]) -> None:
    """Set whether the markup takes each block for main text, as far as it tells.

    A form with more than half of the page's text is a wrapper around the
    page, so its text is judged like any other; a smaller one is boilerplate.
    An article inside boilerplate is a comment or a teaser if there is main
    text elsewhere, and otherwise the main text in a misleading wrapper.
    """
    form_around_page = 2 * sum(len(b.text) for b in blocks if b.in_form) > sum(len(b.text) for b in blocks)
    marked = any(block.part is Part.MAIN for block in blocks)
    meaning = {Part.MAIN: True, Part.BOILERPLATE: False, Part.UNKNOWN: None,
               Part.FORM: None if form_around_page else False, Part.ENCLOSED_ARTICLE: not marked}
    for block in blocks:
        block.main = meaning[block.part]


def looks_main(block: Block, least_common: float = 0.2, short: int = 70, most_linked: float = 0.3) -> bool | None:
    """Whether the text of a block reads like main text; None if it is too short to tell."""
    if block.linked > most_linked * len(block.text):
        return False
    return None if len(block.text) < short else common_share([block]) >= least_common


def common_share(blocks: list[Block]) -> float:
    """The share of very common words among all words of some blocks; 0 if there are none."""
    words = [word.strip(".,;:!?") for block in blocks for word in block.text.lower().split()]
    return sum(word in COMMON_WORDS for word in words) / max(len(words), 1)


def label_blocks(blocks: list[Block], least_known: float = 0.25) -> list[tuple[bool, str]]:
    """For each block, whether it is main text and what decided that: ``text``, ``markup`` or ``neighbour``.

    Common words decide only if they make up ``least_known`` of all running
    text outside marked boilerplate.  Otherwise the page is in another
    language, and its long blocks are main text without them.
    """
    running = [block for block in blocks if block.main is not False and looks_main(block, 0)]
    least_common = 0.2 if common_share(running) >= least_known else 0
    labels = [looks_main(block, least_common) for block in blocks]
    # A short line with a copyright sign behind all running text is an imprint.
    last = max((i for i, label in enumerate(labels) if label and blocks[i].main is not False), default=len(blocks))
    for i in range(last + 1, len(blocks)):
        if labels[i] is None and "\N{COPYRIGHT SIGN}" in blocks[i].text:
            labels[i] = False
    reasons = ["neighbour" if label is None else "text" for label in labels]
    for i, block in enumerate(blocks):
        if block.main is not None and labels[i] is not None and labels[i] != block.main or labels[i] is None and block.main is False:
            labels[i], reasons[i] = block.main, "markup"
        elif block.main:  # short lines of the marked main text belong to what surrounds them
            labels[i] = True

    # Where the markup names the main text, what lies next to named boilerplate is boilerplate too.
    marked = any(block.main for block in blocks)
    decided = [label is not None and (marked or block.main is None) for label, block in zip(labels, blocks, strict=True)]
    before, behind = _nearest(decided), [len(blocks) - 1 - i for i in reversed(_nearest(decided[::-1]))]
    any_main, found = any(labels), []
    for i, (label, block) in enumerate(zip(labels, blocks, strict=True)):
        if label is None and any_main:  # of two equally near blocks the later counts, as after a heading
            label = labels[behind[i] if behind[i] < len(blocks) and (before[i] < 0 or behind[i] - i <= i - before[i]) else before[i]]
        elif label is None:
            label = any(map(str.isalnum, block.text))
        found.append((label, reasons[i]))
    return found


def _nearest(decided: list[bool]) -> list[int]:
    """For each place, the last one up to it that is decided; -1 if there is none."""
    return list(accumulate((i if one else -1 for i, one in enumerate(decided)), max))


def main_text(page: str | None) -> str:
    """The main text of a page, blocks joined by single spaces; empty if there is none."""
    blocks = page_blocks(page or "")
    return " ".join(block.text for block, (main, _) in zip(blocks, label_blocks(blocks), strict=True) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``; a null page has an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string")


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_main_text(load(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
