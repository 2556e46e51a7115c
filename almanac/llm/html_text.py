"""Main text of web pages by two passes of block rules.

A page is cut into blocks, the stretches of text between block-level tags.  The first pass decides what it
can by itself: markup that names its purpose (navigation, footers, forms, adverts, comments and the like)
and blocks that are mostly links are boilerplate; long blocks with the stop words of running text are
content.  Short blocks and long ones without stop words stay open.  The second pass lets an open block
inherit the label of its nearest decided neighbours.  Inside the markup of an article, where all that is
left belongs to the text, only markup that names its purpose can take a block out: titles may be links, and lists of
references are nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG = 70
STOP_DENSITY = 0.15
LINK_DENSITY = 0.5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have in is it not of on or that the this to was were with
au aux ce de des du elle en est et il la le les ne pas par pour que qui sur un une
als auch auf das dem den der des die ein eine er es für ist mit nicht sich sie und von zu
al como con del el esta lo los las más no o para por se su sus y
""".split())

# Elements that end a block of text.
BLOCK_TAGS = frozenset("""
address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary
table tbody td tfoot th thead title tr ul
""".split())
# Block elements that a paragraph can hold or that stand around one; all others end it.
_LEAVE_PARAGRAPHS = frozenset("body br caption head html legend option select tbody td tfoot th thead title tr".split())
# Elements whose text is never the article's.  The head isn't one: text straight in it is the start of a body
# whose tags, like the head's end tag, were left out.
SIDE_TAGS = frozenset("""
aside button dialog footer form header iframe menu nav noscript object option select svg template textarea title
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Classes, ids and roles that say the same of any element, alone or joined to one another ("cookie-notice").
SIDE_NAMES = frozenset("""
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie
cookies consent footer gdpr header masthead menu nav navbar navigation newsletter notice notices pagination popup promo
related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets
""".split())
# Of these, names of what others wrote: articles inside aren't the page's own if that one came before.
OTHERS_NAMES = frozenset(("comment", "comments", "related", "replies", "reply"))
ARTICLE_TAGS = frozenset(("article", "main"))
# Names on these describe the page as a whole.
WHOLE_TAGS = ARTICLE_TAGS | {"html", "head", "body"}
# End tags may be left out.  A start tag ends the open elements of the first set, but none around the second's.
_ENDS = {name: (frozenset(ended.split()), frozenset(around.split())) for names, ended, around in (
    ("body", "head", ""),
    ("li", "li", "ul ol menu"),
    ("dt dd", "dt dd", "dl"),
    ("td th", "td th caption", "table"),
    ("tr", "tr caption", "table"),
    ("tbody thead tfoot", "tbody thead tfoot tr caption", "table"),
    ("option", "option", "select"),
) for name in names.split()}
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# How far an element being boilerplate reaches: not at all, up to an article inside it, or over all it holds.
_NONE, _OUTSIDE_ARTICLES, _ALL = range(3)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*(?:[\"'][^>]*)?)(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HREF = re.compile(r"(?<![\w-])href\s*=", re.I)
# A side name may say where on the page it stands and what shape it has; any other word changes its meaning.
_SIDE_NAME = re.compile(
    r"(?:(?:bottom|global|main|site|top)-)?((?:{0})(?:-(?:{0}))*)"
    r"(?:-(?:area|articles|bar|block|body|box|buttons?|container|form|inner|items?|links?|list|posts|section|slot|wrap|wrapper))?"
    .format("|".join(sorted(SIDE_NAMES))))
_WORD = re.compile(r"[^\W\d_]+")


class Block(NamedTuple):
    text: str
    linked: int
    side: bool
    article: bool


def _named_side(tag: str, attributes: str, in_article: bool, after_article: bool) -> int:
    """How far the names of an element make what it holds boilerplate."""
    reach = _NONE
    for kind, *value in _NAMES.findall(attributes):
        # The id of a heading is made from its words.
        if kind.lower() == "id" and tag in HEADING_TAGS:
            continue
        for name in "".join(value).lower().replace("_", "-").split():
            found = _SIDE_NAME.fullmatch(name)
            # The header of an article has its title, and so has a heading.
            if found and not (found[1] == "header" and (in_article or tag in HEADING_TAGS)):
                others = after_article and not OTHERS_NAMES.isdisjoint(found[1].split("-"))
                reach = max(reach, _ALL if others else _OUTSIDE_ARTICLES)
    return reach


def _still_open(tag: str, open_tags: list[tuple[str, int, bool]]) -> int:
    """How many of the open elements, from the outermost, stay open when one called ``tag`` starts."""
    left = len(open_tags)
    if tag in _ENDS:
        ended, around = _ENDS[tag]
        for n in range(left - 1, -1, -1):
            if open_tags[n][0] in around:
                break
            if open_tags[n][0] in ended:
                left = n
    if tag in BLOCK_TAGS and tag not in _LEAVE_PARAGRAPHS:
        for n in range(left - 1, -1, -1):
            if open_tags[n][0] == "p":
                return n
            if open_tags[n][0] in BLOCK_TAGS or open_tags[n][0] in SIDE_TAGS:
                break
    return left


def page_blocks(html: str) -> Iterator[Block]:
    """The blocks of a page in order, white space made even, without empty ones."""
    open_tags: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    # ``link`` is the number of elements around an open link, which ends with the innermost of them at the latest.
    linked, at, link = 0, 0, None
    side, article, after_article = _NONE, False, False
    # The text before an advert or the like in the middle of a block, which goes on after it.
    before: tuple[int, list[str], int] | None = None

    def block() -> Iterator[Block]:
        runs = [(parts, linked, side > _NONE)]
        if before is not None:
            runs.insert(0, (before[1], before[2], False))
        for run, links, aside in runs:
            text = " ".join(unescape("".join(run)).split())
            if text:
                yield Block(text, links, aside, article)

    for tag in _MARKUP.finditer(html):
        text = html[at:tag.start()]
        parts.append(text)
        linked += len(text.strip()) if link is not None else 0
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in BLOCK_TAGS:
            yield from block()
            parts, linked, before = [], 0, None
        if not tag[2] and name in BLOCK_TAGS:
            del open_tags[_still_open(name, open_tags):]
            _, side, article = open_tags[-1] if open_tags else ("", _NONE, False)
        if name == "a":
            link = len(open_tags) if not tag[2] and _HREF.search(tag[4]) else None
        elif tag[2]:
            places = [n for n, (held, _, _) in enumerate(open_tags) if held == name]
            if places:
                del open_tags[places[-1]:]
                if before is not None and len(open_tags) <= before[0]:
                    _, parts, linked = before
                    before = None
        elif name not in VOID_TAGS and not tag[4].endswith("/"):
            # An element keeps what holds around it, but names around an article tell nothing of its text.
            if name in SIDE_TAGS and not (name == "header" and article):
                aside = _ALL
            elif name in ARTICLE_TAGS:
                aside = side if side == _ALL else _NONE
            else:
                aside = max(side, _NONE if name in WHOLE_TAGS else _named_side(name, tag[4], article, after_article))
            after_article = after_article or name == "article"
            if name not in BLOCK_TAGS and aside > side == _NONE:
                before, parts, linked = (len(open_tags), parts, linked), [], 0
            open_tags.append((name, aside, article or name in ARTICLE_TAGS))
        if link is not None and len(open_tags) < link:
            link = None
        _, side, article = open_tags[-1] if open_tags else ("", _NONE, False)
    parts.append(html[at:])
    yield from block()


def first_label(block: Block) -> bool | None:
    """True for content, False for boilerplate, None where the block alone can't tell."""
    if block.side:
        return False
    if block.article:
        return True
    if block.linked > LINK_DENSITY * len(block.text):
        return False
    if len(block.text) < LONG:
        return None
    words = _WORD.findall(block.text.lower())
    return True if sum(map(STOP_WORDS.__contains__, words)) >= STOP_DENSITY * len(words) > 0 else None


def main_text(html: str | None) -> str:
    """The content blocks of a page, one to a line; empty if there are none."""
    blocks = list(page_blocks(html or ""))
    labels = [first_label(block) for block in blocks]
    decided = [n for n, label in enumerate(labels) if label is not None]
    final, after = [], 0
    for n, label in enumerate(labels):
        while after < len(decided) and decided[after] < n:
            after += 1
        if label is None:
            near = decided[max(0, after - 1):after + 1] if after else decided[:1]
            closest = min((abs(m - n) for m in near), default=0)
            # Between content and boilerplate at the same distance the block is kept.
            label = any(labels[m] for m in near if abs(m - n) == closest) if near else True
        final.append(label)
    return "\n".join(block.text for block, label in zip(blocks, final) if label)


def extracted_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per row of ``pages``: page_id, url, text, n_chars.

    A page without main text, an empty one and null give an empty text.  Markup that is cut off or never
    closed is read as far as it goes.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [main_text(value.as_py()) for value in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).cast("string").alias("url"),
                         F.col(html).cast("string").alias("html"))
            .mapInArrow(batches, "page_id bigint, url string, text string, n_chars bigint"))
