"""The main text of web pages, found by the text that each tag path carries.

A page falls into blocks of text, each with the path of tags from the root to it. Blocks
of an article share few paths and hold long, punctuated text; menus and notices have many
short blocks. For every path the text length and punctuation per block are aggregated,
smoothed over neighbouring blocks, fused with those of other paths in the same element, and
paths above a threshold are content, with all else in the elements that hold them. Elements
whose tag, class, id or role says that they are not part of an article are left out first.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.words import in_parts

# Every alternative stops at the next tag or the end, so that broken markup is read once.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*+(?:>|$)|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*+(?:>|$).*?(?:</(?P=raw)\s*>|$)"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^'"<>])*+)(?:>|$)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_INLINE = {*"a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()}
_EMPTY = {*"area base br col embed hr img input link meta param source track".split()}
_NOT_CONTENT = {*"head nav footer aside form button menu dialog".split()}
_NOT_CONTENT_NAMES = {
    *"ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline consent cookie cookies footer gdpr".split(),
    *"header masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo recommended related replies search share sharing".split(),
    *"sidebar social sponsor sponsored subscribe subscription toolbar widget".split(),
}
_COMMENTS = {*"comment comments disqus".split()}
_CLOSED_BY_BLOCKS = {"p"}
_CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th", "option", "p"}
_PUNCTUATION = re.compile(r"""[.,;:!?…。、，！？；：]""")
_LEAST = 0.3  # of the strongest path


# Words around the one that says what an element is: "comment-list", "with-sidebar".
_GENERIC = {*"area bar block box btn button buttons container content form group icons inner item items label link links list outer panel posts section signup slot text unit wrap wrapper".split()}
_ABOUT_OTHERS = {*"has hide is no show with without".split()}


class _Element:
    """An element of a page. What holds for all inside it is found through its parent."""

    __slots__ = ("tag", "parent", "path", "article", "left_out", "named", "size", "holds_article", "kept_whole")

    def __init__(self, tag: str, parent: _Element | None, path: int, names: list[list[str]]):
        self.tag = tag
        self.parent = parent
        self.path = path  # a number for the tags from the root to here
        self.article = (parent.article if parent else None) or (self if tag in ("article", "main") else None)  # the outermost
        self.left_out = (parent is not None and parent.left_out) or _is_boilerplate(tag, self.article) or (bool(names) and _is_comments(tag, names))
        self.named = bool(names) and _is_named_boilerplate(tag, names)
        self.size = 0  # characters in paragraphs
        self.holds_article = tag in ("article", "main", "h1")
        self.kept_whole = False


def _names(rest: str) -> list[list[str]]:
    """The words of each class, id and role, without generic ones at the end."""
    names = []
    for name in " ".join("".join(x) for x in _NAMED.findall(rest)).lower().split():
        words = re.findall(r"[a-z]+", name)
        while len(words) > 1 and words[-1] in _GENERIC:
            words.pop()
        if words and _ABOUT_OTHERS.isdisjoint(words):
            names.append(words)
    return names


def _is_boilerplate(tag: str, article: _Element | None) -> bool:
    return tag in _NOT_CONTENT or (tag == "header" and article is None)


def _is_comments(tag: str, names: list[list[str]]) -> bool:
    """Whether an element holds reader comments; a single comment may be an article element."""
    if tag in ("html", "body", "main"):
        return False
    return any(words[-1] in _COMMENTS and (tag != "article" or len(words) == 1) for words in names)


def _is_named_boilerplate(tag: str, names: list[list[str]]) -> bool:
    return tag not in ("html", "body", "main", "article") and any(words[-1] in _NOT_CONTENT_NAMES for words in names)


def _blocks(html: str) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """The page's elements, parents first, and its blocks of text in order; boilerplate left out."""
    here = _Element("", None, 0, [])
    elements = [here]
    paths: dict[tuple[int, str], int] = {}
    open_tags: Counter[str] = Counter()
    blocks: list[tuple[_Element, str]] = []
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append((here, text))
        parts.clear()

    at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at and not here.left_out:
            parts.append(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag in _EMPTY:
            parts.append(" ")
            continue
        end_block()
        if found["close"]:
            closed = not open_tags[tag]  # a stray end tag closes nothing
            while not closed:
                closed = here.tag == tag
                open_tags[here.tag] -= 1
                here = here.parent
            continue
        if here.tag in _CLOSED_BY_BLOCKS or (here.tag == tag and tag in _CLOSED_BY_SAME):
            open_tags[here.tag] -= 1
            here = here.parent
        path = paths.setdefault((here.path, tag), len(paths) + 1)
        here = _Element(tag, here, path, _names(found["rest"]) if "=" in found["rest"] else [])
        elements.append(here)
        open_tags[tag] += 1
    if not here.left_out:
        parts.append(html[at:])
    end_block()
    return elements, _without_named(elements, blocks)


def _without_named(elements: list[_Element], blocks: list[tuple[_Element, str]]) -> list[tuple[_Element, str]]:
    """Leave out elements named like boilerplate, but none that is wrapped around the article."""
    for element, text in blocks:
        if element.tag == "p":
            element.size += len(text)
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.holds_article |= element.holds_article
    for element in elements[1:]:
        size, total = element.size, elements[0].size
        wrapper = 2 * size > total and (element.holds_article or size == total)
        element.left_out = element.parent.left_out or element.left_out or (element.named and not wrapper)
    return [(element, text) for element, text in blocks if not element.left_out]


def _smoothed(blocks: list[tuple[_Element, str]]) -> list[float]:
    """Length and punctuation of every block, averaged with its neighbours in the same parent."""
    strength = [len(text) * (1 + len(_PUNCTUATION.findall(text))) for _, text in blocks]
    smooth = []
    for i, (element, _) in enumerate(blocks):
        near = [strength[j] for j in range(max(0, i - 1), min(len(blocks), i + 2)) if blocks[j][0].parent is element.parent]
        smooth.append(sum(near) / len(near))
    return smooth


def main_text(html: str | None) -> str:
    """The article of a page as plain text, blocks joined by single spaces."""
    elements, blocks = _blocks(html or "")
    if not blocks:
        return ""
    by_path: dict[int, list[float]] = defaultdict(list)
    for (element, _), value in zip(blocks, _smoothed(blocks)):
        by_path[element.path].append(value)
    ratio = {path: sum(values) / len(values) for path, values in by_path.items()}
    # Headings, lists and paragraphs of one element belong together, unless it is the page.
    on_page = ("", "html", "body")
    together: dict[int, float] = defaultdict(float)
    for element, _ in blocks:
        if element.parent:
            together[element.parent.path] = max(together[element.parent.path], ratio[element.path])
    fused = [ratio[x.path] if x.parent is None or x.parent.tag in on_page else together[x.parent.path] for x, _ in blocks]
    least = _LEAST * max(fused)
    chosen = [value >= least for value in fused]
    # All inside an article stays: an article element, or one with much text in paragraphs of its own.
    own: dict[_Element, int] = defaultdict(int)
    for (element, text), is_chosen in zip(blocks, chosen):
        if is_chosen and element.article:
            element.article.kept_whole = element.article.tag == "article"
        if is_chosen and element.tag == "p" and element.parent.tag not in on_page:
            own[element.parent] += len(text)
    most = max(own.values(), default=0)
    for element, size in own.items():
        element.kept_whole |= size >= _LEAST * most
    for element in elements[1:]:
        element.kept_whole |= element.parent.kept_whole
    return " ".join(text for (element, text), is_chosen in zip(blocks, chosen) if is_chosen or element.kept_whole)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, 2):
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"]
        )


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Extract the article text of every page.

    Returns page_id, url, text and n_chars. Character references are decoded, and white
    space within a block becomes one space. A page without an article, or with null or
    empty html, has an empty text. Unclosed and stray tags are tolerated. Every input row
    gives one row; other columns are ignored, and an empty table gives an empty result.
    Elements named like reader comments are left out whatever their length. Time grows in
    proportion to the page, however broken its markup.
    """
    source = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"))
    schema = T.StructType([*source.schema.fields[:2], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return source.mapInArrow(_extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
