"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with a weight
that decays per level. A container's score is penalized by its link density. The top-scoring container
is selected, along with any siblings that score well or look like prose.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.llm.frames import Columns, add_computed_columns, sanitize_text
from headrace.operators.evaluation import repartition_if_small

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
GROUPING_TAGS = frozenset(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
ARTICLE_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | GROUPING_TAGS
    | ARTICLE_TAGS
    | BOILERPLATE_TAGS
    | frozenset("center div fieldset hr section td th".split())
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that mark an element as boilerplate or as main content.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies share sharing sidebar social sponsor
    sponsored subscribe""".split()
)
CONTENT_KEYWORDS = frozenset("article body content entry main post story".split())
# A class with one of these prefixes describes a state or topic, not the element's purpose.
QUALIFIERS = frozenset("category has is no tag with without".split())

TAG_PATTERN = (
    r"""(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)>?"""
)
COMMENT = r"!--(?:-?>|.*?(?:-->|\Z))"
DECLARATION = r"[!?/][^>]*+>?"
MARKUP_PATTERN = re.compile(f"<(?:{TAG_PATTERN}|{COMMENT}|{DECLARATION})", re.DOTALL)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_POINTS = 25
SIBLING_SHARE = 0.2
SIBLING_POINTS = 10
PROSE_CHARS = 80


def extract_main_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Add each page's main content as a ``blocks`` array and as ``text``, the blocks joined by single spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements and
    reader comments are removed. Character references are decoded and whitespace is collapsed.
    Malformed markup is parsed on a best-effort basis, with no limit on page length or nesting depth.

    A null page, or one without main content, yields no blocks and empty text. Ties between containers go
    to the first. Rows are processed independently, including duplicates. The output columns overwrite
    existing columns of the same name; other columns pass through. Empty input returns an empty DataFrame.
    """
    extracted = add_computed_columns(
        repartition_if_small(pages),
        [sanitize_text(html_col)],
        _extract_blocks,
        "blocks array<string>",
    )
    return extracted.withColumn("text", F.array_join("blocks", " "))


class _Element:
    """An HTML element.

    ``block`` is the element itself or its nearest block-level ancestor. ``dropped_as`` is the tag of the
    boilerplate element that excludes it, or an empty string if it is not excluded.
    """

    chars = link_chars = points = 0

    def __init__(self, tag: str, parent: _Element | None, attributes: str = "") -> None:
        self.tag = tag
        self.parent = parent and parent.block
        self.block = self if tag in BLOCK_TAGS or not parent else parent.block
        attribute_score = _score_attributes(attributes) if attributes else 0
        self.is_article = attribute_score > 0 or tag in ARTICLE_TAGS
        # Some sites wrap the whole page in a form, or in a layout container named after its sidebar.
        self.dropped_as = "" if not parent or tag == "main" else parent.dropped_as
        if self.dropped_as == "form" and tag == "article":
            self.dropped_as = ""
        if self.dropped_as in ("", "form") and (
            attribute_score < 0 or tag in BOILERPLATE_TAGS or tag in WIDGET_TAGS
        ):
            self.dropped_as = tag
        self.in_link = (
            tag == "a"
            and "href" in attributes.lower()
            or bool(parent and parent.in_link)
        )

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return (self.points + ARTICLE_POINTS * self.is_article) * (
            1 - self.link_density
        )


class _Paragraph(NamedTuple):
    block: _Element
    text: str
    link_chars: int


def _extract_blocks(pages: pa.Array) -> Columns:
    return {
        "blocks": [_select_article_blocks(*_parse(page)) for page in pages.to_pylist()]
    }


def _score_attributes(attributes: str) -> int:
    """Return -1 if the attributes mark an element as hidden or boilerplate, 1 if as main content, otherwise 0."""
    score = 0
    for name, *values in ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if (
            name == "hidden"
            or (name, value) == ("aria-hidden", "true")
            or name == "style"
            and HIDDEN_STYLE_PATTERN.search(value)
        ):
            return -1
        for token in value.split() if name in ("class", "id", "role") else ():
            words = [word.lower() for word in NAME_WORD_PATTERN.findall(token)]
            if QUALIFIERS.isdisjoint(words[:1]):
                if not BOILERPLATE_KEYWORDS.isdisjoint(words):
                    return -1
                score |= not CONTENT_KEYWORDS.isdisjoint(words)
    return score


def _parse(page: str) -> tuple[list[_Element], list[_Paragraph]]:
    """Parse a page into its block elements and non-boilerplate paragraphs, both in document order."""
    stack = [_Element("body", None)]
    open_tags = Counter()
    blocks, paragraphs, text_buffer = stack[:], [], []

    def flush_paragraph() -> None:
        if text := " ".join("".join(part for part, _ in text_buffer).split()):
            link_chars = sum(
                len(part.strip()) for part, in_link in text_buffer if in_link
            )
            paragraphs.append(
                _Paragraph(stack[-1].block, text, min(link_chars, len(text)))
            )
        text_buffer.clear()

    def close_tag(tag: str) -> None:
        while True:
            if text_buffer and stack[-1].tag in BLOCK_TAGS:
                flush_paragraph()
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    pos = 0
    while pos < len(page):
        match = MARKUP_PATTERN.search(page, pos)
        text_end, next_pos = match.span() if match else (len(page), len(page))
        if pos < text_end and not stack[-1].dropped_as:
            text_buffer.append((html.unescape(page[pos:text_end]), stack[-1].in_link))
        pos = next_pos
        if (
            not match
            or not match[2]
            or (tag := match[2].lower()) in ("html", "head", "body")
        ):
            continue
        if tag == "br":
            text_buffer.append((" ", False))
        elif text_buffer and tag in BLOCK_TAGS:
            flush_paragraph()
        if match[1]:
            if open_tags[tag]:
                close_tag(tag)
        elif tag in RAW_TEXT_TAGS:
            pos = RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
        else:
            while tag in BLOCK_TAGS and (
                (enclosing_tag := stack[-1].block.tag) == "p"
                or enclosing_tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                close_tag(enclosing_tag)
            if tag not in VOID_TAGS and not (
                tag in WIDGET_TAGS and match[3].endswith("/")
            ):
                stack.append(_Element(tag, stack[-1], match[3]))
                open_tags[tag] += 1
                if tag in BLOCK_TAGS:
                    blocks.append(stack[-1])
    flush_paragraph()
    return blocks, paragraphs


def _select_article_blocks(
    blocks: list[_Element], paragraphs: list[_Paragraph]
) -> list[str]:
    containers = {None: None}
    for block in blocks:
        containers[block] = (
            containers[block.parent]
            if block.tag in PARAGRAPH_TAGS or block.tag in GROUPING_TAGS
            else block
        )
    for block, text, link_chars in paragraphs:
        block.chars += len(text)
        block.link_chars += link_chars
        points = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, ",，、،"))
        )
        for weight in ANCESTOR_WEIGHTS:
            if block := containers[block]:
                block.points += weight * points
                block = block.parent
    for block in reversed(blocks[1:]):
        block.parent.chars += block.chars
        block.parent.link_chars += block.link_chars

    best = ancestor = max(blocks, key=lambda block: block.score if block.chars else 0)
    if best.score == 0:
        return []
    # Expand the selection to the enclosing article, or to a wrapper that contains no other text.
    while ancestor.tag != "article" and ancestor.parent:
        ancestor = ancestor.parent
        if ancestor.tag == "article" or ancestor.chars == best.chars:
            best = ancestor
    selected = {best}
    for block in blocks:
        if (
            block.parent in selected
            or block.parent is best.parent
            and _should_include_sibling(block, best)
        ):
            selected.add(block)
    return [text for block, text, _ in paragraphs if block in selected]


def _should_include_sibling(sibling: _Element, best: _Element) -> bool:
    if (
        sibling.link_density >= 0.25
        or best.tag in ARTICLE_TAGS
        and sibling.tag not in (best.tag, "h1")
    ):
        return False
    if sibling.tag in PARAGRAPH_TAGS or sibling.tag in GROUPING_TAGS:
        return sibling.tag in HEADING_TAGS or sibling.chars >= PROSE_CHARS
    return sibling.score >= max(SIBLING_POINTS, SIBLING_SHARE * best.score)
