"""Convert an HTML page to one line per text block, and measure each line for main content extraction."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

# HTML element names and ARIA roles, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside dialog div footer form header main menu nav td".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_OTHER_BLOCK_TAGS = "address blockquote br caption center details dl figcaption figure hr ol p pre section summary table ul"
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | _SIBLING_CLOSED_TAGS
    | frozenset(_OTHER_BLOCK_TAGS.split())
)
_EMBEDDED_TAGS = "audio canvas iframe object svg video"
_BOILERPLATE_TAGS = frozenset(
    f"aside button dialog footer menu nav select template {_EMBEDDED_TAGS}".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog navigation search".split()
)

# A class or id marks boilerplate if it contains a boilerplate word and otherwise only boilerplate or layout words.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies
    footer masthead menu nav navbar navigation newsletter pagination popup promo related replies share sidebar signup
    social sponsored subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box buttons container entry inline left links list main page post posts
    reader right section site slot top unit user widget wrap wrapper""".split()
)
# These mark boilerplate only at the top level of a page, since an article can have its own header and notices.
_TOP_LEVEL_WORDS = frozenset("alert banner header notice".split())
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
# Comment thread headings. The `bare` group applies only at the top level, since an article may have such a section.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+|readers?'?|user) (comments?|reply|replies)|(comments|replies) \(\d+\)|leave a (comment|reply)"
    r"|(?P<bare>comments|replies)",
    re.IGNORECASE,
)

# Unclosed markup extends to the end of the page, as in a browser, which also keeps the scan linear.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>noscript|script|style|textarea|title)(?=[\s/>])(?![^<>]*/>).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD_PATTERN = re.compile(r"\w")
_LONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)\d{9,}")
# Weight multiplier, applied once each for text inside a `main` element, an `article` and a story.
_DECLARED_WEIGHT = 5
# Minimum lengths for a line to count as prose, and for a part containing the page's headline to count as a story.
_PROSE_CHARS, _STORY_CHARS = 80, 300


class Line(NamedTuple):
    """A block's text, its effective `length`, its `weight`, and whether it starts a new part of the page."""

    text: str
    length: int
    weight: int
    is_headline: bool
    opens_part: bool


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    part: _Element | None = None
    classes: str = ""
    is_stripped: bool = False
    is_side: bool = False
    is_side_at_top: bool = False
    is_link: bool = False
    is_main: bool = False
    opens_parent: bool = False
    is_whole_page: bool = True
    has_headline: bool = False
    has_content: bool = False
    chars: int = 0
    # Character count excluding headings and nested articles.
    body_chars: int = 0
    weight: int = 1


type _Block = list[tuple[str, _Element]]


class _VisibleBlock(NamedTuple):
    """A block's text, its length excluding links, its enclosing element, and the part of the page it belongs to."""

    text: str
    length: int
    holder: _Element
    part: _Element


def extract_page_lines(page: str) -> list[Line]:
    """Return the page's text blocks in order, excluding scripts, styles and elements that never contain article text.

    Link text, menu separators and boilerplate containers such as ads or sidebars count as zero length. A boilerplate
    container is dropped only where it interrupts a single part of the page. Otherwise, markup is used only to weight
    lines and to split the page into parts.
    """
    elements, blocks = _parse_page(page)
    _mark_comment_threads(blocks)
    _annotate_elements(elements)
    visible_blocks = []
    for block in blocks:
        fragments = [
            (text, element) for text, element in block if not element.is_stripped
        ]
        if text := _to_plain_text("".join(text for text, _ in fragments)):
            container = fragments[0][1].block
            link_text = _to_plain_text(
                "".join(text for text, element in fragments if element.is_link)
            )
            # Treat a container with only inline text as a paragraph of the enclosing part.
            is_paragraph = container.tag in ("div", "td") and container.chars <= sum(
                len(text) for text, _ in block
            )
            part = (
                container.parent.part
                if is_paragraph and not (container.is_side or container.is_main)
                else container.part
            )
            is_menu = bool(link_text) and not _WORD_PATTERN.search(
                _to_plain_text(
                    "".join(text for text, element in fragments if not element.is_link)
                )
            )
            visible_blocks.append(
                _VisibleBlock(
                    text,
                    0 if container.is_side or is_menu else len(text) - len(link_text),
                    container,
                    part,
                )
            )
    return [
        line
        for part in _parts(_drop_inline_boilerplate(visible_blocks))
        for line in _measure_lines(part)
    ]


def _to_plain_text(source: str) -> str:
    # Truncate numeric character references: eight digits already exceed Unicode, and Python rejects several thousand.
    sanitized = (
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: match[0].lstrip("0")[:8] or "0", source
        )
        if "&#" in source
        else source
    )
    return " ".join(html.unescape(sanitized).split())


def _parse_page(page: str) -> tuple[list[_Element], list[_Block]]:
    """Return all elements, parents first, and each block's text fragments paired with their enclosing elements."""
    root = _Element("")
    root.block = root.part = current = root
    elements = [root]
    blocks = [[]]
    open_counts = Counter()
    position = 0

    def close_tag(tag: str, element: _Element) -> _Element:
        while element.tag != tag:
            open_counts[element.tag] -= 1
            element = element.parent
        open_counts[tag] -= 1
        return element.parent

    for match in _MARKUP_PATTERN.finditer(page):
        if text := page[position : match.start()]:
            blocks[-1].append((text, current))
            current.chars += len(text.strip())
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in _BLOCK_TAGS and blocks[-1]:
            blocks.append([])
        if match["end"]:
            current = close_tag(tag, current) if open_counts[tag] else current
        elif (
            tag
            and tag not in _VOID_TAGS
            and not match[0].endswith((f"{tag}/>", " />", '"/>'))
        ):
            enclosing_tag = current.block.tag
            if (enclosing_tag == "p" and tag in _BLOCK_TAGS) or (
                enclosing_tag == tag and tag in _SIBLING_CLOSED_TAGS
            ):
                current = close_tag(enclosing_tag, current)
            current = _create_element(tag, match["attributes"], current)
            current.opens_parent = (
                elements[-1] is current.parent and not current.parent.chars
            )
            elements.append(current)
            open_counts[tag] += 1
    blocks[-1].append((page[position:], current))
    current.chars += len(page[position:].strip())
    return elements, blocks


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(
        tag,
        parent,
        is_stripped=tag in _BOILERPLATE_TAGS,
        is_link=parent.is_link,
        is_main=tag == "main",
    )
    element.block = element if tag in _BLOCK_TAGS else parent.block
    # Keep the footer of a blockquote or figure, since it contains the attribution.
    element.is_stripped &= not (
        tag == "footer" and parent.tag in ("blockquote", "figure")
    )
    if attributes and tag not in ("html", "body"):
        normalized = (
            attributes
            if attributes.islower()
            else _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
        )
        values = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(normalized)
        }
        is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        element.classes = values.get("class", "")
        element.is_stripped |= is_hidden or values.get("role") in _BOILERPLATE_ROLES
        if tag in _BLOCK_TAGS and tag not in _HEADING_TAGS:
            # A section's id is usually generated from its heading, so it is not a reliable boilerplate signal.
            element_id = (
                values.get("id", "")
                if tag != "section" or "comments" in values.get("id", "")
                else ""
            )
            for name in f"{element.classes} {element_id}".split():
                if (
                    keywords := set(re.findall("[a-z]+", name)) - _LAYOUT_WORDS
                ) <= _BOILERPLATE_WORDS | _TOP_LEVEL_WORDS:
                    element.is_side |= not keywords.isdisjoint(_BOILERPLATE_WORDS)
                    element.is_side_at_top |= bool(keywords)
        element.is_link |= tag == "a" and "href" in values
        element.is_main |= values.get("role") == "main"
    return element


def _mark_comment_threads(blocks: list[_Block]) -> None:
    """Mark containers that start with a comment thread heading as boilerplate, regardless of their class or id."""
    for block in filter(None, blocks):
        heading = block[0][1].block
        if (
            heading.tag in _HEADING_TAGS
            and heading.opens_parent
            and heading.parent.tag in ("div", "section")
        ):
            if heading.tag != "h1" and (
                match := _COMMENT_HEADING_PATTERN.fullmatch(
                    _to_plain_text("".join(text for text, _ in block))
                )
            ):
                heading.parent.is_side |= not match["bare"]
                heading.parent.is_side_at_top = True


def _annotate_elements(elements: list[_Element]) -> None:
    """Aggregate content statistics up the tree, then propagate weights, parts and boilerplate flags down it."""
    root = elements[0]
    for element in elements:
        element.body_chars = element.chars
    for element in reversed(elements[1:]):
        element.has_headline |= element.tag == "h1"
        element.has_content |= element.is_main or (
            element.tag == "article" and element.has_headline
        )
        element.parent.has_headline |= element.has_headline
        element.parent.has_content |= element.has_content
        element.parent.chars += element.chars
        element.parent.body_chars += (
            0
            if element.tag in _HEADING_TAGS or element.tag == "article"
            else element.body_chars
        )
    for element in elements[1:]:
        parent = element.parent
        has_most_text = 2 * element.chars > root.chars
        element.is_whole_page = element.chars == root.chars
        is_top_level = parent.weight == 1 and parent.part.is_whole_page
        is_under_title = (
            parent.weight > 1 and parent.part.has_headline and not element.has_headline
        )
        # A nested article is a comment, unless the outer article consists only of such entries, as in a live blog.
        is_nested_article = element.tag == parent.part.tag == "article"
        is_entry = is_nested_article and parent.part.body_chars < _PROSE_CHARS
        element.is_side |= (is_nested_article and not is_entry) or (
            element.is_side_at_top and is_top_level
        )
        element.is_stripped |= element.tag == "form" and (
            is_under_title or not has_most_text
        )
        element.is_stripped |= element.tag == "header" and is_top_level
        if element.has_content:
            element.is_stripped = False
        if element.has_content or (
            element.has_headline and (has_most_text or parent.weight > 1)
        ):
            element.is_side = False
        element.is_stripped |= parent.is_stripped
        element.is_side |= parent.is_side
        is_semantic_content = element.is_main or (
            element.tag == "article" and not is_entry
        )
        element.weight = (
            min(parent.weight * _DECLARED_WEIGHT, _DECLARED_WEIGHT**2)
            if is_semantic_content
            else parent.weight
        )
        is_part = (
            is_semantic_content
            or element.is_side
            or (element.tag in _CONTAINER_TAGS and parent.weight == 1)
        )
        element.part = element if is_part else parent.part


def _drop_inline_boilerplate(
    visible_blocks: list[_VisibleBlock],
) -> list[_VisibleBlock]:
    """Drop runs of boilerplate lines that interrupt a single part of the page."""
    runs = [
        list(run)
        for _, run in groupby(visible_blocks, lambda line: line.holder.is_side)
    ]
    for prev_run, run, next_run in zip(runs, runs[1:], runs[2:]):
        if run[0].holder.is_side and (
            prev_run[-1].part is next_run[0].part
            or _is_continuation(prev_run[-1:], next_run[:1])
        ):
            run.clear()
    return [line for run in runs for line in run]


def _parts(visible_blocks: list[_VisibleBlock]) -> list[list[_VisibleBlock]]:
    """Split lines into parts by container. Lines enclosed by a container's own, longer text are merged into its part."""
    runs = [list(run) for _, run in groupby(visible_blocks, lambda line: line.part)]
    cum_lengths = [
        0,
        *accumulate(
            sum(line.length * line.holder.weight for line in run) for run in runs
        ),
    ]
    part_lengths = Counter()
    cum_headlines = [
        0,
        *accumulate(any(line.holder.tag == "h1" for line in run) for run in runs),
    ]
    for line in visible_blocks:
        if line.holder.part is line.part or not line.part.is_whole_page:
            part_lengths[line.part] += line.length * line.holder.weight
    last_seen, span_ends = {}, list(range(len(runs)))
    for i, run in enumerate(runs):
        start, last_seen[run[0].part] = last_seen.get(run[0].part, i), i
        if (
            cum_lengths[i] - cum_lengths[start + 1] < part_lengths[run[0].part]
            and cum_headlines[i] == cum_headlines[start + 1]
        ):
            span_ends[start] = i
    if runs:
        body_idx = max(
            range(len(runs)), key=lambda i: cum_lengths[i + 1] - cum_lengths[i]
        )
        title_idx = cum_headlines.index(cum_headlines[body_idx + 1]) - 1
        if 0 <= title_idx < body_idx and _is_lead_in(
            runs[title_idx:body_idx], runs[body_idx][0]
        ):
            span_ends[title_idx] = max(span_ends[title_idx], body_idx)
    parts = [list(run) for run in runs[:1]]
    for i, (span_end, (prev_run, run)) in enumerate(
        zip(accumulate(span_ends, max), pairwise(runs)), 1
    ):
        if i <= span_end or _is_continuation(prev_run, run):
            parts[-1] += run
        else:
            parts.append(list(run))
    return parts


def _is_lead_in(runs: list[list[_VisibleBlock]], body: _VisibleBlock) -> bool:
    """Return whether a headline leads into `body` with no menu between them, within a container smaller than the page."""
    ancestors, ancestor = set(), runs[0][0].part
    while not ancestor.is_whole_page:
        ancestors.add(ancestor)
        ancestor = ancestor.parent.part
    ancestor = body.part
    while ancestor not in ancestors and not ancestor.is_whole_page:
        ancestor = ancestor.parent.part
    is_plain_text = all(
        line.length and line.holder.weight == body.holder.weight
        for run in runs
        for line in run
    )
    return (
        ancestor in ancestors and is_plain_text and body.holder.tag not in _HEADING_TAGS
    )


def _is_continuation(prev_run: list[_VisibleBlock], run: list[_VisibleBlock]) -> bool:
    """Return whether `run` continues `prev_run` from another container, as text under a title or a similar sibling."""
    prev_part, part = prev_run[0].part, run[0].part
    if prev_part.is_side or part.is_side or prev_part.weight != part.weight:
        return False
    is_nested = (
        prev_part.parent is not None
        and part.parent is not None
        and part.parent.part is prev_part
    )
    if prev_run[0].holder.tag in _HEADING_TAGS and prev_run[0].length:
        is_title = all(
            line.holder.tag in _HEADING_TAGS or (is_nested and line.holder.tag == "p")
            for line in prev_run
        )
        if is_title and (is_nested or run[0].holder.tag == "p"):
            return True
    if (
        prev_part.parent is not part.parent
        or not prev_part.tag == part.tag == "div"
        or prev_part.classes != part.classes
    ):
        return False
    share_headline = prev_part.parent.has_headline and not (
        prev_part.has_headline or prev_part.parent.part.is_whole_page
    )
    if share_headline and prev_run[0].holder.tag == run[0].holder.tag in _HEADING_TAGS:
        return True
    are_prose = all(
        max(line.length for line in lines) >= _PROSE_CHARS for lines in (prev_run, run)
    )
    return (are_prose or not prev_part.parent.part.is_whole_page) and (
        bool(prev_part.classes) or len(prev_run) == len(run) == 1
    )


def _measure_lines(part: list[_VisibleBlock]) -> list[Line]:
    """Compute line lengths and weights. Link-only lines within content get length 1 so that they do not split it."""
    prose_indices = [
        i
        for i, line in enumerate(part)
        if line.length >= _PROSE_CHARS or line.holder.tag in _HEADING_TAGS
    ]
    headline_idx = next(
        (i for i, line in enumerate(part) if line.holder.tag == "h1"), None
    )
    is_story = (
        headline_idx is not None and sum(line.length for line in part) >= _STORY_CHARS
    )
    lines = []
    boost = _DECLARED_WEIGHT if is_story else 1
    for i, (line, next_line) in enumerate(pairwise([*part, part[-1]])):
        has_container = line.part.parent is not None or line.holder.tag == "p"
        is_semantic_content = line.holder.weight > 1 and i >= (headline_idx or 0)
        is_content = is_semantic_content or (
            bool(prose_indices)
            and prose_indices[0] <= i
            and (has_container or i < prose_indices[-1])
        )
        length = max(line.length, int(is_content and not line.holder.is_side))
        is_headline = (
            line.holder.tag in ("h1", "h2")
            and next_line.holder.tag == "p"
            and length > 0
        )
        lines.append(
            Line(line.text, length, line.holder.weight * boost, is_headline, i == 0)
        )
    return lines
