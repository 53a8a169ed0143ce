"""Parse a web page into leaf text blocks, each with its tag path and position in the page.

Like a browser, the parser tolerates unclosed and unmatched tags, bare ``<`` characters, and markup inside scripts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML element categories: block-level, void (no content), raw text (content is not parsed as markup), and hidden
# (never rendered as text).
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
NUM_LAYOUT_FEATURES = 14

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes like "has-comments" or "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(
    r"""(?<![^\s"'])(?:has|with|no|tag|category|topic)[-_][^\s"']+"""
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader|user|all|one) )?"
    r"(?:comments?|responses|replies|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")
# Name tokens are truncated to this length so that "comment", "comments" and "commentlist" map to the same feature.
STEM_LENGTH = 6


@dataclass(slots=True, eq=False)
class Element:
    """An open or closed HTML element. ``path`` holds the tags and name stems of the element and all its ancestors."""

    tag: str
    path: frozenset[str]
    parent: Element | None
    block: Element | None = None
    depth: int = 0
    hidden: bool = False
    first_block: int = 0
    end_block: float = math.inf
    prose: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. ``shared_depth`` counts the ancestors shared with the previous block."""

    text: str
    path: frozenset[str]
    element: Element
    container: Element
    link_share: float
    shared_depth: int


def extract_name_features(names: str) -> set[str]:
    """Tokenize and stem class names, IDs or roles, prefixing each stem with a dot to distinguish it from a tag."""
    # Map the footer's ARIA role to "footer"; it would otherwise have the same stem as "content".
    tokens = _NAME_PART.findall(
        _MODIFIER_CLASS.sub("", names).replace("contentinfo", "footer")
    )
    return {"." + token.lower()[:STEM_LENGTH] for token in tokens if len(token) > 1}


class _BlockParser:
    def __init__(self) -> None:
        self.top = Element("", frozenset(), None)
        self.top.block = self.top
        self.blocks: list[Block] = []
        self._open = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._shared_depth = 0

    def text(self, text: str) -> None:
        if not self.top.hidden:
            self._pieces.append(
                (
                    (
                        unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
                        if "&" in text
                        else text
                    ),
                    self.top,
                )
            )

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        raw_text = "".join([fragment for fragment, _ in fragments])
        if text := " ".join(raw_text.split()):
            element = self.top.block
            container = element.parent.block if element.parent else element
            link_density = sum(
                [len(fragment) for fragment, parent in fragments if "a" in parent.path]
            ) / len(raw_text)
            container.prose += round(len(text) * (1 - link_density))
            path = max(fragments, key=lambda fragment: len(fragment[0].strip()))[1].path
            self.blocks.append(
                Block(text, path, element, container, link_density, self._shared_depth)
            )
            self._shared_depth = element.depth

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            if self.top.block.tag == "p" and self.top.block.hidden == self.top.hidden:
                self._close(self.top.block)
            if tag in IMPLIED_END_TAGS:
                self._close_nearest(*IMPLIED_END_TAGS[tag])
        elif attributes.endswith("/") and tag != "a":
            return
        parent = self.top
        features, hidden = _parse_attributes(attributes) if attributes else ((), False)
        path = (
            parent.path
            if tag in parent.path and not features
            else parent.path.union(features, (tag,))
        )
        hidden = hidden or parent.hidden or tag in HIDDEN_TAGS
        self.top = Element(
            tag,
            path,
            parent,
            parent.block,
            parent.depth + is_block,
            hidden,
            len(self.blocks),
        )
        if is_block:
            self.top.block = self.top
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.top.tag == tag:
            self._close(self.top)
        else:
            self._close_nearest(
                {tag}, () if tag in BLOCK_TAGS or tag in HIDDEN_TAGS else BLOCK_TAGS
            )

    def _close_nearest(
        self, tags: set[str], boundary_tags: frozenset[str] | set[str] | tuple
    ) -> None:
        if any(self._open[tag] for tag in tags):
            element = self.top
            while element.tag not in tags and element.tag not in boundary_tags:
                element = element.parent
            if element.tag in tags:
                self._close(element)

    def _close(self, element: Element) -> None:
        while self.top is not element.parent:
            self._open[self.top.tag] -= 1
            self.top.end_block = len(self.blocks)
            self.top = self.top.parent
        self._shared_depth = min(self._shared_depth, self.top.depth)


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the name features in a tag's attributes and whether the attributes hide the element."""
    features = set()
    hidden = False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            features |= extract_name_features(value)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            hidden = True
    return features, hidden


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing:
            parser.end(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks


def find_main_container(blocks: list[Block]) -> Element:
    """Return the element whose children contain the most non-link text."""
    return max(
        (block.container for block in blocks), key=lambda container: container.prose
    )


def compute_layout_features(blocks: list[Block]) -> list[tuple]:
    """Compute ``NUM_LAYOUT_FEATURES`` features per block, such as length, link density and relative position."""
    if not blocks:
        return []
    main_container = find_main_container(blocks)
    title = next(
        (
            block
            for block in reversed(blocks)
            if block.element.tag == "h1" and block.link_share < 0.5
        ),
        None,
    )
    comments_end, in_comments = 0, []
    for index, block in enumerate(blocks):
        if (
            block.element.tag not in ("td", "th", "li")
            and not block.link_share
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            is_heading = (
                block.element.tag.startswith("h")
                or index == block.container.first_block
            )
            comments_end = (
                max(comments_end, block.container.end_block)
                if is_heading
                else comments_end
            )
        in_comments.append(index < comments_end)
    next_shared_depths = [*(block.shared_depth for block in blocks[1:]), 0]
    prev_depths = [0, *(block.element.depth for block in blocks)]
    return [
        (
            min(math.log(len(block.text)) / 6, 1),
            block.link_share,
            block.text[-1] in ".!?",
            min(prev_depth - block.shared_depth, 4) / 2,
            min(block.element.depth - block.shared_depth, 4) / 2,
            min(block.element.depth - next_shared_depth, 4) / 2,
            max(min(block.container.depth - main_container.depth, 3), -3) / 2,
            block.container.prose / max(main_container.prose, 1),
            block.container is main_container,
            main_container.first_block <= index < main_container.end_block,
            index >= main_container.end_block,
            index > 0 and block.container is blocks[index - 1].container,
            title is not None
            and title.container.first_block <= index < title.container.end_block,
            # Rare but highly predictive, so scale it to match the summed tag path embeddings.
            4 * in_comments[index],
        )
        for index, (block, prev_depth, next_shared_depth) in enumerate(
            zip(blocks, prev_depths, next_shared_depths)
        )
    ]
