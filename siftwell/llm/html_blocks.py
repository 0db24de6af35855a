"""Parse an HTML page into text blocks, each with its tag path."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple, Self

# HTML elements grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr th td".split()
)
_BLOCKS = TEXT_BLOCKS | set(
    "div section article main header footer nav aside menu form fieldset details summary dialog hgroup center".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "title script style noscript iframe textarea".split()
_IGNORED_TAGS = frozenset(
    "template svg canvas object video audio button select label".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Elements with optional end tags: start tag -> (open tags it implicitly closes, tags that bound the search scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, _BLOCKS),
}

# Matches a comment, raw text element, tag or declaration. Any of them may be truncated at the end of the input.
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
          | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
          | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric suffixes and auto-generated names carry no information about an element's role.
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+\b")
_GENERATED_NAME = re.compile(r"\b\w*?\d[A-Za-z]\w*")
# Neither do topic, state or layout modifiers, such as "tag-social" or "has-sidebar".
_MODIFIER_NAME = re.compile(
    r"(?<!\S)(?:(?:tag|category|has|with|without|no)-\S+|\S+-(?:open|closed)(?!\S))"
)
_INLINE_ADVERT = re.compile(r"(?<!\S)(?:ads?|advert|advertisement|adsbygoogle)(?!\S)")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, repr=False)
class TagPath:
    """A group of elements with the same block tag path. ``names`` holds tokens from attributes such as class and id."""

    parent: Self | None
    tag: str
    names: frozenset[str]
    n_elements: int = 0


class TextBlock(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


@dataclass(eq=False, repr=False, slots=True)
class _BlockElement:
    """A single block-level element."""

    parent: Self | None
    tag: str
    description: str
    holds_title: bool = False


class _Element(NamedTuple):
    tag: str
    box: _BlockElement
    hidden: bool
    linked: bool


def _extract_element_names(attributes: dict[str, str]) -> str:
    """Join an element's identifying attributes. Skip multi-word aria-labels, which describe content, not role."""
    label_words = attributes.get("aria-label", "").split()
    names = [
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    ]
    return " ".join(names + label_words if len(label_words) == 1 else names)


class _BlockParser:
    """Tracks the stack of open elements and recovers from missing end tags as a browser would."""

    def __init__(self) -> None:
        self.boxes = [_BlockElement(None, "body", "", holds_title=True)]
        self.blocks: list[tuple[_BlockElement, str, int]] = []
        self._stack = [_Element("body", self.boxes[0], hidden=False, linked=False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    (self._stack[-1].box, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is open."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and all of its open descendants."""
        while len(self._stack) > depth:
            tag, _, is_hidden, _ = self._stack[-1]
            if tag in _BLOCKS and not is_hidden:
                self.end_block()
            self._depths[tag].pop()
            self._stack.pop()

    def start(self, tag: str, attribute_text: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag not in _BLOCKS and tag != "a" and attribute_text.endswith("/"))
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self._close(depth)
        if tag in _BLOCKS and self._depths["p"] and not self._stack[-1].hidden:
            self._close(self._depths["p"][-1])

        (_, block_element, is_hidden, in_link), semantic_tag, description = (
            self._stack[-1],
            tag,
            "",
        )
        if attribute_text:
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attribute_text)
            }
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            )
            in_link = in_link or (tag == "a" and "href" in attributes)
            if tag in _BLOCKS:
                semantic_tag = (
                    attributes["role"]
                    if attributes.get("role") in ("main", "article")
                    else tag
                )
                description = _extract_element_names(attributes)
            elif "class" in attributes:
                is_hidden = is_hidden or bool(
                    _INLINE_ADVERT.search(attributes["class"])
                )
        if tag in _BLOCKS and not is_hidden:
            self.end_block()
            ancestor = block_element = _BlockElement(
                block_element, semantic_tag, description
            )
            self.boxes.append(block_element)
            while tag == "h1" and not ancestor.holds_title:
                ancestor.holds_title, ancestor = True, ancestor.parent
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _Element(tag, block_element, is_hidden or tag in _IGNORED_TAGS, in_link)
        )

    def end(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            self._close(depths[-1])
        elif tag in HEADINGS and (depth := self._innermost(HEADINGS)):
            self._close(depth)

    def text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if not element.hidden:
            self._pieces.append(text := unescape(raw_text))
            self._link_chars += len(text.strip()) if element.linked else 0
            self._after_break &= text.isspace()


def _build_tag_paths(elements: list[_BlockElement]) -> dict[_BlockElement, TagPath]:
    """Map elements to tag paths. Top-level sections and title ancestors get their own paths even when unnamed."""
    paths, paths_by_key = {}, {}
    sections = {
        el.parent
        for el in elements[1:]
        if el.parent.parent is elements[0] and el.parent.tag == "div"
    }
    for element in elements:
        parent = paths.get(element.parent)
        name = (
            _NUMERIC_SUFFIX.sub("", element.description)
            if element.description
            else element in sections and element
        )
        path_key = parent, element.tag, name, element.holds_title
        if path_key not in paths_by_key:
            names = _NAME_WORD.findall(
                _GENERATED_NAME.sub("", _MODIFIER_NAME.sub("", element.description))
            )
            paths_by_key[path_key] = TagPath(
                parent, element.tag, frozenset(map(str.lower, names))
            )
        paths[element] = paths_by_key[path_key]
        paths[element].n_elements += 1
    return paths


def parse_blocks(html: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's tag paths (parents before children) and its visible text blocks in document order.

    Character references are decoded and whitespace is collapsed. One ``br`` becomes a space; two in a row end a block.
    """
    parser = _BlockParser()
    position = int(html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, is_end, tag, attribute_text = match.groups()
        if is_end:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attribute_text)
    parser.text(html[position:])
    parser.end_block()
    paths = _build_tag_paths(parser.boxes)
    return list(dict.fromkeys(paths.values())), [
        TextBlock(paths[element], *rest) for element, *rest in parser.blocks
    ]
