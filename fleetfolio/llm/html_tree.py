"""Parse HTML, including malformed markup, into a tree of blocks in linear time and memory, without recursion."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements start a new line of text. All other elements are treated as inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements have no end tag. The content of raw text elements is neither markup nor readable page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in "script style title textarea iframe noscript noembed noframes".split()
}
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("td", "th")),
    **{heading: (HEADING_TAGS, ("div",)) for heading in HEADING_TAGS},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?"""
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")

ElementPredicate = Callable[[str, dict[str, str]], bool]


@dataclass(eq=False)
class Node:
    """A block element or a line of `text` within one. `tags` and `links` count start tags directly inside the node."""

    tag: str | None
    parent: "Node | None"
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    children: list["Node"] = field(default_factory=list)


def parse_blocks(html: str, should_isolate: ElementPredicate) -> list[Node]:
    """Parse `html` into nodes in document order, starting with the body. Parents precede their children.

    An inline element also gets its own node if `should_isolate(tag, attributes)` is true. The surrounding line of
    text continues after it.
    """
    builder, pos = _TreeBuilder(should_isolate), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing_slash:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            pos = end_match.end() if end_match else len(html)
    builder.add_text(html[pos:])
    builder.close_from(0)
    return builder.nodes


class _TreeBuilder:
    def __init__(self, should_isolate: ElementPredicate):
        self.nodes = [Node("body", None)]
        self._set_aside = should_isolate
        # Stack of open elements as (tag, nearest node, line buffer), and an index of their stack depths by tag.
        self._open = [("body", self.nodes[0], [])]
        self._depths = defaultdict(list, body=[0])

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            text = (
                unescape(
                    _OVERSIZED_CHARREF_PATTERN.sub(
                        "\N{REPLACEMENT CHARACTER}", raw_text
                    )
                )
                if "&" in raw_text
                else raw_text
            )
            self._open[-1][2].append((text, bool(self._depths["a"])))

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value).lower()
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag in _BLOCK_TAGS:
            self._end_any(("p",), ("td", "th", "button"))
        if tag in _IMPLIED_END_TAGS:
            self._end_any(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
        _, node, line = self._open[-1]
        node.tags += 1
        is_self_closing = (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and raw_attributes.endswith("/")
        )
        if is_self_closing or tag == "a" and "href" not in attributes:
            return
        node.links += tag == "a"
        if tag in _BLOCK_TAGS or self._set_aside(tag, attributes):
            node = self._add(Node(tag, node, attributes))
            line = []
        self._depths[tag].append(len(self._open))
        self._open.append((tag, node, line))

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            self._end_any(HEADING_TAGS, ())
        elif not self._depths[tag]:
            if tag in ("p", "br"):
                self._end_line()
        elif (
            tag in _BLOCK_TAGS
            or tag == "a"
            or not self._is_overlapped(self._depths[tag][-1])
        ):
            self.close_from(self._depths[tag][-1])

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if len(self._open) == 1 or self._open[-1][1] is not self._open[-2][1]:
                self._end_line()
            self._depths[self._open.pop()[0]].pop()

    def _is_overlapped(self, depth: int) -> bool:
        """Return whether the inline element at `depth` is misnested, meaning a block opened inside it is still open."""
        return self._open[depth - 1][1] is self._open[depth][1] is not self._open[-1][1]

    def _end_any(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        def get_innermost_depth(tag_names: Iterable[str]) -> int:
            return max(
                (self._depths[name][-1] for name in tag_names if self._depths[name]),
                default=0,
            )

        if (depth := get_innermost_depth(tags)) and depth > get_innermost_depth(
            boundary_tags
        ):
            self.close_from(depth)

    def _end_line(self) -> None:
        _, node, line = self._open[-1]
        if line:
            text = _WHITESPACE_PATTERN.sub(
                " ", "".join(part for part, _ in line)
            ).strip(" ")
            if text.strip():
                link_chars = sum(
                    len(" ".join(part.split())) for part, in_link in line if in_link
                )
                self._add(Node(None, node, text=text, link_chars=link_chars))
            line.clear()

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        node.parent.children.append(node)
        return node
