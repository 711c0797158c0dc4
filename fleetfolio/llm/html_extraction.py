"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Main content typically consists of several sibling blocks with many characters per tag and few links. Each node gets
a link-adjusted density and the sum of its children's densities. The highest density sum identifies the content.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetfolio.llm.corpus import make_text_udf, sanitise_text, with_fields
from fleetfolio.llm.html_tree import HEADING_TAGS, Node, parse_blocks

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies copyright "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes, which describe an element's state or topic rather than its purpose.
_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:tag|category)-\S*|(?<![a-z])(?:has|with|no|without)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Prose elements. If one of these has the highest density sum, its enclosing container is the main content.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre table tbody thead tr ul".split()
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main `text` of each page's `html`, without menus, notices, adverts, forms, comments and markup.

    Character references are decoded. ASCII whitespace within a block is collapsed to one space, and the trimmed
    blocks are joined with newlines in document order; `<br>` also ends a block.

    Null or empty HTML, or a page without content, yields an empty string. There is no limit on page length or nesting
    depth, and unclosed tags are closed as in a browser. Ties in density sum go to the first subtree. Each row is
    processed independently, regardless of its other columns, and an empty input returns an empty DataFrame.
    """
    return with_fields(
        pages, make_text_udf(_extract_batch, "text STRING")(sanitise_text("html"))
    )


def _extract_batch(pages: pa.Array) -> dict:
    return {"text": [html_to_main_text(html) for html in pages.to_pylist()]}


@dataclass
class Density:
    """Subtree statistics, including its composite text `density` and the sum of its children's densities (`total`)."""

    chars: int
    link_chars: int
    tags: int
    links: int
    has_headline: bool
    has_article: bool
    density: float = 0.0
    total: float = 0.0

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars

    def composite(self, body_stats: "Density") -> float:
        """Return characters per tag, scaled by a log factor that penalises link characters and link tags."""
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        links = max(self.links, 1)
        link_chars = max(self.link_chars, 1)
        expected_link_chars = body_stats.link_chars / body_stats.chars * self.chars
        base = log(
            self.chars / max(self.plain_chars, 1) * link_chars + expected_link_chars + e
        )
        return self.chars / tags * log(self.chars / link_chars * tags / links, base)


def html_to_main_text(html: str) -> str:
    nodes = parse_blocks(html, _has_boilerplate_markup)
    unfiltered_stats = compute_densities(nodes)
    body = nodes[0]
    nodes = _exclude_nodes(
        nodes,
        lambda node: _is_boilerplate(
            node, unfiltered_stats[node], unfiltered_stats[body]
        ),
    )
    stats = compute_densities(nodes)
    roots, threshold = _select_content(nodes, stats)

    content_nodes = set(roots)
    for node in nodes:
        if node.parent in content_nodes and not _is_link_list(
            node, stats[node], threshold
        ):
            content_nodes.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content_nodes)


def compute_densities(nodes: list[Node]) -> dict[Node, Density]:
    stats = {
        node: Density(
            len(node.text),
            node.link_chars,
            node.tags,
            node.links,
            node.tag == "h1",
            _is_article(node),
        )
        for node in nodes
    }
    for node in reversed(nodes[1:]):
        node_stats = stats[node]
        parent_stats = stats[node.parent]
        parent_stats.chars += node_stats.chars
        parent_stats.link_chars += node_stats.link_chars
        parent_stats.tags += node_stats.tags
        parent_stats.links += node_stats.links
        parent_stats.has_headline |= node_stats.has_headline
        parent_stats.has_article |= node_stats.has_article
    for node, node_stats in stats.items():
        node_stats.density = node_stats.composite(stats[nodes[0]])
        if node.parent:
            stats[node.parent].total += node_stats.density
    return stats


def _select_content(
    nodes: list[Node], stats: dict[Node, Density]
) -> tuple[list[Node], float]:
    """Return the roots of the content subtrees and the density threshold.

    The threshold is the minimum density on the path from the body to the node with the highest density sum. Content
    may continue in siblings along that path, for example after an advert, so siblings that meet the threshold and
    resemble the content are included, as is the preceding headline. `<article>` is a hint that can only add text:
    the rest of the article enclosing the best node, and sibling articles that are dense enough or similar to it.
    """
    best = max(nodes, key=lambda node: stats[node].total)
    path = list(_iter_self_and_ancestors(best))
    threshold = min(stats[node].density for node in path)
    main = next(node for node in path if _is_container(node, stats))
    main = next((node for node in path if node.tag == "article"), main)

    roots = [main]
    needs_headline = not stats[main].has_headline
    for path_node in path[path.index(main) : -1]:
        siblings = [node for node in path_node.parent.children if node in stats]
        roots += [
            node
            for node in siblings
            if node is not path_node
            and _is_content_continuation(node, path_node, main, stats, threshold)
        ]
        headline_candidates = [
            node
            for node in siblings[: siblings.index(path_node)]
            if stats[node].has_headline
        ]
        if needs_headline and headline_candidates:
            needs_headline = False
            if stats[
                headline := _find_headline(headline_candidates[-1], stats)
            ].plain_chars:
                roots.append(headline)
    return roots, threshold


def _is_article(node: Node) -> bool:
    return node.tag in ("article", "main") or node.attributes.get("role") in (
        "article",
        "main",
    )


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _is_container(node: Node, stats: dict[Node, Density]) -> bool:
    """Return whether `node` is a container of paragraphs rather than a paragraph itself."""
    if node.tag is None or node.tag in _TEXT_TAGS:
        return False
    is_single_line = [child.tag for child in node.children if child in stats] == [None]
    return (
        not is_single_line
        or node.tag in ("body", "main", "td")
        or node.parent.tag == "body"
    )


def _is_content_continuation(
    node: Node,
    path_node: Node,
    main: Node,
    stats: dict[Node, Density],
    threshold: float,
) -> bool:
    """Return whether `node`, a sibling of `path_node`, continues the main content as prose or a similar container."""
    node_stats, main_stats = stats[node], stats[main]
    is_similar = (
        4 * node_stats.plain_chars >= main_stats.plain_chars
        and 2 * node_stats.density >= main_stats.density
    )
    if node.tag == path_node.tag == "article":
        return node_stats.density >= threshold or is_similar
    if node_stats.density < threshold:
        return False
    if node.tag is None or node.tag in _TEXT_TAGS:
        return path_node is main and node.parent.tag != "body"
    css_class = node.attributes.get("class")
    if (node.tag, css_class) != (
        path_node.tag,
        path_node.attributes.get("class"),
    ) or node.tag == "td":
        return False
    if node.tag == "section" or css_class and path_node is main:
        return True
    return is_similar and len(node.children) > 1 and "id" not in node.attributes


def _find_headline(node: Node, stats: dict[Node, Density]) -> Node:
    while node.tag != "h1":
        node = next(
            child
            for child in reversed(node.children)
            if child in stats and stats[child].has_headline
        )
    return node


def _is_link_list(node: Node, node_stats: Density, threshold: float) -> bool:
    is_link_container = (
        node.tag in ("div", "ul", "ol", "section", "table", "td")
        and node_stats.links > 1
    )
    return (
        is_link_container
        and node_stats.link_chars > node_stats.plain_chars
        and node_stats.density < threshold
    )


def _exclude_nodes(
    nodes: list[Node], should_exclude: Callable[[Node], bool]
) -> list[Node]:
    excluded = set()
    for node in nodes[1:]:
        if node.parent in excluded or node.tag and should_exclude(node):
            excluded.add(node)
    return [node for node in nodes if node not in excluded]


def _name_words(attributes: dict[str, str]) -> set[str]:
    class_and_id = _MODIFIER_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return set(re.findall("[a-z]+", class_and_id))


def _has_boilerplate_markup(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS or not attributes:
        return tag in _BOILERPLATE_TAGS
    if tag in HEADING_TAGS:
        # Ignore heading ids, which are usually slugs of the heading text.
        attributes = {**attributes, "id": ""}
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        or not _BOILERPLATE_WORDS.isdisjoint(_name_words(attributes))
    )


def _is_boilerplate(node: Node, node_stats: Density, body_stats: Density) -> bool:
    """Return whether `node` has boilerplate markup, exempting article headers and wrappers around most of the page."""
    if not _has_boilerplate_markup(node.tag, node.attributes):
        return False
    words = _name_words(node.attributes)
    if words & _COMMENT_WORDS and not node_stats.has_headline:
        return True
    if node.tag == "header" or "header" in words:
        nearest_ancestors = (node.parent, node.parent.parent or node.parent)
        if any(map(_is_article, nearest_ancestors)) or words & {
            "article",
            "entry",
            "post",
            "story",
        }:
            return not (
                node_stats.has_headline
                or any(child.tag in HEADING_TAGS for child in node.children)
            )
    return not (
        (node_stats.has_headline or node_stats.has_article)
        and 2 * node_stats.plain_chars > body_stats.plain_chars
    )
