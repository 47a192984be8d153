"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Each node is assigned a density (characters per tag, discounted by its share of link text) and the sum of its children's
densities. The subtree with the highest sum is the core of the content. The minimum density on the path from the body to
that subtree is the threshold that other parts of the page must reach. Density cannot distinguish an article from a long
comment or notice, so known boilerplate is removed first. Pages are processed independently, without a shuffle.
"""

import math
from collections import defaultdict
from itertools import chain, takewhile

import pyarrow as pa
from pyspark.sql import Column

from wickline.llm.frames import map_text_slices
from wickline.llm.html_furniture import remove_boilerplate
from wickline.llm.html_tree import (
    HEADING_TAGS,
    Node,
    iter_self_and_ancestors,
    parse_blocks,
    collect_subtrees,
)
from wickline.llm.words import to_strings

# Multiplier for density sums inside an <article> element that contains a headline.
_ARTICLE_WEIGHT = 4


def extract_main_text(html: Column | str) -> Column:
    """Extract the main content of a full HTML page as text, one block per line in document order.

    Character references are decoded, whitespace within a block is collapsed, and a line break ends a block. Null input
    and pages without content return an empty string. Malformed markup is parsed on a best-effort basis at any nesting
    depth, and plain text is treated as one block. Ties between equally dense subtrees go to the first.
    """
    return map_text_slices(
        lambda pages: pa.array(map(extract, to_strings(pages)), pa.string()),
        "string",
        html,
    )


def extract(html: str) -> str:
    nodes = parse_blocks(html.removeprefix("\ufeff"))
    page_link_ratio = sum(node.link_chars for node in nodes) / max(
        sum(node.chars for node in nodes), 1
    )
    nodes = remove_boilerplate(nodes)
    density, density_sum = _compute_densities(nodes, page_link_ratio)

    headlines = {
        node for node in nodes if node.tag == "h1" and node.chars > node.link_chars
    }
    headline_ancestors: set[Node] = set()
    for headline in headlines:
        headline_ancestors.update(
            takewhile(
                lambda node: node not in headline_ancestors,
                iter_self_and_ancestors(headline.parent),
            )
        )
    article_nodes = collect_subtrees(
        {node for node in headline_ancestors if node.tag == "article"}, nodes
    )
    densest_node = max(
        nodes,
        key=lambda node: density_sum[node]
        * (_ARTICLE_WEIGHT if node in article_nodes else 1),
    )
    threshold = min(density[node] for node in iter_self_and_ancestors(densest_node))

    article = _find_enclosing_article(densest_node, headline_ancestors)
    content_nodes = (
        {article}
        if article
        else _find_dense_subtrees(nodes, density, density_sum, threshold) | headlines
    )
    for node in nodes:
        is_link_list = node.links > 1 and node.link_chars > 0.7 * node.chars
        is_top_level_container = (
            not article and node.parent is nodes[0] and node.tag in ("div", "section")
        )
        if node.parent in content_nodes and (
            density[node] >= threshold or not (is_link_list or is_top_level_container)
        ):
            content_nodes.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content_nodes)


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, weighted up by text and tags per link and down by the page's ratio of link text."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_noise = (
        node.chars / max(node.chars - node.link_chars, 1) * link_chars
        + page_link_ratio * node.chars
    )
    content_to_link_ratio = node.chars / link_chars * tags / max(node.links, 1)
    return (
        node.chars
        / tags
        * math.log(content_to_link_ratio, math.log(link_noise + math.e))
    )


def _compute_densities(
    nodes: list[Node], page_link_ratio: float
) -> tuple[dict[Node, float], dict[Node, float]]:
    """Accumulate counts up the tree in place, and return each node's density and the sum of its children's."""
    density, density_sum = {}, defaultdict(float)
    for node in reversed(nodes):
        density[node] = composite_density(node, page_link_ratio)
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.links += node.links
            parent.tags += node.tags + bool(node.tag)
            # Text nodes in a paragraph or heading are that element's own text, so they don't count as children.
            if parent.tag != "p" and parent.tag not in HEADING_TAGS:
                density_sum[parent] += density[node]
    return density, density_sum


def _find_enclosing_article(
    densest_node: Node, headline_ancestors: set[Node]
) -> Node | None:
    """Return the <article> element enclosing ``densest_node``.

    Falls back to the innermost enclosing element that contains the headline and most of its parent's text. The element
    is selected as a whole, because titles, short paragraphs and lists are too sparse to reach the threshold alone.
    """

    def is_article_container(node: Node) -> bool:
        if not node.parent:
            return node is densest_node
        return (
            not node.parent.parent
            or 2 * (node.chars - node.link_chars)
            > node.parent.chars - node.parent.link_chars
        )

    articles = (
        node for node in iter_self_and_ancestors(densest_node) if node.tag == "article"
    )
    return next(
        chain(
            articles,
            (
                node
                for node in iter_self_and_ancestors(densest_node)
                if node in headline_ancestors and is_article_container(node)
            ),
        ),
        None,
    )


def _find_dense_subtrees(
    nodes: list[Node], density: dict, density_sum: dict, threshold: float
) -> set[Node]:
    """Return the node with the highest density sum in the subtree of each reachable element.

    An element is reachable if no density on the path from the body to it falls below ``threshold``.
    """
    densest_in_subtree = {node: node for node in nodes}
    for node in reversed(nodes[1:]):
        if (
            density_sum[densest_in_subtree[node]]
            > density_sum[densest_in_subtree[node.parent]]
        ):
            densest_in_subtree[node.parent] = densest_in_subtree[node]
    reachable = {None}
    for node in nodes:
        if node.parent in reachable and density[node] >= threshold:
            reachable.add(node)
    return {densest_in_subtree[node] for node in reachable if node}
