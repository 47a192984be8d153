"""Removal of boilerplate that can be as text-dense as the main content: notices, ads, sidebars and user comments."""

import re
from collections import defaultdict
from itertools import chain, takewhile

from wickline.llm.html_tree import (
    HEADING_TAGS,
    Node,
    is_invisible,
    iter_self_and_ancestors,
    collect_subtrees,
)

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus foot footer gdpr menu modal nav navbar navigation newsletter notice overlay pager pagination "
    "popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Header keywords. These only apply outside articles, since an article's own header contains its headline.
_HEADER_WORDS = frozenset("header masthead topbar".split())
# Modifier classes such as "has-sidebar" describe an element's features or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A line shorter than this many characters may be a comment's byline (author and date).
_SIGNATURE_CHARS = 40


def remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Remove subtrees that the markup identifies as boilerplate, as well as user comment threads."""
    return _remove_comment_threads(_remove_declared_boilerplate(nodes))


def _remove_declared_boilerplate(nodes: list[Node]) -> list[Node]:
    """Remove subtrees that the markup identifies as boilerplate.

    A wrapper or form is kept if it contains the headline or main element and most of the page's text.
    """
    subtree_chars = defaultdict(int)
    content_containers = set()
    for node in reversed(nodes):
        subtree_chars[node] += node.chars
        subtree_chars[node.parent] += subtree_chars[node]
        if node.tag in ("main", "h1") or node in content_containers:
            content_containers |= {node, node.parent}
    retained_nodes = {nodes[0]: None}
    article_nodes = set()
    for node in nodes[1:]:
        if node.parent not in retained_nodes:
            continue
        if node.tag in ("article", "main") or node.parent in article_nodes:
            article_nodes.add(node)
        is_wrapper = (
            node in content_containers
            and 2 * subtree_chars[node] > subtree_chars[nodes[0]]
        )
        if not node.tag or not _is_boilerplate(node, node in article_nodes, is_wrapper):
            retained_nodes[node] = None
    return list(retained_nodes)


def _is_boilerplate(node: Node, in_article: bool, is_wrapper: bool) -> bool:
    if (
        node.tag in _BOILERPLATE_TAGS
        or node.tag == "header"
        and not in_article
        or node.tag == "form"
        and not is_wrapper
    ):
        return True
    if not node.attributes:
        return False
    if node.attributes.get("role") in _BOILERPLATE_ROLES or is_invisible(
        node.attributes
    ):
        return True
    # Ignore heading ids, which are usually generated from the heading text and say nothing about its role.
    names = [
        node.attributes.get("class"),
        None if node.tag in HEADING_TAGS else node.attributes.get("id"),
    ]
    words = {
        word.lower()
        for name in names
        for word in _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", name or "")
        )
    }
    return not is_wrapper and bool(
        words & _BOILERPLATE_WORDS or not in_article and words & _HEADER_WORDS
    )


def _remove_comment_threads(nodes: list[Node]) -> list[Node]:
    """Remove user comments that the markup does not label as such.

    A thread is a group of siblings after the article with the same tag and class, each starting with a short line that
    is not a title. The article is the headline's parent, provided it contains text besides the headline.
    """
    headline = next((node for node in nodes if node.tag == "h1"), None)
    article_nodes = collect_subtrees({headline.parent}, nodes) if headline else set()
    if not any(node.text and node.parent is not headline for node in article_nodes):
        return nodes
    first_text_nodes = {}
    text_node_counts = defaultdict(int)
    sibling_groups = defaultdict(list)
    for node in takewhile(lambda node: node not in article_nodes, reversed(nodes)):
        text_node_counts[node.parent] += text_node_counts[node] + bool(node.text)
        if first_text := node if node.text else first_text_nodes.get(node):
            first_text_nodes[node.parent] = first_text
        if node.tag in ("article", "div", "li") and text_node_counts[node] > 1:
            has_byline = (
                first_text.chars < _SIGNATURE_CHARS
                and first_text.parent.tag not in ("h2", "h3")
            )
            sibling_groups[node.parent, node.tag, node.attributes.get("class")].append(
                node if has_byline else None
            )
    threads = [
        posts for posts in sibling_groups.values() if len(posts) > 1 and all(posts)
    ]
    headline_ancestors = set(iter_self_and_ancestors(headline))
    comment_nodes = collect_subtrees(
        {
            post if post.parent in headline_ancestors else post.parent
            for post in chain(*threads)
        },
        nodes,
    )
    return [node for node in nodes if node not in comment_nodes]
