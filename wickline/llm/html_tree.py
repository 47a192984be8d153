"""A lenient HTML parser that builds a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that only style or annotate text within a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
# Elements without content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as prose.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Document-level tags, which are ignored because the root node represents them.
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements it implicitly closes (their end tags are optional). Any block closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# A numeric character reference far outside the Unicode range, which Python may refuse to convert to an int.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text node if ``tag`` is empty. Counts exclude descendants until they are accumulated."""

    tag: str
    parent: "Node | None"
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


def parse_blocks(html: str) -> list[Node]:
    """Parse any string into nodes in document order, starting with the root. Parents precede their children."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, whereas the standard library parser may reject it.
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html).replace("<![", "<!-["))
    # Any unparsed input is either text that could still become a character reference, or an unterminated tag.
    if not re.match(r"<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_run()
    return parser.nodes


def iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    """Yield the node, then its ancestors up to the root."""
    while node:
        yield node
        node = node.parent


def collect_subtrees(roots: set[Node], nodes: list[Node]) -> set[Node]:
    """Return ``roots`` and all their descendants."""
    subtree_nodes = set(roots)
    for node in nodes:
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.block = Node("body", None)
        self.nodes = [self.block]
        self.open_blocks: Counter[str] = Counter()
        self.run: list[str] = []
        self.run_links = self.run_link_chars = 0
        self.link_block: Node | None = None
        self.unseen: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.append(tag)
        elif tag in ("br", "hr"):
            self.end_run()
        elif (
            tag in _NON_CONTENT_TAGS or tag in _INLINE_TAGS and is_invisible(attributes)
        ):
            self.unseen.append(tag)
        elif tag == "a" and "href" in attributes:
            self.link_block = self.block
            self.run_links += 1
        elif (
            tag not in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
        ):
            self.end_run()
            while self.block.tag == "p" or self.block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_block()
            self.block = Node(tag, self.block, attributes)
            self.nodes.append(self.block)
            self.open_blocks[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.unseen and tag == self.unseen[-1]:
            self.unseen.pop()
        elif self.unseen and self.unseen[-1] in _NON_CONTENT_TAGS:
            return
        elif tag == "a":
            self.link_block = None
        elif (
            self.open_blocks[tag]
            or tag in HEADING_TAGS
            and self.block.tag in HEADING_TAGS
        ):
            self.unseen.clear()
            self.end_run()
            while self._close_block() != tag and self.open_blocks[tag]:
                pass
        elif tag == "p":
            self.end_run()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.run.append(data)
            if self.link_block:
                self.run_link_chars += len(" ".join(data.split()))

    def end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            n_links = max(self.run_links, self.run_link_chars > 0)
            self.nodes.append(
                Node(
                    "",
                    self.block,
                    {},
                    text,
                    len(text),
                    self.run_link_chars,
                    n_links,
                    n_links,
                )
            )
        self.run, self.run_links, self.run_link_chars = [], 0, 0

    def _close_block(self) -> str:
        closed_block, self.block = self.block, self.block.parent
        self.open_blocks[closed_block.tag] -= 1
        if closed_block is self.link_block:
            self.link_block = None
        return closed_block.tag


def is_invisible(attributes: dict[str, str | None]) -> bool:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return is_hidden or bool(_INVISIBLE_STYLE.search(attributes.get("style") or ""))
