"""Parse HTML into a tree of block elements and text runs, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is not readable text.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Void elements and the document wrappers (html, head, body).
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_LEAF_TAGS = HEADING_TAGS | {"p"}

# Tag names and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer form gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block element, or a text run if the tag is empty. Counts include all descendants."""

    tag: str
    parent: "Node | None"
    labels: frozenset[str] = frozenset()
    style_class: str | None = None
    parts: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    posted_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def path(self) -> list["Node"]:
        """Return this node and its ancestors, up to the body."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    is_link: bool
    is_silent: bool


class _TreeBuilder(HTMLParser):
    """Build the block tree. Inline elements add no nodes; they only flag text as link or hidden."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        self._open = [_OpenElement("body", self.nodes[0], False, False)]
        self._n_open = Counter()
        self._run, self._after_break = None, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _NON_NESTING_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self._run = None
            elif tag == "br":
                self.handle_data(" ")
                self._after_break = True
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (
                open_tag := self._open[-1].block.tag
            ) in _LEAF_TAGS or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == "a":
            self.handle_endtag(tag)

        _, block, is_link, is_ignored = self._open[-1]
        labels, is_hidden = _read_attributes(tag, attrs)
        # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
        is_inline_boilerplate = (
            bool(labels) and not is_block and not self._n_open["pre"]
        )
        is_ignored = (
            is_ignored or is_hidden or tag in _NON_TEXT_TAGS or is_inline_boilerplate
        )
        if is_block:
            block, self._run = Node(tag, block, labels, dict(attrs).get("class")), None
            self.nodes.append(block)
        elif tag == "a" and not is_ignored and any(name == "href" for name, _ in attrs):
            run, is_link = self._current_run(), True
            run.tags = run.link_tags = run.link_tags + 1
        self._open.append(_OpenElement(tag, block, is_link, is_ignored))
        self._n_open[tag, block] += 1
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._run = None
        # A formatting tag opened outside the current block must not close that block.
        can_cross_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a"
        if self._n_open[tag if can_cross_blocks else (tag, self._open[-1].block)]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        _, _, is_link, is_ignored = self._open[-1]
        n_chars = 0 if is_ignored else len(data.strip())
        if n_chars or (self._run and not is_ignored):
            run = self._current_run()
            run.parts.append(data)
            run.chars += n_chars
            run.link_chars += n_chars * is_link
            self._after_break = self._after_break and not n_chars

    def _current_run(self) -> Node:
        if not self._run:
            self._run = Node("", self._open[-1].block)
            self.nodes.append(self._run)
        return self._run

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, _, _ = self._open.pop()
            self._n_open[closed_tag, block] -= 1
            self._n_open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._run = None


def _read_attributes(
    tag: str, attrs: list[tuple[str, str | None]]
) -> tuple[frozenset[str], bool]:
    """Return the boilerplate keywords an element matches, and whether it is hidden."""
    words, is_hidden = [tag], False
    for name, value in attrs:
        # Skip heading and anchor ids, which are usually slugs of the element's own text.
        if name in ("class", "role") or (
            name == "id" and tag not in HEADING_TAGS and tag != "a"
        ):
            words += map(str.lower, _NAME_WORD_PATTERN.findall(value or ""))
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    return _BOILERPLATE_KEYWORDS.intersection(words), is_hidden


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, body first. Counts do not yet include descendants."""
    builder = _TreeBuilder()
    # Browsers treat "<![" as the start of a comment, but HTMLParser may raise an error on it.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    return builder.nodes
