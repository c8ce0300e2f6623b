"""Extract the main text of web pages by composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and few links. Each node gets a link-adjusted text
density and a density sum over its children. The subtree with the highest sum is the main content,
and the minimum density on the path from the body to it is the threshold for additional content.

Markup hints adjust the densities. Text marked as boilerplate (menus, adverts, comments) counts as
link text, threads of user posts are down-weighted, and sums near the headline are boosted.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.llm.arrays import chunks
from ratewood.llm.documents import (
    get_column_ddl,
    repartition_if_few_row_groups,
    text_or_empty,
)
from ratewood.llm.page_tree import HEADING_TAGS, Node, parse_page

_LANDMARK_TAGS = ("article", "main")
_HEADLINE_WEIGHT = 4.0
_POST_WEIGHT = 0.1

# Maximum length of the byline (such as author and date) that starts a user post.
_SIGNATURE_CHARS = 40

# Minimum fraction of the page's non-link text that the subtree around the headline must contain.
_STORY_SHARE = 0.25

# An additional subtree is content only if its density sum reaches this fraction of the maximum.
_SECOND_SUBTREE_SHARE = 0.5

# Without this floor, the density logarithm would have base 1 on a page with no links.
_MIN_LINK_SHARE = 0.05

_CHUNK_BYTES = 4 << 20


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the `main_text` of ``html`` and its ``n_chars`` for each row.

    Null HTML and boilerplate-only pages produce empty text. Pages are processed independently, so
    extraction needs no shuffle, duplicate rows get the same result, and null ids and URLs pass
    through. Other columns are ignored. Time and memory scale with page length, regardless of
    nesting depth.
    """
    html_df = repartition_if_few_row_groups(
        pages.select("page_id", "url", text_or_empty("html").alias("html"))
    )
    text_df = html_df.mapInArrow(
        _extract_batches, f"{get_column_ddl(html_df, 'page_id', 'url')}, text string"
    )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed.

    If subtrees tie on density sum, the first is used.
    """
    nodes = parse_page(html)
    boilerplate = _find_boilerplate_nodes(nodes)
    _compute_densities(nodes, boilerplate, _find_post_nodes(nodes))
    roots, threshold = _find_content_roots(nodes)
    link_lists = {
        node for node in nodes if node.density < threshold and _is_link_list(node)
    }
    content = (
        _collect_subtrees(nodes, roots)
        - _collect_subtrees(nodes, link_lists)
        - boilerplate
    )
    lines = (" ".join("".join(node.parts).split()) for node in nodes if node in content)
    return "\n".join(filter(None, lines))


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by the log of the subtree's inverse link ratio."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.link_tags, 1)
    )
    link_penalty = (
        node.chars / non_link_chars * node.link_chars + page_link_ratio * node.chars
    )
    return (
        node.chars
        / n_tags
        * math.log(inverse_link_ratio, math.log(link_penalty + math.e))
    )


def _collect_subtrees(nodes: list[Node], roots: set[Node]) -> set[Node]:
    """Return the given roots and all their descendants."""
    subtree_nodes = set(roots)
    for node in nodes if roots else ():
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def _find_boilerplate_nodes(nodes: list[Node]) -> set[Node]:
    """Return the nodes in subtrees marked as boilerplate, except article wrappers and headers."""
    sizes, h1_containers, wrappers = dict.fromkeys(nodes, 0), set(), set()
    for node in reversed(nodes[1:]):
        sizes[node.parent] += sizes[node] + node.chars - node.link_chars
        if node.tag == "h1" or node in h1_containers:
            h1_containers |= {node, node.parent}
        if (
            node.tag == "main"
            or (node.tag == "article" and node in h1_containers)
            or node in wrappers
        ):
            wrappers |= {node, node.parent}
    landmark_nodes = _collect_subtrees(
        nodes, {node for node in wrappers if node.tag in _LANDMARK_TAGS}
    )

    def is_article(node: Node) -> bool:
        if "header" in node.labels:
            return node in h1_containers and node in landmark_nodes
        return node in h1_containers and 2 * sizes[node] > sizes[nodes[0]]

    boilerplate_roots = {node for node in nodes if node.labels and not is_article(node)}
    return _collect_subtrees(nodes, boilerplate_roots - wrappers)


def _find_post_nodes(nodes: list[Node]) -> set[Node]:
    """Return the nodes in matching sibling containers that all start with a short non-heading line."""
    first_text_nodes = {}
    n_text_nodes = Counter()
    sibling_groups = defaultdict(list)
    for node in reversed(nodes[1:]):
        if first_text_node := (node if node.chars else first_text_nodes.get(node)):
            first_text_nodes[node.parent] = first_text_node
            n_text_nodes[node.parent] += n_text_nodes[node] or 1
            sibling_groups[_get_sibling_key(node)].append(node)

    def has_byline(container: Node) -> bool:
        is_short = (
            n_text_nodes[container] > 1
            and first_text_nodes[container].chars <= _SIGNATURE_CHARS
        )
        return is_short and first_text_nodes[container].parent.tag not in HEADING_TAGS

    threads = (
        group
        for group in sibling_groups.values()
        if len(group) > 1 and all(map(has_byline, group))
    )
    return _collect_subtrees(nodes, set().union(*threads))


def _get_sibling_key(node: Node) -> tuple:
    return node.parent, node.tag, node.style_class


def _compute_densities(
    nodes: list[Node], boilerplate: set[Node], posts: set[Node]
) -> None:
    """Aggregate counts bottom-up, then set each node's density and density sum in place."""
    for node in reversed(nodes[1:]):
        if node in boilerplate:
            node.link_chars, node.link_tags = node.chars, node.tags
        if node in posts or node in boilerplate:
            node.posted_chars = _count_non_link_chars(node)
        parent, is_element = node.parent, bool(node.tag)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.posted_chars += node.posted_chars
        parent.tags += node.tags + is_element
        parent.link_tags += node.link_tags + (is_element and node in boilerplate)
    link_ratio = max(nodes[0].link_chars / max(nodes[0].chars, 1), _MIN_LINK_SHARE)
    for node in nodes:
        node.density = composite_density(node, link_ratio)
        if node.parent and node.chars:
            discount = (1 - _POST_WEIGHT) * node.posted_chars / node.chars
            node.parent.density_sum += node.density * (1 - discount)


def _count_non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars


def _find_headline_subtree(nodes: list[Node]) -> tuple[set[Node], set[Node]]:
    """Return the headline and the smallest enclosing subtree that is an article or has enough text."""
    headlines = [
        node for node in nodes if node.tag == "h1" and _count_non_link_chars(node)
    ]
    if not headlines:
        return set(), set()
    headline = max(headlines, key=_count_non_link_chars)
    n_chars = _count_non_link_chars(nodes[0]) - nodes[0].posted_chars
    min_chars = (1 - _STORY_SHARE) * _count_non_link_chars(
        headline
    ) + _STORY_SHARE * n_chars
    root = next(
        n
        for n in headline.path()
        if n.tag == "article" or _count_non_link_chars(n) >= min_chars
    )
    return {headline}, _collect_subtrees(nodes, {root})


def _find_content_roots(nodes: list[Node]) -> tuple[set[Node], float]:
    """Return the roots of the content subtrees and the density threshold."""
    headlines, headline_subtree = _find_headline_subtree(nodes)
    scores = {
        node: node.density_sum * (_HEADLINE_WEIGHT if node in headline_subtree else 1)
        for node in nodes
    }
    best = max(nodes, key=scores.get)
    path = best.path()
    threshold = min(node.density for node in path)

    visited, roots = set(path), {best, *headlines}
    for node in nodes:
        if node not in visited and node.parent in visited and node.density >= threshold:
            visited.add(node)
            if scores[node] >= _SECOND_SUBTREE_SHARE * scores[best] and not _is_thread(
                node
            ):
                roots.add(node)
    # Standalone paragraphs and headings between the headline and the best subtree are also content.
    ancestors = {
        *path[:-1],
        *(node for headline in headlines for node in headline.path()[:-1]),
    } & headline_subtree
    roots |= {
        node
        for node in nodes
        if _is_sibling_continuation(node, best) or _is_lead_node(node, ancestors)
    }
    if article := next((node for node in path if node.tag == "article"), None):
        continuations = {
            node for node in nodes if _is_article_continuation(node, article, threshold)
        }
        return {
            article,
            *roots,
            *continuations,
            *_iter_lead_nodes(nodes, headlines, article),
        }, threshold
    return (roots if _count_non_link_chars(best) else set()), threshold


def _is_thread(node: Node) -> bool:
    return 2 * node.posted_chars > node.chars


def _is_article_continuation(node: Node, article: Node, threshold: float) -> bool:
    """Check for a sibling article that is dense, or has the same class and no links (not a teaser)."""
    if node.tag != "article" or node.parent is not article.parent or _is_thread(node):
        return False
    return node.density >= threshold or (
        _get_sibling_key(node) == _get_sibling_key(article) and not node.link_chars
    )


def _iter_lead_nodes(
    nodes: list[Node], headlines: set[Node], article: Node
) -> Iterator[Node]:
    """Yield the standalone paragraphs and headings between a headline and the following article."""
    for headline in headlines:
        parents = {*headline.path(), *article.path()}
        candidates = nodes[nodes.index(headline) : nodes.index(article)]
        yield from (node for node in candidates if _is_lead_node(node, parents))


def _is_sibling_continuation(node: Node, best: Node) -> bool:
    """Check whether a node is a sibling of ``best`` with the same tag and class, at any length."""
    is_classed_or_section = best.style_class or best.tag == "section"
    return bool(is_classed_or_section) and _get_sibling_key(node) == _get_sibling_key(
        best
    )


def _is_lead_node(node: Node, parents: set[Node]) -> bool:
    return node.parent in parents and (node.tag == "p" or node.tag in HEADING_TAGS)


def _is_link_list(node: Node) -> bool:
    """Check whether a non-prose node consists mostly of links.

    A ``div`` needs only one link. Other tags need two, so that a single linked cell or item stays
    with its table or list.
    """
    is_prose = node.tag in ("", "p") or node.tag in HEADING_TAGS
    min_links = 1 if node.tag == "div" else 2
    return (
        not is_prose
        and node.link_tags >= min_links
        and 5 * _count_non_link_chars(node) < node.chars
    )


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "html", _CHUNK_BYTES):
        texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
        yield batch.drop_columns("html").append_column("text", texts)
