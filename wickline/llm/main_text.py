"""Main text extraction from web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors.
Each container's score is discounted by its link density. The highest-scoring container is
selected, along with any siblings that appear to be part of the same article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from wickline.llm.documents import annotate
from wickline.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, Node, Page

# Fraction of a paragraph's score propagated to its parent, grandparent and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
COMMAS = ",،、，"
# Score multiplier for text outside prose elements, and initial score of content containers.
LOOSE_TEXT_SHARE = 0.5
CONTENT_SCORE_BONUS = 25
SIBLING_POINTS, SIBLING_SHARE = 10, 0.2
MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``: the article's text blocks from the full ``html``, joined by single spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded and whitespace is collapsed. A page that is null or
    has no article yields an empty string. Ties between containers go to the first. Rows are
    processed independently and keep their other columns; an existing ``text`` column is replaced.
    Empty input produces empty output. Time and memory are linear in page size, regardless of
    nesting depth.
    """
    return annotate(
        pages,
        "text string",
        lambda block: [list(map(main_text, block.to_pylist()))],
        "html",
    )


def main_text(html: str) -> str:
    tree = _ScoredTree(Page(html))
    best = tree.best_container()
    content_nodes = {
        best,
        *(node for node in tree.nodes if tree.belongs_beside(node, best)),
    }
    for node in tree.nodes:
        if node.parent in content_nodes and not tree.is_link_list(node):
            content_nodes.add(node)
    return " ".join(block.text for block in tree.blocks if block.node in content_nodes)


class _ScoredTree:
    """A page with boilerplate removed, plus each container's text length, link density and score."""

    def __init__(self, page: Page) -> None:
        boilerplate = _find_boilerplate_nodes(page)
        self.nodes = [node for node in page.nodes if node not in boilerplate]
        self.blocks = [block for block in page.blocks if block.node not in boilerplate]
        self._chars = _sum_subtrees(
            self.nodes, ((b.node, len(b.text)) for b in self.blocks)
        )
        self._linked = _sum_subtrees(
            self.nodes, ((b.node, b.link_chars) for b in self.blocks)
        )
        heading_lengths = (
            (b.node, len(b.text)) for b in self.blocks if b.node.tag in HEADING_TAGS
        )
        self._in_headings = _sum_subtrees(self.nodes, heading_lengths)

        containers = {self.nodes[0], *(node.parent for node in self.nodes)}
        raw_scores = Counter(
            {n: CONTENT_SCORE_BONUS for n in self.nodes if n.content and self._chars[n]}
        )
        for node, text, _ in self.blocks:
            block_score = (
                min(len(text) / 25, 1)
                + min(len(text) / 100, 3)
                + sum(map(text.count, COMMAS))
            )
            block_score *= 1 if node.tag in PROSE_TAGS else LOOSE_TEXT_SHARE
            container = node if node in containers or node.content else node.parent
            for weight, ancestor in zip(
                ANCESTOR_WEIGHTS, _iter_self_and_ancestors(container)
            ):
                raw_scores[ancestor] += weight * block_score
        self._scores = {
            node: raw_scores[node] * (1 - self._link_density(node))
            for node in self.nodes
        }

    def best_container(self) -> Node:
        """Return the top-scoring node, expanded to its article or to wrappers adding only headings."""
        best = max(self.nodes, key=self._scores.get)
        if article := next(
            (node for node in _iter_self_and_ancestors(best) if node.tag == "article"),
            None,
        ):
            return article
        while best.parent and self._body_chars(best.parent) == self._body_chars(best):
            best = best.parent
        return best

    def belongs_beside(self, node: Node, best: Node) -> bool:
        if (
            node.parent is not best.parent
            or self._link_density(node) > MAX_LINK_DENSITY
        ):
            return False
        score = self._scores[node]
        threshold = SIBLING_SHARE * self._scores[best]
        has_same_markup = (node.tag, node.classes) == (best.tag, best.classes)
        if best.tag in ("article", "main"):
            return has_same_markup and score >= threshold
        if (
            node.tag in PROSE_TAGS
            or has_same_markup
            and (node.classes or node.tag == "section")
        ):
            return True
        return score >= max(SIBLING_POINTS, threshold)

    def is_link_list(self, node: Node) -> bool:
        is_text = node.tag in HEADING_TAGS or node.tag in ("p", "li", "td", "th", "tr")
        return not is_text and self._link_density(node) > MAX_LINK_DENSITY

    def _link_density(self, node: Node) -> float:
        return self._linked[node] / max(self._chars[node], 1)

    def _body_chars(self, node: Node) -> int:
        return self._chars[node] - self._in_headings[node]


def _find_boilerplate_nodes(page: Page) -> set[Node]:
    """Return the nodes flagged as boilerplate and their descendants.

    Page wrappers are exempt: nodes that contain the main element, or the title and most of the
    text. An article's header is also exempt, but only its headings are kept.
    """
    text_chars = _sum_subtrees(
        page.nodes, ((block.node, len(block.text)) for block in page.blocks)
    )
    main_counts = _sum_subtrees(
        page.nodes, ((node, 1) for node in page.nodes if node.tag == "main")
    )
    title_chars = _sum_subtrees(
        page.nodes, ((b.node, len(b.text)) for b in page.blocks if b.node.tag == "h1")
    )
    boilerplate = set()
    article_nodes = set()
    header_nodes = set()
    for node in page.nodes:
        if node.tag == "article" or node.parent in article_nodes:
            article_nodes.add(node)
        has_most_text = (
            2 * (text_chars[node] - title_chars[node]) > text_chars[page.nodes[0]]
        )
        wraps_page = (
            main_counts[node]
            or title_chars[node]
            and has_most_text
            and node.tag != "header"
        )
        if node.parent in boilerplate:
            boilerplate.add(node)
        elif node.parent in header_nodes or node.furniture and not wraps_page:
            is_title = (
                title_chars[node]
                or node.tag in HEADING_TAGS
                and node.parent in header_nodes
            )
            (header_nodes if node in article_nodes and is_title else boilerplate).add(
                node
            )
    return boilerplate


def _sum_subtrees(
    nodes: list[Node], node_values: Iterable[tuple[Node, int]]
) -> Counter:
    """Sum the values of each node and all its descendants."""
    totals = Counter()
    for node, value in node_values:
        totals[node] += value
    for node in reversed(nodes):
        if node in totals:
            totals[node.parent] += totals[node]
    return totals


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
