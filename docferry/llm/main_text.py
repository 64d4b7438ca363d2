"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Each element's density is its characters per tag, penalized for links. The element with the highest
sum of child densities is the core of the article. The minimum density on the path from the core to
the body is the threshold for including other content. Elements that the markup identifies as
boilerplate count toward the threshold but are never selected.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from docferry.llm.batches import with_computed_columns
from docferry.llm.columns import sanitize_text
from docferry.llm.dom import BLOCKS, FORMATTING, HEADINGS, Element, parse

# Boilerplate is detected by tag, by ARIA role, and by keywords in a class or id.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer label menu nav object select svg template
    video""".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)

# Multipliers for the density sum where semantic markup indicates main content.
_NEAR_TITLE = 6
_IN_MAIN = 3
_IN_ARTICLE = 6
_IN_TITLED_ARTICLE = 24
_PARAGRAPHS = HEADINGS | {"p", "pre"}
_CONTAINERS = BLOCKS - _PARAGRAPHS
_TEXT_PARTS = _PARAGRAPHS | {
    "blockquote",
    "dl",
    "figure",
    "hgroup",
    "ol",
    "table",
    "ul",
}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes that describe the surrounding layout or the topic, such as "has-sidebar" or "tag-ads".
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*+((reader|user)s?'? )?(comments?|replies|responses|leave a (comment|reply))[\W\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(Element):
    """A DOM element with subtree statistics. Formatting tags are excluded from the tag count."""

    chars = link_chars = tags = links = own_chars = paragraphs = 0
    density = density_sum = 0.0
    emphasis = 1
    in_article = holds_main = holds_title = dropped = False

    def path_to_body(self) -> Iterator["Node"]:
        node = self
        while node:
            yield node
            node = node.parent

    def is_mostly_links(self) -> bool:
        return 2 * self.link_chars > self.chars

    def count_children(self, tag: str) -> int:
        return sum(type(child) is Node and child.tag == tag for child in self.children)

    def opening_heading(self) -> str:
        """Return the plain text of the element's leading heading, or "" if there is none."""
        first = next((c for c in self.children if type(c) is not str or c.strip()), "")
        if type(first) is str or first.tag not in HEADINGS:
            return ""
        return "".join(child for child in first.children if type(child) is str)


def extract_main_text(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a text column with each page's main content, one line per block, without a shuffle.

    Whitespace within a block collapses to a single space, and ``<br>`` ends a block. The text is
    empty if the page is null, empty or all boilerplate. Malformed, truncated and deeply nested
    markup is parsed on a best-effort basis.
    """

    def extract_batch(pages: pa.Array) -> dict[str, object]:
        return {"text": [main_text(page) for page in pages.to_pylist()]}

    return with_computed_columns(
        df, sanitize_text(html_col), "text string", extract_batch
    )


def main_text(html: str) -> str:
    nodes = parse(html.removeprefix("\ufeff"), Node)
    _compute_node_stats(nodes)
    body = nodes[0]
    for node in nodes:
        if parent := node.parent:
            node.in_article = parent.in_article or parent.tag in ("article", "main")
            node.emphasis = max(parent.emphasis, _node_weight(node))
            node.dropped = parent.dropped or _is_boilerplate(node, body)
        if node.chars and not node.dropped:
            counts = node.chars, node.link_chars, node.tags, node.links
            node.density = composite_density(*counts, body)
            node.density_sum += composite_density(node.own_chars, 0, 0, 0, body)
            if parent:
                parent.density_sum += node.density
    return "\n".join(_iter_text_blocks(_select_article_root(nodes)))


def composite_density(
    chars: int, link_chars: int, tags: int, links: int, body: Node
) -> float:
    """Return characters per tag, scaled by a log factor that penalizes link text and link tags."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = chars / max(chars - link_chars, 1) * link_chars
    link_penalty += max(body.link_chars / body.chars * chars, 1)
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    return (
        chars
        / tags
        * math.log(max(inverse_link_ratio, 1), math.log(link_penalty + math.e))
    )


def _compute_node_stats(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.own_chars = sum(
            [len(child.strip()) for child in node.children if type(child) is str]
        )
        node.chars += node.own_chars
        if (
            node.tag == "a"
            and "href" in node.attributes
            or node.tag in ("button", "select")
        ):
            node.link_chars, node.links = node.chars, node.links + 1
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.links += node.links
            parent.tags += node.tags + (node.tag not in FORMATTING)
            parent.paragraphs += node.paragraphs + (node.tag == "p")
            parent.holds_main |= node.holds_main or node.tag == "main"
            parent.holds_title |= node.holds_title or node.tag == "h1"


def _node_weight(node: Node) -> int:
    if node.tag == "article":
        return _IN_TITLED_ARTICLE if node.holds_title else _IN_ARTICLE
    if node.holds_title and node.paragraphs > 1 and node.count_children("h1"):
        return _NEAR_TITLE
    return _IN_MAIN if node.tag == "main" else 1


def _is_boilerplate(node: Node, body: Node) -> bool:
    if node.tag in BOILERPLATE_TAGS or node.tag == "header" and not node.in_article:
        return True
    # Per the HTML standard, an <article> nested in the main article is a comment on it.
    flagged = node.tag == "article" and node.parent.emphasis == _IN_TITLED_ARTICLE
    if node.tag in _CONTAINERS:
        flagged |= node.tag == "form" or bool(
            _COMMENTS_HEADING.fullmatch(node.opening_heading())
        )
    if attributes := node.attributes:
        if (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or attributes.get("role") in BOILERPLATE_ROLES
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            return True
        # Skip heading ids and syntax-highlighting classes, which reflect the article's content.
        if node.tag not in HEADINGS and node.parent.tag not in ("code", "pre"):
            names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
            words = set(
                map(str.lower, _NAME_WORDS.findall(_DESCRIPTIVE_CLASS.sub("", names)))
            )
            flagged |= not BOILERPLATE_WORDS.isdisjoint(words)
            is_article_part = node.in_article or not words.isdisjoint(
                ("article", "entry", "post")
            )
            flagged |= "header" in words and not is_article_part
    return flagged and not _wraps_article(node, body)


def _wraps_article(node: Node, body: Node) -> bool:
    """Return whether the node wraps the main content.

    Some pages are entirely enclosed in a form, or in a wrapper with a boilerplate class or id.
    """
    if node.holds_main:
        return True
    has_most_text = 2 * (node.chars - node.link_chars) > body.chars - body.link_chars
    titled = node.holds_title and node.paragraphs > 0
    return has_most_text and (
        titled or node.tag == "form" and node.paragraphs == body.paragraphs > 2
    )


def _select_article_root(nodes: list[Node]) -> Node:
    """Prune non-article nodes or mark them as dropped, in place, and return the root."""
    candidates = [
        node for node in nodes if not node.dropped and node.tag in _CONTAINERS
    ]
    top_candidate = max(candidates, key=lambda node: node.density_sum * node.emphasis)
    path = list(top_candidate.path_to_body())
    threshold = min(node.density for node in path)
    article = (
        next((node for node in path if node.tag == "article"), None) or top_candidate
    )
    for node in path[path.index(article) : -1]:
        parent = node.parent
        parent.children = [
            sibling
            for sibling in parent.children
            if sibling is node or _is_article_continuation(node, sibling, threshold)
        ]
    path_nodes = set(path)
    for node in candidates:
        if node.links > 1 and node.is_mostly_links() and node.density < threshold:
            node.dropped = node not in path_nodes
    return nodes[0]


def _is_article_continuation(node: Node, sibling: Node | str, threshold: float) -> bool:
    """Return whether the sibling of an article node also belongs to the article."""
    if node.tag in ("article", "main"):
        return False
    if type(sibling) is str or sibling.tag not in BLOCKS:
        return node.tag in _TEXT_PARTS and node.parent.own_chars > 0
    if sibling.tag in HEADINGS or sibling.holds_title:
        return not sibling.is_mostly_links() and (
            sibling.in_article or not node.holds_title
        )
    if sibling.tag in _TEXT_PARTS and (sibling.in_article or not node.holds_title):
        return not sibling.is_mostly_links()
    same_markup = sibling.tag == node.tag and sibling.attributes == node.attributes
    if same_markup and node.attributes or sibling.tag == node.tag == "section":
        return not sibling.is_mostly_links()
    is_likely_content = (
        sibling.in_article or same_markup and sibling.count_children("p") > 1
    )
    return is_likely_content and sibling.density >= threshold


def _iter_text_blocks(root: Node) -> Iterator[str]:
    """Yield each block's text in document order. None marks a block boundary on the stack."""
    stack, fragments = [root], []
    while stack:
        item = stack.pop()
        if type(item) is str:
            fragments.append(item)
        elif item is None:
            if fragments and (block := " ".join("".join(fragments).split())):
                yield block
            fragments = []
        else:
            boundary = [None] if item.tag in BLOCKS or item.tag == "br" else []
            stack += (
                boundary
                if item.dropped
                else [*boundary, *item.children[::-1], *boundary]
            )
