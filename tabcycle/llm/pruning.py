"""Extract a page's main content by pruning DOM branches using importance scores from its site style tree."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from tabcycle.llm.markup import PROSE_TAGS, Node, Page

# The weight a node gives to its descendants' importance is multiplied by this factor for each style it has.
ATTENUATION = 0.9
# A branch is noise if it scores below this fraction of the core, the node with the highest length-weighted score.
NOISE_SHARE = 0.45
# The whole page is boilerplate if the core scores below this and the content root is outside <article> and <main>.
MIN_CORE = 0.15
# Share of importance-weighted text that a branch with a heading and plain paragraphs needs to be the content root.
SHARE_WITH_PARAGRAPHS = 0.1


class Importance(NamedTuple):
    """A node's importance scores across a site's pages. The defaults apply to a node found on only one page."""

    n_styles: int = 0
    presentation: float = 1.0
    content: float = 1.0


@dataclass
class _Branch:
    """A DOM node with statistics aggregated over its subtree."""

    node: Node
    parent: "_Branch | None"
    in_article: bool
    n_chars: int
    has_heading: bool
    has_main: bool
    furniture: bool = False
    own: float = 0.0
    composite: float = 0.0
    mass: float = 0.0
    weighted_children: float = 0.0

    def lineage(self) -> list["_Branch"]:
        """Return this branch and its ancestors, innermost first."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


def _build_branches(page: Page) -> list[_Branch]:
    """Build the page's branches, parents first, flagging boilerplate markup unless it wraps the article."""
    by_key = {}
    for node in page.nodes:
        parent = node.parent and by_key[node.parent.key]
        in_article = node.tag in ("article", "main") or bool(
            parent and parent.in_article
        )
        by_key[node.key] = _Branch(
            node, parent, in_article, node.n_chars, node.tag == "h1", node.tag == "main"
        )
    branches = list(by_key.values())
    page_chars = sum(node.n_chars for node in page.nodes)
    for branch in reversed(branches[1:]):
        has_most_text = 2 * branch.n_chars > page_chars
        parent = branch.parent
        has_title = branch.has_heading and (has_most_text or branch.in_article)
        wraps_article = (
            branch.has_main
            or has_title
            or (has_most_text and branch.node.tag == "form")
        )
        branch.furniture = branch.node.furniture and not wraps_article
        parent.n_chars += branch.n_chars
        parent.has_main |= branch.has_main
        parent.has_heading |= branch.has_heading and not branch.furniture
    for branch in branches[1:]:
        branch.furniture |= branch.parent.furniture
    return branches


def _propagate_importance(
    branches: list[_Branch], style_tree: Mapping[int, Importance]
) -> None:
    """Combine each node's own importance with its children's, bottom-up and weighted by text length."""
    for branch in reversed(branches):
        if branch.furniture or not branch.n_chars:
            continue
        node, (n_styles, presentation, content) = (
            branch.node,
            style_tree.get(branch.node.key) or Importance(),
        )
        if node.n_chars:
            branch.own = content * max(0.0, 1 - node.link_chars / node.n_chars)
        branch.mass += branch.own * node.n_chars
        subtree_score = (
            branch.own * node.n_chars + branch.weighted_children
        ) / branch.n_chars
        subtree_weight = ATTENUATION**n_styles if node.children else 1.0
        branch.composite = (
            1 - subtree_weight
        ) * presentation + subtree_weight * subtree_score
        if branch.parent:
            branch.parent.mass += branch.mass
            branch.parent.weighted_children += branch.composite * branch.n_chars


def _find_content_root(branches: list[_Branch]) -> _Branch:
    """Return the branch that contains the main content.

    Prefers an <article> or <main> with a heading or enough importance-weighted text. Falls back to the smallest
    branch that has both, and then to the page root.
    """
    root = branches[0]
    candidates = [
        branch
        for branch in branches
        if branch.node.tag in ("article", "main") and branch.mass
    ]
    candidates = [
        branch
        for branch in candidates
        if branch.has_heading or 4 * branch.mass >= root.mass
    ]
    if candidates:
        return max(
            candidates,
            key=lambda branch: (
                branch.has_heading,
                branch.node.tag == "article",
                branch.mass,
            ),
        )
    for branch in reversed(branches):
        if branch.has_heading and branch.node.tag not in ("h1", "hgroup", "header"):
            has_paragraphs = any(
                child.tag == "p" and not child.look
                for child in branch.node.children.values()
            )
            if (
                branch.mass
                > (SHARE_WITH_PARAGRAPHS if has_paragraphs else 0.5) * root.mass
            ):
                return branch
    return root


def extract_article_blocks(
    page: Page, style_tree: Mapping[int, Importance]
) -> list[str]:
    """Return the text blocks that remain after pruning low-importance branches."""
    branches = _build_branches(page)
    _propagate_importance(branches, style_tree)
    content_root = _find_content_root(branches)
    subtree = {content_root.node.key: content_root}
    for branch in branches[1:]:
        if branch.parent.node.key in subtree and not branch.furniture:
            subtree[branch.node.key] = branch
    core = max(subtree.values(), key=lambda branch: branch.own**2 * branch.node.n_chars)
    if core.own < MIN_CORE and not content_root.in_article:
        return []

    threshold = NOISE_SHARE * core.own
    core_path_keys = {branch.node.key for branch in core.lineage()}
    # Plain paragraphs, lists and headings next to the core count as article text, even if they appear on other pages.
    body = core.parent if core.node.tag in PROSE_TAGS else core
    containers = (body, content_root) if content_root.in_article else (body,)
    prose_keys = {branch.node.key for branch in containers if branch.parent}
    retained_keys = set(core_path_keys)
    output_keys = set()
    for key, branch in subtree.items():
        node, parent_key = branch.node, branch.parent and branch.parent.node.key
        if (
            parent_key in prose_keys
            and not node.look
            and (node.tag in PROSE_TAGS or node.tag in ("section", "tr", "td"))
        ):
            prose_keys.add(key)
        if key in prose_keys or (
            parent_key in retained_keys and branch.composite >= threshold
        ):
            retained_keys.add(key)
        if key in prose_keys or (key in retained_keys and branch.own >= threshold):
            output_keys.add(key)
    return [text for node, text in page.blocks if node.key in output_keys]
