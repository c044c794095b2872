"""Score the branches of a site style tree to identify a page's main content.

Content or presentation that is identical across a site's pages has zero entropy and therefore zero
importance. See Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003).

Entropy cannot detect boilerplate that varies, such as comments and rotating ads, and gives no
signal on single-page sites. We therefore also discount link text, branches whose markup indicates
boilerplate, and side branches that hold very little of the page's information.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from rosterlake.llm.dom import HEADER, NOISE, PLAIN

# For a node with n styles, subtree content has weight ATTENUATION ** n in the importance score.
ATTENUATION = 0.9
# The main branch is the deepest container with this share of its parent's information. The share is
# lower for a container with the title, since comments can be as large as the article itself.
MAIN_CONTENT_SHARE = 0.8
TITLED_CONTENT_SHARE = 0.4
# Baseline information per character, so pages whose text never varies can still be scored.
MIN_INFORMATION = 0.1
LANDMARK_TAGS = {"article", "main"}
LANDMARK_WEIGHT = 20
CONTAINER_TAGS = LANDMARK_TAGS | {
    "center",
    "div",
    "form",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
}
# Within the main branch, only these tags and elements with a class or id can be dropped. Plain
# paragraphs are treated as article text.
BOX_TAGS = {"div", "dl", "header", "ol", "section", "table", "ul"}


@dataclass(eq=False)
class Branch:
    """A style tree node with statistics aggregated over the site's distinct pages.

    ``n_chars`` and ``link_chars`` are averaged over the pages that contain the node. ``repetition``
    is the entropy of each text's distribution across pages, averaged over the node's text.
    Entropies are in nats.
    """

    node: int
    parent: int | None
    depth: int
    tag: str
    named: bool
    hint: int
    n_pages: int
    n_styles: int
    style_entropy: float
    n_chars: float
    link_chars: float
    repetition: float
    children: list[Branch] = field(default_factory=list, repr=False)
    # The remaining fields are aggregated over the node and its descendants.
    size: float = 0
    importance: float = 0
    peak: float = 0
    information: float = 0
    has_title: bool = False


def classify_content_nodes(nodes: list[dict], threshold: float) -> list[bool]:
    """Return whether each node of a page layout is main content."""
    branches = [Branch(**node) for node in nodes]
    tree = _prune_boilerplate(sorted(branches, key=lambda branch: branch.depth))
    for branch in reversed(tree):
        _score_branch(branch, tree[0].n_pages, threshold)
    main = _find_main_branch(tree[0], threshold)
    content_branches = [main]
    for branch in content_branches:
        content_branches += [
            child
            for child in branch.children
            if child.peak >= threshold * main.peak
            or not (child.named or child.tag in BOX_TAGS)
        ]
    return list(map(set(content_branches).__contains__, branches))


def _prune_boilerplate(branches: list[Branch]) -> list[Branch]:
    """Build a tree from depth-sorted branches, dropping those whose markup indicates boilerplate.

    Suspected boilerplate is kept if it wraps the page, i.e. contains all landmarks and most of the
    text.
    """
    by_id = {branch.node: branch for branch in branches}
    char_counts = {branch.node: branch.n_chars for branch in branches}
    landmark_counts = {
        branch.node: int(branch.tag in LANDMARK_TAGS or branch.tag == "h1")
        for branch in branches
    }
    for branch in reversed(branches[1:]):
        if branch.hint != NOISE:
            char_counts[branch.parent] += char_counts[branch.node]
            landmark_counts[branch.parent] += landmark_counts[branch.node]

    root = branches[0]
    in_article = {root.node: False}
    for branch in branches[1:]:
        if branch.parent not in in_article or branch.hint == NOISE:
            continue
        is_wrapper = landmark_counts[branch.node] == landmark_counts[root.node] > 0
        is_wrapper = (
            is_wrapper and 2 * char_counts[branch.node] > char_counts[root.node]
        )
        if (
            branch.hint == PLAIN
            or is_wrapper
            or (branch.hint == HEADER and in_article[branch.parent])
        ):
            in_article[branch.node] = (
                in_article[branch.parent] or branch.tag in LANDMARK_TAGS
            )
            by_id[branch.parent].children.append(branch)
    return [by_id[node_id] for node_id in in_article]


def _score_branch(branch: Branch, n_site_pages: int, threshold: float) -> None:
    """Score a branch in place from its content, presentation and already scored children."""
    max_entropy = math.log(max(n_site_pages, 2))
    novelty = max(1 - branch.repetition / max_entropy, 0)
    non_link_chars = max(branch.n_chars - branch.link_chars, 0)
    content_score = novelty * non_link_chars / branch.n_chars if branch.n_chars else 0
    presentation_score = branch.style_entropy / max_entropy

    children = branch.children
    branch.size = branch.n_chars + sum(child.size for child in children)
    weighted_sum = content_score * branch.n_chars + sum(
        child.importance * child.size for child in children
    )
    if branch.size:
        weight = ATTENUATION**branch.n_styles if children else 1
        branch.importance = (
            1 - weight
        ) * presentation_score + weight * weighted_sum / branch.size
    branch.peak = max(
        [branch.importance, content_score, *(child.peak for child in children)]
    )
    branch.information = (LANDMARK_WEIGHT if branch.tag in LANDMARK_TAGS else 1) * (
        (novelty + MIN_INFORMATION) * non_link_chars
        + sum(child.information for child in children)
    )
    is_title = branch.tag == "h1" and branch.peak >= threshold
    branch.has_title = is_title or any(child.has_title for child in children)


def _find_main_branch(branch: Branch, threshold: float) -> Branch:
    """Descend to the deepest container that retains the title, body text and enough information."""
    while branch.children and branch.tag != "article":
        best_child = max(branch.children, key=_max_parent_information)
        siblings = [child for child in branch.children if child is not best_child]
        loses_title = not best_child.has_title and any(
            child.has_title for child in siblings
        )
        loses_text = best_child.tag not in LANDMARK_TAGS and any(
            child.tag == "p" and not child.named and child.peak >= threshold
            for child in siblings
        )
        below_min_share = _max_parent_information(best_child) < branch.information
        if (
            best_child.tag not in CONTAINER_TAGS
            or below_min_share
            or loses_title
            or loses_text
        ):
            break
        branch = best_child
    return branch


def _max_parent_information(branch: Branch) -> float:
    """Return the highest parent information at which this branch still has the required share."""
    # A section that contains the title is only the start of the article.
    is_full_article = branch.has_title and branch.tag != "section"
    return branch.information / (
        TITLED_CONTENT_SHARE if is_full_article else MAIN_CONTENT_SHARE
    )
