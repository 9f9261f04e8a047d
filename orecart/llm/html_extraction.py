"""Extract the main text of web pages using tag path ratios.

Content and boilerplate tend to have different root-to-leaf tag paths, and content has long, punctuated text nodes
(Wu et al., "Web News Extraction via Path Ratios", 2013). For each page:

1. Sum the text length, punctuation count and node count per path. Exclude paths that the markup identifies as
   boilerplate, such as menus, ads and comments.
2. Smooth the sums over the path tree, so that a heading or short list benefits from the surrounding paragraphs
   while little weight propagates to other layout containers.
3. Combine length and punctuation, in total and per node, into one score. Penalize link density, and boost paths
   in the same container as the headline.
4. Keep the paths that score at least a given fraction of the page's best body text score.

Pages are independent, so this runs in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from orecart.llm.corpus import sanitize_utf8
from orecart.llm.html_blocks import HEADING_TAGS, Block, PathNode, parse_blocks
from orecart.llm.html_names import (
    BOILERPLATE_NAMES,
    SITE_HEADER_NAMES,
    TEXT_HEADER_NAMES,
)
from orecart.llm.runtime import ship_package

CONTENT_THRESHOLD = 0.4
# Decay factor per container boundary. Higher for headings, which often sit in a container next to their text.
LEAK, HEADING_LEAK = 0.04, 0.6
HEADLINE_BONUS = 4

CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
PUNCTUATION = re.compile("[.,;:!?。、，；：！？،؛؟।]")

LENGTH, MARKS, NODES, LINKED = range(4)


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Replace the ``html`` column with ``text``: the content blocks in document order, joined by single spaces.

    Character references are decoded. A page that is null, empty or has no content yields an empty string. Malformed
    markup is parsed on a best-effort basis, and no size limits apply. All rows and other columns are preserved, except
    that an existing ``text`` column is overwritten.

    Args:
        threshold: Minimum path score, as a fraction of the page's best score. Lower values keep more text.
    """
    ship_package(pages.sparkSession)

    @arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [main_text(html.as_py(), threshold) for html in batch], pa.string()
            )

    return pages.withColumn("text", extract_text(sanitize_utf8("html"))).drop("html")


def main_text(html: str, threshold: float = CONTENT_THRESHOLD) -> str:
    """Extract the main text of a single page."""
    paths, blocks = parse_blocks(html)
    scores = score_paths(paths, blocks)
    # Headings gain weight from all surrounding containers, so they could push the cutoff above all body text.
    best_score = (
        scores[[node.tag not in HEADING_TAGS for node in paths]].max() or scores.max()
    )
    is_content = (scores > 0) & (scores >= threshold * best_score)
    return " ".join(block.text for block in blocks if is_content[block.path])


def score_paths(paths: list[PathNode], blocks: list[Block]) -> np.ndarray:
    """Return a content score for each path. Paths with no direct text score 0."""
    sums = np.zeros((len(paths), 4))
    features = [
        (len(block.text), len(PUNCTUATION.findall(block.text)), 1, block.linked)
        for block in blocks
    ]
    np.add.at(
        sums,
        np.array([block.path for block in blocks], int),
        np.reshape(features, (-1, 4)),
    )
    is_title, is_candidate = _find_title_and_content_candidates(paths, sums)
    sums[~is_candidate] = 0

    non_link_ratio = 1 - sums[:, LINKED] / (sums[:, LENGTH] + 1)
    weighted_sums = sums * non_link_ratio[:, None]
    is_heading = np.array([node.tag in HEADING_TAGS for node in paths])
    containers = _find_containers(paths)
    text_length = sums[:, LENGTH] * ~is_heading
    use_heading_decay = is_title | is_heading & (
        np.take(_subtree_sums(paths, text_length.tolist()), containers) == 0
    )
    heading_sums, body_sums = (
        _smooth_sums(paths, containers, weighted_sums, decay)
        for decay in (HEADING_LEAK, LEAK)
    )
    smoothed = np.where(use_heading_decay[:, None], heading_sums, body_sums)

    # Add one punctuation mark per node, so that unpunctuated text can still score highest on its page.
    length = smoothed[:, LENGTH]
    n_punctuation = smoothed[:, MARKS] + smoothed[:, NODES]
    n_nodes = np.maximum(smoothed[:, NODES], 1e-9)
    base_scores = (
        length * (length / n_nodes) * n_punctuation * (n_punctuation / n_nodes)
    ) ** 0.25
    # Titles often link to their own page, so they are exempt from the link penalty.
    scores = (
        base_scores
        * np.where(is_title, 1, np.minimum(1, 2 * non_link_ratio))
        * (sums[:, NODES] > 0)
    )
    if (scores * is_title).any():
        scores[
            _is_near_headline(
                paths,
                containers,
                (scores * is_title).argmax(),
                text_length * non_link_ratio >= 1,
            )
        ] *= HEADLINE_BONUS
    return scores


def _find_containers(paths: list[PathNode]) -> np.ndarray:
    """Return each path's nearest layout container, possibly itself. Inside an article, only nested articles count."""
    containers = [0]
    for path, node in enumerate(paths[1:], 1):
        # A cell without child blocks or an unnamed section is more likely part of the text than of the layout.
        is_container = (
            node.tag in CONTAINER_TAGS
            or node.tag == "td"
            and node.children
            or node.tag == "section"
            and node.names
        )
        starts_container = (
            node.tag == "article"
            or is_container
            and paths[containers[node.parent]].tag != "article"
        )
        containers.append(path if starts_container else containers[node.parent])
    return np.array(containers)


def _is_near_headline(
    paths: list[PathNode], containers: np.ndarray, headline: int, has_prose: np.ndarray
) -> np.ndarray:
    """Flag paths in the container of ``headline`` or, if it has no prose, in the nearest container subtree with any."""
    container, subtree_prose = containers[headline], _subtree_sums(
        paths, has_prose.tolist()
    )
    if has_prose[containers == container].any():
        return containers == container
    while container and not subtree_prose[container]:
        container = containers[paths[container].parent]
    return np.array(
        _propagate_to_descendants(
            paths, [path == container for path in range(len(paths))]
        )
    )


def _smooth_sums(
    paths: list[PathNode], containers: np.ndarray, sums: np.ndarray, decay: float
) -> np.ndarray:
    """For each path, total the ``sums`` of all paths, multiplying by ``decay`` for each container boundary crossed."""
    edge_weights = np.where(containers == np.arange(len(paths)), decay, 1.0)
    subtree = sums.copy()
    for path in reversed(range(1, len(paths))):
        subtree[paths[path].parent] += edge_weights[path] * subtree[path]
    smoothed = subtree.copy()
    for path in range(1, len(paths)):
        smoothed[path] += edge_weights[path] * (
            smoothed[paths[path].parent] - edge_weights[path] * subtree[path]
        )
    return np.maximum(smoothed, 0)


def _find_title_and_content_candidates(
    paths: list[PathNode], sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the headline candidates and the content candidates.

    The headline is an ``h1``. If no ``h1`` is a content candidate, fall back to the first heading, provided it is
    inside an article.
    """
    is_title = np.array([node.tag == "h1" for node in paths])
    is_candidate = _is_content_candidate(paths, sums, is_title)
    if (is_title & is_candidate).any():
        return is_title, is_candidate
    prose_paths = np.flatnonzero(is_candidate & (sums[:, LENGTH] > sums[:, LINKED]))
    first_heading = next(
        (path for path in prose_paths if paths[path].tag in HEADING_TAGS), 0
    )
    if not _propagate_to_descendants(paths, [node.tag == "article" for node in paths])[
        first_heading
    ]:
        return is_title, is_candidate
    is_title = np.arange(len(paths)) == first_heading
    return is_title, _is_content_candidate(paths, sums, is_title)


def _is_content_candidate(
    paths: list[PathNode], sums: np.ndarray, is_title: np.ndarray
) -> np.ndarray:
    """Flag paths that the markup does not rule out as content."""
    prose_length = sums[:, LENGTH] - sums[:, LINKED]
    is_heading = np.array([node.tag in HEADING_TAGS for node in paths])
    title_counts = _subtree_sums(paths, is_title.tolist())
    is_candidate = ~np.array(
        _propagate_to_descendants(
            paths, _is_boilerplate(paths, prose_length, title_counts)
        )
    )
    subtree_body = _subtree_sums(
        paths, (prose_length * is_candidate * ~is_heading).tolist()
    )

    if (is_title & is_candidate).any():
        # Exclude headings whose section contains only links or boilerplate.
        subtree_text = _subtree_sums(paths, (sums[:, LENGTH] * ~is_heading).tolist())
        is_boilerplate_only = np.greater(subtree_text, 0) & (
            np.add(subtree_body, title_counts) == 0
        )
        is_candidate &= ~(
            is_heading & is_boilerplate_only[[node.parent for node in paths]]
        )

    is_titled_article = [
        node.tag == "article" and title_counts[i] and subtree_body[i] > 0
        for i, node in enumerate(paths)
    ]
    is_main = [
        node.tag == "main" and subtree_body[i] > 0 for i, node in enumerate(paths)
    ]
    content_roots = next(
        (mask for mask in (is_titled_article, is_main) if any(mask)), None
    )
    return (
        is_candidate & _propagate_to_descendants(paths, content_roots)
        if content_roots
        else is_candidate
    )


def _is_boilerplate(
    paths: list[PathNode], prose_length: np.ndarray, title_counts: list[float]
) -> list[bool]:
    """Flag paths whose last element is boilerplate, based on its tag or names."""
    subtree_prose = _subtree_sums(paths, prose_length.tolist())
    has_heading = _subtree_sums(paths, [node.tag in HEADING_TAGS for node in paths])
    has_main = _subtree_sums(paths, [node.tag == "main" for node in paths])
    in_article, in_main = (
        _propagate_to_descendants(paths, [node.tag == tag for node in paths])
        for tag in ("article", "main")
    )
    paragraph_parents = {
        node.parent
        for path, node in enumerate(paths)
        if node.tag == "p" and prose_length[path]
    } - {0}

    def is_content_header(path: int, node: PathNode) -> bool:
        if in_article[path] or node.names & TEXT_HEADER_NAMES:
            return has_heading[path] > 0
        introduces_paragraphs = (
            node.parent in paragraph_parents
            and title_counts[node.parent] == title_counts[path]
        )
        return title_counts[path] > 0 and (in_main[path] or introduces_paragraphs)

    def is_boilerplate(path: int, node: PathNode) -> bool:
        # Keep content wrappers, which may be forms or be named after an adjacent sidebar or the comments they allow.
        if (
            has_main[path]
            or title_counts[path]
            and (node.tag == "article" or 2 * subtree_prose[path] > subtree_prose[0])
        ):
            return False
        if (
            node.tag == "header"
            or "header" in node.names
            and node.names <= SITE_HEADER_NAMES
        ):
            return not is_content_header(path, node)
        # Ignore the names of headings, since a heading's id is often a slug of its text.
        return (
            node.tag in BOILERPLATE_TAGS
            or node.tag not in HEADING_TAGS
            and bool(node.names & BOILERPLATE_NAMES)
        )

    return [is_boilerplate(*indexed_node) for indexed_node in enumerate(paths)]


def _propagate_to_descendants(paths: list[PathNode], mask: list[bool]) -> list[bool]:
    """Flag the paths set in ``mask`` and all their descendants."""
    inherited = [bool(flag) for flag in mask]
    for path, node in enumerate(paths):
        inherited[path] |= inherited[node.parent]
    return inherited


def _subtree_sums(paths: list[PathNode], values: list[float]) -> list[float]:
    """Sum ``values`` over each path and its descendants."""
    totals = list(values)
    for path in reversed(range(1, len(paths))):
        totals[paths[path].parent] += totals[path]
    return totals
