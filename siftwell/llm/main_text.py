"""Extract the main text of web pages using tag-path ratios, based on Wu et al. (2013).

An article's blocks share a small number of tag paths with high text and punctuation density.

1. Sum non-link text and punctuation per path, and divide by the number of parent elements. This scores an article
   as a whole, but a comment thread or teaser list only by its average entry.
2. Smooth both ratios over the path tree, which boosts an article's headings, lists and quotations.
3. Combine the ratios by geometric mean, and classify paths that score close to the page's best as content.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from siftwell.llm.arrays import to_python_strings
from siftwell.llm.frames import column, with_arrow_columns
from siftwell.llm.html_blocks import (
    HEADINGS,
    TEXT_BLOCKS,
    TagPath,
    TextBlock,
    parse_blocks,
)

THRESHOLD = 0.6

# Tags and class, id or role tokens that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar skip
    header masthead banner logo footer foot contentinfo copyright legal
    sidebar side aside rail complementary widget related recommended teaser trending popular share sharing social
    byline tags cookie cookies consent gdpr notice notification alert popup modal overlay dialog
    ad ads advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo promotion
    newsletter subscribe subscription signup login search
    comment comments commentlist reply replies respond responses discussion disqus
    """.split())
_ARTICLE_NAMES = frozenset("article post entry story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | set(
    "main content body text prose lead intro section chapter paragraph title headline heading quote code table".split()
)

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")

# Weight multiplier, applied once for being inside an article or main element and once for a title container.
_CONTENT_BOOST = 8
# Fraction of a ratio that propagates across a boundary between unrelated page sections.
_SMOOTHING_DECAY = 0.25
# Maximum combined length of a site name and tagline, in characters.
_MASTHEAD_CHARS = 160


def _iter_ancestors(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _sum_subtrees(paths: Sequence[TagPath], counts: Mapping[TagPath, int]) -> Counter:
    totals = Counter(counts)
    for path in reversed(paths[1:]):
        totals[path.parent] += totals[path]
    return totals


def _find_reply_threads(paths: Sequence[TagPath], chars: Counter) -> set[TagPath]:
    """Return paths containing only headings and repeated nested articles, the HTML convention for replies."""
    parent_article: dict[TagPath, TagPath | None] = {paths[0]: None}
    replies = set()
    for path in paths[1:]:
        parent_article[path] = (
            path.parent if path.parent.tag == "article" else parent_article[path.parent]
        )
        if path.parent in replies or (
            path.tag == "article" and parent_article[path] and path.n_elements > 1
        ):
            replies.add(path)
    if not replies:
        return replies
    prose_chars = {
        path: chars[path]
        for path in paths
        if path not in replies and path.tag not in HEADINGS
    }
    subtree_prose = _sum_subtrees(paths, prose_chars)
    subtree_replies = _sum_subtrees(paths, dict.fromkeys(replies, 1))
    return {
        path
        for path in paths
        if subtree_replies[path]
        and not subtree_prose[path]
        and subtree_prose[parent_article[path]]
    }


def _filter_boilerplate_paths(
    paths: Sequence[TagPath], chars: Counter
) -> list[TagPath]:
    """Return the paths that are not part of menus, sidebars or other boilerplate."""
    subtree_chars = _sum_subtrees(paths, chars)
    reply_threads = _find_reply_threads(paths, chars)
    main_counts, article_counts, h1_counts = (
        _sum_subtrees(paths, {path: 1 for path in paths if path.tag == tag})
        for tag in ("main", "article", "h1")
    )
    in_article_by_path = {paths[0]: False}
    for path in paths[1:]:
        if path.parent not in in_article_by_path or path in reply_threads:
            continue
        in_article = (
            in_article_by_path[path.parent]
            or path.tag in ("article", "main")
            or bool(path.names & _ARTICLE_NAMES)
        )
        # Keep an article's header, which contains its title. Ignore heading names, which often come from their text.
        allow_header = in_article or (
            "content" in path.parent.names
            and h1_counts[path] == h1_counts[paths[0]] == 1
        )
        names = frozenset() if path.tag in HEADINGS else path.names
        markers = (({path.tag} & _BOILERPLATE_TAGS) | (names & _BOILERPLATE_NAMES)) - (
            {"header"} if allow_header else set()
        )
        # Some pages are wrapped entirely in a form, or in an element with a name like "content-sidebar".
        has_article = h1_counts[path] or (
            article_counts[path] and markers == {"sidebar"} and not h1_counts[paths[0]]
        )
        is_page_wrapper = main_counts[path] or (
            has_article and 2 * subtree_chars[path] > subtree_chars[paths[0]]
        )
        if not markers or (
            is_page_wrapper
            and (path.tag == "form" or path.tag not in _BOILERPLATE_TAGS)
        ):
            in_article_by_path[path] = in_article
    return list(in_article_by_path)


def _find_title_containers(
    paths: Sequence[TagPath], subtree_chars: Counter, text_lengths: Counter
) -> dict[TagPath, TagPath]:
    """Map each title to its nearest ancestor that also contains other text, falling back to its parent."""
    return {
        path: next(
            (
                ancestor
                for ancestor in _iter_ancestors(path)
                if subtree_chars[ancestor] > subtree_chars[path]
            ),
            path.parent,
        )
        for path in paths
        if path.tag == "h1" and text_lengths[path]
    }


def _compute_markup_weights(
    paths: Sequence[TagPath], title_containers: set[TagPath]
) -> dict[TagPath, float]:
    """Return a weight per path, boosting those inside article or main elements and title containers."""
    signals: dict[TagPath | None, tuple[bool, bool]] = {None: (False, False)}
    for path in paths:
        signals[path] = (
            signals[path.parent][0] or path.tag in ("article", "main"),
            signals[path.parent][1] or path in title_containers,
        )
    return {path: _CONTENT_BOOST ** sum(signals[path]) for path in paths}


def _compute_edge_weights(
    paths: Sequence[TagPath], best_path: TagPath, titles: Mapping[TagPath, TagPath]
) -> dict[TagPath, float]:
    """Return the smoothing weight of the edge from each path to its parent. Edges within the article have weight 1."""
    ancestors = list(_iter_ancestors(best_path))
    title_containers = set(titles.values())
    root = next((path for path in ancestors if path.tag == "article"), None)
    root = root or next(
        (path for path in ancestors if path.tag == "main" or path in title_containers),
        None,
    )
    # Fall back to the nearest container, skipping repeated ones such as sections.
    containers = (
        path for path in ancestors if path.tag == "td" or path.tag not in TEXT_BLOCKS
    )
    root = root or next(
        path
        for path in containers
        if not path.parent or path.n_elements <= path.parent.n_elements
    )

    article_paths = set(ancestors[: ancestors.index(root) + 1])
    # A title may have its own wrapper. Skip it if its container is the page root, where it is the site name.
    for title, container in titles.items():
        if container in article_paths and container.parent:
            article_paths.update(
                takewhile(
                    lambda path: path not in article_paths, _iter_ancestors(title)
                )
            )
    for path in paths:
        is_prose = (
            path.tag in TEXT_BLOCKS
            or path.tag == "header"
            or (path.tag == "section" and not path.names)
        )
        if path.parent in article_paths and (
            is_prose or root.tag == "article" or path.names & _CONTENT_NAMES
        ):
            article_paths.add(path)
    return {
        path: 1 if path in article_paths and path is not root else _SMOOTHING_DECAY
        for path in paths
    }


def _smooth_ratios(
    ratios: Mapping[TagPath, float], edge_weights: Mapping[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate ratios up and down the tree, scaled by edge weight, and keep the maximum for each path."""
    smoothed = dict(ratios)
    non_root_paths = list(ratios)[1:]
    for path in reversed(non_root_paths):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * edge_weights[path]
        )
    for path in non_root_paths:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * edge_weights[path])
    return smoothed


def _select_content_paths(
    paths: Sequence[TagPath], blocks: Sequence[TextBlock], threshold: float
) -> set[TagPath]:
    text_lengths, chars, punct_counts = Counter(), Counter(), Counter()
    for path, text, link_chars in blocks:
        text_lengths[path] += len(text)
        chars[path] += len(text) - link_chars
        punct_counts[path] += len(_PUNCTUATION.findall(text)) * (
            1 - link_chars / len(text)
        )
    paths = _filter_boilerplate_paths(paths, chars)
    # Treat paths that are mostly link text as navigation, regardless of their tags and names.
    chars = Counter(
        {path: chars[path] for path in paths if 2 * chars[path] >= text_lengths[path]}
    )
    if not chars.total():
        return set()

    text_ratios = {
        path: chars[path] / (path.parent or path).n_elements for path in paths
    }
    punct_ratios = {
        path: (
            (punct_counts[path] + 1) / (path.parent or path).n_elements
            if chars[path]
            else 0
        )
        for path in paths
    }
    subtree_chars = _sum_subtrees(paths, chars)
    first_path = blocks[0].path
    titles = _find_title_containers(paths, subtree_chars, text_lengths)
    # A title may be the site name if it is just a link, or if it starts the page with only a tagline next to it.
    masthead = (
        first_path
        if first_path in titles and subtree_chars[titles[first_path]] <= _MASTHEAD_CHARS
        else None
    )
    weights = _compute_markup_weights(
        paths,
        {titles[title] for title in titles if chars[title] and title is not masthead},
    )
    best_path = max(
        paths,
        key=lambda path: weights[path]
        * math.sqrt(text_ratios[path] * punct_ratios[path]),
    )
    min_score = threshold * math.sqrt(text_ratios[best_path] * punct_ratios[best_path])
    # Cap relative weights at 1: markup that favored another section over the best path was misleading.
    for path in paths:
        relative_weight = min(weights[path] / weights[best_path], 1)
        text_ratios[path] *= relative_weight
        punct_ratios[path] *= relative_weight

    edge_weights = _compute_edge_weights(paths, best_path, titles)
    text_ratios, punct_ratios = _smooth_ratios(
        text_ratios, edge_weights
    ), _smooth_ratios(punct_ratios, edge_weights)
    candidates = (path for path in paths if chars[path] or path.tag == "h1")
    return {
        path
        for path in candidates
        if math.sqrt(text_ratios[path] * punct_ratios[path]) >= min_score
    }


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return a page's main content blocks in document order, separated by blank lines."""
    paths, blocks = parse_blocks(html)
    content_paths = _select_content_paths(paths, blocks, threshold)
    return "\n\n".join(block.text for block in blocks if block.path in content_paths)


def extract_main_text(
    pages: DataFrame, threshold: float = THRESHOLD, html: str = "html"
) -> DataFrame:
    """Replace the HTML column with the page's main ``text`` and its length in code points, ``n_chars``.

    Menus, page headers and footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    A path is content if its combined ratio is at least ``threshold`` times that of the best path (the first in a tie).

    Null pages and pages without an article produce empty text. Long, deeply nested or malformed pages are parsed in
    full. Rows are processed independently, so duplicates are preserved and empty input gives empty output. The added
    columns overwrite any with the same names; other columns pass through unchanged, including nulls.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        texts = [main_text(page, threshold) for page in to_python_strings(html_batch)]
        return [texts, [len(text) for text in texts]]

    return with_arrow_columns(
        pages,
        column(html).cast("string"),
        extract_batch,
        "text string, n_chars long",
        [html],
    )
