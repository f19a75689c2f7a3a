"""Detect article boundaries from a page's HTML structure."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np

from larder.llm.intake.html_lines import (
    FURNITURE,
    HEADER,
    HEADINGS,
    TEXT_BLOCKS,
    Block,
    Line,
)
from larder.llm.support.words import counts_to_offsets

# Score multiplier for text in a block that contains or closely follows the page title.
_TITLED_WEIGHT = 4
_LINES_UNDER_TITLE = 2
_MAX_ANCESTOR_DEPTH = 5
_ARTICLE_CLASS = re.compile(r"\b(article|entry|post|story)(\b|_)")


def eligible_lines(lines: Sequence[Line], blocks: Sequence[Block]) -> np.ndarray:
    """Return a mask of the lines that may be article content, based on the markup.

    If the page declares its main content or a titled article, only lines inside it are eligible.
    """
    hints = _resolve_hints(lines, blocks)
    in_article = {None: False}
    cumulative_titles = [0, *accumulate(line.block.tag == "h1" for line in lines)]
    main_mask = np.zeros(len(lines), bool)
    for block in blocks:
        has_article_class = _ARTICLE_CLASS.search(block.classes) and not _is_root_block(
            block
        )
        is_article = block.is_main or block.tag == "article"
        in_article[block] = (
            in_article[block.parent] or is_article or bool(has_article_class)
        )
        has_title = cumulative_titles[block.stop] > cumulative_titles[block.start]
        if hints[block] is None and is_article and (block.is_main or has_title):
            main_mask[block.start : block.stop] = True

    def is_candidate(block: Block) -> bool:
        is_title = (
            hints[block] == HEADER and block.tag in HEADINGS and in_article[block]
        )
        return hints[block] is None or is_title

    candidate_mask = np.array([is_candidate(line.block) for line in lines], bool)
    return (
        candidate_mask & main_mask
        if (candidate_mask & main_mask).any()
        else candidate_mask
    )


def select_region(
    lines: Sequence[Line], eligible: np.ndarray, dense_indices: Sequence[int]
) -> list[Line]:
    """Return the lines of the block with the most dense text, plus those of similar blocks."""
    containers = {idx: lines[idx].block.holder for idx in dense_indices}
    cumulative_titles = counts_to_offsets(
        eligible & [line.block.tag == "h1" for line in lines]
    )
    scores = Counter()
    for idx, container in containers.items():
        has_title = (
            cumulative_titles[idx + 1]
            > cumulative_titles[max(container.start - _LINES_UNDER_TITLE, 0)]
        )
        scores[container] += lines[idx].prose_chars * (
            _TITLED_WEIGHT if has_title else 1
        )
    best = max(scores, key=scores.get)
    article = next(
        (block for block in _iter_self_and_ancestors(best) if block.tag == "article"),
        None,
    )
    start, stop = (
        (article.start, article.stop)
        if article
        else _expand_region(lines, containers, best)
    )
    region = [
        line
        for line, is_eligible in zip(lines[start:stop], eligible[start:stop])
        if is_eligible
    ]
    return [line for line in region if not _is_link_list(line)]


def _is_link_list(line: Line) -> bool:
    is_prose = line.block.tag == "p" or line.block.tag in HEADINGS
    return not is_prose and 4 * line.prose_chars < len(line.text)


def _resolve_hints(lines: Sequence[Line], blocks: Sequence[Block]) -> dict:
    """Map each block to its effective hint, either its own or one inherited from an ancestor."""
    cumulative_chars = [0, *accumulate(line.prose_chars for line in lines)]
    article_ancestors, hints = set(), {None: None}
    for block in reversed(blocks):
        if (
            block.is_main
            or block.tag in ("article", "h1")
            or block in article_ancestors
        ):
            article_ancestors.add(block.parent)
    for block in blocks:
        # A form or "sidebar layout" enclosing the article and most of the page is only a wrapper.
        has_most_text = (
            2 * (cumulative_chars[block.stop] - cumulative_chars[block.start])
            > cumulative_chars[-1]
        )
        is_wrapper = (
            block.hint == FURNITURE and block in article_ancestors and has_most_text
        )
        own_hint = None if is_wrapper else block.hint
        parent_hint = hints[block.parent]
        hints[block] = (
            (own_hint or parent_hint) if parent_hint in (None, HEADER) else parent_hint
        )
    return hints


def _expand_region(
    lines: Sequence[Line], containers: dict[int, Block], best: Block
) -> tuple[int, int]:
    """Return the span of dense lines in `best` and similar blocks, extended over sparse lines."""
    is_article = best.is_main or bool(_ARTICLE_CLASS.search(best.classes))

    def matches_best(container: Block) -> bool:
        return container is best or _are_similar_blocks(container, best)

    def can_extend_to(idx: int) -> bool:
        block = lines[idx].block
        container = lines[idx].block.holder
        if block.tag in TEXT_BLOCKS:
            return (
                matches_best(container)
                or container is best.parent
                and not _is_root_block(container)
            )
        is_inside = best.start <= idx < best.stop and not _is_root_block(best)
        is_content = is_article or block.tag != "div" or idx in containers
        return (
            is_inside
            and is_content
            or matches_best(container)
            and bool(container.classes)
        )

    seed_indices = [
        idx for idx, container in containers.items() if matches_best(container)
    ]
    start = seed_indices[0]
    stop = seed_indices[-1] + 1
    while start > 0 and lines[start].block.tag != "h1":
        if not (can_extend_to(start - 1) or lines[start - 1].block.tag == "h1"):
            break
        start -= 1
    while stop < len(lines) and can_extend_to(stop):
        stop += 1
    return start, stop


def _iter_self_and_ancestors(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _is_root_block(block: Block) -> bool:
    return block.tag in ("", "body")


def _are_similar_blocks(block: Block, other: Block) -> bool:
    """Return whether two blocks have matching tags and classes up to a nearby common ancestor.

    This is typical of sections of the same article.
    """
    if not other.classes and other.tag != "section":
        # Blocks without classes are indistinguishable, so group them only when used as paragraphs.
        is_paragraph = other.tag == "div" and other.stop - other.start == 1
        if (
            not is_paragraph
            or block.parent is not other.parent
            or _is_root_block(other.parent)
        ):
            return False
    for left, right in islice(
        zip(_iter_self_and_ancestors(block), _iter_self_and_ancestors(other)),
        _MAX_ANCESTOR_DEPTH,
    ):
        if left is right:
            return True
        if (left.tag, left.classes) != (right.tag, right.classes):
            break
    return False
