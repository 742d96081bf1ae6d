"""Extract the main text of web pages with two-pass, rule-based block classification.

The first pass classifies each block independently by length, stop-word density, link density and
whether the markup identifies it as boilerplate, such as a menu or advert. Headings and short
paragraphs remain undecided. In the second pass they inherit the label of their nearest decided
neighbours
(after Pomikálek, "Removing boilerplate and duplicate content from web corpora", 2011).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.llm.html_blocks import HEADINGS, Block, Element, Page
from studyflow.llm.html_regions import (
    ARTICLE,
    MAIN_AREA,
    find_candidate_blocks,
    count_subtree_chars,
    get_class_and_id_words,
    rank_regions,
)
from studyflow.llm.stop_words import STOP_WORDS
from studyflow.llm.words import make_text_udf

# Sentence-ending punctuation in Latin, Chinese, Arabic and Devanagari scripts.
_SENTENCE_TERMINATORS = tuple(".!?。！？؟।")


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters; densities are fractions of a block's words or characters.
    """

    short_length: int = 70
    long_length: int = 160
    min_stop_density: float = 0.15
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


class Label(Enum):
    """A block's classification. ``LIKELY`` and ``UNSURE`` are resolved in the second pass."""

    GOOD, BAD, LIKELY, UNSURE = range(4)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace ``html`` with the page's main ``text`` and its length in code points, ``n_chars``.

    Blocks are output in page order, one per line, with character references decoded and whitespace
    collapsed. A null or empty page, or one without an article, gives an empty string. There is no
    limit on page length or depth, malformed markup is parsed on a best-effort basis, and invalid
    UTF-8 becomes U+FFFD. All rows, including duplicates, and all other columns are preserved
    without a shuffle. Empty input gives empty output. If ``rules`` has no stop words for a page's
    language, its blocks are classified by length and link density only.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", rules) for html in batch.to_pylist()],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", make_text_udf(extract_batch, "string")(F.make_valid_utf8("html"))
    )
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the main text of a single page, one block per line."""
    page = Page(html)
    ranks = rank_regions(page)
    blocks = find_candidate_blocks(page, ranks)
    if _in_unknown_language(blocks, rules):
        rules = replace(rules, min_stop_density=0)
    article = _select_article_blocks(
        blocks, ranks
    ) or _select_headline_container_blocks(page, blocks, rules)
    labels = {
        block: _classify_block(block, bool(article), rules)
        for block in article or blocks
    }
    _propagate_labels(page.blocks, labels, bool(article))
    return "\n".join(
        block.text for block, label in labels.items() if label is Label.GOOD
    )


def _in_unknown_language(blocks: list[Block], rules: BlockRules) -> bool:
    """Return whether a page has long prose blocks but none with enough known stop words."""
    if any(
        _classify_block(block, False, rules) in (Label.GOOD, Label.LIKELY)
        for block in blocks
    ):
        return False
    return any(len(b.text) >= rules.long_length and _ends_sentence(b) for b in blocks)


def _ends_sentence(block: Block) -> bool:
    return block.text.endswith(_SENTENCE_TERMINATORS) and not block.carriers[-1].in_link


def _select_article_blocks(
    blocks: list[Block], ranks: dict[Element, int]
) -> list[Block]:
    """Select article blocks, falling back to the main area, unless they are only teasers."""
    total_chars = sum(len(block.text) for block in blocks)
    for rank in (ARTICLE, MAIN_AREA):
        region_blocks = [block for block in blocks if ranks[block.element] >= rank]
        has_headline = len(region_blocks) > 1 and any(
            block.element.tag == "h1" for block in region_blocks
        )
        if (
            has_headline
            or 5 * sum(len(block.text) for block in region_blocks) > total_chars
        ):
            return region_blocks
    return []


def _select_headline_container_blocks(
    page: Page, blocks: list[Block], rules: BlockRules
) -> list[Block]:
    """Select blocks in the smallest element containing the headline and most of the prose.

    Siblings that contain prose and have the same style signature are included too.
    """
    headlines = [block.element for block in blocks if block.element.tag == "h1"]
    prose_chars = count_subtree_chars(
        page, (b for b in blocks if _classify_block(b, False, rules) is Label.GOOD)
    )
    container = headlines[0] if len(headlines) == 1 else page.elements[0]
    while (
        container.parent and 2 * prose_chars[container] <= prose_chars[page.elements[0]]
    ):
        container = container.parent
    if container.tag in ("html", "body", "form"):
        return []
    article_elements = {container}
    for element in page.elements[1:]:
        is_matching_sibling = element.parent is container.parent and _style_signature(
            element
        ) == _style_signature(container)
        if (
            is_matching_sibling
            and prose_chars[element]
            or element.parent in article_elements
        ):
            article_elements.add(element)
    article = [block for block in blocks if block.element in article_elements]
    # A container with content before the headline wraps more than just the article.
    return article if article[0].element.tag == "h1" else []


def _style_signature(element: Element) -> tuple[str, set[str]]:
    return element.tag, (
        set() if element.tag == "section" else get_class_and_id_words(element)
    )


def _classify_block(block: Block, in_article: bool, rules: BlockRules) -> Label:
    """Classify a block in isolation. Inside a known article, non-prose may still be content."""
    if block.link_density > rules.max_link_density and block.element.tag != "h1":
        is_prose_with_links = (
            in_article and block.element.tag == "p" and _ends_sentence(block)
        )
        return Label.UNSURE if is_prose_with_links else Label.BAD
    if not in_article and block.text.startswith(("©", "Copyright ©")):
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.UNSURE
    words = block.text.lower().split(" ")
    if sum(map(rules.stop_words.__contains__, words)) < rules.min_stop_density * len(
        words
    ):
        return Label.UNSURE if in_article or not block.link_density else Label.BAD
    return Label.GOOD if len(block.text) >= rules.long_length else Label.LIKELY


def _propagate_labels(
    blocks: list[Block], labels: dict[Block, Label], in_article: bool
) -> None:
    """Assign each undecided block the label of its nearest decided neighbour in the element tree.

    The boundary of a known article counts as a ``GOOD`` neighbour, and the page boundary as ``BAD``.
    If no block is ``GOOD``, the ``LIKELY`` blocks are promoted. When equidistant neighbours
    disagree, a block is kept if it is in the article, looks like prose, is a heading before the
    ``GOOD`` neighbour, or has the same tag as that neighbour.
    """
    if Label.GOOD not in labels.values():
        labels |= {
            block: Label.GOOD
            for block, label in labels.items()
            if label is Label.LIKELY
        }

    def is_decided(idx: int) -> bool:
        return labels.get(blocks[idx]) in (Label.GOOD, Label.BAD)

    def label_at(idx: int) -> Label:
        if 0 <= idx < len(blocks):
            return labels[blocks[idx]]
        return Label.GOOD if in_article else Label.BAD

    shared_depths = [0, *(block.shared_depth for block in blocks[1:]), 0]
    labelled_indices = [idx for idx, block in enumerate(blocks) if block in labels] or [
        0
    ]
    article_depth = min(
        shared_depths[labelled_indices[0] + 1 : labelled_indices[-1] + 1], default=0
    )
    undecided_runs = [
        list(run)
        for decided, run in groupby(range(len(blocks)), is_decided)
        if not decided
    ]
    for run in undecided_runs:
        prev_idx, next_idx = run[0] - 1, run[-1] + 1
        prev_depths = accumulate((shared_depths[idx] for idx in run), min)
        next_depths = [
            *accumulate((shared_depths[idx + 1] for idx in reversed(run)), min)
        ][::-1]
        for idx, prev_depth, next_depth in zip(run, prev_depths, next_depths):
            block = blocks[idx]
            if block not in labels:
                continue
            if label_at(prev_idx) is label_at(next_idx):
                labels[block] = label_at(prev_idx)
            elif in_article:
                bad_depth = (
                    prev_depth if label_at(prev_idx) is Label.BAD else next_depth
                )
                is_nearer_bad = bad_depth > max(
                    min(prev_depth, next_depth), article_depth
                )
                in_bad_container = is_nearer_bad and _is_direct_body_block(
                    block, bad_depth
                )
                labels[block] = Label.BAD if in_bad_container else Label.GOOD
            elif prev_depth != next_depth:
                labels[block] = label_at(
                    prev_idx if prev_depth > next_depth else next_idx
                )
            else:
                good_idx = prev_idx if label_at(prev_idx) is Label.GOOD else next_idx
                is_content_heading = (
                    block.element.tag in HEADINGS and good_idx == next_idx
                )
                has_same_tag = (
                    block.element.tag == blocks[good_idx].element.tag != "div"
                )
                should_keep = (
                    labels[block] is Label.LIKELY or is_content_heading or has_same_tag
                )
                labels[block] = Label.GOOD if should_keep else Label.BAD


def _is_direct_body_block(block: Block, depth: int) -> bool:
    """Return whether a block is directly inside the element at ``depth`` and is not an ``h1``."""
    return block.element.depth - depth <= 1 and block.element.tag != "h1"
