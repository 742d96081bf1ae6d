"""Classify page regions as article content or boilerplate based on their markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

from studyflow.llm.html_blocks import HEADINGS, Block, Element, Page

MAIN_AREA, ARTICLE = 1, 2

# Tags, ARIA roles and class or id words that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disclaimer disqus footer gdpr header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo recommended related replies reply"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Tags to keep inside an article, section or table header.
_TITLE_TAGS = HEADINGS | {"th"}
# Classes that describe an article or its layout, such as "tag-social" or "has-sidebar".
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:tag|category)-\S*|\b(?:has|no|with|without)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Whole-block labels for adverts and comment sections, in English, French, German and Spanish.
_ADVERT_LABEL = re.compile(
    r"advertisement|sponsored|publicité|anzeige|publicidad", re.IGNORECASE
)
_COMMENT_SECTION_HEADING = re.compile(
    r"(?:(?:\d+ |reader )?(?:comments|commentaires|kommentare|comentarios)(?: \(\d+\))?"
    r"|\d+ (?:comment|repl(?:y|ies)|responses?)|leave a (?:comment|reply)):?",
    re.IGNORECASE,
)


def rank_regions(page: Page) -> dict[Element, int]:
    """Map each element to its enclosing region: ``ARTICLE``, ``MAIN_AREA`` or 0 for neither."""
    ranks = {page.elements[0]: 0}
    for element in page.elements[1:]:
        ranks[element] = max(ranks[element.parent], _region_rank(element))
    return ranks


def find_candidate_blocks(page: Page, ranks: dict[Element, int]) -> list[Block]:
    """Return the blocks that are not marked as boilerplate, comments or advert labels."""
    boilerplate = _find_boilerplate(page, ranks)
    comments = set(_find_comment_blocks(page))
    return [
        block
        for block in page.blocks
        if not boilerplate.issuperset(block.carriers)
        and block not in comments
        and (block.element.tag == "h1" or not _ADVERT_LABEL.fullmatch(block.text))
    ]


def count_subtree_chars(page: Page, blocks: Iterable[Block]) -> Counter[Element]:
    """Count the characters of ``blocks`` in each element's subtree."""
    char_counts: Counter[Element] = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(page.elements[1:]):
        char_counts[element.parent] += char_counts[element]
    return char_counts


def get_class_and_id_words(element: Element) -> set[str]:
    """Return the words in an element's class and id that may indicate its purpose."""
    if not element.attributes or element.tag in ("html", "body", "main"):
        return set()
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    return {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    }


def _find_boilerplate(page: Page, ranks: dict[Element, int]) -> set[Element]:
    """Find the elements marked up as boilerplate, including their descendants."""
    char_counts = count_subtree_chars(page, page.blocks)
    content_containers = _with_ancestors(
        page, (e for e in page.elements if e.tag == "h1" or _region_rank(e))
    )
    boilerplate = _find_secondary_articles(page)
    article_headers = set()
    for element in page.elements[1:]:
        if element.parent in article_headers and (
            _is_header(element) or not _is_boilerplate(element)
        ):
            if element.tag not in _TITLE_TAGS:
                article_headers.add(element)
        elif element.parent in boilerplate or element.parent in article_headers:
            boilerplate.add(element)
        elif _is_boilerplate(element):
            # Some sites wrap the whole page in a form, or in an element named after its sidebar.
            wraps_page = (
                element in content_containers
                and 2 * char_counts[element] > char_counts[page.elements[0]]
            )
            if wraps_page and not _is_comment_section(element):
                continue
            in_article = (
                ranks[element] or get_class_and_id_words(element) & _ARTICLE_WORDS
            )
            (
                article_headers if in_article and _is_header(element) else boilerplate
            ).add(element)
    return boilerplate | article_headers


def _find_secondary_articles(page: Page) -> set[Element]:
    """Find teasers and comments: articles without a headline, when another article has one."""
    articles = {
        element for element in page.elements if _region_rank(element) == ARTICLE
    }
    primary_articles = articles & _with_ancestors(
        page, (e for e in page.elements if e.tag == "h1")
    )
    return articles - primary_articles if primary_articles else set()


def _with_ancestors(page: Page, elements: Iterable[Element]) -> set[Element]:
    """Return the elements and their ancestors, stopping before any comment section."""
    result = set(elements)
    for element in reversed(page.elements[1:]):
        if element in result and not _is_comment_section(element.parent):
            result.add(element.parent)
    return result


def _find_comment_blocks(page: Page) -> Iterator[Block]:
    """Yield each heading such as "3 Comments" and its section's blocks within the same parent."""
    heading = None
    for block in page.blocks:
        tag = block.element.tag
        if heading and (
            block.shared_depth < heading.depth - 1
            or _is_same_or_higher_heading(tag, heading.tag)
        ):
            heading = None
        if (
            not heading
            and tag in HEADINGS - {"h1"}
            and _COMMENT_SECTION_HEADING.fullmatch(block.text)
        ):
            heading = block.element
        if heading:
            yield block


def _is_same_or_higher_heading(tag: str, heading_tag: str) -> bool:
    return tag in HEADINGS and tag <= heading_tag


def _region_rank(element: Element) -> int:
    role = element.attributes.get("role", element.tag)
    return ARTICLE if role == "article" else MAIN_AREA if role == "main" else 0


def _is_boilerplate(element: Element) -> bool:
    return (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
        or element.box.tag not in HEADINGS
        and not _BOILERPLATE_WORDS.isdisjoint(get_class_and_id_words(element))
    )


def _is_header(element: Element) -> bool:
    """Return whether an element is a header with no other boilerplate marker, such as "menu"."""
    return (get_class_and_id_words(element) | {element.tag}) & _BOILERPLATE_WORDS == {
        "header"
    }


def _is_comment_section(element: Element) -> bool:
    """Detect reader comments, which often use article markup and can be longer than the article."""
    return not get_class_and_id_words(element).isdisjoint(
        ("comment", "comments", "replies")
    )
