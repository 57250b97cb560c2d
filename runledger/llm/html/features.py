"""Extract named indicator features for each leaf block from its ancestors, text and position in the page."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from runledger.llm.html.blocks import Block, Element, Page

# Common names for page sections in tags, classes, ids and roles.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside author banner bio breadcrumb breadcrumbs "
    "byline comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus feedback foot footer gdpr header hidden legal login masthead menu meta modal nav navbar "
    "navigation newsletter notice overlay pager pagination popular popup promo promoted promotion rail recommended "
    "related replies reply respond responses search share sharing side sidebar signup skip social sponsor sponsored "
    "subscribe tags teaser toolbar topbar trending widget widgets".split()
)
_GROUPING_TAGS = frozenset("blockquote dl figure ol ul".split())
_CONTENT_TAGS = frozenset(["article", "main"])
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)

_SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""",
    re.IGNORECASE,
)
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden=.true"""
)
_SENTENCE_ENDS = tuple('.!?…。"”»')


class _AncestorContext(NamedTuple):
    """Block-level tags, boilerplate hints and a content flag accumulated from an element and its ancestors."""

    tags: frozenset[str] = frozenset()
    furniture: frozenset[str] = frozenset()
    is_content: bool = False


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block."""
    contexts = _build_ancestor_contexts(page)
    candidates = [
        block for block in page.blocks if not contexts[block.element].furniture
    ]
    container = _find_densest_container(candidates)
    core = _subtree_elements(container, page)
    core_tags = contexts[container].tags
    has_article = any("article" in contexts[block.element].tags for block in candidates)
    has_content = any(contexts[block.element].is_content for block in candidates)

    def classify_region(block: Block) -> str:
        _, boilerplate, is_content = contexts[block.element]
        return (
            "furniture"
            if boilerplate
            else (
                "core"
                if block.element in core
                else "content" if is_content else "loose"
            )
        )

    def build_features(block: Block, region: str, previous_region: str) -> list[str]:
        tags, boilerplate, is_content = contexts[block.element]
        tag = block.element.box.tag
        link_feature = f"links:{round(3 * block.link_share)}"
        return [
            f"tag:{tag}",
            *(f"within:{name}/{name in core_tags}" for name in tags),
            *(f"furniture:{name}" for name in boilerplate),
            f"place:{region}",
            f"place:{region}/{tag}",
            f"place:{region}/{link_feature}",
            f"place:{region}/after {previous_region}/last {block is page.blocks[-1]}",
            f"article:{has_article}/{'article' in tags}",
            f"content:{has_content}/{is_content}",
            f"headline:{tag == 'h1'}/{is_content or block.element in core}",
            link_feature,
            f"length:{min(len(block.text).bit_length(), 10)}",
            f"sentence:{block.text.endswith(_SENTENCE_ENDS)}",
            f"copyright:{'©' in block.text}/{region == 'core'}/{block is page.blocks[-1]}",
        ]

    regions = [classify_region(block) for block in page.blocks]
    return list(map(build_features, page.blocks, regions, ["start", *regions]))


def _build_ancestor_contexts(page: Page) -> dict[Element, _AncestorContext]:
    wrappers = _find_page_wrappers(page)
    contexts = {None: _AncestorContext()}
    for element in page.elements:
        context = contexts[element.parent]
        if element.box is element and element.tag not in context.tags:
            context = _AncestorContext(
                context.tags | {element.tag}, context.furniture, context.is_content
            )
        boilerplate, is_content = _extract_element_hints(element)
        if boilerplate and element not in wrappers:
            context = _AncestorContext(
                context.tags, context.furniture | boilerplate, context.is_content
            )
        elif is_content:
            context = _AncestorContext(context.tags, context.furniture, True)
        contexts[element] = context
    return contexts


def _extract_element_hints(element: Element) -> tuple[set[str], bool]:
    """Return the boilerplate hints in an element's tag and attributes, and whether it is marked as content."""
    boilerplate = {element.tag} & _BOILERPLATE_TAGS
    is_content = element.tag in _CONTENT_TAGS
    if element.attributes and element.tag not in ("html", "body"):
        words = {
            word.lower()
            for value in _SEMANTIC_ATTRIBUTE_PATTERN.findall(element.attributes)
            for word in _ATTRIBUTE_WORD_PATTERN.findall(value)
        }
        has_content_word = not words.isdisjoint(_CONTENT_WORDS)
        # If both the tag and attributes indicate content, other classes are just metadata such as author or tags.
        if not (is_content and has_content_word):
            boilerplate |= words & _BOILERPLATE_WORDS
        if _HIDDEN_PATTERN.search(element.attributes):
            boilerplate.add("hidden")
        is_content |= has_content_word
    return boilerplate, is_content


def _find_page_wrappers(page: Page) -> set[Element]:
    """Find elements that wrap an `h1` or `main` and most of the text, such as a form or `has-sidebar` container."""
    char_counts, ancestors = Counter(), set()
    for block in page.blocks:
        char_counts[block.element] += (
            _count_non_link_chars(block) if block.element.box.tag != "h1" else 0
        )
    for node in reversed(page.elements):
        char_counts[node.parent] += char_counts[node]
        if node.tag in ("h1", "main") or node in ancestors:
            ancestors.add(node.parent)
    return {
        node
        for node in ancestors
        if node and node.tag != "header" and char_counts[node] > char_counts[None] / 2
    }


def _find_densest_container(blocks: list[Block]) -> Element | None:
    """Find the element whose children have the most non-link text. Lists and quotes count towards their parent."""
    char_counts = Counter()
    for block in blocks:
        container = block.element.box.parent
        if container and container.tag in _GROUPING_TAGS:
            container = container.parent
        char_counts[container] += _count_non_link_chars(block)
    return max(char_counts, key=char_counts.get, default=None)


def _subtree_elements(container: Element | None, page: Page) -> set[Element | None]:
    subtree = {container}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
