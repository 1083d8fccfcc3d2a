"""Features for classifying a block as main content: its page region and its shape features."""

import math
import re
from collections import Counter
from enum import IntEnum

import numpy as np

from threadlake.llm.html_blocks import Block, Element


class PageRegion(IntEnum):
    """A page region declared by markup. When regions are nested, the highest value applies."""

    UNMARKED = 0
    OUTSIDE = 1
    CONTENT = 2
    ARTICLE = 3
    FURNITURE = 4


# Tags and role, class and id keywords that sites use to mark page regions.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer disqus foot footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())

ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class prefixes that describe an element's state or topic, not its region (e.g. "has-sidebar").
DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
NOTICE_PHRASES = ("©", "all rights reserved", "cookies", "privacy policy", "terms of")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}

SHAPE_FEATURE_NAMES = (
    "bias",
    "links",
    "length",
    "sentence",
    "paragraph",
    "heading",
    "central",
    "notice",
)


def describe(
    blocks: list[Block], elements: list[Element]
) -> tuple[list[PageRegion], np.ndarray]:
    """Return each block's page region and its feature row, in `SHAPE_FEATURE_NAMES` order."""
    text_lengths = _non_link_length_by_element(blocks, elements)
    region_by_element = _assign_regions(elements, text_lengths)
    regions = [region_by_element[block.holder] for block in blocks]
    if main_region := _find_main_region(blocks, regions):
        regions = [
            PageRegion.OUTSIDE if region < main_region else region for region in regions
        ]
    candidates = [
        block
        for block, region in zip(blocks, regions)
        if region != PageRegion.FURNITURE
    ]
    main_elements = _main_container_elements(candidates, elements)
    features = [
        _shape_features(block, block.holder in main_elements) for block in blocks
    ]
    return regions, np.array(features, float).reshape(
        len(blocks), len(SHAPE_FEATURE_NAMES)
    )


def _find_main_region(
    blocks: list[Block], regions: list[PageRegion]
) -> PageRegion | None:
    """Return the declared region, if any, with an <h1> or too much non-link text to be a teaser."""
    text_lengths = Counter()
    regions_with_title = set()
    for block, region in zip(blocks, regions):
        text_lengths[region] += _non_link_length(block)
        if block.holder.block.tag == "h1":
            regions_with_title.add(region)
    threshold = (text_lengths.total() - text_lengths[PageRegion.FURNITURE]) / 4
    candidates = (PageRegion.ARTICLE, PageRegion.CONTENT)
    return next(
        (
            region
            for region in candidates
            if region in regions_with_title or text_lengths[region] > threshold
        ),
        None,
    )


def _shape_features(block: Block, in_main_container: bool) -> tuple[float, ...]:
    text, tag = block.text, block.holder.block.tag
    short_text = text.lower() if len(text) < 300 else ""
    return (
        1.0,
        block.link_share,
        min(math.log(len(text) / 60), 2.0) / 2,
        text[-1] in '.!?…"”。',
        tag in TEXT_TAGS and tag not in HEADING_TAGS,
        tag in HEADING_TAGS,
        in_main_container,
        any(phrase in short_text for phrase in NOTICE_PHRASES),
    )


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _non_link_length_by_element(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, float]:
    text_lengths = dict.fromkeys(elements, 0.0)
    for block in blocks:
        text_lengths[block.holder] += _non_link_length(block)
    for element in elements[:0:-1]:
        text_lengths[element.parent] += text_lengths[element]
    return text_lengths


def _assign_regions(
    elements: list[Element], text_lengths: dict[Element, float]
) -> dict[Element, PageRegion]:
    root, content_ancestors = elements[0], set()
    for element in elements[:0:-1]:
        if element in content_ancestors or element.tag in ("h1", "main"):
            content_ancestors.add(element.parent)
    regions = {root: PageRegion.UNMARKED}
    for element in elements[1:]:
        parent_region = regions[element.parent]
        region = _declared_region(element)
        if region == PageRegion.FURNITURE and element in content_ancestors:
            # An article's own header and a page-wide form or layout wrapper are not boilerplate.
            is_wrapper = (
                element.tag in ("div", "form")
                and text_lengths[element] > 0.6 * text_lengths[root]
            )
            is_header = "header" in {element.tag, *_attribute_words(element.attributes)}
            if is_wrapper or (is_header and parent_region >= PageRegion.CONTENT):
                region = PageRegion.UNMARKED
        regions[element] = max(region, parent_region)
    return regions


def _declared_region(element: Element) -> PageRegion:
    words = _attribute_words(element.attributes) if element.attributes else frozenset()
    if element.tag == "main":
        return PageRegion.CONTENT
    if element.tag in BOILERPLATE_TAGS or (
        words & BOILERPLATE_WORDS and element.tag not in HEADING_TAGS
    ):
        return PageRegion.FURNITURE
    if element.tag == "article":
        return PageRegion.ARTICLE
    return PageRegion.CONTENT if words & CONTENT_WORDS else PageRegion.UNMARKED


def _attribute_words(attributes: dict[str, str | None]) -> frozenset[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "itemprop", "role")
    )
    structural_names = (
        name for name in names.split() if not name.startswith(DESCRIPTIVE_PREFIXES)
    )
    return frozenset(
        word.lower()
        for name in structural_names
        for word in ATTRIBUTE_WORD_PATTERN.findall(name)
    )


def _main_container_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return the container with the most non-link text in child paragraphs, and its descendants."""
    scores: Counter[Element] = Counter()
    for block in blocks:
        block_element = block.holder.block
        scores[block_element.parent or block_element] += _non_link_length(block) * (
            1.0 if block_element.tag in TEXT_TAGS else 0.3
        )
    main_elements = {container for container, _ in scores.most_common(1)}
    for element in elements:
        if element.parent in main_elements:
            main_elements.add(element)
    return main_elements
