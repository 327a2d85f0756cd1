"""Per-block features for the content extraction model: DOM ancestors, text and page position."""

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass

from skyledger.llm.crf import ChainItem
from skyledger.llm.html_blocks import CONTENT_ROLES, Block, Element

# CRF link types: the structural relationship between a block and the previous block.
FIRST, SIBLINGS, NESTED, COUSINS, APART, EDGE_OF_STORY = range(LINK_KINDS := 6)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text formatting elements, as opposed to layout containers.
_TEXT_TAGS = HEADING_TAGS.union(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_BOILERPLATE_PATTERN = re.compile(
    "©|cookie|rights reserved|subscribe|newsletter|advertis|sponsor|sign up|log in|comment|reply"
    "|related|read more|share|privacy"
)


@dataclass(frozen=True)
class _PageOutline:
    """Page-level structure used to compute block features.

    Attributes:
        headline: Index of the headline block, or None if the page has no headline.
        story: Smallest element containing the headline and the first body text after it.
        opening: Container of that first body text.
        densest: Container with the most text. Also used as ``story`` and ``opening`` when the page
            has no headline.
        frame: Article wrappers, whose roles do not indicate boilerplate.
        declared: Content roles used on the page.
    """

    headline: int | None
    story: Element
    opening: Element
    densest: Element
    frame: Set[Element]
    declared: list[str]


def extract_block_features(title: str, blocks: list[Block]) -> list[ChainItem]:
    """Return each block's features and the type of its link to the previous block."""
    if not blocks:
        return []
    containers = _find_block_containers(blocks)
    outline = _build_outline(title, blocks, containers)
    chain = []
    previous = None
    for index, (block, container) in enumerate(zip(blocks, containers)):
        features = _text_features(block) + _markup_features(
            index, block, container, outline
        )
        is_boundary = index in (outline.story.first, outline.story.end)
        link_type = (
            EDGE_OF_STORY if is_boundary else _classify_link(previous, container)
        )
        chain.append(([*features, f"page size={min(len(blocks), 4)}"], link_type))
        previous = container
    return chain


def _markup_features(
    index: int, block: Block, box: Element, outline: _PageOutline
) -> list[str]:
    element = block.element
    headline = outline.headline
    article, densest = outline.story, outline.densest
    headline_side = (
        "none" if headline is None else (index > headline) - (index < headline)
    )
    densest_in_article = (
        "no headline" if headline is None else article.holds(densest.first)
    )
    position = f"{article.holds(index)},{densest.holds(index)},{densest_in_article}"
    no_boilerplate_role = _has_no_boilerplate_role(block, outline.frame)
    features = [
        f"tag={element.tag},{element is box}",
        f"tag={element.tag},{element is box},{position}",
        f"parent={element.parent and element.parent.tag},{element is box},{article.holds(index)}",
        f"place={position},{headline_side}",
        f"plain={no_boilerplate_role}",
        f"plain={no_boilerplate_role},{position}",
        f"own box={box is article},{box is densest},{element is box}",
        f"box size={position},{min(box.end - box.first, 5)}",
        f"like densest={_container_similarity(box, densest)},{headline_side}",
        f"like opening={_container_similarity(box, outline.opening)},{position}",
        *(f"name={name}" for name in box.names[:8]),
        *(f"outside={role}" for role in outline.declared if role not in element.roles),
    ]
    for role, ancestor in element.roles.items():
        features.append(f"under={ancestor.tag}")
        if role in CONTENT_ROLES or ancestor not in outline.frame:
            features.append(f"role={role}")
    return features


def _container_similarity(box: Element, other: Element) -> str:
    if box is other:
        return "same"
    if (box.tag, box.names, box.depth) != (other.tag, other.names, other.depth):
        return "unlike"
    return "same class" if box.names else "same tag"


def _text_features(block: Block) -> list[str]:
    text = block.text
    length_bucket = min(len(block.text).bit_length(), 10)
    link_density_bucket = int(4 * block.link_share + 0.9)
    ending = "word" if text[-1].isalnum() else "stop" if text[-1] in ".!?。" else "sign"
    features = [
        f"length={length_bucket}",
        f"links={link_density_bucket}",
        f"ending={ending}",
    ]
    if len(text) < 256 and _BOILERPLATE_PATTERN.search(text.lower()):
        features.append("stock phrase")
    return features


def _find_block_containers(blocks: list[Block]) -> list[Element]:
    """Return each block's layout container. Tables with only short cells are treated as text."""
    tables = [
        _find_enclosing_table(block.element) if len(block.text) < 128 else None
        for block in blocks
    ]
    cell_counts = Counter(filter(None, tables))
    parents = {
        table: table.parent
        for table in cell_counts
        if cell_counts[table] == table.end - table.first
    }
    return [
        _find_container(parents.get(table, block.element))
        for block, table in zip(blocks, tables)
    ]


def _find_enclosing_table(element: Element) -> Element | None:
    for tags in (("td", "th", "caption"), ("tr",), ("thead", "tbody", "tfoot")):
        if element.tag in tags:
            element = element.parent
    return element if element.tag == "table" else None


def _find_container(element: Element) -> Element:
    for _ in range(8):
        if element.tag not in _TEXT_TAGS or element.roles is not element.parent.roles:
            break
        element = element.parent
    return element


def _classify_link(previous: Element | None, box: Element) -> int:
    if previous is None:
        return FIRST
    if previous is box:
        return SIBLINGS
    if previous is box.parent or previous.parent is box:
        return NESTED
    return COUSINS if previous.parent is box.parent else APART


def _find_headline(title: str, blocks: list[Block]) -> int | None:
    """Return the block index of the most likely article headline, or None if none qualifies."""

    def score_heading(index: int) -> float:
        block = blocks[index]
        roles = block.element.roles.keys()
        length_ratio = len(block.text) / max(len(title), 1)
        matches_title = (
            bool(title)
            and length_ratio > 0.1
            and (block.text in title or title in block.text)
        )
        return (
            {"h1": 2, "h2": 1}.get(block.element.tag, 0)
            + 2 * matches_title * min(1.0, 2 * length_ratio)
            + (0.9 if roles & CONTENT_ROLES else -1.5 * ("header" in roles))
            - 0.9 * len(roles - CONTENT_ROLES - {"header"})
            - block.link_share / 2
        )

    headings = [
        index for index, block in enumerate(blocks) if block.element.tag in HEADING_TAGS
    ]
    best = max(headings, key=score_heading, default=None)
    return best if best is not None and score_heading(best) >= 1 else None


def _find_article_wrappers(blocks: list[Block], headline: int | None) -> set[Element]:
    """Return elements that wrap the article, so their role is uninformative (``class="with-sidebar"``)."""
    if headline is None:
        ancestors = blocks[len(blocks) // 2].element.roles.values()
        return {
            element
            for element in ancestors
            if element.end - element.first == len(blocks)
        }
    roles = blocks[headline].element.roles.items()
    return {
        element
        for role, element in roles
        if role != "header" or element.end - headline > 4
    }


def _has_no_boilerplate_role(block: Block, wrappers: Set[Element]) -> bool:
    roles = block.element.roles.items()
    return all(role in CONTENT_ROLES or element in wrappers for role, element in roles)


def _build_outline(
    title: str, blocks: list[Block], containers: list[Element]
) -> _PageOutline:
    headline = _find_headline(title, blocks)
    wrappers = _find_article_wrappers(blocks, headline)
    candidates = [
        index
        for index, block in enumerate(blocks)
        if _has_no_boilerplate_role(block, wrappers)
    ]
    declared_roles = {
        role for index in candidates for role in blocks[index].element.roles
    } & CONTENT_ROLES
    article = opening = densest = _find_densest_container(blocks, containers, wrappers)
    if headline is not None:
        body_indices = (
            index
            for index in candidates
            if blocks[index].link_share < 0.5
            and blocks[index].element.tag not in HEADING_TAGS
        )
        body_start = next(
            (index for index in body_indices if index > headline), headline
        )
        article = containers[headline]
        opening = containers[body_start]
        while not article.holds(body_start):
            article = article.parent
    return _PageOutline(
        headline, article, opening, densest, wrappers, sorted(declared_roles)
    )


def _find_densest_container(
    blocks: list[Block], containers: list[Element], wrappers: Set[Element]
) -> Element:
    """Return the container that directly holds the most text outside links and marked boilerplate."""
    scores = Counter()
    for block, container in zip(blocks, containers):
        weight = 1.0 if _has_no_boilerplate_role(block, wrappers) else 0.001
        scores[container] += weight * len(block.text) * (1 - block.link_share)
    return max(scores, key=scores.get)
