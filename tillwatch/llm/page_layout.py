"""Detect a page's main content, headline and boilerplate as features for the block classifier."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from itertools import dropwhile, takewhile

from tillwatch.llm.html_blocks import Block, Element, Page

TYPICAL_LENGTH = 80
SENTENCE_ENDS = tuple('.!?…。！？"”»')
# Tags that group text blocks, as opposed to forming a block themselves.
CONTAINER_TAGS = frozenset(
    ["article", "body", "center", "div", "html", "main", "section", "table", "td"]
)
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# Tags and class/id/role keywords that commonly indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert author banner breadcrumb breadcrumbs byline "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr legal login masthead menu meta modal nav navbar navigation newsletter notice "
    "outbrain pager pagination popup promo promotion recommended related replies reply respond search share sharing "
    "side sidebar signup social sponsor sponsored subscribe taboola tags toolbar topbar trending widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes that describe an element's topic or context rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)-\S+|\b(?:has|no|with|without)[-_]\S+"
)

# Body scoring: the fraction of prose credited to a container's parent, and the bonus for containing the lead paragraph.
_PARENT_SHARE = 0.4
_LEAD_BONUS = 7
_MAX_CONTAINER_DISTANCE = 8


class _ElementRole(IntEnum):
    """Element role inferred from markup. Descendants inherit the highest value."""

    UNMARKED = 0
    CONTENT = 1
    HEADER = 2
    FURNITURE = 3


class Layout:
    """Detected page layout.

    `body` is the set of main content elements, `is_declared` indicates whether the body is explicitly
    marked up as an article, and `headline` is the headline element, if any.
    """

    def __init__(self, page: Page):
        self._parts = roles = _parts(page)
        candidate_blocks = [
            block
            for block in page.blocks
            if roles[block.element] < _ElementRole.FURNITURE
        ]
        article = _find_declared_body(page, roles, candidate_blocks)
        self.is_declared = article is not None
        self.body = (
            {article} if article else _find_densest_body(page, roles, candidate_blocks)
        )
        self._is_whole_page = any(
            element.tag in ("html", "body") for element in self.body
        )
        for element in page.elements:
            if element.parent in self.body:
                self.body.add(element)
        elements = (block.element for block in candidate_blocks)
        before_body = takewhile(
            lambda element: element not in self.body or element.tag == "h1", elements
        )
        self.headline = next(
            (element for element in reversed(list(before_body)) if element.tag == "h1"),
            None,
        )

    def is_furniture(self, element: Element) -> bool:
        """Return whether markup identifies an element as boilerplate. Headings in the body's own header are exempt."""
        is_title = (
            element in self.body
            and element.tag in _HEADINGS
            and not self._is_whole_page
        )
        return self._parts[element] > (
            _ElementRole.HEADER if is_title else _ElementRole.CONTENT
        )


def _parts(page: Page) -> dict[Element | None, _ElementRole]:
    """Map each element to its own or inherited role.

    Header and boilerplate roles are ignored on wrappers that contain the headline and most of the text.
    """
    prose = _sum_over_subtrees(page, _prose_by_element(page.blocks))
    landmarks = _sum_over_subtrees(
        page, Counter(node for node in page.elements if node.tag in ("h1", "main"))
    )
    roles: dict[Element | None, _ElementRole] = {None: _ElementRole.UNMARKED}
    for element in page.elements:
        role = _classify_element(element)
        if role > _ElementRole.CONTENT and landmarks[element]:
            is_wrapper = (
                element.tag in ("form", *CONTAINER_TAGS)
                and 2 * prose[element] > prose[page.elements[0]]
            )
            role = _ElementRole.UNMARKED if is_wrapper or _is_article(element) else role
        roles[element] = max(roles[element.parent], role)
    return roles


def _find_declared_body(
    page: Page, roles: dict[Element | None, _ElementRole], blocks: list[Block]
) -> Element | None:
    """Return the article containing the headline, falling back to the one with the most prose.

    Returns None if there are no articles, or if they are all teasers next to a longer text.
    """
    prose = _sum_over_subtrees(page, _prose_by_element(blocks))
    headlines = _sum_over_subtrees(
        page, Counter(block.element for block in blocks if block.element.tag == "h1")
    )
    articles = [
        element
        for element in page.elements
        if _is_article(element) and roles[element] <= _ElementRole.CONTENT
    ]
    best = max(
        articles,
        key=lambda element: (headlines[element] > 0, prose[element]),
        default=None,
    )
    is_only_candidate = len(articles) == 1 and not headlines
    return (
        best
        if headlines[best]
        or is_only_candidate
        or 4 * prose[best] > prose[page.elements[0]]
        else None
    )


def _find_densest_body(
    page: Page, roles: dict[Element | None, _ElementRole], blocks: list[Block]
) -> set[Element]:
    """Return the selector-path group with the most prose in its nearby descendants.

    Groups containing the lead paragraph (the first prose block after a headline) get a score bonus.
    """
    content_blocks = [
        block for block in blocks if roles[block.element] <= _ElementRole.CONTENT
    ]
    groups = _group_by_selector_path(page)
    scores = Counter({page.elements[0]: 0})
    for element, length in _prose_by_element(content_blocks).items():
        container = element
        while (
            container.tag not in CONTAINER_TAGS
            and element.depth - container.depth < _MAX_CONTAINER_DISTANCE
        ):
            container = container.parent
        scores[groups[container]] += length
        if container.parent and container.parent.tag not in ("html", "body"):
            # Treat a `div` with direct text and no attributes as a regular paragraph.
            is_paragraph = element.tag == "div" and not element.attributes
            scores[groups[container.parent]] += length * (
                1 if is_paragraph else _PARENT_SHARE
            )

    after_headline = dropwhile(lambda block: block.element.tag != "h1", content_blocks)
    lead = next(
        (block.element for block in after_headline if _is_prose_block(block)), None
    )
    lead_groups = {
        groups.get(element) for element in _sum_over_subtrees(page, Counter([lead]))
    }
    bonuses = {
        group: (_classify_element(group) == _ElementRole.CONTENT)
        + _LEAD_BONUS * (group in lead_groups)
        for group in scores
    }
    best = max(scores, key=lambda group: scores[group] * (1 + bonuses[group]))
    return {element for element in page.elements if groups[element] is best}


def _group_by_selector_path(page: Page) -> dict[Element, Element]:
    """Map each element to the first element with the same tag and class path, grouping sections of one text.

    Elements containing a headline are never grouped, nor are `div` elements or table cells without a class.
    """
    headlines = _sum_over_subtrees(
        page, Counter(element for element in page.elements if element.tag == "h1")
    )
    groups, first_by_path = {}, {}
    for element in page.elements:
        class_names = element.attributes.get("class")
        is_unique = (
            element in headlines or not class_names and element.tag in ("div", "td")
        )
        path = groups.get(element.parent), element.tag, class_names
        groups[element] = (
            element if is_unique else first_by_path.setdefault(path, element)
        )
    return groups


def _is_prose_block(block: Block) -> bool:
    is_prose = block.text.endswith(SENTENCE_ENDS) or len(block.text) > TYPICAL_LENGTH
    return is_prose and block.link_share < 0.5 and block.element.tag not in _HEADINGS


def _prose_by_element(blocks: list[Block]) -> Counter:
    lengths = Counter()
    for block in blocks:
        lengths[block.element] += block.prose
    return lengths


def _sum_over_subtrees(page: Page, counts: Counter) -> Counter:
    totals = counts.copy()
    for element in reversed(page.elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _classify_element(element: Element) -> _ElementRole:
    get_attr = element.attributes.get
    return _classify_markup(
        element.tag,
        f"{get_attr('class', '')} {get_attr('id', '')} {get_attr('role', '')}",
    )


@lru_cache(maxsize=4096)
def _classify_markup(tag: str, names: str) -> _ElementRole:
    if tag in ("html", "body"):
        return _ElementRole.UNMARKED
    words = {
        word.lower()
        for word in _NAME_WORD.findall(
            f"{tag} {_MODIFIER_CLASS_PATTERN.sub('', names)}"
        )
    }
    if tag != "main" and (tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS):
        return _ElementRole.FURNITURE
    if "header" in words:
        return _ElementRole.HEADER
    return _ElementRole.CONTENT if words & _CONTENT_WORDS else _ElementRole.UNMARKED
