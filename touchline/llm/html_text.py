"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decaying weights.
A container's score is penalized by its link density. The highest-scoring container is selected, together with any
siblings that appear to be part of the same content.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import filterfalse
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.llm.tasks import ship_library, slice_bounds

# Fraction of a paragraph's score propagated to its parent, its grandparent and so on.
ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonus for a container marked as content. Unless it is the page's only article, the bonus is capped at three
# times its base score, so that a tag or class name alone cannot get it selected.
CONTENT_BONUS, BONUS_PER_POINT = 25, 3
# Thresholds for including a sibling: a fraction of the best container's score, and an absolute minimum.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
SIBLING_LINK_DENSITY = 0.5
MENU_LINK_DENSITY = 0.75
# Maximum length at which a paragraph containing a link is treated as a possible author byline.
BYLINE_CHARS = 60

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "caption",
    "figcaption",
    "address",
    "summary",
}
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: group for group in ({"dd", "dt"}, {"td", "th"}, _HEADING_TAGS) for tag in group
}
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
# Matched against individual words in class names and ids.
_BOILERPLATE_WORD = re.compile(
    r"ads?|adsense|advert\w*|announcements?|aside|banner|breadcrumbs?|comments?|commentlist|consent|cookie\w*"
    r"|copyright|disclaimer|disqus|foot(?:er)?|gdpr|header|login|masthead|menu\w*|modal|nav|navbar|navigation"
    r"|newsletter|notices?|overlay|pager|pagination|popup|promo\w*|recommended|related|repl(?:y|ies)|respond|share"
    r"|sharing|side(?:bar)?|signup|social|sponsor\w*|subscribe|toolbar|topbar|trending|widgets?"
)
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Modifiers such as has-sidebar or tag-cookies describe a property of an element, not its role.
_MODIFIER_NAME = re.compile(r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: Self | None = None
    names: str = ""
    block: Self | None = None
    article: Self | None = None
    in_link: bool = False
    unseen: bool = False
    furniture: bool = False
    bonus: float = 0
    points: float = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0

    def lineage(self) -> Iterator[Self]:
        element = self
        while element:
            yield element
            element = element.parent

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 1

    @property
    def score(self) -> float:
        return (self.points + self.bonus) * (1 - self.link_density)


class _Paragraph(NamedTuple):
    owner: _Element
    text: str
    link_chars: int
    links: int


class _PageParser(HTMLParser):
    """Parse a page into ``elements`` (parents first) and ``paragraphs`` (text runs between block-level tags)."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self._open = root = _Element("")
        root.block = root
        self.elements, self.paragraphs = [root], []
        self._open_tags = Counter()
        self._words = []
        self._link_texts = []
        self.feed(_OVERLONG_NUMBER.sub(r"&#\1", html))
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        self._end_paragraph()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._in_unseen_tag():
            self._end_paragraph()
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._open.block.tag)
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open = _create_element(
                tag, {name: value or "" for name, value in attrs}, self._open
            )
            self._open_tags[tag] += 1
            self.elements.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and (self._open_tags[tag] or not self._open.unseen):
            self._end_paragraph()
        while self._open_tags[tag]:
            closed, self._open = self._open, self._open.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open.unseen:
            self._words.append(data)
            if self._open.in_link:
                self._link_texts.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def _in_unseen_tag(self) -> bool:
        return self._open.unseen and any(self._open_tags[tag] for tag in _NON_TEXT_TAGS)

    def _end_paragraph(self) -> None:
        if text := " ".join("".join(self._words).split()):
            link_chars = min(
                len(" ".join(" ".join(self._link_texts).split())), len(text)
            )
            self.paragraphs.append(
                _Paragraph(self._open.block, text, link_chars, len(self._link_texts))
            )
        self._words, self._link_texts = [], []


def _create_element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
    """Create an element and classify it by its tag and attributes."""
    element = _Element(
        tag,
        parent,
        attributes.get("class", ""),
        parent.block,
        parent.article,
        parent.in_link,
    )
    element.in_link |= tag == "a" and "href" in attributes
    element.unseen = parent.unseen or tag in _NON_TEXT_TAGS
    hints = {tag} & _BOILERPLATE_TAGS
    if tag in ("article", "main"):
        element.bonus = CONTENT_BONUS
    if attributes and tag not in ("html", "body", "main"):
        names = filterfalse(
            _MODIFIER_NAME.search, [*element.names.split(), attributes.get("id", "")]
        )
        words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
        if tag not in _HEADING_TAGS and parent.block.tag != "pre":
            hints |= (
                set(filter(_BOILERPLATE_WORD.fullmatch, words))
                | {attributes.get("role")} & _BOILERPLATE_ROLES
            )
        if _CONTENT_WORDS & (words | {attributes.get("role")}):
            element.bonus = CONTENT_BONUS
        element.unseen |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )

    # Within an article, a header holds the title and is kept, while a nested article is treated as a reader comment.
    element.furniture = bool(
        hints - {"header"} | {tag} & {"article"} if parent.article else hints
    )
    if tag in _BLOCK_TAGS:
        element.block = element
    else:
        element.unseen |= element.furniture
    if tag == "article":
        element.article = element
    return element


def _accumulate_text_stats(
    elements: list[_Element], paragraphs: Iterable[_Paragraph]
) -> None:
    """Recompute each element's character and link counts from the given paragraphs in its subtree."""
    for element in elements:
        element.chars = element.link_chars = element.links = 0
    for owner, text, link_chars, links in paragraphs:
        owner.chars += len(text)
        owner.link_chars += link_chars
        owner.links += links
    for element in elements[:0:-1]:
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.links += element.links


def _find_descendants(
    elements: list[_Element], roots: Iterable[_Element]
) -> set[_Element]:
    descendants = set(roots)
    for element in elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _find_elements_containing(elements: list[_Element], tag: str) -> set[_Element]:
    ancestors = set()
    for element in reversed(elements):
        if element.tag == tag or element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _detect_unmarked_posts(page: _PageParser) -> list[_Element]:
    """Detect unmarked comments and teasers: siblings with the same structure, each with a linked byline and text."""
    byline_containers = set()
    children = defaultdict(list)
    for owner, text, _, links in page.paragraphs:
        if (
            links
            and len(text) <= BYLINE_CHARS
            and owner.tag not in _HEADING_TAGS
            and not owner.article
        ):
            byline_containers |= {owner, owner.parent}
    for element in page.elements:
        children[element.parent].append((element.tag, element.names))
    by_structure = defaultdict(list)
    for element in page.elements:
        if (
            element in byline_containers
            and element.tag in ("div", "li")
            and element.link_density < SIBLING_LINK_DENSITY
        ):
            if any(tag in _BLOCK_TAGS for tag, _ in children[element]):
                by_structure[
                    element.parent, element.names, *dict.fromkeys(children[element])
                ].append(element)
    return [
        element
        for group in by_structure.values()
        if len(group) > 1
        for element in group
    ]


def _remove_boilerplate(page: _PageParser) -> list[_Paragraph]:
    """Drop paragraphs in menus, sidebars and other boilerplate, except forms or layouts wrapping the main content."""
    _accumulate_text_stats(page.elements, page.paragraphs)
    article_candidates = _find_elements_containing(
        page.elements, "h1"
    ) & _find_elements_containing(page.elements, "p")
    wrappers = _find_elements_containing(page.elements, "main") | {
        element
        for element in article_candidates
        if element and 2 * element.chars > page.elements[0].chars
    }
    boilerplate = (
        element
        for element in page.elements
        if element.furniture
        and (element not in wrappers or element.tag in _BOILERPLATE_TAGS - {"form"})
    )
    excluded = _find_descendants(
        page.elements, [*boilerplate, *_detect_unmarked_posts(page)]
    )
    return [
        paragraph for paragraph in page.paragraphs if paragraph.owner not in excluded
    ]


def _find_best_container(
    elements: list[_Element], paragraphs: list[_Paragraph]
) -> _Element | None:
    _accumulate_text_stats(elements, paragraphs)
    for owner, text, _, _ in paragraphs:
        points = 1 + sum(map(text.count, ",，、،")) + min(len(text) / 100, 3)
        container = owner.parent if owner.tag in _PARAGRAPH_TAGS else owner
        for weight, ancestor in zip(ANCESTOR_SHARES, container.lineage()):
            ancestor.points += weight * points
    articles = [
        element for element in elements if element.tag == "article" and element.chars
    ]
    for element in elements:
        if [element] != articles:
            element.bonus = min(element.bonus, BONUS_PER_POINT * element.points)
    best = max(elements, key=lambda element: element.score)
    return best if best.score > 0 else None


def _expand_to_siblings(elements: list[_Element], best: _Element) -> list[_Element]:
    """Expand the best container to its article and any wrappers with no extra text, then add related siblings."""
    container = best.article or best
    while container.parent and container.parent.chars == container.chars:
        container = container.parent
    max_subtree_score = {
        element: element.points * (1 - element.link_density) for element in elements
    }
    for element in elements[:0:-1]:
        max_subtree_score[element.parent] = max(
            max_subtree_score[element.parent], max_subtree_score[element]
        )

    def is_content(sibling: _Element) -> bool:
        same_tag = sibling.tag == container.tag
        same_markup = same_tag and (
            container.tag == "section" or sibling.names == container.names != ""
        )
        meets_threshold = max_subtree_score[sibling] >= max(
            SIBLING_POINTS, SIBLING_SHARE * best.score
        )
        # An explicit <article> marks the content boundary, so apply a stricter rule to its siblings.
        is_eligible = (
            meets_threshold and same_tag
            if best.article
            else meets_threshold or sibling.tag in _PARAGRAPH_TAGS
        )
        return (
            is_eligible or same_markup or sibling.tag == "h1"
        ) and sibling.link_density < SIBLING_LINK_DENSITY

    return [
        element
        for element in elements
        if element is container
        or element.parent is container.parent
        and is_content(element)
    ]


def main_text(html: str) -> str:
    """Return the paragraphs of a page's main content in document order, joined by single spaces."""
    page = _PageParser(html)
    paragraphs = _remove_boilerplate(page)
    if not (best := _find_best_container(page.elements, paragraphs)):
        return ""
    menus = {
        element
        for element in page.elements
        if element.links > 1
        and element.link_density > MENU_LINK_DENSITY
        and element.tag not in _PARAGRAPH_TAGS
    }
    content_elements = _find_descendants(
        page.elements, _expand_to_siblings(page.elements, best)
    )
    content_elements -= _find_descendants(page.elements, menus - set(best.lineage()))
    return " ".join(
        paragraph.text
        for paragraph in paragraphs
        if paragraph.owner in content_elements
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text``: the main content, without boilerplate, markup or reader comments.

    Character entities are decoded and whitespace is collapsed. No shuffle is required. Malformed HTML is parsed much
    as a browser would parse it, with no limit on length or depth. Score ties resolve to the first container.

    A page that is null, empty, or only links and boilerplate yields an empty string. Rows are processed independently.
    Other columns pass through, nulls included, but an existing ``text`` is overwritten. Empty input yields no rows.
    """

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        chunks = (
            html[row_slice].fill_null("").to_pylist()
            for row_slice in slice_bounds(html)
        )
        texts = [pa.array(map(main_text, chunk), pa.string()) for chunk in chunks]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    ship_library(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf("html")).drop("html")
