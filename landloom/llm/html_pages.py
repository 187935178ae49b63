"""Parse a web page into a tree of hashed elements and extract its article without boilerplate."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass, field

import xxhash

# HTML tag categories.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style template textarea title".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    """blockquote caption dd dl dt figcaption figure hgroup li ol p pre section table tbody td tfoot
    th thead tr ul""".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    """address article aside center details dialog div fieldset footer form header main menu nav
    summary""".split()
)
# Start tag -> (open tags it implicitly closes, intervening tags that prevent the close).
IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["menu", "ol", "ul"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog foot footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination paywall
    popup promo recommended related replies reply respond share sharing sidebar signup social
    sponsor sponsored subscribe teaser toolbar topbar trending widget""".split()
)
BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*((reader )?comments?|replies|leave a \w+|related (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
# Keywords that mark a header as part of the article.
ARTICLE_WORDS = set("article content entry post story".split())

# Link density at which a block with two or more links is classified as a menu.
MENU_LINK_SHARE = 0.7
# Weight applied to the text of recurring elements when locating the article.
RECURRING_WEIGHT = 0.25

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. Its descendants occupy indices `start` + 1 to `end` (exclusive)."""

    tag: str
    parent: Element | None
    start: int
    end: int = 0
    role: str = ""
    classes: str = ""
    names: tuple[str, ...] = ()
    is_hidden: bool = False
    in_article: bool = False
    in_link: bool = False
    own_chars: int = 0
    chars: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)

    def holds(self, other: Element) -> bool:
        return self.start <= other.start < self.end

    def is_a(self, kind: str) -> bool:
        return kind in (self.tag, self.role)

    def is_like(self, other: Element) -> bool:
        return self.tag == other.tag and self.classes == other.classes


def digest(text: str) -> int:
    """Hash text to a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


class Page:
    """An HTML page, parsed leniently and in linear time even if the markup is malformed."""

    def __init__(self, source: str) -> None:
        self.elements = [Element("div", None, 0)]
        self._runs: list[tuple[Element, str] | None] = []
        self._current = self.elements[0]
        self._open: dict[str, list[Element]] = defaultdict(list)

        pos = 0
        while match := _MARKUP.search(source, pos):
            if match.start() > pos:
                self._add_text(source[pos : match.start()])
            closing_slash, tag, attributes = match.groups("")
            tag, pos = tag.lower(), match.end()
            if tag in ("br", "hr"):
                self._runs.append(None)
            elif closing_slash:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _END_TAG_PATTERNS[tag].search(source, pos).end()
                )
            elif tag not in VOID_TAGS and tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
        self._add_text(source[pos:])
        self._close(self.elements[0])

    def subtrees(self) -> list[int]:
        """Return the distinct hashes of non-empty blocks, covering tags and text, not attributes."""
        return list({element.digest for element in self.elements[1:]} - {0})

    def identity(self) -> int:
        """Return a deduplication key, so copies and versions of an article count as one page."""
        headlines = [
            e.digest
            for e in self.elements
            if e.tag == "h1" and e.in_article and e.chars
        ]
        return headlines[0] if headlines else digest(" ".join(self.article()))

    def article(
        self,
        recurring_hashes: Set[int] = frozenset(),
        template_hashes: Set[int] = frozenset(),
    ) -> list[str]:
        """Extract the article's text blocks.

        Subtrees in `template_hashes` (seen on most pages) are always removed. Those only in
        `recurring_hashes` (seen on several pages) are removed unless they are article prose, since
        articles may share a paragraph. Other boilerplate is detected from the markup.
        """
        removed = self._furniture()
        for element in self.elements[1:]:
            removed[element.start] |= (
                removed[element.parent.start] or element.digest in template_hashes
            )
        weights = self._weigh(removed, recurring_hashes)
        candidates = [element for element in self.elements if weights[element.start]]
        if not candidates:
            return []

        paragraph = self._typical_paragraph(candidates, weights)
        root, headline = self._find_article(candidates, weights, paragraph)
        for element in self.elements:
            if element is root or element is headline:
                continue
            is_template = element.digest in recurring_hashes and not (
                element.tag in PROSE_TAGS
                or element.is_like(paragraph)
                or any(
                    element.holds(target)
                    for target in (paragraph, headline or paragraph)
                )
            )
            removed[element.start] |= (
                not element.parent or removed[element.parent.start] or is_template
            )
        return list(self._blocks(removed))

    def _furniture(self) -> list[bool]:
        """Flag hidden elements, and boilerplate elements that do not contain the article."""
        mains = [
            element
            for element in self.elements
            if element.is_a("main") and element.chars
        ]
        has_heading = self._enclosing(e for e in self.elements if e.tag in HEADING_TAGS)
        has_headline = self._enclosing(e for e in self.elements if e.tag == "h1")
        has_article = self._enclosing(
            [*mains, *(e for e in has_headline if e.is_a("article"))]
        )
        boilerplate_sections = {
            heading.parent
            for heading in has_heading
            if heading.tag in HEADING_TAGS and heading.start == heading.parent.start + 1
            if BOILERPLATE_HEADING.fullmatch(" ".join(heading.parts))
        }

        def is_boilerplate(element: Element) -> bool:
            names = {element.tag, *element.names}
            is_article_header = element in has_heading and (
                element.in_article or names & ARTICLE_WORDS
            )
            has_boilerplate_marker = (
                element.tag in BOILERPLATE_TAGS
                or not names.isdisjoint(BOILERPLATE_WORDS)
                or "header" in names
                and not is_article_header
                or element.is_a("article")
                and element.parent.in_article
                or element in boilerplate_sections
            )
            is_outside_main = len(mains) == 1 and not (
                mains[0].holds(element) or element in has_headline
            )
            is_main_content = (
                element in has_headline and 2 * element.chars > self.elements[0].chars
            )
            is_suspect = (
                has_boilerplate_marker or is_outside_main and element.tag in BLOCK_TAGS
            )
            return (
                element.is_hidden
                or is_suspect
                and not (element in has_article or is_main_content)
            )

        return [False, *map(is_boilerplate, self.elements[1:])]

    @staticmethod
    def _enclosing(elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their ancestors."""
        visited = set()
        for element in elements:
            while element and element not in visited:
                visited.add(element)
                element = element.parent
        return visited

    def _weigh(self, removed: list[bool], recurring_hashes: Set[int]) -> list[float]:
        """Weight each element by its remaining text length. Marks menus in `removed` in place."""
        weights, chars, link_chars, link_counts = (
            [0] * len(self.elements) for _ in range(4)
        )
        for element in reversed(self.elements):
            idx = element.start
            weights[idx] += element.own_chars
            chars[idx] += element.own_chars
            link_chars[idx] += element.own_chars * element.in_link
            link_counts[idx] += element.tag == "a"
            if element.digest in recurring_hashes:
                weights[idx] = chars[idx] * RECURRING_WEIGHT
            if element.in_article and (
                element.tag == "p" or element.tag in HEADING_TAGS
            ):
                link_counts[idx] = link_chars[idx] = 0
            if element.parent and element.tag in BLOCK_TAGS:
                removed[idx] |= (
                    link_counts[idx] > 1
                    and link_chars[idx] >= MENU_LINK_SHARE * chars[idx]
                )
            if element.parent and not removed[idx]:
                for totals in (weights, chars, link_chars, link_counts):
                    totals[element.parent.start] += totals[idx]
        for element in self.elements[1:]:
            removed[element.start] |= removed[element.parent.start]
            weights[element.start] *= not removed[element.start]
        return weights

    def _typical_paragraph(
        self, candidates: list[Element], weights: list[float]
    ) -> Element:
        """Return the longest paragraph of the block whose child paragraphs have the most text."""
        inline_weights = {
            element: weights[element.start]
            for element in candidates
            if element.tag in BLOCK_TAGS
        }
        nearest_block = {None: None}
        child_blocks = defaultdict(list)
        for element in candidates:
            parent_block = nearest_block[element.parent]
            nearest_block[element] = (
                element if element in inline_weights else parent_block
            )
            if element in inline_weights:
                child_blocks[parent_block].append(element)
                if parent_block:
                    inline_weights[parent_block] -= weights[element.start]
        best_group = max(
            child_blocks.values(), key=lambda group: sum(map(inline_weights.get, group))
        )
        return max(best_group, key=inline_weights.get)

    def _find_article(
        self, candidates: list[Element], weights: list[float], paragraph: Element
    ) -> tuple[Element, Element | None]:
        """Return the article's root element and its headline, which may precede the root."""
        headlines = [element for element in candidates if element.tag == "h1"]
        preceding = [
            element for element in headlines if element.start <= paragraph.start
        ]
        headline = preceding[-1] if preceding else headlines[0] if headlines else None
        for target in (headline or paragraph, paragraph):
            if articles := [
                e for e in candidates if e.is_a("article") and e.holds(target)
            ]:
                return articles[0], headline

        root = paragraph.parent or paragraph
        while root.parent and (
            root.tag in PROSE_TAGS - {"section", "td"}
            or root.tag not in BLOCK_TAGS
            or not (
                root.holds(headline)
                if headline
                else 2 * weights[root.start] > weights[0]
            )
        ):
            root = root.parent
        containers = {
            e.parent for e in candidates if e.is_like(paragraph) and e.parent
        } - {root}
        has_similar_sibling = any(
            e.parent is root.parent and e.is_like(root) for e in containers
        )
        is_article_section = has_similar_sibling and (
            root.classes or root.tag == "section"
        )
        return root.parent if is_article_section else root, headline

    def _blocks(self, removed: list[bool]) -> Iterator[str]:
        pending: list[str] = []
        for run in [*self._runs, None]:
            if run and not removed[run[0].start]:
                pending.append(run[1])
            elif not run and pending:
                if block := " ".join("".join(pending).split()):
                    yield block
                pending = []

    def _add_text(self, raw: str) -> None:
        text = html.unescape(raw)
        self._runs.append((self._current, text))
        if stripped := text.strip():
            self._current.own_chars += len(stripped)
            self._current.parts.append(stripped)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._runs.append(None)
            if self._open["p"]:
                self._close(self._open["p"][-1])
        if tag in IMPLIED_END_TAGS:
            unclosed, scope_boundary = (
                self._innermost(tags) for tags in IMPLIED_END_TAGS[tag]
            )
            if unclosed and not (
                scope_boundary and scope_boundary.start > unclosed.start
            ):
                self._close(unclosed)

        parent = self._current
        element = self._current = Element(tag, parent, len(self.elements))
        element.in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        if attributes:
            values = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            element.role, element.classes = values.get("role", "").lower(), values.get(
                "class", ""
            )
            attr_names = (
                ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
            )
            attr_text = " ".join(values.get(name, "") for name in attr_names)
            element.names = tuple(
                word.lower() for word in _NAME_WORD.findall(attr_text)
            )
            element.is_hidden = "hidden" in values or bool(
                _INVISIBLE.search(values.get("style", ""))
            )
        element.in_article = parent.in_article or element.is_a("article")
        self.elements.append(element)
        self._open[tag].append(element)
        if tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/"):
            self._close(element)

    def _end(self, tag: str) -> None:
        if element := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag]):
            self._close(element)
        elif tag == "p":
            self._runs.append(None)

    def _innermost(self, tags: Set[str] | list[str]) -> Element | None:
        open_elements = [self._open[tag][-1] for tag in tags if self._open[tag]]
        return max(open_elements, key=lambda element: element.start, default=None)

    def _close(self, target: Element) -> None:
        """Close open elements from the innermost through `target`, hashing each subtree."""
        while not target.end:
            element, self._current = self._current, self._current.parent
            element.end = len(self.elements)
            element.chars += element.own_chars
            subtree_hash = (
                digest("\0".join([element.tag, *element.parts])) if element.chars else 0
            )
            if element.tag in BLOCK_TAGS:
                element.digest = subtree_hash
                self._runs.append(None)
            if element.parent:
                self._open[element.tag].pop()
                element.parent.chars += element.chars
                element.parent.parts += [str(subtree_hash)] if subtree_hash else []
