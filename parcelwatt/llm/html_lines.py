"""Extract the visible text of an HTML page as one line per block, classifying each line by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate, count
from typing import NamedTuple


class LineRole(IntEnum):
    """Markup-based classification of a line. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    PROSE = 2


# HTML elements grouped by how they render.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXTLESS_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Elements whose end tag may be omitted before a sibling.
ITEM_TAGS = frozenset("dd dt li td th".split())

# Tags and class/id/role keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that indicate an article, and tags that may wrap an entire page.
ARTICLE_WORDS = frozenset("article entry post story".split())
WRAPPER_TAGS = frozenset("article div form section table td".split())

_MAIN, _ARTICLE = 1, 2
_CONTENT = {"main": _MAIN, "article": _ARTICLE}
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def extract_text_lines(html: str) -> list[tuple[str, LineRole]]:
    """Return the text and role of each non-empty block, in document order.

    Character references are decoded, whitespace is collapsed and malformed markup is tolerated.
    ``FURNITURE`` covers elements marked as boilerplate, link-heavy blocks outside body text, and
    anything outside the article region. ``PROSE`` covers paragraphs and headings inside an
    ``article`` element.
    """
    parser = _LineParser()
    # HTMLParser can fail on "<![" and on overlong character references. Browsers treat them as
    # a comment and an invalid character, respectively.
    parser.feed(_OVERLONG_CHAR_REF.sub("&#0", html.replace("<![", "<!-[")))
    parser.close()
    article_indices = _find_article_lines(parser.lines, parser.headed)

    def classify_line(index: int, element: _Element) -> LineRole:
        if index not in article_indices:
            return LineRole.FURNITURE
        return (
            LineRole.PROSE
            if element.content == _ARTICLE and element.block in PROSE_TAGS
            else LineRole.UNMARKED
        )

    return [
        (line.text, classify_line(index, line.element))
        for index, line in enumerate(parser.lines)
    ]


class _Element(NamedTuple):
    """An open element and the state its text inherits.

    ``furniture`` is the ``number`` of the nearest enclosing boilerplate element, or 0 if none applies.
    """

    tag: str = ""
    number: int = 0
    first_line: int = 0
    block: str = ""
    content: int = 0
    furniture: int = 0
    hidden: bool = False
    link: bool = False

    def child(
        self,
        tag: str,
        attributes: dict[str, str | None],
        element_id: int,
        first_line: int,
    ) -> "_Element":
        content = _CONTENT.get(attributes.get("role") or tag, 0)
        words = set()
        is_hidden = tag in TEXTLESS_TAGS
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            words = {
                word.lower()
                for word in _WORD.findall(_LAYOUT_CLASS.sub("", attribute_text))
            }
            is_hidden |= (
                "hidden" in attributes
                or _NOT_DISPLAYED.search(attributes.get("style") or "") is not None
            )
        # An article's own header contains its headline, so it is not boilerplate.
        is_header = (
            "header" in (tag, *words)
            and self.content != _ARTICLE
            and ARTICLE_WORDS.isdisjoint(words)
        )
        is_boilerplate = (
            is_header
            or tag in BOILERPLATE_TAGS
            or not BOILERPLATE_WORDS.isdisjoint(words)
        )
        return _Element(
            tag,
            element_id,
            first_line,
            block=tag if tag in BLOCK_TAGS else self.block,
            content=max(self.content, content),
            furniture=(
                0
                if content == _MAIN
                else element_id if is_boilerplate else self.furniture
            ),
            hidden=self.hidden or is_hidden,
            link=self.link or (tag == "a" and "href" in attributes),
        )


class _Line(NamedTuple):
    text: str
    element: _Element
    is_menu: bool


def _find_article_lines(
    lines: list[_Line], h1_containers: list[tuple[_Element, range]]
) -> set[int]:
    """Return the indices of the lines that may belong to the article.

    ``h1_containers`` lists the elements enclosing an ``h1`` with their line ranges, innermost first.
    A container with most of the page's text is treated as a wrapper regardless of its class. If there
    is exactly one headline, the result is limited to its enclosing ``article`` element, or else to the
    innermost container with most of the remaining text.
    """
    offsets = [0, *accumulate(len(line.text) for line in lines)]
    wrapper_ids = {0} | {
        element.number
        for element, span in h1_containers
        if element.tag in WRAPPER_TAGS
        and 2 * (offsets[span.stop] - offsets[span.start + 1]) > offsets[-1]
    }
    candidates = [
        i
        for i, line in enumerate(lines)
        if line.element.furniture in wrapper_ids and not line.is_menu
    ]
    content_level = max((lines[i].element.content for i in candidates), default=0)
    candidates = {i for i in candidates if lines[i].element.content == content_level}
    h1_indices = [i for i in candidates if lines[i].element.block == "h1"]
    if len(h1_indices) == 1:
        offsets = [
            0,
            *accumulate(
                len(line.text) * (i in candidates) for i, line in enumerate(lines)
            ),
        ]
        for element, span in h1_containers:
            has_most_text = (
                len(span) > 1
                and 2 * (offsets[span.stop] - offsets[span.start]) > offsets[-1]
            )
            if h1_indices[0] in span and (
                element.tag == "article" if content_level == _ARTICLE else has_most_text
            ):
                return candidates.intersection(span)
    return candidates


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[_Line] = []
        self.headed: list[tuple[_Element, range]] = []
        self.last_headline = -1
        self.numbers = count(1)
        self.open = [_Element()]
        self.n_open = Counter()
        self.parts: dict[int, list[tuple[str, _Element]]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            block = self.open[-1].block
            if (block == "p" and tag != "br") or (
                block in ITEM_TAGS and tag in ITEM_TAGS
            ):
                self.handle_endtag(block)
        if tag not in VOID_TAGS:
            self.open.append(
                self.open[-1].child(
                    tag, dict(attrs), next(self.numbers), len(self.lines)
                )
            )
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        remaining = max(self.n_open[tag] - 1, 0)
        while self.n_open[tag] > remaining:
            self._end_element()

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.hidden:
            self.parts.setdefault(element.furniture, []).append((data, element))

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self.open) > 1:
            self._end_element()

    def _end_element(self) -> None:
        element = self.open.pop()
        self.n_open[element.tag] -= 1
        if self.last_headline >= element.first_line:
            self.headed.append((element, range(element.first_line, len(self.lines))))

    def _end_line(self) -> None:
        """Flush the current block, emitting any inline boilerplate as a separate line."""
        for parts in self.parts.values():
            if text := " ".join("".join(data for data, _ in parts).split()):
                element = parts[0][1]
                is_body_text = element.block == "h1" or (
                    element.content > 0 and element.block in PROSE_TAGS
                )
                n_link_chars = sum(
                    len(data.strip()) for data, parent in parts if parent.link
                )
                if element.block == "h1":
                    self.last_headline = len(self.lines)
                self.lines.append(
                    _Line(
                        text,
                        element,
                        not is_body_text and 3 * n_link_chars > 2 * len(text),
                    )
                )
        self.parts.clear()
