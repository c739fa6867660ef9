"""Split an HTML page into blocks of visible text, annotated with features from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

ARTICLE = "article"
FURNITURE = "furniture"
UNMARKED = "unmarked"

# Elements that delimit a text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements intended for prose rather than page layout.
PROSE_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not readable page text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Elements, and words in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Names with these words describe a layout or topic, not boilerplate: "has-sidebar", "tag-ads".
NEUTRAL_WORDS = frozenset("category has layout no tag with without".split())
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class TextBlock(NamedTuple):
    """A block of text with its link density and position in the page structure.

    ``link_density`` is the fraction of visible characters inside links. ``shared_depth`` is the
    number of ancestor elements shared with the previous block.
    """

    text: str
    link_density: float
    zone: str
    shared_depth: int
    in_prose_tag: bool


class _Element(NamedTuple):
    tag: str
    block_tag: str
    zone: str
    # The tag or word that started the boilerplate zone, and the zone enclosing that element.
    cause: tuple[str, str] | None
    in_link: bool
    unseen: bool


def split_blocks(html: str) -> list[TextBlock]:
    """Return a page's non-empty text blocks in document order.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space,
    and two in a row end the block. Unclosed elements are closed with their parent. Unmatched end
    tags and truncated markup at the end of the page are ignored.
    """
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, whereas HTMLParser may reject it.
    parser.feed(html.replace("<![", "<!_["))
    # Flush any trailing character reference with a space; close() would emit truncated markup
    # as text.
    parser.feed(" ")
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[TextBlock] = []
        self._open = [_Element("", "", UNMARKED, None, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._after_break = False
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
            self.handle_endtag(self._open[-1].block_tag)
        parent = self._open[-1]
        if not parent.unseen and (
            tag in BLOCK_TAGS or (tag == "br" and self._after_break)
        ):
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._open.append(
                _create_child_element(
                    parent, tag, {name: value or "" for name, value in attrs}
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS and not closed.unseen:
                self.end_block()
            self._shared_depth = min(self._shared_depth, len(self._open) - 1)
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append((data, self._open[-1]))
            self._after_break = self._after_break and data.isspace()

    def end_block(self) -> None:
        """Flush the current block, dropping any inline boilerplate mixed in with other text."""
        parts, self._parts, self._after_break = self._parts, [], False
        zones = {element.zone for data, element in parts if data.strip()}
        if not zones:
            return
        zone = min(zones, key=(ARTICLE, UNMARKED, FURNITURE).index)
        if zone != FURNITURE:
            parts = [
                (data, element) for data, element in parts if element.zone != FURNITURE
            ]
        words = "".join(data for data, _ in parts).split()
        link_words = "".join(data for data, element in parts if element.in_link).split()
        link_density = len("".join(link_words)) / len("".join(words))
        in_prose_tag = parts[0][1].block_tag in PROSE_TAGS
        self.blocks.append(
            TextBlock(
                " ".join(words), link_density, zone, self._shared_depth, in_prose_tag
            )
        )
        self._shared_depth = len(self._open) - 1


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> _Element:
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = (
        tag in NON_TEXT_TAGS or "hidden" in attributes or "display:none" in style
    )
    return _Element(
        tag,
        tag if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS else parent.block_tag,
        *_classify_zone(parent, tag, attributes),
        parent.in_link or (tag == "a" and "href" in attributes),
        parent.unseen or is_hidden,
    )


def _classify_zone(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> tuple[str, tuple[str, str] | None]:
    if (
        "main" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    ):
        return ARTICLE, None
    # Not boilerplate: a form may wrap the whole page, and an article's header holds its headline.
    if (tag, parent.cause) in (
        ("article", ("form", UNMARKED)),
        ("h1", ("header", ARTICLE)),
    ):
        return ARTICLE, None
    boilerplate_marker = (
        tag if tag in BOILERPLATE_TAGS else _find_boilerplate_word(attributes)
    )
    if boilerplate_marker and tag not in ("html", "body"):
        return FURNITURE, (boilerplate_marker, parent.zone)
    if tag == "article" and parent.zone == UNMARKED:
        return ARTICLE, None
    return parent.zone, parent.cause


def _find_boilerplate_word(attributes: dict[str, str]) -> str | None:
    for attribute in ("class", "id", "role"):
        for name in attributes.get(attribute, "").split():
            words = {word.lower() for word in NAME_TOKEN_PATTERN.findall(name)}
            if words & BOILERPLATE_WORDS and not words & NEUTRAL_WORDS:
                return min(words & BOILERPLATE_WORDS)
    return None
