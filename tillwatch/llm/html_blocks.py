"""Parse a web page into text blocks and their positions in the DOM tree, tolerating malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Splitting yields four groups between text segments: skipped element name, end-tag slash, tag name and attributes.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noframes)(?=[\s>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Keep at most eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Block tags start a new line, void tags have no end tag, and text inside ignored tags is not page content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes. Block elements also close an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}


@dataclass(slots=True, eq=False)
class Element:
    """A DOM tree node. `box` is the nearest enclosing block-level element, which may be the node itself."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    box: "Element | None" = None
    depth: int = 0
    is_hidden: bool = False
    is_link: bool = False


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text between two line-breaking tags. `link_share` is the fraction inside links."""

    text: str
    link_share: float
    element: Element

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class Page:
    """A parsed page: its visible `blocks` in document order and its `elements`, parents before children."""

    def __init__(self, html: str):
        self._top = Element("html", {})
        self._top.box = self._top
        self.elements, self.blocks = [self._top], []
        self._open = Counter()
        self._pieces = []
        self._linked = []

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for slash, tag, raw_attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                tag = tag.lower()
                if self._pieces and tag in _BLOCK_TAGS:
                    self._end_block()
                if slash:
                    self._close(tag)
                elif tag not in _VOID_TAGS:
                    self._start(tag, raw_attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._top.is_hidden:
            self._pieces.append(
                unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            if self._top.is_link:
                self._linked.append(self._pieces[-1])

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_text_length = len(" ".join(" ".join(self._linked).split()))
            self.blocks.append(
                Block(text, min(link_text_length / len(text), 1), self._top.box)
            )
        self._pieces, self._linked = [], []

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and (
            self._top.box.tag == "p"
            or self._top.box.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close(self._top.box.tag)
        if tag == "a" == self._top.tag:
            self._close("a")
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attributes)
            }
            if raw_attributes
            else {}
        )
        is_hidden = (
            tag in _IGNORED_TAGS
            or bool(attributes)
            and tag not in ("html", "body")
            and _is_hidden(attributes)
        )
        should_track = is_hidden or tag == "a" or "-" in tag or self._open[tag]
        if (
            is_block
            or should_track
            and not raw_attributes.endswith((" /", '"/', "'/"))
            and raw_attributes != "/"
        ):
            parent = self._top
            is_link = parent.is_link or tag == "a" and "href" in attributes
            self._top = Element(
                tag,
                attributes,
                parent,
                parent.box,
                parent.depth + 1,
                parent.is_hidden or is_hidden,
                is_link,
            )
            if is_block:
                self._top.box = self._top
            self.elements.append(self._top)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            if self._pieces and self._top.box is self._top:
                self._end_block()
            self._open[self._top.tag] -= 1
            self._top = self._top.parent


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
