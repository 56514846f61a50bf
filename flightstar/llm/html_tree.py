"""A lenient HTML parser that infers omitted tags and never fails on malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup hr legend li main nav p pre search section summary table xmp".split()
)
# Scope boundaries: an explicit or implied end tag cannot close elements outside these.
SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}

# Maps a start tag to (open elements it implicitly closes, elements that stop the search for them).
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "tr": (CELL_TAGS | {"caption", "colgroup", "tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS - HEADING_TAGS)
    ),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table"})),
    **dict.fromkeys(ROW_GROUP_TAGS, (TABLE_PART_TAGS, {"table"})),
}

# Elements nested deeper than this become siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 128

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with a tag, attributes and children (elements or text strings)."""

    def __init__(self, tag: str, attributes: dict[str, str] | None = None) -> None:
        self.tag, self.attributes = tag, attributes or {}
        self.children: list[Element | str] = []


def parse_html(html: str) -> Element:
    """Parse a page into a tree rooted at a single `body` element. Head content is included in source order."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(_decode_entities(html[position : match.start()]))
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            builder.end(tag)
        elif tag:
            raw_attributes = reversed(_ATTRIBUTE_PATTERN.findall(match["attributes"]))
            builder.start(
                tag,
                {
                    name.lower(): _decode_entities("".join(value))
                    for name, *value in raw_attributes
                },
            )
            if match["attributes"].endswith("/") and (
                builder.is_open["svg"] or builder.is_open["math"]
            ):
                builder.end(tag)
            elif tag in RAW_TEXT_TAGS:
                content_end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                    .search(html, position)
                    .start()
                )
                content = html[position:content_end]
                position = content_end
                builder.add_text(
                    _decode_entities(content)
                    if tag in ("textarea", "title")
                    else content
                )
    builder.add_text(_decode_entities(html[position:]))
    return builder.stack[0]


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.stack = [Element("body")]
        self.is_open: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if text:
            self.stack[-1].children.append(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "body"):
            self.stack[0].attributes.update(attributes)
        if (
            tag in ("html", "head", "body")
            or tag in TABLE_PART_TAGS
            and not self.is_open["table"]
        ):
            self.add_text(" ")
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        while tag in IMPLIED_END_TAGS and self._close(*IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELL_TAGS and self.stack[-1].tag in ROW_GROUP_TAGS | {"table"}:
            self.start("tr", {})
        self._pop_to(MAX_DEPTH - 1)
        element = Element(tag, attributes)
        self.stack[-1].children.append(element)
        if tag not in VOID_TAGS:
            self._push(element)

    def end(self, tag: str) -> None:
        if tag in TABLE_PART_TAGS or tag in ("table", "template"):
            self._close({tag}, {"table"} if tag in TABLE_PART_TAGS else set())
        elif tag == "br":
            self.start("br", {})
        elif tag not in BLOCK_TAGS:
            # Close the inline element, but keep any unclosed block elements inside it open.
            previous_stack = list(self.stack)
            self._close({tag}, SCOPE_TAGS)
            for element in previous_stack[len(self.stack) :]:
                if element.tag in BLOCK_TAGS:
                    self._push(element)
        elif (
            not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS)
            and tag == "p"
        ):
            self.stack[-1].children.append(Element("p"))

    def _close(self, tags: set[str], stop_tags: set[str]) -> bool:
        """Close the innermost open element in `tags` and its descendants, unless one of `stop_tags` is found first."""
        if any(self.is_open[tag] for tag in tags):
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].tag in tags:
                    self._pop_to(depth)
                    return True
                if self.stack[depth].tag in stop_tags:
                    break
        return False

    def _push(self, element: Element) -> None:
        self.stack.append(element)
        self.is_open[element.tag] += 1

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            self.is_open[self.stack.pop().tag] -= 1
