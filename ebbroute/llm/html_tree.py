"""Parse HTML into a tree of visible content, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Tag names grouped by their role in the HTML standard and its default stylesheet.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
PREFORMATTED = frozenset("listing pre textarea xmp".split())
PARAGRAPHS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary".split()
)
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = _RAW_TEXT - PREFORMATTED | frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)
_SCOPE = CELLS | frozenset("button caption object table template".split())

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE | LISTS),
    "a": ({"a"}, _SCOPE | BLOCKS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (CELLS | {"caption", "tr"}, {"table", "template"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, {"table", "template"})),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, {"table", "template"})),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element and its visible children, which are elements or text strings."""

    def __init__(
        self, tag: str, attribute_text: str = "", parent: Element | None = None
    ):
        self.tag = tag
        self.children = []
        self.attributes = {}
        self.style = {}
        for name, *values in _ATTRIBUTE.findall(attribute_text):
            self.attributes.setdefault(name.lower(), _decode_entities("".join(values)))
        for declaration in self.attributes.get("style", "").lower().split(";"):
            name, _, value = declaration.partition(":")
            self.style[name.strip()] = value.partition("!")[0].strip()

        self.closed = tag in ("details", "dialog") and "open" not in self.attributes
        self.hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in self.attributes
            or self.style.get("display") == "none"
            or (
                parent is not None
                and (parent.hidden or parent.closed and tag != "summary")
            )
        )
        visibility = self.style.get("visibility")
        inherits_invisibility = (
            visibility != "visible" and parent is not None and parent.invisible
        )
        self.invisible = inherits_invisibility or visibility in ("hidden", "collapse")


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ("text", "", text), ("start", tag, attributes) and ("end", tag, "") tokens in order."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            yield "text", "", _decode_entities(html[pos : markup.start()])
        pos, (slash, tag, attributes) = markup.end(), markup.groups("")
        if tag := tag.lower():
            yield ("end", tag, "") if slash else ("start", tag, attributes)
        if tag in _RAW_TEXT and not slash:
            end_tag_pattern = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
            end = end_tag_pattern.search(html, pos).start()
            yield "text", "", (
                _decode_entities(html[pos:end]) if tag == "textarea" else html[pos:end]
            )
            pos = end
    yield "text", "", _decode_entities(html[pos:])


class _TreeBuilder:
    """Builds the tree using a stack of open elements and an index of stack depths by tag."""

    def __init__(self) -> None:
        self.open = [Element("body")]
        self.depths: dict[str, list[int]] = {}

    def attach(self, child: Element | str) -> None:
        self.open[-1].children.append(child)

    def innermost(self, tags) -> int:
        return max(
            (depths[-1] for depths in map(self.depths.get, tags) if depths), default=0
        )

    def find(self, tags, scope) -> int:
        """Return the depth of the innermost open element in `tags` within `scope`, or 0 if none."""
        depth = self.innermost(tags)
        return depth if depth and depth >= self.innermost(scope) else 0

    def pop(self) -> None:
        self.depths[self.open.pop().tag].pop()

    def close(self, tags, scope) -> bool:
        depth = self.find(tags, scope)
        while 0 < depth < len(self.open):
            self.pop()
        return depth > 0

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in BLOCKS:
            self.close({"p"}, _SCOPE)
        while tag in _IMPLIED_END_TAGS and self.close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELLS and not self.find({"tr"}, {"table"}):
            self.start("tr")
        elif tag == "tr" and not self.find({"table"}, ()):
            self.start("table")
        element = Element(tag, attributes, self.open[-1])
        if not element.hidden:
            self.attach(element)
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(element)
        if tag in _VOID or attributes.endswith("/") and self.find({"svg", "math"}, ()):
            self.pop()

    def end(self, tag: str) -> None:
        is_table_tag = tag in _TABLE_PARTS or tag == "table"
        scope = (
            {"table", "template"}
            if is_table_tag
            else () if tag in _HIDDEN_TAGS else _SCOPE
        )
        was_open = self.close(HEADINGS if tag in HEADINGS else {tag}, scope)
        if not was_open and tag in ("br", "p") and not self.open[-1].hidden:
            self.attach(Element(tag))


def parse_visible_tree(html: str) -> Element:
    """Parse a page and return its body. The head needs no element, as its content is all hidden."""
    builder = _TreeBuilder()
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    for token_type, tag, content in _tokenize(html):
        if token_type == "text":
            parent = builder.open[-1]
            if content and not (parent.hidden or parent.invisible or parent.closed):
                builder.attach(content)
        elif tag in ("html", "head", "body"):
            continue
        elif token_type == "start":
            builder.start(tag, content)
        else:
            builder.end(tag)
    return builder.open[0]
