"""Parse HTML into an element tree as a browser would, inferring omitted optional tags."""

import re
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

# Groups of elements that the HTML standard treats alike.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
_CELL_TAGS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = HEADINGS.union(
    LISTS,
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer".split(),
    "form header hgroup hr legend li listing main nav p pre search section summary table xmp".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = ROW_GROUPS | _CELL_TAGS | {"caption", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | _CELL_TAGS | {"button", "caption", "marquee", "object"}
_ITEM_SCOPE = (_SCOPE | BLOCKS) - {"address", "div", "p"}

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_AUTO_CLOSE_RULES = {
    "a": ({"a"}, _SCOPE | BLOCKS),
    "button": ({"button"}, _SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "li": ({"li"}, _ITEM_SCOPE),
    "optgroup": ({"optgroup"}, _SCOPE | {"select"}),
    "option": ({"option"}, _SCOPE | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    "table": ({"table"}, _SCOPE),
}

# These tags are skipped, as the root element represents them. Head elements are already hidden by their own tags.
_IMPLICIT_TAGS = frozenset({"body", "colgroup", "head", "html"})

# As in browsers, elements nested beyond the depth limit become siblings. Their text is preserved.
_MAX_DEPTH = 200

# Each branch always matches once entered, up to the end of input if needed, so malformed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list


class _TreeBuilder:
    """Build the element tree using a stack of open elements."""

    def __init__(self):
        self.open = [Element("body", {}, [])]

    def find(self, tags: Collection[str], scope: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope:
                break
        return 0

    def close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        if depth := self.find(tags, scope):
            del self.open[depth:]
        return bool(depth)

    def add(self, node: Element | str) -> None:
        """Add a node. Content misplaced between table cells is inserted before the table (foster parenting)."""
        if self.open[-1].tag in _TABLE_STRUCTURE_TAGS and (
            depth := self.find({"table"}, ())
        ):
            self.open[depth - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def start(self, element: Element, self_closing: bool = False) -> None:
        del self.open[_MAX_DEPTH:]
        tag = element.tag
        if tag in _TABLE_PARTS:
            self._start_table_part(element)
            return
        if tag in _AUTO_CLOSE_RULES:
            self.close(*_AUTO_CLOSE_RULES[tag])
        if tag in BLOCKS:
            self.close({"p"}, _SCOPE)
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self.open.pop()
        self.add(element)
        if tag not in _VOID_TAGS and tag not in _RAW_TEXT_TAGS:
            self.open.append(element)
            if self_closing and self.find({"math", "svg"}, _SCOPE):
                self.open.pop()

    def _start_table_part(self, part: Element) -> None:
        parent_tags = (
            _TABLE_STRUCTURE_TAGS
            if part.tag in _CELL_TAGS
            else ROW_GROUPS | {"table"} if part.tag == "tr" else {"table"}
        )
        if not (depth := self.find(parent_tags, _TABLE_SCOPE)):
            self.add(" ")
            return
        del self.open[depth + 1 :]
        implied_rows = (
            [Element("tr", {}, [])]
            if part.tag in _CELL_TAGS and self.open[-1].tag != "tr"
            else []
        )
        for element in (*implied_rows, part):
            self.open[-1].children.append(element)
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag in _TABLE_PARTS or tag in _TABLE_SCOPE:
            self.close({tag}, () if tag == "template" else _TABLE_SCOPE)
        elif tag in ("br", "p"):
            if not self.close({tag}, _SCOPE):
                self.add(Element(tag, {}, []))
        elif tag in BLOCKS or tag in _SCOPE:
            self.close(
                HEADINGS if tag in HEADINGS else {tag},
                _SCOPE | LISTS if tag == "li" else _SCOPE - {"button"},
            )
        elif not self.close({tag}, _SCOPE | BLOCKS) and (
            depth := self.find({tag}, _SCOPE)
        ):
            # Misnested tags: close the inline element but leave the block it contains open.
            del self.open[depth]


def _resolve_character_references(text: str) -> str:
    """Resolve character references, first truncating long numbers that could exceed Python's int parsing limit."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _resolve_character_references("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def parse(html: str) -> tuple[Element, list[str]]:
    """Return a page's body element and stylesheets. Any string is accepted; malformed markup never raises."""
    builder = _TreeBuilder()
    stylesheets = []
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add(_resolve_character_references(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _IMPLICIT_TAGS:
            continue
        if markup["end"]:
            builder.end(tag)
            continue
        element = Element(tag, _parse_attributes(markup["attributes"]), [])
        self_closing = markup["attributes"].endswith("/")
        builder.start(element, self_closing)
        if tag in _RAW_TEXT_TAGS and not (
            self_closing and builder.find({"svg"}, _SCOPE)
        ):
            end_match = _RAW_TEXT_END[tag].search(html, position)
            text = html[position : end_match.start()]
            position = end_match.end()
            element.children.append(
                _resolve_character_references(text) if tag == "textarea" else text
            )
            if tag == "style" and element.attributes.get("media", "all") in (
                "all",
                "screen",
            ):
                stylesheets.append(text)
    builder.add(_resolve_character_references(html[position:]))
    return builder.open[0], stylesheets
