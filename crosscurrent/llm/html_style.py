"""Resolve each element's display properties from browser defaults, style sheets and its inline ``style``.

Only top-level rules with a simple tag, class or id selector are applied. Rules with other selectors or
inside a media query depend on the user's state or screen and are ignored.
"""

import re

from crosscurrent.llm.html_tree import BLOCKS, Element

# Elements that are hidden, or whose fallback content is hidden, in a browser with scripting and media support.
_HIDDEN_TAGS = (
    "audio canvas datalist iframe noembed noframes noscript object rp script style template title video "
    "annotation annotation-xml defs desc metadata"
).split()
_DEFAULT_STYLES = (
    {tag: {"display": "block"} for tag in (*BLOCKS, "caption", "option")}
    | {
        tag: {"display": "block", "white-space": "pre"}
        for tag in ("listing", "pre", "textarea", "xmp")
    }
    | {tag: {"display": "none"} for tag in _HIDDEN_TAGS}
)

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space|text-align)\s*:\s*([a-z-]+)\s*(!\s*important)?",
    re.IGNORECASE,
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*)([{}]|\Z)")
_SPECIFICITY = {"#": 2, ".": 1}
_INLINE_SPECIFICITY = 3


def _parse_declarations(text: str, specificity: int, rule_position: int) -> list[tuple]:
    """Parse CSS declarations into tuples that sort by ascending cascade precedence and end in (property, value)."""
    return [
        (
            bool(important),
            specificity,
            rule_position,
            index,
            name.lower(),
            value.lower(),
        )
        for index, (name, value, important) in enumerate(_DECLARATION.findall(text))
    ]


class Styles:
    """The CSS rules of a page, indexed by selector."""

    def __init__(self, stylesheets: list[str]):
        self._rules: dict[str, list[tuple]] = {}
        selector_stack = []
        for position, (text, brace) in enumerate(
            _UP_TO_BRACE.findall(_COMMENT.sub("", "\n".join(stylesheets)))
        ):
            if brace == "{":
                selector_stack.append(text.rpartition(";")[2])
            elif (
                selector_stack
                and (selectors := selector_stack.pop())
                and not selector_stack
            ):
                for selector in map(str.strip, selectors.split(",")):
                    if declarations := _parse_declarations(
                        text, _SPECIFICITY.get(selector[:1], 0), position
                    ):
                        self._rules.setdefault(selector, []).extend(declarations)

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's cascaded style properties, excluding inherited ones."""
        tag, attributes, _ = element
        style = _DEFAULT_STYLES.get(tag, {})
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style = style | {"display": "none"}
        declarations = (
            _parse_declarations(attributes["style"], _INLINE_SPECIFICITY, 0)
            if "style" in attributes
            else []
        )
        if self._rules:
            class_selectors = [
                f".{name}" for name in attributes.get("class", "").split()
            ]
            for selector in (tag, *class_selectors, f"#{attributes.get('id', '')}"):
                declarations += self._rules.get(selector, ())
        return (
            style | {name: value for *_, name, value in sorted(declarations)}
            if declarations
            else style
        )
