"""Abstract syntax tree (AST) and parser for chat templates.

A template is text with `{{ expression }}`, `{# comment #}` and the tags `if`, `elif`, `else`, `for`, `set` and
`generation`, as in `{% if loop.first %}...{% endif %}`. A hyphen just inside a delimiter trims adjacent whitespace.

The language is sandboxed by design. Attribute and index access work only on dictionaries, lists and strings; only
the filters listed here can be called; and loops iterate only over existing lists.
"""

import json
import operator
import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Constant(NamedTuple):
    value: Any


class Variable(NamedTuple):
    name: str


class Apply(NamedTuple):
    """Applies a pure function (an operator, filter or lookup) to its operands."""

    function: Callable
    operands: tuple


class Conditional(NamedTuple):
    """Evaluates only one branch. Represents `if` tags, inline `if` expressions and short-circuiting `and` and `or`."""

    test: Any
    yes: Any
    no: Any


class Block(NamedTuple):
    statements: tuple


class Emit(NamedTuple):
    value: Any


class Assign(NamedTuple):
    name: str
    value: Any


class Loop(NamedTuple):
    name: str
    items: Any
    body: Block


class Generation(NamedTuple):
    """Marks its output as text that a model is trained to produce."""

    body: Block


def as_text(value: Any) -> str:
    """Convert a value to its output string, rendering None as empty."""
    return "" if value is None else str(value)


def _look_up(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    is_index = isinstance(container, (list, str)) and isinstance(key, int)
    return (
        container[key] if is_index and -len(container) <= key < len(container) else None
    )


_FILTERS = {
    "capitalize": lambda value: as_text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "join": lambda values, separator="": separator.join(map(as_text, values)),
    "length": len,
    "lower": lambda value: as_text(value).lower(),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": lambda value: as_text(value).strip(),
    "upper": lambda value: as_text(value).upper(),
}
# Binary operators, from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, items: item in items,
    },
    {
        "+": operator.add,
        "-": operator.sub,
        "~": lambda left, right: as_text(left) + as_text(right),
    },
    {"%": lambda left, right: int(left) % int(right)},
)
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_TEXT_TOKEN = "<text>"


def _tokens(source: str) -> Iterator[str]:
    """Tokenize a template, yielding `_TEXT_TOKEN` before each run of literal text and skipping comments."""
    segments = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(segments[::2], segments[1::2], segments[2::2]):
        if unclosed := re.search(r"\{[{%#]", text):
            raise TemplateError(f"'{unclosed[0]}' is never closed")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield from (_TEXT_TOKEN, text.rstrip() if tag[2:3] == "-" else text)
        if tag and tag[1] != "#":
            tag_body = tag[2:-2].removeprefix("-").removesuffix("-")
            yield from (tag[:2], *_TOKEN_PATTERN.findall(tag_body), tag[-2:])


class _Parser:
    def __init__(self, source: str):
        self._ahead = ["", "", *reversed(list(_tokens(source)))]

    def _next(self) -> str:
        if len(self._ahead) == 2:
            raise TemplateError("The template ends too early")
        return self._ahead.pop()

    def _accept(self, token: str) -> bool:
        return self._ahead[-1] == token and bool(self._next())

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                raise TemplateError(
                    f"Expected '{' '.join(tokens)}' but found '{self._ahead[-1] or 'the end'}'"
                )

    def _name(self) -> str:
        if not (name := self._next()).isidentifier():
            raise TemplateError(f"Expected a name but found '{name}'")
        return name

    def block(self, *closing_tags: str) -> Block:
        statements = []
        while self._ahead[-1] and not (
            self._ahead[-1] == "{%" and self._ahead[-2] in closing_tags
        ):
            if self._accept(_TEXT_TOKEN):
                statements.append(Emit(Constant(self._next())))
            elif self._accept("{{"):
                statements.append(Emit(self._expression("}}")))
            else:
                self._expect("{%")
                statements.append(self._tag())
        return Block(tuple(statements))

    def _body(self, closing_tag: str) -> Block:
        body = self.block(closing_tag)
        self._expect("{%", closing_tag, "%}")
        return body

    def _tag(self) -> Any:
        if self._accept("if"):
            return self._branches()
        if self._accept("generation"):
            self._expect("%}")
            return Generation(self._body("endgeneration"))
        if self._accept("for"):
            name = self._name()
            self._expect("in")
            return Loop(name, self._expression("%}"), self._body("endfor"))
        if self._accept("set"):
            name = self._name()
            self._expect("=")
            return Assign(name, self._expression("%}"))
        raise TemplateError(f"Unknown or misplaced tag '{self._ahead[-1]}'")

    def _branches(self) -> Conditional:
        condition = self._expression("%}")
        then_block = self.block("elif", "else", "endif")
        self._expect("{%")
        if self._accept("elif"):
            return Conditional(condition, then_block, self._branches())
        if self._accept("else"):
            self._expect("%}")
            return Conditional(condition, then_block, self._body("endif"))
        self._expect("endif", "%}")
        return Conditional(condition, then_block, Block(()))

    def _expression(self, *closing_tokens: str) -> Any:
        value = self._either()
        if self._accept("if"):
            value = Conditional(
                self._either(),
                value,
                self._expression() if self._accept("else") else Constant(None),
            )
        self._expect(*closing_tokens)
        return value

    def _either(self) -> Any:
        value = self._both()
        return (
            Conditional(value, value, self._either()) if self._accept("or") else value
        )

    def _both(self) -> Any:
        value = self._negation()
        return Conditional(value, self._both(), value) if self._accept("and") else value

    def _negation(self) -> Any:
        return (
            Apply(operator.not_, (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Any:
        if precedence == len(_OPERATORS):
            return self._with_suffixes(self._atom())
        value = self._binary(precedence + 1)
        while self._ahead[-1] in _OPERATORS[precedence]:
            value = Apply(
                _OPERATORS[precedence][self._next()],
                (value, self._binary(precedence + 1)),
            )
        return value

    def _with_suffixes(self, value: Any) -> Any:
        if self._accept("."):
            return self._with_suffixes(Apply(_look_up, (value, Constant(self._name()))))
        if self._accept("["):
            return self._with_suffixes(Apply(_look_up, (value, self._expression("]"))))
        if self._accept("|"):
            if (name := self._name()) not in _FILTERS:
                raise TemplateError(f"Unknown filter '{name}'")
            return self._with_suffixes(
                Apply(
                    _FILTERS[name],
                    (value, *(self._items(")") if self._accept("(") else ())),
                )
            )
        return value

    def _items(self, closing_token: str) -> tuple:
        items = []
        while not self._accept(closing_token):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _atom(self) -> Any:
        if self._accept("("):
            return self._expression(")")
        if self._accept("["):
            return Apply(lambda *items: list(items), self._items("]"))
        if self._accept("-"):
            return Apply(operator.neg, (self._atom(),))
        if self._ahead[-1].isdecimal():
            return Constant(int(self._next()))
        if self._ahead[-1].startswith(("'", '"')):
            return Constant(
                re.sub(
                    r"\\(.)",
                    lambda match: _ESCAPES.get(match[1], match[1]),
                    self._next()[1:-1],
                )
            )
        name = self._name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Variable(name)


def parse(source: str) -> Block:
    """Parse a template into its AST."""
    return _Parser(source).block()
