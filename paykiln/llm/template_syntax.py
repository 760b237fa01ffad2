"""Abstract syntax tree and parser for chat templates.

The language is a small subset of Jinja::

    text {{ expression }} {# comment #}
    {% for message in messages %} ... {% endfor %}      exactly once, at the top level
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} text that a model is trained on {% endgeneration %}

A hyphen just inside a tag strips the whitespace on that side. Expressions support strings,
integers, ``true``, ``false``, names, parentheses, ``value | filter``, ``% + - ~``, comparisons,
``not``, ``and``, ``or`` and ``a if test else b``. A dotted name is a single identifier: there is no
attribute access, indexing, calling or assignment, so a template cannot access any Python object.
"""

import re
from collections import deque
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


@dataclass(frozen=True)
class Constant:
    """A string, integer or boolean literal."""

    value: str | int | bool


@dataclass(frozen=True)
class Name:
    """A reference to a setting or a per-turn variable."""

    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or a filter with its arguments."""

    function: str
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class ConditionalExpression:
    """A ternary expression that evaluates only the selected branch."""

    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Emit:
    """A statement that writes a value to the output."""

    value: "Expression"


@dataclass(frozen=True)
class Branch:
    """An if/else statement."""

    test: "Expression"
    then: "Statements"
    otherwise: "Statements"


@dataclass(frozen=True)
class Generation:
    """A block whose output is marked as a training target in the loss mask."""

    body: "Statements"


Expression = Constant | Name | Apply | ConditionalExpression
Statements = tuple[Emit | Branch | Generation, ...]


@dataclass(frozen=True)
class SyntaxTree:
    """The statements before, inside and after the message loop, and the loop variable name."""

    head: Statements
    variable: str
    body: Statements
    tail: Statements


_STRING_PATTERN = "|".join(rf"{quote}(?:[^{quote}\\]|\\.)*{quote}" for quote in "'\"")
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    r"(\{\{" + _TAG_BODY_PATTERN + r"\}\}|\{%" + _TAG_BODY_PATTERN + r"%\}|\{#.*?#\})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|[\w.]+|[=!<>]=|\S", re.DOTALL)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

# Binary operators, from lowest to highest precedence.
_OPERATOR_PRECEDENCE = (
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)


class _ExpressionParser:
    def __init__(self, source: str) -> None:
        self._source = source
        self._tokens = deque(_TOKEN_PATTERN.findall(source))

    def whole(self) -> Expression:
        expression = self._conditional()
        if self._tokens:
            raise TemplateError(f"unexpected {self._tokens[0]!r} in {self._source!r}")
        return expression

    def _accept(self, *choices: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in choices
            else None
        )

    def _next(self) -> str:
        if not self._tokens:
            raise TemplateError(f"{self._source!r} ends too early")
        return self._tokens.popleft()

    def _conditional(self) -> Expression:
        value = self._either()
        if not self._accept("if"):
            return value
        condition = self._either()
        return ConditionalExpression(
            condition,
            value,
            self._conditional() if self._accept("else") else Constant(""),
        )

    def _either(self) -> Expression:
        left = self._both()
        return (
            ConditionalExpression(left, Constant(True), self._either())
            if self._accept("or")
            else left
        )

    def _both(self) -> Expression:
        left = self._negation()
        return (
            ConditionalExpression(left, self._both(), Constant(False))
            if self._accept("and")
            else left
        )

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Expression:
        if precedence == len(_OPERATOR_PRECEDENCE):
            return self._filtered()
        left = self._binary(precedence + 1)
        while operator := self._accept(*_OPERATOR_PRECEDENCE[precedence]):
            left = Apply(operator, (left, self._binary(precedence + 1)))
        return left

    def _filtered(self) -> Expression:
        value = self._atom()
        while self._accept("|"):
            value = Apply(f"|{self._next()}", (value,))
        return value

    def _atom(self) -> Expression:
        token = self._next()
        if token == "(":
            inner = self._conditional()
            if self._accept(")"):
                return inner
        elif re.fullmatch(_STRING_PATTERN, token, re.DOTALL):
            return Constant(
                re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1])
            )
        elif token.isdecimal():
            return Constant(int(token))
        elif token in ("true", "false"):
            return Constant(token == "true")
        elif token[0].isalpha():
            return Name(token)
        raise TemplateError(f"unexpected {token!r} in {self._source!r}")


def _tokenize_template(source: str) -> deque[tuple[str, str]]:
    """Split a template into ``(kind, content)`` tokens. A statement's kind is its keyword."""
    parts = _TAG_PATTERN.split(source)
    tokens = deque()
    for i in range(1, len(parts), 2):
        if parts[i][2] == "-":
            parts[i - 1] = parts[i - 1].rstrip()
        if parts[i][-3] == "-":
            parts[i + 1] = parts[i + 1].lstrip()
    for i, part in enumerate(parts):
        tag_body = part[2:-2].removeprefix("-").removesuffix("-").strip()
        if i % 2 == 0:
            if re.search(r"\{[{%#]", part):
                raise TemplateError(f"a tag is not closed in {part!r}")
            tokens.append(("<text>", part))
        elif part.startswith("{{"):
            tokens.append(("<value>", tag_body))
        elif part.startswith("{%"):
            tokens.append(re.fullmatch(r"(\w*)\s*(.*)", tag_body, re.DOTALL).groups())
    tokens.append(("<end>", ""))
    return tokens


def _block(tokens: deque, *end_tags: str) -> tuple[Statements, str, str]:
    """Parse up to one of ``end_tags`` and return the statements with that tag's kind and content."""
    statements = []
    while True:
        kind, content = tokens.popleft()
        if kind in end_tags:
            return tuple(statements), kind, content
        if kind == "<text>":
            statements.append(Emit(Constant(content)))
        elif kind == "<value>":
            statements.append(Emit(_ExpressionParser(content).whole()))
        elif kind == "if":
            statements.append(_parse_branch(tokens, content))
        elif kind == "generation":
            statements.append(Generation(_block(tokens, "endgeneration")[0]))
        else:
            raise TemplateError(f"expected {' or '.join(end_tags)}, but found {kind!r}")


def _parse_branch(tokens: deque, condition: str) -> Branch:
    then, end_tag, content = _block(tokens, "elif", "else", "endif")
    if end_tag == "elif":
        otherwise = (_parse_branch(tokens, content),)
    else:
        otherwise = _block(tokens, "endif")[0] if end_tag == "else" else ()
    return Branch(_ExpressionParser(condition).whole(), then, otherwise)


def parse(source: str) -> SyntaxTree:
    """Parse a template into a syntax tree."""
    tokens = _tokenize_template(source)
    head, _, loop_header = _block(tokens, "for")
    loop_match = re.fullmatch(r"(\w+)\s+in\s+messages", loop_header)
    if not loop_match:
        raise TemplateError("the loop must run over messages")
    return SyntaxTree(
        head, loop_match[1], _block(tokens, "endfor")[0], _block(tokens, "<end>")[0]
    )
