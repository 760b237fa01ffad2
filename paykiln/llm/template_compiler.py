"""Constant-fold a chat template and compile it to Python closures.

No source code is generated or evaluated. The closures can only call the functions listed here and
caller-supplied filters. They process one turn at a time, so any range of turns in a conversation
can be rendered independently.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from paykiln.llm.template_syntax import (
    Apply,
    Branch,
    ConditionalExpression,
    Constant,
    Emit,
    Expression,
    Generation,
    Name,
    Statements,
    TemplateError,
    parse,
)

_FUNCTIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: f"{left}{right}",
    # Integers only: string formatting with % would let a template request an arbitrary width.
    "%": lambda left, right: operator.index(left) % right,
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|capitalize": str.capitalize,
    "|length": len,
}


class Turn(NamedTuple):
    """A message with its zero-based index and the number of turns in its conversation."""

    role: str
    content: str
    place: int
    n_turns: int


_LOOP_VARIABLES = {
    "loop.index0": lambda turn: turn.place,
    "loop.index": lambda turn: turn.place + 1,
    "loop.first": lambda turn: turn.place == 0,
    "loop.last": lambda turn: turn.place == turn.n_turns - 1,
    "loop.length": lambda turn: turn.n_turns,
}


@dataclass
class Output:
    """Rendered text and the character spans produced by generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Renderer = Callable[[Turn | None, Output], None]


class Template(NamedTuple):
    """Renderers for the start of a conversation, for each of its turns and for its end."""

    head: Renderer
    turn: Renderer
    tail: Renderer


@dataclass(frozen=True)
class Scope:
    """The constants, functions and per-turn variables available to a block."""

    settings: Mapping[str, str | int | bool]
    functions: Mapping[str, Callable] = field(default_factory=lambda: _FUNCTIONS)
    facts: Mapping[str, Callable[[Turn], object]] = field(default_factory=dict)


def _fold_expression(node: Expression, scope: Scope) -> Expression:
    match node:
        case Name(name) if name in scope.settings:
            return Constant(scope.settings[name])
        case Name(name) if name not in scope.facts:
            raise TemplateError(f"{name!r} is not known here")
        case Apply(function, _) if function not in scope.functions:
            raise TemplateError(f"there is no filter {function!r}")
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, scope) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(
                    scope.functions[function](
                        *(argument.value for argument in arguments)
                    )
                )
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(
                    f"{function!r} cannot be applied: {error}"
                ) from error
        case ConditionalExpression(condition, then, otherwise):
            condition = _fold_expression(condition, scope)
            if isinstance(condition, Constant):
                return _fold_expression(then if condition.value else otherwise, scope)
            return ConditionalExpression(
                condition,
                _fold_expression(then, scope),
                _fold_expression(otherwise, scope),
            )
    return node


def _fold_statement(node: Emit | Branch | Generation, scope: Scope) -> Statements:
    match node:
        case Emit(value):
            return (Emit(_fold_expression(value, scope)),)
        case Generation(body):
            return (Generation(fold(body, scope)),)
        case Branch(condition, then, otherwise):
            condition = _fold_expression(condition, scope)
            if isinstance(condition, Constant):
                return fold(then if condition.value else otherwise, scope)
            return (Branch(condition, fold(then, scope), fold(otherwise, scope)),)


def fold(block: Statements, scope: Scope) -> Statements:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    folded = []
    for statement in (
        folded_node for node in block for folded_node in _fold_statement(node, scope)
    ):
        match folded[-1:], statement:
            case _, Emit(Constant("")):
                pass
            case [Emit(Constant(previous_text))], Emit(Constant(text)):
                folded[-1] = Emit(Constant(f"{previous_text}{text}"))
            case _:
                folded.append(statement)
    return tuple(folded)


def _compile_expression(
    node: Expression, scope: Scope
) -> Callable[[Turn | None], object]:
    match node:
        case Constant(value):
            return lambda _: value
        case Name(name):
            return scope.facts[name]
        case Apply(name, arguments):
            function = scope.functions[name]
            operands = [_compile_expression(argument, scope) for argument in arguments]
            return lambda turn: function(*[operand(turn) for operand in operands])
        case ConditionalExpression(condition, then, otherwise):
            predicate, eval_then, eval_else = (
                _compile_expression(expr, scope)
                for expr in (condition, then, otherwise)
            )
            return lambda turn: eval_then(turn) if predicate(turn) else eval_else(turn)


def _compile_statement(node: Emit | Branch | Generation, scope: Scope) -> Renderer:
    match node:
        case Emit(value):
            evaluate = _compile_expression(value, scope)

            def render(turn: Turn | None, output: Output) -> None:
                text = str(evaluate(turn))
                output.pieces.append(text)
                output.length += len(text)

        case Branch(condition, then, otherwise):
            predicate = _compile_expression(condition, scope)
            render_then = _compile_block(then, scope)
            render_else = _compile_block(otherwise, scope)

            def render(turn: Turn | None, output: Output) -> None:
                (render_then if predicate(turn) else render_else)(turn, output)

        case Generation(body):
            render_body = _compile_block(body, scope)

            def render(turn: Turn | None, output: Output) -> None:
                start = output.length
                n_prior_spans = len(output.spans)
                render_body(turn, output)
                # Replace any nested spans with the enclosing span.
                output.spans[n_prior_spans:] = [(start, output.length)]

    return render


def _compile_block(block: Statements, scope: Scope) -> Renderer:
    renderers = [_compile_statement(statement, scope) for statement in block]

    def render(turn: Turn | None, output: Output) -> None:
        for renderer in renderers:
            renderer(turn, output)

    return render


def compile_template(
    source: str,
    settings: Mapping[str, str | int | bool] | None = None,
    filters: Mapping[str, Callable[[str], str]] | None = None,
) -> Template:
    """Parse, constant-fold and compile a template. Unknown names and filters fail at compile time."""
    tree = parse(source)
    functions = _FUNCTIONS | {
        f"|{name}": function for name, function in (filters or {}).items()
    }
    message_variables = {
        f"{tree.variable}.{name}": operator.attrgetter(name)
        for name in ("role", "content")
    }
    global_scope = Scope(settings or {}, functions)
    loop_scope = Scope(settings or {}, functions, _LOOP_VARIABLES | message_variables)
    blocks = (
        (tree.head, global_scope),
        (tree.body, loop_scope),
        (tree.tail, global_scope),
    )
    return Template(
        *(_compile_block(fold(block, scope), scope) for block, scope in blocks)
    )
