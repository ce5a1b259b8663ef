"""Compile a chat template once: apply constant folding, then compile each AST node to a closure."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from loanweave.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    Emit,
    Generation,
    Loop,
    TemplateError,
    Variable,
    as_text,
    parse,
)

MESSAGES = "messages"


@dataclass
class RenderedOutput:
    """Buffer of rendered text, with the (start, end) code point offsets of each generation span."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Closure = Callable[[dict[str, Any], RenderedOutput], Any]


def fold(node: Any, constants: Mapping[str, Any]) -> Any:
    """Return the AST with constants folded, dead branches removed and adjacent literals merged."""
    match node:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, operands):
            operands = tuple(fold(operand, constants) for operand in operands)
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(function(*(operand.value for operand in operands)))
            return Apply(function, operands)
        case Conditional(condition, if_true, if_false):
            if isinstance(condition := fold(condition, constants), Constant):
                return fold(if_true if condition.value else if_false, constants)
            return Conditional(
                condition, fold(if_true, constants), fold(if_false, constants)
            )
        case Assign(name, _) | Loop(name, _, _) if (
            name in constants or name == MESSAGES
        ):
            raise TemplateError(f"'{name}' cannot be given a new value")
        case Assign(name, value):
            return Assign(name, fold(value, constants))
        case Loop(name, items, body):
            return Loop(name, fold(items, constants), fold(body, constants))
        case Emit(inner) | Generation(inner):
            return type(node)(fold(inner, constants))
        case Block(statements):
            return _flatten_statements(
                [fold(statement, constants) for statement in statements]
            )
    return node


def _flatten_statements(statements: Sequence[Any]) -> Block:
    flattened: list[Any] = []
    for outer in statements:
        for statement in outer.statements if isinstance(outer, Block) else [outer]:
            match flattened[-1:], statement:
                case [Emit(Constant(previous))], Emit(Constant(current)):
                    flattened[-1] = Emit(Constant(as_text(previous) + as_text(current)))
                case _, Emit(Constant("" | None)):
                    pass
                case _:
                    flattened.append(statement)
    return Block(tuple(flattened))


def _render_loop(
    name: str,
    body: Closure,
    items: Sequence,
    offset: int,
    total: int,
    scope: dict,
    out: RenderedOutput,
) -> None:
    """Render each iteration in its own scope, so assignments do not leak between iterations."""
    for index, item in enumerate(items, offset):
        loop = {
            "index": index + 1,
            "index0": index,
            "first": index == 0,
            "last": index == total - 1,
            "length": total,
        }
        body(scope | {name: item, "loop": loop}, out)


def _compile_node(node: Any) -> Closure:
    match node:
        case Constant(value):
            return lambda scope, out: value
        case Variable(name):
            return lambda scope, out: scope.get(name)
        case Apply(function, operands):
            closures = list(map(_compile_node, operands))
            return lambda scope, out: function(
                *[closure(scope, out) for closure in closures]
            )
        case Conditional():
            condition, if_true, if_false = map(_compile_node, node)
            return lambda scope, out: (if_true if condition(scope, out) else if_false)(
                scope, out
            )
        case Block(statements):
            closures = list(map(_compile_node, statements))
            return lambda scope, out: [closure(scope, out) for closure in closures]
        case Emit(expression):
            evaluate = _compile_node(expression)
            return lambda scope, out: out.write(as_text(evaluate(scope, out)))
        case Assign(name, expression):
            evaluate = _compile_node(expression)
            return lambda scope, out: scope.update({name: evaluate(scope, out)})
        case Loop(name, expression, block):
            evaluate, body = _compile_node(expression), _compile_node(block)

            def run_loop(scope: dict, out: RenderedOutput) -> None:
                items = list(evaluate(scope, out) or ())
                _render_loop(name, body, items, 0, len(items), scope, out)

            return run_loop
        case Generation(block):
            body = _compile_node(block)

            def render_generation(scope: dict, out: RenderedOutput) -> None:
                start = out.length
                n_previous_spans = len(out.generated)
                body(scope, out)
                out.generated[n_previous_spans:] = [(start, out.length)]

            return render_generation


def _iter_variables(node: Any) -> Iterator[str]:
    if isinstance(node, Variable):
        yield node.name
    elif isinstance(node, tuple) and not isinstance(node, Constant):
        for child in node:
            yield from _iter_variables(child)


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> Callable[..., RenderedOutput]:
    """Compile a template and its constants to a function `render(messages, offset=0, total=None)`.

    The template must use `messages` exactly once, in a top-level loop. This allows a long conversation to be
    rendered in chunks and concatenated: `offset` is the index of the chunk's first message, and `total` is the
    number of messages in the whole conversation.
    """
    tree = fold(parse(source), constants or {})
    is_message_loop = [
        isinstance(node, Loop) and list(_iter_variables(node.items)) == [MESSAGES]
        for node in tree.statements
    ]
    if list(_iter_variables(tree)).count(MESSAGES) != 1 or not any(is_message_loop):
        raise TemplateError(
            f"A template must use '{MESSAGES}' exactly once, in a loop at its top level"
        )
    index = is_message_loop.index(True)
    name, items, block = tree.statements[index]
    if not isinstance(items, Variable):
        raise TemplateError(f"The loop must run over '{MESSAGES}' as they are")
    header, body, footer = map(
        _compile_node,
        (Block(tree.statements[:index]), block, Block(tree.statements[index + 1 :])),
    )

    def render(
        messages: Sequence[dict], offset: int = 0, total: int | None = None
    ) -> RenderedOutput:
        scope = {}
        out = RenderedOutput()
        end = offset + len(messages)
        header(scope, RenderedOutput() if offset else out)
        _render_loop(name, body, messages, offset, total or end, scope, out)
        if end == (total or end):
            footer(scope, out)
        return out

    return render
