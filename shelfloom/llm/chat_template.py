"""A compiler for chat templates: parse to a syntax tree, fold constants, and generate closures.

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}     exactly once, at the top level
    {% generation %} {% endgeneration %}           marks the text that the loss is computed on

A minus sign just inside a tag strips the adjacent whitespace. Expressions use Python syntax, with
literals, names, fields, comparisons, `+ - %`, `and or not`, `a if b else c` and the FUNCTIONS below. The
loop exposes `message.role`, `message.content`, and `loop.index0`, `index`, `first`, `last` and `length`.

Templates are sandboxed to these values: fields are dictionary keys, and no Python code is evaluated.
Variables set in a turn are scoped to that turn, so any slice of a conversation can be rendered independently.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "title": str.title,
    "length": len,
    "str": str,
}

_LITERALS = {"true": True, "false": False, "none": None}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses something outside the sandbox."""


@dataclass(frozen=True)
class Node:
    """A syntax tree node.

    Expressions: `constant` and `name` have a value, `call` a function and arguments, and `choice` a test and
    two branches. Statements: `block`, `output`, `set`, `loop`, `generation`, and `choice` between two blocks.
    """

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


@dataclass
class Rendering:
    """Render state for the `messages` starting at index `offset` in a conversation of `length` turns."""

    messages: Sequence[Mapping[str, str]]
    offset: int
    length: int
    muted: bool
    names: dict[str, Any] = field(default_factory=dict)
    pieces: list[str] = field(default_factory=list)
    written: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


class ChatTemplate:
    """A compiled template. `constants` are fixed values, such as control strings, that it can reference by name."""

    def __init__(
        self, source: str, constants: Mapping[str, str | int | bool] | None = None
    ):
        self.tree = fold(_Parser(source, _LITERALS | dict(constants or {})).template())
        self._run = _compile_node(self.tree)

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        offset: int = 0,
        length: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render all or part of a conversation. Return the text and the code point spans of its generation blocks."""
        state = Rendering(
            messages,
            offset,
            len(messages) if length is None else length,
            muted=offset > 0,
        )
        self._run(state)
        return "".join(state.pieces), state.spans


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, Any]):
        self._tokens = self._tokenize(source)
        self._constants = constants
        self._variables = set()

    def template(self) -> Node:
        tree, _, _ = self._block((), ("",))
        if [child.kind for child in tree.children].count("loop") != 1:
            raise TemplateError("a template needs exactly one loop over the messages")
        return tree

    @staticmethod
    def _tokenize(source: str) -> Iterator[tuple[str, str]]:
        """Yield (keyword, content) pairs. An empty keyword marks the end of the source."""
        parts = ["", *_TAG.split(source), ""]
        for prev_tag, text, tag in zip(
            parts[::2], parts[1::2], parts[2::2], strict=False
        ):
            if re.search(r"\{[{%#]", text):
                raise TemplateError(f"unclosed tag in {text!r}")
            text = text.lstrip() if prev_tag[-3:-2] == "-" else text
            yield "{text}", text.rstrip() if tag[2:3] == "-" else text
            tag_body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
            if tag.startswith("{{"):
                yield "{output}", tag_body
            elif tag.startswith("{%"):
                keyword, content = re.fullmatch(
                    r"(\w*)\s*(.*)", tag_body, re.DOTALL
                ).groups()
                yield keyword or tag, content
        yield "", ""

    def _block(
        self, open_blocks: tuple[str, ...], end_keywords: tuple[str, ...]
    ) -> tuple[Node, str, str]:
        """Parse statements up to one of `end_keywords`. Return the block, that keyword and the rest of its tag."""
        statements = []
        while True:
            keyword, content = next(self._tokens)
            if keyword in end_keywords:
                return Node("block", children=tuple(statements)), keyword, content
            statements.append(self._statement(keyword, content, open_blocks))

    def _statement(
        self, keyword: str, content: str, open_blocks: tuple[str, ...]
    ) -> Node:
        block_stack = (*open_blocks, keyword)
        match keyword:
            case "{text}":
                return Node("output", children=(Node("constant", content),))
            case "{output}":
                return Node("output", children=(self._expression(content),))
            case "set" if tag_match := re.fullmatch(
                r"(\w+)\s*=(.*)", content, re.DOTALL
            ):
                value = self._expression(tag_match[2])
                return Node("set", self._declare(tag_match[1]), (value,))
            case "for" if not open_blocks and (
                tag_match := re.fullmatch(r"(\w+)\s+in\s+messages", content)
            ):
                outer_scope = set(self._variables)
                name = self._declare(tag_match[1])
                _ = self._declare("loop")
                body, self._variables = (
                    self._block(block_stack, ("endfor",))[0],
                    outer_scope,
                )
                return Node("loop", name, (body,))
            case "generation" if keyword not in open_blocks:
                return Node(
                    "generation",
                    children=(self._block(block_stack, ("endgeneration",))[0],),
                )
            case "if":
                test = self._expression(content)
                else_body = Node("block")
                body, end_keyword, content = self._block(
                    block_stack, ("elif", "else", "endif")
                )
                if end_keyword == "elif":
                    else_body = self._statement("if", content, open_blocks)
                elif end_keyword == "else":
                    else_body = self._block(block_stack, ("endif",))[0]
                return Node("choice", children=(test, body, else_body))
        raise TemplateError(
            f"unexpected {f'{keyword} {content}'.strip() or 'end of the template'}"
        )

    def _declare(self, name: str) -> str:
        if name in self._constants:
            raise TemplateError(f"{name} is a constant")
        self._variables.add(name)
        return name

    def _expression(self, source: str) -> Node:
        try:
            return self._convert(
                ast.parse(source.strip().replace("\n", " "), mode="eval").body
            )
        except SyntaxError as error:
            raise TemplateError(f"malformed expression {source!r}") from error

    def _convert(self, tree: ast.expr) -> Node:
        def make_call(function: Callable, *arguments: ast.expr) -> Node:
            return Node("call", function, tuple(map(self._convert, arguments)))

        match tree:
            case ast.Constant(str() | int() | None as value):
                return Node("constant", value)
            case ast.Name(name) if name in self._constants:
                return Node("constant", self._constants[name])
            case ast.Name(name) if name in self._variables:
                return Node("name", name)
            case ast.Attribute(obj, name) | ast.Subscript(
                obj, ast.Constant(str(name))
            ) if (name[:1] != "_"):
                return make_call(operator.getitem, obj, ast.Constant(name))
            case ast.List(items) | ast.Tuple(items):
                return make_call(lambda *values: values, *items)
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return make_call(FUNCTIONS[name], argument)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return make_call(_OPERATORS[type(op)], operand)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return make_call(_OPERATORS[type(op)], left, right)
            case ast.IfExp(test, if_true, if_false):
                return Node(
                    "choice",
                    children=tuple(map(self._convert, (test, if_true, if_false))),
                )
            case ast.BoolOp(ast.And(), values):
                return reduce(
                    lambda acc, x: Node("choice", children=(x, acc, x)),
                    map(self._convert, values[::-1]),
                )
            case ast.BoolOp(ast.Or(), values):
                return reduce(
                    lambda acc, x: Node("choice", children=(x, x, acc)),
                    map(self._convert, values[::-1]),
                )
        raise TemplateError(f"{ast.unparse(tree)} is unknown or not allowed")


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches, and merge adjacent constant outputs."""
    children = tuple(map(fold, node.children))
    if node.kind == "call" and all(child.kind == "constant" for child in children):
        try:
            return Node("constant", node.value(*(child.value for child in children)))
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(f"a constant expression fails: {error}") from error
    if node.kind == "choice" and children[0].kind == "constant":
        return children[1] if children[0].value else children[2]
    if node.kind != "block":
        return Node(node.kind, node.value, children)
    statements = []
    for statement in (
        inner
        for child in children
        for inner in (child.children if child.kind == "block" else [child])
    ):
        match statements[-1:], statement:
            case _, Node("output", _, [Node("constant", "")]):
                continue
            case [Node("output", _, [Node("constant", left)])], Node(
                "output", _, [Node("constant", right)]
            ):
                statements[-1] = Node(
                    "output", children=(Node("constant", f"{left}{right}"),)
                )
            case _:
                statements.append(statement)
    return Node("block", children=tuple(statements))


def _compile_node(node: Node) -> Callable[[Rendering], Any]:
    """Compile a node to a closure that calls its children's closures, so rendering never walks the tree."""
    value = node.value
    children = [_compile_node(child) for child in node.children]

    def run_block(state: Rendering) -> None:
        for statement in children:
            statement(state)

    def run_output(state: Rendering) -> None:
        if not state.muted:
            state.pieces.append(text := str(children[0](state)))
            state.written += len(text)

    def run_set(state: Rendering) -> None:
        state.names[value] = children[0](state)

    def run_generation(state: Rendering) -> None:
        start = state.written
        children[0](state)
        if state.written > start:
            state.spans.append((start, state.written))

    def run_loop(state: Rendering) -> None:
        outer_scope, length, state.muted = state.names, state.length, False
        for i, message in enumerate(state.messages, state.offset):
            loop_vars = {
                "index0": i,
                "index": i + 1,
                "first": i == 0,
                "last": i == length - 1,
                "length": length,
            }
            state.names = outer_scope | {value: message, "loop": loop_vars}
            children[0](state)
        state.names, state.muted = (
            outer_scope,
            state.offset + len(state.messages) < length,
        )

    return {
        "constant": lambda state: value,
        "name": lambda state: state.names.get(value, ""),
        "call": lambda state: value(*[argument(state) for argument in children]),
        "choice": lambda state: (
            children[1](state) if children[0](state) else children[2](state)
        ),
        "block": run_block,
        "output": run_output,
        "set": run_set,
        "generation": run_generation,
        "loop": run_loop,
    }[node.kind]
