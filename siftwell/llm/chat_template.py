"""Compile a chat template into Python closures.

Templates use a restricted subset of Jinja syntax:

- ``{{ expression }}`` outputs a value and ``{# ... #}`` is a comment. A ``-`` inside a delimiter trims adjacent whitespace.
- Exactly one top-level ``{% for message in messages %}`` is required. It exposes ``message.role``,
  ``message.content`` and ``loop.index``, ``.index0``, ``.first``, ``.last`` and ``.length``. A turn cannot reference
  other turns, so a long conversation can be rendered across multiple tasks.
- ``{% if %}``, ``{% elif %}`` and ``{% else %}`` are conditionals, and ``{% generation %}`` marks a loss span.
- Expressions support strings, integers, ``true``, ``false``, lists, named constants, ``a if c else b``, ``or``, ``and``,
  ``not``, comparisons, ``in``, ``+``, ``-``, ``~``, ``%`` and the filters trim, lower, upper, capitalize and length.

Templates are sandboxed by design: names are resolved at compile time, with no access to Python attributes or calls.
Only text that folds to a constant is output verbatim. Values that depend on a message are escaped.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Field:
    """A reference to a message or loop field of the current turn."""

    name: str


@dataclass(frozen=True)
class Operation:
    name: str
    operands: tuple


@dataclass(frozen=True)
class Conditional:
    """An inline ``if`` expression or an ``{% if %}`` statement, with expressions or blocks as its branches."""

    test: object
    then: object
    otherwise: object


@dataclass(frozen=True)
class Block:
    parts: tuple
    generated: bool = False


Node = Constant | Field | Operation | Conditional | Block

_MESSAGE_FIELDS = ("role", "content")
_LOOP_FIELDS = ("index", "index0", "first", "last", "length")
_FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}
# Operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    {"or": lambda a, b: a or b},
    {"and": lambda a, b: a and b},
    {"not": operator.not_},
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
    }
    | {"in": lambda a, b: a in b, "not in": lambda a, b: a not in b},
    {"+": operator.add, "-": operator.sub},
    {"~": lambda a, b: f"{a}{b}"},
    {"%": lambda a, b: operator.index(a) % operator.index(b)},
)
_FUNCTIONS = {
    "list": lambda *items: items,
    **_FILTERS,
    **{name: f for level in _PRECEDENCE_LEVELS for name, f in level.items()},
}

_STRING = r""" '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" """
_TAG = re.compile(
    rf"""\{{\#.*?\#}} | \{{([{{%])(-?) ((?:{_STRING}|[^'"])*?) (-?)[}}%]}}""",
    re.VERBOSE | re.DOTALL,
)
_TOKEN = re.compile(
    rf"{_STRING} | not[ ]in\b | \w+ | [=!<>]= | \S", re.VERBOSE | re.ASCII | re.DOTALL
)


def _tokenize(source: str) -> Iterator[Constant | str]:
    """Yield literal text as constants, and each tag as ``{`` or ``%`` followed by its tokens and ``}``."""
    position, trim_start = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if trim_start else text
        yield Constant(text.rstrip() if tag and tag[2] else text)
        if tag:
            position, trim_start = tag.end(), bool(tag[4])
            yield from (tag[1], *_TOKEN.findall(tag[3]), "}") if tag[1] else ()


class _Parser:
    """Recursive descent parser that builds a template's abstract syntax tree (AST)."""

    def __init__(self, source: str, constants: Mapping[str, object]) -> None:
        self._tokens = deque(_tokenize(source))
        self._constants = {"true": True, "false": False, **constants}
        self._records: dict[str, Sequence[str]] = {}

    def _next(self) -> Constant | str:
        if not self._tokens:
            raise TemplateError("the template ends too early")
        return self._tokens.popleft()

    def _accept(self, *tokens: str) -> bool:
        matched = len(self._tokens) >= len(tokens) and all(
            map(operator.eq, tokens, self._tokens)
        )
        for _ in tokens if matched else ():
            self._tokens.popleft()
        return matched

    def _expect(self, *tokens: str) -> None:
        if not self._accept(*tokens):
            raise TemplateError(
                f"expected {' '.join(tokens)!r} before {list(self._tokens)[:3]}"
            )

    def template(self) -> list[Block]:
        """Parse the template into its prefix, message loop body and suffix."""
        prefix = self._block()
        self._expect("%", "for")
        self._records = {self._next(): _MESSAGE_FIELDS, "loop": _LOOP_FIELDS}
        self._expect("in", "messages", "}")
        loop_body = self._block()
        self._expect("%", "endfor", "}")
        self._records = {}
        suffix = self._block()
        if self._tokens:
            raise TemplateError(f"unexpected {self._tokens[1]!r}")
        return [prefix, loop_body, suffix]

    def _block(self) -> Block:
        parts: list[Node] = []
        while True:
            if self._tokens and isinstance(self._tokens[0], Constant):
                parts.append(self._next())
            elif self._accept("{"):
                parts.append(self._expression())
                self._expect("}")
            elif self._accept("%", "if"):
                parts.append(self._branches())
                self._expect("%", "endif", "}")
            elif self._accept("%", "generation", "}"):
                parts.append(Block(self._block().parts, generated=True))
                self._expect("%", "endgeneration", "}")
            else:
                return Block(tuple(parts))

    def _branches(self) -> Conditional:
        test = self._expression()
        self._expect("}")
        then = self._block()
        if self._accept("%", "elif"):
            return Conditional(test, then, self._branches())
        return Conditional(
            test,
            then,
            self._block() if self._accept("%", "else", "}") else Constant(""),
        )

    def _expression(self) -> Node:
        node = self._operation(0)
        if not self._accept("if"):
            return node
        return Conditional(
            self._operation(0),
            node,
            self._expression() if self._accept("else") else Constant(""),
        )

    def _operation(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._filtered()
        if "not" in _PRECEDENCE_LEVELS[level]:
            return (
                Operation("not", (self._operation(level),))
                if self._accept("not")
                else self._operation(level + 1)
            )
        node = self._operation(level + 1)
        while self._tokens[0] in _PRECEDENCE_LEVELS[level]:
            node = Operation(self._next(), (node, self._operation(level + 1)))
        return node

    def _filtered(self) -> Node:
        node = self._atom()
        while self._accept("|"):
            if (name := self._next()) not in _FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = Operation(name, (node,))
        return node

    def _atom(self) -> Node:
        token = self._next()
        if token == "(":
            node = self._expression()
            self._expect(")")
            return node
        if token == "[":
            items = [self._expression()]
            while self._accept(","):
                items.append(self._expression())
            self._expect("]")
            return Operation("list", tuple(items))
        if token in self._records:
            accessor, name = self._next(), self._next()
            if accessor == "[" and self._accept("]"):
                accessor, name = ".", name[1:-1]
            if accessor != "." or name not in self._records[token]:
                raise TemplateError(
                    f"{token} has only {', '.join(self._records[token])}"
                )
            return Field(name)
        if token in self._constants:
            return Constant(self._constants[token])
        if token[0] in "'\"":
            return Constant(ast.literal_eval(token.replace("\n", r"\n")))
        if token.isdecimal():
            return Constant(int(token))
        raise TemplateError(f"unknown name {token!r}")


def _contains_string_literal(node: Node) -> bool:
    """Return whether an expression is a string literal, or a concatenation or conditional that can output one."""
    match node:
        case Constant(value):
            return isinstance(value, str)
        case Operation("+" | "~", operands):
            return any(map(_contains_string_literal, operands))
        case Conditional(_, then, otherwise):
            return _contains_string_literal(then) or _contains_string_literal(otherwise)
    return False


def _flatten(node: Node) -> Iterator[Node]:
    """Flatten a constant-folded node into output nodes, keeping template literals separate from message text."""
    match node:
        case Block(parts, False):
            yield from parts
        case Operation(_, operands) if _contains_string_literal(node):
            for operand in operands:
                yield from _flatten(operand)
        case Conditional(test, then, otherwise):
            yield Conditional(
                test, _merge_into_block([then]), _merge_into_block([otherwise])
            )
        case _:
            yield node


def _merge_into_block(folded_nodes: Sequence[Node], generated: bool = False) -> Block:
    parts: list[Node] = []
    for part in (child for node in folded_nodes for child in _flatten(node)):
        if isinstance(part, Constant):
            previous_text = (
                parts.pop().value if parts and isinstance(parts[-1], Constant) else ""
            )
            part = Constant(f"{previous_text}{part.value}")
        if part != Constant(""):
            parts.append(part)
    return Block(tuple(parts), generated)


def fold(node: Node) -> Node:
    """Apply constant folding: evaluate constant operations, remove dead branches and merge adjacent literals."""
    match node:
        case Operation(name, operands):
            operands = tuple(map(fold, operands))
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    _FUNCTIONS[name](*(operand.value for operand in operands))
                )
            return Operation(name, operands)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Block(parts, generated):
            return _merge_into_block([fold(part) for part in parts], generated)
    return node


def parse(source: str, constants: Mapping[str, object]) -> list[Node]:
    """Parse a template into constant-folded ASTs for its prefix, message loop body and suffix."""
    return [fold(block) for block in _Parser(source, constants).template()]


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the loss spans, in code points, of its ``{% generation %}`` blocks."""

    pieces: list[str] = field(default_factory=list)
    size: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


def _compile_expression(node: Node) -> Callable[[dict], object]:
    match node:
        case Constant(value):
            return lambda context: value
        case Field(name):
            return operator.itemgetter(name)
        case Operation(name, operands):
            function = _FUNCTIONS[name]
            evaluators = [_compile_expression(operand) for operand in operands]
            return lambda context: function(
                *[evaluate(context) for evaluate in evaluators]
            )
    test, then, otherwise = map(
        _compile_expression, (node.test, node.then, node.otherwise)
    )
    return lambda context: then(context) if test(context) else otherwise(context)


def compile_renderer(
    node: Node, escape: Callable[[str], str], in_loss_span: bool = False
) -> Callable[[dict, RenderBuffer], None]:
    """Compile a constant-folded AST into a closure that renders it to a buffer, given one turn's fields."""
    match node:
        case Constant(text):
            return lambda context, buffer: buffer.write(text)
        case Conditional():
            test = _compile_expression(node.test)
            then, otherwise = (
                compile_renderer(branch, escape, in_loss_span)
                for branch in (node.then, node.otherwise)
            )
            return lambda context, buffer: (
                then(context, buffer) if test(context) else otherwise(context, buffer)
            )
        case Block(parts, generated):
            renderers = [
                compile_renderer(part, escape, in_loss_span or generated)
                for part in parts
            ]

            def render_block(context: dict, buffer: RenderBuffer) -> None:
                span_start = buffer.size
                for render in renderers:
                    render(context, buffer)
                if generated and not in_loss_span:
                    buffer.loss_spans.append((span_start, buffer.size))

            return render_block
    evaluate = _compile_expression(node)
    return lambda context, buffer: buffer.write(escape(str(evaluate(context))))
