"""A small sandboxed template language for chat formats.

A template is text with ``{{ expression }}`` and the statements ``if`` /
``elif`` / ``else`` / ``endif``, ``for x in y`` / ``endfor`` and ``generation``
/ ``endgeneration``, which marks what a model is trained to write.  Expressions
know strings, whole numbers, ``true``, ``false``, ``none``, names, ``a.b`` and
``a['b']`` (keys of mappings only), ``| filter``, ``+``, ``==``, ``!=``,
``and``, ``or``, ``not`` and parentheses.  Nothing else of Python can be reached.

``compile_template`` parses a template into a syntax tree, works out constant
parts and turns the rest into Python closures.  They read messages one by one
and hand out text as they go, so a conversation of any length can be rendered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|(\w+)|(==|!=|[-+|.()\[\]]))""")
_CONSTANTS = {"true": True, "false": False, "none": None}

#: An expression or a statement as a tuple: its kind, then its parts.
Node = tuple
Scope = dict[str, Any]


class TemplateError(ValueError):
    """The template is malformed or asks for something unknown."""


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            match = _TOKENS.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((match.lastindex, match[match.lastindex]))
            at = match.end()
        self.at = 0

    def parse(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r} in {self.source!r}")
        return node

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] > 2 and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing in {self.source!r}")

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> Node:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        if sign := self.take("==", "!="):
            node = (sign, node, self.joined())
        return node

    def joined(self) -> Node:
        node = self.value()
        while self.take("+"):
            node = ("+", node, self.value())
        return node

    def value(self) -> Node:
        if self.at >= len(self.tokens):
            raise TemplateError(f"a value is missing in {self.source!r}")
        kind, text = self.tokens[self.at]
        self.at += 1
        if kind == 1:
            node: Node = ("constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1], flags=re.S))
        elif kind == 2:
            node = ("constant", int(text))
        elif kind == 3:
            node = ("constant", _CONSTANTS[text]) if text in _CONSTANTS else ("name", text)
        elif text == "(":
            node = self.either()
            self.need(")")
        else:
            raise TemplateError(f"unexpected {text!r} in {self.source!r}")
        while sign := self.take(".", "[", "|"):
            if sign == "[":
                node = ("key", node, self.either())
                self.need("]")
            else:
                kind, name = self.tokens[self.at] if self.at < len(self.tokens) else (0, "")
                if kind != 3:
                    raise TemplateError(f"a name is missing after {sign!r} in {self.source!r}")
                self.at += 1
                node = ("key", node, ("constant", name)) if sign == "." else ("filter", node, name)
        return node


def parse(source: str) -> list[Node]:
    """The syntax tree of a template: its statements in order."""
    pieces = iter(_TAGS.split(source))

    def block(*ends: str) -> tuple[list[Node], str]:
        body: list[Node] = []
        for piece in pieces:
            if piece.startswith("{{"):
                body.append(("print", _Expression(piece[2:-2]).parse()))
            elif not piece.startswith("{%"):
                if piece:
                    body.append(("print", ("constant", piece)))
            else:
                tag = piece[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return body, tag
                if word == "if":
                    body.append(branch(rest))
                elif word == "for" and (match := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.S)):
                    body.append(("for", match[1], _Expression(match[2]).parse(), block("endfor")[0]))
                elif word == "generation":
                    body.append(("generation", block("endgeneration")[0]))
                else:
                    raise TemplateError(f"unknown statement {tag!r}")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return body, ""

    def branch(condition: str) -> Node:
        test = _Expression(condition).parse()
        body, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            return ("if", test, body, [branch(end[4:])])
        return ("if", test, body, block("endif")[0] if end == "else" else [])

    return block()[0]


_PURE: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Node:
    """An expression with its constant parts worked out."""
    kind, *parts = node
    if kind in ("constant", "name"):
        return node
    if kind == "filter":
        if parts[1] not in filters:
            raise TemplateError(f"unknown filter {parts[1]!r}")
        inner = fold(parts[0], filters)
        return ("constant", filters[parts[1]](_text(inner[1]))) if inner[0] == "constant" else ("filter", inner, parts[1])
    parts = [fold(p, filters) for p in parts]
    if kind in _PURE and all(p[0] == "constant" for p in parts):
        return ("constant", _PURE[kind](*(p[1] for p in parts)))
    return (kind, *parts)


def fold_all(body: list[Node], filters: Mapping[str, Callable[[str], str]]) -> list[Node]:
    """Statements with constants worked out, dead branches gone and neighbouring texts joined."""
    out: list[Node] = []
    for kind, *parts in body:
        if kind == "print":
            node = fold(parts[0], filters)
            if node[0] == "constant" and out and out[-1][0] == "print" and out[-1][1][0] == "constant":
                node = ("constant", _text(out.pop()[1][1]) + _text(node[1]))
            out.append(("print", node))
        elif kind == "if":
            test = fold(parts[0], filters)
            if test[0] == "constant":
                out += fold_all(parts[1] if test[1] else parts[2], filters)
            else:
                out.append(("if", test, fold_all(parts[1], filters), fold_all(parts[2], filters)))
        elif kind == "for":
            out.append(("for", parts[0], fold(parts[1], filters), fold_all(parts[2], filters)))
        else:
            out.append((kind, fold_all(parts[0], filters)))
    return out


def _evaluator(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope], Any]:
    kind, *parts = node
    if kind == "constant":
        return lambda scope, value=parts[0]: value
    if kind == "name":
        return lambda scope, name=parts[0]: scope.get(name)
    if kind == "filter":
        inner, call = _evaluator(parts[0], filters), filters[parts[1]]
        return lambda scope: call(_text(inner(scope)))
    values = [_evaluator(p, filters) for p in parts]
    if kind == "key":
        thing, key = values

        def look_up(scope: Scope) -> Any:
            found = thing(scope)
            return found.get(key(scope)) if isinstance(found, dict) else None

        return look_up
    if kind == "and":
        return lambda scope: values[0](scope) and values[1](scope)
    if kind == "or":
        return lambda scope: values[0](scope) or values[1](scope)
    apply = _PURE[kind]
    return lambda scope: apply(*[v(scope) for v in values])


#: Writes text pieces, each with whether the model is trained to write it.
Writer = Callable[[Scope, bool], Iterator[tuple[str, bool]]]


def _writer(body: list[Node], filters: Mapping[str, Callable[[str], str]]) -> Writer:
    steps = [_statement(node, filters) for node in body]

    def write(scope: Scope, generated: bool) -> Iterator[tuple[str, bool]]:
        for step in steps:
            yield from step(scope, generated)

    return write


def _statement(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Writer:
    kind, *parts = node
    if kind == "print":
        value = _evaluator(parts[0], filters)
        return lambda scope, generated: iter([(_text(value(scope)), generated)])
    if kind == "generation":
        inner = _writer(parts[0], filters)
        return lambda scope, generated: inner(scope, True)
    if kind == "if":
        test, then, other = _evaluator(parts[0], filters), _writer(parts[1], filters), _writer(parts[2], filters)
        return lambda scope, generated: (then if test(scope) else other)(scope, generated)
    name, things, inner = parts[0], _evaluator(parts[1], filters), _writer(parts[2], filters)

    def repeat(scope: Scope, generated: bool) -> Iterator[tuple[str, bool]]:
        found = things(scope)
        if isinstance(found, (str, dict)) or not isinstance(found, Iterable):
            raise TemplateError("'for' needs a list")
        for index, thing in enumerate(found):
            yield from inner({**scope, name: thing, "loop": {"index": index + 1, "first": index == 0}}, generated)

    return repeat


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]] | None = None) -> Callable[..., Iterator[tuple[str, bool]]]:
    """A function that renders the template with the given names.

    It yields pieces of text, each with whether it lies in a ``generation``
    block.  Missing names and keys are empty.
    """
    known = dict(filters or {})
    write = _writer(fold_all(parse(source), known), known)
    return lambda **names: write(names, False)
