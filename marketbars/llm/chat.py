"""Formatting conversations with a small template language.

A template is text with ``{{ expression }}`` and the blocks ``for``, ``if`` / ``elif`` / ``else``
and ``generation``, which marks what a model is trained to write. Expressions know strings,
whole numbers, names, fields (``turn.role``), ``== != + and or not`` and filters (``| escape``).
There are no calls, and a field is only ever looked up in a dictionary, so a template can read
what it is given and nothing else.

``compile_template`` parses a template into a tree, computes what does not depend on the
conversation, and turns each node into a Python closure.

Control strings begin with ``<|``. Where a text itself has ``<``, any number of backslashes and
``|``, the filter ``escape`` adds one backslash, so a formatted text can always be read back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

CHAT = (
    "{% for turn in turns %}"
    + START
    + "{{ turn.role | escape }}"
    + SEPARATOR
    + "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    + "{% else %}{{ turn.text | escape }}{% endif %}"
    + END
    + "{% endfor %}"
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape,
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}


class TemplateError(ValueError):
    """The template is not well formed."""


@dataclass
class Rendered:
    """Text written so far, its length, and the spans written inside ``generation``."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


# The tree is made of tuples whose first item names the node:
#   expressions  (const, value) (name, name) (get, node, field) (filter, node, name)
#                (not, node) (==, a, b) (!=, a, b) (+, a, b) (and, a, b) (or, a, b)
#   statements   (text, string) (emit, node) (for, name, node, body) (if, [(node, body)]) (generation, body)

_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+.|()]))")
_WORDS = {"true": True, "false": False, "none": None}
_LEVELS = (("or",), ("and",), ("==", "!="), ("+",))


class _Expression:
    def __init__(self, source: str):
        self.items: list[tuple[str, Any]] = []
        source, at = source.strip(), 0
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            string, number, name, sign = m.groups()
            if string is not None:
                self.items.append(("const", string[1:-1]))
            elif number is not None:
                self.items.append(("const", int(number)))
            elif name in _WORDS:
                self.items.append(("const", _WORDS[name]))
            else:
                self.items.append(("name", name) if name and name not in ("and", "or", "not") else ("sign", name or sign))
            at = m.end()

    def take(self, *signs: str) -> str | None:
        if self.items and self.items[0][0] == "sign" and self.items[0][1] in signs:
            return self.items.pop(0)[1]
        return None

    def parse(self) -> tuple:
        node = self.binary(0)
        if self.items:
            raise TemplateError(f"unexpected {self.items[0][1]!r}")
        return node

    def binary(self, level: int) -> tuple:
        if level == len(_LEVELS):
            return self.unary()
        node = self.binary(level + 1)
        while sign := self.take(*_LEVELS[level]):
            node = (sign, node, self.binary(level + 1))
        return node

    def unary(self) -> tuple:
        if self.take("not"):
            return ("not", self.unary())
        if self.take("("):
            node = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
        elif self.items and self.items[0][0] != "sign":
            node = self.items.pop(0)
        else:
            raise TemplateError("an expression ends too early")
        while sign := self.take(".", "|"):
            if not self.items or self.items[0][0] != "name":
                raise TemplateError(f"a name must follow {sign!r}")
            name = self.items.pop(0)[1]
            if sign == "|" and name not in FILTERS:
                raise TemplateError(f"there is no filter {name!r}")
            node = ("get" if sign == "." else "filter", node, name)
        return node


def parse_template(source: str) -> list[tuple]:
    """The template's syntax tree."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL)

    def block(*ends: str) -> tuple[list[tuple], str]:
        body: list[tuple] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                body.append(("emit", _Expression(part[2:-2]).parse()))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return body, f"{word} {rest}"
                body.append(statement(word, rest))
            elif part:
                body.append(("text", part))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return body, ""

    def statement(word: str, rest: str) -> tuple:
        if word == "for" and (m := re.fullmatch(r"\s*(\w+) in (.+)", rest, re.DOTALL)):
            return ("for", m[1], _Expression(m[2]).parse(), block("endfor")[0])
        if word == "generation":
            return ("generation", block("endgeneration")[0])
        if word == "if":
            branches, condition = [], _Expression(rest).parse()
            while True:
                body, end = block("elif", "else", "endif")
                branches.append((condition, body))
                if end.startswith("endif"):
                    return ("if", branches)
                condition = _Expression(end[5:]).parse() if end.startswith("elif") else ("const", True)
        raise TemplateError(f"cannot read block {word!r}")

    return block()[0]


def _compute(kind: str, a: Any, b: Any = None) -> Any:
    if kind == "get":
        return a.get(b) if isinstance(a, dict) else None
    if kind == "filter":
        return FILTERS[b](_show(a))
    if kind == "+":
        return a + b if isinstance(a, int) and isinstance(b, int) else _show(a) + _show(b)
    return {"not": not a, "==": a == b, "!=": a != b}[kind]


def _show(value: Any) -> str:
    return "" if value is None else str(value)


def fold(node: tuple) -> tuple:
    """An expression with every part computed that has no names in it."""
    kind = node[0]
    if kind in ("const", "name"):
        return node
    if kind in ("get", "filter"):
        inner = fold(node[1])
        return ("const", _compute(kind, inner[1], node[2])) if inner[0] == "const" else (kind, inner, node[2])
    parts = [fold(n) for n in node[1:]]
    if kind in ("and", "or") and parts[0][0] == "const":
        return parts[1] if bool(parts[0][1]) == (kind == "and") else parts[0]
    if kind not in ("and", "or") and all(p[0] == "const" for p in parts):
        return ("const", _compute(kind, *(p[1] for p in parts)))
    return (kind, *parts)


def fold_body(body: list[tuple]) -> list[tuple]:
    """Statements with constant output as text, decided branches taken and neighbouring texts joined."""
    out: list[tuple] = []
    for node in body:
        new = [node]
        if node[0] == "emit":
            value = fold(node[1])
            new = [("text", _show(value[1]))] if value[0] == "const" else [("emit", value)]
        elif node[0] == "for":
            new = [("for", node[1], fold(node[2]), fold_body(node[3]))]
        elif node[0] == "generation":
            new = [("generation", fold_body(node[1]))]
        elif node[0] == "if":
            branches = []
            for condition, inner in node[1]:
                condition = fold(condition)
                if condition[0] != "const" or condition[1]:
                    branches.append((condition, fold_body(inner)))
                if condition[0] == "const" and condition[1]:
                    break
            sure = branches and branches[0][0][0] == "const"
            new = branches[0][1] if sure else [("if", branches)] if branches else []
        for n in new:
            if n[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + n[1])
            elif n != ("text", ""):
                out.append(n)
    return out


def _value(node: tuple) -> Callable[[dict], Any]:
    kind = node[0]
    if kind == "const":
        return lambda env: node[1]
    if kind == "name":
        return lambda env: env.get(node[1])
    first = _value(node[1])
    if kind in ("get", "filter"):
        return lambda env: _compute(kind, first(env), node[2])
    if kind == "not":
        return lambda env: not first(env)
    second = _value(node[2])
    if kind == "and":
        return lambda env: first(env) and second(env)
    if kind == "or":
        return lambda env: first(env) or second(env)
    return lambda env: _compute(kind, first(env), second(env))


def _writer(body: list[tuple]) -> Callable[[dict, Rendered], None]:
    steps = [_step(node) for node in body]

    def write(env: dict, out: Rendered) -> None:
        for step in steps:
            step(env, out)

    return write


def _step(node: tuple) -> Callable[[dict, Rendered], None]:
    kind = node[0]
    if kind == "text":
        return lambda env, out: out.write(node[1])
    if kind == "emit":
        value = _value(node[1])
        return lambda env, out: out.write(_show(value(env)))
    if kind == "generation":
        inner = _writer(node[1])

        def generation(env: dict, out: Rendered) -> None:
            start = out.size
            inner(env, out)
            out.spans.append((start, out.size))

        return generation
    if kind == "for":
        items, inner = _value(node[2]), _writer(node[3])

        def loop(env: dict, out: Rendered) -> None:
            values = items(env) or ()
            for i, item in enumerate(values):
                place = {"index": i + 1, "first": i == 0, "last": i + 1 == len(values)}
                inner(env | {node[1]: item, "loop": place}, out)

        return loop
    branches = [(_value(condition), _writer(body)) for condition, body in node[1]]

    def choose(env: dict, out: Rendered) -> None:
        for condition, write in branches:
            if condition(env):
                return write(env, out)

    return choose


def compile_template(source: str) -> Callable[..., Rendered]:
    """A function that renders the template with the names it is given."""
    write = _writer(fold_body(parse_template(source)))

    def render(**env: Any) -> Rendered:
        out = Rendered()
        write(env, out)
        return out

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a conversation formatted with ``CHAT``."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, text = turn.removeprefix(START).split(SEPARATOR)
        turns.append((unescape(role), unescape(text)))
    return turns


def format_conversations(conversations: DataFrame, template: str = CHAT) -> DataFrame:
    """Each conversation as one formatted text.

    Returns conv_id, formatted and generated: the spans ``{start, end}`` of ``formatted``, in code
    points, that lie under the loss mask.

    Turns are in the order of ``turn``, null first; equal turn numbers and repeated rows are all
    kept, in the order of role and text. A null role or text is empty. Null is a conversation of
    its own. Other columns are ignored; an empty table gives no conversations. One conversation
    is one record, so it must fit into a task's memory.
    """
    compile_template(template)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            done = [render(turns=turns.as_py()) for turns in batch.column(1)]
            texts = pa.array([d.text for d in done], pa.string())
            marks = pa.array([[{"start": a, "end": b} for a, b in d.spans] for d in done], spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, marks], ["conv_id", "formatted", "generated"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {kind}, formatted string, generated array<struct<start: bigint, end: bigint>>")
