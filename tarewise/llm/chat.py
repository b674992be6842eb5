"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` and ``{% statement %}`` tags:

* statements: ``for x in list`` / ``endfor``, ``if`` / ``elif`` / ``else`` / ``endif``,
  ``generation`` / ``endgeneration`` around what a model is trained to write;
* expressions: names, attributes (``turn.role``), strings, ``==``, ``!=``, ``not``,
  ``and``, ``or``, ``+`` and the filters ``escape``, ``escape_line`` and ``trim``.

There is nothing else: no calls, no indexing, no access to Python objects, so a
template from anywhere can do no harm. It is parsed to a syntax tree, constant
parts are folded, and the rest becomes nested Python closures that append text to
a list and note the spans of generated text.

The filter ``escape`` doubles backslashes and breaks up the template's control
strings, so that texts can't forge a turn; :func:`unescape` restores them exactly.

Conversations are gathered by id. A null text or role is empty, rows with the same
turn number follow in order of role and text, repeated rows are kept, and turns
without a number come first. An empty table gives an empty result. A long
conversation is written in numbered parts that end after whole turns; its turns and
parts wait in temporary files, so that its length is not bound by memory.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from tempfile import TemporaryFile
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[TURN]", "[/TURN]")
CHAT = (
    "<s>{% for turn in turns %}"
    "{% if turn.role == 'user' %}[INST] {{ turn.text | escape }} [/INST]"
    "{% elif turn.role == 'assistant' %} {% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
    "{% else %}[TURN] {{ turn.role | escape_line }}\n{{ turn.text | escape }} [/TURN]{% endif %}"
    "{% endfor %}"
)

# A part of a conversation ends after the turn that brings it to so many characters.
PART_CHARS = 1 << 20

Scope = dict[str, Any]
Render = Callable[[Scope, "Output"], None]
Value = Callable[[Scope], Any]


class Stored:
    """Items in a temporary file, which can be read any number of times."""

    def __init__(self, items: Iterable[Any] = ()) -> None:
        self.file = TemporaryFile()
        self.end = 0
        for item in items:
            self.append(item)

    def append(self, item: Any) -> None:
        self.file.seek(self.end)
        pickle.dump(item, self.file)
        self.end = self.file.tell()

    def __iter__(self) -> Iterator[Any]:
        at = 0
        while at < self.end:
            self.file.seek(at)
            item = pickle.load(self.file)
            at = self.file.tell()
            yield item


class Output:
    """Text written so far and the spans, in characters, that a model is trained on; long text moves to ``store`` in parts."""

    def __init__(self, store: Stored | None = None) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []
        self.open: list[int] = []
        self.store = store

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)

    def end_item(self) -> None:
        """Start a new part if this one is long enough; a span that is still open goes on in the next part."""
        if self.store is not None and self.size >= PART_CHARS:
            self.store.append(("".join(self.parts), self.spans + [(start, self.size) for start in self.open]))
            self.parts, self.size, self.spans, self.open = [], 0, [], [0] * len(self.open)

    def written(self) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        """The text and spans of each part."""
        if self.store is not None:
            yield from self.store
        if self.size or self.store is None or not self.store.end:
            yield "".join(self.parts), self.spans


class Constant(NamedTuple):
    """A value known when the template is compiled."""

    value: Any


def escape(text: str, controls: Sequence[str] = CONTROLS) -> str:
    """``text`` with a backslash doubled and one put after the first character of each control string."""
    text = text.replace("\\", "\\\\")
    return re.sub("|".join(map(re.escape, controls)), lambda m: f"{m[0][0]}\\.{m[0][1:]}", text)


def escape_line(text: str) -> str:
    """The same with line ends written as a backslash and an n, for texts that a line end closes."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    """The text that :func:`escape` or :func:`escape_line` was given."""
    return re.sub(r"\\([\\.n])", lambda m: {"\\": "\\", ".": "", "n": "\n"}[m[1]], text)


_FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "escape_line": escape_line, "trim": str.strip}
_TOKEN = re.compile(r"\s*(?:(?P<text>'[^']*'|\"[^\"]*\")|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|.()]))")


class _Expression:
    """Reads one expression by descent; each method returns a Constant or a closure over the scope."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at = 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise ValueError(f"can't read {source[at:]!r} in a template")
            self.tokens.append((found.lastgroup or "", found[found.lastgroup or 0]))
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> Constant | Value:
        value = self.choice()
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0][1]!r} in a template")
        return value

    def choice(self) -> Constant | Value:
        value = self.both()
        while self.take("or"):
            value = _folded(lambda a, b: a or b, value, self.both())
        return value

    def both(self) -> Constant | Value:
        value = self.negated()
        while self.take("and"):
            value = _folded(lambda a, b: a and b, value, self.negated())
        return value

    def negated(self) -> Constant | Value:
        return _folded(lambda a: not a, self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Constant | Value:
        value = self.joined()
        while sign := self.take("==", "!="):
            value = _folded((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), value, self.joined())
        return value

    def joined(self) -> Constant | Value:
        value = self.filtered()
        while self.take("+"):
            value = _folded(lambda a, b: str(a) + str(b), value, self.filtered())
        return value

    def filtered(self) -> Constant | Value:
        value = self.plain()
        while self.take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in _FILTERS:
                raise ValueError(f"no filter {name!r} in templates")
            value = _folded(lambda a, f=_FILTERS[name]: f(str(a)), value)
        return value

    def plain(self) -> Constant | Value:
        if self.take("("):
            value = self.choice()
            if not self.take(")"):
                raise ValueError("a bracket isn't closed in a template")
            return value
        if not self.tokens or self.tokens[0][0] == "sign":
            raise ValueError("a value is missing in a template")
        kind, word = self.tokens.pop(0)
        if kind == "text":
            return Constant(word[1:-1])
        path = [word]
        while self.take("."):
            path.append(self.tokens.pop(0)[1] if self.tokens else "")

        def look_up(scope: Scope) -> Any:
            value: Any = scope
            for key in path:
                if not isinstance(value, dict) or key not in value:
                    raise KeyError(f"no {'.'.join(path)} in a template's data")
                value = value[key]
            return value

        return look_up


def _folded(make: Callable[..., Any], *parts: Constant | Value) -> Constant | Value:
    """``make`` over the parts' values: computed now if all are constant, else a closure."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(make(*[p.value for p in parts]))
    values = [_value(p) for p in parts]
    return lambda scope: make(*[v(scope) for v in values])


def _value(part: Constant | Value) -> Value:
    return (lambda scope, value=part.value: value) if isinstance(part, Constant) else part


class _Template:
    """Reads statements; a block is a list of constants and closures that write to an output."""

    def __init__(self, source: str):
        # Texts stand at even places, tags at odd ones.
        self.pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL)
        self.at = 0

    def block(self, *ends: str) -> tuple[Constant | Render, str]:
        """What stands before one of the statements ``ends``, and that statement."""
        steps: list[Constant | Render] = []
        while self.at < len(self.pieces):
            piece, is_tag = self.pieces[self.at], self.at % 2
            self.at += 1
            if not is_tag:
                steps.append(Constant(piece))
            elif piece.startswith("{{"):
                value = _folded(str, _Expression(piece[2:-2]).whole())
                steps.append(value if isinstance(value, Constant) else lambda scope, out, v=value: out.write(v(scope)))
            else:
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return _sequence(steps), f"{word} {rest}".strip()
                steps.append(self.statement(word, rest))
        if ends:
            raise ValueError(f"a template ends without {ends[-1]!r}")
        return _sequence(steps), ""

    def statement(self, word: str, rest: str) -> Constant | Render:
        if word == "generation":
            body = _render(self.block("endgeneration")[0])

            def generate(scope: Scope, out: Output) -> None:
                out.open.append(out.size)
                body(scope, out)
                out.spans.append((out.open.pop(), out.size))

            return generate
        if word == "for":
            name, _, source = rest.partition(" in ")
            if not name.strip().isidentifier():
                raise ValueError(f"can't read 'for {rest}' in a template")
            items, body = _value(_Expression(source).whole()), _render(self.block("endfor")[0])

            def loop(scope: Scope, out: Output) -> None:
                for item in items(scope):
                    body({**scope, name.strip(): item}, out)
                    out.end_item()

            return loop
        if word == "if":
            test = _Expression(rest).whole()
            yes, end = self.block("elif", "else", "endif")
            no: Constant | Render = Constant("")
            if end.startswith("elif"):
                no = self.statement("if", end[4:])
            elif end == "else":
                no = self.block("endif")[0]
            if isinstance(test, Constant):
                return yes if test.value else no
            then, otherwise = _render(yes), _render(no)
            return lambda scope, out: then(scope, out) if test(scope) else otherwise(scope, out)
        raise ValueError(f"no statement {word!r} in templates")


def _render(part: Constant | Render) -> Render:
    return (lambda scope, out, text=part.value: out.write(text)) if isinstance(part, Constant) else part


def _sequence(steps: list[Constant | Render]) -> Constant | Render:
    """The steps one after the other, neighbouring constants joined."""
    joined: list[Constant | Render] = []
    for step in steps:
        if isinstance(step, Constant) and joined and isinstance(joined[-1], Constant):
            joined[-1] = Constant(joined[-1].value + step.value)
        elif not isinstance(step, Constant) or step.value:
            joined.append(step)
    if all(isinstance(s, Constant) for s in joined):
        return joined[0] if joined else Constant("")
    renders = [_render(s) for s in joined]

    def run(scope: Scope, out: Output) -> None:
        for render in renders:
            render(scope, out)

    return run


def compile_template(source: str) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """A function from a template's data to its text and the (start, end) spans of generated text."""
    render = _render(_Template(source).block()[0])

    def rendered(scope: Scope) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        render(scope, out)
        return next(out.written())

    return rendered


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a conversation, or of a part of one, that the template ``CHAT`` has formatted."""
    found = re.finditer(r"\[INST\] (.*?) \[/INST\]|\[TURN\] (.*?)\n(.*?) \[/TURN\]| (.*?)</s>", formatted.removeprefix("<s>"), re.DOTALL)
    turns = []
    for m in found:
        role, text = ("user", m[1]) if m[1] is not None else ("assistant", m[4]) if m[4] is not None else (unescape(m[2]), m[3])
        turns.append((role, unescape(text)))
    return turns


def _held(turns: Iterator[Scope]) -> list[Scope] | Stored:
    """The turns of a conversation: in memory if they are short, else in a file."""
    held, size = [], 0
    for turn in turns:
        held.append(turn)
        size += len(turn["role"]) + len(turn["text"]) + 100
        if size >= PART_CHARS:
            return Stored(chain(held, turns))
    return held


def format_conversations(rows: DataFrame, template: str = CHAT, id_col: str = "conv_id") -> DataFrame:
    """(conv_id, part, text, spans): each conversation as the template writes it, and its generated spans in characters.

    ``rows`` has a row for each turn, with columns ``turn``, ``role`` and ``text``. Parts are
    numbered from 0 and follow each other; most conversations have one. Spans count from the start of their part.
    """
    compile_template(template)
    turns = rows.select(F.col(id_col).alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = _render(_Template(template).block()[0])
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field(0).type, pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([r[i] for r in found], t) for i, t in enumerate(types)], names=["conv_id", "part", "text", "spans"])

        found, size = [], 0
        turns = (turn for batch in chain([first], batches) for turn in batch.to_pylist())
        for conv, group in groupby(turns, itemgetter("conv_id")):
            held = _held({k: turn[k] for k in ("turn", "role", "text")} for turn in group)
            out = Output(Stored() if isinstance(held, Stored) else None)
            render({"turns": held}, out)
            for part, (text, spans) in enumerate(out.written()):
                found.append((conv, part, text, [{"start": a, "end": b} for a, b in spans]))
                size += len(text) + 100
                if size >= PART_CHARS:
                    yield batch_of(found)
                    found, size = [], 0
        yield batch_of(found)

    conv = dict(ordered.dtypes)["conv_id"]
    return ordered.mapInArrow(formatted, f"conv_id {conv}, part bigint, text string, spans array<struct<start: bigint, end: bigint>>")


class _Digest:
    """Counts and checksums of one conversation, taken part by part."""

    def __init__(self, conv: Any) -> None:
        self.conv, self.parts, self.turns, self.loss_chars, self.chars = conv, 0, 0, 0, 0
        self.whole, self.loss = sha256(), sha256()

    def add(self, text: str, spans: list[dict[str, int]]) -> None:
        turns = read_turns(text)
        trained = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
        self.whole.update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
        self.loss.update(trained.encode())
        self.parts += 1
        self.turns += len(turns)
        self.loss_chars += len(trained)
        self.chars += len(text)

    def row(self) -> tuple:
        return self.conv, self.turns, self.whole.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of the turns and of the trained text, as parsed from the formatted conversations.

    The parts of a conversation must follow each other in one partition, as :func:`format_conversations` returns them.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.null(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def batch_of(found: list[_Digest]) -> pa.RecordBatch:
            rows = [d.row() for d in found]
            return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

        found: list[_Digest] = []
        for batch in batches:
            types[0] = batch.schema.field(0).type
            for conv, part, text, spans in zip(*batch.columns, strict=True):
                if part.as_py() == 0:
                    found.append(_Digest(conv.as_py()))
                elif not found or (found[-1].conv, found[-1].parts) != (conv.as_py(), part.as_py()):
                    raise ValueError("the parts of a conversation don't follow each other")
                found[-1].add(text.as_py(), spans.as_py())
            # The last conversation may go on in the next batch.
            if len(found) > 1:
                yield batch_of(found[:-1])
                found = found[-1:]
        if found:
            yield batch_of(found)

    conv = dict(formatted.dtypes)["conv_id"]
    schema = f"conv_id {conv}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.select("conv_id", "part", "text", "spans").mapInArrow(digests, schema)
