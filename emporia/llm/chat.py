"""Format conversations for training by any chat template, with a mask of what to learn.

A template is a function from turns to one text. Nothing else is asked of it,
so where a turn lies in the text is found by rendering: the conversation is
rendered up to each turn in succession, and what a rendering adds to the one
before it is the turn's span. Some templates change earlier turns once later
ones follow, for example to drop old reasoning. That shows as a rendering that
doesn't begin with the one before; the text so far then ends one sample and
the new rendering starts the next, so that each answer is learned once, after
the very text that a model would have seen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import send_small_batches


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

LEARNED_ROLES = ("assistant",)

# The strings that mark turns in the instruction template.
_CONTROL = r"/?s>|/?INST\]|/?ROLE\]"
_OPENING = re.compile(rf"([<\[])(?=\\*(?:{_CONTROL}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_CONTROL}))")
_TURN = re.compile(
    r"<s>(?:\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>"
    r"|(?P<assistant>.*?)</s>)", re.DOTALL)


def escaped(text: str) -> str:
    """``text`` with a backslash inside every control string, one more where some are already."""
    if "<" not in text and "[" not in text:
        return text
    return _OPENING.sub(r"\1\\", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return _ESCAPED.sub(r"\1", text)


def instruction_template(turns: Sequence[Turn]) -> str:
    """Users' turns in ``[INST]`` marks, the assistant's plain, other roles with their name.

    Control strings inside texts are escaped, so ``turns_of`` gets every turn back.
    """
    parts = []
    for role, text in turns:
        if role == "user":
            parts.append(f"<s>[INST]{escaped(text)}[/INST]")
        elif role == "assistant":
            parts.append(f"<s>{escaped(text)}</s>")
        else:
            parts.append(f"<s>[ROLE]{escaped(role)}[/ROLE]{escaped(text)}</s>")
    return "".join(parts)


def turns_of(formatted: str) -> list[Turn]:
    """The turns in a text that ``instruction_template`` made."""
    turns = []
    for m in _TURN.finditer(formatted):
        if m["user"] is not None:
            turns.append(Turn("user", unescaped(m["user"])))
        elif m["assistant"] is not None:
            turns.append(Turn("assistant", unescaped(m["assistant"])))
        else:
            turns.append(Turn(unescaped(m["role"]), unescaped(m["other"])))
    return turns


class Sample(NamedTuple):
    """One training text. Spans are (start, end) in characters.

    ``turns`` holds the spans of the turns that this sample adds, marks
    included, and ``learned`` those of the texts to learn among them. A turn
    that made the template rewrite history has its text's span, without marks.
    """

    text: str
    turns: list[tuple[int, int]]
    learned: list[tuple[int, int]]


def _common_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _text_span(template: Template, turns: Sequence[Turn], rendered: str) -> tuple[int, int]:
    """Where the last turn's text lies in ``rendered``.

    Two one-letter texts in its place show how much the template puts before and after it.
    """
    *before, last = turns
    a, b = (template([*before, Turn(last.role, letter)]) for letter in "ab")
    start = _common_start(a, b)
    return start, max(start, len(rendered) - (len(a) - start - 1))


def samples(turns: Sequence[Turn], template: Template = instruction_template,
            learned_roles: Sequence[str] = LEARNED_ROLES) -> Iterator[Sample]:
    """Render a conversation turn by turn; more than one sample if the template rewrites history."""
    text, spans, learned = "", [], []
    for n, turn in enumerate(turns, 1):
        longer = template(turns[:n])
        rewritten = not longer.startswith(text)
        if rewritten:
            yield Sample(text, spans, learned)
            spans, learned = [], []
        inner = None
        if rewritten or turn.role in learned_roles:
            inner = _text_span(template, turns[:n], longer)
        spans.append(inner if rewritten else (len(text), len(longer)))
        if turn.role in learned_roles:
            learned.append(inner)
        text = longer
    if turns:
        yield Sample(text, spans, learned)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def format_conversations(conversations: DataFrame, template: Template = instruction_template,
                         learned_roles: Sequence[str] = LEARNED_ROLES) -> DataFrame:
    """Format every conversation of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, sample (from 1), text, and the spans ``turns`` and
    ``learned`` of ``Sample`` as arrays of (start, end). More than one sample
    of a conversation shows that the template rewrites history.

    Turns stand in order of ``turn``, equal ones by role and text, and
    repeated rows are turns of their own. A null role or text is empty. Rows
    without conv_id are one conversation. Other columns are not read. A
    conversation is rendered once per turn, so long ones cost the square of
    their turns, and each must fit into a task's memory as its result does.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for conv_id, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                turns = [Turn(r["role"], r["text"]) for r in rows.as_py()]
                made = list(samples(turns, template, learned_roles))
                ids += [(conv_id, n) for n in range(1, len(made) + 1)]
                found += made
            spans = [pa.array([[{"start": s, "end": e} for s, e in sample[k]] for sample in found],
                              _SPANS) for k in (1, 2)]
            yield pa.record_batch(
                [pa.array([i for i, _ in ids], batch.column(0).type),
                 pa.array([n for _, n in ids], pa.int32()),
                 pa.array([s.text for s in found], pa.string()), *spans],
                ["conv_id", "sample", "text", "turns", "learned"])

    send_small_batches(conversations.sparkSession)
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    spans = "array<struct<start:int,end:int>>"
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows")) \
        .mapInArrow(render, f"conv_id {kind}, sample int, text string, turns {spans}, learned {spans}")


def read_turns(text: Column) -> Column:
    """The turns (role, text) in a column of texts that ``instruction_template`` made."""
    @F.arrow_udf("array<struct<role:string,text:string>>")
    def read(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([[t._asdict() for t in turns_of(text.as_py())] for text in texts], kind)
    return read(text)


def learned_text(text: Column | str, learned: Column | str) -> Column:
    """All text under a sample's loss mask, unescaped, with nothing between."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_join(F.transform(learned, lambda s: F.regexp_replace(
        F.substring(text, s["start"] + 1, s["end"] - s["start"]), _ESCAPED.pattern, "$1")), "")
