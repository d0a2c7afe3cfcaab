"""Chat formatting: exact round trips and loss masks, on turns made up for the tests."""

from __future__ import annotations

import random

import pytest

from emporia.llm import chat
from emporia.llm.chat import Turn

PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "\\", "<", "[", "/s>", "INST]", "a", " ", "\n", "é", "😀"]


def test_escaping_leaves_no_control_string_and_is_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(9)))
        marked = chat.escaped(text)
        assert chat.unescaped(marked) == text
        assert not any(c in marked for c in PIECES[:5])


def test_turns_and_learned_texts_are_found_again():
    rng = random.Random(2)
    for _ in range(300):
        turns = [Turn(rng.choice(["user", "assistant", "system", "", "[/ROLE]"]),
                      "".join(rng.choices(PIECES, k=rng.randrange(6)))) for _ in range(rng.randrange(1, 6))]
        (sample,) = chat.samples(turns)
        assert chat.turns_of(sample.text) == turns
        assert [sample.text[s:e] for s, e in sample.turns] == [chat.instruction_template([t]) for t in turns]
        assert [chat.unescaped(sample.text[s:e]) for s, e in sample.learned] == \
            [t.text for t in turns if t.role == "assistant"]


def hides_old_answers(turns) -> str:
    """A template that keeps only the last answer."""
    return "".join(f"<{t.role}>{t.text if t.role == 'user' or n == len(turns) else '..'};"
                   for n, t in enumerate(turns, 1))


def test_a_template_that_rewrites_history_gives_a_sample_per_version():
    turns = [Turn("user", "hi"), Turn("assistant", "hello"), Turn("user", "bye"), Turn("assistant", ";")]
    found = list(chat.samples(turns, hides_old_answers))
    assert [s.text for s in found] == [
        "<user>hi;<assistant>hello;", "<user>hi;<assistant>..;<user>bye;<assistant>;;"]
    assert [[s.text[a:b] for a, b in s.learned] for s in found] == [["hello"], [";"]]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 2, "assistant", "two\n", "x"), (1, 1, "user", None, "x"), (1, 2, "assistant", "two\n", "x"),
            (2, 1, None, "</s>", "x"), (None, None, "assistant", "w " * 50_000, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, sample string")
    made = chat.format_conversations(table)
    read = made.select("conv_id", "sample", chat.read_turns(made.text).alias("turns"),
                       chat.learned_text("text", "learned").alias("learned")).collect()
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in read}
    assert got == {1: ([("user", ""), ("assistant", "two\n"), ("assistant", "two\n")], "two\ntwo\n"),
                   2: ([("", "</s>")], ""), None: ([("assistant", "w " * 50_000)], "w " * 50_000)}
    assert chat.format_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1])
def test_a_conversation_without_answers_has_no_loss(n):
    turns = [Turn("user", "x")] * n
    assert [s.learned for s in chat.samples(turns)] == [[]] * n
