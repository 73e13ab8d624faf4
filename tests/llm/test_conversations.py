"""Conversation repair against a best-first search over all edits."""

import random

import brute
import pytest

from labsluice.llm import conversations

# Made-up messages: roles in and out of order, blank, repeated and broken-off texts.
TEXTS = ("Is it?", "Yes.", "No", " \n", None, "", "Well!", "An answer. \t", "and then", " ", "Done.\n")
ROLES = ("user", "assistant", "user", "assistant", "system", "tool", None, "", "User")
SCHEMA = "conv_id long, turn long, role string, text string"


def _made_up(n, seed=3):
    rnd = random.Random(seed)
    rows = []
    for conv in [*range(n), None]:
        turns = sorted(rnd.sample(range(12), rnd.randrange(1, 9)))
        rows += [(conv, turn, rnd.choice(ROLES), rnd.choice(TEXTS) if rnd.random() < 0.6 else f"Text {turn}.")
                 for turn in turns]
    rows += [(-1, None, "user", "First of all."), (-1, 3, "user", "Then this."), (-1, 3, "user", "Then this.")]
    return rows


def _expected(rows):
    convs = {}
    for conv, *row in rows:
        convs.setdefault(conv, []).append(row)
    return {c: brute.repair_conversation(sorted(r, key=lambda x: (x[0] is not None, x[0] or 0)))
            for c, r in convs.items()}


@pytest.mark.parametrize("turns", [4096, 3])
def test_repairs_are_the_best_ones(spark, scratch, monkeypatch, turns):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", turns)      # with 3, conversations span blocks
    rows = _made_up(150)
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS block", "'x' AS key", "2 AS kinds")
    edits = conversations.edit_conversations(frame.repartition(3), scratch)
    got = {r[0]: tuple(r)[1:] for r in conversations.summarize(edits).collect()}
    assert got == _expected(rows)
    assert edits.where("edit != 'I'").count() == len(rows)


def test_halves_and_blocks_give_the_edits_of_the_whole(monkeypatch):
    rnd = random.Random(5)
    for n in [*range(12), 200]:
        for _ in range(40):
            kinds = "".join(rnd.choice("bdsuaoSUAOuauaua") for _ in range(n))
            monkeypatch.setattr(conversations, "_DIRECT", 1000)
            want = conversations.repair(kinds)
            monkeypatch.setattr(conversations, "_DIRECT", 1)
            assert conversations.repair(kinds) == want
            cuts = [0, *sorted(rnd.choices(range(n + 1), k=3)), n]
            parts = [kinds[a:b] for a, b in zip(cuts, cuts[1:])]
            gates = conversations.gates([conversations.block_effect(p) for p in parts])
            assert "".join(conversations.repair(p, *g) for p, g in zip(parts, gates)) == want


def test_an_empty_table_gives_nothing(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.summarize(conversations.edit_conversations(none, scratch)).count() == 0
