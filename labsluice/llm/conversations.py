"""Repair the turn structure of conversations.

A sound conversation is empty, or it is an optional system message followed by
pairs of a user and an assistant message. Each message of a damaged one is
kept, given the role that fits (1), or deleted (2); missing messages are
inserted without text (5). Blank and repeated messages must be deleted, and a
message that breaks off costs 5 more if it stays. The cheapest edits win; among
equally cheap ones, those whose letters (``D``, ``I``, ``K``, ``R``) come first
in the alphabet.

A message matters to the edits only by its class: its fault and its role's
initial. So the classes, one letter per message, are edited first, and texts
meet the finished edits in one pass. Four states tell which message may follow:
at the start, after a system, a user or an assistant message. Edits are found by
divide and conquer: costs of reaching each state in the middle, from the front
and from the back, are four numbers each; the best state to cross in splits the
problem in two. Both halves are solved alike, so memory doesn't grow with the
number of edits looked at.

Which of several equally cheap crossings has the least letters is known without
the letters. Edits up to a message end with that message, so none is the
beginning of another, and their order stays as it is whatever follows. Each
state's place in that order is passed on with its cost.

Conversations may be of any length. Messages are dealt out by blocks of turn
numbers, and the blocks of a long conversation are first crossed like the
halves: what a block does to costs and order fits in 4 x 4 numbers.

Defined results for odd input: a null role fits nowhere, and a null text is
blank; a null turn comes first and isn't missed in the count of gaps; messages
of one turn come in the order of their roles and of a hash of their texts;
repeated rows are repeated messages; a null conversation id is an id of its
own; other columns play no part. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsluice.llm.common import map_batches, record_batches, rows_of
from labsluice.operators.lineage import ScratchArea
from labsluice.operators.positions import bucket

BLOCK_TURNS = 4096           # turn numbers that one task edits together
START, SYSTEM, USER, ASSISTANT = range(4)

RETAG, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLANK, DUPLICATE = "b", "d"  # classes of messages that must go; others are the role's initial,
OTHER = "o"                  # or this, in upper case if the message breaks off
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_DIRECT = 48                 # messages whose edits are compared letter by letter
_NEVER = 1 << 60


@lru_cache(maxsize=None)
def steps(kind: str) -> tuple[tuple[int, int, int, str], ...]:
    """All ways past one message: state before, state after, cost and letters."""
    found = []
    for before in range(4):
        state, inserts = before, 0
        while inserts < 3:                           # after two inserts a state comes back
            cost, letters = INSERT * inserts, "I" * inserts
            found.append((before, state, cost + DELETE, letters + "D"))
            if kind not in (BLANK, DUPLICATE):
                stay = cost + (CUT_OFF if kind.isupper() else 0)
                found.append((before, _NEXT[state], stay + RETAG, letters + "R"))
                if state in _KEEPS.get(kind.lower(), {}):
                    found.append((before, _KEEPS[kind.lower()][state], stay, letters + "K"))
            state, inserts = _NEXT[state], inserts + 1
    return tuple(found)


#: What completes a conversation that ends in a state.
CLOSING = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}


def _forward(kinds: str, costs: list[int], order: list[int]) -> tuple[list[int], list[int]]:
    """Costs of all states after the messages, and the states' places in the order of their letters."""
    for kind in kinds:
        best: list = [(_NEVER, 0, "")] * 4
        for before, after, cost, letters in steps(kind):
            way = (costs[before] + cost, order[before], letters)
            if way < best[after]:
                best[after] = way
        places = sorted(range(4), key=lambda s: best[s][1:])
        costs, order = [min(b[0], _NEVER) for b in best], [places.index(s) for s in range(4)]
    return costs, order


def _backward(kinds: str, costs: list[int]) -> list[int]:
    """Costs from all states before the messages on."""
    for kind in reversed(kinds):
        best = [_NEVER] * 4
        for before, after, cost, _ in steps(kind):
            best[before] = min(best[before], costs[after] + cost)
        costs = best
    return costs


def _only(state: int) -> list[int]:
    return [0 if s == state else _NEVER for s in range(4)]


def crossing(costs: list[int], order: list[int], onward: list[int]) -> int:
    """The state to cross in: cheapest in all, then least in letters."""
    return min(range(4), key=lambda s: (costs[s] + onward[s], order[s]))


def edits_between(kinds: str, first: int, last: int) -> str:
    """Letters of the best edits that lead from state ``first`` to state ``last``."""
    if len(kinds) > _DIRECT:
        half = len(kinds) // 2
        costs, order = _forward(kinds[:half], _only(first), [0] * 4)
        mid = crossing(costs, order, _backward(kinds[half:], _only(last)))
        return edits_between(kinds[:half], first, mid) + edits_between(kinds[half:], mid, last)
    best = [(c, "") for c in _only(first)]
    for kind in kinds:
        new = [(_NEVER, "")] * 4
        for before, after, cost, letters in steps(kind):
            if best[before][0] < _NEVER:
                new[after] = min(new[after], (best[before][0] + cost, best[before][1] + letters))
        best = new
    return best[last][1]


def repair(kinds: str, first: int = START, last: int | None = None) -> str:
    """Letters of the best edits from ``first`` to ``last``, or to the conversation's end if that is None."""
    if last is not None:
        return edits_between(kinds, first, last)
    costs, order = _forward(kinds, _only(first), [0] * 4)
    last = crossing(costs, order, [CLOSING[s][0] for s in range(4)])
    return edits_between(kinds, first, last) + CLOSING[last][1]


@lru_cache(maxsize=1 << 16)
def _repair_short(kinds: str) -> str:
    """Short conversations often need the same edits."""
    return repair(kinds)


def block_effect(kinds: str) -> list[int]:
    """A block's costs from each state to each, then the places of the states in order of letters."""
    ways = [_forward(kinds, _only(s), [0] * 4) for s in range(4)]
    return [x for costs, _ in ways for x in costs] + [x for _, order in ways for x in order]


def gates(effects: list[list[int]]) -> list[tuple[int, int | None]]:
    """States before and after each block of one conversation; the last one runs to its end."""
    costs, order = _only(START), [0] * 4
    came: list[list[int]] = []
    for effect in effects:
        ways = [min((costs[p] + effect[4 * p + s], order[p], effect[16 + 4 * p + s], p) for p in range(4))
                for s in range(4)]
        places = sorted(range(4), key=lambda s: ways[s][1:3])
        costs, order = [min(w[0], _NEVER) for w in ways], [places.index(s) for s in range(4)]
        came.append([w[3] for w in ways])
    last = crossing(costs, order, [CLOSING[s][0] for s in range(4)])
    out: list[tuple[int, int | None]] = []
    for i, before in enumerate(reversed(came)):
        out.append((before[last], None if i == 0 else last))
        last = before[last]
    return out[::-1]


# --- on Spark ---------------------------------------------------------------------

_IDS = ["conv_id", "block"]
_NUMBERS, _TEXT = pa.int64(), pa.string()
_EDIT_COLUMNS = ("conv_id long, block long, place long, edit string, fault string, turn long, was string, "
                 "role string, text string")
_REPORT_COLUMNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                   "cost long, audit string, repaired_sha256 string")


def _messages(conversations: DataFrame) -> DataFrame:
    """Messages with their block, and a hash that tells those of one turn and role apart."""
    key = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    block = F.when(F.col("turn").isNull(), F.lit(-1 << 60)).otherwise(bucket("turn", BLOCK_TURNS))
    return conversations.select("conv_id", block.alias("block"), F.col("turn").cast("long").alias("turn"),
                                "role", "text", key.alias("key"))


def _class(text: Column, role: Column) -> Column:
    """Class of a message that isn't a repetition."""
    end = F.coalesce(F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1)), F.lit(""))
    initial = F.left(role, F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    return F.when(end == "", BLANK).when(end.isin(".", "!", "?"), known).otherwise(F.upper(known))


def _join_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classes of each block's messages, in one text."""
    def blocks() -> Iterable[tuple]:
        for ids, rows in groupby(rows_of(batches), key=lambda r: r[:2]):
            seen, kinds = set(), []
            for *_, earlier, _turn, _role, key, kind in rows:
                if not earlier:
                    kinds.append(DUPLICATE if kind != BLANK and key in seen else kind)
                seen.add(key)
            yield *ids, "".join(kinds)

    return record_batches(blocks(), "conv_id block kinds", _NUMBERS, _NUMBERS, _TEXT)


def _classes(messages: DataFrame) -> DataFrame:
    """``conv_id, block, kinds``: a text per block; only ids, roles, hashes and classes are shuffled."""
    small = messages.select(*_IDS, F.lit(False).alias("earlier"), "turn", "role", "key",
                            _class(F.col("text"), F.col("role")).alias("kind"))
    # Messages that an earlier block of the conversation holds are announced to the later ones.
    spread = (small.groupBy("conv_id", "key").agg(F.min("block").alias("_first"), F.max("block").alias("_last"))
              .where("_first < _last").select(F.col("conv_id").alias("_conv"), F.col("key").alias("_key"), "_first"))
    known = (small.join(spread, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("key") == F.col("_key")))
             .where("block > _first").select(*_IDS, "key").distinct().withColumn("earlier", F.lit(True)))
    ordered = (small.unionByName(known, allowMissingColumns=True).repartition(*_IDS)
               .sortWithinPartitions(*_IDS, F.desc("earlier"), "turn", "role", "key"))
    return map_batches(ordered, _join_classes, "conv_id long, block long, kinds string")


def _effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((*ids, block_effect(kinds)) for *ids, kinds in rows_of(batches))
    return record_batches(rows, "conv_id block effect", _NUMBERS, _NUMBERS, pa.list_(_NUMBERS))


def _gates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((conv, part["block"], *gate) for conv, parts in rows_of(batches)
            for part, gate in zip(parts, gates([p["effect"] for p in parts])))
    return record_batches(rows, "conv_id block first last", *[_NUMBERS] * 4)


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((*ids, kinds, first, _repair_short(kinds) if whole and len(kinds) <= _DIRECT else repair(kinds, first, last))
            for *ids, kinds, first, last, whole in rows_of(batches))
    return record_batches(rows, "conv_id block kinds first letters", _NUMBERS, _NUMBERS, _TEXT, _NUMBERS, _TEXT)


def _plan(messages: DataFrame, scratch: ScratchArea) -> DataFrame:
    """``conv_id, block, kinds, first, letters``: each block's classes, state before it, and edits."""
    blocks = scratch.materialize(_classes(messages), "classes")
    long = (blocks.groupBy(F.col("conv_id").alias("_conv")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    parts = blocks.join(long, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi")
    by_conversation = (map_batches(parts, _effects, "conv_id long, block long, effect array<long>")
                       .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "effect"))).alias("parts")))
    crossed = (map_batches(by_conversation, _gates, "conv_id long, block long, first long, last long")
               .withColumnsRenamed({"conv_id": "_conv", "block": "_block"}))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))
    opened = blocks.join(crossed, same, "left").select(
        *_IDS, "kinds", F.coalesce("first", F.lit(START)).cast("long").alias("first"), "last",
        F.col("first").isNull().alias("whole"))
    return map_batches(opened, _letters, "conv_id long, block long, kinds string, first long, letters string")


_FAULTS = {BLANK: "blank", DUPLICATE: "duplicate"}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's edits, which come first, meet its messages."""
    def edited() -> Iterable[tuple]:
        for ids, rows in groupby(rows_of(batches), key=lambda r: r[:2]):
            *_, kinds, state, letters = next(rows)
            faults = iter(kinds)
            for place, letter in enumerate(letters):
                if letter == "I":
                    state = _NEXT[state]
                    yield *ids, place, letter, None, None, None, _ROLES[state], ""
                    continue
                kind = next(faults)
                turn, was, text = next(rows)[2:5]
                if letter == "K":
                    state = _KEEPS[kind.lower()][state]
                elif letter == "R":
                    state = _NEXT[state]
                fault = _FAULTS.get(kind, "truncated" if kind.isupper() else None)
                yield *ids, place, letter, fault, turn, was, _ROLES[state] if letter == "R" else was, text

    return record_batches(edited(), "conv_id block place edit fault turn was role text", _NUMBERS, _NUMBERS,
                          _NUMBERS, _TEXT, _TEXT, _NUMBERS, _TEXT, _TEXT, _TEXT)


def edit_conversations(conversations: DataFrame, scratch: ScratchArea) -> DataFrame:
    """One row per edit of ``conversations`` (``conv_id, turn, role, text``).

    ``block`` and ``place`` order a conversation's edits. ``edit`` is K (kept), R (given
    another role), D (deleted) or I (inserted); without the deleted ones, ``role`` and
    ``text`` are the repaired conversation. ``fault`` is what was wrong with the message:
    ``blank``, ``duplicate`` or ``truncated``; ``turn`` and ``was`` are its turn and old role.
    """
    messages = _messages(conversations)
    edits = scratch.materialize(_plan(messages, scratch), "edits")
    met = (messages.select(*_IDS, "turn", "role", "text", "key").withColumn("message", F.lit(True))
           .unionByName(edits.withColumn("message", F.lit(False)), allowMissingColumns=True)
           .repartition(*_IDS).sortWithinPartitions(*_IDS, "message", "turn", "role", "key")
           .select(*_IDS, "turn", "role", "text", "kinds", "first", "letters"))
    return map_batches(met, _apply, _EDIT_COLUMNS)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; texts pass by and only their digest stays."""
    prices = {"K": 0, "R": RETAG, "D": DELETE, "I": INSERT}

    def found() -> Iterable[tuple]:
        for conv, rows in groupby(rows_of(batches), key=lambda r: r[0]):
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            digest, written, audit = hashlib.sha256(), False, []
            lowest = highest = last_role = None
            turns = illegal = cost = 0
            for _, edit, fault, turn, was, role, text in rows:
                audit.append(edit)
                cost += prices[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
                if edit != "I":
                    if fault:
                        faults[fault] += 1
                    if turn is not None and turn != highest:
                        lowest, highest, turns = turn if lowest is None else lowest, turn, turns + 1
                    initial = (was or "")[:1]
                    illegal += last_role is not None and last_role + initial not in ("su", "ua", "au")
                    last_role = initial
                if edit != "D":
                    digest.update((f"\n{role}:{text}" if written else f"{role}:{text}").encode())
                    written = True
            gaps = highest - lowest + 1 - turns if turns else 0
            yield conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    return record_batches(found(), "conv_id gaps blank duplicate truncated illegal cost audit repaired_sha256",
                          *[_NUMBERS] * 7, _TEXT, _TEXT)


def summarize(edits: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, role changes out of order, and the repair.

    ``illegal`` counts neighbouring messages whose roles may not follow each other.
    ``audit`` holds the edits' letters, ``cost`` what they cost, and ``repaired_sha256`` is a
    digest of the repaired conversation, written as ``role:text`` lines.
    """
    ordered = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
               .select("conv_id", "edit", "fault", "turn", "was", "role", "text"))
    return map_batches(ordered, _summaries, _REPORT_COLUMNS)
