"""Repair of conversations whose turns were lost, cut off, repeated or mislabelled.

A repaired conversation may open with a system turn; then user and assistant turns
alternate, ending with the assistant.  Each turn is kept, given another role or
deleted, and empty turns are inserted where one is missing.  The cheapest edits are a
shortest path through a graph of (turn, role said last).  A path's weight is one
integer: its high digits are the cost, and below them every turn has three digits of
its own for the letters of its edits, padded with zeros.  The smaller integer is then
the cheaper path, and among equally cheap ones that whose letters sort first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalwatch.llm.frames import prepared

#: Edits as octal digits, in the order of their letters: delete, insert, keep, rerole.
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
#: What a turn cut off in mid-sentence adds when it stays.
TRUNCATED = 3
#: Initial of the role said last -> those that may follow; the empty one opens a conversation.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Turns whose letters share one integer; longer conversations are a chain of such blocks.
BLOCK = 256
_SLOT = 9
_COST_AT = BLOCK * _SLOT
_NAMES = str.maketrans({"0": None, **{str(digit): letter for letter, digit in LETTERS.items()}})

EDIT_SCHEMA = "place long, edit string, cost int, fault string, turn long, old_role string, role string, text string"


def _inserted(last: str) -> Iterator[tuple[str, str]]:
    """Inserting none, one or two turns after the role `last`: letters, and the role then said last."""
    yield "", last
    for count in (1, 2):
        last = "a" if last == "u" else "u"
        yield "I" * count, last


@cache
def _steps(initial: str, fault: str | None, at: int) -> list[tuple[str, str, int]]:
    """Cheapest weight from each role said last to each other, over the turn at place `at` of a block.

    The fault "end" stands for the end of the conversation, where only inserts are left.
    """
    best: dict[tuple[str, str], int] = {}
    for last in FOLLOW:
        for letters, then in _inserted(last):
            if fault == "end":
                found = [("", then)] if then in COMPLETE else []
            else:
                found = [("D", then)]
                if fault not in ("blank", "duplicate"):
                    found += [("K", initial)] if initial and initial in FOLLOW[then] else []
                    found += [("R", role) for role in FOLLOW[then] if role in ROLES]
            for letter, role in found:
                word = letters + letter
                cost = sum(COSTS[x] for x in word) + (TRUNCATED if fault == "truncated" and letter in ("K", "R") else 0)
                digits = int("".join(str(LETTERS[x]) for x in word).ljust(3, "0"), 8)
                weight = (cost << _COST_AT) + (digits << _SLOT * (BLOCK - 1 - at))
                best[last, role] = min(weight, best.get((last, role), weight))
    return [(last, role, weight) for (last, role), weight in best.items()]


def _shortest(block: list[tuple[str, str | None]], start: str) -> dict[str, int]:
    """Weight of the shortest path from `start` through a block, by the role it ends on."""
    reached = {start: 0}
    for at, (initial, fault) in enumerate(block):
        new: dict[str, int] = {}
        for last, role, weight in _steps(initial, fault, at):
            if last in reached:
                weight += reached[last]
                if role not in new or weight < new[role]:
                    new[role] = weight
        reached = new
    return reached


def cheapest_edits(turns: list[tuple[str, str | None]]) -> str:
    """Letters of the cheapest edits for turns given as (initial of the role, fault).

    Time and memory grow in proportion to the number of turns: once the least cost
    from each block to the end is known, the blocks' letters are picked one after
    another.
    """
    turns = [*turns, ("", "end")]
    blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)]
    paths = [{start: _shortest(block, start) for start in (FOLLOW if i else ("",))} for i, block in enumerate(blocks)]
    ahead = [dict.fromkeys(FOLLOW, 0)]
    for step in reversed(paths):
        after = ahead[-1]
        ahead.append({s: min((w >> _COST_AT) + after[e] for e, w in ends.items() if e in after) for s, ends in step.items() if ends})
    ahead.reverse()
    letters, live, digits = [], {""}, (1 << _COST_AT) - 1
    for i, step in enumerate(paths):
        # Paths that tie so far have equal letters, and so equal costs.
        open_ = [(w & digits, e) for s in live for e, w in step.get(s, {}).items() if e in ahead[i + 1] and (w >> _COST_AT) + ahead[i + 1][e] == ahead[i][s]]
        least = min(open_)[0]
        live = {e for w, e in open_ if w == least}
        letters.append(f"{least:o}".zfill(3 * BLOCK).translate(_NAMES))
    return "".join(letters)


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edit rows of one conversation, whose turns come twice: first without their texts, then with them."""
    outline, told = [], next(rows)
    conversation = told[0]
    while told is not None and not told[1]:
        outline.append((told[3][:1] if told[3][:1] in ("s", "u", "a") else "", told[5]))
        told = next(rows, None)
    letters = cheapest_edits(outline)
    opening, said = (len(letters) - letters.count("D")) % 2, 0
    for place, letter in enumerate(letters):
        role = ROLES["ua"[(said - opening) % 2]]
        said += letter != "D"
        if letter == "I":
            yield conversation, place, letter, COSTS[letter], None, None, None, role, ""
            continue
        _, _, turn, old, text, fault = told
        if letter == "D":
            role = text = None
        elif letter == "K":
            role = old
        cost = COSTS[letter] + (TRUNCATED if fault == "truncated" and letter != "D" else 0)
        yield conversation, place, letter, cost, fault, turn, old, role, text
        told = next(rows, None)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; the last column is the one that may be long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[-1] or "")
        if size > 4 << 20:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, position in the conversation, and what is wrong with the text.

    The fault is the first that applies: blank, duplicate (the conversation had the
    same role and text before) or truncated (it does not end on a full stop, question
    mark or exclamation mark); null when there is none.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    said = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    fault = F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.substring(said, -1, 1).isin(*".!?"), "truncated")
    placed = rows.repartition("conv_id").withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    copies = placed.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")))
    return copies.withColumn("fault", fault).drop("copy")


def repaired_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation (conv_id, turn, role, text) whole.

    One row per edit: conv_id, place (from 0), edit (K, R, D or I: kept, given another
    role, deleted, inserted), cost, fault, the turn and role it had, and the repaired
    role and text, null where deleted.  Rows of a conversation stand together, in order.

    Turns are taken by number, those without one first, equal numbers by role and text.
    A null role or text counts as one space; so a null text is blank, and a null role
    must change.  Blank and repeated turns always go.  A null conv_id is a conversation
    of its own.  Texts pass through one at a time, so that a very long conversation
    needs memory for its edits only; it is read by one task, as its order demands.
    """
    prepared(spark)
    told = F.explode(F.array(F.lit(False), F.lit(True)))
    twice = with_faults(turns).select("*", told.alias("told")).sortWithinPartitions("conv_id", "told", "position")
    rows = twice.select("conv_id", "told", "turn", "role", F.when(F.col("told"), F.col("text")).alias("text"), "fault")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        text, number = pa.string(), pa.int64()
        schema = pa.schema(
            [("conv_id", first.schema.field("conv_id").type), ("place", number), ("edit", text), ("cost", pa.int32()), ("fault", text), ("turn", number), ("old_role", text), ("role", text), ("text", text)]
        )
        by_conversation = groupby(_rows(chain([first], batches)), itemgetter(0))
        yield from _batches((edit for _, group in by_conversation for edit in _edits(group)), schema)

    return rows.mapInArrow(work, f"conv_id {kind}, {EDIT_SCHEMA}")


def _summary(conversation: object, edits: Iterator[tuple]) -> tuple:
    """One row for a conversation out of its edit rows, reading each text once."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    letters, turns, lowest, last, illegal, cost, before = [], 0, None, None, 0, 0, None
    digest = hashlib.sha256()
    written = False
    for _, _, letter, paid, fault, turn, old, role, text in edits:
        letters.append(letter)
        cost += paid
        if letter != "I":
            illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
            before = old[:1]
            if fault:
                faults[fault] += 1
            if turn is not None and turn != last:
                lowest, last, turns = turn if lowest is None else lowest, turn, turns + 1
        if letter != "D":
            digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
            written = True
    gaps = last - lowest + 1 - turns if turns else 0
    return conversation, gaps, *faults.values(), illegal, cost, digest.hexdigest(), "".join(letters)


def repair_report(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, and the cheapest repair.

    Columns: conv_id; gaps, turn numbers missing between the lowest and the highest;
    blank, duplicate and truncated turns; illegal, neighbours whose roles cannot follow
    each other; cost; audit, the letters of the edits; and the SHA-256 of the repaired
    conversation, written as lines of `role:text`.  See `repaired_turns` for odd rows.
    """
    edits = repaired_turns(spark, turns)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = turns.schema["conv_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *((c, pa.int64()) for c in numbers), ("repaired_sha256", pa.string()), ("audit", pa.string())])
        yield from _batches((_summary(key, group) for key, group in groupby(_rows(chain([first], batches)), itemgetter(0))), schema)

    found = edits.mapInArrow(work, f"conv_id {kind}, {', '.join(f'{c} long' for c in numbers)}, repaired_sha256 string, audit string")
    return found.select("conv_id", *numbers, "audit", "repaired_sha256")
