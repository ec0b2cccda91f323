"""Repair of broken conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Each conversation is first described by a
signature: one letter per turn for its role and fault. All signatures together
form an automaton in which equal endings share their nodes. For every node and
state of the grammar the cheapest way to the end is computed once; sorted from
their ends, signatures with common endings follow each other, so a task holds
only the nodes of one signature at a time. The edits are then applied to the
turns, which stream through in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridership.session import materialize

REROLE = INSERT = TRUNCATED = 3
DELETE = 4

_INITIALS = "sua-"  # system, user, assistant and every other role
_FINE, _CUT_OFF, _USELESS = range(3)
# States of the grammar: nothing yet, after system, after user, after assistant.
_TAKES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The one role that can be inserted, or given to a turn, in each state.
_WANTED = ("user", "user", "assistant", "user")
_AFTER = tuple(_TAKES[state, role[0]] for state, role in enumerate(_WANTED))

_SUMMARY = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"


def _letter(initial: str, fault: int) -> str:
    return chr(65 + 3 * {"s": 0, "u": 1, "a": 2}.get(initial, 3) + fault)


class _Node:
    """The cheapest cost and next edit from one ending on, for each state."""

    __slots__ = ("costs", "edits")

    def __init__(self, letter: str = "", rest: _Node | None = None):
        if rest is None:  # the end of all signatures: nothing, or whole pairs, may end here
            ways = [{}, {}, {}, {}]
            costs = [0, 99, 99, 0]
        else:
            kind, fault = divmod(ord(letter) - 65, 3)
            extra = TRUNCATED if fault == _CUT_OFF else 0
            ways = []
            for state in range(4):
                way = {"D": DELETE + rest.costs[state]}
                if fault != _USELESS:
                    kept = _TAKES.get((state, _INITIALS[kind]))
                    if kept is not None:
                        way["K"] = extra + rest.costs[kept]
                    way["R"] = REROLE + extra + rest.costs[_AFTER[state]]
                ways.append(way)
            costs = [min(way.values()) for way in ways]
        for _ in range(3):  # insertions lead to another state of the same node, two in a row at most
            costs = [min(cost, INSERT + costs[_AFTER[state]]) for state, cost in enumerate(costs)]
        self.costs = costs
        # In ASCII order D, I, K, R: the first that is cheapest gives the least text.
        self.edits = [
            min([e for e, c in way.items() if c == cost] + ["I"] * (cost == INSERT + costs[_AFTER[state]]), default="")
            for state, (way, cost) in enumerate(zip(ways, costs))
        ]


def _edits(signature: str, path: list[_Node]) -> str:
    """The audit text: follow the cheapest edits from the first turn to the end."""
    state, left, out = 0, len(signature), []
    while left or path[0].edits[state]:
        edit = path[left].edits[state]
        out.append(edit)
        if edit in "IR":
            state = _AFTER[state]
        elif edit == "K":
            state = _TAKES[state, _INITIALS[(ord(signature[len(signature) - left]) - 65) // 3]]
        left -= edit != "I"
    return "".join(out)


def plan_repairs(signatures: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """Signature, cost and edits; best given in order of the reversed signatures.

    ``path[n]`` is the node of the last n letters. What two neighbours have in common stays.
    """
    path, before = [_Node()], ""
    for signature in signatures:
        ending = signature[::-1]
        same = 0
        for a, b in zip(ending, before):
            if a != b:
                break
            same += 1
        del path[same + 1:]
        for letter in ending[same:]:
            path.append(_Node(letter, path[-1]))
        before = ending
        yield signature, path[-1].costs[0], _edits(signature, path)


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    read = (signature for batch in batches for signature in batch["signature"])
    out = []
    for plan in plan_repairs(read):
        out.append(plan)
        if len(out) == 10_000:
            yield pd.DataFrame(out, columns=["signature", "cost", "audit"])
            out = []
    yield pd.DataFrame(out, columns=["signature", "cost", "audit"])


def _conversations(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and rows, read one by one. Rows must come sorted by conversation."""
    from itertools import groupby

    rows = (row for batch in batches for row in zip(*(batch[c] for c in ["conv_id", *columns])))
    for conv_id, group in groupby(rows, key=lambda row: None if pd.isna(row[0]) else row[0]):
        yield conv_id, group


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts and signature of each conversation, a thousand to a batch."""
    names, out = ["gaps", "blank", "duplicate", "truncated", "illegal", "signature"], []
    for conv_id, rows in _conversations(batches, ["turn", "initial", "fault"]):
        first = last = None
        turns = illegal = 0
        faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        letters, previous = [], None
        for _, turn, initial, fault in rows:
            if not pd.isna(turn):
                first = int(turn) if first is None else first
                turns += turn != last
                last = int(turn)
            faults[fault] += 1
            illegal += previous is not None and previous + initial not in ("su", "ua", "au")
            previous = initial
            letters.append(_letter(initial, _CUT_OFF if fault == "truncated" else _USELESS if fault else _FINE))
        gaps = last - first + 1 - turns if turns else 0
        out.append((conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, "".join(letters)))
        if len(out) == 1_000:
            yield pd.DataFrame(out, columns=["conv_id", *names])
            out = []
    yield pd.DataFrame(out, columns=["conv_id", *names])


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with null role and text as one space, and a digest that orders those of equal number."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text.cast("binary")).alias("digest"))


def find_faults(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, with its signature and the cheapest repair.

    conv_id, gaps (missing turn numbers), blank, duplicate and truncated (turns
    by their first fault), illegal (neighbours whose roles don't follow each
    other), signature, cost and audit: the initials of Keep, Rerole, Delete and
    Insert in order. ``turns`` has conv_id, turn, role and text; other columns
    are ignored. Turns go by number, null first, then role. Null roles and texts
    count as one space, and rows with a null conv_id are one conversation.
    """
    rows = _in_order(turns)
    last_mark = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    slim = rows.select(
        "conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), last_mark.alias("last"), copies.alias("copy")
    )
    fault = F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    slim = slim.select("conv_id", "turn", "role", "digest", "initial", F.coalesce(fault, F.lit("")).alias("fault"))
    # A copy follows its original, which the numbering above took first.
    ordered = slim.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", F.col("fault") == "duplicate")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    found = materialize(ordered.mapInPandas(_summaries, _SUMMARY.format(id=id_type)), "conversation-signatures")
    ending = F.reverse("signature")
    distinct = found.select("signature").distinct().repartitionByRange(F.left(ending, F.lit(64))).sortWithinPartitions(ending)
    plans = distinct.mapInPandas(_plans, "signature string, cost long, audit string")
    return found.join(plans, "signature")


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, Iterator[tuple[str, str, str]]]]:
    """The repaired turns (role, text, edit) of each conversation. Its first row holds the edits."""

    def edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        state = 0
        for edit in next(rows)[2]:
            role, text = (_WANTED[state], "") if edit == "I" else next(rows)[1:]
            if edit == "R":
                role = _WANTED[state]
            if edit != "D":
                state = _TAKES[state, role[0]]
                yield role, text, edit

    for conv_id, rows in _conversations(batches, ["role", "text"]):
        yield conv_id, edited(rows)


def _with_edits(turns: DataFrame, faults: DataFrame) -> DataFrame:
    edits = faults.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit("").alias("digest"), F.lit(0).alias("part"))
    rows = _in_order(turns).withColumn("part", F.lit(1)).unionByName(edits)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")


def repair_conversations(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (from 0), role, text and edit (K, R or I).

    ``faults`` is what ``find_faults`` returned for the same turns. Inserted
    turns have an empty text. Conversations of which nothing is left have no row.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, columns = [], ["conv_id", "turn", "role", "text", "edit"]
        for conv_id, rows in _repaired(batches):
            for turn, row in enumerate(rows):
                out.append((conv_id, turn, *row))
                if len(out) == 1_000:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        yield pd.DataFrame(out, columns=columns)

    return _with_edits(turns, faults).mapInPandas(run, f"conv_id {id_type}, turn long, role string, text string, edit string")


def repair_digests(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the digest of the repaired turns as lines of ``role:text``."""
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for conv_id, rows in _repaired(batches):
            digest, between = hashlib.sha256(), ""
            for role, text, _ in rows:
                digest.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                between = "\n"
            out.append((conv_id, digest.hexdigest()))
            if len(out) == 1_000:
                yield pd.DataFrame(out, columns=["conv_id", "repaired_sha256"])
                out = []
        yield pd.DataFrame(out, columns=["conv_id", "repaired_sha256"])

    return _with_edits(turns, faults).mapInPandas(run, f"conv_id {id_type}, repaired_sha256 string")
