"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
from collections import defaultdict

from ridership.llm.repair import find_faults, repair_conversations, repair_digests

TURNS = "conv_id long, turn int, role string, text string, extra int"


def plain_repair(rows):
    """The cheapest edits of (role, text, fault) rows, by trying them in order of cost and audit text."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, done, roles, kept = heapq.heappop(queue)
        if done == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(kept)
        options = []
        if done < len(rows):
            role, text, fault = rows[done]
            options.append((4, "D", 1, "", ()))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options.append((extra, "K", 1, role[:1] or "-", (f"{role}:{text}",)))
                options += [(3 + extra, "R", 1, new[0], (f"{new}:{text}",)) for new in ("user", "assistant")]
        options += [(3, "I", 0, new[0], (f"{new}:",)) for new in ("user", "assistant")]
        for more, edit, step, initial, line in options:
            if re.fullmatch("s?(ua)*u?", roles + initial):
                heapq.heappush(queue, (cost + more, audit + edit, done + step, roles + initial, kept + line))


def plain_report(turns):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of each conversation."""
    by_id = defaultdict(list)
    for conv_id, turn, role, text in turns:
        role, text = " " if role is None else role, " " if text is None else text
        by_id[conv_id].append((turn is not None, turn or 0, role, hashlib.md5(text.encode()).hexdigest(), text))
    out = {}
    for conv_id, rows in by_id.items():
        rows.sort()
        numbers = {r[1] for r in rows if r[0]}
        judged, seen = [], set()
        for _, _, role, _, text in rows:
            bare = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
            seen.add((role, text))
            judged.append((role, text, fault))
        faults = [f for _, _, f in judged]
        illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, lines = plain_repair(judged)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out[conv_id] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
                        hashlib.sha256(lines.encode()).hexdigest())
    return out


def report(turns):
    faults = find_faults(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(turns, faults).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    found = {r.conv_id: (*[r[n] for n in names], digests[r.conv_id]) for r in faults.collect()}
    assert len(found) == len(digests)
    return found


def test_random_conversations_equal_the_search(spark):
    # Made up for the test: short turns with every fault, odd roles, nulls and repeated numbers.
    draw = random.Random(5)
    turns = [
        (conv_id, draw.choice([None, *range(6)]), draw.choice(["system", "user", "assistant", "user", "assistant", "", None, "tool"]),
         draw.choice(["Yes.", "No!", "Why?", "well", " \n", "", None, "Ends. \t", "é…", "A. "]))
        for conv_id in range(150) for _ in range(draw.randint(1, 7))
    ]
    turns += [(None, 1, "user", "Hi."), (None, 2, "user", "Hi there.")]
    frame = spark.createDataFrame([(*t, 0) for t in turns], TURNS)
    assert report(frame.repartition(7)) == plain_report(turns)


def test_given_conversations(spark, data_root):
    turns = spark.read.parquet(os.path.join(data_root, "odd", "conversations.parquet"))
    plain = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert report(turns) == plain_report(plain)


def test_repaired_turns(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "Hello.", 0), (1, 1, "user", "Hello.", 0), (1, 3, "tool", "It is 5.", 0), (1, 4, "user", "Thanks.", 0),
         (2, 0, "user", "", 0)], TURNS)
    faults = find_faults(turns)
    rows = repair_conversations(turns, faults).orderBy("conv_id", "turn").collect()
    assert [(r.conv_id, r.turn, r.role, r.text, r.edit) for r in rows] == [
        (1, 0, "user", "Hello.", "K"), (1, 1, "assistant", "It is 5.", "R"), (1, 2, "user", "Thanks.", "K"), (1, 3, "assistant", "", "I"),
    ]


def test_no_turns_and_a_long_conversation(spark):
    assert report(spark.createDataFrame([], TURNS)) == {}
    many = spark.range(60_000).selectExpr(
        "1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    assert report(many)[1][:7] == (0, 0, 0, 0, 0, 0, "K" * 60_000)
