"""Decontamination against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ridership.llm import contamination as module
from ridership.llm.contamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                ids.add(item_id)
    known = sorted(str(i) for i in ids if i is not None)
    return len(own), len(hit), len(known), hashlib.sha256(",".join(known).encode()).hexdigest(), bool(hit)


def made_up_rows():
    """Texts over a tiny vocabulary, so that runs repeat, overlap and nearly match."""
    rng = random.Random(5)
    some = lambda n, k: " ".join(rng.choice("aA b c É9 ddd".split()[:k]) for _ in range(n))
    items = [(i, some(rng.randint(10, 30), 5)) for i in range(12)]
    items += [(20, "one two three"), (21, "six short words stand here now"), (22, ""), (23, None), (None, some(12, 4)),
              (24, items[0][1]), (20, "one two three"), (25, "longestword")]
    docs = [(i, some(rng.randint(0, 60), 5)) for i in range(40)]
    docs += [(100 + i, f"{some(9, 5)}, {items[i][1].upper()}! {some(9, 5)}") for i in range(12)]
    docs += [(200, "x one. TWO three y six short words stand here now"), (201, None), (202, ""), (203, "--- ..."),
             (204, "six short words stand here"), (None, items[1][1]), (205, items[2][1]), (205, "clean"), (205, "clean"),
             (206, "a longestword b"), (207, (items[3][1] + " filler ") * 500)]
    return docs, items


@pytest.mark.parametrize("broadcast_limit", [200_000, 60])
def test_matches_plain_search(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(module, "BROADCAST_FINGERPRINTS", broadcast_limit)
    docs, items = made_up_rows()
    got = contamination(
        spark.createDataFrame([(*d, "x", 7) for d in docs], "doc_id long, text string, words string, at int"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, needed int"),
    ).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in got), key=key) == sorted(((d, *brute_force(t, items)) for d, t in docs), key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(none, items).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in contamination(one, items).collect()] == [(1, 2, 0, 0)]
