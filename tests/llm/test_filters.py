"""The filter audit against counting by plain loops, and the tries that find repeated texts."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import permutations

import pytest

from ridership.llm.filters import TextTrie, filter_interactions, judge_documents

DOCS = "doc_id long, text string, source string, extra int"
LABELS = "doc_id long, quality int, toxic int"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_audit(docs, labels):
    """Every order applied document by document."""
    owner = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            owner[text or ""] = min(doc_id, owner.get(text or "", doc_id))
    known = defaultdict(lambda: (0, 0))
    for doc_id, quality, toxic in labels:
        known[doc_id] = (max(known[doc_id][0], quality == 1), max(known[doc_id][1], toxic == 1))
    out = defaultdict(lambda: [0] * 7)
    orders = list(map("".join, permutations("ABCDE")))
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and owner[text] < doc_id,
        }
        good, toxic = known[doc_id] if doc_id is not None else (0, 0)
        removed_by = {order: next((name for name in order if fails[name]), None) for order in orders}
        for order in orders:
            gone = False
            for step, name in enumerate(order, 1):
                row = out[source or "", order, step]
                here = fails[name] and not gone
                row[2] += fails[name] and gone
                gone = gone or fails[name]
                row[0] += not gone
                row[1] += here
                row[3] += fails[name] and sum(fails.values()) == 1
                row[4] += here and good
                row[5] += here and toxic
                row[6] += sum(by == name for by in removed_by.values())
    return {key: tuple(map(int, row)) for key, row in out.items()}


def audit(spark, docs, labels, **options):
    rows = filter_interactions(
        spark.createDataFrame([(*d, 1) for d in docs], DOCS), spark.createDataFrame(labels, LABELS), **options
    ).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in rows}
    assert len(found) == len(rows)
    return found


LONG = " ".join(f"word{i}" for i in range(60))
# Made up for the test: nulls, copies, common beginnings, odd spaces, symbols, capitals, repeated rows.
ROWS = [
    (1, LONG, "a"), (2, LONG, "a"), (3, LONG + "!", "b"), (4, LONG[:-1], None), (5, "", "a"), (6, None, "a"),
    (None, LONG, "b"), (None, None, None), (7, "SHOUT " * 60, "b"), (8, "one two\x0bthree\x1ffour $", "a"),
    (9, LONG + " \U0001F6B2 # é", ""), (9, LONG + " \U0001F6B2 # é", ""), (10, LONG + " \U0001F6B2 # é", "b"), (0, "x", "b"), (11, "x", "b"),
]


@pytest.mark.parametrize("trie_bytes", [1, 1 << 20])
def test_every_order_equals_plain_loops(spark, trie_bytes):
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, None), (7, None, 1), (None, 1, 1), (99, 1, 1)]
    assert audit(spark, ROWS, labels, trie_bytes=trie_bytes) == plain_audit(ROWS, labels)


def test_no_documents_give_no_rows(spark):
    assert audit(spark, [], []) == {}


def test_given_documents(spark, data_root):
    for folder in ("sf0.001", "odd"):
        read = lambda name: spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))
        docs, labels = read("documents"), read("labels")
        rows = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in filter_interactions(docs, labels).collect()}
        plain = [tuple(r) for r in docs.select("doc_id", "text", "source").collect()]
        assert rows == plain_audit(plain, [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])


def test_copies_spread_over_partitions_are_found(spark):
    rows = [(i, "the same text" if i % 3 else f"the same text {i}", "a", 0) for i in range(300)]
    judged = judge_documents(spark.createDataFrame(rows, DOCS).repartition(40), trie_bytes=100)
    assert {r.doc_id for r in judged.collect() if not r.failed & 16} == {1, *range(0, 300, 3)}


def test_trie_splits_where_texts_part():
    trie = TextTrie()
    texts = ["abcd", "abxy", "ab", "abcdef", "", "abcd", "b"]
    ends = [trie.add(text, 10 - i) for i, text in enumerate(texts)]
    assert [end.least for end in ends] == [5, 9, 8, 7, 6, 5, 4]
    assert sorted(trie.root.children) == ["a", "b"] and trie.root.children["a"].label == "ab"
