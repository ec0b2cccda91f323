"""Joins, search, mixing, archives and passages against plain computations on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridership.llm import jaccard, topk
from ridership.llm.common import Remembered
from ridership.llm.mixing import balance, land, mix_sources, source_targets
from ridership.llm.passages import _sharing_documents, remove_repeated_passages, sentences
from ridership.llm.warc import capture_inventory, parse_records, payload_digest, read_captures, write_warc
from ridership.session import run_folder

DOCS = "doc_id long, text string, source string, n_links long"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) + rng.choice("xyzuvw") for _ in range(words))


def test_similar_documents(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    rng, texts = random.Random(3), {}
    for group in range(6):
        words = made_up_text(rng, 200).split()
        for _ in range(9):
            changed = list(words)
            for _ in range(rng.randint(0, 5)):
                changed[rng.randrange(200)] = "changed"
            texts[len(texts)] = " ".join(changed)
    texts |= {100: None, 101: "", 102: "...", 103: "two words", 104: "Two WORDS!", 105: "a " * 20_000}
    sets = {i: set(jaccard.ngrams(t, jaccard.word_hashes()).tolist()) for i, t in texts.items()}
    alike = lambda a, b: sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    rows = jaccard.similar_documents(spark.createDataFrame([(i, t, "s", 1) for i, t in texts.items()], DOCS)).collect()
    assert len(rows) == len(texts)
    class_of = {r.doc_id: r.class_id for r in rows}
    links = {r.doc_id: r.n_links for r in rows}
    for i in texts:
        assert links[i] == len({frozenset(sets[j]) for j in texts if sets[j] != sets[i] and alike(i, j)})
        assert all(class_of[i] == class_of[j] for j in texts if alike(i, j))
    assert class_of[104] == 103 and class_of[100] == 100 and class_of[101] == 101


def test_connected_groups(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, 60), (60, 55), (7, 7)]
    found = jaccard.connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(1, 21)}, 55: 50, 60: 50}


def test_top_k(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 7)
    rng = np.random.default_rng(2)
    values = [[float(x) for x in v] for v in rng.normal(0, 0.5, (90, 4))] + [[0.5] * 4] * 20
    rows = [(i, v, 1.0) for i, v in enumerate(values)]
    odd = [(500, None, 1.0), (501, [float("nan")] * 4, 1.0), (502, [None, 1.0], 1.0), (503, [float("inf")], 1.0)]
    vectors = topk.quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score double"))
    found = topk.top_k(vectors, F.col("vec_id") % 10 == 0, k=3).collect()
    whole = np.floor(256 * np.array(values))
    want = set()
    for q in range(0, 110, 10):
        scores = whole @ whole[q]
        best = sorted((i for i in range(110) if i != q), key=lambda i: (-scores[i], i))[:3]
        want |= {(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in found} == want
    assert topk.top_k(vectors.limit(0), F.lit(True)).collect() == []


def test_top_k_of_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "BROADCAST_RINGS", 2)
    rows = [(1, [3.0]), (1, [3.0]), (2, [2.0]), (3, [1.0]), (4, [-5.0])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") == 1, k=3)
    assert sorted(tuple(r) for r in found.collect()) == sorted([(1, 1, 1, 9), (1, 2, 2, 6), (1, 3, 3, 3)] * 2)


def test_source_targets():
    assert source_targets([100, 100, 100]) == [50, 100, 150]
    assert source_targets([1000, 10, 10]) == [960, 30, 30]
    assert source_targets([0, 0]) == [0, 0] and source_targets([]) == []


def test_mix(spark):
    rng = random.Random(6)
    rows = [(i, made_up_text(rng, rng.randint(0, 300)), rng.choice(["a", "b", "c", None]), 1) for i in range(900)]
    docs = spark.createDataFrame(rows + [(901, None, "a", 1), (5, rows[5][1], rows[5][2], 1)], DOCS)
    mixed = mix_sources(docs).cache()
    for r in mixed.groupBy("target", F.col("source_size").alias("all")).agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect():
        assert r["size"] == r["all"] and abs(r.taken - r.target) < 320
    assert mixed.where("taken > 3 * size OR (size > 0 AND taken % size != 0)").count() == 0
    key = lambda frame: sorted(tuple(r) for r in frame.collect())
    assert key(mixed) == key(mix_sources(docs.repartition(7)))
    assert mix_sources(docs.limit(0)).collect() == []
    # Small buckets leave many documents undecided, which are dealt again until few are left.
    small = mix_sources(docs, bucket_documents=8).cache()
    assert small.count() == 902 and small.where("taken > 3 * size OR (size > 0 AND taken % size != 0)").count() == 0
    for r in small.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) < 320


@pytest.mark.parametrize("target", [0.3, 0.5, 0.9])
def test_balanced_choice_is_near_the_best_of_all(target):
    """Small cases against every possible choice of documents."""
    rng = random.Random(3)
    for _ in range(30):
        sizes = sorted((rng.randint(1, 60) for _ in range(10)), reverse=True)
        keys = [rng.getrandbits(60) for _ in sizes]
        chosen = land(sizes, balance(sizes, [target] * len(sizes), keys), keys)
        assert set(chosen) <= {0, 1}
        wanted = target * sum(sizes)
        best = min(abs(sum(s for s, bit in zip(sizes, f"{n:010b}") if bit == "1") - wanted) for n in range(1 << 10))
        assert abs(sum(s * c for s, c in zip(sizes, chosen)) - wanted) <= best + max(sizes)


def test_archive_round_trip(spark):
    pages = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "http://d\nx", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n\r\n"),
             (6, "http://a", "b" * 300_000)]
    folder = run_folder(spark, "archive-test")
    repeated = [pages[0], pages[1], pages[1]]
    write_warc(spark.createDataFrame([(*p, 7) for p in pages + repeated], "page_id long, url string, html string, id int"), folder)
    captures = read_captures(spark, folder)
    assert captures.count() == len(pages)
    html = {r.page_id: (h or "").encode() for r, h in ((type("P", (), {"page_id": p[0]}), p[2]) for p in pages)}
    got = {r.page_id: tuple(r)[1:] for r in capture_inventory(captures).collect()}
    last = {v: max(i for i in html if html[i] == v) for v in html.values()}
    assert got == {
        i: (len(v), payload_digest(v), "response" if last[v] == i else "revisit", None if last[v] == i else last[v])
        for i, v in html.items()
    }
    stored = {r.payload_digest: bytes(r.payload) for r in captures.where("record_type = 'response'").collect()}
    assert set(stored.values()) == set(html.values())
    assert captures.where("request IS NULL OR metadata IS NULL").count() == 0


def test_parse_records_by_length():
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 9\r\n\r\n\r\n\r\nWARC/\r\n\r\n"
    assert [(h["warc-type"], b) for h, b in parse_records(record * 2)] == [("metadata", b"\r\n\r\nWARC/")] * 2


def test_repeated_passages(spark):
    rng = random.Random(8)
    sentence = lambda n: made_up_text(rng, n).capitalize() + ". "
    passage = "".join(sentence(9) for _ in range(7))
    own = ["".join(sentence(8) for _ in range(6)) for _ in range(6)]
    texts = [own[0] + passage, own[1] + passage + own[2], own[3], own[4] + "Short one. " + own[5], None, "", passage + passage]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert [rows[i].text for i in range(7)] == [texts[0], own[1] + own[2], texts[2], texts[3], None, "", ""]
    assert rows[1].n_removed == 7 and rows[1].source == "s"


def test_repeated_passages_within_sentences(spark):
    rng = random.Random(9)
    some = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    texts, passages = [], []
    for n in range(120):
        passage = some(51) if n % 2 else f"{some(17)}. {some(15)}.\n{some(19)}"
        passages.append(passage)
        texts += [f"{some(rng.randint(0, 30))} {passage} {some(rng.randint(0, 30))}." for _ in range(2)]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    for n, passage in enumerate(passages):
        own = [w for w in texts[2 * n + 1].split() if w.strip(".") not in passage]
        left = rows[2 * n + 1].split()
        assert rows[2 * n] == texts[2 * n]
        assert [w for w in left if w in own] == own and len(left) <= len(own) + 51 - 25


def test_first_of_overlapping_repeats_stays_whole(spark):
    docs = spark.createDataFrame([(1, "ha " * 100, 5), (None, "ha " * 30, 5), (None, "ha " * 30, 5)], "doc_id long, text string, _id int")
    assert [r.text for r in remove_repeated_passages(docs).where("doc_id = 1 OR doc_id IS NULL").orderBy("doc_id").collect()] == [
        "ha " * 25, "ha " * 25, ""]


def test_every_long_shared_run_is_cut(spark):
    """Against a plain search for all runs of more than 50 words that an earlier text has."""
    rng = random.Random(12)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]
    texts = [words(rng.randint(0, 150)) for _ in range(60)]
    for text in texts[20:]:
        other = rng.choice(texts[:20])
        start, at = rng.randint(0, len(other)), rng.randint(0, len(text))
        text[at:at] = other[start: start + rng.randint(1, 120)]
    docs = spark.createDataFrame([(i, " ".join(t), "s", 1) for i, t in enumerate(texts)], DOCS)
    left = {r.doc_id: (r.text or "").split() for r in remove_repeated_passages(docs).collect()}
    seen: set[tuple] = set()
    for i, text in enumerate(texts):
        runs = [tuple(text[a: a + 51]) for a in range(len(text) - 50)]
        assert (len(left[i]) < len(text)) or not any(run in seen for run in runs)
        short = {tuple(t[a: a + 25]) for t in texts[:i] for a in range(len(t) - 24)}
        assert left[i] == text or any(tuple(text[a: a + 25]) in short for a in range(len(text) - 24))
        seen.update(runs)


def test_every_repeated_span_is_cut_wherever_it_starts(spark):
    """Against a plain search for each 25 words in a row that come earlier, in this text or another."""
    rng = random.Random(21)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    texts = [words(rng.randint(20, 120)) for _ in range(40)]
    for text in texts[10:]:
        other = rng.choice(texts[:10])
        start, at = rng.randint(0, max(0, len(other) - 30)), rng.randint(0, len(text))
        text[at:at] = other[start: start + rng.randint(24, 40)]
    docs = spark.createDataFrame([(i, " ".join(t), "s", 1) for i, t in enumerate(texts)], DOCS)
    left = {r.doc_id: (r.text or "").split() for r in remove_repeated_passages(docs).collect()}
    seen, cut = set(), 0
    for i, text in enumerate(texts):
        gone = set()
        for a in range(len(text) - 24):
            run = tuple(text[a: a + 25])
            gone |= set(range(a, a + 25)) if run in seen else set()
            seen.add(run)
        assert left[i] == [w for n, w in enumerate(text) if n not in gone]
        cut += bool(gone)
    assert cut > 15


def test_places_count_through_the_documents_that_share_words(spark):
    """One number tells a word's document and place, so little is moved per span."""
    shared = " ".join(f"w{i}" for i in range(40))
    rows = [(7, "x " + shared, 1), (None, shared, 2), (7, "x " + shared, 1), (2, shared + " y", 3), (7, shared, 4), (5, "own " * 9, 5)]
    found, words = _sharing_documents(spark.createDataFrame(rows, "doc_id long, text string, text_key long"))
    found = found.orderBy("start").collect()
    assert [(r.doc_id, r.text_key) for r in found] == [(None, 2), (2, 3), (7, 1), (7, 4)]
    assert all(a.start + max(a.shared) < a.start + words <= b.start for a, b in zip(found, found[1:]))


def test_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text), (3, text + " x"), (None, text), (3, "another one"), (7, "Another one!"), (8, None), (8, None), (9, ""), (None, None), (4, text)]
    kept = jaccard.one_of_each_group(spark.createDataFrame([(*r, "s", 1) for r in rows], DOCS)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted(
        [("3", text + " x"), ("3", "another one"), ("8", "None"), ("9", ""), ("None", "None")])
    assert jaccard.one_of_each_group(spark.createDataFrame([], DOCS)).count() == 0


def test_sentences_join_to_the_text():
    for text in ("One. Two!\n\nThree", "no end " * 100, "\n\n", " . ? ", "A.B. c"):
        assert "".join(sentences(text)) == text


def test_remembered_words_stay_few():
    lengths = Remembered(len)
    assert all(lengths["a" * (n % 7) + str(n)] == n % 7 + len(str(n)) for n in range(50_000))
    assert len(lengths) <= 20_000
