"""Language, toxicity and likelihood models on small made-up texts, judged on held-out rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridership.llm.language import fit_languages, has_letter, identify_language
from ridership.llm.likelihood import _Vocabulary, score_documents
from ridership.llm.recurrent import RecurrentModel
from ridership.llm.toxicity import score_toxicity

SYLLABLES = {"en": "th er on an re he in ed".split(), "fr": "eu ou é ai que le oi".split()}
ODD_TEXTS = [None, "", "123 ... !", "word " * 30_000]


def made_up(lang: str, rng: random.Random, words: int = 60) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(2)
    rows = [(i, made_up(lang := ("en", "fr")[i % 2], rng), lang, 9.0, 9) for i in range(240)]
    rows += [(1000 + i, t, None, 9.0, 9) for i, t in enumerate(ODD_TEXTS)] + [(None, "the an re", None, 9.0, 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, n long").cache()


def test_language_of_held_out_texts(texts):
    model = fit_languages(texts.where("doc_id % 3 > 0"))
    rows = identify_language(texts, *model).collect()
    assert all(r.lang_pred == r.lang for r in rows if r.lang and r.doc_id % 3 == 0)
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id in (1000, 1001, 1002)} == dict.fromkeys((1000, 1001, 1002), "und")
    assert len(rows) == texts.count() and all(0 <= r.score <= 1 for r in rows)


def test_nothing_to_learn_from(texts, spark):
    assert {r.lang_pred for r in identify_language(texts, *fit_languages(texts.limit(0))).collect()} == {"und"}
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(texts, texts, none).collect()} == {0.0}


def test_toxicity_of_held_out_texts(texts, spark):
    rng = random.Random(4)
    # Made-up insults, put into half of the texts.
    bad = lambda i, t: t + " " + " ".join("grumbold" + rng.choice(["", "er", "ish"]) for _ in range(3)) if i % 4 < 2 else t
    rows = [(r.doc_id, bad(r.doc_id, r.text)) for r in texts.where("doc_id < 1000").collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 < 2).cast("int").alias("toxic"))
    labels = labels.unionByName(spark.createDataFrame([(5, None), (None, 1)], labels.schema))
    scored = score_toxicity(docs.unionByName(texts.where("doc_id >= 1000").select("doc_id", "text")),
                            docs.where("doc_id % 5 > 0"), labels).collect()
    held_out = [r for r in scored if r.doc_id < 1000 and r.doc_id % 5 == 0]
    assert sum(r.predicted == (r.doc_id % 4 < 2) for r in held_out) >= 0.9 * len(held_out)
    assert len(scored) == len(rows) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scored)


def test_labels_of_held_out_texts_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("ridership.llm.toxicity.TRAINING_DOCUMENTS", 60)
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, made_up("en", rng, 20) + " grumbold" * (i % 3 == 0)) for i in range(600)], "doc_id long, text string")
    training, other = docs.where("doc_id % 5 > 0"), (F.col("doc_id") % 5 == 0).cast("int")
    right = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    flipped = right.withColumn("toxic", F.abs(F.col("toxic") - other))
    scores = [sorted((r.doc_id, r.score) for r in score_toxicity(docs, training, labels).collect()) for labels in (right, flipped)]
    assert scores[0] == scores[1]


def test_signs_are_no_letters():
    assert [has_letter(t) for t in ("25² ½", "²x", "東", "", "_1")] == [False, True, True, False, False]


def test_toxicity_keeps_the_share_of_toxic_documents(spark, monkeypatch):
    monkeypatch.setattr("ridership.llm.toxicity.TRAINING_DOCUMENTS", 150)
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, made_up("en", rng, 20)) for i in range(2_000)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    assert score_toxicity(docs, docs, labels).agg(F.avg("score")).first()[0] < 0.25


def test_likelihood_counts_and_base(texts):
    rows = {r.doc_id: r for r in score_documents(texts, texts.where("doc_id < 200")).collect()}
    source = {r.doc_id: r.text for r in texts.collect()}
    counts = Counter(w for i, t in source.items() if i is not None and i < 200 for w in t.split())
    total, distinct = sum(counts.values()) + 200, len(counts) + 1
    assert len(rows) == len(source)
    for i, row in rows.items():
        seen = [counts[w] for w in (source[i] or "").split()] + [200]
        want = sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in seen)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(seen), sum(c > 0 for c in seen), total)
        assert row.base_score == pytest.approx(want) and row.score < 0


def test_likelihood_learns_from_all_training_texts(spark):
    # Made-up texts that run through the same words in a fixed order.
    rows = [(i, " ".join(f"w{(i + k) % 12}" for k in range(60))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = score_documents(docs, docs.where("doc_id >= 20")).where("doc_id < 20").collect()
    assert all(r.score > 0.5 * r.base_score for r in scored)


def test_less_common_words_are_symbols_too():
    words = np.arange(30_000)
    vocabulary = _Vocabulary(words, 40_000 - words, 10, int((40_000 - words).sum()) + 10, 30_001)
    assert len(set(vocabulary.symbols(*vocabulary.find(words[:20_000])))) == 20_000


def test_recurrent_model_learns_order():
    stream = np.tile([0, 1, 2, 3], 3_000)
    model = RecurrentModel(np.bincount(stream).astype(float))
    before = model.score([stream[:40]], end=3)[0]
    model.train(stream)
    assert before == pytest.approx(40 * math.log(0.25), rel=1e-3)
    assert model.score([stream[:40]], end=3)[0] > 0.2 * before


def test_recurrent_probabilities_sum_to_one():
    model = RecurrentModel(np.array([50.0, 20, 9, 3, 3, 1, 1]))
    model.train(np.random.default_rng(1).integers(0, 7, 2_000))
    state, _ = model.step(np.array([2]), np.zeros((1, 24), np.float32))
    assert np.exp(model.log_probabilities(np.repeat(state, 7, 0), np.arange(7))).sum() == pytest.approx(1, abs=1e-4)
