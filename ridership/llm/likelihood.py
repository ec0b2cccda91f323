"""Scoring documents with language models that the corpus itself trains.

Words are counted over all training documents with Spark. The commonest are
symbols of a gated recurrent model; a further symbol stands for all rarer words,
among which a word has its share of the counts. Counts of very common words
are broadcast, a bounded table; the others reach the documents by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.llm.common import ascii_lower
from ridership.llm.recurrent import RecurrentModel
from ridership.session import materialize

SYMBOLS = 20_000
BROADCAST_WORDS = 1 << 18
# The training documents are dealt to rounds. In each, trainers learn side by side from
# about so many tokens each, so their number grows with the data; then they are averaged.
ROUNDS = 4
TRAINER_TOKENS = 1_000_000
LEARNING_RATE = 0.1
# Weights that are averaged together.
SLICE = 1 << 14
SMOOTHING = 0.1
TOGETHER = 1_024


def hashed_words(text: Column) -> Column:
    """Hashes of the words between ASCII white space, A-Z lower-cased; none for null."""
    words = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", -1)
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


class _Vocabulary:
    """The broadcast part of the word counts, and symbols for words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, documents: int, tokens: int, distinct: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        common = rank[: SYMBOLS]
        self.rare, self.end = len(common), len(common) + 1
        self.symbol = np.full(len(words), self.rare)
        self.symbol[common] = np.arange(len(common))
        known = counts[: SYMBOLS]
        self.symbol_counts = np.append(known, [max(tokens - documents - known.sum(), 0), documents]).astype(float)
        self.all_mass = tokens + SMOOTHING * (distinct + 1)
        self.rare_mass = self.symbol_counts[self.rare] + SMOOTHING * (distinct - len(known) - (documents > 0) + 1)
        self.end_count = documents

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the table, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return at, self.words[at] == tokens

    def symbols(self, at: np.ndarray, there: np.ndarray) -> np.ndarray:
        return np.where(there, self.symbol[at], self.rare) if len(self.words) else np.full(len(at), self.rare)


def _train(words: DataFrame, vocabulary: _Vocabulary, tokens: int) -> RecurrentModel:
    """Weights learned from every row of ``words`` (doc_id, words), each in one round."""
    context = words.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)

    def in_symbols(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            texts = [np.append(known.symbols(*known.find(w)), known.end).astype(np.int32) for w in batch["words"]]
            yield pd.DataFrame({"round": batch["round"], "symbols": texts})

    dealt = words.select(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS)).cast("int").alias("round"), "words")
    texts = materialize(dealt.mapInPandas(in_symbols, "round int, symbols array<int>"), "training-symbols")
    trainers = max(1, round(tokens / ROUNDS / TRAINER_TOKENS))
    model = RecurrentModel(vocabulary.symbol_counts)
    for done in range(ROUNDS):
        start = context.broadcast(model.weights)

        def learn(batches: Iterator[pd.DataFrame], rate: float = LEARNING_RATE / (1 + done)) -> Iterator[pd.DataFrame]:
            read = [text for batch in batches for text in batch["symbols"]]
            if read:
                learner = RecurrentModel(shared.value.symbol_counts, {k: v.copy() for k, v in start.value.items()})
                stream = np.concatenate(read)
                learner.train(stream, rate)
                change = np.concatenate([(learner.weights[k] - v).ravel() for k, v in start.value.items()]).astype(np.float16)
                parts = [change[at: at + SLICE].tobytes() for at in range(0, len(change), SLICE)]
                yield pd.DataFrame({"part": range(len(parts)), "n": len(stream), "change": parts})

        def averaged(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(n * np.frombuffer(c, np.float16).astype(np.float64) for n, c in zip(rows["n"], rows["change"]))
            return pd.DataFrame({"part": rows["part"].iloc[:1], "change": [(total / rows["n"].sum()).astype(np.float32).tobytes()]})

        learned = texts.where(F.col("round") == done).select("symbols").repartition(trainers)
        learned = learned.mapInPandas(learn, "part int, n long, change binary")
        parts = learned.groupBy("part").applyInPandas(averaged, "part int, change binary").toPandas().sort_values("part")
        if len(parts):
            change, at = np.frombuffer(b"".join(parts["change"]), np.float32), 0
            for name, old in model.weights.items():
                model.weights[name] = old + change[at: at + old.size].reshape(old.shape)
                at += old.size
    return model


def score_documents(docs: DataFrame, training_docs: DataFrame) -> DataFrame:
    """Log-probability (base 10) of every whole text under two models of the training texts.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (smoothed word frequencies) and score
    (the recurrent model). Null and empty texts are a lone end. Repeated rows
    get a row each. Without training documents every token is unseen.
    """
    words = training_docs.select("doc_id", hashed_words(F.col("text")).alias("words"))
    counted = words.select(F.explode_outer("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = materialize(counted.where(F.col("word").isNotNull()), "word-counts")
    documents = training_docs.count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    # Written first: collecting a limited table would fetch as many rows from every partition.
    table = materialize(counts.orderBy(F.desc("n"), "word").limit(BROADCAST_WORDS), "common-words").toPandas()
    table = table.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    tokens, distinct = totals["n"] + documents, totals["words"] + (documents > 0)
    vocabulary = _Vocabulary(table["word"].to_numpy(np.int64), table["n"].to_numpy(np.int64), documents, tokens, distinct)
    model = _train(words, vocabulary, tokens)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, model = shared.value
        log = lambda count, mass: np.log10((count + SMOOTHING) / mass)
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                part = batch.iloc[start: start + TOGETHER]
                rows, texts = [], []
                for tokens in part["words"]:
                    at, there = vocabulary.find(tokens)
                    symbols = vocabulary.symbols(at, there)
                    seen = vocabulary.counts[at[there]]
                    rare = seen[symbols[there] == vocabulary.rare]
                    base = log(seen, vocabulary.all_mass).sum() + log(vocabulary.end_count, vocabulary.all_mass)
                    rows.append((len(tokens) + 1, len(seen) + (vocabulary.end_count > 0), base,
                                 log(rare, vocabulary.rare_mass).sum(), tokens[~there]))
                    texts.append(np.append(symbols, vocabulary.end))
                out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "others"])
                out["score"] += model.score(texts, vocabulary.end) / math.log(10)
                yield pd.concat([part[["doc_id", "row"]].reset_index(drop=True), out], axis=1)

    # The row numbers are written with the rows, so they stay as they are from here on.
    keyed = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), hashed_words(F.col("text")).alias("words"))
    first = materialize(
        keyed.mapInPandas(
            scored, "doc_id long, row long, n_tokens long, n_known long, base double, score double, others array<long>"
        ),
        "scored-documents",
    )
    # A word that is not in the broadcast table gets its count, if any, by a join.
    others = first.select("row", F.explode_outer("others").alias("word"))
    others = others.where(F.col("word").isNotNull())
    seen = F.coalesce("n", F.lit(0))
    rest = others.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(seen + SMOOTHING)).alias("logs"), F.count("*").alias("words"), F.count("n").alias("known")
    )
    with_rest = lambda column, mass: F.col(column) + F.coalesce(F.col("logs") - F.col("words") * math.log10(mass), F.lit(0.0))
    return first.drop("others").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        with_rest("base", vocabulary.all_mass).alias("base_score"),
        with_rest("score", vocabulary.rare_mass).alias("score"),
    )
