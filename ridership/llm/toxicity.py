"""Toxicity: boosted trees over a few dense features, with isotonic calibration.

A lexicon of words and word beginnings that mark toxic documents is learned
from one part of the labelled sample, the trees from a second and the
calibration from a third, so no part judges what it has learned itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import PandasUDFType

from ridership.llm.common import Remembered
from ridership.session import materialize

# Labelled documents of each class that are learned from, at most about.
TRAINING_DOCUMENTS = 6_000
LEXICON_TERMS = 2_000
MIN_TOXIC_DOCUMENTS = 6
MIN_LOG_ODDS = 2.5

_WORD = re.compile(r"[^\W\d_]+")
_CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_TOKEN = re.compile(r"\S+")
_DISGUISED = re.compile(r"(?<=[^\W\d_])[0-9@$*!]+(?=[^\W\d_])")
_PLAIN_LETTERS = str.maketrans("013457@$!", "oieastasi")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours u du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros".split()
)


def _terms(word: str) -> list[str]:
    """A word and its beginnings, by which inflected and compound forms are known."""
    return [word] + [word[:n] + "*" for n in (4, 5, 6) if len(word) >= n]


def _plain_words(text: str) -> list[str]:
    if _DISGUISED.search(text):
        text = _TOKEN.sub(lambda t: t[0].translate(_PLAIN_LETTERS) if _DISGUISED.search(t[0]) else t[0], text)
    return _WORD.findall(text.lower())


def word_weights(lexicon: dict[str, float]) -> Remembered:
    """The weight of each word: the largest of its terms in the lexicon, or 0."""
    return Remembered(lambda word: max((lexicon.get(t, 0.0) for t in _terms(word)), default=0.0))


def features(text: str | None, weight_of: Mapping[str, float]) -> list[float]:
    """Dense features of one text; all 0 for null and empty ones."""
    if not text:
        return [0.0] * 11
    words = _plain_words(text)
    weights = [weight_of[w] for w in words]
    marked = [i for i, w in enumerate(weights) if w]
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - 4): i + 5]) for i in marked)
    n, chars = max(1, len(words)), len(text)
    letters = max(1, sum(map(len, words)))
    return [
        len(marked) / n,
        sum(weights) / n,
        float(len(marked)),
        max(weights, default=0.0),
        near / n,
        len(_CAPITAL.findall(text)) / letters,
        (text.count("!") + text.count("?")) / chars,
        sum(text.count(c) for c in ".,;:'\"-") / chars,
        len(_DISGUISED.findall(text)) / n,
        len(_REPEATED.findall(text)) / n,
        math.log1p(len(words)),
    ]


def _with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = word_weights(shared.value)
        for texts in batches:
            yield pd.Series([features(t, weights) for t in texts])

    udf = F.pandas_udf(described, "array<double>", PandasUDFType.SCALAR_ITER)
    return docs.withColumn("_features", udf("text"))


def _learn_lexicon(sample: DataFrame) -> dict[str, float]:
    distinct_terms = F.pandas_udf(
        lambda texts: pd.Series([list({t for w in set(_plain_words(x or "")) if len(w) > 2 for t in _terms(w)}) for x in texts]),
        "array<string>",
    )
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    in_toxic, in_clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    odds = F.log((in_toxic + 0.5) / totals.get(1, 1)) - F.log((in_clean + 0.5) / totals.get(0, 1))
    terms = (
        sample.select("toxic", F.explode_outer(distinct_terms("text")).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(in_toxic.alias("seen"), odds.alias("weight"))
        .where((F.col("seen") >= MIN_TOXIC_DOCUMENTS) & (F.col("weight") >= MIN_LOG_ODDS))
        .orderBy(F.desc("seen"), "term")
        .limit(LEXICON_TERMS)
    )
    return {r.term: r.weight for r in terms.collect()}


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text, toxic, part (0 to 1) and weight of a bounded sample of the labelled documents.

    The weight is how many labelled documents of its class a row stands for.
    A document labelled both ways counts as toxic; null labels are left out, and
    so are labels of other documents, which must not even be counted.
    """
    known = labels.where(F.col("toxic").isNotNull()).join(docs.select("doc_id"), "doc_id", "left_semi")
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = lambda what: F.pmod(F.xxhash64("doc_id", F.lit(what)), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, TRAINING_DOCUMENTS / counts.get(1, 1)).otherwise(TRAINING_DOCUMENTS / counts.get(0, 1))
    weight = F.greatest(1 / share, F.lit(1.0)).alias("weight")
    chosen = known.where(draw("chosen") < share).select("doc_id", "toxic", draw("part").alias("part"), weight)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "part", "weight")


def score_toxicity(docs: DataFrame, training_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add score (0 to 1, higher is likelier toxic) and predicted (1 from 0.5 on) to ``docs``.

    Learns from the rows of ``training_docs`` that ``labels`` (doc_id, toxic)
    covers, and scores by the text alone. Other columns are kept, except
    earlier ones named score or predicted. Null and empty texts get the score
    of a text without any mark. If the labels lack one of the classes, every
    score is the only class seen, or 0 without labels.
    """
    kept = docs.drop("score", "predicted")
    sample = materialize(labelled_sample(training_docs, labels), "toxicity-sample")
    classes = [r.toxic for r in sample.select("toxic").distinct().collect()]
    if len(classes) < 2:
        constant = float(classes[0]) if classes else 0.0
        return kept.withColumns({"score": F.lit(constant), "predicted": F.lit(int(constant))})
    lexicon = _learn_lexicon(sample.where("part < 0.5"))
    rows = _with_features(sample.where("part >= 0.5"), lexicon).select("toxic", "part", "weight", "_features")
    rows = materialize(rows, "toxicity-features").withColumn("_vector", array_to_vector("_features"))
    trees = GBTClassifier(
        featuresCol="_vector", labelCol="toxic", predictionCol="_class", weightCol="weight", maxIter=12, maxDepth=3, seed=1
    )
    trees = trees.setRawPredictionCol("_margin").setProbabilityCol("_chance").fit(rows.where("part < 0.8"))
    judge = lambda frame: trees.transform(frame).withColumn("_raw", vector_to_array("_chance")[1])
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_score", weightCol="weight")
    calibration = calibration.fit(judge(rows.where("part >= 0.8")))
    scored = _with_features(kept, lexicon).withColumn("_vector", array_to_vector("_features"))
    score = F.least(F.greatest(F.col("_score"), F.lit(0.0)), F.lit(1.0))
    return calibration.transform(judge(scored)).select(
        *kept.columns, score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
