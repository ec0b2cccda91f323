"""Language identification: multinomial naive Bayes over hashed character n-grams.

Runs of 1 to 3 characters are hashed into buckets. Training counts the buckets
per language on Spark; the resulting matrix of log-probabilities has a fixed
number of rows and is broadcast. Texts are then scored in numpy, batch by batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.session import broadcast_if_small

BUCKETS = 1 << 14
LONGEST_GRAM = 3
# Each language is learned from about this many documents, or all if it has fewer.
TRAINING_DOCUMENTS = 3_000
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")
_PRIMES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def gram_buckets(text: str) -> np.ndarray:
    """The bucket of every character n-gram of a text; ASCII other than letters counts as a space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 128)), np.uint64(32), codes)
    found, grams = [], np.zeros(len(codes), np.uint64)
    for n, prime in enumerate(_PRIMES[:LONGEST_GRAM]):
        grams = grams[: len(codes) - n] * np.uint64(1_000_003) + codes[n:]
        found.append((grams * np.uint64(prime)) >> np.uint64(64 - 14))
    return np.concatenate(found).astype(np.int64)


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs such as superscript digits are none."""
    return any(c.isalpha() for word in _WORD.finditer(text) for c in word[0])


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            total += np.bincount(gram_buckets(text), minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and the log-probability of each bucket in each language.

    Learns from rows with a text and a lang, in a sample by document id that
    holds about ``TRAINING_DOCUMENTS`` of each language.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    # A row per language, as the model has a column for each; texts are not dealt by language.
    sizes = known.groupBy("lang").count().collect()
    shares = [(r["lang"], TRAINING_DOCUMENTS / r["count"]) for r in sizes]
    shares = broadcast_if_small(docs.sparkSession.createDataFrame(shares, "lang string, share double"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    sample = known.join(shares, "lang").where(draw < F.col("share")).select("lang", "text")
    grams = sample.mapInPandas(_count_grams, "lang string, bucket long, n long")
    counts = grams.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    matrix = np.full((BUCKETS, len(names)), 0.5)
    matrix[counts["bucket"].to_numpy(int), np.searchsorted(names, counts["lang"].to_numpy(str))] += counts["n"].to_numpy(float)
    return names, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def identify_language(docs: DataFrame, names: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """Add lang_pred and score, the posterior probability of that language.

    ``docs`` needs a text column; further columns are kept, except earlier ones
    named lang_pred or score. A text that is null or has no letter gets ``und``
    with score 0, and so does every text if no language was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast((names, log_probabilities))

    def scored(texts: pd.Series) -> pd.DataFrame:
        names, matrix = model.value
        out = []
        for text in texts:
            if not names or text is None or not has_letter(text):
                out.append((UNDETERMINED, 0.0))
                continue
            total = matrix[gram_buckets(text)].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            out.append((names[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    predict = F.pandas_udf(scored, "lang_pred string, score double")
    kept = docs.drop("lang_pred", "score")
    return kept.withColumn("_found", predict("text")).select(*kept.columns, "_found.*")
