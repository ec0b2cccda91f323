"""Mixing sources to target weights by balanced sampling.

Every document is to be taken ``target / source size`` times. The whole part is
certain; the cube method decides on the fraction. Held as a point in a cube, the
fractions move along directions that keep two totals of a source, its words and
its documents, until they reach 0 or 1. This takes three undecided documents
at a time. Buckets of documents are worked on in parallel, each leaving at most
two of a source undecided. Those are dealt to new, fewer buckets until one is
enough for a source. There they meet in a last, small problem per source,
together with some documents kept back for it. There the largest is decided
first and the smaller ones make up for its words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.llm.common import SPACED_WORD, map_groups, text_key
from ridership.session import broadcast_if_small, materialize

MAX_REPEATS = 3
BUCKET_DOCUMENTS = 20_000
# Documents of a source that are kept back for the last step, about.
KEPT_BACK = 200
_DECIDED = 1e-9
_PLANNED = (
    "doc_id long, source_no int, size long, row_key long, source_size long, target double, "
    "whole long, fraction double, part long, descending long"
)


def source_targets(sizes: list[int]) -> list[float]:
    """Target words of sources in order, weighing 1, 2, 3 and so on in turn.

    The targets share the sum of all sizes by weight. None exceeds
    ``MAX_REPEATS`` times its source's size; the excess goes to the others by
    weight until none is above.
    """
    weights = [i % 3 + 1 for i in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > MAX_REPEATS * sizes[i]]
        for i in full or open_:
            targets[i] = float(MAX_REPEATS * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        open_ -= set(full)
        left -= sum(targets[i] for i in full)
    return targets


def _chance(key: int) -> float:
    """A number from 0 to 1 that depends on the document alone, so that reruns agree."""
    return int.from_bytes(hashlib.blake2b(str(key).encode(), digest_size=7).digest(), "big") / 2**56


def balance(sizes: list[int], fractions: list[float], keys: list[int]) -> list[float]:
    """Move the fractions of one source to 0 or 1, keeping its words and documents.

    At most two stay in between.
    """
    p = list(fractions)
    undecided: list[int] = []

    def move(direction: list[float], chance: float) -> None:
        """Go along the direction, or against it, until a fraction reaches 0 or 1."""
        def room(sign: float) -> float:
            steps = [((1 - p[i]) if sign * d > 0 else p[i]) / abs(d) for i, d in zip(undecided, direction) if d]
            return min(steps)

        ahead, back = room(1.0), room(-1.0)
        step = ahead if chance * (ahead + back) < back else -back
        for i, d in zip(undecided, direction):
            p[i] = min(1.0, max(0.0, p[i] + step * d))
        undecided[:] = [i for i in undecided if _DECIDED < p[i] < 1 - _DECIDED]

    for i in range(len(p)):
        if _DECIDED < p[i] < 1 - _DECIDED:
            undecided.append(i)
        if len(undecided) == 3:
            a, b, c = (float(sizes[j]) for j in undecided)
            direction = [b - c, c - a, a - b]
            move(direction if any(direction) else [1.0, -1.0, 0.0], _chance(keys[i]))
    return [round(x) if x <= _DECIDED or x >= 1 - _DECIDED else x for x in p]


def land(sizes: list[int], fractions: list[float], keys: list[int]) -> list[float]:
    """Decide every fraction, the largest document first, and keep the words.

    What a decision adds or takes, the fractions still open make up for as far
    as they can, so the total is missed by little more than the smallest document.
    """
    size, p = np.array(sizes, float), np.array(fractions, float)
    order = [i for i in np.lexsort((keys, -size)) if 0 < p[i] < 1]
    for n, i in enumerate(order):
        wanted = float(_chance(keys[i]) < p[i])
        rest = np.array(order[n + 1:], int)
        added = (wanted - p[i]) * size[i]
        room = p[rest] if added > 0 else p[rest] - 1
        if abs(added) > abs((size[rest] * room).sum()) and abs((1 - wanted - p[i]) * size[i]) < abs(added):
            wanted = 1 - wanted
            added = (wanted - p[i]) * size[i]
            room = p[rest] if added > 0 else p[rest] - 1
        capacity = (size[rest] * room).sum()
        if capacity:
            p[rest] -= room * min(1.0, added / capacity)
        p[i] = wanted
    return np.clip(p, 0, 1).round().tolist()


def _decide(how) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        out = np.array(frame["fraction"], float)
        for rows in frame.groupby(["part", "source_no"], sort=False).indices.values():
            own = frame.iloc[rows]
            out[rows] = how(own["size"].tolist(), own["fraction"].tolist(), own["row_key"].tolist())
        return frame.assign(fraction=out)

    return run


def mix_sources(docs: DataFrame, bucket_documents: int = BUCKET_DOCUMENTS) -> DataFrame:
    """How many words of each document a mix takes, whole copies of it each time.

    ``docs`` has doc_id, text and source; other columns are ignored. Returns
    doc_id, size (words), source_size, target (of its source) and taken, a
    multiple of size and at most ``MAX_REPEATS`` times it. A source's taken
    words come close to its target, by about the size of a small document. The result depends on
    the rows alone.

    Sources go by code point, null last as a source of its own. Null and empty
    texts have size 0. Repeated rows are documents of their own: the mix may take
    one more often than its twin. A bucket holds about ``bucket_documents``, four
    or more.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(SPACED_WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", text_key(F.col("text"))).alias("row_key"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    targets = source_targets([r["size"] for r in totals])
    table = [(r.source, i, r["size"], t, -(-r["n"] // KEPT_BACK)) for i, (r, t) in enumerate(zip(totals, targets))]
    columns = "name string, source_no int, source_size long, target double, one_in long"
    sources = broadcast_if_small(docs.sparkSession.createDataFrame(table, columns))
    buckets = max(1, -(-sum(r["n"] for r in totals) // bucket_documents))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source_no", "size", "row_key", "source_size", "target",
        F.floor(times).alias("whole"),
        (times - F.floor(times)).alias("fraction"),
        F.pmod("row_key", F.lit(buckets)).alias("part"),
        (F.pmod(F.xxhash64("row_key"), F.col("one_in")) == 0).alias("kept_back"),
    ).withColumn("descending", -F.col("size"))
    # Large documents first: what stays undecided is then small.
    order = ["source_no", "descending", "row_key"]
    back = planned.where("kept_back").drop("kept_back")
    first = map_groups(planned.where("NOT kept_back").drop("kept_back"), "part", order, _decide(balance), _PLANNED)
    first = materialize(first.unionByName(back.withColumn("part", F.lit(-1).cast("long"))), "mix-first")
    between = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    dealt_again = between & (F.col("part") >= 0)
    settled = []
    # Every bucket leaves two documents of a source at most, so a few turns are enough at any size.
    while 2 * buckets > bucket_documents:
        buckets = -(-2 * buckets // bucket_documents)
        settled.append(first.where(~dealt_again))
        dealt = first.where(dealt_again).withColumn("part", F.pmod(F.xxhash64("row_key", F.lit(buckets)), F.lit(buckets)))
        first = materialize(map_groups(dealt, "part", order, _decide(balance), _PLANNED), "mix-again")
    first = reduce(DataFrame.unionByName, settled, first)
    open_rows = first.where(between).withColumn("part", F.col("source_no").cast("long"))
    last = map_groups(open_rows, "part", order, _decide(land), _PLANNED)
    decided = first.where(~between).unionByName(last)
    return decided.select(
        "doc_id", "size", "source_size", "target",
        ((F.col("whole") + F.col("fraction").cast("long")) * F.col("size")).alias("taken"),
    )
