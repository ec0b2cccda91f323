"""Removal of repeated passages by sliding spans of words.

Every span of ``SPAN_WORDS`` words is looked at, wherever it starts. The least
hash of ``ANCHOR_WORDS`` words inside a span is its anchor. Equal spans have equal
anchors, and neighbouring spans mostly share theirs, so a first pass over the few
anchors tells which spans can repeat at all. Only those are hashed whole. Equal
spans meet by their hash anywhere in the corpus. The first occurrence stays, by
document id and place; the words of later ones go.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.llm.common import Remembered, text_key
from ridership.session import broadcast_if_small, materialize

SPAN_WORDS = 25
ANCHOR_WORDS = 8
# Documents with their anchors that may be sent to every executor; a row holds up to a few hundred bytes.
BROADCAST_DOCUMENTS = 200_000

_END = re.compile(r"[.!?。！？]+(?=\s|$)\s*|\n\s*")
_WORD = re.compile(r"[^\W_]+")
_TOKEN = re.compile(r"\s*\S+\s*|\s+")
_FACTOR = 0x9E3779B97F4A7C15
_FACTORS = np.cumprod(np.full(SPAN_WORDS, _FACTOR, np.uint64))


def sentences(text: str) -> list[str]:
    """The sentences of a text with the white space behind them; joined they are the text."""
    ends = [0, *(m.end() for m in _END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(ends, ends[1:]) if b > a]


def word_hashes() -> Remembered:
    return Remembered(lambda w: xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")))


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _anchored(text: str, hash_of: Mapping[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, of each ``ANCHOR_WORDS`` in a row, and of the anchor of each span.

    Case, punctuation and spacing don't count. A text shorter than a span has none.
    """
    words = _WORD.findall(text.lower())
    if len(words) < SPAN_WORDS:
        return (np.empty(0, np.uint64),) * 3
    hashes = np.fromiter(map(hash_of.__getitem__, words), np.uint64, len(words))
    count = len(words) - ANCHOR_WORDS + 1
    runs = np.zeros(count, np.uint64)
    for i in range(ANCHOR_WORDS):
        runs = runs * np.uint64(_FACTOR) + hashes[i: i + count]
    runs ^= runs >> np.uint64(32)
    return hashes, runs, _least_of(runs, SPAN_WORDS - ANCHOR_WORDS + 1)


def anchors(text: str, hash_of: Mapping[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word (from 0) of the anchors of all spans."""
    _, runs, least = _anchored(text, hash_of)
    if not len(runs):
        return np.empty(0, np.int64), np.empty(0, np.int32)
    # An anchor is no larger than the largest of the least hashes around it.
    around = np.pad(least, (len(runs) - len(least),) * 2)
    chosen = np.flatnonzero(~_least_of(~around, len(runs) - len(least) + 1) == runs)
    return runs[chosen].view(np.int64), chosen.astype(np.int32)


def spans(text: str, shared: np.ndarray, hash_of: Mapping[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every span whose anchor is among those that start at the words ``shared``."""
    hashes, runs, least = _anchored(text, hash_of)
    first = np.flatnonzero(np.isin(least, runs[shared]))
    if not len(first):
        return np.empty(0, np.int64), np.empty(0, np.int32)
    found = (np.lib.stride_tricks.sliding_window_view(hashes, SPAN_WORDS)[first] * _FACTORS).sum(axis=1, dtype=np.uint64)
    return found.view(np.int64), first.astype(np.int32)


def _hashes_by(find: Callable, *columns: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """What ``find`` takes from the ``columns`` of each document, with the document's other columns."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hash_of = word_hashes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start: start + 500]
                found = [find(*row, hash_of) for row in zip(*(part[c] for c in columns))]
                rows = part.drop(columns=list(columns)).iloc[np.repeat(np.arange(len(part)), [len(f) for _, f in found])]
                yield rows.assign(span=np.concatenate([s for s, _ in found]), first=np.concatenate([f for _, f in found]))

    return run


def _sharing_documents(texts: DataFrame) -> tuple[DataFrame, int]:
    """Documents with anchors that occur more than once, and the number of places kept for the words of each.

    ``shared`` holds the first words of those anchors. Places count through the
    documents by id and text; ``start`` is that of a document's first word.
    """
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    columns = "doc_id long, text_key long, row long, span long, first int"
    anchored = materialize(numbered.mapInPandas(_hashes_by(anchors, "text"), columns), "anchors")
    several = anchored.groupBy("span").agg(F.count("*").alias("n")).where("n > 1").select("span")
    # Written first: the join then has plain shuffles on both sides, and a very common anchor can be split.
    shared = anchored.select("row", "span", "first").join(materialize(several, "shared-anchors"), "span")
    # Dealt by document before they are collected: single numbers take less room than lists of one.
    shared = shared.select("row", "first").repartition("row").groupBy("row").agg(F.collect_list("first").alias("shared"))
    documents = anchored.groupBy("doc_id", "text_key").agg(F.min("row").alias("row"))
    ordered = documents.join(shared, "row").drop("row").orderBy("doc_id", "text_key")
    ordered = materialize(ordered.withColumn("number", F.monotonically_increasing_id()), "sharing-documents")
    # The number of a row holds its partition above 33 bits and its place there below.
    partition, row = F.shiftright("number", 33), F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    rows, words = ordered.agg(F.max(row) + 1, F.max(F.array_max("shared")) + 1).first()
    start = (partition * F.lit(rows or 1) + row) * F.lit(words or 1)
    return ordered.select("doc_id", "text_key", "shared", start.cast("long").alias("start")), words or 1


def _without(text: str | None, removed: np.ndarray | None) -> tuple[str | None, int, int]:
    """The text without its ``removed`` spans, its number of sentences and of those that lost words.

    A span is given as its first word, shifted by 32 bits, and the word up to which its original stays.
    """
    if text is None:
        return None, 0, 0
    parts = sentences(text)
    if removed is None:
        return text, len(parts), 0
    first, kept_until = removed >> 32, removed & 0xFFFFFFFF
    # A span may overlap the original that it repeats, whose words stay.
    edges = np.zeros(int(first.max()) + SPAN_WORDS + 1, np.int64)
    np.add.at(edges, np.maximum(first, kept_until), 1)
    np.add.at(edges, first + SPAN_WORDS, -1)
    gone = np.cumsum(edges[:-1]) > 0
    # What holds no word, such as a dash, goes or stays with the word before it.
    kept, at, drop, touched = [], 0, bool(gone[0]), 0
    for sentence in parts:
        before = len(kept)
        tokens = _TOKEN.findall(sentence)
        for token in tokens:
            words = len(_WORD.findall(token.lower()))
            if words:
                drop = at + words <= len(gone) and bool(gone[at: at + words].all())
                at += words
            if not drop:
                kept.append(token)
        touched += len(kept) - before < len(tokens)
    return "".join(kept), len(parts), touched


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of text, plus n_sentences and n_removed.

    n_removed counts the sentences that lost words, all or some. Needs doc_id
    and text and keeps all other columns and every row. A passage that recurs
    within one document is repeated as well. Null texts stay null, empty ones
    empty, and a document without anything new is left with an empty text.
    Repeated rows with one id and text are the same document and are treated
    alike.
    """
    kept = docs.drop("n_sentences", "n_removed")
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    sharing, words = _sharing_documents(texts)
    sharing = broadcast_if_small(sharing, BROADCAST_DOCUMENTS).withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    same = texts["doc_id"].eqNullSafe(sharing["_doc_id"]) & (texts["text_key"] == sharing["_text_key"])
    candidates = texts.join(sharing, same).select("start", "text", "shared")
    found = candidates.mapInPandas(_hashes_by(spans, "text", "shared"), "start long, span long, first int")
    found = materialize(found.select("span", (F.col("start") + F.col("first")).alias("place")), "spans")
    repeated = found.groupBy("span").agg(F.min("place").alias("original"), F.count("*").alias("n"))
    repeated = materialize(repeated.where("n > 1").select("span", "original"), "repeated-spans")
    later = found.join(repeated, "span").where("place != original")
    first = F.col("place") % words
    start = F.col("place") - first
    stays = F.when(F.col("original") >= start, F.col("original") - start + SPAN_WORDS).otherwise(F.lit(0))
    removed = later.select(start.alias("start"), (F.shiftleft(first, 32) + stays).alias("span")).repartition("start")
    removed = removed.groupBy("start").agg(F.collect_set("span").alias("_removed")).join(sharing, "start")
    removed = removed.select(F.col("_doc_id").alias("_repeating_id"), F.col("_text_key").alias("_repeating_key"), "_removed")
    same_row = kept["doc_id"].eqNullSafe(removed["_repeating_id"]) & (text_key(kept["text"]) == removed["_repeating_key"])
    joined = kept.join(removed, same_row, "left")

    def cleaned(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, r) for t, r in zip(texts, removed)], columns=["text", "n_sentences", "n_removed"])

    clean = F.pandas_udf(cleaned, "text string, n_sentences int, n_removed int")
    names = [F.col("_clean.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in kept.columns]
    return joined.withColumn("_clean", clean("text", "_removed")).select(*names, "_clean.n_sentences", "_clean.n_removed")
