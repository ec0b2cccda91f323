"""How text filters interact: what each removes, in every order of applying them.

Five filters are judged once per document. Four look at the text alone. The
fifth fails every text that a document with a smaller id has as well. Those are
found with radix tries: texts are dealt to ranges of their beginnings, which
grow where many texts begin alike, and each beginning has a trie of its texts
whose terminals hold the smallest id. What failed is a bit mask, and the report
for all 120 orders follows from the number of documents per mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.session import broadcast_if_small, materialize

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "#$%&*|"
_REPEATED = 1 << FILTERS.index("E")

# Texts that begin alike share a trie, of about so many bytes at most.
TRIE_BYTES = 32 << 20
FIRST_PREFIX = 8

_SYMBOL = re.compile(f"[{re.escape(SYMBOLS)}]")
_NOT_CAPITAL = bytes(c for c in range(256) if not 65 <= c <= 90)
_JUDGED = "doc_id long, known boolean, part string, failed int, text string"


def failed_filters(text: str) -> int:
    """The filters that a text fails by itself, as bits: bit 0 is A, bit 3 is D."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes are split at ASCII white space only
    capitals = len(data.translate(None, _NOT_CAPITAL))
    return (
        (len(words) < MIN_WORDS)
        + 2 * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
        + 4 * (100 * capitals > MAX_CAPITALS_PERCENT * len(text))
        + 8 * bool(_SYMBOL.search(text))
    )


class _Node:
    __slots__ = ("label", "least", "children")

    def __init__(self, label: str):
        self.label, self.least, self.children = label, None, {}


class TextTrie:
    """A compressed trie of whole texts; the node where a text ends holds the smallest id that has it."""

    def __init__(self):
        self.root = _Node("")

    def add(self, text: str, doc_id: int) -> _Node:
        """Insert a text and return its terminal, whose ``least`` is final after the last insertion."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
            elif not text.startswith(child.label, at):
                child = node.children[text[at]] = self._split(child, text, at)
            node, at = child, at + len(child.label)
        if node.least is None or doc_id < node.least:
            node.least = doc_id
        return node

    @staticmethod
    def _split(child: _Node, text: str, at: int) -> _Node:
        """Put a node where the child's label and the text part."""
        same, differ = 1, len(child.label)
        while differ - same > 1:
            middle = (same + differ) // 2
            if text.startswith(child.label[same:middle], at + same):
                same = middle
            else:
                differ = middle
        fork = _Node(child.label[:same])
        child.label = child.label[same:]
        fork.children[child.label[0]] = child
        return fork


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mask of each document. Only the smallest id of each text in a batch takes the text along."""
    for batch in batches:
        text = batch["text"].fillna("")
        failed = text.map(failed_filters).astype("int32")
        known = batch["known"]
        least = batch["doc_id"][known].groupby(text[known]).min()
        repeated = known & (batch["doc_id"] > text.map(least))
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "known": known,
            "part": batch["part"],
            "failed": failed + _REPEATED * repeated,
            "text": text.where(known & ~repeated, None),
        })


def with_prefix(texts: DataFrame, most_bytes: int = TRIE_BYTES) -> DataFrame:
    """Add ``prefix``: a beginning that texts of at most about ``most_bytes`` share, or copies of one text.

    Starts with a few characters and takes four times as many wherever too many texts begin alike.
    """
    length = FIRST_PREFIX
    texts = texts.withColumn("prefix", F.left("text", F.lit(length)))
    while True:
        key = F.xxhash64("text")
        groups = texts.where(F.length("prefix") == length).groupBy("prefix").agg(
            F.sum(F.octet_length("text")).alias("bytes"), (F.min(key) != F.max(key)).alias("differ")
        )
        crowded = groups.where((F.col("bytes") > most_bytes) & F.col("differ")).select("prefix", F.lit(True).alias("crowded"))
        crowded = materialize(crowded, "crowded-prefixes")
        if crowded.isEmpty():
            return texts
        length *= 4
        longer = F.when(F.col("crowded"), F.left("text", F.lit(length))).otherwise(F.col("prefix"))
        texts = texts.join(broadcast_if_small(crowded), "prefix", "left").withColumn("prefix", longer).drop("crowded")


def _mark_repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A trie per prefix; rows come sorted by prefix, so one trie is held at a time."""
    prefix, trie, held = None, TextTrie(), []

    def finished() -> pd.DataFrame:
        rows = [(d, p, f | _REPEATED * (d > end.least)) for d, p, f, end in held]
        return pd.DataFrame(rows, columns=["doc_id", "part", "failed"])

    for batch in batches:
        for begins, doc_id, part, failed, text in zip(*(batch[c] for c in ("prefix", "doc_id", "part", "failed", "text"))):
            if begins != prefix:
                if len(held) >= 10_000:
                    yield finished()
                    held = []
                prefix, trie = begins, TextTrie()
            held.append((doc_id, part, failed, trie.add(text, doc_id)))
    if held:
        yield finished()


def judge_documents(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """doc_id, part and failed of every document: a bit for each of ``FILTERS`` that it fails.

    ``docs`` has doc_id, source and text; other columns are ignored. A null
    text counts as empty, a null source as the part "". A document without id
    neither repeats another nor is repeated. Repeated rows are judged alike.
    """
    known = F.col("doc_id").isNotNull()
    rows = docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), known.alias("known"), F.coalesce("source", F.lit("")).alias("part"), "text")
    judged = rows.mapInPandas(_judge, _JUDGED).withColumn("doc_id", F.when(F.col("known"), F.col("doc_id"))).drop("known")
    judged = materialize(judged, "judged-texts")
    texts = with_prefix(judged.where(F.col("text").isNotNull()), trie_bytes)
    tries = texts.repartitionByRange("prefix").sortWithinPartitions("prefix")
    marked = tries.mapInPandas(_mark_repeated, "doc_id long, part string, failed int")
    return marked.unionByName(judged.where(F.col("text").isNull()).drop("text"))


def _steps() -> Column:
    """Every step of every order: the filter's bit and the bits of the filters before it."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            steps.append(f"('{order}', {step}, {own}, {before})")
            before |= own
    # As text: thousands of Column objects would take seconds to build.
    fields = "array<struct<filter_order:string,step:int,own:int,before:int>>"
    return F.expr(f"cast(array({', '.join(steps)}) as {fields})")


def filter_interactions(docs: DataFrame, labels: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """What each filter removes at each step of each order, per part of the documents.

    One row per part, filter_order and step: kept, removed, redundant (fails
    the filter but was removed earlier), unique_fails (fails no other),
    good_lost and toxic_lost (removed here with that label) and shapley (what
    the filter removes, summed over all orders). ``labels`` has doc_id, quality
    and toxic; a document labelled twice counts by its highest labels. No
    documents give no rows. See ``judge_documents`` for nulls.
    """
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    masks = judge_documents(docs, trie_bytes).join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    steps = materialize(masks, "filter-masks").select("*", F.inline(_steps()))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    here = F.col("failed").bitwiseAND(F.col("before")) == 0
    total = lambda condition, what="n": F.sum(F.when(condition, F.col(what)).otherwise(0)).cast("long")
    # Of the orders, the filter comes first among those that a document fails in an equal share.
    share = F.lit(120) / F.greatest(F.bit_count("failed"), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(here & ~fails).alias("kept"),
        total(here & fails).alias("removed"),
        total(~here & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(here & fails, "good").alias("good_lost"),
        total(here & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share).otherwise(0)).cast("long").alias("shapley"),
    )
