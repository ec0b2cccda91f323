"""Similarity join of documents by the Jaccard index of their word 5-grams.

Texts with the same set of n-grams form a class; one of each is compared. The
join follows chosen paths: in each of ``RUNS`` independent runs a set picks one
of its own n-grams at random, a way that similar sets mostly pick alike, then a
second and a third, each in an order that depends on the picks before. Sets with
the same path share a bucket. Buckets with more than ``SMALL_BUCKET`` sets are
split by further picks, as deep as the recall wanted allows. Two
sets of similarity s stay together in one run with probability s to the number
of picks, so ``RUNS`` follows from the recall wanted at the threshold.

In its bucket every pair is compared exactly, on the n-grams themselves. A pair
that already met in an earlier run is left out, and so are whole buckets of such
pairs; links are counted where they are found, never listed pair by pair. Large
buckets are cut into blocks that are compared by different tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.llm.common import Remembered, map_groups, match_rows, text_key
from ridership.session import broadcast_if_small, materialize

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.995
DEPTHS = (3, 5)
SMALL_BUCKET = 200
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - THRESHOLD ** DEPTHS[-1]))
BLOCK = 256

_WORD = re.compile(r"[^\W_]+")
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (RUNS, DEPTHS[-1]), dtype=np.int64).astype(np.uint64) | np.uint64(1)


def word_hashes() -> Remembered:
    return Remembered(lambda w: xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")))


def ngrams(text: str | None, hash_of: Mapping[str, int]) -> np.ndarray:
    """Sorted hashes of the distinct word 5-grams; a shorter text is one n-gram, one without words has none."""
    words = _WORD.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(hash_of.__getitem__, words), np.uint64, len(words))
    width = min(NGRAM, len(words))
    grams = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        grams = (grams ^ hashes[i: i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def chosen_paths(grams: np.ndarray) -> np.ndarray:
    """The path of a set in each run, as far as each depth.

    What a set picks next depends on the path that led there, so the sets of one
    bucket are split anew by an order of the n-grams that is its own.
    """
    out = np.empty((len(DEPTHS), RUNS), np.uint64)
    mix, mask = 0xC2B2AE3D27D4EB4F, 2**64 - 1
    for run, seeds in enumerate(_SEEDS.tolist()):
        path = 0
        for level, seed in enumerate(seeds, 1):
            order = np.uint64((path * mix ^ seed) & mask | 1)
            path = (path ^ int((grams * order).min())) * mix & mask
            path ^= path >> 31
            if level in DEPTHS:
                out[DEPTHS.index(level), run] = path
    return out.astype(np.int64)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hash_of = word_hashes()
    for batch in batches:
        for start in range(0, len(batch), 1_000):
            rows = []
            part = batch.iloc[start: start + 1_000]
            for doc_id, key, text in zip(part["doc_id"], part["text_key"], part["text"]):
                grams = ngrams(text, hash_of)
                if len(grams):
                    same = xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63
                    rows.append((doc_id, key, same, *chosen_paths(grams)))
                else:
                    rows.append((doc_id, key, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "set_id", "paths", "deep_paths"])


def _links(frame: pd.DataFrame) -> pd.DataFrame:
    """Links of each set in its block, and the smallest set it is linked to there."""
    out = []
    for _, rows in frame.groupby("task", sort=False).indices.items():
        own = frame.iloc[rows]
        sets = [np.frombuffer(g, np.uint64) for g in own["grams"]]
        sizes, ids = np.array([len(s) for s in sets]), own["set_id"].to_numpy()
        paths, run = np.stack(own["final_paths"].to_numpy()), int(own["run"].iloc[0])
        fresh = np.ones((len(sets), len(sets)), bool)
        for earlier in range(run):
            fresh &= paths[:, None, earlier] != paths[None, :, earlier]
        np.fill_diagonal(fresh, False)
        side = own["side"].to_numpy()
        if (side > 0).any():  # two blocks of one bucket: only pairs across them
            fresh &= side[:, None] != side[None, :]
        if not fresh.any():
            continue
        grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        _, column, seen = np.unique(grams, return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        width = max(1, 4_000_000 // len(sets))
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (start, start + width))
            grid = np.zeros((len(sets), int(column[b - 1]) - start + 1), np.float32)
            grid[owner[a:b], column[a:b] - start] = 1
            common += grid @ grid.T
        linked = fresh & (common >= THRESHOLD * (sizes[:, None] + sizes - common) - 1e-3)
        some = np.flatnonzero(linked.any(axis=1))
        if len(some):
            out.append(pd.DataFrame({"set_id": ids[some], "links": linked[some].sum(axis=1), "linked_to": ids[_roots(linked)[some]]}))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"set_id": [], "links": [], "linked_to": []}).astype("int64")


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that it is connected to."""
    root = np.arange(len(linked))
    while True:
        nearest = np.where(linked, root[None, :], len(root)).min(axis=1)
        better = np.minimum(root, nearest)
        better = better[better]
        if (better == root).all():
            return root
        root = better


def connected_groups(edges: DataFrame) -> DataFrame:
    """The smallest member (root) of the connected group of each node of edges a - b.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest. Each edge moves at most
    to one other edge, so the table never grows.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("e")).select("e.*").where("a != b").distinct()
        edges = materialize(moved, "groups")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _buckets(sketches: DataFrame) -> DataFrame:
    """Where sets have to be compared: set_id, run, bucket, members and final_paths.

    A bucket is left out if an earlier run holds all its members together.
    """
    sets = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.first("paths").alias("paths"), F.first("deep_paths").alias("deep")
    )
    picks = materialize(
        sets.select("set_id", F.posexplode(F.arrays_zip("paths", "deep")).alias("run", "p")).select(
            "set_id", "run", F.col("p.paths").alias("path"), F.col("p.deep").alias("deep")
        ), "chosen-paths",
    )
    sizes = picks.groupBy("run", "path").agg(F.count("*").alias("members")).where("members > 1")
    together = picks.join(sizes, ["run", "path"]).withColumn(
        "final", F.when(F.col("members") > SMALL_BUCKET, F.col("deep")).otherwise(F.col("path"))
    )
    # Where a set is alone in a run, no other set can have the same path.
    by_set = together.groupBy("set_id").agg(F.map_from_entries(F.collect_list(F.struct("run", "final"))).alias("by_run"))
    runs = F.array(*map(F.lit, range(RUNS)))
    final = F.transform(runs, lambda r: F.coalesce(F.try_element_at("by_run", r), F.xxhash64("set_id", r)))
    paths = materialize(by_set.select("set_id", final.alias("final_paths")), "final-paths")
    placed = paths.select("set_id", "final_paths", F.posexplode("final_paths").alias("run", "bucket"))
    range_of = [f(F.get("final_paths", F.lit(i))).alias(f"{n}{i}") for i in range(RUNS - 1) for n, f in (("lo", F.min), ("hi", F.max))]
    met = [(F.col("run") > i) & (F.col(f"lo{i}") == F.col(f"hi{i}")) for i in range(RUNS - 1)]
    needed = placed.groupBy("run", "bucket").agg(F.count("*").alias("members"), *range_of).where("members > 1")
    needed = needed.where(~F.greatest(*met)).select("run", "bucket", "members")
    return placed.join(needed, ["run", "bucket"])


def grouped_rows(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, root and n_links of every row; rows of one group of near copies share their root.

    The root is null for texts without words. See ``similar_documents``.
    """
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    sketches = materialize(
        rows.mapInPandas(_sketches, "doc_id long, text_key long, set_id long, paths array<long>, deep_paths array<long>"),
        "similarity-sketches",
    )
    compared = materialize(_buckets(sketches), "similarity-buckets")
    wanted = compared.select("set_id").distinct()
    one_each = sketches.join(wanted, "set_id").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
    one_each = broadcast_if_small(materialize(one_each.select("set_id", "row.*"), "compared-sets"))

    def with_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hash_of = word_hashes()
        for batch in batches:
            yield pd.DataFrame({"set_id": batch["set_id"], "grams": [ngrams(t, hash_of).tobytes() for t in batch["text"]]})

    same_row = rows["doc_id"].eqNullSafe(one_each["doc_id"]) & (rows["text_key"] == one_each["text_key"])
    sets = rows.join(one_each, same_row).select("set_id", "text").mapInPandas(with_ngrams, "set_id long, grams binary")
    sets = materialize(sets.dropDuplicates(["set_id"]), "compared-ngrams")
    blocks = F.ceil(F.col("members") / BLOCK)
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tasks = compared.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", other).select(
        "set_id", "run", "final_paths",
        F.xxhash64("run", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
    )
    found = materialize(
        map_groups(tasks.join(sets, "set_id"), "task", [], _links, "set_id long, links long, linked_to long"), "links"
    )
    groups = connected_groups(found.select(F.col("set_id").alias("a"), F.col("linked_to").alias("b")))
    links = found.groupBy("set_id").agg(F.sum("links").alias("n_links"))
    members = sketches.select("doc_id", "text_key", "set_id")
    members = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").join(links, "set_id", "left")
    return members.select(
        "doc_id", "text_key", F.coalesce("root", "set_id").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """The group of near copies that each document belongs to, and its number of links.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row per
    row: doc_id, class_id (the smallest doc_id that a chain of links or copies
    leads to) and n_links (other classes of texts at ``THRESHOLD`` or above;
    texts with the same n-grams are one class). Case and punctuation don't
    count. Null texts and texts without words are in a class of their own.
    """
    members = materialize(grouped_rows(docs), "similarity-groups")
    classes = members.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return members.join(classes, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group of near copies, whole repeats of a row included.

    The first is the one with the smallest doc_id; a document without one comes
    last. Texts without words are no copies of each other, only their repeated rows are.
    """
    members = materialize(grouped_rows(docs), "similarity-groups")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = members.where("root IS NOT NULL").groupBy("root").agg(F.min(row).alias("first"))
    kept = match_rows(docs, members.join(first, "root").where(row != F.col("first")), "left_anti")
    # Few rows are repeated whole, if any; only they are moved.
    repeated = members.groupBy("doc_id", "text_key").agg(F.count("*").alias("n")).where("n > 1")
    repeated = materialize(repeated, "repeated-rows")
    if repeated.isEmpty():
        return kept
    once = match_rows(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return match_rows(kept, repeated, "left_anti").unionByName(once)
