"""Column expressions and batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.session import broadcast_if_small, materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Runs of characters that are neither ASCII white space nor line breaks.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; all-ASCII texts take the faster built-in."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def fold(row_id: Column, folds: int) -> Column:
    """A stable fold number from the id's decimal text; a null id falls in fold 0."""
    return F.coalesce(F.crc32(row_id.cast("string")) % folds, F.lit(0))


def text_key(text: Column) -> Column:
    """A hash that tells rows of one id with different texts apart; null differs from empty."""
    return F.xxhash64(text.isNull(), text)


def match_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with the doc_id and text_key of ``rows``; null ids are equal.

    ``how`` is left_semi to keep those rows, or left_anti to keep all others.
    ``rows`` are written first, so that counting them does not compute them twice.
    """
    rows = rows.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct()
    rows = broadcast_if_small(materialize(rows, "matched-rows"))
    same = docs["doc_id"].eqNullSafe(rows["_doc_id"]) & (text_key(docs["text"]) == rows["_text_key"])
    return docs.join(rows, same, how)


class Remembered(dict):
    """Results of a function by word; frequent words are computed once. Starts over when large.

    Most words of a corpus are rare and never met again, so a small table serves as well as a large one.
    Make one for each run of a task: Python workers live on, and so would what a module holds.
    """

    def __init__(self, function: Callable, most: int = 20_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        found = self[word] = self.function(word)
        return found


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``key`` so that none splits a key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch[key].iloc[-1]
        if held and held[-1][key].iloc[-1] == last:
            held.append(batch)
            continue
        cut = int((batch[key] != last).to_numpy().sum())
        done = pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
        held = [batch.iloc[cut:]]
        if len(done):
            yield done
    if held:
        yield pd.concat(held, ignore_index=True)


def map_groups(
    rows: DataFrame, key: str, order: list[str], function: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``function`` to every group of ``key``, many groups to a Python call.

    Rows are shuffled by ``key`` and sorted, so a group reaches one call whole.
    ``function`` gets a frame of one or more complete groups.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, key):
            yield function(groups)

    return rows.repartition(key).sortWithinPartitions(key, *order).mapInPandas(run, schema)
