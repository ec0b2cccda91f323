"""Benchmark decontamination by winnowing.

Texts are cut to words. Every run of ``GRAM`` consecutive words is hashed, and
of each ``WINDOW - GRAM + 1`` consecutive hashes only the smallest is kept, the
first among equals. Two texts that share ``WINDOW`` consecutive words share all
hashes of that stretch, so they keep a common one: joining the kept hashes
finds every such stretch. Each joined hash is then extended word by word to
both sides, which also rules out hash collisions.

Benchmark items shorter than a window must occur whole. They are looked up by
one of their grams, or by their longest word if they have none, among all grams
or words of the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.llm.common import ascii_lower, text_key

WINDOW = 10
GRAM = 5

# Words are digits, a-z and everything beyond ASCII; this is what lies between.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same for a text that is not lower-cased.
BETWEEN_CASED_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A kept value holds a gram's hash in its upper bits and its position below.
POSITION_BITS = 28
_POSITIONS = (1 << POSITION_BITS) - 1

# Item fingerprints that are broadcast at once, about 250 bytes each. A larger
# benchmark is searched for in several passes.
BROADCAST_FINGERPRINTS = 200_000


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    words = F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, -1)
    return F.array_remove(words, "")


def count_words(text: Column) -> Column:
    """How many words ``words_of`` finds, without lower-casing the text."""
    words = F.split(F.coalesce(text, F.lit("")), BETWEEN_CASED_WORDS, -1)
    return F.size(F.array_remove(words, "")).cast("long")


def _overlay(run: Column, later: Column, offset: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element with the one ``offset`` places on in another array."""
    size = F.greatest(F.size(later) - offset, F.lit(0))
    return F.zip_with(F.slice(run, 1, size), F.slice(later, offset + 1, size), combine)


def _widened(rows: DataFrame, column: str, width: int, combine: Callable[[Column, Column], Column]) -> tuple[DataFrame, str]:
    """Fold every ``width`` consecutive elements of an array; returns the rows and the new column's name.

    Doubles the folded stretch and adds what is then missing, so the work
    grows with the logarithm of the width.
    """
    whole, reach, power = None, 0, column
    for bit in range(width.bit_length()):
        if width >> bit & 1:
            if whole is None:
                whole = power
            else:
                rows = rows.withColumn(f"{column}_{reach}_{bit}", _overlay(F.col(whole), F.col(power), reach, combine))
                whole = f"{column}_{reach}_{bit}"
            reach += 1 << bit
        if width >> (bit + 1):
            rows = rows.withColumn(f"{column}_{bit}", _overlay(F.col(power), F.col(power), 1 << bit, combine))
            power = f"{column}_{bit}"
    return rows, whole


def _fingerprints(rows: DataFrame, gram: int, window: int) -> DataFrame:
    """A row for each gram that winnowing keeps of ``words``, with the words around it.

    Adds fingerprint, at (the gram's first word) and gram, before (nearest
    first) and after: hashes of the words in and next to the gram. ``words``
    itself is dropped, so that the rows stay small.

    Each step is a column of its own, so that no step is computed again for
    every element of the next. For the same reason it is ``explode_outer``: for
    a plain ``explode`` the optimizer infers a filter on the array's size and
    pushes it below these steps, which nests them all in one expression.
    """
    others = [c for c in rows.columns if c != "words"]
    rows = rows.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    rows, grams = _widened(rows, "_hashes", gram, lambda a, b: F.xxhash64(a, b))
    packed = lambda g, i: g.bitwiseAND(F.lit(~_POSITIONS)).bitwiseOR((i + 1).cast("long"))
    rows = rows.withColumn("_grams", F.transform(grams, packed))
    rows, smallest = _widened(rows, "_grams", window - gram + 1, lambda a, b: F.least(a, b))
    return (
        rows.withColumn("_kept", F.array_distinct(smallest))
        .select(*others, F.transform("_kept", lambda kept: _around(F.col("_hashes"), kept, gram)).alias("_kept"))
        .select(*others, F.explode_outer("_kept").alias("_kept"))
        .select(*others, "_kept.*")
    )


def _around(hashes: Column, kept: Column, gram: int) -> Column:
    """A kept gram with up to ``WINDOW - gram`` words on either side; null beyond the text's ends."""
    at, reach = kept.bitwiseAND(F.lit(_POSITIONS)).cast("int"), WINDOW - gram
    word = lambda offset: F.get(hashes, at - 1 + offset)
    return F.struct(
        kept.bitwiseAND(F.lit(~_POSITIONS)).alias("fingerprint"),
        at.alias("at"),
        F.array(*map(word, range(gram))).alias("gram"),
        F.array(*map(word, range(-1, -1 - reach, -1))).alias("before"),
        F.array(*map(word, range(gram, gram + reach))).alias("after"),
    )


def _equal_words(a: Column, b: Column) -> Column:
    """How many leading words two arrays have in common."""
    same = F.zip_with(a, b, lambda x, y: x.isNotNull() & y.isNotNull() & x.eqNullSafe(y))
    first_difference = F.array_position(same, False)
    return F.when(first_difference == 0, F.size(same)).otherwise(first_difference - 1).cast("int")


def _shared_runs(docs: DataFrame, items: DataFrame, gram: int, window: int) -> DataFrame:
    """Runs of document words that occur in an item: doc_id, text_key, item_id, first, last.

    ``items`` has the columns of ``_fingerprints`` and needed, the shortest run
    that counts.
    """
    fingerprints = _fingerprints(docs, gram, window)
    items = items.select("fingerprint", "item_id", "needed", F.struct("gram", "before", "after").alias("item"))
    passes = -(-items.count() // BROADCAST_FINGERPRINTS) or 1
    part = F.pmod(F.xxhash64("fingerprint"), F.lit(passes))
    found = [fingerprints.join(F.broadcast(items.where(part == i)), "fingerprint") for i in range(passes)]
    runs = reduce(DataFrame.unionByName, found).where(F.col("gram") == F.col("item.gram")).select(
        "doc_id", "text_key", "item_id", "needed",
        (F.col("at") - _equal_words(F.col("before"), F.col("item.before"))).alias("first"),
        (F.col("at") + gram - 1 + _equal_words(F.col("after"), F.col("item.after"))).alias("last"),
    )
    return runs.where(F.col("last") - F.col("first") + 1 >= F.col("needed")).drop("needed")


def contaminated_runs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every run of document words that a benchmark item shares, as pieces that may overlap.

    Returns doc_id, text_key, item_id, first and last (word numbers from 1).
    """
    docs = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = items.withColumn("needed", F.least(F.size("words"), F.lit(WINDOW)))
    long_items = _fingerprints(items.where(F.col("needed") == WINDOW), GRAM, WINDOW)
    runs = _shared_runs(docs, long_items, GRAM, WINDOW)
    # Of a short item one gram is looked up: its first, or its longest word.
    longest = F.array_max(F.transform("words", lambda w, i: F.struct(F.length(w).alias("chars"), (-i).alias("i"))))["i"]
    for gram, some, looked_up in (
        (GRAM, F.col("needed").between(GRAM, WINDOW - 1), F.lit(1)),
        (1, F.col("needed") < GRAM, 1 - F.col("longest")),
    ):
        short_items = items.where(some).withColumn("longest", longest)
        if not short_items.isEmpty():
            one_gram = _fingerprints(short_items, gram, gram).where(F.col("at") == looked_up)
            runs = runs.unionByName(_shared_runs(docs, one_gram, gram, gram))
    return runs


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document occurs in benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. A word counts as hit inside any ``WINDOW`` consecutive words
    that an item has too, or inside a whole item if that is shorter.

    Returns a row per document row: doc_id, n_words, n_hit, n_items,
    items_sha256 (of the sorted item ids, comma-joined) and contaminated.
    Null and empty texts have no words and are never hit. Rows that share an id
    are judged each by its own text. An item without an id marks words but is
    not counted or listed. Without benchmark items nothing is hit.
    """
    runs = contaminated_runs(docs, benchmark)
    per_doc = runs.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    # Runs go by their first word, so each adds what lies behind the last word seen.
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("seen"), F.lit(0).alias("hit")),
        lambda a, r: F.struct(
            F.greatest(a["seen"], r["last"]).alias("seen"),
            (a["hit"] + F.greatest(r["last"] - F.greatest(a["seen"], r["first"] - 1), F.lit(0))).alias("hit"),
        ),
        lambda a: a["hit"],
    )
    hits = per_doc.select("doc_id", "text_key", covered.alias("hit"), "items").alias("h")
    counted = docs.select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        count_words(F.col("text")).alias("n_words"),
    ).alias("d")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_key") == F.col("h.text_key"))
    n_hit = F.coalesce("h.hit", F.lit(0)).cast("long")
    items = F.coalesce("h.items", F.array().cast("array<string>"))
    return counted.join(hits, same_row, "left").select(
        "d.doc_id",
        "d.n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
