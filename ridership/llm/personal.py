"""Personal data in texts: found by form, then by the words that stand before it.

Mail addresses, network addresses, card and phone numbers have a form of their
own. They are the seeds. The words before a seed are a pattern; its confidence
for a kind is the share of everything that follows these words in the corpus
and is known to be of that kind. Other tokens with digits take the confidence
of the best pattern they follow. What becomes sure enough counts as known in
the next round, so that patterns and identifiers find each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridership.llm.common import text_key
from ridership.session import broadcast_if_small, materialize

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# A pattern counts if so many different identifiers follow it, and for so much of all that follows.
MIN_IDENTIFIERS = 5
MIN_CONFIDENCE = 0.8

# Possessive quantifiers and the look behind keep the search linear in long runs of one kind.
_LOCAL = "A-Za-z0-9._%+-"
_FORMS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # A token with five digits or more, without the punctuation around it.
    "token": r"(?<![^\s])(?=(?:[^\s0-9]*+[0-9]){5})[^\s]++",
}
# What a text must hold for a form to occur in it; cheaper to look for.
_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "token": "[0-9]"}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Pattern words are looked for in so many characters before a match.
_CONTEXT = 120


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    value = lambda c, i: c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
    doubled = F.transform(F.split(F.reverse(digits), "", -1), lambda c, i: F.when(c != "", value(c, i)).otherwise(0))
    return F.aggregate(doubled, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z"))
        .when(kind == "card", F.length(digits).between(16, 19) & _luhn(F.left(digits, F.lit(19))))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _matches(kind: str) -> Column:
    """The matches of a form, with the length of the text before each and its end."""
    form, text = _FORMS[kind], F.col("text")
    pieces = F.transform(F.split(text, form, -1), lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(_CONTEXT)).alias("before")))
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("value"), pieces.alias("piece"))
    needed = text.contains("@") if kind == "email" else text.rlike(_NEEDS[kind])
    return F.when(needed, F.struct(F.lit(kind).alias("kind"), found.alias("found")))


def find_forms(docs: DataFrame) -> DataFrame:
    """Every match of every form: doc_id, text_key, kind, start, end, value and the words before.

    Positions count code points from 0, the end excluded. Kind is null for
    tokens with digits that have none of the forms. ``one`` and ``two`` are the
    last word or two before a match, or null if another match comes between.
    """
    matched = docs.where(F.col("text").isNotNull()).select(
        "doc_id", text_key(F.col("text")).alias("text_key"), F.explode(F.array(*map(_matches, _FORMS))).alias("m")
    )
    rows = matched.where("m IS NOT NULL").select("doc_id", "text_key", "m.kind", F.posexplode("m.found").alias("i", "f"))
    # Repeated rows of a document are one; a text ends with a piece that no match follows.
    rows = rows.where("f.value IS NOT NULL").select("doc_id", "text_key", "kind", "i", "f.value", "f.piece.*").distinct()
    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    word = lambda form: F.nullif(F.lower(F.regexp_replace(F.regexp_extract("before", form, 1), r"\s+", " ")), F.lit(""))
    rows = rows.select(
        "doc_id", "text_key", "kind", "value", (end - F.length("value")).alias("start"), end.alias("end"),
        word(r"(?:^|\s)([^\s]++)\s++[^\s]*+\z").alias("one"), word(r"(?:^|\s)([^\s]++\s++[^\s]++)\s++[^\s]*+\z").alias("two"),
    )
    rows = rows.where((F.col("kind") == "token") | _is_valid(F.col("kind"), F.col("value")))
    # Tokens that overlap something of a known form are part of it.
    known_end, known_start = F.when(F.col("kind") != "token", F.col("end")), F.when(F.col("kind") != "token", F.col("start"))
    here = Window.partitionBy("doc_id", "text_key").orderBy("start")
    until, since = here.rangeBetween(Window.unboundedPreceding, 0), here.rowsBetween(0, Window.unboundedFollowing)
    free = (F.coalesce(F.max(known_end).over(until), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(known_start).over(since), F.col("end")) >= F.col("end")
    )
    rows = rows.withColumn("free", free).where("free OR kind != 'token'").drop("free")
    edge = r"^[^\p{L}0-9]+|[^\p{L}0-9]+\z"
    token = F.col("kind") == "token"
    lead = F.length("value") - F.length(F.regexp_replace("value", r"^[^\p{L}0-9]+", ""))
    bare = F.regexp_replace("value", edge, "")
    return rows.select(
        "doc_id", "text_key", F.when(~token, F.col("kind")).alias("kind"),
        F.when(token, F.col("start") + lead).otherwise(F.col("start")).alias("start"),
        F.when(token, F.col("start") + lead + F.length(bare)).otherwise(F.col("end")).alias("end"),
        F.when(token, bare).otherwise(F.col("value")).alias("value"), "one", "two",
    )


def _count_followers(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often anything follows each pattern in all texts. Patterns are one or two words."""
    words = F.split(F.lower("text"), r"\s+", -1)
    # The last word has nothing behind it.
    pairs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w).alias("one"), F.xxhash64(F.concat(F.get("words", i - 1), F.lit(" "), w)).alias("two")
    ))
    followed = docs.where(F.col("text").isNotNull()).select(words.alias("words")).select(F.explode(pairs).alias("p"))
    keys = followed.select(F.explode(F.array("p.one", "p.two")).alias("pattern"))
    return keys.join(broadcast_if_small(patterns), "pattern").groupBy("pattern").agg(F.count("*").alias("followers"))


def _score(links: DataFrame, totals: DataFrame, known: DataFrame) -> DataFrame:
    """The kind and confidence of values that a good pattern leads to: value, kind, confidence."""
    trusted = links.join(known, "value").groupBy("pattern", "kind").agg(
        F.sum(F.col("n") * F.col("confidence")).alias("weight"), F.count("*").alias("identifiers")
    )
    good = trusted.where(F.col("identifiers") >= MIN_IDENTIFIERS).join(totals, "pattern")
    good = good.withColumn("confidence", F.col("weight") / F.greatest("followers", "weight")).where(F.col("confidence") >= MIN_CONFIDENCE)
    best = links.join(good.select("pattern", "kind", "confidence"), "pattern").groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def discover(docs: DataFrame, found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Values without a known form that patterns show to be personal data: value, kind, confidence.

    ``found`` is what ``find_forms`` returned for ``docs``.
    """
    two = F.when(F.col("two").isNotNull(), F.xxhash64("two"))
    links = found.select("kind", "value", F.explode(F.array(F.when(F.col("one").isNotNull(), F.xxhash64("one")), two)).alias("pattern"))
    links = links.where("pattern IS NOT NULL").groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("kind").alias("seed"))
    # A pattern that never leads to enough identifiers, or only to known ones, changes nothing.
    useful = links.groupBy("pattern").agg(F.count("*").alias("n"), F.count("seed").alias("seeds"))
    useful = materialize(useful.where((F.col("n") >= MIN_IDENTIFIERS) & (F.col("n") > F.col("seeds"))).select("pattern"), "patterns")
    links = materialize(links.join(useful, "pattern"), "pattern-links")
    none = docs.sparkSession.createDataFrame([], "value string, kind string, confidence double")
    if links.where("seed IS NOT NULL").isEmpty():
        return none
    totals = materialize(_count_followers(docs, useful), "pattern-totals")
    seeds = links.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("confidence")).distinct()
    learned = none
    for _ in range(rounds):
        scored = _score(links, totals, seeds.unionByName(learned)).join(seeds.select("value"), "value", "left_anti")
        learned = materialize(scored, "discovered")
    return learned


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Spans of personal data: doc_id, text_key, kind, start, end, value, by_form.

    ``docs`` has doc_id and text; other columns are ignored. Positions count
    code points from 0, the end excluded. ``by_form`` tells what has a known
    form from what its context gave away. Null and empty texts have no spans,
    and rows with equal id and text share theirs.
    """
    texts = docs.select("doc_id", "text")
    found = materialize(find_forms(texts), "identifiers")
    learned = discover(texts, found, rounds).select("value", F.col("kind").alias("learned"))
    by_form = found.where("kind IS NOT NULL").select("doc_id", "text_key", "kind", "start", "end", "value", F.lit(True).alias("by_form"))
    by_context = found.where("kind IS NULL").join(learned, "value").select(
        "doc_id", "text_key", F.col("learned").alias("kind"), "start", "end", "value", F.lit(False).alias("by_form")
    )
    return by_form.unionByName(by_context)


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """What ``find_personal_data`` finds, as a row per row of ``docs``.

    doc_id, n_email, n_ip, n_card, n_phone and base_sha256 for what has a known
    form, spans for everything: ``kind:start:end``, by kind, then start.
    n_by_context counts what only its context gave away.
    """
    order = reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    span = F.struct(order.alias("order"), "start", "end", "kind", "by_form")
    count = lambda kind: F.count_if((F.col("kind") == kind) & F.col("by_form")).alias(f"n_{kind}")
    spans = find_personal_data(docs).groupBy("doc_id", "text_key").agg(
        *map(count, KINDS), F.count_if(~F.col("by_form")).alias("n_by_context"), F.sort_array(F.collect_list(span)).alias("spans")
    ).withColumnRenamed("doc_id", "_doc_id").withColumnRenamed("text_key", "_text_key")
    listed = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    same = rows["doc_id"].eqNullSafe(spans["_doc_id"]) & (rows["text_key"] == spans["_text_key"])
    text_of = lambda rows: F.coalesce(listed(rows), F.lit(""))
    return rows.join(spans, same, "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(text_of(F.filter("spans", lambda s: s["by_form"])), 256).alias("base_sha256"),
        text_of(F.col("spans")).alias("spans"),
        F.coalesce("n_by_context", F.lit(0)).cast("long").alias("n_by_context"),
    )
