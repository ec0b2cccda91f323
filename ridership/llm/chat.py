"""Chat formatting: turns to one training text and back, without loss.

A conversation is rendered by this grammar:

    conversation := turn*
    turn         := "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

Each turn is first rendered as it stands and parsed again. Where the parser
does not recover the very same role and text, the control strings inside are
escaped and the result stands instead: a backslash goes behind the opening
bracket, one more if there are some already. The parser takes one away.
Ordinary text therefore stays readable and every text survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ROLE_LINE_BREAK = "<|im_br|>"

_PLAIN = r"<(\\*)\|im_(start|end|br)\|>"
_ESCAPED = r"<\\(\\*)\|im_(start|end|br)\|>"


def escape(text: Column) -> Column:
    """Text that holds no control string of the template."""
    return F.regexp_replace(text, _PLAIN, r"<\\$1|im_$2|>")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, r"<$1|im_$2|>")


def _opening(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit("\n"))


def _turn_bodies(formatted: Column) -> Column:
    """What follows each turn's opening marker."""
    return F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, i: i > 0)


def parse_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, in order."""

    def turn(body: Column) -> Column:
        parts = F.split(body, "\n", 2)
        role = F.replace(F.get(parts, F.lit(0)), F.lit(ROLE_LINE_BREAK), F.lit("\n"))
        text = F.substring_index(F.coalesce(F.get(parts, F.lit(1)), F.lit("")), TURN_END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(_turn_bodies(formatted), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, loss_mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``loss_mask`` has an entry per turn: the characters of the turn, counted
    from 1 at its opening marker, that a model is trained on. Its length is 0
    for every role but ``trained_role``.

    Turns go by number, null first; equal numbers by role, then text. A null
    role or text counts as empty, repeated rows are turns of their own, and
    rows with a null conv_id form one conversation. No rows give no rows. A
    conversation is one value, so its turns meet in one task, already rendered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    close = F.lit(TURN_END + "\n")
    plain = F.concat(_opening(F.col("role")), F.col("text"), close)
    safe_role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_LINE_BREAK))
    recovered = parse_turns(plain) == F.array(F.struct("role", "text"))
    rendered = source.withColumn("as_is", recovered).select(
        "conv_id",
        "turn",
        "role",
        F.when(F.col("as_is"), F.col("role")).otherwise(safe_role).alias("shown_role"),
        F.when(F.col("as_is"), F.col("text")).otherwise(escape(F.col("text"))).alias("shown_text"),
    )
    opening = _opening(F.col("shown_role"))
    trained = F.when(F.col("role") == trained_role, F.length("shown_text")).otherwise(F.lit(0))
    entry = F.struct(
        "turn",
        F.concat(opening, F.col("shown_text"), close).alias("shown"),
        F.struct((F.length(opening) + 1).alias("start"), trained.alias("length")).alias("mask"),
    )
    return (
        rendered.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.shown", "").alias("formatted"),
            F.col("turns.mask").alias("loss_mask"),
        )
    )


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    marker = len(TURN_START)
    pieces = F.zip_with(
        _turn_bodies(formatted), loss_mask, lambda body, m: unescape(body.substr(m["start"] - marker, m["length"]))
    )
    return F.array_join(pieces, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return what was recovered as digests.

    conv_id, n_turns, turns_sha256 (of role, line break, text, line break per
    turn), loss_chars and loss_sha256 (of the text a model is trained on) and
    formatted_chars. Equal digests before and after show a lossless format.
    """
    parsed = format_conversations(turns).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        parse_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_mask")).alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
