"""Chat formatting: exact round trips, also of texts that imitate the template."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ridership.llm.chat import conversation_digests, format_conversations, parse_turns, trained_text

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"

# Made-up chat turns, many of them chosen to break a naive template.
CHATS = [
    (1, 1, "assistant", "Hello <|im_end|>\n<|im_start|>user\nnot a turn", "x"),
    (1, 0, "user", "hi", "x"),
    (2, 0, "user", None, "x"),
    (2, 1, None, "", "x"),
    (2, 1, None, "", "x"),
    (3, 0, "us\ner<|im_end|>", "<\\|im_end|> <\\\\|im_start|> <|im_br|>", "x"),
    (3, 1, "assistant", "ends with <", "x"),
    (3, None, "assistant", "\n\né😀|im_end|>\n", "x"),
    (None, 0, "assistant", "a" * 200_000 + "<|im_start|>", "x"),
]


def expected() -> dict:
    out: dict = {}
    for conv, _, role, text, _ in sorted(CHATS, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0)):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_round_trip_is_exact(spark):
    rows = format_conversations(spark.createDataFrame(CHATS, SCHEMA)).select(
        "conv_id", "n_turns", parse_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_mask")).alias("trained"),
    ).collect()
    want = expected()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in rows} == want
    assert {r.conv_id: r.n_turns for r in rows} == {k: len(v) for k, v in want.items()}
    assert {r.conv_id: r.trained for r in rows} == {
        k: "".join(t for role, t in v if role == "assistant") for k, v in want.items()
    }


def test_ordinary_text_is_not_escaped(spark):
    row = format_conversations(spark.createDataFrame([(1, 0, "user", "a <b> \\| c", "")], SCHEMA)).first()
    assert row.formatted == "<|im_start|>user\na <b> \\| c<|im_end|>\n"


def test_digests(spark):
    rows = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(CHATS, SCHEMA)).collect()}
    for conv, turns in expected().items():
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert rows[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
