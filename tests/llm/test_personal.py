"""Personal data: forms against plain regular expressions, and what only the context shows."""

from __future__ import annotations

import hashlib
import os
import re

from ridership.llm.personal import find_personal_data, personal_data_digests

DOCS = "doc_id long, text string, value int"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def check_forms(docs):
    rows = personal_data_digests(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in rows:
        want = plain_spans(texts[row.doc_id])
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s.startswith(k) for s in want) for k in FORMS), row
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (row, want)
        assert set(want) <= set(row.spans.split(",")) | {""}
    return rows


# Made up for the test: none of these addresses and numbers belongs to anyone.
TEXTS = [
    None, "", "no data here", "a@b.co", "x a@b.co+x@d.com, é\U0001F6B2 me@mail.example.org.", "@d.com a@b c@d.", "a@b.c.d@e.f",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 or 001.02.3.0004 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "4111  1111 1111 1111, 12 4111111111111111", "5" * 40, "+1 (469) 555-3334 +49 30 123456, ++12 +1 ( ) 2 +123456789012345678",
    "+1 555 0100 +1 555 0101 10.0.0.1@x.yz", "tel:+4915550100.", "7" * 30_000 + " " + "a" * 5_000 + "@" + "1." * 3_000,
]


def test_forms_equal_plain_search(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], DOCS)
    assert len(check_forms(docs)) == len(TEXTS)


def test_given_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    assert sum(r.n_by_context for r in check_forms(docs)) == 0


def test_context_gives_away_other_forms(spark):
    # Made up for the test: numbers that follow "phone number:" are phone numbers, whatever their form.
    known = [f"Her phone number: +1 555 010{i} is new. In the year 20{i}17 all was well." for i in range(10)]
    docs = [*known, "My phone number: 0555-0199, call me!", "The order 123456 came in the year 12345.", "It is 0555-0199."]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], DOCS)
    added = [(r.doc_id, r.kind, docs[r.doc_id][r.start:r.end]) for r in find_personal_data(frame).collect() if not r.by_form]
    assert sorted(added) == [(10, "phone", "0555-0199"), (12, "phone", "0555-0199")]


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a@b.co", 0), (1, "a@b.co", 1), (1, "c", 2), (None, "a@b.co", 3)]
    found = personal_data_digests(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), r.spans) for r in found) == [("1", ""), ("1", "email:0:6"), ("1", "email:0:6"), ("None", "email:0:6")]
    assert personal_data_digests(spark.createDataFrame([], DOCS)).count() == 0
