"""Registered document queries against plain Python on the smallest tables."""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq

from courtside.llm import pii
from tests.conftest import tables_dir

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def spans(text: str) -> list[list[tuple[int, int]]]:
    def found(pattern, good):
        return [m.span() for m in pattern.finditer(text) if good(m.group())]

    def digits(value):
        return re.sub("[^0-9]", "", value)

    return [found(EMAIL, lambda v: True), found(IP, lambda v: all(int(p) <= 255 for p in v.split("."))),
            found(CARD, lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
            found(PHONE, lambda v: 9 <= len(digits(v)) <= 15)]


def test_personal_data_of_documents(spark):
    root = tables_dir("sf0.001")
    texts = pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    rows = {r.doc_id: r for r in pii.document_identifiers(spark, root).collect()}
    assert len(rows) == len(texts["doc_id"])
    for doc_id, text in zip(texts["doc_id"], texts["text"]):
        want, row = spans(text or ""), rows[doc_id]
        listed = ",".join(f"{kind}:{a}:{b}" for kind, found in zip(pii.KINDS, want) for a, b in found)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, want))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) - {""} <= set(row.spans.split(","))
