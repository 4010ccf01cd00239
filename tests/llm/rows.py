"""Small document tables for the tests, with odd rows in every column."""

from __future__ import annotations

import random

DOCS_DDL = "doc_id long, text string, lang string, source string, n_chars long, row_key string, kept string"
WORDS = [a + b for a in ("ban", "cor", "del", "fim", "gul", "hos", "jar", "kel") for b in ("ta", "ro", "mi", "ne", "su")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_docs(spark):
    """Copies, repeated rows, nulls, empty and long texts, and columns named like internal ones."""
    long = prose(99, 30_000)
    texts = [(1, prose(1, 60)), (2, prose(1, 60).replace(" ", " \n ")), (2, prose(1, 60)), (3, prose(2, 60)),
             (3, prose(2, 60)), (4, None), (5, ""), (6, " \t"), (7, "word"), (None, prose(1, 60)), (None, None),
             (8, long), (9, long), (10, "Éa <|endoftext|>  x\u00a0y\n\n\n 12'll   end "),
             (11, prose(3, 40) + " " + prose(1, 60)[:200])]
    rows = [(i, t, None if (i or 0) % 2 else "en", None, None, "k", None) for i, t in texts]
    return spark.createDataFrame(rows, DOCS_DDL)


def empty_docs(spark):
    return spark.createDataFrame([], DOCS_DDL)
