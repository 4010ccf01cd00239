"""Shared lines against a brute-force version, on odd rows."""

from __future__ import annotations

from collections import defaultdict

from courtside.llm import line_dedup
from tests.llm.rows import DOCS_DDL, empty_docs, odd_docs, prose

BLANK = " \t\n\x0b\f\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def brute_force(rows, min_chars, min_docs):
    """(doc_id, kept text, lines, dropped) of each row; a null id ranks below the others."""
    rank = lambda i: (i is not None, i or 0)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(rank(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < min_chars or len(holders[key_of(x)]) < min_docs
                or max(holders[key_of(x)]) == rank(doc_id)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def result(df):
    return sorted([(r.row.doc_id, r.kept_text, r.n_lines, r.n_dropped) for r in df.collect()], key=repr)


def test_shared_lines_match_brute_force(spark):
    footer, notice = "All Rights reserved by the Éditeur of this site", "x" * 40
    texts = [(i, f"{prose(i, 8)}\n {footer}\t\nshort\n{footer.upper() if i % 2 else footer}\n") for i in range(6)]
    texts += [(6, footer), (7, f"\n\n{notice}\r\n\n"), (8, notice), (9, notice), (9, notice), (9, notice),
              (None, notice), (None, footer), (10, None), (11, ""), (12, "\n" * 5000 + f"{footer}\n" * 3000)]
    odd = [(r.doc_id, r.text) for r in odd_docs(spark).collect()]
    rows = [(i, t, None, None, None, "k", None) for i, t in texts + odd]
    docs = spark.createDataFrame(rows, DOCS_DDL)
    for min_docs in (4, 5):
        found = line_dedup.drop_shared_lines(docs, min_docs=min_docs)
        assert result(found) == brute_force(texts + odd, 40, min_docs)
    assert found.select("row.*").columns == docs.columns


def test_a_line_in_very_many_documents_keeps_one_copy(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat(repeat('menu ', 10), '\n', id) AS text")
    kept = line_dedup.drop_shared_lines(docs).where("n_dropped = 0").collect()
    assert [r.row.doc_id for r in kept] == [2999]


def test_no_documents(spark):
    assert line_dedup.drop_shared_lines(empty_docs(spark)).count() == 0


def test_registered_columns_match_sql(spark, tmp_path):
    import duckdb

    odd_docs(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet"))
    found = line_dedup.document_lines(spark, str(tmp_path))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents.parquet/*.parquet'")
    want = con.execute(line_dedup.LINES_SQL)
    assert [c[0] for c in want.description] == found.columns
    assert sorted(want.fetchall()) == sorted(map(tuple, found.collect()))


def test_work_stays_in_the_jvm(spark):
    docs = odd_docs(spark)
    plan = line_dedup.drop_shared_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
