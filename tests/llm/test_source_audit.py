import duckdb
import pytest

from footfall.llm import source_audit
from footfall.llm.source_audit import SOURCE_DIFFERENCES_SQL, source_differences

COLUMNS = "text string, lang string, source string, item int, rank string"


def check(spark, rows):
    """Compares with the SQL statement; the table has columns that the operator must leave alone."""
    docs = spark.createDataFrame([(*r, 1, None) for r in rows], COLUMNS)
    documents = docs.select("text", "lang", "source").toArrow()
    con = duckdb.connect()
    con.register("documents", documents)
    want = sorted(con.execute(SOURCE_DIFFERENCES_SQL).fetchall())
    got = sorted(map(tuple, source_differences(docs).collect()))
    assert got == want
    return got


def test_equals_sql_in_one_cell_and_in_many(spark, make_text, monkeypatch):
    shared = [make_text(40) for _ in range(3)]
    rows = [(f"{shared[i % 3]} {make_text(5)} Été {'É' * (i % 7)} é1x <b>", "en" if i % 4 else "fr", f"s{i % 9}") for i in range(400)]
    rows += [(None, "en", "s1"), ("", "en", "no terms"), ("x y", None, None), (None, None, "a"), ("x", "de", "alone"), ("word " * 30_000, "en", "long")]
    rows += rows[:20]
    whole = check(spark, rows)
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 16)
    monkeypatch.setattr(source_audit, "HELD_TERMS", 50)
    assert check(spark, rows) == whole
    assert {r[2] for r in whole} == {"pair", "term"}


@pytest.mark.parametrize("rows", [[], [("a b", "en", "x")], [(None, None, None)]])
def test_tables_without_a_pair(spark, rows):
    assert check(spark, rows) == []
