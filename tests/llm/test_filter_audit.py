import os
import random

import duckdb
import pytest

from emporium.llm import filter_audit, jobs
from emporium.llm.filter_audit import TextTrie, failed_filters, first_copies


def test_trie_keeps_each_text_with_its_smallest_id():
    rng = random.Random(3)
    rows = [("".join(rng.choice("abé") for _ in range(rng.choice([0, 1, 3, 9, 40]))), i) for i in range(2000)]
    rng.shuffle(rows)
    trie, smallest = TextTrie(), {}
    for text, i in rows:
        trie.add(text, i)
        smallest[text] = min(i, smallest.get(text, i))
    assert dict(trie.ends("", lambda a, b: a + b)) == smallest


def test_copies_among_texts_that_begin_alike(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_CHARS", 500)
    rng = random.Random(5)
    opening = "The same long opening of every text here. " * 20
    rows = [(i, opening + str(rng.randrange(60))) for i in range(300)] + [(i, rng.choice(["", "x"])) for i in range(300, 320)]
    rows += [(400, None), (None, "x"), (None, None), (401, opening), (401, "x")]
    first = {}
    for i, text in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(r.first_id for r in first_copies(docs).collect()) == sorted(first.values())
    failed = failed_filters(docs).collect()
    assert len(failed) == len(rows)
    assert sum(r.failed >= filter_audit.COPY for r in failed) == sum(i is not None and i != first[t or ""] for i, t in rows)


@pytest.mark.parametrize("scale", ["odd", "sf0001"])
def test_interactions_match_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name)}.parquet'")
    expected = con.execute(jobs.FILTER_INTERACTIONS_SQL)
    found = jobs.filter_interactions(spark, folder)
    assert found.columns == [c[0] for c in expected.description]
    assert sorted(map(tuple, found.collect())) == sorted(expected.fetchall())
