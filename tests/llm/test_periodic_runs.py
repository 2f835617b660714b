import random

import numpy as np

from emporium.llm.periodic_runs import collapse, find_runs, with_runs


def _brute(words, shortest, repeats=3):
    found, n = {}, len(words)
    for p in range(1, n // repeats + 1):
        same = [words[i] == words[i + p] for i in range(n - p)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i + p - start >= max(shortest, repeats * p):
                    found.setdefault((start, i + p), p)
                start = None
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(7)
    for _ in range(1500):
        n, letters = rng.choice([0, 1, 23, 24, 25, 60, 200]), rng.choice([1, 2, 2, 3, 40])
        words = [rng.randrange(letters) for _ in range(n)]
        for _ in range(rng.randrange(4) if n > 5 else 0):
            start, period = rng.randrange(n), rng.randint(1, n // 4)
            for i in range(start + period, min(n, start + rng.randint(1, n))):
                words[i] = words[i - period]
        shortest = rng.choice([3, 7, 24])
        hashes = np.array([hash(str(w).encode()) for w in words], np.int64).view(np.uint64)
        assert find_runs(hashes, shortest) == _brute(words, shortest)


def test_overlap_free_and_long_repetitive_texts():
    # The Thue-Morse sequence never repeats anything three times; sums of hashes often take it for repetitive.
    thue_morse = "".join(str(bin(i).count("1") % 2) for i in range(5000))
    assert collapse(" ".join(thue_morse)) == ([], " ".join(thue_morse))
    assert collapse("la " * 300_000) == ([(0, 300_000, 1)], "la")


def test_columns_and_odd_rows(spark):
    # Made up for the test: a looping chorus, then rows without words.
    rows = [(1, "intro " + "one Two\tthree " * 8 + "end", "x"), (1, None, "y"), (None, " \n", "z"), (2, "a a " * 23, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(repr, with_runs(docs).select("doc_id", "runs", "collapsed").toPandas().itertuples(index=False)))
    assert len(found) == 4 and sum("intro one Two three end" in f for f in found) == 1
    assert with_runs(docs.limit(0)).columns == ["doc_id", "text", "runs", "collapsed"]
    one = with_runs(docs).filter("text like 'intro%'").first()
    assert [tuple(r) for r in one.runs] == [(1, 24, 3)]
    assert with_runs(docs).filter("doc_id = 2").first().runs == []
