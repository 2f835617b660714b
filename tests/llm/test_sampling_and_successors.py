import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from emporium.llm.sampling import chosen
from emporium.llm.toxicity import training_documents
from emporium.llm.url_filter import judge_captures


def test_samples_stay_near_their_share_for_copies_and_tiny_shares(spark):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    assert 80 < docs.filter(chosen(docs, 0.0005)).count() < 120
    assert docs.filter(chosen(docs, 1.0)).count() == 200_000
    # A share far below one in a million is still a share: the least hash decides, not a rounded count.
    least = docs.select((F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / F.lit(float(2**53))).alias("h")).agg(F.min("h")).first()[0]
    assert docs.filter(chosen(docs, least * 1.0001)).count() == 1 and docs.filter(chosen(docs, least)).count() == 0


def test_only_labelled_texts_are_fetched_for_training(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (99, 1)], "doc_id long, toxic int")
    assert sorted((r.doc_id, r.toxic) for r in training_documents(docs, labels).collect()) == [(1, 1), (2, 0)]


def test_paths_that_differ_in_case_are_different_pages(spark):
    when = dt.datetime(2024, 1, 1)
    entries = spark.createDataFrame([("l", "V.example/AbC", True, when)], "list string, rule string, listed boolean, changed_at timestamp")
    urls = ["http://v.EXAMPLE/AbC", "http://v.example/aBc", "HTTP://v.example/AbC?x"]
    captures = spark.createDataFrame([(i, u, when) for i, u in enumerate(urls)], "page_id int, url string, fetched_at timestamp")
    assert {r.page_id: r.blocked for r in judge_captures(captures, entries).collect()} == {0: True, 1: False, 2: True}
