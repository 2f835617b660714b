"""The pipeline's stages one by one and as a whole, on small made-up documents."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed):
    rnd = random.Random(seed)
    words = ["".join(rnd.choice(("ka", "lo", "mi", "ru", "se", "to", "ne")) for _ in range(rnd.randint(1, 4))) for _ in range(140)]
    return " ".join(" ".join(words[i : i + 10]).capitalize() + "." for i in range(0, 140, 10))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_rows_of_files_have_keys_that_stay(spark, scratch):
    docs = table(spark, ["a", "a", None, "", "b"]).withColumn("doc_id", F.lit(None).cast("bigint"))
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    keyed = corpus_pipeline.with_row_keys(spark.read.parquet(f"{scratch}/docs"))
    first = {r.row: r.text for r in keyed.collect()}
    assert len(first) == 5 and None not in first
    assert {r.row: r.text for r in keyed.filter("text = 'a'").collect()} == {k: v for k, v in first.items() if v == "a"}
    assert corpus_pipeline.with_row_keys(docs).select("row").distinct().count() == 5


def test_copies_go_from_rows_read_from_files(spark, scratch):
    text, other = prose(1), prose(2)
    texts = [text, other, text + " end", text, None, None]
    table(spark, texts).repartition(4).write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{scratch}/docs"), scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5]


def test_secrets_are_replaced_and_lengths_follow(spark, scratch):
    # The password is made up for the test.
    docs = table(spark, ["so password=hunter22 it is", None, "", "plain words", "plain words"])
    rows = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, scratch).collect()}
    assert [rows[i].text for i in range(5)] == ["so [secret] it is", None, "", "plain words", "plain words"]
    assert rows[0].n_chars == 17 and rows[3].n_chars == 11


def test_all_stages_keep_clean_prose_and_encode_it(spark, scratch):
    texts = [prose(i) for i in range(40)]
    item = texts[7]
    table(spark, [*texts, texts[3], None, "", "$$$ ### 1234 %%% @@@ " * 30]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == set(range(40)) - {7}
    library = SentencePieceProcessor(model_file=MODEL)
    for i, row in found.items():
        assert row.text == texts[i] and row.decodes_to_text
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(texts[i], add_bos=True, add_eos=True)
