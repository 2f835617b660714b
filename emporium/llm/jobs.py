"""Corpus jobs: each applies one operator to its whole table and returns a row per document or finding."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.contamination import contaminated_passages
from emporium.llm.filter_audit import failed_filters, filter_orders
from emporium.llm.languages import fit_languages, language
from emporium.llm.main_text import main_texts
from emporium.llm.near_duplicates import near_duplicate_groups
from emporium.llm.periodic_runs import with_runs
from emporium.llm.pieces import encode_documents
from emporium.llm.quality import fit_scorer, quality_score
from emporium.llm.repeated_text import without_repeats
from emporium.llm.secret_scan import PATTERNS, find_secrets
from emporium.llm.toxicity import fit_toxicity, toxicity, training_documents


#: DuckDB statement of what :func:`filter_interactions` returns, over the tables as views.
FILTER_INTERACTIONS_SQL = (Path(__file__).parent / "filter_interactions.sql").read_text()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    encoded = encode_documents(documents(spark, folder).select("doc_id", "text"), piece_model())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts and a digest of those found by form, and the spans of all."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text")).select("doc_id", "secrets")
    fixed = F.filter("secrets", lambda s: s["kind_order"] < len(PATTERNS))
    found = found.withColumn("fixed", fixed)

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_duplicate_groups(documents(spark, folder), width=4)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, with the place and score."""
    return contaminated_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is prose rather than junk, and whether it is kept."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = docs.select("doc_id", quality_score(F.col("text"), fit_scorer(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, folder).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(docs.filter(~F.col("held_out")), piece_model())
    found = docs.select("doc_id", "held_out", language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    model = fit_toxicity(training_documents(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand earlier in the corpus are removed."""
    cleaned = without_repeats(documents(spark, folder).select("doc_id", "text"))
    lengths = F.transform("removed", lambda s: s["stop"] - s["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, order of the text filters and step: what is kept, removed, removed before, and lost by it."""
    docs = documents(spark, folder).select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return filter_orders(failed_filters(docs).join(labels, "doc_id", "left"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = main_texts(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Per document its runs of repeated words: their number, the one repeated most often, and digests.

    Of equally often repeated runs the first counts.
    """
    found = with_runs(docs.select("doc_id", "text"))

    def more_often(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    top = F.when(F.size("runs") > 0, F.reduce("runs", F.get("runs", F.lit(0)), more_often))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", top.alias("top")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period",
        F.call_function("div", F.col("top.length") * 1000, F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
