"""Turn raw documents into token ids for training: judge, deduplicate, decontaminate, redact, encode.

Every stage takes the documents that the one before kept, and its result is
written as Parquet and read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.contamination import without_items
from emporium.llm.jobs import documents, piece_model
from emporium.llm.near_duplicates import near_duplicate_groups
from emporium.llm.pieces import encode_documents
from emporium.llm.quality import fit_scorer, quality_score
from emporium.llm.secret_scan import find_secrets, redacted
from emporium.session import job_folder, stored


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row``, as a doc_id may be NULL or repeated.

    Rows read from Parquet are known by their file and their place in it, the
    same in every reading. Rows from elsewhere are written to Parquet first.
    """
    read = docs if docs.inputFiles() else stored(docs)
    file, place = (F.col(c).cast("decimal(20)") for c in ("file", "place"))
    found = read.select("*", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    return found.select(*docs.columns, (file * F.lit(2**40).cast("decimal(13)") + place).alias("row"))


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely junk than prose."""
    return docs.filter(quality_score(F.col("text"), fit_scorer(docs)) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates (five-word shingles, similarity 0.8), keep the one with the smallest doc_id; one without a doc_id comes last."""
    rows = with_row_keys(docs)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"), width=5, percent=80)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one."""
    return without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; ``n_chars`` follows."""
    text = redacted(F.col("text"), F.col("secrets"))
    clean = find_secrets(docs).withColumn("text", text).drop("secrets")
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids, and whether decoding them gives the text back."""
    encoded = encode_documents(docs, piece_model())
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.withColumn("decodes_to_text", same).drop("decoded")


STAGES = [
    ("quality", keep_prose),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark copies", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is kept under the shared checkpoint folder."""
    out = job_folder(spark, "corpus")
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
