"""Taking in the raw CSV extracts as their files arrive.

Each extract ``<table>.csv`` is a folder that files are added to. A stream per table
appends them to a typed Parquet table. The checkpoint remembers which files were read and
the table's log which batches were written, so each file counts once, across restarts too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from emporium.sources.tables import bind_by_name, table_path
from emporium.streaming.runtime import StreamPaths, start_to_end

#: An empty field without quotes is NULL, one with quotes is empty text. No field holds the mark that stands
#: for NULL while a line is parsed. The header must name the declared columns in their order.
CSV_OPTIONS = {
    "header": True, "enforceSchema": False, "quote": '"', "escape": '"', "multiLine": True,
    "nullValue": "\x00NULL\x00", "emptyValue": "", "mode": "FAILFAST", "maxCharsPerColumn": -1,
}


def csv_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The files of a CSV extract as a stream under the table's declared types.

    Quoted text may hold line breaks, so a file is read by one task; split large
    extracts into files. A number that doesn't parse becomes NULL; a file with
    other columns fails the batch, which leaves it for the next run.
    """
    declared = RAW_SCHEMAS[name]
    text = StructType([StructField(f.name, StringType()) for f in declared])
    reader = spark.readStream.schema(text).options(**CSV_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return bind_by_name(reader.csv(table_path(folder, name, "csv")), declared)


def take_in_extracts(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> dict[str, DataFrame]:
    """Append what has arrived of all nine extracts to the typed tables under ``root``; return the tables."""
    paths = {name: StreamPaths(f"{root}/{name}") for name in RAW_TABLES}
    running = [start_to_end(csv_stream(spark, folder, name, max_files), paths[name], "append") for name in RAW_TABLES]
    for query in running:
        query.awaitTermination()
    return {name: spark.read.schema(RAW_SCHEMAS[name]).parquet(paths[name].output) for name in RAW_TABLES}


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table its rows, NULL values and characters of text, to compare with the sender's."""
    def totals(name: str, df: DataFrame) -> DataFrame:
        nulls = [F.count_if(F.col(c).isNull()) for c in df.columns]
        chars = [F.coalesce(F.sum(F.length(f.name)), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
        return df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            sum(nulls, F.lit(0).cast("long")).alias("null_cells"), sum(chars, F.lit(0).cast("long")).alias("text_chars"))

    return reduce(DataFrame.unionByName, (totals(name, df) for name, df in tables.items()))
