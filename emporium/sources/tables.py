"""Readers that bind declared columns by name.

A table is a Parquet file or folder named ``<table>.parquet`` (or a CSV file
or folder for :func:`read_csv_table`). Declared columns are cast by name to
their declared types with ``try_cast``, so a file whose columns come in another
order, or carry extra columns, is read correctly; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from emporium.session import exists
from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(folder: str, name: str, ext: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{ext}"


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the declared columns by name; keep undeclared ones after them.

    A declared column missing from the input becomes a NULL column, so the
    result always carries the declared schema.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    present = {c.lower(): c for c in actual}
    declared: list[Column] = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif actual[src] == field.dataType:
            declared.append(F.col(src).alias(field.name))
        else:
            declared.append(F.col(src).try_cast(field.dataType).alias(field.name))
    names = {f.name.lower() for f in schema.fields}
    extra = [F.col(c) for c in actual if c.lower() not in names]
    return df.select(*declared, *extra)


def read_table(spark: SparkSession, folder: str, name: str, extra_columns: bool = False) -> DataFrame:
    """Read one raw Parquet table under its declared schema, bound by name.

    By default the declared schema is handed to the Parquet reader, which
    binds columns by name, fills absent ones with NULL and skips inferring
    the schema from file footers. With ``extra_columns`` the file schema is
    inferred instead, declared columns are cast by name and undeclared
    columns are kept after them.
    """
    schema = RAW_SCHEMAS.get(name)
    path = table_path(folder, name)
    if schema is None:
        return spark.read.parquet(path)
    if not extra_columns:
        return spark.read.schema(schema).parquet(path)
    return bind_by_name(spark.read.parquet(path), schema)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV extract (header line) under the declared schema.

    Every column is read as text and then cast by name, never by position.
    Quoted fields may hold commas, doubled quotes and line breaks; multi-line
    parsing is switched on only for reviews, whose messages need it, because
    it stops Spark from splitting a file between tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    if name == "order_reviews":
        reader = reader.option("multiLine", True)
    df = reader.csv(path)
    df = df.select(*[F.col(c).cast(StringType()) for c in df.columns])
    return bind_by_name(df, RAW_SCHEMAS[name])


class RawTables:
    """The nine raw tables of one folder, read lazily under declared schemas.

    A table is ``<name>.parquet`` or, failing that, the CSV extract
    ``<name>.csv`` (a file or a folder of files). ``extra_columns`` keeps
    undeclared columns (for loading and profiling whole tables); the order
    pipeline needs only the declared ones.
    """

    def __init__(self, spark: SparkSession, folder: str, extra_columns: bool = False):
        self.spark = spark
        self.folder = folder
        self.extra_columns = extra_columns
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            parquet = table_path(self.folder, name)
            csv = table_path(self.folder, name, "csv")
            if name in RAW_SCHEMAS and not exists(self.spark, parquet) and exists(self.spark, csv):
                self._cache[name] = read_csv_table(self.spark, csv, name)
            else:
                self._cache[name] = read_table(self.spark, self.folder, name, self.extra_columns)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in RAW_TABLES}
