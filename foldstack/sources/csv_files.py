"""Comma-separated text with declared column types, read and written without loss.

Missing values are empty fields, empty texts are quoted ones.  A quote inside a text is
doubled; commas, line breaks and white space inside quotes are kept as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldstack.session import stored

_DIALECT = {"header": True, "sep": ",", "quote": '"', "escape": '"', "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": ""}
RAW = "_raw_record"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df``, which has plain columns only, as a folder of text files with headers."""
    df.write.options(**_DIALECT, emptyValue='""', quoteAll=False, escapeQuotes=True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows that fit ``schema``, and the raw text of the records that don't.

    A record doesn't fit if it has too few or too many fields, or a value that is not of its
    column's type.  Types are never guessed.  As texts may hold line breaks, each file is read
    by one task; a large table should be spread over many files.  The text is parsed once, into
    a table in the shared checkpoint folder.
    """
    # Stands for a quoted empty field while reading, to tell it from a missing value.
    empty = f"empty-{uuid.uuid4().hex}"
    records = (spark.read.schema(T.StructType([*schema.fields, T.StructField(RAW, T.StringType())]))
               .options(**_DIALECT, emptyValue=empty, multiLine=True, mode="PERMISSIVE",
                        columnNameOfCorruptRecord=RAW, columnPruning=False, enforceSchema=True).csv(path))
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    records = stored(records, "csv-records")
    good = records.where(F.col(RAW).isNull()).select(*[
        F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
        for c in schema.fieldNames()])
    return good, records.where(F.col(RAW).isNotNull()).select(RAW)


def import_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str,
                      schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Load ``{csv_dir}/{table}.csv`` for every table into typed Parquet tables.

    Records that don't fit go to ``{out_dir}/rejected/{table}.parquet`` with their raw text, so
    loaded and rejected records add up to those read.  Returns the loaded tables.
    """
    loaded = {}
    for name, schema in schemas.items():
        good, bad = read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema)
        good.write.parquet(f"{out_dir}/{name}.parquet")
        bad.write.parquet(f"{out_dir}/rejected/{name}.parquet")
        loaded[name] = spark.read.parquet(f"{out_dir}/{name}.parquet")
    return loaded
