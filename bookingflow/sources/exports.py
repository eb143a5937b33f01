"""Raw spreadsheet exports: every cell text, NA tokens as null, blank rows dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as null: the empty string plus the NA tokens a spreadsheet tool writes.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Header fields that mark an air export as hotel data.
HOTEL_MARKERS = ("Hotel", "Net Rate", "Gross Rate")


def null_na_tokens(df: DataFrame, na_tokens=NA_TOKENS) -> DataFrame:
    """Turn every string cell equal to an NA token into null; other columns pass unchanged."""
    tokens = list(na_tokens)
    return df.select([
        F.when(~F.col(f.name).isin(tokens), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_export(spark: SparkSession, path: str | list[str], na_tokens=NA_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV export with every column as text, keeping leading zeros, doubled
    quotes and quoted newlines, and turning NA tokens into null.

    ``multi_line`` keeps quoted newlines inside one cell; it also stops Spark from
    splitting a single file across tasks, so turn it off for very large files known
    to have none, or pass the export through ``split_export`` before joining it.
    """
    raw = (spark.read.option("header", True).option("multiLine", multi_line)
           .option("escape", '"').option("enforceSchema", False).option("mode", "PERMISSIVE")
           .csv(path))
    return null_na_tokens(raw, na_tokens)


def split_export(raw: DataFrame, path: str, rows_per_file: int = 100_000) -> DataFrame:
    """An export that one task has to read, copied to Parquet files in the new folder ``path`` that many
    tasks can read.

    A CSV file that may hold quoted newlines is read by one task. Here that task passes each row
    straight on to a file; if it sorted or shuffled them for a join, it would hold the whole export in memory.
    """
    raw.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return raw.sparkSession.read.schema(raw.schema).parquet(path)


def read_export_table(spark: SparkSession, path: str, na_tokens=NA_TOKENS) -> DataFrame:
    """An export already stored as a Parquet table of text columns, with NA tokens as null."""
    return null_na_tokens(spark.read.parquet(path), na_tokens)


def is_blank(df: DataFrame):
    """True for rows whose every cell is null."""
    return ~F.greatest(*[F.col(c).isNotNull() for c in df.columns], F.lit(False))


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose every cell is null."""
    return df.dropna(how="all")


def header_fields(line):
    """The fields of a CSV header line, split on commas outside quotes, with surrounding
    double quotes removed and doubled quotes undone."""
    fields = F.split(F.regexp_replace(line, "^﻿", ""), r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    return F.transform(fields, lambda f: F.replace(F.regexp_replace(f, r'^"|"$', ""), F.lit('""'), F.lit('"')))


def detect_mislabeled_exports(spark: SparkSession, folder: str, markers=HOTEL_MARKERS) -> DataFrame:
    """One verdict per CSV file in ``folder``: is it hotel data, judged by its header only.

    Only the first split of each file is read, and only its first line is kept.
    """
    lines = (spark.read.text(folder.rstrip("/") + "/*.csv")
             .select("value", F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("block"))
             .where(F.col("block") == 0)
             .withColumn("pos", F.monotonically_increasing_id()))
    first = lines.groupBy("file_name").agg(F.min_by("value", "pos").alias("header"))
    fields = header_fields(F.col("header"))
    return first.select(
        "file_name",
        fields.alias("header_fields"),
        F.arrays_overlap(fields, F.array(*[F.lit(m) for m in markers])).alias("is_mislabeled"),
    )


def duplicate_export_rows(exports: dict[str, DataFrame]) -> DataFrame:
    """Rows that occur two or more times in an export, compared cell by cell as raw text with
    null equal to null; blank rows are left out. One row per export and repeated row, with
    the row as a map from column name to cell and the number of copies."""
    out = None
    for name, df in exports.items():
        cols = df.columns
        counted = (drop_blank_rows(df).groupBy(*cols).count().where(F.col("count") > 1))
        part = counted.select(
            F.lit(name).alias("export"),
            F.map_from_arrays(F.array(*[F.lit(c) for c in cols]),
                              F.array(*[F.col(c).cast("string") for c in cols])).alias("row"),
            F.col("count").alias("copies"),
        )
        out = part if out is None else out.unionByName(part)
    return out
