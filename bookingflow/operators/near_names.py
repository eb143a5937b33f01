"""Stored names at most one edit from a name that matches none, for people to review.

Names within one edit share a variant: one of them as it is or with one character left out. So
each name is joined by its few variants, not compared with all others, and only the names that
meet are measured. Names are reduced to distinct ones first.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bookingflow.functions import squeeze_spaces


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form (NFC), which Spark has no function for."""
    return names.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")


def _variants(names: DataFrame) -> DataFrame:
    """Distinct names with ``folded`` (case and white space evened out) and each of its ``variant`` texts."""
    folded = names.withColumn("folded", squeeze_spaces(F.lower(composed("name")))).where("folded <> ''")
    n = F.length("folded")
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(
        F.substring("folded", F.lit(1), i - 1), F.substring("folded", i + 1, n)))
    return folded.withColumn("variant", F.explode(F.array_distinct(F.concat(F.array("folded"), shorter))))


def suggest_names(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """``exported`` (entity, name, export_rows) and ``stored`` (entity, name, candidate_id) hold each name once.
    Returns the stored names at most one edit from an exported name that equals none of its kind."""
    unmatched = exported.join(stored.select("entity", "name"), ["entity", "name"], "left_anti")
    a = _variants(unmatched).select("entity", "variant", F.col("name").alias("export_name"), F.col("folded").alias("_a"), "export_rows")
    b = _variants(stored).select("entity", "variant", F.col("name").alias("stored_name"), F.col("folded").alias("_b"), "candidate_id")
    pairs = a.join(b, ["entity", "variant"]).drop("variant").distinct()
    return (pairs.withColumn("edits", F.levenshtein("_a", "_b")).where("edits <= 1")
            .select("entity", "export_name", "stored_name", "candidate_id", F.col("edits").cast("int"), "export_rows"))
