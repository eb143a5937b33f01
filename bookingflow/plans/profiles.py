"""Merging the profiles of one person into a single complete traveler record."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingflow.functions import edge_trim

#: Columns whose differing values within a cluster are reported.
COMPARED = ("date_of_birth", "first_name", "last_name", "nationality")
_GROUP = re.compile(r"(passport_\d|(?:ff|hh|rail|car)\d)_")


def merge_profiles(travelers: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster with every traveler column, plus ``profiles`` and ``conflicts``.

    A column's value comes from the newest profile that knows it: the latest ``last_updated``, then the
    highest id. A passport moves as a whole with its number, and a loyalty slot's name with its number.
    Values are reduced by partial aggregation, so a person with very many profiles is no hot task."""
    types = dict(travelers.dtypes)

    def known(c: str) -> Column:
        return F.coalesce(edge_trim(c) != "", F.lit(False)) if types[c] == "string" else F.col(c).isNotNull()

    newest = [F.col("last_updated"), F.col("traveler_id")]
    groups: dict[str, list[str]] = {}
    for c in travelers.columns:
        if c != "traveler_id":
            found = _GROUP.match(c)
            groups.setdefault(found[1] if found else c, []).append(c)
    merged = []
    for name, columns in groups.items():
        number = f"{name}_number"
        if name.startswith("passport") and number in columns:
            order = F.when(known(number), F.struct(*newest))
        elif number in columns:
            some = known(columns[0])
            for c in columns[1:]:
                some = some | known(c)
            order = F.when(some, F.struct(known(number).alias("numbered"), *newest))
        else:
            order = F.when(known(columns[0]), F.struct(*newest))
        merged.append(F.max_by(F.struct(*columns), order).alias(f"_{name}"))
    differing = []
    for c in COMPARED:
        value = F.when(known(c), F.lower(edge_trim(c)) if types[c] == "string" else F.col(c))
        differing.append(F.when(F.min(value) != F.max(value), F.lit(c)))
    rows = (travelers.join(clusters.select("traveler_id", "cluster_id"), "traveler_id").groupBy("cluster_id")
            .agg(*merged, F.count(F.lit(1)).alias("profiles"), F.array_compact(F.array(*differing)).alias("conflicts")))
    flat = rows.select(F.col("cluster_id").alias("traveler_id"), *[f"_{name}.*" for name in groups], "profiles", "conflicts")
    return flat.select(*travelers.columns, "profiles", "conflicts")


def write_merged_travelers(travelers: DataFrame, clusters: DataFrame, target: str) -> DataFrame:
    """Write ``target/travelers``, in which each cluster is one record and all other profiles stay as they
    are, and return the merged records."""
    spark = travelers.sparkSession
    merge_profiles(travelers, clusters).write.parquet(f"{target}/merged")
    merged = spark.read.parquet(f"{target}/merged")
    rest = travelers.join(clusters.select("traveler_id"), "traveler_id", "left_anti").select(*travelers.columns)
    rest.unionByName(merged.select(*travelers.columns)).write.parquet(f"{target}/travelers")
    return merged
