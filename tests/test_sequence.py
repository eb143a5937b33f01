"""Numbering within a key equals row_number, also when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from bookingflow.operators.sequence import number_within


def test_matches_row_number_with_a_hot_key(spark):
    hot = spark.range(0, 20000).select(F.lit(1).cast("bigint").alias("k"), (F.col("id") * 7 % 20011).alias("t"),
                                       F.col("id").alias("id"))
    rest = spark.range(0, 3000).select((F.col("id") % 300 + 2).alias("k"), (F.col("id") % 17).alias("t"),
                                       (F.col("id") + 100000).alias("id"))
    nulls = spark.range(0, 50).select(F.lit(None).cast("bigint").alias("k"), F.col("id").alias("t"),
                                      (F.col("id") + 200000).alias("id"))
    df = hot.unionByName(rest).unionByName(nulls)
    got = {r["id"]: r["seq"] for r in number_within(df, ["k"], ["t", "id"], partitions=13).collect()}
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r["id"]: r["seq"] for r in df.select("id", F.row_number().over(w).alias("seq")).collect()}
    assert got == want


def test_descending_and_nulls_last_orders(spark):
    df = spark.createDataFrame([(1, None, 1), (1, 5, 2), (1, 3, 3), (2, 1, 4)], "k int, d int, id int")
    got = {r["id"]: r["seq"] for r in number_within(df, ["k"], [F.col("d").asc_nulls_last(), "id"], partitions=3).collect()}
    assert got == {3: 1, 2: 2, 1: 3, 4: 1}
