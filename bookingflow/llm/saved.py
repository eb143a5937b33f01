"""Tables that a job writes once and reads several times, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bookingflow.session import fresh_path

#: Whether Spark deletes a write's shuffle files as soon as it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new folder that every executor can reach and read back, so that
    later steps neither repeat the work nor depend on any one executor. The shuffle files behind the rows
    are of no further use and go at once, so disks need to hold those of one step only."""
    spark = df.sparkSession
    path, before = fresh_path(spark, name), spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
