"""A keyed table upserted by streaming micro-batches (merge on read).

Each micro-batch writes the new values of the keys it changed to
``<path>/batch_id=<n>``, overwriting that folder if the batch is replayed after a
failure. Reading the table takes, per key, the row of the highest batch id. Writes
cost what the batch changed, not the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.session import read_if_exists


def upsert_batches(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes each batch's rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_keyed(spark: SparkSession, path: str, keys: Iterable[str], schema: str | None = None) -> DataFrame:
    """The current table: for each key, the row written by the latest batch."""
    keys = list(keys)
    deltas = spark.read.parquet(path) if schema is None else read_if_exists(spark, path)
    if deltas is None:
        return spark.createDataFrame([], schema)
    value_cols = [c for c in deltas.columns if c not in keys and c != "batch_id"]
    latest = deltas.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_available(query_builder) -> None:
    """Start a stream that processes everything available now, and wait for it."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
