"""The change log read as a stream.

Repeated deliveries of a log row share its log_id, however late the copy comes,
so entries are deduplicated on log_id with state kept for every id seen: no
watermark drops a late row. Aggregates are keyed by record or by hour and emitted
in update mode into keyed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.functions import utc_hour
from bookingflow.streaming.keyed import read_keyed, run_available, upsert_batches

RECORD_KEYS = ("table_name", "record_id")
HOURLY_KEYS = ("hour_start", "table_name", "action")


def read_log_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def record_state_updates(log: DataFrame) -> DataFrame:
    """Streaming aggregate: per record, its latest entry by (timestamp, log_id) and the
    number of distinct entries."""
    entries = log.dropDuplicates(["log_id"])
    return entries.groupBy(*RECORD_KEYS).agg(
        F.max(F.struct("timestamp", "log_id", F.upper("action").alias("action"))).alias("last"),
        F.count(F.lit(1)).alias("entries"))


def _record_rows(batch: DataFrame) -> DataFrame:
    return batch.select(*RECORD_KEYS, F.col("last.log_id").alias("last_log_id"),
                        F.col("last.timestamp").alias("last_timestamp"), F.col("last.action").alias("last_action"),
                        "entries", (F.col("last.action") == "DELETE").alias("is_deleted"))


def record_state_from_log(spark: SparkSession, source: str, schema, table_path: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Maintain each record's latest change from the change log stream in a keyed table at
    ``table_path``, processing what has arrived, and return the table."""
    updates = record_state_updates(read_log_stream(spark, source, schema, files_per_batch))
    run_available(updates.writeStream.outputMode("update")
                  .foreachBatch(upsert_batches(table_path, _record_rows))
                  .option("checkpointLocation", checkpoint))
    return read_keyed(spark, table_path, RECORD_KEYS)


def hourly_updates(log: DataFrame) -> DataFrame:
    """Streaming aggregate: distinct entries and the set of users per UTC hour, table and
    action. The user set is bounded by the number of users, not by the log."""
    entries = log.dropDuplicates(["log_id"])
    return entries.groupBy(utc_hour("timestamp").alias("hour_start"), "table_name",
                           F.upper("action").alias("action")).agg(
        F.count(F.lit(1)).alias("entries"), F.collect_set("user_id").alias("user_set"))


def _hourly_rows(batch: DataFrame) -> DataFrame:
    return batch.select(*HOURLY_KEYS, "entries", F.size("user_set").cast("bigint").alias("users"))


def change_counts_hourly(spark: SparkSession, source: str, schema, table_path: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Count changes per hour, table and action from the change log stream; late entries
    update the count of their own hour. Returns the keyed table."""
    updates = hourly_updates(read_log_stream(spark, source, schema, files_per_batch))
    run_available(updates.writeStream.outputMode("update")
                  .foreachBatch(upsert_batches(table_path, _hourly_rows))
                  .option("checkpointLocation", checkpoint))
    return read_keyed(spark, table_path, HOURLY_KEYS)
