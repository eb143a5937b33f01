"""Air bookings as streams: export files arriving in a folder, and per-client counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.model import spec_for
from bookingflow.operators.checks import union_all
from bookingflow.operators.ids import assign_ids, max_key
from bookingflow.plans.loads import MislabeledExport, conform_air, conform_nonblank
from bookingflow.session import read_if_exists
from bookingflow.sources.exports import read_export
from bookingflow.streaming.keyed import read_keyed, run_available, upsert_batches

logger = logging.getLogger(__name__)

#: What the stream reads of an arriving file; its rows are read by its own header.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def air_file_loader(spark: SparkSession, clients: DataFrame, travelers: DataFrame, target: str, quarantine: str,
                    work: str, id_base: int):
    """A ``foreachBatch`` function that loads the files of one micro-batch (column ``path``) exactly
    as the batch air load does in quarantine mode: columns are matched by header, and files with
    hotel headers are refused, which is logged and listed in ``<quarantine>-files``.

    The batch's rows are written under ``batch_id=<n>`` in the target and quarantine
    tables; keys continue after the highest key of earlier batches, so a replayed batch
    gets the same keys and overwrites its own output.
    """
    key = spec_for("air_bookings").key
    model_cols = spec_for("air_bookings").names

    def load(batch: DataFrame, batch_id: int) -> None:
        by_header: dict[tuple[str, ...], list[str]] = {}
        for (path,) in sorted(batch.select("path").collect()):  # at most the files of one batch
            by_header.setdefault(tuple(read_export(spark, path).columns), []).append(path)
        parts, refused = [], []
        for paths in by_header.values():
            try:
                parts.append(conform_nonblank(read_export(spark, paths), lambda df: conform_air(df, clients, travelers)))
            except MislabeledExport as error:
                logger.error("Refused %s: %s", ", ".join(paths), error)
                refused += [(path,) for path in paths]
        if refused:
            (spark.createDataFrame(refused, "path string")
             .write.mode("overwrite").parquet(f"{quarantine}-files/batch_id={batch_id}"))
        if not parts:
            return
        stage = f"{work}/batch_id={batch_id}"
        union_all(parts).write.mode("overwrite").parquet(stage)
        highest = read_if_exists(spark, f"{work}-keys")
        earlier = highest.where(F.col("batch_id") < batch_id) if highest is not None else None
        numbered = assign_ids(spark.read.parquet(stage), key, max(id_base, max_key(earlier, "highest")))
        numbered.write.mode("overwrite").parquet(f"{stage}-numbered")
        staged = spark.read.parquet(f"{stage}-numbered")
        staged.agg(F.max(key).alias("highest")).write.mode("overwrite").parquet(f"{work}-keys/batch_id={batch_id}")
        (staged.where(F.size("_violations") == 0).select(*model_cols)
         .write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}"))
        (staged.where(F.size("_violations") > 0)
         .select(*model_cols, F.col("_violations").alias("violations"))
         .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))

    return load


def stream_load_air_bookings(spark: SparkSession, folder: str, clients: DataFrame, travelers: DataFrame,
                             target: str, quarantine: str, checkpoint: str, id_base: int = 0,
                             files_per_batch: int = 100) -> DataFrame:
    """Load air export CSV files as they arrive in ``folder``: every cell text, NA tokens as
    null, validated per batch, rejects quarantined, accepted rows appended exactly once.
    Processes what has arrived and returns the target table."""
    files = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.csv")
             .option("maxFilesPerTrigger", files_per_batch).load(folder).select("path"))
    loader = air_file_loader(spark, clients, travelers, target, quarantine, f"{checkpoint}-stage", id_base)
    run_available(files.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint))
    return spark.read.parquet(target).drop("batch_id")


def client_air_updates(air: DataFrame) -> DataFrame:
    """Streaming aggregate of distinct air bookings and the latest departure per client."""
    return (air.dropDuplicates(["air_id"])
            .groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("air_bookings"), F.max("departure_date").alias("last_departure")))


def stream_client_air_counts(spark: SparkSession, source: str, schema, clients: DataFrame, table_path: str,
                             checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-client distinct air booking counts current from a stream of air bookings,
    upserted into a keyed table; returns one row per client (0 when it has none)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    updates = client_air_updates(reader.parquet(source).select("air_id", "client_id", "departure_date"))
    run_available(updates.writeStream.outputMode("update").foreachBatch(upsert_batches(table_path))
                  .option("checkpointLocation", checkpoint))
    counts = read_keyed(spark, table_path, ["client_id"],
                        schema="client_id bigint, air_bookings bigint, last_departure date")
    return (clients.select("cid")
            .join(counts.withColumnRenamed("client_id", "cid"), "cid", "left")
            .select("cid", F.coalesce("air_bookings", F.lit(0)).cast("bigint").alias("air_bookings"),
                    "last_departure"))
