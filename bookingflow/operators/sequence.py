"""Numbering rows within a key, in order, without gathering a key in one task.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of
a key to one task; a key holding a third of all rows then runs in one task. Here
rows are range-partitioned on (key, order), so a hot key is cut into consecutive
slices across tasks, and sorted within each task. A row's position in its sorted
task comes from ``monotonically_increasing_id``; a small table with one row per
(task, key) gives the first position and row count of each key slice, and a
running count over a key's slices (at most one per task) says how many of its
rows come before each slice.

Positions depend on how rows fell into tasks, so the sorted, tagged rows are
checkpointed (to the session's checkpoint folder) before they are read twice:
both reads then see the same tasks, and a lost executor cannot reshuffle them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingflow.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def number_within(df: DataFrame, keys: list[str], order: list, out_col: str = "seq",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each key, following ``order`` (columns or sort
    expressions). Ties in ``order`` are numbered in an arbitrary order, as with row_number."""
    n = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    cols = df.columns
    ranged = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    ensure_checkpoint_dir(df.sparkSession)
    tagged = ranged.withColumns({"_pid": F.spark_partition_id(),
                                 "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))}).checkpoint()
    slices = tagged.groupBy("_pid", *[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*[f"_k_{k}" for k in keys]).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("_pid", *[f"_k_{k}" for k in keys], "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = reduce(lambda a, b: a & b, [tagged["_pid"] == starts["_pid"]] +
                  [tagged[k].eqNullSafe(starts[f"_k_{k}"]) for k in keys])
    joined = tagged.join(starts, cond, "inner")
    seq = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int").alias(out_col)
    return joined.select(*[tagged[c] for c in cols], seq)
