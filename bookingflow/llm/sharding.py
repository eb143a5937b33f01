"""Balanced output shards: bytes, tokens and rows are evened out together.

Documents with equal texts form a group that stays in one shard. A group is a vector
(bytes, tokens, rows); vectors are placed one by one, largest first, in the shard whose
residual capacity takes them and has the highest dot product with them. Exchanges between the
shards that differ most then even out what is left. Only a bounded table of vectors
is placed on the driver: groups above a fixed share of the corpus keep a vector of their
own (there can only be so many), all smaller ones are bundled by hash into a fixed number
of vectors. Only a group with more bytes than one shard may hold is split, by document id.

Defined results: a null text counts as an empty one; a row's size is its UTF-8 bytes plus
one; repeated rows are rows of their own; an empty table gives an empty result; only
``doc_id`` and ``text`` are read, whatever else the table holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingflow.llm.saved import saved
from bookingflow.llm.text import words
from bookingflow.session import Tables

SHARDS = 8
BUNDLES = 4096
#: A group above this share of a shard, in any measure, is placed by itself.
OWN_SHARE = 1 / 256
#: A group above one shard's share is split into slices of about this share of a shard.
SLICE_SHARE = 1 / 4
#: Rows that one task numbers within a shard.
SLOT_ROWS = 50_000
MEASURES = ("size", "tokens", "rows")
#: Shards may differ by this part of a shard in any measure.
EVEN = 1e-3


def place_vectors(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector (rows of ``vectors``): of the shards where it fits what is left of their equal
    part of the total, the one whose rest has the highest dot product with it. A vector that fits nowhere
    goes where most of the first measure is left. Measures are scaled to the total, so each weighs alike."""
    scaled = vectors / np.maximum(vectors.sum(axis=0), 1)
    left = np.full((shards, vectors.shape[1]), 1 / shards)
    chosen = np.zeros(len(vectors), dtype=np.int32)
    for i in np.argsort(-scaled.max(axis=1), kind="stable"):
        fits = (left >= scaled[i]).all(axis=1)
        chosen[i] = np.argmax(np.where(fits, left @ scaled[i], -1)) if fits.any() else np.argmax(left[:, 0])
        left[chosen[i]] -= scaled[i]
    return even_out(scaled, chosen, left)


def even_out(scaled: np.ndarray, chosen: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Move vectors, or exchange one for another, between the two shards that differ most, as long as the squared
    differences fall. ``left`` is what each shard still lacks of its part."""
    shards, settled = len(left), set()
    while True:
        apart = np.abs(left[:, None] - left[None]).max(axis=2)
        open_ = [(apart[p, q], p, q) for p in range(shards) for q in range(p) if (p, q) not in settled and apart[p, q] > EVEN / shards]
        if not open_:
            return chosen
        _, p, q = max(open_)
        # What should pass from p to q is half of what p lacks less than q.
        half = (left[q] - left[p]) / 2
        ours, theirs = np.flatnonzero(chosen == p), np.flatnonzero(chosen == q)
        give, take = (np.vstack([scaled[x], np.zeros(len(half))]) for x in (ours, theirs))
        short = sum((give[:, None, m] - take[None, :, m] - half[m]) ** 2 for m in range(len(half)))
        a, b = np.unravel_index(short.argmin(), short.shape)
        if short[a, b] > 0.99 * (half**2).sum():
            settled.add((p, q))
            continue
        settled = {x for x in settled if not {p, q} & set(x)}
        chosen[ours[a:a + 1]], chosen[theirs[b:b + 1]] = q, p
        left[p] += give[a] - take[b]
        left[q] -= give[a] - take[b]


def _totals(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                 F.count(F.lit(1)).alias("rows"))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document row: ``doc_id``, ``size``, ``text_crc32``, ``tokens``, ``shard`` and the
    row's gapless ``slot`` in it."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.size(words(text)).cast("long").alias("tokens"), F.unhex(F.md5(text)).alias("same")), "shard-sizes")
    total = _totals(sized).first()
    part = {m: (total[m] or 0) / shards for m in MEASURES}

    def above(share: float):
        """True for a group that holds more than this share of a shard in any measure."""
        return F.greatest(*[F.col(m) / max(part[m], 1) for m in MEASURES]) > share

    groups = saved(_totals(sized, "same"), "shard-groups")
    slices = F.ceil(F.col("size") / max(part["size"], 1) / SLICE_SHARE).cast("int")
    too_large = F.col("size") > part["size"]
    # Fewer groups than shards exceed a shard, so this table is always small.
    split = groups.where(too_large).select("same", slices.alias("slices"))
    sliced = (sized.join(F.broadcast(split), "same")
              .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")))
    large = _totals(sliced, "same", "slice").unionByName(
        groups.where(above(OWN_SHARE) & ~too_large).withColumn("slice", F.lit(0)))
    bundle = F.pmod(F.xxhash64("same"), F.lit(BUNDLES)).cast("int")
    small = groups.where(~above(OWN_SHARE) & ~too_large).select(
        bundle.alias("bundle"), *MEASURES).groupBy("bundle").agg(*[F.sum(m).alias(m) for m in MEASURES])

    # Bounded: BUNDLES bundles and at most shards x measures / OWN_SHARE large groups or slices.
    own = sorted(large.collect(), key=lambda r: (bytes(r["same"]), r["slice"]))
    bundled = sorted(small.collect(), key=lambda r: r["bundle"])
    vectors = np.array([[r[m] for m in MEASURES] for r in [*own, *bundled]], dtype=float).reshape(-1, len(MEASURES))
    shard = place_vectors(vectors, shards).tolist()
    own_map = spark.createDataFrame([(bytes(r["same"]), r["slice"], s) for r, s in zip(own, shard)],
                                    "same binary, slice int, own_shard int")
    bundle_map = spark.createDataFrame([(r["bundle"], s) for r, s in zip(bundled, shard[len(own):])],
                                       "bundle int, bundle_shard int")
    placed = (sized.join(F.broadcast(split), "same", "left")
              .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int"), F.lit(0)))
              .withColumn("bundle", bundle)
              .join(F.broadcast(own_map), ["same", "slice"], "left")
              .join(F.broadcast(bundle_map), "bundle", "left")
              .select("doc_id", "size", "text_crc32", "tokens",
                      F.coalesce("own_shard", "bundle_shard").alias("shard")))
    return _numbered(placed, max(1, (total["rows"] or 0) // (shards * SLOT_ROWS)))


def _numbered(placed: DataFrame, stretches: int) -> DataFrame:
    """Number each shard's rows from 0. A shard is cut by document id into stretches that tasks number
    side by side, each from the count of the rows in the stretches before it."""
    rows = placed.withColumn("stretch", F.pmod(F.xxhash64("doc_id"), F.lit(stretches)))
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "stretch").count().select(
        "shard", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "stretch").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("at", F.row_number().over(inside) - 1).join(starts, ["shard", "stretch"])
            .select("doc_id", "size", "text_crc32", "tokens", "shard", (F.col("start") + F.col("at")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write documents, their ids being unique, as one folder per shard under a new ``path``."""
    placed = assign_shards(docs, shards).select("doc_id", "shard", "slot")
    (docs.join(placed, "doc_id").repartition("shard", F.floor(F.col("slot") / SLOT_ROWS))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document of a corpus folder, sizes being near equal."""
    placed = assign_shards(Tables(spark, folder)["documents"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")
