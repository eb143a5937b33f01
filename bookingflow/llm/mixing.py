"""Mixing sources to target weights, over several passes where a source is small.

Each source is cut by document hash into blocks. Its target becomes whole passes over all
its blocks plus a remainder: blocks in permuted order as long as they fit, then the documents of one more that fit. How many
blocks of each source an output shard gets comes from a splitting tree: the exact block
counts are divided between the two halves of the shards by a multivariate hypergeometric
draw, and so on down to single shards, so every shard is a fair sample of the mix and the
quotas are met exactly. Shards then take disjoint runs of each source's permuted blocks,
and rows are shuffled within their shard by hash.

The driver handles one row per source and at most BLOCKS blocks plus one for each source,
whatever the corpus size. All draws are seeded, and blocks depend on document ids alone,
so reruns agree.

Defined results: a null text has size 0; rows without a source form a source of their own;
documents without words are taken as often as their block; repeated rows are taken alike;
an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm.saved import saved
from bookingflow.llm.text import words
from bookingflow.session import Tables

BLOCKS = 16_384
SHARDS = 16
MOST_PASSES = 3
SEED = 17
RANGES = "array<struct<low:long,high:long,most:long>>"


def target_sizes(sizes: list[int], weights: list[float], most_passes: int = MOST_PASSES) -> list[float]:
    """Split the sum of ``sizes`` by weight; a target stops at ``most_passes`` times its source's size, and
    what it would have exceeded goes to the others by weight, until none is above."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= most_passes * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_passes * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_counts(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Block counts by shard and source. Each half of the shards draws its part of the blocks without
    replacement, then halves it in turn."""
    if shards == 1:
        return counts[None, :]
    half = shards // 2
    drawn = rng.multivariate_hypergeometric(counts, int(counts.sum()) * half // shards, method="marginals")
    return np.vstack([split_counts(drawn, half, rng), split_counts(counts - drawn, shards - half, rng)])


def _draws(blocks: list, targets: dict, shards: int, seed: int) -> list[tuple]:
    """(source number, block, pass, shard, words still wanted of the block or null for all) for each block
    taken; ``blocks`` holds (source number, block, words)."""
    by_source: dict[int, list] = {}
    for number, block, size in sorted(blocks):
        by_source.setdefault(number, []).append((block, size))
    taken = {}
    for number, own in by_source.items():
        size = sum(x for _, x in own)
        passes = int(targets[number] // size) if size else 1
        rest, runs, in_part = targets[number] - passes * size, [], None
        for turn in range(passes + 1):
            order = np.random.default_rng([seed, number, turn]).permutation(len(own))
            for k in order.tolist():
                block, words_ = own[k]
                if turn == passes:
                    if rest <= 0:
                        break
                    if words_ > rest:
                        in_part = block if in_part is None else in_part
                        continue
                    rest -= words_
                runs.append((block, turn, None))
        if in_part is not None and rest > 0:
            runs.append((in_part, passes, float(rest)))
        taken[number] = runs
    numbers = sorted(taken)
    counts = np.array([len(taken[n]) for n in numbers], dtype=np.int64)
    quotas = split_counts(counts, shards, np.random.default_rng(seed)) if numbers else []
    at, out = dict.fromkeys(numbers, 0), []
    for shard, quota in enumerate(quotas):
        for number, n in zip(numbers, quota.tolist()):
            out += [(number, b, turn, shard, wanted) for b, turn, wanted in taken[number][at[number]:at[number] + n]]
            at[number] += n
    return out


def fill(documents: list[tuple[int, int, int, int]], wanted: float) -> list[tuple[int, int, int]]:
    """Which documents of a block fill ``wanted`` words: in hash order each that still fits, then the smallest
    one left out if that brings the sum nearer. ``documents`` holds (hash, words of all its rows, of the
    shortest, of the longest). The result is ranges (low hash, high hash, most words of a row taken); what
    is wanted at least halves from one to the next unless ids repeat, so they are few."""
    ranges, left_out = [], []
    low = high = None
    most, least = -1, math.inf  # longest row taken and shortest left out since ``low``
    for hash_, total, shortest, longest in sorted(documents):
        fits = total <= wanted
        if low is None or (longest >= least if fits else most >= shortest):
            if most >= 0:
                ranges.append((low, high, most))
            low, most, least = hash_, -1, math.inf
        high = hash_
        if fits:
            wanted, most = wanted - total, max(most, longest)
        else:
            least = min(least, shortest)
            left_out.append((total, hash_, longest))
    if most >= 0:
        ranges.append((low, high, most))
    if left_out:
        total, hash_, longest = min(left_out)
        if total < 2 * wanted:
            ranges.append((hash_, hash_, longest))
    return ranges


def _part(frame: pd.DataFrame) -> pd.DataFrame:
    documents = frame.groupby("hash")["size"].agg(["sum", "min", "max"]).reset_index()
    ranges = fill(list(zip(*(documents[c].tolist() for c in documents))), float(frame["wanted"].iloc[0]))
    return pd.DataFrame({"number": frame["number"].iloc[:1], "block": frame["block"].iloc[:1],
                         "ranges": [[dict(zip(("low", "high", "most"), r)) for r in ranges]]})


def plan_mix(docs: DataFrame, weights: tuple = (1, 2, 3), shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Every document row as struct ``row`` with ``size``, ``source_size``, ``target`` and ``draws``, an array
    with the (pass, shard) of each time it is taken. Sources in code point order, null last, get the
    weights in turn."""
    spark = docs.sparkSession
    sized = docs.select(F.struct("*").alias("row"), "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                        F.xxhash64("doc_id", F.lit(seed)).alias("hash"))
    narrow = saved(sized.select("source", "size", "hash"), "mix-sizes")
    sources = sorted(narrow.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect(),
                     key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes, rows = [r["size"] for r in sources], [r["rows"] for r in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sources))])
    shares = [max(s / max(sum(sizes), 1), n / max(sum(rows), 1)) for s, n in zip(sizes, rows)]
    table = spark.createDataFrame(
        [(r["source"], i, r["size"], t, math.ceil(share * BLOCKS / 2))
         for i, (r, t, share) in enumerate(zip(sources, targets, shares))],
        "name string, number int, source_size long, target double, n_blocks int")

    def blocked(df: DataFrame) -> DataFrame:
        return (df.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
                .withColumn("block", F.pmod("hash", "n_blocks").cast("int")))

    blocks = blocked(narrow).groupBy("number", "block").agg(F.sum("size").alias("words")).collect()
    draws = spark.createDataFrame(_draws([tuple(b) for b in blocks], dict(enumerate(targets)), shards, seed),
                                  "number int, block int, turn int, shard int, wanted double")
    in_part = (blocked(narrow).join(F.broadcast(draws.where("wanted is not null").select("number", "block", "wanted")),
                                    ["number", "block"])
               .groupBy("number", "block").applyInPandas(_part, f"number int, block int, ranges {RANGES}"))
    by_block = (draws.join(F.broadcast(in_part), ["number", "block"], "left").groupBy("number", "block")
                .agg(F.collect_list(F.when(F.col("wanted").isNull(), F.struct("turn", "shard"))).alias("whole"),
                     F.collect_list(F.when(F.col("wanted").isNotNull(), F.struct("turn", "shard"))).alias("part"),
                     F.first("ranges").alias("ranges")))
    none = F.array().cast("array<struct<turn:int,shard:int>>")
    chosen = F.exists("ranges", lambda r: F.col("hash").between(r["low"], r["high"]) & (F.col("size") <= r["most"]))
    taken = F.concat(F.coalesce("whole", none), F.when(chosen, F.col("part")).otherwise(none))
    return (blocked(sized).join(F.broadcast(by_block), ["number", "block"], "left")
            .select("row", "hash", "size", "source_size", "target", taken.alias("draws")))


def mix_documents(docs: DataFrame, weights: tuple = (1, 2, 3), shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mix itself: one row per document taken and pass, as struct ``row`` with its ``shard`` and a
    ``position`` that orders the shard at random."""
    drawn = plan_mix(docs, weights, shards, seed).select("row", "hash", F.explode("draws").alias("draw"))
    return drawn.select("row", "draw.shard", F.xxhash64("hash", "draw.turn").alias("position"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of a corpus folder the mix takes, and the shard of each time it is taken."""
    planned = plan_mix(Tables(spark, folder)["documents"].select("doc_id", "source", "text"))
    return planned.select("row.doc_id", "size", "source_size", "target",
                          (F.col("size") * F.size("draws")).alias("taken"), "row.source",
                          F.array_sort("draws.shard").alias("shards"))
