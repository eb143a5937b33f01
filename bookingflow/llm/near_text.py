"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every text becomes a set of hashed shingles, a MinHash signature and one key per band
   of the signature. Documents with equal sets are one node from here on.
2. Nodes that share a band key are candidates. Each is first compared only with its best hub,
   the member of its buckets that shares most buckets, so a large group of near copies costs
   one comparison a member and mostly becomes one component.
3. In buckets that still hold several components, the members outside the largest one are
   compared with all members, in blocks of bounded size, so no candidate link between
   components is left out and no pair inside a component is looked at. Blocks return which
   components are linked, not which pairs.
4. Comparisons are sequential: after each batch of signature values, a pair whose posterior
   chance of reaching the similarity is below the chosen miss probability is dropped. The
   survivors' whole shingle sets are compared exactly; only those links count. Sets travel as
   hashes, once to each task that needs them.

Defined results: letters A-Z count as lower case; a text shorter than a shingle is one
shingle; null texts and texts without words have no shingles and link with nothing; rows
with the same ``doc_id`` are one document; rows without one are never compared, belong to no
component and are all kept. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm.saved import saved
from bookingflow.operators.identity import connected_components
from bookingflow.session import Tables

SHINGLE = 5
SIMILARITY = 0.8
MISS = 1e-4
VALUES = 128
BATCH = 32
#: Signature values in a band: at similarity 0.8, one pair in 20,000 shares none of the 25 bands.
BAND = 5
#: Largest blocks compared at once: members outside a bucket's main component, and all members.
OUTSIDE, MEMBERS = 1000, 4000
#: Shingles that weigh as much as a member in these blocks.
WEIGHT = 2000
#: Members and shingles that one group of a task holds.
TASK_ROWS, TASK_SHINGLES = 20_000, 10_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(1).integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i:i + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each of VALUES hash functions."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (_FACTORS[:, None] * short[None, at:at + 4096]).min(axis=1), out=least)
    return least


@lru_cache
def least_matches(similarity: float, miss: float) -> list[int]:
    """For each batch, the fewest equal signature values so far that leave a pair its chance to reach
    ``similarity``. Candidates share a bucket, so the prior leans to similar pairs: Beta(1, 0). A pair just
    similar enough then falls below with a chance under an equal part of ``miss``."""
    out = []
    for n in range(BATCH, VALUES + 1, BATCH):
        chance, matches = 0.0, -1
        while chance < miss * BATCH / VALUES:
            matches += 1
            chance += comb(n, matches) * similarity**matches * (1 - similarity) ** (n - matches)
        out.append(matches)
    return out


def may_reach(a: np.ndarray, b: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Positions of the signature pairs that survive every batch."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, least in enumerate(least_matches(similarity, miss)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (a[alive, part] == b[alive, part]).sum(axis=1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def _signatures(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, VALUES)


def signed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of shingles, a fingerprint of the whole set, signature and band keys."""
    def sign(batches):
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                own = shingles(text)
                least = signature(own)
                bands = [xxhash.xxh3_64_intdigest(least[k:k + BAND].tobytes(), seed=k) >> 1
                         for k in range(0, VALUES - BAND + 1, BAND)] if len(own) else []
                out.append((doc, len(own), xxhash.xxh3_128_digest(own.tobytes()), least.tobytes(), bands))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "same", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, n_shingles long, same binary, signature binary, bands array<long>")


def _sets(candidates: DataFrame) -> DataFrame:
    """``node``, ``signature`` and the shingle hashes of each candidate's text."""
    def hash_(batches):
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "signature": batch["signature"],
                                "hashes": [shingles(text).tobytes() for text in batch["text"]]})

    return candidates.mapInPandas(hash_, "node long, signature binary, hashes binary")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share ``percent`` of their union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs (a, b) that reach the similarity."""
    percent = round(100 * similarity)

    def confirm(batches):
        for batch in batches:
            if len(batch):
                batch = batch.iloc[may_reach(_signatures(batch["sa"]), _signatures(batch["sb"]), similarity, miss)]
                keep = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                        for x, y in zip(batch["ha"], batch["hb"])]
                yield batch[["a", "b"]][np.array(keep, dtype=bool)]

    sides = [sets.select(F.col("node").alias(x), F.col("signature").alias(f"s{x}"), F.col("hashes").alias(f"h{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(confirm, "a long, b long")


def _across_components(members: DataFrame, labels: DataFrame, sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Pairs (a, b) of linked components, each named by its label."""
    percent = round(100 * similarity)
    marked = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    parts = marked.groupBy("key", "label").agg(F.sum(F.ceil(F.col("n_shingles") / WEIGHT)).alias("n"))
    mixed = (parts.groupBy("key").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("total"),
                                      F.count(F.lit(1)).alias("parts")).where("parts > 1")
             .select("key", F.col("main.label").alias("main"),
                     F.ceil((F.col("total") - F.col("main.n")) / OUTSIDE).cast("int").alias("rows"),
                     F.ceil(F.col("total") / MEMBERS).cast("int").alias("columns")))
    inside = marked.join(mixed, "key")
    spot = F.xxhash64("node")
    # A member outside the main component stands in one row of blocks, every member in one column of them.
    columns = ["key", "band", "node", "label", "main", "n_shingles"]
    outside = inside.where("label <> main").select(
        *columns, F.lit(True).alias("outside"), F.pmod(spot, "rows").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"))
    everyone = inside.select(
        *columns, F.lit(False).alias("outside"),
        F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"), F.pmod(spot, "columns").cast("int").alias("j"))
    blocks = saved(outside.unionByName(everyone), "near-blocks")
    rows, held = blocks.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    tasks = 1 + max(rows // TASK_ROWS, held // TASK_SHINGLES)
    # Blocks around one main component mostly have the same members, so they share a task.
    blocks = blocks.withColumn("task", F.pmod(F.xxhash64("main", "i", "j"), F.lit(tasks))).drop("main", "n_shingles")

    def compare(blocks: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        place = pd.Series(np.arange(len(sets)), index=sets["node"]).groupby(level=0).first()
        signatures = _signatures(sets["signature"])
        hashes = [np.frombuffer(x, np.uint64) for x in sets["hashes"]]
        names, label = np.unique(blocks["label"].to_numpy(), return_inverse=True)
        blocks = blocks.assign(label=label, at=place.loc[blocks["node"]].to_numpy())
        root = np.arange(len(names))  # the smallest component that each one is linked with
        for (_, _, _, band), block in blocks.groupby(["key", "i", "j", "band"], sort=False):
            left, right = block[block["outside"]], block[~block["outside"]]
            ids, labels_, at = (right[c].to_numpy() for c in ("node", "label", "at"))
            twice = np.isin(ids, left["node"].to_numpy())
            for node, label, own in zip(left["node"], left["label"], left["at"]):
                # Two members outside the main component would meet twice; the smaller id looks for the larger.
                other = np.flatnonzero((root[labels_] != root[label]) & ~(twice & (ids < node)))
                mine = signatures[own]
                near = other[may_reach(np.broadcast_to(mine, (len(other), VALUES)), signatures[at[other]], similarity, miss)]
                if band and len(near):  # pairs that meet in an earlier band are compared there
                    equal = (signatures[at[near], :band * BAND] == mine[:band * BAND]).reshape(len(near), band, BAND)
                    near = near[~equal.all(axis=2).any(axis=1)]
                for k in near.tolist():
                    x, y = sorted((root[label], root[labels_[k]]))
                    if x != y and _similar(hashes[own], hashes[at[k]], percent):
                        root[root == y] = x
        return pd.DataFrame({"a": names[root], "b": names})[root != np.arange(len(names))]

    needed = (blocks.select(F.col("task").alias("for_task"), F.col("node").alias("member")).distinct()
              .join(sets, F.col("member") == F.col("node")).drop("member"))
    return blocks.groupBy("task").cogroup(needed.groupBy("for_task")).applyInPandas(compare, "a long, b long")


def _labels(links: DataFrame) -> DataFrame:
    """node, label: the smallest node that each linked node reaches."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("link"))
    return connected_components(ends, "node", "link").select("node", F.col("cluster_id").alias("label"))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, miss: float = MISS) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id it reaches
    over links of at least ``similarity``, a whole percentage) and ``kept`` (it is that one)."""
    signed = saved(signed_documents(docs), "near-signatures")
    nodes = saved(signed.where("n_shingles > 0 and doc_id is not null").groupBy("same")
                  .agg(F.min("doc_id").alias("node")), "near-nodes")
    first = signed.join(nodes, (signed["same"] == nodes["same"]) & (signed["doc_id"] == nodes["node"]))
    keys = first.select("node", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = saved(keys.join(shared, "key"), "near-buckets")
    candidates = first.select("node", "signature").join(members.select("node").distinct(), "node", "left_semi")
    sets = saved(_sets(docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(candidates, "node")), "near-sets")

    degree = members.groupBy("node").agg(F.sum("size").alias("degree"))
    ranked = members.join(degree, "node").select("key", "node", F.struct("degree", (-F.col("node")).alias("turned")).alias("rank"))
    hubs = ranked.groupBy("key").agg(F.max("rank").alias("top"))
    best = ranked.join(hubs, "key").groupBy("node").agg(F.max("top").alias("top")).select("node", (-F.col("top.turned")).alias("hub"))
    star = best.where("hub <> node").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    links = saved(_confirmed(star, sets, similarity, miss), "near-links")
    more = saved(_across_components(members, _labels(links), sets, similarity, miss), "near-links")
    labels = _labels(links.unionByName(more))
    rows = (signed.select("doc_id", "n_shingles", "same").join(nodes, "same", "left").join(labels, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "node", "doc_id")).alias("component_id")))
    return rows.withColumn("kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, and every row without an
    id; columns unchanged."""
    kept = (near_duplicate_groups(docs, similarity).where("kept and doc_id is not null")
            .select(F.col("doc_id").alias("_kept")).distinct())
    without_id = docs.where(F.col("doc_id").cast("long").isNull())
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").unionByName(without_id)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of a corpus folder's documents that share at least 85% of their shingles."""
    return near_duplicate_groups(Tables(spark, folder)["documents"], 0.85)
