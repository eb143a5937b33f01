"""Near-duplicate vectors of the same label, by counting collisions on random projections.

Equal vectors are one node with a count. Nodes are projected on many random lines. Along the
first line each label is sorted and cut into blocks of bounded size, and two blocks meet only
if their ranges lie within one window of each other. In a pair of blocks, each vector's window
is laid around it on every line, and collisions are counted; pairs with enough of them are
verified by their cosine in double precision. Window and count follow from the similarity and
the chance at which a link may be missed. A pair of blocks returns one row per linked vector,
its links counted, so a dense group never becomes a list of pairs.

The work within a label still grows with the square of its size, by a small constant: lines
tell vectors apart only slowly.

Defined results: vectors that are null, zero, of another length or hold null or non-finite
components, and vectors without a label, link with nothing; rows with the same ``vec_id`` are
rows of one vector. Other columns are not read.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm.saved import saved
from bookingflow.operators.identity import connected_components
from bookingflow.session import Tables

SIMILARITY = 0.93
LINES = 32
MISS = 1e-6
#: Half a window, in standard deviations of a linked pair's distance on a line.
WINDOW = 1.6
BLOCK = 2000


def fewest_collisions(lines: int = LINES, window: float = WINDOW, miss: float = MISS) -> int:
    """The highest count that a pair just similar enough falls short of with a chance below ``miss``."""
    p, below, count = erf(window / sqrt(2)), 0.0, 0
    while True:
        below += comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if below >= miss:
            return count
        count += 1


def _projected(nodes: DataFrame) -> DataFrame:
    """Unit vectors with their places on all lines, and on the first one by itself."""
    def project(batches):
        for batch in batches:
            out = []
            for label, node, copies, vector in zip(batch["label"], batch["node"], batch["copies"], batch["embedding"]):
                vector = np.asarray(vector, np.float64)
                largest = np.abs(vector).max()
                vector = vector / largest
                unit = vector / np.sqrt((vector * vector).sum())
                lines = np.random.default_rng(len(unit)).standard_normal((LINES, len(unit)))
                at = (lines @ unit).astype(np.float32)
                out.append((label, len(unit), node, copies, unit.tobytes(), at.tobytes(), float(at[0])))
            yield pd.DataFrame(out, columns=["label", "length", "node", "copies", "unit", "lines", "at"])

    return nodes.mapInPandas(project, "label string, length int, node long, copies long, unit binary, lines binary, at double")


def _least_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of 0..n-1 that each reaches over the links (a, b)."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id it reaches) and
    ``kept`` (it is that one)."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    sound = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    own = saved(rows.select("vec_id", "label", F.when(sound, F.col("embedding")).alias("embedding"),
                            F.when(sound, F.xxhash64("label", "embedding")).alias("spot")), "vector-rows")
    nodes = (own.where("embedding is not null").groupBy("label", "embedding")
             .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    projected = saved(_projected(nodes), "vector-lines")
    parts = max(1, -(-projected.count() // BLOCK))
    blocks = saved(projected.repartitionByRange(parts, "label", "length", "at")
                   .withColumn("block", F.spark_partition_id()), "vector-blocks")
    reach = WINDOW * sqrt(2 - 2 * similarity)
    # Beyond this on the first line alone, a linked pair is rarer than the miss chance.
    far = 5 * sqrt(2 - 2 * similarity)
    ranges = blocks.groupBy("label", "length", "block").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    x, y = ranges.alias("x"), ranges.alias("y")
    meetings = x.join(y, (F.col("x.label") == F.col("y.label")) & (F.col("x.length") == F.col("y.length"))
                      & (F.col("x.block") <= F.col("y.block")) & (F.col("y.low") - F.col("x.high") <= far)) \
        .select("x.label", "x.length", F.col("x.block").alias("i"), F.col("y.block").alias("j"))
    sides = meetings.select("*", F.explode(F.when(F.col("i") == F.col("j"), F.array("i"))
                                           .otherwise(F.array("i", "j"))).alias("block"))
    fewest = fewest_collisions()

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        first = frame["block"].to_numpy() == frame["i"].iloc[0]
        frame = pd.concat([frame[first], frame[~first]], ignore_index=True)
        split, same = int(first.sum()), frame["i"].iloc[0] == frame["j"].iloc[0]
        lines = np.frombuffer(b"".join(frame["lines"]), np.float32).reshape(len(frame), -1).T.copy()
        units = np.frombuffer(b"".join(frame["unit"]), np.float64).reshape(len(frame), -1)
        start, found = 0 if same else split, [np.empty((2, 0), np.int64)]
        for at in range(0, split, 250):
            block = slice(at, min(at + 250, split))
            count = np.zeros((block.stop - at, len(frame) - start), np.uint8)
            for line in lines:
                count += np.abs(line[block, None] - line[None, start:]) <= reach
            a, b = np.nonzero(count >= fewest)
            a, b = a + at, b + start
            a, b = a[a < b], b[a < b]
            for k in range(0, len(a), 100_000):
                p, q = a[k:k + 100_000], b[k:k + 100_000]
                near = np.einsum("ij,ij->i", units[p], units[q]) >= similarity
                found.append(np.stack([p[near], q[near]]))
        a, b = np.concatenate(found, axis=1)
        copies, node = frame["copies"].to_numpy(), frame["node"].to_numpy()
        links = np.bincount(a, copies[b], len(frame)) + np.bincount(b, copies[a], len(frame))
        root = _least_reachable(len(frame), a, b)
        out = pd.DataFrame({"node": node, "links": links.astype(np.int64), "root": node[root]})
        return out[links > 0]

    linked = saved(sides.join(blocks, ["label", "length", "block"]).groupBy("label", "length", "i", "j")
                   .applyInPandas(compare, "node long, links long, root long"), "vector-links")
    ends = linked.select("node", "root").union(linked.select("root", "root")).distinct()
    labels = connected_components(ends, "node", "root").select("node", F.col("cluster_id").alias("label_node"))
    totals = linked.groupBy("node").agg(F.sum("links").alias("links"))
    settled = (nodes.join(totals, "node", "left").join(labels, "node", "left")
               .select("label", F.xxhash64("label", "embedding").alias("spot"), "embedding", F.coalesce("links", F.lit(0)).alias("links"),
                       "copies", F.coalesce("label_node", "node").alias("component")))
    joined = own.alias("o").join(settled.alias("s"), (F.col("o.spot") == F.col("s.spot")) & (F.col("o.label") == F.col("s.label"))
                                 & (F.col("o.embedding") == F.col("s.embedding")), "left")
    component = F.coalesce("s.component", "o.vec_id")
    return joined.select("o.vec_id", F.coalesce(F.col("s.links") + F.col("s.copies") - 1, F.lit(0)).alias("n_links"),
                         component.alias("component_id"), (F.col("o.vec_id") == component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of a corpus folder's embeddings."""
    return linked_vectors(Tables(spark, folder)["embeddings"])
