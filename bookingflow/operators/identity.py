"""Finding traveler profiles that are the same person.

Two profiles are linked when they share a passport number or an e-mail address;
clusters are the connected components of those links. Components are found by
min-label propagation over the bipartite graph of profiles and shared values,
with a pointer-jumping step each round (a node adopts its label's label), which
cuts the rounds needed on long chains. Every round is a grouped aggregation and
two equi-joins: a value shared by very many profiles is reduced map-side to one
row, never gathered with its profiles. Each round's labels are checkpointed to
the session's checkpoint folder, so lineage stays short and a lost executor
costs one round, not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingflow.functions import edge_trim
from bookingflow.session import ensure_checkpoint_dir


def identity_links(travelers: DataFrame) -> DataFrame:
    """(traveler_id, link) pairs: the normalized passport number and e-mail of each profile,
    non-empty, for values held by at least two profiles."""
    passport = F.upper(edge_trim("passport_1_number"))
    email = F.lower(edge_trim("primary_email"))
    keys = travelers.select(
        "traveler_id",
        F.explode(F.array_compact(F.array(
            F.when(passport != "", F.concat(F.lit("p:"), passport)),
            F.when(email != "", F.concat(F.lit("e:"), email))))).alias("link"))
    shared = keys.groupBy("link").agg(F.countDistinct("traveler_id").alias("_n")).where(F.col("_n") > 1)
    return keys.join(shared.select("link"), "link", "left_semi").distinct()


def connected_components(edges: DataFrame, node: str = "traveler_id", link: str = "link") -> DataFrame:
    """Label every node of a bipartite node-link graph with the smallest node of its component.

    Runs until no label changes; there is no round limit.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select(F.col(node).alias("n"), F.col(link).alias("k")).checkpoint()
    labels = edges.groupBy("n").agg(F.min("n").alias("label")).checkpoint()
    while True:
        link_min = edges.join(labels, "n").groupBy("k").agg(F.min("label").alias("kl"))
        spread = edges.join(link_min, "k").groupBy("n").agg(F.min("kl").alias("label"))
        jumped = (spread.alias("a").join(spread.alias("b"), F.col("a.label") == F.col("b.n"), "left")
                  .select(F.col("a.n").alias("n"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        new = jumped.checkpoint()
        changed = (new.alias("x").join(labels.alias("y"), "n")
                   .where(F.col("x.label") < F.col("y.label")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("cluster_id"))


def traveler_identity_clusters(travelers: DataFrame) -> DataFrame:
    """One row per traveler in a cluster of two or more: the cluster (its smallest id), its
    size and the number of distinct non-null clients in it."""
    members = connected_components(identity_links(travelers))
    owners = travelers.select("traveler_id", "client_id")
    sized = (members.join(owners, "traveler_id", "left")
             .groupBy("cluster_id")
             .agg(F.count(F.lit(1)).alias("cluster_size"), F.countDistinct("client_id").alias("clients")))
    return members.join(sized, "cluster_id").select("traveler_id", "cluster_id", "cluster_size", "clients")


# Tables that reference a traveler, with the row tag, key column and traveler column.
TRAVELER_REFERENCES = (
    ("Air", "air_tickets", "air_id", "traveler_id"),
    ("Hotel", "hotel_stays", "hotel_id", "traveler_id"),
    ("Credit", "airline_credits", "credit_id", "traveler_id"),
    ("Chauffeur", "chauffeur_rides", "chauffeur_id", "primary_traveler_id"),
)


def survivor_map(clusters: DataFrame) -> DataFrame:
    """(old_traveler_id, new_traveler_id) for every non-surviving profile."""
    return (clusters.where(F.col("traveler_id") != F.col("cluster_id"))
            .select(F.col("traveler_id").alias("old_traveler_id"), F.col("cluster_id").alias("new_traveler_id")))


def repoint_rows(frames: dict[str, DataFrame], clusters: DataFrame) -> DataFrame:
    """One row per referencing row whose traveler is a duplicate, with its survivor."""
    moves = survivor_map(clusters)
    out = None
    for tag, table, key, col in TRAVELER_REFERENCES:
        df = frames[table]
        part = (df.select(F.lit(tag).alias("row_type"), F.col(key).alias("row_id"), F.col(col).alias("old_traveler_id"))
                .join(moves, "old_traveler_id", "inner")
                .select("row_type", "row_id", "old_traveler_id", "new_traveler_id"))
        out = part if out is None else out.unionByName(part)
    return out


def repointed_table(df: DataFrame, col: str, clusters: DataFrame) -> DataFrame:
    """The table with every duplicate traveler reference replaced by its survivor."""
    moves = survivor_map(clusters).withColumnRenamed("old_traveler_id", col)
    return (df.join(moves, col, "left")
            .withColumn(col, F.coalesce(F.col("new_traveler_id"), F.col(col)))
            .select(*df.columns))
